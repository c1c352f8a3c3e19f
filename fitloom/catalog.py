"""The jobs that the command line can run, by name."""

from collections.abc import Callable

from fitloom.plans import (
    any_table,
    churn,
    embeddings,
    flight_baselines,
    flight_models,
    flight_profiles,
    flight_records,
    flowers,
    houses,
    input_checks,
    life_expectancy,
    messages,
    outlets,
    pens,
    posts,
    random_columns,
    spam,
    wine,
)
from fitloom.streaming import flights as flight_streams
from fitloom.streaming import posts as post_streams
from fitloom.streaming import spam as spam_streams

# Jobs with side outputs. Their parameters are named after the tables they read; keyword-only ones are settings.
JOBS: dict[str, Callable] = {
    "churn_classifier_comparison": churn.classifier_comparison_job,
    "churn_forest_tuning": churn.forest_tuning_job,
    "churn_logistic_model": churn.logistic_model_job,
    "churn_split_profile": churn.split_profile_job,
    "churn_tree_models": churn.tree_models_job,
    "flight_delay_minutes_classifier": flight_models.delay_minutes_job,
    "flight_delay_residuals": flight_models.delay_residuals_job,
    "flight_label_overlap": flight_records.label_overlap_job,
    "flight_late_boosted_trees": flight_models.late_boosted_trees_job,
    "flight_train_test_split": flight_records.train_test_split_job,
    "flight_yearly_drift": flight_profiles.yearly_drift_job,
    "flights_typed_load": flight_records.typed_load_job,
    "flower_classifier_comparison": flowers.classifier_comparison_job,
    "flower_kmeans_clusters": flowers.kmeans_clusters_job,
    "flower_lines_load": flowers.load_job,
    "flower_pca_elbow": flowers.pca_elbow_job,
    "house_mean_imputation": houses.mean_imputation_job,
    "house_price_regression": houses.price_regression_job,
    "house_price_variants": houses.price_variants_job,
    "life_expectancy_quantiles": life_expectancy.quantiles_job,
    "outlet_sales_cleaning": outlets.cleaning_job,
    "outlet_sales_segments": outlets.segments_job,
    "outlet_type_classifier": outlets.type_classifier_job,
    "pen_digit_classifier": pens.digit_classifier_job,
    "pen_nearest_center": pens.nearest_center_job,
    "pen_pca_projection": pens.pca_projection_job,
    "pen_perceptron": pens.perceptron_job,
    "post_tag_classifier": posts.tag_classifier_job,
    "random_columns_report": random_columns.random_columns_job,
    "sms_lines_load": messages.load_job,
    "sms_naive_bayes": spam.naive_bayes_job,
    "sms_stratified_split": messages.stratified_split_job,
    "spam_grid_search": spam.grid_search_job,
    "spam_lemma_models": spam.lemma_models_job,
    "spam_linear_models": spam.linear_models_job,
    "spam_pca_classifier": spam.pca_classifier_job,
    "spam_tfidf_classifier": spam.tfidf_classifier_job,
    "stream_daily_confusion": flight_streams.daily_confusion_job,
    "stream_flight_profile": flight_streams.carrier_profile_job,
    "stream_post_term_counts": post_streams.term_counts_job,
    "stream_spam_scoring": spam_streams.spam_scoring_job,
    "tabular_classifier_scoring": any_table.classifier_scoring_job,
    "wine_elastic_net": wine.elastic_net_job,
    "wine_elastic_net_summary": wine.elastic_net_summary_job,
    "wine_linear_lasso_ridge": wine.linear_lasso_ridge_job,
    "wine_quality_classifier": wine.quality_classifier_job,
    "wine_quality_split_audit": wine.quality_split_audit_job,
    "wine_ridge_cross_validation": wine.ridge_cross_validation_job,
    "wine_saved_model_scoring": wine.saved_model_scoring_job,
}

# Jobs whose only output is one table. They take the session and what ``read_table`` takes as a folder.
SINGLE_TABLE_JOBS: tuple[Callable, ...] = (
    churn.churn_probability_calibration,
    embeddings.embedding_dimension_stats,
    embeddings.embedding_slice_centered,
    flight_baselines.delay_band_class_metrics,
    flight_baselines.delay_band_confusion_matrix,
    flight_baselines.delay_band_weighted_metrics,
    flight_baselines.late_rule_confusion,
    flight_baselines.late_score_areas,
    flight_baselines.late_score_auc_approx,
    flight_baselines.late_score_curve,
    flight_baselines.schedule_regression_metrics,
    flight_models.flight_category_index,
    flight_models.flight_feature_vectors,
    flight_profiles.flight_distinct_counts_approx,
    flight_profiles.flight_frequent_items,
    flight_profiles.flight_frequent_items_approx,
    flight_profiles.flight_numeric_profile,
    flight_profiles.origin_delay_quantiles,
    flight_profiles.origin_weekday_crosstab,
    flight_profiles.origin_worst_delays,
    flight_profiles.route_delay_quantiles_approx,
    flight_records.flight_bernoulli_sample,
    flight_records.flight_type_inference,
    flowers.flower_singular_spectrum,
    houses.house_top_prices,
    input_checks.table_fitness_check,
    life_expectancy.life_expectancy_by_region,
    messages.sms_hashed_tfidf,
    messages.sms_lemma_features,
    messages.sms_prose_lemmas,
    messages.sms_sentence_tokens,
    messages.sms_tfidf_weights,
    messages.sms_whitespace_tokens,
    messages.sms_word_tokens,
    outlets.outlet_category_frequencies,
    outlets.outlet_one_hot_features,
    outlets.outlet_scaled_categories,
    outlets.outlet_summary_table,
    outlets.outlet_unseen_categories,
    pens.pen_kmeans_rounds,
    pens.pen_strokes_load,
    pens.pen_unit_vectors,
    posts.post_bag_of_words,
    posts.post_text_cleaning,
    posts.post_vocabulary,
    spam.sms_term_evidence,
    wine.wine_correlation_matrix,
    wine.wine_standardized_features,
)

CATALOG: dict[str, Callable] = dict(
    sorted({**JOBS, **{job.__name__: job for job in SINGLE_TABLE_JOBS}}.items())
)
