"""Check that each deterministic job result matches an independent reference SQL query."""

import pytest

from fitloom.plans import (
    churn,
    churn_sql,
    embeddings,
    embeddings_sql,
    flight_baselines,
    flight_models,
    flight_profiles,
    flight_records,
    flights_sql,
    flowers,
    flowers_sql,
    houses,
    houses_sql,
    input_checks,
    input_checks_sql,
    life_expectancy,
    life_expectancy_sql,
    messages,
    messages_sql,
    outlets,
    outlets_sql,
    posts,
    posts_sql,
    spam,
    wine,
    wine_sql,
)
from fitloom.streaming import flights as flight_streams
from fitloom.streaming import posts as post_streams
from fitloom.streaming import results_sql
from tests.support import assert_table_equal, run_sql

REFERENCE_SQL_BY_JOB = {
    flight_records.flights_typed_load: flights_sql.TYPED_FLIGHTS,
    flight_records.flight_type_inference: flights_sql.TEXT_COLUMN_TYPES,
    flight_records.flight_train_test_split: flights_sql.TRAIN_TEST_SPLIT,
    flight_records.flight_label_overlap: flights_sql.LABEL_OVERLAP,
    flight_profiles.flight_numeric_profile: flights_sql.NUMERIC_PROFILE,
    flight_profiles.flight_yearly_drift: flights_sql.YEARLY_DRIFT,
    flight_profiles.flight_frequent_items: flights_sql.FREQUENT_ITEMS,
    flight_profiles.origin_delay_quantiles: flights_sql.ORIGIN_DELAY_QUANTILES,
    flight_profiles.origin_weekday_crosstab: flights_sql.ORIGIN_BY_WEEKDAY,
    flight_profiles.origin_worst_delays: flights_sql.WORST_DELAYS,
    flight_models.flight_category_index: flights_sql.CATEGORY_INDEX,
    flight_models.flight_feature_vectors: flights_sql.FEATURE_VECTORS,
    flight_baselines.late_rule_confusion: flights_sql.LATE_RULE_CONFUSION,
    flight_baselines.late_score_curve: flights_sql.LATE_SCORE_CURVE,
    flight_baselines.late_score_areas: flights_sql.LATE_SCORE_AUC,
    flight_baselines.delay_band_confusion_matrix: flights_sql.BAND_CONFUSION_MATRIX,
    flight_baselines.delay_band_class_metrics: flights_sql.BAND_CLASS_METRICS,
    flight_baselines.delay_band_weighted_metrics: flights_sql.BAND_WEIGHTED_METRICS,
    flight_baselines.schedule_regression_metrics: flights_sql.SCHEDULE_ERRORS,
    messages.sms_lines_load: messages_sql.PARSED_LINES,
    messages.sms_stratified_split: messages_sql.STRATIFIED_SPLIT,
    messages.sms_whitespace_tokens: messages_sql.WHITESPACE_TOKENS,
    messages.sms_word_tokens: messages_sql.WORD_TOKENS,
    messages.sms_tfidf_weights: messages_sql.TFIDF_WEIGHTS,
    spam.sms_naive_bayes: messages_sql.NAIVE_BAYES_LOG_ODDS,
    spam.sms_term_evidence: messages_sql.TERM_EVIDENCE,
    posts.post_text_cleaning: posts_sql.CLEANED_POSTS,
    posts.post_vocabulary: posts_sql.VOCABULARY,
    posts.post_bag_of_words: posts_sql.BAG_OF_WORDS,
    wine.wine_correlation_matrix: wine_sql.CORRELATION_MATRIX,
    wine.wine_standardized_features: wine_sql.STANDARDISED_FEATURES,
    wine.wine_quality_split_audit: wine_sql.QUALITY_SPLIT_AUDIT,
    flowers.flower_lines_load: flowers_sql.TYPED_LINES,
    houses.house_top_prices: houses_sql.TOP_PRICES,
    houses.house_mean_imputation: houses_sql.MEAN_IMPUTATION,
    outlets.outlet_sales_cleaning: outlets_sql.IMPUTED_SALES,
    outlets.outlet_category_frequencies: outlets_sql.CATEGORY_FREQUENCIES,
    outlets.outlet_unseen_categories: outlets_sql.UNSEEN_CATEGORIES,
    outlets.outlet_one_hot_features: outlets_sql.ONE_HOT_FEATURES,
    outlets.outlet_scaled_categories: outlets_sql.SCALED_CATEGORIES,
    churn.churn_split_profile: churn_sql.SPLIT_PROFILE,
    life_expectancy.life_expectancy_quantiles: life_expectancy_sql.QUANTILES,
    life_expectancy.life_expectancy_by_region: life_expectancy_sql.BY_REGION,
    embeddings.embedding_dimension_stats: embeddings_sql.DIMENSION_STATISTICS,
    embeddings.embedding_slice_centered: embeddings_sql.CENTERED_SLICE,
    input_checks.table_fitness_check: input_checks_sql.TABLE_QUALITY,
    flight_streams.stream_flight_profile: results_sql.CARRIER_PROFILE,
    flight_streams.stream_daily_confusion: results_sql.DAILY_CONFUSION,
    post_streams.stream_post_term_counts: results_sql.TERM_COUNTS,
}
JOBS_WITH_ROWS_ON_EMPTY_INPUT = (
    flight_baselines.late_rule_confusion,
    flight_profiles.flight_numeric_profile,
    flight_profiles.flight_yearly_drift,
    flight_records.flight_type_inference,
    houses.house_mean_imputation,
    life_expectancy.life_expectancy_quantiles,
    outlets.outlet_unseen_categories,
    wine.wine_correlation_matrix,
)
SIZE_DEPENDENT_JOBS = (
    flight_baselines.late_score_areas,
    flight_profiles.flight_numeric_profile,
    flight_profiles.origin_delay_quantiles,
    messages.sms_stratified_split,
    messages.sms_tfidf_weights,
    outlets.outlet_scaled_categories,
    spam.sms_naive_bayes,
)


@pytest.mark.usefixtures("large_table_paths")
@pytest.mark.parametrize("query", SIZE_DEPENDENT_JOBS, ids=lambda query: query.__name__)
def test_result_matches_sql_on_large_table_code_paths(spark, odd_dir, query):
    assert_table_equal(
        query(spark, odd_dir).toArrow(), run_sql(REFERENCE_SQL_BY_JOB[query], odd_dir)
    )


@pytest.mark.parametrize(
    "query", JOBS_WITH_ROWS_ON_EMPTY_INPUT, ids=lambda query: query.__name__
)
def test_result_matches_sql_on_empty_tables(spark, empty_dir, query):
    result = query(spark, empty_dir).toArrow()
    assert result.num_rows > 0
    assert_table_equal(result, run_sql(REFERENCE_SQL_BY_JOB[query], empty_dir))
