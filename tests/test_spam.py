import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from fitloom.models.classifiers import margin_prediction_columns
from fitloom.models.text_features import Tokenizer, tfidf_training_set
from fitloom.models.tuning import search_tfidf_logistic
from fitloom.plans import messages, spam
from fitloom.sources.tables import read_table
from tests.support import area_under_roc, data_dir, to_pandas


@pytest.mark.parametrize("job", [spam.tfidf_classifier_job, spam.pca_classifier_job])
def test_held_out_data_does_not_leak_into_training(spark, monkeypatch, job):
    monkeypatch.setattr(spam, "HASHED_SLOTS", 300)
    lines = read_table(spark, data_dir("sf0.001"), "sms_lines")
    # Replace every line in the test split with a synthetic message.
    modified = lines.withColumn(
        "line",
        F.when(messages.SPLIT.is_train(), F.col("line")).otherwise("spam\tseat keys"),
    )
    weights = [
        model.stages[-1].coefficients
        for df in (lines, modified)
        for model in job(df).models.values()
    ]
    assert np.allclose(weights[0].toArray(), weights[1].toArray())


def test_cross_validation_scores_match_per_fold_mllib_fits(spark):
    labelled = messages.labelled_messages(
        read_table(spark, data_dir("sf0.001"), "sms_lines")
    )
    tokens = Tokenizer("content", "whitespace").transform(labelled)
    fold = F.col("line_id") % 2
    search = search_tfidf_logistic(
        tokens, fold, 2, widths=[200], penalties=[0.5], max_iterations=100
    )
    classifier = LogisticRegression(regParam=0.5, standardization=False, tol=1e-12)

    def score_with_mllib(train_df, eval_df):
        with tfidf_training_set(train_df, [], 200) as data:
            return to_pandas(
                data.fit(classifier)
                .transform(eval_df)
                .select("line_id", "label", *margin_prediction_columns())
            )

    for fold_index, auc in enumerate(search.best.fold_aucs):
        held_out = score_with_mllib(
            tokens.where(fold != fold_index), tokens.where(fold == fold_index)
        )
        assert auc == pytest.approx(
            area_under_roc(held_out.label, held_out.score), abs=1e-3
        )
    refit_scores = (
        to_pandas(search.model.transform(tokens))
        .sort_values("line_id")
        .score.to_numpy()
    )
    assert refit_scores == pytest.approx(
        score_with_mllib(tokens, tokens).sort_values("line_id").score.to_numpy(),
        abs=1e-2,
    )
