import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
    RegressionEvaluator,
)

from fitloom.operators.classification_metrics import (
    binary_confusion,
    class_metrics,
    confusion_matrix,
    weighted_metrics,
)
from fitloom.operators.curves import approximate_auc, curve_areas
from fitloom.operators.regression_metrics import regression_errors
from fitloom.plans import flight_baselines, flights_sql
from tests.support import area_under_roc, data_dir, rows, sql_to_pandas


@pytest.fixture(scope="module")
def scored(spark):
    rng = np.random.default_rng(0)
    label = rng.integers(0, 2, 500)
    # Adding zero normalizes -0.0 to 0.0; MLlib would otherwise rank them as distinct scores.
    columns = {"label": label, "score": np.round(label + rng.normal(size=500), 1) + 0.0}
    columns |= {"grade": rng.integers(0, 4, 500), "prediction": rng.integers(1, 5, 500)}
    return spark.createDataFrame(pd.DataFrame(columns).astype(float))


def test_auc_matches_mllib_without_binning(scored):
    actual = curve_areas(scored, "score").first()
    for auc, metric in (
        (actual.auc_roc, "areaUnderROC"),
        (actual.auc_pr, "areaUnderPR"),
    ):
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", metricName=metric, numBins=0
        )
        assert auc == pytest.approx(evaluator.evaluate(scored))


def test_auc_treats_signed_zeros_as_tied(spark):
    tied_df = spark.createDataFrame([(1, 0.0), (0, -0.0)], "label INT, score DOUBLE")
    assert (
        curve_areas(tied_df, "score").first().auc_roc
        == approximate_auc(tied_df, "score").first().auc_roc
        == 0.5
    )


def test_weighted_metrics_match_mllib(scored):
    metrics = (
        "accuracy",
        "weightedPrecision",
        "weightedRecall",
        "weightedFMeasure",
        "weightedFalsePositiveRate",
    )
    evaluator = MulticlassClassificationEvaluator(labelCol="grade")
    expected = [evaluator.setMetricName(name).evaluate(scored) for name in metrics]
    assert list(weighted_metrics(scored, "grade").first()) == pytest.approx(
        [500, *expected]
    )


def test_regression_errors_match_mllib(scored):
    actual = regression_errors(scored, "score").first()
    for metric in ("mae", "mse", "rmse", "r2"):
        assert actual[metric] == pytest.approx(
            RegressionEvaluator(labelCol="score", metricName=metric).evaluate(scored)
        )


def test_metrics_handle_empty_and_single_class_input(scored):
    assert rows(binary_confusion(scored.limit(0))) == [(*[0] * 7, None, None)]
    assert rows(
        curve_areas(scored.where("label = 0"), "score"), "auc_roc", "auc_pr"
    ) == [(None, None)]
    assert rows(
        curve_areas(scored.where("label = 1"), "score"), "auc_roc", "auc_pr"
    ) == [(None, 1.0)]
    assert approximate_auc(scored.where("label = 1"), "score").first().auc_roc is None
    assert regression_errors(scored.where("label = 1"), "label").first().r2 is None


def test_class_absent_from_labels_has_zero_precision_recall_and_f1(spark):
    df = spark.createDataFrame(
        [("a", "a"), ("a", "b")], "label STRING, prediction STRING"
    )
    assert rows(class_metrics(df)) == [
        ("a", 2, 1, 1, 1.0, 0.5, 2 / 3, 0.0),
        ("b", 0, 1, 0, 0.0, 0.0, 0.0, 0.5),
    ]


@pytest.mark.parametrize("n_classes", [4, 1_001])
def test_confusion_matrix_respects_padding_regardless_of_class_count(spark, n_classes):
    df = spark.range(n_classes).selectExpr("id AS label", "id AS prediction")
    assert confusion_matrix(df).count() == n_classes**2
    assert confusion_matrix(df, padded=False).count() == n_classes


@pytest.mark.parametrize("tables", ["plain", "odd"])
def test_approximate_auc_is_within_tolerance(spark, odd_dir, tables):
    folder = odd_dir if tables == "odd" else data_dir()
    flights = sql_to_pandas(
        f"SELECT * FROM {flights_sql.LATE_RULE_SUBQUERY} WHERE crs_elapsed_time > 0",
        folder,
    )
    actual = flight_baselines.late_score_auc_approx(spark, folder).first()
    assert (actual.n_pos, actual.n_neg) == (flights.label.sum(), (~flights.label).sum())
    assert actual.auc_roc == pytest.approx(
        area_under_roc(flights.label, flights.dep_delay / flights.crs_elapsed_time),
        abs=0.001,
    )


def test_approximate_auc_is_exact_for_scores_too_close_to_bin(scored):
    shifted_df = scored.selectExpr("label", "1e9 + score AS score")
    assert rows(approximate_auc(shifted_df, "score")) == rows(
        curve_areas(scored, "score").drop("auc_pr")
    )


def test_late_rule_confusion_registers_sql_view(spark):
    report = flight_baselines.late_rule_confusion(spark, data_dir("sf0.001")).first()
    n_correct = spark.sql(
        f"SELECT count(*) FROM {flight_baselines.LATE_RULE_VIEW} WHERE label = prediction"
    ).first()[0]
    assert n_correct == report.n_correct
