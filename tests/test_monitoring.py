import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.operators.monitoring import calibration_table, distribution_drift
from fitloom.plans import churn
from tests.support import data_dir, to_pandas, rows

NAN = float("nan")


def test_drift_distance_matches_kolmogorov_smirnov_statistic(spark, large_table_paths):
    rng = np.random.default_rng(0)
    baseline = rng.normal(size=300).round(1)
    recent = rng.normal(0.5, size=200).round(1)
    records = [(False, x) for x in baseline.tolist()] + [
        (True, x) for x in [*recent.tolist(), NAN, None]
    ]
    df = spark.createDataFrame([*records, (None, 9.0)], "recent BOOLEAN, value DOUBLE")
    thresholds = np.union1d(baseline, recent)[:, None]
    cdf_diffs = np.abs(
        (baseline <= thresholds).mean(axis=1) - (recent <= thresholds).mean(axis=1)
    )
    (actual,) = distribution_drift(df, ["value"], F.col("recent")).collect()
    assert actual[1:] == pytest.approx(
        (
            300,
            200,
            baseline.mean(),
            recent.mean(),
            cdf_diffs.max(),
            thresholds[cdf_diffs.argmax(), 0],
        )
    )


def test_drift_distance_is_null_for_empty_sample(spark):
    df = spark.createDataFrame([(1, None), (3, None)], "`one side` INT, absent DOUBLE")
    assert rows(distribution_drift(df, df.columns, F.lit(False))) == [
        ("absent", 0, 0, None, None, None, None),
        ("one side", 2, 0, 2.0, None, None, None),
    ]


def test_calibration_bins_include_endpoints_and_skip_invalid_rows(spark):
    records = [(0.0, 0), (0.5, 0), (1.0, 1), (NAN, 1), (None, 1), (1.5, 1), (0.2, None)]
    scored_df = spark.createDataFrame(records, "probability DOUBLE, label INT")
    assert rows(calibration_table(scored_df, n_bins=2)) == [
        (0, 1, 0.0, 0.0, 0.0),
        (1, 2, 0.75, 0.5, 0.125),
    ]


def test_churn_calibration_matches_pandas(spark):
    predictions = to_pandas(churn.churn_logistic_model(spark, data_dir())).eval(
        "error = (probability - label) ** 2"
    )
    bins = predictions.groupby(
        (predictions.probability * 10).astype(int).clip(upper=9).rename("bin")
    )
    expected = bins.agg(
        {"row_id": "size", "probability": "mean", "label": "mean", "error": "mean"}
    ).reset_index()
    assert np.allclose(
        rows(churn.churn_probability_calibration(spark, data_dir())),
        expected,
        atol=1e-5,
    )
