"""Baselines for benchmarking flight arrival models, using only departure delay and schedule."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.numbers import binarize
from fitloom.operators.classification_metrics import (
    binary_confusion,
    class_metrics,
    confusion_matrix,
    weighted_metrics,
)
from fitloom.operators.curves import approximate_auc, curve_areas, score_curve
from fitloom.operators.regression_metrics import regression_errors
from fitloom.plans.flight_records import LATE_AFTER_MINUTES, select_valid_flights
from fitloom.sources.tables import read_table

LATE_RULE_VIEW = "late_rule_predictions"
VERY_LATE_AFTER_MINUTES = 60


def predict_late_baseline(flights: DataFrame, *keep: str) -> DataFrame:
    """Return flights with both delays present, with late arrival as ``label`` and late departure as ``prediction``."""
    return select_valid_flights(flights, ["arr_delay", "dep_delay"], keep).withColumns(
        {
            "label": binarize("arr_delay", LATE_AFTER_MINUTES),
            "prediction": binarize("dep_delay", LATE_AFTER_MINUTES),
        }
    )


def delay_band(delay_col: str) -> Column:
    """Bucket a delay into ``early``, ``on_time``, ``late`` or ``very_late``."""
    minutes = F.col(delay_col)
    return (
        F.when(minutes < 0, "early")
        .when(minutes <= LATE_AFTER_MINUTES, "on_time")
        .when(minutes <= VERY_LATE_AFTER_MINUTES, "late")
        .otherwise("very_late")
    )


def predict_band_baseline(flights: DataFrame, *keep: str) -> DataFrame:
    """Return flights with both delays present, with arrival band as ``label`` and departure band as ``prediction``."""
    return select_valid_flights(flights, ["arr_delay", "dep_delay"], keep).withColumns(
        {"label": delay_band("arr_delay"), "prediction": delay_band("dep_delay")}
    )


def late_rule_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-departure baseline's confusion report and register the ``late_rule_predictions`` temp view."""
    predictions_df = predict_late_baseline(
        read_table(spark, data_dir, "flights")
    ).select("label", "prediction")
    predictions_df.createOrReplaceTempView(LATE_RULE_VIEW)
    return binary_confusion(spark.table(LATE_RULE_VIEW))


def late_score_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC and precision-recall AUC per origin, using departure delay as the late-arrival score."""
    return curve_areas(
        predict_late_baseline(read_table(spark, data_dir, "flights"), "origin"),
        "dep_delay",
        by=["origin"],
    )


def late_score_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and false-positive rate at every departure delay, for threshold selection."""
    return score_curve(
        predict_late_baseline(read_table(spark, data_dir, "flights")), "dep_delay"
    )


def late_score_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC to within 0.001, using departure delay divided by scheduled flight time as the score."""
    flights = predict_late_baseline(
        read_table(spark, data_dir, "flights"), "crs_elapsed_time"
    ).filter("crs_elapsed_time > 0")
    return approximate_auc(
        flights.withColumn("score", F.try_divide("dep_delay", "crs_elapsed_time")),
        "score",
    )


def delay_band_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights for each combination of arrival and departure delay band."""
    return confusion_matrix(
        predict_band_baseline(read_table(spark, data_dir, "flights"))
    )


def delay_band_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and false-positive rate for each delay band."""
    return class_metrics(
        predict_band_baseline(read_table(spark, data_dir, "flights"))
    ).withColumnRenamed("class", "band")


def delay_band_weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and support-weighted metrics of the delay band baseline for each carrier."""
    return weighted_metrics(
        predict_band_baseline(read_table(spark, data_dir, "flights"), "unique_carrier"),
        by=["unique_carrier"],
    )


def schedule_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics per carrier, using scheduled flight time to predict actual flight time."""
    flights = read_table(spark, data_dir, "flights")
    valid_df = select_valid_flights(
        flights, ["actual_elapsed_time", "crs_elapsed_time"], keep=["unique_carrier"]
    )
    scored_df = valid_df.withColumnRenamed("crs_elapsed_time", "prediction")
    return regression_errors(scored_df, "actual_elapsed_time", by=["unique_carrier"])
