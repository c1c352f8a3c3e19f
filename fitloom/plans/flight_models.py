"""Feature engineering and models for flight arrival delays.

Duplicate records contribute to every model fit, but the scored output is deduplicated.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.numbers import binarize
from fitloom.models.classifiers import (
    BINARY_CLASSES,
    binary_prediction_columns,
    training_set,
)
from fitloom.models.encoding import DenseAssembler, fit_category_indexer, index_name
from fitloom.models.linear import fit_linear
from fitloom.models.one_vs_rest import fit_one_vs_rest
from fitloom.operators.cleaning import drop_incomplete
from fitloom.operators.frequencies import category_index, value_counts
from fitloom.operators.moments import compute_moments
from fitloom.operators.profiling import column_summary
from fitloom.operators.regression_metrics import regression_errors, with_residual
from fitloom.operators.splitting import distinct_labels_per_side, label_overlap
from fitloom.plans.flight_records import LATE_AFTER_MINUTES, SPLIT, select_valid_flights
from fitloom.plans.results import JobResult, binary_evaluations, multiclass_evaluations
from fitloom.sources.tables import read_table

CATEGORICAL_COLUMNS = (
    "flight_month",
    "day_of_month",
    "day_of_week",
    "unique_carrier",
    "origin",
    "dest",
    "diverted",
    "cancelled",
)
NUMERIC_COLUMNS = (
    "crs_dep_time",
    "crs_arr_time",
    "actual_elapsed_time",
    "crs_elapsed_time",
    "dep_delay",
    "distance_miles",
)
REGRESSORS = ("dep_delay", "taxi_out", "distance_miles", "crs_dep_time")
KNOWN_AT_DEPARTURE = (
    "flight_month",
    "day_of_week",
    "crs_dep_time",
    "crs_arr_time",
    "crs_elapsed_time",
    "dep_delay",
    "distance_miles",
)


def complete_flights(flights: DataFrame) -> DataFrame:
    """Return flights that have an arrival delay and all categorical and numeric features required by the encoder."""
    return drop_incomplete(
        select_valid_flights(
            flights,
            [*NUMERIC_COLUMNS, "arr_delay"],
            keep=["record_id", *CATEGORICAL_COLUMNS],
        ),
        CATEGORICAL_COLUMNS,
    )


def fit_flight_encoder(train_df: DataFrame) -> PipelineModel:
    """Fit a pipeline that assembles ``features`` from category indices followed by numeric columns."""
    return PipelineModel(
        [
            fit_category_indexer(train_df, CATEGORICAL_COLUMNS),
            DenseAssembler([*map(index_name, CATEGORICAL_COLUMNS), *NUMERIC_COLUMNS]),
        ]
    )


def flight_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of the eight categorical columns by descending frequency."""
    return category_index(read_table(spark, data_dir, "flights"), CATEGORICAL_COLUMNS)


def flight_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's split, feature vector and late-arrival label, with the encoder fitted on the training set."""
    flights = complete_flights(read_table(spark, data_dir, "flights"))
    train_df, _ = SPLIT.sides(flights)
    encoded_df = fit_flight_encoder(train_df).transform(
        SPLIT.assign(flights.distinct())
    )
    return encoded_df.select(
        "record_id",
        "split",
        "features",
        binarize("arr_delay", LATE_AFTER_MINUTES).alias("label"),
    )


def delay_minutes_job(flights: DataFrame, *, penalty: float = 0.01) -> JobResult:
    """Predict arrival delay in minutes with one-vs-rest logistic regression, treating each value as a class."""
    labelled_df = complete_flights(flights).withColumnRenamed("arr_delay", "label")
    train_df, test_df = SPLIT.sides(labelled_df)
    encoder = fit_flight_encoder(train_df)
    model = PipelineModel(
        [
            *encoder.stages,
            fit_one_vs_rest(encoder.transform(train_df), "label", penalty=penalty),
        ]
    )
    overlap_df = label_overlap(SPLIT.assign(labelled_df), "label")
    return JobResult(
        model.transform(test_df.distinct()).select("record_id", "label", "prediction"),
        reports={
            "label_overlap": lambda: overlap_df,
            "distinct_labels": lambda: distinct_labels_per_side(overlap_df),
            "training_summary": lambda: column_summary(train_df.drop("record_id")),
        },
        evaluations=multiclass_evaluations(padded=False),
        models={"delay_minutes": model},
    )


def flight_delay_minutes_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted delay for each test record."""
    return delay_minutes_job(read_table(spark, data_dir, "flights")).table


def delay_residuals_job(flights: DataFrame) -> JobResult:
    """Fit a least-squares regression of arrival delay to identify delays not explained by departure features."""
    valid_df = select_valid_flights(
        flights, [*REGRESSORS, "arr_delay"], keep=["record_id"]
    )
    model = fit_linear(
        compute_moments(valid_df, [*REGRESSORS, "arr_delay"]), REGRESSORS, "arr_delay"
    )
    scored_df = with_residual(model.transform(valid_df), "arr_delay")
    return JobResult(
        scored_df.select("record_id", "arr_delay", "prediction", "residual").distinct(),
        reports={
            "coefficients": lambda: model.coefficients(flights.sparkSession),
            "training_errors": lambda: regression_errors(scored_df, "arr_delay"),
        },
        models={"arrival_delay": model},
    )


def flight_delay_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted delay and residual for each record."""
    return delay_residuals_job(read_table(spark, data_dir, "flights")).table


def late_boosted_trees_job(
    flights: DataFrame, *, n_trees: int = 10, max_depth: int = 5, seed: int = 1
) -> JobResult:
    """Predict late arrivals with gradient-boosted trees, using only features known at departure."""
    valid_df = select_valid_flights(
        flights, [*KNOWN_AT_DEPARTURE, "arr_delay"], keep=["record_id"]
    )
    labelled_df = valid_df.withColumn(
        "label", binarize("arr_delay", LATE_AFTER_MINUTES)
    ).drop("arr_delay")
    # Collapse duplicates into one weighted row so that heavily duplicated records do not cause partition skew.
    train_df, test_df = (
        value_counts(split_df, *split_df.columns)
        for split_df in SPLIT.sides(labelled_df)
    )
    with training_set(
        train_df,
        KNOWN_AT_DEPARTURE,
        "label",
        classes=BINARY_CLASSES,
        order_by="record_id",
        weight="n_rows",
    ) as train_data:
        model = train_data.fit(
            GBTClassifier(
                maxIter=n_trees, maxDepth=max_depth, weightCol="n_rows", seed=seed
            )
        )
    return JobResult(
        model.transform(test_df).select(
            "record_id", "label", *binary_prediction_columns()
        ),
        evaluations=binary_evaluations("probability"),
        models={"late_arrival": model},
    )


def flight_late_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted late-arrival probability for each test record."""
    return late_boosted_trees_job(read_table(spark, data_dir, "flights")).table
