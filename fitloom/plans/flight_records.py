"""Load, cast, split and sample the flight feed.

Numeric columns in the feed contain ``NA`` and other malformed values, and a record may be delivered more than once.
Duplicates of a record are identical.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.numbers import INTEGER
from fitloom.operators.cleaning import (
    count_conversion_failures,
    parse_numbers,
    filter_and_parse_numbers,
    text_columns,
)
from fitloom.operators.frequencies import value_counts
from fitloom.operators.profiling import infer_text_types
from fitloom.operators.splitting import (
    HashSplit,
    bernoulli_sample,
    distinct_labels_per_side,
    label_overlap,
)
from fitloom.plans.results import JobResult
from fitloom.runtime import new_work_dir, repartition_small_scan
from fitloom.sources.tables import read_table, write_table

SPLIT = HashSplit("record_id", seed=9_999_999_999, train_percent=70)
UNUSED_COLUMNS = ("cancellation_code", "flight_year", "flight_num", "tail_num")
CODE_COLUMNS = ("unique_carrier", "origin", "dest")
LATE_AFTER_MINUTES = 15


def select_valid_flights(
    flights: DataFrame, numeric_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns and parse ``numeric_cols`` as integers, dropping rows where any fails to parse."""
    return filter_and_parse_numbers(
        flights.select(*keep, *numeric_cols), numeric_cols, INTEGER
    )


def typed_load_job(flights: DataFrame, output_dir: str) -> JobResult:
    """Drop unused columns, parse numeric strings as integers and write the result. Malformed values become null."""
    pruned_df = flights.drop(*UNUSED_COLUMNS)
    numeric_cols = [
        name for name in text_columns(pruned_df) if name not in CODE_COLUMNS
    ]
    return JobResult(
        write_table(
            parse_numbers(repartition_small_scan(pruned_df), numeric_cols, INTEGER),
            output_dir,
            "typed_flights",
        ),
        reports={
            "conversion_failures": lambda: count_conversion_failures(
                pruned_df, numeric_cols, INTEGER
            )
        },
        is_stored=True,
    )


def flights_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the typed flights, one row per input row."""
    return typed_load_job(
        read_table(spark, data_dir, "flights"), new_work_dir(spark, "typed-flights")
    ).table


def flight_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type of each string column and count the values that prevent a narrower type."""
    return infer_text_types(read_table(spark, data_dir, "flights"))


def train_test_split_job(flights: DataFrame, output_dir: str) -> JobResult:
    """Write a 70/30 train/test split with all columns, partitioned by split. Duplicates go to the same split."""
    split_df = SPLIT.assign(
        repartition_small_scan(flights).withColumn("bucket", SPLIT.bucket())
    )
    written_df = write_table(
        split_df, output_dir, "split_flights", partition_by="split"
    )
    return JobResult(
        written_df.select("record_id", "bucket", "split"),
        evaluations={"side_sizes": lambda df: value_counts(df, "split")},
        is_stored=True,
    )


def flight_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train/test split and return each row's hash bucket and split assignment."""
    return train_test_split_job(
        read_table(spark, data_dir, "flights"), new_work_dir(spark, "split-flights")
    ).table


def flight_bernoulli_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, deduplicated 20% Bernoulli sample for exploratory analysis."""
    flights = read_table(spark, data_dir, "flights").select(
        "record_id", "origin", "dest", "arr_delay"
    )
    return bernoulli_sample(flights, "record_id", fraction=0.2, seed=20).distinct()


def label_overlap_job(flights: DataFrame) -> JobResult:
    """Compare arrival delay labels in the train and test sets. A classifier cannot predict a test-only label."""
    labelled_df = select_valid_flights(
        flights, ["arr_delay"], keep=["record_id"]
    ).withColumnRenamed("arr_delay", "label")
    return JobResult(
        label_overlap(SPLIT.assign(labelled_df), "label"),
        evaluations={"distinct_labels": distinct_labels_per_side},
    )


def flight_label_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test row counts for each arrival delay value."""
    return label_overlap_job(read_table(spark, data_dir, "flights")).table
