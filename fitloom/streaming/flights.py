"""Streaming jobs that monitor the flight feed, which may contain late and duplicate records."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.numbers import INTEGER
from fitloom.operators.classification_metrics import binary_confusion_matrix
from fitloom.operators.cleaning import parse_numbers
from fitloom.plans.flight_baselines import predict_late_baseline
from fitloom.plans.results import JobResult
from fitloom.runtime import new_work_dir
from fitloom.sources.schemas import FLIGHTS_SCHEMA
from fitloom.sources.tables import stream_table
from fitloom.streaming.sinks import ChangeLog, state_on_disk

DATE_PARTS = ("flight_year", "flight_month", "day_of_month")


def carrier_profile_job(flights_stream: DataFrame, output_dir: str) -> JobResult:
    """Maintain a table of arrival delay statistics per carrier. The state is a few running aggregates per carrier."""
    delay = F.col("arr_delay")
    profile_df = (
        parse_numbers(
            flights_stream.select("unique_carrier", "arr_delay"), ["arr_delay"], INTEGER
        )
        .groupBy("unique_carrier")
        .agg(
            F.count(delay).alias("n_values"),
            F.count_if(delay.isNull()).alias("n_missing"),
            F.avg(delay).alias("mean"),
            F.var_samp(delay).alias("variance"),
            F.min(delay).alias("min_delay"),
            F.max(delay).alias("max_delay"),
        )
    )
    sink = ChangeLog(
        output_dir, "carrier_profile", "unique_carrier", batches_per_snapshot=1
    )
    return JobResult(sink.keep_current(profile_df), is_stored=True)


def stream_flight_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available flights and return the stored delay statistics per carrier."""
    flights_stream = stream_table(spark, data_dir, "flights", FLIGHTS_SCHEMA)
    return carrier_profile_job(
        flights_stream, new_work_dir(spark, "carrier-profile")
    ).table


def flight_date() -> Column:
    """Return the scheduled date, or null if it is missing, invalid or outside the years 1900 to 9999."""
    return F.expr(
        """CASE WHEN flight_year BETWEEN 1900 AND 9999 AND flight_month BETWEEN 1 AND 12 THEN
        CASE WHEN day_of_month BETWEEN 1 AND day(last_day(make_date(flight_year, flight_month, 1)))
        THEN make_date(flight_year, flight_month, day_of_month) END END"""
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, assuming that records with the same key are identical.

    A duplicate may arrive at any time, so no watermark can expire the state. Duplicates within an Arrow
    batch are dropped before the shuffle, which would otherwise send them all to one task.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_within_batches, stream.schema).dropDuplicates(
        [key]
    )


def daily_confusion_job(flights_stream: DataFrame, output_dir: str) -> JobResult:
    """Maintain a daily confusion matrix for the late-departure baseline. Late records update their own flight date."""
    predictions_df = predict_late_baseline(
        flights_stream, "record_id", *DATE_PARTS
    ).select("record_id", flight_date().alias("flight_date"), "label", "prediction")
    daily_df = binary_confusion_matrix(
        deduplicate_stream(predictions_df, "record_id"), by=["flight_date"]
    ).withColumn(
        "accuracy",
        F.expr("(true_pos + true_neg) / (true_pos + true_neg + false_pos + false_neg)"),
    )
    sink = ChangeLog(
        output_dir, "daily_confusion", "flight_date", batches_per_snapshot=1
    )
    with state_on_disk(flights_stream.sparkSession):
        return JobResult(sink.keep_current(daily_df), is_stored=True)


def stream_daily_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available flights and return the stored confusion matrix per day."""
    flights_stream = stream_table(spark, data_dir, "flights", FLIGHTS_SCHEMA)
    return daily_confusion_job(
        flights_stream, new_work_dir(spark, "daily-confusion")
    ).table
