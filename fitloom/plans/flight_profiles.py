"""Flight data profiling: distributions, frequent items and delays by airport."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.numbers import INTEGER
from fitloom.operators.cleaning import parse_numbers
from fitloom.operators.frequencies import (
    crosstab,
    frequent_item_candidates,
    frequent_items,
)
from fitloom.operators.monitoring import distribution_drift
from fitloom.operators.ordering import top_n_distinct_per_group
from fitloom.operators.profiling import (
    approximate_distinct_counts,
    column_summary,
    summary_by_statistic,
)
from fitloom.operators.quantiles import approximate_quantiles, exact_quantiles
from fitloom.plans.flight_records import select_valid_flights
from fitloom.plans.results import JobResult
from fitloom.sources.tables import read_table

PROFILED_COLUMNS = (
    "arr_delay",
    "dep_delay",
    "actual_elapsed_time",
    "crs_elapsed_time",
    "air_time",
    "taxi_in",
    "taxi_out",
    "distance_miles",
)
SKETCHED_COLUMNS = (
    "unique_carrier",
    "origin",
    "dest",
    "tail_num",
    "flight_num",
    "dep_delay",
)
DELAY_PERCENTS = (10, 20, 25, 30, 50, 75, 80)
DELAY_MIN_MAX_ALIASES = {"min_value": "min_delay", "max_value": "max_delay"}


def flight_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 11 exact summary statistics for each profiled column, one row per column and statistic."""
    typed_df = parse_numbers(
        read_table(spark, data_dir, "flights"), PROFILED_COLUMNS, INTEGER
    )
    return summary_by_statistic(column_summary(typed_df, PROFILED_COLUMNS))


def yearly_drift_job(flights: DataFrame, *, first_recent_year: int = 2023) -> JobResult:
    """Measure drift from earlier to recent flights to check whether a delay model fit on earlier data still applies."""
    typed_df = parse_numbers(flights, PROFILED_COLUMNS, INTEGER)
    return JobResult(
        distribution_drift(
            typed_df, PROFILED_COLUMNS, F.col("flight_year") >= first_recent_year
        )
    )


def flight_yearly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution drift of each profiled column between earlier and recent years."""
    return yearly_drift_job(read_table(spark, data_dir, "flights")).table


def flight_distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and approximate distinct count of every column."""
    return approximate_distinct_counts(read_table(spark, data_dir, "flights"))


def flight_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with at least 30% support in a column, to detect placeholders and near-constant columns."""
    flights = read_table(spark, data_dir, "flights")
    return frequent_items(flights, flights.columns, Fraction(3, 10))


def flight_frequent_items_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 100 frequent item candidates per column, including every value with more than 1% support."""
    return frequent_item_candidates(
        read_table(spark, data_dir, "flights"), SKETCHED_COLUMNS, 0.01
    )


def origin_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact arrival delay quantiles for each origin airport."""
    delays = select_valid_flights(
        read_table(spark, data_dir, "flights"), ["arr_delay"], keep=["origin"]
    )
    return exact_quantiles(
        delays, "arr_delay", DELAY_PERCENTS, by=["origin"]
    ).withColumnsRenamed(DELAY_MIN_MAX_ALIASES)


def route_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate arrival delay quartiles for each route."""
    route_cols = ["origin", "dest"]
    delays = select_valid_flights(
        read_table(spark, data_dir, "flights"), ["arr_delay"], keep=route_cols
    )
    return approximate_quantiles(
        delays, "arr_delay", (25, 50, 75), by=route_cols
    ).withColumnsRenamed(DELAY_MIN_MAX_ALIASES)


def origin_weekday_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate flight counts by origin and day of the week."""
    weekday_cols = {day: f"day_{day}" for day in range(1, 8)}
    return crosstab(
        read_table(spark, data_dir, "flights"),
        "origin",
        "day_of_week",
        weekday_cols,
        other="day_other",
    )


def origin_worst_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four distinct records with the longest arrival delays for each origin."""
    flights = read_table(spark, data_dir, "flights")
    valid_df = select_valid_flights(
        flights, ["arr_delay"], keep=["origin", "record_id", "dest"]
    )
    top_delays = top_n_distinct_per_group(
        valid_df, "delay_rank", [F.desc("arr_delay"), "record_id"], ["origin"], 4
    )
    return top_delays.select("origin", "delay_rank", "record_id", "dest", "arr_delay")
