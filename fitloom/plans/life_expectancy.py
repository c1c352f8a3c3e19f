"""Life expectancy statistics by location. Each input line has five fields delimited by single spaces."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.numbers import DECIMAL
from fitloom.operators.cleaning import parse_delimited_fields
from fitloom.operators.profiling import column_summary
from fitloom.operators.quantiles import quantiles_by_rank_and_position
from fitloom.plans.results import JobResult
from fitloom.sources.schemas import LIFE_FIELDS_SCHEMA
from fitloom.sources.tables import read_table

PERCENTS = (0, 10, 20, 25, 30, 50, 75, 80, 100)


def parse_observations(
    life_lines: DataFrame, required: Sequence[str] = ("life_expectancy",)
) -> DataFrame:
    """Parse lines into typed columns, keeping rows where all ``required`` fields are valid numbers."""
    return parse_delimited_fields(
        life_lines, "line", " ", LIFE_FIELDS_SCHEMA, DECIMAL, required=required
    )


def quantiles_job(life_lines: DataFrame) -> JobResult:
    """Compute exact life expectancy quantiles using both the nearest-rank and positional definitions."""
    unfiltered_df = parse_observations(life_lines, required=())
    return JobResult(
        quantiles_by_rank_and_position(
            parse_observations(life_lines), "life_expectancy", PERCENTS
        ),
        reports={
            "summary": lambda: column_summary(
                unfiltered_df, ["counter", "life_expectancy", "region"]
            )
        },
    )


def life_expectancy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest-rank and positional quantiles for each percentile in ``PERCENTS``."""
    return quantiles_job(read_table(spark, data_dir, "life_lines")).table


def life_expectancy_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, minimum and maximum of life expectancy for each region."""
    years = F.col("life_expectancy")
    return (
        parse_observations(read_table(spark, data_dir, "life_lines"))
        .groupBy("region")
        .agg(
            F.count("*").alias("n_values"),
            F.avg(years).alias("mean_years"),
            F.min(years).alias("min_years"),
            F.max(years).alias("max_years"),
        )
    )
