"""A synthetic table of sequential IDs and seeded random columns, used as known-good input to validate statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.hashing import normal, uniform
from fitloom.operators.correlation import pair_statistics
from fitloom.operators.profiling import column_summary, numeric_statistics
from fitloom.plans.results import JobResult
from fitloom.sources.tables import read_table


def random_columns_job(spark: SparkSession, *, n_rows: int = 10) -> JobResult:
    """Generate ``n_rows`` rows with three random columns (two uniform, one normal) and two trigonometric columns."""
    sampled = {
        "uniform": uniform("id", seed=10),
        "normal": normal("id", seed=27),
        "uniform1": uniform("id", seed=30),
    }
    derived = {
        "degrees": F.degrees("uniform"),
        "unit_check": F.cos("uniform") ** 2 + F.sin("uniform") ** 2,
    }
    return JobResult(
        spark.range(n_rows).withColumns(sampled).withColumns(derived),
        evaluations={
            "summary": column_summary,
            "uniform_statistics": lambda df: numeric_statistics(df, ["uniform"]),
            "correlation": lambda df: pair_statistics(
                df, [("uniform", "uniform1"), ("id", "id")]
            ),
        },
    )


def random_columns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the random table with the same row count as the ``flights`` table."""
    return random_columns_job(
        spark, n_rows=read_table(spark, data_dir, "flights").count()
    ).table
