"""Data quality checks that apply to any input table."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.profiling import fitness
from fitloom.plans.results import union_with_key
from fitloom.sources.tables import read_table

COLUMN_SHAPED_TABLES = (
    "flights",
    "forum_posts",
    "wine_samples",
    "pen_strokes",
    "house_sales",
    "outlet_sales",
    "churn_accounts",
)


def table_fitness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row and column counts and its number of complete and incomplete rows."""
    return union_with_key(
        "table_name",
        {
            name: fitness(read_table(spark, data_dir, name))
            for name in COLUMN_SHAPED_TABLES
        },
    )
