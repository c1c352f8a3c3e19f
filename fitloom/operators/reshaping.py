"""Reshaping helpers for processing many columns in a single scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.sql import array_literal, quoted, text_literal


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that it is evaluated once per row.

    Spark pushes a filter below ``withColumn`` by inlining the column's expression at every reference.
    A filter cannot be pushed below the generator that produces its input.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], statistics: Mapping[str, str]
) -> DataFrame:
    """Return one row per ``column_name`` with each statistic, even for an empty table.

    Each statistic is a SQL aggregate template with ``{0}`` as the column placeholder. All are
    computed in one aggregation, so each task emits a single row.
    """

    def build_struct_sql(column: str) -> str:
        fields = (
            f"{template.format(quoted(column))} AS {quoted(name)}"
            for name, template in statistics.items()
        )
        return f"struct({text_literal(column)} AS column_name, {', '.join(fields)})"

    return df.selectExpr(
        f"array({', '.join(map(build_struct_sql, columns))}) AS rows"
    ).selectExpr("inline(rows)")


def unpivot_as_strings(
    df: DataFrame, columns: Sequence[str], value_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to long format: the ``keep`` columns, ``column_name`` and the value cast to string."""
    id_cols = [quoted(name) for name in keep]
    cast_exprs = (
        f"CAST({quoted(name)} AS STRING) AS {quoted(name)}" for name in columns
    )
    return df.selectExpr(*id_cols, *cast_exprs).unpivot(
        id_cols, None, "column_name", value_col
    )


def pad_with_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Append an otherwise null row per ``column_name``, so that empty columns still appear after grouping."""
    names_df = df.sparkSession.sql(
        f"SELECT explode({array_literal(columns)}) AS column_name"
    )
    return df.unionByName(names_df, allowMissingColumns=True)


def with_vector_elements(
    df: DataFrame, vector_col: str, indices: Mapping[str, int]
) -> DataFrame:
    """Extract elements of an array column into named DOUBLE columns, with null for out-of-bounds indices."""
    elements = (
        f"double(get({quoted(vector_col)}, {index:d})) AS {quoted(name)}"
        for name, index in indices.items()
    )
    return df.selectExpr("*", *elements)
