"""Covariance and correlation between columns."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.sql import array_literal, finite_value


def pair_statistics(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the sample ``covariance`` and Pearson ``correlation`` of each pair of numeric columns in one scan.

    Each pair uses only the ``n_rows`` rows where both values are finite. The correlation is null
    if either column is constant over those rows.
    """
    columns = sorted({name for pair in pairs for name in pair})
    left_cols, right_cols = zip(*pairs)
    vectors = df.selectExpr(f"array({', '.join(map(finite_value, columns))}) AS cells")
    # Append a null row so that every pair has a group, even when the input is empty.
    vectors = vectors.union(df.sparkSession.sql("SELECT NULL"))
    x, y = (
        f"cells[{array_literal(map(columns.index, side), 'INT')}[pair]]"
        for side in (left_cols, right_cols)
    )
    exploded_df = vectors.selectExpr(
        "cells", f"explode(sequence(0, {len(pairs) - 1})) AS pair"
    )
    stats_df = (
        exploded_df.selectExpr("pair", f"{x} AS x", f"{y} AS y")
        .groupBy("pair")
        .agg(
            F.expr("count(x, y) AS n_rows"),
            F.expr("covar_samp(x, y) AS covariance"),
            F.expr(
                "stddev_samp(nvl2(y, x, NULL)) * stddev_samp(nvl2(x, y, NULL)) AS spread"
            ),
        )
    )
    return stats_df.selectExpr(
        f"{array_literal(left_cols)}[pair] AS column_a",
        f"{array_literal(right_cols)}[pair] AS column_b",
        "n_rows",
        "covariance",
        "IF(spread > 0, greatest(-1, least(1, covariance / spread)), NULL) AS correlation",
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``pair_statistics`` for every ordered column pair by computing the upper triangle and mirroring it."""
    triangle_df = pair_statistics(df, list(combinations_with_replacement(columns, 2)))
    pairs_sql = "array(struct(column_a, column_b), struct(column_b AS column_a, column_a AS column_b))"
    mirrored_df = triangle_df.selectExpr(
        f"explode(array_distinct({pairs_sql})) AS names", *triangle_df.columns[2:]
    )
    return mirrored_df.select("names.*", *triangle_df.columns[2:])
