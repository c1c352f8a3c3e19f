"""Regression metrics for evaluating a numeric ``prediction`` against its label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.sql import double_literal, quoted


def with_residual(df: DataFrame, label: str) -> DataFrame:
    """Add ``residual``, the label minus the prediction."""
    return df.withColumn("residual", F.col(label).cast("double") - F.col("prediction"))


def regression_errors(
    df: DataFrame, label: str, by: Sequence[str] = (), *, baseline: float | None = None
) -> DataFrame:
    """Compute ``n_rows``, ``sse``, ``sst``, ``mae``, ``mse``, ``rmse`` and ``r2`` per group in one scan.

    ``sst`` is the sum of squared deviations of the labels from ``baseline``, which defaults to the
    group mean. ``r2`` is null when ``sst`` is zero.
    """
    label_sql = quoted(label)
    if baseline is None:
        sst = f"IF(min({label_sql}) < max({label_sql}), var_pop({label_sql}) * count(*), 0)"
    else:
        sst = f"coalesce(sum(pow({label_sql} - {double_literal(baseline)}, 2)), 0)"
    stats_df = (
        with_residual(df, label)
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("coalesce(sum(residual * residual), 0) AS sse"),
            F.expr(f"{sst} AS sst"),
            F.expr("avg(abs(residual)) AS mae"),
        )
    )
    return stats_df.selectExpr(
        "*",
        "try_divide(sse, n_rows) AS mse",
        "sqrt(try_divide(sse, n_rows)) AS rmse",
        "1 - try_divide(sse, sst) AS r2",
    )
