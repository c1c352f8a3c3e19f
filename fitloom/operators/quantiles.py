"""Exact and approximate quantiles without interpolation: every result is a value from the input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.sql import quoted
from fitloom.operators.ordering import running_totals_near_percentiles
from fitloom.runtime import partition_count

# Limits merge fan-in: a single task merges all of a group's sketches, up to one per scan task.
MAX_SKETCHES = 4_096


def cumulative_counts(
    df: DataFrame, column: str, percents: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_values``, ``n_values_so_far`` and ``n_values_total`` for each distinct non-null value.

    Counts are aggregated first, so only distinct values are shuffled. Only values near one of the ``percents``
    are guaranteed to be sorted; ``n_values_so_far`` may be null for the rest.
    """
    counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*by, column)
        .agg(F.count("*").alias("n_values"))
    )
    return running_totals_near_percentiles(counts, ["n_values"], [column], by, percents)


def quantile_by_rank(column: str, percent: int) -> Column:
    """Aggregate cumulative counts to the smallest value with at least ``percent`` of the values at or below it."""
    return F.expr(
        f"min(IF(n_values_so_far * 100 >= n_values_total * {percent:d}, {quoted(column)}, NULL))"
    )


def quantile_by_position(column: str, percent: int) -> Column:
    """Aggregate cumulative counts to the value at sorted index ``floor(n * percent / 100)``, capped at ``n - 1``."""
    condition = f"n_values_so_far * 100 > n_values_total * {percent:d} OR n_values_so_far = n_values_total"
    return F.expr(f"min(IF({condition}, {quoted(column)}, NULL))")


def exact_quantiles(
    df: DataFrame, column: str, percents: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_values``, ``min_value``, an exact ``p<percent>`` for each percentile, and ``max_value`` per group."""
    return (
        cumulative_counts(df, column, percents, by)
        .groupBy(*by)
        .agg(
            F.coalesce(F.sum("n_values"), F.lit(0)).alias("n_values"),
            F.min(column).alias("min_value"),
            *(
                quantile_by_rank(column, percent).alias(f"p{percent}")
                for percent in percents
            ),
            F.max(column).alias("max_value"),
        )
    )


def approximate_quantiles(
    df: DataFrame,
    column: str,
    percents: Sequence[int],
    by: Sequence[str] = (),
    *,
    rank_error: float = 1e-4,
) -> DataFrame:
    """Approximate ``exact_quantiles`` using mergeable sketches, in one pass and without sorting.

    A quantile's rank is off by at most ``rank_error`` times the group size. Spark cannot merge these sketches in
    stages, so inputs with more than ``MAX_SKETCHES`` partitions fall back to the range-partitioned ``exact_quantiles``.
    """
    if partition_count(df) > MAX_SKETCHES:
        return exact_quantiles(df, column, percents, by)
    stats_df = df.groupBy(*by).agg(
        F.count(column).alias("n_values"),
        F.min(column).alias("min_value"),
        F.percentile_approx(
            column, [percent / 100 for percent in percents], round(1 / rank_error)
        ).alias("found"),
        F.max(column).alias("max_value"),
    )
    quantiles = (
        F.col("found")[index].alias(f"p{percent}")
        for index, percent in enumerate(percents)
    )
    return stats_df.select(*by, "n_values", "min_value", *quantiles, "max_value")


def quantiles_by_rank_and_position(
    df: DataFrame, column: str, percents: Sequence[int]
) -> DataFrame:
    """Return one row per ``percent`` with its quantile ``by_rank`` and ``by_position``.

    The two definitions differ by one position when the percentage divides the values evenly.
    """
    quantile_structs = (
        F.struct(
            F.lit(percent).alias("percent"),
            quantile_by_rank(column, percent).alias("by_rank"),
            quantile_by_position(column, percent).alias("by_position"),
        )
        for percent in percents
    )
    n_values = F.coalesce(F.sum("n_values"), F.lit(0)).alias("n_values")
    quantiles_df = cumulative_counts(df, column, percents).agg(
        F.array(*quantile_structs).alias("rows"), n_values
    )
    return quantiles_df.select(F.inline("rows"), "n_values")
