"""Running totals, row numbers and top-N queries that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fitloom.operators import joins
from fitloom.runtime import materialize, partition_count

SortColumns = Sequence[Column | str]
RANGE_KEY = ["_group", "_range"]


def with_running_totals(
    df: DataFrame, columns: Sequence[str], order: SortColumns, by: Sequence[str] = ()
) -> DataFrame:
    """Add the inclusive running total ``<column>_so_far`` and the group total ``<column>_total`` for ``columns``.

    A plain window processes each group in one task. Here the rows are range-partitioned, so a large
    group spans many tasks; each computes a local running total and adds the sum of the preceding ranges
    as an offset. ``order`` should be unique within a group, as it is after grouping by the sort key.
    """
    ranged_df = _range_partition(df, order, by)
    if partition_count(ranged_df) <= 1:
        return _running_totals_single_partition(ranged_df, columns, order)
    return _running_totals_within_ranges(
        ranged_df.join(_compute_range_offsets(ranged_df, columns), RANGE_KEY),
        columns,
        order,
    )


def running_totals_near_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    order: SortColumns,
    by: Sequence[str],
    percents: Sequence[int],
) -> DataFrame:
    """Compute ``with_running_totals`` only for the ranges that contain one of the requested percentiles.

    The first of ``columns`` must be a count. The range offsets identify where it reaches or exceeds ``percents`` of its
    total, and only those ranges are reshuffled and sorted. Elsewhere ``<column>_so_far`` may be null. If the offsets
    are too large to broadcast, all ranges are processed, since most groups then have a single range anyway.
    """
    ranged_df = _range_partition(df, order, by)
    count_col = columns[0]
    if partition_count(ranged_df) <= 1:
        return _running_totals_single_partition(ranged_df, columns, order)
    offsets_df = materialize(_compute_range_offsets(ranged_df, columns))
    if (
        offsets_df.agg(joins.estimate_lookup_bytes("_group")).first()[0]
        > joins.BROADCAST_BYTES
    ):
        return _running_totals_within_ranges(
            ranged_df.join(offsets_df, RANGE_KEY), columns, order
        )

    offset = F.col(f"{count_col}_so_far")
    total = F.col(f"{count_col}_total")
    percent_array = F.lit(list(percents)).cast("ARRAY<INT>")
    has_percentile = F.exists(
        percent_array,
        lambda pct: (total * pct).between(100 * offset, 100 * F.col("_reached")),
    )
    joined_df = ranged_df.join(
        F.broadcast(offsets_df.withColumn("_decides", has_percentile.eqNullSafe(True))),
        RANGE_KEY,
    )
    cumulative_df = _running_totals_within_ranges(
        joined_df.filter("_decides"), columns, order
    )
    skipped_df = joined_df.filter("NOT _decides").withColumns(
        {f"{name}_so_far": F.lit(None) for name in columns}
    )
    return cumulative_df.unionByName(skipped_df.drop(*RANGE_KEY, "_reached")).drop(
        "_decides"
    )


def _range_partition(df: DataFrame, order: SortColumns, by: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` and materialize it, since the boundaries are sampled and the result is read twice."""
    key_cols = {
        "_range": F.spark_partition_id(),
        "_group": F.struct(*by) if by else F.lit(0),
    }
    return materialize(df.repartitionByRange(*by, *order).withColumns(key_cols))


def _compute_range_offsets(ranged_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the sums of the preceding ranges and the group totals, per group and range.

    ``_reached`` is the running total of the first column at the end of the range.
    """
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sums = ranged_df.groupBy(*RANGE_KEY).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    return sums.select(
        *RANGE_KEY,
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"{name}_so_far"
            )
            for name in columns
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in columns),
        F.sum(columns[0]).over(group_window.orderBy("_range")).alias("_reached"),
    )


def _running_totals_within_ranges(
    joined_df: DataFrame, columns: Sequence[str], order: SortColumns
) -> DataFrame:
    running_window = _cumulative_window(RANGE_KEY, order)
    sums = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(running_window)
        for name in columns
    }
    return joined_df.withColumns(sums).drop(*RANGE_KEY, "_reached")


def _running_totals_single_partition(
    ranged_df: DataFrame, columns: Sequence[str], order: SortColumns
) -> DataFrame:
    """Compute running totals when Spark has determined that all rows fit in a single partition.

    ``coalesce`` moves no data here. It tells the planner there is one partition, so the windows need no shuffle.
    """
    running_window = _cumulative_window(["_group"], order)
    group_window = Window.partitionBy("_group")
    sums = {f"{name}_so_far": F.sum(name).over(running_window) for name in columns}
    sums |= {f"{name}_total": F.sum(name).over(group_window) for name in columns}
    return ranged_df.coalesce(1).withColumns(sums).drop("_group", "_range")


def _cumulative_window(partition_by: Sequence[str], order: SortColumns) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def with_row_number(
    df: DataFrame,
    name: str,
    order: SortColumns,
    by: Sequence[str] = (),
    *,
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers per group, beginning at ``start``. Scales to groups of any size."""
    cumulative_df = with_running_totals(
        df.withColumn("_row", F.lit(1)), ["_row"], order, by
    )
    return cumulative_df.select(
        *df.columns, (F.col("_row_so_far") + (start - 1)).alias(name)
    )


def top_n(
    df: DataFrame, name: str, order: SortColumns, n: int, *, start: int = 1
) -> DataFrame:
    """Return the top ``n`` rows, numbered from ``start``. Each task emits only its local top ``n``."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).withColumn(name, row_number + (start - 1))


def top_n_per_group(
    df: DataFrame, name: str, order: SortColumns, by: Sequence[str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    For ``n`` up to 1,000 (by default) Spark pushes the limit below the shuffle, so a skewed group
    shuffles only a few rows per task. Larger limits use the range-partitioned ``with_row_number``.
    """
    pushdown_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n > pushdown_threshold:
        ranked_df = with_row_number(df, name, order, by)
    else:
        ranked_df = df.withColumn(
            name, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    return ranked_df.filter(F.col(name) <= n).withColumn(name, F.col(name).cast("int"))


def top_n_distinct_per_group(
    df: DataFrame, name: str, order: SortColumns, by: Sequence[str], n: int
) -> DataFrame:
    """Return ``top_n_per_group`` over the distinct rows.

    Each task filters to its local top ``n`` ranks before deduplication to avoid shuffling the full table.
    """
    local_rank = F.dense_rank().over(Window.partitionBy(*by, "_task").orderBy(*order))
    ranked_df = df.withColumn("_task", F.spark_partition_id()).withColumn(
        "_rank", local_rank
    )
    candidates_df = ranked_df.filter(F.col("_rank") <= n).drop("_task", "_rank")
    return top_n_per_group(candidates_df.distinct(), name, order, by, n)
