"""Value frequencies: category counts, contingency tables and frequent items."""

from collections import Counter
from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.sql import quoted, text_literal
from fitloom.operators.batches import aggregate_batches, register_pickle_by_value
from fitloom.operators.ordering import with_row_number
from fitloom.operators.reshaping import unpivot_as_strings
from fitloom.runtime import create_small_df

MAX_PIVOT_COLUMNS = 1_000


def value_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Return the row count, ``n_rows``, for each distinct combination of values in ``columns``."""
    return df.groupBy(*columns).agg(F.count("*").alias("n_rows"))


def category_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` per group, ``column_name`` and ``category`` (cast to string, including null)."""
    return value_counts(
        unpivot_as_strings(df, columns, "category", keep=by),
        *by,
        "column_name",
        "category",
    )


def category_frequencies(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``category_counts`` with a ``rarity_rank`` that ranks each column's categories by ascending count."""
    sort_order = ["n_rows", F.asc_nulls_last("category")]
    return with_row_number(
        category_counts(df, columns, by),
        "rarity_rank",
        sort_order,
        [*by, "column_name"],
    )


def category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's non-null categories from 0 by descending count, breaking ties lexicographically."""
    counts = category_counts(df, columns).filter(F.col("category").isNotNull())
    ranked_df = with_row_number(
        counts, "position", [F.desc("n_rows"), "category"], ["column_name"], start=0
    )
    return ranked_df.select(
        "column_name",
        "category",
        F.col("position").cast("int").alias("category_index"),
        "n_rows",
    )


def crosstab(
    df: DataFrame,
    index: str,
    columns: str,
    aliases: Mapping[object, str] | None = None,
    other: str = "other",
) -> DataFrame:
    """Build the contingency table of two columns, with zeros for combinations that never occur.

    ``aliases`` maps each expected value to its output column, and ``other`` names the column that counts
    nulls and unlisted values. Passing aliases keeps the schema independent of the data. Without them, an
    extra scan finds the distinct values and each gets a column named ``<columns>_<value>``.
    """
    value = F.col(columns)
    if aliases is None:
        distinct_rows = (
            df.select(value)
            .dropna()
            .distinct()
            .orderBy(columns)
            .limit(MAX_PIVOT_COLUMNS + 1)
            .collect()
        )
        if len(distinct_rows) > MAX_PIVOT_COLUMNS:
            raise ValueError(
                f"column {columns!r} has more than {MAX_PIVOT_COLUMNS} values; use value_counts instead"
            )
        aliases = {row[0]: f"{columns}_{row[0]}" for row in distinct_rows}
    count_exprs = (
        F.count_if(value == expected).alias(alias)
        for expected, alias in aliases.items()
    )
    return df.groupBy(index).agg(
        *count_exprs,
        F.count_if(value.isNull() | ~value.isin(list(aliases))).alias(other),
    )


def frequent_item_candidates(
    df: DataFrame, columns: Sequence[str], support: float
) -> DataFrame:
    """Return each ``item`` with relative frequency above ``support`` per ``column_name``, allowing false positives.

    Each task keeps ``1 / support`` Misra-Gries counters per column, so high-cardinality columns need no shuffle. The
    counters are merged by tree aggregation, regardless of the number of tasks.
    """
    n_counters = int(1 / support)

    def count_batch(batch: pa.RecordBatch) -> list[dict]:
        column_counts = (column.value_counts().flatten() for column in batch.columns)
        return [
            _prune_counters(items, counts.to_numpy(), n_counters)
            for items, counts in column_counts
        ]

    def merge_counters(left: list[dict], right: list[dict]) -> list[dict]:
        sums = (Counter(a) + Counter(b) for a, b in zip(left, right))
        return [
            _prune_counters(
                pa.array(list(counts)), np.array(list(counts.values())), n_counters
            )
            for counts in sums
        ]

    strings_df = df.selectExpr(
        *(f"string({quoted(name)}) AS c{index}" for index, name in enumerate(columns))
    )
    counters = aggregate_batches(strings_df, count_batch, merge_counters) or []
    candidates = (
        (name, item) for name, items in zip(columns, counters) for item in items
    )
    return create_small_df(
        df.sparkSession, candidates, "column_name STRING, item STRING"
    )


def _prune_counters(items: pa.Array, counts: np.ndarray, n_counters: int) -> dict:
    """Decrement all counts equally so that at most ``n_counters`` stay positive, and drop the rest."""
    decremented = counts - (
        np.sort(counts)[-n_counters - 1] if len(counts) > n_counters else 0
    )
    return dict(
        zip(
            items.filter(decremented > 0).to_pylist(),
            decremented[decremented > 0].tolist(),
        )
    )


def frequent_items(
    df: DataFrame, columns: Sequence[str], support: Fraction
) -> DataFrame:
    """Return exactly the items with relative frequency of at least ``support``, with ``n_rows`` and ``share``.

    The first scan finds at most ``1 / support`` candidates per column and the second counts them.
    """

    def build_count_sql(column: str, item: str | None) -> str:
        literal = "CAST(NULL AS STRING)" if item is None else text_literal(item)
        typed_literal = (
            f"CAST({literal} AS {df.schema[column].dataType.simpleString()})"
        )
        return f"struct({text_literal(column)}, {literal}, count_if({quoted(column)} <=> {typed_literal}))"

    candidates = frequent_item_candidates(df, columns, float(support)).collect()
    counts_sql = f"array({', '.join(build_count_sql(column, item) for column, item in candidates)})"
    counts = df.selectExpr(
        f"CAST({counts_sql} AS ARRAY<STRUCT<column_name: STRING, item: STRING, n_rows: BIGINT>>) AS counts",
        "count(*) AS total",
    ).selectExpr("inline(counts)", "total")
    frequent_df = counts.filter(
        F.col("n_rows") * support.denominator >= F.col("total") * support.numerator
    )
    return frequent_df.selectExpr(
        "column_name", "item", "n_rows", "n_rows / total AS share"
    )


register_pickle_by_value(__name__)
