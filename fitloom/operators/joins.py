"""Skew-tolerant lookup joins using broadcasting or key salting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fitloom.functions.sql import quoted
from fitloom.runtime import materialize

BROADCAST_BYTES = 32 * 2**20
ENTRY_OVERHEAD_BYTES = 64

# Each key gets one salt bucket per this many rows.
ROWS_PER_SALT = 250_000
# Only the N most frequent keys are salted, at 16 bytes each. Any other key has under 1/N of the rows.
MAX_SALTED_KEYS = 100_000


def estimate_lookup_bytes(*columns: str) -> Column:
    """Return an aggregate estimating the in-memory size of a lookup table of ``columns`` plus a few numeric fields."""
    sizes = (
        F.coalesce(F.octet_length(F.col(quoted(name)).cast("string")), F.lit(0))
        for name in columns
    )
    return F.coalesce(F.sum(sum(sizes, F.lit(ENTRY_OVERHEAD_BYTES))), F.lit(0))


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    table_bytes: int | None = None,
) -> DataFrame:
    """Inner or left join ``rows`` to a materialized lookup ``table`` that has one row per ``key``.

    The table size is estimated unless ``table_bytes`` is given. A small table is broadcast to avoid
    shuffling ``rows``. A large one uses a sort-merge join, with hot keys salted so that each is
    spread across multiple tasks.
    """
    if table_bytes is None:
        non_numeric_cols = [
            field.name
            for field in table.schema
            if not isinstance(field.dataType, NumericType)
        ]
        table_bytes = table.agg(estimate_lookup_bytes(*non_numeric_cols)).first()[0]
    if table_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(table), key, how)

    hot_keys = F.broadcast(_find_hot_keys(rows, key))

    def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = df.withColumn("_hash", F.xxhash64(key)).join(
            hot_keys, "_hash", "left"
        )
        return (
            joined_df.fillna(1, "_salts")
            .withColumn("_salt", F.expr(salt_sql))
            .drop("_hash", "_salts")
        )

    # Salt by source partition ID: it is stable across task retries and also spreads duplicate rows.
    salted_rows = with_salt(rows, "spark_partition_id() % _salts")
    cast_table = table.withColumn(key, F.col(key).try_cast(rows.schema[key].dataType))
    salted_table = with_salt(cast_table, "explode(sequence(0, _salts - 1))")
    return salted_rows.join(salted_table.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the ``_hash`` and salt count (``_salts``) of each key, including null, too frequent for one task."""
    counts = rows.groupBy(F.xxhash64(key).alias("_hash")).agg(
        F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts")
    )
    return materialize(
        counts.filter("_salts > 1").orderBy(F.desc("_salts")).limit(MAX_SALTED_KEYS)
    )
