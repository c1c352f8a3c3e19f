"""DataFrame aggregation with NumPy, for statistics that are matrices rather than scalars."""

import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.runtime import partition_count

Partial = TypeVar("Partial")
Sliceable = TypeVar("Sliceable", pa.Array, pa.RecordBatch)

# Maximum number of partial results merged by a single task or by the driver.
FAN_IN = 64
PARTIALS_SCHEMA = "slot BIGINT, partial BINARY"


def register_pickle_by_value(*module_names: str) -> None:
    """Pickle these modules by value so their code ships with tasks and executors need only NumPy and Arrow."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])


def iter_slices(rows: Sliceable, max_rows: int) -> Iterator[Sliceable]:
    """Split an Arrow batch or array into non-empty, zero-copy slices of at most ``max_rows`` rows."""
    return (rows.slice(offset, max_rows) for offset in range(0, len(rows), max_rows))


def add_tuples(left: tuple, right: tuple) -> tuple:
    """Merge two tuples of partial sums by adding them element-wise."""
    return tuple(a + b for a, b in zip(left, right, strict=True))


def aggregate_batches(
    df: DataFrame,
    aggregate: Callable[[pa.RecordBatch], Partial],
    merge: Callable[[Partial, Partial], Partial] = add_tuples,
    *,
    max_rows: int = 10_000,
) -> Partial | None:
    """Aggregate ``df`` in Arrow batches of up to ``max_rows`` and merge the results. Return ``None`` if it is empty.

    Each task merges its batches into one partial result, made of scalars and arrays whose size is
    independent of the row count. Partial results are merged by tree aggregation, always in partition
    order, so a rerun on the same partitions gives the same floating-point sums.
    """

    def serialize_partial(slot: int, partial: Partial) -> dict:
        return {
            "slot": pa.array([slot], pa.int64()),
            "partial": pa.array([pickle.dumps(partial)], pa.binary()),
        }

    def merge_partials(partials: Iterable[tuple[int, bytes]]) -> Partial:
        return reduce(merge, (pickle.loads(partial) for _, partial in sorted(partials)))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            aggregate(chunk)
            for batch in batches
            for chunk in iter_slices(batch, max_rows)
        )
        if (first := next(partials, None)) is not None:
            yield pa.record_batch(
                serialize_partial(
                    TaskContext.get().partitionId(), reduce(merge, partials, first)
                )
            )

    def merge_group(group: pa.Table) -> pa.Table:
        slots = group["slot"].to_pylist()
        return pa.table(
            serialize_partial(
                slots[0] // FAN_IN,
                merge_partials(zip(slots, group["partial"].to_pylist())),
            )
        )

    partials_df = df.mapInArrow(aggregate_partition, PARTIALS_SCHEMA)
    n_partials = partition_count(partials_df)
    while n_partials > FAN_IN:
        groups = partials_df.withColumn("branch", F.expr(f"slot DIV {FAN_IN}")).groupBy(
            "branch"
        )
        partials_df = groups.applyInArrow(merge_group, PARTIALS_SCHEMA)
        n_partials = math.ceil(n_partials / FAN_IN)
    final_partials = partials_df.collect()
    return merge_partials(final_partials) if final_partials else None


register_pickle_by_value(__name__)
