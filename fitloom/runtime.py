"""Checkpointing, caching, partitioning and concurrency helpers."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Key = TypeVar("Key")
Value = TypeVar("Value")

# Minimum rows per task in an iterative fit. Below this, task launch overhead outweighs the work.
MIN_ROWS_PER_TASK = 1_000
# A task holds its whole cached partition in memory, at up to about 1 kB per row of vectors or random forest samples.
MAX_ROWS_PER_TASK = 250_000
CONCURRENT_FITS = 8
WAITING_TASKS_PER_CORE = 4


def shared_dir(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    A single-machine session without that setting gets a temporary folder until it exits. A cluster must name one.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="fitloom-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory, for a job that has no output directory."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, so that it survives executor loss."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block; lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def partition_count(df: DataFrame) -> int:
    """Return the number of partitions. This runs any shuffle in ``df``, whose output only ``df`` itself can reuse."""
    return df.rdd.getNumPartitions()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores ahead of expensive per-row work.

    A scan that already has a partition per core is returned unchanged, so a large input is never shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.isStreaming or partition_count(df) >= n_cores
        else df.repartition(n_cores)
    )


def task_count(n_rows: int, n_cores: int, n_fits: int = 1) -> int:
    """Return the number of tasks for each pass of an iterative fit, within the rows-per-task limits.

    Cores are split evenly among ``n_fits`` concurrent fits. If a fit has too many rows for its cores, they are spread
    evenly over all cores, because tasks run where their rows are cached and the busiest executor is the bottleneck.
    """
    cores_per_fit = math.ceil(n_cores / n_fits)
    if n_rows > cores_per_fit * MAX_ROWS_PER_TASK:
        return n_cores * math.ceil(n_rows / (n_cores * MAX_ROWS_PER_TASK))
    return max(min(cores_per_fit, math.ceil(n_rows / MIN_ROWS_PER_TASK)), 1)


def partition_for_fits(
    df: DataFrame,
    n_rows: int,
    *,
    order_by: str | None = None,
    n_fits: int = 1,
    n_partitions: int = 0,
) -> DataFrame:
    """Partition a materialised table so ``n_fits`` concurrent fits use all cores, avoiding a shuffle if it is large.

    ``order_by`` names a unique key. If given, rows are repartitioned and sorted by it, which makes estimators that
    draw random numbers per partition reproducible regardless of the source file layout. Set ``n_partitions`` to make
    them reproducible across cluster sizes too.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_partitions or task_count(n_rows, n_cores, n_fits)
    if order_by:
        return df.repartition(n_tasks, order_by).sortWithinPartitions(order_by)
    needs_repartition = n_tasks > 1 and partition_count(df) <= max(n_cores, n_tasks - 1)
    return df.repartition(n_tasks) if needs_repartition else df.coalesce(n_tasks)


@contextmanager
def training_rows(
    df: DataFrame, **partition_options
) -> Iterator[tuple[DataFrame, int]]:
    """Checkpoint, partition and cache the input of an iterative fit, and yield it with its row count.

    The cache is backed by a checkpoint, so losing an executor during a fit costs a file read rather
    than recomputing the lineage. ``partition_options`` are passed to ``partition_for_fits``.
    """
    checkpointed_df = materialize(df)
    n_rows = checkpointed_df.count()
    with cached(
        partition_for_fits(checkpointed_df, n_rows, **partition_options)
    ) as cached_df:
        yield cached_df, n_rows


def fit_parallelism(df: DataFrame) -> int:
    """Return how many concurrent fits on ``df`` saturate the cores. Each caches a copy, so more only cost memory."""
    target_tasks = (
        WAITING_TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    return min(
        max(math.ceil(target_tasks / max(partition_count(df), 1)), 2), CONCURRENT_FITS
    )


def run_concurrently(
    spark: SparkSession,
    steps: Mapping[Key, Callable[[], Value]],
    max_workers: int = CONCURRENT_FITS,
) -> dict[Key, Value]:
    """Run independent steps in a thread pool, so that one step's Spark jobs use the cores another leaves idle."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(step))
            for key, step in steps.items()
        }
        return {key: future.result() for key, future in futures.items()}


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame with the given DDL schema from a few tuples, such as a model's coefficients."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
