"""Fault-tolerant streaming sinks that write all available input to a Parquet table.

Each call processes the files that earlier calls with the same ``output_dir`` have not seen, and
then returns. Schedule it as often as the table should be refreshed.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fitloom.sources.tables import (
    list_completed_folders,
    create_marker,
    exists,
    table_path,
)

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Default to the RocksDB state store for streams started in the block, for state too large for the heap."""
    previous_settings = {
        name: spark.conf.get(name, None) for name in STATE_STORE_SETTINGS
    }
    for name, value in STATE_STORE_SETTINGS.items():
        spark.conf.set(name, previous_settings[name] or value)
    try:
        yield
    finally:
        for name in (
            name for name, value in previous_settings.items() if value is None
        ):
            spark.conf.unset(name)


def append_to_table(stream: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Append a stream's rows to the table ``name`` exactly once, and return the stored rows."""
    _run_until_caught_up(
        stream.writeStream.format("parquet").option(
            "path", table_path(output_dir, name)
        ),
        output_dir,
        name,
    )
    return _read_sink(stream.sparkSession, table_path(output_dir, name), stream.schema)


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read table with one current row per ``key``, where each micro-batch writes only its changed rows.

    Each batch has its own directory, which holds a full snapshot every ``batches_per_snapshot`` batches. A reader
    merges at most that many directories, never sees a partial write, and needs nothing before the latest snapshot.
    A small table can snapshot every batch, so that its latest directory is a plain Parquet table.
    """

    output_dir: str
    name: str
    key: str
    batches_per_snapshot: int = 16

    def keep_current(self, agg_df: DataFrame) -> DataFrame:
        """Upsert the changed rows of a streaming aggregation, and return the current rows."""
        _run_until_caught_up(
            agg_df.writeStream.outputMode("update").foreachBatch(self.append),
            self.output_dir,
            self.name,
        )
        return self.read(agg_df.sparkSession, agg_df.schema)

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to a new directory. A replayed batch has the same rows, so either copy is valid."""
        output_df = batch_df.withColumn("batch", F.lit(batch_id).cast("long"))
        if batch_id and batch_id % self.batches_per_snapshot == 0:
            existing_df = self.read(batch_df.sparkSession, batch_df.schema).withColumn(
                "batch", F.lit(batch_id - 1)
            )
            output_df = self._latest(output_df.unionByName(existing_df))
        batch_dir = f"{self.output_dir}/{self.name}/{batch_id:08}-{uuid.uuid4().hex}"
        output_df.write.parquet(batch_dir)
        # The cluster may be configured not to write Spark's own _SUCCESS marker.
        create_marker(batch_df.sparkSession, f"{batch_dir}/_SUCCESS")

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Return the latest row for each key."""
        path = f"{self.output_dir}/{self.name}"
        dir_by_batch = {
            int(name.partition("-")[0]): f"{path}/{name}"
            for name in list_completed_folders(spark, path)
        }
        if not dir_by_batch:
            return spark.createDataFrame([], schema)
        snapshot_id = max(dir_by_batch) - max(dir_by_batch) % self.batches_per_snapshot
        batch_dirs = [
            batch_dir
            for batch_id, batch_dir in dir_by_batch.items()
            if batch_id >= snapshot_id
        ]
        versions_df = spark.read.parquet(*batch_dirs)
        return (self._latest(versions_df) if len(batch_dirs) > 1 else versions_df).drop(
            "batch"
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*versions_df.columns), "batch")
        return (
            versions_df.groupBy(self.key).agg(latest_row.alias("row")).select("row.*")
        )


def _run_until_caught_up(writer: DataStreamWriter, output_dir: str, name: str) -> None:
    query = (
        writer.option("checkpointLocation", f"{output_dir}/checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _read_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)
