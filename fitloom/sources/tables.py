"""Parquet table I/O. Inputs are files or directories named ``<name>.parquet``; outputs are ``<name>/version=<number>``.

Each write creates a new version, which supersedes the previous one once committed. Versions are never deleted, so a
failed run leaves the last successful output in use, and readers never see a partial write.
"""

import logging
import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

# Limit the micro-batch size so that a failure while processing a backlog does not lose all progress.
BYTES_PER_BATCH = 512 * 2**30
VERSION_PREFIX = "version="


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def locate_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of the table's latest committed version in ``data_dir``, falling back to ``table_path``."""
    return current_version(spark, f"{data_dir}/{name}") or table_path(data_dir, name)


def read_table(
    spark: SparkSession, data_dir: str | Callable[[str], DataFrame], name: str
) -> DataFrame:
    """Read an input or output table. ``data_dir`` is a directory or a callable that loads tables by name."""
    return (
        data_dir(name)
        if callable(data_dir)
        else spark.read.parquet(locate_table(spark, data_dir, name))
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a streaming DataFrame that also picks up new files added to its directory."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    # The streaming file source accepts a directory or a glob but not a single file, so pass the name as a glob.
    return (
        spark.readStream.schema(schema)
        .options(**rate_limit)
        .parquet(table_path(data_dir, f"{{{name}}}"))
    )


def write_table(
    df: DataFrame, output_dir: str, name: str, *, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as the current version of the table ``name`` and return a DataFrame that reads it back."""
    path = write_version(
        df.sparkSession,
        f"{output_dir}/{name}",
        partial(df.write.parquet, partitionBy=partition_by),
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_version(
    spark: SparkSession, folder: str, write_fn: Callable[[str], None]
) -> str:
    """Write the next version in ``folder`` using ``write_fn``, commit it, and return its path.

    Version numbers from incomplete writes are not reused. Concurrent writes to the same folder are not supported.
    """
    existing_versions = _parse_version_numbers(_list_children(spark, folder))
    path = f"{folder}/{VERSION_PREFIX}{max(existing_versions, default=0) + 1}"
    logger.info("Writing %s.", path)
    write_fn(path)
    create_marker(spark, f"{path}/_SUCCESS")
    return path


def current_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed version of a table or model, or ``None`` if there is none."""
    versions_desc = sorted(
        _parse_version_numbers(_list_children(spark, folder)), reverse=True
    )
    paths = (f"{folder}/{VERSION_PREFIX}{version}" for version in versions_desc)
    return next((path for path in paths if exists(spark, f"{path}/_SUCCESS")), None)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path`` on any file system that Spark supports."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_completed_folders(spark: SparkSession, parent_dir: str) -> list[str]:
    """Return the names of the subdirectories of ``parent_dir`` that contain a ``_SUCCESS`` marker."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{parent_dir}/*/_SUCCESS")
    return [
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(pattern)
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves consistently on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to record that a multi-file write has completed."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def _list_children(spark: SparkSession, folder: str) -> list[str]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return [entry.getPath().getName() for entry in entries]


def _parse_version_numbers(names: list[str]) -> list[int]:
    return [
        int(match[1])
        for name in names
        if (match := re.fullmatch(f"{VERSION_PREFIX}([0-9]+)", name))
    ]


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
