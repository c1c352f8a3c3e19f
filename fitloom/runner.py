"""Run a catalog job by name: resolve its inputs, apply settings and write its outputs."""

import inspect
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from fitloom.catalog import CATALOG
from fitloom.operators.terms import english_stop_words
from fitloom.plans.results import JobResult
from fitloom.sources.raw_files import RAW_FORMATS, read_raw
from fitloom.sources.schemas import STREAM_SCHEMAS
from fitloom.sources.tables import (
    exists,
    locate_table,
    read_table,
    stream_table,
    table_path,
)


class UsageError(ValueError):
    """Raised when the given inputs or settings are invalid for the job."""


def job_inputs(name: str) -> list[str]:
    """Return the job's input names: ``spark``, ``data_dir``, ``output_dir``, ``<table>`` or ``<table>_stream``."""
    return inspect.getfullargspec(CATALOG[name]).args


def job_settings(name: str) -> dict[str, int | float]:
    """Return the job's numeric settings and their defaults."""
    return inspect.getfullargspec(CATALOG[name]).kwonlydefaults or {}


def run_job(
    spark: SparkSession,
    name: str,
    output_dir: str,
    *,
    data_dir: str | None = None,
    raw_files: Mapping[str, str] | None = None,
    settings: Mapping[str, object] | None = None,
) -> dict[str, DataFrame]:
    """Run the job ``name``, write its outputs under ``output_dir``, and return the written tables.

    An input table is read from raw text files if ``raw_files`` has a path for it, and otherwise from
    the Parquet tables in ``data_dir``. If neither is given, stop words default to MLlib's English list.
    """
    raw_files, job_kwargs = raw_files or {}, _parse_settings(name, settings or {})
    unread_tables = set(raw_files)

    def resolve_input(input_name: str) -> SparkSession | DataFrame | str | Callable:
        builtin_inputs = {
            "spark": spark,
            "output_dir": output_dir,
            "data_dir": resolve_input,
        }
        if input_name in builtin_inputs:
            return builtin_inputs[input_name]
        if input_name in raw_files:
            unread_tables.discard(input_name)
            return read_raw(spark, input_name, raw_files[input_name])
        if data_dir is not None:
            return _read_stored_input(spark, data_dir, input_name)
        if input_name == "stop_words":
            return english_stop_words(spark)
        raise UsageError(
            f"{name} needs --data"
            + (f" or --raw {input_name}=PATH" if input_name in RAW_FORMATS else "")
        )

    def reject_unused_raw_files(unused_tables: set[str]) -> None:
        if unused_tables:
            raise UsageError(
                f"{name} does not read raw files of {', '.join(sorted(unused_tables))}"
            )

    # A job that takes data_dir requests its tables at run time, so they are only known after the call.
    reject_unused_raw_files(
        unread_tables
        - set(RAW_FORMATS if "data_dir" in job_inputs(name) else job_inputs(name))
    )
    result = CATALOG[name](*map(resolve_input, job_inputs(name)), **job_kwargs)
    reject_unused_raw_files(unread_tables)
    return (result if isinstance(result, JobResult) else JobResult(result)).publish(
        output_dir
    )


def _read_stored_input(
    spark: SparkSession, data_dir: str, input_name: str
) -> DataFrame:
    table = input_name.removesuffix("_stream")
    path = (
        locate_table(spark, data_dir, table)
        if table == input_name
        else table_path(data_dir, table)
    )
    if not exists(spark, path):
        raise UsageError(f"there is no table at {path}")
    if table == input_name:
        return read_table(spark, data_dir, table)
    return stream_table(spark, data_dir, table, STREAM_SCHEMAS[table])


def _parse_settings(
    name: str, overrides: Mapping[str, object]
) -> dict[str, int | float]:
    """Convert each value to the type of the setting's default."""
    defaults, parsed = job_settings(name), {}
    for setting, value in overrides.items():
        if setting not in defaults:
            raise UsageError(
                f"{name} has no setting {setting!r}; it has {', '.join(defaults) or 'none'}"
            )
        expected_type = type(defaults[setting])
        try:
            parsed[setting] = expected_type(value)
        except ValueError as error:
            raise UsageError(
                f"{setting} must be of type {expected_type.__name__}, not {value!r}"
            ) from error
    return parsed
