from collections.abc import Iterator
from contextlib import chdir

import pytest
from pyspark.sql import SparkSession

from fitloom.operators import joins
from fitloom.runner import run_job
from fitloom.session import build_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "3g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Mimic a cluster: a failed task is retried once, and tasks cannot import from the source directory.
    with chdir(tmp_path_factory.mktemp("executor")):
        session = build_session("fitloom tests", master="local[4,2]", settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of the small tables with nulls, edge-case values and a hot key injected."""
    return write_edge_case_tables(data_dir("sf0.001"), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory of empty input tables."""
    return write_empty_tables(data_dir("sf0.001"), tmp_path_factory.mktemp("empty"))


@pytest.fixture
def large_table_paths(spark, monkeypatch) -> Iterator[None]:
    """Force small inputs through the large-table code paths: many range partitions and no broadcast joins."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
