"""Check that reruns publish a new output version atomically without deleting existing files."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from fitloom.models.one_vs_rest import OneVsRestModel
from fitloom.sources.tables import (
    current_version,
    read_table,
    write_table,
    write_version,
)
from tests.support import rows


def test_rerun_publishes_new_version_and_preserves_existing_files(spark, tmp_path):
    first_version = write_table(spark.range(2), str(tmp_path), "numbers")
    (tmp_path / "numbers/notes.txt").write_text("a file of the user's")
    existing_files = set(tmp_path.rglob("*"))
    write_table(first_version.selectExpr("id + 10 AS id"), str(tmp_path), "numbers")
    assert rows(read_table(spark, str(tmp_path), "numbers")) == [(10,), (11,)]
    assert rows(first_version) == [(0,), (1,)] and existing_files < set(
        tmp_path.rglob("*")
    )


def test_failed_write_keeps_last_committed_version_current(spark, tmp_path):
    write_table(spark.range(1), str(tmp_path), "numbers")
    with pytest.raises(PySparkException):
        write_table(
            spark.range(1).selectExpr("1 DIV id AS id"), str(tmp_path), "numbers"
        )
    assert rows(read_table(spark, str(tmp_path), "numbers")) == [(0,)]
    write_table(spark.range(5, 6), str(tmp_path), "numbers")
    assert rows(read_table(spark, str(tmp_path), "numbers")) == [(5,)]


def test_versions_are_sorted_numerically(spark, tmp_path):
    assert current_version(spark, f"{tmp_path}/absent") is None
    for name in ("version=9", "version=10", "version=draft"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "_SUCCESS").touch()
    assert current_version(spark, str(tmp_path)) == f"{tmp_path}/version=10"


def test_large_weight_matrix_is_stored_losslessly_outside_metadata(spark, tmp_path):
    weights = np.random.default_rng(0).normal(size=(50_001, 3)).T
    path = write_version(
        spark,
        str(tmp_path),
        OneVsRestModel(["a", "b", "c"], "string", weights, np.ones(3)).save,
    )
    loaded = OneVsRestModel.load(path)
    assert np.array_equal(loaded.weights, weights) and loaded.intercepts.tolist() == [
        1,
        1,
        1,
    ]
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("*/metadata/part-*")) < 1_000
    )
