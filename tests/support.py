"""Shared test helpers."""

import hashlib
import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from fitloom.operators.splitting import HashSplit

SPARSE_SCHEMA = (
    "key INT, features STRUCT<size: INT, indices: ARRAY<INT>, values: ARRAY<DOUBLE>>"
)


def data_dir(scale_factor: str = "sf0.01") -> str:
    """Return the test data directory for the given scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``folder`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def sql_to_pandas(sql: str, folder: str) -> pd.DataFrame:
    """Return the result of ``run_sql`` as a pandas DataFrame."""
    return run_sql(sql, folder).to_pandas()


def read_stored_as_pandas(folder: Path) -> pd.DataFrame:
    """Read the latest version of a stored table into pandas without Spark."""
    return pd.read_parquet(
        max(folder.glob("version=*"), key=lambda path: int(path.name.partition("=")[2]))
    )


def to_pandas(df) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def rows(df, *columns: str) -> list[tuple]:
    """Collect a Spark DataFrame's rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (0, 0) if value is None else (1, value)


def _values_match(left, right) -> bool:
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right and type(left) is type(right)


def assert_table_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and comparing floats to nine significant digits."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_columns = sorted(
        actual.column_names, key=lambda name: "double" in str(actual[name].type)
    )
    sorted_tables = (
        sorted(zip(*(table[name].to_pylist() for name in sort_columns)), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_tables):
        assert _values_match(
            actual_row, expected_row
        ), f"{sort_columns}: {actual_row} != {expected_row}"


def compute_hash_buckets(keys, seed: int, n_buckets: int) -> np.ndarray:
    """Compute the hash bucket of each key without Spark."""
    return np.array(
        [
            int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) % n_buckets
            for key in keys
        ]
    )


def compute_train_mask(pdf: pd.DataFrame, split: HashSplit) -> np.ndarray:
    """Compute a boolean mask of the split's training rows without Spark."""
    return compute_hash_buckets(pdf[split.key], split.seed, 100) < split.train_percent


def accuracy(predictions: pd.DataFrame, label: str = "label") -> float:
    """Return the fraction of correct predictions."""
    return float((predictions[label] == predictions["prediction"]).mean())


def area_under_roc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return float((ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg))


def get_executed_plan(df) -> str:
    """Execute a DataFrame and return its final physical plan, excluding the initial AQE plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_bytes_read(spark) -> int:
    """Return the cumulative bytes read from files by a local Spark session."""
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


def create_sparse_features_df(spark, points: np.ndarray):
    """Create a DataFrame with a ``key`` and sparse ``features`` for each row of a matrix."""
    records = [
        (key, (len(row), row.nonzero()[0].tolist(), row[row != 0].tolist()))
        for key, row in enumerate(points)
    ]
    return spark.createDataFrame(records, SPARSE_SCHEMA)
