"""Tests for profiling, classification and tuning on user-specified columns."""

import numpy as np
import pandas as pd
import pytest

from fitloom import cli
from fitloom.plans.any_table import profile_job
from fitloom.sources.delimited import read_with_inferred_types
from tests.support import data_dir, get_executed_plan, rows, read_stored_as_pandas


def read_table_with_inf_as_nan(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet").replace(
        [np.inf, -np.inf], np.nan
    )


def test_profile_and_reports_do_not_rescan_file_with_numeric_columns(spark, tmp_path):
    # Synthetic data with duplicate records, empty values and missing fields.
    (tmp_path / "sales.csv").write_text(
        'weight,kind\n1.5,"a\nb"\n1.5,"a\nb"\nNA,""\n,c\n3\n'
    )
    result = profile_job(read_with_inferred_types(spark, str(tmp_path)), ["kind"])
    quality_df = result.report("fitness")
    summary = rows(
        result.table,
        "column_name",
        "n_values",
        "n_missing",
        "n_distinct",
        "mean",
        "min_text",
    )
    assert summary == [("kind", 3, 2, 2, None, "a\nb"), ("weight", 3, 2, 2, 2.0, None)]
    assert rows(quality_df, "n_rows", "n_incomplete") == [(5, 3)]
    assert rows(result.report("category_frequencies"), "category", "n_rows") == [
        (None, 2),
        ("a\nb", 2),
        ("c", 1),
    ]
    assert "FileScan" not in get_executed_plan(result.table) + get_executed_plan(
        quality_df
    )


@pytest.mark.parametrize(("line", "is_quoted"), [("a,b", True), ("1,b", False)])
def test_string_only_and_unquoted_files_are_profiled_without_materializing(
    spark, tmp_path, line, is_quoted
):
    (tmp_path / "notes.txt").write_text(line)
    df = read_with_inferred_types(
        spark, str(tmp_path), names=["tag", "note"], is_quoted=is_quoted
    )
    assert get_executed_plan(profile_job(df).table).count("FileScan") == 1


@pytest.mark.usefixtures("spark")
def test_cli_profiles_and_classifies_user_supplied_file(tmp_path):
    lines = [
        f"{key};{'NA' if key % 10 == 0 else key % 2 * 5 + 0.5};{'ab'[key % 2]}"
        for key in range(60)
    ]
    (tmp_path / "own.txt").write_text("\n".join(lines))
    args = [
        f"{tmp_path}/own.txt",
        "--delimiter",
        ";",
        "--columns",
        "id",
        "size",
        "kind",
        "--output",
        str(tmp_path),
    ]
    cli.main(["profile", *args, "--categories", "kind"])
    profile = read_stored_as_pandas(tmp_path / "result").set_index("column_name")
    assert profile.loc["size", ["is_numeric", "n_missing", "max_value"]].tolist() == [
        True,
        6,
        5.5,
    ]
    assert read_stored_as_pandas(
        tmp_path / "reports/category_frequencies"
    ).n_rows.tolist() == [30, 30]

    cli.main(["classify", *args, "--key", "id", "--label", "kind", "--numeric", "size"])
    predictions = read_stored_as_pandas(tmp_path / "scored_rows").query(
        "status == 'ok'"
    )
    assert len(predictions) > 10 and (predictions.label == predictions.prediction).all()
