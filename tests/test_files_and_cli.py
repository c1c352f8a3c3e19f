import random

import pyarrow.parquet as pq
import pytest

from fitloom import cli
from fitloom.catalog import CATALOG
from fitloom.plans import posts
from fitloom.plans.flights_sql import LABEL_OVERLAP
from fitloom.plans.flowers_sql import TYPED_LINES
from fitloom.plans.messages_sql import NAIVE_BAYES_LOG_ODDS, STRATIFIED_SPLIT
from fitloom.plans.outlets_sql import IMPUTED_SALES
from fitloom.runner import job_inputs
from fitloom.sources.delimited import (
    read_delimited,
    read_with_inferred_types,
    write_delimited,
)
from fitloom.sources.raw_files import RAW_FORMATS, read_raw
from fitloom.sources.schemas import FORUM_POSTS_SCHEMA
from tests.support import (
    assert_table_equal,
    get_bytes_read,
    data_dir,
    rows,
    read_stored_as_pandas,
)

SMALL_SCALE_FACTOR = "sf0.001"
CHURN_TRAIN_PREDICATE = (
    "CAST('0x' || md5('99999999999999999:' || row_id)[:8] AS BIGINT) % 100 < 70"
)
WINE_UNPIVOT_SQL = "UNPIVOT wine_samples ON COLUMNS(* EXCLUDE sample_id)"


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Build synthetic strings from characters that commonly break CSV parsing.
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "\x00",
        "﻿",
        "é",
        "a",
        "\\N",
    ]
    rng = random.Random(0)
    texts = [
        None,
        "",
        "post",
        *("".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(2_000)),
    ]
    df = spark.createDataFrame(
        [(key, text, rng.choice(texts)) for key, text in enumerate(texts)],
        FORUM_POSTS_SCHEMA,
    )
    write_delimited(df, f"{tmp_path}/posts", header=True)
    assert rows(posts.read_post_files(spark, f"{tmp_path}/posts")) == rows(df)


def test_csv_round_trip_preserves_numeric_strings(spark, tmp_path):
    df = spark.createDataFrame([(1, "007", "true")], FORUM_POSTS_SCHEMA)
    write_delimited(df, f"{tmp_path}/posts", header=True)
    assert rows(posts.read_post_files(spark, f"{tmp_path}/posts")) == [
        (1, "007", "true")
    ]


@pytest.mark.parametrize("is_quoted", [True, False])
def test_schema_inference_skips_full_scan_of_string_only_file(
    spark, tmp_path, is_quoted
):
    path = tmp_path / "notes.csv"
    path.write_text("NA,1\n" + f"a,{'b' * 100}\n" * 100_000)
    bytes_before = get_bytes_read(spark)
    df = read_with_inferred_types(
        spark, str(path), names=["tag", "note"], is_quoted=is_quoted
    )
    assert get_bytes_read(spark) - bytes_before < path.stat().st_size / 2
    assert (
        df.dtypes == [("tag", "string"), ("note", "string")] and df.count() == 100_001
    )


@pytest.mark.parametrize("is_quoted", [True, False])
def test_schema_inference_includes_last_record(spark, tmp_path, is_quoted):
    expected_types = dict(
        zip(
            "abcdefg",
            ["bigint", "double", "string", "bigint", "string", "string", "string"],
        )
    )
    (tmp_path / "late.csv").write_text("1,1,1,NA,,NA,x\n" * 5_000 + "2,2.5,2 ,2,x,,2\n")
    df = read_with_inferred_types(
        spark, str(tmp_path), names=list(expected_types), is_quoted=is_quoted
    )
    assert dict(df.dtypes) == expected_types
    assert rows(df) == [(1, 1.0, "1", None, None, None, "x")] * 5_000 + [
        (2, 2.5, "2 ", 2, "x", None, "2")
    ]


@pytest.mark.parametrize(
    ("records", "types", "expected"),
    # Synthetic malformed records.
    [
        ("", ["string", "string"], []),
        ('NA,""\n,\n', ["string", "string"], [(None, None)] * 2),
        (
            "1\n1\n\n,x,surplus\n",
            ["bigint", "string"],
            [(None, "x"), (1, None), (1, None)],
        ),
        ('1e3,"1\n"\n', ["double", "string"], [(1000.0, "1\n")]),
    ],
)
def test_schema_inference_handles_empty_duplicate_and_ragged_records(
    spark, tmp_path, records, types, expected
):
    (tmp_path / "odd.csv").write_text(f"a.b,odd name\n{records}")
    df = read_with_inferred_types(spark, str(tmp_path))
    assert df.dtypes == list(zip(["a.b", "odd name"], types)) and rows(df) == expected


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    lines = [f'ham\t"line {i}' if i % 7 else "" for i in range(300)]
    for filename, file_lines in (("a.txt", lines[:40]), ("b.txt", lines[40:])):
        (tmp_path / filename).write_text("\n".join(file_lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        assert rows(read_raw(spark, "sms_lines", str(tmp_path))) == list(
            enumerate(lines, start=1)
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    ("name", "separator", "header", "numbered"),
    [
        ("wine_samples", ";", False, True),
        ("pen_strokes", ",", False, True),
        ("forum_posts", ",", True, True),
        ("outlet_sales", ",", True, True),
        ("churn_accounts", ",", True, False),
        ("house_sales", ",", True, False),
        ("flights", ",", True, False),
    ],
)
def test_read_raw_matches_parquet_table(
    spark, tmp_path, name, separator, header, numbered
):
    table = pq.read_table(f"{data_dir(SMALL_SCALE_FACTOR)}/{name}.parquet")
    records = [list(record.values()) for record in table.to_pylist()]

    def format_field(value) -> str:
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value).replace("nan", "NaN")

    lines = [table.column_names] * header + records
    text = "".join(
        separator.join(map(format_field, line[numbered:])) + "\n" for line in lines
    )
    (tmp_path / "delivery.csv").write_text(text, newline="")
    expected = (
        table.set_column(0, table.field(0), [range(1, len(records) + 1)])
        if numbered
        else table
    )
    assert_table_equal(
        read_raw(spark, name, str(tmp_path / "delivery.csv")).toArrow(), expected
    )


def test_unrecognized_header_columns_are_mapped_by_position(spark, tmp_path):
    path = tmp_path / "posts.csv"
    path.write_text("Body,Topic\nfirst,a\nsecond,b\n")
    assert rows(read_raw(spark, "forum_posts", str(path))) == [
        (1, "first", "a"),
        (2, "second", "b"),
    ]
    path.write_text("Tags,Post_Id,Post\na,7,first\n")
    assert rows(read_raw(spark, "forum_posts", str(path))) == [(7, "first", "a")]
    path.write_text("tags,body\na,first\n")
    assert rows(read_raw(spark, "forum_posts", str(path))) == [(1, "first", "a")]
    path.write_text("post_id,body\n7,first\n")
    with pytest.raises(ValueError, match="leave no place"):
        read_raw(spark, "forum_posts", str(path))
    path.write_text("Body\nfirst\n")
    with pytest.raises(ValueError, match="do not fit"):
        read_raw(spark, "forum_posts", str(path))


def test_headerless_file_uses_given_column_names(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("1 Ara\n2 Bel 70\n")
    df = read_delimited(
        spark, str(tmp_path), names=["counter", "place", "years"], separator=" "
    )
    assert rows(df, "counter", "place", "years") == [
        ("1", "Ara", None),
        ("2", "Bel", "70"),
    ]


@pytest.mark.usefixtures("spark")
def test_cli_runs_job_on_raw_file(tmp_path, capsys):
    (tmp_path / "life.txt").write_text(
        "1 Ara 60.5 2001 North\n2 Bel NA 2001 North\n3 Cor 70 2002 South\n"
    )
    output = tmp_path / "out"
    cli.main(
        [
            "run",
            "life_expectancy_quantiles",
            "--raw",
            f"life_lines={tmp_path}/life.txt",
            "--output",
            str(output),
        ]
    )
    assert read_stored_as_pandas(output / "result").set_index("percent").loc[
        50
    ].tolist() == [60.5, 70.0, 2]
    assert capsys.readouterr().out.split("\n")[:2] == [
        "stored result",
        "stored summary",
    ]


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["wine_elastic_net"], "needs --data or --raw wine_samples=PATH"),
        (
            ["wine_elastic_net", "--raw", "flights=x"],
            "does not read raw files of flights",
        ),
        (
            ["wine_elastic_net", "--data", "nowhere"],
            "no table at nowhere/wine_samples.parquet",
        ),
        (
            ["random_columns_report", "--set", "rows=5"],
            "has no setting 'rows'; it has n_rows",
        ),
        (
            ["random_columns_report", "--set", "n_rows=many"],
            "n_rows must be of type int",
        ),
        (
            ["random_columns_report", "--set", "n_rows"],
            "expected a name, '=' and a value",
        ),
    ],
)
def test_cli_reports_missing_or_invalid_arguments(
    tmp_path, capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments, "--output", str(tmp_path)])
    assert complaint in capsys.readouterr().err


def test_all_jobs_have_descriptions_and_known_inputs(capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(CATALOG)
    known_inputs = {"spark", "data_dir", "output_dir", *RAW_FORMATS}
    for job in CATALOG:
        assert {
            name.removesuffix("_stream") for name in job_inputs(job)
        } <= known_inputs


@pytest.mark.usefixtures("spark")
def test_cli_profiles_ingested_file(tmp_path):
    (tmp_path / "sales.csv").write_text(
        "Item_Weight,Outlet_Size\n1.5,High\n,High\n2.5,\n"
    )
    cli.main(
        [
            "ingest",
            "outlet_sales",
            f"{tmp_path}/sales.csv",
            "--output",
            f"{tmp_path}/tables",
        ]
    )
    cli.main(
        [
            "profile",
            f"{tmp_path}/tables/outlet_sales.parquet",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    summary = read_stored_as_pandas(tmp_path / "out/result").set_index("column_name")
    assert summary.n_missing.to_dict() == {
        "row_id": 0,
        "item_weight": 1,
        "outlet_size": 1,
    }
    assert summary["mean"]["item_weight"] == 2.0
    assert read_stored_as_pandas(tmp_path / "out/reports/fitness").iloc[0].tolist() == [
        3,
        3,
        2,
        1,
    ]


@pytest.mark.usefixtures("spark")
def test_ingest_does_not_overwrite_existing_table(tmp_path, capsys):
    (tmp_path / "sms_lines.parquet").write_text("earlier rows")
    with pytest.raises(SystemExit):
        cli.main(
            ["ingest", "sms_lines", f"{tmp_path}/lines.txt", "--output", str(tmp_path)]
        )
    assert "already a table" in capsys.readouterr().err
    assert (tmp_path / "sms_lines.parquet").read_text() == "earlier rows"


@pytest.mark.usefixtures("spark")
def test_cli_passes_setting_to_job(tmp_path):
    cli.main(
        ["run", "random_columns_report", "--set", "n_rows=7", "--output", str(tmp_path)]
    )
    assert len(read_stored_as_pandas(tmp_path / "result")) == 7
