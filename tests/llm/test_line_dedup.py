import random
import re

import pyarrow.parquet as pq
import pytest

from fitloom.llm.line_dedup import (
    LineIndex,
    drop_repeated_lines,
    hash_lines,
    remove_lines,
)
from tests.llm.support import DOCUMENTS_SCHEMA, documents
from tests.support import get_executed_plan, rows

RESULT_COLUMNS = ("doc_id", "n_lines", "n_dropped", "kept_text")


def brute_force_line_dedup(texts: list[str | None]) -> list[tuple]:
    first_doc_by_key, cleaned_rows = {}, []
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        keys = [line.encode().lower().strip(b" \t\n\v\f\r").decode() for line in lines]
        kept_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id
        ]
        cleaned_rows.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return cleaned_rows


def repetitive_texts() -> list[str | None]:
    rng = random.Random(12)
    line_pool = [
        "",
        "ééééééééé",
        "éééééééééé",
        "ÉÉÉÉÉÉÉÉÉÉ",
        "a common footer",
        *(f"Line number {n}" for n in range(150)),
    ]
    formatters = (str, str, str.upper, " {}\r".format, "\xa0{}".format)
    lines = [
        rng.choice(formatters)(line)
        for line in rng.choices(line_pool, [9] * 5 + [1] * 150, k=900)
    ]
    return [
        None,
        "",
        "\n",
        *("\n".join(lines[start : start + 6]) for start in range(0, 900, 6)),
    ]


@pytest.mark.parametrize("n_batches", [1, 4])
def test_keeps_each_line_in_first_document_regardless_of_batching(spark, n_batches):
    texts = repetitive_texts()
    assert rows(
        drop_repeated_lines(documents(spark, texts), n_batches=n_batches),
        *RESULT_COLUMNS,
    ) == brute_force_line_dedup(texts)


def test_index_persists_across_batches_and_compacts_full_levels(spark, tmp_path):
    texts = repetitive_texts()
    cleaned_rows = []
    levels = []
    for start in range(0, len(texts), 32):
        batch_df = documents(spark, texts).filter(
            f"doc_id BETWEEN {start} AND {start + 31}"
        )
        index, duplicates_df = LineIndex.open(
            spark, str(tmp_path), n_buckets=2, runs_per_level=2
        ).add(hash_lines(batch_df))
        cleaned_rows += rows(remove_lines(batch_df, duplicates_df), *RESULT_COLUMNS)
        index.commit()
        levels.append([run.level for run in index.runs])
    assert cleaned_rows == brute_force_line_dedup(texts)
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]
    first_bucket, second_bucket = (tmp_path / index.runs[0].name).glob("*.parquet")
    for path in (first_bucket, second_bucket):
        assert (hashes := pq.read_table(path)["line"].to_pylist()) == sorted(
            set(hashes)
        )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_uncommitted_batch_can_be_retried(spark, tmp_path):
    lines_df = hash_lines(documents(spark, ["the only line there is"]))
    for _ in range(2):
        assert LineIndex.open(spark, str(tmp_path)).add(lines_df)[1].count() == 0


def test_index_runs_are_merged_without_shuffle(spark, tmp_path):
    index, _ = LineIndex.open(spark, str(tmp_path)).add(
        hash_lines(documents(spark, repetitive_texts()))
    )
    (run,) = index.runs
    plan = get_executed_plan(
        index._read(run).join(index._read(run).hint("merge"), "line", "left_anti")
    )
    assert "SortMergeJoin" in plan and not re.search("Exchange|Shuffle", plan)


def test_treats_rows_with_same_id_as_one_document_and_skips_null_ids(
    spark, large_table_paths
):
    line = "a shared line"
    records = [
        (None, line),
        (1, line),
        (1, f"x\n{line}"),
        (2, f"{line}\ny"),
        (2, f"z\n{line}"),
        (2, f"z\n{line}"),
    ]
    deduplicated_df = drop_repeated_lines(
        spark.createDataFrame(records, DOCUMENTS_SCHEMA)
    )
    assert rows(deduplicated_df, "doc_id", "kept_text") == [
        *records[:3],
        (2, "y"),
        (2, "z"),
        (2, "z"),
    ]


def test_bucket_count_is_capped_at_spark_max_buckets(spark, monkeypatch):
    monkeypatch.setattr("fitloom.llm.line_dedup.LINES_PER_BUCKET", 1)
    docs = spark.range(6).selectExpr("id AS doc_id", "'a line that all share' AS text")
    spark.conf.set("spark.sql.sources.bucketing.maxBuckets", "2")
    try:
        assert (
            rows(drop_repeated_lines(docs, n_batches=2), "n_dropped")
            == [(0,)] + [(1,)] * 5
        )
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.maxBuckets")
