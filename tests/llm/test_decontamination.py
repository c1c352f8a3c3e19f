import random
import re

import numpy as np
import pytest

from fitloom.llm import decontamination
from fitloom.llm.decontamination import (
    BenchmarkNgramIndex,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from fitloom.llm.text_arrays import TokenizedTexts
from fitloom.runtime import materialize
from tests.llm.support import collect_by_doc_id, documents
from tests.support import get_executed_plan, rows

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def brute_force_contamination(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        n = min(ngram_size, len(item_words))
        ngrams = [
            item_words[i : i + n] for i in range(len(item_words) - n + 1) if item_words
        ]
        for start in (
            start for start in range(len(words)) if words[start : start + n] in ngrams
        ):
            matched_positions.update(range(start, start + n))
            matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        bool(matched_positions),
        sorted(matched_item_ids - {None}),
    )


@pytest.mark.parametrize("shard_bytes", [10**6, 400])
def test_contamination_matches_brute_force(spark, shard_bytes):
    rng = random.Random(4)

    def generate_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAbéÉ7") + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(n_words)
        )

    items = [(item_id, generate_text(rng.randint(3, 12))) for item_id in range(12)]
    items += [
        items[0],
        (40, items[1][1]),
        (None, generate_text(8)),
        (41, None),
        (42, "?!"),
    ]
    texts = [None, "", *(generate_text(rng.randint(1, 90)) for _ in range(200))]
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    annotated_df = find_contamination(
        documents(spark, texts), benchmark_df, window_words=4, shard_bytes=shard_bytes
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, 4))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        rows(annotated_df, "doc_id", "n_words", "n_hit", "contaminated", "item_ids")
        == expected
    )


def test_shards_materialize_only_matches(spark, monkeypatch, large_table_paths):
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(decontamination, "materialize", spy_materialize)
    items = [(n, f"question number {n}") for n in range(12)]
    texts = (
        [" and ".join(text for _, text in items)] * 120
        + [f"clean text {n}" for n in range(200)]
        + [None]
    )
    annotated_df = find_contamination(
        documents(spark, texts),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        shard_bytes=200,
    )
    assert (
        collect_by_doc_id(annotated_df, "item_ids")
        == [list(range(12))] * 120 + [[]] * 201
    )
    assert [df.count() for df in materialized_dfs] == [1, 1, 1]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts, "hashes", lambda self: np.zeros(len(self.starts), np.uint64)
    )
    matches = BenchmarkNgramIndex([1, 2], [b"red fox", b"grey owl"], 2)(
        [b"blue jay", b"a grey owl"]
    )
    assert matches == [(2, [], []), (3, [(1, 3, 2, 10)], [2])]


def test_removes_contaminated_spans_or_documents_without_shuffle(spark):
    benchmark_df = spark.createDataFrame(
        [(1, "what is the capital of peru")], ITEMS_SCHEMA
    )
    docs = documents(
        spark,
        [
            "😀 Quiz: What is the capital, of Peru? Lima.",
            "what is the capital",
            "of peru",
        ],
    )
    cleaned_texts = collect_by_doc_id(
        remove_contaminated_spans(docs, benchmark_df), "kept_text"
    )
    assert cleaned_texts == ["😀 Quiz: ? Lima.", "what is the capital", "of peru"]
    clean_df = drop_contaminated(docs, benchmark_df)
    assert rows(clean_df) == [(1, "what is the capital"), (2, "of peru")]
    assert (
        "Exchange" not in get_executed_plan(clean_df)
        and get_executed_plan(clean_df).count("ArrowEvalPython") == 1
    )


def test_empty_benchmark_produces_no_matches(spark):
    annotated_df = find_contamination(
        documents(spark, ["some words"]), spark.createDataFrame([], ITEMS_SCHEMA)
    )
    assert rows(annotated_df, "n_words", "n_hit", "item_ids") == [(2, 0, [])]
