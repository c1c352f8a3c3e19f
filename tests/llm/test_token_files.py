import os
import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from fitloom.llm.addressable_codes import encode, take
from fitloom.llm.queries import token_file_report
from fitloom.llm.token_files import TokenFile, read_tokens, lookup_tokens, write_tokens
from fitloom.llm.tokenizing import TextEncoder, read_tokenizer
from tests.llm.support import DOCUMENTS_SCHEMA, documents, generate_prose
from tests.support import data_dir, rows, run_sql

TEXT_FRAGMENTS = (
    "It's",
    *".,'s \n\x0b\x1c\xa0e\u0301",
    "ΟΔΟΣ",
    "~",
    "12",
    "😀",
    "<|endoftext|>",
    "İ",
)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def reference_token_ids(texts, name: str = "word_bpe_49k.json") -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("n_numbers", [1, 511, 512, 513, 70_000])
@pytest.mark.parametrize("largest", [0, 49_407, 2**32 - 1])
def test_addressable_codes_support_random_access_and_range_reads(n_numbers, largest):
    rng = np.random.default_rng(13)
    values = (largest >> rng.integers(0, 33, n_numbers)).astype(np.uint32)
    levels = encode(values)
    random_indices = rng.permutation(n_numbers)
    assert np.array_equal(take(levels, random_indices), values[random_indices])
    range_indices = np.arange(n_numbers // 3, n_numbers)
    assert np.array_equal(
        take(levels, range_indices, consecutive=True), values[range_indices]
    )


def test_small_values_are_encoded_compactly():
    values = np.where(np.arange(100_000) % 50, 9, 40_000).astype(np.uint32)
    levels = encode(values)
    assert [level.width for level in levels] == [4, 12]
    assert sum(
        8 * array.nbytes for _, *arrays in levels for array in arrays
    ) < 5.5 * len(values)


@pytest.mark.parametrize(
    ("name", "by_words"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
@pytest.mark.parametrize("slot_bits", [4, 22])
def test_encoder_matches_reference_tokenizer(monkeypatch, name, by_words, slot_bits):
    monkeypatch.setattr("fitloom.llm.tokenizing.SLOT_BITS", slot_bits)
    monkeypatch.setattr("fitloom.llm.tokenizing.MAX_KNOWN_IDS", 2**slot_bits)
    rng = random.Random(14)
    encoder = TextEncoder(read_tokenizer(tokenizer_file(name)))
    assert encoder.goes_by_words == by_words
    for fragments in (
        TEXT_FRAGMENTS,
        [fragment for fragment in TEXT_FRAGMENTS if fragment != "~"],
    ):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(1_000)
        ]
        encoded = encoder(list(map(str.encode, texts)))
        assert [
            np.frombuffer(ids, "<u4").tolist() for ids in encoded
        ] == reference_token_ids(texts, name)


def test_token_files_are_ordered_by_doc_id_and_support_random_access(spark, tmp_path):
    rng = random.Random(15)
    output_dir = str(tmp_path / "with space")
    records = [
        (-3, None),
        (0, ""),
        *[(1, "twice")] * 2,
        *((7 * n + 2, generate_prose(rng, n % 9)) for n in range(80)),
    ]
    records.append((None, "last"))
    index_df = write_tokens(
        spark.createDataFrame(rng.sample(records, len(records)), DOCUMENTS_SCHEMA),
        output_dir,
        tokens_per_file=500,
    )
    assert index_df.count() > 8

    token_ids = [
        [*doc_tokens, 2]
        for doc_tokens in reference_token_ids(text for _, text in records)
    ]
    actual = read_tokens(spark, output_dir).orderBy("start").collect()
    expected = zip(
        (doc_id for doc_id, _ in records),
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        token_ids,
    )
    assert [
        (*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == list(expected)

    stream = [token for doc_tokens in token_ids for token in doc_tokens]
    assert rows(
        lookup_tokens(spark.range(-2, len(stream) + 2).toDF("position"), output_dir)
    ) == list(enumerate(stream))


def test_reads_only_indexed_and_complete_files(spark, tmp_path):
    docs = documents(spark, ["a few words"])
    write_tokens(docs, str(tmp_path))
    (path,) = tmp_path.rglob("*.dac")
    # Simulate the truncated orphan file a task leaves when its executor is lost mid-write.
    (orphan_path := tmp_path / "tokens-000000-0000-lost.dac").write_bytes(
        path.read_bytes()[:-16]
    )
    assert read_tokens(spark, str(tmp_path)).count() == 1
    with pytest.raises(ValueError, match="header promises"):
        TokenFile.open(str(orphan_path))
    with pytest.raises(IndexError):
        TokenFile.open(str(path)).tokens([4])
    with pytest.raises(FileExistsError):
        write_tokens(docs, str(tmp_path))


def test_report_includes_checksum_for_every_document(spark):
    columns = run_sql(
        "SELECT doc_id, text FROM documents ORDER BY 1", data_dir("sf0.001")
    ).to_pydict()
    token_ids = [
        np.array([*doc_tokens, 2], "<u4")
        for doc_tokens in reference_token_ids(columns["text"])
    ]
    expected = zip(
        columns["doc_id"],
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert rows(token_file_report(spark, data_dir("sf0.001"))) == list(expected)


def test_output_with_uncommitted_index_is_rewritten_into_subdirectories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("fitloom.llm.token_files.TASKS_PER_SUBFOLDER", 2)
    (tmp_path / "index" / "version=1" / "_temporary").mkdir(parents=True)
    write_tokens(
        spark.range(40).selectExpr("id AS doc_id", "'' AS text"), str(tmp_path)
    )
    assert rows(read_tokens(spark, str(tmp_path)), "doc_id", "start") == [
        (n, n) for n in range(40)
    ]
    assert {file.parent.name for file in tmp_path.rglob("*.dac")} == {
        "part-0000",
        "part-0001",
    }
