import random

import numpy as np
import pytest

from fitloom.llm.fingerprints import Syncmers, add_fingerprints, compare_texts
from fitloom.llm.text_arrays import FIRST_MIXER, GOLDEN_GAMMA
from tests.llm.support import collect_by_doc_id, documents, generate_prose


def inner_hash(smer: str) -> int:
    return (
        sum(
            ord(character) * GOLDEN_GAMMA**power
            for power, character in enumerate(smer[::-1])
        )
        * FIRST_MIXER
        % 2**64
    )


@pytest.mark.parametrize(("k", "s"), [(16, 5), (9, 2), (4, 3)])
def test_anchors_are_kmers_with_minimal_smer_at_either_end(k, s):
    text = generate_prose(random.Random(5), 20) + "😀" + "a" * 40
    smer_hashes = [inner_hash(text[i : i + s]) for i in range(len(text) - s + 1)]
    windows = (smer_hashes[i : i + k - s + 1] for i in range(len(text) - k + 1))
    positions = Syncmers(k, s).anchors(text.encode()).positions
    assert positions.tolist() == [
        i for i, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ]
    assert np.diff(positions).max() <= k - s


def test_passage_anchors_are_context_independent():
    rng = random.Random(6)
    prefix, passage, suffix = (generate_prose(rng, 5) for _ in range(3))
    isolated, embedded = (
        Syncmers().anchors(text.encode())
        for text in (passage, prefix + passage + suffix)
    )
    assert set(zip(isolated.positions + len(prefix), isolated.hashes)) <= set(
        zip(embedded.positions, embedded.hashes)
    )


def test_fingerprints_are_equal_iff_texts_are_equal(spark):
    long_text = generate_prose(random.Random(7), 3_000)
    texts = [
        long_text,
        long_text,
        long_text + " and a different ending to it",
        None,
        "",
        "ab",
        "ac",
    ]
    fingerprints = collect_by_doc_id(
        add_fingerprints(documents(spark, texts)), "fingerprint"
    )
    assert list(map(fingerprints.index, fingerprints)) == [0, 0, 2, 3, 3, 5, 6]


def test_similarity_and_passages_reflect_text_overlap(spark):
    rng = random.Random(8)
    prefix, shared, suffix = (generate_prose(rng, 30) for _ in range(3))
    pairs = [
        (0, prefix + shared, shared + suffix),
        (1, prefix, prefix),
        (2, prefix, suffix),
        (3, None, ""),
        (4, "", prefix),
    ]
    pairs_df = spark.createDataFrame(pairs, "doc_id INT, a STRING, b STRING")
    overlapping, identical, disjoint, both_empty, one_empty = collect_by_doc_id(
        pairs_df.withColumn("found", compare_texts("a", "b")), "found"
    )
    assert (identical.likeness, both_empty.likeness, one_empty.likeness) == (
        1,
        1,
        0,
    ) and disjoint.likeness < 0.01

    left, right = (
        set(Syncmers().anchors(text.encode()).hashes) for text in pairs[0][1:]
    )
    assert (
        overlapping.likeness
        == len(left & right) / len(left | right)
        == pytest.approx(1 / 3, abs=0.06)
    )
    assert (
        max(passage.length for passage in overlapping.passages) >= len(shared) - 2 * 11
    )
    for left_start, right_start, length in overlapping.passages:
        assert (prefix + shared)[left_start:][:length] == (shared + suffix)[
            right_start:
        ][:length]


def test_smer_must_be_shorter_than_kmer():
    with pytest.raises(ValueError, match="between 0 and k"):
        Syncmers(k=5, s=5)
