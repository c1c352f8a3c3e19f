"""All sentences here are made up for the tests."""

import math
import re
import struct
from collections import Counter

import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fitloom.functions.arrays import term_counts
from fitloom.functions.english import DETERMINERS, sentences, treebank_tokens
from fitloom.functions.text import clean_text, content_terms, whitespace_tokens, words
from fitloom.models.lemmas import fit_lemmatizer
from fitloom.models.text_features import fit_bag_of_words
from fitloom.operators import terms
from fitloom.plans import messages
from tests.odd_tables import TEXTS
from tests.support import to_pandas, rows


@pytest.fixture
def apply(spark):
    def apply_to_texts(column_fn, *texts: str) -> list:
        df = spark.createDataFrame([(text,) for text in texts], "text STRING")
        return [row[0] for row in df.select(column_fn(F.col("text"))).collect()]

    return apply_to_texts


@pytest.fixture
def stop_words(spark):
    return spark.createDataFrame(
        [("The ",), ("the",), ("be",), ("it's",), ("",)], "word STRING"
    )


def test_whitespace_tokens_use_full_unicode_lowercasing(apply):
    expected = [
        [token for token in re.split("[\t-\r ]", text.lower()) if token]
        for text in TEXTS
    ]
    assert apply(whitespace_tokens, *TEXTS) == expected


def test_words_count_code_points_and_split_on_punctuation_and_combining_marks(apply):
    assert apply(words, "don't a_b 𝐀 𝐀𝐁 éclair x2 ²²") == [
        ["don", "𝐀𝐁", "clair", "x2"]
    ]


def test_clean_text_is_idempotent_and_matches_content_terms(apply):
    cleaned = apply(clean_text, *TEXTS)
    assert apply(clean_text, *cleaned) == cleaned
    assert apply(content_terms, *TEXTS) == [text.lower().split() for text in cleaned]
    assert apply(clean_text, "ab", "ab 12", "Go to http://a.test/b now!") == [
        "",
        " ",
        " now ",
    ]


def test_clean_text_can_keep_words_in_urls(apply):
    cleaned = apply(
        lambda text: clean_text(text, keep_link_words=True),
        "Go to http://a.test/b now!",
    )
    assert cleaned == [" http test now "]


def test_term_counts(apply):
    results = apply(
        lambda text: term_counts(whitespace_tokens(text)), "b a b c b", "", "a"
    )
    assert [[tuple(entry) for entry in counts] for counts in results] == [
        [("a", 1), ("b", 3), ("c", 1)],
        [],
        [("a", 1)],
    ]


@pytest.mark.parametrize("inline_limit", [10, 1])
def test_stop_words_are_removed_inline_or_by_a_join(
    spark, stop_words, monkeypatch, inline_limit
):
    monkeypatch.setattr(terms, "MAX_INLINE_STOP_WORDS", inline_limit)
    records = [(1, ["THE", "Cat", "the", "Cat"]), (2, ["dog"]), (3, [])]
    docs = spark.createDataFrame(records, "id INT, terms ARRAY<STRING>")
    for stop_words_df in (stop_words, terms.english_stop_words(spark)):
        filtered_df = terms.remove_stop_words(docs, "id", "terms", stop_words_df)
        assert rows(filtered_df) == [(1, ["Cat", "Cat"]), (2, ["dog"]), (3, [])]


def test_empty_vocabulary_gives_empty_vectors(spark, stop_words):
    docs = spark.createDataFrame([(["rare"],)], "terms ARRAY<STRING>")
    assert rows(
        fit_bag_of_words(docs, stop_words, min_df=5, size=10).transform(docs),
        "features.*",
    ) == [(0, [], [])]


def murmur3(data: bytes, seed: int) -> int:
    """Return the standard 32-bit MurmurHash3 of `data` as a signed integer."""

    def rotate_left(value: int, bits: int) -> int:
        return ((value << bits) | (value % 2**32 >> 32 - bits)) % 2**32

    def mix_block(block: int) -> int:
        return rotate_left(block * 0xCC9E2D51, 15) * 0x1B873593 % 2**32

    aligned_length = len(data) - len(data) % 4
    state = seed
    for (block,) in struct.iter_unpack("<I", data[:aligned_length]):
        state = (rotate_left(state ^ mix_block(block), 13) * 5 + 0xE6546B64) % 2**32
    state ^= mix_block(int.from_bytes(data[aligned_length:], "little")) ^ len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state - 2**32 * (state >= 2**31)


def test_hashed_tfidf_matches_reference_implementation(spark, odd_dir):
    lines = pd.read_parquet(f"{odd_dir}/sms_lines.parquet").values
    tokens = {
        key: re.findall("[^\t-\r ]+", line.partition("\t")[2].lower())
        for key, line in lines
        if "\t" in line
    }
    counts = {
        key: Counter(murmur3(token.encode(), 42) % 5_000 for token in doc_tokens)
        for key, doc_tokens in tokens.items()
    }
    doc_freq = Counter(slot for slot_counts in counts.values() for slot in slot_counts)
    vectors = messages.sms_hashed_tfidf(spark, odd_dir).collect()
    assert len(vectors) == len(counts)
    for row in vectors:
        assert list(zip(row.slots, row.counts)) == sorted(counts[row.line_id].items())
        weights = [
            n * math.log((len(counts) + 1) / (doc_freq[slot] + 1))
            for slot, n in zip(row.slots, row.counts)
        ]
        assert row.weights == pytest.approx(weights)


def test_sentences_end_at_punctuation_but_not_at_abbreviations(apply):
    text = 'Dr. Moss paid 3.50, e.g. by card. "Really?" So did I. J. Moss left...  ok!好。再见'
    expected = [
        "Dr. Moss paid 3.50, e.g. by card.",
        '"Really?"',
        "So did I.",
        "J. Moss left...",
        "ok!好。",
        "再见",
    ]
    assert apply(sentences, text, " ") == [expected, []]


def test_treebank_tokens(apply):
    text = "I can’t, she's gonna pay $3.50 (well-known) at www.shop.test/a. Mr. X cannot mail a.b@shop.test..."
    expected = """I ca n't , she 's gon na pay $ 3.50 ( well-known ) at www.shop.test/a .
        Mr. X can not mail a.b@shop.test ..."""
    assert apply(treebank_tokens, text) == [expected.split()]


def test_treebank_regexes_handle_long_repetitive_input(apply):
    texts = ["a-" * 50_000, "1." * 50_000, "a" * 100_000, "a." * 50_000]
    assert ["".join(tokens) for tokens in apply(treebank_tokens, *texts)] == texts


def test_sentence_tokens_preserve_all_non_whitespace_text(spark, odd_dir):
    def normalise_text(parts) -> str:
        return "".join("".join(parts).replace("’", "'").split())

    result = to_pandas(messages.sms_sentence_tokens(spark, odd_dir)).sort_values(
        "sentence_index"
    )
    lines = pd.read_parquet(f"{odd_dir}/sms_lines.parquet").values
    contents = {key: normalise_text(line.partition("\t")[2]) for key, line in lines}
    reconstructed = {
        key: normalise_text(map("".join, group.tokens))
        for key, group in result.groupby("line_id")
    }
    assert reconstructed == {
        key: content for key, content in contents.items() if content
    }


def test_lemmas_depend_on_part_of_speech_and_corpus(spark, stop_words, tmp_path):
    expected = {
        "She left the meeting.": ["leave", "meeting", "she"],
        "Meeting on the left!": ["left", "meet", "on"],
        "children were running, stopped, tried boxes": [
            "box",
            "child",
            "run",
            "stop",
            "try",
        ],
        "bigger than the happiest parties": ["big", "happy", "party", "than"],
        "hoping, helping, arranging, arrange": ["arrange", "arrange", "help", "hope"],
        "morning news class 42": ["42", "class", "morning", "news"],
        "died, tied, dying, lying": ["die", "die", "lie", "tie"],
        "wives, buses, houses, tomatoes, shoes, teeth": [
            "bus",
            "house",
            "shoe",
            "tomato",
            "tooth",
            "wife",
        ],
        "agreed, stood, sat, built, need": ["agree", "build", "need", "sit", "stand"],
        "Christmas pizzas, pizza": ["christmas", "pizza", "pizza"],
        "the leaves; she leaves": ["leaf", "leave", "she"],
        "hid, hiding": ["hide", "hide"],
        "!": [],
    }
    docs = spark.createDataFrame(
        [(text, text) for text in expected], "key STRING, text STRING"
    )
    PipelineModel([fit_lemmatizer(docs, "text", stop_words)]).save(
        str(tmp_path / "model")
    )
    assert (
        dict(rows(PipelineModel.load(str(tmp_path / "model")).transform(docs)))
        == expected
    )


def test_lemma_features_cover_every_message(spark, odd_dir):
    features = to_pandas(messages.sms_lemma_features(spark, odd_dir))
    lines = pd.read_parquet(f"{odd_dir}/sms_lines.parquet")
    assert sorted(features.line_id) == sorted(
        lines.line_id[lines.line.str.contains("\t")]
    )
    assert all(list(lemmas) == sorted(set(lemmas)) for lemmas in features.lemmas)
    assert max(counts.max(initial=0) for counts in features.counts) == 3_000
    assert not {"the", "be", "keys"} & {
        lemma for lemmas in features.lemmas for lemma in lemmas
    }

    # "running" becomes "run", except where a determiner makes it a noun.
    noun_line_ids = lines.line_id[
        lines.line.str.contains(rf"(?i)\b(?:{'|'.join(DETERMINERS)})\s+running\b")
    ]
    assert set(
        features.line_id[["running" in lemmas for lemmas in features.lemmas]]
    ) == set(noun_line_ids)
    assert any("run" in lemmas for lemmas in features.lemmas)
