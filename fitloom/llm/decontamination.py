"""Detect and remove benchmark contamination in training documents."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.documents import unnest_document, nest_document
from fitloom.llm.spans import replace_spans
from fitloom.llm.text_arrays import (
    NOT_ALPHANUMERIC,
    HashSet,
    TokenizedTexts,
    code_point_offsets,
    text_udf,
    rolling_hashes,
)
from fitloom.operators.batches import register_pickle_by_value
from fitloom.operators.joins import lookup_join
from fitloom.runtime import materialize

WINDOW_WORDS = 10
# Bytes of benchmark text indexed and broadcast per shard. The index takes about ten times as much memory.
SHARD_BYTES = 16 * 2**20
ITEM_OVERHEAD_BYTES = 32

SPAN_TYPE = "STRUCT<first_word: INT, end_word: INT, start: INT, end: INT>"


class BenchmarkNgramIndex:
    """A hash index of the word n-grams in benchmark items. Keeps the items' words to rule out hash collisions."""

    def __init__(self, item_ids: Sequence, texts: Sequence[bytes], window_words: int):
        self.item_ids = item_ids
        self.words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        self.item_widths = np.diff(self.words.bounds).clip(max=window_words)
        self.widths = sorted(set(self.item_widths.tolist()) - {0})
        word_hashes = self.words.hashes()
        item_indices = self.words.text_of(np.arange(len(word_hashes)))
        widths = self.item_widths[item_indices]
        starts = (
            np.arange(len(word_hashes)) + widths <= self.words.bounds[item_indices + 1]
        ).nonzero()[0]
        hashes = np.zeros(len(starts), np.uint64)
        for width in self.widths:
            width_mask = widths[starts] == width
            hashes[width_mask] = rolling_hashes(word_hashes, width)[starts[width_mask]]
        order = hashes.argsort()
        self.members = HashSet(hashes[order])
        self.firsts = starts[order]

    def __call__(self, texts: Sequence[bytes]) -> list[tuple[int, list[tuple], list]]:
        """Return each text's word count, the spans covered by matching n-grams, and the matched item ids."""
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        is_hit = np.zeros(len(words.starts), np.int8)
        matches_by_text = defaultdict(set)
        for text_id, start, end, item_ids in self._occurrences(words):
            is_hit[start:end] = 1
            matches_by_text[text_id].add(item_ids)
        results = [(n_words, [], []) for n_words in np.diff(words.bounds).tolist()]
        for text_id, item_ids in matches_by_text.items():
            low, high = words.bounds[text_id : text_id + 2]
            runs = (
                np.diff(is_hit[low:high], prepend=0, append=0)
                .nonzero()[0]
                .reshape(-1, 2)
            )
            byte_offsets = np.column_stack(
                [words.starts[low + runs[:, 0]], words.ends[low + runs[:, 1] - 1]]
            )
            spans = np.hstack(
                [
                    runs,
                    code_point_offsets(
                        texts[text_id], byte_offsets - words.origins[text_id]
                    ),
                ]
            )
            results[text_id] = (
                high - low,
                list(map(tuple, spans.tolist())),
                list(set().union(*item_ids) - {None}),
            )
        return results

    def _occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, int, frozenset]]:
        """Yield (text index, start word, end word, item ids) for each n-gram hash match verified word by word."""
        word_hashes, match_cache = words.hashes(), {}
        for width in self.widths:
            starts, entries = self.members.find(rolling_hashes(word_hashes, width))
            text_ids = words.text_of(starts)
            hits = np.column_stack(
                [
                    text_ids,
                    starts,
                    entries,
                    words.starts[starts],
                    words.ends[starts + width - 1],
                ]
            )
            for text_id, start, entry, byte_lo, byte_hi in hits[
                starts + width <= words.bounds[text_ids + 1]
            ].tolist():
                ngram = words.data[byte_lo:byte_hi]
                if ngram not in match_cache:
                    match_cache[ngram] = self._items_with(ngram.split(), entry)
                if match_cache[ngram]:
                    yield text_id, start, start + width, match_cache[ngram]

    def _items_with(self, ngram: list[bytes], entry: int) -> frozenset:
        hashes = self.members.hashes
        starts = self.firsts[entry : hashes.searchsorted(hashes[entry], side="right")]
        items = self.words.text_of(starts)
        candidates = zip(
            items,
            self.words.starts[starts],
            self.words.ends[starts + self.item_widths[items] - 1],
        )
        matching_items = (
            item
            for item, start, end in candidates
            if self.words.data[start:end].split() == ngram
        )
        return frozenset(self.item_ids[item] for item in matching_items)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Flag n-grams of ``window_words`` words that documents share with a ``benchmark`` of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item with fewer words is a
    single n-gram. Adds ``n_words``, ``n_hit`` (the number of matched words), ``contaminated``, ``hit_spans`` (the spans
    of the matched words) and ``item_ids`` (the sorted, distinct ids of the matched items).

    The n-grams are broadcast as a hash set to avoid shuffling the documents. The benchmark's size is computed first,
    and if it exceeds ``shard_bytes`` it is split into shards that are broadcast and searched sequentially. Only their
    hits are materialised in between, and these are joined to the documents once.

    Null or empty texts have no words, and long texts are not truncated. Items with a null id still match but are left
    out of ``item_ids``. Duplicate items count once, duplicate documents are each flagged, and an empty benchmark flags
    nothing. Existing columns with the same names as the output columns are replaced.
    """
    if window_words < 1:
        raise ValueError(f"a window needs at least one word, not {window_words}")
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    result_type = f"STRUCT<n_words: BIGINT, spans: ARRAY<{SPAN_TYPE}>, item_ids: ARRAY<{id_type}>>"

    def search_shard(shard: DataFrame) -> Column:
        rows = shard.collect()
        index = BenchmarkNgramIndex(
            [row.item_id for row in rows],
            [bytes(row.text) for row in rows],
            window_words,
        )
        return text_udf(index, result_type)("doc.text")

    def materialize_hits(shard: DataFrame) -> DataFrame:
        shard_results = nested.select("digest", search_shard(shard).alias("found"))
        return materialize(
            shard_results.filter(F.size("found.spans") > 0).dropDuplicates(["digest"])
        )

    *earlier_shards, last_shard = _shard_benchmark(benchmark, shard_bytes)
    nested = nest_document(docs, F.unhex(F.sha2("text", 256)).alias("digest"))
    flagged = nested.withColumn("earlier", F.lit(None).cast(f"ARRAY<{result_type}>"))
    if earlier_shards:
        hits = reduce(DataFrame.union, map(materialize_hits, earlier_shards))
        hits_by_digest = materialize(
            hits.groupBy("digest").agg(F.collect_list("found").alias("earlier"))
        )
        flagged = lookup_join(nested, hits_by_digest, "digest", "left")
    flagged = flagged.withColumn(
        "by_shard",
        F.array_append(F.coalesce("earlier", F.array()), search_shard(last_shard)),
    )

    spans = F.sort_array(F.flatten("by_shard.spans"))
    return unnest_document(
        flagged,
        F.col("by_shard")[0].n_words.alias("n_words"),
        _count_covered_words(spans).alias("n_hit"),
        (F.size(spans) > 0).alias("contaminated"),
        spans.alias("hit_spans"),
        F.sort_array(F.array_distinct(F.flatten("by_shard.item_ids"))).alias(
            "item_ids"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination`` and return the remaining rows unchanged."""
    flagged = find_contamination(
        nest_document(docs, F.col("text")), benchmark, window_words=window_words
    )
    return unnest_document(flagged.filter(~F.col("contaminated")))


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, *, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Run ``find_contamination`` and add ``kept_text``, the text with the contaminated spans removed."""
    flagged = find_contamination(docs, benchmark, window_words=window_words)
    return flagged.withColumn(
        "kept_text", replace_spans(F.col("text"), F.col("hit_spans"))
    )


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Deduplicate the benchmark items and hash-partition them into one or more shards of about ``shard_bytes``."""
    items = (
        benchmark.select("item_id", F.col("text").cast("binary"))
        .dropna(subset="text")
        .distinct()
    )
    n_bytes = items.agg(F.sum(F.length("text") + ITEM_OVERHEAD_BYTES)).first()[0] or 1
    n_shards = math.ceil(n_bytes / shard_bytes)
    return [
        items.filter(F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard_id)
        for shard_id in range(n_shards)
    ]


def _count_covered_words(sorted_spans: Column) -> Column:
    """Count the words in the union of the sorted spans. Spans from different shards may overlap."""

    def make_accumulator(n_words: Column, max_end: Column) -> Column:
        return F.struct(n_words.cast("long").alias("n_words"), max_end.alias("reached"))

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc.reached, span.end_word)
        return make_accumulator(
            acc.n_words + max_end - F.greatest(acc.reached, span.first_word), max_end
        )

    return F.aggregate(
        sorted_spans, make_accumulator(F.lit(0), F.lit(0)), merge_span
    ).n_words


register_pickle_by_value(__name__)
