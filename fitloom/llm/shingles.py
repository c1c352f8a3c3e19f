"""Represent documents as sets of word shingles, with each shingle stored as a 64-bit hash."""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData

from fitloom.llm.text_arrays import (
    WHITE_SPACE,
    TokenizedTexts,
    byte_slices,
    distinct,
    mix64,
    run_starts,
    text_udf,
    rolling_hashes,
)
from fitloom.operators.batches import register_pickle_by_value

# Target number of shingles per pre-aggregation block before the shuffle, and per bucket after it.
SHINGLES_PER_BLOCK = 2**20
# A large corpus has millions of buckets. Once every core has enough tasks, each task processes several buckets.
TASKS_PER_CORE = 16
BUCKETS_PER_TASK = 64


def shingle_sets(texts: Sequence[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with fewer than ``shingle_size`` words produces a single shingle, or none if it has no words.
    """
    words = TokenizedTexts(texts, WHITE_SPACE)
    word_hashes = words.hashes()
    shingles = mix64(rolling_hashes(word_hashes, shingle_size))

    def get_text_shingles(start: int, end: int) -> np.ndarray:
        if end - start >= shingle_size:
            return distinct(shingles[start : end - shingle_size + 1])
        return mix64(rolling_hashes(word_hashes[start:end], max(end - start, 1)))

    return [
        get_text_shingles(start, end) for start, end in pairwise(words.bounds.tolist())
    ]


def shingle_set(text_col: str, shingle_size: int) -> Column:
    """Return the shingle set of a text column as an array column."""

    def compute_shingles(texts: Sequence[bytes]) -> list[np.ndarray]:
        return [
            shingles.view(np.int64) for shingles in shingle_sets(texts, shingle_size)
        ]

    return text_udf(compute_shingles, "ARRAY<BIGINT>")(text_col)


def set_summary(text_col: str, shingle_size: int) -> Column:
    """Return a struct with the shingle set's ``size``, an identifying 128-bit ``digest`` and a shorter ``tag``."""

    def summarize(texts: Sequence[bytes]) -> list[tuple]:
        return [
            (len(hashes), xxhash.xxh3_128_digest(hashes), _shingle_set_tag(hashes))
            for hashes in shingle_sets(texts, shingle_size)
        ]

    return text_udf(summarize, "STRUCT<size: BIGINT, digest: BINARY, tag: BIGINT>")(
        text_col
    )


def count_unshared_shingles(
    docs: DataFrame, shingle_size: int, share: float, n_shingles: int
) -> DataFrame:
    """Return ``n_unshared`` per ``tag``, a lower bound on the number of shingles unique to that set in ``docs``.

    Every document is sampled over the same fraction (``share``) of the hash range, and hashes are truncated and packed
    for the shuffle. Sampling and truncation can only undercount unique shingles, so the lower bound holds. Frequent
    shingles are emitted only once per block.
    """
    cores = docs.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(cores, math.ceil(n_shingles * share / SHINGLES_PER_BLOCK))
    n_tasks = max(min(n_buckets, TASKS_PER_CORE * cores), n_buckets // BUCKETS_PER_TASK)

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, tags, n_buffered = [], [], 0
        for batch in batches:
            for _, (texts,) in byte_slices(batch["text"]):
                for shingles in shingle_sets(texts, shingle_size):
                    block.append(shingles[shingles & 0xFF < math.ceil(share * 256)])
                    tags.append(_shingle_set_tag(shingles))
                    n_buffered += len(block[-1])
                if n_buffered >= SHINGLES_PER_BLOCK:
                    yield _pack_shingle_block(block, tags, n_buckets)
                    block, tags, n_buffered = [], [], 0
        if n_buffered:
            yield _pack_shingle_block(block, tags, n_buckets)

    def count_unshared(bucket: pa.Table) -> pa.Table:
        _, owners = _merge_owners(
            _unpack_column(bucket, "hashes", np.uint32),
            _unpack_column(bucket, "owners", np.int64),
        )
        tags, counts = np.unique(owners[owners > 0], return_counts=True)
        return pa.table(
            _pack_by_bucket(
                tags % n_buckets, tags=tags, counts=counts.astype(np.uint32)
            )
        )

    def group_by_bucket(df: DataFrame) -> GroupedData:
        return df.repartition(n_tasks, "bucket").groupBy("bucket")

    shingles_df = docs.select("text").mapInArrow(
        bucket_shingles, "bucket INT, hashes BINARY, owners BINARY"
    )
    partial_counts_df = group_by_bucket(shingles_df).applyInArrow(
        count_unshared, "bucket INT, tags BINARY, counts BINARY"
    )
    return group_by_bucket(partial_counts_df).applyInArrow(
        _sum_counts, "tag BIGINT, n_unshared BIGINT"
    )


def _shingle_set_tag(shingles: np.ndarray) -> int:
    """Hash a shingle set to a positive tag. Zero is reserved for shingles with multiple owners."""
    return xxhash.xxh3_64_intdigest(shingles) >> 1 or 1


def _merge_owners(
    hashes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct hash, return the index of one occurrence and its owner tag (0 if it has multiple owners)."""
    order = hashes.argsort()
    group_starts = run_starts(hashes[order])
    sorted_owners = owners[order]
    min_owners = np.minimum.reduceat(sorted_owners, group_starts)
    return order[group_starts], min_owners * (
        min_owners == np.maximum.reduceat(sorted_owners, group_starts)
    )


def _pack_shingle_block(
    block: list[np.ndarray], tags: list[int], n_buckets: int
) -> pa.RecordBatch:
    """Deduplicate a block's shingles and pack them by bucket.

    Shingles from the same set stay adjacent so that their repeated owner tag compresses well.
    """
    hashes = np.concatenate(block)
    owners = np.repeat(tags, list(map(len, block)))
    indices, merged_owners = _merge_owners(hashes, owners)
    owners[indices] = merged_owners
    indices.sort()
    buckets = (hashes[indices] >> 40) % n_buckets
    truncated_hashes = (hashes[indices] >> 8).astype(np.uint32)
    return _pack_by_bucket(buckets, hashes=truncated_hashes, owners=owners[indices])


def _pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per bucket, with that bucket's values from each column packed into a binary field."""
    order = buckets.argsort(kind="stable")
    starts = run_starts(buckets[order])

    def pack_column(values: np.ndarray) -> pa.Array:
        offsets = (np.append(starts, len(order)) * values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(starts),
            [None, *map(pa.py_buffer, (offsets, values[order]))],
        )

    bucket_ids = buckets[order[starts]].astype(np.int32)
    return pa.record_batch(
        [bucket_ids, *map(pack_column, columns.values())], names=["bucket", *columns]
    )


def _unpack_column(bucket: pa.Table, column: str, dtype: type) -> np.ndarray:
    parts = bucket[column].combine_chunks()
    (joined,) = pc.binary_join(
        pa.ListArray.from_arrays([0, len(parts)], parts), pa.scalar(b"", parts.type)
    )
    return np.frombuffer(joined.as_buffer(), dtype)


def _sum_counts(bucket: pa.Table) -> pa.Table:
    tags, tag_indices = np.unique(
        _unpack_column(bucket, "tags", np.int64), return_inverse=True
    )
    sums = np.bincount(tag_indices, _unpack_column(bucket, "counts", np.uint32))
    return pa.table({"tag": tags, "n_unshared": sums.astype(np.int64)})


register_pickle_by_value(__name__)
