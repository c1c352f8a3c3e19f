"""Vectorized NumPy utilities for processing batches of text in Arrow UDFs."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fitloom.operators.batches import register_pickle_by_value

# Process texts in slices of about this size to bound task memory and keep arrays in the CPU cache.
SLICE_BYTES = 2**19
ROW_BYTES = 64
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

SPACE = 0x20
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
FIRST_MIXER = 0xBF58476D1CE4E5B9
SECOND_MIXER = 0x94D049BB133111EB
LOW_BYTES = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Spark's default suits short rows. With documents, batches reach tens of megabytes and are held twice in both the
    JVM and the Python worker.
    """
    spark.conf.set(BATCH_SETTING, spark.conf.get(BATCH_SETTING, str(BATCH_BYTES)))


def byte_slices(
    *columns: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[list[bytes]]]]:
    """Split text columns into row slices of about ``max_bytes``, yielding each slice and its UTF-8 texts per column."""
    encoded = [column.cast(pa.large_binary()).fill_null(b"") for column in columns]
    sizes = ROW_BYTES + sum(pc.binary_length(column).to_numpy() for column in encoded)
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(sizes)]):
        yield slice(start, end), [column[start:end].to_pylist() for column in encoded]


def text_udf(func: Callable[..., Sequence], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that takes a list of UTF-8 texts per column and returns one value per row.

    The UDF is marked non-deterministic only to stop Spark from evaluating it twice when filtering on its result.
    """
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(*texts), arrow_type) for _, texts in byte_slices(*columns)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(apply_to_slices, spark_type).asNondeterministic()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * FIRST_MIXER
    values = (values ^ (values >> 27)) * SECOND_MIXER
    return values ^ (values >> 31)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``width`` uint64 values, using recursive doubling."""
    if width == 1:
        return values
    n_windows = max(len(values) - width + 1, 0)
    half_width = width // 2
    if width % 2:
        return (
            rolling_hashes(values, width - 1)[:n_windows] * GOLDEN_GAMMA
            + values[width - 1 :]
        )
    half_hashes = rolling_hashes(values, half_width)
    return (
        half_hashes[:n_windows] * pow(GOLDEN_GAMMA, half_width, 2**64)
        + half_hashes[half_width:]
    )


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return is_run_start.nonzero()[0]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


class HashSet:
    """A set of sorted uint64 ``hashes``, with a prefilter on the leading bits that rejects most non-members."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        n_bits = len(hashes).bit_length() + 3
        self._shift = 64 - n_bits
        self._occupied = np.zeros(2**n_bits, bool)
        self._occupied[hashes >> self._shift] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``values`` in the set, and the index of each one's first match in ``hashes``."""
        candidates = self._occupied[(values >> self._shift).view(np.int64)].nonzero()[0]
        hash_indices = np.searchsorted(self.hashes, values[candidates])
        is_member = self.hashes.take(hash_indices, mode="clip") == values[candidates]
        return candidates[is_member], hash_indices[is_member]


class TokenizedTexts:
    """A batch of texts split into words, with ASCII letters lowercased unless ``keep_case`` is set.

    ``data`` holds the concatenated texts with separators replaced by spaces. Text ``t`` starts at ``origins[t]`` and
    covers the word indices ``bounds[t]:bounds[t + 1]``. Word ``w`` is ``data[starts[w]:ends[w]]``.
    """

    def __init__(
        self, texts: Sequence[bytes], separators: bytes, keep_case: bool = False
    ):
        translation = bytes.maketrans(separators, b" " * len(separators))
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(
            translation if keep_case else translation.lower()
        )
        in_word = np.frombuffer(self.data, np.uint8) != SPACE
        word_boundaries = (in_word[1:] != in_word[:-1]).nonzero()[0] + 1
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        self.origins = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self.starts, self.origins)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a uint64 hash of each word, or of its first ``max_bytes`` bytes. Words are read in 8-byte chunks."""
        lengths = (self.ends - self.starts).clip(max=max_bytes)
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        hashes = mix64(
            chunks[self.starts] & LOW_BYTES[lengths.clip(max=8)]
        ) + lengths.view(np.uint64)

        long_words = (lengths > 8).nonzero()[0]
        n_tail_chunks = (lengths[long_words] - 1) // 8
        tail_starts = lengths_to_offsets(n_tail_chunks)[:-1]
        word_idx = long_words.repeat(n_tail_chunks)
        offsets = 8 * (1 + np.arange(len(word_idx)) - tail_starts.repeat(n_tail_chunks))
        tail_chunks = (
            chunks[self.starts[word_idx] + offsets]
            & LOW_BYTES[(lengths[word_idx] - offsets).clip(max=8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(tail_chunks + mix64(offsets.view(np.uint64))), tail_starts
        )
        return mix64(hashes)


def code_point_offsets(text: bytes, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets in a UTF-8 text to code point offsets."""
    continuations = (np.frombuffer(text, np.uint8) >> 6 == 0b10).nonzero()[0]
    return byte_offsets - np.searchsorted(continuations, byte_offsets)


register_pickle_by_value(__name__)
