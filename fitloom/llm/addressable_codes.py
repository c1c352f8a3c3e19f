"""Directly addressable codes (DACs): variable-length integer encoding with random access.

Level 0 stores the lowest bits of every value, level 1 the next bits of values that need more, and so on. Each level's
bitmap flags the values that continue, and a flag's rank is the value's index in the next level. See Brisaboa,
Ladra and Navarro, "DACs: Bringing direct access to variable-length codes" (2013).
"""

from collections.abc import Sequence
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np

from fitloom.operators.batches import register_pickle_by_value

MAX_LEVELS = 3
# Number of 64-bit bitmap words covered by each 64-bit count in the rank directory.
WORDS_PER_RANK = 8
PACKING_BLOCK = 2**16


class Level(NamedTuple):
    """One DAC level: ``chunks`` of ``width`` bits, the ``continues`` bitmap and its ``ranks``, packed as uint64 words.

    The last level has an empty bitmap.
    """

    width: int
    chunks: np.ndarray
    continues: np.ndarray
    ranks: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        """Return the chunks at the given indices."""
        bit_offsets = indices * self.width
        word = bit_offsets >> 6
        shift = (bit_offsets & 63).view(np.uint64)
        return (
            (self.chunks[word] >> shift) | (self.chunks[word + 1] << 1 << (63 - shift))
        ) & (2**self.width - 1)

    def continuing(self, indices: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the indices that have a chunk in the next level."""
        return (
            (self.continues[indices >> 6] >> (indices & 63).view(np.uint64)) & 1
        ).astype(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set continuation bits before each index, using one directory entry and at most eight words."""
        block, n_bits = np.divmod(indices, 64 * WORDS_PER_RANK)
        bits_per_word = (
            (n_bits[:, None] - 64 * np.arange(WORDS_PER_RANK))
            .clip(0, 64)
            .view(np.uint64)
        )
        prefix_bits = self.continues.reshape(-1, WORDS_PER_RANK)[block] & (
            (np.uint64(1) << bits_per_word) - 1
        )
        return (self.ranks[block] + np.bitwise_count(prefix_bits).sum(axis=1)).view(
            np.int64
        )


def encode(values: np.ndarray) -> list[Level]:
    """Encode unsigned 32-bit integers as DAC levels, choosing chunk widths that minimise the encoded size."""
    *inner_widths, last_width = _optimal_bit_widths(values)
    levels = []
    for width in inner_widths:
        continuation_mask = values >= 2**width
        bitmap = np.packbits(continuation_mask, bitorder="little")
        bitmap = np.pad(bitmap, (0, -len(bitmap) % (8 * WORDS_PER_RANK))).view("<u8")
        block_counts = np.bitwise_count(bitmap).reshape(-1, WORDS_PER_RANK).sum(axis=1)
        levels.append(
            Level(
                width,
                _pack_bits(values, width),
                bitmap,
                block_counts.cumsum() - block_counts,
            )
        )
        values = values[continuation_mask] >> width
    empty = np.empty(0, np.uint64)
    return [*levels, Level(last_width, _pack_bits(values, last_width), empty, empty)]


def take(
    levels: Sequence[Level], indices: np.ndarray, *, consecutive: bool = False
) -> np.ndarray:
    """Decode the values at the given indices. ``consecutive`` indices need only one rank query per level."""
    level, *remaining_levels = levels
    values = level.chunks_at(indices)
    if remaining_levels and len(
        continuing_positions := level.continuing(indices).nonzero()[0]
    ):
        if consecutive:
            next_indices = level.rank(indices[continuing_positions[:1]]) + np.arange(
                len(continuing_positions)
            )
        else:
            next_indices = level.rank(indices[continuing_positions])
        values[continuing_positions] |= (
            take(remaining_levels, next_indices, consecutive=consecutive) << level.width
        )
    return values


def _optimal_bit_widths(values: np.ndarray) -> list[int]:
    n_bits = int(values.max(initial=1)).bit_length()
    counts_by_bit = [
        len(values),
        *(np.count_nonzero(values >= 2**bit) for bit in range(1, n_bits)),
    ]

    def encoded_size(bounds: tuple[int, ...]) -> float:
        flag_bits = 1 + 1 / WORDS_PER_RANK
        return sum(
            counts_by_bit[low] * (high - low + flag_bits * (high < n_bits))
            for low, high in pairwise(bounds)
        )

    candidates = (
        (0, *cuts, n_bits)
        for n_cuts in range(MAX_LEVELS)
        for cuts in combinations(range(1, n_bits), n_cuts)
    )
    return [high - low for low, high in pairwise(min(candidates, key=encoded_size))]


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack the low ``width`` bits of each value, adding a padding word so that two-word reads stay in bounds."""
    packed = np.zeros(len(values) * width // 64 + 2, np.uint64)
    for start in range(0, len(values), PACKING_BLOCK):
        chunks = values[start : start + PACKING_BLOCK].astype(np.uint64) & (
            2**width - 1
        )
        bit_offsets = np.arange(start, start + len(chunks)) * width
        word = bit_offsets >> 6
        shift = (bit_offsets & 63).view(np.uint64)
        np.add.at(packed, word, chunks << shift)
        np.add.at(packed, word + 1, chunks >> 1 >> (63 - shift))
    return packed


register_pickle_by_value(__name__)
