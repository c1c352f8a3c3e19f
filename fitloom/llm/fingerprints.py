"""Text fingerprinting and shared passage detection using closed syncmers.

A k-mer (``k`` consecutive code points) is a closed syncmer if its first or last s-mer has the minimum hash of all its
s-mers. Selection is context-independent, so a passage has the same anchors in every text that contains it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame

from fitloom.llm.documents import with_fields
from fitloom.llm.text_arrays import (
    FIRST_MIXER,
    mix64,
    run_starts,
    text_udf,
    rolling_hashes,
)
from fitloom.operators.batches import register_pickle_by_value

COMPARISON_TYPE = """STRUCT<left_fingerprint: STRING, right_fingerprint: STRING, likeness: DOUBLE,
    passages: ARRAY<STRUCT<left_start: INT, right_start: INT, length: INT>>>"""


class Anchors(NamedTuple):
    """The k-mers selected from one text: their start positions, hashes and common length."""

    positions: np.ndarray
    hashes: np.ndarray
    length: int

    def digest(self) -> str:
        """Return a hex digest of the anchor positions and hashes."""
        return xxhash.xxh3_128_hexdigest(
            self.positions.tobytes() + self.hashes.tobytes()
        )


@dataclass(frozen=True)
class Syncmers:
    """Selects anchors at a density of about ``2 / (k - s + 1)``. Any span of ``2 * k - s - 1`` code points has one."""

    k: int = 16
    s: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError(
                f"s must lie between 0 and k, not s={self.s} with k={self.k}"
            )

    def anchors(self, text: bytes) -> Anchors:
        """Return the closed syncmers of a UTF-8 text. A text too short to have any becomes a single anchor."""
        code_points = np.frombuffer(
            text.decode(errors="replace").encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        smer_hashes = rolling_hashes(code_points, self.s) * FIRST_MIXER
        last_offset = self.k - self.s
        boundary_min = np.minimum(smer_hashes[:-last_offset], smer_hashes[last_offset:])
        positions = (
            (boundary_min == _sliding_window_min(smer_hashes, last_offset + 1))
            .nonzero()[0]
            .astype(np.int32)
        )
        if len(positions) == 0:
            text_hash = np.array([xxhash.xxh3_64_intdigest(text)], np.uint64)
            return Anchors(
                np.zeros(1, np.int32), text_hash.view(np.int64), len(code_points)
            )
        return Anchors(
            positions,
            mix64(rolling_hashes(code_points, self.k)[positions]).view(np.int64),
            self.k,
        )


def _sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _compare_anchors(
    left: Anchors, right: Anchors
) -> tuple[float, list[tuple[int, int, int]]]:
    """Return the Jaccard similarity of the anchor hashes and the passages where the anchors align."""
    left_order = left.hashes.argsort()
    right_order = right.hashes.argsort()
    left_run_starts = run_starts(left.hashes[left_order])
    right_run_starts = run_starts(right.hashes[right_order])
    right_distinct = right.hashes[right_order[right_run_starts]]
    first_positions = np.minimum.reduceat(
        right.positions[right_order], right_run_starts
    )

    match_idx = np.empty_like(left_order)
    match_idx[left_order] = right_distinct.searchsorted(left.hashes[left_order]).clip(
        max=len(right_distinct) - 1
    )
    is_shared = right_distinct[match_idx] == left.hashes
    n_shared = np.count_nonzero(is_shared[left_order[left_run_starts]])
    passages = (
        _merge_shared_anchors(
            left.positions[is_shared],
            first_positions[match_idx[is_shared]],
            left.length,
        )
        if n_shared
        else []
    )
    return n_shared / (len(left_run_starts) + len(right_distinct) - n_shared), passages


def _merge_shared_anchors(
    left: np.ndarray, right: np.ndarray, length: int
) -> list[tuple[int, int, int]]:
    """Merge adjacent or overlapping shared anchors that have the same offset between the two texts."""
    gaps = np.diff(left)
    breaks = ((gaps > length) | (gaps != np.diff(right))).nonzero()[0]
    starts = np.append(0, breaks + 1)
    ends = np.append(breaks, len(left) - 1)
    return list(
        zip(
            left[starts].tolist(),
            right[starts].tolist(),
            (left[ends] - left[starts] + length).tolist(),
        )
    )


def add_fingerprints(docs: DataFrame, syncmers: Syncmers = Syncmers()) -> DataFrame:
    """Add ``anchor_positions`` (in code points), ``anchor_hashes`` and ``fingerprint``, a digest of both.

    Identical texts have identical fingerprints. A null text is treated as empty and has one anchor, and long texts are
    not truncated. Rows are processed independently, so duplicates are preserved and an empty input stays empty.
    Existing columns with these names are replaced.
    """

    def fingerprint_batch(texts: Sequence[bytes]) -> list[tuple]:
        return [
            (anchors.digest(), anchors.positions, anchors.hashes)
            for anchors in map(syncmers.anchors, texts)
        ]

    return_type = "STRUCT<fingerprint: STRING, anchor_positions: ARRAY<INT>, anchor_hashes: ARRAY<BIGINT>>"
    return with_fields(docs, text_udf(fingerprint_batch, return_type)("text"))


def compare_texts(
    left: Column | str, right: Column | str, syncmers: Syncmers = Syncmers()
) -> Column:
    """Fingerprint two text columns and match their anchors.

    Returns a struct of both digests, ``likeness`` (Jaccard similarity from 0 to 1) and the shared ``passages``, ordered
    by position in the left text. An anchor that repeats in the right text is matched to its first occurrence. Null is
    treated as empty, and two empty texts have a similarity of 1.
    """

    def compare_batch(
        left_texts: Sequence[bytes], right_texts: Sequence[bytes]
    ) -> list[tuple]:
        pairs = zip(
            map(syncmers.anchors, left_texts), map(syncmers.anchors, right_texts)
        )
        return [
            (lhs.digest(), rhs.digest(), *_compare_anchors(lhs, rhs))
            for lhs, rhs in pairs
        ]

    return text_udf(compare_batch, COMPARISON_TYPE)(left, right)


register_pickle_by_value(__name__)
