"""A batch of feature vectors as a NumPy matrix, for arithmetic inside a task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class DenseRows:
    """Rows that store every feature."""

    values: np.ndarray

    def __len__(self) -> int:
        return len(self.values)

    @property
    def width(self) -> int:
        """The number of features."""
        return self.values.shape[1]

    def dense(self) -> np.ndarray:
        """The rows as a two-dimensional array."""
        return self.values

    def dot(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector, its dot product with every row."""
        return vectors @ self.values.T

    def weighted_sums(self, weights: np.ndarray) -> np.ndarray:
        """For each list of one weight per row, the weighted sum of the rows."""
        return weights @ self.values

    def group_sums(self, groups: np.ndarray, n_groups: int) -> np.ndarray:
        """For each group, the sum of its rows; ``groups`` holds each row's group number."""
        return self.weighted_sums(groups == np.arange(n_groups)[:, None])

    def sq_distances(self, points: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Each row's squared distance to one of the points; ``chosen`` holds each row's point number."""
        gaps = self.values - points[chosen]
        return np.einsum("ij,ij->i", gaps, gaps)


@dataclass(frozen=True)
class SparseRows:
    """Rows that store their non-zero entries, ``lengths`` of them per row. The methods match ``DenseRows``."""

    width: int
    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.lengths)

    def dense(self) -> np.ndarray:
        return self.group_sums(np.arange(len(self)), len(self))

    def dot(self, vectors: np.ndarray) -> np.ndarray:
        return np.array(
            [
                self._row_sums(self.values * vector.take(self.columns))
                for vector in vectors
            ]
        )

    def weighted_sums(self, weights: np.ndarray) -> np.ndarray:
        weighted = (self.values * weight.repeat(self.lengths) for weight in weights)
        return np.array(
            [_sum_by_index(self.columns, entries, self.width) for entries in weighted]
        )

    def group_sums(self, groups: np.ndarray, n_groups: int) -> np.ndarray:
        slots = groups.astype(np.intp).repeat(self.lengths) * self.width + self.columns
        return _sum_by_index(slots, self.values, n_groups * self.width).reshape(
            n_groups, self.width
        )

    def sq_distances(self, points: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        facing = points[chosen.repeat(self.lengths), self.columns]
        at_zeros = (points**2).sum(axis=1)[chosen] - self._row_sums(facing**2)
        return self._row_sums((self.values - facing) ** 2) + np.maximum(at_zeros, 0)

    def _row_sums(self, entries: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self))
        filled = self.lengths > 0
        sums[filled] = np.add.reduceat(
            entries, (self.lengths.cumsum() - self.lengths)[filled]
        )
        return sums


Rows = DenseRows | SparseRows


def _sum_by_index(slots: np.ndarray, entries: np.ndarray, n_slots: int) -> np.ndarray:
    return np.bincount(slots, entries, n_slots).astype(float, copy=False)


def as_rows(vectors: pa.Array) -> Rows:
    """Read a non-empty Arrow column of dense or sparse vectors."""
    if not pa.types.is_struct(vectors.type):
        lengths = vectors.value_lengths().to_numpy()
        if lengths.min() != lengths.max():
            raise ValueError(
                f"feature vectors differ in length, from {lengths.min()} to {lengths.max()}"
            )
        return DenseRows(vectors.flatten().to_numpy().reshape(len(vectors), lengths[0]))
    indices = vectors.field("indices")
    return SparseRows(
        width=vectors.field("size")[0].as_py(),
        lengths=indices.value_lengths().to_numpy().astype(np.intp),
        columns=indices.flatten().to_numpy().astype(np.intp),
        values=vectors.field("values").flatten().to_numpy(),
    )


def as_arrow_lists(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow column of dense vectors."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
