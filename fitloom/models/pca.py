"""Principal component analysis (PCA) for a few numeric columns or a high-dimensional sparse vector column.

Both variants compute the scatter matrix in a single scan. Its size depends only on the number of features,
and its leading eigenvectors are the principal axes.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.vectors import linear_combination
from fitloom.models.matrices import SparseRows, as_arrow_lists, as_rows
from fitloom.models.stored import PersistableModel
from fitloom.operators.batches import register_pickle_by_value
from fitloom.operators.moments import compute_moments
from fitloom.runtime import create_small_df

# At this number of features, the scatter matrix takes 800 MB.
MAX_SPARSE_WIDTH = 10_000
# Eigenvalues below this fraction of the largest are treated as rounding error.
ZERO_TOLERANCE = 1e-13
# Number of scatter matrix entries per shuffled block. Zero entries are omitted.
CELLS_PER_BLOCK = 2**16
BLOCKS_SCHEMA = "block INT, cells ARRAY<INT>, products ARRAY<DOUBLE>"


@dataclass(eq=False)
class PcaModel(PersistableModel):
    """Projects the centred ``columns`` onto each principal axis, adding ``pc1``, ``pc2`` and so on."""

    columns: list[str]
    n_rows: int
    means: np.ndarray
    axes: np.ndarray
    axis_scatter: np.ndarray
    total_scatter: float

    @property
    def component_names(self) -> list[str]:
        """The names of the output columns."""
        return [f"pc{number}" for number in range(1, len(self.axes) + 1)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        projections = (
            linear_combination(self.columns, axis, self.means) for axis in self.axes
        )
        return dataset.withColumns(dict(zip(self.component_names, projections)))

    def spectrum(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``component`` with its singular value, two importance ratios and its ``axis``.

        ``cumulative_share`` is the cumulative fraction of the singular values of the retained components.
        ``variance_share`` is the explained variance ratio, relative to the total variance of all columns.
        """
        singular_values = np.sqrt(self.axis_scatter)
        cumulative_sums = np.cumsum(singular_values)
        rows = (
            (
                index + 1,
                singular_values[index],
                (
                    cumulative_sums[index] / cumulative_sums[-1]
                    if cumulative_sums[-1]
                    else None
                ),
                (
                    self.axis_scatter[index] / self.total_scatter
                    if self.total_scatter
                    else None
                ),
                axis,
            )
            for index, axis in enumerate(self.axes.tolist())
        )
        schema = "component INT, singular_value DOUBLE, cumulative_share DOUBLE, variance_share DOUBLE"
        return create_small_df(spark, rows, f"{schema}, axis ARRAY<DOUBLE>")


def fit_pca(df: DataFrame, columns: Sequence[str], k: int) -> PcaModel:
    """Fit the top ``k`` principal components of finite numeric columns, centred but not scaled."""
    moments = compute_moments(df, columns)
    eigenvalues, axes = top_eigenpairs(moments.scatter, k)
    return PcaModel(
        list(columns),
        moments.n,
        moments.mean,
        axes,
        eigenvalues,
        float(np.trace(moments.scatter)),
    )


@dataclass(eq=False)
class SparsePcaModel(PersistableModel):
    """Adds ``components``, the centred projection of the sparse ``features`` column onto each principal axis."""

    n_rows: int
    means: np.ndarray
    axes: np.ndarray

    def _transform(self, dataset: DataFrame) -> DataFrame:
        axes = self.axes
        projected_mean = self.axes @ self.means

        # Subtract the mean after projecting to keep the rows sparse.
        @F.arrow_udf("ARRAY<DOUBLE>")
        def project(features: pa.Array) -> pa.Array:
            return as_arrow_lists(as_rows(features).dot(axes).T - projected_mean)

        return dataset.withColumn("components", project("features"))


def fit_sparse_pca(df: DataFrame, n_features: int, k: int) -> SparsePcaModel:
    """Fit the top ``k`` principal components of the sparse ``features`` column without densifying any row."""
    if n_features > MAX_SPARSE_WIDTH:
        raise ValueError(
            f"principal components need at most {MAX_SPARSE_WIDTH} features, not {n_features}"
        )
    gram_matrix = _compute_gram_matrix(df, n_features)
    n_rows = int(gram_matrix[-1, -1])
    column_sums = gram_matrix[-1, :-1]
    scatter = gram_matrix[:-1, :-1]
    means = column_sums / max(n_rows, 1)
    scatter -= np.outer(column_sums, means)
    return SparsePcaModel(n_rows, means, top_eigenpairs(scatter, k)[1])


def _compute_gram_matrix(df: DataFrame, n_features: int) -> np.ndarray:
    """Compute the Gram matrix by summing outer products per partition, then shuffling by block to merge the sums.

    A constant 1 is appended as the last feature, so the matrix also holds the column sums and the row count.
    """
    size = n_features + 1
    n_cells = _lower_triangle_index(size, 0)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros(n_cells)
        for batch in filter(len, batches):
            _accumulate_outer_products(partial_sums, as_rows(batch["features"]))
        yield _triangle_to_blocks(partial_sums)

    def sum_blocks(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(n_cells)
        for batch in batches:
            np.add.at(
                total,
                batch["cells"].flatten().to_numpy(),
                batch["products"].flatten().to_numpy(),
            )
        return total

    blocks_df = (
        df.select("features")
        .mapInArrow(compute_partial_gram, BLOCKS_SCHEMA)
        .repartition("block")
    )
    merged_df = blocks_df.mapInArrow(
        lambda batches: [_triangle_to_blocks(sum_blocks(batches))], BLOCKS_SCHEMA
    )
    triangle = sum_blocks(merged_df.toArrow().to_batches())
    gram_matrix = np.zeros((size, size))
    lower_mask = np.tri(size, dtype=bool)
    gram_matrix[lower_mask] = gram_matrix.T[lower_mask] = triangle
    return gram_matrix


def _triangle_to_blocks(triangle: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(triangle).astype(np.int32)
    block_ids, offsets = np.unique(indices // CELLS_PER_BLOCK, return_index=True)
    arrays = (
        pa.ListArray.from_arrays(np.append(offsets, len(indices)), data)
        for data in (indices, triangle[indices])
    )
    return pa.record_batch([block_ids, *arrays], names=["block", "cells", "products"])


def _accumulate_outer_products(triangle: np.ndarray, features: SparseRows) -> None:
    """Add each row's outer product to a packed lower triangle in place, pairing entries at increasing offsets."""
    columns = features.columns
    values = features.values
    row_ends = features.lengths.cumsum().repeat(features.lengths)
    left, offset = np.arange(len(values)), 0
    while left.size:
        right = left + offset
        np.add.at(
            triangle,
            _lower_triangle_index(columns[right], columns[left]),
            values[left] * values[right],
        )
        left = left[right + 1 < row_ends[left]]
        offset = offset + 1
    (column_sums,) = features.weighted_sums(np.ones((1, len(features))))
    triangle[_lower_triangle_index(features.width, 0) :] += np.append(
        column_sums, len(features)
    )


def _lower_triangle_index(
    row: np.ndarray | int, column: np.ndarray | int
) -> np.ndarray | int:
    """Return the flat index of an entry in a lower triangle packed in row-major order."""
    return row * (row + 1) // 2 + column


def top_eigenpairs(scatter: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues and their unit eigenvectors, each with its largest loading positive."""
    if not 1 <= k <= len(scatter):
        raise ValueError(
            f"{len(scatter)} features have 1 to {len(scatter)} components, not {k}"
        )
    eigenvalues, eigenvectors = np.linalg.eigh(scatter)
    eigenvalues = eigenvalues[::-1][:k]
    axes = eigenvectors.T[::-1][:k]
    max_indices = np.isclose(
        np.abs(axes), np.abs(axes).max(axis=1, keepdims=True), rtol=1e-9, atol=0
    ).argmax(axis=1)
    signs = np.sign(axes[np.arange(len(axes)), max_indices])
    return (
        np.where(eigenvalues > ZERO_TOLERANCE * eigenvalues[0], eigenvalues, 0.0),
        axes * signs[:, None],
    )


register_pickle_by_value(__name__, as_rows.__module__)
