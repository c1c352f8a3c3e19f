"""Means and co-moments of numeric columns: sufficient statistics for correlation, linear regression and PCA."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.sql import quoted
from fitloom.operators.batches import aggregate_batches, register_pickle_by_value


@dataclass(frozen=True)
class Moments:
    """Row count, means and scatter matrix (sums of products of deviations from the means) of ``columns``.

    Moments of disjoint row sets merge exactly, so one scan covers every fold and regularization penalty.
    """

    columns: tuple[str, ...]
    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @staticmethod
    def of(columns: Sequence[str], values: np.ndarray) -> "Moments":
        """Compute the moments over the rows of a matrix. A constant column has a scatter of exactly zero."""
        if not len(values):
            return Moments.empty(columns)
        shifted = values - values[0]
        offset = shifted.mean(axis=0)
        centered = shifted - offset
        return Moments(
            tuple(columns), len(values), values[0] + offset, centered.T @ centered
        )

    @staticmethod
    def empty(columns: Sequence[str]) -> "Moments":
        """Return the moments of an empty dataset."""
        return Moments(
            tuple(columns),
            0,
            np.zeros(len(columns)),
            np.zeros((len(columns), len(columns))),
        )

    def __add__(self, other: "Moments") -> "Moments":
        if not (self.n and other.n):
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        correction = np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(
            self.columns,
            n,
            self.mean + delta * (other.n / n),
            self.scatter + other.scatter + correction,
        )

    def select(self, columns: Sequence[str]) -> "Moments":
        """Return the moments of a subset of the columns, in the given order."""
        indices = [self.columns.index(name) for name in columns]
        return Moments(
            tuple(columns),
            self.n,
            self.mean[indices],
            self.scatter[np.ix_(indices, indices)],
        )

    def stddev(self, *, sample: bool) -> np.ndarray:
        """Return each column's sample or population standard deviation, or 0 where it is undefined."""
        return np.sqrt(np.diag(self.scatter) / max(self.n - 1 if sample else self.n, 1))


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of finite-valued ``columns`` over all rows, in one scan and without a shuffle."""
    return compute_moments_by_group(df, columns, F.lit(0), 1)[0]


def compute_moments_by_group(
    df: DataFrame, columns: Sequence[str], group: Column, n_groups: int
) -> list[Moments]:
    """Compute the moments of finite-valued ``columns`` per ``group``, an integer in ``[0, n_groups)``."""

    def compute_batch_moments(batch: pa.RecordBatch) -> Iterable[Moments]:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns],
            dtype=float,
        ).T
        return (
            Moments.of(columns, values[values[:, 0] == group_id, 1:])
            for group_id in range(n_groups)
        )

    keyed_df = df.select(group.cast("int").alias("_group"), *map(quoted, columns))
    return (
        aggregate_batch_moments(keyed_df, compute_batch_moments)
        or [Moments.empty(columns)] * n_groups
    )


def aggregate_batch_moments(
    df: DataFrame, moments_fn: Callable[[pa.RecordBatch], Iterable[Moments]]
) -> list[Moments]:
    """Apply ``moments_fn`` to each batch of ``df`` and merge the results. Return an empty list for empty input."""

    def summarize_batch(batch: pa.RecordBatch) -> list[tuple]:
        return [astuple(moments) for moments in moments_fn(batch)]

    def merge_moments(left: list[tuple], right: list[tuple]) -> list[tuple]:
        return [
            astuple(Moments(*a) + Moments(*b)) for a, b in zip(left, right, strict=True)
        ]

    return [
        Moments(*fields)
        for fields in aggregate_batches(df, summarize_batch, merge_moments) or []
    ]


register_pickle_by_value(__name__)
