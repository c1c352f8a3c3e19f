"""Centring and scaling of numeric columns, with fitted statistics that can be reused on any DataFrame."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.sql import double_literal, quoted
from fitloom.functions.vectors import l2_norm
from fitloom.models.stored import PersistableModel
from fitloom.operators.profiling import numeric_statistics


@dataclass(eq=False)
class Standardizer(PersistableModel):
    """Replaces each column with ``(value - mean) / scale``, or with 0 if the scale is 0."""

    means: dict[str, float]
    scales: dict[str, float]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def build_scaling_expr(name: str) -> str:
            if not self.scales[name]:
                return double_literal(0)
            return f"({quoted(name)} - {double_literal(self.means[name])}) / {double_literal(self.scales[name])}"

        return dataset.withColumns(
            {name: F.expr(build_scaling_expr(name)) for name in self.means}
        )


def fit_standardizer(
    df: DataFrame, columns: Sequence[str], *, scale: bool = True
) -> Standardizer:
    """Fit each column's mean and sample standard deviation. With ``scale=False``, the model only centres."""
    means, scales = {}, {}
    for row in numeric_statistics(df, columns).collect():
        stddev = 0.0 if row.min_value == row.max_value else row.variance**0.5
        means[row.column_name] = row.mean or 0.0
        scales[row.column_name] = stddev if scale else 1.0
    return Standardizer(means, scales)


@dataclass(eq=False)
class L2Normalizer(PersistableModel):
    """Adds ``l2_norm``, the Euclidean norm of a row's ``columns``, and each normalized value as ``<column>_unit``.

    All-zero rows produce zeros.
    """

    columns: list[str]

    @property
    def outputs(self) -> list[str]:
        """The names of the normalized columns."""
        return [f"{name}_unit" for name in self.columns]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        normalized_cols = (
            F.expr(f"IF(l2_norm = 0, 0, {quoted(name)} / l2_norm)")
            for name in self.columns
        )
        with_norm_df = dataset.withColumn("l2_norm", l2_norm(self.columns))
        return with_norm_df.withColumns(dict(zip(self.outputs, normalized_cols)))
