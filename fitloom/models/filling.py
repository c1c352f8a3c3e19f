"""Pipeline stages that impute missing values or drop incomplete rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.sql import double_literal, finite_value, quoted
from fitloom.models.stored import PersistableModel
from fitloom.operators.cleaning import drop_incomplete
from fitloom.operators.reshaping import aggregate_per_column


@dataclass(eq=False)
class MeanImputer(PersistableModel):
    """Replaces null, NaN and infinite values with the column mean, or with null if the column has no mean."""

    means: dict[str, float | None]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fill_values = {
            name: "NULL" if mean is None else double_literal(mean)
            for name, mean in self.means.items()
        }
        return dataset.withColumns(
            {
                name: F.expr(f"coalesce({finite_value(name)}, {fill_value})")
                for name, fill_value in fill_values.items()
            }
        )


def fit_mean_imputer(df: DataFrame, columns: Sequence[str]) -> MeanImputer:
    """Fit an imputer by computing the mean of each column's finite values in one scan."""
    means = df.selectExpr(*(f"avg({finite_value(name)})" for name in columns)).first()
    return MeanImputer(dict(zip(columns, means)))


def imputation_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report each column's missing value count and sample standard deviation before and after mean imputation.

    Imputed values equal the mean and add no squared deviation, so one scan gives both sets of statistics.
    """
    finite_df = df.selectExpr(
        *(f"{finite_value(name)} AS {quoted(name)}" for name in columns)
    )
    statistics = {
        "n_rows": "count(*)",
        "n_values": "count({0})",
        "fill_value": "avg({0})",
        "spread": "var_pop({0})",
    }
    return aggregate_per_column(finite_df, columns, statistics).selectExpr(
        "column_name",
        "n_rows - n_values AS missing_before",
        "IF(n_values = 0, n_rows, 0) AS missing_after",
        "fill_value",
        "sqrt(try_divide(spread * n_values, n_values - 1)) AS stddev_before",
        "sqrt(try_divide(spread * n_values, n_rows - 1)) AS stddev_after",
    )


@dataclass(eq=False)
class RuleImputer(PersistableModel):
    """Fills nulls in ``column`` by looking up the row's ``source`` value in ``rules``, falling back to ``default``."""

    column: str
    source: str
    rules: dict[str, str]
    default: str

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rule_map = F.create_map(
            *(F.lit(text) for rule in self.rules.items() for text in rule)
        )
        mapped_value = F.try_element_at(rule_map, self.source)
        return dataset.withColumn(
            self.column, F.coalesce(self.column, mapped_value, F.lit(self.default))
        )


@dataclass(eq=False)
class CompleteCaseFilter(PersistableModel):
    """Drops rows with null, NaN or infinity in any of the ``columns``, since downstream stages cannot use them."""

    columns: list[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return drop_incomplete(dataset, self.columns)
