"""Numeric string parsing and arithmetic helpers that handle missing or invalid values."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.sql import is_finite, quoted, text_literal


@dataclass(frozen=True)
class NumberFormat:
    """A numeric string format, defined by a regex and a SQL type. Leading and trailing spaces are ignored.

    A plain cast is too permissive for raw feeds: it accepts ``1e3``, ``NaN`` or a value with a
    trailing newline, and under ANSI mode it fails the job on ``NA``.
    """

    pattern: str
    sql_type: str

    def matches(self, column: str) -> Column:
        """Return whether the string column matches this format."""
        return F.expr(self._condition(column))

    def convert(self, column: str) -> Column:
        """Cast a string column that is already known to match this format."""
        return F.expr(self._conversion(column))

    def parse(self, column: str) -> Column:
        """Parse the string column, returning null for values that do not match this format."""
        return F.expr(
            f"IF({self._condition(column)}, {self._conversion(column)}, NULL)"
        )

    def _condition(self, column: str) -> str:
        anchored_pattern = rf"\A *{self.pattern} *\z"
        return f"{quoted(column)} RLIKE {text_literal(anchored_pattern)}"

    def _conversion(self, column: str) -> str:
        return f"try_cast({quoted(column)} AS {self.sql_type})"


INTEGER = NumberFormat(r"[+-]?[0-9]{1,9}", "INT")
DECIMAL = NumberFormat(r"[+-]?[0-9]{1,9}(?:\.[0-9]+)?", "DOUBLE")
UNSIGNED_DECIMAL = NumberFormat(r"[0-9]{1,9}(?:\.[0-9]+)?", "DOUBLE")


def all_finite(*columns: str) -> Column:
    """Return true if none of the numeric columns is null, NaN or infinite. The result is never null."""
    return F.expr(f"coalesce({' AND '.join(map(is_finite, columns))}, false)")


def binarize(value: Column | str, threshold: float) -> Column:
    """Return 1.0 where the value exceeds the threshold, otherwise 0.0. Nulls are preserved."""
    column = F.col(value) if isinstance(value, str) else value
    return (column > threshold).cast("double")


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0.0 where the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def binary_label(column: str, positive_class: object) -> Column:
    """Return 1.0 where the column equals ``positive_class``, otherwise 0.0. Nulls are preserved."""
    return (F.col(column) == positive_class).cast("double")
