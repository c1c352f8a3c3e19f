"""Helpers for building safely escaped SQL fragments.

Expressions that repeat over many columns are written as SQL strings, because Spark parses one
string much faster than Python can build the same expression tree call by call.
"""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Return ``name`` as a quoted identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Return ``text`` as a string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal(value: float) -> str:
    """Return ``value`` as a DOUBLE literal without loss of precision."""
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def array_literal(values: Iterable, element_type: str = "STRING") -> str:
    """Return strings, numbers, booleans or dates as an array literal of the given type."""
    return f"CAST(array({', '.join(text_literal(str(value)) for value in values)}) AS ARRAY<{element_type}>)"


def is_finite(name: str) -> str:
    """Return a predicate that is true unless the numeric column is null, NaN or infinite."""
    return f"abs(CAST({quoted(name)} AS DOUBLE)) < CAST('inf' AS DOUBLE)"


def finite_value(name: str) -> str:
    """Return the numeric column as DOUBLE, replacing NaN and infinite values with null."""
    return f"IF({is_finite(name)}, CAST({quoted(name)} AS DOUBLE), NULL)"
