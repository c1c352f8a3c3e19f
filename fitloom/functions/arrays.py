"""Expressions over array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``body``.

    Spark otherwise re-evaluates an expression at every reference, which inside a lambda means once
    per array element.
    """
    return F.transform(F.array(value), body)[0]


def positions(array: Column) -> Column:
    """Return the zero-based indices of the array."""
    return F.transform(array, lambda _, index: index)


def term_counts(terms: Column | str) -> Column:
    """Return the term frequencies of an array as structs of ``term`` and ``tf``, in ascending term order.

    Run-length encoding the sorted array avoids the shuffle that explode and groupBy would require.
    """

    def run_length_encode(sorted_terms: Column) -> Column:
        run_ends = F.filter(
            positions(sorted_terms),
            lambda i: ~sorted_terms[i].eqNullSafe(F.get(sorted_terms, i + 1)),
        )
        return let(
            run_ends,
            lambda ends: F.transform(
                ends,
                lambda end, i: F.struct(
                    sorted_terms[end].alias("term"),
                    (end - F.coalesce(F.get(ends, i - 1), F.lit(-1))).alias("tf"),
                ),
            ),
        )

    return let(F.sort_array(terms), run_length_encode)
