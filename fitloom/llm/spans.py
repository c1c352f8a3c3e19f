"""Column expressions for working with text spans.

A span is a struct of zero-based code point offsets: ``start`` (inclusive) and ``end`` (exclusive).
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.arrays import let


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative integers.

    Uses a Hillis-Steele scan, which doubles the stride at each step. Appending to an accumulator instead would copy it
    for every element, which is quadratic in the number of spans.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(numbers: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(numbers) + 1).cast("int")),
            numbers,
            scan_step,
        )

    return let(values.cast("ARRAY<INT>"), scan)


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each span in ``text`` with ``replacement``. Overlapping spans are merged, and null text stays null."""

    def rebuild_text(chars: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_chars(start: Column, end: Column) -> Column:
            return F.when(
                start < end, F.transform(F.sequence(start, end - 1), lambda i: chars[i])
            )

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                prev_end <= span.start,
                F.concat_ws("", slice_chars(prev_end, span.start), F.lit(replacement)),
            )

        return F.concat_ws(
            "",
            F.transform(sorted_spans, build_segment),
            slice_chars(F.array_max(max_ends), F.size(chars)),
        )

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        def split_and_rebuild(max_ends: Column) -> Column:
            return let(
                F.split(text, ""),
                lambda chars: rebuild_text(chars, sorted_spans, max_ends),
            )

        return let(prefix_scan(sorted_spans["end"], F.greatest), split_and_rebuild)

    bounds = F.transform(
        spans, lambda span: F.struct(span.start.alias("start"), span.end.alias("end"))
    )
    return F.when(
        F.size(spans) > 0, let(F.sort_array(bounds), replace_sorted_spans)
    ).otherwise(text)
