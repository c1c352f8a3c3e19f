"""Finding personal data with Spark's own functions: patterns propose, checksums confirm, nearby words adjust.

The patterns are possessive and begin only where a run of their characters does. They find what their plain forms
would, but in linear time and without recursion, so a megabyte of digits neither stalls a task nor overflows its stack.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.arrays import let
from fitloom.llm.spans import replace_spans, prefix_scan

# The context window extends this many characters on each side of a span, stopping at any candidate of the same kind.
CONTEXT_CHARS = 40
CONTEXT_BOOST = 30
CONTEXT_PENALTY = 20
MIN_SCORE = 50

# Countries whose IBANs end in a full four-character group, keyed by length in the ISO 13616 registry. Only the length
# distinguishes the end of such an IBAN from a following uppercase word, such as "BIC".
IBAN_FULL_GROUP_COUNTRIES = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    32: "LC",
}
_IBAN_FULL_GROUP_PATTERN = "|".join(
    f"(?<={countries})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}"
    for length, countries in IBAN_FULL_GROUP_COUNTRIES.items()
)
_IBAN_GENERIC_PATTERN = "[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"


def _extract_digits(candidate: Column) -> Column:
    return F.regexp_replace(candidate, "[^0-9]", "")


def passes_luhn(candidate: Column) -> Column:
    """Check that the candidate has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    digits = _extract_digits(candidate)
    total = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.length(digits).between(12, 19) & (total % 10 == 0)


def passes_mod_97(candidate: Column) -> Column:
    """Check that an IBAN has 15 to 34 characters and a valid ISO 13616 mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(F.replace(candidate, F.lit(" ")), "^(....)(.*)", "$2$1")
    return F.length(rotated).between(15, 34) & (
        F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    )


def _has_valid_octets(candidate: Column) -> Column:
    return F.forall(
        F.split(candidate, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _has_phone_length(candidate: Column) -> Column:
    return F.length(_extract_digits(candidate)).between(9, 15)


def _is_valid_ssn(candidate: Column) -> Column:
    return ~candidate.rlike("^(000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class Recogniser:
    """How one ``kind`` of personal data is found.

    ``pattern`` proposes leftmost matches that do not overlap, and those that ``confirm`` refuses are dropped. The
    rest have ``score`` points of 100, more near a word of the pattern ``support`` and fewer near one of ``doubt``.
    A text without the literal ``clue`` cannot match and is not searched.
    """

    kind: str
    pattern: str
    score: int
    support: str
    doubt: str
    confirm: Callable[[Column], Column] = F.isnotnull
    clue: str = ""


# These recognisers meet the default score threshold regardless of context.
HIGH_CONFIDENCE_RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=90,
        support="e-?mail|mailto|contact|write",
        doubt="example|placeholder|ssh|git",
        clue="@",
    ),
    Recogniser(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        score=70,
        support="ip|address|host|client|login",
        doubt="version|release|build|section",
        confirm=_has_valid_octets,
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        score=80,
        support="card|credit|debit|visa|mastercard|amex|cvv",
        doubt="order|invoice|tracking|isbn|serial",
        confirm=passes_luhn,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=70,
        support="phone|telephone|tel|mobile|call|fax",
        doubt="sum|total|offset|score",
        confirm=_has_phone_length,
        clue="+",
    ),
)
DEFAULT_RECOGNISERS = (
    *HIGH_CONFIDENCE_RECOGNISERS,
    Recogniser(
        "iban",
        rf"[A-Z](?<![A-Za-z0-9]{{2}})[A-Z](?:{_IBAN_FULL_GROUP_PATTERN}|{_IBAN_GENERIC_PATTERN})(?![A-Za-z0-9])",
        score=60,
        support="iban|bank|account|transfer",
        doubt="example|serial|token",
        confirm=passes_mod_97,
    ),
    Recogniser(
        "ssn",
        r"[0-9](?<![0-9-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        score=30,
        support="ssn|social security|taxpayer",
        doubt="part|order|serial",
        confirm=_is_valid_ssn,
        clue="-",
    ),
    Recogniser(
        "local_phone",
        r"(?<![0-9+-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![0-9-])",
        score=30,
        support="phone|telephone|tel|mobile|call|fax",
        doubt="part|order|serial",
        clue="-",
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = DEFAULT_RECOGNISERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Add ``personal_data``: spans with ``kind``, ``start``, ``end`` and a ``score`` between ``min_score`` and 100.

    Spans are sorted by start offset, then recogniser order, and different kinds may overlap. Null or empty text has no
    spans, and long text is not truncated. Rows are processed independently without a shuffle, so duplicates are
    preserved and empty input gives empty output. An existing ``personal_data`` column is overwritten.
    """
    text = F.coalesce("text", F.lit(""))
    spans_by_kind = F.array(
        *(
            _find_validated_spans(text, recogniser, rank)
            for rank, recogniser in enumerate(recognisers)
        )
    )
    spans = F.filter(
        F.flatten(F.array_compact(spans_by_kind)), lambda span: span.score >= min_score
    )
    return docs.withColumn(
        "personal_data",
        F.transform(F.sort_array(spans), lambda span: span.dropFields("order")),
    )


def redact_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = DEFAULT_RECOGNISERS,
    min_score: int = MIN_SCORE,
    marker: str = "[personal]",
) -> DataFrame:
    """Run ``find_personal_data`` and add ``redacted_text``, with each span replaced by ``marker``."""
    annotated = find_personal_data(docs, recognisers, min_score)
    return annotated.withColumn(
        "redacted_text", replace_spans(F.col("text"), F.col("personal_data"), marker)
    )


def _find_validated_spans(text: Column, recogniser: Recogniser, rank: int) -> Column:
    """Return one recogniser's validated, scored spans, or null if there are no candidates.

    Spark returns matches without offsets, so these are derived from the cumulative lengths of the matches and gaps.
    """

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(match: Column, i: Column) -> Column:
            start = ends[i] - F.length(match)
            fields = {
                "order": F.array(start, F.lit(rank)),
                "kind": F.lit(recogniser.kind),
                "start": start,
                "end": ends[i],
                "score": _score_with_context(recogniser, gaps[i], gaps[i + 1]),
            }
            return F.when(
                recogniser.confirm(match),
                F.struct(*(value.alias(name) for name, value in fields.items())),
            )

        return F.array_compact(F.transform(matches, build_span))

    def spans_from_matches(matches: Column) -> Column:
        def spans_from_gaps(gaps: Column) -> Column:
            segment_lengths = F.transform(
                matches, lambda match, i: F.length(gaps[i]) + F.length(match)
            )
            return let(
                prefix_scan(segment_lengths, operator.add),
                lambda ends: build_spans(matches, gaps, ends),
            )

        return F.when(
            F.size(matches) > 0, let(F.split(text, recogniser.pattern), spans_from_gaps)
        )

    candidates = F.regexp_extract_all(text, F.lit(recogniser.pattern), 0)
    return F.when(text.contains(recogniser.clue), let(candidates, spans_from_matches))


def _score_with_context(
    recogniser: Recogniser, before: Column, after: Column
) -> Column:
    context = F.concat_ws(
        " ", F.right(before, F.lit(CONTEXT_CHARS)), F.left(after, F.lit(CONTEXT_CHARS))
    )

    def score_words(pattern: str, weight: int) -> Column:
        return context.rlike(rf"(?i)\b(?:{pattern})\b").cast("int") * weight

    score = (
        recogniser.score
        + score_words(recogniser.support, CONTEXT_BOOST)
        - score_words(recogniser.doubt, CONTEXT_PENALTY)
    )
    return F.least(score, F.lit(100))
