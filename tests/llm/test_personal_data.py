"""Every address and number in this module is either synthetic test data or a published example."""

import hashlib
import random
import re

from fitloom.llm.personal_data import (
    HIGH_CONFIDENCE_RECOGNISERS,
    find_personal_data,
    redact_personal_data,
)
from fitloom.llm.queries import personal_data_report
from tests.llm.support import collect_by_doc_id, documents
from tests.support import data_dir, get_executed_plan, rows, run_sql


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in "0123456789"]


def is_card(text: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(text)[::-1])
    )
    return 12 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
)
TEXT_FRAGMENTS = (
    "4111",
    "1111",
    "0",
    "25",
    "256",
    ".7",
    ".1.",
    *".- ",
    "+1",
    *"()@",
    "a@b.c",
    "_",
    "é😀",
    " version ",
)


def plain_spans(text: str) -> list[tuple]:
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, is_valid) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def collect_spans(spark, texts, **options) -> list[list[tuple]]:
    spans_by_doc = collect_by_doc_id(
        find_personal_data(documents(spark, texts), **options), "personal_data"
    )
    return [[span[:3] for span in spans] for spans in spans_by_doc]


def test_possessive_patterns_match_reference_patterns(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, [4] * 8 + [1] * 10, k=rng.randint(0, 60)))
        for _ in range(3_000)
    ]
    spans_by_doc = collect_spans(spark, texts, recognisers=HIGH_CONFIDENCE_RECOGNISERS)
    assert spans_by_doc == list(map(plain_spans, texts))
    assert {kind for spans in spans_by_doc for kind, _, _ in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_handles_long_repetitive_texts_and_many_spans(spark):
    texts = [
        "7" * 500_000 + "@",
        "1 " * 200_000,
        "a@b" + ".c" * 200_000,
        "+1" + " " * 200_000,
        "10.0.0.1, " * 20_000,
    ]
    spans_by_doc = collect_spans(spark, texts)
    assert spans_by_doc[:4] == [[], [], [("email", 0, 400_003)], []]
    assert spans_by_doc[4] == [
        ("ip", start, start + 8) for start in range(0, 200_000, 10)
    ]


def test_iban_requires_valid_checksum(spark):
    texts = [
        "to GB82 WEST 1234 5698 7654 32.",
        "DE89370400440532013000",
        "to GB83 WEST 1234 5698 7654 32.",
    ]
    iban_spans = [
        [span for span in spans if span[0] == "iban"]
        for spans in collect_spans(spark, texts)
    ]
    assert iban_spans == [[("iban", 3, 30)], [("iban", 0, 22)], []]


def test_detects_iban_followed_by_uppercase_word(spark):
    ibans = [
        "BE68 5390 0754 7034",
        "AT611904300234573201",
        "ES91 2100 0418 4502 0005 1332",
        "DE89370400440532013000",
    ]
    spans_by_doc = collect_spans(spark, [f"{iban} BIC MADEUP11" for iban in ibans])
    assert all(
        ("iban", 0, len(iban)) in spans
        for iban, spans in zip(ibans, spans_by_doc, strict=True)
    )


def test_low_confidence_patterns_require_context_word(spark):
    texts = [
        "SSN 078-05-1120",
        "078-05-1120",
        "SSN 666-05-1120",
        f"{'SSN':53}078-05-1120",
        "202-555-0142 (fax)",
    ]
    assert collect_spans(spark, texts) == [
        [("ssn", 4, 15)],
        [],
        [],
        [],
        [("local_phone", 0, 12)],
    ]


def test_context_words_raise_or_lower_score(spark):
    texts = ["host 10.2.3.4", "10.2.3.4", "version 10.2.3.4"]
    spans_by_doc = collect_by_doc_id(
        find_personal_data(documents(spark, texts)), "personal_data"
    )
    assert [span.score for (span,) in spans_by_doc] == [100, 70, 50]
    assert list(map(len, collect_spans(spark, texts, min_score=60))) == [1, 1, 0]


def test_redaction_preserves_surrounding_text(spark):
    texts = [
        "😀 jo@example.com, +1 202 555 0142 or 4111 1111 1111 1111",
        "10.0.0.1@example.org!",
        "",
    ]
    redacted = collect_by_doc_id(
        redact_personal_data(documents(spark, texts), marker="#"), "redacted_text"
    )
    assert redacted == ["😀 #, # or #", "#!", ""]


def test_report_matches_reference_without_python_udfs(spark):
    expected = []
    for row in run_sql(
        "SELECT doc_id, text FROM documents ORDER BY 1", data_dir()
    ).to_pylist():
        spans = plain_spans(row["text"])
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        ]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    report_df = personal_data_report(spark, data_dir())
    assert rows(report_df) == expected
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(report_df))
