"""Secret scanning with a single automaton for all rules, so adding a rule does not add a pass over the text."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.automaton import SEPARATOR, compile_matcher, compile_start_finder
from fitloom.llm.spans import replace_spans
from fitloom.llm.text_arrays import code_point_offsets, lengths_to_offsets, text_udf
from fitloom.operators.batches import register_pickle_by_value


@dataclass(frozen=True)
class SecretRule:
    """A rule for one ``kind`` of secret: the prefix pattern ``lead``, then a ``value`` of at least ``min_length`` bytes.

    A rule's matches are leftmost-longest and non-overlapping. A match whose value is too short still consumes its input.
    """

    kind: str
    value: str
    min_length: int = 1
    lead: str = ""


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        8,
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# The suffix of a PEM BEGIN/END line, and the body between them, which may include headers and JSON-escaped newlines.
_KEY_LABEL = r"[A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
_KEY_BODY = r"(?:-?[A-Za-z0-9+/=\s\\:,.()])*"
# The published formats of widely used credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key", f"-----BEGIN {_KEY_LABEL}{_KEY_BODY}-----END {_KEY_LABEL}"
    ),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]+|github_pat_[A-Za-z0-9_]+", 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 32),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", 39),
    SecretRule("bearer", r"[A-Za-z0-9+/_.~=-]+", 16, r"(?i:authorization: *bearer) +"),
    SecretRule("url_password", r"[^\s/@:]+@", 4, r"://[^\s/@:]+:"),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


class SecretScanner:
    """Scans text for secrets using a compiled set of rules.

    A single backward pass over the bytes finds the match start offsets for all rules. The forward automaton then runs
    only from those offsets to find where each match ends.
    """

    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = tuple(rules)
        patterns = [f"(?:{rule.lead})(?:{rule.value})" for rule in rules]
        self.start_finder = compile_start_finder(patterns)
        self.wholes = compile_matcher(patterns)
        self.leads = compile_matcher([rule.lead for rule in rules])

    def __call__(self, texts: Sequence[bytes]) -> list[list[tuple[str, int, int]]]:
        """Return each text's secrets as ``(kind, start, end)`` tuples, sorted by start offset, then rule order."""
        data = bytes([SEPARATOR]).join(texts)
        starts, rule_ids, ends = (
            np.array(sorted(self._matches(data)), np.int64).reshape(-1, 3).T
        )
        offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        text_ids = np.searchsorted(offsets, starts, side="right") - 1
        offsets, starts, ends = code_point_offsets(
            data, np.stack([offsets[text_ids], starts, ends])
        )
        spans_by_text = [[] for _ in texts]
        for text_id, rule_id, start, end in np.column_stack(
            [text_ids, rule_ids, starts - offsets, ends - offsets]
        ).tolist():
            spans_by_text[text_id].append((self.rules[rule_id].kind, start, end))
        return spans_by_text

    def _matches(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        states = self.start_finder.scan(data[::-1])[::-1]
        starts = self.start_finder.accepts.astype(bool).take(states).nonzero()[0]
        rule_masks = self.start_finder.accepts[states[starts]]
        for rule_id, rule in enumerate(self.rules):
            end = 0
            for start in starts[(rule_masks >> rule_id) & 1 == 1].tolist():
                if start >= end:
                    end = self.wholes.longest_match(data, start, rule_id)
                    if (
                        end - self.leads.longest_match(data, start, rule_id)
                        >= rule.min_length
                    ):
                        yield start, rule_id, end


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Add ``secrets``: spans with ``kind``, ``start`` and ``end``, sorted by start offset, then rule order.

    Spans of different kinds may overlap. Null or empty text has no spans, and long text is not truncated. Rows are
    processed independently, so duplicates are preserved and empty input gives empty output. An existing ``secrets``
    column is overwritten.
    """
    scan_udf = text_udf(
        SecretScanner(rules), "ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
    )
    return docs.withColumn("secrets", scan_udf("text"))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    marker: str = "[secret]",
) -> DataFrame:
    """Run ``find_secrets`` and add ``redacted_text``, with each secret replaced by ``marker``."""
    return find_secrets(docs, rules).withColumn(
        "redacted_text", replace_spans(F.col("text"), F.col("secrets"), marker)
    )


register_pickle_by_value(__name__)
