"""DuckDB reference queries for the exact SMS results, run against the ``sms_lines`` and ``stop_words`` views."""

from fitloom.plans.common_sql import STOP_LIST, digest, split_name_sql
from fitloom.plans.messages import SPLIT


def _lower(text: str) -> str:
    """Build SQL for full Unicode lowercasing. DuckDB maps per character, so handle dotted I and final sigma first."""
    return rf"lower(regexp_replace(replace({text}, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


PARSED_LINES = """
SELECT
    line_id,
    trim(split_part(line, chr(9), 1), ' ') AS tag,
    CASE WHEN contains(line, chr(9)) THEN array_to_string(string_split(line, chr(9))[2:], ' ') END AS content,
    CASE WHEN content IS NULL THEN 'no_tab' WHEN tag IN ('ham', 'spam') THEN 'ok' ELSE 'bad_tag' END AS status,
    CASE WHEN status = 'ok' THEN CAST(tag = 'spam' AS DOUBLE) END AS label
FROM sms_lines
"""

_TOKENS = rf"""(
    SELECT line_id, label, regexp_extract_all({_lower("content")}, '[^\t-\r ]+') AS tokens
    FROM ({PARSED_LINES})
    WHERE content IS NOT NULL
)"""

STRATIFIED_SPLIT = f"""
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY label ORDER BY {digest(SPLIT)}, line_id) AS place,
        count(*) OVER (PARTITION BY label) AS n
    FROM ({PARSED_LINES})
    WHERE status = 'ok'
)
SELECT line_id, label, CASE WHEN place <= 4 * n // 5 THEN 'train' ELSE 'test' END AS split FROM numbered
"""

WHITESPACE_TOKENS = f"""
SELECT line_id, tokens, CAST(len(tokens) AS INT) AS n_tokens, CAST(len(list_distinct(tokens)) AS INT) AS n_distinct
FROM {_TOKENS}
"""

WORD_TOKENS = rf"""
WITH found AS (
    SELECT
        line_id,
        regexp_extract_all(content, '[\p{{L}}\p{{Nd}}]{{2,}}') AS every_word,
        (SELECT coalesce(list(word), []) FROM {STOP_LIST} listed(word)) AS stops
    FROM ({PARSED_LINES})
    WHERE content IS NOT NULL
)
SELECT
    line_id,
    list_filter(every_word, lambda word: NOT list_contains(stops, {_lower("word")})) AS words,
    CAST(len(every_word) - len(words) AS INT) AS n_removed
FROM found
"""

TFIDF_WEIGHTS = f"""
WITH messages AS {_TOKENS}, counts AS (
    SELECT line_id, term, count(*) AS tf FROM (SELECT line_id, unnest(tokens) AS term FROM messages) GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY term) AS df, tf * ln(((SELECT count(*) FROM messages) + 1) / (df + 1)) AS weight
FROM counts
"""

_EVIDENCE_CTE = f"""
WITH messages AS (
    SELECT *, {split_name_sql(SPLIT)} AS split FROM {_TOKENS} WHERE label IS NOT NULL
), occurrences AS (
    SELECT line_id, label, split, unnest(tokens) AS term FROM messages
), counts AS (
    SELECT term, count(*) FILTER (label = 0) AS n_ham, count(*) FILTER (label = 1) AS n_spam
    FROM occurrences
    WHERE split = 'train'
    GROUP BY term
), evidence AS (
    SELECT *, ln((n_spam + 1) / sum(n_spam + 1) OVER ()) - ln((n_ham + 1) / sum(n_ham + 1) OVER ()) AS log_ratio
    FROM counts
)"""

TERM_EVIDENCE = f"{_EVIDENCE_CTE} SELECT * FROM evidence"

NAIVE_BAYES_LOG_ODDS = f"""{_EVIDENCE_CTE}, prior_odds AS (
    SELECT (count(*) FILTER (label = 1) + 1) / (count(*) FILTER (label = 0) + 1) FROM messages WHERE split = 'train'
), sums AS (
    SELECT line_id, sum(log_ratio) AS total FROM occurrences JOIN evidence USING (term) GROUP BY line_id
), scored AS (
    SELECT line_id, label, coalesce(total, 0) + ln((SELECT * FROM prior_odds)) AS log_odds
    FROM messages LEFT JOIN sums USING (line_id)
    WHERE split = 'test'
)
SELECT *, CAST(log_odds > 0 AS DOUBLE) AS prediction FROM scored
"""
