"""DuckDB reference queries for the exactly reproducible post results.

The queries run against the ``forum_posts`` and ``stop_words`` views.
"""

from fitloom.plans.common_sql import STOP_LIST, split_name_sql
from fitloom.plans.posts import MIN_POSTS_PER_TERM, SPLIT, VOCABULARY_SIZE

_POSTS = rf"""(
    SELECT post_id, tags, {split_name_sql(SPLIT)} AS split, regexp_replace(post, 'https?://[^\t-\r ]+', '', 'g') AS unlinked
    FROM forum_posts
    WHERE post IS NOT NULL AND tags IS NOT NULL
)"""

OCCURRENCES = f"""(
    SELECT post_id, split, lower(word) AS term
    FROM (SELECT *, unnest(regexp_extract_all(unlinked, '[A-Za-z0-9]{{3,}}')) AS word FROM {_POSTS})
    WHERE NOT regexp_full_match(term, '[0-9]+') AND term NOT IN {STOP_LIST}
)"""


def _vocabulary_sql(occurrences: str) -> str:
    return f"""
    SELECT
        term,
        CAST(row_number() OVER (ORDER BY count(*) DESC, term) - 1 AS INT) AS term_index,
        count(*) AS tf,
        count(DISTINCT post_id) AS df
    FROM {occurrences}
    GROUP BY term
    HAVING df >= {MIN_POSTS_PER_TERM}
    QUALIFY term_index < {VOCABULARY_SIZE}
    """


CLEANED_POSTS = rf"""
SELECT
    post_id,
    tags,
    unlinked
        .regexp_replace('[^A-Za-z0-9]', ' ', 'g')
        .regexp_replace('\b([0-9]+|[A-Za-z0-9]{{1,2}})\b', '', 'g')
        .regexp_replace(' +', ' ', 'g') AS post_cleaned
FROM {_POSTS}
"""

VOCABULARY = _vocabulary_sql(OCCURRENCES)

BAG_OF_WORDS = f"""
WITH occurrences AS {OCCURRENCES}, vocabulary AS (
    {_vocabulary_sql("(SELECT * FROM occurrences WHERE split = 'train')")}
), entries AS (
    SELECT post_id, term_index, CAST(count(*) AS INT) AS n FROM occurrences JOIN vocabulary USING (term) GROUP BY ALL
), vectors AS (
    SELECT post_id, list(term_index ORDER BY term_index) AS indices, list(n ORDER BY term_index) AS counts
    FROM entries
    GROUP BY post_id
)
SELECT
    post_id,
    split,
    (SELECT CAST(count(*) AS INT) FROM vocabulary) AS vector_size,
    coalesce(indices, []) AS indices,
    coalesce(counts, []) AS counts
FROM {_POSTS} LEFT JOIN vectors USING (post_id)
"""
