"""Text cleaning and tokenisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Spark regexes \s matches only ASCII whitespace, so a non-breaking space is not a delimiter.
WHITE_SPACE = r"\s+"
URL_PATTERN = r"https?://\S+"
WORD_PATTERN = r"[\p{L}\p{Nd}]{2,}"

_WORD_START = r"(?<![A-Za-z0-9])"
_WORD_END = r"(?![A-Za-z0-9])"
_NOISE_WORD = rf"{_WORD_START}(?:[0-9]++|[A-Za-z0-9]{{1,2}}+){_WORD_END}"
_CONTENT_WORD = rf"{_WORD_START}(?![0-9]++{_WORD_END})[A-Za-z0-9]{{3,}}"


def whitespace_tokens(text: Column | str) -> Column:
    """Lowercase the text and split it on whitespace, preserving token order and punctuation."""
    return F.array_remove(F.split(F.lower(text), WHITE_SPACE), "")


def words(text: Column | str) -> Column:
    """Extract tokens of two or more Unicode letters or digits, preserving order and case."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def remove_urls(text: Column | str) -> Column:
    """Remove HTTP and HTTPS URLs from the text."""
    return F.regexp_replace(text, URL_PATTERN, "")


def clean_text(text: Column | str, *, keep_link_words: bool = False) -> Column:
    """Remove URLs, punctuation, numbers and words of one or two characters.

    URLs are removed first because matching them relies on punctuation; with ``keep_link_words`` they
    are split into words instead. Any characters between the remaining words, or at either end,
    collapse to a single space.
    """
    source = text if keep_link_words else remove_urls(text)
    return F.regexp_replace(
        F.regexp_replace(source, _NOISE_WORD, ""), "[^A-Za-z0-9]+", " "
    )


def content_terms(text: Column | str) -> Column:
    """Return the words that ``clean_text`` would keep as an array of lowercase terms."""
    return F.transform(
        F.regexp_extract_all(remove_urls(text), F.lit(_CONTENT_WORD), 0), F.lower
    )
