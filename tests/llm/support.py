"""Small synthetic corpora for the tests."""

import random

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"
FULL_DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sa", "té", "vo", "zu", "an", "or", "is")

# Column names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = (
    "doc",
    "key",
    "fields",
    "origin",
    "draw",
    "terms",
    "p0",
    "lines",
    "_salt",
    "Score",
    "epoch",
    "a.b",
)


def words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words, about a third of which are stop words."""
    return [
        (
            rng.choice(("the", "of", "and", "a"))
            if rng.random() < 0.33
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for _ in range(n_words)
    ]


def generate_prose(rng: random.Random, n_sentences: int) -> str:
    """Generate random sentences separated by spaces or newlines."""
    sentences = (
        " ".join(words(rng, rng.randint(5, 14))).capitalize() + "."
        for _ in range(n_sentences)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def documents(spark, texts):
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, a duplicate row and a duplicate ID."""
    rng = random.Random(0)
    typical_text = generate_prose(rng, 8)
    long_text = generate_prose(rng, 12_000)
    texts = [
        (1, typical_text),
        (1, typical_text),
        (1, generate_prose(rng, 8)),
        (2, None),
        (3, ""),
        (4, " \n\t"),
        (5, long_text),
        (-7, "Öl 😀"),
    ]
    rows = [
        (doc_id, text, "en", "web", text and len(text) or 0) for doc_id, text in texts
    ]
    return [
        *rows,
        (None, generate_prose(rng, 8), None, None, None),
        (None,) * 5,
        (2**62, typical_text, "en", None, 1),
    ]


def edge_case_documents(spark):
    """Create a DataFrame from ``edge_case_rows``, with an extra column for each of ``CLASHING_NAMES``."""
    schema = ", ".join(
        [FULL_DOCUMENTS_SCHEMA, *(f"`{name}` STRING" for name in CLASHING_NAMES)]
    )
    return spark.createDataFrame(
        [(*row, *CLASHING_NAMES) for row in edge_case_rows()], schema
    )


def collect_by_doc_id(df, column: str) -> list:
    """Collect the values of one column, ordered by ``doc_id``."""
    return [
        value
        for _, value in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]
