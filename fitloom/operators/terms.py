"""Term statistics for tokenized documents."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.arrays import term_counts
from fitloom.functions.sql import quoted, text_literal
from fitloom.operators.joins import estimate_lookup_bytes, lookup_join
from fitloom.operators.ordering import top_n
from fitloom.runtime import materialize, create_small_df

# Stop word lists up to this size are inlined in the query plan; larger lists use a join.
MAX_INLINE_STOP_WORDS = 10_000


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return MLlib's default English stop words as a DataFrame with a ``word`` column."""
    return create_small_df(
        spark,
        ([word] for word in StopWordsRemover.loadDefaultStopWords("english")),
        "word STRING",
    )


def normalize_stop_words(stop_words: DataFrame) -> DataFrame:
    """Trim, lowercase and deduplicate the non-null values of ``word``, returning them as ``term``."""
    return stop_words.select(F.lower(F.trim("word")).alias("term")).dropna().distinct()


def remove_stop_words(
    docs_df: DataFrame, key: str, terms_col: str, stop_words: DataFrame
) -> DataFrame:
    """Remove stop words from the array column ``terms_col``, ignoring case and preserving term order."""
    stop_words_df = normalize_stop_words(stop_words)
    words = [
        row.term for row in stop_words_df.limit(MAX_INLINE_STOP_WORDS + 1).collect()
    ]
    if not words:
        return docs_df
    if len(words) <= MAX_INLINE_STOP_WORDS:
        filtered_terms = f"filter({quoted(terms_col)}, term -> lower(term) NOT IN ({', '.join(map(text_literal, words))}))"
        return docs_df.withColumn(terms_col, F.expr(filtered_terms))

    terms_df = docs_df.select(
        key, F.explode(F.array_distinct(F.transform(terms_col, F.lower))).alias("term")
    )
    matches_df = (
        lookup_join(terms_df, materialize(stop_words_df), "term")
        .groupBy(key)
        .agg(F.collect_list("term").alias("_stop"))
    )
    filtered_terms = F.filter(
        terms_col,
        lambda term: F.col("_stop").isNull()
        | ~F.array_contains("_stop", F.lower(term)),
    )
    return (
        docs_df.join(matches_df, key, "left")
        .withColumn(terms_col, filtered_terms)
        .select(*docs_df.columns)
    )


def term_statistics(docs_df: DataFrame, terms_col: str) -> DataFrame:
    """Compute the total term frequency ``tf`` and document frequency ``df`` of each ``term``.

    Each document's terms are concatenated with its distinct terms, so one aggregation yields both counts
    and only one row per task and term is shuffled. Streaming DataFrames are also supported.
    """
    exploded_terms = F.posexplode(
        F.concat(terms_col, F.array_distinct(terms_col))
    ).alias("position", "term")
    return (
        docs_df.select(F.size(terms_col).alias("length"), exploded_terms)
        .groupBy("term")
        .agg(
            F.expr("count_if(position < length) AS tf"),
            F.expr("count_if(position >= length) AS df"),
        )
    )


def vocabulary(
    docs_df: DataFrame, terms_col: str, stop_words: DataFrame, *, min_df: int, size: int
) -> DataFrame:
    """Return the ``size`` most frequent terms that occur in at least ``min_df`` documents, excluding stop words.

    ``term_index`` is zero-based, with ties broken by term so that the result is deterministic.
    """
    eligible_df = (
        term_statistics(docs_df, terms_col)
        .filter(F.col("df") >= min_df)
        .join(normalize_stop_words(stop_words), "term", "anti")
    )
    ranked_df = top_n(eligible_df, "term_index", [F.desc("tf"), "term"], size, start=0)
    return ranked_df.select("term", "term_index", "tf", "df")


def tfidf_weights(docs_df: DataFrame, key: str, terms_col: str) -> DataFrame:
    """Compute ``tf``, ``df`` and the TF-IDF weight ``tf * ln((n + 1) / (df + 1))`` per document and distinct ``term``."""
    # Append a null sentinel to each document; its frequency gives the total document count.
    terms_df = docs_df.selectExpr(
        f"explode_outer(array_append(array_distinct({quoted(terms_col)}), NULL)) AS term"
    )
    doc_freq_df = materialize(terms_df.groupBy("term").agg(F.count("*").alias("df")))
    n_docs, table_bytes = doc_freq_df.agg(
        F.expr("coalesce(max(df), 0)"), estimate_lookup_bytes("term")
    ).first()
    counts_df = lookup_join(
        docs_df.select(key, F.inline(term_counts(terms_col))),
        doc_freq_df,
        "term",
        table_bytes=table_bytes,
    )
    weight = F.col("tf") * F.log((n_docs + 1) / (F.col("df") + 1))
    return counts_df.select(
        key, "term", F.col("tf").cast("long"), "df", weight.alias("weight")
    )
