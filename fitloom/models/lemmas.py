"""Lemmatization that uses the corpus vocabulary as its dictionary.

Spelling rules generate candidate lemmas for each word, and the candidate that occurs most often in the corpus
is selected, so ``hoping`` becomes ``hope`` and ``helping`` becomes ``help``. If no candidate occurs, the first
is used, which for an ambiguous suffix is the word itself. Lemmas are resolved once per distinct word and context,
and the documents are then joined to the resulting lookup table.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.english import (
    CONTEXTS,
    is_irregular_form,
    is_term,
    lemma_candidates,
    sentences,
    treebank_tokens,
    word_class,
    word_context,
)
from fitloom.models.stored import PersistableModel
from fitloom.operators.joins import estimate_lookup_bytes, lookup_join
from fitloom.operators.terms import normalize_stop_words
from fitloom.runtime import materialize, repartition_small_scan


@dataclass(eq=False)
class Lemmatizer(PersistableModel):
    """Replaces the ``text`` column with ``terms``, a sorted array of its lemmas with stop words removed.

    The other columns must uniquely identify a row. ``dictionary`` contains only the words that change and maps
    each context to a lemma, or to null for a stop word. Any other word is its own lemma.
    """

    text: str
    dictionary: DataFrame
    table_bytes: int

    def _transform(self, dataset: DataFrame) -> DataFrame:
        key_cols = [name for name in dataset.columns if name != self.text]
        tokens_df = lookup_join(
            _explode_tokens(dataset, self.text),
            self.dictionary,
            "word",
            "left",
            table_bytes=self.table_bytes,
        )
        lemma = F.when(
            F.col("lemmas").isNotNull(),
            F.col("lemmas")[word_context("word", "previous", "following")],
        )
        lemmas_df = tokens_df.select(
            *key_cols, lemma.when(is_term(F.col("word")), F.col("word")).alias("lemma")
        )
        return lemmas_df.groupBy(*key_cols).agg(
            F.sort_array(F.collect_list("lemma")).alias("terms")
        )


def fit_lemmatizer(
    docs_df: DataFrame, text_col: str, stop_words_df: DataFrame
) -> Lemmatizer:
    """Fit a lemmatizer by selecting a lemma for every word in ``text_col`` in each possible context."""
    words_df = _explode_tokens(docs_df.select(text_col), text_col).selectExpr(
        "word", "1 AS uses", "false AS is_stop"
    )
    words_df = words_df.unionByName(
        normalize_stop_words(stop_words_df).selectExpr(
            "term AS word", "0 AS uses", "true AS is_stop"
        )
    )
    vocab_df = materialize(
        words_df.groupBy("word").agg(
            F.sum("uses").alias("uses"), F.max("is_stop").alias("is_stop")
        )
    )

    word_classes_df = (
        repartition_small_scan(vocab_df.filter(is_term(F.col("word"))))
        .select(
            "word",
            F.col("is_stop").alias("is_stop_word"),
            F.explode(F.lit(list(CONTEXTS))).alias("context"),
        )
        .withColumn("word_class", word_class("word", "context"))
    )
    candidates_df = word_classes_df.select(
        "*", F.posexplode(lemma_candidates("word", "word_class")).alias("rank", "lemma")
    )
    best_lemmas_df = (
        candidates_df.join(vocab_df.withColumnRenamed("word", "lemma"), "lemma", "left")
        .withColumn("lemma", F.expr("IF(is_stop_word OR is_stop, NULL, lemma)"))
        .withColumn(
            "uses",
            F.when(
                (F.col("lemma") != F.col("word")) & ~is_irregular_form("lemma"),
                F.col("uses"),
            ),
        )
        .groupBy("word", "context")
        .agg(F.expr("max_by(lemma, struct(coalesce(uses, 0), -rank)) AS lemma"))
    )
    dictionary_df = materialize(
        best_lemmas_df.groupBy("word")
        .agg(F.expr("map_from_entries(collect_list(struct(context, lemma))) AS lemmas"))
        .filter("exists(map_values(lemmas), lemma -> NOT lemma <=> word)")
    )
    table_bytes = dictionary_df.agg(
        (1 + len(CONTEXTS)) * estimate_lookup_bytes("word")
    ).first()[0]
    return Lemmatizer(text_col, dictionary_df, table_bytes)


def _explode_tokens(docs_df: DataFrame, text_col: str) -> DataFrame:
    """Return one row per lowercase token (``word``), with the ``previous`` and ``following`` tokens in its sentence.

    A document without tokens produces a single row with nulls in these columns.
    """
    sentences_df = docs_df.withColumn("_sentence", F.explode_outer(sentences(text_col)))
    tokens_df = sentences_df.withColumn(
        "_tokens", treebank_tokens(F.lower("_sentence"))
    )
    adjacent_tokens = {
        "previous": F.expr("get(_tokens, _at - 1)"),
        "following": F.expr("get(_tokens, _at + 1)"),
    }
    exploded_df = tokens_df.select(
        "*", F.posexplode_outer("_tokens").alias("_at", "word")
    )
    return exploded_df.withColumns(adjacent_tokens).drop(
        text_col, "_sentence", "_tokens", "_at"
    )
