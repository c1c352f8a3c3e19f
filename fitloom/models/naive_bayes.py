"""Binary multinomial naive Bayes on raw terms, with no feature hashing or vocabulary size limit."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.numbers import binarize
from fitloom.models.stored import PersistableModel
from fitloom.operators.joins import estimate_lookup_bytes, lookup_join
from fitloom.runtime import materialize


@dataclass(eq=False)
class TermNaiveBayes(PersistableModel):
    """Replaces the ``terms`` array column with ``log_odds`` and ``prediction``.

    The other columns must uniquely identify a row. ``evidence`` is a lookup table of each ``term`` with its
    per-class counts, ``n_neg`` and ``n_pos``, and its log-likelihood ratio, ``log_ratio``. Terms not seen
    during training are ignored.
    """

    evidence: DataFrame
    table_bytes: int
    prior_log_odds: float

    def _transform(self, dataset: DataFrame) -> DataFrame:
        key_cols = [name for name in dataset.columns if name != "terms"]
        terms_df = dataset.select(*key_cols, F.explode_outer("terms").alias("term"))
        log_odds = F.coalesce(F.sum("log_ratio"), F.lit(0.0)) + self.prior_log_odds
        return (
            lookup_join(
                terms_df, self.evidence, "term", "left", table_bytes=self.table_bytes
            )
            .groupBy(*key_cols)
            .agg(log_odds.alias("log_odds"))
            .withColumn("prediction", binarize("log_odds", 0.0))
        )


def fit_term_naive_bayes(train_df: DataFrame) -> TermNaiveBayes:
    """Fit naive Bayes on ``terms`` and a 0/1 ``label`` in one scan, with Laplace (add-one) smoothing."""
    # Append a null sentinel term to each row so that the same aggregation also counts the rows per class.
    terms_df = train_df.select(
        "label", F.expr("explode(array_append(terms, NULL)) AS term")
    )
    counts_df = materialize(
        terms_df.groupBy("term").agg(
            F.expr("count_if(label = 0) AS n_neg"),
            F.expr("count_if(label = 1) AS n_pos"),
        )
    )
    totals = counts_df.select(
        estimate_lookup_bytes("term").alias("table_bytes"),
        F.expr("coalesce(sum(IF(term IS NULL, n_neg, 0)), 0) + 1 AS neg_rows"),
        F.expr("coalesce(sum(IF(term IS NULL, n_pos, 0)), 0) + 1 AS pos_rows"),
        F.expr("sum(IF(term IS NULL, 0, n_neg + 1)) AS neg_terms"),
        F.expr("sum(IF(term IS NULL, 0, n_pos + 1)) AS pos_terms"),
    ).first()
    log_ratio = F.log((F.col("n_pos") + 1) / totals.pos_terms) - F.log(
        (F.col("n_neg") + 1) / totals.neg_terms
    )
    evidence_df = counts_df.filter(F.col("term").isNotNull()).withColumn(
        "log_ratio", log_ratio
    )
    return TermNaiveBayes(
        evidence_df, totals.table_bytes, math.log(totals.pos_rows / totals.neg_rows)
    )
