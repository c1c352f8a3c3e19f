"""Deterministic train/test splitting and sampling, plus diagnostics for the resulting splits."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.hashing import hash_bucket, seeded_digest, uniform
from fitloom.operators.joins import lookup_join
from fitloom.operators.ordering import with_running_totals
from fitloom.operators.profiling import has_missing_values
from fitloom.operators.reshaping import unpivot_as_strings, pad_with_null_rows
from fitloom.runtime import materialize

TRAIN, TEST = "train", "test"

# A prefix of four hex digits divides a stratum into 65,536 buckets of equal expected size.
HASH_PREFIX_LENGTH = 4


@dataclass(frozen=True)
class HashSplit:
    """A deterministic train/test split based on a seeded hash of ``key``.

    It requires no shuffle, and assignments are unaffected by row order, added rows or task retries.
    """

    key: str
    seed: int
    train_percent: int

    def bucket(self) -> Column:
        """Return the row's hash bucket (0-99). Buckets below ``train_percent`` form the training set."""
        return hash_bucket(self.key, self.seed, 100)

    def is_train(self) -> Column:
        """Return a boolean column that is true for training rows."""
        return self.bucket() < self.train_percent

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``split`` column containing ``train`` or ``test``."""
        return df.withColumn("split", F.when(self.is_train(), TRAIN).otherwise(TEST))

    def sides(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the training and test DataFrames."""
        return df.filter(self.is_train()), df.filter(~self.is_train())


def stratified_split(
    df: DataFrame, stratum: str, key: str, seed: int, train_percent: int
) -> DataFrame:
    """Add a ``split`` column assigning exactly ``train_percent`` of each stratum, rounded down, to training.

    Within a stratum, the rows whose unique ``key`` has the lowest seeded hashes form the training set.
    Only the cutoff row has to be found, so the full table is never sorted or shuffled.
    """
    keyed_df = df.withColumns(
        {
            # Null is its own stratum, so encode it as a non-null join key.
            "_stratum": F.coalesce(
                F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit("null")
            ),
            "_place": F.struct(seeded_digest(key, seed).alias("digest"), F.col(key)),
        }
    )
    cutoffs_df = materialize(_find_train_cutoffs(keyed_df, train_percent))
    split_name = F.when(F.col("_place") <= F.col("_last"), TRAIN).otherwise(TEST)
    return lookup_join(keyed_df, cutoffs_df, "_stratum", "left").select(
        *df.columns, split_name.alias("split")
    )


def _find_train_cutoffs(keyed_df: DataFrame, train_percent: int) -> DataFrame:
    """Find each stratum's training cutoff ``_last``, using hash prefix counts to rank only the bucket containing it."""
    bucketed_df = keyed_df.withColumn(
        "_slice",
        F.concat(F.substring("_place.digest", 1, HASH_PREFIX_LENGTH), "_stratum"),
    )
    window = Window.partitionBy("_stratum")
    bucket_counts_df = (
        bucketed_df.groupBy("_stratum", "_slice")
        .count()
        .withColumns(
            {
                "total": F.sum("count").over(window),
                "so_far": F.sum("count").over(window.orderBy("_slice")),
            }
        )
    )
    cutoff_rank = F.expr(f"total * {train_percent:d} DIV 100 - (so_far - count)")
    cutoff_buckets_df = bucket_counts_df.filter(
        cutoff_rank.between(1, F.col("count"))
    ).select("_slice", cutoff_rank.alias("_wanted"))
    return (
        lookup_join(bucketed_df, materialize(cutoff_buckets_df), "_slice")
        .withColumn(
            "_rank", F.row_number().over(Window.partitionBy("_slice").orderBy("_place"))
        )
        .filter("_rank = _wanted")
        .select("_stratum", F.col("_place").alias("_last"))
    )


def get_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test DataFrames based on an existing ``split`` column."""
    return df.filter(F.col("split") == TRAIN), df.filter(F.col("split") == TEST)


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Sample each value of ``key`` with probability ``fraction``, deterministically across runs."""
    return df.filter(uniform(key, seed) < fraction)


def _count_rows_per_split(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(
        F.count_if(F.col("split") == TRAIN).alias("train_rows"),
        F.count_if(F.col("split") == TEST).alias("test_rows"),
    )


def label_overlap(df: DataFrame, label: str) -> DataFrame:
    """Count training and test rows per label, with ``presence`` indicating which splits contain it.

    Aggregating avoids a many-to-many join of the two splits on the label.
    """
    presence_sql = "CASE WHEN test_rows = 0 THEN 'train_only' WHEN train_rows = 0 THEN 'test_only' ELSE 'both' END"
    return _count_rows_per_split(df, label).withColumn("presence", F.expr(presence_sql))


def distinct_labels_per_side(overlap_df: DataFrame) -> DataFrame:
    """Count the distinct labels in each split and in both, given the output of ``label_overlap``."""
    return overlap_df.selectExpr(
        "count_if(train_rows > 0) AS train_labels",
        "count_if(test_rows > 0) AS test_labels",
        "count_if(presence = 'both') AS shared_labels",
    )


def unseen_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each column, count the test categories and rows that an encoder fitted on the training set could not encode."""
    counts_df = _count_rows_per_split(
        unpivot_as_strings(df, columns, "category", keep=["split"]),
        "column_name",
        "category",
    )
    is_unseen = "category IS NOT NULL AND train_rows = 0"
    return (
        pad_with_null_rows(counts_df, columns)
        .groupBy("column_name")
        .agg(
            F.expr(
                "count_if(category IS NOT NULL AND train_rows > 0) AS train_categories"
            ),
            F.expr(
                "count_if(category IS NOT NULL AND test_rows > 0) AS test_categories"
            ),
            F.expr(f"count_if({is_unseen}) AS unseen_categories"),
            F.expr(f"sum(IF({is_unseen}, test_rows, 0)) AS unseen_rows"),
            F.expr("coalesce(sum(IF(category IS NULL, test_rows, 0)), 0) AS null_rows"),
        )
    )


def split_audit(df: DataFrame, label: str, columns: Sequence[str]) -> DataFrame:
    """Count all rows and rows with missing ``columns`` values per split and label, with split totals and label share."""
    counts_df = df.groupBy("split", label).agg(
        F.count("*").alias("n_rows"),
        F.count_if(has_missing_values(df, columns)).alias("n_incomplete"),
    )
    return with_running_totals(
        counts_df, ["n_rows", "n_incomplete"], [label], ["split"]
    ).select(
        *counts_df.columns,
        F.col("n_rows_total").alias("split_rows"),
        F.col("n_incomplete_total").alias("split_incomplete"),
        (F.col("n_rows") / F.col("n_rows_total")).alias("share"),
    )
