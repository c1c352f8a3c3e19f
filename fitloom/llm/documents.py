"""Document DataFrame helpers shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.hashing import uniform
from fitloom.operators.joins import lookup_join
from fitloom.runtime import materialize


def row_key() -> Column:
    """Build a ``key`` that identifies documents even with duplicate or null ids. It sorts by ``doc_id``, nulls last."""
    id_is_null = F.isnull("doc_id").alias("no_id")
    text_hash = F.xxhash64("text").alias("text_hash")
    return F.struct(
        id_is_null, F.col("doc_id").cast("long").alias("doc_id"), text_hash
    ).alias("key")


def nest_document(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest each row in a ``doc`` struct alongside ``columns`` to avoid name collisions with temporary columns."""
    return docs.select(F.struct("*").alias("doc"), *columns)


def unnest_document(nested: DataFrame, *columns: Column | str) -> DataFrame:
    """Undo ``nest_document`` and append ``columns``, replacing any existing columns of the same name."""
    structs = nested.select("doc", F.struct(*columns).alias("added"))
    original_cols, added_cols = (field.dataType.names for field in structs.schema)
    retained_cols = [
        name for name in original_cols if name.lower() not in map(str.lower, added_cols)
    ]
    return structs.select(
        *(F.col("doc")[name].alias(name) for name in retained_cols), "added.*"
    )


def with_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of ``struct`` as columns."""
    return unnest_document(nest_document(docs, struct.alias("fields")), "fields.*")


def sample_at_most(df: DataFrame, key: str, max_rows: int, seed: int = 0) -> DataFrame:
    """Downsample a materialised ``df`` by key hash to about ``max_rows``, never more. Return it as is if it fits."""
    if (n_rows := df.count()) <= max_rows:
        return df
    random_value = uniform(key, seed)
    return materialize(
        df.filter(random_value * n_rows < max_rows)
        .orderBy(random_value, key)
        .limit(max_rows)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_examples: int, seed: int = 0
) -> DataFrame:
    """Return the ``text`` and binary ``label`` of at most ``max_examples`` documents, sampled by a hash of their id.

    Labels that are null, are neither 0 nor 1, or have no matching document are ignored. Ids are deduplicated, keeping
    the largest label and the first text in sort order.
    """
    valid = labels.select("doc_id", F.col(label).cast("double").alias(label)).filter(
        F.col(label).isin(0, 1)
    )
    matched = (
        valid.groupBy("doc_id")
        .agg(F.max(label).alias(label))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    examples = lookup_join(
        texts,
        sample_at_most(materialize(matched), "doc_id", max_examples, seed),
        "doc_id",
    )
    return (
        examples.groupBy("doc_id", label)
        .agg(F.min("text").alias("text"))
        .select("text", label)
    )
