"""Temperature-based mixing of corpus sources using only built-in Spark functions.

A source's weight is its token fraction raised to an exponent and normalised: 1 preserves the original distribution and
0 weights sources uniformly. Sources and blocks stay in DataFrames, so there is no limit on the number of either.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from fitloom.llm.documents import unnest_document, nest_document
from fitloom.operators.joins import lookup_join
from fitloom.operators.ordering import with_running_totals
from fitloom.runtime import materialize

# The default target entropy closes this fraction of the gap between the corpus's entropy and that of uniform weights.
DEFAULT_FLATTENING = 0.75
# Each pass over the sources evaluates every midpoint that the next five bisection steps could need.
HALVINGS_PER_PASS = 5
BISECTION_PASSES = 4


@dataclass(frozen=True)
class Mixture:
    """The selected ``exponent``, the mixed ``documents``, and per-source ``n_tokens``, ``weight`` and ``quota``."""

    exponent: float
    weights: DataFrame
    documents: DataFrame


def estimate_token_count() -> Column:
    """Estimate the token count as the number of whitespace-separated words plus one end-of-document token."""
    return F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)) + 1


def mix_sources(
    docs: DataFrame,
    *,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
    budget: int | None = None,
    n_tokens: Column | None = None,
    block_tokens: int = 2**16,
    seed: int = 0,
) -> Mixture:
    """Sample ``budget`` tokens (default: the corpus size) from documents with ``doc_id``, ``source`` and ``text``.

    The exponent is lowered from 1 until the weights reach ``target_entropy`` bits, or until a source would exceed
    ``max_epochs`` epochs. ``n_tokens`` overrides the estimate from ``estimate_token_count``.

    Each source's documents are hashed into blocks of up to roughly ``block_tokens``, and the block order is reshuffled
    every epoch. The last epoch stops before the first document that would exceed the source's quota. A document
    appears once per ``epoch`` that includes it, and sorting by ``position`` interleaves the blocks of all sources
    evenly. Only each source's cutoff is joined to the documents, which avoids sorting the text.

    A null source is a separate source, null or empty text counts as one token, and a null id is treated as a regular id.
    Duplicate rows are each counted, and are included or excluded together. Empty input gives an empty mixture with
    exponent 1. Existing ``epoch`` and ``position`` columns are overwritten.
    """
    sampling_keys = [
        F.struct("source").alias("origin"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    ]
    token_count = F.greatest(
        estimate_token_count() if n_tokens is None else n_tokens, F.lit(1)
    ).cast("long")
    doc_sizes = materialize(docs.select(*sampling_keys, token_count.alias("tokens")))
    sources = materialize(
        doc_sizes.groupBy("origin").agg(F.sum("tokens").alias("n_tokens"))
    )
    n_sources, total_tokens = sources.agg(
        F.count("*"), F.coalesce(F.sum("n_tokens"), F.lit(0))
    ).first()
    budget = total_tokens if budget is None else budget
    if n_sources and not 0 <= budget <= max_epochs * total_tokens:
        raise ValueError(
            f"a budget of {budget} tokens cannot be drawn from {total_tokens} in {max_epochs} epochs"
        )

    exponent, normaliser = 1.0, 1.0
    if n_sources:
        exponent, normaliser = _bisect_exponent(
            sources, n_sources, target_entropy, max_epochs / max(budget, 1)
        )
    quotas = (
        sources.withColumn("weight", F.pow("n_tokens", exponent) / normaliser)
        .withColumn("quota", F.round(F.col("weight") * budget).cast("long"))
        .withColumn("whole_epochs", F.expr("CAST(quota DIV n_tokens AS INT)"))
        .withColumn(
            "n_blocks",
            F.pow(2, F.ceil(F.log2(F.ceil(F.col("n_tokens") / block_tokens)))).cast(
                "long"
            ),
        )
    )
    plan = materialize(
        quotas.join(_partial_epoch_cutoffs(doc_sizes, quotas, seed), "origin", "left")
    )

    in_last_epoch = F.struct(
        _shuffled_block_position("whole_epochs", seed), "draw"
    ) <= F.col("last_place")
    n_copies = F.col("whole_epochs") + F.coalesce(in_last_epoch.cast("int"), F.lit(0))
    epochs = F.posexplode(F.array_repeat(F.lit(True), n_copies)).alias(
        "epoch", "is_read"
    )
    exploded = lookup_join(nest_document(docs, *sampling_keys), plan, "origin").select(
        "*", epochs
    )
    epochs_read = F.col("epoch") + (
        _shuffled_block_position("epoch", seed) + 0.5
    ) / F.col("n_blocks")
    mixed = unnest_document(
        exploded,
        "epoch",
        (epochs_read * F.col("n_tokens") / F.col("quota")).alias("position"),
    )
    return Mixture(
        exponent, plan.select("origin.source", "n_tokens", "weight", "quota"), mixed
    )


def _bisect_exponent(
    sources: DataFrame, n_sources: int, target_entropy: float | None, max_density: float
) -> tuple[float, float]:
    """Return the smallest exponent in [0, 1] that satisfies both limits, and its normalising constant.

    Entropy and density (the maximum weight per token) both decrease as the exponent increases.
    """
    low, (high,) = 0.0, _evaluate_exponents(sources, [1.0])
    if target_entropy is None:
        target_entropy = high.entropy + DEFAULT_FLATTENING * (
            math.log2(n_sources) - high.entropy
        )
    n_intervals = 2**HALVINGS_PER_PASS
    for _ in range(BISECTION_PASSES):
        grid = _evaluate_exponents(
            sources,
            [
                low + (high.exponent - low) * i / n_intervals
                for i in range(1, n_intervals)
            ],
        )
        while grid:
            mid = len(grid) // 2
            if grid[mid].entropy <= target_entropy and grid[mid].density <= max_density:
                high, grid = grid[mid], grid[:mid]
            else:
                low, grid = grid[mid].exponent, grid[mid + 1 :]
    return high.exponent, high.normaliser


def _evaluate_exponents(sources: DataFrame, exponents: list[float]) -> list[Row]:
    """Compute ``normaliser``, ``entropy`` (in bits) and ``density`` for each ``exponent``, in ascending order."""
    exploded = sources.select("n_tokens", F.explode(F.lit(exponents)).alias("exponent"))
    raw_weight = F.pow("n_tokens", "exponent")
    metrics = exploded.groupBy("exponent").agg(
        F.sum(raw_weight).alias("normaliser"),
        (
            F.log2(F.sum(raw_weight))
            - F.sum(raw_weight * F.log2(raw_weight)) / F.sum(raw_weight)
        ).alias("entropy"),
        (F.max(raw_weight / F.col("n_tokens")) / F.sum(raw_weight)).alias("density"),
    )
    return sorted(metrics.collect())


def _shuffled_block_position(epoch_col: str, seed: int) -> Column:
    """Return the position of a document's block within an epoch.

    The block count is a power of two, so any odd stride gives a permutation.
    """
    stride, offset = (
        F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), "origin", epoch_col), "n_blocks")
        for salt in (0, 1)
    )
    return (
        (F.pmod("draw", "n_blocks") * stride.bitwiseOR(1) + offset) % F.col("n_blocks")
    ).alias("slot")


def _partial_epoch_cutoffs(
    doc_sizes: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Return each source's partial-epoch cutoff, ``last_place``: a ``slot`` and a ``draw`` (null if no document fits).

    Running totals are computed per block, and per document only within the block where the quota is exhausted.
    """
    doc_blocks = lookup_join(doc_sizes, quotas, "origin").select(
        "origin",
        _shuffled_block_position("whole_epochs", seed),
        "draw",
        "tokens",
        F.expr("quota % n_tokens").alias("rest"),
    )
    block_sizes = doc_blocks.groupBy("origin", "slot", "rest").agg(
        F.sum("tokens").alias("tokens")
    )
    cutoff_blocks = materialize(
        with_running_totals(block_sizes, ["tokens"], ["slot"], by=["origin"])
        .withColumn("room", F.expr("rest - (tokens_so_far - tokens)"))
        .filter("0 <= room AND room < tokens")
        .select(F.struct("origin", "slot").alias("block"), "room")
    )
    cutoff_docs = lookup_join(
        doc_blocks.withColumn("block", F.struct("origin", "slot")),
        cutoff_blocks,
        "block",
    )
    tokens_by_hash = cutoff_docs.groupBy("origin", "slot", "room", "draw").agg(
        F.sum("tokens").alias("tokens")
    )
    within_quota = F.sum("tokens").over(
        Window.partitionBy("origin").orderBy("draw")
    ) <= F.col("room")
    candidates = tokens_by_hash.withColumn("draw", F.when(within_quota, F.col("draw")))
    return candidates.groupBy("origin").agg(
        F.max(F.struct("slot", "draw")).alias("last_place")
    )
