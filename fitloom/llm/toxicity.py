"""Predict toxicity categories with a classifier chain of logistic regression models.

Each model's features are binary indicators for the selected terms and the predicted probabilities of the preceding
categories. Training uses out-of-fold probabilities, with the row held out of both term selection and weight fitting,
so they are as uncertain as they will be at inference time.
"""

import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.sql import array_literal
from fitloom.llm.documents import sample_at_most, unnest_document, nest_document
from fitloom.llm.text_arrays import (
    NOT_ALPHANUMERIC,
    HashSet,
    TokenizedTexts,
    byte_slices,
    distinct,
    run_starts,
    text_udf,
)
from fitloom.models.stored import PersistableModel
from fitloom.operators.batches import register_pickle_by_value
from fitloom.runtime import materialize, repartition_small_scan

# Common English words for each category, used to weakly label toxic examples that have no category labels.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("kill", "murder", "shoot", "stab", "strangle"),
}
SEEDED_CATEGORIES = (*SEED_WORDS, "other_abuse", "toxic")

# A term is a whole word or a short byte prefix, which lets the model generalize across word endings.
STEM_BYTES = (3, 4, 5, 6)
COUNT_BATCH_BYTES = 2**21
# To be selected, a term must be overrepresented in some category with at least this log-likelihood ratio.
MIN_TERM_SIGNIFICANCE = 8.0
NON_TOXIC_PSEUDOCOUNT = 10

# Sentinel fold with no rows, so holding it out trains on the full dataset.
NO_FOLD = -1
ROWS_PER_BATCH = 2_000
MAX_ITERATIONS = 100
CONVERGENCE_TOLERANCE = 1e-8


def add_seed_labels(
    examples: DataFrame, seed_words: Mapping[str, Sequence[str]] = SEED_WORDS
) -> DataFrame:
    """Add a binary label column per category, set for ``toxic`` texts that contain one of its seed words.

    Toxic texts that match no category are labelled ``other_abuse``.
    """
    labels = {
        category: F.col("toxic")
        * F.col("text")
        .rlike(rf"(?iU)\b(?:{'|'.join(map(re.escape, words))})\b")
        .cast("int")
        for category, words in seed_words.items()
    }
    return examples.withColumns(labels).withColumn(
        "other_abuse", F.col("toxic") - F.greatest(F.lit(0), *labels)
    )


@dataclass(eq=False)
class ToxicityModel(PersistableModel):
    """Scores ``text``, adding a ``<category>_score`` probability column for each of the ``categories``.

    Each entry in ``links`` holds one classifier's weights for the ``terms``, then its weights for the preceding
    categories, then its intercept. The full text is the only input; a null or empty text has no terms. Rows are scored
    independently, so duplicates are preserved and empty input stays empty. Existing score columns are overwritten.
    """

    categories: list[str]
    terms: list[int]
    links: list[list[float]]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rows = nest_document(dataset, _term_indices(self.terms).alias("terms"))
        for place, link in enumerate(self.links):
            rows = rows.withColumn(f"p{place}", _predict_probability(link, place))
        return unnest_document(
            rows,
            *(
                F.col(f"p{place}").alias(f"{name}_score")
                for place, name in enumerate(self.categories)
            ),
        )


def fit_toxicity_chain(
    examples: DataFrame,
    categories: Sequence[str] = SEEDED_CATEGORIES,
    *,
    known_words: Sequence[str] = sum(SEED_WORDS.values(), ()),
    max_examples: int = 50_000,
    max_terms: int = 1024,
    n_folds: int = 3,
    penalty: float = 0.05,
) -> ToxicityModel:
    """Fit a classifier chain on ``text`` and one binary label column per category, in the order of ``categories``.

    Training uses a hash-based sample of at most ``max_examples`` texts. Each model's vocabulary is ``known_words`` plus
    up to ``max_terms`` terms selected on its own training folds. ``penalty`` is the L2 regularization strength.

    Rows with a null text or label are dropped, and texts are deduplicated by taking the maximum of each label. A
    category with no positive examples gets a small constant probability, which is 0.25 for an empty training set.
    """
    labels = [f"y{place}" for place in range(len(categories))]
    labelled_df = examples.select(
        "text",
        *(F.col(name).cast("double").alias(y) for name, y in zip(categories, labels)),
    )
    train_df = materialize(
        labelled_df.dropna().groupBy("text").agg(*(F.max(y).alias(y) for y in labels))
    )
    train_df = repartition_small_scan(
        sample_at_most(train_df, "text", max_examples)
    ).withColumn("fold", F.pmod(F.xxhash64("text"), n_folds))
    _, known_word_hashes = _term_hashes([word.encode() for word in known_words])
    predictive_terms = _select_predictive_terms(
        train_df, labels, max_terms, [NO_FOLD, *range(n_folds)]
    )
    vocabs = {
        fold: {*known_word_hashes[:, 0].tolist(), *fold_terms}
        for fold, fold_terms in predictive_terms.items()
    }
    terms = sorted(set().union(*vocabs.values()))
    term_masks = {
        fold: np.array([term in vocab for term in terms], bool)
        for fold, vocab in vocabs.items()
    }

    # Collapse examples with identical features, fold and labels into one weighted row.
    rows = materialize(
        train_df.withColumn("terms", _term_indices(terms))
        .groupBy("terms", "fold", *labels)
        .count()
    )
    links = []
    for place in range(len(categories)):
        has_next = place + 1 < len(categories)
        fold_links = _fit_links(
            rows,
            term_masks if has_next else {NO_FOLD: term_masks[NO_FOLD]},
            place,
            penalty,
        )
        links.append(
            np.delete(
                fold_links.pop(NO_FOLD), np.flatnonzero(~term_masks[NO_FOLD])
            ).tolist()
        )
        if fold_links:
            oof_probs = (
                F.when(F.col("fold") == fold, _predict_probability(link, place))
                for fold, link in fold_links.items()
            )
            rows = materialize(rows.withColumn(f"p{place}", F.coalesce(*oof_probs)))
    return ToxicityModel(list(categories), sorted(vocabs[NO_FOLD]), links)


def _term_hashes(texts: Sequence[bytes]) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the lowercased words and one row of hashes per word: the whole-word hash, then the stem hashes."""
    words = TokenizedTexts(
        [text.decode(errors="replace").lower().encode() for text in texts],
        NOT_ALPHANUMERIC,
    )
    return words, np.column_stack([~words.hashes(), *map(words.hashes, STEM_BYTES)])


def _expand_training_folds(rows: DataFrame, left_out: Iterable[int]) -> DataFrame:
    """Replicate each row once per held-out fold in ``left_out``, excluding the row's own ``fold``."""
    return rows.withColumn("left_out", F.explode(F.lit(list(left_out)))).filter(
        "fold <> left_out"
    )


def _select_predictive_terms(
    df: DataFrame, labels: list[str], max_terms: int, left_out: list[int]
) -> dict[int, list[int]]:
    """For each held-out fold, select the significant terms with the highest smoothed positive rate in any category.

    Ranking by the log-likelihood ratio itself would favour common words with only a small effect size.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fold_batches = (
            b.filter(pc.equal(b["fold"], fold))
            for b in batches
            for fold in b["fold"].unique()
        )
        for batch in fold_batches:
            for rows, (texts,) in byte_slices(
                batch["text"], max_bytes=COUNT_BATCH_BYTES
            ):
                words, hashes = _term_hashes(texts)
                terms_per_text = [
                    distinct(hashes[start:end].ravel())
                    for start, end in pairwise(words.bounds)
                ]
                terms = np.concatenate(terms_per_text).view(np.int64)
                order = terms.argsort()
                text_indices = np.arange(len(texts)).repeat(
                    list(map(len, terms_per_text))
                )[order]
                group_starts = run_starts(terms[order])
                sums = {
                    y: np.add.reduceat(
                        batch[y][rows].to_numpy()[text_indices], group_starts
                    )
                    for y in labels
                }
                keys = {
                    "term": terms[order[group_starts]],
                    "fold": pa.repeat(batch["fold"][0], len(group_starts)),
                }
                yield pa.record_batch(
                    {**keys, "n": np.diff(group_starts, append=len(terms)), **sums}
                )

    def log_likelihood_ratio(label: str) -> Column:
        n_pos = F.col(label)
        n_neg = F.col("n") - F.col(label)
        n = F.col("n")
        base_rate = F.col(f"usual_{label}")
        neg_log_ratio = F.when(
            n_neg > 0, n_neg * F.log(n_neg / (n * (1 - base_rate)))
        ).otherwise(0.0)
        return F.when(
            n_pos > n * base_rate,
            n_pos * F.log(n_pos / (n * base_rate)) + neg_log_ratio,
        )

    base_rates_df = (
        _expand_training_folds(df, left_out)
        .groupBy("left_out")
        .agg(*(F.avg(y).alias(f"usual_{y}") for y in labels))
    )
    schema = ", ".join(
        ["term BIGINT, fold BIGINT, n BIGINT", *(f"{y} DOUBLE" for y in labels)]
    )
    sum_exprs = [F.sum(name).alias(name) for name in ["n", *labels]]
    counts = (
        df.mapInArrow(count_terms, schema)
        .groupBy("term", "fold")
        .agg(*sum_exprs)
        .repartition("term")
    )
    totals_df = (
        _expand_training_folds(counts, left_out)
        .groupBy("term", "left_out")
        .agg(*sum_exprs)
    )
    is_significant = (
        F.greatest(F.lit(0.0), *map(log_likelihood_ratio, labels))
        >= MIN_TERM_SIGNIFICANCE
    )
    significant_df = materialize(
        totals_df.join(F.broadcast(base_rates_df), "left_out").filter(is_significant)
    )
    smoothed_rate = F.greatest(F.lit(0.0), *labels) / (
        F.col("n") + NON_TOXIC_PSEUDOCOUNT
    )

    def collect_top_terms(fold: int) -> list[int]:
        ranked_df = significant_df.filter(F.col("left_out") == fold).orderBy(
            smoothed_rate.desc(), "term"
        )
        return [row.term % 2**64 for row in ranked_df.limit(max_terms).collect()]

    return {fold: collect_top_terms(fold) for fold in left_out}


def _term_indices(terms: list[int]) -> Column:
    """Return an array column with the sorted indices of the ``terms`` that occur in ``text``."""
    vocab = HashSet(np.array(terms, np.uint64))

    def find_terms(texts: Sequence[bytes]) -> pa.Array:
        words, hashes = _term_hashes(texts)
        match_indices, vocab_indices = vocab.find(hashes.ravel())
        pairs = distinct(
            words.text_of(match_indices // hashes.shape[1]) << 32 | vocab_indices
        )
        return pa.ListArray.from_arrays(
            pairs.searchsorted(np.arange(len(texts) + 1) << 32), pairs.astype(np.int32)
        )

    return text_udf(find_terms, "ARRAY<INT>")("text")


def _fit_links(
    rows: DataFrame, term_masks: Mapping[int, np.ndarray], place: int, penalty: float
) -> dict[int, list]:
    """Fit the classifier at chain index ``place`` once per held-out fold in ``term_masks``.

    Each mask marks the terms that may get a nonzero weight. The row count is bounded, so each fit runs in one task.
    """
    n_terms = len(term_masks[NO_FOLD])

    def fit_fold(group: pa.Table) -> pa.Table:
        terms = group["terms"].combine_chunks()
        term_mask = term_masks[group["left_out"][0].as_py()]
        row_indices = terms.value_parent_indices().to_numpy()
        term_indices = terms.flatten().to_numpy()
        x_terms = np.zeros((len(group), term_mask.sum()), bool)
        is_selected = term_mask[term_indices]
        x_terms[
            row_indices[is_selected], term_mask.cumsum()[term_indices[is_selected]] - 1
        ] = True
        x_chain = np.column_stack(
            [*(group[f"p{i}"] for i in range(place)), np.ones(len(group))]
        )
        link = np.zeros(n_terms + place + 1)
        is_fitted = np.append(term_mask, [True] * (place + 1))
        link[is_fitted] = _fit_logistic_irls(
            x_terms,
            x_chain,
            group[f"y{place}"].to_numpy(),
            group["count"].to_numpy(),
            penalty,
        )
        return pa.table({"left_out": group["left_out"][:1], "link": [link]})

    fold_groups = (
        _expand_training_folds(rows, term_masks)
        .repartitionById(len(term_masks), "left_out")
        .groupBy("left_out")
    )
    fold_links = dict(
        fold_groups.applyInArrow(fit_fold, "left_out INT, link ARRAY<DOUBLE>").collect()
    )
    return {
        fold: fold_links.get(fold, [0.0] * (n_terms + place) + [_prior_log_odds(0, 0)])
        for fold in term_masks
    }


def _prior_log_odds(n_positive: float, n_rows: float) -> float:
    return math.log((n_positive + 0.25) / (n_rows - n_positive + 0.75))


def _fit_logistic_irls(
    x_terms: np.ndarray,
    x_chain: np.ndarray,
    y: np.ndarray,
    counts: np.ndarray,
    penalty: float,
) -> list:
    """Fit an L2-regularized logistic regression by iteratively reweighted least squares.

    The design matrix is ``x_terms`` followed by ``x_chain``, whose last column is the intercept.
    """
    weights, ridge = np.zeros((2, x_terms.shape[1] + x_chain.shape[1]))
    weights[-1], ridge[:-1] = _prior_log_odds(counts @ y, counts.sum()), penalty
    for _ in range(MAX_ITERATIONS if y.min() < y.max() else 0):
        gradient = ridge * weights
        hessian = np.diag(ridge)
        for start in range(0, len(y), ROWS_PER_BATCH):
            batch = slice(start, start + ROWS_PER_BATCH)
            design = np.hstack([x_terms[batch], x_chain[batch]])
            probs = np.exp(-np.logaddexp(0, -design @ weights))
            gradient += (counts[batch] * (probs - y[batch])) @ design
            design *= np.sqrt(counts[batch] * probs * (1 - probs))[:, None]
            hessian += design.T @ design
        step = np.linalg.solve(hessian, gradient)
        # A full Newton step overshoots far from the minimum, so scale it to move no weight by more than 1.
        weights -= step / max(1.0, np.abs(step).max())
        if gradient @ step < CONVERGENCE_TOLERANCE:
            break
    return weights.tolist()


def _predict_probability(link: list[float], place: int) -> Column:
    """Return the probability predicted by the classifier ``link`` at chain index ``place``.

    The inputs are the ``terms`` column and the preceding probabilities, ``p0`` through ``p{place - 1}``.
    """
    n_terms = len(link) - place - 1
    weights = F.expr(array_literal(link[:n_terms], "DOUBLE"))
    margin = F.aggregate(
        "terms", F.lit(link[-1]), lambda acc, term: acc + weights[term]
    )
    margin += sum(weight * F.col(f"p{i}") for i, weight in enumerate(link[n_terms:-1]))
    return 1 / (1 + F.exp(-margin))


register_pickle_by_value(__name__)
