"""Document quality scoring with kernel ridge regression on text statistics.

Random Fourier features approximate a Gaussian kernel with a dot product (Rahimi and Recht, 2007), so fitting needs only
fixed-size normal equations summed across partitions. Isotonic regression then calibrates the scores to probabilities.
"""

import math
import operator
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.documents import unnest_document, nest_document
from fitloom.llm.text_arrays import text_udf
from fitloom.models.stored import PersistableModel
from fitloom.operators.batches import aggregate_batches, register_pickle_by_value
from fitloom.runtime import materialize

PUNCTUATION = ".,;:'\"()-"
CHARACTER_CLASSES = {
    "capital": string.ascii_uppercase,
    "digit": string.digits,
    "space": string.whitespace,
    "punctuation": PUNCTUATION,
    "emphasis": "!?",
    "symbol": "".join(
        char for char in string.punctuation if char not in PUNCTUATION + "!?"
    ),
}
CHARACTER_CLASS_MASKS = np.array(
    [
        [chr(byte) in chars for byte in range(256)]
        for chars in CHARACTER_CLASSES.values()
    ],
    float,
)
SENTENCE_ENDS = (b".", b"!", b"?", b'"')
SHORT_WORD_BYTES = 3
N_STATISTICS = len(CHARACTER_CLASSES) + 9

# Lower bound on the feature scale, so that standardising a near-constant feature does not amplify tiny changes.
MIN_FEATURE_SCALE = 0.05
N_FOLDS = 5
CALIBRATION_DIGITS = 2
# Each task outputs megabytes of normal equations, so its input should be larger than that.
ROWS_PER_TASK = 20_000


def text_statistics(text: bytes) -> list[float]:
    """Compute log-scaled sizes and square-root-scaled ratios that indicate all-caps text, markup, menus and repetition."""
    words = text.lower().split()
    if not words:
        return [0.0] * N_STATISTICS
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    sizes = [len(words), len(words) / len(lines), lengths.sum() / len(words)]
    ratios = [
        *(
            CHARACTER_CLASS_MASKS
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / len(text)
        ),
        np.count_nonzero(lengths <= SHORT_WORD_BYTES) / len(words),
        1 - len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith(SENTENCE_ENDS) for line in lines) / len(lines),
    ]
    return [*map(math.log, sizes), *map(math.sqrt, ratios)]


def fourier_features(
    statistics: np.ndarray, frequencies: np.ndarray, phases: np.ndarray
) -> np.ndarray:
    """Return features whose dot products approximate the kernel, plus a final column of ones for the intercept."""
    features = math.sqrt(2 / len(phases)) * np.cos(statistics @ frequencies + phases)
    return np.column_stack([features, np.ones(len(features))])


@dataclass(eq=False)
class QualityModel(PersistableModel):
    """Adds ``score``, the probability that ``text`` is high quality, and ``predicted``, which is 1 if ``score >= 0.5``.

    The score depends only on the text, which is not truncated. Null or blank text scores 0. Rows are scored
    independently, so duplicates are preserved and empty input gives empty output. Existing output columns are
    overwritten.
    """

    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fourier_params = (self.frequencies, self.phases)
        weights = self.weights
        curve = (self.ridge_scores, self.probabilities)

        def score_batch(texts: Sequence[bytes]) -> np.ndarray:
            raw_scores = (
                fourier_features(
                    np.array(_batch_text_statistics(texts)), *fourier_params
                )
                @ weights
            )
            return np.interp(raw_scores, *curve) * [
                bool(text.strip()) for text in texts
            ]

        scored = nest_document(
            dataset, text_udf(score_batch, "DOUBLE")("text").alias("score")
        )
        return unnest_document(
            scored, "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
        )

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Filter ``docs`` to the rows predicted to be high quality, leaving their columns unchanged."""
        return unnest_document(
            self.transform(nest_document(docs, F.col("text"))).filter("predicted = 1")
        )


def fit_quality_model(
    examples: DataFrame,
    label: str = "quality",
    *,
    n_features: int = 256,
    bandwidth: float = math.sqrt(N_STATISTICS),
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on ``text`` and a binary ``label`` (1 for good, 0 for bad), ignoring null and other labels.

    ``bandwidth`` is in standard deviations of the statistics. A single scan aggregates the normal equations for five
    folds, so the calibration curve is fitted on out-of-fold scores. Blank examples are excluded, and duplicates are
    each counted. With no examples, the model scores all non-blank text 0.5.
    """
    valid_examples = examples.filter(
        F.col(label).cast("double").isin(0, 1) & F.col("text").rlike(r"\S")
    )
    train_df = materialize(
        valid_examples.select(
            text_udf(_batch_text_statistics, "ARRAY<DOUBLE>")("text").alias(
                "statistics"
            ),
            F.col(label).cast("double").alias("label"),
            F.pmod(F.xxhash64("text"), N_FOLDS).alias("fold"),
        )
    )
    stddev_exprs = (F.stddev_pop(F.col("statistics")[i]) for i in range(N_STATISTICS))
    n_rows, *stddevs = train_df.agg(F.count("*"), *stddev_exprs).first()
    train_df = train_df.coalesce(1 + n_rows // ROWS_PER_TASK)
    scales = bandwidth * np.array(
        [max(stddev or 0.0, MIN_FEATURE_SCALE) for stddev in stddevs]
    )
    rng = np.random.default_rng(seed)
    frequencies = rng.standard_normal((N_STATISTICS, n_features)) / scales[:, None]
    phases = rng.uniform(0, 2 * math.pi, n_features)

    def compute_features(statistics: pa.Array) -> np.ndarray:
        return fourier_features(
            statistics.flatten().to_numpy().reshape(-1, N_STATISTICS),
            frequencies,
            phases,
        )

    def build_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.column_stack(
            [compute_features(batch["statistics"]), batch["label"]]
        )
        fold_matrices = (
            augmented[batch["fold"].to_numpy() == fold] for fold in range(N_FOLDS)
        )
        return np.array([matrix[:, :-1].T @ matrix for matrix in fold_matrices])

    def solve(equations: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            equations[:, :-1] + penalty * np.eye(n_features + 1), equations[:, -1]
        )

    equations_by_fold = aggregate_batches(
        train_df, build_normal_equations, operator.add, max_rows=2_000
    )
    if equations_by_fold is None:
        return QualityModel(
            frequencies, phases, np.zeros(n_features + 1), np.zeros(1), np.full(1, 0.5)
        )
    total_equations = equations_by_fold.sum(axis=0)
    cv_weights = np.array(
        [
            solve(total_equations - fold_equations)
            for fold_equations in equations_by_fold
        ]
    )

    def score_out_of_fold(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        return pa.array(
            (compute_features(statistics) @ cv_weights.T)[
                np.arange(len(folds)), folds.to_numpy()
            ]
        )

    curve = _fit_calibration_curve(
        train_df, F.arrow_udf(score_out_of_fold, "DOUBLE")("statistics", "fold")
    )
    return QualityModel(frequencies, phases, solve(total_equations), *curve)


def _batch_text_statistics(texts: Sequence[bytes]) -> list[list[float]]:
    return list(map(text_statistics, texts))


def _fit_calibration_curve(
    train_df: DataFrame, score: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return the knots of an isotonic curve from score to positive rate. Rounding the scores bounds the knot count."""
    bins = train_df.select(
        F.round(score, CALIBRATION_DIGITS).alias("features"), "label"
    ).groupBy("features")
    positive_rates = bins.agg(
        F.avg("label").alias("label"), F.count("*").cast("double").alias("weight")
    )
    curve = IsotonicRegression(weightCol="weight").fit(
        materialize(positive_rates.coalesce(1))
    )
    return curve.boundaries.toArray(), curve.predictions.toArray().clip(0, 1)


register_pickle_by_value(__name__)
