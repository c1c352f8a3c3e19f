"""Cross-validated grid search over the hash width and penalty of a TF-IDF logistic regression model.

Terms are hashed once per width, and MLlib fits several folds concurrently on the cached counts. Each fold's document
frequencies are computed from its own training rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.numbers import binarize
from fitloom.functions.vectors import from_ml_sparse
from fitloom.models.classifiers import fit_classifier
from fitloom.models.matrices import as_arrow_lists, as_rows
from fitloom.models.stored import PersistableModel
from fitloom.models.text_features import (
    SparseFeatureConverter,
    fit_idf,
    build_hashing_tf,
)
from fitloom.operators.curves import curve_areas
from fitloom.runtime import CONCURRENT_FITS, run_concurrently, training_rows


@dataclass(eq=False)
class LogisticScorer(PersistableModel):
    """Adds ``score``, the margin for the sparse ``features`` column, and ``prediction``, the score thresholded at 0."""

    weights: np.ndarray
    intercept: float

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = self.weights[None]
        intercept = self.intercept

        @F.arrow_udf("DOUBLE")
        def compute_margin(features: pa.Array) -> pa.Array:
            return pa.array(as_rows(features).dot(weights)[0] + intercept)

        return dataset.withColumn("score", compute_margin("features")).withColumn(
            "prediction", binarize("score", 0.0)
        )


@dataclass(frozen=True)
class GridSearchTrial:
    """One hyperparameter combination and its ROC AUC per fold. The AUC is ``None`` for a single-class fold."""

    width: int
    penalty: float
    fold_aucs: list[float | None]

    @property
    def mean_auc(self) -> float | None:
        """The mean AUC over the folds where it is defined."""
        aucs = [auc for auc in self.fold_aucs if auc is not None]
        return sum(aucs) / len(aucs) if aucs else None


@dataclass(frozen=True)
class GridSearchResult:
    """All trials, the best trial, and the best model refitted on the full training set."""

    settings: list[GridSearchTrial]
    best: GridSearchTrial
    model: PipelineModel


def search_tfidf_logistic(
    train_df: DataFrame,
    fold_col: Column,
    n_folds: int,
    *,
    widths: Sequence[int],
    penalties: Sequence[float],
    max_iterations: int,
) -> GridSearchResult:
    """Cross-validate on ``terms`` and a 0/1 ``label``, breaking ties by smaller width, then larger penalty."""
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {n_folds}")
    tf_model = PipelineModel(
        [build_hashing_tf(width, f"counts_{width}") for width in widths]
    )
    tf_cols = [f"counts_{width}" for width in widths]
    tf_df = tf_model.transform(train_df).select(
        F.col("label").cast("int"), fold_col.cast("int").alias("fold"), *tf_cols
    )
    with training_rows(tf_df, n_fits=CONCURRENT_FITS) as (cached_df, _):
        class_sizes = np.zeros((n_folds + 1, 2), int)
        for fold_index, label, n_rows in (
            cached_df.groupBy("fold", "label").count().collect()
        ):
            class_sizes[fold_index, label] = n_rows

        def fit_fold(
            width: int, held_out_fold: int, fold_penalties: Sequence[float]
        ) -> tuple[np.ndarray, np.ndarray]:
            fit_df = cached_df.filter(F.col("fold") != held_out_fold).selectExpr(
                "label", f"counts_{width} AS counts"
            )
            fit_class_sizes = class_sizes.sum(axis=0) - class_sizes[held_out_fold]
            return _fit_models(
                fit_df, fit_class_sizes.tolist(), width, fold_penalties, max_iterations
            )

        fit_keys = product(widths, range(n_folds))
        fits = run_concurrently(
            train_df.sparkSession,
            {key: partial(fit_fold, *key, penalties) for key in fit_keys},
        )

        def score_held_out(width: int) -> DataFrame:
            weights, intercepts = map(
                np.array, zip(*(fits[width, fold] for fold in range(n_folds)))
            )
            features_df = cached_df.select(
                "label", "fold", from_ml_sparse(f"counts_{width}").alias("features")
            )
            return _score_out_of_fold(features_df, weights, intercepts).withColumn(
                "width", F.lit(width)
            )

        aucs = _compute_fold_aucs(
            reduce(DataFrame.unionByName, map(score_held_out, widths))
        )
        trials = [
            GridSearchTrial(
                width,
                penalty,
                [aucs.get((width, penalty_index, fold)) for fold in range(n_folds)],
            )
            for width, (penalty_index, penalty) in product(widths, enumerate(penalties))
        ]
        best = max(
            trials,
            key=lambda trial: (trial.mean_auc or 0.0, -trial.width, trial.penalty),
        )
        # No row has fold index n_folds, so holding it out refits on the full training set.
        (weights,), (intercept,) = fit_fold(best.width, n_folds, [best.penalty])
    stages = [
        build_hashing_tf(best.width, "features"),
        SparseFeatureConverter(),
        LogisticScorer(weights, float(intercept)),
    ]
    return GridSearchResult(trials, best, PipelineModel(stages))


def _fit_models(
    df: DataFrame,
    class_sizes: list[int],
    width: int,
    penalties: Sequence[float],
    max_iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and an intercept per penalty. The weights include the IDF, so they apply to raw ``counts``."""
    if not all(class_sizes):
        prior_log_odds = np.log((class_sizes[1] + 1) / (class_sizes[0] + 1))
        return np.zeros((len(penalties), width)), np.full(
            len(penalties), prior_log_odds
        )
    idf_model = fit_idf(df, is_empty=False)
    tfidf_df = idf_model.transform(df)
    estimator = LogisticRegression(maxIter=max_iterations, standardization=False)
    models = [
        fit_classifier(estimator.setRegParam(penalty), tfidf_df, class_sizes)
        for penalty in penalties
    ]
    weights = (
        np.array([model.coefficients.toArray() for model in models])
        * idf_model.idf.toArray()
    )
    return weights, np.array([model.intercept for model in models])


def _score_out_of_fold(
    df: DataFrame, weights: np.ndarray, intercepts: np.ndarray
) -> DataFrame:
    """Score each row with the models that held out its fold, one per penalty. The arrays' first axis is the fold."""

    @F.arrow_udf("ARRAY<DOUBLE>")
    def compute_margins(features: pa.Array, fold: pa.Array) -> pa.Array:
        folds = fold.to_numpy()
        scores = np.empty((len(fold), intercepts.shape[1]))
        for fold_index in np.unique(folds):
            fold_mask = folds == fold_index
            scores[fold_mask] = (
                as_rows(features.filter(fold_mask)).dot(weights[fold_index]).T
                + intercepts[fold_index]
            )
        return as_arrow_lists(scores)

    return df.select(
        "fold",
        "label",
        F.posexplode(compute_margins("features", "fold")).alias(
            "penalty_number", "score"
        ),
    )


def _compute_fold_aucs(
    scores_df: DataFrame,
) -> dict[tuple[int, int, int], float | None]:
    """Return the ROC AUCs keyed by width, penalty index and fold."""
    auc_rows = curve_areas(
        scores_df, "score", by=["width", "penalty_number", "fold"]
    ).collect()
    return {(row.width, row.penalty_number, row.fold): row.auc_roc for row in auc_rows}
