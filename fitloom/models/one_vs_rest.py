"""One-vs-rest classification with one logistic regression model per class."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, OneVsRest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.vectors import to_ml_vector
from fitloom.models.classes import LabelDecoder, LabelIndexedRows, numbered_rows
from fitloom.models.logistic import ROWS_PER_BATCH, fit_logistic_per_class
from fitloom.models.matrices import as_arrow_lists, as_rows
from fitloom.models.stored import PersistableModel
from fitloom.operators.batches import iter_slices
from fitloom.runtime import CONCURRENT_FITS

logger = logging.getLogger(__name__)

# Each scoring task holds the full model in memory. At this limit, the weights take 80 MB.
MAX_WEIGHTS = 10_000_000


@dataclass(eq=False)
class OneVsRestModel(PersistableModel):
    """Adds ``prediction``, the class with the highest score for the row's ``features``.

    Also adds ``probability``, an MLlib vector of per-class one-vs-rest probabilities. The two columns are computed
    independently, so Spark prunes the vector, which is expensive with many classes, unless it is selected.
    """

    classes: list
    class_type: str
    weights: np.ndarray
    intercepts: np.ndarray

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = self.weights
        intercepts = self.intercepts

        def iter_margins(features: pa.Array) -> Iterator[np.ndarray]:
            return (
                as_rows(batch).dot(weights).T + intercepts
                for batch in iter_slices(features, ROWS_PER_BATCH)
            )

        @F.arrow_udf("BIGINT")
        def predict_class_index(features: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [batch.argmax(axis=1) for batch in iter_margins(features)]
                )
            )

        @F.arrow_udf("ARRAY<DOUBLE>")
        def predict_probabilities(features: pa.Array) -> pa.Array:
            return as_arrow_lists(
                np.concatenate(
                    [
                        np.exp(-np.logaddexp(0, -batch))
                        for batch in iter_margins(features)
                    ]
                )
            )

        if len(self.classes) > 1:
            class_index = predict_class_index("features")
            probabilities = predict_probabilities("features")
        else:
            class_index = F.lit(0)
            probabilities = F.array_repeat(F.lit(1.0), len(self.classes))
        scored_df = dataset.withColumns(
            {"probability": array_to_vector(probabilities), "prediction": class_index}
        )
        return LabelDecoder(self.classes, self.class_type).transform(scored_df)


def fit_one_vs_rest(
    train_df: DataFrame,
    label: str,
    *,
    penalty: float,
    max_iterations: int = 100,
    solver: str = "newton",
) -> OneVsRestModel:
    """Fit a one-vs-rest classifier on the dense or sparse ``features`` column.

    As in MLlib, the L2 ``penalty`` applies to the weights of features scaled to unit sample standard deviation. The
    ``newton`` solver converges to the exact minimum in a few scans regardless of the number of classes, and suits up
    to a few hundred features. ``lbfgs`` uses MLlib, supports any number of features, and fits each class separately.
    """
    n_fits = CONCURRENT_FITS if solver == "lbfgs" else 1
    with numbered_rows(
        train_df.select(label, "features"), label, n_fits=n_fits
    ) as indexed_rows:
        return fit_one_vs_rest_indexed(
            indexed_rows, penalty=penalty, max_iterations=max_iterations, solver=solver
        )


def fit_one_vs_rest_indexed(
    indexed_rows: LabelIndexedRows,
    *,
    penalty: float,
    max_iterations: int = 100,
    solver: str = "newton",
) -> OneVsRestModel:
    """Fit a one-vs-rest classifier on rows whose labels are already indexed. See ``fit_one_vs_rest``."""
    if solver not in ("newton", "lbfgs"):
        raise ValueError(f"the solver must be 'newton' or 'lbfgs', not {solver!r}")
    if not penalty >= 0:
        raise ValueError(f"the penalty must not be negative, but it is {penalty}")
    df = indexed_rows.rows.select("label", "features")
    decoder = indexed_rows.decoder
    if not decoder.classes:
        logger.warning("There are no training rows, so the model learns nothing.")
    if len(decoder.classes) < 2:
        return OneVsRestModel(
            decoder.classes, decoder.class_type, np.empty(0), np.empty(0)
        )

    n_features = as_rows(df.limit(1).toArrow()["features"].combine_chunks()).width
    if len(decoder.classes) * n_features > MAX_WEIGHTS:
        raise ValueError(
            f"{len(decoder.classes)} classes of {n_features} features need more than {MAX_WEIGHTS} weights"
        )
    if solver == "newton" or n_features == 0:
        weights, intercepts = fit_logistic_per_class(
            df, indexed_rows.class_sizes, n_features, penalty, max_iterations
        )
    else:
        base_classifier = LogisticRegression(regParam=penalty, maxIter=max_iterations)
        vectors_df = df.withColumn("features", to_ml_vector(df, "features"))
        models = (
            OneVsRest(classifier=base_classifier, parallelism=CONCURRENT_FITS)
            .fit(vectors_df)
            .models
        )
        weights, intercepts = map(
            np.array,
            zip(*((model.coefficients.toArray(), model.intercept) for model in models)),
        )
    return OneVsRestModel(decoder.classes, decoder.class_type, weights, intercepts)
