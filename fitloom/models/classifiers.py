"""Train MLlib classifiers on numeric features with labels of any type, and extract their predictions."""

import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.numbers import binarize
from fitloom.models.classes import LabelIndexedRows, numbered_rows
from fitloom.models.filling import CompleteCaseFilter
from fitloom.models.stored import PersistableModel
from fitloom.operators.batches import FAN_IN
from fitloom.runtime import MAX_ROWS_PER_TASK, run_concurrently

logger = logging.getLogger(__name__)

BINARY_CLASSES = (0.0, 1.0)


@dataclass(eq=False)
class ConstantClassifier(PersistableModel):
    """Fallback for an MLlib classifier when the training data has fewer than two classes.

    Predicts the smoothed class priors from ``class_sizes`` for every row. These are uniform for an empty training set.
    """

    class_sizes: list[int]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        priors = [
            (size + 1) / (sum(self.class_sizes) + len(self.class_sizes))
            for size in self.class_sizes
        ]
        return dataset.withColumns(
            {
                "rawPrediction": array_to_vector(
                    F.lit([math.log(prior / (1 - prior)) for prior in priors])
                ),
                "probability": array_to_vector(F.lit(priors)),
                "prediction": F.lit(float(priors.index(max(priors)))),
            }
        )


def fit_classifier(
    classifier: Estimator, train_df: DataFrame, class_sizes: Sequence[int]
) -> Transformer:
    """Fit a classifier on ``features`` and an indexed ``label``, given the row counts of two or more classes."""
    n_present = sum(size > 0 for size in class_sizes)
    if n_present < 2:
        logger.warning(
            "The training rows hold %d classes, so %s learns nothing.",
            n_present,
            type(classifier).__name__,
        )
        return ConstantClassifier(list(class_sizes))
    # By default MLlib aggregates gradients with a tree of depth two, regardless of the number of tasks.
    depth = math.ceil(math.log(sum(class_sizes) / MAX_ROWS_PER_TASK, FAN_IN))
    if (
        classifier.hasParam("aggregationDepth")
        and depth > classifier.getAggregationDepth()
    ):
        classifier = classifier.copy({classifier.aggregationDepth: depth})
    # Setting the number of classes in the label metadata saves MLlib a scan.
    metadata = {"ml_attr": {"type": "nominal", "num_vals": len(class_sizes)}}
    return classifier.fit(
        train_df.withColumn("label", F.col("label").cast("double")).withMetadata(
            "label", metadata
        )
    )


@dataclass(frozen=True)
class TrainingSet:
    """Cached feature columns and indexed labels that can be reused to fit multiple classifiers."""

    numbered: LabelIndexedRows
    features: list[str]

    @property
    def class_sizes(self) -> list[int]:
        """Row count per class, padded with zeros to the minimum of two classes that MLlib requires."""
        sizes = self.numbered.class_sizes
        return sizes + [0] * (2 - len(sizes))

    def fit(
        self, classifier: Estimator, assembler: Transformer | None = None
    ) -> PipelineModel:
        """Fit a pipeline that drops incomplete rows, assembles the features and predicts the original labels."""
        assembler = assembler or VectorAssembler(
            inputCols=self.features, outputCol="features"
        )
        model = fit_classifier(
            classifier, assembler.transform(self.numbered.rows), self.class_sizes
        )
        return PipelineModel(
            [CompleteCaseFilter(self.features), assembler, model, self.numbered.decoder]
        )

    def fit_all(self, classifiers: Mapping[str, Estimator]) -> dict[str, PipelineModel]:
        """Fit several classifiers concurrently."""
        fit_tasks = {
            name: partial(self.fit, classifier)
            for name, classifier in classifiers.items()
        }
        return run_concurrently(self.numbered.rows.sparkSession, fit_tasks)

    def perceptron(
        self, hidden_layers: Sequence[int], **params
    ) -> MultilayerPerceptronClassifier:
        """Build a multilayer perceptron with one input per feature and one output per class."""
        layers = [len(self.features), *hidden_layers, len(self.class_sizes)]
        return MultilayerPerceptronClassifier(layers=layers, **params)


@contextmanager
def training_set(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    *,
    classes: Sequence | None = None,
    order_by: str | None = None,
    weight: str | None = None,
    **partition_options,
) -> Iterator[TrainingSet]:
    """Yield a ``TrainingSet`` built from ``train_df`` and cached for the duration of the context.

    ``classes`` defaults to the observed labels. Pass a unique key as ``order_by`` to get reproducible
    results from estimators that depend on row order, such as trees and neural networks.
    ``partition_options`` are forwarded to ``partition_for_fits``.
    """
    if label in features:
        raise ValueError(f"the label {label!r} must not be a feature")
    selected_df = train_df.select(
        *(name for name in (order_by, weight) if name), *features, label
    )
    with numbered_rows(
        selected_df, label, classes=classes, order_by=order_by, **partition_options
    ) as indexed_rows:
        yield TrainingSet(indexed_rows, list(features))


def binary_prediction_columns() -> list[Column]:
    """Return a binary model's class 1 ``probability`` and its ``prediction`` at a threshold of 0.5."""
    probability = vector_to_array(F.col("probability"))[1]
    return [
        probability.alias("probability"),
        binarize(probability, 0.5).alias("prediction"),
    ]


def margin_prediction_columns() -> list[Column]:
    """Return a binary linear model's margin as ``score`` and its ``prediction`` at a threshold of 0."""
    margin = vector_to_array(F.col("rawPrediction"))[1]
    return [margin.alias("score"), binarize(margin, 0.0).alias("prediction")]


def multiclass_prediction_columns() -> list[Column]:
    """Return a multiclass model's ``prediction`` and the ``probability`` of the predicted class."""
    max_probability = F.array_max(vector_to_array(F.col("probability")))
    return [
        F.col("prediction"),
        F.when(F.col("prediction").isNotNull(), max_probability).alias("probability"),
    ]
