"""Seven baseline classifiers with sensible defaults, for an initial model comparison on a dataset."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame

from fitloom.models.classifiers import ConstantClassifier, TrainingSet, training_set
from fitloom.models.encoding import CountAssembler, DenseAssembler
from fitloom.models.one_vs_rest import fit_one_vs_rest_indexed
from fitloom.runtime import run_concurrently


def _fit_one_vs_rest_pipeline(data: TrainingSet) -> PipelineModel:
    if sum(size > 0 for size in data.class_sizes) < 2:
        return PipelineModel(
            [ConstantClassifier(data.class_sizes), data.numbered.decoder]
        )
    assembler = DenseAssembler(data.features)
    assembled_rows = replace(
        data.numbered, rows=assembler.transform(data.numbered.rows)
    )
    return PipelineModel(
        [assembler, fit_one_vs_rest_indexed(assembled_rows, penalty=0.01)]
    )


# Naive Bayes treats negative feature values as 0, and gradient-boosted trees require exactly two classes.
CLASSIFIER_TRAINERS: dict[str, Callable[[TrainingSet], PipelineModel]] = {
    "naive_bayes": lambda data: data.fit(
        NaiveBayes(smoothing=1.0), CountAssembler(data.features)
    ),
    "decision_tree": lambda data: data.fit(DecisionTreeClassifier(maxDepth=5, seed=1)),
    "random_forest": lambda data: data.fit(
        RandomForestClassifier(numTrees=20, maxDepth=5, seed=1)
    ),
    "boosted_trees": lambda data: data.fit(
        GBTClassifier(maxIter=10, maxDepth=5, seed=1)
    ),
    "logistic": lambda data: data.fit(LogisticRegression(family="multinomial")),
    "perceptron": lambda data: data.fit(
        data.perceptron((5, 4), maxIter=100, seed=1_234)
    ),
    "one_vs_rest": _fit_one_vs_rest_pipeline,
}


def fit_standard_classifiers(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label: str,
    names: Sequence[str],
    *,
    key: str,
    classes: Sequence | None = None,
    n_partitions: int = 0,
) -> dict[str, PipelineModel]:
    """Fit the named ``CLASSIFIER_TRAINERS`` concurrently on one cached training set. ``key`` must be unique per row.

    Each model adds ``prediction``, decoded to the original label values, and the ``probability`` of each class.
    """
    if unknown_names := sorted(set(names) - set(CLASSIFIER_TRAINERS)):
        raise ValueError(
            f"unknown classifiers {unknown_names}; choose among {list(CLASSIFIER_TRAINERS)}"
        )
    partition_options = {
        "order_by": key,
        "n_fits": len(names),
        "n_partitions": n_partitions,
    }
    with training_set(
        train_df, feature_cols, label, classes=classes, **partition_options
    ) as data:
        return run_concurrently(
            train_df.sparkSession,
            {name: partial(CLASSIFIER_TRAINERS[name], data) for name in names},
        )
