"""Tests that reusing computation across a parameter grid gives the same models and scores as independent fits."""

from itertools import product

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import functions as F

from fitloom.models.classifiers import binary_prediction_columns
from fitloom.models.cross_validation import cross_validate
from fitloom.models.forests import fit_forests
from fitloom.runtime import CONCURRENT_FITS, fit_parallelism
from tests.support import rows

MEAN_LIKELIHOOD_EXPR = "avg(IF(label = 1, probability, 1 - probability)) AS score"
DEPTH_GRID = {1: 1, 4: 4}
INPUT_COLS_GRID = {"one": ["x"], "both": ["x", "y"]}


@pytest.fixture
def points(spark):
    features_df = spark.range(600, numPartitions=1).selectExpr(
        "id", "rand(1) AS x", "rand(2) AS y", "id % 5 AS kind"
    )
    return features_df.selectExpr(
        "*", "double(x + y + kind / 4 + rand(3) > 2.2) AS label"
    )


def likelihood(scored_df, by):
    return scored_df.groupBy(*by).agg(
        F.expr("count(*) AS n_rows"), F.expr(MEAN_LIKELIHOOD_EXPR)
    )


def run_cross_validation(estimator, points):
    assembler = VectorAssembler(outputCol="features")
    param_grid = {estimator.maxDepth: DEPTH_GRID, assembler.inputCols: INPUT_COLS_GRID}
    options = {
        "key": "id",
        "fold": F.col("id") % 2,
        "outputs": ["label", *binary_prediction_columns()],
        "metric": likelihood,
    }
    return cross_validate([assembler, estimator], param_grid, points, **options)


def test_fit_forests_matches_independent_fits(points):
    encoder = OneHotEncoder(inputCol="kind", outputCol="indicators")
    assembler = VectorAssembler(
        inputCols=["x", "y", "indicators"], outputCol="features"
    )
    df = Pipeline(stages=[encoder, assembler]).fit(points).transform(points)
    forests = [
        RandomForestClassifier(numTrees=5, maxDepth=depth, seed=1)
        for depth in (5, 0, 8, 2)
    ]
    forests.append(
        RandomForestClassifier(numTrees=5, maxDepth=2, seed=1, weightCol="y")
    )
    for forest, actual in zip(forests, fit_forests(forests, df), strict=True):
        expected = forest.fit(df)
        output_cols = ("id", "probability", "prediction")
        assert actual.getMaxDepth() == expected.getMaxDepth()
        assert (
            actual.toDebugString.splitlines()[1:]
            == expected.toDebugString.splitlines()[1:]
        )
        assert rows(actual.transform(df), *output_cols) == rows(
            expected.transform(df), *output_cols
        )


def test_cross_validation_reuses_deepest_forest_for_all_depths(points, monkeypatch):
    fitted_depths = []
    original_fit = RandomForestClassifier.fit

    def spy_fit(forest, df):
        fitted_depths.append(forest.getMaxDepth())
        return original_fit(forest, df)

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    cv_result = run_cross_validation(RandomForestClassifier(numTrees=3, seed=1), points)
    assert fitted_depths == [4, 4, 4, 4, cv_result.best.setting[0]]


@pytest.mark.parametrize("kind", [RandomForestClassifier, DecisionTreeClassifier])
def test_fold_scores_match_independent_fits(points, kind):
    trials = run_cross_validation(kind(seed=1), points).trials
    for trial, (depth, inputs) in zip(
        trials, product(DEPTH_GRID, INPUT_COLS_GRID), strict=True
    ):
        stages = [
            VectorAssembler(inputCols=INPUT_COLS_GRID[inputs], outputCol="features"),
            kind(seed=1, maxDepth=depth),
        ]
        scored_df = (
            Pipeline(stages=stages)
            .fit(points.filter("id % 2 = 1"))
            .transform(points.filter("id % 2 = 0"))
        )
        expected = likelihood(
            scored_df.select("label", *binary_prediction_columns()), []
        ).first()
        assert trial.setting == (depth, inputs) and trial.folds[0] == pytest.approx(
            tuple(expected), rel=1e-12
        )


def test_fit_parallelism_decreases_with_partition_count(spark):
    parallelism = [
        fit_parallelism(spark.range(100, numPartitions=n_partitions))
        for n_partitions in (1, 4, 40)
    ]
    assert parallelism == [CONCURRENT_FITS, 4, 2]
