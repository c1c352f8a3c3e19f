import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from fitloom.functions.hashing import hash_bucket
from fitloom.models.cross_validation import cross_validate
from fitloom.models.linear import cross_validate_ridge, fit_elastic_net, fit_linear
from fitloom.operators import batches
from fitloom.operators.moments import Moments, compute_moments
from fitloom.operators.regression_metrics import regression_errors
from fitloom.plans import wine
from tests.support import data_dir

MEASUREMENTS = list(wine.MEASUREMENTS)


@pytest.fixture(scope="module")
def all_wines(odd_dir):
    return pd.read_parquet(f"{odd_dir}/wine_samples.parquet").sort_values("sample_id")


@pytest.fixture(scope="module")
def wines(all_wines):
    return all_wines[np.isfinite(all_wines).all(axis=1)]


def get_features_and_labels(samples: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return samples[MEASUREMENTS].to_numpy(), samples.quality.to_numpy()


def test_tree_aggregation_of_moments_is_numerically_stable(spark, monkeypatch):
    monkeypatch.setattr(batches, "FAN_IN", 2)
    values = np.column_stack(
        [1e9 + np.random.default_rng(0).normal(size=50), np.full(50, 0.1)]
    )
    df = spark.createDataFrame(
        pd.DataFrame(values, columns=["far", "constant"])
    ).repartition(7)
    moments = compute_moments(df, df.columns)
    assert moments.n == 50
    assert moments.stddev(sample=True).tolist() == [
        pytest.approx(values[:, 0].std(ddof=1), rel=1e-6),
        0.0,
    ]


@pytest.mark.parametrize("seed", range(20))
def test_linear_fit_meets_optimality_conditions_on_collinear_and_constant_features(
    seed,
):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(int(rng.integers(3, 40)), 4)) @ rng.normal(size=(4, 4))
    x = np.column_stack(
        [base, base[:, 0] + base[:, 1], base[:, 2], np.full(len(base), 0.1)]
    )
    y = x @ rng.normal(size=7) + rng.normal(size=len(x))
    l1 = rng.choice([0, 0.001, 0.3])
    l2 = rng.choice([0, 1e-7, 0.1])
    model = fit_linear(
        Moments.of(list("abcdefgy"), np.column_stack([x, y])),
        list("abcdefg"),
        "y",
        l1=l1,
        l2=l2,
    )

    weights = model.scaled_weights[:-1]
    residuals = y - x @ model.weights - model.intercept
    neg_gradient = (
        (x - x.mean(axis=0))[:, :-1] / x[:, :-1].std(axis=0)
    ).T @ residuals / len(y) - l2 * weights
    assert model.weights[-1] == 0 and residuals.mean() == pytest.approx(0, abs=1e-9)
    assert (np.abs(neg_gradient) <= l1 + 1e-8).all()
    assert neg_gradient[weights != 0] == pytest.approx(
        l1 * np.sign(weights[weights != 0]), abs=1e-8
    )
    assert (np.diff(model.objective_history) <= 1e-9).all()


def test_elastic_net_matches_mllib(spark, wines):
    samples = spark.createDataFrame(wines)
    estimator = LinearRegression(
        labelCol="quality", regParam=0.05, elasticNetParam=0.5, maxIter=1_000, tol=1e-14
    )
    expected = estimator.fit(
        VectorAssembler(inputCols=MEASUREMENTS, outputCol="features").transform(samples)
    )
    model = fit_elastic_net(
        compute_moments(samples, wine.COLUMNS), MEASUREMENTS, "quality", 0.05, 0.5
    )
    assert model.weights == pytest.approx(expected.coefficients.toArray(), rel=1e-4)
    assert model.intercept == pytest.approx(expected.intercept, rel=1e-4)


def test_per_fold_mllib_fits_match_single_scan_cross_validation(spark, wines):
    samples = spark.createDataFrame(wines).coalesce(1)
    fold = hash_bucket("sample_id", 1, 2)
    penalties = [1.0, 0.01]
    expected, best_model = cross_validate_ridge(
        samples, MEASUREMENTS, "quality", fold, 2, penalties
    )
    assembler = VectorAssembler(inputCols=MEASUREMENTS, outputCol="features")
    ridge = LinearRegression()

    def negative_rmse(scored, by):
        return regression_errors(scored, "quality", by).selectExpr(
            *by, "n_rows", "-rmse AS score"
        )

    stages = [assembler, ridge.setLabelCol("quality")]
    grid = {ridge.regParam: dict(zip(penalties, penalties))}
    outputs = ["quality", "prediction"]
    tuning = cross_validate(
        stages,
        grid,
        samples,
        key="sample_id",
        fold=fold,
        outputs=outputs,
        metric=negative_rmse,
    )
    actual = {trial.setting[0]: -trial.mean_score for trial in tuning.trials}
    assert actual == pytest.approx(
        {row.reg_param: row.mean_rmse for row in expected.collect()}
    )
    assert tuning.model.stages[-1].coefficients.toArray() == pytest.approx(
        best_model.weights
    )
