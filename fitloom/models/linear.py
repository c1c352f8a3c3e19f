"""Least-squares, lasso, ridge and elastic-net regression.

Models are fitted from sufficient statistics (``Moments``), so one scan supports any number of
penalties and folds. Each fit is solved to its exact minimum.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.numbers import all_finite
from fitloom.functions.vectors import linear_combination
from fitloom.models.scaling import L2Normalizer
from fitloom.models.stored import PersistableModel
from fitloom.operators.moments import Moments, compute_moments, compute_moments_by_group
from fitloom.runtime import create_small_df

# Directions that explain less than this fraction of the feature variance are treated as collinear.
COLLINEARITY_TOLERANCE = 1e-13


@dataclass(eq=False)
class LinearModel(PersistableModel):
    """Adds ``prediction``, a linear function of the standardised features, or null if any feature is not finite."""

    features: list[str]
    means: np.ndarray
    stddevs: np.ndarray
    scaled_weights: np.ndarray
    mean_label: float
    objective_history: list[float]

    @property
    def weights(self) -> np.ndarray:
        """The weights on the original feature scale; 0 for a constant feature."""
        return np.divide(
            self.scaled_weights,
            self.stddevs,
            out=np.zeros(len(self.features)),
            where=self.stddevs > 0,
        )

    @property
    def intercept(self) -> float:
        """The intercept on the original feature scale."""
        return float(self.mean_label - self.weights @ self.means)

    def prediction(self) -> Column:
        """Return the prediction expression, assuming all features are finite."""
        return (
            linear_combination(self.features, self.weights, self.means)
            + self.mean_label
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "prediction", F.when(all_finite(*self.features), self.prediction())
        )

    def squared_error(self, rows: Moments, label: str) -> float:
        """Compute the sum of squared errors from a dataset's moments, without rescanning the data."""
        rows = rows.select([*self.features, label])
        residual_weights = np.append(self.weights, -1.0)
        bias = residual_weights @ (rows.mean - np.append(self.means, self.mean_label))
        return float(
            max(residual_weights @ rows.scatter @ residual_weights, 0.0)
            + rows.n * bias**2
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``feature`` with its ``weight``, ``scaled_weight`` and the model's ``intercept``."""
        rows = zip(self.features, self.weights.tolist(), self.scaled_weights.tolist())
        schema = "feature STRING, weight DOUBLE, scaled_weight DOUBLE, intercept DOUBLE"
        return create_small_df(spark, ((*row, self.intercept) for row in rows), schema)

    def history(self, spark: SparkSession) -> DataFrame:
        """Return the ``objective`` at the start and after each ``iteration``, with the total iteration count."""
        n_iterations = len(self.objective_history) - 1
        rows = (
            (iteration, objective, n_iterations)
            for iteration, objective in enumerate(self.objective_history)
        )
        return create_small_df(
            spark, rows, "iteration INT, objective DOUBLE, n_iterations INT"
        )


def fit_linear(
    rows: Moments,
    features: Sequence[str],
    label: str,
    *,
    l1: float = 0.0,
    l2: float = 0.0,
    sample_stddev: bool = False,
) -> LinearModel:
    """Minimise ``MSE/2 + l1 * sum|v| + l2/2 * sum(v^2)`` with an unpenalised intercept.

    ``v`` are the weights of the standardised features. Standardisation uses the population standard
    deviation, or the sample standard deviation if ``sample_stddev`` is set.
    """
    if not (l1 >= 0 and l2 >= 0):
        raise ValueError(
            f"penalties must not be negative, but l1 is {l1} and l2 is {l2}"
        )
    rows = rows.select([*features, label])
    stddevs = rows.stddev(sample=sample_stddev)[:-1]
    scale = np.append(
        np.divide(1.0, stddevs, out=np.zeros(len(stddevs)), where=stddevs > 0), 1.0
    )
    covariance = rows.scatter * np.outer(scale, scale) / max(rows.n, 1)
    hessian = covariance[:-1, :-1] + l2 * np.eye(len(stddevs))
    cov_xy = covariance[:-1, -1]
    path = (
        _lasso_path(hessian, cov_xy, l1)
        if l1
        else [np.linalg.lstsq(hessian, cov_xy, rcond=COLLINEARITY_TOLERANCE)[0]]
    )
    path = [np.zeros(len(cov_xy)), *path]
    history = [
        float(
            (covariance[-1, -1] + v @ hessian @ v) / 2
            - cov_xy @ v
            + l1 * np.abs(v).sum()
        )
        for v in path
    ]
    return LinearModel(
        list(features),
        rows.mean[:-1],
        stddevs,
        path[-1] * (stddevs > 0),
        float(rows.mean[-1]),
        history,
    )


def fit_elastic_net(
    rows: Moments, features: Sequence[str], label: str, penalty: float, l1_share: float
) -> LinearModel:
    """Call ``fit_linear``, treating ``penalty`` and ``l1_share`` as MLlib's ``regParam`` and ``elasticNetParam``."""
    (label_stddev,) = rows.select([label]).stddev(sample=False)
    l2 = penalty * (1 - l1_share) / label_stddev if label_stddev else 0.0
    return fit_linear(rows, features, label, l1=penalty * l1_share, l2=l2)


def fit_raw_and_unit_elastic_nets(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    penalty: float,
    l1_share: float,
) -> dict[str, PipelineModel]:
    """Fit two elastic nets in one scan: ``raw`` on the original features and ``unit`` on L2-normalised rows."""
    normalizer = L2Normalizer(list(features))
    moments = compute_moments(
        normalizer.transform(train_df), [*features, *normalizer.outputs, label]
    )
    return {
        "raw": PipelineModel(
            [fit_elastic_net(moments, features, label, penalty, l1_share)]
        ),
        "unit": PipelineModel(
            [
                normalizer,
                fit_elastic_net(moments, normalizer.outputs, label, penalty, l1_share),
            ]
        ),
    }


def _lasso_path(hessian: np.ndarray, cov_xy: np.ndarray, l1: float) -> list[np.ndarray]:
    """Minimise ``v'Hv/2 - cov_xy'v + l1 * sum|v|`` with an active-set method and return the iterates.

    ``H`` is the ``hessian``. Each iteration activates the feature with the largest KKT violation and solves
    for the active weights. A weight that would change sign stops at zero and is removed from the active set.
    """
    n_features = len(cov_xy)
    hessian = hessian + COLLINEARITY_TOLERANCE * np.eye(n_features)
    weights, path = np.zeros(n_features), []
    for _ in range(10 * n_features):
        neg_gradient = cov_xy - hessian @ weights
        violations = np.where(weights == 0, np.abs(neg_gradient) - l1, 0.0)
        if violations.max() <= COLLINEARITY_TOLERANCE * np.abs(cov_xy).max():
            break
        signs = np.sign(weights)
        signs[violations.argmax()] = np.sign(neg_gradient[violations.argmax()])
        while True:
            active = signs != 0
            candidate = np.zeros(n_features)
            candidate[active] = np.linalg.solve(
                hessian[np.ix_(active, active)], (cov_xy - l1 * signs)[active]
            )
            sign_changes = np.flatnonzero(candidate * signs < 0)
            if not sign_changes.size:
                break
            step_sizes = weights[sign_changes] / (
                weights[sign_changes] - candidate[sign_changes]
            )
            weights = weights + step_sizes.min() * (candidate - weights)
            weights[sign_changes[step_sizes.argmin()]] = signs[
                sign_changes[step_sizes.argmin()]
            ] = 0.0
        weights = candidate
        path.append(weights)
    return path


def cross_validate_ridge(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    fold: Column,
    n_folds: int,
    penalties: Sequence[float],
) -> tuple[DataFrame, LinearModel]:
    """Score every ridge penalty on every non-empty fold and refit the best on all rows, in one scan.

    Returns the held-out ``rmse`` per ``reg_param`` and ``fold``, and the refitted model. Ties in
    ``mean_rmse`` are broken in favour of the larger penalty.
    """
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {n_folds}")
    fold_moments = compute_moments_by_group(df, [*features, label], fold, n_folds)
    empty_moments = Moments.empty([*features, label])

    def compute_fold_rmse(penalty: float, fold_id: int) -> float:
        train_moments = sum(
            fold_moments[:fold_id] + fold_moments[fold_id + 1 :], empty_moments
        )
        model = fit_elastic_net(train_moments, features, label, penalty, l1_share=0.0)
        return (
            model.squared_error(fold_moments[fold_id], label) / fold_moments[fold_id].n
        ) ** 0.5

    non_empty_folds = [
        fold_id for fold_id, moments in enumerate(fold_moments) if moments.n
    ]
    fold_rmse = {
        penalty: [compute_fold_rmse(penalty, fold_id) for fold_id in non_empty_folds]
        for penalty in penalties
    }
    mean_rmse = {
        penalty: sum(values) / max(len(values), 1)
        for penalty, values in fold_rmse.items()
    }
    best_penalty = min(penalties, key=lambda penalty: (mean_rmse[penalty], -penalty))
    scores_df = create_small_df(
        df.sparkSession,
        (
            (
                penalty,
                fold_id,
                fold_moments[fold_id].n,
                rmse,
                mean_rmse[penalty],
                penalty == best_penalty,
            )
            for penalty in penalties
            for fold_id, rmse in zip(non_empty_folds, fold_rmse[penalty])
        ),
        "reg_param DOUBLE, fold INT, n_rows BIGINT, rmse DOUBLE, mean_rmse DOUBLE, is_best BOOLEAN",
    )
    return scores_df, fit_elastic_net(
        sum(fold_moments, empty_moments), features, label, best_penalty, l1_share=0.0
    )
