"""Slow, simple NumPy reference implementations used to verify the distributed fits."""

import numpy as np


def penalised_regression(
    x: np.ndarray, y: np.ndarray, l1: float, l2: float, ddof: int = 0
):
    """Run coordinate descent on standardised features, and return the scaled weights and a prediction function."""
    mean = x.mean(axis=0)
    stddev = x.std(axis=0, ddof=ddof)
    z = (x - mean) / stddev
    gram = z.T @ z / len(y)
    target_cov = z.T @ (y - y.mean()) / len(y)
    weights = np.zeros(x.shape[1])
    for _ in range(200_000):
        previous_weights = weights.copy()
        for j in range(len(weights)):
            residual_cov = target_cov[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = (
                np.sign(residual_cov)
                * max(abs(residual_cov) - l1, 0)
                / (gram[j, j] + l2)
            )
        if np.abs(weights - previous_weights).max() <= 1e-13 * y.std():
            break
    return weights, lambda rows: y.mean() + (rows - mean) / stddev @ weights


def elastic_net(x: np.ndarray, y: np.ndarray):
    """Fit an elastic net with regularisation strength 0.3 and L1 ratio 0.8."""
    return penalised_regression(x, y, 0.24, 0.06 / y.std())


def logistic_probabilities(
    x: np.ndarray, y: np.ndarray, penalty: float, x_test: np.ndarray
) -> np.ndarray:
    """Return probabilities for ``x_test`` from a damped Newton fit, with an L2 penalty on the standardised weights."""
    mean = x.mean(axis=0)
    stddev = x.std(axis=0, ddof=1)

    def build_design_matrix(rows: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [(rows - mean) / np.where(stddev > 0, stddev, np.inf), np.ones(len(rows))]
        )

    z = build_design_matrix(x)
    ridge = np.diag([penalty] * x.shape[1] + [0.0])
    weights = np.append(np.zeros(x.shape[1]), np.log(y.mean() / (1 - y.mean())))
    for _ in range(200):
        p = 1 / (1 + np.exp(-z @ weights))
        step = np.linalg.solve(
            (z.T * p * (1 - p)) @ z / len(y) + ridge,
            z.T @ (p - y) / len(y) + ridge @ weights,
        )
        weights -= step / max(1.0, np.abs(step).max() * 2)
        if np.abs(step).max() < 1e-10:
            break
    return np.exp(-np.logaddexp(0, -build_design_matrix(x_test) @ weights))


def sq_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to each centre."""
    return ((points[:, None, :] - centers) ** 2).sum(axis=2)


def principal_axes(x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all singular values of the centred data, and the top ``k`` axes with their largest loading positive."""
    _, singular_values, axes = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    return singular_values, np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:k]]
    )
