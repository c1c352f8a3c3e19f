"""Exact one-vs-rest logistic regression, with all classes fitted in shared scans.

MLlib fits one model at a time, so 500 classes require thousands of table scans. Here each scan computes one Newton
step for all classes: tasks aggregate each model's loss and derivatives, and only those sums leave the executors.
"""

import logging
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fitloom.models.matrices import as_rows
from fitloom.operators.batches import aggregate_batches, register_pickle_by_value
from fitloom.operators.moments import Moments, aggregate_batch_moments

logger = logging.getLogger(__name__)

# Limit the number of features, since each model's Hessian grows quadratically with it.
MAX_WIDTH = 512
# Maximum Hessian entries aggregated per scan (32 MB). Above this, classes are fitted in groups.
MAX_CELLS_PER_SCAN = 4_000_000
# Batch sizes for rows and models, small enough for their margins to fit in the CPU cache.
ROWS_PER_BATCH = 2_500
MODELS_PER_BATCH = 20
# Beyond this margin, probabilities are 0 or 1 to machine precision.
SATURATION_MARGIN = 40.0
# Multiplication is cheaper than logarithms, and this many factors up to exp(SATURATION_MARGIN) cannot overflow.
FACTORS_PER_LOG = 17
# Stop when the expected decrease is below this fraction of the loss. One final Newton step squares the remaining error.
CONVERGENCE_TOLERANCE = 3e-5
# Armijo condition: a step must achieve this fraction of its expected decrease, or it is retried at a quarter the size.
SUFFICIENT_DECREASE = 1e-4
MIN_STEP_SIZE = 1e-9


def fit_logistic_per_class(
    rows: DataFrame,
    class_sizes: list[int],
    width: int,
    penalty: float,
    max_iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each class's weights and intercept on cached rows with an indexed ``label`` and dense or sparse ``features``.

    Each model minimises its mean log-loss plus ``penalty / 2`` times the squared weights of the standardised features.
    """
    if width > MAX_WIDTH:
        raise ValueError(
            f"exact fits take at most {MAX_WIDTH} features, not {width}; choose the solver 'lbfgs'"
        )
    (moments,) = aggregate_batch_moments(
        rows,
        lambda batch: [Moments.of(range(width), as_rows(batch["features"]).dense())],
    )
    stddevs = moments.stddev(sample=True)
    means = moments.mean
    scales = 1 / np.where(stddevs > 0, stddevs, np.inf)

    classes_per_scan = MAX_CELLS_PER_SCAN // (width + 1) ** 2
    classes = np.arange(len(class_sizes))
    fit = partial(
        _fit_class_group,
        rows,
        np.array(class_sizes),
        means,
        scales,
        penalty,
        max_iterations,
    )
    coefs = np.concatenate(
        [
            fit(classes[start : start + classes_per_scan])
            for start in classes[::classes_per_scan]
        ]
    )
    weights = coefs[:, :-1] * scales
    return weights, coefs[:, -1] - weights @ means


def _fit_class_group(
    rows: DataFrame,
    class_sizes: np.ndarray,
    means: np.ndarray,
    scales: np.ndarray,
    penalty: float,
    max_iterations: int,
    classes: np.ndarray,
) -> np.ndarray:
    """Fit a model for each of ``classes`` using Newton's method with backtracking line search.

    Returns one row per class: the weights of the standardised features, followed by the intercept.
    """
    n_rows = class_sizes.sum()
    n_coefs = len(means) + 1
    l2, (triu_rows, triu_cols) = np.append(
        np.full(n_coefs - 1, penalty), 0.0
    ), np.triu_indices(n_coefs)

    def evaluate(
        model_coefs: np.ndarray, model_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each model's objective, Newton step and expected decrease at ``model_coefs``."""
        summarise = partial(
            _batch_loss_and_derivatives,
            means=means,
            scales=scales,
            classes=classes[model_ids],
            points=model_coefs,
        )
        sums = aggregate_batches(
            rows,
            summarise,
            max_rows=min(ROWS_PER_BATCH, MAX_CELLS_PER_SCAN // len(triu_rows)),
        )
        loss, loss_gradient, hessian_triu = (total / n_rows for total in sums)
        gradient = loss_gradient + l2 * model_coefs
        hessian = np.zeros((len(model_coefs), n_coefs, n_coefs))
        hessian[:, triu_rows, triu_cols] = hessian[:, triu_cols, triu_rows] = (
            hessian_triu
        )
        step = -(
            np.linalg.pinv(hessian + np.diag(l2), hermitian=True) @ gradient[..., None]
        )[..., 0]
        return (
            loss + (l2 * model_coefs**2).sum(axis=1) / 2,
            step,
            -(gradient * step).sum(axis=1),
        )

    coefs = np.zeros((len(classes), n_coefs))
    coefs[:, -1] = np.log(
        (class_sizes[classes] + 0.5) / (n_rows - class_sizes[classes] + 0.5)
    )
    objectives, steps, expected_decrease = evaluate(coefs, np.arange(len(classes)))
    step_sizes = np.ones(len(classes))
    n_steps = np.zeros(len(classes))
    while True:
        unconverged = expected_decrease > CONVERGENCE_TOLERANCE * objectives
        active = np.flatnonzero(
            unconverged & (n_steps < max_iterations) & (step_sizes > MIN_STEP_SIZE)
        )
        if not active.size:
            break
        logger.info("%d of %d models are still improving.", active.size, len(classes))
        candidates = coefs[active] + step_sizes[active, None] * steps[active]
        result = evaluate(candidates, active)
        accepted = (
            result[0]
            <= objectives[active]
            - SUFFICIENT_DECREASE * step_sizes[active] * expected_decrease[active]
        )
        for current, new in zip(
            (coefs, objectives, steps, expected_decrease), (candidates, *result)
        ):
            current[active[accepted]] = new[accepted]
        n_steps[active] += accepted
        step_sizes[active] = np.where(accepted, 1.0, step_sizes[active] / 4)
    if unconverged.any():
        logger.warning(
            "%d of %d models did not converge in %d steps.",
            unconverged.sum(),
            len(classes),
            max_iterations,
        )
    return coefs + steps * ~unconverged[:, None]


def _batch_loss_and_derivatives(
    batch: pa.RecordBatch,
    means: np.ndarray,
    scales: np.ndarray,
    classes: np.ndarray,
    points: np.ndarray,
) -> tuple:
    """Compute each model's batch log-loss, gradient and Hessian upper triangle at the coefficients in ``points``."""
    standardised = (as_rows(batch["features"]).dense() - means) * scales
    labels = batch["label"].to_numpy()
    design = np.ascontiguousarray(np.vstack([standardised.T, np.ones(len(labels))]))
    feature_products = np.vstack([design[i] * design[i:] for i in range(len(design))]).T
    results = []
    for start in range(0, len(classes), MODELS_PER_BATCH):
        model_slice = slice(start, start + MODELS_PER_BATCH)
        loss, grad, hess = _log_loss(
            points[model_slice] @ design,
            is_negative=labels != classes[model_slice, None],
        )
        results.append((loss, grad @ design.T, hess @ feature_products))
    return tuple(np.concatenate(chunks) for chunks in zip(*results))


def _log_loss(
    margins: np.ndarray, is_negative: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each model's total log-loss and its first and second derivatives with respect to each row's margin."""
    negative_mask = is_negative.astype(float)
    clipped_margins = np.minimum(margins, SATURATION_MARGIN)
    factors = np.exp(clipped_margins) + 1
    log_products = np.log(
        np.multiply.reduceat(
            factors, np.arange(0, margins.shape[1], FACTORS_PER_LOG), axis=1
        )
    )
    loss = log_products.sum(axis=1) + (negative_mask * margins - clipped_margins).sum(
        axis=1
    )
    negative_prob = 1 / factors
    return loss, negative_mask - negative_prob, (1 - negative_prob) * negative_prob


register_pickle_by_value(__name__, as_rows.__module__)
