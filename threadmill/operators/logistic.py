"""L2-regularized logistic regression on a few unscaled features, using Newton's method with conjugate gradients.

The objective is the summed log loss plus half the squared weights. One very long conversation makes it so
ill-conditioned that MLlib's L-BFGS has not converged after 500 passes over the data. Each Newton step here is solved by
conjugate gradients with distributed Hessian-vector products. The preconditioner approximates the Hessian within a fixed
memory budget: a diagonal block per class, plus a low-rank part across classes, which is the exact Hessian for jointly
updating *groups* of classes with similar weights. When each class is its own group, no Hessian-vector products are
needed, and a fit takes about 15 passes. All targets are fitted in the same passes.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Generator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from threadmill.operators.passes import CachedTable, Totals

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 500
# The Hessian of this many weights takes 32 MB.
MAX_COUPLED_WEIGHTS = 2048

_STEP_LENGTHS = 0.5 ** np.arange(13)
_NOISE_TOLERANCE = 1e-12
_RELATIVE_RESIDUAL_TOLERANCE = 1e-4
_CELLS_PER_BLOCK = 1 << 22

# A solver is a generator that yields a function of inputs and class labels, and receives its sum over all rows.
BatchStatistic = Callable[[np.ndarray, np.ndarray], np.ndarray]
Solver = Generator[BatchStatistic, np.ndarray, np.ndarray]


def fit_logistic(
    train_df: DataFrame, features: Sequence[str], class_counts: Mapping[str, int]
) -> dict[str, np.ndarray]:
    """Fit one model on the materialized ``train_df`` for each class-index column named in ``class_counts``.

    A model has one row per class, holding the feature weights followed by the intercept; probabilities are the softmax
    of the rows' scores. With two classes the first row is fixed at zero, which gives binary logistic regression.
    """
    solvers = {
        name: _minimize(count, len(features) + 1)
        for name, count in class_counts.items()
    }
    rows_per_block = max(
        _CELLS_PER_BLOCK // max(MAX_COUPLED_WEIGHTS, *class_counts.values()), 1
    )
    pending = {name: next(solver) for name, solver in solvers.items()}
    models = {}
    with CachedTable(train_df.select(*features, *class_counts)) as table:
        while pending:
            for name, total in zip(
                list(pending),
                table.total(
                    partial(
                        _compute_batch_statistics, features, pending, rows_per_block
                    )
                ),
            ):
                try:
                    pending[name] = solvers[name].send(total)
                except StopIteration as stop:
                    models[name] = stop.value
                    del pending[name]
    return {name: models[name] for name in class_counts}


def _minimize(classes: int, width: int) -> Solver:
    weights = np.zeros((classes, width))
    step = np.zeros((classes, width))
    objective = np.inf
    penalty = np.append(np.ones(width - 1), 0)
    trainable = np.ones((classes, width), dtype=bool)
    # Softmax is invariant to a common shift of the intercepts, so fix the first at zero.
    trainable[0, -1 if classes > 2 else slice(None)] = False
    max_groups = min(classes, max(MAX_COUPLED_WEIGHTS // width, 2))
    groups = np.minimum(np.arange(classes), max_groups - 1)

    iteration = 0
    while iteration < MAX_ITERATIONS:
        # Evaluate all line search step lengths in one pass, so a rejected step already shows how far to backtrack.
        trials = weights + _STEP_LENGTHS[:, None, None] * step
        totals = yield partial(_compute_derivatives, trials, groups)
        sizes = [len(trials), weights.size, width * width, weights.size * width]
        losses, gradient, gram, class_hessians, group_hessian = np.split(
            totals, np.cumsum(sizes)
        )
        objectives = losses + np.square(trials * penalty).sum(axis=(1, 2)) / 2
        if not objectives[0] <= objective * (1 + _NOISE_TOLERANCE):
            step = (
                step
                * _STEP_LENGTHS[
                    (
                        1 + objectives[1:].argmin()
                        if objectives[1:].min() < objective
                        else -1
                    )
                ]
            )
            if np.abs(step).max() < 1e-18:
                return weights
            continue

        weights = trials[0]
        objective = objectives[0]
        iteration = iteration + 1
        gradient = (gradient.reshape(weights.shape) + penalty * weights) * trainable
        class_hessians = class_hessians.reshape(classes, width, width) + np.diag(
            penalty
        )
        precondition = _build_preconditioner(
            class_hessians, group_hessian, groups, penalty, trainable
        )
        if max_groups == classes:
            step = precondition(-gradient)
        else:
            step = yield from _conjugate_gradients(
                weights, -gradient, penalty, trainable, precondition
            )
            groups = _group_similar_classes(weights + step, class_hessians, max_groups)
        predicted_decrease = abs(np.vdot(gradient, step))
        if classes > 2:
            # At the minimum each feature's weights sum to zero across classes; a common shift is only noise.
            step -= step.mean(axis=0)
        # A small predicted decrease does not imply convergence while the step still changes some row's scores a lot: a
        # nearly fitted outlier keeps its curvature long after its loss vanishes, stalling progress on all other rows.
        score_shift = np.vdot(step @ gram.reshape(width, width), step)
        if (
            predicted_decrease < 1e-5 and score_shift < 0.1
        ) or predicted_decrease < 1e-20:
            return weights
    logger.warning(
        "Logistic regression stopped after %d iterations without converging.",
        MAX_ITERATIONS,
    )
    return weights


def _conjugate_gradients(
    weights: np.ndarray,
    residual: np.ndarray,
    penalty: np.ndarray,
    trainable: np.ndarray,
    precondition: Callable,
) -> Solver:
    step = np.zeros_like(weights)
    direction = precondition(residual)
    sq_norm = initial_sq_norm = np.vdot(residual, direction)
    for _ in range(weights.size):
        if sq_norm <= _RELATIVE_RESIDUAL_TOLERANCE * initial_sq_norm:
            break
        product = yield partial(_hessian_product, weights, direction)
        product = (product + penalty * direction) * trainable
        if not (curvature := np.vdot(direction, product)) > 0:
            break
        step = step + sq_norm / curvature * direction
        residual = residual - sq_norm / curvature * product
        preconditioned = precondition(residual)
        direction = (
            preconditioned + np.vdot(residual, preconditioned) / sq_norm * direction
        )
        sq_norm = np.vdot(residual, preconditioned)
    return step


def _build_preconditioner(
    class_hessians: np.ndarray,
    group_hessian: np.ndarray,
    groups: np.ndarray,
    penalty: np.ndarray,
    trainable: np.ndarray,
) -> Callable:
    """Build a preconditioner: an exact group-level solve, plus a per-class block solve in multi-class groups."""
    sizes = np.bincount(groups)
    width = trainable.shape[1]
    is_member = np.arange(len(sizes))[:, None] == groups
    regularized = group_hessian.reshape(1, len(sizes) * width, -1) + np.diag(
        np.outer(sizes, penalty).ravel()
    )
    solve_classes = _build_linear_solver(
        class_hessians, trainable & (sizes[groups, None] > 1)
    )
    solve_groups = _build_linear_solver(
        regularized, (is_member @ trainable).reshape(1, -1)
    )

    def precondition(residual: np.ndarray) -> np.ndarray:
        return (
            solve_classes(residual)
            + solve_groups((is_member @ residual).reshape(1, -1)).reshape(-1, width)[
                groups
            ]
        )

    return precondition


def _group_similar_classes(
    weights: np.ndarray, class_hessians: np.ndarray, count: int
) -> np.ndarray:
    """Cluster the classes into at most ``count`` groups. The first class, whose intercept is fixed, gets its own.

    Groups are seeded by farthest-first traversal, with each class's distances weighted by its own Hessian block.
    """
    groups = np.zeros(len(weights), np.intp)
    min_dists = np.full(len(weights), np.inf)
    min_dists[0] = 0
    for group_id in range(1, count):
        deltas = weights - weights[min_dists.argmax()]
        distances = np.maximum(
            np.einsum("ci,cij,cj->c", deltas, class_hessians, deltas), 0
        )
        groups[distances < min_dists], min_dists = group_id, np.minimum(
            min_dists, distances
        )
    return np.unique(groups, return_inverse=True)[1]


def _build_linear_solver(
    matrices: np.ndarray, trainable: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a batched linear solver for the ``trainable`` unknowns, scaling each matrix to a unit diagonal."""
    scale = trainable / np.sqrt(np.maximum(matrices.diagonal(axis1=1, axis2=2), 1e-12))
    scaled_matrices = matrices * scale[:, None] * scale[..., None] + 1e-13 * np.eye(
        trainable.shape[1]
    )
    return (
        lambda rhs: scale
        * np.linalg.solve(scaled_matrices, (scale * rhs)[..., None])[..., 0]
    )


def _compute_batch_statistics(
    features: Sequence[str],
    asked: Mapping[str, BatchStatistic],
    block_rows: int,
    batch: pa.RecordBatch,
) -> Totals:
    inputs = np.column_stack(
        [*(batch[name].to_numpy() for name in features), np.ones(batch.num_rows)]
    )
    blocks = [
        slice(start, start + block_rows)
        for start in range(0, batch.num_rows, block_rows)
    ]
    return [
        sum(func(inputs[block], batch[name].to_numpy()[block]) for block in blocks)
        for name, func in asked.items()
    ]


def _compute_derivatives(
    trials: np.ndarray, groups: np.ndarray, inputs: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return a flat array of all trial losses, the first trial's gradient, the Gram matrix and the Hessian blocks."""
    rows = np.arange(len(inputs))
    losses = [-_log_softmax(inputs @ trial.T)[rows, classes].sum() for trial in trials]
    probs = np.exp(_log_softmax(inputs @ trials[0].T))
    residuals = probs.copy()
    residuals[rows, classes] -= 1
    outer_products = inputs[:, :, None] * inputs[:, None]
    group_ids = np.arange(groups.max() + 1)
    group_probs = probs @ (groups[:, None] == group_ids)
    weighted = (group_probs[:, :, None] * inputs[:, None]).reshape(len(inputs), -1)
    group_hessian = -(weighted.T @ weighted).reshape(
        len(group_ids), inputs.shape[1], len(group_ids), -1
    )
    group_hessian[group_ids, :, group_ids] = np.tensordot(
        (group_probs * (1 - group_probs)).T, outer_products, 1
    )
    class_hessians = np.tensordot((probs * (1 - probs)).T, outer_products, 1)
    parts = (
        losses,
        residuals.T @ inputs,
        inputs.T @ inputs,
        class_hessians,
        group_hessian,
    )
    return np.concatenate(parts, axis=None)


def _hessian_product(
    weights: np.ndarray, direction: np.ndarray, inputs: np.ndarray, _: np.ndarray
) -> np.ndarray:
    probs = np.exp(_log_softmax(inputs @ weights.T))
    score_deltas = inputs @ direction.T
    return (
        probs * (score_deltas - (probs * score_deltas).sum(axis=1, keepdims=True))
    ).T @ inputs


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    shifted = scores - scores.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
