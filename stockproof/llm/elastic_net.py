"""Elastic net logistic regression on sparse features, fitted with OWL-QN (Andrew and Gao, 2007)."""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from stockproof.llm.batches import sizes_to_bounds, expand_counts

# Convergence threshold on each weight's pseudo-gradient, relative to its column's norm.
TOLERANCE = 1e-3

# Adaptive lasso exponent (Zou, 2006). Without it, a few predictive features suppress other equally predictive ones.
_ADAPTIVITY = 3

_HISTORY_SIZE = 10

# Maximum number of optimizer steps before the active set of columns is recomputed.
_STEPS_PER_PASS = 40


@dataclass(frozen=True)
class Columns:
    """A matrix in compressed sparse column (CSC) format, with no empty columns.

    Column ``i`` is stored in ``rows`` and ``values`` from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    rows: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> "Columns":
        """Select the columns at the given indices."""
        sizes = np.diff(self.bounds)[indices]
        column_indices, offsets = expand_counts(sizes)
        entries = self.bounds[indices][column_indices] + offsets
        return Columns(self.rows[entries], self.values[entries], sizes_to_bounds(sizes))

    def norms(self, row_mask: np.ndarray) -> np.ndarray:
        """Return each column's L2 norm over the rows in ``row_mask``, or 1 where that norm is zero."""
        squared_norms = np.add.reduceat(
            self.values**2 * row_mask[self.rows], self.bounds[:-1]
        )
        return np.sqrt(np.where(squared_norms > 0, squared_norms, 1))

    def prices(self, labels: np.ndarray) -> np.ndarray:
        """Return each column's L1 penalty factor: its norm, scaled down the more it correlates with the labels."""
        is_labelled = labels >= 0
        norms = self.norms(is_labelled)
        base_rate = (labels == 1).sum() / max(is_labelled.sum(), 1)
        association = abs(self.per_column((labels - base_rate) * is_labelled)) / norms
        return norms / np.maximum(association, 1) ** _ADAPTIVITY

    def per_column(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each column."""
        return np.add.reduceat(self.values * row_weights[self.rows], self.bounds[:-1])

    def per_row(self, weights: np.ndarray, num_rows: int) -> np.ndarray:
        """Return the weighted sum of each row."""
        return np.bincount(
            self.rows, self.values * np.repeat(weights, np.diff(self.bounds)), num_rows
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


def compute_logits(
    sparse: Columns, dense: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the log-odds of each row. ``weights`` lists the sparse columns' weights first."""
    num_sparse = len(sparse.bounds) - 1
    return (
        sparse.per_row(weights[:num_sparse], len(dense)) + dense @ weights[num_sparse:]
    )


def fit(
    sparse: Columns,
    dense: np.ndarray,
    labels: np.ndarray,
    initial_weights: np.ndarray,
    lasso: float,
    ridge: float,
) -> np.ndarray:
    """Minimize the regularized log loss from ``initial_weights``, ignoring rows with a negative label.

    A sparse column's L1 penalty is ``lasso`` times its absolute weight times its penalty factor. The first dense
    column is the intercept, and ``ridge`` shrinks all weights towards those that predict the base rate.
    """
    is_labelled = labels >= 0
    num_sparse = len(sparse.bounds) - 1
    prior = np.zeros(len(initial_weights))
    prior[num_sparse] = np.log(((labels == 1).sum() + 1e-3) / ((labels == 0).sum() + 1))
    l1 = np.pad(lasso * sparse.prices(labels), (0, dense.shape[1]))
    weights = initial_weights.copy()
    tolerances = TOLERANCE * np.concatenate(
        [sparse.norms(is_labelled), np.sqrt(1 + (dense[is_labelled] ** 2).sum(axis=0))]
    )
    sparse_squared = Columns(sparse.rows, sparse.values**2, sparse.bounds)

    def loss_and_gradient(
        columns: Columns, active: np.ndarray | slice, point: np.ndarray
    ) -> tuple[float, np.ndarray]:
        logits = compute_logits(columns, dense, point)
        deviation = point - prior[active]
        residuals = (sigmoid(logits) - labels) * is_labelled
        penalty = ridge / 2 * (deviation**2).sum() + (l1[active] * abs(point)).sum()
        gradient = (
            np.concatenate([columns.per_column(residuals), residuals @ dense])
            + ridge * deviation
        )
        return (np.logaddexp(0, logits) - labels * logits)[
            is_labelled
        ].sum() + penalty, gradient

    previous_loss = np.inf
    while True:
        loss, gradient = loss_and_gradient(sparse, slice(None), weights)
        violations = abs(_pseudo_gradient(weights, gradient, l1)) / tolerances
        if violations.max() <= 1 or loss >= previous_loss:
            return weights
        probabilities = sigmoid(compute_logits(sparse, dense, weights))
        variances = probabilities * (1 - probabilities) * is_labelled
        curvature = (
            np.concatenate([sparse_squared.per_column(variances), variances @ dense**2])
            + ridge
        )
        active, previous_loss = (weights != 0) | (
            np.arange(len(weights)) >= num_sparse
        ), loss
        # Activate the columns with the largest KKT violations first, to avoid work on those they make redundant.
        candidates = np.argsort(-violations * ~active, kind="stable")[
            : 16 + active.sum()
        ]
        active[candidates[violations[candidates] > 0]] = True
        objective = partial(
            loss_and_gradient, sparse.take(np.flatnonzero(active[:num_sparse])), active
        )
        weights[active] = _run_descent_pass(
            objective,
            weights[active],
            l1[active],
            curvature[active],
            tolerances[active],
        )


def _run_descent_pass(
    loss_and_gradient: Callable,
    point: np.ndarray,
    l1: np.ndarray,
    curvature: np.ndarray,
    tolerances: np.ndarray,
) -> np.ndarray:
    """Run one OWL-QN pass with backtracking line search. L1-penalized weights stop at 0 before changing sign."""
    history = deque(maxlen=_HISTORY_SIZE)
    loss, gradient = loss_and_gradient(point)
    for _ in range(_STEPS_PER_PASS):
        pseudo_grad = _pseudo_gradient(point, gradient, l1)
        if (abs(pseudo_grad) <= tolerances).all():
            break
        orthant = np.sign(np.where(point == 0, -pseudo_grad, point))
        step = _quasi_newton_step(pseudo_grad, curvature, history)
        while True:
            new_point = np.where(
                (l1 > 0) & ((point - step) * orthant <= 0), 0, point - step
            )
            new_loss, new_gradient = loss_and_gradient(new_point)
            if new_loss <= loss:
                break
            step /= 2
        history.append((new_point - point, new_gradient - gradient))
        point = new_point
        loss = new_loss
        gradient = new_gradient
    return point


def _pseudo_gradient(
    point: np.ndarray, gradient: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Return the gradient including the L1 term. It is 0 for a zero weight whose gradient is within ``[-l1, l1]``."""
    return np.where(
        point == 0,
        gradient - np.clip(gradient, -l1, l1),
        gradient + l1 * np.sign(point),
    )


def _quasi_newton_step(
    pseudo_grad: np.ndarray, curvature: np.ndarray, history: Sequence[tuple]
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion on the free weights, with ``curvature`` as the initial Hessian diagonal."""
    is_free = pseudo_grad != 0
    pairs = [
        (delta_x * is_free, delta_grad * is_free) for delta_x, delta_grad in history
    ]
    pairs = [
        (delta_x, delta_grad)
        for delta_x, delta_grad in pairs
        if delta_x @ delta_grad > 0
    ]
    step, alphas = pseudo_grad.copy(), []
    for delta_x, delta_grad in reversed(pairs):
        alphas.append(delta_x @ step / (delta_x @ delta_grad))
        step -= alphas[-1] * delta_grad
    step /= curvature
    if pairs:
        delta_x, delta_grad = pairs[-1]
        step *= delta_x @ delta_grad / (delta_grad @ (delta_grad / curvature))
    for (delta_x, delta_grad), alpha in zip(pairs, reversed(alphas)):
        step += (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
    return step
