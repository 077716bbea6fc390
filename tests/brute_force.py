"""Naive reference implementations on lists and arrays, used to verify the Spark jobs."""

import math
from dataclasses import dataclass, field

import numpy as np

from barsignal.operators.examples import numbered_columns


def get_window_values(values, end_index, window_size):
    """Return the non-null values in the trailing window that ends at ``end_index``, inclusive."""
    return [
        value
        for value in values[max(0, end_index - window_size + 1) : end_index + 1]
        if value is not None
    ]


def rolling_means(values, window_size):
    windows = (get_window_values(values, i, window_size) for i in range(len(values)))
    return [math.fsum(window) / len(window) if window else None for window in windows]


def relative_strength_indexes(values, window_size):
    deltas = [
        None if None in pair else pair[1] - pair[0]
        for pair in zip([None, *values], values)
    ]
    rsi_values = []
    for i in range(len(values)):
        gains = sum(
            delta for delta in get_window_values(deltas, i, window_size) if delta > 0
        )
        losses = sum(
            -delta for delta in get_window_values(deltas, i, window_size) if delta < 0
        )
        rsi_values.append(100 * gains / (gains + losses) if losses else None)
    return rsi_values


def arrays_of(table, features=numbered_columns("x")):
    """Return the feature matrix and labels of an Arrow table as NumPy arrays."""
    return np.column_stack([table[name] for name in features]), np.asarray(
        table["buy_label"], dtype=float
    )


def sigmoid(z):
    return (1 + np.tanh(z / 2)) / 2


def mean_log_loss(z, y, row_weights=1.0):
    return float(np.mean(row_weights * (np.logaddexp(0, z) - y * z)))


def confusion_counts(z, y):
    """Return tp, fp, fn and tn for the log odds ``z`` at a probability threshold of 0.5."""
    return [
        int(np.sum(((z > 0) == predicted) & (y == actual)))
        for predicted in (True, False)
        for actual in (1, 0)
    ]


@dataclass
class GradientDescentResult:
    point: np.ndarray
    rate: float
    costs: list = field(default_factory=list)
    n_halvings: int = 0
    stabilized: bool = False


def run_gradient_descent(x, y, settings, start=None, row_weights=1.0):
    """Run full-batch gradient descent with one pass over the rows per epoch."""
    design = np.column_stack([x, np.ones(len(x))])
    run = GradientDescentResult(
        np.full(design.shape[1], settings.init) if start is None else np.array(start),
        settings.learning_rate,
    )
    n_ties = 0
    while len(run.costs) < settings.max_epochs and not run.stabilized:
        z = design @ run.point
        weights = np.append(run.point[:-1], 0)
        cost = mean_log_loss(z, y, row_weights) + settings.l2 * weights @ weights / (
            2 * len(x)
        )
        gradient = (
            design.T @ (row_weights * (sigmoid(z) - y)) + settings.l2 * weights
        ) / len(x)
        cost_delta = cost - (run.costs or [0])[-1]
        run.costs.append(cost)
        if settings.bold_driver and cost_delta > 1e-12:
            run.rate, run.n_halvings, n_ties = run.rate / 2, run.n_halvings + 1, 0
            continue
        run.point = run.point - run.rate * gradient
        if settings.bold_driver:
            run.rate, n_ties = (
                (run.rate * 1.05, 0) if cost_delta < -1e-12 else (run.rate, n_ties + 1)
            )
            run.stabilized = n_ties == 4
    return run


def min_log_loss(x, y):
    """Return the minimum mean log loss of a model with no bias term."""
    return mean_log_loss(_fit_optimal_log_odds(x, y), y)


def fit_optimal_weights(x, y):
    """Return the minimum-norm weights that achieve ``min_log_loss``."""
    return np.linalg.lstsq(x, _fit_optimal_log_odds(x, y), rcond=1e-9)[0]


def _fit_optimal_log_odds(x, y):
    """Fit the optimal log odds by gradient descent on an orthonormal feature basis, with a stable step size."""
    left_vectors, singular_values, _ = np.linalg.svd(x, full_matrices=False)
    basis = left_vectors[:, singular_values > 1e-9 * singular_values[0]]
    z = np.zeros(len(x))
    for _ in range(3000):
        z -= 4 * basis @ (basis.T @ (sigmoid(z) - y))
    return z


def is_near_quantile(values, value, percentile):
    """Return whether ``value`` is in ``values`` with a rank error of at most 0.1% of the count, plus one."""
    min_rank = sum(v < value for v in values) + 1
    max_rank = sum(v <= value for v in values)
    target_rank = len(values) * percentile / 100
    tolerance = 0.001 * len(values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )
