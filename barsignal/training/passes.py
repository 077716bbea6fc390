"""Compute the log loss, its gradient and its Hessian at many points in one pass over the examples.

A *point* is a vector of coefficients: the weights, then the bias. Scanning the examples costs far
more than evaluating one more point on rows already in memory, so trainers request all the points they
may need, and several trainers share a pass. That is a matrix product per batch of rows, which is
why it runs in NumPy; the same sums as SQL aggregates would repeat every row for every point.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barsignal.functions.sql import project, aggregate_by
from barsignal.operators.examples import FEATURES

#: The maximum number of trainers per pass, which bounds the partial sums that a task holds and returns.
MAX_TRAINERS_PER_PASS = 256

#: The optional integer column that objectives filter their rows on.
PARTITION_COLUMN = "part"

_MAX_TASKS_WITHOUT_REDUCE = 16
_CELLS_PER_CHUNK = 40_000
# 2 ** 1000 is still a finite double; see compute_loss_and_derivatives.
_MAX_ROWS_PER_CHUNK = 1000
# The largest second derivative of the logistic function.
_SIGMOID_MAX_SECOND_DERIVATIVE = 1 / (6 * np.sqrt(3))
# A gradient error this small is comparable to the rounding error from reordering a long summation.
_NEGLIGIBLE_ERROR = 1e-14
# The binary exponents of all non-zero doubles.
_EXPONENTS = np.arange(-1073, 1025)


@dataclass(frozen=True)
class Objective:
    """The mean log loss that training minimises.

    Attributes:
        features: The model's input columns. They must be finite doubles.
        pos_weight: The class weight for rows whose ``buy_label`` is 1.
        neg_weight: The class weight for all other rows. Means divide by row count, not by total weight.
        parts: If given, only rows whose ``PARTITION_COLUMN`` lies in this range are included.
        row_scaled: Whether each row is first standardised across these features, with zeros where that
            fails. Objectives with different features can then share the same few stored columns.
        units: If given, the divisor for each feature. Points then hold the weights of the scaled features.
        max_size: If given, each row is scaled down as a whole so that no scaled feature exceeds this magnitude.
        finds_sizes: Whether to also compute the features' ``typical_sizes`` and ``largest_sizes``.
    """

    features: tuple[str, ...] = FEATURES
    pos_weight: float = 1.0
    neg_weight: float = 1.0
    parts: range | None = None
    row_scaled: bool = False
    units: tuple[float, ...] | None = None
    max_size: float | None = None
    finds_sizes: bool = False


@dataclass(frozen=True)
class LossSurface:
    """An objective's value, gradient and Hessian at the points evaluated in one pass.

    The sizes, if requested, are each feature's median and maximum non-zero magnitude, rounded down to a power of two.
    """

    n_rows: int
    mean_cubed_norm: float
    points: np.ndarray
    losses: np.ndarray
    gradients: np.ndarray
    hessians: np.ndarray
    typical_sizes: np.ndarray
    largest_sizes: np.ndarray

    def near(self, point: np.ndarray) -> tuple[float, np.ndarray, bool]:
        """Estimate the loss and gradient at ``point`` by Taylor expansion around the nearest evaluated point.

        The third value indicates whether they are exact, meaning that the Taylor bound on the gradient's
        error is below floating-point noise. Otherwise they are only approximations.
        """
        offsets = point - self.points
        squared_distances = np.einsum("ij,ij->i", offsets, offsets)
        nearest_idx = squared_distances.argmin()
        offset = offsets[nearest_idx]
        gradient = self.gradients[nearest_idx]
        if not offset.any():
            return self.losses[nearest_idx], gradient, True
        gradient_delta = self.hessians[nearest_idx] @ offset
        error_bound = (
            _SIGMOID_MAX_SECOND_DERIVATIVE
            / 2
            * self.mean_cubed_norm
            * squared_distances[nearest_idx]
        )
        loss = self.losses[nearest_idx] + offset @ (gradient + gradient_delta / 2)
        return loss, gradient + gradient_delta, error_bound <= _NEGLIGIBLE_ERROR


class Trainer(Protocol):
    """An optimiser for one model that requests points before each pass and receives the results after it."""

    objective: Objective

    def next_points(self) -> list[np.ndarray]:
        """Return the points to evaluate in the next pass, or an empty list once training has finished."""

    def learn(self, surface: LossSurface) -> None:
        """Update the trainer with the results of a pass. ``surface.n_rows`` may be 0."""


def train(examples: DataFrame, trainers: Iterable[Trainer]) -> int:
    """Run the trainers to completion in shared passes and return the number of passes.

    The examples are scanned once per pass, so they should be materialised.
    """
    n_tasks = examples.rdd.getNumPartitions()
    n_passes = 0
    for group in batched(trainers, MAX_TRAINERS_PER_PASS):
        while pending := [
            (trainer, points) for trainer in group if (points := trainer.next_points())
        ]:
            requests = [
                (trainer.objective, np.array(points)) for trainer, points in pending
            ]
            for (trainer, _), surface in zip(
                pending, _evaluate_objectives(examples, requests, n_tasks)
            ):
                trainer.learn(surface)
            n_passes += 1
    return n_passes


def build_signed_design_matrix(
    rows: pa.RecordBatch | pa.Table, objective: Objective
) -> np.ndarray:
    """Build a matrix with one column per input row: its features and a 1 for the bias, all negated if its label is 1.

    With this sign convention, every row's loss at a point is ``ln(1 + exp(point @ column))``.
    """
    features = np.array([np.asarray(rows[name]) for name in objective.features])
    if objective.row_scaled:
        with np.errstate(all="ignore"):
            min_max_scaled = (features - features.min(axis=0)) / np.ptp(
                features, axis=0
            )
            features = np.nan_to_num(
                (min_max_scaled - min_max_scaled.mean(axis=0))
                / min_max_scaled.std(axis=0)
            )
    if objective.units:
        with np.errstate(over="ignore"):
            features = np.nan_to_num(features / np.array(objective.units)[:, None])
    signs = np.where(np.asarray(rows["buy_label"]) == 1, -1.0, 1.0)
    if objective.max_size:
        signs /= np.maximum(np.abs(features).max(axis=0) / objective.max_size, 1)
    return np.vstack([features * signs, signs])


def compute_loss_and_derivatives(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``ln(1 + exp(margins))`` summed over the last axis (at most 1000 terms), and each term's derivative."""
    decay = np.exp(-np.abs(margins))
    factors = 1 + decay
    # The factors lie between 1 and 2, so their product is finite and needs one logarithm instead of one per term.
    losses = np.maximum(margins, 0).sum(axis=-1) + np.log(factors.prod(axis=-1))
    return losses, np.where(margins > 0, 1, decay) / factors


_Request = tuple[Objective, np.ndarray]


def _evaluate_objectives(
    examples: DataFrame, requests: Sequence[_Request], n_tasks: int
) -> list[LossSurface]:
    columns = dict.fromkeys(
        name for objective, _ in requests for name in objective.features
    )
    if any(objective.parts is not None for objective, _ in requests):
        columns[PARTITION_COLUMN] = None
    sums = project(examples, "buy_label", *columns).mapInArrow(
        partial(_compute_partition_sums, requests), "slot int, total double"
    )
    if n_tasks > _MAX_TASKS_WITHOUT_REDUCE:
        sums = aggregate_by(sums, ["slot"], {"total": "sum(total)"})
    sums = sums.toArrow()

    end_offsets = np.cumsum([_n_slots(*request) for request in requests])
    totals = np.bincount(
        np.asarray(sums["slot"]), np.asarray(sums["total"]), minlength=end_offsets[-1]
    )
    return [
        _build_loss_surface(points, request_totals)
        for (_, points), request_totals in zip(
            requests, np.split(totals, end_offsets[:-1])
        )
    ]


def _n_slots(objective: Objective, points: np.ndarray) -> int:
    """Return the aggregation buffer size: the sums, then one exponent histogram per feature if requested."""
    return _n_sums(points) + objective.finds_sizes * len(objective.features) * len(
        _EXPONENTS
    )


def _n_sums(points: np.ndarray) -> int:
    """Count the sums: row count and cubed norms, then each point's loss, gradient and Hessian upper triangle."""
    n_points, n_coefficients = points.shape
    return 2 + n_points * (
        1 + n_coefficients + n_coefficients * (n_coefficients + 1) // 2
    )


def _build_loss_surface(points: np.ndarray, totals: np.ndarray) -> LossSurface:
    n_points, n_coefficients = points.shape
    n_rows = int(totals[0])
    means = totals[: _n_sums(points)] / max(n_rows, 1)
    losses, gradients, upper_triangles = np.split(
        means[2:].reshape(n_points, -1), [1, 1 + n_coefficients], axis=1
    )
    hessians = np.empty((n_points, n_coefficients, n_coefficients))
    i, j = np.triu_indices(n_coefficients)
    hessians[:, i, j] = hessians[:, j, i] = upper_triangles
    cum_counts = totals[_n_sums(points) :].reshape(-1, len(_EXPONENTS)).cumsum(axis=1)
    exponents = (
        _EXPONENTS[(cum_counts >= quantile * cum_counts[:, -1:]).argmax(axis=1)]
        for quantile in (0.5, 1)
    )
    magnitudes = (
        np.where(cum_counts[:, -1] > 0, np.ldexp(0.5, exponent), 1)
        for exponent in exponents
    )
    return LossSurface(
        n_rows, means[1], points, losses[:, 0], gradients, hessians, *magnitudes
    )


def _accumulate_rows(
    total: np.ndarray, design: np.ndarray, objective: Objective, points: np.ndarray
) -> None:
    total[0] += design.shape[1]
    with np.errstate(over="ignore", invalid="ignore"):
        total[1 : _n_sums(points)] += _compute_weighted_sums(design, objective, points)
    for histogram, values in zip(
        total[_n_sums(points) :].reshape(-1, len(_EXPONENTS)), design
    ):
        histogram += np.bincount(
            np.frexp(values[values != 0])[1] - _EXPONENTS[0], minlength=len(_EXPONENTS)
        )


def _compute_partition_sums(
    requests: Sequence[_Request], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = [np.zeros(_n_slots(*request)) for request in requests]
    for batch in batches:
        if PARTITION_COLUMN in batch.schema.names:
            batch = batch.sort_by(PARTITION_COLUMN)
            partition_values = np.asarray(batch[PARTITION_COLUMN])
        for (objective, points), total in zip(requests, totals):
            rows = batch
            if objective.parts is not None:
                start, end = partition_values.searchsorted(
                    [objective.parts.start, objective.parts.stop]
                )
                rows = batch[start:end]
            if len(rows):
                _accumulate_rows(
                    total,
                    build_signed_design_matrix(rows, objective),
                    objective,
                    points,
                )
    flat_totals = np.concatenate(totals)
    slots = np.flatnonzero(flat_totals)
    yield pa.record_batch({"slot": slots.astype(np.int32), "total": flat_totals[slots]})


def _compute_weighted_sums(
    design: np.ndarray, objective: Objective, points: np.ndarray
) -> np.ndarray:
    is_buy = design[-1] < 0
    buy_sums = _compute_loss_sums(design[:, is_buy], points)
    sell_sums = _compute_loss_sums(design[:, ~is_buy], points)
    return objective.pos_weight * buy_sums + objective.neg_weight * sell_sums


def _compute_loss_sums(design: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute all sums except the row count, in chunks of rows that fit in the CPU cache."""
    design = np.ascontiguousarray(design)
    i, j = np.triu_indices(len(design))
    sums = np.zeros((len(points), 1 + len(design) + len(i)))
    chunk_rows = min(_MAX_ROWS_PER_CHUNK, 1 + _CELLS_PER_CHUNK // len(points))
    for start in range(0, design.shape[1], chunk_rows):
        x = design[:, start : start + chunk_rows]
        losses, derivatives = compute_loss_and_derivatives(points @ x)
        sums += np.column_stack(
            [
                losses,
                derivatives @ x.T,
                (derivatives * (1 - derivatives)) @ (x[i] * x[j]).T,
            ]
        )
    return np.append((np.linalg.norm(design, axis=0) ** 3).sum(), sums)
