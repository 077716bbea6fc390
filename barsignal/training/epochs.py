"""The update rule for one epoch of full-batch gradient descent, given its starting loss and gradient."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Bold-driver learning rate multipliers, applied after the cost increases and decreases respectively.
_RATE_DECAY_FACTOR = 0.5
_RATE_GROWTH_FACTOR = 1.05


@dataclass(frozen=True)
class DescentSettings:
    """Gradient descent hyperparameters. The defaults define the standard training run.

    The cost is the mean log loss over the m rows plus ``l2 * dot(w, w) / (2m)``; the bias isn't
    penalised. A step subtracts the learning rate times the cost's gradient from the weights and the bias.

    Attributes:
        max_epochs: The maximum number of epochs.
        learning_rate: The initial learning rate.
        l2: The L2 regularisation strength.
        init: The initial value of all weights and the bias.
        bold_driver: Adapt the rate by comparing each epoch's starting cost with the previous one, which
            is initially 0. If it increased, skip the step and halve the rate; earlier steps are never
            undone. If it decreased, step and raise the rate by 5%. If it is unchanged, just step.
        patience: With ``bold_driver``, stop after completing this many consecutive epochs with unchanged cost.
        tolerance: The largest absolute difference at which the cost counts as unchanged.
    """

    max_epochs: int = 200
    learning_rate: float = 1e-4
    l2: float = 0.1
    init: float = 0.0
    bold_driver: bool = True
    patience: int = 4
    tolerance: float = 1e-12

    @classmethod
    def fixed_rate(
        cls, steps: int, rate: float, l2: float = 0.0, init: float = 0.0
    ) -> "DescentSettings":
        """Return settings for exactly ``steps`` steps at a constant learning rate."""
        return cls(
            max_epochs=steps, learning_rate=rate, l2=l2, init=init, bold_driver=False
        )

    def penalty(
        self, point: np.ndarray, n_rows: int | np.ndarray
    ) -> float | np.ndarray:
        """Return the L2 regularisation term of the cost."""
        return self.l2 * np.square(point[:-1]).sum(axis=0) / (2 * n_rows)


class DescentState(NamedTuple):
    """The optimiser state needed to resume a training run.

    The state can be vectorised over many runs: ``point`` then has one column per run, and the other
    fields become arrays with one element per run.
    """

    point: np.ndarray
    next_rate: float
    epochs_run: int = 0
    last_cost: float = 0.0
    n_ties: int = 0
    n_halvings: int = 0

    def is_stable(self, settings: DescentSettings) -> bool:
        """Return whether the cost has been unchanged for ``settings.patience`` consecutive epochs."""
        return self.n_ties >= settings.patience

    def is_finished(self, settings: DescentSettings) -> bool:
        """Return whether the cost has plateaued or the epoch limit has been reached."""
        return self.is_stable(settings) | (self.epochs_run >= settings.max_epochs)


class Epoch(NamedTuple):
    """An epoch's starting cost, gradient and learning rate, and its candidate point, even if the step is skipped."""

    number: int
    cost: float
    gradient: np.ndarray
    rate: float
    stepped: np.ndarray


def raise_if_diverged(
    state: DescentState, epoch: Epoch, is_running: bool | np.ndarray = True
) -> None:
    """Raise ``FloatingPointError`` if an active run has a NaN cost or non-finite coefficients after ``epoch``."""
    if np.any(
        is_running & (np.isnan(epoch.cost) | ~np.isfinite(state.point).all(axis=0))
    ):
        raise FloatingPointError(f"training diverged in epoch {epoch.number}")


def run_epoch(
    state: DescentState,
    settings: DescentSettings,
    loss: float,
    loss_gradient: np.ndarray,
    n_rows: int,
) -> tuple[DescentState, Epoch]:
    """Return the next state and the epoch's record, given the mean loss and its gradient at ``state.point``."""
    cost = loss + settings.penalty(state.point, n_rows)
    gradient = loss_gradient.copy()
    gradient[:-1] += settings.l2 / n_rows * state.point[:-1]
    candidate_point = state.point - state.next_rate * gradient

    cost_delta = cost - state.last_cost
    increased = settings.bold_driver & (cost_delta > settings.tolerance)
    decreased = settings.bold_driver & (cost_delta < -settings.tolerance)
    unchanged = settings.bold_driver & (abs(cost_delta) <= settings.tolerance)
    next_state = DescentState(
        point=np.where(increased, state.point, candidate_point),
        next_rate=state.next_rate
        * np.where(
            increased, _RATE_DECAY_FACTOR, np.where(decreased, _RATE_GROWTH_FACTOR, 1)
        ),
        epochs_run=state.epochs_run + 1,
        last_cost=cost,
        n_ties=(state.n_ties + 1) * unchanged,
        n_halvings=state.n_halvings + increased,
    )
    return next_state, Epoch(
        state.epochs_run, cost, gradient, state.next_rate, candidate_point
    )
