"""Full-batch gradient descent that needs only a few passes over the data instead of one per epoch.

Each epoch needs the gradient at the point where the previous one ended, which normally costs a pass per
epoch. Here those points are predicted from the known Hessians and evaluated speculatively in a single
pass. Training then advances as long as the actual points are close enough to evaluated ones for
their gradients to be exact (see ``LossSurface.near``), and predicts the remaining points again from the
new results. This is Newton's method applied to the whole trajectory, so the predictions converge quickly.

Inexact estimates never affect the result: a poor prediction only costs another pass, and every pass
completes at least one epoch. The epochs match those of a sequential loop, up to floating-point error.
"""

import numpy as np
from pyspark.sql import DataFrame

from barsignal.operators.examples import FEATURES
from barsignal.operators.scoring import LogisticModel
from barsignal.training.epochs import (
    DescentSettings,
    DescentState,
    Epoch,
    raise_if_diverged,
    run_epoch,
)
from barsignal.training.passes import LossSurface, Objective, train

#: The maximum number of epochs evaluated speculatively in one pass.
LOOKAHEAD = 256


class GradientDescent:
    """A gradient descent trainer for use with ``passes.train``.

    Args:
        settings: The hyperparameters and stopping criteria.
        objective: The features, row filter and class weights.
        start: A state to resume from, instead of starting at ``settings.init``.
        pause_after: Stop once the total epoch count reaches this value, even if training isn't finished.

    Attributes:
        state: The current optimiser state.
        history: The epochs that have run since ``start``.
        n_rows: The number of examples. If it is 0 after training, nothing was fitted.
        loss: The final model's mean loss, excluding the L2 penalty.
    """

    def __init__(
        self,
        settings: DescentSettings = DescentSettings(),
        objective: Objective = Objective(),
        start: DescentState | None = None,
        pause_after: int | None = None,
    ):
        self.settings = settings
        self.objective = objective
        self.state = start or initial_state(settings, len(objective.features))
        self.history: list[Epoch] = []
        self.n_rows = 0
        self.loss: float | None = None
        self._pause_after = settings.max_epochs if pause_after is None else pause_after
        self._wanted = [self.state.point]

    @property
    def model(self) -> LogisticModel:
        """The model with the current coefficients."""
        return LogisticModel.from_coefficients(
            self.objective.features, self.state.point
        )

    @property
    def cost(self) -> float:
        """The final model's cost: its mean loss plus the L2 penalty."""
        return self.loss + self.settings.penalty(self.state.point, self.n_rows)

    def next_points(self) -> list[np.ndarray]:
        return self._wanted

    def learn(self, surface: LossSurface) -> None:
        self.n_rows = surface.n_rows
        self._wanted = []
        while self.n_rows:
            loss, gradient, is_exact = surface.near(self.state.point)
            if not is_exact:
                self._wanted = self._forecast(surface)
                return
            if self._stops_at(self.state):
                self.loss = float(loss)
                return
            self.state, epoch = run_epoch(
                self.state, self.settings, loss, gradient, self.n_rows
            )
            self.history.append(epoch)
            raise_if_diverged(self.state, epoch)

    def _stops_at(self, state: DescentState) -> bool:
        return state.is_finished(self.settings) or state.epochs_run >= self._pause_after

    def _forecast(self, surface: LossSurface) -> list[np.ndarray]:
        """Return the current point followed by the predicted points of the next epochs."""
        state = self.state
        points = [state.point]
        with np.errstate(all="ignore"):
            while len(points) < LOOKAHEAD and not self._stops_at(state):
                loss, gradient, _ = surface.near(state.point)
                state, _ = run_epoch(state, self.settings, loss, gradient, self.n_rows)
                if not np.abs(state.point).max() < 1e100:
                    break
                points.append(state.point)
        return points


def initial_state(settings: DescentSettings, n_features: int) -> DescentState:
    """Return the optimiser state before the first epoch."""
    return DescentState(
        np.full(n_features + 1, float(settings.init)), settings.learning_rate
    )


def fit_descent(
    examples: DataFrame,
    settings: DescentSettings = DescentSettings(),
    objective: Objective = Objective(),
) -> GradientDescent:
    """Fit one model to materialised examples and return the finished trainer."""
    trainer = GradientDescent(settings, objective)
    train(examples, [trainer])
    return trainer


def build_balanced_objective(
    examples: DataFrame, features: tuple[str, ...] = FEATURES
) -> Objective | None:
    """Return an objective with balanced buy and sell class weights, or ``None`` if either class is missing."""
    n_rows, n_buys = examples.selectExpr("count(*)", "count_if(buy_label = 1)").first()
    if n_buys in (0, n_rows):
        return None
    return Objective(features, n_rows / (2 * n_buys), n_rows / (2 * (n_rows - n_buys)))
