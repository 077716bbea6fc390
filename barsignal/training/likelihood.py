"""Fit a logistic model to convergence, rather than for a fixed number of steps."""

from collections.abc import Generator
from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from barsignal.functions.sql import project
from barsignal.operators.examples import FEATURES
from barsignal.operators.scoring import LogisticModel
from barsignal.training.passes import LossSurface, Objective, train

# Line search candidates evaluated in each pass, as multiples of the Newton step.
_STEP_SIZES = np.array([1, 0.25, 1.25, 1.6, 4, 16])
# Hessian eigenvalues below this fraction of the largest are treated as zero.
_CURVATURE_TOLERANCE = 1e-12
# Products of features up to this magnitude can be summed over any number of rows without overflow.
_MAX_MAGNITUDE = 2.0**400
# A value this many times its feature's typical magnitude dominates the Hessian and masks the other rows.
_MAX_MAGNITUDE_RATIO = 2.0**22
_MAX_PINNED_LOG_ODDS = 1000.0


class Prior(NamedTuple):
    """A Gaussian prior on the coefficients: the optimum for earlier rows and the total Hessian at that point."""

    point: np.ndarray
    curvature: np.ndarray


class _Optimum(NamedTuple):
    point: np.ndarray
    curvature: np.ndarray
    loss: float


class MaxLikelihood:
    """A Newton's method trainer for use with ``passes.train``. It typically needs about five passes.

    Row-scaled features are nearly collinear and always sum to zero. First-order solvers converge slowly on such
    data; the Newton step is unaffected and makes no update along the zero-curvature direction.

    An extreme outlier row makes the steps tiny long before the optimum. If there is one, a second optimisation
    runs with such rows scaled down, which preserves their side of the decision boundary. Its result is only a
    warm start: fitting continues from the better of the two solutions on the exact loss of all rows.

    Args:
        objective: The features, row filter and class weights.
        fit_bias: Whether to fit the bias. If false, it keeps its initial value.
        prior: The prior on the coefficients, which also provides the initial point.
        max_iterations: The maximum number of Newton steps.
        tolerance: Stop once a step's expected decrease in mean loss is less than this.

    Attributes:
        n_rows: The number of examples. If it is 0 after training, nothing was fitted.
        start_loss: The examples' mean loss at the initial point.
        loss: Their mean loss under the fitted model.
        posterior: The fitted point with the combined Hessian of the prior and the data.
    """

    def __init__(
        self,
        objective: Objective = Objective(),
        fit_bias: bool = False,
        prior: Prior | None = None,
        max_iterations: int = 100,
        tolerance: float = 1e-11,
    ):
        n_coefficients = len(objective.features) + 1
        self.objective = objective
        self.n_rows = 0
        self.n_iterations = 0
        self.start_loss: float | None = None
        self.loss: float | None = None
        self._prior = prior or Prior(
            np.zeros(n_coefficients), np.zeros((n_coefficients, n_coefficients))
        )
        self.posterior = self._prior
        self._n_free = n_coefficients if fit_bias else n_coefficients - 1
        self._max_iterations = max_iterations
        self._tolerance = tolerance
        self._search = self._find_optimum(objective)
        self._wanted = next(self._search)

    @property
    def model(self) -> LogisticModel:
        """The fitted model, or the initial model until training has finished."""
        return LogisticModel.from_coefficients(
            self.objective.features, self.posterior.point
        )

    def next_points(self) -> list[np.ndarray]:
        return self._wanted

    def learn(self, surface: LossSurface) -> None:
        self.n_rows = surface.n_rows
        with np.errstate(all="ignore"):
            self._wanted = self._search.send(surface) if self.n_rows else []

    def _find_optimum(
        self, objective: Objective
    ) -> Generator[list[np.ndarray], LossSurface]:
        """Yield the points to evaluate and receive their ``LossSurface``; yield an empty list when finished."""
        initial_points = [
            self._prior.point,
            *([0 * self._prior.point] if self._prior.point.any() else []),
        ]
        self.objective = replace(objective, finds_sizes=True)
        surface = yield initial_points
        self.start_loss = float(surface.losses[0])
        # Rows far larger than all earlier ones are outliers even if typical of this batch, and the prior must not overflow.
        prior_scale = np.sqrt(self._prior.curvature.diagonal()[:-1])
        max_abs = surface.largest_sizes
        typical_scale = np.where(
            prior_scale > 0,
            surface.typical_sizes.clip(prior_scale / _MAX_MAGNITUDE, prior_scale),
            surface.typical_sizes,
        )

        exact_objective = objective
        if max_abs.max() > _MAX_MAGNITUDE or typical_scale.min() < 1 / _MAX_MAGNITUDE:
            exact_objective = replace(
                objective,
                units=tuple(np.maximum(typical_scale, max_abs / _MAX_MAGNITUDE)),
            )
            surface = None
        # A clipped row must still outweigh all other rows combined, or it could end up misclassified.
        max_ratio = max(_MAX_MAGNITUDE_RATIO, 64.0 * self.n_rows)
        if (max_abs / max_ratio <= typical_scale).all():
            best_fit = robust_fit = yield from self._newton(
                exact_objective, initial_points, self._max_iterations, surface
            )
        else:
            unclipped_fit = yield from self._newton(
                exact_objective, initial_points, self._max_iterations // 5, surface
            )
            clipped_objective = replace(
                objective, units=tuple(typical_scale), max_size=max_ratio
            )
            robust_fit = yield from self._newton(
                clipped_objective, initial_points, self._max_iterations * 9 // 10
            )
            # Opposing outliers constrain a weight to almost 0, which only the exact loss resolves precisely enough.
            is_near_zero = (
                np.abs(robust_fit.point) * np.append(typical_scale, 1) * max_ratio
                < _MAX_PINNED_LOG_ODDS
            )
            initial_points = [
                unclipped_fit.point,
                robust_fit.point,
                np.where(is_near_zero, unclipped_fit.point, robust_fit.point),
            ]
            best_fit = yield from self._newton(
                exact_objective,
                initial_points,
                self.n_iterations + self._max_iterations // 10,
            )
        self.objective, self.loss, self.posterior = (
            objective,
            best_fit.loss,
            Prior(best_fit.point, robust_fit.curvature),
        )
        yield []

    def _newton(
        self,
        objective: Objective,
        initial_points: list[np.ndarray],
        last_iteration: int,
        surface: LossSurface | None = None,
    ) -> Generator[list[np.ndarray], LossSurface, _Optimum]:
        """Run Newton's method in the objective's units from the best initial point, reusing ``surface`` if given."""
        self.objective = objective
        units = np.append(objective.units or np.ones(len(objective.features)), 1)
        prior_mean = self._prior.point * units
        prior_precision = self._prior.curvature / units / units[:, None] / self.n_rows
        if surface is None:
            surface = yield [initial_point * units for initial_point in initial_points]
        cost = np.inf
        loss = np.inf
        point = surface.points[0]
        hessian = 0 * prior_precision
        gradient = step = np.zeros(len(units))
        while True:
            offsets = surface.points - prior_mean
            prior_gradients = offsets @ prior_precision
            costs = surface.losses + (offsets * prior_gradients).sum(axis=1) / 2
            best_idx = np.where(np.isnan(costs), np.inf, costs).argmin()
            if costs[best_idx] < cost:
                cost = costs[best_idx]
                loss = float(surface.losses[best_idx])
                point = surface.points[best_idx]
                gradient = surface.gradients[best_idx] + prior_gradients[best_idx]
                hessian = surface.hessians[best_idx]
                step = self._newton_step(gradient, prior_precision + hessian)
            else:
                # Every step size overshot, so backtrack to below the smallest one.
                step = step * _STEP_SIZES.min() / (2 * _STEP_SIZES.max())
            expected_decrease = -step @ gradient / 2
            if (
                not expected_decrease > self._tolerance
                or self.n_iterations >= last_iteration
            ):
                capped_units = np.minimum(units, _MAX_MAGNITUDE)
                curvature = self._prior.curvature + self.n_rows * hessian * np.outer(
                    capped_units, capped_units
                )
                return _Optimum(point / units, curvature, loss)
            self.n_iterations += 1
            surface = yield list(point + np.outer(_STEP_SIZES, step))

    def _newton_step(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        free = slice(self._n_free)
        # Normalise the diagonal so that the eigenvalue cutoff doesn't depend on the scale of the features.
        scale = np.sqrt(hessian.diagonal()[free])
        scale[scale == 0] = 1
        inverse = np.linalg.pinv(
            hessian[free, free] / scale / scale[:, None],
            _CURVATURE_TOLERANCE,
            hermitian=True,
        )
        step = np.zeros(len(hessian))
        step[free] = -inverse @ (gradient[free] / scale) / scale
        return step


def fit_max_likelihood(
    examples: DataFrame, objective: Objective = Objective()
) -> MaxLikelihood:
    """Fit an unregularised maximum likelihood model without bias to materialised examples and return the trainer."""
    trainer = MaxLikelihood(objective)
    train(examples, [trainer])
    return trainer


def fit_lbfgs(
    examples: DataFrame, features: tuple[str, ...] = FEATURES, max_iterations: int = 100
) -> LogisticModel | None:
    """Fit an unregularised model without bias using Spark ML's L-BFGS solver, at one or more passes per iteration.

    That solver gives constant features a weight of 0. Returns ``None`` if there are no examples.
    """
    if examples.isEmpty():
        return None
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    estimator = LogisticRegression(
        labelCol="buy_label", maxIter=max_iterations, regParam=0.0, fitIntercept=False
    )
    model = estimator.fit(
        assembler.transform(project(examples, "buy_label", *features))
    )
    return LogisticModel(features, tuple(model.coefficients.toArray().tolist()))
