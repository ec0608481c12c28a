"""Linear models that are robust to spikes and data entry errors: Huber and support vector regression.

Both objectives are convex and have few parameters, so they are minimised with Newton's method, which needs far fewer
passes over the data than gradient descent. The losses are smoothed, and the smoothing is reduced in stages.
"""

from __future__ import annotations

import math
from abc import abstractmethod
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from afterflight.functions.sql import number, quoted
from afterflight.models.base import (
    PREDICTION_COL,
    Model,
    PartIds,
    TrainingData,
    TrainingPlan,
)
from afterflight.models.linear import LinearModel, LinearEstimator, solve_ridge
from afterflight.plans.moments import Moments
from afterflight.plans.passes import Block, Learner

# All step sizes are evaluated in a single pass, so the line search needs no extra passes.
_LINE_SEARCH_STEPS = np.array([1, 0.5, 0.2, 0.06, 0.015, 0])
_RELATIVE_GAP = 1e-9
_MAX_PASSES = 400


@dataclass(frozen=True)
class _ObjectiveDerivatives:
    """Value, gradient and Hessian of an objective. Results for multiple points are stacked along the first axis."""

    value: np.ndarray
    gradient: np.ndarray
    hessian: np.ndarray

    def __add__(self, other: _ObjectiveDerivatives) -> _ObjectiveDerivatives:
        return _ObjectiveDerivatives(
            self.value + other.value,
            self.gradient + other.gradient,
            self.hessian + other.hessian,
        )


class _NewtonSolver(Learner):
    """Minimises a smoothed loss plus an L2 penalty. ``point`` holds standardised coefficients, then the intercept."""

    softening: float

    def __init__(self, moments: Moments, part_ids: PartIds, alpha: float) -> None:
        self.parts = part_ids
        self.centre = moments.mean
        stddev = np.sqrt(moments.scatter.diagonal()[:-1] / moments.count)
        self.spread = np.where(stddev > 0, stddev, 1)
        initial_weights = solve_ridge(moments, alpha)
        squared_error = LinearModel.through_means(
            (), moments, initial_weights
        ).squared_error(moments)
        self.typical_error = math.sqrt(squared_error / moments.count)
        self.point = np.append(initial_weights * self.spread, 0)
        self.penalty = np.append(alpha / self.spread**2, 0)
        self.step = 0.0
        self.softness = 1.0
        self.stages = self.passes = 0

    @abstractmethod
    def _loss(
        self, inputs: np.ndarray, target: np.ndarray, point: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the value, gradient and Hessian of the smoothed loss, summed over the given rows."""

    def _with_penalty(
        self, point: np.ndarray, loss: _ObjectiveDerivatives
    ) -> _ObjectiveDerivatives:
        return loss + _ObjectiveDerivatives(
            self.penalty @ point**2, 2 * self.penalty * point, np.diag(2 * self.penalty)
        )

    def _allowed(self, step: np.ndarray) -> np.ndarray:
        return step

    @property
    def sums_bytes(self) -> int:
        return 8 * len(_LINE_SEARCH_STEPS) * (len(self.point) + 1) ** 2

    def _candidates(self) -> np.ndarray:
        return self.point + _LINE_SEARCH_STEPS[:, None] * self.step

    def _standardize(self, block: Block, cache: dict) -> None:
        if not cache:
            mask = block.within(self.parts)
            scaled = (block.features[:, mask] - self.centre[:-1, None]) / self.spread[
                :, None
            ]
            cache.update(
                inputs=np.vstack([scaled, np.ones(mask.sum())]),
                target=block.target[mask] - self.centre[-1],
            )

    def measure(self, block: Block, state: None, cache: dict) -> _ObjectiveDerivatives:
        self._standardize(block, cache)
        losses = [
            self._loss(cache["inputs"], cache["target"], point)
            for point in self._candidates()
        ]
        return _ObjectiveDerivatives(*map(np.array, zip(*losses)))

    def advance(self, total: _ObjectiveDerivatives) -> list[_NewtonSolver]:
        points = self._candidates()
        losses = map(_ObjectiveDerivatives, total.value, total.gradient, total.hessian)
        objectives = list(map(self._with_penalty, points, losses))
        best_idx = min(range(len(points)), key=lambda i: objectives[i].value)
        self.point, objective = points[best_idx], objectives[best_idx]
        overshot = best_idx == len(points) - 1
        self.step = (
            self.step * _LINE_SEARCH_STEPS[-2] / 3
            if overshot
            else self._allowed(_compute_newton_step(objective))
        )
        self.passes += 1
        if -objective.gradient @ self.step <= max(
            0.05 * self.softness, 1e-13 * abs(objective.value)
        ):
            converged = (
                self.softness <= _RELATIVE_GAP * abs(objective.value)
                and self.stages >= 3
            )
            self.done = converged or self.softening**self.stages < 1e-15
            self.softness *= self.softening
            self.stages += 1
            self.step = 0.0
        if not self.done and self.passes >= _MAX_PASSES:
            raise ArithmeticError(
                f"The robust fit did not converge in {_MAX_PASSES} passes"
            )
        return [self] if self.done else []

    def line(self) -> tuple[float, tuple[float, ...]]:
        """Return the intercept and coefficients on the original feature scale."""
        weights = self.point[: len(self.spread)] / self.spread
        intercept = (
            self.centre[-1] + self.point[len(self.spread)] - weights @ self.centre[:-1]
        )
        return float(intercept), tuple(weights.tolist())


def _compute_newton_step(objective: _ObjectiveDerivatives) -> np.ndarray:
    scale = np.sqrt(
        np.maximum(objective.hessian.diagonal(), 1e-12 * objective.hessian.max())
    )
    scaled_hessian = objective.hessian / np.outer(scale, scale) + 1e-14 * np.eye(
        len(scale)
    )
    return -np.linalg.solve(scaled_hessian, objective.gradient / scale) / scale


class _HuberSolver(_NewtonSolver):
    """Newton solver for the Huber loss. The last parameter is the error scale, kept positive by a log barrier."""

    softening = 0.05

    def __init__(self, moments: Moments, part_ids: PartIds, recipe: Huber) -> None:
        super().__init__(moments, part_ids, recipe.alpha)
        self.epsilon = recipe.epsilon
        self.point = np.append(self.point, self.typical_error or 1e-9)
        self.penalty = np.append(self.penalty, 0)
        self.softness = self.point[-1]

    def _loss(
        self, inputs: np.ndarray, target: np.ndarray, point: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        scale = point[-1]
        residuals = (target - point[:-1] @ inputs) / scale
        clipped = residuals.clip(-self.epsilon, self.epsilon)
        value = scale * (len(target) + clipped @ (2 * residuals - clipped))
        gradient = np.append(-2 * inputs @ clipped, len(target) - clipped @ clipped)
        inliers = np.vstack([inputs, residuals])[:, clipped == residuals]
        return value, gradient, inliers @ inliers.T * (2 / scale)

    def _with_penalty(
        self, point: np.ndarray, loss: _ObjectiveDerivatives
    ) -> _ObjectiveDerivatives:
        log_gradient = np.append(np.zeros(len(point) - 1), 1 / point[-1])
        barrier = _ObjectiveDerivatives(
            -self.softness * np.log(point[-1]),
            -self.softness * log_gradient,
            self.softness * np.diag(log_gradient**2),
        )
        return super()._with_penalty(point, loss) + barrier

    def _allowed(self, step: np.ndarray) -> np.ndarray:
        return step / max(1, -step[-1] / (0.95 * self.point[-1]))


class SupportVectorSolver(_NewtonSolver):
    """Newton solver for the epsilon-insensitive loss.

    Each hinge ``max(0, u)`` is smoothed to ``(u + sqrt(u^2 + softness^2)) / 2``, and the objective is divided by C.
    """

    softening = 0.15

    def __init__(
        self, moments: Moments, part_ids: PartIds, recipe: SupportVector
    ) -> None:
        super().__init__(moments, part_ids, 0.5 / recipe.c)
        self.epsilon = recipe.epsilon
        self.softness = 0.1 * (self.typical_error + recipe.epsilon) or 1e-9

    def _loss(
        self, inputs: np.ndarray, target: np.ndarray, point: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        residuals = target - point @ inputs
        excess = np.array([residuals, -residuals]) - self.epsilon
        smooth_abs = np.sqrt(excess * excess + self.softness**2)
        upper_slope, lower_slope = excess / smooth_abs
        curvature = (
            self.softness**2 / 2 / (smooth_abs * smooth_abs * smooth_abs)
        ).sum(axis=0)
        return (
            (excess + smooth_abs).sum() / 2,
            inputs @ (lower_slope - upper_slope) / 2,
            self._hessian(inputs, curvature),
        )

    def _hessian(self, inputs: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        return (inputs * curvature) @ inputs.T


class WideSupportVectorSolver(SupportVectorSolver):
    """Support vector solver for hundreds of features, where Hessians are expensive.

    One pass selects the step size, and the next computes the gradient and Hessian for that step only.
    """

    # Loss at each step size, set by the line search pass.
    _values: np.ndarray | None = None

    @property
    def _probing(self) -> bool:
        return self._values is None and np.any(self.step)

    def _hessian(self, inputs: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        """Compute the Hessian as ``A @ A.T``, for which NumPy only evaluates one triangle."""
        scaled = inputs * np.sqrt(curvature)
        return scaled @ scaled.T

    def _best(self) -> int:
        return (
            0
            if self._values is None
            else np.argmin(self._values + self._candidates() ** 2 @ self.penalty)
        )

    @property
    def sums_bytes(self) -> int:
        return 8 * (len(self.point) + 2) ** 2

    def measure(self, block: Block, state: None, cache: dict) -> object:
        self._standardize(block, cache)
        if not self._probing:
            return _ObjectiveDerivatives(
                *self._loss(
                    cache["inputs"], cache["target"], self._candidates()[self._best()]
                )
            )
        residuals = cache["target"] - self._candidates() @ cache["inputs"]
        excess = np.array([residuals, -residuals]) - self.epsilon
        return (excess + np.sqrt(excess * excess + self.softness**2)).sum(
            axis=(0, 2)
        ) / 2

    def advance(self, total: object) -> list[_NewtonSolver]:
        if self._probing:
            self._values = total
            return []
        n_steps = len(_LINE_SEARCH_STEPS)
        losses, self._values = (
            np.where(np.arange(n_steps) == self._best(), total.value, np.inf),
            None,
        )
        return super().advance(
            _ObjectiveDerivatives(
                losses, [total.gradient] * n_steps, [total.hessian] * n_steps
            )
        )


@dataclass(frozen=True)
class HuberModel(LinearModel):
    """A linear model with its jointly fitted error scale."""

    error_scale: float


def _compute_objective(
    model: LinearModel, df: DataFrame, target: str, loss_expr: str, alpha: float
) -> float:
    """Return the sum of ``loss_expr``, a SQL expression over the absolute ``error`` column, plus the L2 penalty."""
    errors_df = model.score(df).selectExpr(
        f"abs({quoted(target)} - {PREDICTION_COL}) AS error"
    )
    return errors_df.selectExpr(f"sum({loss_expr})").first()[0] + alpha * sum(
        weight**2 for weight in model.coefficients
    )


@dataclass(frozen=True)
class Huber(LinearEstimator):
    """Huber regression: the loss is quadratic up to ``epsilon`` times the error scale, then linear (Owen, 2007)."""

    epsilon: float = 1.35
    alpha: float = 0.0001

    def fitting(self, data: TrainingData, part_ids: PartIds) -> TrainingPlan[Model]:
        def build_model(results: list[list[_NewtonSolver]]) -> HuberModel:
            [[solver]] = results
            return HuberModel(data.features, *solver.line(), float(solver.point[-1]))

        return TrainingPlan(
            [_HuberSolver(data.moments(part_ids), part_ids, self)], build_model
        )

    def objective(self, model: HuberModel, df: DataFrame, target: str) -> float:
        """Evaluate the training objective for the given model. ``df`` must have no missing values."""
        scale = number(model.error_scale)
        epsilon = number(self.epsilon)
        loss_expr = f"IF(error < {epsilon} * {scale}, error * error / {scale}, {epsilon} * (2 * error - {epsilon} * {scale}))"
        return _compute_objective(
            model, df, target, f"{scale} + {loss_expr}", self.alpha
        )


@dataclass(frozen=True)
class SupportVector(LinearEstimator):
    """Linear SVR: minimises half the squared L2 norm of the weights plus ``c`` times the epsilon-insensitive loss."""

    c: float = 1.0
    epsilon: float = 0.1

    def fitting(self, data: TrainingData, part_ids: PartIds) -> TrainingPlan[Model]:
        solver = SupportVectorSolver(data.moments(part_ids), part_ids, self)
        return TrainingPlan(
            [solver], lambda results: LinearModel(data.features, *results[0][0].line())
        )

    def objective(self, model: LinearModel, df: DataFrame, target: str) -> float:
        """Evaluate the training objective for the given model. ``df`` must have no missing values."""
        return _compute_objective(
            model,
            df,
            target,
            f"{number(self.c)} * greatest(error - {number(self.epsilon)}, 0)",
            0.5,
        )
