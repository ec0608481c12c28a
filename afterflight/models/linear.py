"""Least-squares models, solved exactly from moments computed in a single table scan.

Spark ML would scan the table once per hyperparameter combination and fold, and it scales penalties by the target's
standard deviation. With per-part moments, each fold and penalty in a grid only needs a solve sized by the feature count.
"""

from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from afterflight.functions.sql import extend, finite_or_null, number, quoted
from afterflight.models.base import (
    PREDICTION_COL,
    Model,
    PartIds,
    Estimator,
    TrainTestSplit,
    TrainingData,
    TrainingPlan,
)
from afterflight.plans.moments import Moments

# Eigenvalues of the feature correlation matrix below this fraction of the largest are treated as rounding noise.
_RANK_TOLERANCE = 1e-13
_MAX_EVIDENCE_STEPS = 20_000


@dataclass(frozen=True)
class LinearModel(Model):
    """A fitted linear model with an intercept and one coefficient per feature."""

    features: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]

    @classmethod
    def through_means(
        cls, features: Sequence[str], moments: Moments, weights: np.ndarray
    ) -> LinearModel:
        """Build a model from the given coefficients, choosing the intercept so that the residuals sum to zero."""
        return cls(
            tuple(features),
            float(moments.mean[-1] - moments.mean[:-1] @ weights),
            tuple(weights.tolist()),
        )

    def score(self, df: DataFrame, output_col: str = PREDICTION_COL) -> DataFrame:
        terms = (
            f"{number(w)} * {finite_or_null(quoted(name))}"
            for name, w in zip(self.features, self.coefficients)
        )
        return extend(df, {output_col: " + ".join([number(self.intercept), *terms])})

    def predict(self, columns: np.ndarray) -> np.ndarray:
        """Return predictions for an array of shape ``(n_features, n_rows)``."""
        return self.intercept + np.array(self.coefficients) @ columns

    def importances(self) -> dict[str, float]:
        return dict(zip(self.features, map(abs, self.coefficients)))

    def squared_error(self, moments: Moments) -> float:
        """Return the sum of squared errors over the rows summarized by ``moments``."""
        residual_coefs = np.append(self.coefficients, -1)
        bias = self.intercept + residual_coefs @ moments.mean
        return float(
            max(residual_coefs @ moments.scatter @ residual_coefs, 0)
            + moments.count * bias**2
        )


def _standardize_moments(
    moments: Moments,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-constant features' indices, centered norms, correlations and scaled products with the target."""
    nonconstant = np.flatnonzero(moments.scatter.diagonal()[:-1] > 0)
    norms = np.sqrt(moments.scatter.diagonal()[nonconstant])
    correlation = moments.scatter[np.ix_(nonconstant, nonconstant)] / np.outer(
        norms, norms
    )
    return nonconstant, norms, correlation, moments.scatter[nonconstant, -1] / norms


def solve_ridge(moments: Moments, alpha: float) -> np.ndarray:
    """Minimize the sum of squared errors plus ``alpha`` times the squared L2 norm, breaking ties by minimum norm."""
    weights = np.zeros(len(moments.mean) - 1)
    nonconstant, norms, correlation, xty = _standardize_moments(moments)
    if nonconstant.size:
        solution = (
            np.linalg.lstsq(
                correlation + np.diag(alpha / norms**2), xty, rcond=_RANK_TOLERANCE
            )[0]
            / norms
        )
        eigenvalues, eigenvectors = np.linalg.eigh(correlation)
        null_basis = np.linalg.qr(
            eigenvectors[:, eigenvalues < _RANK_TOLERANCE * eigenvalues[-1]]
            / norms[:, None]
        )[0]
        weights[nonconstant] = solution - null_basis @ (null_basis.T @ solution)
    return weights


def _solve_l1_active_set(
    gram: np.ndarray, xty: np.ndarray, l1_penalty: np.ndarray
) -> np.ndarray:
    """Minimize ``w'Gw / 2 - xty'w + l1_penalty'|w|`` with an active-set method, which yields exact zeros.

    The feature whose absolute gradient most exceeds its penalty enters; one whose coefficient would change sign leaves.
    """
    weights = np.zeros(len(xty))
    signs = np.zeros(len(xty))
    tolerance = 1e-11 * np.abs(xty).max()
    for _ in range(50 * len(xty)):
        neg_gradient = xty - gram @ weights
        violations = np.where(signs == 0, np.abs(neg_gradient) - l1_penalty, 0)
        entering = violations.argmax()
        if violations[entering] <= tolerance:
            return weights
        signs[entering] = np.sign(neg_gradient[entering])
        while (active := np.flatnonzero(signs)).size:
            candidate = np.linalg.solve(
                gram[active][:, active], (xty - l1_penalty * signs)[active]
            )
            current = weights[active]
            flips_sign = candidate * signs[active] < 0
            if not flips_sign.any():
                weights[active] = candidate
                break
            step_sizes = current[flips_sign] / (current - candidate)[flips_sign]
            leaving = active[flips_sign][step_sizes.argmin()]
            weights[active] += step_sizes.min() * (candidate - current)
            weights[leaving] = signs[leaving] = 0
    raise ArithmeticError("The fit with an absolute penalty did not converge")


class LinearEstimator(Estimator):
    """Estimator for a ``LinearModel``, whose test error is computed from the moments without another scan."""

    @classmethod
    def checking(
        cls, estimators: Sequence[Estimator], data: TrainingData, split: TrainTestSplit
    ) -> TrainingPlan[list[float]]:
        plan = estimators[0].fitting(data, split.train)
        return plan.then(
            lambda model: [model.squared_error(data.moments(split.test))]
            * len(estimators)
        )


class _MomentBasedEstimator(LinearEstimator):
    @abstractmethod
    def solve(self, moments: Moments) -> np.ndarray:
        """Return the coefficients fitted to the rows summarized by ``moments``."""

    def fitting(self, data: TrainingData, part_ids: PartIds) -> TrainingPlan[Model]:
        moments = data.moments(part_ids)
        return TrainingPlan(
            [],
            lambda _: LinearModel.through_means(
                data.features, moments, self.solve(moments)
            ),
        )


@dataclass(frozen=True)
class LeastSquares(_MomentBasedEstimator):
    """Ordinary least squares."""

    def solve(self, moments: Moments) -> np.ndarray:
        return solve_ridge(moments, 0)


@dataclass(frozen=True)
class Ridge(_MomentBasedEstimator):
    """Minimizes the sum of squared errors plus ``alpha`` times the sum of squared coefficients."""

    alpha: float = 1.0

    def solve(self, moments: Moments) -> np.ndarray:
        return solve_ridge(moments, self.alpha)


@dataclass(frozen=True)
class ElasticNet(_MomentBasedEstimator):
    """Minimizes half the mean squared error plus ``alpha`` times a mix of the L1 norm and half the squared L2 norm.

    Setting ``l1_ratio`` to 1 gives the lasso.
    """

    alpha: float = 1.0
    l1_ratio: float = 0.5

    def solve(self, moments: Moments) -> np.ndarray:
        weights = np.zeros(len(moments.mean) - 1)
        nonconstant, norms, correlation, xty = _standardize_moments(moments)
        if nonconstant.size:
            penalty = self.alpha * moments.count
            gram = correlation + np.diag(
                penalty * (1 - self.l1_ratio) / norms**2 + _RANK_TOLERANCE
            )
            weights[nonconstant] = (
                _solve_l1_active_set(gram, xty, penalty * self.l1_ratio / norms) / norms
            )
        return weights


@dataclass(frozen=True)
class BayesianRidge(_MomentBasedEstimator):
    """Ridge regression whose penalty maximizes the evidence (MacKay, 1992), under gamma priors on both precisions."""

    noise_shape: float = 1e-6
    noise_rate: float = 1e-6
    weight_shape: float = 1e-6
    weight_rate: float = 1e-6

    def precisions(self, moments: Moments) -> tuple[float, float]:
        """Iterate until the noise and weight precisions converge, and return both."""
        eigenvalues = np.linalg.eigvalsh(moments.scatter[:-1, :-1]).clip(min=0)
        noise_prec, weight_prec = moments.count / (moments.scatter[-1, -1] or 1), 1.0
        # Compute the error relative to the OLS fit to avoid rounding noise that would prevent convergence.
        ols_coefficients = solve_ridge(moments, 0)
        ols_error = LinearModel.through_means(
            (), moments, ols_coefficients
        ).squared_error(moments)
        for _ in range(_MAX_EVIDENCE_STEPS):
            coefficients = solve_ridge(moments, weight_prec / noise_prec)
            shrinkage = ols_coefficients - coefficients
            error = ols_error + max(
                shrinkage @ moments.scatter[:-1, :-1] @ shrinkage, 0
            )
            effective_dof = (
                noise_prec * eigenvalues / (weight_prec + noise_prec * eigenvalues)
            ).sum()
            previous = noise_prec, weight_prec
            weight_prec = (effective_dof + 2 * self.weight_shape) / (
                coefficients @ coefficients + 2 * self.weight_rate
            )
            noise_prec = (moments.count - effective_dof + 2 * self.noise_shape) / (
                error + 2 * self.noise_rate
            )
            if all(
                math.isclose(old, new, rel_tol=1e-11)
                for old, new in zip(previous, (noise_prec, weight_prec))
            ):
                return float(noise_prec), float(weight_prec)
        raise ArithmeticError(
            f"The precisions did not converge in {_MAX_EVIDENCE_STEPS} steps"
        )

    def solve(self, moments: Moments) -> np.ndarray:
        noise_prec, weight_prec = self.precisions(moments)
        return solve_ridge(moments, weight_prec / noise_prec)
