"""Support vector regression with an RBF kernel, without materializing the full kernel matrix.

The exact problem couples every pair of rows. This module uses a low-rank approximation instead: pivoted Cholesky
decomposition (Fine and Scheinberg, 2001) adds landmarks until every training row's residual is within tolerance. Each
row is then projected onto the span of the landmarks, and the linear solver is fitted to the projected features.
"""

from __future__ import annotations

import operator
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from afterflight.functions.sql import array, extend, finite_or_null, number, quoted
from afterflight.models.base import (
    PREDICTION_COL,
    Model,
    PartIds,
    Estimator,
    TrainTestSplit,
    TrainingData,
    TrainingPlan,
)
from afterflight.models.robust import SupportVector, WideSupportVectorSolver
from afterflight.plans.moments import Moments
from afterflight.plans.passes import Block, Learner

KERNELS = ("rbf", "linear")
# Stop adding landmarks once no row's residual exceeds this tolerance.
_RESIDUAL_TOLERANCE = 1e-7
# Each estimator's Hessian is quadratic in the landmark count, reaching 34 MB at this limit. Needing more is an error.
MAX_LANDMARKS = 2048
# Number of projected rows held in memory at a time.
_BATCH_ROWS = 1024


@dataclass(frozen=True)
class KernelModel(Model):
    """Predicts an intercept plus the weighted sum of ``exp(-gamma * squared distance)`` over all landmarks."""

    features: tuple[str, ...]
    gamma: float
    landmarks: Sequence[Sequence[float]]
    intercept: float
    weights: Sequence[float]

    def score(self, df: DataFrame, output_col: str = PREDICTION_COL) -> DataFrame:
        landmarks = array(
            array(map(number, (weight, *point)))
            for weight, point in zip(self.weights, self.landmarks)
        )
        sq_distance = " + ".join(
            f"pow({finite_or_null(quoted(name))} - _mark[{i}], 2)"
            for i, name in enumerate(self.features, 1)
        )
        merge_expr = f"(_sum, _mark) -> _sum + _mark[0] * exp(-{number(self.gamma)} * ({sq_distance}))"
        return extend(
            df,
            {
                output_col: f"aggregate({landmarks}, {number(self.intercept)}, {merge_expr})"
            },
        )


@dataclass(frozen=True)
class _Landmarks:
    """Landmark points (one per column) and their kernel's Cholesky ``factor``. Merges keep the first ``settled`` fixed."""

    points: np.ndarray
    factor: np.ndarray
    gamma: float
    settled: int = 0

    def kernel(self, points: np.ndarray, columns: np.ndarray) -> np.ndarray:
        distances, diffs = np.zeros((2, points.shape[1], columns.shape[1]))
        for x, y in zip(points, np.ascontiguousarray(columns)):
            distances += np.square(np.subtract(x[:, None], y, out=diffs), out=diffs)
        distances *= -self.gamma
        return np.exp(distances, out=distances)

    def covering(self, columns: np.ndarray) -> _Landmarks:
        """Add landmarks from ``columns``, largest residual first, until all residuals are within tolerance."""
        landmarks = self
        while columns.size:
            whitening = landmarks.whitening
            projected = (
                whitening @ landmarks.kernel(landmarks.points, columns[:, rows])
                for rows in _iter_batch_slices(columns.shape[1])
            )
            residuals = np.concatenate(
                [1 - (batch**2).sum(axis=0) for batch in projected]
            )
            candidates = np.argsort(-residuals, kind="stable")[
                : np.count_nonzero(residuals > _RESIDUAL_TOLERANCE)
            ]
            landmarks, columns = (
                landmarks._extended(columns[:, candidates[:_BATCH_ROWS]]),
                columns[:, candidates[_BATCH_ROWS:]],
            )
        return landmarks

    def _extended(self, columns: np.ndarray) -> _Landmarks:
        rank, pivots = len(self.factor), []
        factor = np.zeros((MAX_LANDMARKS, columns.shape[1]))
        factor[:rank] = np.linalg.solve(self.factor, self.kernel(self.points, columns))
        residuals = 1 - (factor[:rank] ** 2).sum(axis=0)
        while residuals.max(initial=0) > _RESIDUAL_TOLERANCE:
            if rank == MAX_LANDMARKS:
                raise ArithmeticError(
                    f"The radial kernel needs more than {MAX_LANDMARKS} landmarks for these rows"
                )
            pivot = residuals.argmax()
            partial_factor = factor[:rank]
            column = (
                self.kernel(columns[:, [pivot]], columns)[0]
                - partial_factor[:, pivot] @ partial_factor
            )
            factor[rank] = column / np.sqrt(residuals[pivot])
            residuals -= factor[rank] ** 2
            pivots.append(pivot)
            rank += 1
        lower = np.vstack(
            [np.pad(self.factor, ((0, 0), (0, len(pivots)))), factor[:rank, pivots].T]
        )
        return replace(
            self,
            points=np.hstack([self.points, columns[:, pivots]]),
            factor=np.tril(lower),
        )

    def __add__(self, other: _Landmarks) -> _Landmarks:
        n = self.settled
        shared = replace(self, points=self.points[:, :n], factor=self.factor[:n, :n])
        return shared.covering(np.hstack([self.points[:, n:], other.points[:, n:]]))

    @property
    def whitening(self) -> np.ndarray:
        """Matrix that maps kernel values to features whose dot products equal the approximated kernel."""
        return np.linalg.inv(self.factor)


def _iter_batch_slices(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _BATCH_ROWS)
        for start in range(0, max(n_rows, 1), _BATCH_ROWS)
    )


class _KernelLearner(Learner):
    """Fits several estimators on a shared projection. Only vectors are serialized; tasks rebuild the matrices.

    The first passes add landmarks until one finds no more. The next pass computes the moments of the projected
    features, followed by the Newton iterations and a final pass that sums the squared test errors.
    """

    def __init__(
        self,
        moments: Moments,
        split: TrainTestSplit,
        estimators: Sequence[KernelSupportVector],
    ) -> None:
        pooled_variance = (
            moments.scatter.diagonal()[:-1] / moments.count
        ).mean() + moments.mean[:-1].var()
        n_features = len(moments.mean) - 1
        self.gamma = 1 / (n_features * pooled_variance or 1)
        self.points = np.empty((n_features, 0))
        self.covered = False
        self.split = split
        self.recipes = estimators
        self.newtons: list[WideSupportVectorSolver] = []
        self.test_errors: list[float] = []

    @property
    def _landmarks(self) -> _Landmarks:
        landmarks = _Landmarks(
            self.points, np.empty((0, 0)), self.gamma, self.points.shape[1]
        )
        return replace(
            landmarks,
            factor=np.linalg.cholesky(landmarks.kernel(self.points, self.points)),
        )

    @property
    def _running(self) -> list[WideSupportVectorSolver]:
        return [solver for solver in self.newtons if not solver.done]

    @property
    def sums_bytes(self) -> int:
        size = len(self.points) + (
            self.points.shape[1] if self.covered else MAX_LANDMARKS
        )
        return sum(solver.sums_bytes for solver in self._running) or 24 * size**2

    def measure(self, block: Block, state: None, cache: dict) -> object:
        if not self.covered:
            return self._landmarks.covering(
                block.features[:, block.within(self.split.train)]
            )
        part_ids = (
            self.split.test if self.newtons and not self._running else self.split.train
        )
        return reduce(operator.iadd, map(self._sums, self._mapped(block, part_ids)))

    def _mapped(self, block: Block, part_ids: PartIds) -> Iterator[Block]:
        landmarks = self._landmarks
        row_indices = np.flatnonzero(block.within(part_ids))
        whitening = landmarks.whitening
        for rows in (
            row_indices[batch] for batch in _iter_batch_slices(len(row_indices))
        ):
            projected = whitening @ landmarks.kernel(
                landmarks.points, block.features[:, rows]
            )
            yield Block(
                block.lots[rows], block.parts[rows], block.target[rows], projected
            )

    def _sums(self, projected: Block) -> object:
        if not self.newtons:
            return Moments.of(np.vstack([projected.features, projected.target]).T)
        if self._running:
            cache = {}
            return np.fromiter(
                (solver.measure(projected, None, cache) for solver in self._running),
                object,
            )
        fits = (solver.line() for solver in self.newtons)
        return np.array(
            [
                ((projected.target - intercept - coefs @ projected.features) ** 2).sum()
                for intercept, coefs in fits
            ]
        )

    def advance(self, aggregate: object) -> list[_KernelLearner]:
        if not self.covered:
            self.points, self.covered = (
                aggregate.points,
                aggregate.points.shape == self.points.shape,
            )
        elif not self.newtons:
            self.newtons = [
                WideSupportVectorSolver(aggregate, self.split.train, estimator)
                for estimator in self.recipes
            ]
        elif self._running:
            for solver, sums in zip(self._running, aggregate, strict=True):
                solver.advance(sums)
        else:
            self.test_errors, self.done = aggregate.tolist(), True
        return [self] if self.done else []

    def model(self, features: tuple[str, ...]) -> KernelModel:
        intercept, coefficients = self.newtons[0].line()
        weights = coefficients @ self._landmarks.whitening
        return KernelModel(
            features,
            float(self.gamma),
            self.points.T.tolist(),
            intercept,
            weights.tolist(),
        )


@dataclass(frozen=True)
class KernelSupportVector(SupportVector):
    """Support vector regression with a configurable kernel.

    The ``rbf`` kernel is ``exp(-squared distance / (number of features * variance of all feature values pooled))``.
    """

    kernel: str = "rbf"

    def __post_init__(self) -> None:
        if self.kernel not in KERNELS:
            raise ValueError(
                f"Unknown kernel {self.kernel!r}; choose from {', '.join(KERNELS)}"
            )

    def family(self) -> Hashable:
        return (
            super().family() if self.kernel == "linear" else (type(self), self.kernel)
        )

    def fitting(self, data: TrainingData, part_ids: PartIds) -> TrainingPlan[Model]:
        if self.kernel == "linear":
            return super().fitting(data, part_ids)
        learner = _KernelLearner(
            data.moments(part_ids), TrainTestSplit(part_ids, frozenset()), [self]
        )
        return TrainingPlan(
            [learner], lambda results: results[0][0].model(data.features)
        )

    @classmethod
    def checking(
        cls, estimators: Sequence[Estimator], data: TrainingData, split: TrainTestSplit
    ) -> TrainingPlan[list[float]]:
        if estimators[0].kernel == "linear":
            return super().checking(estimators, data, split)
        learner = _KernelLearner(data.moments(split.train), split, estimators)
        return TrainingPlan([learner], lambda results: results[0][0].test_errors)
