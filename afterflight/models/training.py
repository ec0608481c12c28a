"""Fit and cross-validate multiple estimators in shared passes over the data."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean, pstdev

from afterflight.models.base import (
    Model,
    PartIds,
    Estimator,
    TrainTestSplit,
    TrainingData,
)


@dataclass(frozen=True)
class CrossValidationResult:
    """An estimator's per-fold row count, residual sum of squares (``errors``) and total sum of squares (``deviations``)."""

    counts: list[int]
    errors: list[float]
    deviations: list[float]

    @property
    def mse(self) -> float:
        return fmean(ss_res / count for ss_res, count in zip(self.errors, self.counts))

    @property
    def rmse(self) -> float:
        return fmean(
            math.sqrt(ss_res / count) for ss_res, count in zip(self.errors, self.counts)
        )

    @property
    def r2(self) -> tuple[float | None, float | None]:
        """Mean and population standard deviation of per-fold R-squared; both None if any fold's target is constant."""
        if not all(self.deviations):
            return None, None
        scores = [
            1 - ss_res / ss_tot for ss_res, ss_tot in zip(self.errors, self.deviations)
        ]
        return fmean(scores), pstdev(scores)


def fit_and_validate(
    data: TrainingData,
    estimators: Sequence[Estimator],
    part_ids: PartIds | None,
    folds: Sequence[TrainTestSplit],
) -> tuple[list[Model], list[CrossValidationResult]]:
    """Fit each estimator on ``part_ids``, if given, and cross-validate it on ``folds`` in the same passes."""
    for required_ids in filter(
        None, [part_ids, *(subset for fold in folds for subset in fold)]
    ):
        if not data.moments(required_ids).count:
            raise ValueError("There are too few complete rows to train and validate on")
    families = defaultdict(list)
    for estimator in estimators:
        families[estimator.family()].append(estimator)
    cv_tasks = [(family, fold) for family in families.values() for fold in folds]
    fit_plans = (
        [estimator.fitting(data, part_ids) for estimator in estimators]
        if part_ids
        else []
    )
    results = data.run(
        [
            *fit_plans,
            *(family[0].checking(family, data, fold) for family, fold in cv_tasks),
        ]
    )

    errors = {
        (estimator, fold): error
        for (family, fold), family_errors in zip(cv_tasks, results[len(fit_plans) :])
        for estimator, error in zip(family, family_errors)
    }
    test_moments = [data.moments(fold.test) for fold in folds]
    counts = [m.count for m in test_moments]
    ss_tot = [float(m.scatter[-1, -1]) for m in test_moments]
    return results[: len(fit_plans)], [
        CrossValidationResult(counts, [errors[e, fold] for fold in folds], ss_tot)
        for e in estimators
    ]


def fit(
    data: TrainingData, estimators: Sequence[Estimator], part_ids: PartIds | None = None
) -> list[Model]:
    """Fit each estimator on ``part_ids``, which defaults to the training set of the holdout split."""
    return fit_and_validate(data, estimators, part_ids or data.holdout.train, [])[0]


def cross_validate(
    data: TrainingData, estimators: Sequence[Estimator], folds: Sequence[TrainTestSplit]
) -> list[CrossValidationResult]:
    """Fit each estimator on each fold's training set and evaluate it on that fold's test set."""
    return fit_and_validate(data, estimators, None, folds)[1]
