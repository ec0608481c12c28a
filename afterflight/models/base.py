"""Base abstractions shared by all models: estimators, training data and fitted models."""

from __future__ import annotations

import operator
from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from typing import Any, Generic, NamedTuple, TypeVar

import numpy as np
from pyspark.sql import DataFrame

from afterflight.plans.moments import Moments
from afterflight.plans.passes import Learner

PREDICTION_COL = "prediction"

PartIds = frozenset[int]
Result = TypeVar("Result")


class TrainTestSplit(NamedTuple):
    """The part IDs used for training and those used for evaluation."""

    train: PartIds
    test: PartIds


class Model(ABC):
    """A fitted regression model."""

    features: tuple[str, ...]

    @abstractmethod
    def score(self, df: DataFrame, output_col: str = PREDICTION_COL) -> DataFrame:
        """Add a prediction column, which is null where any feature is null or not finite."""

    def importances(self) -> dict[str, float]:
        """Return the feature importances, or an empty dict if the model type does not support them."""
        return {}

    def ranked_importances(self) -> list[tuple[str, float]]:
        """Return the feature importances in descending order, breaking ties by name."""
        return sorted(self.importances().items(), key=lambda item: (-item[1], item[0]))


@dataclass(frozen=True)
class TrainingPlan(Generic[Result]):
    """Deferred training: the learners to run and a function that builds the result from their outputs."""

    learners: Sequence[Learner]
    finish: Callable[[list[list]], Result]

    def then(self, transform: Callable[[Result], Any]) -> TrainingPlan:
        """Return a plan that runs the same learners and applies ``transform`` to the result."""
        return TrainingPlan(
            self.learners, lambda outputs: transform(self.finish(outputs))
        )


class TrainingData(ABC):
    """Feature and target rows with no missing values, divided into a fixed number of parts.

    A row's part ID is ``hand * n_folds + ordered_fold``, where ``hand`` is its random bucket (see ``SplitRules``).
    The holdout split and both kinds of folds are therefore unions of parts and can all reuse per-part aggregates.
    """

    features: tuple[str, ...]
    n_folds: int
    # Provided by subclasses: per-part moments (features first, target last) and each feature's bin edges for trees.
    part_moments: dict[int, Moments]
    edges: list[np.ndarray]

    @abstractmethod
    def _run_learners(self, learners: Sequence[Learner], binned: bool) -> list[list]:
        """Run learners that all use the same feature representation, either binned or raw."""

    def run(self, plans: Sequence[TrainingPlan]) -> list:
        """Execute the training plans in shared passes over the data and return the result of each."""
        learners = [learner for plan in plans for learner in plan.learners]
        outputs_by_index = {}
        for binned in {learner.binned for learner in learners}:
            indices = [
                i for i, learner in enumerate(learners) if learner.binned == binned
            ]
            outputs_by_index.update(
                zip(indices, self._run_learners([learners[i] for i in indices], binned))
            )
        outputs = (outputs_by_index[i] for i in range(len(learners)))
        return [
            plan.finish(list(islice(outputs, len(plan.learners)))) for plan in plans
        ]

    def moments(self, part_ids: PartIds) -> Moments:
        """Return the combined moments of the rows in the given parts."""
        empty = Moments.of(np.empty((0, len(self.features) + 1)))
        return reduce(
            operator.add,
            (self.part_moments.get(part_id, empty) for part_id in sorted(part_ids)),
            empty,
        )

    @property
    def n_bins(self) -> np.ndarray:
        """The number of bins for each feature."""
        return np.array([len(feature_edges) + 1 for feature_edges in self.edges])

    @property
    def everything(self) -> PartIds:
        return frozenset(range((self.n_folds + 1) * self.n_folds))

    @property
    def holdout(self) -> TrainTestSplit:
        """The random train/test split."""
        return TrainTestSplit(self.everything - self._hand(0), self._hand(0))

    @property
    def tuning_folds(self) -> list[TrainTestSplit]:
        """Random cross-validation folds of the training set, excluding the holdout test set."""
        folds = map(self._hand, range(1, self.n_folds + 1))
        return [TrainTestSplit(self.holdout.train - fold, fold) for fold in folds]

    @property
    def ordered_folds(self) -> list[TrainTestSplit]:
        """Cross-validation folds over all rows, each covering a contiguous range of row IDs."""
        folds = (
            frozenset(p for p in self.everything if p % self.n_folds == fold)
            for fold in range(self.n_folds)
        )
        return [TrainTestSplit(self.everything - fold, fold) for fold in folds]

    def _hand(self, bucket: int) -> PartIds:
        return frozenset(range(bucket * self.n_folds, (bucket + 1) * self.n_folds))


class Estimator(ABC):
    """A model type and its hyperparameters. Subclasses are frozen dataclasses whose fields are varied in tuning."""

    @abstractmethod
    def fitting(self, data: TrainingData, part_ids: PartIds) -> TrainingPlan[Model]:
        """Return a plan that fits the model on the given parts."""

    @classmethod
    @abstractmethod
    def checking(
        cls, estimators: Sequence[Estimator], data: TrainingData, split: TrainTestSplit
    ) -> TrainingPlan[list[float]]:
        """Return a plan that computes each estimator's sum of squared test errors. All must share a ``family``."""

    def family(self) -> Hashable:
        """Return a key shared by estimators that one fit can validate, such as those differing only in tree count."""
        return self
