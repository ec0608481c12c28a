"""Adaptive boosting for regression."""

from __future__ import annotations

import math
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, replace

import numpy as np

from afterflight.models.base import (
    Model,
    PartIds,
    Estimator,
    TrainTestSplit,
    TrainingData,
    TrainingPlan,
)
from afterflight.models.ensembles import TEST_ERRORS_BYTES, NO_TEST_PARTS, TargetScale
from afterflight.models.growth import (
    Histogram,
    TreeSample,
    TreeBuilder,
    TreeLimits,
    convert_bins_to_thresholds,
)
from afterflight.models.trees import Tree, TreeEnsemble, weighted_median
from afterflight.operators.sampling import SEED
from afterflight.plans.passes import Block, Learner


@dataclass(frozen=True)
class _LossStats:
    """The total sample weight, total weighted absolute error and maximum error over the training rows."""

    weight: float
    error: float
    largest: float

    def __add__(self, other: _LossStats) -> _LossStats:
        return _LossStats(
            self.weight + other.weight,
            self.error + other.error,
            max(self.largest, other.largest),
        )


class _AdaBoostTrainer(Learner):
    """Trains AdaBoost with sample weights as per-row state. Once a tree is grown, one more pass computes its loss.

    Its only output is the trainer itself, holding the weak learners, their weights and any test errors by ensemble size.
    """

    binned = True

    def __init__(
        self, data: TrainingData, split: TrainTestSplit, estimators: Sequence[AdaBoost]
    ) -> None:
        moments = data.moments(split.train)
        self.scale = TargetScale.of(moments)
        self.n_rows = moments.count
        self.split = split
        self.recipe = max(estimators, key=lambda estimator: estimator.n_trees)
        self.sizes = [estimator.n_trees for estimator in estimators]
        self.features = np.arange(len(data.features))
        self.n_bins = data.n_bins
        self.trees: list[Tree] = []
        self.votes: list[float] = []
        self.errors: list[float] = []
        self.verdict: _LossStats | None = None
        self.sapling: TreeBuilder | None = self._sow()

    def _sow(self) -> TreeBuilder:
        return TreeBuilder(
            TreeLimits(self.recipe.max_depth),
            self.features,
            SEED,
            len(self.trees),
            self.n_bins,
        )

    @property
    def has_news(self) -> bool:
        return self.verdict is not None

    @property
    def sums_bytes(self) -> int:
        return TEST_ERRORS_BYTES + (self.sapling.histogram_bytes if self.sapling else 0)

    def carry(self, block: Block, state: np.ndarray | None, cache: dict) -> np.ndarray:
        abs_errors = np.abs(
            block.target - self.scale.base - self.trees[-1].predict(block.features)
        )
        losses = np.minimum(abs_errors / self.verdict.largest, 1)
        # Normalise by the weight of an average row with an average loss to keep all weights near 1.
        mean_loss = self.verdict.error / self.verdict.weight / self.verdict.largest
        factors = np.exp(self.votes[-1] * (losses - mean_loss)) * (
            self.n_rows / self.verdict.weight
        )
        return self._weights(block, state) * factors

    def _weights(self, block: Block, state: np.ndarray | None) -> np.ndarray:
        return block.within(self.split.train).astype(float) if state is None else state

    def _rounded_weights(self, block: Block, state: np.ndarray | None) -> np.ndarray:
        return np.rint(self._weights(block, state) * 2**20) / 2**20

    def _sample(self, block: Block, state: np.ndarray | None) -> TreeSample:
        weights = self._rounded_weights(block, state)
        return TreeSample(
            block.features,
            weights,
            self.scale.exact(weights * (block.target - self.scale.base)),
        )

    def measure_all(
        self, blocks: Sequence[tuple[Block, np.ndarray | None, dict]]
    ) -> Histogram | _LossStats | np.ndarray:
        if self.sapling is None or not self.sapling.open.size:
            return super().measure_all(blocks)
        n_rows = sum(len(block.target) for block, _, _ in blocks)
        return self.sapling.histogram_of_all(
            (self._sample(block, state) for block, state, _ in blocks), n_rows
        )

    def measure(
        self, block: Block, state: np.ndarray | None, cache: dict
    ) -> Histogram | _LossStats | np.ndarray:
        centred_target = block.target - self.scale.base
        if self.sapling is None:
            is_test = block.within(self.split.test)
            predictions = np.array(
                [tree.predict(block.features)[is_test] for tree in self.trees]
            )
            medians = [
                weighted_median(predictions[:size], np.array(self.votes[:size]))
                for size in self.sizes
            ]
            return ((np.array(medians) - centred_target[is_test]) ** 2).sum(axis=1)
        if self.sapling.open.size:
            return self.sapling.histogram(self._sample(block, state))
        weights = self._rounded_weights(block, state)
        abs_errors = np.abs(centred_target - self.sapling.tree.predict(block.features))
        max_error = abs_errors.max(where=block.within(self.split.train), initial=0)
        return _LossStats(
            weights.sum(), self.scale.exact(weights * abs_errors).sum(), max_error
        )

    def advance(
        self, total: Histogram | _LossStats | np.ndarray
    ) -> list[_AdaBoostTrainer]:
        self.verdict = None
        if self.sapling is None:
            self.errors, self.done = total.tolist(), True
        elif self.sapling.open.size:
            self.sapling.grow(total)
        else:
            self._weigh(total)
            self.done = self.sapling is None and not self.split.test
        return [self] if self.done else []

    def _weigh(self, loss_stats: _LossStats) -> None:
        """Compute the finished tree's ensemble weight, and stop early if it fits perfectly or no better than chance."""
        tree, self.sapling = self.sapling.tree, None
        loss = (
            loss_stats.error / loss_stats.weight / loss_stats.largest
            if loss_stats.largest > self.scale.unit
            else 0
        )
        can_boost = 0 < loss < 0.5
        if loss < 0.5 or not self.trees:
            self.trees.append(tree)
            self.votes.append(
                self.recipe.learning_rate * math.log((1 - loss) / loss)
                if can_boost
                else 1.0
            )
        if can_boost and len(self.trees) < self.recipe.n_trees:
            self.verdict, self.sapling = loss_stats, self._sow()


@dataclass(frozen=True)
class AdaBoost(Estimator):
    """AdaBoost.R2 (Drucker, 1997): upweights the previous tree's worst-fit rows and predicts the weighted median."""

    n_trees: int = 50
    max_depth: int = 3
    learning_rate: float = 1.0

    def family(self) -> Hashable:
        return replace(self, n_trees=0)

    def fitting(self, data: TrainingData, part_ids: PartIds) -> TrainingPlan[Model]:
        def build_model(outputs: list[list[_AdaBoostTrainer]]) -> TreeEnsemble:
            [[trainer]] = outputs
            trees = [
                convert_bins_to_thresholds(trainer.scale.above_lowest(tree), data.edges)
                for tree in trainer.trees
            ]
            return TreeEnsemble(data.features, trees, trainer.scale.low, trainer.votes)

        return TrainingPlan(
            [_AdaBoostTrainer(data, TrainTestSplit(part_ids, NO_TEST_PARTS), [self])],
            build_model,
        )

    @classmethod
    def checking(
        cls, estimators: Sequence[AdaBoost], data: TrainingData, split: TrainTestSplit
    ) -> TrainingPlan[list[float]]:
        return TrainingPlan(
            [_AdaBoostTrainer(data, split, estimators)],
            lambda outputs: outputs[0][0].errors,
        )
