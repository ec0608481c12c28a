"""Gradient-boosted trees."""

from __future__ import annotations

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
from afterflight.models.ensembles import NO_TEST_PARTS, EnsembleTrainer
from afterflight.models.growth import (
    TreeSample,
    TreeBuilder,
    TreeLimits,
    uniform_draws,
    convert_bins_to_thresholds,
)
from afterflight.models.trees import Tree, TreeEnsemble, pick
from afterflight.operators.sampling import SEED
from afterflight.plans.passes import Block


class _GradientBoostingTrainer(EnsembleTrainer):
    """Trains boosted trees. Its state is each row's cumulative tree output, excluding the base prediction."""

    def __init__(
        self,
        data: TrainingData,
        split: TrainTestSplit,
        estimators: Sequence[GradientBoosting],
    ) -> None:
        self.recipe = estimator = estimators[0]
        limits = TreeLimits(
            estimator.max_depth,
            estimator.max_leaves,
            0,
            estimator.min_leaf,
            estimator.leaf_penalty,
        )
        super().__init__(
            data, split, limits, [e.n_trees for e in estimators], estimator.seed
        )
        self.batch = self._sow()

    def _sow(self) -> list[TreeBuilder]:
        features = np.arange(self.n_features)
        if self.recipe.feature_share < 1:
            shuffled = np.random.default_rng([self.seed, self.n_finished]).permutation(
                features
            )
            features = np.sort(
                shuffled[: max(1, int(self.recipe.feature_share * self.n_features))]
            )
        return [
            TreeBuilder(self.limits, features, self.seed, self.n_finished, self.n_bins)
        ]

    def _sample(
        self, block: Block, state: np.ndarray | None, cache: dict, number: int
    ) -> TreeSample:
        """Sample training rows, reusing fold masks across hyperparameter settings and subsample masks across folds."""
        part_ids = self.split.train
        draw_key = (self.seed, number, self.recipe.subsample)
        if part_ids not in cache:
            cache[part_ids] = block.within(part_ids)
        if draw_key not in cache and self.recipe.subsample < 1:
            cache[draw_key] = (
                uniform_draws(block.lots, self.seed, number) < self.recipe.subsample
            )

        def compute_residuals(row_indices: np.ndarray) -> np.ndarray:
            residuals = pick(block.target, row_indices) - self.scale.base
            if state is not None:
                residuals -= pick(state, row_indices)
            return self.scale.exact(residuals)

        return TreeSample(
            block.features,
            cache[part_ids] & cache[draw_key] if draw_key in cache else cache[part_ids],
            compute_residuals,
        )

    def carry(
        self,
        block: Block,
        state: np.ndarray | None,
        sample_cache: dict[int, TreeSample],
    ) -> np.ndarray:
        [builder] = self.fresh
        sample = sample_cache.get(builder.number)
        leaves = (
            sample.leaves_in(builder) if sample else builder.tree.leaves(block.features)
        )
        outputs = pick(builder.tree.value * self.recipe.learning_rate, leaves)
        return outputs if state is None else state + outputs

    def _test_outputs(self, state: np.ndarray, is_test: np.ndarray) -> np.ndarray:
        return state[is_test]


@dataclass(frozen=True)
class GradientBoosting(Estimator):
    """Gradient boosting that starts from the target mean and fits each tree to the residuals (Friedman, 2001).

    Each tree is trained on a random fraction of the rows (``subsample``) and of the features (``feature_share``).
    """

    n_trees: int = 100
    max_depth: int | None = 3
    learning_rate: float = 0.1
    subsample: float = 1.0
    feature_share: float = 1.0
    max_leaves: int | None = None
    min_leaf: int = 1
    leaf_penalty: float = 0.0
    seed: int = SEED

    def family(self) -> Hashable:
        return replace(self, n_trees=0)

    def fitting(self, data: TrainingData, part_ids: PartIds) -> TrainingPlan[Model]:
        trainer = _GradientBoostingTrainer(
            data, TrainTestSplit(part_ids, NO_TEST_PARTS), [self]
        )

        def build_model(outputs: list[list[Tree]]) -> TreeEnsemble:
            trees = [
                convert_bins_to_thresholds(tree, data.edges, self.learning_rate)
                for tree in outputs[0]
            ]
            return TreeEnsemble(data.features, trees, trainer.scale.base)

        return TrainingPlan([trainer], build_model)

    @classmethod
    def checking(
        cls,
        estimators: Sequence[GradientBoosting],
        data: TrainingData,
        split: TrainTestSplit,
    ) -> TrainingPlan[list[float]]:
        trainer = _GradientBoostingTrainer(data, split, estimators)
        return TrainingPlan(
            [trainer],
            lambda outputs: [
                float(dict(outputs[0])[estimator.n_trees]) for estimator in estimators
            ],
        )
