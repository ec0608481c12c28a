"""Random forests and extremely randomised trees."""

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
from afterflight.models.ensembles import NO_TEST_PARTS, EnsembleTrainer
from afterflight.models.growth import (
    CELL_BYTES,
    TreeSample,
    TreeBuilder,
    TreeLimits,
    random_bits,
    estimate_parent_sums_bytes,
    convert_bins_to_thresholds,
)
from afterflight.models.trees import NODE_BYTES, Tree, TreeEnsemble, pick
from afterflight.operators.sampling import SEED
from afterflight.plans.passes import Block

# Trees in a batch share passes over the data, but their histograms are all merged in one task, so cap the batch size.
BATCH_BYTES = 64 * 1024 * 1024
MAX_BATCH_TREES = 10
# A row's count in a bootstrap sample follows Poisson(1); precompute its quantiles as a lookup table.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_DRAW_BITS = 12
_BOOTSTRAP_COUNTS = _POISSON_CDF.searchsorted(
    (np.arange(2**_DRAW_BITS) + 0.5) / 2**_DRAW_BITS
).astype(np.uint8)


def _estimate_batch_size(
    data: TrainingData, part_ids: PartIds, max_depth: int | None
) -> int:
    """Estimate the number of trees per batch from their histogram size.

    For each feature, a level's histogram has at most one cell per row and at most one per (node, bin) pair.
    """
    n_rows = data.moments(part_ids).count
    n_nodes = 2 ** (max_depth - 1) if max_depth else math.inf
    n_cells = sum(min(n_rows, n_nodes * n_bins) for n_bins in data.n_bins.tolist())
    return max(1, min(MAX_BATCH_TREES, BATCH_BYTES // (CELL_BYTES * n_cells)))


class _ForestTrainer(EnsembleTrainer):
    """Trains a forest. Its state is each test row's summed tree output for every ``(max_depth, min_split)`` pair."""

    bulky = True

    def __init__(
        self,
        data: TrainingData,
        split: TrainTestSplit,
        estimators: Sequence[Forest],
        tree_ids: range | None = None,
    ) -> None:
        self.stops = list(
            dict.fromkeys(
                (estimator.max_depth, estimator.min_split) for estimator in estimators
            )
        )
        max_depths = [depth for depth, _ in self.stops]
        estimator = estimators[0]
        limits = TreeLimits(
            max_depth=None if None in max_depths else max(max_depths),
            min_split=min(min_split for _, min_split in self.stops),
            min_leaf=estimator.min_leaf,
            random_thresholds=estimator.random_thresholds,
        )
        super().__init__(
            data,
            split,
            limits,
            [tree_ids.stop] if tree_ids else [e.n_trees for e in estimators],
            estimator.seed,
        )
        self.n_trees = min(e.n_trees for e in estimators)
        self.batch_size = _estimate_batch_size(data, split.train, limits.max_depth)
        n_rows = data.moments(split.train).count
        n_leaves = min(
            n_rows / max(limits.min_leaf, 1), 2 ** (limits.max_depth or math.inf)
        )
        self.own_bytes = (
            math.ceil(2 * n_leaves) * NODE_BYTES + estimate_parent_sums_bytes(n_rows)
        ) * self.batch_size
        self.bootstrap = estimator.bootstrap
        self.n_finished = tree_ids.start if tree_ids else 0
        self.batch = self._sow()

    def _sow(self) -> list[TreeBuilder]:
        end = min(
            self.n_finished + self.batch_size,
            *(size for size in self.sizes if size > self.n_finished),
        )
        features = np.arange(self.n_features)
        return [
            TreeBuilder(self.limits, features, self.seed, i, self.n_bins)
            for i in range(self.n_finished, end)
        ]

    def _sample(
        self, block: Block, state: np.ndarray | None, cache: dict, number: int
    ) -> TreeSample:
        if self.split.train not in cache:
            cache[self.split.train] = block.within(self.split.train)
        weights = cache[self.split.train].view(np.uint8)
        if self.bootstrap:
            weights = weights * pick(
                _BOOTSTRAP_COUNTS,
                random_bits(block.lots, _DRAW_BITS, self.seed, number),
            )

        def compute_weighted_deviations(row_indices: np.ndarray) -> np.ndarray:
            return pick(weights, row_indices) * self.scale.exact(
                pick(block.target, row_indices) - self.scale.base
            )

        return TreeSample(block.features, weights, compute_weighted_deviations)

    def carry(
        self, block: Block, state: np.ndarray | None, sample_cache: dict
    ) -> np.ndarray:
        test_indices = np.flatnonzero(block.within(self.split.test))
        outputs = 0 if state is None else state
        for builder in self.fresh:
            outputs = outputs + pick(
                self._stopped_values(builder.tree),
                builder.tree.leaves(block.features, test_indices),
            )
        return outputs

    def _stopped_values(self, tree: Tree) -> np.ndarray:
        """Return the prediction for rows reaching each node when the tree is pruned by each stopping criterion."""
        max_depths = np.array(
            [[math.inf if depth is None else depth] for depth, _ in self.stops]
        )
        min_splits = np.array([[min_split] for _, min_split in self.stops])
        values = np.tile(tree.value, (len(self.stops), 1))
        for depth, nodes in enumerate(tree.splits_by_level()):
            is_pruned = (depth >= max_depths) | (tree.cover[nodes] < min_splits)
            for children in tree.children[nodes].T:
                values[:, children] = np.where(
                    is_pruned, values[:, nodes], values[:, children]
                )
        return values

    def _test_outputs(self, state: np.ndarray, is_test: np.ndarray) -> np.ndarray:
        return state / self.n_finished


@dataclass(frozen=True)
class Forest(Estimator):
    """An ensemble that averages independent trees, randomised by bootstrap sampling, random thresholds or both."""

    n_trees: int = 100
    max_depth: int | None = 10
    min_split: int = 2
    min_leaf: int = 1
    bootstrap: bool = True
    random_thresholds: bool = False
    seed: int = SEED

    def family(self) -> Hashable:
        return replace(self, n_trees=0, max_depth=None, min_split=0)

    def fitting(self, data: TrainingData, part_ids: PartIds) -> TrainingPlan[Model]:
        tree_ids = range(self.n_trees)
        batch_size = _estimate_batch_size(data, part_ids, self.max_depth)
        batches = [
            tree_ids[start : start + batch_size] for start in tree_ids[::batch_size]
        ]
        trainers = [
            _ForestTrainer(data, TrainTestSplit(part_ids, NO_TEST_PARTS), [self], batch)
            for batch in batches
        ]

        def build_model(outputs: list[list[Tree]]) -> TreeEnsemble:
            scale = trainers[0].scale
            shifted_trees = (
                scale.above_lowest(tree) for batch in outputs for tree in batch
            )
            trees = [
                convert_bins_to_thresholds(tree, data.edges, 1 / self.n_trees)
                for tree in shifted_trees
            ]
            return TreeEnsemble(data.features, trees, scale.low)

        return TrainingPlan(trainers, build_model)

    @classmethod
    def checking(
        cls, estimators: Sequence[Forest], data: TrainingData, split: TrainTestSplit
    ) -> TrainingPlan[list[float]]:
        trainer = _ForestTrainer(data, split, estimators)

        def get_test_errors(outputs: list[list]) -> list[float]:
            errors_by_size = dict(outputs[0])
            return [
                float(
                    errors_by_size[e.n_trees][
                        trainer.stops.index((e.max_depth, e.min_split))
                    ]
                )
                for e in estimators
            ]

        return TrainingPlan([trainer], get_test_errors)
