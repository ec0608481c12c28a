"""Shared training logic for tree ensembles. Each trainer makes one pass over the data per tree level.

Spark ML runs a separate series of jobs for each ensemble, and does not support leaf regularisation, a maximum leaf
count, random thresholds, initialisation from the mean or AdaBoost. Here all folds and hyperparameter settings are
trained in shared passes, and settings that differ only in their stopping criteria are validated on one set of trees.
"""

from __future__ import annotations

import math
import operator
from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from afterflight.models.base import PartIds, TrainTestSplit, TrainingData
from afterflight.models.growth import Histogram, TreeSample, TreeBuilder, TreeLimits
from afterflight.models.trees import Tree, validate_ensemble_size
from afterflight.plans.moments import Moments
from afterflight.plans.passes import Block, Learner

NO_TEST_PARTS: PartIds = frozenset()
# Space reserved for the test errors returned with each pass's histograms.
TEST_ERRORS_BYTES = 4096


class TargetScale(NamedTuple):
    """The target's range, its mean (``base``) and the power-of-two step (``unit``) used to quantise deviations.

    Sums of quantised values are exact up to about a billion rows, so the trees do not depend on how the data is
    partitioned. Beyond that, the step stops growing and sums are subject to ordinary floating-point error.
    """

    low: float
    high: float
    base: float
    unit: float

    @classmethod
    def of(cls, moments: Moments) -> TargetScale:
        low = float(moments.low[-1])
        high = float(moments.high[-1])
        stddev = math.sqrt(moments.scatter[-1, -1] / moments.count)
        if not stddev:
            return cls(low, high, low, 1.0)
        unit = 2.0 ** math.ceil(
            math.log2(stddev * min(moments.count * 2.0**-46, 2.0**-16))
        )
        return cls(low, high, round(moments.mean[-1] / unit) * unit, unit)

    def exact(self, values: np.ndarray) -> np.ndarray:
        quantised = values * (1 / self.unit)
        np.rint(quantised, out=quantised)
        quantised *= self.unit
        return quantised

    def above_lowest(self, tree: Tree) -> Tree:
        """Convert node values from offsets from the mean to offsets from the minimum, clipped to the target range."""
        return replace(
            tree, value=(tree.value + self.base).clip(self.low, self.high) - self.low
        )


@dataclass(frozen=True)
class _PassStats:
    """Aggregates from one pass: a histogram for each unfinished tree, and the test errors if they were evaluated."""

    histograms: list[Histogram]
    errors: np.ndarray | float

    def __add__(self, other: _PassStats) -> _PassStats:
        return _PassStats(
            list(map(operator.add, self.histograms, other.histograms)),
            self.errors + other.errors,
        )


class EnsembleTrainer(Learner):
    """Trains trees in batches until the ensemble reaches the largest of ``sizes``.

    Without a test set, it outputs the trees. With one, it outputs ``(ensemble size, test errors)`` pairs.
    """

    binned = True

    def __init__(
        self,
        data: TrainingData,
        split: TrainTestSplit,
        limits: TreeLimits,
        sizes: Sequence[int],
        seed: int,
    ) -> None:
        self.scale = TargetScale.of(data.moments(split.train))
        self.n_features = len(data.features)
        self.n_bins = data.n_bins
        self.split = split
        self.limits = limits
        self.sizes = sorted(set(sizes))
        self.n_trees = self.sizes[0]
        self.seed = seed
        self.n_finished = 0
        self.batch: list[TreeBuilder] = []
        self.fresh: list[TreeBuilder] = []

    @abstractmethod
    def _sow(self) -> list[TreeBuilder]:
        """Create the builders for the next batch of trees."""

    @abstractmethod
    def _sample(
        self, block: Block, state: np.ndarray | None, cache: dict, number: int
    ) -> TreeSample:
        """Return the training sample for the tree at index ``number``."""

    @abstractmethod
    def _test_outputs(self, state: np.ndarray, is_test: np.ndarray) -> np.ndarray:
        """Return the completed trees' combined output for the test rows, excluding the base prediction."""

    @property
    def has_news(self) -> bool:
        return bool(self.fresh)

    @property
    def sums_bytes(self) -> int:
        return TEST_ERRORS_BYTES + sum(
            builder.histogram_bytes for builder in self.batch
        )

    @property
    def _errors_due(self) -> bool:
        return bool(self.fresh and self.split.test and self.n_finished in self.sizes)

    def _growing(self) -> list[TreeBuilder]:
        return [builder for builder in self.batch if builder.open.size]

    def _errors(self, block: Block, state: np.ndarray | None) -> np.ndarray | float:
        if not self._errors_due:
            return 0.0
        is_test = block.within(self.split.test)
        residuals = self._test_outputs(state, is_test) + (
            self.scale.base - block.target[is_test]
        )
        return (residuals * residuals).sum(axis=-1)

    def measure_all(
        self, block_inputs: Sequence[tuple[Block, np.ndarray | None, dict]]
    ) -> _PassStats:
        n_rows = sum(len(block.target) for block, _, _ in block_inputs)
        histograms = [
            builder.histogram_of_all(
                (self._sample(*inputs, builder.number) for inputs in block_inputs),
                n_rows,
            )
            for builder in self._growing()
        ]
        return _PassStats(
            histograms,
            sum(self._errors(block, state) for block, state, _ in block_inputs),
        )

    def measure(
        self,
        block: Block,
        state: np.ndarray | None,
        sample_cache: dict[int, TreeSample],
    ) -> _PassStats:
        errors = self._errors(block, state)
        for builder in self.fresh:
            sample_cache.pop(builder.number, None)
        for builder in self._growing():
            if builder.number not in sample_cache:
                sample_cache[builder.number] = self._sample(
                    block, state, {}, builder.number
                )
        return _PassStats(
            [
                builder.histogram(sample_cache[builder.number])
                for builder in self._growing()
            ],
            errors,
        )

    def advance(self, stats: _PassStats) -> list:
        errors_by_size = [(self.n_finished, stats.errors)] if self._errors_due else []
        self.fresh = []
        for builder, histogram in zip(self._growing(), stats.histograms):
            builder.grow(histogram)
            # Validation runs discard their trees after each batch, so only one batch counts towards the size limit.
            validate_ensemble_size(
                len(builder.tree)
                * (len(self.batch) if self.split.test else self.n_trees)
            )
        if not self._growing():
            self.fresh, self.n_finished = self.batch, self.n_finished + len(self.batch)
            self.batch = self._sow() if self.n_finished < self.sizes[-1] else []
            self.done = not (self.batch or self._errors_due)
        return (
            errors_by_size
            if self.split.test
            else [builder.tree for builder in self.fresh]
        )
