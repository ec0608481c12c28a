"""Training data backed by a Spark DataFrame or by one small group held in memory within a task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame

from afterflight.functions.sql import (
    extend,
    number,
    quoted,
    stack_records,
    aggregate_by,
)
from afterflight.models.base import PartIds, TrainingData
from afterflight.models.growth import compute_bin_edges
from afterflight.operators.rows import drop_incomplete_rows
from afterflight.operators.sampling import (
    N_FOLDS,
    SEED,
    TEST_FRACTION,
    SplitRules,
    sampling_hash_expr,
    compute_split_rules,
)
from afterflight.operators.selection import CORRELATION_LIMIT, get_uncorrelated_mask
from afterflight.plans.moments import (
    Moments,
    to_numpy_matrix,
    double_cast_exprs,
    compute_moments_by_group,
)
from afterflight.plans.passes import Block, Learner, RowBlocks, run_on_block
from afterflight.plans.staging import materialize

# Number of log-scale buckets per doubling of a feature. Each bucket's maximum is a candidate split threshold.
STEPS_PER_DOUBLING = 256


class TrainingTable(TrainingData):
    """Training data backed by a DataFrame with unique row IDs and finite feature and target values.

    Without ``split_rules``, all rows belong to the training set.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        target: str,
        split_rules: SplitRules | None = None,
        n_folds: int = N_FOLDS,
        seed: int = SEED,
    ) -> None:
        self.rows = rows
        self.features = tuple(features)
        self.target = target
        self.rules = split_rules
        self.n_folds = n_folds
        self.seed = seed
        self._part = (
            f"{split_rules.hand} * {n_folds} + {split_rules.ordered_fold}"
            if split_rules
            else str(n_folds)
        )
        self._blocks: dict[bool, RowBlocks] = {}

    @classmethod
    def divided(
        cls,
        df: DataFrame,
        features: Sequence[str],
        target: str,
        test_fraction: float = TEST_FRACTION,
        n_folds: int = N_FOLDS,
        seed: int = SEED,
        nullable_cols: Sequence[str] | None = None,
    ) -> TrainingTable:
        """Drop incomplete rows, materialize the rest and split them into a test set and folds.

        If given, ``nullable_cols`` lists the only columns that can have missing values, so the others are not checked.
        """
        rows = materialize(
            drop_incomplete_rows(
                df, [*features, target] if nullable_cols is None else nullable_cols
            )
        )
        return cls(
            rows,
            features,
            target,
            compute_split_rules(rows, test_fraction, n_folds, seed),
            n_folds,
            seed,
        )

    def without_repeated_features(
        self, threshold: float = CORRELATION_LIMIT
    ) -> TrainingTable:
        """Drop features whose correlation with an earlier one exceeds ``threshold``. Requires no additional scan."""
        selected_indices = np.flatnonzero(
            get_uncorrelated_mask(
                self.moments(self.everything).correlation[:-1, :-1], threshold
            )
        )
        features = [self.features[i] for i in selected_indices]
        table = TrainingTable(
            self.rows, features, self.target, self.rules, self.n_folds, self.seed
        )
        table.part_moments = {
            part_id: moments.only([*selected_indices, -1])
            for part_id, moments in self.part_moments.items()
        }
        return table

    @cached_property
    def n_rows(self) -> int:
        return self.rules.n_rows if self.rules else self.moments(self.everything).count

    def is_in(self, part_ids: PartIds) -> str:
        """Return a SQL predicate that matches rows in the given parts."""
        return f"{self._part} IN ({', '.join(map(str, sorted(part_ids)))})"

    @cached_property
    def part_moments(self) -> dict[int, Moments]:
        return compute_moments_by_group(
            self.rows, [*self.features, self.target], self._part
        )

    @cached_property
    def edges(self) -> list[np.ndarray]:
        """Quantile bin edges over all training rows. Fixed buckets make the result independent of partitioning."""
        train_moments = self.moments(self.holdout.train)
        origins = np.clip(0, train_moments.low, train_moments.high)
        unpivot_expr = stack_records(
            {
                "feature": str(i),
                "value": f"double({quoted(name)})",
                "origin": number(origin),
            }
            for i, (name, origin) in enumerate(zip(self.features, origins))
        )
        values_df = self.rows.filter(self.is_in(self.holdout.train)).selectExpr(
            unpivot_expr
        )
        bucket_exprs = {
            "side": "sign(value - origin)",
            "step": f"floor({STEPS_PER_DOUBLING} * log2(abs(value - origin)))",
        }
        buckets_df = aggregate_by(
            extend(values_df, bucket_exprs),
            ["feature", *bucket_exprs],
            {"top": "max(value)", "count": "count(*)"},
        )
        feature_ids, max_values, counts = to_numpy_matrix(
            buckets_df.drop(*bucket_exprs).toArrow().sort_by("top").columns
        ).T
        return [
            compute_bin_edges(max_values[feature_ids == i], counts[feature_ids == i])
            for i in range(len(self.features))
        ]

    def _run_learners(self, learners: Sequence[Learner], binned: bool) -> list[list]:
        if binned not in self._blocks:
            sampling_exprs = [
                f"{sampling_hash_expr(self.seed)} AS _lot",
                f"smallint({self._part}) AS _part",
            ]
            rows = self.rows.selectExpr(
                *sampling_exprs, *double_cast_exprs([self.target, *self.features])
            )
            self._blocks[binned] = RowBlocks(
                rows, self.n_rows, self.edges if binned else None
            )
        return self._blocks[binned].run(learners)


class TrainingGroup(TrainingData):
    """In-memory training data for one small group, used to fit per-group models inside a grouped map."""

    def __init__(
        self, block: Block, features: Sequence[str], n_folds: int = N_FOLDS
    ) -> None:
        self.block = block
        self.features = tuple(features)
        self.n_folds = n_folds

    @cached_property
    def part_moments(self) -> dict[int, Moments]:
        values = np.column_stack([*self.block.features, self.block.target])
        return {
            int(part_id): Moments.of(values[self.block.parts == part_id])
            for part_id in np.unique(self.block.parts)
        }

    @cached_property
    def edges(self) -> list[np.ndarray]:
        train_features = self.block.features[:, self.block.within(self.holdout.train)]
        return [
            compute_bin_edges(*np.unique(values, return_counts=True))
            for values in train_features
        ]

    def _run_learners(self, learners: Sequence[Learner], binned: bool) -> list[list]:
        block = self.block.binned(self.edges) if binned else self.block
        return [run_on_block(block, learner) for learner in learners]
