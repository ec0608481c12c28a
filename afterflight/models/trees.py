"""Fitted regression trees and DataFrame scoring with tree ensembles."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterflight.functions.sql import array, extend, is_finite, number, quoted
from afterflight.models.base import PREDICTION_COL, Model
from afterflight.plans.shipping import ship_package

LEAF = -1
# Ensembles up to this size are scored as a SQL expression; beyond it the generated code would be too large.
MAX_SQL_NODES = 1000
NODE_BYTES = 50
# Capped because the ensemble is broadcast to every executor.
MAX_ENSEMBLE_NODES = 50_000_000
# Near the root, evaluating every split on all rows (a sweep) is faster than per-row lookups, given enough rows per split.
_SWEPT_LEVELS, _ROWS_PER_SWEPT_SPLIT = 6, 1000


def validate_ensemble_size(n_nodes: int) -> None:
    """Raise ``ValueError`` if an ensemble is too large to hold in memory, rather than pruning its trees."""
    if n_nodes > MAX_ENSEMBLE_NODES:
        raise ValueError(
            f"An ensemble may have at most {MAX_ENSEMBLE_NODES} nodes; choose fewer or smaller trees"
        )


def pick(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return ``values[..., places]`` without bounds checking, which is up to 3x faster. Indices must be in range."""
    return values.take(places, axis=-1, mode="wrap")


def get_sweep_depth(n_rows: int) -> int:
    """Return the depth up to which ``Tree.sweep`` is faster than per-row traversal for ``n_rows`` rows."""
    return min(_SWEPT_LEVELS, (n_rows // _ROWS_PER_SWEPT_SPLIT).bit_length())


@dataclass(frozen=True)
class Tree:
    """A regression tree stored as parallel arrays with one entry per node. Node 0 is the root.

    A row goes to the left child if its ``feature`` value is at most ``threshold``, otherwise to the right. A leaf
    has the feature ``LEAF`` and is its own child. ``cover`` is the total weight of the training rows that reached the
    node, and ``gain`` is the reduction in squared error from its split.
    """

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    gain: np.ndarray

    def __len__(self) -> int:
        return len(self.feature)

    def splits_by_level(self) -> Iterator[np.ndarray]:
        """Yield the internal nodes of each level, starting at the root."""
        nodes = np.zeros(1, dtype=np.intp)
        while (nodes := nodes[self.feature[nodes] != LEAF]).size:
            yield nodes
            nodes = self.children[nodes].ravel()

    def descend(
        self,
        columns: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray | None,
        levels: int,
    ) -> np.ndarray:
        """Return the node each of ``rows`` reaches after descending ``levels`` levels from ``nodes``, or from the root.

        ``columns`` has shape (n_features, n_rows).
        """
        sweep_depth = min(levels, get_sweep_depth(len(rows)))
        if nodes is None and sweep_depth:
            label_by_node: dict[int, int] = {}
            labels = self.sweep(
                columns,
                sweep_depth,
                lambda node: label_by_node.setdefault(node, len(label_by_node)),
            )
            nodes = pick(np.array(list(label_by_node)), labels.take(rows, mode="clip"))
            levels = levels - sweep_depth
        elif nodes is None:
            nodes = np.zeros(1 if levels else len(rows), dtype=np.intp)
        values = columns.ravel()
        offsets = np.maximum(self.feature, 0) * np.intp(columns.shape[1])
        for _ in range(levels):
            goes_right = pick(values, pick(offsets, nodes) + rows) > pick(
                self.threshold, nodes
            )
            nodes = pick(self.children.ravel(), nodes + nodes + goes_right)
        return nodes

    def sweep(
        self,
        columns: np.ndarray,
        levels: int,
        label_fn: Callable[[int], int],
        node: int = 0,
    ) -> np.ndarray:
        """Evaluate every split within ``levels`` levels on all rows and return the label of the node each row reaches.

        The result has one byte per row, or a single byte for all rows if no split is evaluated.
        """
        if not levels or self.feature[node] == LEAF:
            return np.array([label_fn(node)], dtype=np.uint8)
        left, right = (
            self.sweep(columns, levels - 1, label_fn, child)
            for child in self.children[node].tolist()
        )
        labels = (columns[self.feature[node]] > self.threshold[node]).view(np.uint8)
        labels *= right - left
        labels += left
        return labels

    def leaves(self, columns: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
        """Return the leaf index for every row, or only for ``rows`` if given."""
        depth = sum(1 for _ in self.splits_by_level())
        return self.descend(
            columns, np.arange(columns.shape[1]) if rows is None else rows, None, depth
        )

    def predict(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        return pick(self.value, self.leaves(columns))

    def as_sql(self, values: Sequence[str], node: int = 0) -> str:
        """Render the tree as nested SQL ``IF`` expressions, given one expression per feature in ``values``."""
        if self.feature[node] == LEAF:
            return number(self.value[node])
        left, right = (self.as_sql(values, child) for child in self.children[node])
        return f"IF({values[self.feature[node]]} <= {number(self.threshold[node])}, {left}, {right})"


def weighted_median(predictions: np.ndarray, votes: np.ndarray) -> np.ndarray:
    """Return the lower weighted median of each column of ``predictions``, using ``votes`` as weights."""
    order = predictions.argsort(axis=0)
    median_idx = (votes[order].cumsum(axis=0) >= votes.sum() / 2).argmax(axis=0)
    rows = np.arange(predictions.shape[1])
    return predictions[order[median_idx, rows], rows]


@dataclass(frozen=True, eq=False)
class TreeEnsemble(Model):
    """Predicts ``base`` plus the sum of the tree predictions, or plus their weighted median if ``votes`` is set."""

    features: tuple[str, ...]
    trees: Sequence[Tree]
    base: float = 0.0
    votes: Sequence[float] | None = None

    @property
    def n_nodes(self) -> int:
        return sum(map(len, self.trees))

    def predict(self, columns: np.ndarray) -> np.ndarray:
        """Return predictions for a feature matrix of shape (n_features, n_rows)."""
        columns = np.ascontiguousarray(columns)
        predictions = (tree.predict(columns) for tree in self.trees)
        if self.votes is None:
            return self.base + sum(predictions, np.zeros(columns.shape[1]))
        return self.base + weighted_median(
            np.array(list(predictions)), np.array(self.votes)
        )

    def score(self, df: DataFrame, output_col: str = PREDICTION_COL) -> DataFrame:
        feature_exprs = [f"double({quoted(name)})" for name in self.features]
        if self.votes is None and self.n_nodes <= MAX_SQL_NODES:
            sum_expr = " + ".join(
                [
                    number(self.base),
                    *(tree.as_sql(feature_exprs) for tree in self.trees),
                ]
            )
            # Whole-stage code generation would put all trees into one method, too long for the JVM to compile.
            # With a higher-order function in the expression, Spark generates a method per tree instead.
            all_finite = (
                f"forall({array(feature_exprs)}, value -> {is_finite('value')})"
            )
            return extend(df, {output_col: f"IF({all_finite}, {sum_expr}, NULL)"})

        validate_ensemble_size(self.n_nodes)
        ship_package(df.sparkSession)
        broadcast_model = df.sparkSession.sparkContext.broadcast(self)

        @F.pandas_udf("double")
        def predict(rows: pd.DataFrame) -> pd.Series:
            columns = rows.to_numpy(dtype=float).T
            return pd.Series(broadcast_model.value.predict(columns)).where(
                np.isfinite(columns).all(axis=0)
            )

        return df.withColumn(
            output_col, predict(F.expr(f"struct({', '.join(feature_exprs)})"))
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's importance as its fraction of the total split gain."""
        gains = np.zeros(len(self.features))
        for tree, weight in zip(self.trees, self.votes or [1.0] * len(self.trees)):
            is_split = tree.feature != LEAF
            np.add.at(gains, tree.feature[is_split], weight * tree.gain[is_split])
        return dict(zip(self.features, (gains / (gains.sum() or 1)).tolist()))
