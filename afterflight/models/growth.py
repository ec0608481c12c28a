"""Level-wise, histogram-based regression tree training, using sums aggregated by node, feature and bin."""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

import numpy as np

from afterflight.models.trees import LEAF, Tree, pick, get_sweep_depth

BIN_BITS = 6
N_BINS = 2**BIN_BITS
CELL_BYTES = 24
_CACHED_VALUES = 30_000
_MIN_ROWS_FOR_SUBTRACTION = 64
# Maximum parent sums serialized per tree between passes, and minimum rows of aggregation that each sum must save.
_TRAVELLING_SUMS = 100_000
_ROWS_PER_TRAVELLING_SUM = 2
# Minimum row count for aggregating into a dense histogram, and the maximum size of that histogram in bytes.
_TABLE_ROWS = 10_000
_TABLE_BYTES = 64 * 1024 * 1024
# Limits for bundling features into a joint histogram: maximum cell count, and minimum aggregated rows per cell.
_JOINT_CELLS, _ROWS_PER_JOINT_CELL = 2**13, 8
_FEATURES_PER_BUNDLE = 8
_EPSILON = 1e-300


def compute_bin_edges(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return candidate split thresholds from sorted values and their counts, using quantiles at high cardinality.

    The quantiles are denser in both tails, where skewed features change fastest.
    """
    if len(values) <= N_BINS:
        return values[:-1]
    quantiles = (1 - np.cos(np.pi * np.arange(1, N_BINS) / N_BINS)) / 2
    return np.unique(
        values[counts.cumsum().searchsorted(quantiles * (counts.sum() - 1), "right")]
    )


def random_bits(keys: np.ndarray, n_bits: int, *purpose: int) -> np.ndarray:
    """Hash each 64-bit key to a deterministic ``n_bits``-bit integer with the SplitMix64 finaliser."""
    hashes = keys + np.random.SeedSequence(purpose).generate_state(1, np.uint64)[0]
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes >>= 64 - n_bits
    return hashes.view(np.int64)


def uniform_draws(keys: np.ndarray, *purpose: int) -> np.ndarray:
    """Hash each 64-bit key to a deterministic float in [0, 1)."""
    return random_bits(keys, 53, *purpose) * 2.0**-53


def estimate_parent_sums_bytes(n_rows: int) -> int:
    """Estimate the maximum serialized size of the parent sums for a tree trained on ``n_rows`` rows."""
    return 8 * min(_TRAVELLING_SUMS, n_rows // _ROWS_PER_TRAVELLING_SUM)


def _bundles(n_bins: np.ndarray, room: int) -> list[list[int]]:
    """Greedily pack features into bundles of at most ``room`` joint bins. A single feature may exceed the limit."""
    sizes, bundles = n_bins.tolist(), []
    for feature in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        for bundle in bundles:
            if (
                math.prod(map(sizes.__getitem__, bundle)) * sizes[feature] <= room
                and len(bundle) < _FEATURES_PER_BUNDLE
            ):
                bundle.append(feature)
                break
        else:
            bundles.append([feature])
    return bundles


def _downcast_if_lossless(values: np.ndarray) -> np.ndarray:
    downcast = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    return downcast if np.array_equal(downcast, values) else values


@dataclass
class Histogram:
    """Sparse histogram: sorted indices of non-empty ``cells``, and two rows of ``sums`` (weights, weighted targets)."""

    cells: np.ndarray
    sums: np.ndarray

    @classmethod
    def of_table(cls, table: np.ndarray) -> Histogram:
        flat = table.reshape(2, -1)
        cells = (flat[0] > 0).nonzero()[0]
        return cls(cells, pick(flat, cells))

    def __getstate__(self) -> tuple:
        """Serialize with compact dtypes: cell index deltas are small, and weights are mostly small integers."""
        return (
            _downcast_if_lossless(np.diff(self.cells, prepend=0)),
            _downcast_if_lossless(self.sums[0]),
            self.sums[1],
        )

    def __setstate__(self, state: tuple) -> None:
        deltas, *sums = state
        self.cells, self.sums = deltas.cumsum(dtype=np.intp), np.array(
            sums, dtype=float
        )

    def as_table(self, shape: tuple[int, ...]) -> np.ndarray:
        """Return the sums as a dense array, including empty cells."""
        table = np.zeros((2, *shape))
        for dense_row, sums in zip(table.reshape(2, -1), self.sums):
            dense_row[self.cells] = sums
        return table

    def __add__(self, other: Histogram) -> Histogram:
        cells = np.concatenate([self.cells, other.cells])
        order = cells.argsort(kind="stable")
        group_starts = np.flatnonzero(np.diff(cells[order], prepend=-1))
        sums = pick(np.concatenate([self.sums, other.sums], axis=1), order)
        return Histogram(
            cells[order[group_starts]], np.add.reduceat(sums, group_starts, axis=1)
        )


@dataclass(frozen=True)
class TreeLimits:
    """Constraints on node splits. Sizes are sums of row weights; ``leaf_penalty`` is added to each leaf's size."""

    max_depth: int | None = None
    max_leaves: int | None = None
    min_split: float = 0
    min_leaf: float = 0
    leaf_penalty: float = 0
    random_thresholds: bool = False


class TreeSample:
    """The rows of a block with non-zero weight for one tree, along with their cached node assignments.

    ``weighted_targets`` holds each row's weight times the value being fitted. Since most levels aggregate only a
    subset of the rows, it may also be a callable that computes these from row indices.
    """

    def __init__(
        self,
        codes: np.ndarray,
        weights: np.ndarray,
        weighted_targets: np.ndarray | Callable,
    ) -> None:
        self.codes = codes
        self._counts = weights.astype(bool, copy=False)
        self.weights = weights
        self.amounts_of = (
            weighted_targets if callable(weighted_targets) else weighted_targets.take
        )
        self._nodes: np.ndarray | None = None
        self._depth = 0

    @cached_property
    def rows(self) -> np.ndarray:
        return self._counts.nonzero()[0]

    def rows_at(
        self, builder: TreeBuilder, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sampled rows currently assigned to any of ``nodes``, and each row's position in ``nodes``."""
        positions = np.zeros(len(builder.tree), dtype=np.intp)
        positions[nodes] = np.arange(1, len(nodes) + 1)
        if not self._depth and builder.depth <= get_sweep_depth(len(self._counts)):
            positions = builder.tree.sweep(
                self.codes, builder.depth, positions.item
            ) * self._counts.view(np.uint8)
            rows = (positions > 0).nonzero()[0]
            return rows, pick(positions, rows) - 1
        positions = pick(positions, self.nodes_in(builder))
        matched = (positions > 0).nonzero()[0]
        return pick(self.rows, matched), pick(positions, matched) - 1

    def nodes_in(self, builder: TreeBuilder) -> np.ndarray:
        """Return the current node of each sampled row."""
        start_nodes = self._nodes if self._depth else None
        self._nodes = builder.tree.descend(
            self.codes, self.rows, start_nodes, builder.depth - self._depth
        )
        self._depth = builder.depth
        return self._nodes

    def leaves_in(self, builder: TreeBuilder) -> np.ndarray:
        """Return the leaf of every row in the block, including unsampled rows."""
        leaves = np.empty(len(self._counts), dtype=np.intp)
        unsampled = (~self._counts).nonzero()[0]
        leaves[self.rows], leaves[unsampled] = self.nodes_in(
            builder
        ), builder.tree.leaves(self.codes, unsampled)
        return leaves


class TreeBuilder:
    """Builds a tree on binned rows. Thresholds are bin indices until ``convert_bins_to_thresholds`` is called.

    Large nodes use histogram subtraction: only the smaller sibling is aggregated, and the other is derived from the
    parent. ``n_bins`` gives the number of bins used by each feature of the table and defaults to ``N_BINS``.
    """

    def __init__(
        self,
        limits: TreeLimits,
        features: np.ndarray,
        seed: int,
        number: int,
        n_bins: np.ndarray | None = None,
    ) -> None:
        self.limits = limits
        self.features = features
        self.n_bins = (
            np.full(len(features), N_BINS) if n_bins is None else n_bins[features]
        )
        self.seed = seed
        self.number = number
        self.tree = self._leaves(0, np.zeros((2, 1)))
        self.open = np.zeros(1, dtype=np.intp)
        self.depth = 0
        # Positions in ``self.open`` of the nodes derived by subtraction, and their parents' histograms.
        self._derived = self.open[:0]
        self._parent_sums: np.ndarray | None = None

    def __getstate__(self) -> dict:
        """Serialize only the parent sums that save the most rows. Aggregating the rest is cheaper than sending them."""
        if self._parent_sums is None:
            return self.__dict__
        sums_per_node = 2 * len(self.features) * N_BINS
        rows_saved = self.tree.cover[self.open[self._derived]]
        n_kept = min(
            _TRAVELLING_SUMS // sums_per_node,
            np.count_nonzero(rows_saved >= _ROWS_PER_TRAVELLING_SUM * sums_per_node),
        )
        kept_idx = np.argsort(-rows_saved, kind="stable")[:n_kept]
        sums = (
            Histogram.of_table(self._parent_sums.take(kept_idx, axis=2))
            if n_kept
            else None
        )
        return {
            **self.__dict__,
            "_derived": self._derived[kept_idx],
            "_parent_sums": sums,
        }

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        if state["_parent_sums"] is not None:
            self._parent_sums = state["_parent_sums"].as_table(
                (len(self.features), len(self._derived), N_BINS)
            )

    @property
    def histogram_bytes(self) -> int:
        """Worst-case size of the next histogram, assuming no cell is empty."""
        return (
            CELL_BYTES * int(self.n_bins.sum()) * (len(self.open) - len(self._derived))
        )

    @property
    def _summed(self) -> np.ndarray:
        """Positions in ``self.open`` of the nodes whose rows must be aggregated directly."""
        is_summed = np.ones(len(self.open), dtype=bool)
        is_summed[self._derived] = False
        return is_summed.nonzero()[0]

    def histogram_of_all(self, samples: Iterable[TreeSample], n_rows: int) -> Histogram:
        """Build the merged histogram for samples from several blocks, which have ``n_rows`` rows in total."""
        summed = self._summed
        nodes = self.open[summed]
        shape = (len(self.features), len(summed), N_BINS)
        if (
            n_rows < max(_TABLE_ROWS, len(nodes) * N_BINS)
            or CELL_BYTES * math.prod(shape) > _TABLE_BYTES
        ):
            return reduce(operator.add, map(self.histogram, samples))
        fraction = (
            self.tree.cover[nodes].sum() / self.tree.cover[0] if self.depth else 1
        )
        bundles = _bundles(
            self.n_bins,
            min(_JOINT_CELLS, int(n_rows * fraction / _ROWS_PER_JOINT_CELL))
            // len(nodes),
        )
        # Pack weight and weighted target into one complex number so that a single operation accumulates both.
        joint_hists = [
            np.zeros((len(nodes), *self.n_bins[bundle]), dtype=complex)
            for bundle in bundles
        ]
        cell_dtype = np.min_scalar_type(max(hist.size for hist in joint_hists))
        for sample in samples:
            rows, positions = sample.rows_at(self, nodes)
            positions = positions.astype(cell_dtype)
            values = np.empty(len(rows), dtype=complex)
            values.real, values.imag = pick(sample.weights, rows), sample.amounts_of(
                rows
            )
            for hist, bundle in zip(joint_hists, bundles):
                cells = positions * hist[0].size
                cells += self._joint_codes(
                    sample.codes, rows, bundle, np.min_scalar_type(hist[0].size)
                )
                np.add.at(hist.reshape(-1), cells.astype(np.intp), values)
        table = np.zeros(shape, dtype=complex)
        for hist, bundle in zip(joint_hists, bundles):
            for i in bundle:
                table[i, :, : self.n_bins[i]] = hist.reshape(*hist.shape[:2], -1).sum(
                    axis=2
                )
                hist = hist.sum(axis=1)
        table = table.ravel()
        cells = (table.real > 0).nonzero()[0]
        segments = (
            np.arange(len(self.features))[:, None] * len(self.open) + summed
        ).ravel()
        sums = pick(table, cells)
        offsets = (segments - np.arange(len(segments))) * N_BINS
        return Histogram(
            cells + pick(offsets, cells >> BIN_BITS), np.array([sums.real, sums.imag])
        )

    def _joint_codes(
        self, codes: np.ndarray, rows: np.ndarray, bundle: list[int], dtype: np.dtype
    ) -> np.ndarray:
        """Encode each row's bins in a bundle as one integer. Encoding all rows first requires only one lookup."""
        combined = codes[self.features[bundle[0]]].astype(dtype, copy=len(bundle) > 1)
        for i in bundle[1:]:
            combined *= int(self.n_bins[i])
            combined += codes[self.features[i]]
        return pick(combined, rows)

    def histogram(self, sample: TreeSample) -> Histogram:
        """Aggregate the sample's weights and weighted targets by feature, then open node, then bin."""
        summed = self._summed
        rows, indices = sample.rows_at(self, self.open[summed])
        offsets = pick(summed * N_BINS, indices)
        values = np.array([pick(sample.weights, rows), sample.amounts_of(rows)])

        # Batch several features per call as long as the working set fits in the CPU cache.
        cells_per_feature = len(self.open) * N_BINS
        batch_size = min(
            len(self.features),
            max(1, _CACHED_VALUES // max(cells_per_feature, len(rows))),
        )
        offsets = offsets + cells_per_feature * np.arange(batch_size)[:, None]
        weights, weighted_targets = (
            values[:, None].repeat(batch_size, axis=1).reshape(2, -1)
        )
        cells, sums = [], []
        for start in range(0, len(self.features), batch_size):
            bins = [
                pick(sample.codes[feature], rows)
                for feature in self.features[start : start + batch_size]
            ]
            indices = (offsets[: len(bins)] + np.array(bins)).ravel()
            weight_sums = np.bincount(indices, weights[: len(indices)])
            nonempty = (weight_sums > 0).nonzero()[0]
            cells.append(nonempty + start * cells_per_feature)
            sums.append(
                [
                    pick(weight_sums, nonempty),
                    pick(
                        np.bincount(indices, weighted_targets[: len(indices)]), nonempty
                    ),
                ]
            )
        return Histogram(
            np.concatenate(cells), np.concatenate(sums, axis=1, dtype=float)
        )

    def grow(self, hist: Histogram) -> None:
        """Split each open node where it reduces squared error the most, given the histogram of all rows."""
        shape = (len(self.features), len(self.open), N_BINS)
        table = None
        if self._parent_sums is not None:
            table = hist.as_table(shape)
            siblings = self._derived - len(self.open) // 2
            table[:, :, self._derived] = self._parent_sums - table.take(
                siblings, axis=2
            )
            hist = Histogram.of_table(table)
        if not self.depth:
            self.tree = self._leaves(
                0, hist.sums[:, hist.cells < N_BINS].sum(axis=1, keepdims=True)
            )
        self.depth += 1

        max_splits = (self.limits.max_leaves or math.inf) - (len(self.tree) + 1) // 2
        split_idx, gains, sums = self._best_splits(hist, max_splits)
        # Place the threshold halfway to the next non-empty bin.
        feature_idx, positions, bins = np.unravel_index(
            (hist.cells[split_idx] + hist.cells[split_idx + 1]) // 2, shape
        )
        children = self._split(
            self.open[positions], self.features[feature_idx], bins, gains, sums
        )

        weights, self._derived, self._parent_sums = sums[0], self._derived[:0], None
        if not 0 < len(children) < max_splits or self.depth == self.limits.max_depth:
            self.open = self.open[:0]
        elif weights.mean() > _MIN_ROWS_FOR_SUBTRACTION:
            smaller_first = np.where(
                weights[:, :1] <= weights[:, 1:], children, children[:, ::-1]
            )
            self.open, self._derived = smaller_first.T.ravel(), np.arange(
                len(children), children.size
            )
            self._parent_sums = (hist.as_table(shape) if table is None else table).take(
                positions, axis=2
            )
        else:
            self.open = children[
                weights >= max(self.limits.min_split, 2 * self.limits.min_leaf)
            ]

    def _split(
        self,
        nodes: np.ndarray,
        features: np.ndarray,
        bins: np.ndarray,
        gains: np.ndarray,
        sums: np.ndarray,
    ) -> np.ndarray:
        """Split each node into two leaves with the given sums, and return the pairs of child indices."""
        leaves = self._leaves(len(self.tree), sums.reshape(2, -1))
        self.tree = tree = Tree(
            *map(np.concatenate, zip(vars(self.tree).values(), vars(leaves).values()))
        )
        tree.feature[nodes], tree.threshold[nodes], tree.gain[nodes] = (
            features,
            bins,
            gains,
        )
        tree.children[nodes] = leaves.children[:, 0].reshape(-1, 2)
        return tree.children[nodes]

    def _best_splits(
        self, hist: Histogram, room: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the split's index in ``hist.cells``, its gain, and the left and right sums for up to ``room`` nodes.

        A segment is the cells of one feature at one node. Cells up to and including the split cell go to the left child.
        """
        sizes = np.bincount(hist.cells >> BIN_BITS)
        last_idx = sizes.cumsum() - 1
        prefix_sums = hist.sums.cumsum(axis=1)
        end_sums = pick(prefix_sums, last_idx)
        start_sums = np.concatenate([np.zeros((2, 1)), end_sums[:, :-1]], axis=1)
        if self.limits.random_thresholds:
            keys = (
                (self.open + len(self.tree) * self.features[:, None])
                .ravel()
                .astype(np.uint64)
            )
            random_idx = last_idx - np.ceil(
                uniform_draws(keys, self.seed, self.number, self.depth) * (sizes - 1)
            ).astype(int)
            prefix_sums = pick(prefix_sums, random_idx)
            sizes = np.ones_like(sizes)
        left = prefix_sums - start_sums.repeat(sizes, axis=1)
        right = end_sums.repeat(sizes, axis=1) - prefix_sums
        scores = self._merit(left) + self._merit(right)
        scores *= np.minimum(left[0], right[0]) >= max(self.limits.min_leaf, _EPSILON)

        first_idx = sizes.cumsum() - sizes
        max_scores = np.maximum.reduceat(scores, first_idx).reshape(-1, len(self.open))
        best_segments = max_scores.argmax(axis=0) * len(self.open) + np.arange(
            len(self.open)
        )
        # A window may overrun its segment, but the first match for the segment's maximum always lies within the segment.
        windows = scores.take(
            first_idx[best_segments, None] + np.arange(sizes[best_segments].max()),
            mode="clip",
        )
        best = first_idx[best_segments] + (
            windows == max_scores.ravel()[best_segments, None]
        ).argmax(axis=1)

        node_sums = left[:, best] + right[:, best]
        gains = scores[best] - self._merit(node_sums)
        selected = (
            (gains > 1e-12 * scores[best]) & (node_sums[0] >= self.limits.min_split)
        ).nonzero()[0]
        if len(selected) > room:
            selected = np.sort(
                selected[np.argsort(-gains[selected], kind="stable")[:room]]
            )
        best = best[selected]
        sums = np.stack([left[:, best], right[:, best]], axis=2)
        return (
            random_idx[best] if self.limits.random_thresholds else best,
            gains[selected],
            sums,
        )

    def _merit(self, sums: np.ndarray) -> np.ndarray:
        return sums[1] * sums[1] / (sums[0] + (self.limits.leaf_penalty or _EPSILON))

    def _leaves(self, first: int, sums: np.ndarray) -> Tree:
        weights, weighted_targets = sums
        return Tree(
            feature=np.full(len(weights), LEAF, dtype=np.int16),
            threshold=np.zeros(len(weights), dtype=np.uint8),
            children=np.arange(first, first + len(weights)).repeat(2).reshape(-1, 2),
            value=weighted_targets / (weights + (self.limits.leaf_penalty or _EPSILON)),
            cover=weights,
            gain=np.zeros(len(weights)),
        )


def convert_bins_to_thresholds(
    tree: Tree, bin_edges: Sequence[np.ndarray], factor: float = 1.0
) -> Tree:
    """Convert a tree's bin indices to raw feature thresholds, and scale its outputs by ``factor``."""
    thresholds = np.zeros(len(tree))
    for feature, edges in enumerate(bin_edges):
        uses_feature = tree.feature == feature
        thresholds[uses_feature] = edges[tree.threshold[uses_feature]]
    return replace(tree, threshold=thresholds, value=tree.value * factor)
