"""BagMinHash signatures (Ertl, 2018), whose components match with probability equal to the weighted Jaccard index.

Weights are discretised to integers. Each element has a Poisson process for every level up to its weight. Each point
is assigned to a random signature component, which keeps its earliest point. The levels form a binary tree in which
a node represents the sum of the processes below it. Only the subtrees (0, 1], (1, 2], (2, 4], ... that begin below
the weight are sampled. Random bits assign each of their points to a level, and the point is accepted if that level
does not exceed the weight. A process stops as soon as it passes the latest point still in the signature.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from afterflight.llm.arrays import (
    GOLDEN_GAMMA,
    WordArray,
    lengths_to_offsets,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)

_UNSET_POINT = np.iinfo(np.uint64).max


class BagBatch(NamedTuple):
    """A batch of non-empty multisets. Bag ``i`` has the elements and weights from ``bounds[i]`` to ``bounds[i + 1]``."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, shingle_words: int) -> BagBatch:
        """Count the word shingles in each lower-cased text. A text shorter than ``shingle_words`` is one shingle."""
        words = WordArray(pc.utf8_lower(texts))
        shingle_lengths = np.minimum(words.counts, shingle_words)
        shingle_counts = words.counts - shingle_lengths + 1
        shingles = words.fingerprints(
            concat_ranges(words.bounds[:-1], shingle_counts),
            shingle_lengths.repeat(shingle_counts),
        )
        offsets = lengths_to_offsets(shingle_counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        run_offsets = find_run_offsets(offsets_to_segment_ids(offsets), shingles)
        return cls(
            shingles[run_offsets[:-1]],
            np.diff(run_offsets),
            run_offsets.searchsorted(offsets),
        )

    def occurrences(self) -> pa.ListArray:
        """Expand each bag to a set with one token per occurrence, so set intersection matches multiset intersection."""
        tokens = mix64(
            self.elements.repeat(self.weights)
            + concat_ranges(0, self.weights).view(np.uint64)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(self.weights)[self.bounds], tokens.view(np.int64)
        )


def compute_signatures(bags: BagBatch, signature_size: int) -> np.ndarray:
    """Return one signature row per bag, holding the 32-bit tag of the earliest point in each component."""
    n_subtrees = np.frexp(bags.weights - 1)[1] + 1
    element_ids = offsets_to_segment_ids(lengths_to_offsets(n_subtrees))
    subtree_ids = concat_ranges(0, n_subtrees)
    lower_bounds = (1 << subtree_ids) >> 1
    bag_ids, n_levels, residual_weights = (
        offsets_to_segment_ids(bags.bounds)[element_ids],
        np.maximum(lower_bounds, 1),
        bags.weights[element_ids] - lower_bounds,
    )
    rng_state = mix64(bags.elements[element_ids] + subtree_ids.view(np.uint64))
    last_times = np.zeros(len(element_ids))

    min_points = np.full((len(bags.bounds) - 1, signature_size), _UNSET_POINT)
    n_drawn = 0
    while len(rng_state):
        # Small bags need hundreds of points per process, so active processes draw increasingly large batches.
        batch_size = 1 + n_drawn // 2
        n_drawn += batch_size
        batch_states = (
            rng_state
            + GOLDEN_GAMMA * np.arange(1, batch_size + 1, dtype=np.uint64)[:, None]
        )
        tags = mix64(batch_states)
        random_bits = (mix64(tags) >> 1).view(np.int64)
        times = (
            last_times - np.log(((tags >> 32) + 0.5) / 2**32).cumsum(axis=0) / n_levels
        )
        # Pack the time into the high 32 bits and the tag into the low 32. Positive floats sort like their bit patterns.
        points = (
            times.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
            | tags & 0xFFFFFFFF
        )
        accepted_points = np.where(
            random_bits & (n_levels - 1) < residual_weights, points, _UNSET_POINT
        )
        np.minimum.at(
            min_points.ravel(),
            (
                bag_ids * signature_size + ((random_bits >> 32) * signature_size >> 31)
            ).ravel(),
            accepted_points.ravel(),
        )

        active = np.flatnonzero(
            points[-1] >> 32 <= (min_points.max(axis=1) >> 32)[bag_ids]
        )
        rng_state, last_times, bag_ids, n_levels, residual_weights = (
            values[active]
            for values in (
                batch_states[-1],
                times[-1],
                bag_ids,
                n_levels,
                residual_weights,
            )
        )
    return min_points & 0xFFFFFFFF


def compute_band_hashes(bags: BagBatch, n_bands: int, band_size: int) -> np.ndarray:
    """Return one row per bag, holding the LSH bucket hash for each band of its signature."""
    signature_size = n_bands * band_size
    components = mix64(
        compute_signatures(bags, signature_size)
        | np.arange(signature_size, dtype=np.uint64) << 32
    )
    return components.reshape(-1, n_bands, band_size).sum(axis=2).view(np.int64)
