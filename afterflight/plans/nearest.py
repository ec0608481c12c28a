"""A k-nearest-neighbour join that avoids a cross join.

The space is partitioned into cells with roughly equal point counts. Each query point first searches its own cell,
which gives an upper bound on the distance to its true neighbours, then probes only the other cells within that
distance. Duplicate points are collapsed first, so even a vector shared by a third of all rows is queried only once
and contributes at most ``k`` reference rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from afterflight.functions.sql import array, extend, aggregate_by
from afterflight.plans.ordering import top_n_per_key
from afterflight.plans.shipping import ship_package
from afterflight.plans.staging import materialize, create_local_df, spread

METRICS = ("euclidean", "manhattan")
# Target range for the number of points per cell. Oversized cells are split across several tasks.
MIN_CELL_POINTS = 4_000
MAX_CELL_POINTS = 500_000
MAX_CELLS = 2**16
_LEAF_SIZE = 16
_QUERY_BATCH_SIZE = 2048
# Number of adjacent leaves used for the initial distance bound in an exact search. Must be a power of two.
_BOUNDING_LEAVES = 8
_UNSPLIT_PIECE_COUNT = "1"

# Sort by the point's hash first to avoid array comparisons, which are several times slower in Spark.
POINT_HASH = {"point_hash": "xxhash64(point)"}
POINT_KEYS = (*POINT_HASH, "point")

_REFERENCE_SCHEMA = "point array<double>, id bigint, value double, cell int"
_PROBE_SCHEMA = "point array<double>, radius double, cell int"
_NEIGHBORS_SCHEMA = "point array<double>, neighbors array<struct<distance double, id bigint, value double>>"


@dataclass(frozen=True)
class _SearchParams:
    """The neighbour count, distance metric and fraction of the bounding radius to search (``reach``)."""

    k: int
    metric: str
    reach: float

    def length(self, deltas: Iterator[np.ndarray]) -> np.ndarray:
        """Compute distances from per-axis coordinate differences."""
        return (
            np.sqrt(sum(delta * delta for delta in deltas))
            if self.metric == "euclidean"
            else sum(map(np.abs, deltas))
        )


class _KDTree:
    """A balanced k-d tree, built on a sample to partition the table or on a single cell to index it."""

    def __init__(self, points: np.ndarray, params: _SearchParams) -> None:
        self.search = params
        self.depth = max(len(points) // max(_LEAF_SIZE, params.k), 1).bit_length() - 1
        self.count = 2**self.depth
        self.axis, self.cut = np.zeros(self.count, dtype=np.intp), np.zeros(self.count)
        self.low = np.full((2 * self.count, points.shape[1]), -np.inf)
        self.high = -self.low
        node_rows = {1: np.arange(len(points))}
        for node in range(1, self.count):
            rows = node_rows.pop(node)
            axis = self.axis[node] = points[rows].var(axis=0).argmax()
            rows = rows[points[rows, axis].argsort()]
            node_rows[2 * node], node_rows[2 * node + 1] = np.array_split(rows, 2)
            self.low[2 * node : 2 * node + 2], self.high[2 * node : 2 * node + 2] = (
                self.low[node],
                self.high[node],
            )
            split_value = points[node_rows[2 * node][-1], axis]
            self.cut[node] = self.high[2 * node, axis] = self.low[
                2 * node + 1, axis
            ] = split_value
        # Pad underfull leaves with index -1, which refers to a sentinel point at infinity.
        self.members = np.full(
            (self.count, max(math.ceil(len(points) / self.count), params.k)), -1
        )
        for node, rows in node_rows.items():
            self.members[node - self.count, : len(rows)] = rows
        self.coordinates = [
            np.append(values, np.inf)[self.members] for values in points.T
        ]

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf cell containing each point."""
        nodes = np.ones(len(points), dtype=np.intp)
        rows = np.arange(len(points))
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self.axis[nodes]] > self.cut[nodes])
        return nodes - self.count

    def distances(self, points: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Compute the distance from each point to every member of the corresponding cell."""
        return self.search.length(
            leaf_coords[cells] - query_coords[:, None]
            for leaf_coords, query_coords in zip(self.coordinates, points.T)
        )

    def radius(self, points: np.ndarray) -> np.ndarray:
        """Return an upper bound on each point's distance to its ``k``-th nearest neighbour."""
        return np.partition(
            self.distances(points, self.home(points)), self.search.k - 1
        )[:, self.search.k - 1]

    def within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point indices and the cells within ``radius * reach`` of those points."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=np.intp)
        for _ in range(self.depth):
            rows = rows.repeat(2)
            nodes = (2 * nodes[:, None] + (0, 1)).ravel()
            deltas = points.take(rows, axis=0)
            deltas -= np.minimum(
                np.maximum(deltas, self.low.take(nodes, axis=0)),
                self.high.take(nodes, axis=0),
            )
            in_range = self.search.length(deltas.T) <= radius[rows] * self.search.reach
            rows, nodes = rows[in_range], nodes[in_range]
        return rows, nodes - self.count


class _ExactKDTree(_KDTree):
    """A k-d tree for exact search. Bounds do not affect exact results, so they are tightened wherever it is cheap."""

    def __init__(self, points: np.ndarray, params: _SearchParams) -> None:
        super().__init__(points, params)
        leaf_points = points[
            np.where(self.members < 0, self.members[:, :1], self.members)
        ]
        self.low[self.count :], self.high[self.count :] = leaf_points.min(
            axis=1
        ), leaf_points.max(axis=1)
        for level in reversed(range(self.depth)):
            nodes = np.arange(2**level, 2 ** (level + 1))
            self.low[nodes] = np.minimum(self.low[2 * nodes], self.low[2 * nodes + 1])
            self.high[nodes] = np.maximum(
                self.high[2 * nodes], self.high[2 * nodes + 1]
            )

    def radius(self, points: np.ndarray) -> np.ndarray:
        home_leaves = self.home(points)
        leaf_distances = [
            self.distances(points, home_leaves ^ mask)
            for mask in range(min(self.count, _BOUNDING_LEAVES))
        ]
        return np.partition(np.hstack(leaf_distances), self.search.k - 1)[
            :, self.search.k - 1
        ]


def nearest_neighbors(
    points: DataFrame,
    reference_df: DataFrame,
    k: int,
    metric: str = "euclidean",
    reach: float = 1.0,
) -> DataFrame:
    """Find the ``k`` nearest ``neighbors`` of each distinct ``point`` in ``reference_df`` (``point``, ``id``, ``value``).

    Neighbours are ordered by distance, then id. The result is exact when ``reach`` is 1. Smaller values give an
    approximate search, in which the ``k``-th neighbour returned is at most ``1 / reach`` times as far as the true one.
    """
    if metric not in METRICS:
        raise ValueError(f"Unknown metric {metric!r}; choose from {', '.join(METRICS)}")
    spark = reference_df.sparkSession
    params = _SearchParams(k, metric, reach)
    reference_df = materialize(
        top_n_per_key(extend(reference_df, POINT_HASH), POINT_KEYS, "id", k).select(
            "point", "id", "value"
        )
    )
    n_references = reference_df.count()
    if not n_references:
        return create_local_df(spark, [], _NEIGHBORS_SCHEMA)
    ship_package(spark)
    cells = spark.sparkContext.broadcast(
        _KDTree(_sample(reference_df, n_references, k), params)
    )
    assigned_df = materialize(
        reference_df.mapInArrow(partial(_place, cells), _REFERENCE_SCHEMA)
    )
    shard_count_expr = _split_count_expr(assigned_df)

    home_probes_df = (
        points.select("point")
        .distinct()
        .mapInArrow(partial(_probe_home_cell, cells), _PROBE_SCHEMA)
    )
    neighbors_df = _find_candidate_neighbors(
        home_probes_df, assigned_df, shard_count_expr, params
    )
    if shard_count_expr != _UNSPLIT_PIECE_COUNT:
        neighbors_df = _merge_top_k(neighbors_df, k)
    if cells.value.count == 1:
        return neighbors_df
    neighbors_df = materialize(neighbors_df)
    radius_df = neighbors_df.selectExpr(
        "point", f"try_element_at(neighbors, {k}).distance AS radius"
    )
    other_probes_df = radius_df.mapInArrow(
        partial(_probe_other_cells, cells), _PROBE_SCHEMA
    )
    return _merge_top_k(
        neighbors_df.unionByName(
            _find_candidate_neighbors(
                other_probes_df, assigned_df, shard_count_expr, params
            ).filter("size(neighbors) > 0")
        ),
        k,
    )


def _sample(reference_df: DataFrame, n_references: int, k: int) -> np.ndarray:
    """Sample enough points to build several cells per core, or more if the cells would be too large."""
    n_cores = reference_df.sparkSession.sparkContext.defaultParallelism
    target_cells = min(
        max(
            min(16 * n_cores, n_references // MIN_CELL_POINTS),
            4 * n_references // MAX_CELL_POINTS,
            1,
        ),
        MAX_CELLS,
    )
    fraction = 1.5 * target_cells * max(_LEAF_SIZE, k) / n_references
    sample = (
        reference_df.filter(
            f"shiftrightunsigned(xxhash64(id), 11) < {fraction * 2**53}D"
        )
        .select("point")
        .toArrow()
    )
    return _extract_coordinates(
        sample if len(sample) else reference_df.select("point").limit(1).toArrow()
    )


def _extract_coordinates(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["point"]).to_numpy().reshape(len(rows), -1)


def _place(
    cells: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield batch.append_column(
            "cell", pa.array(cells.value.home(_extract_coordinates(batch)), pa.int32())
        )


def _probe_home_cell(
    cells: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        points = _extract_coordinates(batch)
        home_cells = cells.value.home(points).astype(np.int32)
        yield pa.record_batch(
            {
                "point": batch["point"],
                "radius": cells.value.radius(points),
                "cell": home_cells,
            }
        )


def _probe_other_cells(
    cells: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        points = _extract_coordinates(batch)
        radius = np.fmin(
            batch["radius"].to_numpy(zero_copy_only=False), cells.value.radius(points)
        )
        rows, candidate_cells = cells.value.within(points, radius)
        columns = {
            "point": batch["point"].take(rows),
            "radius": radius[rows],
            "cell": candidate_cells.astype(np.int32),
        }
        probes = pa.record_batch(columns)
        yield probes.filter(candidate_cells != cells.value.home(points)[rows])


def _split_count_expr(rows: DataFrame) -> str:
    """Build a SQL expression for the number of splits a row's cell needs so that each split fits in one task."""
    oversized_cells = dict(
        rows.groupBy("cell").count().filter(f"count > {MAX_CELL_POINTS}").collect()
    )
    split_counts = (
        str(math.ceil(oversized_cells.get(cell, 1) / MAX_CELL_POINTS))
        for cell in range(max(oversized_cells, default=0) + 1)
    )
    return (
        f"coalesce(get({array(split_counts)}, cell), 1)"
        if oversized_cells
        else _UNSPLIT_PIECE_COUNT
    )


def _find_candidate_neighbors(
    probes_df: DataFrame,
    assigned_df: DataFrame,
    shard_count_expr: str,
    params: _SearchParams,
) -> DataFrame:
    """Cogroup each chunk of a cell's query points with each shard of its reference points and search every pair."""
    probes_df = materialize(probes_df)
    chunk_count_expr = _split_count_expr(probes_df)
    query_side = extend(
        probes_df,
        {
            "chunk": f"pmod(hash(point), {chunk_count_expr})",
            "shard": f"explode(sequence(0, {shard_count_expr} - 1))",
        },
    )
    reference_side = extend(
        assigned_df,
        {
            "chunk": f"explode(sequence(0, {chunk_count_expr} - 1))",
            "shard": f"pmod(hash(id), {shard_count_expr})",
        },
    )
    keys = ("cell", "chunk", "shard")
    query_side, reference_side = (
        spread(side, *keys).groupBy(*keys) for side in (query_side, reference_side)
    )
    return query_side.cogroup(reference_side).applyInArrow(
        lambda queries, references: _search_cell(queries, references, params),
        _NEIGHBORS_SCHEMA,
    )


def _merge_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    aggregates = {
        "neighbors": f"slice(sort_array(flatten(collect_list(neighbors))), 1, {k})"
    }
    return aggregate_by(extend(candidates_df, POINT_HASH), POINT_KEYS, aggregates).drop(
        *POINT_HASH
    )


def _search_cell(
    queries: pa.Table, references: pa.Table, params: _SearchParams
) -> pa.Table:
    results = [(np.empty(0, dtype=np.intp), np.empty(0), np.empty(0, dtype=np.intp))]
    if len(queries) and len(references):
        references = references.sort_by("id")
        index = (_ExactKDTree if params.reach == 1 else _KDTree)(
            _extract_coordinates(references), params
        )
        points = _extract_coordinates(queries)
        radius = queries["radius"].to_numpy()
        for start in range(0, len(points), _QUERY_BATCH_SIZE):
            batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
            rows, distances, reference_rows = _search_index(
                index, points[batch_slice], radius[batch_slice]
            )
            results.append((rows + start, distances, reference_rows))
    rows, distances, reference_rows = map(np.concatenate, zip(*results))
    fields = [
        distances,
        references["id"].to_numpy()[reference_rows],
        references["value"].to_numpy()[reference_rows],
    ]
    neighbors = pa.StructArray.from_arrays(fields, ["distance", "id", "value"])
    offsets = rows.searchsorted(np.arange(len(queries) + 1)).astype(np.int32)
    return pa.table(
        {
            "point": queries["point"],
            "neighbors": pa.ListArray.from_arrays(offsets, neighbors),
        }
    )


def _search_index(
    index: _KDTree, points: np.ndarray, radius: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, distances and reference indices for up to ``k`` neighbours per query, nearest first."""
    radius = np.minimum(radius, index.radius(points))
    rows, leaves = index.within(points, radius)
    distances = index.distances(points[rows], leaves)
    reference_rows = index.members[leaves]
    in_range = np.nonzero((distances <= radius[rows, None]) & (reference_rows >= 0))
    rows = rows[in_range[0]]
    distances = distances[in_range]
    reference_rows = reference_rows[in_range]
    order = np.lexsort((reference_rows, distances, rows))
    top_k = order[np.arange(len(rows)) - rows.searchsorted(rows) < index.search.k]
    return rows[top_k], distances[top_k], reference_rows[top_k]
