"""Iterative model fitting as repeated distributed aggregation.

In each iteration a learner aggregates statistics over all rows, such as a gradient or a histogram, and updates its
model. One Spark pass serves many learners: tasks compute partial sums over their cached row blocks, a shuffle merges
the sums by learner, and each learner is updated wherever its final total is computed. A cross-validated
hyperparameter search therefore scans the data about as often as a single fit does. The rows are partitioned into
stripes, one per task. Stripes are replicated to use any idle cores, and the learners are assigned round-robin to
teams, one team per replica.

This is the only module that persists an RDD: the blocks are numpy arrays with per-row state kept between passes.
"""

from __future__ import annotations

import math
import operator
import pickle
from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Collection, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from afterflight.plans.moments import to_numpy_matrix
from afterflight.plans.shipping import freeze_imports, ship_package
from afterflight.plans.staging import get_checkpoint_dir
from afterflight.sources.folders import remove

# Maximum number of rows and of values per block.
BLOCK_ROWS = 100_000
BLOCK_VALUES = 8_000_000
FAN_IN = 64
CHECKPOINT_EVERY = 20
# Partial sums whose total size is known to fit this limit are collected to the driver instead of shuffled again.
FETCHED_BYTES = 16 * 1024 * 1024
# Per-task memory budget, applied both to the partial sums of one job and to the learners' per-row state.
TASK_BYTES = 384 * 1024 * 1024
# Active learners are serialised to every task, so their combined maximum size is capped.
ACTIVE_LEARNER_BYTES = 256 * 1024 * 1024
# A task reads its blocks in batches of about this size.
BLOCK_BATCH_BYTES = 32 * 1024 * 1024
_STATE_BYTES_PER_ROW = 8
_BLOCKS_PER_TASK = 20
# Blocks are already bytes. A serialised storage level would compress them and decompress them again on every pass.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


@dataclass(frozen=True)
class Block:
    """A columnar batch of rows: random 64-bit keys (``lots``), split IDs (``parts``), targets and feature arrays."""

    lots: np.ndarray
    parts: np.ndarray
    target: np.ndarray
    features: np.ndarray

    def within(self, split_ids: Collection[int]) -> np.ndarray:
        """Return a boolean mask of the rows in the given splits."""
        is_selected = np.zeros(max(split_ids, default=0) + 2, dtype=bool)
        is_selected[list(split_ids)] = True
        return is_selected.take(self.parts, mode="clip")

    def binned(self, edges: Sequence[np.ndarray]) -> Block:
        """Return a copy with each feature value replaced by its bin index, the number of edges below it."""
        bin_indices = [
            np.searchsorted(cuts, values).astype(np.uint8)
            for cuts, values in zip(edges, self.features)
        ]
        return replace(self, features=np.array(bin_indices))


class Learner(ABC):
    """Base class for iterative algorithms that access the data only through additive aggregates."""

    binned = False
    # Whether a task's partial sums grow as large as its input, so that merging costs more than computing them.
    bulky = False
    done = False
    # Maximum size of the learner itself, if significant.
    own_bytes = 0

    @property
    def has_news(self) -> bool:
        """Whether ``carry`` must update the per-row state before the next ``measure``."""
        return False

    @property
    @abstractmethod
    def sums_bytes(self) -> int:
        """An upper bound on the size of the next ``measure`` result."""

    def carry(self, block: Block, state: Any, cache: dict) -> Any:
        """Return the block's updated per-row state, such as its current predictions. The initial state is ``None``."""
        return state

    @abstractmethod
    def measure(self, block: Block, state: Any, cache: dict) -> Any:
        """Return the block's partial sums, which must be mergeable with ``+``. ``cache`` may be empty on any call."""

    def measure_all(self, blocks: Sequence[tuple[Block, Any, dict]]) -> Any:
        """Return the merged sums of ``(block, state, cache)`` tuples. Each cache is shared by all learners."""
        return reduce(
            operator.add, (self.measure(block, state, {}) for block, state, _ in blocks)
        )

    @abstractmethod
    def advance(self, total: Any) -> list:
        """Run one update step from the merged sums and return any results it completed."""


def run_on_block(block: Block, learner: Learner) -> list:
    """Run a learner to completion on a single block, whose partial sums need no merging."""
    state, cache, results = None, {}, []
    while not learner.done:
        if learner.has_news:
            state = learner.carry(block, state, cache)
        results += learner.advance(learner.measure(block, state, cache))
    return results


class _SerializedLearner(NamedTuple):
    """A pickled learner, with the metadata needed to schedule it without deserialising it."""

    content: bytes
    sums_bytes: int
    has_news: bool

    @classmethod
    def of(cls, learner: Learner) -> _SerializedLearner:
        return cls(pickle.dumps(learner), learner.sums_bytes, learner.has_news)

    def opened(self) -> Learner:
        return pickle.loads(self.content)


class _PartitionLayout(NamedTuple):
    """Maps learners to partitions. Each team has one partition per stripe, and learners are assigned to teams by ID."""

    stripes: int
    teams: int

    def served_by(self, partition: int, learner_ids: Iterable[int]) -> list[int]:
        return [
            learner_id
            for learner_id in learner_ids
            if learner_id % self.teams == partition // self.stripes
        ]


class RowBlocks:
    """A table of random key, split ID, target and feature columns, packed into blocks for iterative training.

    If ``edges`` is given, the features are binned to one byte each.
    """

    def __init__(
        self, rows: DataFrame, n_rows: int, edges: Sequence[np.ndarray] | None = None
    ) -> None:
        ship_package(rows.sparkSession)
        get_checkpoint_dir(rows.sparkSession)
        self._context = rows.sparkSession.sparkContext
        self._n_rows = max(n_rows, 1)
        block_rows = min(BLOCK_ROWS, BLOCK_VALUES // len(rows.columns))
        self._n_blocks = math.ceil(self._n_rows / block_rows)
        self._rows = rows
        self._binned = edges is not None
        self._pack = partial(_pack, block_rows, edges)

    def _stripes_for(self, learners: Sequence[Learner]) -> int:
        """Choose the stripe count: one block per task, or more once all cores are in use.

        Smaller tasks would not help, since partial sums are as large for few rows as for many. Bulky learners use
        the cores through more teams instead, which leaves fewer partial sums to merge.
        """
        cores = self._context.defaultParallelism
        if all(learner.bulky for learner in learners):
            cores = max(2, cores // len(learners))
        return min(
            self._n_blocks,
            cores * math.ceil(self._n_blocks / (cores * _BLOCKS_PER_TASK)),
        )

    def run(self, learners: Sequence[Learner]) -> list[list]:
        """Run the learners to completion and return the results of each. Learners with the same layout share passes.

        Layouts run concurrently, so that one can use the cores while the other merges its sums and updates.
        """
        bulky_flags = {learner.bulky for learner in learners}
        stripes = {
            flag: self._stripes_for([x for x in learners if x.bulky == flag])
            for flag in bulky_flags
        }
        stripe_counts = set(stripes.values())

        def run_layout(n_stripes: int) -> dict[int, list]:
            learner_ids = [
                i
                for i, learner in enumerate(learners)
                if stripes[learner.bulky] == n_stripes
            ]
            return dict(
                zip(
                    learner_ids,
                    self._run_in_stripes([learners[i] for i in learner_ids], n_stripes),
                )
            )

        if len(stripe_counts) > 1:
            with ThreadPoolExecutor(len(stripe_counts)) as pool:
                spark = self._rows.sparkSession
                futures = [
                    pool.submit(inheritable_thread_target(spark)(run_layout), n)
                    for n in stripe_counts
                ]
            layout_results = (future.result() for future in futures)
        else:
            layout_results = map(run_layout, stripe_counts)
        results = reduce(operator.or_, layout_results, {})
        return [results[i] for i in range(len(learners))]

    def _run_in_stripes(
        self, learners: Sequence[Learner], max_stripes: int
    ) -> list[list]:
        packed_df = _partition_into_stripes(
            self._rows, max_stripes, self._binned
        ).mapInArrow(self._pack, "block binary")
        blocks = packed_df.rdd.map(lambda row: (pickle.loads(row.block), {}))
        n_stripes = blocks.getNumPartitions()
        layout = _PartitionLayout(
            n_stripes,
            max(1, min(len(learners), self._context.defaultParallelism // n_stripes)),
        )
        team_size = max(
            1, TASK_BYTES * n_stripes // (_STATE_BYTES_PER_ROW * self._n_rows)
        )
        replicas = self._context.union([blocks] * layout.teams)
        return _run_in_passes(
            self._rows.sparkSession,
            replicas,
            layout,
            learners,
            team_size * layout.teams,
        )


def _partition_into_stripes(rows: DataFrame, n_stripes: int, binned: bool) -> DataFrame:
    """Repartition binned rows evenly; otherwise coalesce.

    Every pass waits for the largest partition. Tree models take hundreds of passes, so removing skew is worth a shuffle.
    """
    return (
        rows.repartition(n_stripes)
        if binned and n_stripes > 1
        else rows.coalesce(n_stripes)
    )


def _pack(
    limit: int, edges: Sequence[np.ndarray] | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_into_tables(limit, batches):
        random_keys, split_ids, target = (
            column.to_numpy() for column in table.columns[:3]
        )
        block = Block(
            random_keys.view(np.uint64),
            split_ids,
            target,
            to_numpy_matrix(table.columns[3:]).T,
        )
        yield pa.record_batch(
            {"block": [pickle.dumps(block if edges is None else block.binned(edges))]}
        )


def _rebatch_into_tables(
    limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.Table]:
    buffer, remaining = [], limit
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.Table.from_batches([*buffer, batch[:remaining]])
            batch = batch[remaining:]
            buffer = []
            remaining = limit
        buffer.append(batch)
        remaining -= len(batch)
    if remaining < limit:
        yield pa.Table.from_batches(buffer)


def _run_in_passes(
    spark: SparkSession,
    blocks: RDD,
    layout: _PartitionLayout,
    learners: Sequence[Learner],
    at_once: int,
) -> list[list]:
    """Run passes until all learners finish, with at most ``at_once`` active at a time.

    Each element of ``blocks`` pairs a block with the per-row state of each active learner in its team.
    """
    results: list[list] = [[] for _ in learners]
    pending = deque(range(len(learners)))
    active: dict[int, _SerializedLearner] = {}
    cached = [blocks.persist(_STORAGE_LEVEL)]
    checkpointed = []
    generation = 0
    try:
        while active := active | _admit_learners(learners, pending, active, at_once):
            if updates := {
                learner_id: pickled
                for learner_id, pickled in active.items()
                if pickled.has_news
            }:
                state_rdd = cached[-1].mapPartitionsWithIndex(
                    partial(_update_block_state, layout, list(active), updates)
                )
                cached.append(state_rdd.persist(_STORAGE_LEVEL))
                if generation % CHECKPOINT_EVERY == 0:
                    cached[-1].checkpoint()
                    checkpointed.append(cached[-1])
                generation += 1
            groups = _group_by_memory_budget(active, TASK_BYTES * layout.teams)
            steps = [
                step
                for group in groups
                for step in _one_pass(cached[-1], layout, group)
            ]
            active = {
                learner_id: pickled
                for learner_id, pickled, _ in sorted(steps, key=operator.itemgetter(0))
                if pickled
            }
            for learner_id, _, step_results in steps:
                results[learner_id] += step_results
            if len(cached) > 1:
                cached.pop(0).unpersist()
            if len(checkpointed) > 1:
                remove(spark, checkpointed.pop(0).getCheckpointFile())
    finally:
        for rdd in cached:
            rdd.unpersist()
    return results


def _admit_learners(
    learners: Sequence[Learner],
    pending: deque[int],
    active: Collection[int],
    at_once: int,
) -> dict[int, _SerializedLearner]:
    """Dequeue the pending learners that fit the concurrency and memory limits. An oversized learner runs alone."""
    admitted = {}
    total_bytes = sum(learners[learner_id].own_bytes for learner_id in active)
    while pending and len(active) + len(admitted) < at_once:
        total_bytes += learners[pending[0]].own_bytes
        if total_bytes > ACTIVE_LEARNER_BYTES and (active or admitted):
            break
        learner_id = pending.popleft()
        admitted[learner_id] = _SerializedLearner.of(learners[learner_id])
    return admitted


def _group_by_memory_budget(
    active: dict[int, _SerializedLearner], max_bytes: int
) -> Iterator[dict[int, _SerializedLearner]]:
    group, group_bytes = {}, 0
    for learner_id, pickled in active.items():
        if group and group_bytes + pickled.sums_bytes > max_bytes:
            yield group
            group, group_bytes = {}, 0
        group[learner_id] = pickled
        group_bytes += pickled.sums_bytes
    yield group


def _update_block_state(
    layout: _PartitionLayout,
    active: list[int],
    news: dict[int, _SerializedLearner],
    partition: int,
    elements: Iterable[tuple[Block, dict]],
) -> Iterator[tuple[Block, dict]]:
    freeze_imports()
    learners = {
        learner_id: news[learner_id].opened()
        for learner_id in layout.served_by(partition, news)
    }
    for block, states in elements:
        updated = {
            learner_id: learner.carry(block, states.get(learner_id), {})
            for learner_id, learner in learners.items()
        }
        yield block, {
            learner_id: states[learner_id]
            for learner_id in active
            if learner_id in states
        } | updated


def _compute_partial_sums(
    layout: _PartitionLayout,
    active: dict[int, _SerializedLearner],
    partition: int,
    elements: Iterable[tuple[Block, dict]],
) -> Iterator[tuple]:
    """Yield each learner's partial sums, one batch of blocks at a time."""
    freeze_imports()
    for batch in _batch_blocks(elements):
        caches = [{} for _ in batch]
        for learner_id in layout.served_by(partition, active):
            sums = (
                active[learner_id]
                .opened()
                .measure_all(
                    [
                        (block, states.get(learner_id), cache)
                        for (block, states), cache in zip(batch, caches)
                    ]
                )
            )
            yield (learner_id, partition % layout.stripes), sums
        batch.clear()


def _batch_blocks(
    elements: Iterable[tuple[Block, dict]],
) -> Iterator[list[tuple[Block, dict]]]:
    batch, batch_bytes = [], 0
    for block, states in elements:
        batch.append((block, states))
        batch_bytes += sum(values.nbytes for values in vars(block).values())
        batch_bytes += _STATE_BYTES_PER_ROW * len(block.target) * len(states)
        if batch_bytes >= BLOCK_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _sum_by_learner(sums: Iterable[tuple]) -> Iterable[tuple]:
    totals = {}
    for (learner_id, _), partial_sum in sums:
        totals[learner_id, 0] = (
            totals[learner_id, 0] + partial_sum
            if (learner_id, 0) in totals
            else partial_sum
        )
    return totals.items()


def _advance_learner(
    active: dict[int, _SerializedLearner], item: tuple
) -> tuple[int, _SerializedLearner | None, list]:
    (learner_id, _), total = item
    learner = active[learner_id].opened()
    results = learner.advance(total)
    return learner_id, None if learner.done else _SerializedLearner.of(learner), results


def _one_pass(
    blocks: RDD, layout: _PartitionLayout, active: dict[int, _SerializedLearner]
) -> list[tuple[int, _SerializedLearner | None, list]]:
    """Tree-reduce each learner's partial sums, merging at most ``FAN_IN`` stripes at a time, and advance the learner."""
    sums, width = (
        blocks.mapPartitionsWithIndex(partial(_compute_partial_sums, layout, active)),
        layout.stripes,
    )
    if width == 1:
        sums = sums.mapPartitions(_sum_by_learner)
    while width > 1:
        if (
            width <= FAN_IN
            and width * sum(pickled.sums_bytes for pickled in active.values())
            <= FETCHED_BYTES
        ):
            return [
                _advance_learner(active, item)
                for item in _sum_by_learner(
                    _collect_and_clean_shuffle(sums.mapPartitions(_sum_by_learner))
                )
            ]
        width = math.ceil(width / FAN_IN)
        n_partitions = max(width, min(len(active), blocks.context.defaultParallelism))
        sums = sums.map(
            lambda item: ((item[0][0], item[0][1] // FAN_IN), item[1])
        ).reduceByKey(operator.add, n_partitions)
    return _collect_and_clean_shuffle(sums.map(partial(_advance_learner, active)))


def _collect_and_clean_shuffle(rdd: RDD) -> list:
    """Collect the results of a pass and delete its shuffle files, which would otherwise accumulate across passes."""
    results = rdd.collect()
    rdd.cleanShuffleDependencies()
    return results
