"""Aggregate by a word-level key without creating a Spark row per word.

Documents are shuffled once into chunks of bounded size. Each chunk pre-aggregates its keys and sends them to the
reduce partitions ("lanes") that own them, packed into one row per partition. Each partition reduces its keys and
responds only for the relevant ones, and the responses are cogrouped with the chunks. This limits skew: a partition
receives even a hot key at most once per chunk.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from afterflight.llm.arrays import pack_binary_column, find_run_offsets, unpack_column
from afterflight.llm.corpus import group_by_partition_id
from afterflight.plans.shipping import ship_package

CHUNK_BYTES = 6 * 1024 * 1024
_MESSAGE_SCHEMA = "chunk int, lane int, keys binary, values binary"


class KeyedEntries(NamedTuple):
    """Keys with their values and reduce partition ids (``lanes``). Equal keys must map to the same partition."""

    lanes: np.ndarray
    keys: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> KeyedEntries:
        return KeyedEntries(*(column[indices] for column in self))


@dataclass(frozen=True)
class LookupSpec:
    """The key type, value type and reduce function of a lookup.

    ``settle`` takes a partition's keys and values, and returns the indices of the entries that get a response and
    the response values.
    """

    key_type: type
    value_type: type
    settle: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

    def opened(self, messages: pa.Table) -> tuple[np.ndarray, KeyedEntries]:
        """Unpack messages into the chunk id of each entry and the entries themselves."""
        keys, offsets = unpack_column(messages["keys"], self.key_type)
        chunk_ids, partition_ids = (
            messages[name].to_numpy().repeat(np.diff(offsets))
            for name in ("chunk", "lane")
        )
        return chunk_ids, KeyedEntries(
            partition_ids, keys, unpack_column(messages["values"], self.value_type)[0]
        )

    def answered(self, messages: pa.Table) -> pa.Table:
        """Reduce all messages sent to a partition and return the packed responses."""
        chunk_ids, entries = self.opened(messages)
        indices, values = self.settle(entries.keys, entries.values)
        return _pack_messages(
            chunk_ids[indices],
            entries.take(indices)._replace(values=values.astype(self.value_type)),
        )


class LookupResponses(NamedTuple):
    """A lookup spec and its packed responses, grouped by the requesting chunk."""

    question: LookupSpec
    parcels: GroupedData


def assign_partitions(hashes: np.ndarray, n_partitions: int) -> np.ndarray:
    """Map hashes uniformly to partition ids using their upper 32 bits."""
    return ((hashes >> 32) * np.uint64(n_partitions)) >> 32


def _pack_messages(chunk_ids: np.ndarray, entries: KeyedEntries) -> pa.Table:
    offsets = find_run_offsets(chunk_ids, entries.lanes)
    return pa.table(
        {
            "chunk": chunk_ids[offsets[:-1]].astype(np.int32),
            "lane": entries.lanes[offsets[:-1]].astype(np.int32),
            "keys": pack_binary_column(entries.keys, offsets),
            "values": pack_binary_column(entries.values, offsets),
        }
    )


class ChunkedTable:
    """A table of ``size`` bytes, partitioned into ``count`` chunks by the hash expression ``lot``.

    Lookups use the same number of reduce partitions.
    """

    def __init__(
        self, df: DataFrame, lot: str, size: int, chunk_bytes: int = CHUNK_BYTES
    ) -> None:
        ship_package(df.sparkSession)
        self.count = max(
            math.ceil(size / chunk_bytes),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        chunked_df = df.selectExpr("*", f"int(pmod({lot}, {self.count})) AS chunk")
        self._chunks = group_by_partition_id(chunked_df, "chunk", self.count)

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: str,
        responses: LookupResponses | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each chunk. If ``responses`` is given, it also receives that chunk's response entries."""
        if responses is None:
            return self._chunks.applyInArrow(lambda chunk: func(chunk), schema)
        spec = responses.question
        cogrouped = self._chunks.cogroup(responses.parcels)
        return cogrouped.applyInArrow(
            lambda chunk, messages: func(chunk, spec.opened(messages)[1]), schema
        )

    def ask(
        self,
        spec: LookupSpec,
        extract_entries: Callable[..., KeyedEntries],
        responses: LookupResponses | None = None,
    ) -> LookupResponses:
        """Shuffle and reduce the entries of all chunks. ``extract_entries`` is called like ``func`` in ``apply``."""

        def build_requests(
            chunk: pa.Table, *response_entries: KeyedEntries
        ) -> pa.Table:
            entries = extract_entries(chunk, *response_entries)
            chunk_ids = np.full(
                len(entries.keys), chunk["chunk"][0].as_py(), dtype=np.int32
            )
            return _pack_messages(
                chunk_ids, entries.take(entries.lanes.argsort(kind="stable"))
            )

        grouped_requests = group_by_partition_id(
            self.apply(build_requests, _MESSAGE_SCHEMA, responses), "lane", self.count
        )
        reduced_df = grouped_requests.applyInArrow(
            lambda messages: spec.answered(messages), _MESSAGE_SCHEMA
        )
        return LookupResponses(
            spec, group_by_partition_id(reduced_df, "chunk", self.count)
        )
