"""Pack related documents into training sequences using BM25 retrieval (Zhao et al., 2024).

Documents are tokenised once. Token ids serve as BM25 terms, so the corpus statistics are bounded by the vocabulary
size. Each window starts with a seed document, which queries the whole corpus; its top-ranked unused neighbours fill
the window. The last document is split at the window boundary and its remainder seeds the next window.

Many windows are open at once. Their seed queries are sent to every index shard in one batch, and the windows then
consume their hits in order. A seed whose hits are exhausted is queried again, so each pick is the best document still
unused at that point. The cost is proportional to the number of seeds times the number of documents.
"""

from __future__ import annotations

import math
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from afterflight.functions.sql import extend, aggregate_by, total
from afterflight.llm.arrays import (
    lengths_to_offsets,
    slice_batches,
    pack_binary_column,
    concat_ranges,
    unpack_column,
)
from afterflight.llm.corpus import group_by_partition_id, uniform
from afterflight.llm.retrieval import (
    SHARD_SORT_KEYS,
    Bm25Stats,
    IndexedDocument,
    SearchHits,
    ShardedIndex,
    count_terms,
)
from afterflight.llm.tokens import TokenEncoder, get_default_tokenizer_path, tokenise
from afterflight.plans.joins import join_lookup
from afterflight.plans.ordering import ranked
from afterflight.plans.staging import materialize, new_staging_path, create_local_df

CONTEXT_LENGTH = 1024
SHARD_TOKENS = 2_000_000
# Approximate maximum number of documents per shard, however short they are.
SHARD_DOCS = 16_000
# Seeds per search batch and hits returned per seed. A seed that needs more hits is queried again.
BATCH_SEEDS, BATCH_HITS = 1024, 512
# Ratio of total to concurrently open windows. Open windows compete for neighbours, so few are open at a time.
_WINDOWS_PER_OPEN = 64
_MAX_BUFFERED_PIECES = 100_000

_PLACEMENT_COLUMNS = ("number", "start", "length", "sequence_id", "offset")
_SHARDED_DOCS_SCHEMA = "doc_id bigint, copy bigint, ids binary, shard int"
_PIECE_SCHEMA = (
    "doc_id bigint, copy bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = CONTEXT_LENGTH,
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens and return one row per document piece.

    Every token belongs to exactly one piece. A piece has its ``doc_id``, its ``start`` and ``length`` within the
    document's ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as little-endian
    uint32. A document is tokenised in full and terminated with ``end_id``, so a null or empty text is that single
    token, and a long text spans multiple sequences. A seed's query consists of all its distinct terms; ties are broken
    by lower shard, then smaller id. All sequences but one are full. The upper 32 bits of a ``sequence_id`` identify
    the shard that contributes the most tokens to it.

    Rows with duplicate ids, including null, are all packed and are numbered from 0 in ``copy``. They share a window
    only if no other unused document remains. The result is independent of partitioning and row order. Other columns
    are ignored, and empty input returns no rows.
    """
    if min(window, shard_tokens) < 1:
        raise ValueError("The window and the shard size are positive")
    tokenised, encoder = tokenise(
        docs, tokenizer_file or get_default_tokenizer_path(), end_id
    )
    rows = materialize(extend(tokenised, {"row": "monotonically_increasing_id()"}))
    doc_metadata = materialize(
        rows.selectExpr(
            "row", "doc_id", "xxhash64(ids) AS content", "octet_length(ids) AS size"
        )
    )
    n_docs, n_bytes = doc_metadata.selectExpr("count(*)", total("size")).first()
    if not n_docs:
        return create_local_df(docs.sparkSession, [], _PIECE_SCHEMA)
    n_tokens = n_bytes // encoder.id_type().itemsize
    doc_freqs = _sum_by_term(rows, encoder, _get_distinct_terms)
    bm25 = Bm25Stats(
        np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(np.float32),
        n_tokens / n_docs,
    )

    rows = join_lookup(rows, _number_duplicate_ids(doc_metadata), ["row"]).selectExpr(
        "doc_id", "coalesce(copy, 0L) AS copy", "ids"
    )
    term_offsets = lengths_to_offsets(
        _sum_by_term(
            rows,
            encoder,
            partial(_get_top_terms_and_sizes, bm25, shard_tokens // SHARD_DOCS),
        )
    )
    n_shards = max(1, math.ceil(term_offsets[-1] / shard_tokens))
    assign_shards = partial(
        _assign_shards_by_term, bm25, encoder.id_type, term_offsets, n_shards
    )
    sharded = extend(rows, {"draw": uniform("doc_id", "copy")}).mapInArrow(
        assign_shards, _SHARDED_DOCS_SCHEMA
    )
    shards = group_by_partition_id(sharded, "shard", n_shards)
    n_open = min(
        BATCH_SEEDS, math.ceil(min(n_docs, n_tokens / window) / _WINDOWS_PER_OPEN)
    )
    with closing(ShardedIndex(shards, n_shards, bm25, encoder.id_type)) as index:
        placements = _SequencePacker(docs.sparkSession, index, window).place_all(n_open)
    id_type = encoder.id_type
    cogrouped = shards.cogroup(group_by_partition_id(placements, "shard", n_shards))
    return cogrouped.applyInArrow(
        lambda shard, pieces: _slice_piece_tokens(id_type, shard, pieces), _PIECE_SCHEMA
    )


def build_padded_sequences(
    pieces: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` padded to ``window`` and its piece ``lengths`` in order."""
    sequences = aggregate_by(
        pieces,
        ["sequence_id"],
        {"pieces": "sort_array(collect_list(struct(offset, length, ids)))"},
    )
    ids_expr = (
        "aggregate(pieces.ids, binary(''), (so_far, next) -> concat(so_far, next))"
    )
    padded_expr = (
        f"rpad({ids_expr}, {4 * window}, X'{pad_id.to_bytes(4, 'little').hex()}')"
    )
    return sequences.selectExpr(
        "sequence_id", f"{padded_expr} AS ids", "pieces.length AS lengths"
    )


def _number_duplicate_ids(doc_metadata: DataFrame) -> DataFrame:
    """Return the ``copy`` number of each ``row`` that repeats an earlier id. Only rows with duplicate ids are sorted."""
    duplicates = join_lookup(
        doc_metadata,
        doc_metadata.groupBy("doc_id").count().filter("count > 1"),
        ["doc_id"],
    ).filter("count > 1")
    extra_copies = ranked(duplicates, ["doc_id"], ["content", "row"]).filter(
        "sort_rank > 1"
    )
    return extra_copies.selectExpr("row", "sort_rank - 1 AS copy")


def _get_distinct_terms(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, None]:
    return count_terms(ids, bounds)[0], None


def _get_top_terms_and_sizes(
    bm25: Bm25Stats, least: int, ids: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's highest-weighted term and its size for sharding: its length, with a minimum of ``least``."""
    return bm25.heaviest_terms(ids, bounds), np.maximum(np.diff(bounds), least)


def _sum_by_term(
    rows: DataFrame, encoder: TokenEncoder, get_term_weights: Callable
) -> np.ndarray:
    """Sum the weights from ``get_term_weights`` per term over all documents, or count terms if the weights are None."""
    n_ids, id_type = encoder.n_ids, encoder.id_type

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_ids)
        for batch in slice_batches(batches, "ids"):
            sums += np.bincount(
                *get_term_weights(*unpack_column(batch["ids"], id_type)), n_ids
            )
        yield pa.record_batch({"term": np.flatnonzero(sums), "amount": sums[sums > 0]})

    partial_sums = rows.select("ids").mapInArrow(
        sum_partition, "term bigint, amount double"
    )
    terms, sums = (
        column.to_numpy()
        for column in partial_sums.groupBy("term").sum("amount").toArrow().columns
    )
    return np.bincount(terms, sums, n_ids).astype(np.int64)


def _assign_shards_by_term(
    bm25: Bm25Stats,
    id_type: type,
    stretches: np.ndarray,
    n_shards: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Range-partition documents into shards by their highest-weighted term.

    ``stretches`` holds the offsets of one range per term, sized to fit that term's documents. Each document gets a
    pseudo-random position in its term's range. Shards split the combined range evenly, so a term that is the top term
    for a third of the corpus gets a third of the shards.
    """
    for batch in slice_batches(batches, "ids"):
        terms = bm25.heaviest_terms(*unpack_column(batch["ids"], id_type))
        positions = stretches[terms] + batch["draw"].to_numpy() * (
            stretches[terms + 1] - stretches[terms]
        )
        shards = (positions / stretches[-1] * n_shards).astype(np.int32)
        yield batch.drop_columns("draw").append_column("shard", pa.array(shards))


@dataclass
class _OpenWindow:
    """A window being filled: its (document, start, length) pieces, seed first, and its remaining capacity."""

    pieces: list[tuple[IndexedDocument, int, int]]
    room: int

    @property
    def seed(self) -> int:
        return self.pieces[0][0].number


def _select_window_documents(
    rooms: list[int],
    held: list[set[int]],
    rest_starts: dict[int, int],
    hits: SearchHits,
    unused: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield the document rows selected for each window in order, up to and including the first that overflows it."""
    for query_index, (capacity, doc_ids) in enumerate(zip(rooms, map(set, held))):
        selected = []
        for doc, is_fallback in hits.ranked(query_index, unused):
            if is_fallback or doc.doc_id not in doc_ids:
                doc_ids.add(doc.doc_id)
                selected.append(doc)
                unused[doc.number] = False
                capacity -= doc.length - rest_starts.get(doc.number, 0)
                if capacity < 0:
                    break
        yield np.array(selected, np.int64)


class _SequencePacker:
    """Fills the open windows, keeping one flag per document in memory and writing placements incrementally."""

    def __init__(self, spark: SparkSession, index: ShardedIndex, window: int) -> None:
        self._spark = spark
        self._index = index
        self._size = window
        self._folder = new_staging_path(spark, "packing")
        self._unused = np.ones(index.firsts[-1], dtype=bool)
        self._next_ids = [shard << 32 for shard in range(len(index.firsts))]
        self._rest_starts: dict[int, int] = {}
        self._placed = array("q")

    def place_all(self, n_open: int) -> DataFrame:
        """Return each piece's ``shard``, document ``number`` within the shard, and position in document and sequence."""
        windows = [_OpenWindow([], self._size) for _ in range(n_open)]
        seeds = self._index.fetch(
            [i * len(self._unused) // n_open for i in range(n_open)]
        )
        for window, (seed, _) in zip(windows, seeds):
            self._take(window, seed)
        while self._unused.any() or len(windows) > 1:
            if self._unused.any():
                self._search_and_fill(windows)
            else:
                # To avoid padding, release half of the remaining windows and repack their pieces into the others.
                for _ in range(len(windows) // 2):
                    self._give_back(windows.pop())
        self._close(windows[0])
        self._write()
        return self._spark.read.parquet(self._folder)

    def _search_and_fill(self, windows: list[_OpenWindow]) -> None:
        # Keep documents in open windows indexed, because their pieces may still be released for repacking.
        keep_mask = self._unused.copy()
        keep_mask[[doc.number for window in windows for doc, _, _ in window.pieces]] = (
            True
        )
        self._index.keep_only(keep_mask)
        queries = [
            terms for _, terms in self._index.fetch([window.seed for window in windows])
        ]
        window_doc_ids = [
            {doc.doc_id for doc, _, _ in window.pieces} for window in windows
        ]
        select_docs = partial(
            _select_window_documents,
            [window.room for window in windows],
            window_doc_ids,
            self._rest_starts,
        )
        for window, selected in zip(
            windows,
            self._index.search(
                queries, window_doc_ids, self._unused, BATCH_HITS, select_docs
            ),
        ):
            for doc in selected.tolist():
                self._take(window, IndexedDocument(*doc))

    def _take(self, window: _OpenWindow, doc: IndexedDocument) -> None:
        self._unused[doc.number] = False
        start = self._rest_starts.pop(doc.number, 0)
        while start < doc.length:
            if not window.room:
                self._close(window)
            length = min(window.room, doc.length - start)
            window.pieces.append((doc, start, length))
            window.room -= length
            start += length

    def _give_back(self, window: _OpenWindow) -> None:
        for doc, start, _ in window.pieces:
            self._unused[doc.number], self._rest_starts[doc.number] = True, start

    def _close(self, window: _OpenWindow) -> None:
        if len(self._placed) >= _MAX_BUFFERED_PIECES * len(_PLACEMENT_COLUMNS):
            self._write()
        shards = self._index.shard_of([doc.number for doc, _, _ in window.pieces])
        tokens_by_shard = defaultdict(int)
        for shard, (_, _, length) in zip(shards.tolist(), window.pieces):
            tokens_by_shard[shard] += length
        shard = max(sorted(tokens_by_shard), key=tokens_by_shard.get)
        offset = 0
        for doc, start, length in window.pieces:
            self._placed.extend(
                (doc.number, start, length, self._next_ids[shard], offset)
            )
            offset += length
        self._next_ids[shard] += 1
        window.pieces, window.room = [], self._size

    def _write(self) -> None:
        columns = dict(
            zip(
                _PLACEMENT_COLUMNS,
                np.reshape(self._placed, (-1, len(_PLACEMENT_COLUMNS))).T,
            )
        )
        shards = self._index.shard_of(columns["number"])
        columns |= {
            "number": columns["number"] - self._index.firsts[shards],
            "shard": shards.astype(np.int32),
        }
        self._spark.createDataFrame(pa.table(columns)).write.mode("append").parquet(
            self._folder
        )
        self._placed = array("q")


def _slice_piece_tokens(id_type: type, shard: pa.Table, pieces: pa.Table) -> pa.Table:
    """Return the pieces of one shard's documents with their token ids."""
    shard = shard.sort_by(SHARD_SORT_KEYS)
    ids, offsets = unpack_column(shard["ids"], id_type)
    doc_indices, starts, lengths = (
        pieces[name].to_numpy() for name in ("number", "start", "length")
    )
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(doc_indices),
            "copy": shard["copy"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": np.diff(offsets)[doc_indices],
            "sequence_id": pieces["sequence_id"],
            "offset": pieces["offset"],
            "ids": pack_binary_column(
                ids[concat_ranges(offsets[doc_indices] + starts, lengths)].astype(
                    "<u4"
                ),
                lengths_to_offsets(lengths),
            ),
        }
    )
