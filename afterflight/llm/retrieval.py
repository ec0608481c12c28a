"""Exact BM25 search over a sharded index: each query runs on every shard, and a tree reduction merges the top hits."""

from __future__ import annotations

import copy
import math
import pickle
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import GroupedData

from afterflight.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_binary_column,
    concat_ranges,
    find_run_offsets,
    unpack_column,
)
from afterflight.plans.shipping import freeze_imports

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75
SHARD_SORT_KEYS = [("doc_id", "ascending"), ("copy", "ascending")]

# A term that matches more than this fraction of query-document pairs is cheaper to score by matrix multiplication.
_DENSE_SHARE = 1 / 600
# Batch sizes within a task, for documents, dense terms and sparse pairs.
_STEP_DOCS = 3000
_STEP_TERMS = 1024
_STEP_PAIRS = 1_000_000
_FAN_IN = 16
# The index is compacted once both this fraction and this number of its documents are no longer needed.
_SPENT_SHARE, _SPENT_DOCS = 0.3, 2000
# Shards are already bytes. A serialised storage level would compress them, then decompress them for every search.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
_MAX_DOC_NUMBER = 2**32 - 1
_SIGN_BIT = np.iinfo(np.int32).min
_NO_HIT = np.iinfo(np.int64).min


def count_terms(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each document's distinct terms, their frequencies, and the document offsets into both arrays."""
    bits = 8 * ids.itemsize
    keys = (
        np.arange(len(offsets) - 1, dtype=np.min_scalar_type(len(offsets) << bits))
        << bits
    ).repeat(np.diff(offsets))
    keys |= ids
    keys.sort()
    run_offsets = find_run_offsets(keys)
    return (
        keys[run_offsets[:-1]].astype(ids.dtype),
        np.diff(run_offsets),
        run_offsets.searchsorted(offsets),
    )


@dataclass(frozen=True)
class Bm25Stats:
    """Corpus-level statistics: the inverse document frequency of each term, and the mean document length."""

    idf: np.ndarray
    mean_length: float

    def weighted_terms(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each document's distinct terms, their BM25 weights, and the document offsets into both arrays."""
        terms, counts, term_offsets = count_terms(ids, offsets)
        length_norm = (K1 * (1 - B + B * np.diff(offsets) / self.mean_length)).astype(
            np.float32
        )
        counts = counts.astype(np.float32)
        return (
            terms,
            self.idf[terms]
            * counts
            * (K1 + 1)
            / (counts + length_norm.repeat(np.diff(term_offsets))),
            term_offsets,
        )

    def heaviest_terms(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each document's highest-weighted term, taking the first on ties."""
        terms, weights, term_offsets = self.weighted_terms(ids, offsets)
        max_indices = np.flatnonzero(
            weights
            == np.maximum.reduceat(weights, term_offsets[:-1]).repeat(
                np.diff(term_offsets)
            )
        )
        return terms[max_indices[max_indices.searchsorted(term_offsets[:-1])]].astype(
            np.intp
        )


class QueryBatch:
    """An inverted index from terms to queries, for a batch of queries given by their distinct terms."""

    def __init__(self, terms: Sequence[np.ndarray], n_terms: int) -> None:
        self.count = len(terms)
        flat_terms = np.concatenate(terms)
        self.n_askers = np.bincount(flat_terms, minlength=n_terms)
        self._firsts = lengths_to_offsets(self.n_askers)
        query_indices = offsets_to_segment_ids(
            lengths_to_offsets(list(map(len, terms)))
        ).astype(np.int32)
        self._askers = query_indices[flat_terms.argsort(kind="stable")]
        # Build the bitmap once: every shard needs it for its frequent terms, however few documents it has left.
        self._bits = np.zeros((n_terms, math.ceil(self.count / 8)), np.uint8)
        byte_indices = flat_terms.astype(np.intp) * self._bits.shape[1] + (
            query_indices >> 3
        )
        np.add.at(
            self._bits.reshape(-1),
            byte_indices,
            (0x80 >> (query_indices & 7)).astype(np.uint8),
        )

    def askers(self, terms: np.ndarray) -> np.ndarray:
        """Return the indices of the queries containing each term, concatenated term by term."""
        return self._askers[concat_ranges(self._firsts[terms], self.n_askers[terms])]

    def asked(self, terms: np.ndarray) -> np.ndarray:
        """Return a query-by-term indicator matrix for the given terms."""
        return (
            np.unpackbits(self._bits[terms], axis=1, count=self.count)
            .astype(np.float32)
            .T
        )


class Bm25Index:
    """The BM25 term weights of one shard's documents. Duplicate texts are stored and scored only once."""

    def __init__(self, bm25: Bm25Stats, ids: np.ndarray, offsets: np.ndarray) -> None:
        texts = pack_binary_column(ids, offsets).dictionary_encode()
        self._terms, self._weights, self._bounds = bm25.weighted_terms(
            *unpack_column(texts.dictionary, ids.dtype)
        )
        self._texts = texts.indices.to_numpy()
        self.lengths = np.diff(offsets)

    def terms(self, doc_index: int) -> np.ndarray:
        """Return the distinct terms of a document."""
        text_index = self._texts[doc_index]
        return self._terms[self._bounds[text_index] : self._bounds[text_index + 1]]

    def only(self, doc_indices: np.ndarray) -> Bm25Index:
        """Return a copy pruned to the postings of the given documents. Document numbering is unchanged."""
        is_kept = np.zeros(len(self._bounds) - 1, dtype=bool)
        sizes = np.diff(self._bounds)
        is_kept[self._texts[doc_indices]] = True
        pruned = copy.copy(self)
        posting_mask = is_kept.repeat(sizes)
        pruned._terms, pruned._weights = (
            self._terms[posting_mask],
            self._weights[posting_mask],
        )
        pruned._bounds = lengths_to_offsets(sizes * is_kept)
        return pruned

    def scores(self, queries: QueryBatch, doc_indices: np.ndarray) -> np.ndarray:
        """Return a query-by-document matrix of BM25 scores for the given documents."""
        text_indices, _, inverse, n_docs = np.unique_all(self._texts[doc_indices])
        if len(text_indices) == len(doc_indices):
            return self._text_scores(queries, self._texts[doc_indices], n_docs)
        return self._text_scores(queries, text_indices, n_docs).take(
            inverse, axis=1, mode="wrap"
        )

    def _text_scores(
        self, queries: QueryBatch, text_indices: np.ndarray, n_docs: np.ndarray
    ) -> np.ndarray:
        sizes = np.diff(self._bounds)[text_indices]
        postings = concat_ranges(self._bounds[text_indices], sizes)
        text_positions = offsets_to_segment_ids(lengths_to_offsets(sizes))
        terms = self._terms[postings].astype(np.intp)
        weights = self._weights[postings]
        scores = np.zeros((queries.count, len(text_indices)), np.float32)
        doc_freqs = np.bincount(
            terms, n_docs.astype(float).repeat(sizes), len(queries.n_askers)
        )
        is_dense = queries.n_askers * doc_freqs > _DENSE_SHARE * (
            queries.count * n_docs.sum()
        )

        dense_terms = np.flatnonzero(is_dense)
        for start in range(0, len(dense_terms), _STEP_TERMS):
            batch_terms = dense_terms[start : start + _STEP_TERMS]
            # Map all other terms to a dummy last column, which is cheaper than filtering them out.
            columns = np.full(len(is_dense), len(batch_terms))
            columns[batch_terms] = np.arange(len(batch_terms))
            weight_matrix = np.zeros(
                (len(text_indices), len(batch_terms) + 1), np.float32
            )
            weight_matrix.reshape(-1)[
                text_positions * weight_matrix.shape[1] + columns[terms]
            ] = weights
            if start:
                scores += queries.asked(batch_terms) @ weight_matrix[:, :-1].T
            else:
                np.matmul(
                    queries.asked(batch_terms), weight_matrix[:, :-1].T, out=scores
                )

        sparse_postings = np.flatnonzero((~is_dense & (queries.n_askers > 0))[terms])
        # The cast is needed: an unpickled array has its own dtype instance, which makes ``add.at`` ten times slower.
        terms = terms[sparse_postings]
        weights = weights[sparse_postings].astype(np.float32)
        text_positions = text_positions[sparse_postings]
        n_pairs = queries.n_askers[terms]
        for start, end in pairwise(find_run_offsets(n_pairs.cumsum() // _STEP_PAIRS)):
            flat_indices = queries.askers(terms[start:end]) * len(
                text_indices
            ) + text_positions[start:end].repeat(n_pairs[start:end])
            np.add.at(
                scores.reshape(-1),
                flat_indices,
                weights[start:end].repeat(n_pairs[start:end]),
            )
        return scores


class IndexedDocument(NamedTuple):
    """A document's global number in the index, its id and its token count."""

    number: int
    doc_id: int
    length: int


@dataclass(frozen=True)
class SearchHits:
    """The sort ``keys`` of each query's top ``depth`` documents, with one row in ``docs`` per referenced document.

    A key packs the score bits followed by the inverted document number, so better hits have larger keys.
    The sign bit marks a demoted id.
    """

    keys: np.ndarray
    docs: np.ndarray
    depth: int

    def best(self) -> SearchHits:
        """Return the top ``depth`` hits per query, with ``docs`` sorted by document number."""
        keys = self.keys
        if keys.shape[1] > self.depth:
            keys = np.partition(keys, -self.depth)[:, -self.depth :].copy()
        docs = self.docs[np.isin(self.docs[:, 0], ~keys & _MAX_DOC_NUMBER)]
        return SearchHits(keys, docs[docs[:, 0].argsort()], self.depth)

    def ranked(
        self, query: int, unused_mask: np.ndarray
    ) -> Iterator[tuple[IndexedDocument, bool]]:
        """Yield a query's unused hits, best first, as ``(document, is_demoted)`` pairs."""
        keys = np.sort(self.keys[query])[::-1]
        for key in keys[unused_mask[~keys & _MAX_DOC_NUMBER]]:
            row = bisect_left(self.docs[:, 0], ~key & _MAX_DOC_NUMBER)
            yield IndexedDocument(*self.docs[row].tolist()), key < 0


class TopKCollector:
    """Collects the top ``depth`` hits per query. Scores below the running top-k threshold are dropped unranked."""

    def __init__(self, n_queries: int, depth: int) -> None:
        self._depth = depth
        self._keys = np.full((n_queries, 2 * depth), _NO_HIT)
        self._floors = np.full((n_queries, 1), _SIGN_BIT, np.int32)
        self._docs = [np.empty((0, 3), np.int64)]
        self.sizes = np.zeros(n_queries, np.intp)

    def offer(self, score_bits: np.ndarray, docs: np.ndarray) -> None:
        """Add candidates, given the upper 32 bits of each query-document key and one row per document."""
        if len(docs) > self._depth and not self.sizes.any():
            self._floors = np.partition(score_bits, -self._depth)[:, [-self._depth]]
        meets_threshold = score_bits >= self._floors
        indices = np.flatnonzero(meets_threshold)
        query_indices = np.arange(len(score_bits))
        counts = np.diff(
            indices.searchsorted(query_indices * len(docs)), append=len(indices)
        )
        keys = np.left_shift(score_bits.reshape(-1)[indices], 32, dtype=np.int64)
        indices -= (query_indices * len(docs)).repeat(counts)
        keys |= (_MAX_DOC_NUMBER - docs[:, 0])[indices]
        width = (self.sizes + counts).max()
        if width > self._keys.shape[1]:
            self._keys = np.pad(
                self._keys,
                ((0, 0), (0, width - self._keys.shape[1])),
                constant_values=_NO_HIT,
            )
        self._keys.reshape(-1)[
            concat_ranges(query_indices * self._keys.shape[1] + self.sizes, counts)
        ] = keys
        self._docs.append(docs[meets_threshold.any(axis=0)])
        self.sizes += counts
        if width > 2 * self._depth:
            self._trim(np.flatnonzero(self.sizes > 2 * self._depth), width)

    def _trim(self, query_indices: np.ndarray, width: int) -> None:
        keys = self._keys[query_indices, :width]
        keys.partition(-self._depth)
        (
            self._keys[query_indices, : self._depth],
            self._keys[query_indices, self._depth : width],
        ) = (keys[:, -self._depth :], _NO_HIT)
        self._floors[query_indices, 0], self.sizes[query_indices] = (
            keys[:, -self._depth] >> 32,
            self._depth,
        )

    def hits(self) -> SearchHits:
        """Return the top hits among all candidates added so far."""
        return SearchHits(
            self._keys[:, : self.sizes.max()], np.vstack(self._docs), self._depth
        ).best()


class _IndexShard(NamedTuple):
    number: int
    doc_ids: np.ndarray
    index: Bm25Index


class _SearchRequest(NamedTuple):
    terms: Sequence[np.ndarray]
    shunned: np.ndarray
    unused_bits: np.ndarray

    def unused(self) -> np.ndarray:
        return np.unpackbits(self.unused_bits).view(bool)


class ShardedIndex:
    """An index persisted on the executors. Documents are numbered by shard, then by ``SHARD_SORT_KEYS``."""

    def __init__(
        self, shards: GroupedData, n_shards: int, bm25: Bm25Stats, id_type: type
    ) -> None:
        serialised_rdd = shards.applyInArrow(
            lambda docs: _build_shard_index(bm25, id_type, docs), "shard binary"
        ).rdd
        self._context = serialised_rdd.context
        self._n_terms = len(bm25.idf)
        self._shards = serialised_rdd.coalesce(self._context.defaultParallelism).map(
            lambda row: pickle.loads(row.shard)
        )
        self._shards.persist(_STORAGE_LEVEL)
        shard_sizes = self._shards.map(
            lambda shard: (shard.number, len(shard.doc_ids))
        ).collectAsMap()
        self.firsts = lengths_to_offsets(
            [shard_sizes.get(shard, 0) for shard in range(n_shards)]
        )
        if self.firsts[-1] > _MAX_DOC_NUMBER:
            raise ValueError(f"An index holds at most {_MAX_DOC_NUMBER} documents")
        self._n_held = self.firsts[-1]

    def keep_only(self, needed_mask: np.ndarray) -> None:
        """Prune documents that will not be fetched or searched again, since every request reads the whole index."""
        n_needed = np.count_nonzero(needed_mask)
        if self._n_held - n_needed < max(_SPENT_SHARE * self._n_held, _SPENT_DOCS):
            return
        flags = self._context.broadcast(np.packbits(needed_mask))
        pruned_rdd = self._shards.mapPartitions(
            partial(_prune_shards, self.firsts, flags)
        )
        pruned_rdd.persist(_STORAGE_LEVEL).count()
        self._shards.unpersist()
        self._shards, self._n_held = pruned_rdd, n_needed

    def close(self) -> None:
        """Unpersist the shards and clean up their shuffle files."""
        self._shards.unpersist().cleanShuffleDependencies()

    def shard_of(self, numbers: Sequence[int] | np.ndarray) -> np.ndarray:
        """Return the shard containing each of the given document numbers."""
        return self.firsts.searchsorted(numbers, "right") - 1

    def fetch(self, numbers: Sequence[int]) -> list[tuple[IndexedDocument, np.ndarray]]:
        """Fetch documents by number, each with its distinct terms."""
        docs_by_number = self._shards.flatMap(
            partial(_fetch_documents, self.firsts, np.array(numbers))
        ).collectAsMap()
        return [docs_by_number[number] for number in numbers]

    def search(
        self,
        terms: Sequence[np.ndarray],
        demoted_ids: Sequence[Collection[int]],
        unused_mask: np.ndarray,
        depth: int,
        select_hits: Callable[[SearchHits, np.ndarray], Iterable],
    ) -> list:
        """Find each query's top ``depth`` unused documents and collect ``select_hits(hits, unused_mask)``.

        Documents in a query's ``demoted_ids`` rank below all others. ``select_hits`` runs in the final merge task,
        so the many hits it discards are never sent to the driver.
        """
        demoted_pairs = np.array(
            [
                (query, doc_id)
                for query, ids in enumerate(demoted_ids)
                for doc_id in ids
            ],
            np.int64,
        )
        request = self._context.broadcast(
            _SearchRequest(
                terms, demoted_pairs.reshape(-1, 2), np.packbits(unused_mask)
            )
        )
        hits_rdd = self._shards.mapPartitions(
            partial(_search_shards, self.firsts, self._n_terms, request, depth)
        )
        while (n_partitions := hits_rdd.getNumPartitions()) > 1:
            hits_rdd = hits_rdd.repartition(
                math.ceil(n_partitions / _FAN_IN)
            ).mapPartitions(_merge_hits)
        selected_rdd = hits_rdd.flatMap(
            lambda top_hits: select_hits(top_hits, request.value.unused())
        )
        results = selected_rdd.collect()
        selected_rdd.cleanShuffleDependencies()
        request.destroy()
        return results


def _build_shard_index(bm25: Bm25Stats, id_type: type, docs: pa.Table) -> pa.Table:
    docs = docs.sort_by(SHARD_SORT_KEYS)
    doc_ids = docs["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    shard = _IndexShard(
        docs["shard"][0].as_py(),
        doc_ids,
        Bm25Index(bm25, *unpack_column(docs["ids"], id_type)),
    )
    return pa.table({"shard": [pickle.dumps(shard)]})


def _prune_shards(
    firsts: np.ndarray, flags: Broadcast, shards: Iterable[_IndexShard]
) -> Iterator[_IndexShard]:
    needed_mask = np.unpackbits(flags.value)
    for shard, doc_ids, index in shards:
        yield _IndexShard(
            shard,
            doc_ids,
            index.only(np.flatnonzero(needed_mask[firsts[shard] : firsts[shard + 1]])),
        )


def _fetch_documents(
    firsts: np.ndarray, numbers: np.ndarray, shard: _IndexShard
) -> Iterator[tuple]:
    start, end = firsts[shard.number : shard.number + 2]
    for number in numbers[(numbers >= start) & (numbers < end)].tolist():
        doc = IndexedDocument(
            number,
            int(shard.doc_ids[number - start]),
            int(shard.index.lengths[number - start]),
        )
        yield number, (doc, shard.index.terms(number - start).copy())


def _search_shards(
    firsts: np.ndarray,
    n_terms: int,
    request: Broadcast,
    depth: int,
    shards: Iterable[_IndexShard],
) -> list[SearchHits]:
    freeze_imports()
    queries = QueryBatch(request.value.terms, n_terms)
    demoted_pairs = request.value.shunned
    unused_mask = request.value.unused()
    collector = TopKCollector(queries.count, depth)
    for shard, doc_ids, index in shards:
        unused_indices = np.flatnonzero(unused_mask[firsts[shard] : firsts[shard + 1]])
        for batch_start in range(0, len(unused_indices), _STEP_DOCS):
            doc_indices = unused_indices[batch_start : batch_start + _STEP_DOCS]
            numbers, ids = firsts[shard] + doc_indices, doc_ids[doc_indices]
            score_bits = index.scores(queries, doc_indices).view(np.int32)
            starts, ends = (
                ids.searchsorted(demoted_pairs[:, 1], side)
                for side in ("left", "right")
            )
            score_bits[
                demoted_pairs[:, 0].repeat(ends - starts),
                concat_ranges(starts, ends - starts),
            ] |= _SIGN_BIT
            collector.offer(
                score_bits, np.column_stack([numbers, ids, index.lengths[doc_indices]])
            )
    return [collector.hits()]


def _merge_hits(parts: Iterable[SearchHits]) -> list[SearchHits]:
    if not (parts := list(parts)):
        return []
    keys = np.hstack([part.keys for part in parts])
    docs = np.vstack([part.docs for part in parts])
    return [SearchHits(keys, docs, parts[0].depth).best()]
