"""Substring deduplication: remove passages that occur in an earlier document, using fixed-size blocks as anchors.

1. Split every document into non-overlapping blocks of half the minimum duplicate length, so that each duplicate
   contains a whole block of its first occurrence. These blocks form the index.
2. Probe the index with every rolling window of that length. Each probe costs four bytes.
3. Extend each hit left and right in every way that reaches the minimum duplicate length. Extensions from all
   documents containing an anchor are compared at once by fingerprint rather than pairwise, so a passage shared by a
   third of the corpus costs no more per word than any other.
4. Merge overlapping extensions that also occur in an earlier document into maximal duplicate spans.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from afterflight.functions.sql import extend, aggregate_by, total
from afterflight.llm.arrays import (
    WordArray,
    lengths_to_offsets,
    lookup_hashes,
    mix64,
    offsets_to_segment_ids,
    pack_binary_column,
    concat_ranges,
    find_run_offsets,
    unpack_column,
)
from afterflight.llm.chunks import (
    CHUNK_BYTES,
    ChunkedTable,
    KeyedEntries,
    LookupSpec,
    assign_partitions,
)
from afterflight.llm.corpus import select_id_and_text
from afterflight.plans.joins import row_size_expr
from afterflight.plans.staging import materialize

MIN_WORDS = 50

_OUTPUT_SCHEMA = "doc_id bigint, text string, n_words bigint, removed array<struct<start bigint, length bigint>>"
_MAX_DOC_ID = np.iinfo(np.int64).max
# Per-chunk bit flags for a probe: it is also a block, and it occurs more than once in the chunk.
_IS_BLOCK, _RECURS = 1, 2


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = MIN_WORDS, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original ``n_words`` and ``removed`` word spans.

    A word is removed if it lies within ``min_words`` consecutive words that also occur in a document with a smaller
    id, ignoring whitespace differences. Whitespace after a removed word is removed with it; everything else is
    unchanged. Duplicates within a document are kept, and rows with equal ids are not deduplicated against each other.
    A null id is treated as the largest. Null text becomes an empty string, and long texts are never truncated. Other
    columns are ignored, and empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("A repeat has at least one word")
    chunks = _build_balanced_chunks(select_id_and_text(docs), chunk_bytes)
    search = _SubstringSearch(min_words, chunks.count)
    hits = chunks.ask(LookupSpec(np.uint32, np.uint8, _probe_index), search.probes)
    duplicates = chunks.ask(
        LookupSpec(np.uint64, np.int64, _find_earlier_occurrences),
        search.extensions,
        hits,
    )
    return chunks.apply(search.cut, _OUTPUT_SCHEMA, duplicates)


def _build_balanced_chunks(texts_df: DataFrame, chunk_bytes: int) -> ChunkedTable:
    """Partition rows by content hash, which is deterministic across task retries without materialising the texts.

    Duplicate rows share a hash. If they would overflow a chunk, assign row ids and materialise the rows instead.
    """
    content_hash_expr = "xxhash64(doc_id, text)"
    row_sizes_df = texts_df.selectExpr(
        f"{content_hash_expr} AS lot", f"{row_size_expr(texts_df)} AS bytes"
    )
    group_sizes_df = aggregate_by(
        row_sizes_df,
        ["lot"],
        {"size": "sum(bytes)", "repeated": "sum(bytes) - max(bytes)"},
    )
    total_bytes, max_duplicate_bytes = group_sizes_df.selectExpr(
        total("size"), "coalesce(max(repeated), 0)"
    ).first()
    if max_duplicate_bytes <= chunk_bytes:
        return ChunkedTable(texts_df, content_hash_expr, total_bytes, chunk_bytes)
    numbered_df = materialize(
        extend(texts_df, {"row": "monotonically_increasing_id()"})
    )
    return ChunkedTable(numbered_df, "xxhash64(row)", total_bytes, chunk_bytes)


def _probe_index(
    probes: np.ndarray, flags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the probes in one index partition that match a block, excluding blocks that occur only once."""
    hits, anchors = lookup_hashes(np.sort(probes[flags & _IS_BLOCK > 0]), probes)
    hits = hits[(np.bincount(anchors)[anchors] > 1) | (flags[hits] & _RECURS > 0)]
    return hits, flags[hits]


def _find_earlier_occurrences(
    fingerprints: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the extensions in one partition that also occur under a smaller document id, and the smallest such id."""
    unique_fingerprints, groups = np.unique(fingerprints, return_inverse=True)
    min_ids = np.full(len(unique_fingerprints), _MAX_DOC_ID)
    np.minimum.at(min_ids, groups, ids)
    duplicate_indices = np.flatnonzero(min_ids[groups] < ids)
    return duplicate_indices, min_ids[groups[duplicate_indices]]


@dataclass(frozen=True)
class _SubstringSearch:
    """The per-chunk processing for each step of substring deduplication."""

    min_words: int
    n_lanes: int

    @property
    def block_words(self) -> int:
        return (self.min_words + 1) // 2

    def probes(self, chunk: pa.Table) -> KeyedEntries:
        """Return the chunk's distinct rolling windows, flagging those that are blocks or occur more than once."""
        words = WordArray(chunk["text"])
        keys, counts = np.unique(
            self._probe_keys(words, words.window_starts(self.block_words)),
            return_counts=True,
        )
        n_blocks = words.counts // self.block_words
        block_starts = words.bounds[:-1].repeat(
            n_blocks
        ) + self.block_words * concat_ranges(0, n_blocks)
        flags = (counts > 1) * np.uint8(_RECURS)
        flags[keys.searchsorted(self._probe_keys(words, block_starts))] |= _IS_BLOCK
        return KeyedEntries(keys >> 32, keys.astype(np.uint32), flags)

    def extensions(self, chunk: pa.Table, hits: KeyedEntries) -> KeyedEntries:
        """Return the distinct extensions of the hits, each with its smallest doc id and, if different, its largest."""
        words = WordArray(chunk["text"])
        probe_starts = words.window_starts(self.block_words)
        starts = words.window_starts(self.min_words)
        hit_keys = np.sort(hits.lanes.astype(np.uint64) << 32 | hits.keys)
        is_hit = np.zeros(len(words.starts), dtype=bool)
        is_hit[
            probe_starts[
                lookup_hashes(hit_keys, self._probe_keys(words, probe_starts))[0]
            ]
        ] = True
        # Extending left by a whole block would only reach the previous anchor.
        cumulative_hits = lengths_to_offsets(is_hit)
        starts = starts[
            cumulative_hits[starts + self.block_words] > cumulative_hits[starts]
        ]

        fingerprints = words.fingerprints(starts, self.min_words)
        order = fingerprints.argsort()
        run_starts = find_run_offsets(fingerprints[order])[:-1]
        ids = _get_doc_ids(chunk)[offsets_to_segment_ids(words.bounds)[starts[order]]]
        unique_indices = order[run_starts]
        partitions = assign_partitions(
            self._second_fingerprints(words, starts[unique_indices]), self.n_lanes
        )
        min_max_ids = np.array(
            [np.minimum.reduceat(ids, run_starts), np.maximum.reduceat(ids, run_starts)]
        )
        min_or_max, extension_indices = np.nonzero(
            [np.ones(len(run_starts), dtype=bool), min_max_ids[1] > min_max_ids[0]]
        )
        return KeyedEntries(
            partitions[extension_indices],
            fingerprints[unique_indices[extension_indices]],
            min_max_ids[min_or_max, extension_indices],
        )

    def cut(self, chunk: pa.Table, duplicates: KeyedEntries) -> pa.Table:
        """Remove the maximal spans covered by duplicate extensions from the chunk's documents."""
        words = WordArray(chunk["text"])
        duplicates = duplicates.take(duplicates.keys.argsort())
        starts = words.window_starts(self.min_words)
        matches, key_indices = lookup_hashes(
            duplicates.keys, words.fingerprints(starts, self.min_words)
        )
        doc_indices = words.bounds.searchsorted(starts[matches], "right") - 1
        is_duplicate = duplicates.values[key_indices] < _get_doc_ids(chunk)[doc_indices]
        starts = starts[matches[is_duplicate]]
        doc_indices = doc_indices[is_duplicate]

        span_offsets = find_run_offsets(
            doc_indices, (np.diff(starts, prepend=0) > self.min_words).cumsum()
        )
        span_starts = starts[span_offsets[:-1]]
        span_ends = starts[span_offsets[1:] - 1] + self.min_words
        doc_indices = doc_indices[span_offsets[:-1]]
        removed = pa.StructArray.from_arrays(
            [span_starts - words.bounds[doc_indices], span_ends - span_starts],
            ["start", "length"],
        )
        return pa.table(
            {
                "doc_id": chunk["doc_id"],
                "text": _remove_spans(
                    chunk["text"], words, doc_indices, span_starts, span_ends
                ),
                "n_words": words.counts,
                "removed": pa.ListArray.from_arrays(
                    doc_indices.searchsorted(np.arange(len(chunk) + 1)), removed
                ),
            }
        )

    def _probe_keys(self, words: WordArray, starts: np.ndarray) -> np.ndarray:
        """Pack each window's partition id above 32 bits of its hash. Rare false positives are rejected on extension."""
        hashes = words.fingerprints(starts, self.block_words)
        return assign_partitions(hashes, self.n_lanes) << 32 | hashes & 0xFFFFFFFF

    def _second_fingerprints(self, words: WordArray, starts: np.ndarray) -> np.ndarray:
        """Compute a separate partitioning hash, so a fingerprint need only be unique among a partition's few million."""
        prefix_hashes = words.fingerprints(starts, self.block_words)
        return mix64(
            mix64(prefix_hashes)
            + words.fingerprints(
                starts + self.block_words, self.min_words - self.block_words
            )
        )


def _get_doc_ids(chunk: pa.Table) -> np.ndarray:
    return chunk["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()


def _remove_spans(
    texts: pa.ChunkedArray,
    words: WordArray,
    doc_indices: np.ndarray,
    span_starts: np.ndarray,
    span_ends: np.ndarray,
) -> pa.Array:
    """Remove the bytes from each span's first word up to the first word after the span, or to the end of the text."""
    data, offsets = unpack_column(texts)
    shift = (words.text_bounds - offsets)[doc_indices]
    cut_starts = words.starts[span_starts] - shift
    next_starts = words.starts.take(span_ends, mode="clip") - shift
    cut_ends = np.where(
        span_ends < words.bounds[doc_indices + 1], next_starts, offsets[doc_indices + 1]
    )
    segment_lengths = np.diff(
        np.column_stack([cut_starts, cut_ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = (np.arange(len(segment_lengths)) % 2 == 0).repeat(segment_lengths)
    bytes_removed_before = lengths_to_offsets(cut_ends - cut_starts)[
        doc_indices.searchsorted(np.arange(len(offsets)))
    ]
    return pack_binary_column(data[keep_mask], offsets - bytes_removed_before).view(
        pa.string()
    )
