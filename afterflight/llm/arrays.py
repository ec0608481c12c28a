"""Vectorised NumPy and Arrow helpers for processing batches of text without looping over words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd constant with well-mixed bits: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
# Small enough that the arrays derived from a slice of text fit in the CPU cache.
SLICE_BYTES = 512 * 1024


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def lookup_hashes(
    sorted_hashes: np.ndarray, probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the probes found in ``sorted_hashes`` and their positions in it.

    A bitmap of the low bits filters out most misses before the binary search.
    """
    low_bits_mask = (1 << (16 * len(sorted_hashes)).bit_length()) - 1
    bitmap = np.zeros(low_bits_mask + 1, dtype=bool)
    bitmap[sorted_hashes & low_bits_mask] = True
    candidates = np.flatnonzero(bitmap[probes & low_bits_mask])
    positions = sorted_hashes.searchsorted(probes[candidates])
    is_match = sorted_hashes.take(positions, mode="clip") == probes[candidates]
    return candidates[is_match], positions[is_match]


def unpack_column(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a string or binary column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat values and row offsets."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of data in ``column``. Rows are never split."""
    for batch in batches:
        # A fixed per-row overhead also limits the number of empty rows in a slice.
        lengths = pc.binary_length(batch[column]).to_numpy() + 256
        for start, end in pairwise(
            find_run_offsets(lengths_to_offsets(lengths)[:-1] // target_bytes)
        ):
            yield batch[start:end]


class WordArray:
    """A flat array of the whitespace-delimited words in a batch of texts. Text ``i`` starts at word ``bounds[i]``."""

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, byte_map: np.ndarray | None = None
    ) -> None:
        """Tokenise ``texts``, first translating each byte through the ``byte_map`` lookup table if one is given."""
        # Pad each text with eight spaces to terminate its last word and allow 8-byte reads of any word.
        data, self.text_bounds = unpack_column(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " " * 8)
        )
        self._data = data = data if byte_map is None else byte_map.take(data)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        self.starts, self.ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        self.bounds = self.starts.searchsorted(self.text_bounds)
        self.counts = np.diff(self.bounds)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def fingerprints(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of each word sequence. It depends only on the words and their order."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[start_indices + lengths] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        terms = self._hashes() * np.full(len(self.starts), GOLDEN_GAMMA).cumprod()
        return (
            np.cumulative_sum(terms, include_initial=True),
            np.full(len(terms) + 1, _GOLDEN_GAMMA_INVERSE).cumprod(),
        )

    def _hashes(self) -> np.ndarray:
        lengths = self.ends - self.starts
        hashes = (
            self._octet_hashes(self.starts, lengths)
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_word_ids = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_word_ids] - 1) // 8
        word_ids = long_word_ids.repeat(n_tail_blocks)
        byte_offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_hashes = mix64(
            self._octet_hashes(
                self.starts[word_ids] + byte_offsets, lengths[word_ids] - byte_offsets
            )
            + byte_offsets.view(np.uint64)
        )
        np.add.at(hashes, word_ids, tail_hashes)
        return hashes

    def _octet_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        blocks = np.ndarray(
            max(len(self._data) - 7, 0), "<u8", self._data, strides=(1,)
        )
        return mix64(blocks[starts] << (8 * np.maximum(8 - lengths, 0)).view(np.uint64))
