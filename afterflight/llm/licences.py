"""Licence detection using the Dice coefficient of word bigrams.

A licence is only a small part of a document, so templates are compared with passages. The coefficient is twice the
size of the multiset intersection of their bigrams, divided by their total bigram count. To reach a threshold ``t``, a
passage must have between ``t / (2 - t)`` and ``(2 - t) / t`` times as many bigrams as the template, and the overlap
must be at least the lower bound. This length filter prunes nearly all templates for a document, and most passages for
the remaining templates, with no false negatives. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from afterflight.llm.arrays import WordArray, lookup_hashes, slice_batches
from afterflight.llm.corpus import select_id_and_text
from afterflight.llm.licence_templates import TEMPLATES, LicenceTemplate
from afterflight.plans.shipping import ship_package

DICE_THRESHOLD = 0.85

_MATCHES_SCHEMA = "doc_id bigint, matches array<struct<licence string, dice double, start bigint, length bigint>>"
_MATCH_TYPE = pa.struct(
    {
        "licence": pa.string(),
        "dice": pa.float64(),
        "start": pa.int64(),
        "length": pa.int64(),
    }
)
# Maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)],
    dtype=np.uint8,
)


class LicenceMatch(NamedTuple):
    """A passage matching a licence, with its 0-based word offset in the normalized text and its length in words."""

    licence: str
    dice: float
    start: int
    length: int


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    threshold: float = DICE_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, the best ``licence``, its ``dice`` score and all ``matches`` (best first) for each row.

    Matching ignores case, punctuation, comment markers, line breaks and the licence/license spelling. Each licence is
    listed once with its best passage, and each passage is assigned to its best-matching template. Ties are broken by
    longest passage, then earliest start, then licence name. Texts without a match, including null and empty texts,
    get null ``licence`` and ``dice`` and empty ``matches``. Each row is scanned independently and in full, so duplicate
    rows and null ids get no special handling. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold lies above 0 and at most at 1")
    ship_package(docs.sparkSession)
    scanned = select_id_and_text(docs).mapInArrow(
        _LicenceScanner(templates, threshold).scan, _MATCHES_SCHEMA
    )
    return scanned.selectExpr(
        "doc_id",
        "get(matches, 0).licence AS licence",
        "get(matches, 0).dice AS dice",
        "matches",
    )


def _hash_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word bigram hashes of the normalized texts and each text's offsets into that array."""
    lowered = pc.replace_substring(pc.utf8_lower(texts), "licenc", "licens")
    words = WordArray(
        pc.replace_substring_regex(lowered, r"[^\x00-\x7F\pL\pM\pN]", " "),
        _NORMALIZATION_TABLE,
    )
    starts = words.window_starts(2)
    return words.fingerprints(starts, 2), starts.searchsorted(words.bounds)


class _LicenceScanner:
    """Matches texts against licence templates using a bigram-by-template count matrix."""

    def __init__(self, templates: Sequence[LicenceTemplate], threshold: float) -> None:
        bigrams, offsets = _hash_bigrams(
            pa.array([template.text for template in templates], pa.string())
        )
        self.licences = [template.licence for template in templates]
        self.sizes = np.diff(offsets)
        if not templates or not self.sizes.all():
            raise ValueError(
                "There is at least one template, and each has two words or more"
            )
        self.known, term_ids = np.unique(bigrams, return_inverse=True)
        self.counts = np.zeros((len(self.known), len(templates)), dtype=np.uint16)
        np.add.at(
            self.counts, (term_ids, np.arange(len(templates)).repeat(self.sizes)), 1
        )
        self.threshold = threshold
        self.shortest = np.ceil(self.sizes * threshold / (2 - threshold) - 1e-9).astype(
            int
        )
        self.longest = np.floor(self.sizes * (2 - threshold) / threshold + 1e-9).astype(
            int
        )

    def scan(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            bigrams, offsets = _hash_bigrams(batch["text"])
            positions, term_ids = lookup_hashes(self.known, bigrams)
            spans = zip(offsets, pairwise(positions.searchsorted(offsets)))
            matches = [
                (
                    self._matches(positions[lo:hi] - offset, term_ids[lo:hi])
                    if lo < hi
                    else []
                )
                for offset, (lo, hi) in spans
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "matches": pa.array(matches, pa.list_(_MATCH_TYPE)),
                }
            )

    def _matches(
        self, positions: np.ndarray, term_ids: np.ndarray
    ) -> list[LicenceMatch]:
        """Return a text's best non-overlapping match per licence, given the positions and ids of its known bigrams."""
        unique_ids, counts = np.unique(term_ids, return_counts=True)
        overlap = np.minimum(self.counts[unique_ids], counts[:, None]).sum(axis=0)
        candidates = np.flatnonzero(overlap >= self.shortest)
        matches = [
            match
            for template_idx in candidates
            for match in self._passages(template_idx, positions, term_ids)
        ]
        covered = np.zeros(positions[-1] + 2, dtype=bool)
        best_by_licence = {}
        for match in sorted(
            matches,
            key=lambda match: (-match.dice, -match.length, match.start, match.licence),
        ):
            span_covered = covered[match.start : match.start + match.length]
            if not span_covered.any():
                span_covered[:] = True
                best_by_licence.setdefault(match.licence, match)
        return list(best_by_licence.values())

    def _passages(
        self, template_idx: int, positions: np.ndarray, term_ids: np.ndarray
    ) -> Iterator[LicenceMatch]:
        """Yield the best passage starting at each template bigram in the text, if it meets the threshold."""
        max_counts = self.counts[term_ids, template_idx]
        positions = positions[max_counts > 0]
        term_ids = term_ids[max_counts > 0]
        max_counts = max_counts[max_counts > 0]
        # Clip counts: a bigram that appears k times in the template adds no overlap to a passage that also contains
        # its k-th previous occurrence.
        order = term_ids.argsort(kind="stable")
        lag_idx = np.arange(len(order)) - max_counts[order]
        lagged = order[lag_idx.clip(0)]
        kth_previous = np.empty_like(order)
        kth_previous[order] = np.where(
            (lag_idx >= 0) & (term_ids[lagged] == term_ids[order]), lagged, -1
        )

        ends = positions.searchsorted(positions + self.longest[template_idx])
        for start in np.flatnonzero(
            ends - np.arange(len(positions)) >= self.shortest[template_idx]
        ):
            sizes = positions[start : ends[start]] - positions[start] + 1
            dice = (
                2
                * (kth_previous[start : ends[start]] < start).cumsum()
                / (sizes + self.sizes[template_idx])
            )
            best = dice.argmax()
            if dice[best] >= self.threshold:
                yield LicenceMatch(
                    self.licences[template_idx],
                    float(dice[best]),
                    int(positions[start]),
                    int(sizes[best]) + 1,
                )
