"""Tests for exact deduplication against a dictionary-based reference implementation."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from afterflight.llm import exact_dedup
from afterflight.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from afterflight.plans import joins
from tests.llm.support import EDGE_CASE_ROWS, table
from tests.support import collect_tuples

ROWS = [
    *EDGE_CASE_ROWS,
    *((i, "one hot text" if i % 3 == 0 else f"Text {i % 40}") for i in range(300)),
    *enumerate(["text 1", "TEXT 1", "text  1", "Été", "été", "ÉTé"], 400),
]


def _group_ids_by_text(fold_case):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[
            (
                re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
                if fold_case
                else text or ""
            )
        ].append(doc_id)
    return groups


def _expected_duplicates(fold_case, select_id):
    for text, ids in _group_ids_by_text(fold_case).items():
        canonical_id = select_id((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (i, canonical_id, len(ids), position == ids.index(canonical_id), digest)
            for position, i in enumerate(ids)
        )


@pytest.mark.parametrize(("n_runs", "rounds_per_shuffle"), [(1, 4), (11, 1), (19, 4)])
def test_duplicate_groups_are_independent_of_merge_tree_shape(
    spark, n_runs, rounds_per_shuffle
):
    result = find_exact_duplicates(
        table(spark, ROWS).repartition(n_runs), True, "largest", rounds_per_shuffle
    )
    assert Counter(collect_tuples(result.drop("text_hash"))) == Counter(
        _expected_duplicates(True, max)
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "DIGEST", "xxhash64(text) % 2")
    assert Counter(
        collect_tuples(find_exact_duplicates(table(spark, ROWS)).drop("text_hash"))
    ) == Counter(_expected_duplicates(False, min))


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_keeps_one_row_per_text_with_all_columns(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    docs = table(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [
        (min((i for i in ids if i is not None), default=None), text)
        for text, ids in _group_ids_by_text(False).items()
    ]
    assert Counter(
        (row[0], row[1] or "") for row in collect_tuples(deduplicated)
    ) == Counter(expected)
