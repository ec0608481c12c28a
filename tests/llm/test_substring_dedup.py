"""Tests for substring deduplication against a brute-force reference that indexes every n-gram."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import groupby

import pytest

from afterflight.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_words,
    generate_text,
    table,
    split_words,
)


def _brute_force_dedup(rows, length):
    ranked_docs = [
        (math.inf if doc_id is None else doc_id, doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for rank, doc_id, words in sorted(ranked_docs, key=lambda row: row[0]):
        duplicate_mask = [False] * len(words)
        for i in range(len(words) - length + 1):
            if (
                min_rank_by_ngram.setdefault(" ".join(words[i : i + length]), rank)
                < rank
            ):
                duplicate_mask[i : i + length] = [True] * length
        removed_spans = (
            list(span)
            for is_duplicate, span in groupby(
                range(len(words)), duplicate_mask.__getitem__
            )
            if is_duplicate
        )
        remaining_words = tuple(
            word
            for word, is_duplicate in zip(words, duplicate_mask)
            if not is_duplicate
        )
        yield doc_id, remaining_words, len(words), tuple(
            (span[0], len(span)) for span in removed_spans
        )


def _assert_matches_brute_force(spark, rows, length, **options):
    result_rows = remove_duplicate_substrings(
        table(spark, rows), length, **options
    ).collect()
    actual = [
        (
            row.doc_id,
            tuple(split_words(row.text)),
            row.n_words,
            tuple(map(tuple, row.removed)),
        )
        for row in result_rows
    ]
    assert Counter(actual) == Counter(_brute_force_dedup(rows, length))
    assert any(row.removed for row in result_rows)


def test_deduplicates_excerpts_of_frequent_passage_at_any_offset(spark):
    rng = random.Random(4)
    passage = generate_words("popular", 130)
    rows = list(EDGE_CASE_ROWS)
    for doc_id in range(150):
        start = rng.randrange(80)
        excerpt = rng.choice(" \n\t").join(
            passage[start : start + rng.choice([25, 49, 50, 51, 74, 130])]
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, doc_id % 30)} {excerpt} {generate_text(-doc_id, doc_id % 7)}",
            )
        )
    rows += [
        (200, generate_text("own", 60) + " " + generate_text("own", 60)),
        (201, "la " * 70),
        (202, "la " * 49),
        (203, "la " * 200),
    ]
    _assert_matches_brute_force(spark, rows, 50, chunk_bytes=80_000)


@pytest.mark.parametrize("length", [1, 2, 7, 8])
def test_deduplicates_texts_with_small_vocabulary(spark, length):
    rng = random.Random(length)
    rows = [
        (
            rng.randrange(70),
            " ".join(rng.choices(["a", "é", "cc"], k=rng.randrange(40))),
        )
        for _ in range(80)
    ]
    _assert_matches_brute_force(spark, rows, length)


def test_heavily_duplicated_row_does_not_skew_partitions(spark):
    passage = generate_text("shared", 60)
    rows = [
        (1, passage),
        *[(2, f"{generate_text('own', 20)} {passage}")] * 400,
        *[(None, None)] * 50,
        (3, generate_text("own", 70)),
    ]
    _assert_matches_brute_force(spark, rows, 50, chunk_bytes=30_000)
    partition_ids = (
        remove_duplicate_substrings(table(spark, rows), chunk_bytes=30_000)
        .selectExpr("spark_partition_id()")
        .collect()
    )
    assert max(Counter(partition_ids).values()) < len(rows) / 4


def test_preserves_text_around_removed_spans(spark):
    rows = enumerate(
        [
            "één two three",
            " keep\t\nme één  two\nthree  and\n\nme ",
            "só één two three\n",
            None,
        ],
        1,
    )
    actual = {
        row.doc_id: row.text
        for row in remove_duplicate_substrings(table(spark, rows), 3).collect()
    }
    assert actual == {1: "één two three", 2: " keep\t\nme and\n\nme ", 3: "só ", 4: ""}
