"""Tests for licence detection against a brute-force Dice coefficient over all passages."""

from __future__ import annotations

import random
import textwrap
from collections import Counter
from itertools import combinations, pairwise

import pytest

from afterflight.llm.licence_templates import TEMPLATES, LicenceTemplate
from afterflight.llm.licences import scan_licences
from tests.llm.support import EDGE_CASE_ROWS, generate_text, table


def _collect_licence_scan(spark, texts, *options):
    return sorted(scan_licences(table(spark, enumerate(texts)), *options).collect())


def test_detects_every_template_in_a_comment_within_a_long_document(spark):
    comments = [
        textwrap.indent(textwrap.fill(template.text.upper(), 30), " * ")
        for template in TEMPLATES
    ]
    results = _collect_licence_scan(
        spark,
        [
            f"{generate_text(1, 3000)}\n{comment}\n{generate_text(2, 50)}"
            for comment in comments
        ],
    )
    assert [[match[:3] for match in row.matches] for row in results] == [
        [(t.licence, 1.0, 3000)] for t in TEMPLATES
    ]


def test_handles_edited_adjacent_and_missing_notices(spark):
    results = _collect_licence_scan(
        spark,
        [
            TEMPLATES[0]
            .text.replace("the authors or copyright\nholders", "Example Ltd")
            .replace('"', "“"),
            "©\u00a02031. All\u00a0rights reserved. Licenced under the Apache Licence, Version 2.0. All rights reserved.",
            "This work is licensed under the GNU General Public License, version 3.",
            "Licensed under CC BY-NC 4.0.",
            "The general public has reserved all its rights under the licence.",
        ],
    )
    assert [[match.licence for match in row.matches] for row in results] == [
        ["MIT"],
        ["Apache-2.0", "LicenseRef-All-Rights-Reserved"],
        ["GPL-3.0"],
        ["CC-BY-NC-4.0"],
        [],
    ]
    assert 0.95 < results[0].dice < 1


def _max_dice_score(text, template):
    bigrams = list(pairwise(text.split()))
    template_counts = Counter(pairwise(template.split()))
    passage_counts = (
        Counter(bigrams[start:end])
        for start, end in combinations(range(len(bigrams) + 1), 2)
    )
    return max(
        (
            2
            * (counts & template_counts).total()
            / (counts.total() + template_counts.total())
            for counts in passage_counts
        ),
        default=0,
    )


@pytest.mark.parametrize("threshold", [0.5, 0.75])
def test_length_pruning_has_no_false_negatives(spark, threshold):
    rng = random.Random(8)
    template = "a b a b c a a d b c"
    texts = [" ".join(rng.choices("aabbcd", k=rng.randrange(35))) for _ in range(200)]
    expected = [
        dice if dice >= threshold else None
        for dice in (_max_dice_score(text, template) for text in texts)
    ]
    assert [
        row.dice
        for row in _collect_licence_scan(
            spark, texts, [LicenceTemplate("T", template)], threshold
        )
    ] == pytest.approx(expected)
    assert any(expected) and not all(expected)


def test_edge_case_rows_have_no_licence_matches(spark):
    results = scan_licences(table(spark, EDGE_CASE_ROWS)).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(row[1:] == (None, None, []) for row in results)
