"""Tests for source mixing against a reference implementation that sorts each source in memory."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from afterflight.llm.corpus import WORD_COUNT_EXPR, uniform
from afterflight.llm.mixing import (
    apply_mixture_plan,
    plan_mixture,
    allocate_source_targets,
)
from afterflight.llm.queries import cycled_weights
from tests.llm.support import EDGE_CASE_ROWS, table
from tests.support import collect_tuples

SCHEMA = "doc_id bigint, text string, source string"


def test_targets_are_capped_and_excess_is_redistributed():
    sizes = {"a": 10, "b": 40, "c": 950, "d": 0, None: 7}
    weights = {"a": 5, "b": 1, "c": 4, "d": 2}
    assert allocate_source_targets(sizes, weights, 1000, 3) == {
        "a": 30,
        "b": 120,
        "c": 850,
        "d": 0,
        None: 0,
    }
    assert allocate_source_targets(sizes, weights, 10_000, 1) == {
        "a": 10,
        "b": 40,
        "c": 950,
        "d": 0,
        None: 0,
    }


def _expected_copy_counts(docs, target):
    full_epochs, remainder = divmod(target, sum(size for _, size, _ in docs))
    importance = {size: 2 ** (round(8 * math.log2(size)) / 8) for _, size, _ in docs}
    low, high = 0.0, 1.0
    for _ in range(80):
        scale = (low + high) / 2
        too_low = (
            sum(min(1, scale * importance[size]) * size for _, size, _ in docs)
            < remainder
        )
        low, high = (scale, high) if too_low else (low, scale)

    def pareto_rank(doc):
        inclusion_prob = min(1, scale * importance[doc[1]])
        return doc[2] / (1 - doc[2]) * (1 - inclusion_prob) / inclusion_prob

    cumulative_size = 0
    for doc_id, size, _ in sorted(docs, key=pareto_rank):
        yield doc_id, full_epochs + (cumulative_size + size / 2 <= remainder)
        cumulative_size += size


def test_sample_matches_reference_pareto_sampling(spark):
    rng = random.Random(6)
    sources = ["hot"] * 12 + ["B", "a", "a", "é", "é", "é", "😀", "\uffff", None, None]
    rows = [
        (i, "w " * (1 + int(rng.lognormvariate(3, 1.2))), rng.choice(sources))
        for i in range(1500)
    ]
    docs = table(spark, rows, SCHEMA)
    plan_rows = plan_mixture(docs.repartition(5), cycled_weights).collect()
    random_draws = collect_tuples(
        docs.selectExpr(
            "source", "doc_id", WORD_COUNT_EXPR, uniform("doc_id", WORD_COUNT_EXPR, "0")
        )
    )
    sizes = {
        source: sum(row[2] for row in random_draws if row[0] == source)
        for source in set(sources)
    }
    weights = {"B": 5, "a": 2, "hot": 1, "é": 5, "\uffff": 2, "😀": 1, None: 5}
    for source, target in allocate_source_targets(
        sizes, weights, sum(sizes.values()), 3
    ).items():
        source_rows = [row for row in plan_rows if row.document.source == source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        expected = _expected_copy_counts(
            [row[1:] for row in random_draws if row[0] == source], target
        )
        assert {row.document.doc_id: row.copies for row in source_rows} == dict(
            expected
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    assert max(row.copies for row in plan_rows) == 3


def test_sampling_rates_scale_with_importance(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'one' AS source", "array(1, 2, 90)[id % 3] AS worth"
    )
    plan = plan_mixture(
        docs, {"one": 1}, budget_share=1.6 / 3, size="1", importance="worth"
    )
    rates = dict(collect_tuples(plan.groupBy("document.worth").avg("copies")))
    assert rates == pytest.approx({1: 0.2, 2: 0.4, 90: 1.0}, abs=0.015) and sum(
        rates.values()
    ) == pytest.approx(1.6)


def test_edge_case_rows_are_replicated_unchanged_according_to_plan(spark):
    rows = [
        (*row, [None, "", "a"][i // 2 % 3]) for i, row in enumerate(EDGE_CASE_ROWS)
    ] + [(1, None, "wordless")]
    docs = table(spark, rows, SCHEMA)
    plan = plan_mixture(docs, cycled_weights)
    plan_rows = plan.collect()
    mixed = apply_mixture_plan(plan)
    assert len(plan_rows) == len(rows) and all(
        0 <= row.copies <= 3 for row in plan_rows
    )
    assert {row.copies for row in plan_rows if row.document.source == "wordless"} == {0}
    assert len({row.copies for row in plan_rows if row.document[:3] == rows[8]}) == 1
    assert mixed.columns == docs.columns
    assert Counter(collect_tuples(mixed)) == Counter(
        tuple(row.document) for row in plan_rows for _ in range(row.copies)
    )
