"""Test the distributed operators against simple single-task reference implementations."""

from __future__ import annotations

import random
import weakref
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from afterflight.plans import joins, nearest, ordering, passes, quantiles
from afterflight.plans.moments import compute_moments_by_group, compute_pairwise_moments
from afterflight.plans.staging import (
    collect_at_most,
    get_checkpoint_dir,
    create_local_df,
)
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame: half the rows share a key, a third share a value, and both columns have nulls."""
    rng = random.Random(3)
    keys = [
        rng.choice(["hot", "hot", "hot", "a", f"k{i % 40}", None]) for i in range(3000)
    ]
    rows = [
        (2**62 + i, key, rng.choice([7.5, rng.gauss(0, 9), None]))
        for i, key in enumerate(keys)
    ]
    return create_local_df(spark, rows, "id bigint, key string, x double")


def test_global_position_follows_sort_order(skewed):
    numbered_df, total = ordering.add_global_position(skewed, [F.desc("x"), "id"])
    assert total == 3000
    assert_same_rows(
        collect_tuples(numbered_df),
        collect_tuples(
            skewed.selectExpr("*", "row_number() OVER (ORDER BY x DESC, id) - 1")
        ),
    )


def test_ranks_restart_in_each_group(skewed):
    actual = ordering.ranked(skewed, ["key"], ["x", "id"]).select(
        "id", "sort_rank", "n_rows"
    )
    expected_exprs = [
        "id",
        "row_number() OVER (PARTITION BY key ORDER BY x, id)",
        "count(*) OVER (PARTITION BY key)",
    ]
    assert_same_rows(
        collect_tuples(actual), collect_tuples(skewed.selectExpr(*expected_exprs))
    )


@pytest.mark.parametrize("stretch", [1, 9, 50])
def test_lookback_across_chunks_matches_native_window(skewed, monkeypatch, stretch):
    def build_window_exprs(window):
        return {
            "before": f"lag(x, 9) OVER ({window})",
            "recent": f"sum(x) OVER ({window} ROWS 9 PRECEDING)",
        }

    monkeypatch.setattr(ordering, "STRETCH_ROWS", stretch)
    actual = ordering.add_lookback_columns(
        ordering.add_global_position(skewed, ["key", "id"])[0],
        build_window_exprs(ordering.SERIES_WINDOW),
        9,
        ["key"],
    )
    expected = skewed.selectExpr(
        "*", *build_window_exprs("PARTITION BY key ORDER BY id").values()
    )
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


def test_top_n_per_key_applies_partial_limit_before_shuffle(skewed):
    plan = (
        ordering.top_n_per_key(skewed, ["key"], "id", 10)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Partial" in plan[plan.index("Exchange") :]


@pytest.mark.parametrize("share", [0, 0.3, 0.5, 0.75, 1])
def test_quantiles_are_exact_after_multiple_refinement_passes(
    skewed, monkeypatch, share
):
    monkeypatch.setattr(quantiles, "COUNTED_VALUES", 20)
    actual = quantiles.compute_quantiles(
        skewed.selectExpr("x", "double(NULL) AS nothing"), ["x", "nothing"], share
    )
    assert actual == {
        "x": pytest.approx(skewed.toPandas().x.quantile(share), rel=1e-14),
        "nothing": None,
    }


def test_values_at_ranks_preserve_bigint_precision(skewed):
    actual = quantiles.get_values_at_ranks(
        skewed, {"id": lambda count: [0, 1, 1500, count - 1]}
    )
    assert actual == {"id": (3000, [2**62, 2**62 + 1, 2**62 + 1500, 2**62 + 2999])}


def test_group_quantiles(skewed):
    expected = skewed.where("x IS NOT NULL").groupBy("key").agg(F.percentile("x", 0.75))
    assert_same_rows(
        collect_tuples(
            quantiles.compute_group_quantiles(skewed, ["key"], "x", 0.75, "id")
        ),
        collect_tuples(expected),
    )


@pytest.mark.parametrize("limit", [joins.BROADCAST_BYTES, 0])
def test_lookup_join_matches_with_and_without_broadcast(skewed, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(joins, "HOT_SHARE", 0.1)
    actual = joins.join_lookup(
        skewed, skewed.where("NOT key <=> 'a'").groupBy("key").count(), ["key"]
    )
    expected = skewed.selectExpr(
        "*", "IF(key = 'a', NULL, count(*) OVER (PARTITION BY key))"
    )
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))
    assert (
        "SortMergeJoin" in actual._jdf.queryExecution().executedPlan().toString()
    ) == (limit == 0)


def test_moments_are_stable_with_large_offset_and_exact_for_constants(spark):
    values = np.column_stack(
        [
            1e9 + np.random.default_rng(0).normal(size=900),
            np.full(900, 0.1),
            np.arange(900) % 3,
        ]
    )
    df = create_local_df(
        spark, values.tolist(), "a double, b double, part double"
    ).repartition(5)
    group_moments = compute_moments_by_group(df, ["a", "b"], "part")
    total = group_moments[0] + group_moments[1] + group_moments[2]
    assert (group_moments[1].count, total.scatter[1, 1], total.mean[1]) == (300, 0, 0.1)
    assert total.scatter[0, 0] == pytest.approx(900 * values[:, 0].var(), rel=1e-6)


def test_correlation_uses_pairwise_complete_rows(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(rng.normal(size=(400, 3)), columns=list("abc")).mask(
        rng.random((400, 3)) < 0.3
    )
    pdf["d"] = pdf.a.where(pdf.c.isna(), 0.3)
    actual = compute_pairwise_moments(
        spark.createDataFrame(pdf).repartition(4), list("abcd")
    )
    assert np.isnan(actual.correlation[2, 3])
    np.testing.assert_allclose(actual.correlation, pdf.corr().to_numpy(), atol=1e-12)


@pytest.mark.parametrize(
    ("metric", "n_known"), [("euclidean", 1500), ("manhattan", 1500), ("euclidean", 3)]
)
def test_nearest_neighbors_match_brute_force_search(
    spark, monkeypatch, metric, n_known
):
    monkeypatch.setattr(nearest, "MIN_CELL_POINTS", 10)
    monkeypatch.setattr(nearest, "MAX_CELL_POINTS", 90)
    rng = np.random.default_rng(2)
    reference_points = np.floor(rng.exponential(4, (n_known, 3))) * (
        rng.random((n_known, 1)) < 0.7
    )
    query_points = np.vstack(
        [reference_points[:50], rng.random((300, 3)), rng.normal(0, 40, (50, 3))]
    )
    actual = nearest.nearest_neighbors(
        create_local_df(spark, zip(query_points.tolist()), "point array<double>"),
        create_local_df(
            spark,
            enumerate(reference_points.tolist()),
            "id bigint, point array<double>",
        ).selectExpr("*", "0D AS value"),
        k=5,
        metric=metric,
    )
    distances = np.linalg.norm(
        query_points[:, None] - reference_points,
        ord=2 if metric == "euclidean" else 1,
        axis=2,
    )
    expected = dict(
        zip(
            map(tuple, query_points.tolist()),
            distances.argsort(kind="stable")[:, :5].tolist(),
        )
    )
    assert {
        tuple(point): ids
        for point, ids in collect_tuples(actual.select("point", "neighbors.id"))
    } == expected


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_uses_configured_checkpoint_dir(spark):
    assert get_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_at_most(spark.range(4), 3, "things")


class _RowCountAggregator(passes.Learner):
    sums_bytes = 8

    def measure(self, block, carried, memo):
        return len(block.target)

    def advance(self, total):
        return [total]


def test_task_keeps_bounded_number_of_blocks_in_memory():
    block_refs, live_counts = [], []

    def generate_blocks():
        for _ in range(30):
            block = passes.Block(*np.zeros((3, 100_000)), np.zeros((7, 100_000)))
            block_refs.append(weakref.ref(block))
            live_counts.append(sum(ref() is not None for ref in block_refs))
            yield block, {}

    sums = passes._compute_partial_sums(
        passes._PartitionLayout(1, 1),
        {0: passes._SerializedLearner.of(_RowCountAggregator())},
        0,
        generate_blocks(),
    )
    assert sum(count for _, count in sums) == 3_000_000 and max(live_counts) <= 6


@pytest.mark.parametrize("metric", nearest.METRICS)
def test_exact_kd_tree_visits_fewer_leaves_with_same_results(metric):
    rng = np.random.default_rng(3)
    reference_points, query_points = np.split(
        np.rint(rng.lognormal(5, 1, (5500, 1)) * rng.lognormal(0, 0.3, (5500, 4))),
        [5000],
    )
    base_tree, exact_tree = (
        tree_cls(reference_points, nearest._SearchParams(15, metric, 1.0))
        for tree_cls in (nearest._KDTree, nearest._ExactKDTree)
    )
    base_visits, exact_visits = (
        len(index.within(query_points, index.radius(query_points))[0])
        for index in (base_tree, exact_tree)
    )
    assert exact_visits < base_visits / 2
    np.testing.assert_equal(
        *(
            nearest._search_index(index, query_points, np.full(500, np.inf))
            for index in (base_tree, exact_tree)
        )
    )
