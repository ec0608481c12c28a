"""Tests for Shapley values, permutation importance and what-if scenarios against brute-force references."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest
from afterflight.queries import stored_models
from afterflight.schema import MODEL_INPUTS
from tests.support import (
    assert_same_rows,
    collect_tuples,
    query_as_rows,
    load_complete_lines,
)


@pytest.fixture(scope="module")
def value_of(odd_dir):
    """Return the Shapley value function: the stored ensemble's expected prediction given a subset of features."""
    trees = [
        nodes for (nodes,) in query_as_rows(odd_dir, "SELECT nodes FROM model_trees")
    ]

    def evaluate_subtree(nodes, node, lines, known_features):
        if node["feature"] is None:
            return np.full(len(lines), node["leaf_value"])
        left = nodes[node["left_node"]]
        right = nodes[node["right_node"]]
        goes_left = lines[node["feature"]].to_numpy() <= node["threshold"]
        left_weight = (
            goes_left
            if node["feature"] in known_features
            else left["cover"] / node["cover"]
        )
        return left_weight * evaluate_subtree(nodes, left, lines, known_features) + (
            1 - left_weight
        ) * evaluate_subtree(nodes, right, lines, known_features)

    return lambda lines, known_features=MODEL_INPUTS: sum(
        evaluate_subtree(nodes, nodes[0], lines, known_features) for nodes in trees
    )


def _brute_force_shapley(value_fn, lines):
    subsets = [
        frozenset(subset)
        for size in range(7)
        for subset in combinations(MODEL_INPUTS, size)
    ]
    values = {subset: value_fn(lines, subset) for subset in subsets}
    return {
        name: sum(
            (values[s | {name}] - values[s]) / 6 / math.comb(5, len(s))
            for s in subsets
            if name not in s
        )
        for name in MODEL_INPUTS
    }


def test_tree_shapley_values_match_brute_force(spark, odd_dir, value_of):
    lines = load_complete_lines(odd_dir, *MODEL_INPUTS)
    expected = zip(
        lines.row_id,
        value_of(lines, ()),
        *_brute_force_shapley(value_of, lines).values(),
        value_of(lines),
    )
    assert_same_rows(
        collect_tuples(stored_models.tree_shapley_values(spark, odd_dir)), expected
    )


def test_tree_waterfall_accumulates_from_base_value_to_prediction(
    spark, odd_dir, value_of
):
    lines = load_complete_lines(odd_dir, *MODEL_INPUTS)
    expected = []
    contributions = np.transpose(list(_brute_force_shapley(value_of, lines).values()))
    for line, base_value, values in zip(
        lines.itertuples(), value_of(lines, ()), contributions
    ):
        steps = sorted(
            zip(MODEL_INPUTS, values),
            key=lambda step: (-round(abs(step[1]), 9), step[0]),
        )
        running_totals = base_value + np.cumsum([value for _, value in steps])
        for step_number, ((name, value), total) in enumerate(
            zip(steps, running_totals), start=1
        ):
            expected.append(
                (
                    line.row_id,
                    name,
                    float(getattr(line, name)),
                    value,
                    base_value,
                    step_number,
                    total,
                )
            )
    assert_same_rows(
        collect_tuples(stored_models.tree_shapley_waterfall(spark, odd_dir)), expected
    )


def test_shapley_importance_ranks_mean_absolute_values(spark, odd_dir, value_of):
    lines = load_complete_lines(odd_dir, *MODEL_INPUTS)
    weights = dict(query_as_rows(odd_dir, "SELECT * FROM model_weights"))
    linear_shapley = {
        name: weights[name] * (lines[name] - lines[name].mean())
        for name in MODEL_INPUTS
    }
    expected = []
    for model, values in (
        ("linear", linear_shapley),
        ("trees", _brute_force_shapley(value_of, lines)),
    ):
        ranking = sorted(
            (-np.abs(column).mean(), name) for name, column in values.items()
        )
        expected += [
            (model, name, -neg_importance, rank)
            for rank, (neg_importance, name) in enumerate(ranking, start=1)
        ]
    assert_same_rows(
        collect_tuples(stored_models.shapley_feature_importance(spark, odd_dir)),
        expected,
    )


def test_permuted_rmse_approximates_all_pairs_rmse(spark, odd_dir, value_of):
    lines = load_complete_lines(odd_dir, *MODEL_INPUTS, "conversions")
    repeated_lines = lines[[*MODEL_INPUTS, "conversions"]].loc[
        lines.index.repeat(len(lines))
    ]
    actual = stored_models.permutation_importance(spark, odd_dir).collect()
    assert {row.feature for row in actual} == set(MODEL_INPUTS)
    for row in actual:
        permuted_lines = repeated_lines.assign(
            **{row.feature: np.tile(lines[row.feature], len(lines))}
        )
        expected = np.sqrt(
            np.mean((value_of(permuted_lines) - permuted_lines.conversions) ** 2)
        )
        assert row.baseline_rmse == pytest.approx(
            np.sqrt(np.mean((value_of(lines) - lines.conversions) ** 2))
        )
        assert row.permuted_rmse == pytest.approx(
            expected, rel=1 / math.sqrt(row.n_rows)
        )
        assert row.importance == (
            0 if row.feature == "reach" else row.permuted_rmse - row.baseline_rmse
        )


def test_explanations_handle_empty_tables(spark, empty_dir):
    assert stored_models.tree_shapley_values(spark, empty_dir).isEmpty()
    assert stored_models.permutation_importance(spark, empty_dir).isEmpty()
    assert {
        row.importance
        for row in stored_models.shapley_feature_importance(spark, empty_dir).collect()
    } == {None}
    assert collect_tuples(stored_models.what_if_scenario_scoring(spark, empty_dir)) == [
        ("Baseline", True, "Current Performance", 0, 0.0, None)
    ]
