"""Test tree ensembles against exact greedy search, across partition layouts, and on holdout rows."""

from __future__ import annotations

import pickle
from dataclasses import replace
from itertools import product
from unittest.mock import Mock

import numpy as np
import pytest

from afterflight.functions.sql import extend
from afterflight.models import boosting, growth, trees
from afterflight.models.adaptive import AdaBoost
from afterflight.models.boosting import GradientBoosting
from afterflight.models.data import TrainingGroup, TrainingTable
from afterflight.models.forests import Forest
from afterflight.models.growth import Histogram, TreeSample, TreeBuilder, TreeLimits
from afterflight.models.kernels import KernelSupportVector
from afterflight.models.neighbors import KNeighbors
from afterflight.models.registry import ESTIMATORS, expand_param_grid, get_estimator
from afterflight.models.stored import load_model, save_model
from afterflight.models.training import fit, fit_and_validate
from afterflight.plans import passes
from afterflight.sources.synthetic import generate_sample_campaigns
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def group():
    """Return a training group with low-cardinality features, so every threshold is a split candidate."""
    rng = np.random.default_rng(5)
    x = rng.integers(0, 40, (3, 600)).astype(float)
    y = np.sin(x[0] / 6) * 10 + x[1] * (x[0] > 20) + rng.normal(size=600)
    row_seeds = rng.integers(2**63, size=600).astype(np.uint64)
    return TrainingGroup(passes.Block(row_seeds, np.arange(600) % 30, y, x), "abc")


@pytest.fixture(scope="module")
def table(spark):
    return TrainingTable.divided(
        generate_sample_campaigns(spark, 400),
        ("clicks", "engagements", "cost"),
        "conversions",
    )


def _copy_without_cache(table):
    """Return a table with the same rows and splits but no cached results."""
    return TrainingTable(table.rows, table.features, table.target, table.rules)


def _get_training_data(group):
    is_train = group.block.within(group.holdout.train)
    return group.block.features[:, is_train], group.block.target[is_train]


def _fit_exact_greedy_tree(x, y, weights, depth, gains):
    """Return the fitted values of an exact greedy tree, accumulating per-feature gain into `gains` in place."""
    fitted = np.full(len(y), np.average(y, weights=weights))
    if depth and np.ptp(x, axis=1).any() and np.ptp(y):
        order = x.argsort(axis=1)
        values = np.take_along_axis(x, order, 1)
        left_weights = weights[order].cumsum(axis=1)[:, :-1]
        left_residuals = (weights * (y - fitted))[order].cumsum(axis=1)[:, :-1]
        split_gains = (
            left_residuals**2
            * (1 / left_weights + 1 / (weights.sum() - left_weights))
            * (np.diff(values) > 0)
        )
        feature, split_index = np.unravel_index(
            split_gains.round(6).argmax(), split_gains.shape
        )
        gains[feature] += split_gains[feature, split_index]
        for mask in (
            x[feature] <= values[feature, split_index],
            x[feature] > values[feature, split_index],
        ):
            fitted[mask] = _fit_exact_greedy_tree(
                x[:, mask], y[mask], weights[mask], depth - 1, gains
            )
    return fitted


def test_gradient_boosting_matches_exact_greedy_search(group):
    (x, y), gains = _get_training_data(group), np.zeros(3)
    expected = np.full(len(y), y.mean())
    for _ in range(6):
        expected += 0.1 * _fit_exact_greedy_tree(
            x, y - expected, np.ones(len(y)), 3, gains
        )
    [model] = fit(group, [GradientBoosting(n_trees=6)])
    np.testing.assert_allclose(model.predict(x), expected, atol=1e-7)
    assert list(model.importances().values()) == pytest.approx(gains / gains.sum())


def test_adaboost_matches_exact_greedy_search(group):
    (x, y), predictions, tree_weights = _get_training_data(group), [], []
    weights = np.ones(len(y))
    for _ in range(5):
        predictions.append(_fit_exact_greedy_tree(x, y, weights, 3, np.zeros(3)))
        losses = np.abs(y - predictions[-1]) / np.abs(y - predictions[-1]).max()
        beta = np.average(losses, weights=weights) / (
            1 - np.average(losses, weights=weights)
        )
        weights = weights * beta ** (1 - losses)
        tree_weights.append(-np.log(beta))
    expected = [
        min(v for v in row if np.dot(tree_weights, row <= v) >= sum(tree_weights) / 2)
        for row in np.transpose(predictions)
    ]
    [model] = fit(group, [AdaBoost(n_trees=5)])
    assert model.votes == pytest.approx(tree_weights, rel=1e-4)
    np.testing.assert_allclose(model.predict(x), expected, atol=1e-4)


def test_trees_respect_size_limits(group):
    limited, deep = fit(
        group,
        [
            GradientBoosting(3, None, max_leaves=7, min_leaf=20),
            Forest(1, None, bootstrap=False),
        ],
    )
    for tree in limited.trees:
        assert (tree.feature == trees.LEAF).sum() == 7 and tree.cover.min() >= 20
    x, y = _get_training_data(group)
    assert np.median(np.abs(deep.predict(x) - y)) < 1e-8


def test_unbounded_tree_grows_fully_or_raises_at_node_limit(monkeypatch):
    row_ids = np.arange(2**17)
    x = np.array([row_ids >> 12, row_ids >> 6 & 63, row_ids & 63], dtype=float)
    data = TrainingGroup(
        passes.Block(
            row_ids.astype(np.uint64), np.full(len(row_ids), 5), row_ids - 2.0**16, x
        ),
        "abc",
    )
    [model] = fit(data, [Forest(1, None, bootstrap=False)])
    assert (model.trees[0].feature == trees.LEAF).sum() == len(row_ids)
    monkeypatch.setattr(trees, "MAX_ENSEMBLE_NODES", 1000)
    with pytest.raises(ValueError, match="at most 1000 nodes"):
        fit(data, [Forest(10, None)])


def test_bin_edges_are_training_quantiles_regardless_of_partitioning(table):
    train_pdf = (
        table.rows.where(table.is_in(table.holdout.train))
        .select(*table.features)
        .toPandas()
    )
    repartitioned = TrainingTable(
        table.rows.repartition(5), table.features, table.target, table.rules
    )
    probabilities = (1 - np.cos(np.pi * np.arange(1, 64) / 64)) / 2
    for name, edges, repartitioned_edges in zip(
        table.features, table.edges, repartitioned.edges
    ):
        exact = np.quantile(train_pdf[name], probabilities, method="lower")
        assert list(edges) == list(repartitioned_edges) and edges[
            edges.searchsorted(exact)
        ] == pytest.approx(exact, rel=0.003)


@pytest.mark.parametrize(
    "recipe", [Forest(12), Forest(12, bootstrap=False, random_thresholds=True)]
)
def test_forest_trees_are_distinct(group, recipe):
    [model] = fit(group, [recipe])
    assert len({tree.threshold.tobytes() for tree in model.trees}) == 12


@pytest.mark.parametrize(
    "recipes",
    [
        [Forest(12, None), Forest(3, 4), Forest(12, 6, min_split=30)],
        [
            GradientBoosting(2, subsample=0.7, feature_share=0.7),
            GradientBoosting(9, subsample=0.7, feature_share=0.7),
            GradientBoosting(4, 2),
        ],
        [AdaBoost(2), AdaBoost(7)],
    ],
)
def test_validation_on_shared_trees_matches_individual_fits(group, recipes):
    is_test = group.block.within(group.holdout.test)
    models, validations = fit_and_validate(
        group, recipes, group.holdout.train, [group.holdout]
    )
    for model, validation in zip(models, validations):
        residuals = (
            model.predict(group.block.features[:, is_test])
            - group.block.target[is_test]
        )
        assert validation.errors == pytest.approx([residuals @ residuals])


def test_holdout_targets_do_not_leak_into_training(group):
    corrupted_block = replace(
        group.block,
        target=np.where(
            group.block.within(group.holdout.test), 1e9, group.block.target
        ),
    )
    estimators = [GradientBoosting(5), Forest(3), AdaBoost(3)]
    for clean_model, corrupted_model in zip(
        fit(group, estimators), fit(TrainingGroup(corrupted_block, "abc"), estimators)
    ):
        np.testing.assert_array_equal(
            clean_model.predict(group.block.features),
            corrupted_model.predict(group.block.features),
        )


@pytest.mark.parametrize(
    "name", ["random_forest", "extra_trees", "gradient_boosting", "adaptive_boosting"]
)
def test_predicts_constant_target_exactly(group, name):
    [model] = fit(
        TrainingGroup(replace(group.block, target=np.full(600, 0.3)), "abc"),
        [get_estimator(name)],
    )
    assert set(model.predict(group.block.features)) == {0.3}
    assert set(model.importances().values()) == {0}


@pytest.mark.parametrize("fetched_bytes", [passes.FETCHED_BYTES, 0])
def test_multi_block_training_matches_single_block(table, monkeypatch, fetched_bytes):
    forests = [Forest(2, 3), Forest(2, 3, random_thresholds=True)]
    estimators = [*forests, GradientBoosting(3, 2, subsample=0.8), AdaBoost(2, 2)]
    single_block = fit_and_validate(
        table, estimators, table.holdout.train, table.ordered_folds[:1]
    )
    for name, value in {
        "BLOCK_ROWS": 60,
        "FAN_IN": 2,
        "CHECKPOINT_EVERY": 2,
        "_STATE_BYTES_PER_ROW": 600_000,
    }.items():
        monkeypatch.setattr(passes, name, value)
    monkeypatch.setattr(passes, "FETCHED_BYTES", fetched_bytes)
    multi_block = fit_and_validate(
        _copy_without_cache(table),
        estimators,
        table.holdout.train,
        table.ordered_folds[:1],
    )
    for expected, actual in zip(single_block[0], multi_block[0]):
        assert [tree.as_sql("abc") for tree in expected.trees] == [
            tree.as_sql("abc") for tree in actual.trees
        ]
    assert [result.mse for result in single_block[1]] == pytest.approx(
        [result.mse for result in multi_block[1]]
    )


def test_cache_eviction_between_passes_does_not_change_model(spark, table, monkeypatch):
    one_pass = passes._one_pass

    def run_after_eviction(*args):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return one_pass(*args)

    [expected] = fit(table, [GradientBoosting(5, 1)])
    for name, value in {
        "BLOCK_ROWS": 60,
        "CHECKPOINT_EVERY": 3,
        "_one_pass": run_after_eviction,
    }.items():
        monkeypatch.setattr(passes, name, value)
    [actual] = fit(_copy_without_cache(table), [GradientBoosting(5, 1)])
    assert [tree.as_sql("abc") for tree in actual.trees] == [
        tree.as_sql("abc") for tree in expected.trees
    ]


@pytest.mark.parametrize(
    "recipe",
    [
        GradientBoosting(5),
        Forest(20),
        AdaBoost(3),
        get_estimator("huber"),
        KernelSupportVector(),
        KNeighbors(),
    ],
)
def test_save_and_load_preserves_predictions(spark, table, tmp_path, recipe):
    [model] = fit(table, [recipe])
    save_model(spark, model, str(tmp_path / "model"))
    loaded = load_model(spark, str(tmp_path / "model"))
    df = extend(
        table.rows,
        {
            "engagements": "nullif(row_id, 1)",
            "cost": "IF(row_id = 2, double('nan'), cost)",
        },
    )
    predictions = collect_tuples(model.score(df).select("row_id", "prediction"))
    assert_same_rows(
        collect_tuples(loaded.score(df).select("row_id", "prediction")), predictions
    )
    assert {row_id for row_id, prediction in predictions if prediction is None} == {
        1,
        2,
    }
    assert loaded.importances() == model.importances()


def test_sql_scoring_matches_numpy_scoring(table, monkeypatch):
    [model] = fit(table, [GradientBoosting(8)])
    sql_rows = collect_tuples(model.score(table.rows))
    monkeypatch.setattr(trees, "MAX_SQL_NODES", 0)
    assert_same_rows(collect_tuples(model.score(table.rows)), sql_rows)


def test_knn_validation_from_shared_search_matches_scoring(table):
    estimators = [KNeighbors(3), KNeighbors(7, "distance")]
    models, validations = fit_and_validate(
        table, estimators, table.holdout.train, [table.holdout]
    )
    for model, validation in zip(models, validations):
        scored_df = model.score(table.rows.where(table.is_in(table.holdout.test)))
        assert validation.mse == pytest.approx(
            scored_df.selectExpr("avg(pow(conversions - prediction, 2))").first()[0]
        )


def test_registry_has_fifteen_estimators_with_param_grids():
    assert [len(expand_param_grid(name)) for name in ESTIMATORS] == [
        1,
        6,
        6,
        25,
        108,
        108,
        81,
        12,
        324,
        108,
        27,
        24,
        20,
        16,
        81,
    ]
    with pytest.raises(ValueError, match="Unknown model"):
        get_estimator("tea leaves")


def test_tree_training_partitions_are_balanced_and_fill_each_task_wave(
    table, monkeypatch
):
    one_pass, sizes = passes._one_pass, []

    def record_partition_sizes(blocks, *args):
        sizes.extend(
            blocks.map(lambda element: len(element[0].target)).glom().map(sum).collect()
        )
        return one_pass(blocks, *args)

    monkeypatch.setattr(passes, "BLOCK_ROWS", 4)
    monkeypatch.setattr(passes, "_one_pass", record_partition_sizes)
    fit(
        TrainingTable(
            table.rows.coalesce(1), table.features, table.target, table.rules
        ),
        [GradientBoosting(1, 1)],
    )
    assert (
        len(sizes) == 8 and sum(sizes) == table.n_rows and max(sizes) - min(sizes) <= 4
    )


def test_blocks_are_cached_deserialized_to_avoid_decompression(table, monkeypatch):
    one_pass, levels = passes._one_pass, []

    def record_storage_level(blocks, *args):
        levels.append(blocks.getStorageLevel())
        return one_pass(blocks, *args)

    monkeypatch.setattr(passes, "BLOCK_ROWS", 200)
    monkeypatch.setattr(passes, "_one_pass", record_storage_level)
    fit(_copy_without_cache(table), [GradientBoosting(2, 1)])
    assert [(level.deserialized, level.useDisk) for level in levels] == [
        (True, True)
    ] * 2


@pytest.mark.parametrize("depth", [3, 9])
def test_large_batch_leaf_assignment_uses_few_lookups(group, monkeypatch, depth):
    [tree] = fit(group, [Forest(1, depth)])[0].trees
    columns = np.random.default_rng(1).integers(0, 40, (3, 40_000)).astype(float)
    expected = np.concatenate(
        [tree.leaves(batch) for batch in np.split(columns, 100, axis=1)]
    )
    pick_spy = Mock(wraps=trees.pick)
    monkeypatch.setattr(trees, "pick", pick_spy)
    np.testing.assert_array_equal(tree.leaves(columns), expected)
    assert pick_spy.call_count < 2 * depth


def test_shared_histogram_for_large_blocks_matches_merged_histograms(monkeypatch):
    rng = np.random.default_rng(2)
    bins = rng.integers(0, 64, (2, 4, 60_000), np.uint8)
    weights = rng.poisson(1, (2, 60_000)).astype(float)
    weighted_targets = weights * (
        bins.sum(axis=1) + rng.integers(-150, -100, weights.shape)
    )
    builder = TreeBuilder(TreeLimits(9), np.array([0, 2, 3]), 0, 0)
    while builder.open.size:
        first, second = map(
            builder.histogram, map(TreeSample, bins, weights, weighted_targets)
        )
        with monkeypatch.context() as patch:
            patch.delattr(Histogram, "__add__")
            actual = builder.histogram_of_all(
                map(TreeSample, bins, weights, weighted_targets), weights.size
            )
        np.testing.assert_equal(vars(actual), vars(first + second))
        builder.grow(actual)
    assert builder.depth == 9


def test_forests_split_trees_across_task_groups_to_reduce_histogram_merges(
    table, monkeypatch
):
    run_spy = Mock(wraps=passes._run_in_passes)
    monkeypatch.setattr(passes, "BLOCK_ROWS", 60)
    monkeypatch.setattr(passes, "_run_in_passes", run_spy)
    repartitioned = TrainingTable(
        table.rows.repartition(4), table.features, table.target, table.rules
    )
    forest, boosted = fit(repartitioned, [Forest(20, 1), GradientBoosting(1, 1)])
    assert (len(forest.trees), len(boosted.trees)) == (20, 1)
    assert sorted(call.args[2] for call in run_spy.call_args_list) == [(2, 2), (4, 1)]


@pytest.mark.parametrize("random_thresholds", [False, True])
def test_pickled_deep_tree_still_skips_histograms_for_largest_nodes(random_thresholds):
    rng = np.random.default_rng(4)
    bins = rng.integers(0, 64, (24, 20_000), np.uint8)
    weights = np.full(20_000, 64.0)
    weighted_targets = weights * bins[:4].sum(axis=0)
    local_builder, pickled_builder = (
        TreeBuilder(
            TreeLimits(8, random_thresholds=random_thresholds), np.arange(24), 0, 0
        )
        for _ in range(2)
    )
    while local_builder.open.size:
        payload = pickle.dumps(pickled_builder)
        pickled_builder = pickle.loads(payload)
        histogram = pickled_builder.histogram_of_all(
            [TreeSample(bins, weights, weighted_targets)], len(weights)
        )
        assert len(payload) < 800_000
        assert (
            not pickled_builder.depth
            or histogram.sums[0].sum() < 0.75 * 24 * weights.sum()
        )
        pickled_builder.grow(histogram)
        local_builder.grow(
            local_builder.histogram(TreeSample(bins, weights, weighted_targets))
        )
    np.testing.assert_equal(vars(pickled_builder.tree), vars(local_builder.tree))


def test_grid_search_reuses_random_draws_across_folds_and_params(group, monkeypatch):
    estimators = [
        GradientBoosting(1, 2, rate, subsample)
        for rate, subsample in product((0.05, 0.1), (0.8, 0.9, 1.0))
    ]
    learners = [
        estimator.fitting(group, fold.train).learners[0]
        for estimator in estimators
        for fold in group.ordered_folds
    ]
    block = group.block.binned(group.edges)
    active_learners = dict(enumerate(map(passes._SerializedLearner.of, learners)))
    expected = [
        vars(learner.measure(block, None, {}).histograms[0]) for learner in learners
    ]
    draws_spy = Mock(wraps=boosting.uniform_draws)
    monkeypatch.setattr(boosting, "uniform_draws", draws_spy)
    partial_sums = passes._compute_partial_sums(
        passes._PartitionLayout(1, 1), active_learners, 0, [(block, {})]
    )
    np.testing.assert_equal(
        [vars(sums.histograms[0]) for _, sums in partial_sums], expected
    )
    assert draws_spy.call_count == 2


def test_bundling_low_cardinality_features_preserves_histograms(monkeypatch):
    rng, n_rows = np.random.default_rng(5), 40_000
    x = np.array(
        [rng.integers(0, n_values, n_rows) for n_values in (2, 60, 7, 1, 12, 4, 3, 7)],
        dtype=float,
    )
    row_seeds = np.arange(n_rows, dtype=np.uint64)
    data = TrainingGroup(
        passes.Block(row_seeds, np.full(n_rows, 5), x.sum(axis=0), x), "abcdefgh"
    )
    block = data.block.binned(data.edges)
    bundles_spy = Mock(wraps=growth._bundles)
    monkeypatch.setattr(growth, "_bundles", bundles_spy)
    for estimator in (
        GradientBoosting(1, 7),
        GradientBoosting(2, 3, feature_share=0.7),
        Forest(1, 8),
    ):
        [learner] = estimator.fitting(data, data.holdout.train).learners
        while not learner.done:
            actual = learner.measure_all([(block, None, {})])
            expected = learner.measure(block, None, {})
            np.testing.assert_equal(
                vars(actual.histograms[0]), vars(expected.histograms[0])
            )
            assert (
                growth.CELL_BYTES * len(actual.histograms[0].cells)
                <= learner.sums_bytes
            )
            learner.advance(actual)
    assert len(growth._bundles(*bundles_spy.call_args_list[0].args)) == 2
