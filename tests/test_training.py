"""Test that models trained concurrently match the same models trained individually."""

from __future__ import annotations

import threading

import pytest

from afterflight.models.boosting import GradientBoosting
from afterflight.models.data import TrainingTable
from afterflight.models.forests import Forest
from afterflight.models.training import cross_validate
from afterflight.plans import passes


def test_concurrent_forest_and_boosting_match_sequential_errors(spark, monkeypatch):
    monkeypatch.setattr(passes, "BLOCK_ROWS", 100)
    df = spark.range(600).selectExpr(
        "id AS row_id", "id % 7 AS a", "id % 11 AS b", "id % 7 * (id % 11) AS y"
    )
    data = TrainingTable.divided(df, ["a", "b"], "y")
    estimators = [
        Forest(n_trees=2, max_depth=2),
        GradientBoosting(n_trees=2, max_depth=2),
    ]
    sequential_results = [
        cross_validate(data, [estimator], data.ordered_folds)[0]
        for estimator in estimators
    ]
    barrier = threading.Barrier(2, timeout=10)
    run_in_passes = passes._run_in_passes

    def run_after_barrier(*args):
        barrier.wait()
        return run_in_passes(*args)

    monkeypatch.setattr(passes, "_run_in_passes", run_after_barrier)
    for actual, expected in zip(
        cross_validate(data, estimators, data.ordered_folds),
        sequential_results,
        strict=True,
    ):
        assert actual.errors == pytest.approx(expected.errors, rel=1e-12)
