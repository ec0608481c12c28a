"""Tests for residual diagnostics and spend insights against NumPy reference implementations."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pytest
from afterflight.operators.waste import find_wasted_spend_rows
from afterflight.queries import forecasts, spend
from afterflight.queries.common_sql import FORECAST_PAIRS_CTE
from afterflight.schema import MODEL_INPUTS
from tests.support import (
    assert_same_rows,
    collect_tuples,
    query_as_pandas,
    load_complete_lines,
)


@pytest.fixture(scope="module")
def pairs(odd_dir):
    return dict(
        list(
            query_as_pandas(
                odd_dir,
                f"WITH {FORECAST_PAIRS_CTE} SELECT * FROM pairs ORDER BY e, row_id",
            ).groupby("forecaster")
        )
    )


def _significance_result(p_value):
    return p_value if p_value >= 1e-12 else 0.0, p_value > 0.05


def _reference_normality_stats(residuals):
    if not np.ptp(residuals):
        return [None] * 6
    z = (residuals - residuals.mean()) / residuals.std()
    skewness = np.mean(z**3)
    kurtosis = np.mean(z**4) - 3
    jarque_bera = len(z) / 6 * (skewness**2 + kurtosis**2 / 4)
    cdf_diffs = np.array([NormalDist().cdf(value) for value in z]) - np.arange(
        len(z)
    ) / len(z)
    ks_statistic = max(cdf_diffs.max(), (1 / len(z) - cdf_diffs).max())
    return (
        skewness,
        kurtosis,
        jarque_bera,
        *_significance_result(math.exp(-jarque_bera / 2)),
        ks_statistic,
    )


def _breusch_pagan(rows):
    if not np.ptp(rows.prediction):
        return [None] * 4
    statistic = len(rows) * np.corrcoef(rows.e**2, rows.prediction)[0, 1] ** 2
    return (
        np.polyfit(rows.prediction, rows.e**2, 1)[0],
        statistic,
        *_significance_result(math.erfc(math.sqrt(statistic / 2))),
    )


def test_normality_matches_reference(spark, odd_dir, pairs):
    expected = [
        (name, len(rows), *_reference_normality_stats(rows.e.to_numpy()))
        for name, rows in pairs.items()
    ]
    assert_same_rows(
        collect_tuples(forecasts.residual_normality_test(spark, odd_dir)), expected
    )


def test_heteroscedasticity_matches_reference(spark, odd_dir, pairs):
    expected = [
        (name, len(rows), *_breusch_pagan(rows)) for name, rows in pairs.items()
    ]
    assert_same_rows(
        collect_tuples(forecasts.residual_heteroscedasticity_test(spark, odd_dir)),
        expected,
    )


def test_qq_points_match_reference(spark, odd_dir, pairs):
    expected = []
    for name, rows in pairs.items():
        n = len(rows)
        plotting_positions = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
        plotting_positions[0], plotting_positions[-1] = 1 - 0.5 ** (1 / n), 0.5 ** (
            1 / n
        )
        expected += zip(
            [name] * n,
            rows.row_id,
            range(1, n + 1),
            rows.e,
            map(NormalDist().inv_cdf, plotting_positions),
        )
    assert_same_rows(
        collect_tuples(forecasts.residual_qq_points(spark, odd_dir)), expected
    )


def test_technical_report_matches_reference(spark, odd_dir, pairs):
    non_constant_pairs = {
        name: rows for name, rows in pairs.items() if np.ptp(rows.actual)
    }
    r2_scores = {
        name: 1 - np.mean(rows.e**2) / rows.actual.var(ddof=0)
        for name, rows in non_constant_pairs.items()
    }
    best_forecaster = max(r2_scores, key=r2_scores.get)
    expected = []
    for name, rows in pairs.items():
        metrics = {
            "rmse": np.sqrt(np.mean(rows.e**2)),
            "mae": rows.e.abs().mean(),
            "r2": r2_scores.get(name),
        }
        expected += [("model", name, *metric) for metric in metrics.items()]
    diagnostic_values = (
        *_reference_normality_stats(pairs[best_forecaster].e.to_numpy())[2:4],
        *_breusch_pagan(pairs[best_forecaster])[1:3],
    )
    diagnostic_names = (
        "jarque_bera",
        "normality_p",
        "breusch_pagan",
        "heteroscedasticity_p",
    )
    expected += [
        ("diagnostics", best_forecaster, *metric)
        for metric in zip(diagnostic_names, diagnostic_values)
    ]
    features = pairs[best_forecaster][list(MODEL_INPUTS)].dropna().to_numpy(float)
    vifs = np.linalg.inv(features.T @ features).diagonal() * (features**2).sum(axis=0)
    expected += [
        ("collinearity", name, "vif", vif)
        for name, vif in zip(MODEL_INPUTS, vifs)
        if vif > 5
    ]
    assert_same_rows(
        collect_tuples(forecasts.technical_model_report(spark, odd_dir)), expected
    )


def test_shapiro_wilk_approximates_squared_correlation_with_normal_scores(
    spark, small_dir
):
    residuals = query_as_pandas(
        small_dir,
        f"WITH {FORECAST_PAIRS_CTE} SELECT forecaster, e AS residual FROM pairs",
    )
    actual = (
        forecasts.residual_shapiro_wilk_test(spark, small_dir)
        .where("n_rows > 100")
        .collect()
    )
    assert actual
    for row in actual:
        sorted_residuals = np.sort(
            residuals.residual[residuals.forecaster == row.forecaster]
        )
        normal_scores = [
            NormalDist().inv_cdf((i + 0.625) / (len(sorted_residuals) + 0.25))
            for i in range(len(sorted_residuals))
        ]
        assert row.n_rows == len(sorted_residuals) and row[2] == pytest.approx(
            np.corrcoef(sorted_residuals, normal_scores)[0, 1] ** 2, abs=0.03
        )


def test_wasted_spend_supports_custom_metric_and_percentile(spark):
    df = spark.range(11).selectExpr("id AS row_id", "id * 2D AS cpc", "20 - id AS cost")
    actual_df = find_wasted_spend_rows(df, "cpc", 85).select(
        "row_id", "threshold", "wasted_amount", "sort_rank"
    )
    assert collect_tuples(actual_df) == [(9, 17.0, 11, 1), (10, 17.0, 10, 2)]
    assert find_wasted_spend_rows(df, "cpa").isEmpty()


def test_approximate_wasted_spend_is_exact_for_reported_threshold(spark, medium_dir):
    lines = load_complete_lines(medium_dir, "platform", "cost", "conversions").eval(
        "cpa = cost / (conversions + 1)"
    )
    actual = spend.approximate_wasted_spend(spark, medium_dir).collect()
    assert {row.platform for row in actual} == set(lines.platform)
    for row in actual:
        platform_lines = lines[lines.platform == row.platform]
        wasted_costs = platform_lines.cost[platform_lines.cpa > row.threshold]
        assert (platform_lines.cpa < row.threshold).sum() - 1 <= 0.751 * len(
            platform_lines
        ) and len(wasted_costs) - 1 <= 0.251 * len(platform_lines)
        expected = (
            len(platform_lines),
            platform_lines.cost.sum(),
            len(wasted_costs),
            wasted_costs.sum(),
            100 * wasted_costs.sum() / platform_lines.cost.sum(),
        )
        metrics = (
            row.n_rows,
            row.total_spend,
            row.wasted_rows,
            row.wasted_spend,
            row.wasted_pct,
        )
        assert metrics == pytest.approx(expected)
