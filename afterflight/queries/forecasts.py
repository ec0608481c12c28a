"""Queries that evaluate external planners' conversion forecasts against actual conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from afterflight.jobs.findings import FINDINGS_SCHEMA, Brief, Diagnosis, pick_winner
from afterflight.jobs.reports import write_brief, write_technical_report
from afterflight.operators import diagnostics, evaluation, insights
from afterflight.plans.staging import new_staging_path, create_local_df
from afterflight.queries.common_sql import FORECAST_PAIRS_CTE
from afterflight.schema import MODEL_INPUTS, ROW_ID
from afterflight.sources.tables import read_forecast_pairs

FORECASTER = "forecaster"


def forecast_accuracy_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standard regression metrics for each forecaster, ranked by R-squared."""
    return evaluation.leaderboard(
        read_forecast_pairs(spark, data_dir), FORECASTER, len(MODEL_INPUTS)
    )


_LEADERBOARD_SQL = """
SELECT *, row_number() OVER (ORDER BY r2 DESC NULLS LAST, forecaster)::INTEGER AS sort_rank
FROM (
    SELECT forecaster, count(*) AS n_rows, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
           CASE WHEN min(actual) < max(actual) THEN 1 - avg(e * e) / var_pop(actual) END AS r2,
           CASE WHEN n_rows > 7 THEN 1 - (1 - r2) * (n_rows - 1) / (n_rows - 7) END AS adjusted_r2,
           CASE WHEN bool_or(actual = 0) THEN 'Infinity'::DOUBLE ELSE 100 * avg(abs(e / nullif(actual, 0))) END AS mape,
           100 * avg(abs(e / nullif(actual, 0))) AS mape_nonzero
    FROM pairs GROUP BY forecaster
)"""
FORECAST_ACCURACY_LEADERBOARD_SQL = f"WITH {FORECAST_PAIRS_CTE} {_LEADERBOARD_SQL}"


def residual_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast's residual and its transforms for the residual and scale-location plots."""
    pairs_df = read_forecast_pairs(spark, data_dir).selectExpr(
        FORECASTER, ROW_ID, "actual", "prediction"
    )
    return evaluation.with_residuals(pairs_df)


RESIDUAL_POINTS_SQL = f"""
WITH {FORECAST_PAIRS_CTE}
SELECT forecaster, row_id, actual, prediction, e AS residual, abs(e) AS abs_residual,
       sqrt(abs(e)) AS sqrt_abs_residual, pct_error
FROM pairs"""


def residual_normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each forecaster's residuals for normality, without sampling."""
    return diagnostics.normality_tests(
        read_forecast_pairs(spark, data_dir), [FORECASTER]
    )


def residual_shapiro_wilk_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each forecaster's residuals for normality with Shapiro-Wilk, which has more power on small samples."""
    return diagnostics.shapiro_wilk_test(
        read_forecast_pairs(spark, data_dir), [FORECASTER]
    )


def residual_heteroscedasticity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each forecaster's residual variance depends on the prediction (Breusch-Pagan)."""
    return diagnostics.breusch_pagan_test(
        read_forecast_pairs(spark, data_dir), [FORECASTER]
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each forecaster's residuals in 30 equal-width bins."""
    return diagnostics.residual_histogram(
        read_forecast_pairs(spark, data_dir), [FORECASTER]
    )


RESIDUAL_HISTOGRAM_SQL = f"""
WITH {FORECAST_PAIRS_CTE},
spans AS (
    SELECT forecaster, CASE WHEN min(e) = max(e) THEN 0.5 ELSE 0 END AS margin, min(e) - margin AS low,
           max(e) + margin AS high, unnest(range(30))::INTEGER AS bin_no
    FROM pairs GROUP BY forecaster
),
bins AS (
    SELECT forecaster, bin_no, low + bin_no * ((high - low) / 30) AS lower_edge,
           low + (bin_no + 1) * ((high - low) / 30) AS upper_edge
    FROM spans
)
SELECT b.*, count(e) AS n_rows
FROM bins b LEFT JOIN pairs p ON b.forecaster = p.forecaster AND e >= lower_edge AND (e < upper_edge OR bin_no = 29)
GROUP BY ALL"""


def residual_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each residual with its theoretical normal quantile for a Q-Q plot."""
    return diagnostics.quantile_points(
        read_forecast_pairs(spark, data_dir), [FORECASTER]
    )


def residual_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each forecaster's residuals across 20 equal-frequency bins of the prediction."""
    return diagnostics.residual_trend(
        read_forecast_pairs(spark, data_dir), [FORECASTER]
    )


RESIDUAL_TREND_SQL = f"""
WITH {FORECAST_PAIRS_CTE},
binned AS (
    SELECT *, ((row_number() OVER (own ORDER BY prediction, row_id) - 1) * 20 // count(*) OVER own)::INTEGER AS bin_no
    FROM pairs WINDOW own AS (PARTITION BY forecaster)
)
SELECT forecaster, bin_no, count(*) AS n_rows, avg(prediction) AS mean_prediction, avg(e) AS mean_residual,
       avg(sqrt(abs(e))) AS mean_sqrt_abs_residual
FROM binned GROUP BY forecaster, bin_no"""


def performance_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each forecaster's actuals, predictions, spend and errors overall, by platform and by device."""
    pairs_df = read_forecast_pairs(spark, data_dir, "platform", "device", "cost")
    return insights.for_display(insights.performance_by_segment(pairs_df, [FORECASTER]))


def _display_value_sql(expr: str) -> str:
    return f"CASE WHEN dimension = 'overall' THEN {expr} ELSE round_even({expr}, 2) END"


PERFORMANCE_INSIGHTS_SQL = f"""
WITH {FORECAST_PAIRS_CTE},
cells AS (
    SELECT *, unnest(['overall', 'platform', 'device']) AS dimension, unnest(['all', platform, device]) AS segment
    FROM pairs
)
SELECT forecaster, dimension, segment, count(*) AS n_rows, {_display_value_sql("sum(actual)")} AS actual_sum,
       {_display_value_sql("sum(prediction)")} AS prediction_sum, {_display_value_sql("coalesce(sum(cost), 0)")} AS cost_sum,
       {_display_value_sql("avg(pct_error)")} AS mean_pct_error, avg(actual) AS mean_actual,
       avg(prediction) AS mean_prediction, avg(e) AS mean_residual, avg(abs(e)) AS mean_abs_error
FROM cells WHERE segment IS NOT NULL GROUP BY forecaster, dimension, segment"""


def best_and_worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecaster's ten best and ten worst predictions by percentage error."""
    return insights.closest_and_furthest(
        read_forecast_pairs(spark, data_dir), [FORECASTER]
    )


BEST_AND_WORST_PREDICTIONS_SQL = f"""
WITH {FORECAST_PAIRS_CTE},
lists AS (SELECT *, unnest(['best', 'worst']) AS list_name, unnest([1, -1]) AS direction FROM pairs)
SELECT forecaster, list_name,
       row_number() OVER (PARTITION BY forecaster, list_name ORDER BY direction * pct_error, row_id)::INT AS sort_rank,
       row_id, actual, prediction, pct_error
FROM lists WHERE pct_error IS NOT NULL QUALIFY sort_rank <= 10"""


def executive_brief_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the executive brief for the best forecaster and return its metrics."""
    pairs_df = read_forecast_pairs(spark, data_dir, "platform", "device", "cost")
    best_forecaster = pick_winner(pairs_df, FORECASTER, len(MODEL_INPUTS))
    if best_forecaster is None:
        return create_local_df(spark, [], FINDINGS_SCHEMA)
    brief = Brief.of(best_forecaster)
    write_brief(spark, brief, new_staging_path(spark, "brief"))
    return brief.table()


EXECUTIVE_BRIEF_REPORT_SQL = f"""
WITH {FORECAST_PAIRS_CTE},
best AS (SELECT * FROM ({_LEADERBOARD_SQL}) WHERE sort_rank = 1),
own AS (SELECT * FROM pairs SEMI JOIN best USING (forecaster)),
scenarios AS (
    SELECT unnest(['Increase 10%', 'Increase 20%', 'Decrease 10%', 'Decrease 20%']) AS item,
           unnest([1.1, 1.2, 0.9, 0.8])::DOUBLE AS factor, coalesce(sum(cost), 0) AS spend, sum(actual) AS results
    FROM own GROUP BY forecaster
)
SELECT 'model' AS section, forecaster AS item, unnest(['r2', 'rmse']) AS metric, unnest([r2, rmse]) AS value FROM best
UNION ALL
SELECT 'snapshot', 'all', unnest(['total_spend', 'mean_actual', 'mean_prediction', 'mean_abs_error', 'accuracy_pct']),
       unnest([coalesce(sum(cost), 0), avg(actual), avg(prediction), avg(abs(e)), 100 - avg(pct_error)])
FROM own GROUP BY forecaster
UNION ALL
SELECT 'platform', platform, unnest(['conversions', 'pct_error']), unnest([sum(actual), avg(pct_error)])
FROM own WHERE platform IS NOT NULL GROUP BY platform
UNION ALL
SELECT 'scenario', item, unnest(['new_budget', 'projected_target', 'target_change_pct']),
       unnest([spend * factor, results * factor, 100 * (factor - 1)])
FROM scenarios
UNION ALL
(SELECT 'opportunity', item, 'target_change_pct', 100 * (factor - 1) FROM scenarios ORDER BY factor DESC LIMIT 1)"""


def technical_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the technical report (all scores and the best forecaster's diagnostics) and return its metrics."""
    best_forecaster = pick_winner(
        read_forecast_pairs(spark, data_dir, *MODEL_INPUTS),
        FORECASTER,
        len(MODEL_INPUTS),
    )
    if best_forecaster is None:
        return create_local_df(spark, [], FINDINGS_SCHEMA)
    diagnosis = Diagnosis.of(best_forecaster, MODEL_INPUTS)
    write_technical_report(
        spark, diagnosis, new_staging_path(spark, "technical-report")
    )
    return diagnosis.table()
