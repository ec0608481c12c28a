"""Feature engineering queries over the campaign delivery table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from afterflight.operators import features
from afterflight.operators.series import (
    Adstock,
    Lags,
    Rolling,
    add_daily_adstock,
    add_series_features,
    aggregate_daily_totals,
)
from afterflight.plans.staging import materialize
from afterflight.queries.common_sql import (
    CALENDAR_EXPRS,
    LINES_CTE,
    RATIO_EXPRS,
    RAW_CTE,
)
from afterflight.schema import DATE, MODEL_INPUTS, ROW_ID
from afterflight.sources.tables import read_delivery_lines, read_distinct_lines

INTERACTION_PAIRS = (
    ("cost", "clicks"),
    ("impressions", "reach"),
    ("video_views", "engagements"),
    ("cost", "discount"),
)
_TIME_ORDER_COLUMNS = (DATE, ROW_ID)


def _select_added_columns(
    input_df: DataFrame, features_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Select the row ID, the passthrough columns and the columns that ``features_df`` adds to ``input_df``."""
    return features_df.drop(*set(input_df.columns) - {ROW_ID, *passthrough_columns})


def _lags_sql(column: str, condition: str = "true") -> str:
    return ", ".join(
        f"CASE WHEN {condition} THEN coalesce(lag({column}, {k}) OVER series, 0) ELSE 0 END AS {column}_lag_{k}"
        for k in (1, 7, 14)
    )


def _rolling_sql(column: str, condition: str = "true") -> str:
    return ", ".join(
        f"coalesce(CASE WHEN {condition} THEN {function}({column}) OVER (series ROWS {n - 1} PRECEDING) END, 0) "
        f"AS {column}_rolling_{label}_{n}"
        for n in (7, 14, 30)
        for label, function in (("mean", "avg"), ("std", "stddev_samp"))
    )


def media_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine standard media ratios for each delivery row."""
    delivery_df = read_delivery_lines(spark, data_dir)
    return _select_added_columns(delivery_df, features.add_media_ratios(delivery_df))


MEDIA_METRICS_SQL = f"WITH {RAW_CTE} SELECT row_id, {RATIO_EXPRS} FROM raw"


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar and seasonal features from each delivery row's date."""
    delivery_df = read_delivery_lines(spark, data_dir)
    return _select_added_columns(
        delivery_df, features.add_calendar_features(delivery_df)
    )


CALENDAR_FEATURES_SQL = f"SELECT row_id, {CALENDAR_EXPRS} FROM campaign_delivery"


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interaction terms for selected pairs of measures, skipping pairs that reference a missing column."""
    delivery_df = read_delivery_lines(spark, data_dir)
    return _select_added_columns(
        delivery_df, features.add_interactions(delivery_df, INTERACTION_PAIRS)
    )


INTERACTION_FEATURES_SQL = f"""
WITH {RAW_CTE}
SELECT row_id, cost * clicks AS cost_x_clicks, impressions::DOUBLE * reach AS impressions_x_reach,
       video_views::DOUBLE * engagements AS video_views_x_engagements
FROM raw"""


def share_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's share of spend, impressions and conversions, within its campaign and overall."""
    delivery_df = materialize(
        read_distinct_lines(
            spark, data_dir, "campaign", "cost", "impressions", "conversions"
        )
    )
    shares_df = features.add_shares(
        features.add_shares(delivery_df, ["campaign"]),
        prefix="overall_",
        totals_from=delivery_df,
    )
    return _select_added_columns(delivery_df, shares_df, "campaign")


SHARE_METRICS_SQL = f"""
WITH {LINES_CTE}
SELECT row_id, campaign,
       100 * cost / nullif(sum(cost) FILTER (campaign IS NOT NULL) OVER own, 0) AS share_of_spend,
       100 * impressions / nullif(sum(impressions) FILTER (campaign IS NOT NULL) OVER own, 0) AS share_of_impressions,
       100 * conversions / nullif(sum(conversions) FILTER (campaign IS NOT NULL) OVER own + 1, 0)
           AS share_of_conversions,
       100 * cost / nullif(sum(cost) OVER (), 0) AS overall_share_of_spend,
       100 * impressions / nullif(sum(impressions) OVER (), 0) AS overall_share_of_impressions,
       100 * conversions / nullif(sum(conversions) OVER () + 1, 0) AS overall_share_of_conversions
FROM lines WINDOW own AS (PARTITION BY campaign)"""


def campaign_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost, clicks and conversions lagged by 1, 7 and 14 rows within each campaign."""
    measures = ("cost", "clicks", "conversions")
    delivery_df = read_distinct_lines(spark, data_dir, "campaign", DATE, *measures)
    return add_series_features(
        delivery_df, [Lags(measures)], _TIME_ORDER_COLUMNS, ["campaign"]
    ).drop(*measures)


CAMPAIGN_LAG_FEATURES_SQL = f"""
WITH {LINES_CTE}
SELECT row_id, campaign, date,
       {", ".join(_lags_sql(name, "campaign IS NOT NULL") for name in ("cost", "clicks", "conversions"))}
FROM lines WINDOW series AS (PARTITION BY campaign ORDER BY date NULLS LAST, row_id)"""


def platform_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean and standard deviation of cost and conversions over 7, 14 and 30 rows per platform."""
    measures = ("cost", "conversions")
    delivery_df = read_distinct_lines(spark, data_dir, "platform", DATE, *measures)
    return add_series_features(
        delivery_df, [Rolling(measures)], _TIME_ORDER_COLUMNS, ["platform"]
    ).drop(*measures)


PLATFORM_ROLLING_FEATURES_SQL = f"""
WITH {LINES_CTE}
SELECT row_id, platform, date,
       {", ".join(_rolling_sql(name, "platform IS NOT NULL") for name in ("cost", "conversions"))}
FROM lines WINDOW series AS (PARTITION BY platform ORDER BY date NULLS LAST, row_id)"""


def daily_campaign_adstock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's daily spend and impressions, with geometric adstock over the previous seven days."""
    measures = ("cost", "impressions")
    delivery_df = read_distinct_lines(
        spark, data_dir, *measures, complete=("campaign", DATE)
    )
    return add_daily_adstock(
        aggregate_daily_totals(delivery_df, ["campaign"], measures),
        ["campaign"],
        measures,
    )


DAILY_CAMPAIGN_ADSTOCK_SQL = f"""
WITH {LINES_CTE},
days AS (
    SELECT campaign, date::DATE AS report_day, coalesce(sum(cost), 0) AS cost,
           coalesce(sum(impressions), 0)::BIGINT AS impressions
    FROM lines WHERE campaign IS NOT NULL AND date IS NOT NULL GROUP BY ALL
)
SELECT d.*, {", ".join(
    f"sum(earlier.{name} * pow({pct} / 100, d.report_day - earlier.report_day)) AS {name}_adstock_{pct}"
    for name in ("cost", "impressions") for pct in (50, 70, 90)
)}
FROM days d JOIN days earlier ON d.campaign = earlier.campaign AND d.report_day - earlier.report_day BETWEEN 0 AND 7
GROUP BY ALL"""


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full feature table. The lag, rolling and adstock features of cost treat all rows as one series."""
    delivery_df = read_distinct_lines(
        spark, data_dir, DATE, *MODEL_INPUTS, "conversions", "revenue"
    )
    series_specs = [Lags(["cost"]), Rolling(["cost"]), Adstock(["cost"])]
    return _select_added_columns(
        delivery_df, features.engineer_features(delivery_df, series=series_specs)
    )


def _adstock_sql(pct: int) -> str:
    decayed_terms = (
        f"lag(cost, {k}, 0) OVER series * pow({pct} / 100, {k})" for k in range(8)
    )
    return f"{' + '.join(decayed_terms)} AS cost_adstock_{pct}"


FEATURE_TABLE_BUILD_SQL = f"""
WITH {LINES_CTE}
SELECT row_id, {RATIO_EXPRS}, {CALENDAR_EXPRS}, {_lags_sql("cost")}, {_rolling_sql("cost")},
       {", ".join(map(_adstock_sql, (50, 70, 90)))}
FROM lines WINDOW series AS (ORDER BY date NULLS LAST, row_id)"""
