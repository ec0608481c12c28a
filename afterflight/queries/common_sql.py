"""SQL fragments shared by the DuckDB reference queries."""

from afterflight.schema import MODEL_INPUTS

DECIMAL_COLUMNS = ("cost", "conversions", "revenue")
_FINITE_COLUMNS_SQL = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in DECIMAL_COLUMNS
)

RAW_CTE = f"raw AS (SELECT * REPLACE ({_FINITE_COLUMNS_SQL}) FROM campaign_delivery)"
LINES_CTE = f"{RAW_CTE}, lines AS (SELECT DISTINCT * FROM raw)"
RESTATED_CTE = f"restated AS (SELECT DISTINCT * REPLACE ({_FINITE_COLUMNS_SQL}) FROM delivery_restatements)"
HAS_INPUTS_PREDICATE = " AND ".join(f"{name} IS NOT NULL" for name in MODEL_INPUTS)

FORECAST_PAIRS_CTE = f"""{LINES_CTE},
pairs AS (
    SELECT f.forecaster, f.prediction, l.*, l.conversions AS actual, l.conversions - f.prediction AS e,
           100 * abs(l.conversions - f.prediction) / nullif(l.conversions + 1, 0) AS pct_error
    FROM (SELECT DISTINCT * FROM conversion_forecasts) f JOIN lines l USING (row_id)
    WHERE isfinite(f.prediction) AND l.conversions IS NOT NULL
)"""

CURRENT_VERSIONS_CTE = f"""{LINES_CTE}, {RESTATED_CTE},
versions AS (
    (SELECT * EXCLUDE (restated_at), restated_at AS updated_at FROM restated
     QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY restated_at DESC, restatement_id DESC) = 1)
    UNION ALL BY NAME
    SELECT * EXCLUDE (loaded_at), loaded_at AS updated_at FROM lines WHERE row_id NOT IN (SELECT row_id FROM restated)
)"""

RATIO_EXPRS = """
    cost / nullif(clicks + 1, 0) AS cpc,
    cost / nullif(impressions + 1, 0) * 1000 AS cpm,
    clicks / nullif(impressions + 1, 0) * 100 AS ctr,
    conversions / nullif(clicks + 1, 0) * 100 AS cvr,
    cost / nullif(conversions + 1, 0) AS cpa,
    revenue / nullif(cost + 1, 0) AS roas,
    video_views / nullif(impressions + 1, 0) * 100 AS video_completion_rate,
    engagements / nullif(impressions + 1, 0) * 100 AS engagement_rate,
    impressions / nullif(reach + 1, 0) AS frequency"""

WEEKDAY_EXPRS = "(isodow(date) - 1)::INTEGER AS day_of_week, CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend"

CALENDAR_EXPRS = f"""{WEEKDAY_EXPRS},
    month(date)::INTEGER AS "month", quarter(date)::INTEGER AS "quarter",
    week(date)::INTEGER AS week_of_year, day(date)::INTEGER AS day_of_month,
    sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos,
    sin(2 * pi() * (isodow(date) - 1) / 7) AS day_sin, cos(2 * pi() * (isodow(date) - 1) / 7) AS day_cos"""


def union_all(statements) -> str:
    """Combine SQL statements with ``UNION ALL``."""
    return "\nUNION ALL\n".join(statements)
