"""Wasted spend and budget allocation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from afterflight.functions.media import media_ratio_expr
from afterflight.functions.sql import extend
from afterflight.operators import budget, waste
from afterflight.operators.features import add_media_ratios
from afterflight.queries.common_sql import LINES_CTE, RATIO_EXPRS, union_all
from afterflight.schema import DEFAULT_TARGET, ROW_ID
from afterflight.sources.tables import read_distinct_lines

_CPA = {"cpa": media_ratio_expr("cpa")}
_CPA_INPUTS = ("cost", "conversions")


def wasted_spend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose cost per conversion (CPA) is above the 75th percentile, ranked by spend."""
    dimensions = ("platform", "campaign", "placement")
    lines_df = extend(
        read_distinct_lines(spark, data_dir, *dimensions, complete=_CPA_INPUTS), _CPA
    )
    return waste.find_wasted_spend_rows(lines_df).selectExpr(
        ROW_ID,
        *dimensions,
        "cpa",
        "threshold",
        "wasted_amount",
        "efficiency_vs_threshold",
        "sort_rank",
    )


WASTED_SPEND_ROWS_SQL = f"""
WITH {LINES_CTE},
rated AS (SELECT *, {RATIO_EXPRS} FROM lines)
SELECT row_id, platform, campaign, placement, cpa, threshold, cost AS wasted_amount,
       100 * (cpa - threshold) / nullif(threshold, 0) AS efficiency_vs_threshold,
       row_number() OVER (ORDER BY cost DESC, row_id) AS sort_rank
FROM (SELECT *, quantile_cont(cpa, 0.75) OVER () AS threshold FROM rated) WHERE cpa > threshold"""


def wasted_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the spend of rows above the 75th percentile, separately for CPA, CPC and CPM."""
    return waste.summarize_waste(
        add_media_ratios(
            read_distinct_lines(spark, data_dir, *_CPA_INPUTS, "clicks", "impressions")
        )
    )


WASTED_SPEND_SUMMARY_SQL = f"WITH {LINES_CTE}, rated AS (SELECT *, {RATIO_EXPRS} FROM lines) " + union_all(
    f"""SELECT '{metric}' AS metric, max(bound) AS threshold, count(*) FILTER ({metric} > bound) AS wasted_rows,
               coalesce(sum(cost) FILTER ({metric} > bound), 0) AS wasted_spend, coalesce(sum(cost), 0) AS total_spend,
               100 * wasted_spend / nullif(total_spend, 0) AS wasted_pct
        FROM (SELECT *, quantile_cont({metric}, 0.75) OVER () AS bound FROM rated)"""
    for metric in ("cpa", "cpc", "cpm")
)


def wasted_campaign_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (campaign, placement) groups whose aggregate CPA is above the 75th percentile."""
    group_keys = ("campaign", "placement")
    return waste.find_wasted_spend_groups(
        read_distinct_lines(spark, data_dir, complete=(*group_keys, *_CPA_INPUTS)),
        group_keys,
    ).selectExpr(
        *group_keys,
        "n_rows",
        "wasted_amount",
        "conversions",
        "cpa",
        "threshold",
        "efficiency_vs_threshold",
    )


WASTED_CAMPAIGN_PLACEMENTS_SQL = f"""
WITH {LINES_CTE},
sums AS (
    SELECT campaign, placement, count(*) AS n_rows, sum(cost) AS wasted_amount, sum(conversions) AS conversions,
           sum(cost) / nullif(sum(conversions) + 1, 0) AS cpa
    FROM lines WHERE campaign IS NOT NULL AND placement IS NOT NULL AND cost IS NOT NULL AND conversions IS NOT NULL
    GROUP BY campaign, placement
)
SELECT *, 100 * (cpa - threshold) / nullif(threshold, 0) AS efficiency_vs_threshold
FROM (SELECT *, quantile_cont(cpa, 0.75) OVER () AS threshold FROM sums) WHERE cpa > threshold"""


def approximate_wasted_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wasted spend per platform, using an approximate CPA threshold for each platform."""
    lines_df = extend(
        read_distinct_lines(spark, data_dir, complete=("platform", *_CPA_INPUTS)), _CPA
    )
    return waste.approximate_waste(lines_df, ["platform"]).selectExpr(
        "platform",
        "n_rows",
        "total_spend",
        "threshold",
        "wasted_rows",
        "wasted_spend",
        "wasted_pct",
    )


def budget_change_projections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project budget, conversions and efficiency for budget increases and decreases of 10% and 20%."""
    return budget.project_budgets(
        read_distinct_lines(spark, data_dir, "cost", DEFAULT_TARGET), DEFAULT_TARGET
    )


BUDGET_CHANGE_PROJECTIONS_SQL = f"""
WITH {LINES_CTE},
scenarios AS (
    SELECT unnest(['Increase 10%', 'Increase 20%', 'Decrease 10%', 'Decrease 20%']) AS scenario,
           unnest([1.1, 1.2, 0.9, 0.8])::DOUBLE AS factor,
           coalesce(sum(cost), 0) AS current_budget, coalesce(sum(conversions), 0) AS current_target
    FROM lines
)
SELECT scenario, current_budget, current_target,
       CASE WHEN current_budget > 0 THEN current_target / current_budget ELSE 0 END AS current_efficiency,
       current_budget * factor AS new_budget, 100 * (factor - 1) AS budget_change_pct,
       current_target * factor AS projected_target, projected_target - current_target AS target_change,
       100 * (projected_target / nullif(current_target, 0) - 1) AS target_change_pct,
       CASE WHEN new_budget > 0 THEN projected_target / new_budget ELSE 0 END AS projected_efficiency,
       100 * (projected_efficiency / nullif(current_efficiency, 0) - 1) AS efficiency_change_pct
FROM scenarios"""


def budget_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate the current budget in proportion to efficiency, separately by platform and by campaign."""
    dimensions = ("platform", "campaign")
    lines_df = read_distinct_lines(spark, data_dir, *dimensions, "cost", DEFAULT_TARGET)
    return budget.allocate_budget(lines_df, dimensions, DEFAULT_TARGET)


BUDGET_ALLOCATION_SQL = f"""
WITH {LINES_CTE},
cells AS (SELECT *, unnest(['platform', 'campaign']) AS dimension, unnest([platform, campaign]) AS segment FROM lines),
segments AS (
    SELECT dimension, segment, coalesce(sum(cost), 0) AS cost, coalesce(sum(conversions), 0) AS conversions,
           coalesce(sum(conversions), 0) / nullif(sum(cost), 0) AS current_efficiency
    FROM cells WHERE segment IS NOT NULL GROUP BY dimension, segment
),
totals AS (SELECT dimension, sum(cost) AS budget, sum(current_efficiency) AS efficiency FROM segments GROUP BY ALL)
SELECT segments.*, 100 * cost / nullif(budget, 0) AS current_budget_share,
       budget * current_efficiency / nullif(efficiency, 0) AS recommended_budget,
       100 * recommended_budget / nullif(budget, 0) AS recommended_budget_share,
       recommended_budget - cost AS budget_change,
       100 * (recommended_budget / nullif(cost, 0) - 1) AS budget_change_pct,
       recommended_budget * current_efficiency AS expected_target
FROM segments JOIN totals USING (dimension)"""
