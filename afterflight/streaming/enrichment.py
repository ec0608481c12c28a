"""Append-only streaming jobs for row-level enrichment and alerting."""

from __future__ import annotations

from pyspark.sql import DataFrame

from afterflight.functions.media import MEDIA_RATIOS, media_ratio_expr
from afterflight.functions.sql import extend
from afterflight.operators.features import add_calendar_features, add_media_ratios
from afterflight.operators.rows import drop_incomplete_rows
from afterflight.operators.waste import WASTE_PERCENTILE
from afterflight.plans.joins import broadcast_if_small, estimate_table_bytes
from afterflight.plans.quantiles import compute_group_quantiles
from afterflight.plans.staging import materialize
from afterflight.schema import ROW_ID
from afterflight.streaming.arrivals import AppendJob, StreamJob, deduplicate_stream


def feature_enrichment(lines: DataFrame, folder: str) -> StreamJob:
    """Build a job that appends deduplicated lines to a feature table with media ratios and day-of-week features."""
    enriched = add_calendar_features(
        add_media_ratios(deduplicate_stream(lines, ROW_ID))
    )
    columns = (
        ROW_ID,
        "date",
        "platform",
        "campaign",
        *MEDIA_RATIOS,
        "day_of_week",
        "is_weekend",
    )
    return AppendJob(enriched.selectExpr(*columns), folder)


def wasted_spend_alerts(
    restatements: DataFrame,
    history: DataFrame,
    folder: str,
    percentile: float = WASTE_PERCENTILE,
) -> StreamJob:
    """Build a job that appends an alert for each restatement whose CPA exceeds its platform's historical percentile.

    ``history`` is a static table of deduplicated lines. Thresholds are computed once and reused across micro-batches.
    """
    cpa_exprs = {"cpa": media_ratio_expr("cpa")}
    history_with_cpa = extend(
        drop_incomplete_rows(history, ["platform", "cost", "conversions"]), cpa_exprs
    )
    quantiles = materialize(
        compute_group_quantiles(
            history_with_cpa, ["platform"], "cpa", percentile / 100, ROW_ID
        )
    )
    thresholds = broadcast_if_small(
        quantiles.withColumnRenamed("quantile", "threshold"),
        estimate_table_bytes(quantiles),
    )
    joined = extend(
        drop_incomplete_rows(restatements, ["cost", "conversions"]), cpa_exprs
    ).join(thresholds, "platform")
    alerts = joined.filter("cpa > threshold").selectExpr(
        "restatement_id",
        ROW_ID,
        "platform",
        "campaign",
        "cpa",
        "threshold",
        "cost AS wasted_amount",
    )
    return AppendJob(alerts.dropDuplicates(["restatement_id"]), folder)
