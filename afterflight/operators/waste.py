"""Wasted spend detection: flag rows or groups whose cost metric exceeds a percentile threshold."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterflight.functions.media import media_ratio_expr
from afterflight.functions.sql import (
    extend,
    number,
    percent,
    quoted,
    stack_records,
    aggregate_by,
    text,
    total,
)
from afterflight.operators.rows import drop_incomplete_rows
from afterflight.plans.joins import join_lookup
from afterflight.plans.ordering import POSITION, add_global_position
from afterflight.plans.quantiles import compute_quantiles
from afterflight.plans.staging import materialize
from afterflight.schema import ROW_ID, require_columns

log = logging.getLogger(__name__)

WASTE_PERCENTILE = 75.0


def filter_above_percentile(
    df: DataFrame,
    metric: str = "cpa",
    percentile: float = WASTE_PERCENTILE,
    cost_col: str = "cost",
) -> DataFrame:
    """Return rows strictly above the metric's exact percentile, with the ``threshold`` and their ``wasted_amount``.

    The result is empty if the metric column is missing, e.g. ``cpa`` in a table without conversions.
    """
    if metric not in df.columns:
        log.warning("No spend can be rated by %s: the table has no such column", metric)
        df = extend(df, {metric: "double(NULL)"})
    valid_df = materialize(
        drop_incomplete_rows(require_columns(df, [cost_col]), [metric])
    )
    threshold = number(compute_quantiles(valid_df, [metric], percentile / 100)[metric])
    return extend(
        valid_df.filter(f"{quoted(metric)} > {threshold}"),
        {
            "threshold": threshold,
            "wasted_amount": quoted(cost_col),
            "efficiency_vs_threshold": percent(
                f"{quoted(metric)} - {threshold}", threshold
            ),
        },
    )


def find_wasted_spend_rows(
    df: DataFrame,
    metric: str = "cpa",
    percentile: float = WASTE_PERCENTILE,
    cost_col: str = "cost",
) -> DataFrame:
    """Return the rows from ``filter_above_percentile`` with a ``sort_rank`` by descending spend."""
    wasted_df, _ = add_global_position(
        filter_above_percentile(df, metric, percentile, cost_col),
        [F.desc("wasted_amount"), ROW_ID],
    )
    return extend(wasted_df, {"sort_rank": f"{POSITION} + 1"}).drop(POSITION)


def find_wasted_spend_groups(
    df: DataFrame, keys: Sequence[str], percentile: float = WASTE_PERCENTILE
) -> DataFrame:
    """Return groups (e.g. campaign and placement) whose total cost / total conversions exceeds the percentile."""
    aggregates = {
        "n_rows": "count(*)",
        "cost": "sum(cost)",
        "conversions": "sum(conversions)",
    }
    totals_df = aggregate_by(
        drop_incomplete_rows(df, [*keys, "cost", "conversions"]), keys, aggregates
    )
    return filter_above_percentile(
        extend(totals_df, {"cpa": media_ratio_expr("cpa")}), "cpa", percentile
    ).drop("cost")


def _build_waste_aggregates(
    metric: str, threshold: str, cost_col: str
) -> dict[str, str]:
    is_wasted = f"{quoted(metric)} > {threshold}"
    wasted_spend = total(f"IF({is_wasted}, double({quoted(cost_col)}), NULL)")
    total_spend = total(f"double({quoted(cost_col)})")
    return {
        "wasted_rows": f"count_if({is_wasted})",
        "wasted_spend": wasted_spend,
        "total_spend": total_spend,
        "wasted_pct": percent(wasted_spend, total_spend),
    }


def summarize_waste(
    df: DataFrame,
    metrics: Sequence[str] = ("cpa", "cpc", "cpm"),
    percentile: float = WASTE_PERCENTILE,
    cost_col: str = "cost",
) -> DataFrame:
    """Return each metric's exact threshold and the row count and spend above it. Scans are shared across metrics."""
    metrics_df = materialize(df.select(*map(quoted, (*metrics, cost_col))))
    records = (
        {
            "metric": text(metric),
            "threshold": number(threshold),
            **_build_waste_aggregates(metric, number(threshold), cost_col),
        }
        for metric, threshold in compute_quantiles(
            metrics_df, metrics, percentile / 100
        ).items()
    )
    return metrics_df.selectExpr(stack_records(records))


def approximate_waste(
    df: DataFrame,
    group_by: Sequence[str],
    metric: str = "cpa",
    percentile: float = WASTE_PERCENTILE,
    cost_col: str = "cost",
    accuracy: int = 10_000,
) -> DataFrame:
    """Summarize waste per group using an approximate percentile with relative rank error at most ``1 / accuracy``."""
    valid_df = materialize(
        drop_incomplete_rows(df, [*group_by, metric]).select(
            *map(quoted, (*group_by, metric, cost_col))
        )
    )
    threshold_expr = (
        f"percentile_approx({quoted(metric)}, {number(percentile / 100)}, {accuracy})"
    )
    joined_df = join_lookup(
        valid_df,
        aggregate_by(valid_df, group_by, {"threshold": threshold_expr}),
        group_by,
    )
    return aggregate_by(
        joined_df,
        [*group_by, "threshold"],
        {
            "n_rows": "count(*)",
            **_build_waste_aggregates(metric, "threshold", cost_col),
        },
    )
