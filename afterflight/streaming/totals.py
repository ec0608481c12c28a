"""Streaming aggregations that handle late, duplicate and restated delivery lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from afterflight.functions.calendar import week_start
from afterflight.functions.media import media_ratio_expr
from afterflight.functions.sql import (
    array,
    extend,
    quoted,
    stack_records,
    aggregate_by,
    total,
)
from afterflight.jobs.restatements import CurrentLinesTable
from afterflight.models.base import Model
from afterflight.operators.evaluation import with_residuals
from afterflight.operators.rows import drop_incomplete_rows
from afterflight.operators.series import REPORT_DAY
from afterflight.plans.staging import materialize
from afterflight.schema import DEFAULT_TARGET, ROW_ID
from afterflight.sources.lasting import LastingTable
from afterflight.streaming.arrivals import StreamJob, UpsertJob, deduplicate_stream

LATENESS_THRESHOLD_HOURS = 24
_AMOUNT_COLUMNS = ("cost", "conversions", "revenue")
# Amounts are bucketed by magnitude (a power of 2**32), divided by that scale factor and summed as decimals per bucket.
_AMOUNT_TYPE = "decimal(38, 16)"
_SCALE_FACTOR_EXPR = "pow(2, 32 * magnitude)"


def daily_platform_totals(lines: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains delivery totals, efficiency ratios and late-row counts per platform and day."""
    keys = ["platform", REPORT_DAY]
    lines_with_day = extend(
        deduplicate_stream(drop_incomplete_rows(lines, ["platform", "date"]), ROW_ID),
        {REPORT_DAY: "date(date)"},
    )
    totals = aggregate_by(
        lines_with_day,
        keys,
        {
            "n_rows": "count(*)",
            "late_rows": f"count_if(loaded_at > date + INTERVAL {LATENESS_THRESHOLD_HOURS} HOURS)",
            **{
                name: total(name)
                for name in ("impressions", "clicks", *_AMOUNT_COLUMNS)
            },
        },
    )
    return UpsertJob(
        extend(
            totals, {name: media_ratio_expr(name) for name in ("ctr", "cpa", "roas")}
        ),
        keys,
        folder,
    )


def model_error_monitor(
    lines: DataFrame, model: Model, folder: str, target: str = DEFAULT_TARGET
) -> StreamJob:
    """Build a job that scores lines with a linear or tree model and maintains error metrics per platform and week."""
    keys = ["platform", "week_start"]
    valid_lines = deduplicate_stream(
        drop_incomplete_rows(lines, ["platform", "date", target, *model.features]),
        ROW_ID,
    )
    scored = with_residuals(
        extend(
            model.score(valid_lines),
            {"actual": quoted(target), "week_start": week_start("date")},
        )
    )
    error_metrics = aggregate_by(
        scored,
        keys,
        {
            "n_rows": "count(*)",
            "actual_sum": "sum(double(actual))",
            "prediction_sum": "sum(prediction)",
            "mae": "avg(abs_residual)",
            "rmse": "sqrt(avg(residual * residual))",
            "mean_pct_error": "avg(pct_error)",
        },
    )
    return UpsertJob(error_metrics, keys, folder)


class RestatedCampaignTotalsJob(StreamJob):
    """Maintains campaign totals over the latest version of each line.

    Streaming aggregations do not support retractions, so each micro-batch looks up the versions that it supersedes
    and appends the delta. A retracted amount cancels exactly, however large it is relative to the other amounts.
    """

    def __init__(
        self, restatements: DataFrame, delivered: DataFrame, folder: str
    ) -> None:
        super().__init__(restatements, folder)
        self._restatements = restatements
        self._delivered = delivered
        self._lines = CurrentLinesTable(self.spark, f"{folder}/lines")
        amount_fields = ", ".join(f"{name} {_AMOUNT_TYPE}" for name in _AMOUNT_COLUMNS)
        schema = f"campaign string, magnitude int, n_rows bigint, restated_rows bigint, {amount_fields}"
        self._totals = LastingTable(
            self.spark, f"{folder}/table", schema, resolve=_compute_net_totals
        )

    def _writer(self) -> DataStreamWriter:
        self._lines.start_from(self._delivered)
        if not self._totals.exists():
            initial_lines = self._lines.delivered.read().selectExpr(
                "struct(*) AS line", "1 AS sign"
            )
            self._totals.save(_compute_signed_totals(initial_lines))
        return self._restatements.writeStream.foreachBatch(self._apply)

    def _apply(self, restatements: DataFrame, batch_id: int) -> None:
        """Write the totals before the lines, so a retry after a failure between the writes finds the same changes."""
        changes = materialize(self._lines.changes(restatements))
        signed_lines = changes.selectExpr(
            stack_records([{"line": "new", "sign": "1"}, {"line": "old", "sign": "-1"}])
        )
        self._totals.append_batch(_compute_signed_totals(signed_lines), batch_id)
        self._lines.apply(changes)

    def result(self) -> DataFrame:
        return aggregate_by(
            self._totals.read(),
            ["campaign"],
            {
                "n_rows": "sum(n_rows)",
                "restated_rows": "sum(restated_rows)",
                **{
                    name: f"sum(double({name}) * {_SCALE_FACTOR_EXPR})"
                    for name in _AMOUNT_COLUMNS
                },
            },
        ).filter("n_rows > 0")


def _compute_signed_totals(signed_lines: DataFrame) -> DataFrame:
    """Sum signed amounts per campaign and magnitude bucket, recording row counts in bucket 0 only."""
    magnitude_exprs = {
        name: f"int(greatest(floor(coalesce(log2(abs({name})), 0) / 32), -33))"
        for name in _AMOUNT_COLUMNS
    }
    lines = signed_lines.select("line.*", "sign").filter("campaign IS NOT NULL")
    exploded = lines.selectExpr(
        "*",
        f"explode(array_distinct({array(['0', *magnitude_exprs.values()])})) AS magnitude",
    )
    amount_exprs = {
        name: f"IF(magnitude = {magnitude_exprs[name]}, CAST(sign * {name} / {_SCALE_FACTOR_EXPR} AS {_AMOUNT_TYPE}), NULL)"
        for name in magnitude_exprs
    }
    return aggregate_by(
        exploded,
        ["campaign", "magnitude"],
        {
            "n_rows": "sum(IF(magnitude = 0, sign, 0))",
            "restated_rows": "sum(IF(magnitude = 0 AND restatement_id IS NOT NULL, sign, 0))",
            **{name: total(expr) for name, expr in amount_exprs.items()},
        },
    )


def _compute_net_totals(differences: DataFrame) -> DataFrame:
    keys = ["campaign", "magnitude"]
    sum_exprs = {
        name: f"sum({name})" for name in differences.columns if name not in keys
    }
    return aggregate_by(differences, keys, sum_exprs).filter(
        " OR ".join(f"{name} != 0" for name in sum_exprs)
    )
