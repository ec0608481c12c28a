"""Streaming adstock (spend carry-over) features per campaign, with support for out-of-order data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from afterflight.functions.sql import alias_exprs, array, extend, aggregate_by, total
from afterflight.operators.rows import drop_incomplete_rows
from afterflight.operators.series import (
    ADSTOCK_LOOKBACK,
    DECAY_RATES,
    build_adstock_exprs,
)
from afterflight.plans.joins import filter_by_batch_ids
from afterflight.plans.staging import materialize
from afterflight.schema import ROW_ID
from afterflight.streaming.arrivals import StreamJob, UpsertTable, deduplicate_stream

ROLLING_MEAN_DAYS = 7
_LAG_DAYS = range(ADSTOCK_LOOKBACK + 1)
_HASH_COLUMN = "campaign_hash"
_HASH_EXPRS = {_HASH_COLUMN: "xxhash64(campaign)"}


class CampaignCarryover(StreamJob):
    """Maintains each campaign's daily cost for its latest day and the preceding adstock lookback window.

    The latest day never decreases, so days outside the window can be evicted and the state per campaign has a fixed
    size. State rows are sorted by campaign hash, so a micro-batch reads only the campaigns that it updates.
    """

    def __init__(self, lines: DataFrame, folder: str) -> None:
        super().__init__(lines, folder)
        valid_lines = drop_incomplete_rows(lines, ["campaign", "date", "cost"])
        self._lines = deduplicate_stream(
            valid_lines.selectExpr(ROW_ID, "campaign", "date(date) AS day", "cost"),
            ROW_ID,
        )
        schema = f"{_HASH_COLUMN} bigint, campaign string, n_rows bigint, latest_day date, recent_costs array<double>"
        self._table = UpsertTable(
            self.spark, f"{folder}/table", [_HASH_COLUMN, "campaign"], schema
        )

    def _writer(self) -> DataStreamWriter:
        return self._lines.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_costs = materialize(
            aggregate_by(
                batch_df,
                ["campaign", "day"],
                {"n_rows": "count(*)", "cost": "sum(cost)"},
            )
        )
        previous_state = filter_by_batch_ids(
            self._table.read(), extend(batch_costs, _HASH_EXPRS), _HASH_COLUMN
        )
        stored_costs = previous_state.selectExpr(
            "*", "posexplode(recent_costs) AS (age, cost)"
        ).selectExpr(
            "campaign",
            "date_sub(latest_day, age) AS day",
            "IF(age = 0, n_rows, 0) AS n_rows",
            "cost",
        )
        daily_costs = extend(
            batch_costs.unionByName(stored_costs),
            {"age": "date_diff(max(day) OVER (PARTITION BY campaign), day)"},
        )
        updated_state = aggregate_by(
            daily_costs,
            ["campaign"],
            {
                "n_rows": "sum(n_rows)",
                "latest_day": "max(day)",
                "recent_costs": array(
                    total(f"IF(age = {lag}, cost, NULL)") for lag in _LAG_DAYS
                ),
            },
        )
        self._table.publish(
            extend(updated_state, _HASH_EXPRS).sortWithinPartitions(_HASH_COLUMN),
            batch_id,
        )

    def result(self) -> DataFrame:
        lagged_costs = [f"recent_costs[{lag}]" for lag in _LAG_DAYS]
        features = {
            "latest_cost": lagged_costs[0],
            f"cost_mean_{ROLLING_MEAN_DAYS}": f"({' + '.join(lagged_costs[:ROLLING_MEAN_DAYS])}) / {ROLLING_MEAN_DAYS}",
            **build_adstock_exprs("cost", lagged_costs, DECAY_RATES),
        }
        return self._table.read().selectExpr(
            "campaign", "n_rows", "latest_day", *alias_exprs(features)
        )
