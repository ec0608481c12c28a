"""Backward-looking time series features over rows or days: lags, rolling statistics and adstock (carry-over)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from afterflight.functions.sql import (
    all_of,
    extend,
    number,
    quoted,
    aggregate_by,
    total,
)
from afterflight.operators.rows import drop_incomplete_rows
from afterflight.plans.ordering import (
    SERIES_WINDOW,
    ascending,
    add_lookback_columns,
    add_global_position,
)
from afterflight.schema import DATE

LAGS = (1, 7, 14)
ROLLING_WINDOWS = (7, 14, 30)
DECAY_RATES = (0.5, 0.7, 0.9)
ADSTOCK_LOOKBACK = 7
REPORT_DAY = "report_day"


@dataclass(frozen=True)
class Lags:
    """``<column>_lag_<k>``: the value ``k`` rows earlier, or 0 if it is missing."""

    columns: Sequence[str]
    steps: Sequence[int] = LAGS

    @property
    def reach(self) -> int:
        return max(self.steps, default=0)

    def expressions(self, column: str) -> dict[str, str]:
        if min(self.steps, default=0) < 0:
            raise ValueError("A lag cannot look ahead")
        return {
            f"{column}_lag_{k}": f"coalesce(lag({quoted(column)}, {k}) OVER ({SERIES_WINDOW}), 0)"
            for k in self.steps
        }


@dataclass(frozen=True)
class Rolling:
    """``<column>_rolling_mean_<n>`` and ``_std_<n>`` over the current and ``n - 1`` preceding rows, 0 if undefined."""

    columns: Sequence[str]
    windows: Sequence[int] = ROLLING_WINDOWS

    @property
    def reach(self) -> int:
        return max(self.windows, default=1) - 1

    def expressions(self, column: str) -> dict[str, str]:
        return {
            f"{column}_rolling_{label}_{n}": (
                f"coalesce({function}(double({quoted(column)})) OVER ({SERIES_WINDOW} ROWS {n - 1} PRECEDING), 0)"
            )
            for n in self.windows
            for label, function in (("mean", "avg"), ("std", "stddev_samp"))
        }


@dataclass(frozen=True)
class Adstock:
    """``<column>_adstock_<percent>``: the current value plus earlier values decayed per row; null if any is null."""

    columns: Sequence[str]
    decay_rates: Sequence[float] = DECAY_RATES
    reach: int = ADSTOCK_LOOKBACK

    def expressions(self, column: str) -> dict[str, str]:
        value_expr = f"double({quoted(column)})"
        lag_exprs = [
            value_expr,
            *(
                f"lag({value_expr}, {k}, 0D) OVER ({SERIES_WINDOW})"
                for k in range(1, self.reach + 1)
            ),
        ]
        return build_adstock_exprs(column, lag_exprs, self.decay_rates)


SeriesFeature = Lags | Rolling | Adstock


def adstock_column_name(column: str, decay_rate: float) -> str:
    """Return the adstock column name for a source column and decay rate."""
    return f"{column}_adstock_{int(decay_rate * 100)}"


def build_adstock_exprs(
    column: str, lag_exprs: Sequence[str], decay_rates: Sequence[float]
) -> dict[str, str]:
    """Build one adstock expression per decay rate from the expressions for lags 0, 1, 2, ..."""
    adstock_exprs = {
        adstock_column_name(column, rate): " + ".join(
            f"{expr} * {number(rate**k)}" for k, expr in enumerate(lag_exprs)
        )
        for rate in decay_rates
    }
    if len(adstock_exprs) < len(decay_rates):
        raise ValueError(
            "Decay rates must differ in whole percent, which name their columns"
        )
    return adstock_exprs


def add_series_features(
    df: DataFrame,
    features: Sequence[SeriesFeature],
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add any combination of lookback features with one global sort, regardless of skew in group sizes.

    ``order_by`` must define a total order within each series; nulls sort last. Rows with a null in ``group_by``
    belong to no series and get 0. Feature columns missing from ``df`` are skipped.
    """
    if not order_by:
        raise ValueError("Look-back features need an order of the rows")
    expressions = {}
    for feature in features:
        for column in feature.columns:
            if column in df.columns:
                expressions |= feature.expressions(column)
    if not expressions:
        return df
    keys_not_null = all_of(f"{quoted(key)} IS NOT NULL" for key in group_by)
    guarded_exprs = {
        name: f"IF({keys_not_null}, {expression}, 0)"
        for name, expression in expressions.items()
    }
    positioned_df, _ = add_global_position(df, ascending([*group_by, *order_by]))
    return add_lookback_columns(
        positioned_df,
        guarded_exprs,
        max(feature.reach for feature in features),
        group_by,
    )


def aggregate_daily_totals(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], date_col: str = DATE
) -> DataFrame:
    """Sum the columns per key and calendar day (``REPORT_DAY``), dropping rows with a missing key or date."""
    dated_df = extend(
        drop_incomplete_rows(df, [*keys, date_col]),
        {REPORT_DAY: f"date({quoted(date_col)})"},
    )
    return aggregate_by(
        dated_df, [*keys, REPORT_DAY], {name: total(quoted(name)) for name in columns}
    )


def add_daily_adstock(
    daily_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    decay_rates: Sequence[float] = DECAY_RATES,
    lookback_days: int = ADSTOCK_LOOKBACK,
) -> DataFrame:
    """Add adstock to the output of ``aggregate_daily_totals``, decaying per calendar day, including days with no row.

    A regular window is safe from skew here because each key has at most one row per day after aggregation.
    """
    window_spec = f"PARTITION BY {', '.join(map(quoted, keys)) or 'true'} ORDER BY unix_date({REPORT_DAY})"
    frames = {
        k: f"{window_spec} RANGE BETWEEN {k} PRECEDING AND {k} PRECEDING"
        for k in range(1, lookback_days + 1)
    }
    lag_exprs, adstock_exprs = {}, {}
    for i, column in enumerate(columns):
        value_expr = f"double({quoted(column)})"
        column_lags = {
            f"_back_{i}_{k}": f"coalesce(sum({value_expr}) OVER ({frame}), 0)"
            for k, frame in frames.items()
        }
        lag_exprs |= column_lags
        adstock_exprs |= build_adstock_exprs(
            column, [value_expr, *column_lags], decay_rates
        )
    return extend(extend(daily_df, lag_exprs), adstock_exprs).drop(*lag_exprs)
