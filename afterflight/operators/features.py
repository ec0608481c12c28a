"""Row-level features, and the entry point that derives all feature families at once.

Features whose input column is missing are skipped. Row-level transformations also accept streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from afterflight.functions.calendar import calendar_feature_exprs
from afterflight.functions.media import media_ratio_exprs
from afterflight.functions.sql import (
    alias_exprs,
    all_of,
    extend,
    percent,
    quoted,
    aggregate_by,
)
from afterflight.operators.series import SeriesFeature, add_series_features
from afterflight.plans.joins import join_lookup
from afterflight.schema import DATE, ROW_ID, time_columns

# Feature name -> (source column, offset added to the denominator).
_SHARE_FEATURES = {
    "share_of_spend": ("cost", 0),
    "share_of_impressions": ("impressions", 0),
    "share_of_conversions": ("conversions", 1),
}


def add_media_ratios(df: DataFrame, without: Sequence[str] = ()) -> DataFrame:
    """Add media ratios such as cost per click, skipping any that depend on a column in ``without`` (e.g. the target)."""
    return extend(df, media_ratio_exprs(set(df.columns) - set(without)))


def add_calendar_features(df: DataFrame, date_column: str = DATE) -> DataFrame:
    """Add weekday, week, month, quarter and their cyclical encodings."""
    if date_column not in df.columns:
        return df
    date_expr = (
        quoted(date_column)
        if date_column in time_columns(df)
        else f"try_cast(string({quoted(date_column)}) AS timestamp_ntz)"
    )
    return extend(df, calendar_feature_exprs(date_expr))


def add_interactions(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Add the product ``<a>_x_<b>`` of each pair, as a double so that large counts cannot overflow."""
    valid_pairs = [(a, b) for a, b in pairs if a in df.columns and b in df.columns]
    return extend(
        df,
        {
            f"{a}_x_{b}": f"double({quoted(a)}) * double({quoted(b)})"
            for a, b in valid_pairs
        },
    )


def add_shares(
    df: DataFrame,
    group_by: Sequence[str] = (),
    prefix: str = "",
    totals_from: DataFrame | None = None,
) -> DataFrame:
    """Add each row's percentage of the spend, impressions and conversions of its group, or of the whole table.

    Totals are aggregated first and joined back, so no group is shuffled into a single task. Rows with a null group key
    get null. Pass ``totals_from`` to aggregate a cheaper DataFrame with the same rows instead.
    """
    share_specs = {
        name: spec for name, spec in _SHARE_FEATURES.items() if spec[0] in df.columns
    }
    if not share_specs:
        return df
    total_exprs = {
        name: f"sum(double({column})) + {offset}"
        for name, (column, offset) in share_specs.items()
    }
    keyed_df = (df if totals_from is None else totals_from).filter(
        all_of(f"{quoted(k)} IS NOT NULL" for k in group_by)
    )
    totals_df = aggregate_by(
        keyed_df,
        group_by,
        {"_totals": f"struct({', '.join(alias_exprs(total_exprs))})"},
    )
    joined_df = (
        join_lookup(df, totals_df, group_by)
        if group_by
        else df.withColumn("_totals", totals_df.scalar())
    )
    share_exprs = {
        prefix + name: percent(f"double({column})", f"_totals.{name}")
        for name, (column, _) in share_specs.items()
    }
    return extend(joined_df, share_exprs).drop("_totals")


def engineer_features(
    df: DataFrame,
    media: bool = True,
    calendar: bool = True,
    series: Sequence[SeriesFeature] = (),
    date_column: str = DATE,
    order_by: Sequence[str] = (DATE, ROW_ID),
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Derive media ratios, calendar features, and the ``Lags``, ``Rolling`` and ``Adstock`` listed in ``series``.

    Row-level features are added after the sort to keep the sorted rows narrow, except for ratios that a series
    feature depends on.
    """
    series_inputs = {column for feature in series for column in feature.columns}
    ratio_exprs = media_ratio_exprs(df.columns) if media else {}
    features_df = extend(
        df, {name: expr for name, expr in ratio_exprs.items() if name in series_inputs}
    )
    input_columns = features_df.columns
    features_df = add_series_features(features_df, series, order_by, group_by)
    series_outputs = [name for name in features_df.columns if name not in input_columns]
    features_df = extend(features_df, ratio_exprs)
    features_df = (
        add_calendar_features(features_df, date_column) if calendar else features_df
    )
    return features_df.selectExpr(
        *(
            quoted(name)
            for name in sorted(features_df.columns, key=series_outputs.__contains__)
        )
    )
