"""Row filters and type conversions shared by the other operators."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from afterflight.functions.parsing import parse_datetime, null_if_missing
from afterflight.functions.sql import (
    all_of,
    extend,
    finite_or_null,
    is_finite,
    quoted,
    text,
)
from afterflight.schema import DATE, ROW_ID, floating_columns


def with_finite_numbers(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, so downstream steps only handle one kind of missing value."""
    return extend(
        df, {name: finite_or_null(quoted(name)) for name in floating_columns(df)}
    )


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of ``columns``."""
    if not columns:
        return df
    float_columns = set(floating_columns(df))
    not_null_exprs = [f"{quoted(name)} IS NOT NULL" for name in columns]
    return df.filter(
        all_of(
            not_null_exprs
            + [is_finite(quoted(name)) for name in columns if name in float_columns]
        )
    )


def parse_time_columns(df: DataFrame, date_format: str | None = None) -> DataFrame:
    """Parse string columns as timestamps, using ``date_format`` (e.g. ``dd.MM.yyyy HH:mm``) or ISO format by default.

    The ``date`` column is always converted, and unparseable values in it raise ``ValueError``. Other columns are
    converted only if their name contains "date" or "time" and all of their non-missing values parse.
    """
    parse_exprs = {
        name: parse_datetime(quoted(name), date_format)
        for name, data_type in df.dtypes
        if data_type == "string" and re.search("date|time", name, re.IGNORECASE)
    }
    if not parse_exprs:
        return df
    invalid_exprs = (
        f"IF({expr} IS NULL, {null_if_missing(quoted(name))}, NULL)"
        for name, expr in parse_exprs.items()
    )
    failures = dict(
        zip(
            parse_exprs,
            df.selectExpr(
                *(f"struct(count({expr}), min({expr}))" for expr in invalid_exprs)
            ).first(),
        )
    )
    n_invalid, example = failures.get(DATE, (0, None))
    if n_invalid:
        raise ValueError(
            f"{n_invalid} dates cannot be read as {date_format or 'ISO dates'}, among them {example!r}"
        )
    return extend(
        df, {name: expr for name, expr in parse_exprs.items() if not failures[name][0]}
    )


def filter_date_range(
    df: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    column: str = DATE,
) -> DataFrame:
    """Keep rows between ``start`` and ``end``, inclusive. Both are optional; a date without a time means midnight."""
    # Cast bounds to the column's type so the predicate can be pushed down to the file scan or database.
    bound_type = (
        "timestamp" if dict(df.dtypes).get(column) == "timestamp" else "timestamp_ntz"
    )
    for comparison, bound in ((">=", start), ("<=", end)):
        if bound is not None:
            timestamp = dt.datetime.fromisoformat(str(bound)).isoformat(" ")
            df = df.filter(
                f"{quoted(column)} {comparison} CAST({text(timestamp)} AS {bound_type})"
            )
    return df


def filter_last_days(
    df: DataFrame, days: int, as_of: dt.date | None = None, column: str = DATE
) -> DataFrame:
    """Keep rows on or after midnight ``days`` days before ``as_of``, which defaults to today."""
    return filter_date_range(
        df, start=(as_of or dt.date.today()) - dt.timedelta(days), column=column
    )


def preview(df: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` rows by row id, or arbitrary rows if there is no id column."""
    return (df.orderBy(ROW_ID) if ROW_ID in df.columns else df).limit(n_rows)
