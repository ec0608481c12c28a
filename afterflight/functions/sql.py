"""Helpers for building Spark SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INFINITY = "double('Infinity')"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build a string literal. The brace is escaped to prevent Spark's variable substitution of ``${name}``."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def number(value: float | None) -> str:
    """Build a double literal that round-trips exactly. None and NaN become null."""
    if value is None or math.isnan(value):
        return "double(NULL)"
    if math.isinf(value):
        return INFINITY if value > 0 else f"(-{INFINITY})"
    return f"({float(value)!r}D)"


def array(items: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(items)})"


def all_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with AND, or return ``true`` if there are none."""
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def is_finite(value: str) -> str:
    """Check whether a number is finite. Spark sorts NaN above infinity, so one comparison rules out both."""
    return f"abs(double({value})) < {INFINITY}"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def percent(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is zero."""
    return f"(try_divide({numerator}, {denominator}) * 100)"


def percent_change(new: str, old: str) -> str:
    """Return the percentage change from ``old`` to ``new``, or null if ``old`` is zero."""
    return f"((try_divide({new}, {old}) - 1) * 100)"


def total(value: str) -> str:
    """Build a sum aggregate that returns 0 when there are no non-null values."""
    return f"coalesce(sum({value}), 0)"


def has_multiple_values(value: str) -> str:
    """Build an aggregate that checks for multiple distinct values, without the floating-point error of a variance."""
    return f"(min({value}) < max({value}))"


def alias_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Alias each expression with its name, for use in a select list."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def extend(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace existing columns in place and append new ones, like ``withColumns`` for SQL expressions."""
    if not expressions:
        return df
    return df.selectExpr(
        *alias_exprs({**{name: quoted(name) for name in df.columns}, **expressions})
    )


def aggregate_by(
    df: DataFrame, keys: Iterable[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregate expressions."""
    return df.groupBy(*map(quoted, keys)).agg(*map(F.expr, alias_exprs(aggregates)))


def stack_records(records: Iterable[Mapping[str, str]]) -> str:
    """Build a generator expression that explodes a row into one row per record. Records must have the same fields."""
    return (
        "inline("
        + array(f"struct({', '.join(alias_exprs(record))})" for record in records)
        + ")"
    )
