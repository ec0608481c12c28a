"""Exact quantiles in bounded memory.

Spark's ``percentile`` and ``median`` collect every distinct value in one task. This module instead brackets the
target rank with a quantile sketch, which eliminates about 99% of the candidates per scan, and then counts the few
values left in the bracket in a final scan. No sort is needed, and a trillion rows take five scans.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from afterflight.functions.sql import (
    array,
    extend,
    number,
    quoted,
    stack_records,
    aggregate_by,
)
from afterflight.plans.ordering import ranked

COUNTED_VALUES = 20_000
_SKETCH_POINTS = 256
_ACCURACY = 2000


class _Bracket(NamedTuple):
    """A closed interval of a column with at most ``inside`` values strictly between its bounds."""

    column: str
    low: float = -math.inf
    high: float = math.inf
    inside: float = math.inf


class _Sketch(NamedTuple):
    """Counts of values up to a bracket's lower bound and strictly inside it, with approximate quantiles of the latter."""

    before: int
    inside: int
    marks: list[float] | None


def get_values_at_ranks(
    df: DataFrame, rank_fns: Mapping[str, Callable[[int], Sequence[int]]]
) -> dict[str, tuple[int, list]]:
    """Return each column's non-null count and its values at the requested ranks. Values must be finite numbers.

    ``rank_fns`` maps each column to a function from that count to zero-based ranks among the sorted non-null values.
    """
    sketches = _compute_sketches(df, map(_Bracket, rank_fns))
    counts = {bracket.column: sketch.inside for bracket, sketch in sketches.items()}
    ranks = {
        column: list(rank_fn(counts[column])) if counts[column] else []
        for column, rank_fn in rank_fns.items()
    }
    brackets = {
        (column, rank): _Bracket(column)
        for column in rank_fns
        for rank in ranks[column]
    }
    while sketches:
        for (column, rank), bracket in brackets.items():
            if bracket in sketches:
                brackets[column, rank] = _narrow_bracket(
                    bracket, sketches[bracket], rank
                )
        sketches = _compute_sketches(
            df,
            {
                bracket
                for bracket in brackets.values()
                if bracket.inside > COUNTED_VALUES
            },
        )
    value_counts = _count_bracket_values(df, set(brackets.values()))
    return {
        column: (
            counts[column],
            [
                _select_value_at_rank(value_counts[brackets[column, rank]], rank)
                for rank in ranks[column]
            ],
        )
        for column in rank_fns
    }


def _compute_sketches(
    df: DataFrame, brackets: Iterable[_Bracket]
) -> dict[_Bracket, _Sketch]:
    probabilities = array(number(i / _SKETCH_POINTS) for i in range(_SKETCH_POINTS + 1))
    aggregates = {}
    for bracket in brackets:
        value = f"double({quoted(bracket.column)})"
        low = number(bracket.low)
        high = number(bracket.high)
        inside_expr = f"IF({value} > {low} AND {value} < {high}, {value}, NULL)"
        quantiles_expr = (
            f"percentile_approx({inside_expr}, {probabilities}, {_ACCURACY})"
        )
        aggregates[bracket] = (
            f"struct(count_if({value} <= {low}), count({inside_expr}), {quantiles_expr})"
        )
    if not aggregates:
        return {}
    sketch_rows = (
        df.selectExpr(f"{array(aggregates.values())} AS sketches").first().sketches
    )
    return {
        bracket: _Sketch(*sketch) for bracket, sketch in zip(aggregates, sketch_rows)
    }


def _narrow_bracket(bracket: _Bracket, sketch: _Sketch, rank: int) -> _Bracket:
    offset = rank - sketch.before
    if not 0 <= offset < sketch.inside:
        bound = bracket.low if offset < 0 else bracket.high
        return _Bracket(bracket.column, bound, bound, 0)
    error_margin = 2 / _ACCURACY + 2 / sketch.inside
    low_index = max(
        0, math.floor((offset / sketch.inside - error_margin) * _SKETCH_POINTS)
    )
    high_index = min(
        _SKETCH_POINTS,
        math.ceil((offset / sketch.inside + error_margin) * _SKETCH_POINTS),
    )
    max_inside = sketch.inside * (
        (high_index - low_index) / _SKETCH_POINTS + 2 * error_margin
    )
    return _Bracket(
        bracket.column, sketch.marks[low_index], sketch.marks[high_index], max_inside
    )


def _count_bracket_values(
    df: DataFrame, brackets: Iterable[_Bracket]
) -> dict[_Bracket, dict]:
    """Return the value counts of each bracket. Values below a bracket are counted under the key ``None``."""
    brackets = list(brackets)
    value_counts = {bracket: {} for bracket in brackets}
    if not brackets:
        return value_counts
    bigint_columns = {name for name, data_type in df.dtypes if data_type == "bigint"}
    records = []
    for i, bracket in enumerate(brackets):
        column = quoted(bracket.column)
        value = f"IF(double({column}) >= {number(bracket.low)}, {column}, NULL)"
        records.append(
            {
                "bracket": f"IF(double({column}) <= {number(bracket.high)}, {i}, NULL)",
                "whole": value if bracket.column in bigint_columns else "bigint(NULL)",
                "fraction": f"double({value})",
            }
        )
    stacked_df = df.selectExpr(stack_records(records)).filter("bracket IS NOT NULL")
    for i, bigint_value, double_value, count in (
        stacked_df.groupBy(*stacked_df.columns).count().collect()
    ):
        value_counts[brackets[i]][
            double_value if bigint_value is None else bigint_value
        ] = count
    return value_counts


def _select_value_at_rank(value_counts: dict, rank: int) -> float:
    cumulative_count = value_counts.get(None, 0)
    for value in sorted(value_counts.keys() - {None}):
        if cumulative_count <= rank < cumulative_count + value_counts[value]:
            return value
        cumulative_count += value_counts[value]
    raise RuntimeError("The table changed between the scans for a quantile")


def compute_quantiles(
    df: DataFrame, columns: Sequence[str], probability: float
) -> dict[str, float | None]:
    """Return each column's exact quantile with linear interpolation, or ``None`` if it has no non-null values."""
    if not 0 <= probability <= 1:
        raise ValueError("A quantile lies between 0 and 1")

    def get_adjacent_ranks(count: int) -> tuple[int, int]:
        return math.floor(probability * (count - 1)), math.ceil(
            probability * (count - 1)
        )

    order_stats = get_values_at_ranks(df, dict.fromkeys(columns, get_adjacent_ranks))
    return {
        column: (
            bounds[0] + (bounds[1] - bounds[0]) * (probability * (count - 1) % 1)
            if count
            else None
        )
        for column, (count, bounds) in order_stats.items()
    }


def compute_group_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, probability: float, tie_break: str
) -> DataFrame:
    """Compute the exact ``quantile`` of a column per group, for any number of groups of any size.

    ``tie_break`` names a unique column, used to distribute long runs of equal values across tasks to avoid skew.
    """
    value = quoted(column)
    non_null_df = df.filter(f"{value} IS NOT NULL").select(
        *map(quoted, keys), value, quoted(tie_break)
    )
    ranked_df = extend(
        ranked(non_null_df, keys, [value, quoted(tie_break)]),
        {"place": f"{number(probability)} * (n_rows - 1)"},
    )
    adjacent_df = ranked_df.filter("sort_rank - 1 IN (floor(place), ceil(place))")
    return aggregate_by(
        adjacent_df,
        keys,
        {"quantile": f"min({value}) + (max({value}) - min({value})) * max(place % 1)"},
    )
