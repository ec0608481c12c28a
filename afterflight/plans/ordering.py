"""Row numbering and lookback windows for groups too large for a single task.

``Window.partitionBy(key)`` sends all rows of a key to one task, and an unpartitioned window does the same with the
whole table. These plans use range partitioning instead, which can split a large group across partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterflight.functions.sql import array, extend, quoted, aggregate_by
from afterflight.plans.joins import join_lookup
from afterflight.plans.staging import materialize

POSITION = "_position"
SERIES_WINDOW = f"PARTITION BY _stretch, _keys ORDER BY {POSITION}"
STRETCH_ROWS = 4096

# Number of low bits in which monotonically_increasing_id() stores the row number within a partition.
_ROW_BITS = 33


def ascending(columns: Sequence[str]) -> list[Column]:
    """Return ascending sort keys with nulls last."""
    return [F.asc_nulls_last(quoted(name)) for name in columns]


def add_global_position(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add a zero-based ``POSITION`` in the given sort order and return the DataFrame with its row count.

    Each range partition numbers its own rows; only the per-partition counts are collected to compute the offsets.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = materialize(
        extend(sorted_df, {POSITION: "monotonically_increasing_id()"})
    )
    partition_id = f"int(shiftright({POSITION}, {_ROW_BITS}))"
    partition_sizes = dict(sorted_df.groupBy(F.expr(partition_id)).count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0) + 1)
            ),
            initial=0,
        )
    )
    position_expr = f"{array(f'{offset}L' for offset in offsets)}[{partition_id}] + ({POSITION} & {2**_ROW_BITS - 1}L)"
    return extend(sorted_df, {POSITION: position_expr}), offsets[-1]


def ranked(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a one-based ``sort_rank`` within each group, the group size ``n_rows`` and any extra group aggregates."""
    positioned_df, _ = add_global_position(df, [*map(quoted, keys), *order_by])
    group_stats_df = aggregate_by(
        positioned_df,
        keys,
        {"_first": f"min({POSITION})", "n_rows": "count(*)", **(aggregates or {})},
    )
    return extend(
        join_lookup(positioned_df, group_stats_df, keys),
        {"sort_rank": f"{POSITION} - _first + 1"},
    ).drop(POSITION, "_first")


def add_lookback_columns(
    rows: DataFrame,
    expressions: Mapping[str, str],
    reach: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add window expressions over ``SERIES_WINDOW`` that read at most ``reach`` preceding rows with the same keys.

    ``rows`` must come from ``add_global_position``, sorted by the keys and then the series order. Rows are split into
    fixed-size chunks, and the last ``reach`` rows of each are copied into the next so chunks can be evaluated
    independently.
    """
    chunk_size = max(STRETCH_ROWS, reach)
    is_overlap = f"{POSITION} % {chunk_size} >= {chunk_size - reach}"
    exploded_df = rows.selectExpr(
        "*", f"explode(IF({is_overlap}, array(0, 1), array(0))) AS _borrowed"
    )
    partition_exprs = {
        "_stretch": f"{POSITION} div {chunk_size} + _borrowed",
        "_keys": f"struct({', '.join(map(quoted, keys))})",
    }
    windowed_df = extend(extend(exploded_df, partition_exprs), expressions)
    return windowed_df.filter("_borrowed = 0").drop(
        "_borrowed", POSITION, *partition_exprs
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    count: int = 1,
    rank_col: str = "",
) -> DataFrame:
    """Return the first ``count`` rows per key by a SQL sort order, with a one-based rank in ``rank_col`` if given.

    Spark also applies a small rank limit before the shuffle, so a large group is not sent to a single task in full.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {order_by})"
    top_df = df.selectExpr("*", f"{row_number_expr} AS _place").filter(
        f"_place <= {count}"
    )
    return (
        top_df.withColumnRenamed("_place", rank_col)
        if rank_col
        else top_df.drop("_place")
    )
