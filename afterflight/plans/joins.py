"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from afterflight.functions.sql import (
    all_of,
    array,
    extend,
    number,
    quoted,
    aggregate_by,
    total,
)
from afterflight.plans.staging import materialize

BROADCAST_BYTES = 32 * 1024 * 1024
HOT_SHARE = 0.0005
_ID_BYTES = 32
_MAX_ID_RANGES = 128


def _value_size_expr(value: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _value_size_expr(f"{value}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        item_bytes = _value_size_expr("item", data_type.elementType)
        return f"coalesce(aggregate({value}, 16L, (so_far, item) -> so_far + {item_bytes}), 16L)"
    return "16L"


def row_size_expr(df: DataFrame) -> str:
    """Build a SQL expression that conservatively estimates a row's in-memory size in bytes."""
    return " + ".join(
        [
            "16L",
            *(
                _value_size_expr(quoted(field.name), field.dataType)
                for field in df.schema
            ),
        ]
    )


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's size in bytes. This triggers a scan, so the input should be cheap to re-read."""
    return df.selectExpr(total(row_size_expr(df))).first()[0]


def broadcast_if_small(df: DataFrame, size: int) -> DataFrame:
    """Hint a broadcast join if ``size`` is at most ``BROADCAST_BYTES``, and a sort-merge join otherwise."""
    return F.broadcast(df) if size <= BROADCAST_BYTES else df.hint("merge")


def prepare_id_join_side(df: DataFrame, column: str, count: int) -> DataFrame:
    """Select an integer id column and apply a join hint based on its row ``count``."""
    return broadcast_if_small(df.select(column), count * _ID_BYTES)


def filter_by_batch_ids(
    table: DataFrame, batch_df: DataFrame, column: str
) -> DataFrame:
    """Return the rows of a Parquet table whose id appears in a materialized batch.

    Range predicates covering the batch's ids are pushed down to the scan, one per id for a small batch. If the files
    are sorted by id, the scan skips the row groups and pages between those ranges.
    """
    probabilities = array(number(i / _MAX_ID_RANGES) for i in range(1, _MAX_ID_RANGES))
    boundaries = batch_df.selectExpr(
        f"array_distinct(percentile_approx({column}, {probabilities}))"
    ).first()[0]
    if not boundaries:
        return table.limit(0)
    bucketed_df = extend(
        batch_df,
        {
            "_span": f"size(filter({array(f'{boundary}L' for boundary in boundaries)}, cut -> cut < {column}))"
        },
    )
    id_ranges = aggregate_by(
        bucketed_df,
        ["_span"],
        {"low": f"min({column})", "high": f"max({column})", "n": "count(*)"},
    ).collect()
    pruned_df = table.filter(
        " OR ".join(
            f"({column} >= {id_range.low}L AND {column} <= {id_range.high}L)"
            for id_range in id_ranges
        )
    )
    return pruned_df.join(
        prepare_id_join_side(
            batch_df, column, sum(id_range.n for id_range in id_ranges)
        ),
        column,
        "left_semi",
    )


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Left-join a lookup table that has one row per key, using null-safe key equality.

    A small lookup is broadcast. Otherwise, rows with hot keys (at most ``1 / HOT_SHARE`` keys) are joined to a
    broadcast of the lookup rows for those keys, and only the remaining, unskewed rows are shuffled. Pass
    ``lookup_bytes`` if the lookup is already materialized and its size is known.
    """
    if lookup_bytes is None:
        lookup_df = materialize(lookup_df)
        lookup_bytes = estimate_table_bytes(lookup_df)
    if lookup_bytes <= BROADCAST_BYTES:
        return _left_join(rows, lookup_df, keys, "broadcast")

    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    hot_hashes = (
        rows.selectExpr(f"{key_hash} AS key").freqItems(["key"], HOT_SHARE).first()[0]
    )
    is_hot = (
        f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_hashes)})"
        if hot_hashes
        else "false"
    )
    hot_df = _left_join(
        rows.filter(is_hot), lookup_df.filter(is_hot), keys, "broadcast"
    )
    return hot_df.unionByName(
        _left_join(rows.filter(f"NOT ({is_hot})"), lookup_df, keys, "merge")
    )


def _left_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], strategy: str
) -> DataFrame:
    aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    join_condition = all_of(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined_df = rows.join(
        lookup_df.withColumnsRenamed(aliases).hint(strategy),
        F.expr(join_condition),
        "left",
    )
    return joined_df.drop(*aliases.values())
