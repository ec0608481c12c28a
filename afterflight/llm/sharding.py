"""Weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each key is hashed to an exponentially distributed score per shard, with the shard's weight as the rate, and the row
is assigned to the shard with the lowest score. A score depends only on that key and that shard. Adding a shard or
increasing its weight therefore only moves rows into it, and removing a shard only moves that shard's rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterflight.functions.sql import array, number, quoted
from afterflight.llm.corpus import uniform
from afterflight.plans.ordering import ranked
from afterflight.plans.staging import materialize

ShardSpec = int | Mapping[int, float]


def shard_of(key: str, shards: ShardSpec) -> str:
    """Build a SQL expression mapping a key column to a shard, given a count of equal shards or per-shard weights.

    Keys are hashed as strings, so widening an id column's type moves no rows. All null keys map to the same shard.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There is at least one shard, and each has a finite weight above 0"
        )
    shards_expr = array(
        f"struct({int(shard)} AS id, {number(weight)} AS weight)"
        for shard, weight in weights.items()
    )
    score_expr = f"-ln({uniform('record', 'bidder.id')}) / bidder.weight"
    keys_expr = f"array_repeat(string({quoted(key)}), {len(weights)})"
    return f"array_min(zip_with({keys_expr}, {shards_expr}, (record, bidder) -> struct({score_expr} AS wait, bidder.id AS id))).id"


def assign_shards(df: DataFrame, shards: ShardSpec, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, the zero-based position within the shard by key, nulls first.

    Assignment depends only on the key. Rows with equal keys share a shard and get consecutive slots. Slots come from
    a range-partitioned sort, so no shard has to be processed by a single task. Existing ``shard`` or ``slot`` columns
    are replaced and all others are preserved. Empty input returns no rows.
    """
    sharded_df = materialize(
        df.selectExpr(
            f"{shard_of(key, shards)} AS shard",
            f"{quoted(key)} AS key",
            "monotonically_increasing_id() AS tie_break",
            "struct(*) AS record",
        )
    )
    passthrough_columns = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    ranked_df = ranked(sharded_df, ["shard"], ["key", "tie_break"])
    return ranked_df.selectExpr(
        *(f"record.{quoted(name)}" for name in passthrough_columns),
        "shard",
        "sort_rank - 1 AS slot",
    )


def find_moved_rows(
    df: DataFrame, old_shards: ShardSpec, new_shards: ShardSpec, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that resharding would move, with their current ``shard`` and their ``new_shard``."""
    shard_columns = {
        "shard": F.expr(shard_of(key, old_shards)),
        "new_shard": F.expr(shard_of(key, new_shards)),
    }
    return df.withColumns(shard_columns).filter("shard != new_shard")


def write_shards(
    df: DataFrame, path: str, shards: ShardSpec, key: str = "doc_id"
) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. Large shards are split across multiple tasks."""
    sharded_df = df.withColumn("shard", F.expr(shard_of(key, shards)))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
