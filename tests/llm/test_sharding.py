"""Tests for rendezvous hashing: shard balance, resharding stability, slot assignment and file output."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from afterflight.llm.sharding import (
    assign_shards,
    find_moved_rows,
    shard_of,
    write_shards,
)
from tests.llm.support import EDGE_CASE_ROWS, table
from tests.support import collect_tuples

N_KEYS = 40_000


@pytest.fixture
def keys(spark):
    return spark.range(N_KEYS).toDF("doc_id")


def test_shard_sizes_are_proportional_to_weights(keys):
    counts = Counter(
        shard
        for (shard,) in collect_tuples(
            keys.selectExpr(shard_of("doc_id", {0: 1, 3: 2, 7: 5}))
        )
    )
    assert counts == pytest.approx(
        {0: N_KEYS / 8, 3: N_KEYS / 4, 7: N_KEYS * 5 / 8}, rel=0.05
    )


@pytest.mark.parametrize(
    ("old", "new", "column", "shard", "share"),
    [
        (8, 9, "new_shard", 8, 1 / 9),
        (4, {0: 1, 2: 1, 3: 1}, "shard", 1, 1 / 4),
        (3, {0: 1, 1: 2, 2: 1}, "new_shard", 1, 1 / 2 - 1 / 3),
    ],
)
def test_resharding_minimizes_moved_rows(keys, old, new, column, shard, share):
    moved_counts = Counter(
        collect_tuples(find_moved_rows(keys, old, new).select(column))
    )
    assert moved_counts == pytest.approx({(shard,): share * N_KEYS}, rel=0.05)


def test_slots_are_contiguous_and_input_columns_are_preserved(spark):
    rows = [*EDGE_CASE_ROWS, *((i if i % 3 else 7, "text") for i in range(300))]
    docs_df = table(spark, rows)
    actual = assign_shards(docs_df, 4).collect()
    slots_by_shard = defaultdict(list)
    shards_by_doc = defaultdict(set)
    for row in actual:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_doc[row.doc_id].add(row.shard)
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert (
        sorted(actual[0].asDict()) == sorted(docs_df.columns)
        and actual[0].sort_rank == "extra"
    )
    assert sorted(slots_by_shard) == [0, 1, 2, 3] and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_doc.values())


def test_write_shards_writes_rows_to_assigned_shards(spark, keys, tmp_path):
    write_shards(keys, str(tmp_path / "shards"), 3)
    expected_df = keys.selectExpr("doc_id", "int(doc_id) AS narrow").selectExpr(
        "doc_id", shard_of("narrow", 3)
    )
    assert sorted(
        collect_tuples(spark.read.parquet(str(tmp_path / "shards")))
    ) == sorted(collect_tuples(expected_df))


@pytest.mark.parametrize("shards", [0, {1: 0.0}, {1: float("nan")}])
def test_invalid_shard_config_raises(shards):
    with pytest.raises(ValueError, match="shard"):
        shard_of("doc_id", shards)
