"""Tests for the corpus queries: parity with reference SQL, empty input, and each pipeline stage."""

from __future__ import annotations

import zlib

import duckdb
import pandas as pd
import pytest
from afterflight.llm import queries
from afterflight.llm.corpus import DOCUMENT_SCHEMA
from afterflight.plans.staging import create_local_df
from afterflight.sources.tables import table_path
from tests.llm.support import table, split_words
from tests.support import assert_same_rows, collect_tuples

STATEMENTS = {
    queries.exact_duplicates: queries.EXACT_DUPLICATES_SQL,
    queries.repeated_passages: queries.REPEATED_PASSAGES_SQL,
    queries.quality_cascade: queries.QUALITY_CASCADE_SQL,
}


@pytest.fixture(scope="module")
def no_documents(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    create_local_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        table_path(data_dir, "documents")
    )
    return data_dir


@pytest.fixture
def answered(spark, small_dir):
    """Return a function that runs a query on the small corpus and joins the result to the documents on ``doc_id``."""

    def run_query(query):
        documents = pd.read_parquet(table_path(small_dir, "documents"))
        result = query(spark, small_dir).toPandas()
        assert set(result.doc_id) == set(documents.doc_id)
        return result.merge(documents, on="doc_id")

    return run_query


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, medium_dir, query):
    connection = duckdb.connect()
    connection.read_parquet(table_path(medium_dir, "documents")).create_view(
        "documents"
    )
    actual_df = query(spark, medium_dir)
    expected = connection.sql(STATEMENTS[query])
    assert actual_df.columns == [column[0] for column in expected.description]
    assert_same_rows(collect_tuples(actual_df), expected.fetchall())


def test_near_duplicate_clusters_include_exact_duplicates_and_keep_min_doc_id(answered):
    result = answered(queries.near_duplicates)
    clusters = result.groupby("class_id").doc_id
    assert result.class_id.equals(
        clusters.transform("min")
    ) and result.class_size.equals(clusters.transform("size"))
    assert (
        result.kept.equals(result.doc_id == result.class_id)
        and result.groupby("text").class_id.nunique().eq(1).all()
    )
    assert 0.8 * len(result) < result.kept.sum() < result.text.nunique()


def test_licence_scan_detects_all_licences_without_false_positives(answered):
    result = answered(queries.licence_scan)
    assert result.licence.notna().equals(
        result.text.str.contains("License|All rights reserved")
    )
    assert (
        result.licence.eq("MIT").equals(result.text.str.contains("MIT License"))
        and result.licence.nunique() > 1
    )


def test_source_mixture_matches_corpus_size_and_approximates_source_targets(answered):
    result = answered(queries.source_mixture)
    source_stats = result.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert list(result["size"]) == [len(split_words(text)) for text in result.text]
    assert (
        source_stats.target.sum() == pytest.approx(result["size"].sum())
        and (result.taken <= 3 * result["size"]).all()
    )
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()


def test_adding_shard_only_moves_documents_to_new_shard(answered):
    result = answered(queries.rendezvous_shards)
    sizes_and_checksums = [
        (len(text.encode()) + 1, zlib.crc32(text.encode())) for text in result.text
    ]
    assert list(zip(result["size"], result.text_crc32)) == sizes_and_checksums
    assert set(result.shard) == set(range(8)) and set(
        result.grown_shard[result.grown_shard != result.shard]
    ) == {8}
    assert result.slot.eq(result.groupby("shard").doc_id.rank() - 1).all()


def test_packing_fills_all_sequences_except_last(answered):
    result = answered(queries.retrieval_packing)
    assert result.groupby("doc_id").length.transform("sum").equals(result.doc_tokens)
    assert set(result.groupby("sequence_id").length.sum().iloc[:-1]) == {1024}


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_duplicates,
        queries.source_mixture,
        queries.rendezvous_shards,
        queries.quality_cascade,
    ],
)
def test_sql_operator_plans_have_no_python_udfs_or_cross_joins(
    spark, small_dir, monkeypatch, query
):
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in (query(spark, small_dir), *checkpointed_dfs)
    )
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
        if node in plans
    ]
    assert query is not queries.exact_duplicates or "SortAggregate" in plans


@pytest.mark.parametrize(
    "query",
    [queries.licence_scan, queries.repeated_passages, queries.retrieval_packing],
)
def test_query_tolerates_invalid_utf8(spark, tmp_path, query):
    # Synthetic text, deliberately corrupted with invalid UTF-8 bytes.
    docs_df = spark.sql("SELECT 1L AS doc_id, string(X'6120FFC320E282') AS text")
    docs_df.write.parquet(table_path(str(tmp_path), "documents"))
    assert [row.doc_id for row in query(spark, str(tmp_path)).collect()] == [1]


@pytest.mark.parametrize(
    "query",
    [
        queries.licence_scan,
        queries.repeated_passages,
        queries.language_identification,
        queries.rendezvous_shards,
        queries.quality_cascade,
    ],
)
def test_empty_table_returns_no_rows(spark, no_documents, query):
    assert query(spark, no_documents).collect() == []
