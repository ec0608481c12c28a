"""Tests for token id parity with the ``tokenizers`` library, BM25 scoring and lossless sequence packing."""

from __future__ import annotations

import pickle
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import RDD
from tokenizers import Tokenizer

from afterflight.llm import packing, retrieval
from afterflight.llm.arrays import lengths_to_offsets
from afterflight.llm.corpus import read_documents
from afterflight.llm.packing import SHARD_DOCS, pack_documents, build_padded_sequences
from afterflight.llm.retrieval import Bm25Stats, Bm25Index, QueryBatch, TopKCollector
from afterflight.llm.tokens import get_default_tokenizer_path, encoder_for
from tests.llm.support import EDGE_CASE_ROWS, generate_words, table
from tests.support import collect_tuples

EDGE_CASE_FRAGMENTS = [*" \n\t\xa0\u2003\u3000\x85\x1c'aé7.<\uffff", "  ", "'s"]


@pytest.fixture(scope="module")
def definition():
    return Path(get_default_tokenizer_path()).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def tokenizer(definition):
    return Tokenizer.from_str(definition)


def _assert_same_token_ids(definition, tokenizer, texts):
    ids, offsets = encoder_for(definition).encode(pa.array(texts, pa.string()))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"])
            | st.text(max_size=3)
        ).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(definition, tokenizer, texts):
    _assert_same_token_ids(definition, tokenizer, texts)


def test_token_ids_match_for_real_documents_and_low_code_points(
    spark, small_dir, definition, tokenizer
):
    texts = [
        text
        for (text,) in collect_tuples(read_documents(spark, small_dir).select("text"))
    ]
    _assert_same_token_ids(
        definition,
        tokenizer,
        texts + [f"a{c}b {c}{c}1{c}. {c}\n {c}'s" for c in map(chr, range(0x900))],
    )


def test_token_ids_match_for_very_long_words_and_whitespace_runs(definition, tokenizer):
    _assert_same_token_ids(
        definition,
        tokenizer,
        ["a " + "z" * 1_100_000 + " b", "a" + " " * 1_100_000 + "b"],
    )


def test_token_ids_match_for_a_different_tokenizer_type():
    definition = (
        Path(get_default_tokenizer_path())
        .with_name("word_bpe_49k.json")
        .read_text(encoding="utf-8")
    )
    _assert_same_token_ids(
        definition, Tokenizer.from_str(definition), ["Two  Words", "", "naïve café"]
    )


@pytest.mark.parametrize("dense_share", [0, 0.2, 1])
def test_scores_match_bm25_formula(monkeypatch, dense_share):
    for name, value in {
        "_DENSE_SHARE": dense_share,
        "_STEP_TERMS": 7,
        "_STEP_PAIRS": 100,
    }.items():
        monkeypatch.setattr(retrieval, name, value)
    rng = np.random.default_rng(9)
    docs = [
        rng.integers(0, 30, rng.integers(1, 40), dtype=np.uint16) for _ in range(25)
    ]
    idf = rng.random(30)
    weights = [
        {
            term: idf[term] * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(doc) / 17))
            for term, n in Counter(doc).items()
        }
        for doc in docs
    ]
    index = Bm25Index(
        Bm25Stats(idf, 17),
        np.concatenate(docs),
        lengths_to_offsets([len(doc) for doc in docs]),
    )
    scores = index.scores(
        QueryBatch([index.terms(seed) for seed in range(25)], 30), np.arange(25)
    )
    for seed, query in enumerate(weights):
        expected = [
            sum(doc_weights.get(term, 0) for term in query) for doc_weights in weights
        ]
        assert scores[seed] == pytest.approx(expected, rel=1e-5)


def test_index_stores_duplicate_texts_once_and_scores_every_document():
    rng = np.random.default_rng(14)
    texts = list(rng.integers(0, 900, (10, 400), dtype=np.uint16))
    bm25 = Bm25Stats(rng.random(900, np.float32), 400)
    unique_index, duplicated_index = (
        Bm25Index(bm25, np.concatenate(texts * n), lengths_to_offsets([400] * 10 * n))
        for n in (1, 3)
    )
    assert len(pickle.dumps(duplicated_index)) < 1.1 * len(pickle.dumps(unique_index))
    assert [duplicated_index.terms(doc).tolist() for doc in range(30)] == [
        sorted(set(text)) for text in texts * 3
    ]
    queries = QueryBatch([unique_index.terms(seed) for seed in range(10)], 900)
    expected = unique_index.scores(queries, np.arange(10))
    for docs in (np.arange(30), np.array([9, 13, 21]), np.array([4, 12, 14, 22])):
        assert duplicated_index.scores(queries, docs) == pytest.approx(
            expected[:, docs % 10], rel=1e-6
        )


def test_pruned_index_is_smaller_and_returns_identical_scores():
    rng = np.random.default_rng(16)
    texts = list(rng.integers(0, 900, (20, 400), dtype=np.uint16))
    bm25 = Bm25Stats(rng.random(900, np.float32), 400)
    full_index = Bm25Index(
        bm25, np.concatenate(texts * 2), lengths_to_offsets([400] * 40)
    )
    docs = np.array([3, 8, 23, 39])
    pruned_index = full_index.only(docs)
    queries = QueryBatch([full_index.terms(seed) for seed in range(20)], 900)
    assert len(pickle.dumps(pruned_index)) < 0.25 * len(pickle.dumps(full_index))
    assert all(
        np.array_equal(pruned_index.terms(doc), full_index.terms(doc)) for doc in docs
    )
    assert np.array_equal(
        pruned_index.scores(queries, docs), full_index.scores(queries, docs)
    )


@pytest.mark.parametrize("n_queries", [1, 8, 21])
def test_frequent_terms_skip_per_shard_query_lookups(monkeypatch, n_queries):
    rng = np.random.default_rng(17)
    looked_up_terms = []
    original_lookup = QueryBatch.askers
    texts = rng.integers(0, 40, (24, 30), dtype=np.uint16)
    bm25 = Bm25Stats(rng.random(40, np.float32), 30)
    counts = np.array([np.bincount(text, minlength=40) for text in texts])
    expected = (counts[:n_queries] > 0) @ (bm25.idf * counts * 2.2 / (counts + 1.2)).T
    queries = QueryBatch([np.unique(text) for text in texts[:n_queries]], 40)

    def spy_lookup(self, terms):
        looked_up_terms.extend(terms)
        return original_lookup(self, terms)

    monkeypatch.setattr(QueryBatch, "askers", spy_lookup)
    shards = [
        Bm25Index(bm25, ids, lengths_to_offsets([30] * 4))
        for ids in texts.reshape(6, -1)
    ]
    assert np.hstack(
        [shard.scores(queries, np.arange(4)) for shard in shards]
    ) == pytest.approx(expected, rel=1e-5)
    assert not looked_up_terms


@pytest.mark.parametrize("step", [1, 3, 40])
@pytest.mark.parametrize("depth", [1, 5, 200])
def test_top_k_matches_full_sort_and_breaks_ties_by_lowest_doc_number(depth, step):
    rng = np.random.default_rng(13)
    scores = rng.integers(-3, 9, (6, 120), dtype=np.int32)
    doc_numbers = rng.permutation(120)
    docs = np.column_stack([doc_numbers, doc_numbers + 1000, doc_numbers + 1])
    collector = TopKCollector(6, depth)
    for start in range(0, 120, step):
        collector.offer(scores[:, start : start + step], docs[start : start + step])
    for query, query_scores in enumerate(scores):
        expected = [
            (tuple(docs[i]), query_scores[i] < 0)
            for i in np.lexsort((doc_numbers, -query_scores))[:depth]
        ]
        assert (
            list(collector.hits().ranked(query, np.ones(120, dtype=bool))) == expected
        )


def test_top_k_discards_scores_below_the_cutoff():
    collector = TopKCollector(1, 4)
    docs = np.arange(12).repeat(3).reshape(12, 3)
    collector.offer(np.arange(10, 20, dtype=np.int32)[None], docs[:10])
    collector.offer(np.array([[15, 30]], np.int32), docs[10:])
    assert collector.sizes.tolist() == [5]


def _assert_greedy_selection(spark, tokenizer, texts, **pack_options):
    docs = [
        Counter([*tokenizer.encode(text, add_special_tokens=False).ids, 0])
        for text in texts
    ]
    counts = np.array([[doc[term] for doc in docs] for term in set().union(*docs)]).T
    doc_freqs = (counts > 0).sum(axis=0)
    lengths = counts.sum(axis=1, keepdims=True)
    idf = np.log1p((len(docs) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    scores = (counts > 0) @ (
        idf * counts * 2.2 / (counts + 1.2 * (0.25 + 0.75 * lengths / lengths.mean()))
    ).T

    segments = pack_documents(
        table(spark, list(enumerate(texts))), **pack_options
    ).collect()
    windows = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        windows[segment.sequence_id].append(segment.doc_id)
    # There must be an ordering of the windows in which no seed document skips a higher-scoring unused document.
    unused_docs, pending_windows = set(range(len(docs))), list(windows.values())

    def is_greedy(ids):
        best_scores = (
            scores[ids[0], list(unused_docs - set(ids[:i]))].max()
            for i in range(1, len(ids))
        )
        return all(
            scores[ids[0], selected_id] >= score * (1 - 1e-5)
            for selected_id, score in zip(ids[1:], best_scores)
        )

    while greedy_window := next(filter(is_greedy, pending_windows), None):
        pending_windows.remove(greedy_window)
        unused_docs -= {
            doc
            for doc in greedy_window
            if not any(doc in ids[1:] for ids in pending_windows)
        }
    assert not pending_windows and not unused_docs


def test_seeds_find_nearest_neighbours_across_shards_with_small_hit_batches(
    spark, tokenizer, monkeypatch
):
    monkeypatch.setattr(packing, "BATCH_HITS", 4)
    monkeypatch.setattr(retrieval, "_FAN_IN", 2)
    rng = random.Random(11)
    texts = [
        " " + " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(5, 12)))
        for _ in range(30)
    ]
    _assert_greedy_selection(spark, tokenizer, texts, window=64, shard_tokens=30)


def test_seed_queries_include_all_document_terms(spark, tokenizer):
    rng = random.Random(12)
    words = generate_words(12, 200)
    texts = [" ".join(rng.choices(words, k=40)) for _ in range(30)]
    _assert_greedy_selection(spark, tokenizer, texts)


def _make_short_texts(spark, count):
    rng = random.Random(15)
    texts = (
        " " + " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 9)))
        for _ in range(count)
    )
    return table(spark, list(enumerate(texts)))


def test_unused_hits_are_not_collected_to_the_driver(spark, monkeypatch):
    collected_bytes = []
    original_collect = RDD.collect

    def spy_collect(rdd):
        result = original_collect(rdd)
        collected_bytes.append(len(pickle.dumps(result)))
        return result

    monkeypatch.setattr(RDD, "collect", spy_collect)
    monkeypatch.setattr(packing, "_WINDOWS_PER_OPEN", 3)
    segments = pack_documents(
        _make_short_texts(spark, 600), window=32, shard_tokens=1000
    ).collect()
    assert len({segment.doc_id for segment in segments}) == 600
    assert 0 < max(collected_bytes) < 20_000


def test_evicting_packed_documents_does_not_change_output(spark, monkeypatch):
    monkeypatch.setattr(packing, "_WINDOWS_PER_OPEN", 4)
    docs = _make_short_texts(spark, 100)
    expected = Counter(
        collect_tuples(pack_documents(docs, window=32, shard_tokens=300))
    )
    monkeypatch.setattr(retrieval, "_SPENT_DOCS", 1)
    assert (
        Counter(collect_tuples(pack_documents(docs, window=32, shard_tokens=300)))
        == expected
    )


def test_packing_round_trips_every_document_regardless_of_partitioning(
    spark, tokenizer
):
    rows = [(doc_id, text and text[:60_000]) for doc_id, text in EDGE_CASE_ROWS] + [
        (5, "a hot row")
    ] * 60
    docs = table(spark, rows)
    packed = pack_documents(docs, window=100, shard_tokens=20_000)
    segments = packed.collect()
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert (
            segment.start == len(by_document[segment.doc_id, segment.copy])
            and 4 * segment.length == len(segment.ids) > 0
        )
        by_document[segment.doc_id, segment.copy] += np.frombuffer(
            segment.ids, "<u4"
        ).tolist()
    expected = (
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0))
        for doc_id, text in rows
    )
    assert Counter(
        (doc_id, tuple(ids)) for (doc_id, _), ids in by_document.items()
    ) == Counter(expected)
    assert all(
        segment.doc_tokens == len(by_document[segment.doc_id, segment.copy])
        for segment in segments
    )

    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == len(by_sequence[segment.sequence_id])
        by_sequence[segment.sequence_id] += np.frombuffer(segment.ids, "<u4").tolist()
    shards = {sequence >> 32 for sequence in by_sequence}
    assert sum(len(ids) != 100 for ids in by_sequence.values()) <= len(shards) > 1
    padded = {
        row[0]: np.frombuffer(row[1], "<u4").tolist()
        for row in collect_tuples(build_padded_sequences(packed, 100, 258))
    }
    assert padded == {
        sequence: ids + [258] * (100 - len(ids))
        for sequence, ids in by_sequence.items()
    }
    repacked = pack_documents(docs.repartition(3), window=100, shard_tokens=20_000)
    assert Counter(collect_tuples(repacked)) == Counter(map(tuple, segments))


def test_windows_group_documents_by_topic_and_separate_duplicates(spark):
    rng = random.Random(10)
    topics = [generate_words(topic, 25) for topic in range(5)]
    rows = [(i, " ".join(rng.choices(topics[i % 5], k=12))) for i in range(200)] * 2
    windows = defaultdict(list)
    for segment in pack_documents(table(spark, rows), window=256).collect():
        windows[segment.sequence_id].append(segment.doc_id)
    assert np.mean([len({i % 5 for i in ids}) == 1 for ids in windows.values()]) > 0.85
    assert np.mean([len(set(ids)) == len(ids) for ids in windows.values()]) > 0.95


def test_shards_are_balanced_and_clustered_by_topic_despite_skew(spark):
    topics = [" tiger"] * 4 + [
        " piano",
        " volcano",
        " lawyer",
        " garlic",
        " rocket",
        " cathedral",
        " poker",
        " tennis",
    ]
    rows = [
        (i, "the" + topics[i % 12] * 3 + " of a thing" * (i % 5)) for i in range(2400)
    ]
    shards = defaultdict(Counter)
    for segment in pack_documents(
        table(spark, rows), window=64, shard_tokens=2200
    ).collect():
        shards[segment.sequence_id >> 32][topics[segment.doc_id % 12]] += segment.length
    assert [shard.total() for shard in shards.values()] == pytest.approx(
        [2200] * 12, rel=0.25
    )
    assert all(max(shard.values()) > 0.9 * shard.total() for shard in shards.values())


def test_empty_texts_are_distributed_evenly_across_shards_with_little_padding(spark):
    docs = spark.range(3 * SHARD_DOCS).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, '', NULL) AS text"
    )
    sequence_ids = (
        pack_documents(docs).select("sequence_id").toArrow()["sequence_id"].to_numpy()
    )
    assert len(sequence_ids) == 3 * SHARD_DOCS > 0.93 * 1024 * len(set(sequence_ids))
    assert np.bincount(sequence_ids >> 32) == pytest.approx([SHARD_DOCS] * 3, rel=0.05)
