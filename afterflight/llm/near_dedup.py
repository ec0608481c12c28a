"""Near-duplicate clustering using BagMinHash, LSH banding and exact multiset overlap.

Identical texts are first collapsed into one node. The members of each LSH bucket are then verified against the
bucket's hub (its smallest node), so the cost is linear rather than quadratic in the bucket size. This resolves a
bucket unless a member fails to match the hub but might match another member. ``_find_similarity_edges`` runs an exact
similarity join over the nodes of such buckets, so bucket sizes are not capped and no candidate is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterflight.functions.sql import extend, number, aggregate_by, total
from afterflight.llm.arrays import lookup_hashes, slice_batches, offsets_to_segment_ids
from afterflight.llm.bag_minhash import BagBatch, compute_band_hashes
from afterflight.llm.chunks import (
    ChunkedTable,
    KeyedEntries,
    LookupSpec,
    assign_partitions,
)
from afterflight.llm.components import connected_components
from afterflight.llm.corpus import (
    TEXT_HASH_EXPR,
    select_id_and_text,
    filter_kept_rows,
    materialize_join_side,
)
from afterflight.plans.joins import join_lookup
from afterflight.plans.shipping import ship_package
from afterflight.plans.staging import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are similar if the weighted Jaccard index of their lower-cased word shingles is at least ``threshold``.

    With the default bands, a pair exactly at the default threshold has a false negative rate of one in twenty million.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 4

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.n_bands, self.band_size) < 1
        ):
            raise ValueError(
                "The threshold lies above 0 and at most at 1, and all sizes are positive"
            )

    @property
    def least(self) -> float:
        """The threshold minus a small epsilon, so rounding cannot reject a pair exactly at the threshold."""
        return self.threshold - 1e-12

    def is_reached(self, overlap: str, total_size: str) -> str:
        """Return a SQL predicate: ``overlap`` meets the threshold for two bags whose sizes sum to ``total_size``."""
        return f"{overlap} >= {number(self.least / (1 + self.least))} * ({total_size})"

    @property
    def could_match(self) -> str:
        """SQL predicate: a bag and ``other`` have enough remaining tokens (``rest``) for their ``size`` to be similar."""
        return self.is_reached("least(rest, other.rest)", "size + other.size")


def find_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size``, ``kept`` and ``text_hash`` for every input row.

    A class is a connected component of similar texts. Its smallest id is the ``class_id``, and that document is kept.
    Texts are compared in full, regardless of length. A text shorter than one shingle matches only texts with the same
    words, so null, empty and blank texts form one class. Duplicate rows are all counted and at most one is kept. Null
    ids sort last. Other columns are ignored, and empty input returns no rows.
    """
    ship_package(docs.sparkSession)
    texts = extend(
        select_id_and_text(docs),
        {"text_hash": TEXT_HASH_EXPR, "digest": "unhex(sha2(text, 256))"},
    )
    schema = "doc_id bigint, text_hash bigint, digest binary, buckets array<bigint>"
    sort_key = "struct(doc_id IS NULL AS nameless, doc_id, monotonically_increasing_id() AS row)"
    rows = materialize(
        extend(
            texts.mapInArrow(partial(_add_lsh_buckets, likeness), schema),
            {"claim": sort_key},
        )
    )
    node_aggs = {
        "node": "min(claim.row)",
        "first": "min(claim)",
        "copies": "count(*)",
        "buckets": "any_value(buckets)",
    }
    nodes = materialize(aggregate_by(rows, ["digest"], node_aggs))

    node_roots = _join_component_roots(
        nodes.drop("buckets"), _find_component_roots(texts, nodes, likeness)
    )
    classes = aggregate_by(
        node_roots, ["root"], {"winner": "min(first)", "class_size": "sum(copies)"}
    ).filter("class_size > 1")
    digest_classes = (
        join_lookup(node_roots, classes, ["root"])
        .filter("class_size > 1")
        .select("digest", "winner", "class_size")
    )
    return join_lookup(rows.drop("buckets"), digest_classes, ["digest"]).selectExpr(
        "doc_id",
        "coalesce(winner, claim).doc_id AS class_id",
        "coalesce(class_size, 1L) AS class_size",
        "coalesce(winner.row = claim.row, true) AS kept",
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row that ``find_near_duplicates`` keeps for each class, with all its columns."""
    return filter_kept_rows(docs, find_near_duplicates(docs, likeness))


def _add_lsh_buckets(
    likeness: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        bags = BagBatch.of_shingles(batch["text"], likeness.shingle_words)
        hashes = compute_band_hashes(bags, likeness.n_bands, likeness.band_size).ravel()
        buckets = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * likeness.n_bands, hashes
        )
        yield batch.drop_columns("text").append_column("buckets", buckets)


def _add_shingle_bags(
    likeness: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        bags = BagBatch.of_shingles(batch["text"], likeness.shingle_words)
        yield batch.drop_columns("text").append_column("bag", bags.occurrences())


def _join_component_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return extend(join_lookup(df, roots, ["node"]), {"root": "coalesce(root, node)"})


def _get_distinct_nodes(pairs: DataFrame) -> DataFrame:
    return materialize_join_side(
        pairs.selectExpr("explode(array(hub, node)) AS node").distinct()
    )


def _find_component_roots(
    texts: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the connected components of the verified edges. Bags are built only for nodes that share a bucket."""
    members = nodes.selectExpr("node", "explode(buckets) AS bucket")
    hubs = (
        aggregate_by(members, ["bucket"], {"hub": "min(node)", "last": "max(node)"})
        .filter("hub < last")
        .drop("last")
    )
    pairs = materialize(
        join_lookup(members, hubs, ["bucket"])
        .filter("hub < node")
        .select("hub", "node")
        .distinct()
    )

    # Include the first doc_id in the join key to avoid skew from sending all copies of a text to one task.
    paired_nodes = nodes.join(_get_distinct_nodes(pairs), "node", "left_semi")
    paired_nodes = materialize_join_side(
        paired_nodes.selectExpr("digest AS wanted", "first.doc_id AS first_id", "node")
    )
    first_texts = texts.join(
        paired_nodes, F.expr("digest = wanted AND doc_id <=> first_id")
    )
    candidates = first_texts.select("node", "text").dropDuplicates(["node"])
    bags = materialize(
        candidates.mapInArrow(
            partial(_add_shingle_bags, likeness), "node bigint, bag array<bigint>"
        )
    )
    verified = _verify_candidate_pairs(pairs, bags, likeness)
    edges = verified.filter("alike").select("hub", "node")

    unresolved_hubs = aggregate_by(
        verified, ["hub"], {"unsettled": "count(*) > 1 AND NOT every(alike)"}
    ).filter("unsettled")
    unresolved_nodes = _get_distinct_nodes(
        join_lookup(verified, unresolved_hubs, ["hub"]).filter("unsettled")
    )
    return connected_components(
        _find_similarity_edges(
            materialize(bags.join(unresolved_nodes, "node", "left_semi")),
            edges,
            likeness,
        )
    )


def _verify_candidate_pairs(
    pairs: DataFrame, bags: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Add ``alike`` to materialized (``hub``, ``node``) pairs. Pairs are salted and each hub's bag is replicated per salt."""
    n_salts = pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    salted = extend(pairs, {"salt": f"pmod(xxhash64(node), {n_salts})"})
    hub_bags = (
        salted.select("hub", "salt")
        .distinct()
        .join(bags.toDF("hub", "hub_bag").hint("merge"), "hub")
    )
    bag_pairs = salted.join(bags.hint("merge"), "node").join(
        hub_bags.hint("merge"), ["hub", "salt"]
    )
    is_similar = likeness.is_reached(
        "size(array_intersect(bag, hub_bag))", "size(bag) + size(hub_bag)"
    )
    return materialize(bag_pairs.selectExpr("hub", "node", f"{is_similar} AS alike"))


def _find_similarity_edges(
    bags: DataFrame, edges: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return edges that preserve the connectivity of ``edges`` and also connect every pair of similar bags.

    Uses prefix filtering (Xiao et al., 2008): with tokens sorted by ascending frequency, similar bags share a token
    early enough that their remaining tokens can still reach the required overlap. Boilerplate sorts last and generates
    no candidates. The bags containing a token are first verified against the bag in which it appears earliest, the
    most likely original. After that, only bags in different components need to be compared.
    """
    postings = materialize(_get_prefix_tokens(bags, likeness))

    def filter_similar(candidates: DataFrame) -> DataFrame:
        pairs = materialize(
            candidates.filter(likeness.could_match)
            .selectExpr("other.node AS hub", "node")
            .distinct()
        )
        return (
            pairs
            if pairs.isEmpty()
            else _verify_candidate_pairs(pairs, bags, likeness)
            .filter("alike")
            .drop("alike")
        )

    originals = aggregate_by(
        postings,
        ["token"],
        {"other": "max(struct(rest / size AS share, node, size, rest))"},
    )
    roots = connected_components(
        edges.union(
            filter_similar(
                join_lookup(postings, originals, ["token"]).filter("node != other.node")
            )
        )
    )
    return roots.union(
        filter_similar(
            _find_cross_component_candidates(
                _join_component_roots(postings, roots), likeness
            )
        )
    )


def _find_cross_component_candidates(
    postings: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Pair each posting with every ``other`` posting of its token that is in another component and has a compatible size.

    A token's largest component is never self-joined. Compatible sizes are computed over the distinct sizes, and size
    is then part of the join key. Pages that share a template but differ too much to be similar are therefore never
    paired, however many there are.
    """
    component_aggs = {"main": "max(struct(count, root)).root", "n_roots": "count(*)"}
    multi_root_tokens = aggregate_by(
        postings.groupBy("token", "root").count(), ["token"], component_aggs
    ).filter("n_roots > 1")
    postings = materialize(
        join_lookup(postings, multi_root_tokens, ["token"]).filter("n_roots > 1")
    )
    non_main_postings = postings.filter("root != main")
    size_keys = ["token", "size", "rest"]

    sizes = aggregate_by(
        postings, ["token", "size"], {"other": "struct(size, max(rest) AS rest)"}
    ).drop("size")
    compatible_sizes = (
        non_main_postings.select(size_keys)
        .distinct()
        .join(sizes.hint("merge"), "token")
        .filter(likeness.could_match)
    )
    # Compatible sizes are bounded by the threshold and the bag's own size, so the list does not grow with the corpus.
    probes = join_lookup(
        non_main_postings,
        aggregate_by(
            compatible_sizes, size_keys, {"sizes": "collect_list(other.size)"}
        ),
        size_keys,
    )
    probes = probes.selectExpr(*non_main_postings.columns, "explode(sizes) AS wanted")
    others = postings.selectExpr(
        "token", "size AS wanted", "struct(node, size, rest, root) AS other"
    )
    return probes.join(others.hint("merge"), ["token", "wanted"]).filter(
        "other.root = main OR other.root < root"
    )


def _get_prefix_tokens(bags: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return one posting per prefix ``token`` of each bag, with the number of tokens from that one onward as ``rest``.

    A prefix token is one that could be the first token the bag shares with a similar bag.
    """
    chunks = ChunkedTable(
        bags, "xxhash64(node)", bags.selectExpr(total("8L * size(bag)")).first()[0]
    )
    frequencies = chunks.ask(
        LookupSpec(np.uint64, np.int64, _sum_shared_token_counts),
        partial(_count_tokens, chunks.count),
    )
    schema = "token bigint, node bigint, size bigint, rest bigint"
    return chunks.apply(
        partial(_select_rarest_shared_tokens, likeness.least), schema, frequencies
    )


def _unpack_tokens(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    bags = chunk["bag"].combine_chunks()
    return bags.values.to_numpy().view(np.uint64), bags.offsets.to_numpy().astype(
        np.int64
    )


def _count_tokens(n_lanes: int, chunk: pa.Table) -> KeyedEntries:
    tokens, counts = np.unique(_unpack_tokens(chunk)[0], return_counts=True)
    return KeyedEntries(assign_partitions(tokens, n_lanes), tokens, counts)


def _sum_shared_token_counts(
    tokens: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    group_ids = np.unique(tokens, return_inverse=True)[1]
    totals = np.bincount(group_ids, counts)[group_ids]
    shared_indices = np.flatnonzero(totals > 1)
    return shared_indices, totals[shared_indices]


def _select_rarest_shared_tokens(
    threshold: float, chunk: pa.Table, frequencies: KeyedEntries
) -> pa.Table:
    """Select each bag's prefix tokens. Tokens unique to a bag rank first and cannot match, so only shared ones are sorted."""
    (tokens, offsets), frequencies = _unpack_tokens(chunk), frequencies.take(
        frequencies.keys.argsort()
    )
    shared_indices, key_indices = lookup_hashes(frequencies.keys, tokens)
    bag_indices = offsets_to_segment_ids(offsets)[shared_indices]
    sorted_tokens = tokens[
        shared_indices[
            np.lexsort((key_indices, frequencies.values[key_indices], bag_indices))
        ]
    ]
    sizes = np.diff(offsets)[bag_indices]
    suffix_lengths = bag_indices.searchsorted(bag_indices, "right") - np.arange(
        len(bag_indices)
    )
    postings = {
        "token": sorted_tokens.view(np.int64),
        "node": chunk["node"].to_numpy()[bag_indices],
        "size": sizes,
        "rest": suffix_lengths,
    }
    return pa.table(postings).filter(suffix_lengths >= threshold * sizes)
