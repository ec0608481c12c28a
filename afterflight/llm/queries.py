"""Queries that apply the corpus operators to a data directory's ``documents`` table, with reference SQL for tests."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession

from afterflight.llm.corpus import (
    WHITESPACE_CHARS,
    TEXT_EXPR,
    WORD_COUNT_EXPR,
    read_documents,
)
from afterflight.llm.exact_dedup import find_exact_duplicates
from afterflight.llm.language import identify_languages, train_language_model
from afterflight.llm.licences import scan_licences
from afterflight.llm.mixing import Source, SourceWeights, plan_mixture
from afterflight.llm.near_dedup import find_near_duplicates
from afterflight.llm.packing import pack_documents
from afterflight.llm.quality import BASE_RULES, evaluate_quality
from afterflight.llm.sharding import assign_shards, shard_of
from afterflight.llm.substring_dedup import remove_duplicate_substrings
from afterflight.plans.staging import materialize

N_SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
BASE_SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 <=> 2"

_WORDS_SQL = r"""split AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case and keeping the largest id per group."""
    return find_exact_duplicates(
        read_documents(spark, data_dir), fold_case=True, keep="largest"
    ).drop("text_hash")


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(folded) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
      FROM documents)
WINDOW same AS (PARTITION BY folded)
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class, using a weighted Jaccard threshold of 0.8 on five-word shingles."""
    return find_near_duplicates(read_documents(spark, data_dir)).drop("text_hash")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best licence match with its Dice coefficient and position, plus all matched licences."""
    return scan_licences(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "licence",
        "dice",
        "get(matches, 0).start AS first_word",
        "get(matches, 0).length AS n_words",
        "array_join(sort_array(matches.licence), ',') AS all_licences",
    )


def cycled_weights(sources: Sequence[Source]) -> SourceWeights:
    """Assign the repeating weights 5, 2, 1, 5, ... to the sources in order."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mixture, with at most three copies each."""
    sizes = materialize(
        read_documents(spark, data_dir).selectExpr(
            "doc_id", "source", f"{WORD_COUNT_EXPR} AS n_words"
        )
    )
    plan = plan_mixture(sizes, cycled_weights, size="n_words")
    return plan.selectExpr(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document; return the removed word count and a hash of the remaining text."""
    return remove_duplicate_substrings(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(removed.length, 0L, (so_far, length) -> so_far + length) AS n_removed",
        f"sha2(trim(regexp_replace(text, r'[{WHITESPACE_CHARS}]+', ' ')), 256) AS kept_sha256",
    )


REPEATED_PASSAGES_SQL = f"""
WITH {_WORDS_SQL},
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM split),
passages AS (
    SELECT doc_id, place, n, word,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
               AS passage
    FROM placed
),
judged AS (SELECT *, place + 49 <= n AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats FROM passages),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the ``held_out`` quarter of the documents."""
    docs = read_documents(spark, data_dir)
    model = train_language_model(docs.filter(f"NOT ({HOLDOUT_CONDITION})"))
    return identify_languages(docs, model).selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "lang_pred", "score"
    )


def rendezvous_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's assignment across eight shards, based only on its id, and its shard if there were nine."""
    doc_metadata = read_documents(spark, data_dir).selectExpr(
        "doc_id",
        f"octet_length({TEXT_EXPR}) + 1L AS size",
        f"crc32({TEXT_EXPR}) AS text_crc32",
        "'key' AS law",
    )
    return assign_shards(doc_metadata, N_SHARDS).selectExpr(
        "*", f"{shard_of('doc_id', N_SHARDS + 1)} AS grown_shard"
    )


def checksum_pieces(pieces: DataFrame) -> DataFrame:
    """Replace the token ids of packed pieces with a CRC32 checksum."""
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
    )


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack related documents into 1,024-token sequences and return the position of each document piece."""
    return checksum_pieces(pack_documents(read_documents(spark, data_dir)))


def quality_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base signals, whether it is too short or too repetitive, and whether it passes all rules."""
    base_failed = " OR ".join(BASE_RULES.values()).format_map(
        {name: name for name in BASE_SIGNALS}
    )
    results = evaluate_quality(read_documents(spark, data_dir), reported=BASE_SIGNALS)
    return results.selectExpr(
        "doc_id", *BASE_SIGNALS, f"{base_failed} AS base_failed", "kept"
    )


QUALITY_CASCADE_SQL = rf"""
WITH {_WORDS_SQL},
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS phrase
    FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (SELECT * FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc_id),
lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM split
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND word_chars BETWEEN 3 * n_words AND 10 * n_words AND 10 * n_symbols <= n_words
           AND 2 * n_dup_lines <= len(lines) AND 2 * len(regexp_extract_all(text, '\p{{Lu}}')) <= word_chars
           AND 2 * len(regexp_extract_all(text, '[\pL\pM]')) >= word_chars AS kept
FROM lined LEFT JOIN covered USING (doc_id)
"""
