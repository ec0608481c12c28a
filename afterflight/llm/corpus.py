"""Shared helpers for corpus operators: reading documents, tokenizing text and filtering rows by keep/drop decisions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from afterflight.functions.sql import aggregate_by
from afterflight.plans.joins import broadcast_if_small, estimate_table_bytes
from afterflight.plans.staging import materialize
from afterflight.sources.tables import table_path

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# The only word delimiters are space and the control characters from tab to carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
# Treat null text as empty and replace invalid UTF-8 bytes with the replacement character.
TEXT_EXPR = "make_valid_utf8(coalesce(text, ''))"
WORDS_EXPR = f"regexp_extract_all({TEXT_EXPR}, r'[^{WHITESPACE_CHARS}]+', 0)"
WORD_COUNT_EXPR = f"bigint(size({WORDS_EXPR}))"
# Distinguishes rows with duplicate or null ids.
TEXT_HASH_EXPR = f"xxhash64({TEXT_EXPR})"

_GROUPS_PER_TASK = 16
_TASKS_PER_CORE = 32


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a data directory."""
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(table_path(data_dir, "documents"))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a sanitized ``text``, dropping other columns to avoid name collisions."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_EXPR} AS text")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let_expr(name: str, value: str, body: str) -> str:
    """Build a SQL expression that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def uniform(*exprs: str) -> str:
    """Build a SQL expression that deterministically hashes ``exprs`` to a uniform value in the open interval (0, 1)."""
    return f"((shiftrightunsigned(xxhash64({', '.join(exprs)}), 12) + 0.5D) / {2**52}D)"


def group_by_partition_id(df: DataFrame, column: str, n_groups: int) -> GroupedData:
    """Distribute equal-sized groups, numbered from 0, evenly across partitions and group by ``column``.

    When there are many groups, each task processes several sequentially.
    """
    target_tasks = _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionById(
        max(min(n_groups, target_tasks), math.ceil(n_groups / _GROUPS_PER_TASK)), column
    ).groupBy(column)


def materialize_join_side(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint only if its estimated size is small."""
    materialized = materialize(df)
    return broadcast_if_small(materialized, estimate_table_bytes(materialized))


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``docs`` using ``decisions``, which holds ``doc_id``, ``text_hash`` and ``kept`` for each row.

    Only keys with rows to drop are joined. For rows with the same id and text, one is retained if any is kept.
    """
    keep_flags = aggregate_by(
        decisions,
        ["doc_id", "text_hash"],
        {"one_stays": "bool_or(kept)", "all_stay": "every(kept)"},
    )
    drop_keys = materialize_join_side(keep_flags.filter("NOT all_stay"))
    text_hash = F.expr(TEXT_HASH_EXPR)
    join_condition = docs["doc_id"].eqNullSafe(drop_keys["doc_id"]) & (
        text_hash == drop_keys["text_hash"]
    )
    kept_docs = docs.join(drop_keys, join_condition, "left_anti")
    duplicate_keys = drop_keys.filter("one_stays")
    if duplicate_keys.isEmpty():
        return kept_docs
    hash_column = unique_column_name(docs, "text_hash")
    duplicates = docs.join(duplicate_keys, join_condition, "left_semi").withColumn(
        hash_column, text_hash
    )
    return kept_docs.union(
        duplicates.dropDuplicates(["doc_id", hash_column]).drop(hash_column)
    )
