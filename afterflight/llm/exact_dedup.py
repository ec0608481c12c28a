"""Exact deduplication using a tree merge of sorted digest runs.

Each input partition is a run of entries sorted by a 64-bit digest. In round ``r`` of the binomial tree, a run whose
number has bit ``r`` set is merged into the run with that bit cleared. One shuffle performs several rounds as a
multiway merge. Entries with equal digests are merged only if their SHA-256 and length also match, and the merged
entry retains the smallest sort key (``claim``). Every run, including the root, is partitioned by digest, and a merge
receives at most one entry per text from each run, regardless of the number of duplicates. Texts are never shuffled.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from afterflight.functions.sql import extend, aggregate_by
from afterflight.llm.corpus import TEXT_HASH_EXPR, select_id_and_text, filter_kept_rows
from afterflight.plans.joins import join_lookup
from afterflight.plans.staging import materialize

ROUNDS_PER_SHUFFLE = 4
DIGEST = "xxhash64(text)"

# lower() is much faster than translate() but also changes letters outside A-Z, so use it only for ASCII text.
_CASE_FOLDED_TEXT = (
    "IF(octet_length(text) = char_length(text), lower(text), "
    f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}'))"
)
# Bitwise NOT reverses the id order without risking overflow.
_KEEP_ORDER_EXPRS = {"smallest": "doc_id", "largest": "~doc_id"}


def find_exact_duplicates(
    docs: DataFrame,
    fold_case: bool = False,
    keep: str = "smallest",
    rounds_per_shuffle: int = ROUNDS_PER_SHUFFLE,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_hash`` for each row.

    Among identical texts, the row with the ``smallest`` or ``largest`` id is kept. ``fold_case`` lowercases only A-Z
    before comparing. Texts are compared in full regardless of length, and null text equals empty text. Duplicate rows
    all count towards the group size, and exactly one row per group is kept. Null ids sort last. Other columns are
    ignored, and empty input returns no rows.
    """
    if keep not in _KEEP_ORDER_EXPRS:
        raise ValueError(
            f"Unknown choice {keep!r}; choose from {', '.join(_KEEP_ORDER_EXPRS)}"
        )
    normalized = extend(
        select_id_and_text(docs),
        {
            "text_hash": TEXT_HASH_EXPR,
            "text": _CASE_FOLDED_TEXT if fold_case else "text",
        },
    )
    sort_key = f"doc_id IS NULL AS nameless, {_KEEP_ORDER_EXPRS[keep]} AS rank, doc_id, monotonically_increasing_id() AS row"
    rows = materialize(
        normalized.selectExpr(
            "spark_partition_id() AS run",
            f"{DIGEST} AS digest",
            "unhex(sha2(text, 256)) AS sha256",
            "octet_length(text) AS length",
            f"struct({sort_key}) AS claim",
            "text_hash",
        )
    )
    duplicate_groups = _tree_merge_runs(rows, rounds_per_shuffle).filter(
        "group_size > 1"
    )
    joined = join_lookup(
        rows,
        duplicate_groups.selectExpr(
            "sha256", "length", "claim AS winner", "group_size"
        ),
        ["sha256", "length"],
    )
    return joined.selectExpr(
        "claim.doc_id AS doc_id",
        "coalesce(winner, claim).doc_id AS keep_id",
        "coalesce(group_size, 1L) AS group_size",
        "coalesce(winner.row = claim.row, true) AS kept",
        "lower(hex(sha256)) AS text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(
    docs: DataFrame, fold_case: bool = False, keep: str = "smallest"
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    return filter_kept_rows(docs, find_exact_duplicates(docs, fold_case, keep))


def _tree_merge_runs(rows: DataFrame, rounds_per_shuffle: int) -> DataFrame:
    """Merge all runs into the root run. Spark plans ``min`` of a struct as a sort followed by a streaming aggregate."""
    n_rounds = (rows.selectExpr("max(run)").first()[0] or 1).bit_length()
    runs = extend(rows, {"group_size": "1L"})
    for rounds_done in range(0, n_rounds, rounds_per_shuffle):
        reassigned = extend(
            runs, {"run": f"run - run % {2 ** (rounds_done + rounds_per_shuffle)}"}
        )
        aggregations = {"claim": "min(claim)", "group_size": "sum(group_size)"}
        runs = aggregate_by(
            reassigned, ["run", "digest", "sha256", "length"], aggregations
        )
    return runs
