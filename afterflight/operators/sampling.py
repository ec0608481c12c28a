"""Deterministic splits, folds and samples of exact size.

Rows are assigned by a seeded hash of their id, so results do not depend on partitioning, input order or retries. The
hash is one-to-one on 64-bit ids, so there are no ties. Exact sizes come from finding the hash at a given rank, which
avoids a global sort.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterflight.functions.sql import extend, quoted
from afterflight.plans.quantiles import get_values_at_ranks
from afterflight.plans.staging import materialize
from afterflight.schema import ROW_ID

SEED = 42
TEST_FRACTION = 0.2
N_FOLDS = 5


def sampling_hash_expr(seed: int = SEED, id_column: str = ROW_ID) -> str:
    """Return a SQL expression that hashes each row id to a uniformly distributed 64-bit integer."""
    return f"xxhash64({seed}L, {quoted(id_column)})"


def sample_predicate(fraction: float, seed: int = SEED, id_column: str = ROW_ID) -> str:
    """Return a SQL predicate that selects approximately ``fraction`` of the ids, those with the lowest hashes."""
    return (
        "true"
        if fraction >= 1
        else f"{sampling_hash_expr(seed, id_column)} < {int(fraction * 2**64) - 2**63}L"
    )


def get_test_row_count(n_rows: int, test_fraction: float = TEST_FRACTION) -> int:
    """Return the test set size: ``n_rows * test_fraction``, rounded up."""
    if not 0 < test_fraction < 1:
        raise ValueError("The test share lies strictly between 0 and 1")
    return math.ceil(n_rows * Fraction(str(test_fraction)))


def get_fold_boundaries(n_rows: int, n_folds: int = N_FOLDS) -> list[int]:
    """Return the exclusive end offset of each fold but the last. Sizes differ by at most one, larger folds first."""
    fold_size, remainder = divmod(n_rows, n_folds)
    return [fold * fold_size + min(fold, remainder) for fold in range(1, n_folds)]


@dataclass(frozen=True)
class SplitRules:
    """SQL expressions that assign a row to a split using only its id.

    ``hand`` is the random split index: 0 for test rows and 1 to ``n_folds`` for the folds of the training rows.
    ``ordered_fold`` is a zero-based fold index that divides all rows into contiguous id ranges.
    """

    n_rows: int
    n_test: int
    hand: str
    ordered_fold: str


def _bucket_index_expr(expr: str, boundaries: Sequence[int]) -> str:
    return (
        "("
        + (" + ".join(f"int({expr} > {boundary}L)" for boundary in boundaries) or "0")
        + ")"
    )


def compute_split_rules(
    df: DataFrame,
    test_fraction: float = TEST_FRACTION,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
    id_column: str = ROW_ID,
) -> SplitRules:
    """Compute the test set and fold boundaries for a DataFrame with unique integer ids."""

    def get_random_split_end_ranks(n_rows: int) -> list[int]:
        n_test = get_test_row_count(n_rows, test_fraction)
        return [
            n_test + end - 1
            for end in (0, *get_fold_boundaries(n_rows - n_test, n_folds))
        ]

    def get_ordered_fold_end_ranks(n_rows: int) -> list[int]:
        return [end - 1 for end in get_fold_boundaries(n_rows, n_folds)]

    keys_df = df.selectExpr(
        f"{sampling_hash_expr(seed, id_column)} AS lot",
        f"bigint({quoted(id_column)}) AS id",
    )
    boundaries = get_values_at_ranks(
        keys_df, {"lot": get_random_split_end_ranks, "id": get_ordered_fold_end_ranks}
    )
    (n_rows, hash_bounds), (_, id_bounds) = boundaries["lot"], boundaries["id"]
    random_split = _bucket_index_expr(sampling_hash_expr(seed, id_column), hash_bounds)
    ordered_fold = _bucket_index_expr(quoted(id_column), id_bounds)
    return SplitRules(
        n_rows, get_test_row_count(n_rows, test_fraction), random_split, ordered_fold
    )


def holdout(
    df: DataFrame,
    test_fraction: float = TEST_FRACTION,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a random holdout split: an ``is_test`` flag, a ``fold`` for training rows and the test set size ``n_test``."""
    rules = compute_split_rules(df, test_fraction, n_folds, seed)
    split_exprs = {
        "is_test": f"{rules.hand} = 0",
        "fold": f"nullif({rules.hand}, 0) - 1",
        "n_test": f"{rules.n_test}L",
    }
    return extend(df, split_exprs)


def fixed_size_sample(
    df: DataFrame, size: int, seed: int = SEED, id_column: str = ROW_ID
) -> DataFrame:
    """Return up to ``size`` distinct rows with the lowest hashes, numbered from 1 in ``draw_no``.

    The first ``k`` rows are themselves a uniform sample. Rows are pre-filtered by hash so that only candidates are
    shuffled; the filter is widened in the unlikely case that it leaves too few.
    """
    approx_count = df.selectExpr(f"approx_count_distinct({quoted(id_column)})").first()[
        0
    ]
    fraction = (2 * size + 100) / max(approx_count, 1)
    while True:
        candidates_df = materialize(
            df.filter(sample_predicate(fraction, seed, id_column)).distinct()
        )
        if fraction >= 1 or candidates_df.count() >= size:
            break
        fraction *= 4
    sample_df = candidates_df.orderBy(
        F.expr(sampling_hash_expr(seed, id_column))
    ).limit(size)
    return extend(
        sample_df,
        {
            "draw_no": f"row_number() OVER (ORDER BY {sampling_hash_expr(seed, id_column)})"
        },
    )
