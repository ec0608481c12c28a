"""Detect and remove collinear features. Each method scans the table once."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
from pyspark.sql import DataFrame

from afterflight.operators.rows import drop_incomplete_rows
from afterflight.plans.moments import moments, compute_pairwise_moments
from afterflight.plans.staging import create_local_df

CORRELATION_LIMIT = 0.95
HIGH_VIF = 5.0
VIF_LIMIT = 10.0
# Above this VIF, a feature is a linear combination of the others to within floating-point precision.
_INFINITE_VIF = 1e9


@dataclass(frozen=True)
class FeatureSelection:
    """The DataFrame without the dropped features, the selected feature names, and a report with one row per feature."""

    rows: DataFrame
    kept: list[str]
    report: DataFrame


def _nan_to_none(value: float) -> float | None:
    return None if math.isnan(value) else float(value)


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each pair of columns, using the rows where both are present."""
    stats = compute_pairwise_moments(df, columns)
    corr_matrix = stats.correlation
    rows = [
        (
            columns[a],
            columns[b],
            int(stats.count[a, b]),
            _nan_to_none(corr_matrix[a, b]),
        )
        for a, b in combinations(range(len(columns)), 2)
    ]
    return create_local_df(
        df.sparkSession,
        rows,
        "feature_a string, feature_b string, n_rows bigint, correlation double",
    )


def _max_prior_correlation(corr_matrix: np.ndarray) -> np.ndarray:
    """Return each feature's maximum absolute correlation with any earlier feature, or NaN if none is defined."""
    lower_triangle = np.tri(len(corr_matrix), k=-1, dtype=bool)
    return np.fmax.reduce(np.where(lower_triangle, np.abs(corr_matrix), np.nan), axis=1)


def get_uncorrelated_mask(
    corr_matrix: np.ndarray, threshold: float = CORRELATION_LIMIT
) -> np.ndarray:
    """Return a mask of the features that have no absolute correlation above ``threshold`` with an earlier feature."""
    return ~(_max_prior_correlation(corr_matrix) > threshold)


def select_by_correlation(
    df: DataFrame, features: Sequence[str], threshold: float = CORRELATION_LIMIT
) -> FeatureSelection:
    """Drop features whose absolute correlation with any earlier feature, even a dropped one, exceeds ``threshold``."""
    corr_matrix = compute_pairwise_moments(df, features).correlation
    rows = list(
        zip(
            features,
            count(1),
            map(_nan_to_none, _max_prior_correlation(corr_matrix)),
            get_uncorrelated_mask(corr_matrix, threshold).tolist(),
        )
    )
    selected = [name for name, *_, is_kept in rows if is_kept]
    schema = (
        "feature string, feature_no int, max_abs_correlation double, is_kept boolean"
    )
    return FeatureSelection(
        df.drop(*set(features) - set(selected)),
        selected,
        create_local_df(df.sparkSession, rows, schema),
    )


def _vif_from_cross_products(cross_products: np.ndarray) -> list[float | None]:
    """Compute VIFs from the cross-product matrix by regressing each feature on the others without an intercept."""
    norms = np.sqrt(cross_products.diagonal())
    nonzero_idx = np.flatnonzero(norms > 0)
    cosines = cross_products[np.ix_(nonzero_idx, nonzero_idx)] / np.outer(
        norms[nonzero_idx], norms[nonzero_idx]
    )
    vifs: list[float | None] = [None] * len(cross_products)
    for i, feature_idx in enumerate(nonzero_idx):
        others = np.delete(np.arange(len(nonzero_idx)), i)
        target_cosines = cosines[others, i]
        unexplained = (
            1
            - target_cosines
            @ np.linalg.lstsq(
                cosines[np.ix_(others, others)], target_cosines, rcond=1e-14
            )[0]
        )
        vifs[feature_idx] = (
            math.inf
            if unexplained * _INFINITE_VIF < 1
            else max(1.0, float(1 / unexplained))
        )
    return vifs


def compute_vif(
    df: DataFrame, features: Sequence[str], threshold: float = HIGH_VIF
) -> DataFrame:
    """Compute each feature's variance inflation factor (VIF) over complete rows, sorted in descending order."""
    stats = moments(drop_incomplete_rows(df, features), features)
    vifs = sorted(
        zip(features, _vif_from_cross_products(stats.uncentred)),
        key=lambda item: -(item[1] or 0),
    )
    rows = [(name, stats.count, vif, (vif or 0) > threshold) for name, vif in vifs]
    return create_local_df(
        df.sparkSession,
        rows,
        "feature string, n_rows bigint, vif double, is_high boolean",
    )


def select_by_vif(
    df: DataFrame, features: Sequence[str], threshold: float = VIF_LIMIT
) -> FeatureSelection:
    """Iteratively drop the feature with the highest VIF (the last one on ties) until none exceeds ``threshold``.

    Each iteration only removes a row and a column from the cross-product matrix; the table is not rescanned.
    """
    cross_products = moments(drop_incomplete_rows(df, features), features).uncentred
    remaining, rows = list(range(len(features))), []
    while True:
        vifs = dict(
            zip(
                remaining,
                _vif_from_cross_products(cross_products[np.ix_(remaining, remaining)]),
            )
        )
        max_vif = max(vif or 0 for vif in vifs.values())
        if max_vif <= threshold or len(remaining) == 1:
            break
        drop_idx = max(i for i, vif in vifs.items() if math.isclose(vif or 0, max_vif))
        rows.append((features[drop_idx], False, len(rows) + 1, vifs[drop_idx]))
        remaining.remove(drop_idx)
    rows += [(features[i], True, None, vifs[i]) for i in remaining]
    selected = [features[i] for i in remaining]
    schema = "feature string, is_kept boolean, dropped_in_round int, vif double"
    return FeatureSelection(
        df.drop(*set(features) - set(selected)),
        selected,
        create_local_df(df.sparkSession, rows, schema),
    )
