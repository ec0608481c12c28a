"""Compute means and cross-products of many columns in a single scan.

These small matrices are sufficient statistics for correlations, variance inflation factors and least-squares models.
SQL would need one aggregate per column pair, hundreds for a feature table, so each task instead computes one matrix
product per Arrow batch and the partial results are merged with ``treeAggregate``.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from afterflight.functions.sql import quoted
from afterflight.plans.shipping import ship_package

Summary = TypeVar("Summary")


@dataclass(frozen=True)
class Moments:
    """Row count, per-column min, max and mean, and the scatter matrix. Constant columns have exactly zero scatter."""

    count: int
    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Moments:
        n_rows, n_cols = values.shape
        if not n_rows:
            return cls(0, *np.zeros((3, n_cols)), np.zeros((n_cols, n_cols)))
        shifted = values - values[0]
        offset = shifted.mean(axis=0)
        shifted -= offset
        return cls(
            n_rows,
            values.min(axis=0),
            values.max(axis=0),
            values[0] + offset,
            shifted.T @ shifted,
        )

    def __add__(self, other: Moments) -> Moments:
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        bounds = np.minimum(self.low, other.low), np.maximum(self.high, other.high)
        return Moments(
            count,
            *bounds,
            self.mean + delta * (other.count / count),
            self.scatter + other.scatter + between_scatter,
        )

    def only(self, indices: Sequence[int]) -> Moments:
        """Return the moments of the columns at the given indices."""
        vectors = (values.take(indices) for values in (self.low, self.high, self.mean))
        return Moments(self.count, *vectors, self.scatter[np.ix_(indices, indices)])

    @property
    def correlation(self) -> np.ndarray:
        """The Pearson correlation matrix, with NaN where a column is constant."""
        return _correlation(self.scatter, self.scatter.diagonal()[:, None])

    @property
    def uncentred(self) -> np.ndarray:
        """The uncentred sums of products (Gram matrix)."""
        return self.scatter + self.count * np.outer(self.mean, self.mean)


@dataclass(frozen=True)
class PairwiseMoments:
    """Pairwise-complete moments. Entry ``[a, b]`` describes column ``a`` over the rows where ``b`` is also present."""

    count: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> PairwiseMoments:
        is_finite = np.isfinite(values)
        indicators = is_finite.astype(float)
        count = indicators.T @ indicators
        column_means = np.where(is_finite, values, 0).sum(axis=0) / np.maximum(
            count.diagonal(), 1
        )
        shifted = np.where(is_finite, values - column_means, 0)
        offset = shifted.T @ indicators / np.maximum(count, 1)
        raw_squares = (shifted * shifted).T @ indicators
        squares = raw_squares - count * offset**2
        result = cls(
            count,
            column_means[:, None] + offset,
            squares,
            shifted.T @ shifted - count * offset * offset.T,
        )
        # Recompute pairs affected by catastrophic cancellation; only centring on the pair's own rows is accurate.
        for a, b in zip(*np.nonzero(squares < 1e-6 * raw_squares)):
            exact = Moments.of(values[:, [a, b]][is_finite[:, a] & is_finite[:, b]])
            result.mean[a, b], result.squares[a, b] = exact.mean[0], exact.scatter[0, 0]
            result.products[a, b] = result.products[b, a] = exact.scatter[0, 1]
        return result

    def __add__(self, other: PairwiseMoments) -> PairwiseMoments:
        count = self.count + other.count
        delta = other.mean - self.mean
        other_fraction = other.count / np.maximum(count, 1)
        weight = self.count * other_fraction
        return PairwiseMoments(
            count,
            np.where(self.count > 0, self.mean + delta * other_fraction, other.mean),
            self.squares + other.squares + weight * delta**2,
            self.products + other.products + weight * delta * delta.T,
        )

    @property
    def correlation(self) -> np.ndarray:
        """The Pearson correlation matrix, with NaN where a column is constant over the pair's complete rows."""
        return _correlation(self.products, self.squares)


def _correlation(products: np.ndarray, squares: np.ndarray) -> np.ndarray:
    denominator = np.sqrt(squares) * np.sqrt(squares.T)
    return np.divide(
        products,
        denominator,
        out=np.full_like(denominator, np.nan),
        where=denominator > 0,
    ).clip(-1, 1)


def to_numpy_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack Arrow double arrays as the columns of a NumPy matrix, converting nulls to NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=float
    ).T


def double_cast_exprs(columns: Sequence[str]) -> list[str]:
    """Build select expressions that cast the columns to double."""
    return [f"double({quoted(name)}) AS {quoted(name)}" for name in columns]


def _merge_group_summaries(
    left: dict[int, Summary], right: dict[int, Summary]
) -> dict[int, Summary]:
    return {
        **left,
        **{
            group: left[group] + summary if group in left else summary
            for group, summary in right.items()
        },
    }


def _summarize_groups(
    df: DataFrame,
    columns: Sequence[str],
    group_expr: str,
    summarize: Callable[[np.ndarray], Summary],
) -> dict[int, Summary]:
    def summarize_batch(batch: pa.RecordBatch) -> dict[int, Summary]:
        groups = batch.column(0).to_numpy()
        values = to_numpy_matrix(batch.columns[1:])
        return {
            int(group): summarize(values[groups == group])
            for group in np.unique(groups)
        }

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "partial": [
                    pickle.dumps(
                        reduce(
                            _merge_group_summaries, map(summarize_batch, batches), {}
                        )
                    )
                ]
            }
        )

    ship_package(df.sparkSession)
    partials_df = df.selectExpr(
        f"int({group_expr}) AS _part", *double_cast_exprs(columns)
    ).mapInArrow(summarize_partition, "partial binary")
    return partials_df.rdd.map(lambda row: pickle.loads(row.partial)).treeAggregate(
        {}, _merge_group_summaries, _merge_group_summaries
    )


def compute_moments_by_group(
    df: DataFrame, columns: Sequence[str], group_expr: str
) -> dict[int, Moments]:
    """Compute moments per value of a low-cardinality integer expression, such as a fold. Rows must be complete."""
    return _summarize_groups(df, columns, group_expr, Moments.of)


def moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of the columns, which must have no missing values."""
    return compute_moments_by_group(df, columns, "0").get(0) or Moments.of(
        np.empty((0, len(columns)))
    )


def compute_pairwise_moments(df: DataFrame, columns: Sequence[str]) -> PairwiseMoments:
    """Compute the moments of each column pair over the rows where both values are finite."""
    return _summarize_groups(df, columns, "0", PairwiseMoments.of).get(
        0
    ) or PairwiseMoments.of(np.empty((0, len(columns))))
