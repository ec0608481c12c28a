"""K-nearest neighbors regression. Distances are computed on unscaled features."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from afterflight.functions.sql import all_of, array, extend, is_finite, quoted, total
from afterflight.models.base import (
    PREDICTION_COL,
    Model,
    PartIds,
    Estimator,
    TrainTestSplit,
    TrainingPlan,
)
from afterflight.models.data import TrainingTable
from afterflight.plans.joins import join_lookup
from afterflight.plans.nearest import POINT_HASH, POINT_KEYS, nearest_neighbors
from afterflight.schema import ROW_ID

WEIGHTINGS = ("uniform", "distance")


def add_nearest_neighbors(
    df: DataFrame,
    train_df: DataFrame,
    features: Sequence[str],
    target: str,
    k: int = 5,
    metric: str = "euclidean",
    reach: float = 1.0,
) -> DataFrame:
    """Add a ``neighbors`` column with the distance, id and target ``value`` of the ``k`` nearest training rows.

    ``train_df`` must have no missing values. Rows with a missing feature get an empty array. See ``nearest_neighbors``
    for ``reach``.
    """
    feature_exprs = [f"double({quoted(name)})" for name in features]
    point_expr = array(f"{expr} + 0" for expr in feature_exprs)
    query_df = extend(
        df,
        {"point": f"IF({all_of(map(is_finite, feature_exprs))}, {point_expr}, NULL)"},
    )
    reference_df = train_df.selectExpr(
        f"{point_expr} AS point",
        f"bigint({ROW_ID}) AS id",
        f"double({quoted(target)}) AS value",
    )
    neighbors_df = nearest_neighbors(
        query_df.filter("point IS NOT NULL"), reference_df, k, metric, reach
    )
    joined_df = join_lookup(
        extend(query_df, POINT_HASH), extend(neighbors_df, POINT_HASH), POINT_KEYS
    )
    return extend(joined_df, {"neighbors": "coalesce(neighbors, array())"}).drop(
        *POINT_KEYS
    )


def add_leave_one_out_neighbors(
    df: DataFrame, features: Sequence[str], target: str, k: int = 5, reach: float = 1.0
) -> DataFrame:
    """Apply ``add_nearest_neighbors`` within one DataFrame, excluding each row from its own neighbors."""
    neighbors_df = add_nearest_neighbors(df, df, features, target, k + 1, reach=reach)
    return extend(
        neighbors_df,
        {
            "neighbors": f"slice(filter(neighbors, other -> other.id != {ROW_ID}), 1, {k})"
        },
    )


def _validate_weighting(weighting: str) -> str:
    if weighting not in WEIGHTINGS:
        raise ValueError(
            f"Unknown weighting {weighting!r}; choose from {', '.join(WEIGHTINGS)}"
        )
    return weighting


def knn_prediction_expr(
    weighting: str = "uniform", neighbors_col: str = "neighbors"
) -> str:
    """Build a SQL expression for the neighbors' mean value, weighted uniformly or by inverse distance.

    With distance weighting, if any neighbors are at distance zero, only those are used.
    """
    _validate_weighting(weighting)
    weight = (
        "1"
        if weighting == "uniform"
        else f"IF({neighbors_col}[0].distance = 0, int(n.distance = 0), 1 / n.distance)"
    )
    weighted_sum, total_weight = (
        f"aggregate({neighbors_col}, 0D, (so_far, n) -> so_far + {term})"
        for term in (f"n.value * {weight}", weight)
    )
    return f"try_divide({weighted_sum}, {total_weight})"


def _sum_squared_errors(
    settings: Sequence[tuple[int, str]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's sum of squared errors per ``(k, weighting)`` pair, mirroring ``knn_prediction_expr``."""
    for batch in filter(len, batches):
        actual = batch.column(0).to_numpy()
        neighbor_lists = batch.column(1)
        sizes, neighbors = (
            neighbor_lists.value_lengths().to_numpy(),
            neighbor_lists.flatten(),
        )
        distances, values = (
            neighbors.field(name).to_numpy() for name in ("distance", "value")
        )
        rows, offsets = np.arange(len(batch)).repeat(sizes), (
            sizes.cumsum() - sizes
        ).repeat(sizes)
        distance_weights = np.divide(
            1,
            distances,
            out=(distances == 0).astype(float),
            where=distances[offsets] > 0,
        )
        ranks, errors = np.arange(len(rows)) - offsets, []
        for k, weighting in settings:
            weights = np.where(
                ranks < k, 1.0 if weighting == "uniform" else distance_weights, 0
            )
            weighted_sums, total_weights = (
                np.bincount(rows, terms, len(batch))
                for terms in (values * weights, weights)
            )
            has_neighbors = total_weights > 0
            errors.append(
                np.square(
                    actual[has_neighbors]
                    - weighted_sums[has_neighbors] / total_weights[has_neighbors]
                ).sum()
            )
        yield pa.record_batch({"errors": [errors]})


@dataclass(frozen=True)
class KNeighbors(Estimator):
    """K-nearest neighbors regression. Training rows stay in a DataFrame, so fitting requires a ``TrainingTable``."""

    k: int = 5
    weighting: str = "uniform"
    metric: str = "euclidean"

    def family(self) -> Hashable:
        return KNeighbors(metric=self.metric)

    def fitting(self, data: TrainingTable, part_ids: PartIds) -> TrainingPlan[Model]:
        train_df = data.rows.filter(data.is_in(part_ids)).select(
            *map(quoted, (ROW_ID, *data.features, data.target))
        )
        return TrainingPlan(
            [], lambda _: KNeighborsModel(data.features, data.target, train_df, self)
        )

    @classmethod
    def checking(
        cls,
        estimators: Sequence[KNeighbors],
        data: TrainingTable,
        split: TrainTestSplit,
    ) -> TrainingPlan[list[float]]:
        def compute_test_errors(_: list) -> list[float]:
            test_df, train_df = (
                data.rows.filter(data.is_in(part_ids))
                for part_ids in (split.test, split.train)
            )
            max_k = max(estimator.k for estimator in estimators)
            neighbors_df = add_nearest_neighbors(
                test_df,
                train_df,
                data.features,
                data.target,
                max_k,
                estimators[0].metric,
            )
            error_fn = partial(
                _sum_squared_errors,
                [(e.k, _validate_weighting(e.weighting)) for e in estimators],
            )
            eval_df = neighbors_df.selectExpr(
                f"double({quoted(data.target)}) AS actual", "neighbors"
            )
            errors_df = eval_df.mapInArrow(error_fn, "errors array<double>")
            return errors_df.selectExpr(
                array(total(f"errors[{i}]") for i in range(len(estimators)))
            ).first()[0]

        return TrainingPlan([], compute_test_errors)


@dataclass(frozen=True, eq=False)
class KNeighborsModel(Model):
    """A fitted k-nearest neighbors model, holding the training rows and the estimator's hyperparameters."""

    features: tuple[str, ...]
    target: str
    known: DataFrame
    recipe: KNeighbors

    def score(self, df: DataFrame, output_col: str = PREDICTION_COL) -> DataFrame:
        neighbors_df = add_nearest_neighbors(
            df,
            self.known,
            self.features,
            self.target,
            self.recipe.k,
            self.recipe.metric,
        )
        return extend(
            neighbors_df, {output_col: knn_prediction_expr(self.recipe.weighting)}
        ).drop("neighbors")
