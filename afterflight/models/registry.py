"""Registry of named estimators and their hyperparameter search spaces."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import product

from afterflight.models.adaptive import AdaBoost
from afterflight.models.base import Estimator
from afterflight.models.boosting import GradientBoosting
from afterflight.models.forests import Forest
from afterflight.models.kernels import KernelSupportVector
from afterflight.models.linear import BayesianRidge, ElasticNet, LeastSquares, Ridge
from afterflight.models.neighbors import KNeighbors
from afterflight.models.robust import Huber

ESTIMATORS: Mapping[str, Estimator] = {
    "linear": LeastSquares(),
    "lasso": ElasticNet(l1_ratio=1.0),
    "ridge": Ridge(),
    "elasticnet": ElasticNet(),
    "random_forest": Forest(),
    "extra_trees": Forest(bootstrap=False, random_thresholds=True),
    "gradient_boosting": GradientBoosting(),
    "adaptive_boosting": AdaBoost(),
    "regularized_boosting": GradientBoosting(
        max_depth=6, learning_rate=0.3, leaf_penalty=30.0, min_leaf=20
    ),
    "leaf_limited_boosting": GradientBoosting(
        max_depth=None, max_leaves=31, min_leaf=20
    ),
    "slow_boosting": GradientBoosting(
        max_depth=6, learning_rate=0.05, leaf_penalty=3.0
    ),
    "support_vector": KernelSupportVector(kernel="linear"),
    "nearest_neighbors": KNeighbors(),
    "huber": Huber(),
    "bayesian_ridge": BayesianRidge(),
}

LINEAR_MODELS = ("linear", "lasso", "ridge", "elasticnet")
DEFAULT_MODELS = (
    *LINEAR_MODELS,
    "random_forest",
    "gradient_boosting",
    "regularized_boosting",
)
BOOSTING_VARIANTS = ("regularized_boosting", "leaf_limited_boosting", "slow_boosting")

_TREE_COUNTS = (100, 200, 300)
_LEARNING_RATES = (0.01, 0.05, 0.1)
_SAMPLE_FRACTIONS = (0.8, 0.9, 1.0)
_PRIORS = (1e-6, 1e-5, 1e-4)
_PENALTY_GRID = {"alpha": (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)}
_FOREST_GRID = {
    "n_trees": _TREE_COUNTS,
    "max_depth": (10, 20, 30, None),
    "min_split": (2, 5, 10),
    "min_leaf": (1, 2, 4),
}
_BOOSTING_GRID = {
    "n_trees": _TREE_COUNTS,
    "max_depth": (3, 5, 7, 10),
    "learning_rate": _LEARNING_RATES,
}

# Candidate hyperparameter values for grid search and random search.
PARAM_GRIDS: Mapping[str, Mapping[str, Sequence]] = {
    "lasso": _PENALTY_GRID,
    "ridge": _PENALTY_GRID,
    "elasticnet": {
        "alpha": (0.001, 0.01, 0.1, 1.0, 10.0),
        "l1_ratio": (0.1, 0.3, 0.5, 0.7, 0.9),
    },
    "random_forest": _FOREST_GRID,
    "extra_trees": _FOREST_GRID,
    "gradient_boosting": {
        **_BOOSTING_GRID,
        "max_depth": (3, 5, 7),
        "subsample": _SAMPLE_FRACTIONS,
    },
    "adaptive_boosting": {
        "n_trees": (50, 100, 200),
        "learning_rate": (0.01, 0.1, 0.5, 1.0),
    },
    "regularized_boosting": {
        **_BOOSTING_GRID,
        "subsample": _SAMPLE_FRACTIONS,
        "feature_share": _SAMPLE_FRACTIONS,
    },
    "leaf_limited_boosting": {**_BOOSTING_GRID, "max_leaves": (31, 50, 70)},
    "slow_boosting": {**_BOOSTING_GRID, "max_depth": (4, 6, 8)},
    "support_vector": {
        "c": (0.1, 1.0, 10.0, 100.0),
        "epsilon": (0.01, 0.1, 0.2),
        "kernel": ("rbf", "linear"),
    },
    "nearest_neighbors": {
        "metric": ("euclidean", "manhattan"),
        "k": (3, 5, 7, 10, 15),
        "weighting": ("uniform", "distance"),
    },
    "huber": {"alpha": (0.0001, 0.001, 0.01, 0.1), "epsilon": (1.1, 1.35, 1.5, 2.0)},
    "bayesian_ridge": {
        "noise_shape": _PRIORS,
        "noise_rate": _PRIORS,
        "weight_shape": _PRIORS,
        "weight_rate": _PRIORS,
    },
}

# Inclusive hyperparameter ranges for adaptive search. Integer bounds yield integer values.
_BOOSTING_RANGES = {
    "n_trees": (100, 500),
    "max_depth": (3, 10),
    "learning_rate": (0.01, 0.3),
}
PARAM_RANGES: Mapping[str, Mapping[str, tuple[float, float]]] = {
    "random_forest": {
        "n_trees": (100, 500),
        "max_depth": (5, 30),
        "min_split": (2, 10),
        "min_leaf": (1, 4),
    },
    "regularized_boosting": {
        **_BOOSTING_RANGES,
        "subsample": (0.6, 1.0),
        "feature_share": (0.6, 1.0),
    },
    "leaf_limited_boosting": {**_BOOSTING_RANGES, "max_leaves": (20, 100)},
}


def get_estimator(name: str) -> Estimator:
    """Return the named estimator with its default hyperparameters."""
    if name not in ESTIMATORS:
        raise ValueError(f"Unknown model {name!r}; choose from {', '.join(ESTIMATORS)}")
    return ESTIMATORS[name]


def expand_param_grid(name: str) -> list[Estimator]:
    """Return one estimator per combination in the model's grid, with the last hyperparameter varying fastest."""
    grid = PARAM_GRIDS.get(name, {})
    return [
        replace(get_estimator(name), **dict(zip(grid, values)))
        for values in product(*grid.values())
    ]
