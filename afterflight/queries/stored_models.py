"""Scoring, explainability and what-if queries for the two pretrained models stored as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from afterflight.functions.sql import text
from afterflight.models import explain
from afterflight.models.linear import LinearModel
from afterflight.models.stored import ensemble_from_table, linear_model_from_table
from afterflight.models.trees import TreeEnsemble
from afterflight.operators.scenarios import scenarios_from_table, simulate
from afterflight.plans.staging import materialize
from afterflight.queries.common_sql import HAS_INPUTS_PREDICATE, LINES_CTE, union_all
from afterflight.schema import (
    DEFAULT_TARGET,
    DIMENSIONS,
    MEASURES,
    MODEL_INPUTS,
    ROW_ID,
)
from afterflight.sources.tables import DELIVERY, read_distinct_lines, read_table


def stored_linear_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """Load the linear model from the ``model_weights`` table."""
    return linear_model_from_table(
        read_table(spark, data_dir, "model_weights"), MODEL_INPUTS
    )


def stored_ensemble(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    """Load the tree ensemble from the ``model_trees`` table."""
    return ensemble_from_table(read_table(spark, data_dir, "model_trees"), MODEL_INPUTS)


_FEATURE_VALUES_SQL = union_all(
    f"SELECT row_id, '{name}' AS feature, {name}::DOUBLE AS feature_value FROM lines WHERE {HAS_INPUTS_PREDICATE}"
    for name in MODEL_INPUTS
)


def stored_ensemble_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every raw delivery row with the stored ensemble; the prediction is null if any model input is missing."""
    lines_df = read_table(spark, data_dir, DELIVERY)
    return (
        stored_ensemble(spark, data_dir)
        .score(lines_df)
        .selectExpr(ROW_ID, "prediction")
    )


STORED_ENSEMBLE_SCORING_SQL = f"""
WITH RECURSIVE {LINES_CTE},
cells AS (SELECT * FROM ({_FEATURE_VALUES_SQL})),
nodes AS (SELECT tree_id, unnest(nodes, recursive := true) FROM model_trees),
walks AS (
    SELECT row_id, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id, 0 AS node FROM lines WHERE {HAS_INPUTS_PREDICATE}
    UNION ALL
    SELECT row_id, tree_id, CASE WHEN feature_value <= threshold THEN left_node ELSE right_node END
    FROM walks JOIN nodes USING (tree_id, node) JOIN cells USING (row_id, feature)
),
sums AS (SELECT row_id, sum(leaf_value) AS total FROM walks JOIN nodes USING (tree_id, node) GROUP BY row_id)
SELECT row_id, CASE WHEN {HAS_INPUTS_PREDICATE} THEN coalesce(total, 0) END AS prediction
FROM raw LEFT JOIN sums USING (row_id)"""


def linear_shapley_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each linear model prediction into a Shapley waterfall from the base value, one step per feature."""
    lines_df = materialize(read_distinct_lines(spark, data_dir, complete=MODEL_INPUTS))
    return explain.shapley_waterfall(
        explain.shapley_values(lines_df, stored_linear_model(spark, data_dir)),
        MODEL_INPUTS,
    )


LINEAR_SHAPLEY_WATERFALL_SQL = f"""
WITH {LINES_CTE},
centred AS (
    SELECT *, avg(feature_value) OVER (PARTITION BY feature) AS mean
    FROM ({_FEATURE_VALUES_SQL}) JOIN model_weights ON feature = term
),
contributions AS (
    SELECT row_id, feature, feature_value, weight * (feature_value - mean) AS shapley_value,
           (SELECT weight FROM model_weights WHERE term = 'intercept')
               + sum(weight * mean) OVER (PARTITION BY row_id) AS base_value
    FROM centred
)
SELECT *, (row_number() OVER steps)::INTEGER AS step_no, base_value + sum(shapley_value) OVER steps AS running_total
FROM contributions WINDOW steps AS (PARTITION BY row_id ORDER BY abs(shapley_value) DESC, feature)"""


def tree_shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-feature Shapley values for each prediction of the stored ensemble."""
    lines_df = read_distinct_lines(spark, data_dir, complete=MODEL_INPUTS)
    return explain.shapley_values(lines_df, stored_ensemble(spark, data_dir)).drop(
        *MODEL_INPUTS
    )


def tree_shapley_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each ensemble prediction into a Shapley waterfall from the base value, largest contribution first."""
    lines_df = read_distinct_lines(spark, data_dir, complete=MODEL_INPUTS)
    return explain.shapley_waterfall(
        explain.shapley_values(lines_df, stored_ensemble(spark, data_dir)), MODEL_INPUTS
    )


def shapley_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of each stored model by mean absolute Shapley value over all rows."""
    lines_df = materialize(read_distinct_lines(spark, data_dir, complete=MODEL_INPUTS))
    importance_dfs = []
    for name, model in (
        ("linear", stored_linear_model(spark, data_dir)),
        ("trees", stored_ensemble(spark, data_dir)),
    ):
        importance_df = explain.shapley_importance(
            explain.shapley_values(lines_df, model), MODEL_INPUTS
        )
        importance_dfs.append(importance_df.selectExpr(f"{text(name)} AS model", "*"))
    return DataFrame.unionByName(*importance_dfs)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in the stored ensemble's error when each feature in turn is permuted across all rows."""
    lines_df = read_distinct_lines(
        spark, data_dir, complete=(*MODEL_INPUTS, DEFAULT_TARGET)
    )
    return explain.permutation_importance(
        lines_df, stored_ensemble(spark, data_dir), DEFAULT_TARGET
    )


def what_if_scenario_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ensemble's total predicted conversions for each scenario in ``what_if_scenarios`` to the baseline."""
    lines_df = read_distinct_lines(
        spark, data_dir, *DIMENSIONS, *MEASURES, complete=MODEL_INPUTS
    )
    scenarios = scenarios_from_table(read_table(spark, data_dir, "what_if_scenarios"))
    return simulate(lines_df, stored_ensemble(spark, data_dir), scenarios)
