"""Feature selection and row sampling queries."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from afterflight.functions.sql import stack_records, text
from afterflight.operators import sampling, selection
from afterflight.operators.features import add_calendar_features, add_media_ratios
from afterflight.plans.staging import materialize, new_staging_path
from afterflight.queries.common_sql import (
    CALENDAR_EXPRS,
    LINES_CTE,
    RATIO_EXPRS,
    union_all,
)
from afterflight.schema import (
    DATE,
    DEFAULT_TARGET,
    MEASURES,
    MODEL_INPUTS,
    ROW_ID,
    numeric_columns,
)
from afterflight.sources.tables import DELIVERY, read_distinct_lines, read_table

# Row count for each named sample.
SAMPLE_SIZES = {"explain": 100, "diagnose": 5000}


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each pair of measures over the rows where both are non-null."""
    return selection.compute_correlations(
        read_distinct_lines(spark, data_dir, *MEASURES), MEASURES
    )


FEATURE_CORRELATION_MATRIX_SQL = f"WITH {LINES_CTE} " + union_all(
    f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, regr_count({a}, {b})::BIGINT AS n_rows,
               nullif(corr({a}, {b}), 'NaN') AS correlation FROM lines"""
    for a, b in combinations(MEASURES, 2)
)


def _with_ratios(df: DataFrame) -> DataFrame:
    return add_media_ratios(df, without=[DEFAULT_TARGET])


def _get_feature_columns(df: DataFrame) -> list[str]:
    return numeric_columns(df, exclude=(ROW_ID, DEFAULT_TARGET))


def _delivered(feature_selection: selection.FeatureSelection) -> DataFrame:
    """Write the selected features and the target to Parquet, and return the selection report."""
    feature_selection.rows.write.parquet(
        new_staging_path(feature_selection.rows.sparkSession, "selected-features")
    )
    return feature_selection.report


def correlation_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which measures, ratios and calendar features are dropped as highly correlated with an earlier feature."""
    features_df = add_calendar_features(
        _with_ratios(materialize(read_distinct_lines(spark, data_dir, DATE, *MEASURES)))
    )
    return _delivered(
        selection.select_by_correlation(features_df, _get_feature_columns(features_df))
    )


_ENGINEERED_FEATURES = (
    *MODEL_INPUTS,
    "revenue",
    "leads",
    "cpc",
    "cpm",
    "ctr",
    "roas",
    "video_completion_rate",
    "engagement_rate",
    "frequency",
    "day_of_week",
    "is_weekend",
    "month",
    "quarter",
    "week_of_year",
    "day_of_month",
    "month_sin",
    "month_cos",
    "day_sin",
    "day_cos",
)
CORRELATION_FEATURE_SELECTION_SQL = f"""
WITH {LINES_CTE},
engineered AS (SELECT *, {RATIO_EXPRS}, {CALENDAR_EXPRS} FROM lines),
features(feature, feature_no) AS (VALUES {", ".join(f"('{name}', {i + 1})" for i, name in enumerate(_ENGINEERED_FEATURES))}),
cells AS (
    SELECT row_id, unnest(range(1, {len(_ENGINEERED_FEATURES) + 1})) AS feature_no,
           unnest([{", ".join(f'"{name}"::DOUBLE' for name in _ENGINEERED_FEATURES)}]) AS value
    FROM engineered
),
pairs AS (
    SELECT a.feature_no, abs(nullif(corr(a.value, b.value), 'NaN')) AS strength
    FROM cells a JOIN cells b ON a.row_id = b.row_id AND b.feature_no < a.feature_no
    GROUP BY a.feature_no, b.feature_no
)
SELECT feature, feature_no, max(strength) AS max_abs_correlation, coalesce(max(strength) <= 0.95, true) AS is_kept
FROM features LEFT JOIN pairs USING (feature_no) GROUP BY ALL"""


def variance_inflation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance inflation factor (VIF) of each measure and ratio, most collinear first."""
    features_df = _with_ratios(
        read_distinct_lines(spark, data_dir, complete=(*MODEL_INPUTS, "revenue"))
    )
    return selection.compute_vif(features_df, _get_feature_columns(features_df))


def vif_feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which measures and ratios are dropped, one at a time, until the remaining VIFs are acceptable."""
    features_df = _with_ratios(
        materialize(
            read_distinct_lines(
                spark, data_dir, *MODEL_INPUTS, "revenue", DEFAULT_TARGET
            )
        )
    )
    return _delivered(
        selection.select_by_vif(features_df, _get_feature_columns(features_df))
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the rows reproducibly into a 20% test set and five training folds."""
    return sampling.holdout(materialize(read_distinct_lines(spark, data_dir)))


def fixed_size_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw reproducible fixed-size samples: a small one for model explanations and a larger one for residual tests."""
    lines_df = read_table(spark, data_dir, DELIVERY).selectExpr(
        ROW_ID, DATE, "platform", "campaign"
    )
    sampled_df = sampling.fixed_size_sample(
        lines_df, max(SAMPLE_SIZES.values())
    ).selectExpr("*", "count(*) OVER () AS n_drawn")
    sizes_expr = stack_records(
        {"sample_name": text(name), "sample_size": f"least({size}, n_drawn)"}
        for name, size in SAMPLE_SIZES.items()
    )
    named_samples_df = sampled_df.selectExpr("*", sizes_expr).filter(
        "draw_no <= sample_size"
    )
    return named_samples_df.selectExpr(
        "sample_name", ROW_ID, "sample_size", DATE, "platform", "campaign"
    )
