"""Categorical encoding and scaling of the campaign table. Fitted encodings and scalers are saved for use on new data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from afterflight.operators.cleaning import conform
from afterflight.operators.encoding import (
    CODE_SUFFIX,
    Encoding,
    fit_label_encoding,
    fit_target_encoding,
    one_hot_sparse,
)
from afterflight.operators.preprocessing import preprocess
from afterflight.operators.scaling import fit_scaler
from afterflight.plans.staging import materialize, new_staging_path
from afterflight.queries.common_sql import LINES_CTE
from afterflight.queries.quality import CLEAN_DROP_INCOMPLETE_SQL
from afterflight.schema import DEFAULT_TARGET, DIMENSIONS, MEASURES, ROW_ID
from afterflight.sources.tables import DELIVERY, read_distinct_lines, read_table

_SCALED_MEASURES = tuple(name for name in MEASURES if name != DEFAULT_TARGET)


def _round_trip_and_apply_encoding(
    encoding: Encoding, delivery_df: DataFrame
) -> DataFrame:
    encoding.save(new_staging_path(delivery_df.sparkSession, "encoding"))
    return encoding.apply(delivery_df, CODE_SUFFIX).selectExpr(
        ROW_ID, *(name + CODE_SUFFIX for name in DIMENSIONS)
    )


def label_encode_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each dimension, assigning integer codes in sorted value order."""
    delivery_df = read_table(spark, data_dir, DELIVERY)
    return _round_trip_and_apply_encoding(
        fit_label_encoding(delivery_df, DIMENSIONS), delivery_df
    )


LABEL_ENCODE_DIMENSIONS_SQL = f"""
SELECT row_id, {", ".join(f"dense_rank() OVER (ORDER BY coalesce({d}, 'nan')) - 1 AS {d}_code" for d in DIMENSIONS)}
FROM campaign_delivery"""


def one_hot_encode_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the dimensions in sparse form, dropping the first category of each."""
    return one_hot_sparse(
        read_table(spark, data_dir, DELIVERY).selectExpr(ROW_ID, *DIMENSIONS),
        DIMENSIONS,
    )


ONE_HOT_ENCODE_DIMENSIONS_SQL = f"""
WITH cells AS (
    SELECT DISTINCT row_id, unnest(range({len(DIMENSIONS)})) AS dimension,
           unnest([{", ".join(f"'{d}_' || {d}" for d in DIMENSIONS)}]) AS name
    FROM campaign_delivery
),
indicators AS (
    SELECT name, row_number() OVER (ORDER BY dimension, name) - 1 AS place
    FROM (SELECT dimension, name FROM cells WHERE name IS NOT NULL GROUP BY dimension, name
          QUALIFY row_number() OVER (PARTITION BY dimension ORDER BY name) > 1)
),
sparse AS (
    SELECT row_id, list(name ORDER BY place) AS set_names, list(place ORDER BY place) AS places
    FROM cells JOIN indicators USING (name) GROUP BY row_id
)
SELECT row_id, coalesce(set_names, []) AS indicators, coalesce(places, []) AS positions,
       (SELECT count(*) FROM indicators) AS width
FROM campaign_delivery LEFT JOIN sparse USING (row_id)"""


def target_encode_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each dimension with the smoothed mean conversions per category."""
    delivery_df = materialize(
        read_distinct_lines(spark, data_dir, *DIMENSIONS, DEFAULT_TARGET)
    )
    return _round_trip_and_apply_encoding(
        fit_target_encoding(delivery_df, DIMENSIONS, DEFAULT_TARGET), delivery_df
    )


def _target_encoding_sql(dimension: str) -> str:
    weight = f"1 / (1 + exp(-(count(conversions) OVER (PARTITION BY {dimension}) - 20) / 10))"
    prior = "avg(conversions) OVER ()"
    return f"coalesce({weight} * avg(conversions) OVER (PARTITION BY {dimension}) + (1 - {weight}) * {prior}, {prior})"


TARGET_ENCODE_DIMENSIONS_SQL = f"""
WITH {LINES_CTE} SELECT row_id, {", ".join(f"{_target_encoding_sql(d)} AS {d}_code" for d in DIMENSIONS)} FROM lines"""


def standardize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale all measures except the target to zero mean and unit variance."""
    delivery_df = materialize(read_distinct_lines(spark, data_dir, *MEASURES))
    scaler = fit_scaler(delivery_df, _SCALED_MEASURES)
    scaler.save(spark, new_staging_path(spark, "scaler"))
    return scaler.apply(delivery_df)


def _standardized_sql(name: str) -> str:
    return f"({name} - avg({name}) OVER ()) / coalesce(nullif(stddev_pop({name}) OVER (), 0), 1) AS {name}"


STANDARDIZE_MEASURES_SQL = f"""
WITH {LINES_CTE}
SELECT * REPLACE ({", ".join(map(_standardized_sql, _SCALED_MEASURES))})
FROM (SELECT row_id, {", ".join(MEASURES)} FROM lines)"""


def preprocess_for_modeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a numeric training table: clean the rows, target-encode the dimensions and standardise all features."""
    preprocessed = preprocess(
        read_table(spark, data_dir, DELIVERY), DEFAULT_TARGET, normalize=True
    )
    numeric_ddl = ", ".join(f"{name} double" for name in (*DIMENSIONS, *MEASURES))
    return conform(
        preprocessed.rows, f"row_id bigint, date timestamp_ntz, {numeric_ddl}"
    )


PREPROCESS_FOR_MODELING_SQL = f"""
SELECT * EXCLUDE (loaded_at) REPLACE ({", ".join(map(_standardized_sql, DIMENSIONS + _SCALED_MEASURES))})
FROM (
    SELECT * REPLACE ({", ".join(f"if({d} IS NULL, NULL, {_target_encoding_sql(d)}) AS {d}" for d in DIMENSIONS)})
    FROM ({CLEAN_DROP_INCOMPLETE_SQL})
)"""
