"""Schemas and readers for the standard tables in a campaign data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from afterflight.operators.rows import drop_incomplete_rows, with_finite_numbers
from afterflight.schema import REPORT_SCHEMA, ROW_ID

DELIVERY = "campaign_delivery"
RESTATEMENTS = "delivery_restatements"

SCHEMAS = {
    DELIVERY: f"row_id bigint, {REPORT_SCHEMA}, loaded_at timestamp_ntz",
    RESTATEMENTS: f"restatement_id bigint, row_id bigint, {REPORT_SCHEMA}, restated_at timestamp_ntz",
    "conversion_forecasts": "row_id bigint, forecaster string, prediction double",
    "uploaded_files": (
        "upload_id bigint, file_name string, uploaded_at timestamp_ntz, target_column string, "
        "tune_hyperparameters boolean, models_to_train array<string>, content string"
    ),
    "what_if_scenarios": (
        "name string, description string, row_condition string, row_action string, feature string, factor double"
    ),
    "model_weights": "term string, weight double",
    "model_trees": (
        "tree_id bigint, nodes array<struct<node int, feature string, threshold double, left_node int, "
        "right_node int, leaf_value double, cover bigint>>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a standard table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema, without any cleaning."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivery lines, including duplicates, and replace non-finite numbers with null."""
    return with_finite_numbers(read_table(spark, data_dir, DELIVERY))


def _read_delivery_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str], complete: Sequence[str]
) -> DataFrame:
    lines = drop_incomplete_rows(read_table(spark, data_dir, DELIVERY), complete)
    return with_finite_numbers(
        lines.selectExpr(*dict.fromkeys((ROW_ID, *columns, *complete)))
    )


def read_distinct_lines(
    spark: SparkSession, data_dir: str, *columns: str, complete: Sequence[str] = ()
) -> DataFrame:
    """Read the row id, ``columns`` and ``complete`` columns of the deduplicated delivery lines.

    Rows missing a value in any ``complete`` column are dropped. Duplicates are identical in every column, so
    column pruning, filtering and map-side deduplication can all run before the shuffle.
    """
    return _read_delivery_columns(spark, data_dir, columns, complete).distinct()


def read_forecast_pairs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Join each finite forecast to the ``actual`` conversions and requested ``columns`` of its delivery line.

    Both sides grow with the data, so neither is broadcast. Lines are deduplicated on the join key, which lets the
    join reuse that partitioning and avoid a second shuffle.
    """
    forecasts = drop_incomplete_rows(
        read_table(spark, data_dir, "conversion_forecasts"), ["prediction"]
    ).distinct()
    lines = _read_delivery_columns(
        spark, data_dir, columns, ["conversions"]
    ).dropDuplicates([ROW_ID])
    return forecasts.join(
        lines.withColumnRenamed("conversions", "actual").hint("merge"), ROW_ID
    )
