"""Campaign report schema and helpers for classifying and validating DataFrame columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

ROW_ID = "row_id"
DATE = "date"
DIMENSIONS = ("platform", "campaign", "device", "placement")
MODEL_INPUTS = ("impressions", "clicks", "cost", "video_views", "engagements", "reach")
MEASURES = (*MODEL_INPUTS, "conversions", "revenue", "leads")
REPORT_COLUMNS = (DATE, *DIMENSIONS, *MEASURES)
REQUIRED_COLUMNS = (DATE, "cost")
DEFAULT_TARGET = "conversions"

REPORT_SCHEMA = (
    "date timestamp_ntz, platform string, campaign string, device string, placement string, "
    "impressions bigint, clicks bigint, cost double, video_views bigint, engagements bigint, reach bigint, "
    "conversions double, revenue double, leads bigint"
)

_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)
_TYPE_LABELS = (
    (IntegralType, "integer"),
    (FractionalType, "decimal"),
    (BooleanType, "boolean"),
    (StringType, "text"),
    (_TIME_TYPES, "timestamp"),
)


def get_type_label(data_type: DataType) -> str:
    """Return the label that reports use for a Spark data type."""
    return next(
        (label for types, label in _TYPE_LABELS if isinstance(data_type, types)),
        "other",
    )


def _columns_of_type(
    df: DataFrame, types: tuple[type, ...], exclude: Iterable[str]
) -> list[str]:
    excluded = set(exclude)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) and field.name not in excluded
    ]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = (ROW_ID,)) -> list[str]:
    """Return the numeric columns. The row ID is excluded by default because it is an identifier, not a measure."""
    return _columns_of_type(df, (NumericType,), exclude)


def floating_columns(df: DataFrame) -> list[str]:
    """Return the float and double columns, which can hold NaN or infinity."""
    return _columns_of_type(df, (FloatType, DoubleType), ())


def categorical_columns(df: DataFrame, exclude: Iterable[str] = (ROW_ID,)) -> list[str]:
    """Return the string and boolean columns."""
    return _columns_of_type(df, (StringType, BooleanType), exclude)


def time_columns(df: DataFrame) -> list[str]:
    """Return the date and timestamp columns."""
    return _columns_of_type(df, _TIME_TYPES, ())


def missing_columns(
    df: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS
) -> list[str]:
    """Return the required columns that are missing from the DataFrame."""
    present = set(df.columns)
    return [name for name in required if name not in present]


def require_columns(
    df: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return the DataFrame unchanged, or raise ``ValueError`` listing the missing required columns."""
    missing = missing_columns(df, required)
    if missing:
        raise ValueError(f"Required columns are missing: {', '.join(missing)}")
    return df
