"""Data quality and cleaning queries for the raw campaign table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from afterflight.jobs.reports import write_quality_report
from afterflight.operators import quality
from afterflight.operators.cleaning import clean, conform
from afterflight.plans.staging import new_staging_path
from afterflight.queries.common_sql import (
    DECIMAL_COLUMNS,
    LINES_CTE,
    RAW_CTE,
    union_all,
)
from afterflight.schema import DIMENSIONS, MEASURES, REPORT_COLUMNS, ROW_ID
from afterflight.sources.tables import DELIVERY, read_delivery_lines, read_table

_COLUMNS = (ROW_ID, *REPORT_COLUMNS, "loaded_at")
_DUPLICATE_COUNT_SQL = "(SELECT count(*) FROM raw) - (SELECT count(*) FROM lines)"
_Z_SCORES_SQL = union_all(
    f"""SELECT row_id, '{name}' AS measure, {name}::DOUBLE AS value,
               ({name} - avg({name}) OVER ()) / nullif(stddev_pop(filled) OVER (), 0) AS z_score
        FROM (SELECT *, coalesce({name}, avg({name}) OVER ()) AS filled FROM raw)"""
    for name in MEASURES
)


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's row, column, duplicate, null and outlier counts, and write them as a text report."""
    lines_df = read_delivery_lines(spark, data_dir)
    summary = quality.quality_summary(
        lines_df, quality.count_repeats(lines_df.select(ROW_ID))
    )
    write_quality_report(spark, summary, new_staging_path(spark, "quality"))
    return summary.table(spark)


DATA_QUALITY_SUMMARY_SQL = f"""
WITH {LINES_CTE},
gaps AS ({union_all(f"SELECT '{name}' AS item, count(*) - count({name}) AS amount FROM raw" for name in _COLUMNS)})
SELECT 'total' AS section, 'rows' AS item, count(*) AS amount, NULL::DOUBLE AS pct FROM raw
UNION ALL SELECT 'total', 'columns', {len(_COLUMNS)}, NULL
UNION ALL SELECT 'total', 'duplicate_rows', {_DUPLICATE_COUNT_SQL}, NULL
UNION ALL SELECT 'missing', item, amount, 100 * amount / (SELECT count(*) FROM raw) FROM gaps WHERE amount > 0
UNION ALL SELECT 'outliers', measure, count(*), NULL FROM ({_Z_SCORES_SQL}) WHERE abs(z_score) > 3 GROUP BY measure"""


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's type, null count, exact distinct count and summary statistics."""
    lines_df = read_delivery_lines(spark, data_dir)
    return quality.column_profile(
        lines_df, quality.count_repeats(lines_df.select(ROW_ID))
    )


def _profile_sql(name: str) -> str:
    type_labels = {
        **dict.fromkeys(DECIMAL_COLUMNS, "decimal"),
        "date": "timestamp",
        "loaded_at": "timestamp",
    }
    value_expr = f"{name}::DOUBLE" if name in MEASURES else "NULL::DOUBLE"
    return f"""
        SELECT '{name}' AS column_name, '{"text" if name in DIMENSIONS else type_labels.get(name, "integer")}' AS data_type,
               count(*) - count({name}) AS null_count, 100 * null_count / nullif(count(*), 0) AS null_pct,
               count(DISTINCT {name}) AS unique_count, {_DUPLICATE_COUNT_SQL} AS duplicate_count, min({value_expr}) AS min_value,
               max({value_expr}) AS max_value, avg({value_expr}) AS mean_value, stddev_samp({value_expr}) AS std_value
        FROM raw"""


COLUMN_QUALITY_PROFILE_SQL = f"""
WITH {LINES_CTE}
SELECT *, row_number() OVER (ORDER BY null_count DESC, column_name)::INTEGER AS sort_rank
FROM ({union_all(map(_profile_sql, _COLUMNS))})"""


def approximate_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts and quartiles for each column in a single scan."""
    return quality.approximate_profile(read_delivery_lines(spark, data_dir))


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values more than three standard deviations from their column mean, for manual review."""
    return quality.outliers(read_delivery_lines(spark, data_dir))


ZSCORE_OUTLIERS_SQL = f"""
WITH {RAW_CTE} SELECT *, count(*) AS n_copies FROM ({_Z_SCORES_SQL}) WHERE abs(z_score) > 3 GROUP BY ALL"""


def _load_cleaned_table(
    spark: SparkSession,
    data_dir: str,
    null_policy: str,
    as_doubles: tuple[str, ...] = (),
) -> DataFrame:
    """Return the cleaned table with all its original columns; those dropped as mostly null are restored as all null."""
    raw_df = read_table(spark, data_dir, DELIVERY)
    schema = ", ".join(
        f"{name} {'double' if name in as_doubles else data_type}"
        for name, data_type in raw_df.dtypes
    )
    return conform(clean(raw_df, null_policy).rows, schema)


def _column_retained_sql(name: str) -> str:
    return f"(SELECT 2 * count({name}) >= count(*) FROM lines)"


def _cleaned_sql(fill_exprs: dict[str, str]) -> str:
    columns = (
        f"if({_column_retained_sql(name)}, coalesce({name}, {fill_exprs.get(name, name)}), NULL) AS {name}"
        for name in _COLUMNS
    )
    return f"WITH {LINES_CTE} SELECT {', '.join(columns)} FROM lines"


def clean_drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, null out mostly null columns and drop rows with a null in any other column."""
    return _load_cleaned_table(spark, data_dir, "drop")


CLEAN_DROP_INCOMPLETE_SQL = f"""{_cleaned_sql({})}
WHERE {" AND ".join(f"(lines.{name} IS NOT NULL OR NOT {_column_retained_sql(name)})" for name in _COLUMNS)}"""


def clean_fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, null out mostly null columns and impute the remaining measures with their mean."""
    return _load_cleaned_table(spark, data_dir, "fill_mean", as_doubles=MEASURES)


CLEAN_FILL_MEAN_SQL = _cleaned_sql(
    {name: f"(SELECT avg({name}) FROM lines)" for name in MEASURES}
)


def clean_fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, null out mostly null columns and impute the remaining measures with their exact median."""
    return _load_cleaned_table(spark, data_dir, "fill_median", as_doubles=MEASURES)


CLEAN_FILL_MEDIAN_SQL = _cleaned_sql(
    {name: f"(SELECT median({name}::DOUBLE) FROM lines)" for name in MEASURES}
)


def clean_fill_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, null out mostly null columns and impute the remaining columns with their mode."""
    return _load_cleaned_table(spark, data_dir, "fill_mode")


CLEAN_FILL_MODE_SQL = _cleaned_sql(
    {
        name: f"(SELECT {name} FROM lines WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
        for name in _COLUMNS
    }
)
