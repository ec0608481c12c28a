"""Read and write campaign tables as CSV, JSON or Parquet, with a consistent schema across formats."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructField, StructType

from afterflight.functions.parsing import (
    is_boolean,
    parse_epoch_millis,
    parse_datetime,
    null_if_missing,
)
from afterflight.functions.sql import extend, quoted, text
from afterflight.operators.rows import parse_time_columns, with_finite_numbers
from afterflight.schema import DATE, get_type_label, require_columns
from afterflight.sources.folders import read_first_visible_char, move, list_folder

# Multiline CSV files are not splittable across tasks, so cap the number of rows per output file.
CSV_ROWS_PER_FILE = 1_000_000

_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        **_TIMESTAMP_OPTIONS,
        "maxRecordsPerFile": CSV_ROWS_PER_FILE,
    },
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": False},
    "parquet": {},
}
FORMATS = tuple(_WRITE_OPTIONS)


@dataclass(frozen=True)
class Dialect:
    """Format options for parsing an export. ``date_format`` is a Spark datetime pattern; dates default to ISO 8601.

    If no field contains a line break, set ``splittable`` to read large files in parallel. It does not support UTF-16.
    """

    separator: str = ","
    encoding: str = "UTF-8"
    decimal_mark: str = "."
    date_format: str | None = None
    splittable: bool = False

    def number(self, expr: str) -> str:
        """Return SQL that normalizes the decimal mark to a point.

        The two marks are swapped, so a value that already contains a point fails to parse instead of being misread.
        """
        marks = self.decimal_mark + "."
        return (
            expr
            if self.decimal_mark == "."
            else f"translate({expr}, {text(marks)}, {text(marks[::-1])})"
        )

    def typed(self, field: StructField) -> str:
        """Return SQL that casts a string column to the field's type and raises an error on invalid values."""
        expr = quoted(field.name)
        type_label = get_type_label(field.dataType)
        if type_label in ("integer", "decimal"):
            expr = self.number(expr)
        elif type_label == "timestamp" and self.date_format:
            error_expr = f"raise_error({text(f'Cannot read a time as {self.date_format}: ')} || {expr})"
            expr = f"IF({expr} IS NULL, NULL, coalesce({parse_datetime(expr, self.date_format)}, {error_expr}))"
        return f"CAST({expr} AS {field.dataType.simpleString()})"


def infer_format(path: str) -> str:
    """Infer the format from the file or folder extension, ignoring case."""
    suffix = PurePosixPath(path).suffix.lower().removeprefix(".")
    if suffix not in FORMATS:
        raise ValueError(
            f"Unsupported file format of {path!r}: the name must end in .{', .'.join(FORMATS)}"
        )
    return suffix


def write_files(
    df: DataFrame,
    path: str,
    file_format: str | None = None,
    compression: str | None = None,
) -> None:
    """Write the DataFrame to a new folder so that its values round-trip through ``read_files``.

    ``compression`` is a Spark codec name. Compressed text is not splittable either, so it gets the same row cap as CSV.
    """
    file_format = file_format or infer_format(path)
    compression_options = (
        {"compression": compression, "maxRecordsPerFile": CSV_ROWS_PER_FILE}
        if compression
        else {}
    )
    df.write.format(file_format).options(
        **_WRITE_OPTIONS[file_format] | compression_options
    ).save(path)


def replace_files(df: DataFrame, path: str, file_format: str | None = None) -> None:
    """Overwrite a folder by writing to a sibling staging folder and moving it into place once complete.

    Previous output is archived under ``<path>.earlier``. Raises ``FileExistsError`` if the folder contains anything
    other than Spark output.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    existing_files = list_folder(spark, path)
    if not all(name.startswith(("part-", "_", ".")) for name in existing_files or ()):
        raise FileExistsError(f"{path} holds files that are no earlier output")
    run_id = f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    write_files(df, f"{path}.staged-{run_id}", file_format or infer_format(path))
    if existing_files is not None:
        move(spark, path, f"{path}.earlier/{run_id}")
    move(spark, f"{path}.staged-{run_id}", path)


def read_files(
    spark: SparkSession,
    paths: list[str],
    file_format: str,
    schema: StructType | str | None = None,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Read files of a single format. If no schema is given, it is inferred at the cost of an extra scan.

    A malformed record, a CSV record whose field count differs from the header, or a header that does not match the
    schema fails the job instead of producing nulls.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    if file_format == "parquet":
        return reader.parquet(*paths)
    if file_format == "json":
        return _read_json_records(spark, reader, paths)
    options = {
        "sep": dialect.separator,
        "encoding": dialect.encoding,
        "multiLine": not dialect.splittable,
    }
    reader = reader.options(
        **_CSV_DIALECT,
        **options,
        enforceSchema=False,
        columnPruning=False,
        mode="FAILFAST",
    )
    if schema is None:
        return _with_inferred_types(
            _nullify_missing_markers(reader.csv(paths)), dialect
        )
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    string_df = _nullify_missing_markers(
        reader.schema(
            ", ".join(f"{quoted(name)} string" for name in target_schema.names)
        ).csv(paths)
    )
    return extend(
        string_df, {field.name: dialect.typed(field) for field in target_schema}
    )


def load_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Read a file or folder based on its extension, parse time columns and replace NaN and infinity with null."""
    df = read_files(spark, [path], infer_format(path), schema, dialect)
    if (
        schema is None
        and infer_format(path) == "json"
        and (DATE, "bigint") in df.dtypes
    ):
        df = extend(df, {DATE: parse_epoch_millis(DATE)})
    return with_finite_numbers(
        parse_time_columns(df, dialect.date_format) if schema is None else df
    )


def load_campaign_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Load campaign data with ``load_table`` and validate that it has the ``date`` and ``cost`` columns."""
    return require_columns(load_table(spark, path, schema, dialect))


def _read_json_records(
    spark: SparkSession, reader: DataFrameReader, paths: list[str]
) -> DataFrame:
    """Read JSON array files or JSON Lines files (which are splittable). Mixing the two raises ``ValueError``."""
    first_chars = {
        read_first_visible_char(spark, uri)
        for uri in spark.read.text(paths).inputFiles()
    }
    if {"[", "{"} <= first_chars:
        raise ValueError(
            f"{', '.join(paths)} mixes JSON arrays with JSON lines; load the two kinds separately"
        )
    return reader.json(paths, multiLine="[" in first_chars, mode="FAILFAST")


def _nullify_missing_markers(df: DataFrame) -> DataFrame:
    return extend(df, {name: null_if_missing(quoted(name)) for name in df.columns})


def _with_inferred_types(df: DataFrame, dialect: Dialect) -> DataFrame:
    """Cast each string column except ``date`` to the narrowest type that fits all its values.

    Spark's schema inference supports only one null marker and would leave a column containing ``N/A`` as a string.
    """
    value_exprs = {
        name: dialect.number(quoted(name)) for name in df.columns if name != DATE
    }
    type_exprs = []
    for expr in value_exprs.values():
        type_predicates = {
            "bigint": f"try_cast({expr} AS bigint) IS NOT NULL",
            "double": f"try_cast({expr} AS double) IS NOT NULL",
            "boolean": is_boolean(expr),
        }
        cases = (
            f"WHEN count_if({predicate}) = count({expr}) THEN '{data_type}'"
            for data_type, predicate in type_predicates.items()
        )
        type_exprs.append(f"CASE {' '.join(cases)} END")
    inferred_types = df.selectExpr(*type_exprs).first() if type_exprs else ()
    return extend(
        df,
        {
            name: f"CAST({value_exprs[name]} AS {data_type})"
            for name, data_type in zip(value_exprs, inferred_types)
            if data_type
        },
    )
