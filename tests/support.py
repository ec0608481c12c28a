"""Helpers for comparing Spark query results with DuckDB and pure-Python references."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from afterflight.queries.common_sql import LINES_CTE, WEEKDAY_EXPRS
from afterflight.sources.tables import SCHEMAS, table_path


def _query_duckdb(data_dir: str, statement: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = table_path(data_dir, name)
        connection.read_parquet(
            f"{path}/*.parquet" if os.path.isdir(path) else path
        ).create_view(name)
    return connection.sql(statement)


def query_as_pandas(data_dir: str, statement: str) -> pd.DataFrame:
    """Query the standard tables with DuckDB and return a pandas DataFrame, with numeric nulls as NaN."""
    return _query_duckdb(data_dir, statement).to_arrow_table().to_pandas()


def query_as_rows(data_dir: str, statement: str) -> list[tuple]:
    """Query the standard tables with DuckDB and return the rows as tuples."""
    return _query_duckdb(data_dir, statement).fetchall()


def load_complete_lines(data_dir: str, *required_columns: str) -> pd.DataFrame:
    """Load distinct report lines with no nulls in the required columns, sorted by ``row_id``, with a weekend flag."""
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in required_columns)
    return query_as_pandas(
        data_dir,
        f"WITH {LINES_CTE} SELECT *, {WEEKDAY_EXPRS} FROM lines WHERE {not_null_filter} ORDER BY row_id",
    )


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows of a DataFrame as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def run_concurrently(
    spark: SparkSession, data_dir: str, queries: Sequence[Callable]
) -> list[DataFrame]:
    """Run queries in a thread pool. Tree-training queries spend most of their time waiting on small Spark jobs."""
    with ThreadPoolExecutor(len(queries)) as pool:
        return list(pool.map(lambda query: query(spark, data_dir), queries))


def _sort_key(row: Sequence, float_indices: set[int]) -> tuple:
    exact_key = [
        (value is None, repr(value))
        for i, value in enumerate(row)
        if i not in float_indices
    ]
    return exact_key, [
        (row[i] is None, float(f"{row[i] or 0:.5e}")) for i in sorted(float_indices)
    ]


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-8
) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats with a relative tolerance."""
    actual, expected = list(actual), list(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_indices = {
        i
        for row in actual + expected
        for i, value in enumerate(row)
        if isinstance(value, float)
    }
    for actual_row, expected_row in zip(
        *(
            sorted(rows, key=lambda row: _sort_key(row, float_indices))
            for rows in (actual, expected)
        )
    ):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    expected = _query_duckdb(data_dir, statement)
    assert df.columns == [column[0] for column in expected.description]
    assert_same_rows(collect_tuples(df), expected.fetchall())
