"""Tests for row-level SQL expressions against the Python standard library."""

from __future__ import annotations

import csv
import io
import math
import random

import pytest

from afterflight.functions import parsing
from afterflight.functions.sql import extend, number, quoted, text
from afterflight.plans.staging import create_local_df
from tests.support import collect_tuples


def _evaluate(spark, expression, values, data_type="double"):
    return [
        row[0]
        for row in collect_tuples(
            create_local_df(spark, zip(values), f"x {data_type}").selectExpr(expression)
        )
    ]


def test_sql_literals_round_trip(spark):
    texts = [
        "it's",
        "back\\slash\\",
        "${spark.master}",
        "two\nlines",
        "-- /* */",
        "\U0001f680",
        "",
    ]
    numbers = [0.1, -1e-300, 1.7976931348623157e308, math.inf, -math.inf, None]
    assert (
        list(
            spark.range(1).selectExpr(*map(text, texts), *map(number, numbers)).first()
        )
        == texts + numbers
    )


def test_extend_preserves_column_names_with_special_characters(spark):
    df = extend(
        spark.range(1).selectExpr("1 AS `a.b`", "2 AS `c``d`"),
        {"a.b": f"{quoted('c`d')} + 1", "e f": "`a.b`"},
    )
    assert df.first().asDict() == {"a.b": 3, "c`d": 2, "e f": 1}


def test_csv_splitting_matches_csv_module(spark):
    # Fuzz with synthetic, mostly malformed CSV text.
    rng = random.Random(1)
    fragments = ["a", "é", " ", ",", ",", '"', '"', '""', "\n", "\r\n", "\\"]
    contents = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)
    ]
    contents.append('"' + 'long""\n' * 100_000 + '",' + "x," * 50_000)
    expected = [
        list(filter(None, csv.reader(io.StringIO(content, newline=""))))
        for content in contents[:-1]
    ]
    expected.append([['long"\n' * 100_000, *["x"] * 50_000, ""]])
    split_expr = f"transform({parsing.split_csv_records('x')}, record -> {parsing.split_csv_fields('record')})"
    assert _evaluate(spark, split_expr, contents, "string") == expected


def test_parse_number_accepts_only_strict_numeric_formats(spark):
    valid_inputs = {"1": 1.0, "-1.": -1.0, "+.5e1": 5.0, "007": 7.0}
    invalid_inputs = [
        "",
        " 1",
        "1\n",
        "1d",
        "0x10",
        "1e999",
        "Infinity",
        "1,000",
        "١",
        ".",
        "1e",
    ]
    actual = _evaluate(
        spark, parsing.parse_number("x"), [*valid_inputs, *invalid_inputs], "string"
    )
    assert actual == [*valid_inputs.values(), *[None] * len(invalid_inputs)]
