"""Test upload parsing and profiling against the standard library csv and json modules."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import math
import re
import tracemalloc
from contextlib import suppress

import pyarrow as pa
import pytest

from afterflight.jobs.ingest import UploadStore
from afterflight.schema import DIMENSIONS, MEASURES, REPORT_COLUMNS
from afterflight.sources.tables import read_table
from tests.support import collect_tuples, query_as_rows

NULL_VALUES = {"", "NA", "N/A", "null", "NaN", "None"}
INVALID_RECORD = (False, *[None] * len(REPORT_COLUMNS))


@pytest.fixture(scope="module", params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _read_uploaded_files(data_dir, suffix):
    return query_as_rows(
        data_dir,
        f"SELECT upload_id, content FROM uploaded_files WHERE ends_with(file_name, '{suffix}')",
    )


def _table(content):
    records = list(
        filter(
            None,
            csv.reader(io.StringIO((content or "").removeprefix("\ufeff"), newline="")),
        )
    )
    return records[0] if records else [], records[1:]


def _parse_number(value):
    if (
        isinstance(value, bool)
        or not re.fullmatch(r"[-+.\deE]+", str(value))
        or not math.isfinite(float(value))
    ):
        raise ValueError(value)
    return float(value)


def _parse_timestamp(value):
    if isinstance(value, str) and re.fullmatch(
        r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?", value
    ):
        return dt.datetime.fromisoformat(value)
    if isinstance(value, str) or _parse_number(value) % 1:
        raise ValueError(value)
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=value)


def _parse_text(value):
    if not isinstance(value, str):
        raise ValueError(value)
    return value


def _cast_record(fields):
    parsers = {
        "date": _parse_timestamp,
        **dict.fromkeys(DIMENSIONS, _parse_text),
        **dict.fromkeys(MEASURES, _parse_number),
    }
    with suppress(ValueError, OverflowError):
        return True, *(
            None if fields.get(name) is None else parser(fields[name])
            for name, parser in parsers.items()
        )
    return INVALID_RECORD


def _parse_csv_records(content):
    header, records = _table(content)
    for record in records:
        fields = {
            name: None if value in NULL_VALUES else value
            for name, value in reversed(list(zip(header, record)))
        }
        yield INVALID_RECORD if len(record) > len(header) else _cast_record(fields)


def _parse_json_objects(content):
    with suppress(TypeError, ValueError):
        parsed = json.loads(content, parse_constant=int)
        return (
            parsed
            if isinstance(parsed, list)
            and all(isinstance(item, dict) for item in parsed)
            else []
        )
    return []


def _can_parse_all(parser, values):
    with suppress(ValueError):
        return bool([parser(value) for value in values])
    return False


def _infer_column_type(name, values):
    if all(re.fullmatch(r"[+-]?\d+", value) for value in values):
        return "integer" if values else "empty", "numerical"
    if _can_parse_all(_parse_number, values):
        return "decimal", "numerical"
    if re.search("date|time", name.lower()) and _can_parse_all(
        _parse_timestamp, values
    ):
        return "timestamp", "time"
    return (
        "boolean"
        if {value.lower() for value in values} <= {"true", "false"}
        else "text"
    ), "categorical"


def test_load_is_idempotent_and_records_quarantine_reasons(spark, odd_dir, tmp_path):
    store = UploadStore(spark, str(tmp_path))
    uploads_df = read_table(spark, odd_dir, "uploaded_files")
    store.load(uploads_df.filter("upload_id < 3"), "csv")
    store.load(uploads_df, "json")
    store.load(uploads_df, "csv")
    keys = collect_tuples(store.all_records().select("upload_id", "record_no"))
    assert len(keys) == len(set(keys))
    quarantined = {row.reason: row.fields for row in store.quarantine.read().collect()}
    assert quarantined["surplus fields"] == ["3", 'x"y', "4", "5"]
    assert {
        "unreadable date",
        "unreadable cost",
        "not one JSON array of objects",
    } < set(quarantined)
