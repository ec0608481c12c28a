"""Round-trip tests for files, databases and persistent tables."""

from __future__ import annotations

import csv
import datetime as dt
import gzip
import uuid
from itertools import product

import pytest

from afterflight.jobs.export import export_period
from afterflight.plans.staging import create_local_df
from afterflight.sources.files import (
    Dialect,
    load_campaign_table,
    load_table,
    write_files,
)
from afterflight.sources.synthetic import generate_sample_campaigns
from afterflight.sources.tables import DELIVERY, SCHEMAS, read_table
from tests.support import assert_same_rows, collect_tuples


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic strings built from characters that are edge cases for CSV parsing.
    chars = ["a", " ", "\t", ",", '"', "\\", "\n", "\r", "#", "\0", "\ufeff", "\u2028"]
    texts = [
        "".join(combination)
        for length in (1, 2, 3)
        for combination in product(chars, repeat=length)
    ]
    df = create_local_df(
        spark, zip(texts, reversed(texts)), "first string, last string"
    )
    write_files(df, str(tmp_path / "texts.csv"))
    assert_same_rows(
        collect_tuples(load_table(spark, str(tmp_path / "texts.csv"), df.schema)),
        collect_tuples(df),
    )


def test_schema_inference_ignores_null_markers(spark, tmp_path):
    lines = [
        "date,cost,clicks,on,note",
        "2024-01-01,N/A,1,true,7",
        "2024-01-02 03:00:00,2.5,NA,False,x",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    df = load_table(spark, str(tmp_path / "a.csv"))
    assert [data_type for _, data_type in df.dtypes] == [
        "timestamp_ntz",
        "double",
        "bigint",
        "boolean",
        "string",
    ]
    assert collect_tuples(df) == [
        (dt.datetime(2024, 1, 1), None, 1, True, "7"),
        (dt.datetime(2024, 1, 2, 3), 2.5, None, False, "x"),
    ]


@pytest.mark.parametrize("date", ['"2024-01-01"', "1704067200000"])
def test_reads_multiline_json_array(spark, tmp_path, date):
    (tmp_path / "a.json").write_text(
        '\n [\n{"date": ' + date + ',\n "cost": 1},\n{"cost": 2.5}\n]'
    )
    df = load_campaign_table(spark, str(tmp_path / "a.json"))
    assert collect_tuples(df) == [(1.0, dt.datetime(2024, 1, 1)), (2.5, None)]


def test_rejects_missing_columns_and_unsupported_formats(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n1,4\n2,5\n3,6\n")
    assert collect_tuples(load_table(spark, str(tmp_path / "a.csv"))) == [
        (1, 4),
        (2, 5),
        (3, 6),
    ]
    with pytest.raises(ValueError, match="missing: date, cost"):
        load_campaign_table(spark, str(tmp_path / "a.csv"))
    with pytest.raises(ValueError, match="Unsupported file format"):
        load_table(spark, "report.docx")


def test_rejects_directory_mixing_json_arrays_and_json_lines(spark, tmp_path):
    input_dir = tmp_path / "a folder.json"
    input_dir.mkdir()
    (input_dir / "array 100%.json").write_text('[{"cost": 1},\n{"cost": 2}]')
    (input_dir / "lines.json").write_text('{"cost": 3}\n{"cost": 4}\n')
    with pytest.raises(ValueError, match="mixes JSON arrays with JSON lines"):
        load_table(spark, str(input_dir))


@pytest.mark.parametrize("splittable", [False, True])
@pytest.mark.parametrize("schema", [None, "date date, campaign string, cost double"])
def test_rejects_csv_row_with_extra_field(spark, tmp_path, schema, splittable):
    (tmp_path / "a.csv").write_text(
        "date,campaign,cost\n2024-01-01,a,7\n2024-01-02,b,1,250.5\n"
    )
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        load_table(
            spark, str(tmp_path / "a.csv"), schema, Dialect(splittable=splittable)
        ).select("cost").collect()


@pytest.mark.parametrize(
    "schema", [None, "date timestamp_ntz, campaign string, cost double"]
)
def test_reads_csv_with_locale_specific_dialect(spark, tmp_path, schema):
    path = tmp_path / "a.csv"
    dialect = Dialect(";", "ISO-8859-1", ",", "dd/MM/yyyy")
    path.write_text(
        'date;campaign;cost\n01/02/2024;"Été; 1,5";1250,5\n;b.c;3\n', encoding="latin-1"
    )
    expected = [(dt.datetime(2024, 2, 1), "Été; 1,5", 1250.5), (None, "b.c", 3.0)]
    assert collect_tuples(load_table(spark, str(path), schema, dialect)) == expected
    path.write_text("date;campaign;cost\n02/13/2024;a;1\n")
    with pytest.raises(Exception, match="02/13/2024"):
        load_table(spark, str(path), schema, dialect).collect()


def test_export_overwrites_previous_export(spark, tmp_path):
    generate_sample_campaigns(spark, 72).createOrReplaceTempView("three_days")
    output_dir = tmp_path / "export"

    def count_exported_rows():
        return sum(
            len(list(csv.DictReader(file.read_text().splitlines())))
            for file in output_dir.rglob("*.csv")
        )

    assert (
        export_period(
            spark, str(output_dir), query="SELECT * FROM three_days", end="2024-01-02"
        ).count()
        == 72
    )
    assert (
        export_period(
            spark, str(output_dir), table="three_days", start="2024-01-02"
        ).count()
        == 48
    )
    assert (
        export_period(
            spark, str(output_dir), table="three_days", end="2024-01-02"
        ).count()
        == 25
    )
    with pytest.raises(Exception, match="stopped"):
        export_period(
            spark,
            str(output_dir),
            query="SELECT IF(row_id = 70, raise_error('stopped'), 1) FROM three_days",
        )
    assert count_exported_rows() == 25
    with pytest.raises(FileExistsError):
        export_period(spark, str(tmp_path), table="three_days")
    with pytest.raises(ValueError, match="either a table or a query"):
        export_period(spark, str(output_dir))


@pytest.fixture
def url():
    """Return the JDBC URL of an embedded in-memory Derby database."""
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"


def test_sample_campaigns_are_deterministic_and_within_range(spark):
    pdf = generate_sample_campaigns(spark, 2000).toPandas()
    assert pdf.equals(
        generate_sample_campaigns(spark, 2000).toPandas()
    ) and not pdf.isna().any(axis=None)
    assert (
        pdf.platform.nunique(),
        pdf.clicks.min() >= 10,
        pdf.clicks.max() < 5000,
    ) == (4, True, True)
    effects = 10 * (pdf.platform == "Google Ads") + 5 * (pdf.device == "Desktop")
    noise = pdf.conversions - 0.05 * pdf.clicks - 0.1 * pdf.engagements - effects
    assert noise.std() == pytest.approx(5, rel=0.1)


@pytest.mark.parametrize("suffix", ["csv", "json"])
def test_compression_reduces_size_and_preserves_rows(spark, odd_dir, tmp_path, suffix):
    sizes, tables = [], []
    for compression in (None, "snappy"):
        output_dir = tmp_path / f"{compression}.{suffix}"
        write_files(
            read_table(spark, odd_dir, DELIVERY),
            str(output_dir),
            compression=compression,
        )
        sizes.append(sum(part.stat().st_size for part in output_dir.glob("part-*")))
        tables.append(
            collect_tuples(
                load_campaign_table(spark, str(output_dir), SCHEMAS[DELIVERY])
            )
        )
    assert sizes[1] < 0.75 * sizes[0]
    assert_same_rows(*tables)


def test_detects_compressed_json_array(spark, tmp_path):
    (tmp_path / "lines.json").mkdir()
    (tmp_path / "lines.json" / "part.json.gz").write_bytes(
        gzip.compress(b'[\n{"cost": 1},\n{"cost": 2}\n]', mtime=0)
    )
    assert_same_rows(
        collect_tuples(load_table(spark, str(tmp_path / "lines.json"), "cost double")),
        [(1.0,), (2.0,)],
    )
