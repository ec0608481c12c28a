"""Strict parsers for raw text in report files. Unparseable values yield null instead of raising an error."""

from __future__ import annotations

from afterflight.functions.sql import finite_or_null, text

# Strings that represent a missing value in a CSV field.
MISSING_MARKERS = ("", "NA", "N/A", "null", "NaN", "None")

_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_FIRST_MILLISECOND = -62_135_596_800_000
_LAST_MILLISECOND = 253_402_300_799_999

# All repetition is possessive, so a file of any length is matched in linear time and constant stack space.
# A quote is only special at the start of a field, and a truncated file may lack the closing quote.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = (
    rf"(?:\A\x{{FEFF}})?+(?:\r?\n)*+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?+(.*)'


def null_if_missing(value: str) -> str:
    """Replace missing-value markers with null."""
    return f"IF({value} IN ({', '.join(map(text, MISSING_MARKERS))}), NULL, {value})"


def is_integer(value: str) -> str:
    """Check whether the string consists of digits with an optional sign."""
    return f"({value} RLIKE {text(_INTEGER_PATTERN)})"


def is_boolean(value: str) -> str:
    """Check whether the string is ``true`` or ``false``, ignoring case."""
    return f"(lower({value}) IN ('true', 'false'))"


def is_temporal_name(name: str) -> str:
    """Check whether a column name contains ``date`` or ``time``, ignoring case."""
    return f"({name} RLIKE '(?i)date|time')"


def parse_number(value: str) -> str:
    """Parse a finite decimal number with an optional sign and exponent."""
    return f"IF({value} RLIKE {text(_DECIMAL_PATTERN)}, {finite_or_null(f'try_cast({value} AS double)')}, NULL)"


def parse_timestamp(value: str) -> str:
    """Parse a valid ``yyyy-MM-dd`` date, optionally followed by a space or ``T`` and ``HH:mm:ss``."""
    return f"IF({value} RLIKE {text(_TIMESTAMP_PATTERN)}, try_cast({value} AS timestamp_ntz), NULL)"


def parse_datetime(value: str, pattern: str | None) -> str:
    """Parse a timestamp with a Spark datetime pattern, or in any ISO format if ``pattern`` is None."""
    if pattern is None:
        return f"try_cast({value} AS timestamp_ntz)"
    # Parse as UTC so that the session time zone and its DST transitions cannot shift the hour.
    utc_timestamp = f"try_to_timestamp({value} || ' Z', {text(pattern + ' X')})"
    return f"(TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.000001' SECOND * unix_micros({utc_timestamp}))"


def parse_epoch_millis(value: str) -> str:
    """Parse a whole number of epoch milliseconds as a timestamp without a time zone."""
    millis = f"try_cast({value} AS double)"
    is_valid = f"{millis} BETWEEN {_FIRST_MILLISECOND} AND {_LAST_MILLISECOND} AND {millis} = rint({millis})"
    return f"IF({is_valid}, TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.001' SECOND * bigint({millis}), NULL)"


def split_csv_records(content: str) -> str:
    """Split CSV text into records, dropping the byte-order mark and empty lines. Quoted fields may span lines."""
    return (
        f"array_remove(regexp_extract_all({content}, {text(_RECORD_PATTERN)}, 1), '')"
    )


def extract_csv_header(content: str) -> str:
    """Extract the header record from CSV text, or null if there is none."""
    return f"nullif(regexp_extract({content}, {text(_RECORD_PATTERN)}, 1), '')"


def split_csv_fields(record: str) -> str:
    """Split a CSV record into fields and unquote them."""
    quoted_content, suffix = (
        f"regexp_extract(field, {text(_QUOTED_FIELD_PATTERN)}, {group})"
        for group in (1, 2)
    )
    unquoted = f"""IF(startswith(field, '"'), replace({quoted_content}, '""', '"') || {suffix}, field)"""
    fields = f"regexp_extract_all(',' || {record}, {text(f',({_FIELD_PATTERN})')}, 1)"
    return f"""IF(contains({record}, '"'), transform({fields}, field -> {unquoted}), split({record}, ',', -1))"""
