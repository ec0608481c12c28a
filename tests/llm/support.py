"""Synthetic documents and helpers for the corpus tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterflight.plans.staging import create_local_df

# Names that the operators use for their intermediate and output columns.
COLLIDING_COLUMN_NAMES = (
    "size words kept digest claim row run node root bag chunk lane ids copy shard slot rank draw importance document "
    "target copies text_hash label place share score matches n_words sort_rank n_rows key record _position one_stays"
).split()


def generate_words(seed: object, count: int) -> list[str]:
    """Generate deterministic pseudo-random words. Lists from different seeds have almost no overlap."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 11)))
        for _ in range(count)
    ]


def generate_text(seed: object, count: int) -> str:
    return " ".join(generate_words(seed, count))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Null, empty, blank, tiny, non-ASCII and very long texts; unusual whitespace; duplicate rows; null and extreme ids.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "x"),
    (9005, "  no\u00a0break \x1c\x00 and\u2003wide\u0085 \n\n spaces\r\n"),
    (9006, "日本語のテキスト 🙂 Ünïcödé İstanbul STRASSE ${x} 'quoted' \\"),
    (9007, generate_text("long", 60_000)),
    (9008, "z" * 200_000),
    (9009, generate_text("twice", 80)),
    (9009, generate_text("twice", 80)),
    (9009, generate_text("same id", 80)),
    (None, generate_text("twice", 80)),
    (None, generate_text("nameless", 80)),
    (None, None),
    (-(2**63), generate_text("lowest", 70)),
    (2**63 - 2, generate_text("lowest", 70)),
]


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding extra columns whose names collide with those the operators use."""
    return create_local_df(spark, rows, schema).withColumns(
        dict.fromkeys(COLLIDING_COLUMN_NAMES, F.lit("extra"))
    )
