"""Small versions of the standard tables with edge-case rows. All data, including the corrupted files, is synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import math
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from afterflight.schema import MODEL_INPUTS, REPORT_COLUMNS
from afterflight.sources.tables import SCHEMAS, table_path

PLATFORMS = ["Alpha", "Alpha", "Alpha", "ALPHA", "Alpha ", "", "Béta", "nan"]
CAMPAIGNS = [
    "NA",
    'say "hi", then\\go',
    "two\nlines",
    "caf\u00e9",
    "cafe\u0301",
    "\U0001f680",
    "\uff21",
    "it's ${spark.master}",
    " padded ",
    "x" * 700,
    "carriage\r\nreturn",
]
FIRST_ID = 2**60
EDGE_CASE_CSV_LINES = [
    "date,cost,flag,end_time,,n",
    "2024-02-30,1,TRUE,2024-01-01,,1",
    "2024-01-01 24:00:00,+.5,false,NA,,-2",
    "2024-01-01T01:02:03,1.e3",
    "0000-01-01,1",
    "2024-1-1,1",
    ",1e999",
    ",$12.00",
    ", 1",
    "N/A,None",
    "date,cost",
]


def _make_report_row(rng: random.Random) -> dict:
    impressions = rng.randrange(200, 9000)
    clicks = rng.randrange(impressions // 20)
    engagements = rng.randrange(200)
    conversions = rng.choice(
        [0.0, *[round(0.08 * clicks + 0.03 * engagements + rng.random() * 6, 2)] * 12]
    )
    row = {
        "date": dt.datetime(2024, 12, 5) + dt.timedelta(hours=6 * rng.randrange(170)),
        "platform": rng.choice(PLATFORMS),
        "campaign": "always_on" if rng.random() < 0.4 else rng.choice(CAMPAIGNS),
        "device": rng.choice(["phone", "pad", "PHONE"]),
        "placement": rng.choice(["feed", "banner", "", "null"]),
        "impressions": impressions,
        "clicks": clicks,
        "cost": round(rng.uniform(0.4, 1.6) * clicks + 3, 2),
        "video_views": rng.choice([0, rng.randrange(900)]),
        "engagements": engagements,
        "reach": int(impressions * rng.uniform(0.6, 0.7)),
        "conversions": conversions,
        "revenue": round(conversions * rng.uniform(20, 60), 2),
        "leads": rng.choice([None, None, None, rng.randrange(9)]),
    }
    edge_case_overrides = [
        {"cost": math.nan},
        {"cost": -1.0},
        {"cost": -0.0},
        {"cost": 4000.5},
        {"conversions": math.nan},
        {"conversions": -1.0},
        {"revenue": math.inf},
        {"reach": -1},
        {"clicks": -1},
        {"campaign": "free", "cost": 0.0},
        {"date": dt.datetime(2024, 6, 30, 23)},
        {"campaign": f"tiny {rng.randrange(6)}"},
        dict.fromkeys(MODEL_INPUTS, 0),
        {**dict.fromkeys(MODEL_INPUTS, 0), "conversions": None},
        *({name: None} for name in REPORT_COLUMNS),
    ]
    return row | rng.choice(edge_case_overrides) if rng.random() < 0.4 else row


def _make_random_tree(rng: random.Random, depth: int) -> list[dict]:
    """Build a random decision tree that never splits on ``reach``."""
    nodes = []

    def build_subtree(cover: int, remaining_depth: int) -> int:
        node = {"node": len(nodes), "cover": cover}
        nodes.append(node)
        if not remaining_depth:
            node["leaf_value"] = rng.uniform(-3, 8)
        else:
            left_cover = int(cover * rng.uniform(0.3, 0.7))
            node |= {
                "feature": rng.choice(MODEL_INPUTS[:-1]),
                "threshold": float(rng.choice([0, 40, 100, 150, 3000])),
            }
            node |= {
                "left_node": build_subtree(left_cover, remaining_depth - 1),
                "right_node": build_subtree(
                    cover - left_cover, rng.randrange(remaining_depth)
                ),
            }
        return node["node"]

    build_subtree(5000, depth)
    return nodes


def to_report_csv(rows: list[dict], columns=REPORT_COLUMNS) -> str:
    """Serialize report rows as the content of a CSV upload, including the header."""
    content = io.StringIO()
    csv.writer(content).writerows(
        [columns, *([row[name] for name in columns] for row in rows)]
    )
    return content.getvalue()


def _make_uploads(rng: random.Random) -> list[dict]:
    def make_csv(n_rows: int, columns=REPORT_COLUMNS) -> str:
        return to_report_csv([_make_report_row(rng) for _ in range(n_rows)], columns)

    json_records = [
        {
            "date": 1728403200000,
            "cost": "1e2",
            "clicks": 7,
            "platform": " a ",
            "extra": {"cost": [1]},
        },
        {"date": "2024-02-29T10:00:00", "cost": None, "Cost": 1},
        {"date": 1.7e12},
        {"date": 0.5},
        {"date": 10**18},
        {"date": -62135596800000},
        {"date": "1728403200000"},
        {"cost": True},
        {"cost": "NaN"},
        {"cost": " 1"},
        {"cost": [1]},
        {"platform": 5},
        {"platform": "NA"},
        {"campaign": ""},
        {},
    ]
    files = [
        ("plain.csv", make_csv(90), {}),
        (
            "tuned.csv",
            make_csv(70),
            {
                "tune_hyperparameters": True,
                "models_to_train": ["lasso", "ridge", "ridge", None],
            },
        ),
        (
            "trees.csv",
            make_csv(50, ("cost", "revenue", "device")),
            {"target_column": "revenue", "models_to_train": None},
        ),
        ("no model.csv", make_csv(40), {"models_to_train": ["rigde"]}),
        ("no target.csv", make_csv(40), {"target_column": "leads"}),
        ("one measure.csv", make_csv(40, ("date", "conversions")), {}),
        ("few.csv", make_csv(9), {}),
        ("SHOUT.CSV", make_csv(20), {}),
        (
            "quotes.csv",
            '\ufeff\r\n"cost",campaign,cost\r\n\r\n1,"a ""b"",\n\nc",x\n"2",""\n""\n3,x"y,4,5\n4,"cut',
            {},
        ),
        ("values.csv", "\n".join(EDGE_CASE_CSV_LINES), {}),
        ("header.csv", "date,cost,conversions", {}),
        ("empty.csv", "", {}),
        ("blank.csv", "\ufeff\n\n", {}),
        ("null.csv", None, {}),
        ("records.json", json.dumps(json_records, indent=1), {}),
        (
            "twice.json",
            '[{"cost": "x", "cost": 2, "date": null}, {"cost": 1e999}]',
            {"target_column": "cost"},
        ),
        *(
            (f"broken {i}.json", content, {})
            for i, content in enumerate(
                [
                    None,
                    "",
                    "[]",
                    '{"cost": 1}',
                    '[{"cost": 1}, 2]',
                    '[{"cost": 1}] x',
                    '[{"cost": NaN}]',
                    '[{"cost": 1}',
                ]
            )
        ),
    ]
    defaults = {
        "uploaded_at": dt.datetime(2025, 1, 1),
        "models_to_train": ["linear", "elasticnet"],
    }
    return [
        {"upload_id": i, "file_name": name, "content": content, **defaults, **overrides}
        for i, (name, content, overrides) in enumerate(files)
    ]


def _make_scenarios() -> list[dict]:
    fields = ("name", "row_condition", "row_action", "feature", "factor")
    return [
        dict(zip(fields, values))
        for values in [
            ("Baseline", None, None, "clicks", 1.3),
            ("stop one", 'platform == "Alpha"', "drop"),
            ("stop all", "impressions >= 0", "drop"),
            (
                "stop odd",
                'campaign == "it\'s ${spark.master}" and revenue > 60.5',
                "drop",
            ),
            ("stop none", 'platform == "Alpha and Béta"', "drop"),
            ("few leads", "leads < 4", "scale", "cost", 2.5),
            ("no action", 'device == "pad"', None, "engagements", 0.0),
            ("no condition", None, "drop", "cost", 0.5),
            ("review", 'device == "pad"', "review", "cost", 2.0),
            ("no factor", 'device == "pad"', "scale", "cost", math.nan),
            ("unknown feature", None, None, "revenue", 2.0),
        ]
    ]


def _weights() -> list[dict]:
    weights = (2.5, 0.0001, 0.08, 0.02, 0.0, 0.03, 0.0)
    return [
        {"term": term, "weight": weight}
        for term, weight in zip(("intercept", *MODEL_INPUTS), weights)
    ]


def _write(data_dir: str, tables: dict[str, list[dict]]) -> None:
    for name, schema in SCHEMAS.items():
        os.makedirs(table_path(data_dir, name))
        for part in range(2):
            arrow_table = pa.Table.from_pylist(
                tables.get(name, [])[part::2],
                to_arrow_schema(StructType.fromDDL(schema)),
            )
            pq.write_table(
                arrow_table, f"{table_path(data_dir, name)}/part-{part}.parquet"
            )


def write_edge_case_tables(data_dir: str) -> None:
    """Write all standard tables with skewed delivery data.

    One campaign has over a third of the distinct rows, and duplicates of one row make up a third of all rows.
    """
    rng = random.Random(7)
    loaded_at = dt.datetime(2025, 1, 2, 3, 4, 5, 678901)
    rows = [
        {"row_id": FIRST_ID + 3 * i, **_make_report_row(rng), "loaded_at": loaded_at}
        for i in range(420)
    ]
    rows.append({"row_id": -5, "loaded_at": loaded_at})
    restatements = [
        {
            "restatement_id": i,
            "row_id": FIRST_ID + rng.randrange(90),
            **_make_report_row(rng),
            "restated_at": dt.datetime(2025, 1, rng.randrange(1, 4)),
        }
        for i in range(150)
    ]
    forecasts = [
        {
            "row_id": row["row_id"],
            "forecaster": name,
            "prediction": rng.gauss(0.1 * (row.get("clicks") or 0), noise),
        }
        for name, noise in (("steady", 2), ("Steady", 9))
        for row in rng.sample(rows, 250)
    ]
    for forecast, value in zip(forecasts, (None, math.nan, math.inf, 0.0)):
        forecast["prediction"] = value
    rows_with_conversions = [row for row in rows if (row.get("conversions") or 0) > 0]
    forecasts += [
        {
            "row_id": rows_with_conversions[0]["row_id"],
            "forecaster": "perfect",
            "prediction": rows_with_conversions[0]["conversions"],
        },
        *(
            {"row_id": row["row_id"], "forecaster": "flat", "prediction": 0.1}
            for row in rows_with_conversions[:13]
        ),
        {"row_id": 12345, "forecaster": "lost", "prediction": 1.0},
    ]
    rows_with_duplicates = (
        rows + rng.sample(rows, 30) + [rows_with_conversions[0]] * 225
    )
    _write(
        data_dir,
        {
            "campaign_delivery": rng.sample(
                rows_with_duplicates, len(rows_with_duplicates)
            ),
            "delivery_restatements": restatements + rng.sample(restatements, 20),
            "conversion_forecasts": forecasts + forecasts[:25],
            "uploaded_files": _make_uploads(rng),
            "what_if_scenarios": _make_scenarios(),
            "model_weights": _weights(),
            "model_trees": [
                {"tree_id": 9 - i, "nodes": _make_random_tree(rng, depth)}
                for i, depth in enumerate((0, 1, 3, 4, 4, 5))
            ],
        },
    )


def write_empty_tables(data_dir: str) -> None:
    """Write all standard tables with no rows, except ``model_weights``, which the linear model requires."""
    _write(data_dir, {"model_weights": _weights()})
