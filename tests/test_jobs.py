"""End-to-end tests that run jobs through the CLI and check their outputs."""

from __future__ import annotations

import csv
import datetime as dt
import json
from dataclasses import replace

import numpy as np
import pytest

from afterflight.__main__ import main
from afterflight.functions.sql import extend
from afterflight.jobs.ingest import UploadStore
from afterflight.models.stored import Scorer
from afterflight.operators.sampling import holdout
from afterflight.queries.quality import CLEAN_DROP_INCOMPLETE_SQL
from afterflight.sources.files import load_table
from afterflight.sources.synthetic import generate_sample_campaigns
from afterflight.sources.tables import DELIVERY, read_distinct_lines, table_path


def test_cli_analyses_and_scores_csv_file(spark, tmp_path):
    input_path, output_dir, model_dir = (
        str(tmp_path / name) for name in ("lines.csv", "out", "model")
    )
    generate_sample_campaigns(spark, 200).drop("row_id").toPandas().to_csv(
        input_path, index=False
    )
    options = [
        "--models",
        "linear",
        "lasso",
        "--tune",
        "grid",
        "--exclude",
        "revenue",
        "--save-model",
        model_dir,
    ]
    main(["analyse", input_path, output_dir, *options])

    results, importances = (
        list(csv.DictReader((tmp_path / "out" / name).read_text().splitlines()))
        for name in ("model_results.csv", "feature_importance.csv")
    )
    assert float(results[0]["r2"]) >= float(results[1]["r2"]) > 0.9
    importance_values = [float(row["importance"]) for row in importances]
    assert importance_values == sorted(importance_values, reverse=True)
    assert not {"revenue", "roas", "cpa"} & {row["feature"] for row in importances}
    assert "200 rows" in (tmp_path / "out" / "data_quality_report.txt").read_text()
    assert "Increase 20%" in (tmp_path / "out" / "executive_summary.txt").read_text()
    assert (
        str(dt.date.today().year)
        in (tmp_path / "out" / "executive_brief.md").read_text()
    )
    assert (tmp_path / "out" / "technical_report.md").read_text().count(" at 0.05") == 2

    main(["score", model_dir, input_path, str(tmp_path / "scored.parquet")])
    assert (
        spark.read.parquet(str(tmp_path / "scored.parquet")).corr(
            "prediction", "conversions"
        )
        > 0.95
    )
    unseen_campaigns_df = extend(
        load_table(spark, input_path), {"campaign": "'new ' || campaign"}
    )
    assert (
        Scorer.load(spark, model_dir)
        .score(unseen_campaigns_df)
        .corr("prediction", "conversions")
        > 0.95
    )
    assert spark.read.parquet(table_path(output_dir, "preview")).count() == 5


def test_cli_uploads_ingest_and_stream_commands(spark, odd_dir, tmp_path):
    uploads_path = table_path(odd_dir, "uploaded_files")
    main(["uploads", uploads_path, str(tmp_path / "analyses")])
    assert (
        load_table(spark, str(tmp_path / "analyses" / "answers.csv")).count()
        == spark.read.parquet(uploads_path).count()
    )

    main(["ingest", uploads_path, str(tmp_path / "store")])
    assert (
        not UploadStore(spark, str(tmp_path / "store"))
        .quarantine.read()
        .where("record_no = 0")
        .isEmpty()
    )

    main(
        [
            "stream",
            table_path(odd_dir, DELIVERY),
            str(tmp_path / "features"),
            "--table",
            "features",
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "features" / "table")).count()
        == read_distinct_lines(spark, odd_dir).count()
    )
