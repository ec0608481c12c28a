"""The command line: ``python -m afterflight <command>``, or this file under ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from afterflight.jobs.analysis import AnalysisSettings, analyse_files
from afterflight.jobs.ingest import UploadStore
from afterflight.jobs.scheduled import run_configured_job
from afterflight.jobs.tracking import RunStore, track_analyses
from afterflight.jobs.upload_analysis import analyse_uploads
from afterflight.models.registry import DEFAULT_MODELS, ESTIMATORS
from afterflight.models.stored import Scorer
from afterflight.models.tuning import TUNING_METHODS
from afterflight.schema import DEFAULT_TARGET
from afterflight.session import build_session
from afterflight.sources.files import Dialect, load_table, write_files
from afterflight.sources.synthetic import generate_sample_campaigns
from afterflight.sources.tables import DELIVERY, SCHEMAS
from afterflight.streaming.arrivals import read_file_stream
from afterflight.streaming.carryover import CampaignCarryover
from afterflight.streaming.enrichment import feature_enrichment
from afterflight.streaming.totals import daily_platform_totals

_STREAMING_JOBS = {
    "features": feature_enrichment,
    "daily-totals": daily_platform_totals,
    "carry-over": CampaignCarryover,
}


def _build_settings(options: argparse.Namespace) -> AnalysisSettings:
    return AnalysisSettings(
        options.target, options.models, options.tune, excluded=options.exclude
    )


def _build_dialect(options: argparse.Namespace) -> Dialect:
    return Dialect(
        options.separator,
        options.encoding,
        options.decimal_mark,
        options.date_format,
        options.splittable,
    )


def _analyse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Analyse a campaign table and write results and reports."""
    analysis = analyse_files(
        spark,
        options.input,
        options.output,
        _build_settings(options),
        _build_dialect(options),
    )
    if options.save_model:
        analysis.training.scorer.save(spark, options.save_model)
    analysis.results().show(len(ESTIMATORS), truncate=False)


def _track(spark: SparkSession, options: argparse.Namespace) -> None:
    """Analyse a campaign table as a tracked run of an experiment."""
    store = RunStore(spark, options.store)
    lines = load_table(spark, options.input, dialect=_build_dialect(options))
    track_analyses(store, options.experiment, lines, [_build_settings(options)])
    store.runs(options.experiment).orderBy("started_at", ascending=False).show(
        1, truncate=False, vertical=True
    )


def _scheduled(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the recurring analysis that a JSON file configures."""
    run_configured_job(spark, options.config)


def _uploads(spark: SparkSession, options: argparse.Namespace) -> None:
    """Analyse each file in a table of uploads on its own."""
    analyses = analyse_uploads(spark.read.parquet(options.input))
    analyses.write(options.output)
    write_files(analyses.answers(), f"{options.output}/answers.csv")


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the CSV and JSON files in a table of uploads into a typed table and a quarantine."""
    store = UploadStore(spark, options.store)
    for file_format in ("csv", "json"):
        store.load(spark.read.parquet(options.input), file_format)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a table current from the Parquet files of delivered lines that land in a folder."""
    job = _STREAMING_JOBS[options.table](
        read_file_stream(spark, options.landing, SCHEMAS[DELIVERY]), options.output
    )
    job.start(options.every).awaitTermination()
    job.result().show()


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the predictions of a saved model to report lines."""
    lines = load_table(spark, options.input, dialect=_build_dialect(options))
    write_files(Scorer.load(spark, options.model).score(lines), options.output)


def _sample(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write an invented campaign table to try the other commands on."""
    write_files(generate_sample_campaigns(spark, options.rows), options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "afterflight", description="Post-campaign analysis on Spark."
    )
    commands = parser.add_subparsers(required=True)

    def command(action: Callable, *arguments: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        for argument in arguments:
            added.add_argument(argument)
        return added

    analysing = command(_analyse, "input", "output")
    analysing.add_argument("--save-model", metavar="FOLDER")
    tracking = command(_track, "input", "store", "experiment")
    scoring = command(_score, "model", "input", "output")
    for reading in (analysing, tracking, scoring):
        reading.add_argument("--separator", default=Dialect.separator)
        reading.add_argument("--encoding", default=Dialect.encoding)
        reading.add_argument("--decimal-mark", default=Dialect.decimal_mark)
        reading.add_argument(
            "--date-format", metavar="PATTERN", help="such as dd.MM.yyyy HH:mm"
        )
        reading.add_argument(
            "--splittable", action="store_true", help="no CSV field holds a line break"
        )
    for training in (analysing, tracking):
        training.add_argument("--target", default=DEFAULT_TARGET)
        training.add_argument(
            "--models",
            nargs="+",
            choices=ESTIMATORS,
            default=DEFAULT_MODELS,
            metavar="MODEL",
        )
        training.add_argument("--tune", choices=TUNING_METHODS)
        training.add_argument("--exclude", nargs="+", default=(), metavar="COLUMN")
    command(_scheduled, "config")
    command(_uploads, "input", "output")
    command(_ingest, "input", "store")
    streaming = command(_stream, "landing", "output")
    streaming.add_argument("--table", choices=_STREAMING_JOBS, required=True)
    streaming.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch at every interval",
    )
    command(_sample, "output").add_argument("--rows", type=int, default=2000)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("afterflight").setLevel(logging.INFO)
    options.action(build_session(), options)


if __name__ == "__main__":
    main()
