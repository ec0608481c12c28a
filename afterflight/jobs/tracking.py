"""Experiment tracking backed by plain tables. Each analysis logs its status, parameters, metrics and artifacts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterflight.failures import skipped_on_failure
from afterflight.functions.sql import aggregate_by
from afterflight.jobs.analysis import (
    IMPORTANCE_FILE,
    MODEL_RESULTS_FILE,
    AnalysisSettings,
    Training,
    prepare,
    train,
)
from afterflight.plans.staging import create_local_df
from afterflight.sources.lasting import LastingTable

MODEL_FOLDER = "model"
_RECORD_SCHEMA = "experiment string, run_id string, kind string, name string, text string, number double"


@dataclass
class Run:
    """An active run. Logged values are persisted when it ends. Artifacts should be written to ``folder``."""

    run_id: str
    folder: str
    parameters: dict[str, object] = field(default_factory=dict)
    metrics: dict[str, float | None] = field(default_factory=dict)
    artifacts: list[str] = field(default_factory=list)


class RunStore:
    """A folder with an append-only table of ``records`` and the ``artifacts`` of each run.

    A record is a status, parameter, metric or artifact. Everything a run logs is appended in the same write as its
    final status.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.records = LastingTable(
            spark, f"{folder}/records", f"{_RECORD_SCHEMA}, recorded_at timestamp"
        )

    def artifact_folder(self, run_id: str) -> str:
        """Return the path of a run's artifact folder."""
        return f"{self.folder}/artifacts/{run_id}"

    @contextmanager
    def run(self, experiment: str) -> Iterator[Run]:
        """Track a run. It ends as FINISHED, or as FAILED if it raises. A killed run stays RUNNING."""
        run_id = uuid.uuid4().hex
        run = Run(run_id, self.artifact_folder(run_id))
        self._record(experiment, run, "RUNNING")
        try:
            yield run
        except Exception as error:
            self._record(experiment, run, "FAILED", str(error))
            raise
        self._record(experiment, run, "FINISHED")

    def _record(
        self, experiment: str, run: Run, status: str, error: str | None = None
    ) -> None:
        records = [
            ("status", status, error, None),
            *(
                ("parameter", name, str(value), None)
                for name, value in run.parameters.items()
            ),
            *(("metric", name, None, value) for name, value in run.metrics.items()),
            *(
                ("artifact", name, f"{run.folder}/{name}", None)
                for name in run.artifacts
            ),
        ]
        records_df = create_local_df(
            self.spark,
            [(experiment, run.run_id, *record) for record in records],
            _RECORD_SCHEMA,
        )
        self.records.save(
            records_df.selectExpr("*", "current_timestamp() AS recorded_at").coalesce(
                1
            ),
            "append",
        )

    def runs(self, experiment: str) -> DataFrame:
        """Return one row per run of an experiment, with parameter and metric maps and an array of artifacts."""
        records_df = self.records.read().filter(F.col("experiment") == experiment)
        is_final_status = "kind = 'status' AND name != 'RUNNING'"
        return aggregate_by(
            records_df,
            ["run_id"],
            {
                "started_at": "min(recorded_at)",
                "status": f"coalesce(max(name) FILTER (WHERE {is_final_status}), 'RUNNING')",
                "error": f"max(text) FILTER (WHERE {is_final_status})",
                "parameters": "map_from_entries(collect_list((name, text)) FILTER (WHERE kind = 'parameter'))",
                "metrics": "map_from_entries(collect_list((name, number)) FILTER (WHERE kind = 'metric'))",
                "artifacts": "sort_array(collect_list(name) FILTER (WHERE kind = 'artifact'))",
            },
        )


def _log_training(spark: SparkSession, run: Run, training: Training) -> None:
    training.write_results(run.folder)
    training.scorer.save(spark, f"{run.folder}/{MODEL_FOLDER}")
    best = training.comparison.best()
    run.parameters["best_model"] = best.model
    run.metrics.update(
        r2_score=best.r2,
        rmse=best.rmse,
        mae=best.mae,
        mape=best.mape,
        adjusted_r2=best.adjusted_r2,
    )
    run.artifacts += [MODEL_RESULTS_FILE, IMPORTANCE_FILE, MODEL_FOLDER]


def track_analyses(
    store: RunStore,
    experiment: str,
    df: DataFrame,
    analyses: Sequence[AnalysisSettings],
) -> None:
    """Run each analysis of ``df`` as a tracked run. Runs share the cleaned data, and a failure does not stop the rest."""
    get_prepared_data = cache(lambda: prepare(df))
    for settings in analyses:
        with skipped_on_failure(f"the analysis of {settings.target}"), store.run(
            experiment
        ) as run:
            run.parameters.update(
                target_column=settings.target,
                tune_hyperparameters=settings.tuning is not None,
                test_size=settings.test_share,
                random_state=settings.seed,
            )
            _log_training(store.spark, run, train(get_prepared_data(), settings))
