"""Ingest uploaded files into a typed table and quarantine unparseable data for review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from afterflight.functions.sql import extend
from afterflight.operators.cleaning import conform
from afterflight.plans.joins import join_lookup, filter_by_batch_ids
from afterflight.plans.staging import materialize
from afterflight.schema import DIMENSIONS, MEASURES
from afterflight.sources.lasting import LastingTable
from afterflight.sources.uploads import csv_records, json_records, of_format

_READERS = {"csv": csv_records, "json": json_records}
_KEY_SCHEMA = "upload_id bigint, record_no bigint"
_VALUE_SCHEMA = ", ".join(
    [
        "date timestamp_ntz",
        *(f"{d} string" for d in DIMENSIONS),
        *(f"{m} double" for m in MEASURES),
    ]
)


class UploadStore:
    """Store for the typed ``records`` of all loaded uploads and a ``quarantine`` of malformed files and records."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.records = LastingTable(
            spark, f"{folder}/records", f"{_KEY_SCHEMA}, {_VALUE_SCHEMA}"
        )
        self.quarantine = LastingTable(
            spark,
            f"{folder}/quarantine",
            f"{_KEY_SCHEMA}, reason string, fields array<string>",
        )
        self._loaded = LastingTable(spark, f"{folder}/loaded", "upload_id bigint")

    def load(self, uploads: DataFrame, file_format: str) -> None:
        """Append the uploads of the given format that are not yet marked as loaded.

        The load is idempotent. The commit marker is written last, and each of the two tables appends an upload in a
        single write and skips those it already contains, so a retry completes an interrupted load without duplicates.
        Every load adds one write to each table, so only writes beyond the number of commits can contain an
        uncommitted upload. Markers are sorted by id and read only around the incoming ids, which avoids scanning the
        full upload history.
        """
        pending_df = of_format(uploads, file_format)
        n_commits = len(self._loaded.folders())
        if n_commits:
            loaded_ids_df = filter_by_batch_ids(
                self._loaded.read(),
                materialize(pending_df.select("upload_id")),
                "upload_id",
            )
            pending_df = pending_df.join(loaded_ids_df, "upload_id", "left_anti")
        parsed_df = materialize(
            extend(
                _READERS[file_format](pending_df),
                {"fields": "IF(is_valid, NULL, fields)"},
            )
        )
        for table, batch_df in (
            (self.records, parsed_df.filter("is_valid")),
            (self.quarantine, parsed_df.filter("NOT is_valid")),
        ):
            if len(table.folders()) > n_commits:
                existing_ids_df = (
                    table.stored(skipped_writes=n_commits)
                    .selectExpr("upload_id", "true AS is_present")
                    .distinct()
                )
                batch_df = join_lookup(batch_df, existing_ids_df, ["upload_id"]).filter(
                    "is_present IS NULL"
                )
            table.save(conform(batch_df, table.schema), "append")
        self._loaded.save(
            pending_df.select("upload_id").sortWithinPartitions("upload_id"), "append"
        )

    def all_records(self) -> DataFrame:
        """Return all ingested records with an ``is_valid`` flag. Value columns are null for quarantined records."""
        valid_df = self.records.read().selectExpr("*", "true AS is_valid")
        invalid_df = (
            self.quarantine.read()
            .filter("record_no > 0")
            .selectExpr("*", "false AS is_valid")
        )
        schema = f"{_KEY_SCHEMA}, is_valid boolean, {_VALUE_SCHEMA}"
        return conform(valid_df, schema).unionByName(conform(invalid_df, schema))
