"""Keep the campaign table up to date by upserting the report lines that platforms restate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from afterflight.operators.cleaning import conform
from afterflight.operators.rows import with_finite_numbers
from afterflight.plans.joins import prepare_id_join_side, filter_by_batch_ids
from afterflight.plans.ordering import top_n_per_key
from afterflight.plans.staging import materialize
from afterflight.schema import REPORT_SCHEMA, ROW_ID
from afterflight.sources.lasting import LastingTable

VERSION_SCHEMA = (
    f"row_id bigint, {REPORT_SCHEMA}, restatement_id bigint, updated_at timestamp_ntz"
)


def _version_precedence(prefix: str = "") -> str:
    """Build the version sort key. Restatements outrank the delivered line and are ordered by timestamp, then id."""
    return (
        f"struct({prefix}restatement_id IS NOT NULL AS restated, {prefix}updated_at AS issued, "
        f"{prefix}restatement_id AS id)"
    )


def _to_version_schema(df: DataFrame, timestamp_col: str) -> DataFrame:
    return conform(
        with_finite_numbers(df).withColumnRenamed(timestamp_col, "updated_at"),
        VERSION_SCHEMA,
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each report line, regardless of input order or duplicates."""
    return top_n_per_key(versions, [ROW_ID], f"{_version_precedence()} DESC")


class CurrentLinesTable:
    """A persistent merge-on-read table with the current version of each report line.

    Delivered lines are written once, sorted by id, and never rewritten. A merge reads only the parts that contain its
    ids and appends newer versions to a second table, so its cost scales with the batch size, not the table size.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.delivered = LastingTable(spark, f"{path}/delivered", VERSION_SCHEMA)
        self.restated = LastingTable(
            spark, f"{path}/restated", VERSION_SCHEMA, resolve=latest_versions
        )

    def start_from(self, delivered_df: DataFrame) -> None:
        """Initialise the table with the delivered lines, unless an earlier run already did."""
        if not self.delivered.exists():
            self.delivered.save(
                _to_version_schema(delivered_df, "loaded_at").distinct().orderBy(ROW_ID)
            )

    def read(self) -> DataFrame:
        """Return the current snapshot, with one row per report line."""
        restated_df = self.restated.stored()
        unchanged_df = self.delivered.read().join(
            prepare_id_join_side(restated_df, ROW_ID, restated_df.count()),
            ROW_ID,
            "left_anti",
        )
        return unchanged_df.unionByName(latest_versions(restated_df))

    def changes(self, restatements: DataFrame) -> DataFrame:
        """Return the ``new`` and ``old`` version of each line the restatements change. ``old`` is null for inserts."""
        incoming_df = materialize(
            latest_versions(_to_version_schema(restatements, "restated_at"))
        )
        existing_df = filter_by_batch_ids(
            self.delivered.stored().unionByName(self.restated.stored()),
            incoming_df,
            ROW_ID,
        )
        current_df = latest_versions(existing_df).selectExpr(ROW_ID, "struct(*) AS old")
        joined_df = incoming_df.selectExpr(ROW_ID, "struct(*) AS new").join(
            current_df, ROW_ID, "left"
        )
        return joined_df.filter(
            f"old IS NULL OR {_version_precedence('new.')} > {_version_precedence('old.')}"
        )

    def apply(self, changes: DataFrame) -> None:
        """Append the new versions in ``changes`` in a single write."""
        self.restated.save(
            changes.select("new.*").sortWithinPartitions(ROW_ID), "append"
        )

    def merge(self, restatements: DataFrame) -> None:
        """Upsert the restatements, ignoring stale and duplicate versions."""
        self.apply(self.changes(restatements))
