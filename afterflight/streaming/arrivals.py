"""Shared streaming components: the file source, stateful deduplication, sinks and job base classes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from afterflight.functions.sql import extend
from afterflight.operators.rows import with_finite_numbers
from afterflight.plans.ordering import top_n_per_key
from afterflight.sources.lasting import LastingTable

BATCH_ID = "_batch_id"
# Use RocksDB because the deduplication state retains every id and can outgrow the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files that land in ``input_dir`` as a stream.

    ``files_per_batch`` caps the micro-batch size, which also limits the skew when many duplicates of one row are
    shuffled to a single task.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream on ``id_column`` and replace non-finite numbers with null.

    Duplicates can arrive arbitrarily late, so there is no watermark. The state holds only the ids, and
    ``StreamJob`` stores it in RocksDB, so it is bounded by disk rather than memory.
    """
    return with_finite_numbers(stream.dropDuplicates([id_column]))


class UpsertTable:
    """A persistent table that implements upserts by appending each batch and keeping the latest row per key."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], schema: str
    ) -> None:
        self._table = LastingTable(
            spark,
            path,
            f"{schema}, {BATCH_ID} bigint",
            lambda rows: top_n_per_key(rows, keys, f"{BATCH_ID} DESC"),
        )

    def publish(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert ``updates`` by key. The write is idempotent, so replaying a batch has no effect."""
        self._table.append_batch(extend(updates, {BATCH_ID: f"{batch_id}L"}), batch_id)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._table.read().drop(BATCH_ID)


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and output in one directory and resume on restart."""

    def __init__(self, stream: DataFrame, folder: str) -> None:
        self.spark = stream.sparkSession
        self.folder = folder

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the stream writer with its sink configured."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output as of the last completed micro-batch."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"5 minutes"``, or with ``availableNow`` if omitted."""
        for name, value in _STATE_SETTINGS.items():
            self.spark.conf.set(name, self.spark.conf.get(name, value))
        writer = self._writer().option("checkpointLocation", f"{self.folder}/progress")
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self) -> DataFrame:
        """Process all available input and return the result."""
        self.start().awaitTermination()
        return self.result()


class AppendJob(StreamJob):
    """Appends each row of a stream exactly once to a Parquet table."""

    def __init__(self, rows: DataFrame, folder: str) -> None:
        super().__init__(rows, folder)
        self._rows = rows

    def _writer(self) -> DataStreamWriter:
        return self._rows.writeStream.format("parquet").option(
            "path", f"{self.folder}/table"
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self._rows.schema).parquet(f"{self.folder}/table")


class UpsertJob(StreamJob):
    """Upserts the results of a streaming aggregation into a persistent table."""

    def __init__(self, aggregates: DataFrame, keys: Sequence[str], folder: str) -> None:
        super().__init__(aggregates, folder)
        self._totals = aggregates
        self._table = UpsertTable(
            self.spark, f"{folder}/table", keys, aggregates.schema.toNullable().toDDL()
        )

    def _writer(self) -> DataStreamWriter:
        return self._totals.writeStream.outputMode("update").foreachBatch(
            self._table.publish
        )

    def result(self) -> DataFrame:
        return self._table.read()
