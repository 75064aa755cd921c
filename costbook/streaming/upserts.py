"""A keyed Parquet table for micro-batch upserts, and helpers for starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from costbook.operators.keyed import lookup_join, window_with_key_hash
from costbook.sources.schemas import Columns
from costbook.sources.store import Table, TableStore


class StreamJob(Protocol):
    """Common interface for streaming jobs."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""

    def result(self) -> DataFrame:
        """Return the stored results for all input processed so far."""


class UpsertTable:
    """A merge-on-read table: batches write only changed rows; reads return the latest per key.

    Writes are idempotent: a batch that Spark retries after a failure overwrites its own partition.
    Every `compact_every` batches, earlier partitions are compacted into one to bound read cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        name: str,
        columns: Columns,
        key: Sequence[str],
        compact_every: int = 20,
    ) -> None:
        self.key = list(key)
        self._store = TableStore(spark, base_path)
        self._table = Table(name, {**columns, "batch_id": "bigint"}, ("batch_id",))
        self._compact_every = compact_every

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Write a batch's new and updated rows, compacting earlier batches when due."""
        if batch_id and batch_id % self._compact_every == 0:
            compacted_df = self.read(before=batch_id).withColumn(
                "batch_id", F.lit(batch_id - 1)
            )
            self._store.replace(self._table, compacted_df)
        self._store.replace(self._table, updates_df, batch_id)

    def changed_by(self, batch_id: int) -> DataFrame:
        """Return the rows written by the latest batch, identified by `batch_id`."""
        return self._store.read(self._table, batch_id).drop("batch_id")

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally only for `keys` or prior to batch `before`."""
        versions_df = self._store.read(self._table)
        if keys is not None:
            versions_df = lookup_join(
                versions_df, keys, self.key, "left_semi", nulls_match=True
            )
        if before is not None:
            versions_df = versions_df.filter(F.col("batch_id") < before)
        if len(self._store.slices(self._table)) > 1:
            latest_first_window = window_with_key_hash(*self.key).orderBy(
                F.desc("batch_id")
            )
            versions_df = versions_df.withColumn(
                "_age", F.row_number().over(latest_first_window)
            )
            versions_df = versions_df.filter("_age = 1")
        return versions_df.drop("batch_id", "_age")


def start(
    writer: DataStreamWriter, base_path: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints under `base_path`.

    `interval` sets a processing-time trigger, such as "1 minute". Without it, the query processes
    all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{base_path}/progress")
        .trigger(**trigger)
        .start()
    )


def start_update_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    base_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Start an update-mode query that passes each batch's new or changed rows to `write_batch`."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return start(writer, base_path, interval)
