"""Write a stream to a Parquet table partitioned by micro-batch, with exactly-once semantics."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from genoloom.sources.batches import add_batch, batch_path, read_batches
from genoloom.sources.storage import exists

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that appends to the table at `path`.

    `per_batch` maps a micro-batch and its id to output rows matching `schema`, or to None if there is nothing to
    write. `current` reduces the stored rows, which include batch_id, to the current result.

    Spark checkpoints offsets and state in `_progress` under the table path. On restart it replays the unfinished
    batch with the same id. Writes are idempotent: a batch that is already stored is not written again.
    """

    stream: DataFrame
    path: str
    schema: str
    per_batch: Callable[[DataFrame, int], DataFrame | None] = (
        lambda batch, batch_id: batch
    )
    current: Callable[[DataFrame], DataFrame] = lambda stored: stored

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        if exists(batch.sparkSession, batch_path(self.path, batch_id)):
            # A replayed batch must still be evaluated for the state store to advance.
            batch.write.format("noop").mode("append").save()
        elif (rows := self.per_batch(batch, batch_id)) is not None:
            add_batch(rows, self.path, batch_id)
            log.info("Stored batch %d in %s.", batch_id, self.path)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` such as '1 minute'. If omitted, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(self._store)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.path}/_progress").start()

    def read(self) -> DataFrame:
        """Return the result as of the last stored batch."""
        return self.current(
            read_batches(self.stream.sparkSession, self.path, self.schema)
        ).drop("batch_id")

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, and return the result."""
        self.start().awaitTermination()
        return self.read()


def track_running_totals(totals: DataFrame, keys: list[str], path: str) -> StreamJob:
    """Store a streaming aggregation by `keys`. Each batch writes updated keys; reads return the latest row per key."""

    def get_latest_per_key(stored: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(name, "batch_id").alias(name)
            for name in totals.columns
            if name not in keys
        ]
        return stored.groupBy(keys).agg(*latest_values)

    return StreamJob(totals, path, totals.schema.toDDL(), current=get_latest_per_key)
