"""Shared lifecycle management for streaming jobs."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reviewpulse.sources.files import Folder
from reviewpulse.sources.table import Increment, Table

TRIGGER_SECONDS = 30
_POLL_SECONDS = 0.5

# Late reviews are never dropped, so jobs have no watermark and state grows without bound.
# Keep it off the heap in RocksDB, and checkpoint changelogs instead of full snapshots.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming source with its micro-batch handler and checkpoint location.

    Spark commits a micro-batch only after ``handle`` returns, and otherwise replays it with
    the same ``Increment``. Tables skip increments they have already committed, which gives
    exactly-once semantics. ``finish`` flushes any rows that ``handle`` has buffered.
    """

    source: DataFrame
    handle: Callable[[DataFrame, Increment], None]
    checkpoint: str
    output_mode: str = "append"
    finish: Callable[[], None] = lambda: None

    def start(self, every_seconds: float = TRIGGER_SECONDS) -> StreamingQuery:
        """Start the query in the background with the given trigger interval."""
        return self._start(processingTime=f"{int(every_seconds * 1000)} milliseconds")

    def drain(self) -> None:
        """Process all available data, then stop."""
        self._start(availableNow=True).awaitTermination()

    def run_until(
        self, stop_event: threading.Event, every_seconds: float = TRIGGER_SECONDS
    ) -> None:
        """Run until ``stop_event`` is set, then drain and flush. Query failures propagate."""
        query = self.start(every_seconds)
        try:
            _wait_while(query, lambda: not stop_event.is_set())
            # Wait for the in-flight micro-batch, since interrupting it would log a failure.
            last_trigger = _last_trigger_timestamp(query)
            _wait_while(
                query,
                lambda: query.status["isTriggerActive"]
                and _last_trigger_timestamp(query) == last_trigger,
            )
        finally:
            query.stop()
        self.drain()
        self.finish()

    def _start(self, **trigger) -> StreamingQuery:
        spark = self.source.sparkSession
        checkpoint_dir = Folder(spark, self.checkpoint)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch ids reset with a new checkpoint, so qualify them with that checkpoint's query id.
            stream_id = json.loads(checkpoint_dir.read_text("metadata"))["id"]
            self.handle(batch_df, Increment(stream_id, batch_id))

        writer = self.source.writeStream.foreachBatch(process_batch).trigger(**trigger)
        with _temporary_conf_defaults(spark, STATE_DEFAULTS):
            return writer.start(
                outputMode=self.output_mode, checkpointLocation=checkpoint_dir.path
            )


def stateful_job(
    aggregated_df: DataFrame,
    checkpoint: str,
    table: Table,
    write_batch: Callable[[DataFrame, Increment], None],
) -> StreamJob:
    """Build a job that writes a streaming aggregation's updates to ``table`` via ``write_batch``."""

    def process_batch(updates_df: DataFrame, increment: Increment) -> None:
        if table.version().includes(increment):
            # The table is ahead of the checkpoint. Consume the rows anyway so Spark's state advances.
            updates_df.write.format("noop").mode("append").save()
        else:
            write_batch(updates_df, increment)

    return StreamJob(aggregated_df, process_batch, checkpoint, "update")


def _last_trigger_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return progress and progress["timestamp"]


def _wait_while(query: StreamingQuery, condition: Callable[[], bool]) -> None:
    while condition():
        if query.awaitTermination(_POLL_SECONDS):
            return


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset keys. A stream copies the session config at startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
