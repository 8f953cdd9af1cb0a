"""Write queue messages to landing files and trigger a logged run for each file."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.jobs.runs import run_requests
from reviewpulse.operators.messages import BATCH_MESSAGES, assign_batches
from reviewpulse.operators.ranking import rank_all
from reviewpulse.operators.scoring import Scorer
from reviewpulse.schemas import QUEUE_MESSAGE
from reviewpulse.sources.landing import Landing
from reviewpulse.sources.scratch import materialize, scratch_scope
from reviewpulse.sources.store import Store
from reviewpulse.sources.table import Increment
from reviewpulse.streaming.ingest import UPLOAD_ORDER, land_batches, validate_messages
from reviewpulse.streaming.job import StreamJob


def ingest_and_run(
    messages: DataFrame,
    checkpoint: str,
    landing: Landing,
    store: Store,
    scorer: Scorer,
    max_lines: int = BATCH_MESSAGES,
) -> StreamJob:
    """Land each batch as a file and trigger a run for it, using its flush time as request time."""

    def trigger_runs(uploads_df: DataFrame, _: Increment) -> None:
        requests_df = rank_all(uploads_df, UPLOAD_ORDER).select(
            F.format_string("%s-%010d", "delivery", "rank_no").alias("run_id"),
            F.col("batch_file").alias("input_file"),
            F.col("flushed_at").alias("requested_at"),
        )
        run_requests(store, landing, requests_df, scorer)

    return on_upload(messages, checkpoint, landing, store, trigger_runs, max_lines)


def on_upload(
    messages: DataFrame,
    checkpoint: str,
    landing: Landing,
    store: Store,
    callback: Callable[[DataFrame, Increment], None],
    max_lines: int = BATCH_MESSAGES,
) -> StreamJob:
    """Land each batch as a file, then call ``callback`` with the new files' upload log rows.

    Files are independent of micro-batch boundaries: unless the latest batch is full, it is
    buffered in the store until more messages arrive or the job's ``finish`` flushes it.
    """
    buffer_table = store.state("waiting_messages", QUEUE_MESSAGE.schema)

    def land_and_notify(batched_df: DataFrame, increment: Increment) -> None:
        callback(
            land_batches(batched_df, increment, landing, store, max_lines), increment
        )

    def get_flush_increment() -> Increment:
        buffer_version = buffer_table.version()
        return Increment(f"flush-{buffer_version.table_id}", buffer_version.number)

    def flush_buffer() -> None:
        buffered_df = buffer_table.read()
        if not buffered_df.isEmpty():
            with scratch_scope():
                land_and_notify(
                    assign_batches(buffered_df, max_lines), get_flush_increment()
                )
            buffer_table.replace(buffered_df.limit(0))

    def process_batch(batch_df: DataFrame, increment: Increment) -> None:
        def process_accepted(accepted_df: DataFrame) -> None:
            pending_df = buffer_table.read().union(
                accepted_df.select(*QUEUE_MESSAGE.columns)
            )
            closed_df, open_df = _split_closed_and_open_batches(pending_df, max_lines)
            land_and_notify(closed_df, increment)
            buffer_table.replace(open_df, increment)

        if store.uploads.version().includes(get_flush_increment()):
            # Complete a shutdown flush that was interrupted after logging the buffer's file name.
            flush_buffer()
        is_committed = buffer_table.version().includes(increment)
        validate_messages(
            batch_df,
            increment,
            store,
            (lambda _: None) if is_committed else process_accepted,
        )

    return StreamJob(messages, process_batch, checkpoint, finish=flush_buffer)


def _split_closed_and_open_batches(
    pending_df: DataFrame, max_lines: int
) -> tuple[DataFrame, DataFrame]:
    opened_at_micros = F.unix_micros("opened_at")
    batched_df = materialize(
        assign_batches(pending_df, max_lines).withColumn("tick", opened_at_micros)
    )
    last_message = batched_df.agg(
        F.max(F.struct("tick", "batch_no", "rank_no"))
    ).first()[0]
    if not last_message or last_message.rank_no % max_lines == 0:
        return batched_df, batched_df.limit(0)
    is_open = (F.col("tick") == last_message.tick) & (
        F.col("batch_no") == last_message.batch_no
    )
    return batched_df.where(~is_open), batched_df.where(is_open)
