"""Ingestion of queue messages into JSON Lines files named by flush time and line count."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewpulse.functions.names import add_sequence_suffix
from reviewpulse.functions.payloads import to_single_line
from reviewpulse.jobs.errors import INGEST, failure_logged, message_failures
from reviewpulse.jobs.maintenance import compact_if_due
from reviewpulse.jobs.tasks import run_concurrently
from reviewpulse.operators.merge import prune_by_range
from reviewpulse.operators.messages import (
    BATCH_MESSAGES,
    describe_batches,
    assign_batches,
    split_by_verdict,
    with_verdict,
)
from reviewpulse.schemas import REJECTED_MESSAGES
from reviewpulse.sources.landing import Landing
from reviewpulse.sources.scratch import materialize, scratch_scope
from reviewpulse.sources.store import Store
from reviewpulse.sources.table import Increment
from reviewpulse.streaming.job import StreamJob

# The order in which files were batched from the queue.
UPLOAD_ORDER = ("first_received_at", "first_message_id")

Result = TypeVar("Result")


def ingest(
    messages: DataFrame,
    checkpoint: str,
    landing: Landing,
    store: Store,
    max_lines: int = BATCH_MESSAGES,
) -> StreamJob:
    """Land each JSON message as one line, regardless of its fields; quarantine and log the rest.

    The job's trigger interval bounds how long a message waits before being flushed to a file.
    """
    process_batch = partial(
        land_messages, landing=landing, store=store, max_lines=max_lines
    )
    return StreamJob(messages, process_batch, checkpoint)


def land_messages(
    messages: DataFrame,
    increment: Increment,
    landing: Landing,
    store: Store,
    max_lines: int,
) -> DataFrame:
    """Land an entire micro-batch and return the upload log entries for its files."""

    def land_accepted(accepted_df: DataFrame) -> DataFrame:
        batched_df = assign_batches(accepted_df, max_lines)
        return land_batches(batched_df, increment, landing, store, max_lines)

    return validate_messages(messages, increment, store, land_accepted)


def validate_messages(
    messages: DataFrame,
    increment: Increment,
    store: Store,
    on_accepted: Callable[[DataFrame], Result],
) -> Result:
    """Quarantine and log non-JSON messages while ``on_accepted`` processes the rest."""
    with failure_logged(store, INGEST, str(increment)), scratch_scope():
        compact_if_due(store, increment)
        accepted_df, rejected_df = split_by_verdict(materialize(with_verdict(messages)))
        result, *_ = run_concurrently(
            store.spark,
            lambda: on_accepted(accepted_df),
            lambda: store.quarantine(REJECTED_MESSAGES).append(rejected_df, increment),
            lambda: store.errors.append(message_failures(rejected_df), increment),
        )
    return result


def land_batches(
    batched_df: DataFrame,
    increment: Increment,
    landing: Landing,
    store: Store,
    max_lines: int,
) -> DataFrame:
    """Write each batch from ``assign_batches`` to a file and return the upload log entries.

    File names are logged before any file is written, so retrying an increment is idempotent and
    no two batches ever share a name.
    """
    line = F.concat(to_single_line(F.col("body").cast("string")), F.lit("\n")).alias(
        "line"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("rank_no", line)))["line"]
    aggregated_df = describe_batches(
        batched_df,
        max_lines,
        F.min("received_at").alias("first_received_at"),
        F.array_join(sorted_lines, "").alias("file_text"),
    )
    batches = materialize(aggregated_df.withColumnRenamed("batch_file", "plain_name"))
    store.uploads.extend(
        partial(_assign_unique_file_names, batches, str(increment)), increment
    )
    uploads_df = store.uploads.read().where(F.col("delivery") == str(increment))
    landing.write(batches.join(uploads_df, list(UPLOAD_ORDER)))
    return uploads_df


def _assign_unique_file_names(
    batches: DataFrame, delivery: str, logged: DataFrame
) -> DataFrame:
    name_counts_df = (
        prune_by_range(logged, batches, "plain_name").groupBy("plain_name").count()
    )
    row_number = F.row_number().over(
        Window.partitionBy("plain_name").orderBy(*UPLOAD_ORDER)
    )
    unique_name = add_sequence_suffix(
        F.col("plain_name"), F.zeroifnull("count") + row_number
    )
    joined_df = batches.drop("file_text").join(name_counts_df, "plain_name", "left")
    return joined_df.withColumns(
        {"batch_file": unique_name, "delivery": F.lit(delivery)}
    )
