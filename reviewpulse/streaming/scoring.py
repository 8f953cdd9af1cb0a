"""Streaming jobs that score and store incoming reviews and update the summary tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.jobs.errors import SCORING, failure_logged
from reviewpulse.jobs.maintenance import compact_if_due
from reviewpulse.jobs.scoring import scored_batches, store_batches, with_arrival_times
from reviewpulse.jobs.summaries import update_summaries
from reviewpulse.operators.batches import (
    ARRIVAL_ORDER,
    dedup_and_validate,
    dedup_and_validate_by_line,
)
from reviewpulse.operators.messages import BATCH_MESSAGES
from reviewpulse.operators.scoring import Scorer
from reviewpulse.sources.landing import MAX_FILES_PER_INCREMENT, Landing
from reviewpulse.sources.store import Store
from reviewpulse.sources.table import Increment
from reviewpulse.streaming.ingest import UPLOAD_ORDER, land_messages
from reviewpulse.streaming.job import StreamJob


def watch_landing(
    landing: Landing,
    checkpoint: str,
    store: Store,
    scorer: Scorer,
    upload_log_df: DataFrame | None = None,
    max_files: int = MAX_FILES_PER_INCREMENT,
) -> StreamJob:
    """Score and store each new file in the landing folder, timestamped with its arrival time.

    The arrival time comes from ``upload_log_df``, falling back to the file's own timestamp.
    A backlog is processed oldest first, ``max_files`` at a time.
    """

    def process_batch(batch_df: DataFrame, increment: Increment) -> None:
        validated_df = with_arrival_times(dedup_and_validate(batch_df), upload_log_df)
        _score_and_store(store, validated_df, scorer, ARRIVAL_ORDER, increment)
        compact_if_due(store, increment)

    landing.folder.create()
    return StreamJob(landing.stream(max_files), process_batch, checkpoint)


def full_flow(
    messages: DataFrame,
    checkpoint: str,
    landing: Landing,
    store: Store,
    scorer: Scorer,
    max_lines: int = BATCH_MESSAGES,
) -> StreamJob:
    """Build one job that lands queue messages as files, then writes facts, archive and summaries.

    A review's first valid message becomes its fact, regardless of file and micro-batch boundaries.
    """

    def process_batch(batch_df: DataFrame, increment: Increment) -> None:
        uploads_df = land_messages(batch_df, increment, landing, store, max_lines)
        validated_df = dedup_and_validate_by_line(
            landing.read_in_order(uploads_df, UPLOAD_ORDER)
        )
        _score_and_store(store, validated_df, scorer, ["line_order"], increment)

    return StreamJob(messages, process_batch, checkpoint)


def _score_and_store(
    store: Store,
    validated_df: DataFrame,
    scorer: Scorer,
    order_by: Sequence[str],
    increment: Increment,
) -> None:
    timestamped_df = validated_df.withColumn("processed_at", F.col("landed_at"))
    refresh_summaries = partial(update_summaries, store)
    with failure_logged(store, SCORING, str(increment)), scored_batches(
        timestamped_df, scorer
    ) as batches:
        store_batches(
            store, batches, order_by, increment, after_facts=[refresh_summaries]
        )
