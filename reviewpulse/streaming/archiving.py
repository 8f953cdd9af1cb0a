"""Streaming job that lands queue messages and archives scored reviews, both on object storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.jobs.errors import SCORING, failure_logged
from reviewpulse.jobs.scoring import quarantine_reviews, scored_batches
from reviewpulse.jobs.tasks import run_concurrently
from reviewpulse.operators.batches import dedup_and_validate
from reviewpulse.operators.messages import BATCH_MESSAGES
from reviewpulse.operators.scoring import Scorer
from reviewpulse.operators.skew import skew_safe_join
from reviewpulse.sources.landing import Landing
from reviewpulse.sources.object_archive import ObjectArchive
from reviewpulse.sources.scratch import materialize, scratch_scope
from reviewpulse.sources.store import Store
from reviewpulse.sources.table import Increment
from reviewpulse.streaming.job import StreamJob
from reviewpulse.streaming.triggers import on_upload


def land_and_archive(
    messages: DataFrame,
    checkpoint: str,
    landing: Landing,
    archive: ObjectArchive,
    store: Store,
    scorer: Scorer,
    max_lines: int = BATCH_MESSAGES,
) -> StreamJob:
    """Land messages as files and archive each file's scored reviews as of its flush time.

    Files are scored only after every upload in the micro-batch completes. If an upload is
    interrupted, the restarted job writes the same files under the names recorded in ``store``.
    Rejected messages and reviews go to the store's quarantine tables.
    """

    def score_and_archive(uploads_df: DataFrame, increment: Increment) -> None:
        with failure_logged(store, SCORING, str(increment)), scratch_scope():
            processed_at = F.col("flushed_at").alias("processed_at")
            runs_df = materialize(uploads_df.select("batch_file", processed_at))
            validated_df = skew_safe_join(
                dedup_and_validate(landing.read_wanted(runs_df)),
                runs_df,
                ["batch_file"],
            )
            with scored_batches(validated_df, scorer) as batches:
                run_concurrently(
                    store.spark,
                    lambda: archive.put(batches.accepted, runs_df),
                    lambda: quarantine_reviews(store, batches.refused, increment),
                )

    return on_upload(messages, checkpoint, landing, store, score_and_archive, max_lines)
