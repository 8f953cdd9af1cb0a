"""Streaming deduplication of reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.operators.batches import ARRIVAL_ORDER
from reviewpulse.operators.dedup import first_per_key
from reviewpulse.operators.validation import valid_reviews
from reviewpulse.schemas import BATCH_FILE, INSTANT, INT, Field, TableSpec
from reviewpulse.sources.store import Store
from reviewpulse.streaming.job import StreamJob, stateful_job

FIRST_ARRIVALS = TableSpec(
    "first_arrivals",
    (
        Field("review_id"),
        Field("landed_at", INSTANT),
        BATCH_FILE,
        Field("product_id"),
        Field("rating", INT),
    ),
    key=("review_id",),
)


def first_arrivals(reviews: DataFrame, checkpoint: str, store: Store) -> StreamJob:
    """Append the earliest valid record for each review ID. Deduplication state never expires.

    ``dropDuplicates`` would keep an arbitrary row among duplicates within a micro-batch. An
    aggregation keeps the earliest and pre-aggregates hot keys before the shuffle. Its state also
    tracks the timestamps of the first and last micro-batch containing each ID, which Spark
    checkpoints and reuses on retry. An ID is new while the two timestamps are equal.
    """
    batch_timestamp = F.current_timestamp().alias("batch_clock")
    arrivals_df = valid_reviews(reviews).select(
        *FIRST_ARRIVALS.columns, batch_timestamp
    )
    is_new = (F.min("batch_clock") == F.max("batch_clock")).alias("is_new")
    deduplicated_df = first_per_key(
        arrivals_df, FIRST_ARRIVALS.key, ARRIVAL_ORDER, is_new
    )
    table = store.table(FIRST_ARRIVALS)
    return stateful_job(
        deduplicated_df.where("is_new"), checkpoint, table, table.append
    )
