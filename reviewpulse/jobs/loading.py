"""Load parsed reviews into the fact table without scoring them.

Use ``maintenance.rescore_facts`` to backfill the scores later.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.functions.text import clean_text
from reviewpulse.jobs import errors
from reviewpulse.jobs.scoring import get_facts_for_runs, insert_facts
from reviewpulse.jobs.tasks import run_concurrently
from reviewpulse.operators.batches import (
    ARRIVAL_ORDER,
    FAILED,
    check_batch_constraints,
    storable_reviews,
    dedup_and_validate,
)
from reviewpulse.operators.skew import skew_safe_join
from reviewpulse.operators.validation import is_valid
from reviewpulse.sources.scratch import materialize, staged
from reviewpulse.sources.store import Store


def load_reviews(store: Store, reviews: DataFrame) -> None:
    """Insert new, valid reviews into the fact table, deduplicating by earliest batch."""
    with staged(storable_reviews(reviews)) as valid_reviews:
        insert_facts(store, _with_null_sentiment(valid_reviews), ARRIVAL_ORDER)


def load_batches_strictly(
    store: Store, reviews: DataFrame, run_id: str | None = None
) -> DataFrame:
    """Like ``load_reviews``, but one rejected row fails its whole batch.

    A failed batch is recorded in the error log and inserts nothing, so other batches can still
    load its review IDs. Returns one row per batch: ``batch_status``, ``rows_kept``,
    ``rows_refused`` and ``rows_inserted``. When retried with the ``run_id`` of an interrupted
    attempt, the counts include the rows inserted by that attempt.
    """
    run_columns = {
        "run_id": F.lit(run_id or uuid.uuid4().hex),
        "processed_at": F.col("landed_at"),
    }
    with staged(dedup_and_validate(reviews)) as validated:
        batches = materialize(check_batch_constraints(validated))
        failed_batches = batches.where(F.col("batch_status") == FAILED)
        valid_reviews = skew_safe_join(
            validated.where(is_valid()), failed_batches, ["batch_file"], "left_anti"
        )
        run_concurrently(
            store.spark,
            lambda: insert_facts(
                store,
                _with_null_sentiment(valid_reviews).withColumns(run_columns),
                ARRIVAL_ORDER,
            ),
            lambda: errors.record_failures(
                store, errors.batch_failures(failed_batches)
            ),
        )
    insert_counts = (
        get_facts_for_runs(store, batches.withColumns(run_columns))
        .groupBy("batch_file")
        .count()
    )
    return batches.join(insert_counts, "batch_file", "left").select(
        "batch_file",
        "batch_status",
        "rows_kept",
        "rows_refused",
        F.coalesce("count", F.lit(0)).alias("rows_inserted"),
    )


def _with_null_sentiment(reviews: DataFrame) -> DataFrame:
    return reviews.withColumns(
        {
            "review_text_clean": clean_text("review_text"),
            "sentiment_score": F.lit(None).cast("double"),
            "sentiment_label": F.lit(None).cast("string"),
            "processed_at": F.col("landed_at"),
        }
    )
