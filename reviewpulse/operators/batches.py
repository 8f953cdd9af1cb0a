"""Deduplicate and validate raw rows from batch files.

Inputs have the nine review columns and ``batch_file``. One DataFrame holds any number of
batches, so a backlog of files is processed in a single job rather than one job per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewpulse.functions.times import event_time
from reviewpulse.operators.dedup import first_per_key
from reviewpulse.operators.scoring import Scorer
from reviewpulse.operators.validation import (
    is_valid,
    raw_review_violations,
    valid_reviews,
)
from reviewpulse.schemas import FACTS, REVIEW_COLUMNS

BATCH_KEY = ("batch_file", "review_id")

# Order of precedence when several batches contain the same review.
ARRIVAL_ORDER = ("landed_at", "batch_file")

SOUND, FAILED = "ok", "failed"


def with_event_time(reviews: DataFrame) -> DataFrame:
    """Add ``event_ts``, which is null where ``raw_timestamp`` cannot be parsed."""
    return reviews.withColumn("event_ts", event_time("raw_timestamp"))


def dedup_batches(reviews: DataFrame) -> DataFrame:
    """Add ``event_ts`` and keep the earliest valid row per batch and review by event time.

    Invalid rows are dropped first, so they never displace a valid duplicate.
    """
    timestamped_df = with_event_time(valid_reviews(reviews))
    return first_per_key(timestamped_df, BATCH_KEY, _dedup_order(reviews))


def storable_reviews(reviews: DataFrame) -> DataFrame:
    """Return the rows of ``dedup_batches`` that meet the fact table's constraints."""
    return dedup_batches(reviews).where(raw_review_violations() == "")


def build_initial_facts(
    reviews: DataFrame, scorer: Scorer, columns: Sequence[str]
) -> DataFrame:
    """Build the given fact ``columns`` for an initial load of landed reviews into an empty store.

    Scoring runs before the second shuffle, so that shuffle only includes text if it is requested.
    """
    facts = scorer.clean_and_score(storable_reviews(reviews)).withColumns(
        {"review_text": F.col("review_text_clean"), "processed_at": F.col("landed_at")}
    )
    required_cols = dict.fromkeys([*FACTS.key, *ARRIVAL_ORDER, *columns])
    return first_per_key(facts.select(*required_cols), FACTS.key, ARRIVAL_ORDER).select(
        *columns
    )


def dedup_and_validate(reviews: DataFrame) -> DataFrame:
    """Deduplicate and validate batches in one shuffle, accounting for every input row.

    Return the rows of ``dedup_batches`` plus each distinct invalid row. Every row has
    ``violations`` (empty if it can be stored) and ``copies``, the input row count it represents.
    """
    return _dedup_with_violations(reviews, competes=is_valid(), first_by=())


def dedup_and_validate_by_line(reviews: DataFrame) -> DataFrame:
    """Like ``dedup_and_validate``, but keep each review's first storable row by ``line_order``.

    Unlike deduplication by event time, the result does not depend on file boundaries.
    """
    is_storable = raw_review_violations() == ""
    return _dedup_with_violations(reviews, is_storable, first_by=("line_order",))


def check_batch_constraints(validated_df: DataFrame) -> DataFrame:
    """Summarize each batch, marking it failed if any valid deduplicated row breaks a constraint."""
    rejected_count = F.count_if(is_valid() & (F.col("violations") != ""))
    return validated_df.groupBy("batch_file").agg(
        F.when(rejected_count > 0, FAILED).otherwise(SOUND).alias("batch_status"),
        F.count_if(is_valid()).alias("rows_kept"),
        rejected_count.alias("rows_refused"),
        F.min("landed_at").alias("landed_at"),
    )


def _dedup_with_violations(
    reviews: DataFrame, competes: Column, first_by: Sequence[str]
) -> DataFrame:
    invalid_row_key = F.when(~competes, F.struct(*REVIEW_COLUMNS))
    deduped_df = first_per_key(
        with_event_time(reviews).withColumn("kept_apart", invalid_row_key),
        (*BATCH_KEY, "kept_apart"),
        _dedup_order(reviews, first_by),
        F.count("*").alias("copies"),
    )
    return deduped_df.drop("kept_apart").withColumn(
        "violations", raw_review_violations()
    )


def _dedup_order(reviews: DataFrame, first_by: Sequence[str] = ()) -> list[str]:
    tiebreak_cols = [
        name for name in reviews.columns if name not in (*BATCH_KEY, *first_by)
    ]
    return [*first_by, "event_ts", *tiebreak_cols]
