"""The scoring job: validate, deduplicate, clean and score batches, and store the new reviews."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewpulse.jobs import errors
from reviewpulse.jobs.tasks import run_concurrently
from reviewpulse.operators.batches import (
    ARRIVAL_ORDER,
    FAILED,
    check_batch_constraints,
    dedup_and_validate,
)
from reviewpulse.operators.merge import prune_by_keys, prune_by_range, new_rows
from reviewpulse.operators.scoring import Scorer
from reviewpulse.operators.skew import skew_safe_join
from reviewpulse.operators.validation import raw_review_violations, split_by_violations
from reviewpulse.schemas import FACTS, LABELS, REJECTED_REVIEWS
from reviewpulse.sources.landing import Landing
from reviewpulse.sources.scratch import materialize, scratch_scope, staged
from reviewpulse.sources.store import Store
from reviewpulse.sources.table import Increment

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringReport:
    """Row counts for one run. Rows that are neither rejected nor labelled were duplicates."""

    rows_read: int
    rows_refused: int
    labels: Mapping[str, int]


@dataclass(frozen=True)
class ScoredBatches:
    """Validated and scored rows, computed once and reused for all output tables."""

    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.rows.where(F.col("violations") == "")

    @property
    def refused(self) -> DataFrame:
        return self.rows.where(F.col("violations") != "")

    def report(self) -> ScoringReport:
        passes_validation = F.col("violations") == ""
        rows_read, rows_rejected, *counts = self.rows.agg(
            F.sum("copies"),
            F.sum(F.when(~passes_validation, F.col("copies"))),
            *(
                F.count_if(passes_validation & (F.col("sentiment_label") == label))
                for label in LABELS
            ),
        ).first()
        label_counts = {
            label: count for label, count in zip(LABELS, counts, strict=True) if count
        }
        return ScoringReport(rows_read or 0, rows_rejected or 0, label_counts)


@contextmanager
def scored_batches(triaged: DataFrame, scorer: Scorer) -> Iterator[ScoredBatches]:
    """Score validated rows that have a ``processed_at``, and stage them for the ``with`` block."""
    # Only quarantined rows need the raw text.
    raw_text = F.when(F.col("violations") != "", F.col("review_text"))
    with staged(
        scorer.clean_and_score(triaged).withColumn("review_text", raw_text)
    ) as scored:
        yield ScoredBatches(scored)


def with_arrival_times(triaged: DataFrame, upload_log: DataFrame | None) -> DataFrame:
    """Prefer the upload log's ``landed_at`` to file timestamps, which reset on copy."""
    if upload_log is None:
        return triaged
    logged_times = upload_log.select(
        "batch_file", F.col("landed_at").alias("logged_at")
    )
    joined = skew_safe_join(triaged, logged_times, ["batch_file"], "left")
    return joined.withColumn("landed_at", F.coalesce("logged_at", "landed_at")).drop(
        "logged_at"
    )


def insert_facts(
    store: Store,
    reviews: DataFrame,
    order_by: Sequence[str],
    increment: Increment | None = None,
) -> None:
    """Atomically append reviews not yet stored, keeping the first row per key by ``order_by``.

    The ``run_id`` column is stored too, if present.
    """
    if "run_id" not in reviews.columns:
        reviews = reviews.withColumn("run_id", F.lit(None).cast("string"))
    facts = reviews.withColumn("review_text", F.col("review_text_clean")).select(
        *dict.fromkeys([*store.facts.schema.names, *order_by])
    )
    store.facts.extend(
        lambda existing: new_rows(existing, facts, FACTS.key, order_by), increment
    )


def get_facts_for_runs(store: Store, runs: DataFrame) -> DataFrame:
    """Return the facts inserted under the given run IDs, including by earlier attempts."""
    pruned_facts = prune_by_range(store.facts.read(), runs, "processed_at")
    return skew_safe_join(
        pruned_facts, runs.select("run_id").distinct(), ["run_id"], "left_semi"
    )


def quarantine_reviews(
    store: Store, rejected: DataFrame, increment: Increment | None = None
) -> None:
    """Quarantine rejected rows, without creating duplicates when a file is reprocessed."""
    quarantine_rows = rejected.select(*REJECTED_REVIEWS.columns)
    files = rejected.select("batch_file").distinct()
    store.quarantine(REJECTED_REVIEWS).extend(
        lambda existing: quarantine_rows.subtract(
            prune_by_keys(existing, files, ["batch_file"])
        ),
        increment,
    )


def validate_and_quarantine(
    store: Store, reviews: DataFrame, increment: Increment | None = None
) -> DataFrame:
    """Quarantine raw rows that violate fact table constraints; return the valid rows unchanged."""
    valid_reviews, rejected = split_by_violations(reviews, raw_review_violations())
    store.quarantine(REJECTED_REVIEWS).append(
        rejected.withColumn("copies", F.lit(1)), increment
    )
    return valid_reviews


def store_batches(
    store: Store,
    batches: ScoredBatches,
    order_by: Sequence[str] = ARRIVAL_ORDER,
    increment: Increment | None = None,
    archived: DataFrame | None = None,
    runs: DataFrame | None = None,
    after_facts: Sequence[Callable[[], None]] = (),
) -> ScoringReport:
    """Write facts, then the archive and the quarantine. Each write is idempotent.

    ``archived`` holds the rows to archive, and defaults to the accepted rows.
    ``runs`` lists each run's ``batch_file`` and ``processed_at``, if the rows omit some runs.
    ``after_facts`` are extra steps that need only the facts and run alongside the later writes.
    """
    insert_facts(store, batches.accepted, order_by, increment)
    archived = batches.accepted if archived is None else archived
    report, *_ = run_concurrently(
        store.spark,
        batches.report,
        lambda: store.archive.put(
            archived, batches.rows if runs is None else runs, increment
        ),
        lambda: quarantine_reviews(store, batches.refused, increment),
        *after_facts,
    )
    log.info("%s", report)
    return report


def score_files(
    store: Store,
    landing: Landing,
    file_names: Sequence[str] | DataFrame,
    scorer: Scorer,
    processed_at: datetime | Column | None = None,
    strict: bool = False,
) -> ScoringReport:
    """Score and store the given files in arrival order.

    Fails without storing anything if ``file_names`` is empty or a file is not found. Pass long
    lists as a DataFrame of ``batch_file``, with ``landed_at`` if known. ``processed_at`` is the
    run's processing time, as a timestamp or column, and defaults to now. With ``strict``, one
    rejected review fails its whole batch, which is then logged and quarantined instead of stored.
    """
    processing_time = F.lit(datetime.now(UTC) if processed_at is None else processed_at)
    with errors.failure_logged(store, errors.SCORING), scratch_scope():
        files = landing.require(file_names)
        has_arrival_times = (
            isinstance(file_names, DataFrame) and "landed_at" in file_names.columns
        )
        triaged, runs = (
            with_arrival_times(
                df, file_names if has_arrival_times else None
            ).withColumn("processed_at", processing_time)
            for df in (dedup_and_validate(landing.read_located(files)), files)
        )
        if strict:
            triaged, runs = _reject_failed_batches(store, materialize(triaged), runs)
        with scored_batches(triaged, scorer) as batches:
            return store_batches(store, batches, runs=runs)


def _reject_failed_batches(
    store: Store, triaged: DataFrame, runs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Log failed batches, flag their valid rows with a ``batch`` violation, and drop their runs."""
    failed_batches = check_batch_constraints(triaged).where(
        F.col("batch_status") == FAILED
    )
    errors.record_failures(store, errors.batch_failures(failed_batches))
    joined = skew_safe_join(
        triaged,
        failed_batches.select("batch_file", "batch_status"),
        ["batch_file"],
        "left",
    )
    is_valid_in_failed_batch = F.isnotnull("batch_status") & (F.col("violations") == "")
    reason = F.when(is_valid_in_failed_batch, "batch").otherwise(F.col("violations"))
    flagged = joined.withColumn("violations", reason).drop("batch_status")
    return flagged, runs.join(failed_batches, "batch_file", "left_anti")
