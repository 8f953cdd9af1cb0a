"""On-demand runs and replays: score the requested files, then update the summaries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.functions.times import utc_date
from reviewpulse.jobs import errors
from reviewpulse.jobs.scoring import (
    ScoredBatches,
    ScoringReport,
    get_facts_for_runs,
    score_files,
    scored_batches,
    store_batches,
)
from reviewpulse.jobs.summaries import update_summaries
from reviewpulse.jobs.tasks import RetryPolicy
from reviewpulse.operators.batches import dedup_and_validate
from reviewpulse.operators.dedup import first_per_key
from reviewpulse.operators.merge import prune_by_keys
from reviewpulse.operators.scoring import Scorer
from reviewpulse.operators.skew import skew_safe_join
from reviewpulse.sources.archive import Archive
from reviewpulse.sources.landing import Landing
from reviewpulse.sources.scratch import materialize, scratch_scope
from reviewpulse.sources.store import Store

OK = "ok"
NO_INPUT = "no_input"
NOT_FOUND = "not_found"

_REQUEST_ORDER = ("processed_at", "run_id")


def with_run_status(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``run_status``: whether ``input_file`` exactly matches a ``batch_file`` in ``files``."""
    known_files = files.select(
        F.col("batch_file").alias("input_file"), F.lit(True).alias("exists")
    )
    status = (
        F.when(F.coalesce("input_file", F.lit("")) == "", NO_INPUT)
        .when(F.col("exists"), OK)
        .otherwise(NOT_FOUND)
    )
    return skew_safe_join(requests, known_files, ["input_file"], "left").select(
        *requests.columns, status.alias("run_status")
    )


def request_failures(checked_requests: DataFrame) -> DataFrame:
    """Return error log entries for requests that ``with_run_status`` marked as invalid."""
    failed = checked_requests.where(F.col("run_status") != OK)
    return errors.to_failure_records(
        failed, errors.SCORING, "run_id", "run_status", "requested_at"
    )


def run_requests(
    store: Store,
    landing: Landing,
    requests: DataFrame,
    scorer: Scorer,
    retry: RetryPolicy = RetryPolicy(),
) -> None:
    """Process requests (``run_id``, ``input_file``, ``requested_at``) in a single job.

    Equivalent to running them sequentially in time order, with ``requested_at`` as the processing
    time, but each file is read and scored once. Every request gets a row in the run log. Requests
    with no matching file are recorded in the error log and do not block the others.
    """

    def score_requests(files: DataFrame, checked_requests: DataFrame) -> None:
        runs = _select_valid_runs(checked_requests)
        first_runs = materialize(first_per_key(runs, ["batch_file"], _REQUEST_ORDER))
        validated = skew_safe_join(
            dedup_and_validate(landing.read_located(files)), first_runs, ["batch_file"]
        )
        with scored_batches(validated, scorer) as batches:
            archive_rows = _build_daily_archive_rows(batches.accepted, runs)
            store_batches(
                store, batches, _REQUEST_ORDER, archived=archive_rows, runs=runs
            )
            run_metrics = _count_rows_per_request(
                checked_requests, batches, get_facts_for_runs(store, runs)
            )
            store.runs.extend(
                lambda existing: run_metrics.join(
                    prune_by_keys(existing, checked_requests, ["run_id"]),
                    "run_id",
                    "left_anti",
                )
            )

    with scratch_scope():
        files, checked_requests = _resolve_requested_files(landing, requests)

        def run_with_retry(job_name: str, step: Callable[[], None]) -> None:
            try:
                retry.run(step)
            except Exception as error:
                errors.log_exception(
                    store, job_name, _select_valid_runs(checked_requests), error
                )
                raise

        errors.record_failures(store, request_failures(checked_requests))
        run_with_retry(errors.SCORING, lambda: score_requests(files, checked_requests))
        run_with_retry(errors.SUMMARIES, lambda: update_summaries(store))


def run_file(
    store: Store,
    landing: Landing,
    input_file: str,
    scorer: Scorer,
    retry: RetryPolicy = RetryPolicy(),
) -> ScoringReport:
    """Handle an upload: score the file, then update summaries, retrying each step on failure."""
    if not input_file:
        with errors.failure_logged(store, errors.SCORING):
            raise ValueError("the name of an input file is required")
    now = datetime.now(UTC)
    report = retry.run(lambda: score_files(store, landing, [input_file], scorer, now))
    retry.run(lambda: _update_summaries_with_logging(store))
    return report


def replay_files(
    store: Store,
    landing: Landing,
    file_names: Sequence[str] | DataFrame,
    scorer: Scorer,
    processed_at: datetime | None = None,
) -> ScoringReport:
    """Reprocess files to recover from missed triggers. Existing facts are left unchanged."""
    report = score_files(store, landing, file_names, scorer, processed_at)
    _update_summaries_with_logging(store)
    return report


def backfill_archive(
    archive: Archive, landing: Landing, requests: DataFrame, scorer: Scorer
) -> None:
    """Backfill a new or lost archive by writing only the archive output of ``run_requests``."""
    with scratch_scope():
        files, checked_requests = _resolve_requested_files(landing, requests)
        with scored_batches(
            dedup_and_validate(landing.read_located(files)), scorer
        ) as batches:
            archive.put(
                _build_daily_archive_rows(
                    batches.accepted, _select_valid_runs(checked_requests)
                ),
                _select_valid_runs(checked_requests),
            )


def _resolve_requested_files(
    landing: Landing, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the requested files that exist, and the requests with ``run_status`` added."""
    file_names = requests.select(F.col("input_file").alias("batch_file"))
    files = materialize(landing.locate(file_names).dropna(subset="path"))
    return files, materialize(with_run_status(requests, files))


def _update_summaries_with_logging(store: Store) -> None:
    with errors.failure_logged(store, errors.SUMMARIES):
        update_summaries(store)


def _select_valid_runs(checked_requests: DataFrame) -> DataFrame:
    return checked_requests.where(F.col("run_status") == OK).selectExpr(
        "run_id", "input_file AS batch_file", "requested_at AS processed_at"
    )


def _build_daily_archive_rows(accepted: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one copy of each batch per run date, with that date's latest ``processed_at``."""
    last_runs = (
        runs.groupBy("batch_file", utc_date("processed_at"))
        .agg(F.max("processed_at").alias("processed_at"))
        .select("batch_file", "processed_at")
    )
    return skew_safe_join(accepted.drop("processed_at"), last_runs, ["batch_file"])


def _count_rows_per_request(
    checked_requests: DataFrame, batches: ScoredBatches, inserted: DataFrame
) -> DataFrame:
    """Count the rows read, scored and inserted for each request."""
    file_counts = batches.rows.groupBy(F.col("batch_file").alias("input_file")).agg(
        F.sum("copies").alias("rows_read"),
        F.count_if(F.col("violations") == "").alias("rows_scored"),
    )
    run_counts = inserted.groupBy("run_id").agg(F.count("*").alias("rows_inserted"))
    request_counts = skew_safe_join(
        checked_requests, file_counts, ["input_file"], "left"
    ).join(run_counts, "run_id", "left")
    return request_counts.fillna(0)
