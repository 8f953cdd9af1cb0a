"""Helpers for recording job failures in the error log."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewpulse.operators.merge import prune_by_range
from reviewpulse.schemas import ERROR_LOG
from reviewpulse.session import create_local_df
from reviewpulse.sources.scratch import staged
from reviewpulse.sources.store import Store

log = logging.getLogger(__name__)

INGEST = "ingest"
SCORING = "scoring"
SUMMARIES = "summaries"


def to_failure_records(
    df: DataFrame,
    job_name: str,
    run_id: Column | str,
    message: Column | str,
    failed_at: Column | str,
) -> DataFrame:
    """Convert each row to an error log entry."""
    return df.select(F.lit(job_name), run_id, message, failed_at).toDF(
        *ERROR_LOG.columns
    )


def message_failures(rejected: DataFrame) -> DataFrame:
    """Return error log entries for rejected queue messages."""
    message_id = F.col("message_id").cast("string")
    return to_failure_records(rejected, INGEST, message_id, "verdict", "received_at")


def batch_failures(failed_batches: DataFrame) -> DataFrame:
    """Return error log entries for batches that failed ``check_batch_constraints``."""
    message = F.format_string("%d of %d rows refused", "rows_refused", "rows_kept")
    return to_failure_records(
        failed_batches, SCORING, "batch_file", message, "landed_at"
    )


def record_failures(store: Store, failures: DataFrame) -> None:
    """Append entries that are not already in the error log. Existing rows are never rewritten."""
    with staged(failures) as entries:

        def get_new_entries(existing: DataFrame) -> DataFrame:
            return entries.subtract(
                prune_by_range(existing, entries, "failed_at").distinct()
            )

        store.errors.extend(get_new_entries)


@contextmanager
def failure_logged(
    store: Store, job_name: str, run_id: str | None = None
) -> Iterator[None]:
    """Log and re-raise any exception in the block. ``run_id`` defaults to the application ID."""
    try:
        yield
    except Exception as error:
        run_row = (run_id or store.spark.sparkContext.applicationId,)
        log_exception(
            store,
            job_name,
            create_local_df(store.spark, [run_row], "run_id string"),
            error,
        )
        raise


def log_exception(
    store: Store, job_name: str, runs: DataFrame, error: Exception
) -> None:
    """Log ``error`` for each ``run_id``. Write failures are caught so they do not mask it."""
    message = F.lit(f"{type(error).__name__}: {error}")
    try:
        store.errors.append(
            to_failure_records(runs, job_name, "run_id", message, F.current_timestamp())
        )
    except Exception:
        log.exception("could not write to the failure log")
