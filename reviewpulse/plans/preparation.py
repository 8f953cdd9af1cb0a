"""Plans for reading, cleaning, validating and deduplicating landed reviews."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from reviewpulse.functions import text
from reviewpulse.functions.times import hour_bucket
from reviewpulse.jobs.scoring import validate_and_quarantine
from reviewpulse.operators.batches import dedup_batches, with_event_time
from reviewpulse.operators.validation import valid_reviews
from reviewpulse.plans.workspace import Workspace
from reviewpulse.reports import intake
from reviewpulse.schemas import REJECTED_REVIEWS

log = logging.getLogger(__name__)


def read_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reviews and their file names from an on-disk landing directory, and log a preview."""
    reviews = Workspace(spark, data_dir).filled_landing().read().drop("landed_at")
    log.info("%s", intake.preview(reviews))
    return reviews


def list_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed files on disk. A file with no run request indicates a missed trigger."""
    workspace = Workspace(spark, data_dir)
    return intake.file_inventory(
        workspace.filled_landing().listing(), workspace.read("run_requests")
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's raw text and the cleaned text used for scoring and storage."""
    reviews = Workspace(spark, data_dir).spread("raw_reviews")
    cleaned = text.clean_text("review_text").alias("review_text_clean")
    return reviews.select("review_id", "batch_file", "review_text", cleaned)


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each timestamp into a UTC event time and hour bucket; both are null if invalid."""
    parsed = with_event_time(Workspace(spark, data_dir).read("raw_reviews"))
    return parsed.select(
        "review_id",
        "batch_file",
        "raw_timestamp",
        "event_ts",
        hour_bucket().alias("hour_bucket"),
    )


def filter_valid_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews that have an ID and a rating from 1 to 5."""
    return valid_reviews(Workspace(spark, data_dir).read("raw_reviews"))


def dedup_batch_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid reviews to one row per batch and review ID."""
    return dedup_batches(Workspace(spark, data_dir).spread("raw_reviews"))


def check_fact_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that violate the fact table's constraints and return their violations."""
    workspace = Workspace(spark, data_dir)
    validate_and_quarantine(workspace.store, workspace.read("raw_reviews"))
    quarantined = workspace.store.quarantine(REJECTED_REVIEWS).read()
    return quarantined.select("review_id", "batch_file", "violations")


def batch_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows read and the rows remaining after each cleaning stage, per batch."""
    workspace = Workspace(spark, data_dir)
    return intake.stage_counts(
        workspace.read("raw_reviews"), workspace.read("stored_reviews")
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review arrival delays by landing date."""
    return intake.arrival_delays(Workspace(spark, data_dir).read("raw_reviews"))


def conflicting_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews that were redelivered with different content."""
    workspace = Workspace(spark, data_dir)
    return intake.conflicting_redeliveries(
        workspace.read("raw_reviews"), workspace.read("stored_reviews")
    )
