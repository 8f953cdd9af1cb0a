"""Plans for pipeline health and data quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewpulse.plans.workspace import Workspace
from reviewpulse.reports import health


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the error log by job and cause to help prioritize fixes."""
    return health.failure_causes(Workspace(spark, data_dir).read("job_errors"))


def refusal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rejection rate per column to help detect broken producers."""
    return health.rejection_rates(Workspace(spark, data_dir).read("raw_reviews"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List category and country spelling variants with the most common spelling of each."""
    return health.spelling_variants(Workspace(spark, data_dir).read("stored_reviews"))
