"""Pipeline health reports: job failures, rejected reviews and inconsistent spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewpulse.functions.text import normalize_name
from reviewpulse.functions.times import utc_date
from reviewpulse.operators.skew import skew_safe_join
from reviewpulse.operators.validation import raw_review_violations


def failure_causes(error_log: DataFrame) -> DataFrame:
    """Count failures by job and cause (the first line of the message, with numbers masked).

    Duplicate log entries are counted once.
    """
    first_line = F.regexp_extract("error_message", r"^[^\r\n]*", 0)
    return (
        error_log.distinct()
        .groupBy("job_name", F.regexp_replace(first_line, r"\d+", "#").alias("cause"))
        .agg(
            F.count("*").alias("n_failures"),
            F.count_distinct("run_id").alias("n_runs"),
            F.min("failed_at").alias("first_failed_at"),
            F.max("failed_at").alias("last_failed_at"),
        )
    )


def rejection_rates(reviews: DataFrame) -> DataFrame:
    """Compute constraint violation counts and rates per landing date and column."""
    counts = reviews.groupBy(
        utc_date("landed_at").alias("landed_date"),
        raw_review_violations().alias("violations"),
    ).count()
    daily_total = F.sum("count").over(Window.partitionBy("landed_date"))
    invalid_column = F.explode(F.array_remove(F.split("violations", ","), ""))
    return (
        counts.withColumn("rows_landed", daily_total)
        .withColumn("column_name", invalid_column)
        .groupBy("landed_date", "column_name", "rows_landed")
        .agg(F.sum("count").alias("rows_refused"))
        .withColumn("refused_share", F.col("rows_refused") / F.col("rows_landed"))
    )


def spelling_variants(facts: DataFrame) -> DataFrame:
    """Find case, whitespace and accent variants of more common category and country spellings.

    Summaries group by exact text, so each variant is counted apart from its ``usual_spelling``.
    """
    spellings = (
        facts.unpivot([], ["category", "country"], "column_name", "spelling")
        .dropna()
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("n_reviews"))
        .withColumn("folded", normalize_name("spelling"))
    )
    most_common = F.min_by("spelling", F.struct(-F.col("n_reviews"), "spelling"))
    canonical = spellings.groupBy("column_name", "folded").agg(
        most_common.alias("usual_spelling")
    )
    return (
        skew_safe_join(spellings, canonical, ["column_name", "folded"])
        .where(F.col("spelling") != F.col("usual_spelling"))
        .select("column_name", "spelling", "usual_spelling", "n_reviews")
    )
