"""Ingestion reports: batch counts and sentiment, delays, missed triggers, redelivery conflicts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reviewpulse.functions.means import mean_rating, mean_score
from reviewpulse.functions.names import (
    parse_line_count,
    parse_flush_time,
    strip_sequence_suffix,
)
from reviewpulse.functions.text import clean_text
from reviewpulse.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    hour_bucket,
    utc_date,
)
from reviewpulse.operators.batches import BATCH_KEY, with_event_time
from reviewpulse.operators.skew import skew_safe_join
from reviewpulse.operators.validation import has_id, is_valid, valid_reviews


@dataclass(frozen=True)
class Preview:
    """A table's row count, schema and first rows."""

    n_rows: int
    schema: str
    first_rows: list[Row]

    def __str__(self) -> str:
        return "\n".join(
            [f"{self.n_rows} rows", self.schema.rstrip(), *map(str, self.first_rows)]
        )


def preview(df: DataFrame, n: int = 5) -> Preview:
    """Return a DataFrame's row count, schema and first ``n`` rows."""
    return Preview(df.count(), df.schema.treeString(), df.take(n))


def with_name_parts(listing: DataFrame) -> DataFrame:
    """Add ``flushed_at`` and ``declared_lines`` from file names, ignoring sequence suffixes."""
    file_name = strip_sequence_suffix(F.col("batch_file"))
    return listing.withColumns(
        {
            "flushed_at": parse_flush_time(file_name),
            "declared_lines": parse_line_count(file_name),
        }
    )


def file_inventory(listing: DataFrame, requests: DataFrame) -> DataFrame:
    """List each landed file with the metadata parsed from its name and its run request count."""
    request_counts = requests.groupBy(F.col("input_file").alias("batch_file")).agg(
        F.count("*").alias("n_requests"),
        F.min("requested_at").alias("first_requested_at"),
    )
    file_name = F.col("batch_file")
    return listing.join(request_counts, "batch_file", "left").select(
        "batch_file",
        "size_bytes",
        parse_flush_time(file_name).alias("flushed_at"),
        parse_line_count(file_name).alias("declared_lines"),
        F.coalesce("n_requests", F.lit(0)).alias("n_requests"),
        "first_requested_at",
    )


def stage_counts(reviews: DataFrame, facts: DataFrame) -> DataFrame:
    """Count the rows read and the rows remaining after each cleaning stage, per batch."""
    counts_by_id = reviews.groupBy(*BATCH_KEY).agg(
        F.count("*").alias("n_rows"), F.count_if(is_valid()).alias("n_valid")
    )
    stored_ids = facts.select("review_id", F.lit(True).alias("is_stored"))
    has_valid_row = F.col("n_valid") > 0
    return (
        counts_by_id.join(stored_ids, "review_id", "left")
        .groupBy("batch_file")
        .agg(
            F.sum("n_rows").alias("rows_read"),
            F.sum(F.when(has_id(), F.col("n_rows")).otherwise(0)).alias("rows_with_id"),
            F.sum("n_valid").alias("rows_valid"),
            F.count_if(has_valid_row).alias("rows_distinct"),
            F.count_if(has_valid_row & F.col("is_stored")).alias("rows_already_stored"),
        )
    )


def label_distribution(scored: DataFrame) -> DataFrame:
    """Count reviews per batch and sentiment label."""
    return scored.groupBy("batch_file", "sentiment_label").agg(
        F.count("*").alias("n_reviews")
    )


def category_report(scored: DataFrame) -> DataFrame:
    """Compute the review count, mean sentiment and mean rating per batch and category."""
    return scored.groupBy("batch_file", "category").agg(
        F.count("*").alias("total"),
        mean_score().alias("avg_sentiment"),
        mean_rating().alias("avg_rating"),
    )


def arrival_delays(reviews: DataFrame) -> DataFrame:
    """Count reviews and the hourly buckets they affect, per landing date and delay band."""
    delay_micros = F.unix_micros("landed_at") - F.unix_micros("event_ts")
    delay_band = (
        F.when(delay_micros.isNull(), "unknown")
        .when(delay_micros < 0, "ahead")
        .when(delay_micros < MINUTE * MICROS_PER_SECOND, "under_minute")
        .when(delay_micros < HOUR * MICROS_PER_SECOND, "under_hour")
        .when(delay_micros < DAY * MICROS_PER_SECOND, "under_day")
        .otherwise("day_or_more")
    )
    return (
        with_event_time(reviews)
        .groupBy(
            utc_date("landed_at").alias("landed_date"), delay_band.alias("delay_band")
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(hour_bucket()).alias("n_hours"),
            F.min("event_ts").alias("oldest_event"),
        )
    )


def conflicting_redeliveries(reviews: DataFrame, facts: DataFrame) -> DataFrame:
    """Find review ids that appear with more than one product, rating or cleaned text.

    Inserts are first-write-wins, so these edits would otherwise go unnoticed. An id-only pass
    finds the few duplicates first, so only their texts need to be cleaned and compared.
    """
    columns = ("review_id", "product_id", "rating", "review_text")
    all_reviews = (
        valid_reviews(reviews)
        .select(*columns, "batch_file")
        .unionByName(facts.select(*columns), allowMissingColumns=True)
    )
    duplicate_ids = all_reviews.groupBy("review_id").count().where(F.col("count") > 1)
    stored_text = F.coalesce("review_text", F.lit(""))
    text = F.when(F.isnull("batch_file"), stored_text).otherwise(
        clean_text("review_text")
    )
    return (
        skew_safe_join(all_reviews, duplicate_ids, ["review_id"], "left_semi")
        .withColumn("text", text)
        .groupBy("review_id")
        .agg(
            F.count_distinct(F.struct("product_id", "rating", "text")).alias(
                "n_versions"
            ),
            F.count("batch_file").alias("n_deliveries"),
            F.count_distinct("batch_file").alias("n_batches"),
            F.bool_or(F.isnull("batch_file")).alias("is_stored"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .where(F.col("n_versions") > 1)
    )
