"""Streaming jobs that maintain live metrics. Late rows are never dropped."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewpulse.functions.payloads import ACCEPTED, BAD_JSON, BAD_UTF8
from reviewpulse.functions.times import MINUTE, period_start, utc_date
from reviewpulse.jobs.tasks import run_concurrently
from reviewpulse.operators.merge import upsert
from reviewpulse.operators.messages import with_verdict
from reviewpulse.operators.ranking import top_per_group
from reviewpulse.operators.summaries import BY_HOUR
from reviewpulse.reports.dashboard import FEED_SIZE, feed_metrics, newest_first
from reviewpulse.schemas import (
    DOUBLE,
    HOURLY_SUMMARY,
    INSTANT,
    LONG,
    NEGATIVE,
    Field,
    TableSpec,
)
from reviewpulse.sources.layout import PartitionSpec, by_date, by_week
from reviewpulse.sources.scratch import staged
from reviewpulse.sources.store import Store
from reviewpulse.sources.table import Increment
from reviewpulse.streaming.job import StreamJob, stateful_job

_VERDICT_COUNTS = {
    f"n_{verdict}": verdict for verdict in (ACCEPTED, BAD_JSON, BAD_UTF8)
}

LIVE_HOURS = TableSpec("live_hours", HOURLY_SUMMARY.fields, HOURLY_SUMMARY.key)

INGEST_HEALTH = TableSpec(
    "ingest_health",
    (
        Field("minute_start", INSTANT),
        *(Field(name, LONG) for name in ("n_messages", "n_bytes", *_VERDICT_COUNTS)),
    ),
    key=("minute_start",),
)

NEGATIVE_BURSTS = TableSpec(
    "negative_bursts",
    (
        Field("product_id"),
        Field("window_start", INSTANT),
        Field("n_reviews", LONG),
        Field("n_negative", LONG),
    ),
    key=("product_id", "window_start"),
)

LIVE_KPIS = TableSpec(
    "live_kpis",
    (
        Field("category"),
        *(Field(name, LONG) for name in ("total_reviews", "n_products", "feed_size")),
        Field("avg_sentiment", DOUBLE),
        Field("pct_positive", DOUBLE),
    ),
    key=("category",),
)


def hourly_sentiment(facts: DataFrame, checkpoint: str, store: Store) -> StreamJob:
    """Maintain ``LIVE_HOURS``. A late review updates the hour of its event time."""
    valid_df = facts.dropna(subset=["event_ts", "category"])
    return _build_upsert_job(
        BY_HOUR.of(valid_df), checkpoint, store, LIVE_HOURS, by_week("hour_bucket")
    )


def ingest_health(messages: DataFrame, checkpoint: str, store: Store) -> StreamJob:
    """Maintain ``INGEST_HEALTH``: queue volume and validation verdict counts per minute."""
    per_minute_df = (
        with_verdict(messages)
        .groupBy(period_start("received_at", MINUTE).alias("minute_start"))
        .agg(
            F.count("*").alias("n_messages"),
            F.sum(F.length("body")).alias("n_bytes"),
            *(
                F.count_if(F.col("verdict") == v).alias(name)
                for name, v in _VERDICT_COUNTS.items()
            ),
        )
    )
    partition_spec = by_date(utc_date("minute_start"))
    return _build_upsert_job(
        per_minute_df, checkpoint, store, INGEST_HEALTH, partition_spec
    )


def negative_bursts(
    facts: DataFrame,
    checkpoint: str,
    store: Store,
    window: str = "24 hours",
    slide: str = "6 hours",
    min_negative: int = 3,
) -> StreamJob:
    """Maintain ``NEGATIVE_BURSTS``. Later reviews can retract an alert.

    The table holds the windows in which at least ``min_negative`` of a product's reviews, and
    at least half of them, are negative.
    """
    windowed_df = (
        facts.groupBy("product_id", F.window("event_ts", window, slide))
        .agg(
            F.count("*").alias("n_reviews"),
            F.count_if(F.col("sentiment_label") == NEGATIVE).alias("n_negative"),
        )
        .withColumn("window_start", F.col("window.start"))
    )
    n_negative = F.col("n_negative")
    is_alert = (n_negative >= min_negative) & (n_negative * 2 >= F.col("n_reviews"))
    partition_spec = by_week("window_start")
    return _build_upsert_job(
        windowed_df, checkpoint, store, NEGATIVE_BURSTS, partition_spec, is_alert
    )


def live_kpis(
    facts: DataFrame, checkpoint: str, store: Store, feed_size: int = FEED_SIZE
) -> StreamJob:
    """Maintain ``LIVE_KPIS``: the dashboard KPIs for each category.

    Streaming aggregations support neither exact distinct counts nor top-k, so two tables hold
    the state: review counts per category and product, and each category's feed. Like Spark's
    own state, they reset with a new checkpoint.
    """
    feed_columns = ["category", "processed_at", "event_ts", "review_id"]
    feed_columns += ["sentiment_score", "sentiment_label"]

    def process_batch(batch_df: DataFrame, increment: Increment) -> None:
        feed_entries_df = batch_df.select(*feed_columns)
        count_deltas_df = batch_df.selectExpr(
            "category", "product_id", "1L AS n_reviews"
        )
        feeds_table = store.state(f"{increment.source}/feeds", feed_entries_df.schema)
        counts_table = store.state(
            f"{increment.source}/counts", count_deltas_df.schema, store.by_product
        )

        def merge_counts(existing_df: DataFrame) -> DataFrame:
            grouped = existing_df.unionByName(count_deltas_df).groupBy(
                "category", "product_id"
            )
            return grouped.agg(F.sum("n_reviews").alias("n_reviews"))

        def merge_feeds(existing_df: DataFrame) -> DataFrame:
            return top_per_group(
                existing_df.unionByName(feed_entries_df),
                ["category"],
                newest_first(),
                feed_size,
            )

        run_concurrently(
            store.spark,
            lambda: counts_table.rewrite(
                merge_counts, increment, counts_table.slices_of(count_deltas_df)
            ),
            lambda: feeds_table.rewrite(merge_feeds, increment),
        )
        store.table(LIVE_KPIS).replace(
            _category_kpis(counts_table.read(), feeds_table.read()), increment
        )

    return StreamJob(
        facts.select("product_id", *feed_columns), process_batch, checkpoint
    )


def _category_kpis(counts_df: DataFrame, feeds_df: DataFrame) -> DataFrame:
    volume_df = counts_df.groupBy("category").agg(
        F.sum("n_reviews").alias("total_reviews"), F.count("*").alias("n_products")
    )
    sentiment_df = feeds_df.groupBy(F.col("category").alias("feed_category")).agg(
        F.count("*").alias("feed_size"), *feed_metrics(F.round("sentiment_score", 4))
    )
    return volume_df.join(
        sentiment_df, F.col("category").eqNullSafe(F.col("feed_category"))
    )


def _build_upsert_job(
    aggregated_df: DataFrame,
    checkpoint: str,
    store: Store,
    table_spec: TableSpec,
    partition_spec: PartitionSpec,
    row_filter: Column | None = None,
) -> StreamJob:
    """Build a job that upserts each micro-batch's updates, keeping rows that match ``row_filter``."""
    table = store.table(table_spec, partition_spec)

    def merge_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        merged_df = upsert(existing_df, updates_df, table_spec.key)
        return merged_df if row_filter is None else merged_df.where(row_filter)

    def write_batch(batch_df: DataFrame, increment: Increment) -> None:
        with staged(batch_df) as updates_df:
            table.rewrite(
                partial(merge_updates, updates_df=updates_df),
                increment,
                table.slices_of(updates_df),
            )

    return stateful_job(aggregated_df, checkpoint, table, write_batch)
