"""Product trend and comparison reports.

Window functions run over pre-aggregated days, weeks or chunks, never over all of a
product's reviews, so popular products do not cause data skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewpulse.functions.means import (
    SCORE_SCALE,
    mean_score,
    divide_half_up,
    mean_rating_from_sum,
    mean_score_from_sum,
    score_units,
)
from reviewpulse.functions.times import utc_date, week_start
from reviewpulse.operators.ranking import sort_into_chunks, top_per_group
from reviewpulse.operators.summaries import BY_PRODUCT, review_sums
from reviewpulse.schemas import PRODUCT_SUMMARY, STORED_RATING


def worst_per_category(facts: DataFrame, n: int = 5, min_scored: int = 5) -> DataFrame:
    """Return the ``n`` products with the lowest mean sentiment in each category."""
    product_scores = (
        facts.dropna(subset=["category", "sentiment_score"])
        .groupBy("category", "product_id")
        .agg(F.count("*").alias("n_scored"), mean_score().alias("avg_sentiment"))
        .where(F.col("n_scored") >= min_scored)
    )
    worst_first = ["avg_sentiment", F.desc("n_scored"), "product_id"]
    return top_per_group(product_scores, ["category"], worst_first, n).select(
        "category", "rank_no", "product_id", "n_scored", "avg_sentiment"
    )


def rolling_sentiment(facts: DataFrame, days: int = 7) -> DataFrame:
    """Compute product metrics over a trailing window of ``days``, for each date with reviews."""
    daily = (
        facts.where(F.isnotnull("event_ts"))
        .groupBy("product_id", utc_date("event_ts").alias("event_date"))
        .agg(*review_sums())
    )
    window = Window.partitionBy("product_id").orderBy(F.unix_date("event_date"))

    def rolling_sum(column: str):
        return F.sum(column).over(window.rangeBetween(1 - days, 0))

    return daily.select(
        "product_id",
        "event_date",
        "n_reviews",
        rolling_sum("n_reviews").alias(f"n_reviews_{days}d"),
        mean_score_from_sum(rolling_sum("score_sum"), rolling_sum("n_scored")).alias(
            f"avg_sentiment_{days}d"
        ),
        mean_rating_from_sum(rolling_sum("rating_sum"), rolling_sum("n_reviews")).alias(
            f"avg_rating_{days}d"
        ),
    )


def weekly_drops(
    facts: DataFrame, min_drop: float = 0.2, min_scored: int = 5
) -> DataFrame:
    """Find mean sentiment drops of at least ``min_drop`` between consecutive calendar weeks."""
    weekly = (
        facts.dropna(subset=["event_ts", "sentiment_score"])
        .groupBy("product_id", week_start("event_ts").alias("week_start"))
        .agg(
            F.count("*").alias("n_scored"),
            divide_half_up(F.sum(score_units()), F.count("*")).alias("mean_units"),
        )
        .where(F.col("n_scored") >= min_scored)
    )
    previous = F.lag(F.struct("week_start", "n_scored", "mean_units")).over(
        Window.partitionBy("product_id").orderBy("week_start")
    )
    drop_units = F.col("previous.mean_units") - F.col("mean_units")
    return (
        weekly.withColumn("previous", previous)
        .where(F.date_diff("week_start", "previous.week_start") == 7)
        .where(drop_units >= round(min_drop * SCORE_SCALE))
        .select(
            "product_id",
            "week_start",
            "n_scored",
            (F.col("mean_units") / SCORE_SCALE).alias("avg_sentiment"),
            F.col("previous.n_scored").alias("previous_n_scored"),
            (F.col("previous.mean_units") / SCORE_SCALE).alias(
                "previous_avg_sentiment"
            ),
            (drop_units / SCORE_SCALE).alias("sentiment_drop"),
        )
    )


def name_history(facts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's name and category from its reviews.

    Consecutive runs of equal values (gaps and islands) are found within sorted chunks of the
    facts, then merged across chunk boundaries.
    """
    events = facts.where(F.isnotnull("event_ts")).select(
        "product_id",
        "event_ts",
        "review_id",
        F.struct("product_name", "category").alias("label"),
    )
    runs = _runs_within_chunks(
        sort_into_chunks(events, ["product_id", "event_ts", "review_id"])
    )
    return (
        runs.join(_chunk_boundaries(runs), ["product_id", "chunk"])
        .groupBy(
            "product_id",
            (F.col("versions_before") + F.col("run_no")).alias("version_no"),
            "label.product_name",
            "label.category",
        )
        .agg(
            F.min("starts_at").alias("valid_from"),
            F.max_by(F.coalesce("next_run_at", "next_chunk_at"), "chunk").alias(
                "valid_to"
            ),
            F.sum("n_reviews").alias("n_reviews"),
        )
    )


def _runs_within_chunks(chunks: DataFrame) -> DataFrame:
    chunk_window = Window.partitionBy("product_id", "chunk")
    ordered_window = chunk_window.orderBy("place")
    starts_run = ~F.col("label").eqNullSafe(F.lag("label").over(ordered_window))
    return (
        chunks.withColumn("starts_run", starts_run)
        .withColumn("run_no", F.count_if("starts_run").over(ordered_window))
        .groupBy("product_id", "chunk", "run_no", "label")
        .agg(F.min("event_ts").alias("starts_at"), F.count("*").alias("n_reviews"))
        .withColumn(
            "next_run_at", F.lead("starts_at").over(chunk_window.orderBy("run_no"))
        )
    )


def _chunk_boundaries(runs: DataFrame) -> DataFrame:
    """Compute the version number offset and next chunk's start time per product and chunk."""
    chunk_stats = runs.groupBy("product_id", "chunk").agg(
        F.min_by("label", "run_no").alias("first_label"),
        F.max_by("label", "run_no").alias("last_label"),
        F.min("starts_at").alias("first_at"),
        F.max("run_no").alias("n_runs"),
    )
    product_window = Window.partitionBy("product_id").orderBy("chunk")
    continues_run = F.col("first_label").eqNullSafe(
        F.lag("last_label").over(product_window)
    )
    return chunk_stats.withColumn(
        "n_begun", F.col("n_runs") - continues_run.cast("int")
    ).select(
        "product_id",
        "chunk",
        (F.sum("n_begun").over(product_window) - F.col("n_runs")).alias(
            "versions_before"
        ),
        F.lead("first_at").over(product_window).alias("next_chunk_at"),
    )


def audit_summary(summary: DataFrame, facts: DataFrame) -> DataFrame:
    """Reconcile a stored product summary with the facts: missing, orphan, different or equal."""
    value_columns = [
        name for name in PRODUCT_SUMMARY.columns if name not in PRODUCT_SUMMARY.key
    ]

    def prepare_for_comparison(products: DataFrame, alias: str) -> DataFrame:
        rounded = products.withColumns(
            {
                "avg_rating": F.col("avg_rating").cast(STORED_RATING),
                "avg_sentiment": F.round("avg_sentiment", 4),
            }
        )
        return rounded.select("product_id", F.struct(*value_columns).alias(alias))

    stored = F.col("stored")
    recomputed = F.col("fresh")
    differing_columns = F.concat_ws(
        ",",
        *(
            F.when(~stored[name].eqNullSafe(recomputed[name]), name)
            for name in value_columns
        ),
    )
    finding = (
        F.when(stored.isNull(), "missing")
        .when(recomputed.isNull(), "orphan")
        .when(differing_columns != "", "different")
        .otherwise("equal")
    )
    return (
        prepare_for_comparison(summary, "stored")
        .join(
            prepare_for_comparison(BY_PRODUCT.of(facts), "fresh"),
            "product_id",
            "full_outer",
        )
        .select(
            "product_id",
            finding.alias("finding"),
            stored["total_reviews"].alias("summary_reviews"),
            F.coalesce(recomputed["total_reviews"], F.lit(0)).alias("fact_reviews"),
            F.when(finding == "different", differing_columns).alias(
                "differing_columns"
            ),
        )
    )
