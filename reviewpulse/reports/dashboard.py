"""Dashboard queries. Every sort includes a tie-breaker, so row order is stable across refreshes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewpulse.functions.means import mean_rating_from_sum, mean_score_from_sum
from reviewpulse.operators.ranking import rank_all, top_rows
from reviewpulse.operators.summaries import review_sums
from reviewpulse.schemas import LABELS, POSITIVE

FEED_SIZE = 200

FEED_COLUMNS = (
    "review_id",
    "product_name",
    "category",
    "rating",
    "sentiment_score",
    "sentiment_label",
    "country",
    "event_ts",
)

# Maps feed columns to their dashboard headings.
DISPLAY_HEADINGS = {
    "product_name": "Producto",
    "rating": "Rating",
    "sentiment_label": "Sentimiento",
    "sentiment_score": "Score",
    "country": "País",
}


def newest_first() -> list[Column]:
    """Return the feed's sort order. Ties are common because a batch shares ``processed_at``."""
    return [F.desc("processed_at"), F.desc_nulls_last("event_ts"), F.asc("review_id")]


def _order_by_volume(key: str) -> list[Column]:
    return [F.desc("total_reviews"), F.asc_nulls_last(key)]


def ranked_products(products: DataFrame) -> DataFrame:
    """Rank the full product summary by review count."""
    return rank_all(products, _order_by_volume("product_id"))


def ranked_countries(countries: DataFrame, n: int | None = None) -> DataFrame:
    """Rank the country summary by review count, optionally keeping only the top ``n`` rows."""
    sort_order = _order_by_volume("country")
    return (
        rank_all(countries, sort_order)
        if n is None
        else top_rows(countries, sort_order, n)
    )


def top_products(products: DataFrame, n: int = 8) -> DataFrame:
    """Return the ``n`` most reviewed products with their mean sentiment."""
    return top_rows(products, _order_by_volume("product_id"), n).select(
        "rank_no", "product_id", "product_name", "total_reviews", "avg_sentiment"
    )


def label_breakdown(products: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most reviewed products with their sentiment label counts."""
    return top_rows(products, _order_by_volume("product_id"), n).selectExpr(
        "rank_no",
        "product_id",
        "product_name",
        "positivos AS positive",
        "neutros AS neutral",
        "negativos AS negative",
        "total_reviews",
    )


def timeline(hourly_summary: DataFrame) -> DataFrame:
    """Sort the hourly summary chronologically."""
    return hourly_summary.orderBy(
        F.asc_nulls_last("hour_bucket"), F.asc_nulls_last("category")
    )


def recent_feed(facts: DataFrame, n: int = FEED_SIZE) -> DataFrame:
    """Return the ``n`` most recently processed reviews, ranked newest first.

    The cutoff is computed from ``processed_at`` alone. Filtering on it then lets the scan of
    the other columns skip nearly all historical data.
    """
    latest = facts.select("processed_at").orderBy(F.desc("processed_at")).limit(n)
    recent = facts.where(
        F.col("processed_at") >= latest.agg(F.min("processed_at")).scalar()
    )
    return top_rows(recent, newest_first(), n).select("rank_no", *FEED_COLUMNS)


def feed_display(feed: DataFrame) -> DataFrame:
    """Sort the feed, then select and rename its columns for the dashboard table."""
    return (
        feed.orderBy("rank_no")
        .select(*DISPLAY_HEADINGS)
        .toDF(*DISPLAY_HEADINGS.values())
    )


def feed_labels(feed: DataFrame) -> DataFrame:
    """Count the feed's reviews per sentiment label, most frequent first."""
    counts = (
        feed.where(F.isnotnull("sentiment_label"))
        .groupBy("sentiment_label")
        .agg(F.count("*").alias("n_reviews"))
    )
    return top_rows(counts, [F.desc("n_reviews"), "sentiment_label"], len(LABELS))


def feed_metrics(score: Column) -> list[Column]:
    """Build aggregates for a feed's unrounded mean score and percent positive, defaulting to 0."""
    avg_score = F.avg(score.try_cast("decimal(20,18)")).cast("double")
    pct_positive = F.try_divide(
        F.count_if(F.col("sentiment_label") == POSITIVE) * 100, F.count("*")
    )
    return [
        F.coalesce(avg_score, F.lit(0.0)).alias("avg_sentiment"),
        F.coalesce(pct_positive, F.lit(0.0)).alias("pct_positive"),
    ]


def kpis(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row of KPIs: volume from the product summary, sentiment from the feed only."""
    volume = products.agg(
        F.sum("total_reviews").alias("total_reviews"), F.count("*").alias("n_products")
    )
    kpi_columns = ("total_reviews", "avg_sentiment", "pct_positive", "n_products")
    sentiment = feed.agg(*feed_metrics(F.col("sentiment_score")))
    combined = volume.unionByName(sentiment, allowMissingColumns=True)
    return combined.agg(*(F.max(name).alias(name) for name in kpi_columns)).fillna(0)


def category_country_rollup(facts: DataFrame) -> DataFrame:
    """Aggregate review metrics by category and country, by each separately, and overall.

    ``grain`` distinguishes total rows from groups whose category or country is null.
    """
    partial_sums = facts.groupBy("category", "country").agg(*review_sums())
    # A zero-count row ensures the grand total is produced even when there are no facts.
    placeholder = facts.sparkSession.range(1).select(F.col("id").alias("n_reviews"))
    grains = F.lit(["category_country", "category", "country", "all"])
    return (
        partial_sums.unionByName(placeholder, allowMissingColumns=True)
        .cube("category", "country")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.sum("n_reviews").alias("n_reviews"),
            mean_score_from_sum(F.sum("score_sum"), F.sum("n_scored")).alias(
                "avg_sentiment"
            ),
            mean_rating_from_sum(F.sum("rating_sum"), F.sum("n_reviews")).alias(
                "avg_rating"
            ),
        )
        .where((F.col("n_reviews") > 0) | (F.col("grain") == "all"))
        .select(
            "grain", "category", "country", "n_reviews", "avg_sentiment", "avg_rating"
        )
    )
