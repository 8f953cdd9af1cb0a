"""Plans for dashboard metrics and product trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewpulse.operators.batches import build_initial_facts
from reviewpulse.operators.merge import upsert
from reviewpulse.operators.summaries import BY_COUNTRY, BY_PRODUCT
from reviewpulse.plans.workspace import Workspace
from reviewpulse.reports import dashboard, products
from reviewpulse.schemas import FACTS, PRODUCT_SUMMARY


def product_sentiment_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the raw reviews and rank all products by review count, with sentiment metrics."""
    workspace = Workspace(spark, data_dir)
    columns = [
        name
        for name in FACTS.columns
        if name not in ("user_id", "review_text", "country")
    ]
    facts = build_initial_facts(
        workspace.spread("raw_reviews"), workspace.scorer, columns
    )
    return dashboard.ranked_products(BY_PRODUCT.of(facts))


def country_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries by review count, with their mean sentiment."""
    facts = Workspace(spark, data_dir).read("stored_reviews")
    return dashboard.ranked_countries(BY_COUNTRY.of(facts))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review and product totals, and the recent feed's mean sentiment and positive share."""
    workspace = Workspace(spark, data_dir)
    feed = dashboard.recent_feed(workspace.read("stored_reviews"))
    return dashboard.kpis(_current_products(workspace), feed)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight most reviewed products with their mean sentiment."""
    return dashboard.top_products(_current_products(Workspace(spark, data_dir)))


def product_label_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive, neutral and negative counts for the ten most reviewed products."""
    return dashboard.label_breakdown(_current_products(Workspace(spark, data_dir)))


def recent_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most recently processed reviews."""
    return dashboard.recent_feed(Workspace(spark, data_dir).read("stored_reviews"))


def recent_feed_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recent feed with the dashboard's Spanish column headers, newest first."""
    return dashboard.feed_display(recent_reviews(spark, data_dir))


def recent_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sentiment labels in the recent feed, most frequent first."""
    return dashboard.feed_labels(recent_reviews(spark, data_dir))


def category_country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics by category and country, with subtotals and a grand total."""
    return dashboard.category_country_rollup(
        Workspace(spark, data_dir).read("stored_reviews")
    )


def worst_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products with the lowest mean sentiment in each category."""
    return products.worst_per_category(
        Workspace(spark, data_dir).read("stored_reviews")
    )


def product_rolling_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's review count and means over a rolling seven-day window."""
    return products.rolling_sentiment(Workspace(spark, data_dir).read("stored_reviews"))


def weekly_sentiment_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose mean sentiment fell by 0.2 or more week over week."""
    return products.weekly_drops(Workspace(spark, data_dir).read("stored_reviews"))


def product_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's name and category history (SCD Type 2) from its reviews."""
    return products.name_history(Workspace(spark, data_dir).read("stored_reviews"))


def _current_products(workspace: Workspace) -> DataFrame:
    """Return the stale product summary with recomputed rows upserted, as after a refresh."""
    recomputed = BY_PRODUCT.of(workspace.read("stored_reviews"))
    return upsert(
        workspace.read("stale_product_summary"), recomputed, PRODUCT_SUMMARY.key
    )
