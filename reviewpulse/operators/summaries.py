"""Product, hourly and country summaries of the fact table.

Each is computed in two steps. *Totals* are partial aggregates (integer sums, counts, minima
and maxima) that can be merged incrementally. *Figures* are the final metrics: means are
derived from the totals in the last step and are never re-aggregated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewpulse.functions.means import (
    mean_rating_from_sum,
    mean_score_from_sum,
    score_units,
)
from reviewpulse.functions.times import hour_bucket
from reviewpulse.schemas import (
    COUNTRY_SUMMARY,
    HOURLY_SUMMARY,
    LABEL_COUNT_COLUMNS,
    PRODUCT_SUMMARY,
    TableSpec,
)

PRODUCT_DESCRIPTION = ("product_name", "category")
PRODUCT_METRICS = tuple(
    name
    for name in PRODUCT_SUMMARY.columns
    if name not in (*PRODUCT_SUMMARY.key, *PRODUCT_DESCRIPTION)
)

# Merge functions for non-additive totals; all other columns are summed.
_MERGE_AGGREGATES = {"last_updated": F.max, "latest": F.min}


@dataclass(frozen=True)
class Summary:
    """Defines how a summary table is aggregated from the fact table."""

    spec: TableSpec
    totals: Callable[[DataFrame], DataFrame]
    figures: Callable[[DataFrame], DataFrame]

    def of(self, facts: DataFrame) -> DataFrame:
        """Compute the summary of ``facts``. Null keys form their own groups."""
        return self.figures(self.totals(facts))

    def merge(self, totals: DataFrame, other_totals: DataFrame) -> DataFrame:
        """Merge the partial aggregates of two disjoint sets of facts."""
        agg_exprs = (
            _MERGE_AGGREGATES.get(name, F.sum)(name).alias(name)
            for name in totals.columns
            if name not in self.spec.key
        )
        return totals.unionByName(other_totals).groupBy(*self.spec.key).agg(*agg_exprs)


def review_sums() -> list[Column]:
    """Return the aggregates needed to derive the review count, mean rating and mean score."""
    scaled_score = score_units()
    return [
        F.count("*").alias("n_reviews"),
        F.sum("rating").alias("rating_sum"),
        F.count(scaled_score).alias("n_scored"),
        F.sum(scaled_score).alias("score_sum"),
    ]


def _product_sums() -> list[Column]:
    label = F.col("sentiment_label")
    counts = (
        F.count_if(label == value).alias(name)
        for name, value in LABEL_COUNT_COLUMNS.items()
    )
    return [*review_sums(), *counts, F.max("processed_at").alias("last_updated")]


def _derive_metrics(
    totals: DataFrame, count_alias: str, columns: Sequence[str]
) -> DataFrame:
    metrics = {
        count_alias: F.col("n_reviews"),
        "avg_sentiment": mean_score_from_sum(F.col("score_sum"), F.col("n_scored")),
        "avg_rating": mean_rating_from_sum(F.col("rating_sum"), F.col("n_reviews")),
    }
    return totals.withColumns(metrics).select(*columns)


def _product_totals(facts: DataFrame) -> DataFrame:
    # The minimum struct is the latest fact, which supplies the product name and category.
    recency_key = F.struct(
        (-F.unix_micros("processed_at")).alias("processed_age"),
        F.isnull("event_ts").alias("undated"),
        (-F.unix_micros("event_ts")).alias("event_age"),
        "review_id",
        *PRODUCT_DESCRIPTION,
    )
    return facts.groupBy("product_id").agg(
        *_product_sums(), F.min(recency_key).alias("latest")
    )


def _product_metrics(totals: DataFrame) -> DataFrame:
    flattened = totals.select("*", *(f"latest.{name}" for name in PRODUCT_DESCRIPTION))
    return _derive_metrics(flattened, "total_reviews", PRODUCT_SUMMARY.columns)


def _hourly_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy(hour_bucket().alias("hour_bucket"), "category").agg(
        *review_sums()
    )


def _hourly_metrics(totals: DataFrame) -> DataFrame:
    return _derive_metrics(totals, "num_reviews", HOURLY_SUMMARY.columns)


def _country_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy("country").agg(*review_sums())


def _country_metrics(totals: DataFrame) -> DataFrame:
    return _derive_metrics(totals, "total_reviews", COUNTRY_SUMMARY.columns)


BY_PRODUCT = Summary(PRODUCT_SUMMARY, _product_totals, _product_metrics)
BY_HOUR = Summary(HOURLY_SUMMARY, _hourly_totals, _hourly_metrics)
BY_COUNTRY = Summary(COUNTRY_SUMMARY, _country_totals, _country_metrics)
SUMMARIES = (BY_PRODUCT, BY_HOUR, BY_COUNTRY)


def by_product_and_name(facts: DataFrame) -> DataFrame:
    """Aggregate like ``BY_PRODUCT``, but with one row per product ID, name and category."""
    totals = facts.groupBy("product_id", *PRODUCT_DESCRIPTION).agg(*_product_sums())
    return _derive_metrics(totals, "total_reviews", PRODUCT_SUMMARY.columns)


def cast_rating_to_double(summary: DataFrame) -> DataFrame:
    """Cast a stored summary's decimal ``avg_rating`` to double to match computed summaries."""
    return summary.withColumn("avg_rating", F.col("avg_rating").cast("double"))


def union_summaries(
    products: DataFrame, hours: DataFrame, countries: DataFrame
) -> DataFrame:
    """Union the three summaries into one long-format table, tagged by ``summary_name``."""
    null_hour = "cast(NULL AS timestamp)"
    means = ("avg_sentiment", "double(avg_rating)")
    return (
        products.selectExpr(
            "'product'", "product_id", null_hour, "total_reviews", *means
        )
        .union(
            hours.selectExpr("'hour'", "category", "hour_bucket", "num_reviews", *means)
        )
        .union(
            countries.selectExpr(
                "'country'",
                "country",
                null_hour,
                "total_reviews",
                "avg_sentiment",
                "double(NULL)",
            )
        )
        .toDF(
            "summary_name",
            "group_key",
            "hour_bucket",
            "n_reviews",
            "avg_sentiment",
            "avg_rating",
        )
    )
