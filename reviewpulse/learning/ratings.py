"""Product ratings adjusted for each user's rating bias."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.operators.bipartite import (
    JoinThresholds,
    Side,
    run_alternating_updates,
)
from reviewpulse.sources.scratch import materialize


def fit_rating_biases(
    facts: DataFrame,
    passes: int = 10,
    shrinkage: int = 5,
    limits: JoinThresholds = JoinThresholds(),
) -> DataFrame:
    """Fit ``rating = global mean + product bias + user bias`` by alternating least squares.

    ``shrinkage`` is a pseudo-count of average reviews, which keeps a product or user with few
    reviews near the mean. ``adjusted_rating`` is what an average user would give the product.
    """
    pairs = materialize(
        facts.groupBy("product_id", "user_id").agg(
            F.count("*").alias("n"), F.sum("rating").alias("stars")
        )
    )
    n_reviews, rating_sum = F.sum("n"), F.sum("stars")
    global_mean = pairs.agg(rating_sum / n_reviews).first()[0] or 0.0
    other_bias_sum = F.sum(F.col("n") * F.coalesce("value", F.lit(0.0)))
    bias = (rating_sum - n_reviews * global_mean - other_bias_sum) / (
        n_reviews + shrinkage
    )
    # Skip the final user update, since it would not affect any product bias.
    biases = run_alternating_updates(
        pairs, Side("product_id", bias), Side("user_id", bias), 2 * passes - 1, limits
    )
    return (
        pairs.groupBy("product_id")
        .agg(
            n_reviews.alias("total_reviews"),
            (rating_sum / n_reviews).alias("mean_rating"),
        )
        .join(biases, "product_id")
        .withColumn("adjusted_rating", F.col("value") + global_mean)
        .drop("value")
    )
