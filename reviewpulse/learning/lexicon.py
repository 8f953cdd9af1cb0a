"""Learn lexicon weights from star ratings, or propagate them from known words."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.functions.terms import WEIGHT_SCALE, array_sum, valence_weights
from reviewpulse.functions.text import tokens
from reviewpulse.operators.bipartite import (
    JoinThresholds,
    Side,
    run_alternating_updates,
)
from reviewpulse.operators.scoring import Scorer
from reviewpulse.schemas import MAX_WEIGHT, VALENCE
from reviewpulse.sources.scratch import materialize

# The largest step size at which updates to co-occurring words cannot diverge.
_STEP_SIZE = 2


def learn_weights(
    training: DataFrame, min_reviews: int = 5, passes: int = 3, shrinkage: int = 5
) -> DataFrame:
    """Fit a valence lexicon so that a review's mean word weight tracks its rating.

    The first pass weights each word by the mean-centred ratings of its reviews. Later passes
    update the weights from the residuals, which downweights words that only co-occur with
    sentiment words. ``shrinkage`` is a pseudo-count of reviews with zero residual, which keeps
    the weights of rare words near 0.
    """
    lift = F.col("rating") - (training.agg(F.avg("rating")).first()[0] or 0.0)
    reviews = _with_distinct_words(training).select("words", lift.alias("lift"))

    def compute_updates(residuals: DataFrame) -> DataFrame:
        step = _STEP_SIZE * F.sum("error") / (F.count("*") + shrinkage)
        return (
            residuals.select("error", F.explode_outer("words").alias("token"))
            .groupBy("token")
            .agg(F.count("token").alias("n_reviews"), step.alias("weight"))
            .where(F.col("n_reviews") >= min_reviews)
        )

    lexicon = _aggregate_to_lexicon(
        compute_updates(reviews.withColumnRenamed("lift", "error"))
    )
    for _ in range(passes - 1):
        current = materialize(lexicon)
        predicted = _with_mean_weight(reviews, current)
        residuals = predicted.withColumn("error", F.col("lift") - F.col("mean_weight"))
        lexicon = _aggregate_to_lexicon(
            current.drop("kind").unionByName(compute_updates(residuals))
        )
    return lexicon


def rating_correlation(reviews: DataFrame, lexicon: DataFrame) -> float | None:
    """Return the Pearson correlation of ratings with the mean weight of a review's distinct words.

    Returns None if either has zero variance.
    """
    covariance, variance_product = (
        _with_mean_weight(_with_distinct_words(reviews), lexicon)
        .agg(
            F.covar_pop("rating", "mean_weight"),
            F.var_pop("rating") * F.var_pop("mean_weight"),
        )
        .first()
    )
    return covariance / math.sqrt(variance_product) if variance_product else None


def propagate_weights(
    facts: DataFrame,
    scorer: Scorer,
    passes: int = 5,
    limits: JoinThresholds = JoinThresholds(),
) -> DataFrame:
    """Suggest weights for unknown words by label propagation from co-occurring known words.

    Each pass sets a review to the mean value of its valence and unknown words, then sets an
    unknown word to the mean value of its reviews. Valence weights are fixed, so a review reduces
    to a constant term and a coefficient for its unknown words. Both are linear, so all reviews
    with the same unknown words can be aggregated into one node.
    """
    unknown = F.filter("words", lambda _, index: F.get("terms", index).isNull())
    reviews = scorer.with_terms(_with_distinct_words(facts), F.col("words")).select(
        valence_weights(F.col("terms")).alias("weights"),
        F.sort_array(unknown).alias("unknown"),
    )
    share = F.try_divide(F.lit(1), F.size("weights") + F.size("unknown"))
    groups = reviews.groupBy(F.array_join("unknown", " ").alias("unknown")).agg(
        F.count("*").alias("n"),
        F.sum(array_sum(F.col("weights")) / WEIGHT_SCALE * share).alias("fixed"),
        F.sum(share).alias("share"),
    )
    edges = materialize(
        groups.withColumn("group_no", F.monotonically_increasing_id())
        .withColumn("token", F.explode(tokens("unknown")))
        .drop("unknown")
    )
    group_total = F.max("fixed") + F.max("share") * F.coalesce(
        F.sum("value"), F.lit(0.0)
    )
    word_mean = F.sum("value") / F.sum("n")
    values = run_alternating_updates(
        edges,
        Side("group_no", group_total),
        Side("token", word_mean),
        2 * passes,
        limits,
    )
    counts = edges.groupBy("token").agg(F.sum("n").alias("n_reviews"))
    return counts.join(values, "token").withColumnRenamed("value", "suggested_weight")


def _with_distinct_words(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("words", F.array_distinct(tokens("review_text")))


def _with_mean_weight(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add the mean weight of the ``words`` found in the lexicon, or 0 if none are found."""
    with_terms = Scorer(lexicon).with_terms(reviews, F.col("words"))
    mean = F.try_divide(array_sum(F.col("weights")), F.size("weights")) / WEIGHT_SCALE
    return with_terms.withColumn("weights", valence_weights(F.col("terms"))).select(
        *reviews.columns, F.coalesce(mean, F.lit(0.0)).alias("mean_weight")
    )


def _aggregate_to_lexicon(partial_weights: DataFrame) -> DataFrame:
    weight = F.greatest(F.least(F.sum("weight"), F.lit(MAX_WEIGHT)), F.lit(-MAX_WEIGHT))
    return partial_weights.groupBy("token").agg(
        F.lit(VALENCE).alias("kind"),
        F.max("n_reviews").alias("n_reviews"),
        F.round(weight, 3).alias("weight"),
    )
