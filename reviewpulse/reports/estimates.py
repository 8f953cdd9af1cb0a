"""Approximate metrics from sketches, whose memory use does not grow with the review count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.functions.sentiment import NEUTRAL_RATING
from reviewpulse.functions.terms import bind_once
from reviewpulse.functions.text import tokens, word_pairs
from reviewpulse.functions.times import utc_date

# 2^15 registers: a standard error of about 0.6%, and nearly exact for a few thousand users.
_HLL_BITS = 15

# Pre-merge phrase sketches in this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def daily_user_sketches(facts: DataFrame) -> DataFrame:
    """Count reviews and build a HyperLogLog sketch of users per product and processing date."""
    # Hash the id first, because the sketch would skip an empty string.
    user_hash = F.when(F.isnotnull("user_id"), F.xxhash64("user_id"))
    return facts.groupBy("product_id", utc_date("processed_at").alias("run_date")).agg(
        F.count("*").alias("n_reviews"),
        F.hll_sketch_agg(user_hash, _HLL_BITS).alias("users"),
    )


def merge_user_sketches(sketches: DataFrame, more_sketches: DataFrame) -> DataFrame:
    """Merge the ``daily_user_sketches`` of two disjoint sets of facts."""
    return (
        sketches.unionByName(more_sketches)
        .groupBy("product_id", "run_date")
        .agg(
            F.sum("n_reviews").alias("n_reviews"),
            F.hll_union_agg("users").alias("users"),
        )
    )


def distinct_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per product from any subset of ``daily_user_sketches`` rows."""
    return sketches.groupBy("product_id").agg(
        F.sum("n_reviews").alias("total_reviews"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
    )


def score_quantiles(facts: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute the min, max and approximate score quantiles per category, without interpolation."""
    score = F.col("sentiment_score")
    quantiles = F.percentile_approx(score, [0.1, 0.5, 0.9], math.ceil(1 / rank_error))
    return (
        facts.where(score.isNotNull())
        .groupBy("category")
        .agg(
            F.count("*").alias("n_scored"),
            F.min(score).alias("min_score"),
            *(quantiles[i].alias(name) for i, name in enumerate(["p10", "p50", "p90"])),
            F.max(score).alias("max_score"),
        )
    )


def complaint_phrases(facts: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find frequent bigrams in one- and two-star reviews.

    The frequent-items sketch has an error of at most ``min_support / 4`` of the total bigram
    count. Every bigram that meets ``min_support`` is returned, and none below half of it.
    """
    max_error = min_support / 4
    # The sketch's count error is at most 3.5 / sketch_size of the total.
    sketch_size = math.ceil(3.5 / max_error)
    phrases = facts.where(F.col("rating") < NEUTRAL_RATING).select(
        F.explode(bind_once(tokens("review_text"), word_pairs)).alias("phrase"),
        (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
    )
    merged = (
        phrases.groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(phrase, {sketch_size}) AS sketch"),
            F.count("*").alias("n"),
        )
        # Group by a constant, because combining sketches fails in Spark on empty input.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
            F.sum("n").alias("n_total"),
        )
    )
    # At most this many phrases can reach half of min_support.
    max_phrases = math.ceil(2 / min_support)
    return (
        merged.select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_phrases})")), "n_total"
        )
        .toDF("phrase", "approx_count", "n_total")
        .where(F.col("approx_count") >= F.col("n_total") * (min_support - max_error))
    )
