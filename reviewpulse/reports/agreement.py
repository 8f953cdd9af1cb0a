"""Reports on agreement between sentiment labels and customer star ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewpulse.functions.means import SCORE_SCALE, integer_divide, score_units
from reviewpulse.functions.sentiment import rating_label
from reviewpulse.functions.text import clean_text
from reviewpulse.operators.scoring import Scorer
from reviewpulse.schemas import NEGATIVE, NEUTRAL, POSITIVE


def rating_label_agreement(facts: DataFrame) -> DataFrame:
    """Cross-tabulate ratings and labels per category, with each label's share of its rating."""
    reviews_per_rating = F.sum("n_reviews").over(
        Window.partitionBy("category", "rating")
    )
    return (
        facts.groupBy("category", "rating", "sentiment_label")
        .agg(F.count("*").alias("n_reviews"))
        .withColumn("share_of_rating", F.col("n_reviews") / reviews_per_rating)
        .withColumn(
            "agrees", F.col("sentiment_label").eqNullSafe(rating_label(F.col("rating")))
        )
    )


def contradictions(scored: DataFrame) -> DataFrame:
    """Return reviews whose sentiment label and star rating have opposite polarity."""
    predicted = F.col("sentiment_label")
    expected = rating_label(F.col("rating"))
    return scored.where(
        (predicted != expected) & (predicted != NEUTRAL) & (expected != NEUTRAL)
    )


def threshold_sweep(facts: DataFrame, step_pct: int = 5) -> DataFrame:
    """Compute label counts and rating agreement for each threshold in steps of ``step_pct``.

    Facts are pre-aggregated into a small histogram, so extra thresholds add negligible cost.
    """
    score_bucket = integer_divide(score_units(), SCORE_SCALE * step_pct // 100)
    histogram = facts.groupBy(
        (score_bucket * step_pct).alias("reaches_pct"),
        rating_label(F.col("rating")).alias("starred"),
    ).agg(F.count("*").alias("n"))
    # A zero-count bucket ensures one output row per threshold even when the input is empty.
    empty_bucket = facts.sparkSession.range(1).select(F.col("id").alias("n"))
    thresholds = F.explode(F.sequence(F.lit(step_pct), F.lit(99), F.lit(step_pct)))
    bucket_pct = F.col("reaches_pct")
    threshold = F.col("threshold_pct")
    label = (
        F.when(bucket_pct >= threshold, POSITIVE)
        .when(bucket_pct <= -threshold, NEGATIVE)
        .otherwise(NEUTRAL)
    )
    label_by_metric = {
        "n_positive": POSITIVE,
        "n_neutral": NEUTRAL,
        "n_negative": NEGATIVE,
        "n_agree": F.col("starred"),
    }
    return (
        histogram.unionByName(empty_bucket, allowMissingColumns=True)
        .withColumn("threshold_pct", thresholds)
        .groupBy("threshold_pct")
        .agg(
            *(
                F.sum(F.when(label == target_label, F.col("n")).otherwise(0)).alias(
                    metric
                )
                for metric, target_label in label_by_metric.items()
            )
        )
    )


def lexicon_change_impact(
    facts: DataFrame, old_scorer: Scorer, new_scorer: Scorer
) -> DataFrame:
    """Count the label transitions and score changes a new lexicon would cause, per rating."""
    cleaned = facts.select(
        "rating", clean_text("review_text").alias("review_text_clean")
    )
    scored = new_scorer.score(
        old_scorer.score(cleaned, prefix="before"), prefix="after"
    )
    return scored.groupBy(
        "rating",
        F.col("before_label").alias("label_before"),
        F.col("after_label").alias("label_after"),
    ).agg(
        F.count("*").alias("n_reviews"),
        F.count_if(F.col("before_score") != F.col("after_score")).alias(
            "n_score_changed"
        ),
    )


def label_changes(rescored: DataFrame) -> DataFrame:
    """Return each review's score and label before and after rescoring."""
    changed = ~F.col("sentiment_label").eqNullSafe(F.col("old_label"))
    score_columns = ("old_score", "old_label", "sentiment_score", "sentiment_label")
    return rescored.select("review_id", *score_columns, changed.alias("label_changed"))
