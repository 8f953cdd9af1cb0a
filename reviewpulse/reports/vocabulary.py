"""Reports comparing the vocabulary of stored reviews with the lexicon.

Per-review counts are computed directly on the token array to avoid shuffling tokens by review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.functions.means import mean_rating
from reviewpulse.functions.sentiment import token_values
from reviewpulse.functions.terms import term_counts
from reviewpulse.functions.text import tokens
from reviewpulse.operators.ranking import top_per_group
from reviewpulse.operators.scoring import Scorer


def lexicon_coverage(facts: DataFrame, scorer: Scorer) -> DataFrame:
    """Measure lexicon coverage per country. Out-of-vocabulary text scores as neutral."""
    return (
        scorer.with_terms(facts, tokens("review_text"))
        .withColumns(term_counts(F.col("terms")))
        .groupBy("country")
        .agg(
            F.count("*").alias("n_reviews"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_valence").alias("n_valence"),
            F.count_if(F.col("n_valence") == 0).alias("n_uncovered"),
        )
        .withColumn("uncovered_share", F.col("n_uncovered") / F.col("n_reviews"))
    )


def missing_terms(
    facts: DataFrame, lexicon: DataFrame, min_reviews: int = 5
) -> DataFrame:
    """Find tokens missing from the lexicon, with the mean rating of the reviews that use them."""
    # Sorting makes duplicate tokens adjacent, so each review is counted only once per token.
    tokenized = facts.select(
        "rating", F.sort_array(tokens("review_text")).alias("words")
    )
    is_duplicate = F.col("token").eqNullSafe(F.get("words", F.col("place") - 1))
    occurrences = tokenized.select(
        "*", F.posexplode_outer("words").alias("place", "token")
    ).select("token", F.when(~is_duplicate, F.col("rating")).alias("rating"))
    return (
        occurrences.groupBy("token")
        .agg(
            F.count("rating").alias("n_reviews"),
            F.count("token").alias("n_occurrences"),
            mean_rating().alias("avg_rating"),
        )
        .where(F.isnotnull("token") & (F.col("n_reviews") >= min_reviews))
        .join(lexicon, "token", "left_anti")
    )


def product_terms(facts: DataFrame, scorer: Scorer, n: int = 3) -> DataFrame:
    """Return the tokens that most raise and lower each product's sentiment, scored in context."""
    values = token_values(F.col("terms"), scorer.rules)
    scored_tokens = F.arrays_zip(F.col("words").alias("token"), values.alias("value"))
    total = F.col("total")
    totals = (
        scorer.with_terms(
            facts.withColumn("words", tokens("review_text")), F.col("words")
        )
        .select(
            "product_id",
            F.inline(F.filter(scored_tokens, lambda x: x["value"].isNotNull())),
        )
        .groupBy("product_id", "token")
        .agg(
            F.sum(F.col("value").cast("decimal(20,0)")).alias("total"),
            F.count("*").alias("n_occurrences"),
        )
        .where(total != 0)
        .withColumn("direction", F.when(total > 0, "up").otherwise("down"))
    )
    sort_order = [F.abs(total).desc(), "token"]
    top_terms = top_per_group(totals, ["product_id", "direction"], sort_order, n)
    return top_terms.select(
        "product_id",
        "direction",
        "rank_no",
        "token",
        (total.cast("double") / scorer.rules.unit).alias("total_value"),
        "n_occurrences",
    )
