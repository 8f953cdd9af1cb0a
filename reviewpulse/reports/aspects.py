"""Aspect-based sentiment analysis of product features mentioned in reviews, such as the battery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewpulse.functions.means import mean_score_from_sum, score_units
from reviewpulse.functions.sentiment import sentiment_label, sentiment_score
from reviewpulse.functions.text import tokens
from reviewpulse.operators.scoring import Scorer
from reviewpulse.schemas import NEGATIVE, POSITIVE

# The definite articles of Spanish and English.
ARTICLES = ("el", "la", "los", "las", "the")

_SENTENCE = r"[^.!?]++[.!?]*+"


def aspect_sentiment(facts: DataFrame, scorer: Scorer) -> DataFrame:
    """Aggregate sentence-level sentiment per product and aspect.

    An aspect is a word that follows a definite article and is not in the lexicon. Each sentence
    is scored independently and counted once for each distinct aspect it contains.
    """

    def is_aspect(_: Column, index: Column) -> Column:
        return (
            F.get("words", index - 1).isin(*ARTICLES) & F.get("terms", index).isNull()
        )

    sentence = F.explode(F.regexp_extract_all("review_text", F.lit(_SENTENCE), 0))
    sentences = facts.select("review_id", "product_id", sentence.alias("sentence"))
    tokenized = sentences.withColumn("words", tokens("sentence"))
    scored = scorer.with_terms(tokenized, F.col("words")).withColumns(
        {
            "aspects": F.array_distinct(F.filter("words", is_aspect)),
            "sentiment_score": sentiment_score(
                F.col("terms"), F.col("sentence"), scorer.rules
            ),
        }
    )
    label = sentiment_label(F.col("sentiment_score"))
    return (
        scored.withColumn("aspect", F.explode_outer("aspects"))
        .dropna(subset="aspect")
        .groupBy("product_id", "aspect")
        .agg(
            F.count_distinct("review_id").alias("n_reviews"),
            F.count("*").alias("n_sentences"),
            F.count_if(label == POSITIVE).alias("n_positive"),
            F.count_if(label == NEGATIVE).alias("n_negative"),
            mean_score_from_sum(F.sum(score_units()), F.count("*")).alias(
                "avg_sentiment"
            ),
        )
    )
