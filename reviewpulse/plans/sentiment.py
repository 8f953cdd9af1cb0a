"""Plans for sentiment scoring and for evaluating the scorer and its lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewpulse.functions.text import clean_text
from reviewpulse.jobs.lexicons import import_lexicon_upload
from reviewpulse.operators.batches import dedup_batches, build_initial_facts
from reviewpulse.operators.lexicon import merge_upload, parse_upload
from reviewpulse.operators.scoring import Scorer
from reviewpulse.plans.workspace import Workspace
from reviewpulse.reports import agreement, aspects, intake, vocabulary

_SCORE_COLUMNS = ("sentiment_score", "sentiment_label")


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned text, score and label of every raw review."""
    workspace = Workspace(spark, data_dir)
    scored = workspace.scorer.clean_and_score(workspace.spread("raw_reviews"))
    return scored.select(
        "review_id", "batch_file", "review_text_clean", *_SCORE_COLUMNS
    )


def score_full_rule_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every raw review with the dataset's lexicon, including idiom and phrase rules.

    The published model's lexicon is not included, so this does not reproduce its scores.
    """
    workspace = Workspace(spark, data_dir)
    cleaned = workspace.spread("raw_reviews").select(
        "review_id", "batch_file", clean_text("review_text").alias("review_text_clean")
    )
    return workspace.scorer.score_with_phrases(cleaned)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each long multilingual document as a single review and count its tokens."""
    workspace = Workspace(spark, data_dir)
    cleaned = workspace.spread("documents").withColumn("text", clean_text("text"))
    return workspace.scorer.score_with_counts(cleaned, "text").drop("text")


def batch_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated reviews per batch and label."""
    return intake.label_distribution(_scored_batches(Workspace(spark, data_dir)))


def batch_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sentiment and rating per batch and category."""
    return intake.category_report(_scored_batches(Workspace(spark, data_dir)))


def contradictory_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming reviews whose sentiment contradicts their rating, for manual inspection."""
    workspace = Workspace(spark, data_dir)
    columns = [
        "review_id",
        "product_id",
        "rating",
        "review_text_clean",
        *_SCORE_COLUMNS,
    ]
    return agreement.contradictions(
        build_initial_facts(workspace.spread("raw_reviews"), workspace.scorer, columns)
    )


def rating_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate stored labels and star ratings per category."""
    return agreement.rating_label_agreement(
        Workspace(spark, data_dir).read("stored_reviews")
    )


def label_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement with star ratings for label thresholds from 0.05 to 0.95."""
    return agreement.threshold_sweep(Workspace(spark, data_dir).read("stored_reviews"))


def load_lexicon_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge an uploaded file into the lexicon and return the stored result."""
    workspace = Workspace(spark, data_dir)
    import_lexicon_upload(
        workspace.store,
        workspace.read("lexicon_upload"),
        workspace.read("sentiment_lexicon"),
    )
    return workspace.store.lexicon.read().withColumn(
        "weight", F.col("weight").cast("double")
    )


def lexicon_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how merging the uploaded lexicon would change the labels of stored reviews."""
    workspace = Workspace(spark, data_dir)
    merged = merge_upload(
        workspace.read("sentiment_lexicon"),
        parse_upload(workspace.read("lexicon_upload")),
    )
    facts = workspace.spread("stored_reviews")
    return agreement.lexicon_change_impact(facts, workspace.scorer, Scorer(merged))


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lexicon coverage of stored review text per country."""
    workspace = Workspace(spark, data_dir)
    return vocabulary.lexicon_coverage(
        workspace.spread("stored_reviews"), workspace.scorer
    )


def missing_lexicon_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-vocabulary tokens that appear in at least five stored reviews."""
    workspace = Workspace(spark, data_dir)
    return vocabulary.missing_terms(
        workspace.spread("stored_reviews"), workspace.read("sentiment_lexicon")
    )


def product_sentiment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top three positive and top three negative terms by contribution."""
    workspace = Workspace(spark, data_dir)
    return vocabulary.product_terms(
        workspace.spread("stored_reviews"), workspace.scorer
    )


def product_aspect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sentiment of stored reviews per product and aspect."""
    workspace = Workspace(spark, data_dir)
    return aspects.aspect_sentiment(
        workspace.spread("stored_reviews"), workspace.scorer
    )


def _scored_batches(workspace: Workspace) -> DataFrame:
    return workspace.scorer.clean_and_score(
        dedup_batches(workspace.spread("raw_reviews"))
    )
