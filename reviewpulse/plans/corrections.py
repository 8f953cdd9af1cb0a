"""Plans for post-scoring corrections: rolling back files and reprocessing quarantined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewpulse.functions.names import parse_flush_time
from reviewpulse.jobs.corrections import reprocess_quarantined_reviews, roll_back_files
from reviewpulse.jobs.summaries import update_summaries
from reviewpulse.plans.facts import REPLAY_CLOCK, score_all_landed
from reviewpulse.plans.workspace import Workspace


def withdraw_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back manually uploaded files and report whether each fact was removed or replaced."""
    workspace = Workspace(spark, data_dir)
    store = score_all_landed(workspace, workspace.scorer)
    update_summaries(store)
    manual_uploads = workspace.upload_log().where(
        parse_flush_time(F.col("batch_file")).isNull()
    )
    rolled_back = roll_back_files(store, manual_uploads).selectExpr(
        "review_id", "batch_file AS withdrawn_file", "product_id AS old_product_id"
    )
    products = store.products.read().selectExpr(
        "product_id AS old_product_id",
        "total_reviews AS product_reviews",
        "avg_sentiment AS product_avg_sentiment",
    )
    outcome = (
        F.when(F.isnull("rating"), "removed").otherwise("replaced").alias("outcome")
    )
    replacement_columns = ("batch_file", "rating", "sentiment_score", "processed_at")
    return (
        rolled_back.join(store.facts.read(), "review_id", "left")
        .join(products, "old_product_id", "left")
        .select(
            *rolled_back.columns, outcome, *replacement_columns, *products.columns[1:]
        )
    )


def readmit_quarantined_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and reprocess quarantined reviews, and report the outcome for each."""
    workspace = Workspace(spark, data_dir)
    repaired = reprocess_quarantined_reviews(
        score_all_landed(workspace, workspace.scorer), workspace.scorer, REPLAY_CLOCK
    )
    leading_columns = ("batch_file", "review_id", "outcome")
    value_columns = repaired.drop(
        *leading_columns, "event_ts", "sentiment_label", "processed_at"
    ).columns
    return repaired.select(*leading_columns, *value_columns)
