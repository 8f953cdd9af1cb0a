"""Plans for validating, decoding, encoding, batching and ingesting queue messages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reviewpulse.functions.payloads import encode_review
from reviewpulse.operators import messages
from reviewpulse.plans.workspace import Workspace
from reviewpulse.schemas import REJECTED_MESSAGES
from reviewpulse.sources.queue import MAX_FILES_IN_FLIGHT
from reviewpulse.sources.scratch import materialize
from reviewpulse.streaming.ingest import ingest
from reviewpulse.streaming.replay import replay


def split_malformed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's verdict and size, and quarantine rejected ones with their raw bytes."""
    workspace = Workspace(spark, data_dir)
    verdict_log = materialize(
        messages.build_verdict_log(workspace.spread("review_messages"))
    )
    _, rejected = messages.split_by_verdict(verdict_log)
    workspace.store.quarantine(REJECTED_MESSAGES).append(rejected)
    return verdict_log.select("message_id", "verdict", "size_bytes")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message that contains a JSON object into a typed review."""
    return messages.decode_reviews(Workspace(spark, data_dir).spread("review_messages"))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each raw review as a single-line JSON payload for republishing or export."""
    reviews = Workspace(spark, data_dir).read("raw_reviews")
    return reviews.select("review_id", "batch_file", encode_review().alias("payload"))


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types producers send, including those outside the schema."""
    return messages.member_profile(Workspace(spark, data_dir).spread("review_messages"))


def cut_message_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the message log into named batches of at most 100 messages or 30 seconds."""
    return messages.batch_messages(Workspace(spark, data_dir).read("review_messages"))


def ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the queue into JSON Lines files, across a restart, and describe each landed line."""
    workspace = Workspace(spark, data_dir)
    job = partial(
        ingest,
        checkpoint=workspace.checkpoint,
        landing=workspace.landing,
        store=workspace.store,
    )
    replay(
        workspace.read("review_messages"),
        "received_at",
        job,
        max_files=MAX_FILES_IN_FLIGHT,
    )
    return messages.describe_lines(workspace.landing.read_lines())
