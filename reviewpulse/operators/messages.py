"""Transform queue messages: rows of ``message_id``, ``received_at`` and binary ``body``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewpulse.functions import payloads
from reviewpulse.functions.means import integer_divide
from reviewpulse.functions.names import batch_name
from reviewpulse.functions.times import period_start
from reviewpulse.operators.ranking import rank_within
from reviewpulse.schemas import COLUMN_BY_JSON_KEY, REVIEW_MESSAGE
from reviewpulse.sources.scratch import staged

BATCH_MESSAGES = 100
BATCH_SECONDS = 30


def with_verdict(messages: DataFrame) -> DataFrame:
    """Add ``verdict``: accepted if the body is valid JSON, otherwise the rejection reason."""
    return messages.withColumn("verdict", payloads.verdict(F.col("body")))


def build_verdict_log(messages: DataFrame) -> DataFrame:
    """Add ``verdict`` and ``size_bytes``, keeping ``body`` for rejected messages only."""
    is_rejected = F.col("verdict") != payloads.ACCEPTED
    return with_verdict(messages).withColumns(
        {
            "size_bytes": F.length("body").cast("long"),
            "body": F.when(is_rejected, F.col("body")),
        }
    )


def split_by_verdict(validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``with_verdict`` into accepted and rejected rows."""
    is_accepted = F.col("verdict") == payloads.ACCEPTED
    return validated_df.where(is_accepted), validated_df.where(~is_accepted)


def accepted_messages(messages: DataFrame) -> DataFrame:
    """Return the messages whose body is valid JSON, with the body decoded as ``text``."""
    accepted_df, _ = split_by_verdict(with_verdict(messages))
    return accepted_df.select(
        "message_id", "received_at", F.col("body").cast("string").alias("text")
    )


def decode_reviews(messages: DataFrame) -> DataFrame:
    """Decode one unvalidated review from each message that holds a JSON object."""
    objects_df = accepted_messages(messages).where(
        payloads.is_json_object(F.col("text"))
    )
    return objects_df.withColumn(
        "review", payloads.decode_review(F.col("text"))
    ).select(
        "message_id",
        "received_at",
        *(
            F.col(f"review.{json_key}").alias(name)
            for json_key, name in COLUMN_BY_JSON_KEY.items()
        ),
    )


def member_profile(messages: DataFrame) -> DataFrame:
    """Count messages per top-level JSON member and type, with first and last seen times."""
    members = payloads.members(payloads.parse_truncated_variant(F.col("text")))
    return (
        accepted_messages(messages)
        .select("received_at", F.explode(members).alias("member_name", "value"))
        .groupBy("member_name", payloads.json_type(F.col("value")).alias("json_type"))
        .agg(
            F.col("member_name").isin(REVIEW_MESSAGE.columns).alias("in_schema"),
            F.count("*").alias("n_messages"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def describe_lines(lines: DataFrame) -> DataFrame:
    """Return each landed ``value``'s JSON type, member count, and id and text (if strings)."""
    value = F.col("outline")
    parsed_df = lines.withColumn(
        "outline", payloads.parse_truncated_variant(F.col("value"))
    ).select(
        payloads.json_type(value).alias("json_type"),
        payloads.members(value).alias("members"),
        payloads.decode_review(F.col("value")).alias("review"),
    )

    def get_string_member(name: str):
        member = F.try_element_at("members", F.lit(name))
        return F.when(
            payloads.json_type(member) == "string", F.col("review")[name]
        ).alias(name)

    n_members = F.when(F.col("json_type") == "object", F.size("members")).alias(
        "n_members"
    )
    return parsed_df.select(
        "json_type",
        n_members,
        get_string_member("review_id"),
        get_string_member("review_text"),
    )


def assign_batches(
    messages: DataFrame, max_messages: int = BATCH_MESSAGES
) -> DataFrame:
    """Add the window start ``opened_at``, and ``rank_no`` and ``batch_no`` within that window.

    A batch is flushed when it is full or its tumbling window ends, at every multiple of
    ``BATCH_SECONDS``. A burst within one window is ranked in parallel. The input is read twice.
    """
    windowed_df = messages.withColumn(
        "opened_at", period_start("received_at", BATCH_SECONDS)
    )
    ranked_df = rank_within(windowed_df, ["opened_at"], ["received_at", "message_id"])
    return ranked_df.withColumn(
        "batch_no", integer_divide(F.col("rank_no") - 1, max_messages)
    )


def describe_batches(
    batched_df: DataFrame, max_messages: int, *extra_aggs: Column
) -> DataFrame:
    """Return one row per batch from ``assign_batches``, with its name and any ``extra_aggs``."""
    batches = batched_df.groupBy("opened_at", "batch_no").agg(
        F.min_by("message_id", "rank_no").alias("first_message_id"),
        F.max_by("message_id", "rank_no").alias("last_message_id"),
        F.count("*").alias("n_messages"),
        F.max("received_at").alias("filled_at"),
        *extra_aggs,
    )
    is_full = F.col("n_messages") == max_messages
    window_end = F.timestamp_seconds(F.unix_seconds("opened_at") + BATCH_SECONDS)
    return (
        batches.withColumn("flush_cause", F.when(is_full, "size").otherwise("timeout"))
        .withColumn(
            "flushed_at", F.when(is_full, F.col("filled_at")).otherwise(window_end)
        )
        .withColumn("batch_file", batch_name("flushed_at", "n_messages"))
        .drop("opened_at", "batch_no", "filled_at")
    )


def batch_messages(
    messages: DataFrame, max_messages: int = BATCH_MESSAGES
) -> DataFrame:
    """Group the accepted messages into named batches, returning one row per batch."""
    with staged(accepted_messages(messages).drop("text")) as accepted_df:
        return describe_batches(assign_batches(accepted_df, max_messages), max_messages)
