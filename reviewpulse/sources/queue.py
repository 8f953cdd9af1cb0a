"""Streaming queue sources with ``message_id``, ``received_at`` and binary ``body`` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewpulse.functions.payloads import encode_review
from reviewpulse.schemas import QUEUE_MESSAGE
from reviewpulse.sources.files import escape_glob

MAX_FILES_IN_FLIGHT = 1_000
MAX_MESSAGES_IN_FLIGHT = 10_000_000

_PARTITION_BITS = 16


def read_folder_messages(
    spark: SparkSession, path: str, max_files: int = MAX_FILES_IN_FLIGHT
) -> DataFrame:
    """Stream messages from Parquet files that a broker connector writes to a directory."""
    reader = spark.readStream.schema(QUEUE_MESSAGE.schema)
    return reader.options(
        maxFilesPerTrigger=max_files, recursiveFileLookup=True
    ).parquet(escape_glob(path))


def read_kafka_messages(
    spark: SparkSession,
    servers: str,
    topic: str,
    max_messages: int = MAX_MESSAGES_IN_FLIGHT,
) -> DataFrame:
    """Stream a Kafka topic from the earliest offsets. Requires Spark's Kafka connector."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": max_messages,
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, with IDs unique per topic and ordered per partition."""
    message_id = F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")
    body = F.coalesce("value", F.lit(b""))
    return records_df.select(message_id, "timestamp", body).toDF(*QUEUE_MESSAGE.columns)


def to_kafka_records(reviews_df: DataFrame) -> DataFrame:
    """Serialize reviews into the ``value`` column expected by Spark's Kafka and text sinks."""
    return reviews_df.select(encode_review().alias("value"))
