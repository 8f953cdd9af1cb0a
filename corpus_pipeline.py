"""From raw documents to packed training sequences: filter, deduplicate, tokenize and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the directory of Parquet tables; classifiers are trained on its labelled documents.

All stages but the last return rows of ``docs`` unchanged, including any extra columns. Null
text is treated as empty, the third stage deduplicates rows that share an id, rows with a null
id are never treated as duplicates, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewpulse.llm.near_dedup import drop_near_duplicates
from reviewpulse.llm.packing import pack_pieces
from reviewpulse.llm.quality import drop_low_quality, fit_quality_model
from reviewpulse.llm.queries import (
    SEQUENCE_TOKENS,
    read_documents,
    tokenize_and_chunk,
    training_sample,
    with_ids_crc32,
)
from reviewpulse.llm.staging import StagingArea
from reviewpulse.llm.toxicity import drop_toxic, fit_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    return drop_toxic(docs, fit_toxicity(training_sample(spark, sf_dir, "toxic")))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(
        docs, fit_quality_model(training_sample(spark, sf_dir, "quality"))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its sequence position, token ids and their CRC32."""
    packed_df = with_ids_crc32(pack_pieces(tokenize_and_chunk(docs), SEQUENCE_TOKENS))
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_dedup", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result to the shared staging directory."""
    docs = read_documents(spark, sf_dir)
    staging = StagingArea()
    for _, stage_fn in STAGES:
        docs = staging.advance(stage_fn(spark, docs, sf_dir))
    return docs
