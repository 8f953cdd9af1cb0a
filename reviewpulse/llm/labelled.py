"""Size-limited stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.llm.batches import select_id_and_text
from reviewpulse.llm.staging import StagingArea
from reviewpulse.session import create_local_df

MAX_ROWS_PER_LABEL = 4096
MAX_BYTES_PER_LABEL = 12 * 2**20


@dataclass(frozen=True)
class LabelledTexts:
    """Deterministically shuffled texts and their boolean labels (true for label 1)."""

    texts: pa.StringArray
    labels: np.ndarray


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int = MAX_ROWS_PER_LABEL,
    max_bytes: int = MAX_BYTES_PER_LABEL,
) -> LabelledTexts:
    """Collect at most ``max_rows`` texts and ``max_bytes`` of text for each of the labels 0 and 1.

    Stratifying by label keeps enough examples of the minority class. Texts are never truncated.
    Null ids and labels other than 0 and 1 are ignored. Conflicting labels for an id resolve to 1,
    and duplicate ids resolve to the shortest text.
    """
    texts = select_id_and_text(docs).withColumn("size", F.octet_length("text"))
    int_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).cast("int").alias("label")
    )
    valid_labels = (
        int_labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    matched_labels = valid_labels.join(texts, "doc_id", "left_semi")
    hash_order = (F.xxhash64("doc_id"), "doc_id")
    negatives, positives = (
        matched_labels.where(F.col("label") == value)
        .orderBy(*hash_order)
        .limit(max_rows)
        for value in (0, 1)
    )
    candidates = texts.where(F.col("size") <= max_bytes).join(
        F.broadcast(negatives.union(positives)), "doc_id"
    )
    shortest = F.min(F.struct("size", "text")).alias("shortest")
    examples = candidates.groupBy("doc_id", "label").agg(shortest)
    with StagingArea() as staging:
        sample = staging.write(examples.select("doc_id", "label", "shortest.*"))
        selected_ids = _limit_by_bytes(
            sample.select(*hash_order, "label", "size"), max_bytes
        )
        selected = sample.join(F.broadcast(selected_ids), "doc_id").withColumn(
            "draw", F.hash("doc_id")
        )
        table = selected.toArrow().sort_by(
            [("draw", "ascending"), ("doc_id", "ascending")]
        )
    return LabelledTexts(table["text"].combine_chunks(), table["label"].to_numpy() == 1)


def _limit_by_bytes(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Select ids in hash order while each label's cumulative size is within ``max_bytes``."""
    bytes_by_label, selected_ids = Counter(), []
    for _, doc_id, label, size in sorted(sample.collect()):
        bytes_by_label[label] += size
        if bytes_by_label[label] <= max_bytes:
            selected_ids.append((doc_id,))
    return create_local_df(sample.sparkSession, selected_ids, "doc_id long")
