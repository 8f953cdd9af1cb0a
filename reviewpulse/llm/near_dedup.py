"""Near-duplicate document grouping and removal using MinHash and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.llm.banding import DOCS_PER_BLOCK, find_matches, text_key
from reviewpulse.llm.components import connected_components, with_component
from reviewpulse.llm.minhash import MinHash
from reviewpulse.llm.staging import filter_by_id, stage


def group_near_duplicates(
    docs: DataFrame, scheme: MinHash = MinHash(), block_documents: int = DOCS_PER_BLOCK
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id``, ``kept`` and ``n_rows``.

    ``component_id`` is the smallest id in a connected component of near-duplicates, and that
    document is kept. A null, empty or blank text has no shingles and never matches. Rows with a
    null id are dropped. The ``n_rows`` rows that share an id are treated as one document, using
    the text with the smallest SHA-256. Empty input returns an empty DataFrame.
    """
    matches = find_matches(docs, scheme, block_documents)
    clustered = with_component(
        matches.members, "original_id", connected_components(matches.edges)
    )
    is_kept = F.col("doc_id") == F.col("component_id")
    return clustered.select(
        "doc_id", "n_shingles", "component_id", is_kept.alias("kept"), "n_rows"
    )


def drop_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Keep one row per group from ``group_near_duplicates``, preserving all columns.

    Rows with a null id belong to no group and are always kept.
    """
    duplicate_docs = stage(
        group_near_duplicates(docs, scheme).where("NOT kept OR n_rows > 1")
    )
    unique_rows = filter_by_id(docs, duplicate_docs, "left_anti")
    repeated_ids = duplicate_docs.where("kept")
    if repeated_ids.isEmpty():
        return unique_rows
    repeated_rows = filter_by_id(docs, repeated_ids, "left_semi")
    deduplicated = repeated_rows.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), text_key("text")).alias("row")
    )
    return unique_rows.union(deduplicated.select("row.*"))
