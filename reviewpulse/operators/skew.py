"""Join helpers for skewed keys and broadcast size estimation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_HASHED_ROW = 48


def broadcast_bytes(columns: Sequence[str]) -> Column:
    """Return an aggregate that estimates the size of ``columns`` as a broadcast hash table."""
    row_bytes = (
        F.octet_length(F.concat_ws("", *columns)).cast("long") + _BYTES_PER_HASHED_ROW
    )
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Check whether the estimated broadcast size of ``df`` is at most ``max_bytes``."""
    return df.agg(broadcast_bytes(df.columns)).first()[0] <= max_bytes


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per key, allowing for skewed join keys.

    Adaptive query execution broadcasts the lookup if it is small, and otherwise splits skewed
    partitions. Splitting requires both sides to be shuffled for the join itself, so the lookup
    is rebalanced first to discard any partitioning from its upstream aggregation.
    """
    return df.join(lookup.hint("rebalance"), list(keys), how)
