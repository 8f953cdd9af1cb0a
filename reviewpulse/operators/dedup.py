"""Deterministic deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by`` ascending with nulls last.

    The remaining columns break ties, so a retried task picks the same row. Using an aggregate
    instead of a window allows partial aggregation before the shuffle, so a skewed key costs
    no more than any other. ``extra_aggs`` are computed over all rows of each key and appended
    as additional columns.
    """
    sort_fields = [
        field for name in order_by for field in (F.expr(f"isnull(`{name}`)"), name)
    ]
    remaining_cols = [name for name in df.columns if name not in {*keys, *order_by}]
    grouped_df = df.groupBy(*keys).agg(
        F.min(F.struct(*sort_fields, *remaining_cols)).alias("first"), *extra_aggs
    )
    columns = [name if name in keys else f"first.`{name}`" for name in df.columns]
    return grouped_df.select(*columns, *grouped_df.columns[len(keys) + 1 :])
