"""Skew-safe ranking that avoids sending a large group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewpulse.operators.skew import skew_safe_join
from reviewpulse.session import create_local_df
from reviewpulse.sources.scratch import materialize

Order = Sequence[Column | str]


def top_rows(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows with ``rank_no`` prepended. Each task emits only its top ``n``."""
    top_df = df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    return top_df.select((F.monotonically_increasing_id() + 1).alias("rank_no"), "*")


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with ``rank_no``.

    Spark applies the limit in every task before the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), so large groups do not cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_df = df.withColumn("rank_no", rank).where(F.col("rank_no") <= n)
    return top_df.withColumn("rank_no", F.col("rank_no").cast("long"))


def sort_into_chunks(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort ``df`` into range partitions of similar size, adding ``chunk`` and ``place``.

    ``chunk`` is the partition id, which follows the sort order, and ``place`` is consecutive within
    a partition. ``order_by`` must be unique per row, so that a large group can span partitions.
    The result is materialized because Spark resamples range boundaries on every evaluation.
    """
    return materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"chunk": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )


def rank_all(df: DataFrame, order_by: Order) -> DataFrame:
    """Prepend ``rank_no``, a global row number starting at 1.

    Rows are numbered within each partition; only one summary row per partition is collected.
    """
    sorted_df = sort_into_chunks(df, order_by)
    partition_stats = (
        sorted_df.groupBy("chunk").agg(F.min("place"), F.count("*")).collect()
    )
    offsets, next_rank = [], 1
    for partition_id, first_row_id, n_rows in sorted(partition_stats):
        offsets.append((partition_id, next_rank - first_row_id))
        next_rank += n_rows
    offsets_df = create_local_df(df.sparkSession, offsets, "chunk int, shift long")
    return sorted_df.join(F.broadcast(offsets_df), "chunk").select(
        (F.col("place") + F.col("shift")).alias("rank_no"), *df.columns
    )


def rank_within(df: DataFrame, group_cols: Sequence[str], order_by: Order) -> DataFrame:
    """Like ``rank_all``, but restart at 1 per group of any size. Group keys must be non-null."""
    ranked_df = rank_all(df, [*group_cols, *order_by])
    first_ranks_df = ranked_df.groupBy(*group_cols).agg(
        F.min("rank_no").alias("first_rank")
    )
    return skew_safe_join(ranked_df, first_ranks_df, group_cols).select(
        (F.col("rank_no") - F.col("first_rank") + 1).alias("rank_no"), *df.columns
    )
