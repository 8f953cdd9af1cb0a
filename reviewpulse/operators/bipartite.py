"""Iterative computation on a bipartite graph, such as products and users.

Edges are partitioned once and never reshuffled; each step moves only one value per node. If one
side is small enough to broadcast, a single copy of the edges serves both directions; otherwise
each direction gets its own. A *hub* is a node with more edges than an average partition. To avoid
skew, its edges are salted across all partitions and its value is replicated to each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reviewpulse.operators.skew import MAX_BROADCAST_BYTES, broadcast_bytes
from reviewpulse.session import shuffle_partitions
from reviewpulse.sources.scratch import materialize

# Checkpoint interval, which bounds plan size and the cost of losing an executor.
STEPS_PER_SAVE = 6


@dataclass(frozen=True)
class Side:
    """One side of the graph: its node column and the aggregate that updates a node's value.

    The aggregate runs over a node's edges, each with the neighbor's ``value``, which may be null.
    """

    node: str
    update: Column


@dataclass(frozen=True)
class JoinThresholds:
    """The size limit for broadcasting a side, and the minimum degree for salting a node."""

    max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    min_hub_edges: int = 100_000


def run_alternating_updates(
    edges: DataFrame,
    first: Side,
    second: Side,
    steps: int,
    thresholds: JoinThresholds = JoinThresholds(),
) -> DataFrame:
    """Alternately update ``first`` and ``second``, returning the values from the last step.

    A node has no value before its first update, and a null node never has one. ``edges`` is
    read several times, so it should be materialized.
    """
    sides = (first, second)
    spark, n_edges = edges.sparkSession, edges.count()
    # AQE cannot coalesce a fixed partitioning, so cap the count to avoid tiny partitions.
    max_partitions = max(
        spark.sparkContext.defaultParallelism, n_edges // thresholds.min_hub_edges
    )
    n_partitions = min(shuffle_partitions(spark), max_partitions)
    hub_threshold = max(n_edges // n_partitions, thresholds.min_hub_edges)
    smaller, larger = sorted(
        (_profile_nodes(edges, side.node, hub_threshold) for side in sides),
        key=lambda profile: profile.n_bytes,
    )
    merge_join_sides = (
        [larger]
        if smaller.n_bytes <= thresholds.max_broadcast_bytes
        else [larger, smaller]
    )
    layouts = {
        profile.node: _PartitionedEdges(edges, profile.node, profile.hubs, n_partitions)
        for profile in merge_join_sides
    }
    try:
        edges_with_values = layouts[larger.node].edges.withColumn(
            "value", F.lit(None).cast("double")
        )
        for step in range(steps):
            side = sides[step % 2]
            values = edges_with_values.groupBy(side.node).agg(
                side.update.alias("value")
            )
            steps_left = steps - 1 - step
            if steps_left == 0 or (step > 0 and steps_left % STEPS_PER_SAVE == 0):
                values = materialize(values)
            if side.node in layouts:
                edges_with_values = layouts[side.node].with_values(values)
            else:
                edges_with_values = layouts[larger.node].edges.join(
                    F.broadcast(values), side.node, "left"
                )
        return values
    finally:
        for layout in layouts.values():
            layout.edges.unpersist()


def _profile_nodes(edges: DataFrame, node_col: str, hub_threshold: int) -> Row:
    """Return one side's broadcast size and hubs. There are always fewer hubs than partitions."""
    hub = F.when(F.col("count") > hub_threshold, F.struct(node_col))
    return (
        edges.groupBy(node_col)
        .count()
        .agg(
            F.lit(node_col).alias("node"),
            broadcast_bytes([node_col]).alias("n_bytes"),
            F.collect_list(hub)[node_col].alias("hubs"),
        )
        .first()
    )


class _PartitionedEdges:
    """Cached edges, partitioned and sorted for sort-merge joins on one node column."""

    def __init__(
        self, edges: DataFrame, node_col: str, hubs: list, n_partitions: int
    ) -> None:
        self._keys = [node_col, "shard"] if hubs else [node_col]
        self._shards = F.when(
            F.col(node_col).isin(hubs) | F.isnull(node_col), n_partitions
        ).otherwise(1)
        if hubs:
            edges = edges.withColumn(
                "shard", F.pmod(F.hash(*edges.columns), self._shards)
            )
        partitioned_df = edges.repartition(n_partitions, *self._keys)
        self.edges = partitioned_df.sortWithinPartitions(*self._keys).persist()

    def with_values(self, values: DataFrame) -> DataFrame:
        if "shard" in self._keys:
            values = values.withColumn(
                "shard", F.explode(F.sequence(F.lit(0), self._shards - 1))
            )
        return self.edges.join(values.hint("merge"), self._keys, "left")
