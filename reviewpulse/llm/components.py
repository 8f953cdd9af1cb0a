"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., *Connected Components in MapReduce and Beyond* (SoCC 2014). Each node's
minimum neighbour is aggregated and joined back to the edges, so no task ever holds the full
neighbourhood of a high-degree node. Neither step increases the edge count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.llm.staging import StagingArea
from reviewpulse.operators.skew import skew_safe_join


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component_id`` (its smallest reachable id) for a two-column edge list.

    The smallest node of a component has no row. Self-loops, duplicate edges and edges with a
    null endpoint are ignored.
    """
    endpoints = links.toDF("one", "other")
    oriented = endpoints.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    stages = StagingArea()
    edges = stages.advance(oriented.where("high > low").distinct())
    while not _is_star_forest(edges):
        edges = stages.advance(_small_star(_large_star(edges)))
    return edges.toDF("node", "component_id")


def with_component(rows: DataFrame, key: str, components: DataFrame) -> DataFrame:
    """Add the ``component_id`` of the node in column ``key``."""
    joined = skew_safe_join(rows, components.toDF(key, "component_id"), [key], "left")
    return joined.withColumn("component_id", F.coalesce("component_id", key))


def _min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_safe_join(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_safe_join(edges, _min_neighbours(edges, "high"), ["high"])
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check if every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return nodes.where("is_high = 1 AND n > 1").isEmpty()
