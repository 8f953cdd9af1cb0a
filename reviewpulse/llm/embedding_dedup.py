"""Near-duplicate detection for embeddings using a pivot permutation index.

Similar vectors rank a set of reference points (*pivots*) in nearly the same order by distance
(Amato and Savino, *Approximate Similarity Search in Metric Spaces Using Inverted Files*, 2008).
Each vector's signature is its ordered list of nearest pivots, and the vector is indexed in the
inverted lists of the first few. Two vectors in the same list are a candidate pair if their
signatures share enough pivots. Candidates are verified by cosine similarity in double precision.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.llm.batches import (
    Batches,
    matrix_to_lists,
    lists_to_matrix,
    broadcast_model,
    rebatch_by_group,
)
from reviewpulse.llm.components import connected_components, with_component
from reviewpulse.llm.ragged import RaggedArray
from reviewpulse.llm.staging import StagingArea, stage
from reviewpulse.llm.tiles import TILE_COLUMNS, hash_to_block, replicate_to_tiles
from reviewpulse.operators.skew import skew_safe_join

MIN_COSINE = 0.98
VECTORS_PER_BLOCK = 1024
# Maximum size (rows x dimensions) of the sample of distinct vectors that pivots are chosen from.
MAX_PIVOT_VALUES = 2**22
MIN_PIVOTS = 64
# Minimum pivot separation, as a multiple of the threshold angle. Closer pivots would split a
# cluster of near-duplicates.
PIVOT_SPACING = 3

_SIMILARITIES_PER_BATCH = 2**21
_INVERTED_LIST_KEY = ("scope", "pivot")
_TILE_KEY = (*_INVERTED_LIST_KEY, *TILE_COLUMNS)


@dataclass(frozen=True)
class ProbeConfig:
    """Signature length, inverted lists per vector, and minimum shared pivots per candidate pair."""

    n_described: int = 16
    n_posted: int = 5
    min_shared: int = 4


@dataclass(frozen=True)
class Pivots:
    """Index pivots, stored as one unit vector per row."""

    points: np.ndarray

    def nearest(self, vectors: pa.ListArray, k: int) -> np.ndarray:
        """Return the indices of each vector's ``k`` nearest pivots, nearest first."""
        normalized = _normalize_vectors(vectors, self.points.shape[1]).astype(
            np.float32
        )
        distances = -normalized @ self.points.T
        k = min(k, len(self.points))
        top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
        order = np.lexsort((top_k, np.take_along_axis(distances, top_k, axis=1)))
        return np.take_along_axis(top_k, order, axis=1).astype(np.int32)


def group_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    probing: ProbeConfig = ProbeConfig(),
    block_vectors: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Return one row per ``vec_id`` with ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if they have the same ``label`` and ``embedding`` dimension, and their
    cosine similarity is at least ``min_cosine``. ``component_id`` is the smallest id in the
    connected component, and that vector is kept.

    Rows with a null label are never linked, nor are vectors that are null, empty, all zero, or
    contain a null or non-finite value. Rows with a null id are dropped. Duplicate ids are reduced
    to one vector, preferring a valid one. Identical vectors are indexed once. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    with StagingArea() as staging:
        vectors = staging.write(_deduplicate_by_id(embeddings))
        distinct_vectors = staging.write(_deduplicate_exact(vectors))
        with_pivots = staging.write(
            _with_nearest_pivots(distinct_vectors, min_cosine, probing)
        )
        tiles = _build_tiles(with_pivots, probing, block_vectors)
        compare = partial(_compare_tiles, min_cosine, probing)
        matches = staging.write(
            tiles.mapInArrow(compare, "original_id long, n_near long, root long")
        )
        components = connected_components(matches.select("original_id", "root"))
        neighbor_counts = matches.groupBy("original_id").agg(
            F.sum("n_near").alias("n_near")
        )
        exact_groups = distinct_vectors.drop("scope", "vector").join(
            neighbor_counts, "original_id", "left"
        )
        clustered = with_component(exact_groups, "original_id", components)
        n_links = F.zeroifnull(F.col("n_copies") - 1) + F.zeroifnull("n_near")
        component_id = F.coalesce("component_id", "vec_id")
        return stage(
            skew_safe_join(vectors, clustered, ["content"], "left").select(
                "vec_id",
                n_links.alias("n_links"),
                component_id.alias("component_id"),
                (component_id == F.col("vec_id")).alias("kept"),
            )
        )


def _deduplicate_by_id(embeddings: DataFrame) -> DataFrame:
    """Return one row per ``vec_id`` with ``content``, ``scope`` and ``vector``.

    ``scope`` is the blocking key (dimension and label), and ``content`` is a hash of the scope
    and vector. All three are null if the id has no valid row.
    """
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = (
        F.col("embedding") if is_float32 else F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.isnotnull("label") & is_finite & F.exists(vector, lambda value: value != 0)
    )
    blocking_key = F.concat_ws(":", F.array_size(vector), "label")
    content_hash = F.struct(
        *(F.xxhash64(F.lit(salt), blocking_key, vector).alias(salt) for salt in "ab")
    )
    entry = F.struct(
        content_hash.alias("content"),
        blocking_key.alias("scope"),
        vector.alias("vector"),
    )
    by_id = embeddings.dropna(subset="vec_id").groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    return by_id.agg(F.min(F.when(is_valid, entry)).alias("entry")).select(
        "vec_id", "entry.*"
    )


def _deduplicate_exact(vectors: DataFrame) -> DataFrame:
    by_content = vectors.where(F.col("content").isNotNull()).groupBy("content", "scope")
    return by_content.agg(
        F.min("vec_id").alias("original_id"),
        F.count("*").alias("n_copies"),
        F.first("vector").alias("vector"),
    )


def _choose_pivots(distinct_vectors: DataFrame, min_cosine: float) -> Pivots:
    """Sample on the order of sqrt(n) pivots, which balances indexing and comparison costs."""
    n_vectors, dim = distinct_vectors.agg(
        F.count("*"), F.max(F.array_size("vector"))
    ).first()
    dim = dim or 1
    sample_size = max(
        MIN_PIVOTS, min(4 * math.isqrt(n_vectors), MAX_PIVOT_VALUES // dim)
    )
    # Prefilter to about twice the sample size so that tasks send few rows to the global limit.
    is_sampled = F.pmod("content.a", F.lit(max(n_vectors, 1))) < 2 * sample_size
    sample = (
        distinct_vectors.where(is_sampled)
        .orderBy("content.b")
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )
    normalized = _normalize_vectors(sample["vector"].combine_chunks(), dim).astype(
        np.float32
    )
    max_cosine = math.cos(min(PIVOT_SPACING * math.acos(min_cosine), math.pi / 3))
    pivots = normalized[:0]
    for chunk in np.array_split(normalized, len(normalized) // MIN_PIVOTS + 1):
        chunk = chunk[~(chunk @ pivots.T > max_cosine).any(axis=1)]
        pivots = np.vstack(
            [pivots, chunk[~np.tril(chunk @ chunk.T > max_cosine, -1).any(axis=1)]]
        )
    return Pivots(pivots)


def _with_nearest_pivots(
    distinct_vectors: DataFrame, min_cosine: float, probing: ProbeConfig
) -> DataFrame:
    get_pivots = broadcast_model(_choose_pivots(distinct_vectors, min_cosine))

    def find_nearest_pivots(vectors: pa.Array) -> pa.Array:
        pivots = get_pivots()
        chunk_size = max(1, _SIMILARITIES_PER_BATCH // max(pivots.points.shape))
        chunks = (
            vectors.slice(start, chunk_size)
            for start in range(0, len(vectors), chunk_size)
        )
        return matrix_to_lists(
            np.vstack([pivots.nearest(chunk, probing.n_described) for chunk in chunks])
        )

    nearest = F.arrow_udf(find_nearest_pivots, "array<int>")("vector")
    return distinct_vectors.drop("content").withColumn("nearest", nearest)


def _build_tiles(
    with_pivots: DataFrame, probing: ProbeConfig, block_vectors: int
) -> DataFrame:
    """Assign ids to tiles, deferring the join with their vectors until the final shuffle."""
    pivot = F.explode(F.slice("nearest", 1, probing.n_posted)).alias("pivot")
    postings = with_pivots.select("original_id", "scope", pivot)
    list_sizes = postings.groupBy(*_INVERTED_LIST_KEY).count().where("count > 1")
    n_blocks = F.ceil(F.col("count") / block_vectors)
    members = skew_safe_join(postings, list_sizes, _INVERTED_LIST_KEY)
    tiles = replicate_to_tiles(
        members, hash_to_block(["original_id"], n_blocks), n_blocks
    )
    tile_vectors = tiles.join(with_pivots.drop("scope"), "original_id")
    return tile_vectors.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "original_id"
    )


def _compare_tiles(
    min_cosine: float, probing: ProbeConfig, batches: Batches
) -> Batches:
    """Yield each matched vector's neighbor count and smallest connected id within each tile."""
    for batch, offsets in rebatch_by_group(batches, _TILE_KEY):
        ids = batch["original_id"].to_numpy()
        n_copies = batch["n_copies"].to_numpy()
        n_neighbors = np.zeros_like(ids)
        roots = ids.copy()
        for start, stop in pairwise(offsets):
            src, dst = _find_tile_edges(batch[start:stop], min_cosine, probing)
            np.add.at(n_neighbors[start:stop], src, n_copies[start:stop][dst])
            np.add.at(n_neighbors[start:stop], dst, n_copies[start:stop][src])
            roots[start:stop] = ids[start:stop][
                _label_components(stop - start, src, dst)
            ]
        result = pa.record_batch(
            {"original_id": ids, "n_near": n_neighbors, "root": roots}
        )
        yield result.filter(n_neighbors > 0)


def _find_tile_edges(
    tile: pa.RecordBatch, min_cosine: float, probing: ProbeConfig
) -> tuple[np.ndarray, ...]:
    """Return the row indices of the matching pairs in a tile.

    A pair that appears in several inverted lists is emitted only for the lowest pivot index.
    """
    pivot, left_block, right_block = (
        tile[name][0].as_py() for name in ("pivot", *TILE_COLUMNS)
    )
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block)
        for block in (left_block, right_block)
    )
    nearest = lists_to_matrix(tile["nearest"])
    pivots, columns = np.unique(nearest, return_inverse=True)
    signature_mask, posting_mask = np.zeros((2, len(nearest), len(pivots)), np.float32)
    np.put_along_axis(signature_mask, columns, 1, axis=1)
    np.put_along_axis(posting_mask, columns[:, : probing.n_posted], 1, axis=1)
    earlier_postings = posting_mask[:, pivots < pivot]
    is_candidate = signature_mask[left] @ signature_mask[right].T >= min(
        probing.min_shared, nearest.shape[1]
    )
    is_candidate &= earlier_postings[left] @ earlier_postings[right].T == 0
    if left_block == right_block:
        is_candidate = np.triu(is_candidate, 1)
    left_mask = is_candidate.any(axis=1)
    right_mask = is_candidate.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    dim = len(tile["vector"][0])
    cosines = (
        _normalize_vectors(tile["vector"].take(left), dim)
        @ _normalize_vectors(tile["vector"].take(right), dim).T
    )
    left_idx, right_idx = np.nonzero(
        is_candidate[left_mask][:, right_mask] & (cosines >= min_cosine)
    )
    return left[left_idx], right[right_idx]


def _label_components(n_rows: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    labels = np.arange(n_rows)
    while np.any(labels[src] != labels[dst]):
        np.minimum.at(labels, dst, labels[src])
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    return labels


def _normalize_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Zero-pad vectors to ``dim`` and L2-normalize them without overflow. They must be non-zero."""
    ragged = RaggedArray.of_arrow(vectors)
    matrix = np.zeros((len(vectors), dim))
    matrix[ragged.owners(), ragged.places()] = ragged.values
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
