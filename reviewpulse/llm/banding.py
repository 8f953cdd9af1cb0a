"""Near-duplicate detection with MinHash LSH: join on bands, filter by signature, verify Jaccard.

Exact duplicates are first reduced to one *original*. Originals that share a band form a bucket,
which is searched in two passes so that a large cluster of near-duplicates takes linear work:

1. Split each bucket into blocks, replicate its first document to every block, and compare pairs
   within each block. This fully resolves single-block buckets and connects large clusters.
2. In multi-block buckets, compare documents outside the largest component with all bucket
   members, tile by tile. If there are hot buckets, e.g. from a passage quoted by millions of
   documents, first prune the documents that provably have no further match.

Bucket sizes are not capped. Pairs already known to be connected are skipped, so a tile returns
fewer links than it has rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewpulse.llm.batches import (
    Batches,
    byte_spans,
    select_id_and_text,
    matrix_to_lists,
    map_texts,
    lists_to_matrix,
    split_batches,
    rebatch_by_group,
    sanitize_text,
)
from reviewpulse.llm.components import connected_components, with_component
from reviewpulse.llm.minhash import MinHash, intersection_and_union_sizes
from reviewpulse.llm.ragged import RaggedArray, sizes_to_offsets
from reviewpulse.llm.staging import StagingArea, filter_by_id, stage
from reviewpulse.llm.tiles import TILE_COLUMNS, hash_to_block, replicate_to_tiles
from reviewpulse.operators.skew import skew_safe_join

DOCS_PER_BLOCK = 256
# Shingles per block slot; a long document occupies multiple slots.
_SHINGLES_PER_PLACE = 4096
# Above this many blocks per bucket, pruning by shingle counts costs less than the tiles it avoids.
_HOT_BUCKET_BLOCKS = 32

_TEXT_JOIN_KEYS = ["doc_id", "text_key"]
_BUCKET_KEY = ("band", "band_key")
_TILE_KEY = (*_BUCKET_KEY, *TILE_COLUMNS)


@dataclass(frozen=True)
class Matches:
    """Exact-duplicate groups and the near-duplicate links between them.

    ``members`` has a row per id: ``doc_id``, ``n_rows``, ``n_shingles`` and ``original_id``, the
    smallest id with the same text (its own if it has no words). ``links`` holds enough verified
    pairs of originals (``doc_id``, ``match_id``, ``jaccard``) to connect all near-duplicates.
    ``edges`` connects the same originals, by shorter paths where those are already known.
    """

    members: DataFrame
    links: DataFrame
    edges: DataFrame


def text_key(text: Column | str) -> Column:
    return F.unhex(F.sha2(sanitize_text(text), 256))


def find_matches(
    docs: DataFrame, scheme: MinHash, block_documents: int = DOCS_PER_BLOCK
) -> Matches:
    """Find exact duplicates and near-duplicates across all documents.

    Rows with a null id are dropped. Rows that share an id are treated as one document, using
    the text with the smallest SHA-256.
    """
    texts = (
        select_id_and_text(docs)
        .dropna(subset="doc_id")
        .withColumn("text_key", text_key("text"))
    )
    with StagingArea() as stages:
        sketches = stages.write(_compute_sketches(texts, scheme))
        originals = stages.write(_deduplicate_exact(sketches))
        buckets = stages.write(_find_candidate_buckets(originals, block_documents))
        find_links = partial(_find_verified_edges, texts, originals, scheme)
        links = find_links(_assign_blocks(buckets))
        edges = links.drop("jaccard")
        max_blocks = buckets.agg(F.max("n_blocks")).first()[0] or 0
        if max_blocks > 1:
            components = connected_components(edges)
            crowded = with_component(
                buckets.where("n_blocks > 1"), "doc_id", components
            )
            if max_blocks > _HOT_BUCKET_BLOCKS:
                crowded = _prune_unmatchable(crowded, texts, originals, scheme, stages)
            new_links = find_links(_open_tiles(crowded, block_documents))
            links, edges = links.union(new_links), components.union(
                new_links.drop("jaccard")
            )
        return Matches(stage(_map_to_originals(sketches, originals)), links, edges)


def _compute_sketches(texts: DataFrame, scheme: MinHash) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            shingles = scheme.shingle_sets(batch["text"])
            bands = matrix_to_lists(scheme.signatures(shingles).view("<i8"))
            keys = batch.select(["doc_id", "text_key"])
            yield keys.append_column("n_shingles", shingles.sizes).append_column(
                "bands", bands
            )

    schema = "doc_id long, text_key binary, n_shingles long, bands array<long>"
    chosen = F.min(F.struct("text_key", "n_shingles", "bands")).alias("chosen")
    per_id = texts.mapInArrow(sketch_batches, schema).groupBy("doc_id")
    return per_id.agg(chosen, F.count("*").alias("n_rows")).select(
        "doc_id", "n_rows", "chosen.*"
    )


def _deduplicate_exact(sketches: DataFrame) -> DataFrame:
    first = F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first")
    per_text = sketches.where("n_shingles > 0").groupBy("text_key")
    return per_text.agg(first).select("text_key", "first.*")


def _map_to_originals(sketches: DataFrame, originals: DataFrame) -> DataFrame:
    ids = originals.select("text_key", F.col("doc_id").alias("original_id"))
    return skew_safe_join(sketches, ids, ["text_key"], "left").select(
        "doc_id",
        "n_rows",
        "n_shingles",
        F.coalesce("original_id", "doc_id").alias("original_id"),
    )


def _find_candidate_buckets(originals: DataFrame, block_documents: int) -> DataFrame:
    """Return the members of every LSH bucket that contains more than one document."""
    n_slots = F.ceil(F.col("n_shingles") / _SHINGLES_PER_PLACE)
    postings = originals.select(
        "doc_id",
        F.least(n_slots, F.lit(block_documents)).alias("places"),
        F.posexplode("bands").alias(*_BUCKET_KEY),
    )
    buckets = postings.groupBy(*_BUCKET_KEY).agg(
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("n_members"),
        F.ceil(F.sum("places") / block_documents).alias("n_blocks"),
    )
    return skew_safe_join(
        postings, buckets.where("n_members > 1").drop("n_members"), _BUCKET_KEY
    )


def _assign_blocks(buckets: DataFrame) -> DataFrame:
    all_blocks = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    hashed_block = F.array(hash_to_block(["doc_id", "band"], "n_blocks"))
    blocks = F.when(F.col("doc_id") == F.col("first_id"), all_blocks).otherwise(
        hashed_block
    )
    return buckets.withColumn("block", F.explode(blocks)).withColumns(
        {"component_id": F.col("doc_id"), **dict.fromkeys(TILE_COLUMNS, F.col("block"))}
    )


def _prune_unmatchable(
    crowded: DataFrame,
    texts: DataFrame,
    originals: DataFrame,
    scheme: MinHash,
    stages: StagingArea,
) -> DataFrame:
    """Keep only members that share enough shingles with other components to possibly match."""

    def hash_shingles(text_slice: pa.Array) -> pa.Array:
        shingles = scheme.shingle_sets(text_slice)
        return shingles.holding(shingles.values.view(np.int64)).to_arrow()

    members = crowded.select("doc_id", "component_id").distinct()
    member_metadata = stages.write(members.join(originals.drop("bands"), "doc_id"))
    postings = _join_texts(member_metadata, texts).withColumn(
        "shingle", F.explode(map_texts("text", hash_shingles, "array<long>"))
    )
    is_shared = (F.min("component_id") < F.max("component_id")).alias("in_several")
    shared = postings.groupBy("shingle").agg(is_shared).where("in_several")
    per_doc = skew_safe_join(postings, shared, ["shingle"], "left_semi").groupBy(
        "doc_id", "n_shingles"
    )
    matchable = per_doc.count().where(
        100 * F.col("count") >= scheme.percent * F.col("n_shingles")
    )
    return stages.write(crowded.join(matchable, "doc_id", "left_semi"))


def _open_tiles(crowded: DataFrame, block_documents: int) -> DataFrame:
    """Build tiles covering all pairs in a bucket except those within its largest component."""
    sizes = crowded.groupBy(*_BUCKET_KEY, "component_id").agg(
        F.sum("places").alias("size")
    )
    buckets = sizes.groupBy(*_BUCKET_KEY).agg(
        F.max(F.struct("size", "component_id"))["component_id"].alias("largest"),
        F.ceil(F.max("size") / block_documents).alias("n_inside"),
        F.ceil((F.sum("size") - F.max("size")) / block_documents).alias("n_outside"),
    )
    is_inside = F.col("component_id") == F.col("largest")
    n_outside = F.col("n_outside")
    inside_block = n_outside + hash_to_block(["doc_id"], "n_inside")
    return replicate_to_tiles(
        skew_safe_join(crowded, buckets.where(n_outside > 0), _BUCKET_KEY),
        block=F.when(is_inside, inside_block).otherwise(
            hash_to_block(["doc_id"], n_outside)
        ),
        n_partners=F.when(is_inside, n_outside).otherwise(
            n_outside + F.col("n_inside")
        ),
    )


def _find_verified_edges(
    texts: DataFrame, originals: DataFrame, scheme: MinHash, tiles: DataFrame
) -> DataFrame:
    """Return verified pairs per tile, joining text only to rows that pass the signature filter."""
    signatures = tiles.select(*_TILE_KEY, "block", "doc_id", "component_id").join(
        originals, "doc_id"
    )
    with StagingArea() as stages:
        candidates = _partition_by_tile(signatures).mapInArrow(
            partial(_filter_candidates, scheme), signatures.schema
        )
        with_text = _partition_by_tile(_join_texts(stages.write(candidates), texts))
        schema = "doc_id long, match_id long, jaccard double"
        return stage(with_text.mapInArrow(partial(_verify_candidates, scheme), schema))


def _join_texts(rows: DataFrame, texts: DataFrame) -> DataFrame:
    matching_texts = filter_by_id(texts, rows.select("doc_id").distinct(), "left_semi")
    return skew_safe_join(
        rows, matching_texts.dropDuplicates(_TEXT_JOIN_KEYS), _TEXT_JOIN_KEYS
    )


def _partition_by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY, "doc_id")


def _iter_candidate_pairs(
    scheme: MinHash, rows: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield index pairs of same-tile rows with similar signatures, one array per row distance.

    A pair that shares several bands is emitted only in the bucket of its first shared band.
    """
    band, block, low, high, component, size = (
        rows[name].to_numpy()
        for name in ("band", "block", *TILE_COLUMNS, "component_id", "n_shingles")
    )
    bands = lists_to_matrix(rows["bands"])
    min_agreement = scheme.least_agreement()
    minhashes = bands.view(np.uint16)
    is_diagonal = low == high
    tile_ends = np.repeat(offsets[1:], np.diff(offsets))
    active = np.arange(rows.num_rows)
    for distance in range(1, np.diff(offsets).max()):
        active = active[active + distance < tile_ends[active]]
        left, right = active, active + distance
        smaller = np.minimum(size[left], size[right])
        larger = np.maximum(size[left], size[right])
        left = left[
            (component[left] != component[right])
            & (is_diagonal[left] | (block[left] != block[right]))
            & (100 * smaller >= scheme.percent * larger)
        ]
        left = left[
            (bands[left] == bands[left + distance]).argmax(axis=1) == band[left]
        ]
        left = left[
            (minhashes[left] == minhashes[left + distance]).sum(axis=1) >= min_agreement
        ]
        yield np.column_stack([left, left + distance]).astype(np.int32)


def _filter_candidates(scheme: MinHash, batches: Batches) -> Batches:
    for rows, offsets in rebatch_by_group(batches, _TILE_KEY):
        is_candidate = np.zeros(rows.num_rows, bool)
        for pairs in _iter_candidate_pairs(scheme, rows, offsets):
            is_candidate[pairs] = True
        yield rows.filter(is_candidate)


def _verify_candidates(scheme: MinHash, batches: Batches) -> Batches:
    for rows, offsets in rebatch_by_group(split_batches(batches), _TILE_KEY):
        if links := list(_iter_spanning_edges(scheme, rows, offsets)):
            left_rows, right_rows, jaccard = map(np.array, zip(*links))
            ids = rows["doc_id"].to_numpy()
            yield pa.record_batch(
                {
                    "doc_id": ids[right_rows],
                    "match_id": ids[left_rows],
                    "jaccard": jaccard,
                }
            )


def _iter_spanning_edges(
    scheme: MinHash, rows: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[int, int, float]]:
    """Verify candidate pairs by exact Jaccard, skipping those already connected in the tile."""
    texts = rows["text"]
    component = rows["component_id"].to_numpy().copy()
    shingles = RaggedArray.stack(
        [scheme.shingle_sets(texts[span]) for span in byte_spans(texts)]
    )
    left_rows, right_rows = np.concatenate(
        list(_iter_candidate_pairs(scheme, rows, offsets))
    ).T
    adjacency = RaggedArray(
        right_rows[np.argsort(left_rows, kind="stable")],
        sizes_to_offsets(np.bincount(left_rows)),
    )
    tiles = RaggedArray(component, offsets)
    for left, (candidates, tile) in enumerate(zip(adjacency, tiles.owners())):
        for right in candidates[component[candidates] != component[left]]:
            if component[right] != component[left]:
                n_shared, n_union = intersection_and_union_sizes(
                    shingles[left], shingles[right]
                )
                if 100 * n_shared >= scheme.percent * n_union:
                    labels = tiles[tile]
                    labels[labels == component[right]] = component[left]
                    yield left, right, n_shared / n_union
