"""MinHash fingerprints: compact strings for estimating similarity without the original texts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewpulse.llm.banding import find_matches
from reviewpulse.llm.batches import map_texts
from reviewpulse.llm.minhash import MinHash


def fingerprint(text: Column | str, scheme: MinHash = MinHash()) -> Column:
    """Return the MinHash signature of the full text, encoded as four hex digits per hash value.

    Texts with the same shingles have the same fingerprint. The fingerprint of a null, empty or
    blank text is all ``f``.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        signatures = scheme.signatures(scheme.shingle_sets(texts))
        return pa.array(
            [signature.tobytes().hex() for signature in signatures], pa.string()
        )

    return map_texts(text, compute_fingerprints, "string")


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of matching hash values in two fingerprints.

    Returns 1 if neither text has any words, and null if either fingerprint is null.
    """
    min_hashes = [
        F.regexp_extract_all(column, F.lit(".{4}"), 0) for column in (left, right)
    ]
    matches = F.array_remove(F.zip_with(*min_hashes, lambda a, b: a == b), False)
    return F.try_divide(4 * F.array_size(matches), F.length(left))


def find_verified_matches(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``match_id`` and ``jaccard`` for each document with a near-duplicate.

    Candidates come from a join on LSH bands, and ``jaccard`` is computed on the full shingle
    sets. Each document gets one match: an exact duplicate if there is one, otherwise the most
    similar verified candidate, with ties broken by the smaller id. Null ids, duplicate ids and
    texts without words are handled as in ``group_near_duplicates``.
    """
    matches = find_matches(docs, scheme)
    exact_duplicates = matches.members.where("doc_id != original_id")
    pairs = matches.links.union(
        exact_duplicates.select("doc_id", "original_id", F.lit(1.0))
    )
    symmetric_pairs = pairs.union(pairs.select("match_id", "doc_id", "jaccard"))
    closest = F.min(F.struct(-F.col("jaccard"), "match_id", "jaccard")).alias("closest")
    best_matches = symmetric_pairs.groupBy("doc_id").agg(closest)
    return best_matches.select("doc_id", "closest.match_id", "closest.jaccard")
