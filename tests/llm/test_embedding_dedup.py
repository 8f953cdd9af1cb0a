"""Test pivot-index deduplication against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewpulse.llm import queries
from reviewpulse.llm.embedding_dedup import group_near_duplicate_vectors
from reviewpulse.session import create_local_df
from tests.llm.support import reference_connected_components
from tests.support import rows


def make_embeddings_df(spark, records):
    df = create_local_df(
        spark, records, "vec_id long, embedding array<double>, label int"
    )
    return df.withColumns(
        {name: F.lit("extra") for name in ("vector", "scope", "n_links")}
    )


def vectors_with_cosine_similarity(
    rng, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * np.sum(
        orthogonal * unit_vectors, axis=1, keepdims=True
    )
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(records) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*records))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    groups = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = adjacency.sum(axis=1) - 1
    return sorted(
        (n, k, groups[n], groups[n] == n)
        for n, k in zip(ids.tolist(), degrees.tolist())
    )


@pytest.mark.parametrize(
    "block_vectors", [40, 1024], ids=["many tiles", "one tile per list"]
)
def test_clusters_duplicates_and_chains_match_brute_force(spark, block_vectors):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(300, 32))
    chain = [base_vectors[:1]]
    for _ in range(8):
        chain.append(vectors_with_cosine_similarity(rng, chain[-1], 0.985))
    cluster = vectors_with_cosine_similarity(
        rng, np.repeat(base_vectors[1:2], 200, axis=0), 0.9999
    )
    near, far = (
        vectors_with_cosine_similarity(rng, base_vectors[2:60], cosine)
        for cosine in (0.99, 0.9799)
    )
    vectors = np.vstack(
        [base_vectors, *chain, cluster, near, near, far, 3 * base_vectors[70:80]]
    )
    ids = rng.permutation(len(vectors)).tolist()
    records = [(n, vector, int(n % 7 == 0)) for n, vector in zip(ids, vectors.tolist())]
    result_df = group_near_duplicate_vectors(
        make_embeddings_df(spark, records), block_vectors=block_vectors
    )
    assert rows(result_df) == brute_force_dedup(records)


@pytest.mark.parametrize(
    "n_centres", [2500, 2], ids=["scattered pairs", "dense clouds"]
)
def test_recall_at_similarity_threshold(spark, n_centres):
    rng = np.random.default_rng(2)
    centres = np.repeat(
        rng.normal(size=(n_centres, 64)), 2 if n_centres > 2 else 400, axis=0
    )
    vectors = np.vstack(
        [
            vectors_with_cosine_similarity(rng, centres, math.sqrt(0.98)),
            rng.normal(size=(800, 64)),
        ]
    )
    records = [(n, vector, 1) for n, vector in enumerate(vectors.tolist())]
    actual = np.array(
        [
            row[1]
            for row in rows(
                group_near_duplicate_vectors(make_embeddings_df(spark, records))
            )
        ]
    )
    expected = np.array([row[1] for row in brute_force_dedup(records)])
    assert (actual <= expected).all() and actual.sum() >= 0.98 * expected.sum() > 0


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    unmatched = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    unmatched += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
    ]
    matched = [(30, [1.0, 2.0], 1), (31, [1e300, 2e300], 1), (32, [1e-300, 2e-300], 1)]
    duplicate_or_null_id_rows = [matched[0], (31, None, 1), (None, [1.0, 2.0], 1)]
    assert rows(
        group_near_duplicate_vectors(
            make_embeddings_df(spark, unmatched + matched + duplicate_or_null_id_rows)
        )
    ) == [
        *((n, 0, n, True) for n, _, _ in unmatched),
        *((n, 2, 30, n == 30) for n, _, _ in matched),
    ]


def test_empty_input_returns_no_groups(spark):
    assert rows(group_near_duplicate_vectors(make_embeddings_df(spark, []))) == []


def test_query_matches_brute_force(spark, sample_dir):
    records = rows(queries.read_table(spark, sample_dir, "embeddings"))
    assert rows(queries.embedding_near_dedup(spark, sample_dir)) == brute_force_dedup(
        records
    )
