"""Test near-duplicate grouping and connected components against brute-force references."""

import random

import pytest

from reviewpulse.llm import banding, queries, queries_sql
from reviewpulse.llm.components import connected_components
from reviewpulse.llm.minhash import MinHash
from reviewpulse.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from reviewpulse.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    find_similar_pairs,
    mutate_text,
    make_documents_df,
    edge_case_rows,
    prose,
    get_shingles,
    reference_connected_components,
    sorted_reprs,
)
from tests.support import assert_matches_sql, rows


def brute_force_dedup(texts: dict[int, str]) -> list[tuple]:
    groups = reference_connected_components(texts, find_similar_pairs(texts))
    return sorted(
        (n, len(get_shingles(texts[n])), groups[n], groups[n] == n) for n in texts
    )


def corpus() -> dict[int, str]:
    """Build variants above and below the threshold, a chain, a shared passage and short texts."""
    rng = random.Random(2)
    base = prose(rng, 120)
    passage = prose(rng, 80)
    long_text = prose(rng, 20_000)
    chain = [prose(rng, 100)]
    for _ in range(12):
        chain.append(mutate_text(rng, chain[-1], 2))
    texts = [
        *(mutate_text(rng, base, rng.randint(1, 4)) for _ in range(70)),
        *(f"{passage} {prose(rng, 20)}" for _ in range(25)),
        *chain,
        *[chain[3]] * 20,
        *EDGE_CASE_TEXTS * 2,
        long_text,
        mutate_text(rng, long_text, 300),
        long_text[:60_000] + prose(rng, 9_000),
        *(
            "a b c d e f g",
            "A  b c d e f g h",
            "a b c d e f g x y",
            "ONE\n",
            "b a",
            "a b",
        ),
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    "block_documents", [1, 4, 256], ids=["many blocks", "some", "one"]
)
def test_groups_match_brute_force(spark, block_documents):
    texts = corpus()
    grouped_df = group_near_duplicates(
        make_documents_df(spark, texts.items()), block_documents=block_documents
    )
    assert rows(grouped_df.drop("n_rows")) == brute_force_dedup(texts)


def test_large_group_is_connected_with_few_edges(spark):
    rng = random.Random(3)
    base, n_duplicates = prose(rng, 300), 600
    docs = make_documents_df(
        spark, [(n, mutate_text(rng, base, 1)) for n in range(n_duplicates)]
    )
    matches = banding.find_matches(docs, MinHash(), block_documents=32)
    edges = rows(matches.links, "doc_id", "match_id")
    assert set(reference_connected_components(range(n_duplicates), edges).values()) == {
        0
    }
    assert len(edges) < 5 * n_duplicates


def test_documents_sharing_only_a_passage_are_not_tiled(spark, monkeypatch):
    rng = random.Random(5)
    tiled_row_counts = []
    open_tiles = banding._open_tiles

    def open_tiles_spy(oversized_buckets_df, block_documents):
        tiled_row_counts.append(oversized_buckets_df.count())
        return open_tiles(oversized_buckets_df, block_documents)

    monkeypatch.setattr(banding, "_open_tiles", open_tiles_spy)
    passage = prose(rng, 100)
    docs = make_documents_df(
        spark, [(n, f"{passage} {prose(rng, 45)}") for n in range(600)]
    )
    assert banding.find_matches(docs, MinHash(), block_documents=4).links.isEmpty()
    assert tiled_row_counts == [0]


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = make_documents_df(spark, [*edge_case_rows(), (60, "ONE"), (None, "one")])
    deduplicated_df = drop_near_duplicates(docs)
    expected = {*edge_case_rows(), (None, "one")} - {(51, "first")}
    assert deduplicated_df.columns == docs.columns
    assert sorted_reprs(rows(deduplicated_df, "doc_id", "text")) == sorted_reprs(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(drop_near_duplicates(make_documents_df(spark, []))) == []


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((300, n) for n in range(200, 300))]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(160)]
    degenerate_edges = [(7, 7), (None, 3), (None, None), *edges[:5]]
    components_df = connected_components(
        create_local_df(spark, edges + degenerate_edges, "a long, b long")
    )
    expected = reference_connected_components(range(700), edges)
    assert dict(rows(components_df)) == {
        node: root for node, root in expected.items() if root != node
    }


def test_query_matches_sql(spark, sample_dir):
    result_df = queries.minhash_near_dedup(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, queries_sql.NEAR_DUPLICATE_GROUPS_SQL)
