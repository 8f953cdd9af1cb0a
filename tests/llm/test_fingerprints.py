"""Test fingerprint similarity estimates and near-duplicate detection with the band join."""

import random

import pytest

from reviewpulse.llm.fingerprints import (
    fingerprint,
    estimate_jaccard,
    find_verified_matches,
)
from reviewpulse.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    find_similar_pairs,
    mutate_text,
    make_documents_df,
    jaccard,
    edge_case_rows,
    prose,
    get_shingles,
)
from tests.support import evaluate, rows


def test_equal_shingles_give_equal_fingerprints(spark):
    long_text = prose(random.Random(0), 80_000)
    fingerprints = evaluate(
        spark, fingerprint, [*EDGE_CASE_TEXTS, long_text, " ONE\n", long_text]
    )
    assert set(fingerprints[:4]) == {"f" * 640}
    assert (fingerprints[-2], fingerprints[-1]) == (fingerprints[4], fingerprints[-3])
    assert len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 2


def test_jaccard_estimate_is_close_to_exact_similarity(spark):
    rng = random.Random(1)
    text = prose(rng, 400)
    others = [
        text,
        *(mutate_text(rng, text, n) for n in (3, 10, 25, 60)),
        prose(rng, 400),
        None,
    ]
    records = [(n, text, other) for n, other in enumerate(others)]
    pairs_df = create_local_df(spark, records, "n int, a string, b string")
    fingerprints_df = pairs_df.withColumns({name: fingerprint(name) for name in "ab"})
    estimates = [
        value
        for _, value in rows(fingerprints_df.select("n", estimate_jaccard("a", "b")))
    ]
    expected = [jaccard(get_shingles(text), get_shingles(other)) for other in others]
    assert estimates == pytest.approx(expected, abs=0.1) and (
        estimates[0],
        estimates[-1],
    ) == (1, 0)
    assert evaluate(spark, lambda col: estimate_jaccard(col, col), [None]) == [None]


def test_verified_matches_cover_exactly_the_near_duplicate_documents(spark):
    rng = random.Random(2)
    bases = [prose(rng, 150) for _ in range(30)]
    variants = [mutate_text(rng, base, rng.randrange(9)) for base in bases * 2]
    texts = dict(enumerate([*bases, *variants, *EDGE_CASE_TEXTS]))
    matches = rows(find_verified_matches(make_documents_df(spark, texts.items())))
    assert [row[0] for row in matches] == sorted(
        {n for pair in find_similar_pairs(texts) for n in pair}
    )
    for doc_id, match_id, similarity in matches:
        assert doc_id != match_id and similarity >= 0.75
        assert similarity == jaccard(
            get_shingles(texts[doc_id]), get_shingles(texts[match_id])
        )


@pytest.mark.parametrize("records", [[], edge_case_rows()], ids=["no rows", "odd rows"])
def test_blank_texts_and_duplicate_rows_have_no_matches(spark, records):
    docs = make_documents_df(spark, records)
    assert rows(find_verified_matches(docs)) == []
    assert len(rows(docs.select(fingerprint("text")))) == len(records)
