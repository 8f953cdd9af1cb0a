"""Test the quality and toxicity classifiers on held-out labels. Junk and insults are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from reviewpulse.llm import queries
from reviewpulse.llm.crf import LinearChainCRF, TokenSequences
from reviewpulse.llm.labelled import collect_labelled_sample
from reviewpulse.llm.quality import drop_low_quality, fit_quality_model, quality_score
from reviewpulse.llm.ragged import RaggedArray
from reviewpulse.llm.toxicity import assess_toxicity, drop_toxic, fit_toxicity
from reviewpulse.session import create_local_df
from tests.llm.support import (
    mutate_text,
    make_documents_df,
    assign_fold,
    edge_case_rows,
    prose,
    sorted_reprs,
)
from tests.support import evaluate, rows

INSULTS = ["grobnik", "snarfle", "wübbler"]


def make_labelled_sample(spark, records, labels, **limits):
    labels_df = create_local_df(spark, list(labels), "doc_id long, verdict int")
    return collect_labelled_sample(
        make_documents_df(spark, records), labels_df, "verdict", **limits
    )


def make_toxic_text(pick: random.Random, n_words: int) -> str:
    words = prose(pick, n_words).split()
    for _ in range(2 + n_words // 50):
        words.insert(pick.randrange(len(words)), pick.choice(INSULTS))
    return " ".join(words)


def junk(pick: random.Random, n_words: int) -> str:
    corrupt_word = pick.choice(
        [lambda word: f"{word.upper()}??", lambda word: f"{word} " * 6]
    )
    return " ".join(map(corrupt_word, prose(pick, n_words).split()))


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = random.Random(1)
    near_duplicate_source = make_toxic_text(rng, 100) + " quaint zephyr"
    toxic_texts = [make_toxic_text(rng, rng.randint(5, 200)) for _ in range(60)]
    toxic_texts += [mutate_text(rng, near_duplicate_source, 1) for _ in range(15)]
    texts = [*toxic_texts, *(prose(rng, rng.randint(5, 200)) for _ in range(300))]
    labels = [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    return fit_toxicity(make_labelled_sample(spark, enumerate(texts), labels))


@pytest.fixture(scope="module")
def quality(spark):
    rng = random.Random(2)
    texts = [(prose if n % 4 else junk)(rng, rng.randint(10, 150)) for n in range(200)]
    labels = [(n, int(n % 4 > 0)) for n in range(200)]
    return fit_quality_model(make_labelled_sample(spark, enumerate(texts), labels))


def test_sample_size_is_capped_per_label(spark):
    records = [(n, "ten bytes.") for n in range(100)]
    labels = [(n, int(n < 5)) for n in range(100)]
    for limits in ({"max_rows": 8}, {"max_bytes": 85}):
        assert np.bincount(
            make_labelled_sample(spark, records, labels, **limits).labels
        ).tolist() == [8, 5]


def test_sample_resolves_duplicate_null_and_invalid_labels(spark):
    labels = [
        (0, 0),
        (4, 0),
        (4, 1),
        (5, None),
        (6, 7),
        (51, 0),
        (51, 0),
        (None, 1),
        (999, 1),
    ]
    sample = make_labelled_sample(spark, edge_case_rows(), labels)
    actual = sorted(zip(sample.texts.to_pylist(), sample.labels.tolist(), strict=True))
    assert actual == [("", False), ("first", False), ("one", True)]


def test_crf_marginals_and_gradients_match_brute_force():
    rng = np.random.default_rng(3)
    crf = LinearChainCRF(rng.normal(size=6), rng.normal(size=(2, 2)))
    tokens = RaggedArray.of_lists([[0, 1, 2, 3, 1, 0, 2], [], [3], [2, 2, 1]])
    sequences = TokenSequences(tokens, rng.integers(6, size=(4, 2)))
    tags = rng.random(11) < 0.4

    def count_features(token_ids: np.ndarray, tagging: np.ndarray) -> np.ndarray:
        emission_counts = np.bincount(
            sequences.features[token_ids[tagging]].ravel(), minlength=6
        )
        return np.append(
            emission_counts, np.bincount(2 * tagging[:-1] + tagging[1:], minlength=4)
        )

    expected_marginals, expected_gradient = [], 0
    for token_ids, true_tags in zip(tokens, tokens.holding(tags), strict=True):
        taggings = np.array(list(product([False, True], repeat=len(token_ids))), bool)
        feature_counts = np.array(
            [count_features(token_ids, tagging) for tagging in taggings]
        )
        potentials = np.exp(feature_counts @ np.append(crf.weights, crf.transitions))
        expected_marginals.extend(potentials @ taggings / potentials.sum())
        expected_gradient += (
            potentials @ feature_counts / potentials.sum()
            - count_features(token_ids, true_tags)
        )
    assert crf.marginals(sequences).values == pytest.approx(expected_marginals)
    assert np.append(*crf.gradients(sequences, tags)) == pytest.approx(
        expected_gradient
    )


def test_span_offsets_match_toxic_words(spark, toxicity):
    texts = [
        "ñ🙂 ba, Grobnik snarfle! de (wübbler)",
        "grobnik",
        "snarfle ki",
        "a quaint zephyr",
    ]
    assessments = evaluate(spark, lambda text: assess_toxicity(text, toxicity), texts)
    span_texts = [
        [text[span["start"] : span["stop"]] for span in assessment["spans"]]
        for text, assessment in zip(texts, assessments, strict=True)
    ]
    assert span_texts == [["Grobnik snarfle", "wübbler"], ["grobnik"], ["snarfle"], []]


def test_drops_toxic_rows_and_preserves_others(spark, toxicity):
    rng = random.Random(4)
    toxic_texts = [make_toxic_text(rng, n_words) for n_words in (3, 40, 30_000)]
    toxic_texts.append(f"{prose(rng, 20_000)} {make_toxic_text(rng, 10_000)}")
    docs_df = make_documents_df(
        spark, [*edge_case_rows(), *enumerate(toxic_texts, 100)]
    )
    filtered_df = drop_toxic(docs_df, toxicity)
    assert filtered_df.columns == docs_df.columns
    assert sorted_reprs(rows(filtered_df, "doc_id", "text")) == sorted_reprs(
        edge_case_rows()
    )


def test_drops_low_quality_rows_and_preserves_others(spark, quality):
    rng = random.Random(5)
    clean_rows = [
        (n, prose(rng, n_words)) for n, n_words in enumerate([8, 90, 50_000])
    ] * 2
    clean_rows += [(None, prose(rng, 40)), (9, "数据处理非常重要。" * 30)]
    low_quality_texts = [junk(rng, 50) for _ in range(10)] + [
        f"{prose(rng, 300)} {junk(rng, 20_000)}"
    ]
    docs_df = make_documents_df(
        spark, [*clean_rows, *enumerate(low_quality_texts, 100)]
    )
    filtered_df = drop_low_quality(docs_df, quality)
    assert filtered_df.columns == docs_df.columns
    assert sorted_reprs(rows(filtered_df, "doc_id", "text")) == sorted_reprs(clean_rows)


def test_edge_case_scores_are_in_range_and_equal_for_blank_texts(
    spark, quality, toxicity
):
    texts = [text for _, text in edge_case_rows()]
    scorers = (
        lambda t: quality_score(t, quality),
        lambda t: assess_toxicity(t, toxicity).score,
    )
    for score_fn in scorers:
        scores = evaluate(spark, score_fn, texts)
        assert all(0 <= value <= 1 for value in scores) and len(set(scores[:4])) == 1


@pytest.mark.parametrize("records", [[], edge_case_rows()], ids=["no rows", "odd rows"])
def test_drops_no_rows_without_labels(spark, records):
    docs_df = make_documents_df(spark, records)
    sample = make_labelled_sample(spark, records, [])
    filtered_df = drop_low_quality(
        drop_toxic(docs_df, fit_toxicity(sample)), fit_quality_model(sample)
    )
    assert len(rows(filtered_df)) == len(records)


@pytest.mark.parametrize("label", [0, 1])
def test_fits_single_class_sample_of_blank_texts(spark, label):
    sample = make_labelled_sample(
        spark, edge_case_rows(), [(n, label) for n in range(4)]
    )
    assert (fit_quality_model(sample).scores(sample.texts).round() == label).all()
    assessments = fit_toxicity(sample).assess(sample.texts)
    assert (assessments.field("score").to_numpy().round() == label).all()


@pytest.mark.parametrize(
    ("query", "label", "threshold", "least_recall"),
    [
        (queries.quality_scores, "quality", 0.5, 0.98),
        (queries.toxicity_scores, "toxic", 0.7, 0.9),
    ],
    ids=["quality", "toxicity"],
)
def test_held_out_accuracy(spark, data_root, query, label, threshold, least_recall):
    data_dir = str(data_root / "sf0.1")
    labels_df = queries.read_table(spark, data_dir, "labels").withColumnRenamed(
        label, "true"
    )
    scored_pdf = query(spark, data_dir).join(labels_df, "doc_id", "left").toPandas()
    assert len(scored_pdf) == queries.read_table(spark, data_dir, "documents").count()
    assert scored_pdf.held_out.tolist() == [
        assign_fold(doc_id, 3) == 1 for doc_id in scored_pdf.doc_id
    ]
    assert (scored_pdf.predicted == (scored_pdf.score >= threshold)).all()
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    assert (held_out_pdf.predicted == held_out_pdf.true).groupby(
        held_out_pdf.true
    ).mean().min() >= least_recall
