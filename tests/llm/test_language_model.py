"""Test unigram counts and the log-bilinear model's gradient, normalisation and held-out gain."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from reviewpulse.llm import queries, queries_sql
from reviewpulse.llm.language_model import (
    SPELLING_CLASSES,
    _tokenize,
    fit_language_model,
    score_documents,
)
from reviewpulse.llm.log_bilinear import LogBilinear
from tests.llm.support import make_documents_df, edge_case_rows, prose, tokenize
from tests.support import rows, sql_rows

END_TOKEN = ""
PROBABILITIES = np.array([0.4, 0.3, 0.15, 0.1, 0.05])


def random_network() -> LogBilinear:
    template = LogBilinear.untrained(PROBABILITIES, context=2, width=3)
    return template.holding(np.random.default_rng(1).normal(size=len(template.flat())))


def test_network_probabilities_sum_to_one():
    contexts = np.tile([[1, 5]], (len(PROBABILITIES), 1))
    log_probs = random_network().log_probabilities(
        contexts, np.arange(len(PROBABILITIES))
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_noise_contrastive_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    network = random_network()
    contexts = rng.integers(6, size=(8, 2))
    targets = rng.integers(5, size=8)
    noise = rng.integers(5, size=(2, 3))

    def compute_loss(params: np.ndarray) -> float:
        net = network.holding(params)
        predicted = net.inputs[contexts].reshape(8, -1) @ net.positions
        logits = predicted @ net.outputs.T + net.biases - np.log(3 * PROBABILITIES)
        target_loss = np.logaddexp(0, -logits[np.arange(8), targets])
        noise_loss = np.logaddexp(
            0, np.take_along_axis(logits, noise.repeat(4, axis=0), axis=1)
        )
        return target_loss.sum() + noise_loss.sum()

    params = network.flat()
    numerical_gradient = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-6
        for step in np.eye(len(params)) * 1e-6
    ]
    gradient = network.contrast_gradient(contexts, targets, noise, PROBABILITIES)
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


@pytest.mark.parametrize(
    "max_broadcast_words", [100, 2**21], ids=["joined", "broadcast"]
)
def test_counts_match_brute_force(spark, max_broadcast_words):
    train_records = edge_case_rows()
    eval_records = [
        *train_records,
        (70, "One unheard-of ba"),
        (71, prose(random.Random(5), 200)),
    ]
    counts = Counter(
        token for _, text in train_records for token in [*tokenize(text), END_TOKEN]
    )
    model = fit_language_model(
        make_documents_df(spark, train_records), max_broadcast_words=max_broadcast_words
    )
    assert (model.n_tokens, model.n_words) == (counts.total(), len(counts))

    def compute_expected_row(doc_id, text) -> tuple:
        token_counts = [counts[token] for token in [*tokenize(text), END_TOKEN]]
        base_score = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            sum(n > 0 for n in token_counts),
            round(base_score, 4),
        )

    actual = rows(score_documents(make_documents_df(spark, eval_records), model))
    assert Counter((*row[:3], round(row[3], 4)) for row in actual) == Counter(
        compute_expected_row(*record) for record in eval_records
    )
    assert all(-math.inf < row[4] < 0 for row in actual)


def test_smoothed_word_counts_sum_to_class_totals(spark):
    text = prose(random.Random(6), 3000)
    common = fit_language_model(make_documents_df(spark, [(1, text)])).common
    tokens, words, spellings = _tokenize(
        make_documents_df(spark, [(1, text)]).toArrow()["text"].chunk(0)
    )
    class_totals = np.bincount(
        common.classes(words, spellings), np.bincount(tokens.values) + 1
    )
    class_totals[:SPELLING_CLASSES] += 1
    assert class_totals.tolist() == common.class_shares.tolist()


def test_model_learns_word_order(spark):
    rng = random.Random(7)
    phrases = [
        "red apples fall",
        "green frogs jump",
        "old ships sink",
        "tall trees sway",
    ]
    texts = [" ".join(rng.choices(phrases, k=100)) for _ in range(301)]
    model = fit_language_model(make_documents_df(spark, enumerate(texts[1:])))
    shuffled = " ".join(rng.sample(texts[0].split(), 300))
    eval_df = make_documents_df(spark, enumerate([texts[0], shuffled]))
    (_, base_score, original_score), (_, _, shuffled_score) = rows(
        score_documents(eval_df, model), "doc_id", "base_score", "score"
    )
    assert shuffled_score < base_score < 2 * original_score


def test_all_tokens_are_unknown_without_training_data(spark):
    model = fit_language_model(make_documents_df(spark, []))
    assert rows(score_documents(make_documents_df(spark, []), model)) == []
    scored_df = score_documents(make_documents_df(spark, [(1, "a b")]), model)
    assert rows(scored_df.drop("score")) == [(1, 3, 0, 0.0)]


def test_query_matches_sql_and_beats_baseline_on_held_out_documents(spark, sample_dir):
    actual = rows(queries.language_model_scores(spark, sample_dir))
    expected = sql_rows(sample_dir, queries_sql.UNIGRAM_SCORES_SQL)
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], abs=1e-6
    )
    gains = [
        score - base_score for _, held_out, *_, base_score, score in actual if held_out
    ]
    assert np.mean(np.array(gains) > 0) > 0.95
