"""Test estimates against exact counts, and models against holdout or synthetic ground truth."""

import itertools
import random
import statistics
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from reviewpulse.jobs.lexicons import merge_learned_weights, learn_lexicon
from reviewpulse.jobs.sketches import update_user_sketches
from reviewpulse.learning import classifier
from reviewpulse.learning.lexicon import propagate_weights
from reviewpulse.learning.ratings import fit_rating_biases
from reviewpulse.operators.bipartite import JoinThresholds
from reviewpulse.plans import models_sql
from reviewpulse.plans.shared_sql import tokens
from reviewpulse.reports import estimates
from reviewpulse.schemas import FACTS, LABELS
from reviewpulse.session import create_local_df
from reviewpulse.sources.datasets import Dataset
from tests.support import (
    assert_matches_sql,
    utc_timestamp,
    make_fact,
    rows,
    sql_rows,
    table,
)

HOLDOUT_FILTER = "right(review_id, 1) IN ('0', '1', '2')"


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_user_sketches_merge_across_days_and_updates(spark, store):
    anonymous_fact = make_fact("r0", product_id="X0", user_id=None)
    store.table(FACTS).append(table(spark, "stored_reviews", [anonymous_fact]))
    for first_user_id, day in [
        (0, "2026-05-01"),
        (30_000, "2026-05-01"),
        (60_000, "2026-05-02"),
    ]:
        user_ids = F.explode(
            F.sequence(F.lit(first_user_id), F.lit(first_user_id + 39_999))
        )
        template_df = table(
            spark, "stored_reviews", [make_fact("r", processed_at=utc_timestamp(day))]
        )
        store.table(FACTS).append(template_df.withColumn("user_id", user_ids))
        sketches_df = update_user_sketches(store)
    assert sketches_df.count() == 3
    assert rows(estimates.distinct_users(sketches_df)) == [
        ("X0", 1, 0),
        ("X1", 120_000, pytest.approx(100_000, rel=0.03)),
    ]


def assert_frequent_phrases(actual: list[tuple], exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    frequent_phrases = {
        phrase for phrase, n in exact_counts.items() if n >= 0.002 * total
    }
    assert frequent_phrases <= {row[0] for row in actual}
    for phrase, estimate, n_total in actual:
        assert n_total == total
        assert exact_counts[phrase] >= 0.001 * total
        assert abs(estimate - exact_counts[phrase]) <= 0.001 * total


def test_complaint_phrases_stay_within_error_bound_when_sketch_overflows(spark):
    row_id = F.col("id")
    word = (
        F.when(row_id % 2 == 0, row_id % 496)
        .when(row_id % 5 == 0, row_id % 1030)
        .otherwise(row_id)
    )
    complaints_df = spark.range(0, 300_000, 1, 6).select(
        F.lit(1).alias("rating"), F.format_string("part %d", word).alias("review_text")
    )
    exact_counts = dict(rows(complaints_df.groupBy("review_text").count()))
    assert_frequent_phrases(
        rows(estimates.complaint_phrases(complaints_df)), exact_counts
    )


HUB_STRATEGIES = pytest.mark.parametrize(
    "limits",
    [
        JoinThresholds(min_hub_edges=1),
        JoinThresholds(min_hub_edges=1, max_broadcast_bytes=0),
    ],
    ids=["one side broadcast", "both sides joined"],
)


@HUB_STRATEGIES
def test_salting_hubs_does_not_change_ratings(spark, configure, awkward_dir, limits):
    configure({"spark.sql.shuffle.partitions": 9})
    result_df = fit_rating_biases(
        Dataset(spark, awkward_dir).read("stored_reviews"), limits=limits
    )
    assert_matches_sql(result_df, awkward_dir, models_sql.DEBIASED_RATINGS)


@HUB_STRATEGIES
def test_weights_propagate_through_hub(spark, scorer, limits):
    texts = ["the good", "the lid", "the the not", "island"]
    facts_df = table(
        spark, "stored_reviews", [make_fact(text, review_text=text) for text in texts]
    )
    assert rows(propagate_weights(facts_df, scorer, passes=2, limits=limits)) == [
        ("island", 1, 0.0),
        ("lid", 1, pytest.approx(1 / 6)),
        ("the", 3, pytest.approx((7 / 6 + 1 / 6 + 1 / 3) / 3)),
    ]


def test_learned_weights_predict_holdout_ratings(spark, store, sample_dir):
    facts_df = Dataset(spark, sample_dir).read("stored_reviews")
    reported_correlation = learn_lexicon(store, facts_df)
    weights = dict(rows(store.learned_lexicon.read(), "token", "weight"))
    holdout_rows = sql_rows(
        sample_dir,
        f"SELECT rating, {tokens('review_text')} FROM stored_reviews WHERE {HOLDOUT_FILTER}",
    )
    mean_weights = [
        statistics.fmean([weights[word] for word in weights.keys() & words] or [0])
        for _, words in holdout_rows
    ]
    assert reported_correlation == pytest.approx(
        statistics.correlation([row[0] for row in holdout_rows], mean_weights)
    )
    assert reported_correlation > 0.35

    learn_lexicon(
        store,
        facts_df.withColumn(
            "rating", F.expr(f"if({HOLDOUT_FILTER}, 6 - rating, rating)")
        ),
    )
    assert dict(rows(store.learned_lexicon.read(), "token", "weight")) == weights


@pytest.mark.parametrize(
    "training", [[], [make_fact("r5", rating=1)]], ids=["no reviews", "one label"]
)
def test_classifier_handles_degenerate_training_data(spark, tmp_path, training):
    classifier.train(table(spark, "stored_reviews", training), str(tmp_path / "model"))
    input_df = table(
        spark,
        "stored_reviews",
        [make_fact("r0", review_text=None), make_fact("r1", review_text="")],
    )
    null_text_prediction, empty_text_prediction = rows(
        classifier.predict(input_df, str(tmp_path / "model")),
        "predicted_label",
        "confidence",
    )
    assert (
        null_text_prediction == empty_text_prediction
        and null_text_prediction[0] in LABELS
    )


@pytest.mark.parametrize(
    "entry", [("fine", 1.0), ("", 1.0), (None, 1.0), ("a", 4.5), ("a", None)]
)
def test_invalid_learned_weights_are_rejected(spark, store, lexicon, entry):
    weights_df = create_local_df(
        spark, [("fine", 2.0), entry], "token string, weight double"
    )
    with pytest.raises(ValueError, match="usable weight"):
        merge_learned_weights(store, weights_df, lexicon)
    assert store.lexicon.read().isEmpty()
