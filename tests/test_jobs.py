"""End-to-end tests for batch job results, reruns and failure handling."""

import shutil
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from reviewpulse.jobs import errors, loading, maintenance, runs
from reviewpulse.jobs.derived import IncrementalAggregate
from reviewpulse.jobs.scoring import ScoringReport, score_files, validate_and_quarantine
from reviewpulse.jobs.summaries import (
    quarantined_groups,
    refresh_summaries,
    update_summaries,
)
from reviewpulse.jobs.tasks import RetryPolicy
from reviewpulse.operators.scoring import Scorer
from reviewpulse.operators.summaries import BY_COUNTRY, BY_HOUR
from reviewpulse.reports import dashboard
from reviewpulse.schemas import FACTS, REJECTED_REVIEWS
from reviewpulse.sources.store import Store
from tests import example
from tests.support import (
    utc_timestamp,
    make_fact,
    collect_tuples,
    write_landing_file,
    make_raw_review,
    make_review,
    rows,
    table,
)

NO_DELAY_RETRY = RetryPolicy(pause_seconds=0)


@pytest.fixture
def two_files(landing_dir):
    example.land_first_batch(landing_dir)
    example.land_second_batch(landing_dir)


def make_requests_df(spark, *files):
    records = [
        {
            "run_id": f"run{n}",
            "input_file": name,
            "requested_at": utc_timestamp(f"13:0{n}"),
            "origin": "auto",
        }
        for n, name in enumerate(files)
    ]
    return table(spark, "run_requests", records)


def store_facts(store, *facts, increment=None) -> None:
    store.table(FACTS).append(
        table(store.spark, "stored_reviews", list(facts)), increment
    )


@pytest.mark.usefixtures("two_files")
def test_scoring_and_replay_end_to_end(store, landing, scorer):
    report = score_files(store, landing, ["1.jsonl"], scorer, example.FIRST_CLOCK)
    assert report == ScoringReport(6, 2, {"Positivo": 1, "Neutro": 1, "Negativo": 1})
    update_summaries(store)
    runs.replay_files(
        store, landing, ["2.jsonl", "1.jsonl"], scorer, example.SECOND_CLOCK
    )
    example.assert_complete(store)
    assert rows(store.products.read(), "product_id", "last_updated") == [
        ("X1", example.SECOND_CLOCK),
        ("X2", example.FIRST_CLOCK),
    ]
    refresh_summaries(store)
    example.assert_complete(store)

    feed_df = dashboard.recent_feed(store.facts.read())
    assert rows(dashboard.kpis(store.products.read(), feed_df)) == [
        (4, 0.11295, 50.0, 2)
    ]
    display_df = dashboard.feed_display(feed_df)
    assert display_df.columns == ["Producto", "Rating", "Sentimiento", "Score", "País"]
    assert [row[1] for row in collect_tuples(display_df)] == [4, 3, 1, 5]


@pytest.mark.usefixtures("two_files")
def test_missing_file_fails_run_and_logs_error(store, landing, scorer):
    with pytest.raises(FileNotFoundError):
        runs.replay_files(store, landing, ["1.jsonl", "3.jsonl"], scorer)
    with pytest.raises(ValueError):
        runs.run_file(store, landing, "", scorer)
    assert store.facts.read().isEmpty()
    assert rows(store.errors.read(), "job_name") == [("scoring",)] * 2


def test_rebuild_requires_force_to_drop_stored_facts(store):
    store_facts(store, make_fact("never archived"))
    with pytest.raises(maintenance.UnsafeRebuildError):
        maintenance.rebuild_facts(store)
    assert store.facts.read().count() == 1
    assert maintenance.rebuild_facts(store, force=True).isEmpty()


def test_strict_scoring_rejects_entire_batch(store, landing, landing_dir, scorer):
    write_landing_file(
        landing_dir,
        "failed",
        [make_review("r1", rating=1), make_review("r2", product_name=None)],
        "12:00",
    )
    write_landing_file(
        landing_dir, "sound", [make_review("r1"), make_review("r3", rating=0)]
    )
    score_files(store, landing, ["failed", "sound"], scorer, strict=True)
    for output_table in (store.facts, store.archive):
        assert rows(output_table.read(), "review_id", "batch_file") == [("r1", "sound")]
    assert rows(store.errors.read()) == [
        ("scoring", "failed", "1 of 2 rows refused", utc_timestamp("12:00"))
    ]
    assert rows(
        store.quarantine(REJECTED_REVIEWS).read(), "review_id", "violations"
    ) == [
        ("r1", "batch"),
        ("r2", "product_name"),
        ("r3", "rating"),
    ]


def test_concurrent_updates_count_each_fact_once(store):
    store_facts(store, make_fact("r1"))
    update_summaries(store)
    store_facts(store, make_fact("r2"))
    second_version = store.facts.version()
    store_facts(store, make_fact("r3"))
    concurrent_aggregate = IncrementalAggregate(
        store, BY_COUNTRY.spec.name, BY_COUNTRY.totals, BY_COUNTRY.merge
    )

    def merge_with_concurrent_update(existing_df, new_df):
        concurrent_aggregate.update(second_version)
        return BY_COUNTRY.merge(existing_df, new_df)

    conflicting_aggregate = replace(
        concurrent_aggregate, merge=merge_with_concurrent_update
    )
    for aggregate, facts_version in [
        (conflicting_aggregate, store.facts.version()),
        (concurrent_aggregate, second_version),
    ]:
        aggregate.update(facts_version)
        assert rows(aggregate.table.read(), "n_reviews") == [(3,)]


def test_loading_is_idempotent(spark, store):
    reviews = [
        make_raw_review("r1", product_id=None),
        make_raw_review("r2"),
        make_raw_review("r2", rating=1, batch_file="b.jsonl"),
    ]
    reviews = table(spark, "raw_reviews", reviews)
    assert rows(loading.load_batches_strictly(store, reviews)) == [
        ("a.jsonl", "failed", 2, 1, 0),
        ("b.jsonl", "ok", 1, 0, 1),
    ]
    assert rows(loading.load_batches_strictly(store, reviews), "rows_inserted") == [
        (0,),
        (0,),
    ]
    loading.load_reviews(store, reviews)
    assert rows(store.facts.read(), "review_id", "rating", "review_text") == [
        ("r2", 1, "good")
    ]
    assert rows(store.errors.read()) == [
        ("scoring", "a.jsonl", "1 of 2 rows refused", utc_timestamp("13:00"))
    ]


def test_validation_returns_valid_rows_and_quarantines_invalid_rows_unchanged(
    spark, store
):
    valid_review = make_raw_review("r1")
    invalid_review = make_raw_review("r2", country="ESP")
    valid_df = validate_and_quarantine(
        store,
        table(spark, "raw_reviews", [valid_review, invalid_review, invalid_review]),
    )
    assert rows(valid_df) == rows(table(spark, "raw_reviews", [valid_review]))
    rejected_df = store.quarantine(REJECTED_REVIEWS).read()
    assert rows(rejected_df, *valid_df.columns) == rows(
        table(spark, "raw_reviews", [invalid_review, invalid_review])
    )


def test_groups_with_null_keys_are_quarantined(store):
    store_facts(
        store,
        make_fact("r1"),
        make_fact("r2", country=None, category=None),
        make_fact("r3", event_ts=None),
    )
    for update in (refresh_summaries, update_summaries):
        update(store)
        assert rows(store.countries.read(), "country", "total_reviews") == [("ES", 2)]
        assert rows(store.hours.read(), "num_reviews") == [(1,)]
        assert rows(quarantined_groups(store, BY_COUNTRY).read()) == [
            (None, 1, 0.4588, "country")
        ]
        quarantined_hours_df = quarantined_groups(store, BY_HOUR).read()
        assert rows(quarantined_hours_df, "violations") == [
            ("category",),
            ("hour_bucket",),
        ]


def test_summaries_are_not_written_for_empty_fact_table(store):
    store_facts(store)
    refresh_summaries(store)
    update_summaries(store)
    assert [
        t.version().number for t in (store.products, store.hours, store.countries)
    ] == [0, 0, 0]


def test_summaries_reflect_rescored_facts(store, lexicon):
    store_facts(store, make_fact("r1", review_text=" Good "))
    store_facts(store, make_fact("r2", review_text=None))
    update_summaries(store)
    non_sentiment_values = rows(
        store.facts.read().drop("sentiment_score", "sentiment_label")
    )
    maintenance.rescore_facts(
        store, Scorer(lexicon.withColumn("weight", -F.col("weight")))
    )
    update_summaries(store)
    assert (
        rows(store.facts.read().drop("sentiment_score", "sentiment_label"))
        == non_sentiment_values
    )
    assert rows(store.countries.read()) == [("ES", 2, -0.2294)]


@pytest.mark.usefixtures("two_files")
def test_summaries_stay_consistent_after_rebuilding_lost_fact_table(
    store, landing, scorer, tmp_path
):
    store.create()
    runs.replay_files(store, landing, ["1.jsonl"], scorer, example.FIRST_CLOCK)
    ignore_facts = shutil.ignore_patterns(FACTS.name)
    shutil.copytree(tmp_path / "store", tmp_path / "saved", ignore=ignore_facts)
    store = Store(store.spark, str(tmp_path / "saved"))
    maintenance.rebuild_facts(store)
    runs.replay_files(store, landing, ["2.jsonl"], scorer, example.SECOND_CLOCK)
    example.assert_complete(store)


def test_updates_count_each_fact_once_across_compaction(store):
    store_facts(store, make_fact("r1"))
    update_summaries(store)
    store_facts(store, make_fact("r2"))
    maintenance.compact_store(store)
    assert len(store.facts.version().parts) == 1
    store_facts(store, make_fact("r3"))
    update_summaries(store)
    assert rows(store.countries.read()) == [("ES", 3, 0.4588)]


def test_timeline_is_sorted_chronologically(spark):
    time_category_pairs = [
        (None, "A"),
        ("11:00", "A"),
        ("10:00", None),
        ("10:30", "B"),
        ("10:59", "A"),
    ]
    facts = [
        make_fact("r", event_ts=time and utc_timestamp(time), category=category)
        for time, category in time_category_pairs
    ]
    timeline_df = dashboard.timeline(BY_HOUR.of(table(spark, "stored_reviews", facts)))
    ten_am = utc_timestamp("10:00")
    expected = [
        (ten_am, "A"),
        (ten_am, "B"),
        (ten_am, None),
        (utc_timestamp("11:00"), "A"),
        (None, "A"),
    ]
    assert [row[:2] for row in collect_tuples(timeline_df)] == expected
