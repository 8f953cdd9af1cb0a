"""Test the validation, deduplication, merge and ranking operators."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reviewpulse.operators import batches, merge, ranking, validation
from reviewpulse.operators.dedup import first_per_key
from reviewpulse.operators.summaries import SUMMARIES
from reviewpulse.schemas import FACTS
from reviewpulse.session import create_local_df
from reviewpulse.sources.datasets import Dataset
from tests.support import utc_timestamp, make_fact, make_raw_review, rows, table


def test_validation_reports_all_violations_and_preserves_all_rows(spark):
    valid_reviews = [
        make_raw_review(""),
        make_raw_review(
            "r",
            country="😀😀",
            category=None,
            raw_timestamp="junk",
            review_text="é" * 2000,
        ),
        make_raw_review("r", review_text="a" + "#" * 5000),
    ]
    invalid_reviews = [
        make_raw_review(None, rating=None, country="ESP"),
        make_raw_review("a", product_name=None, rating=6),
        make_raw_review("b", review_text="x" * 2001),
        make_raw_review("c", review_text="İ" * 1001),
    ]
    reviews_df = table(spark, "raw_reviews", valid_reviews + invalid_reviews)
    valid_df, rejected_df = validation.split_by_violations(
        reviews_df, validation.raw_review_violations()
    )
    assert rows(valid_df) == rows(table(spark, "raw_reviews", valid_reviews))
    assert rows(rejected_df.drop("violations")) == rows(
        table(spark, "raw_reviews", invalid_reviews)
    )
    assert rows(rejected_df, "review_id", "violations") == [
        ("a", "product_name,rating"),
        ("b", "review_text"),
        ("c", "review_text"),
        (None, "review_id,rating,country"),
    ]


def test_fact_validation_checks_sentiment_label_and_processed_at(spark):
    facts = [
        make_fact("a", sentiment_label=None),
        make_fact("b", sentiment_label="Good", processed_at=None),
    ]
    violations_df = table(spark, "stored_reviews", facts).select(
        validation.violations(FACTS)
    )
    assert rows(violations_df) == [("",), ("sentiment_label,processed_at",)]


def test_dedup_keeps_earliest_valid_record_regardless_of_input_order(spark):
    duplicates = [
        make_raw_review("r", rating=6, raw_timestamp="2026-01-01"),
        make_raw_review("r", rating=1, raw_timestamp="junk"),
        make_raw_review("r", rating=2, raw_timestamp="2026-05-01T09:30:00Z"),
        make_raw_review(
            "r", rating=3, raw_timestamp="2026-05-01T11:00:00+02:00", category=None
        ),
        make_raw_review("r", rating=4, raw_timestamp="2026-05-01T11:00:00+02:00"),
        make_raw_review("r", rating=5, batch_file="b.jsonl"),
    ]
    for records in (duplicates, duplicates[::-1] * 2):
        deduplicated_df = batches.dedup_batches(table(spark, "raw_reviews", records))
        assert rows(deduplicated_df, "batch_file", "rating", "event_ts") == [
            ("a.jsonl", 4, utc_timestamp("09:00")),
            ("b.jsonl", 5, utc_timestamp("10:05")),
        ]


def test_dedup_and_validate_accounts_for_every_row(spark, awkward_dir):
    reviews_df = Dataset(spark, awkward_dir).read("raw_reviews")
    result_df = batches.dedup_and_validate(reviews_df)
    assert rows(result_df.agg(F.sum("copies"))) == [(reviews_df.count(),)]
    valid_df = result_df.where("violations = ''").drop("copies", "violations")
    assert rows(valid_df) == rows(batches.storable_reviews(reviews_df))


def test_first_per_key_sorts_nulls_last_and_keeps_null_keys(spark):
    records = [("a", None, 1), ("a", 7, 2), (None, 2, 3), (None, 1, 4), ("b", None, 5)]
    df = create_local_df(spark, records, "key string, turn int, n int")
    result_df = first_per_key(df, ["key"], ["turn"], F.sum("n").alias("total"))
    assert rows(result_df) == [("a", 7, 2, 3), ("b", None, 5, 5), (None, 1, 4, 7)]


@pytest.mark.parametrize(
    ("policy", "merged"),
    [
        (merge.insert_if_absent, ("old", "a", 1)),
        (merge.upsert, ("new", "a", None)),
        (lambda *args: merge.upsert(*args, update=["n"]), ("old", "a", None)),
    ],
    ids=["first write wins", "overwrite all", "overwrite some"],
)
def test_merge_policies(spark, policy, merged):
    schema = "name string, key string, n int"
    target_df = create_local_df(spark, [("old", "a", 1), ("keep", "b", 2)], schema)
    source_df = create_local_df(spark, [("new", "a", None), ("add", "c", 3)], schema)
    result_df = policy(target_df, source_df, ["key"])
    assert rows(result_df) == [("add", "c", 3), ("keep", "b", 2), merged]
    assert rows(policy(result_df, source_df, ["key"])) == rows(result_df)


def test_key_pruning_applies_only_when_source_fits_broadcast_limit(spark):
    history_df = spark.range(100)
    batch_df = spark.range(95, 105)
    assert merge.prune_by_keys(history_df, batch_df, ["id"]).count() == 5
    assert (
        merge.prune_by_keys(history_df, batch_df, ["id"], max_bytes=100) is history_df
    )


def test_ranks_match_window_row_number(spark, many_partitions):
    rng = random.Random(3)
    records = [
        (rng.choice("aaaaaabcd"), rng.choice([None, 1, 1, 1, 2]), n)
        for n in range(2000)
    ]
    df = create_local_df(spark, records, "key string, size int, n int")
    order = [F.desc_nulls_last("size"), "n"]
    expected_global, expected_by_key = (
        rows(
            df.select(
                F.row_number().over(
                    Window.partitionBy(*partition_cols).orderBy(*order)
                ),
                "*",
            )
        )
        for partition_cols in ([], ["key"])
    )
    assert rows(ranking.rank_all(df, order)) == expected_global
    assert rows(ranking.rank_within(df, ["key"], order)) == expected_by_key
    for n in (7, 5000):
        assert rows(ranking.top_rows(df, order, n)) == expected_global[:n]


def test_skewed_key_is_sorted_across_multiple_partitions(spark, many_partitions):
    df = spark.range(4000).withColumn("key", F.lit("hot"))
    chunk_sizes = rows(
        ranking.sort_into_chunks(df, ["key", "id"]).groupBy("chunk").count(), "count"
    )
    assert len(chunk_sizes) == many_partitions and chunk_sizes[-1] < (
        2 * 4000 / many_partitions,
    )


@pytest.mark.parametrize("summary", SUMMARIES, ids=lambda summary: summary.spec.name)
def test_merged_partial_aggregates_match_full_aggregation(spark, awkward_dir, summary):
    facts_df = Dataset(spark, awkward_dir).read("stored_reviews")
    in_first_split = F.hash("review_id") > 0
    partial_aggregates = [
        summary.totals(facts_df.where(predicate))
        for predicate in (in_first_split, ~in_first_split)
    ]
    assert rows(summary.figures(summary.merge(*partial_aggregates))) == rows(
        summary.of(facts_df)
    )
