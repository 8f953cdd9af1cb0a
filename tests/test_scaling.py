"""Check Spark's physical plans for the optimizations that large and skewed inputs rely on."""

import re

import pytest
from pyspark.sql import functions as F

from reviewpulse.operators.dedup import first_per_key
from reviewpulse.operators.merge import new_rows
from reviewpulse.operators.ranking import top_per_group
from reviewpulse.operators.skew import skew_safe_join
from reviewpulse.plans import messages, preparation
from reviewpulse.reports.dashboard import recent_feed
from reviewpulse.session import create_local_df
from reviewpulse.sources.files import repartition_for_parallelism
from tests.support import (
    make_fact,
    final_plan,
    write_landing_file,
    make_review,
    rows,
    table,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(0, 60_000, 1, 8).withColumn("key", key)


def test_validity_filter_is_pushed_down(spark, configure, awkward_dir):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = final_plan(preparation.dedup_batch_reviews(spark, awkward_dir))
    assert re.search(
        r"PushedFilters: .*IsNotNull\(review_id\).*LessThanOrEqual\(rating,5\)", plan
    )


def test_hot_keys_are_reduced_before_shuffle(skewed):
    for df, partial_operator in [
        (first_per_key(skewed, ["key"], ["id"]), "partial_min"),
        (top_per_group(skewed, ["key"], ["id"], 200), "200, Partial"),
    ]:
        _, pre_shuffle_plan = final_plan(df).split("Exchange hashpartitioning")
        assert partial_operator in pre_shuffle_plan


def test_skew_safe_join_splits_skewed_partition_without_broadcast(skewed, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    key_counts = skewed.groupBy("key").count()
    assert "skew=true" not in final_plan(skewed.join(key_counts, "key"))
    assert "skew=true" in final_plan(skew_safe_join(skewed, key_counts, ["key"]))


def test_small_batch_does_not_shuffle_history(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = final_plan(
        new_rows(spark.range(100_000), spark.range(99_990, 100_010), ["id"])
    )
    assert re.search(r"BroadcastHashJoin .*LeftSemi.*\n.*Range \(0, 100000,", plan)


def test_unrequested_files_are_not_opened(spark, landing, landing_dir):
    write_landing_file(landing_dir, "wanted.jsonl", [make_review("r1")])
    # Deliberately invalid gzip file: the read would fail if it were opened.
    (landing_dir / "other.gz").write_bytes(b"not compressed")
    requested_df = create_local_df(spark, [("wanted.jsonl",)], "batch_file string")
    assert rows(landing.read_wanted(requested_df), "review_id") == [("r1",)]


@pytest.mark.parametrize(
    ("row_group_bytes", "is_spread"), [(2**27, True), (2**17, False)]
)
def test_repartitions_only_tables_with_too_few_row_groups(
    spark, tmp_path, row_group_bytes, is_spread
):
    path = str(tmp_path / "table")
    spark.range(0, 200_000, 1, 1).write.option(
        "parquet.block.size", row_group_bytes
    ).parquet(path)
    source_df = spark.read.parquet(path)
    assert (repartition_for_parallelism(source_df) is not source_df) == is_spread


def test_recent_feed_avoids_full_table_scan(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.enabled": False})
    path = str(tmp_path / "facts")
    epoch_seconds = F.explode(F.sequence(F.lit(1), F.lit(5000)))
    history_df = table(spark, "stored_reviews", [make_fact("r")]).withColumn(
        "second", epoch_seconds
    )
    timestamped_df = history_df.withColumn(
        "processed_at", F.timestamp_seconds("second")
    )
    timestamped_df.write.option("maxRecordsPerFile", 1000).parquet(path)
    feed_df = recent_feed(spark.read.parquet(path))
    assert len(feed_df.collect()) == 200
    scan = feed_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 1000
