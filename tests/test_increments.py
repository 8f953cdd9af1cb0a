"""Test that incremental processing cost scales with the new data, not the existing history."""

from pathlib import Path

from pyspark.sql import functions as F

from reviewpulse.jobs.sketches import update_user_sketches
from reviewpulse.jobs.summaries import refresh_summaries, update_summaries
from reviewpulse.operators.merge import prune_by_keys, prune_by_range, new_rows
from reviewpulse.schemas import FACTS
from reviewpulse.session import create_local_df
from reviewpulse.sources.layout import by_hash
from reviewpulse.sources.scratch import materialize, scratch_scope
from tests.support import utc_timestamp, make_fact, rows, table


def generate_facts(spark, count: int):
    """Generate facts for 200 products, with events an hour apart and processed a minute apart."""
    n = F.col("n")
    template_df = table(spark, "stored_reviews", [make_fact("r")])
    return template_df.withColumn(
        "n", F.explode(F.sequence(F.lit(1), F.lit(count)))
    ).withColumns(
        {
            "review_id": F.md5(n.cast("string")),
            "product_id": (n % 200).cast("string"),
            "event_ts": F.timestamp_seconds(n * 3600),
            "processed_at": F.timestamp_seconds(n * 60),
        }
    )


def rows_scanned(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_key_pruning_limits_fact_scan_for_small_batch(spark, store):
    store.table(FACTS).append(generate_facts(spark, 400_000))
    history_df = store.facts.read().select("review_id")
    new_keys = [(f"{n:x}'é\\{n}",) for n in range(100)]
    batch_df = create_local_df(spark, new_keys, "review_id string")
    assert rows_scanned(prune_by_keys(history_df, batch_df, FACTS.key)) == 0

    with_duplicate_df = batch_df.union(generate_facts(spark, 1).select("review_id"))
    assert (
        0
        < rows_scanned(prune_by_keys(history_df, with_duplicate_df, FACTS.key))
        <= 101 * 1024
    )
    assert rows(
        new_rows(history_df, with_duplicate_df, FACTS.key, ["review_id"])
    ) == sorted(new_keys)


def test_range_pruning_limits_log_scan_to_range_of_new_entries(spark, tmp_path):
    generate_facts(spark, 5000).write.option("maxRecordsPerFile", 500).parquet(
        str(tmp_path / "log")
    )
    log_df = spark.read.parquet(str(tmp_path / "log"))
    pruned_df = prune_by_range(
        log_df, log_df.where("n IN (4990, 4999)"), "processed_at"
    )
    assert (rows_scanned(pruned_df), pruned_df.count()) == (500, 10)
    assert prune_by_range(log_df, log_df.limit(0), "processed_at").isEmpty()


def test_single_new_fact_rewrites_one_partition_per_table(spark, store):
    summaries = (store.products, store.hours)
    store.table(FACTS).append(generate_facts(spark, 1500))
    update_summaries(store)
    initial_dfs = [
        *(summary.read() for summary in summaries),
        update_user_sketches(store),
    ]
    late_fact = make_fact(
        "late",
        product_id="7",
        event_ts=utc_timestamp("1970-01-20"),
        processed_at=utc_timestamp("1970-01-02"),
    )
    store.table(FACTS).append(table(spark, "stored_reviews", [late_fact]))
    update_summaries(store)
    updated_dfs = [
        *(summary.read() for summary in summaries),
        update_user_sketches(store),
    ]
    for versions in zip(initial_dfs, updated_dfs, strict=True):
        before, after = (set(df.inputFiles()) for df in versions)
        assert len(before - after) == len(after - before) == 1 < len(before)
    refresh_summaries(store)
    assert [rows(summary.read()) for summary in summaries] == list(
        map(rows, updated_dfs[:2])
    )


def test_partial_rewrite_preserves_rows_from_previous_partition_layout(spark, store):
    schema = spark.range(0).schema
    store.state("numbers", schema, by_hash("id", 2)).replace(spark.range(40))
    numbers = store.state("numbers", schema, by_hash("id", 4))
    numbers.rewrite(
        lambda df: df.where("id != 7"), slices=numbers.slices_of(spark.range(7, 8))
    )
    assert rows(numbers.read()) == [(n,) for n in range(40) if n != 7]
    assert (len(numbers.version().parts), len(numbers.unused_parts())) == (4, 2)


def test_scratch_scope_deletes_its_materialized_files(spark):
    with scratch_scope():
        scoped_files = materialize(spark.range(1)).inputFiles()
    unscoped_files = materialize(spark.range(1)).inputFiles()
    scoped_path, unscoped_path = (
        Path(uris[0].removeprefix("file://")) for uris in (scoped_files, unscoped_files)
    )
    assert unscoped_path.exists() and not scoped_path.exists()
