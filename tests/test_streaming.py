"""Test stream shutdown, crash recovery and late data. Malformed messages are synthetic."""

import json
import threading
import time
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from reviewpulse.reports.intake import with_name_parts
from reviewpulse.schemas import FACTS
from reviewpulse.sources.queue import read_folder_messages
from reviewpulse.streaming import monitors
from reviewpulse.streaming.ingest import ingest
from reviewpulse.streaming.job import StreamJob
from reviewpulse.streaming.replay import split_into_periods, replay
from reviewpulse.streaming.scoring import full_flow, watch_landing
from tests import example
from tests.support import (
    utc_timestamp,
    make_fact,
    write_landing_file,
    make_message,
    make_review,
    rows,
    table,
)


class FileStreamSource:
    """A Parquet directory that tests append rows to while a job reads it as a stream."""

    def __init__(self, spark, base_dir, table_name: str) -> None:
        self.spark, self.table_name = spark, table_name
        self.path = str(base_dir / "feed")
        self.checkpoint = str(base_dir / "checkpoint")
        (base_dir / "feed").mkdir()
        schema = table(spark, table_name, []).schema
        self.stream = spark.readStream.schema(schema).parquet(self.path)

    def deliver(self, *records: dict) -> None:
        batch_df = table(self.spark, self.table_name, list(records))
        batch_df.coalesce(1).write.parquet(self.path, "append")


def drain_with_crash_recovery(job: StreamJob) -> None:
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        job.drain()
    job.drain()


def landed_files(landing_dir) -> list[list[str]]:
    return [
        path.read_text().splitlines() for path in sorted(landing_dir.glob("*/batch_*"))
    ]


def test_ingest_writes_files_on_trigger_and_at_shutdown(
    spark, tmp_path, store, landing, landing_dir
):
    source = FileStreamSource(spark, tmp_path, "review_messages")
    stop_event = threading.Event()
    job = ingest(source.stream, source.checkpoint, landing, store)
    source.deliver(make_message(1, 1))
    job_thread = threading.Thread(target=job.run_until, args=(stop_event, 3600))
    job_thread.start()
    try:
        deadline = time.monotonic() + 120
        while not landed_files(landing_dir) and time.monotonic() < deadline:
            time.sleep(0.1)
        assert landed_files(landing_dir) == [["1"]]
        source.deliver(make_message(2, 2, "12:01"))
    finally:
        stop_event.set()
        job_thread.join()
    assert landed_files(landing_dir) == [["1"], ["2"]]


def test_stream_periodically_compacts_small_parts(
    tmp_path, store, landing, landing_dir, scorer, monkeypatch
):
    monkeypatch.setattr("reviewpulse.jobs.maintenance.INCREMENTS_PER_MERGE", 2)
    example.land_first_batch(landing_dir)
    example.land_second_batch(landing_dir)
    watch_landing(
        landing, str(tmp_path / "checkpoint"), store, scorer, max_files=1
    ).drain()
    example.assert_complete(store)
    assert len(store.facts.version().parts) == 1


def test_checkpoint_loss_does_not_create_duplicates(
    tmp_path, store, landing, landing_dir, scorer
):
    example.land_first_batch(landing_dir)
    watch_landing(landing, str(tmp_path / "lost"), store, scorer).drain()
    example.land_second_batch(landing_dir)
    watch_landing(landing, str(tmp_path / "new"), store, scorer).drain()
    example.assert_complete(store)


def test_backlog_is_processed_oldest_first_in_bounded_micro_batches(
    tmp_path, landing, landing_dir
):
    for name, landed_at in [("a", "13:02"), ("b", "13:00"), ("c", "13:01")]:
        write_landing_file(landing_dir, name, [make_review(name)], landed_at)
    batches, stream = [], landing.stream(max_files=2)
    StreamJob(
        stream, lambda batch, _: batches.append(rows(batch, "review_id")), str(tmp_path)
    ).drain()
    assert batches == [[("b",), ("c",)], [("a",)]]


def test_file_with_old_modification_time_is_not_skipped(tmp_path, landing, landing_dir):
    batches = []
    job = StreamJob(
        landing.stream(),
        lambda batch, _: batches.append(rows(batch, "review_id")),
        str(tmp_path),
    )
    for name, landed_at in [("new", "13:00"), ("old", "2020-01-01")]:
        write_landing_file(landing_dir, name, [make_review(name)], landed_at)
        job.drain()
    assert batches == [[("new",)], [("old",)]]


@pytest.fixture
def flow(tmp_path, store, landing, scorer):
    checkpoint = str(tmp_path / "checkpoint")
    return partial(
        full_flow, checkpoint=checkpoint, landing=landing, store=store, scorer=scorer
    )


@pytest.mark.parametrize(("increments", "max_lines"), [(1, 100), (2, 1)])
def test_dedup_keeps_first_valid_message_regardless_of_batch_boundaries(
    spark, store, flow, increments, max_lines
):
    messages = [
        make_message(
            9,
            make_review("r1", rating=1, country="ESP", timestamp="2026-01-01"),
            "12:00",
        ),
        make_message(
            8, [make_review("r1", rating=3), make_review("r1", rating=2)], "12:01"
        ),
        make_message(1, make_review("r1", rating=4, timestamp="2026-01-01"), "12:02"),
        make_message(2, b"{cut", "12:03"),
    ]
    job_factory = partial(flow, max_lines=max_lines)
    replay(
        table(spark, "review_messages", messages),
        "received_at",
        job_factory,
        increments,
    )
    assert rows(store.facts.read(), "review_id", "rating") == [("r1", 2)]
    assert rows(store.countries.read()) == [("ES", 1, 0.4588)]


def test_flow_handles_micro_batch_with_only_rejected_messages(spark, store, flow):
    replay(table(spark, "review_messages", [make_message(1, b"")]), "received_at", flow)
    assert store.facts.read().isEmpty()
    assert rows(store.errors.read()) == [
        ("ingest", "1", "bad_json", utc_timestamp("12:00"))
    ]


def test_alert_is_retracted_when_negative_ratio_drops(spark, tmp_path, store):
    source = FileStreamSource(spark, tmp_path, "stored_reviews")
    job = monitors.negative_bursts(source.stream, source.checkpoint, store)
    alerts = store.table(monitors.NEGATIVE_BURSTS)
    source.deliver(*[make_fact("r", sentiment_label="Negativo"), make_fact("r")] * 3)
    job.drain()
    assert rows(alerts.read(), "n_reviews", "n_negative") == [(6, 3)] * 4
    source.deliver(
        make_fact("r", sentiment_label=None, event_ts=utc_timestamp("05:59"))
    )
    job.drain()
    assert rows(alerts.read(), "window_start") == [(utc_timestamp("06:00"),)]


def test_periods_are_ordered_and_complete_with_skewed_timestamps(spark):
    facts = [make_fact("early")] * 20 + [
        make_fact("late", processed_at=utc_timestamp("14:00"))
    ]
    periods = split_into_periods(table(spark, "stored_reviews", facts), "processed_at")
    assert [rows(period, "review_id") for period in periods] == [
        [("early",)] * 20,
        [("late",)],
    ]


@pytest.mark.parametrize("crowded", ["13:00", "13:02", "13:05"])
def test_split_returns_requested_period_count_given_enough_distinct_timestamps(
    spark, crowded
):
    timestamps = [f"13:0{minute}" for minute in range(6)] + [crowded] * 19
    facts = table(
        spark,
        "stored_reviews",
        [make_fact("r", processed_at=utc_timestamp(ts)) for ts in timestamps],
    )
    row_counts = [
        period.count() for period in split_into_periods(facts, "processed_at", 3)
    ]
    assert (
        len(row_counts) == 3 and all(row_counts) and sum(row_counts) == len(timestamps)
    )
