"""Test upload-only landing and archiving. A directory written in place simulates the bucket."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from reviewpulse.jobs.tasks import run_concurrently
from reviewpulse.schemas import ARCHIVE
from reviewpulse.session import create_local_df
from reviewpulse.sources.files import Folder
from reviewpulse.sources.landing import Landing
from reviewpulse.sources.object_archive import ObjectArchive
from reviewpulse.streaming.archiving import land_and_archive
from tests.support import (
    utc_timestamp,
    make_fact,
    make_message,
    make_review,
    rows,
    table,
)


@pytest.fixture
def archive(spark, tmp_path) -> ObjectArchive:
    return ObjectArchive(spark, str(tmp_path / "archive"))


def make_batch_df(spark, batch_file: str, processed_at: str, *review_ids: str):
    common_fields = {
        "batch_file": batch_file,
        "processed_at": utc_timestamp(processed_at),
        "review_text_clean": "good",
    }
    records = [make_fact(review_id, **common_fields) for review_id in review_ids]
    values = [tuple(map(record.get, ARCHIVE.columns)) for record in records]
    return create_local_df(spark, values, ARCHIVE.schema.toNullable())


def interrupt_next_manifest_upload(monkeypatch) -> None:
    original_upload = Folder.upload
    pending_errors = [ConnectionError("simulated interruption")]

    def upload_with_failure(self, name: str, content: bytes) -> None:
        should_fail = bool(pending_errors) and name.startswith("manifests/")
        original_upload(
            self, name, content.partition(b"\n")[0] if should_fail else content
        )
        if should_fail:
            raise pending_errors.pop()

    monkeypatch.setattr(Folder, "upload", upload_with_failure)


def test_archive_returns_latest_run_per_day_regardless_of_write_order(spark, archive):
    assert rows(archive.read()) == []
    archive.put(
        make_batch_df(spark, "a", "15:00", "new").union(
            make_batch_df(spark, "b", "15:00", "other")
        )
    )
    archive.put(make_batch_df(spark, "a", "13:00", "old"))
    archive.put(make_batch_df(spark, "a", "2026-05-02T00:00", "next"))
    assert rows(archive.read(), "review_id") == [("new",), ("next",), ("other",)]
    later_days_df = archive.read([date(2026, 5, 2), date(2026, 5, 3)])
    assert rows(later_days_df, "review_id", "processed_at") == [
        ("next", utc_timestamp("2026-05-02T00:00"))
    ]
    assert all("/2026/05/02/" in path for path in later_days_df.inputFiles())


def test_empty_rerun_clears_archived_batch(spark, archive):
    archive.put(make_batch_df(spark, "a", "13:00", "r1"))
    archive.put(
        make_batch_df(spark, "a", "14:00"),
        runs=make_batch_df(spark, "a", "14:00", "refused"),
    )
    assert rows(archive.read()) == []


def test_concurrent_writes_do_not_lose_or_duplicate_rows(spark, archive):
    batch_dfs = [make_batch_df(spark, name, "13:00", f"{name}1") for name in "abb"]
    run_concurrently(
        spark,
        *(lambda batch_df=batch_df: archive.put(batch_df) for batch_df in batch_dfs),
    )
    assert rows(archive.read(), "review_id") == [("a1",), ("b1",)]


def test_interrupted_write_leaves_committed_data_unchanged(
    spark, archive, tmp_path, monkeypatch
):
    archive.put(make_batch_df(spark, "a", "13:00", "old"))
    # Simulate the partial file left by a task that fails mid-upload.
    (tmp_path / "archive/reviews/2026/05/01/lost.parquet").write_bytes(b"PAR1")
    interrupt_next_manifest_upload(monkeypatch)
    with pytest.raises(ConnectionError):
        archive.put(make_batch_df(spark, "a", "14:00", "new"))
    assert rows(archive.read(), "review_id") == [("old",)]
    files_before_retry = {
        path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    }
    archive.put(make_batch_df(spark, "a", "14:00", "new"))
    assert rows(archive.read(), "review_id") == [("new",)]
    assert all(
        path.read_bytes() == content for path, content in files_before_retry.items()
    )


def test_only_truncated_uploads_are_overwritten(spark, landing_dir):
    landing = Landing(spark, str(landing_dir), renames=False)
    files_df = create_local_df(
        spark, [("a.jsonl", "{}\n{}\n")], "batch_file string, file_text string"
    )
    (landing_dir / "a.jsonl").write_text("{}\n{")
    landing.write(files_df)
    assert (landing_dir / "a.jsonl").read_text() == "{}\n{}\n"
    (landing_dir / "a.jsonl").write_text("[]")
    with pytest.raises(Exception, match="holds another batch"):
        landing.write(files_df)


def test_stream_recovers_from_interrupted_landing_and_manifest_uploads(
    spark, tmp_path, landing_dir, archive, store, scorer, monkeypatch
):
    messages = [make_message(n, make_review(f"r{n}")) for n in range(5)] + [
        make_message(5, b"{")
    ]
    messages_df = table(spark, "review_messages", messages)
    messages_df.write.parquet(str(tmp_path / "queue"))
    landing = Landing(spark, str(landing_dir), renames=False)

    def run_stream() -> None:
        stream_df = spark.readStream.schema(messages_df.schema).parquet(
            str(tmp_path / "queue")
        )
        checkpoint = str(tmp_path / "checkpoint")
        job = land_and_archive(
            stream_df, checkpoint, landing, archive, store, scorer, max_lines=2
        )
        job.drain()
        job.finish()

    def write_truncated_and_fail(files_df) -> None:
        Landing.write(landing, files_df)
        first_file = min(landing_dir.rglob("*.jsonl"))
        first_file.write_bytes(first_file.read_bytes()[:20])
        raise ConnectionError("simulated interruption")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(landing, "write", write_truncated_and_fail)
        run_stream()
    interrupt_next_manifest_upload(monkeypatch)
    with pytest.raises(StreamingQueryException, match="simulated interruption"):
        run_stream()
    assert rows(archive.read()) == []
    run_stream()
    assert rows(archive.read(), "review_id") == [(f"r{n}",) for n in range(5)]
    assert rows(landing.read(), "review_id") == [(f"r{n}",) for n in range(5)]
    assert landing.listing().count() == 3
