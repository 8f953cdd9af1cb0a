"""Test that table and archive writes are atomic and applied exactly once."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reviewpulse.sources import scratch
from reviewpulse.sources.archive import Archive
from tests.support import utc_timestamp, make_fact, rows, table


def ids(df) -> list[int]:
    return [row_id for (row_id,) in rows(df)]


def make_batch_df(spark, batch_file: str, processed_at: str, *review_ids: str):
    facts = table(
        spark,
        "stored_reviews",
        [make_fact(i, processed_at=utc_timestamp(processed_at)) for i in review_ids],
    )
    return facts.withColumns(
        {"batch_file": F.lit(batch_file), "review_text_clean": F.col("review_text")}
    )


def test_rerun_overwrites_only_matching_batch_and_run_date(spark, tmp_path):
    archive = Archive(spark, str(tmp_path / "odd [name] 50%"))
    archive.put(
        make_batch_df(spark, "a", "10:00", "r1", "r2").union(
            make_batch_df(spark, "b", "10:00", "r1")
        )
    )
    archive.put(make_batch_df(spark, "c", "11:00", "r3"))
    unaffected_part = archive.version().parts[-1]
    archive.put(make_batch_df(spark, "a", "23:59:59", "r2"))
    archive.put(make_batch_df(spark, "a", "2026-05-02", "r2"))
    first_date = date(2026, 5, 1)
    second_date = date(2026, 5, 2)
    assert rows(
        archive.read(), "run_date", "batch_file", "review_id", "processed_at"
    ) == [
        (first_date, "a", "r2", utc_timestamp("23:59:59")),
        (first_date, "b", "r1", utc_timestamp("10:00")),
        (first_date, "c", "r3", utc_timestamp("11:00")),
        (second_date, "a", "r2", utc_timestamp("2026-05-02")),
    ]
    assert unaffected_part in archive.version().parts


def test_archive_keeps_latest_run_per_day_regardless_of_write_order(spark, store):
    def put_and_read(processed_at: str, *review_ids: str) -> list[tuple]:
        run_df = make_batch_df(spark, "a", processed_at, "any")
        store.archive.put(make_batch_df(spark, "a", processed_at, *review_ids), run_df)
        return rows(store.archive.read(), "review_id")

    assert (
        put_and_read("15:00", "newer") == put_and_read("13:00", "older") == [("newer",)]
    )
    assert put_and_read("17:00") == put_and_read("16:00", "older") == []
    assert put_and_read("18:00", "newest") == [("newest",)]


def test_compaction_resizes_files_and_preserves_rows(spark, store):
    small_file_archive, large_file_archive = (
        Archive(spark, store.archive.folder.path, size) for size in (10, 30)
    )
    small_file_archive.put(make_batch_df(spark, "a", "10:00", *map(str, range(90))))
    small_file_archive.put(make_batch_df(spark, "b", "2026-05-02", "r1"))
    expected_rows = rows(small_file_archive.read())
    already_compact_part = small_file_archive.version().parts[-1]
    assert rows(large_file_archive.compact()) == [
        (date(2026, 5, 1), 9, 3),
        (date(2026, 5, 2), 1, 1),
    ]
    assert already_compact_part in large_file_archive.version().parts
    assert rows(large_file_archive.read()) == expected_rows


def test_compaction_aborts_on_row_count_mismatch(spark, store, monkeypatch):
    for batch_file in "abc":
        store.archive.put(make_batch_df(spark, batch_file, "10:00", "r1"))
    write_parts = store.archive._write_parts
    monkeypatch.setattr(
        store.archive, "_write_parts", lambda df, **_: write_parts(df.limit(2))
    )
    with pytest.raises(RuntimeError, match="row count"):
        store.archive.compact()
    assert store.archive.read().count() == 3


def test_staged_files_use_shared_dir_and_are_deleted_on_exit(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with scratch.staged(spark.range(3)) as staged_df:
        files = [Path(uri.removeprefix("file://")) for uri in staged_df.inputFiles()]
        assert ids(staged_df) == [0, 1, 2]
        assert all(file.is_relative_to(shared_dir) and file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
