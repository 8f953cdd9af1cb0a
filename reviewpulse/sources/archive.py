"""Parquet archive of all scored batches, partitioned by UTC processing date.

Each part is a ``write_id=<id>/run_date=<date>`` directory, so filtering on ``run_date`` enables
partition pruning. Batches share files, because a directory per batch would create one small
file for every hundred reviews.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reviewpulse.functions.times import utc_date
from reviewpulse.operators.merge import prune_by_keys
from reviewpulse.operators.skew import skew_safe_join
from reviewpulse.schemas import ARCHIVE
from reviewpulse.session import create_local_df
from reviewpulse.sources.table import Increment, Table, Version, without

ROWS_PER_FILE = 1_000_000

_BATCH_COPY_KEY = ["run_date", "batch_file"]
_RUN_KEY = [*_BATCH_COPY_KEY, "processed_at"]
_PARTITION_COLUMNS = ["run_date", "write_id"]


class Archive(Table):
    """A table that stores at most one copy of each batch per processing date."""

    def __init__(
        self, spark: SparkSession, path: str, rows_per_file: int = ROWS_PER_FILE
    ) -> None:
        super().__init__(spark, path, ARCHIVE.schema)
        self.rows_per_file = rows_per_file

    def read(self, version: Version | None = None) -> DataFrame:
        return (
            super()
            .read(version)
            .where(F.isnotnull("review_id"))
            .select(*ARCHIVE.columns)
        )

    def put(
        self,
        batches: DataFrame,
        runs: DataFrame | None = None,
        increment: Increment | None = None,
    ) -> None:
        """Upsert scored batches, keeping the latest run by ``processed_at`` per file and date.

        ``runs`` lists the ``batch_file`` and ``processed_at`` of all runs, including those that
        accepted no reviews. An empty run is stored as a tombstone (a null-id row hidden from
        readers) so that it still supersedes earlier runs. Only parts containing a superseded
        copy are rewritten; usually there are none.
        """
        incoming = self._conform(_with_run_date(batches))
        latest_ts = F.max("processed_at").alias("processed_at")
        latest_runs = (
            (incoming if runs is None else _with_run_date(runs))
            .groupBy(*_BATCH_COPY_KEY)
            .agg(latest_ts)
        )

        def apply_upsert(base: Version) -> list[str]:
            runs_to_write, stale_parts = self._against_held(latest_runs, base)
            upserts = skew_safe_join(incoming, runs_to_write, _RUN_KEY, "left_semi")
            if runs is not None:
                tombstones = runs_to_write.join(
                    incoming.select(*_RUN_KEY).distinct(), _RUN_KEY, "left_anti"
                )
                upserts = upserts.unionByName(tombstones, allowMissingColumns=True)
            retained = self._conform(
                skew_safe_join(
                    self._read_parts(stale_parts),
                    runs_to_write,
                    _BATCH_COPY_KEY,
                    "anti",
                )
            )
            rebalanced = upserts.unionByName(retained).hint("rebalance", "run_date")
            return [*without(base.parts, stale_parts), *self._write_parts(rebalanced)]

        self._commit(apply_upsert, increment)

    def withdraw(self, files: DataFrame) -> None:
        """Delete every copy of each given ``batch_file``, rewriting only the affected parts."""

        def apply_delete(base: Version) -> list[str]:
            matched = self._held_copies(base.parts, files).join(
                files, "batch_file", "left_semi"
            )
            affected_parts = [
                _partition_path(*row)
                for row in matched.select(*_PARTITION_COLUMNS).distinct().collect()
            ]
            retained = skew_safe_join(
                self._read_parts(affected_parts), files, ["batch_file"], "left_anti"
            )
            return [*without(base.parts, affected_parts), *self._write_parts(retained)]

        self._commit(apply_delete)

    def compact(self) -> DataFrame:
        """Compact each date that has more files than its row count requires.

        The new files are committed only if their row counts match the old ones. Returns
        ``files_before`` and ``files_after`` per ``run_date``.
        """
        base = self.version()
        stats_before = self._layout(base.parts)
        target_counts = {
            day: math.ceil(stats.n_rows / self.rows_per_file)
            for day, stats in stats_before.items()
        }
        to_compact = {
            day: n for day, n in target_counts.items() if n < stats_before[day].n_files
        }
        stats_after = dict(stats_before)
        if to_compact:
            old_parts = [
                part for part in base.parts if _parse_partition_date(part) in to_compact
            ]
            repartitioned = _repartition_for_write(
                self._read_parts(old_parts), to_compact
            )
            new_parts = self._write_parts(repartitioned, split_files=False)
            new_stats = self._layout(new_parts)
            for day in to_compact:
                if (
                    day not in new_stats
                    or new_stats[day].n_rows != stats_before[day].n_rows
                ):
                    raise RuntimeError(
                        f"compacting would change the row count of {day}"
                    )
            self._swap(old_parts, new_parts)
            stats_after |= new_stats
        file_counts = [
            (day, stats_before[day].n_files, stats_after[day].n_files)
            for day in stats_before
        ]
        return create_local_df(
            self.spark,
            file_counts,
            "run_date date, files_before long, files_after long",
        )

    def _layout(self, parts: Sequence[str]) -> dict[date, Row]:
        """Return ``n_files`` and ``n_rows`` for each date."""
        daily_stats = (
            self._read_parts(parts)
            .select("run_date", F.input_file_name().alias("file"))
            .groupBy("run_date")
            .agg(
                F.count_distinct("file").alias("n_files"), F.count("*").alias("n_rows")
            )
        )
        return {row.run_date: row for row in daily_stats.collect()}

    def _against_held(
        self, incoming_runs: DataFrame, version: Version
    ) -> tuple[DataFrame, list[str]]:
        """Return the incoming runs with no newer archived copy, and the parts they make stale."""
        if not version.parts:
            return incoming_runs, []
        dates = {
            row.run_date
            for row in incoming_runs.select("run_date").distinct().collect()
        }
        candidate_parts = [
            part for part in version.parts if _parse_partition_date(part) in dates
        ]
        conflicts = self._held_copies(candidate_parts, incoming_runs).join(
            incoming_runs, _BATCH_COPY_KEY
        )
        is_stale = F.col("held_at") <= F.col("processed_at")
        parts = (
            conflicts.groupBy(*_PARTITION_COLUMNS).agg(F.bool_or(is_stale)).collect()
        )
        runs_to_write = (
            incoming_runs.join(conflicts.where(~is_stale), _BATCH_COPY_KEY, "left_anti")
            if parts
            else incoming_runs
        )
        return runs_to_write, [
            _partition_path(*part) for *part, has_stale_copy in parts if has_stale_copy
        ]

    def _held_copies(self, parts: Sequence[str], files: DataFrame) -> DataFrame:
        pruned = prune_by_keys(self._read_parts(parts), files, ["batch_file"])
        return pruned.groupBy("write_id", *_BATCH_COPY_KEY).agg(
            F.max("processed_at").alias("held_at")
        )

    def _all_parts(self) -> list[str]:
        return self.folder.find(_partition_path("*", "*"))

    def _write_parts(self, df: DataFrame, split_files: bool = True) -> list[str]:
        write_id = f"w{uuid.uuid4().hex}"
        max_rows = self.rows_per_file if split_files else 0
        writer = self._conform(df).write.option("maxRecordsPerFile", max_rows)
        writer.parquet(self.folder / f"write_id={write_id}", partitionBy="run_date")
        return self.folder.find(_partition_path("*", write_id))

    def _read_parts(self, parts: Sequence[str], **options: str) -> DataFrame:
        if not parts:
            return super()._read_parts(parts).withColumn("write_id", F.lit(""))
        return super()._read_parts(parts, basePath=self.folder.path, **options)


def _with_run_date(df: DataFrame) -> DataFrame:
    return df.withColumn("run_date", utc_date("processed_at"))


def _repartition_for_write(df: DataFrame, files_per_date: dict[date, int]) -> DataFrame:
    file_counts = list(files_per_date.values())
    date_index = (
        F.array_position(F.lit(list(files_per_date)), F.col("run_date")) - 1
    ).cast("int")
    offset = F.get(F.lit(list(accumulate(file_counts, initial=0))), date_index)
    partition_id = offset + F.pmod(
        F.hash(*ARCHIVE.key), F.get(F.lit(file_counts), date_index)
    )
    return df.repartitionById(sum(file_counts), partition_id)


def _partition_path(run_date: date | str, write_id: str) -> str:
    return f"write_id={write_id}/run_date={run_date}"


def _parse_partition_date(part: str) -> date:
    return date.fromisoformat(part.rpartition("=")[2])
