"""Replay historical data through an incremental job to simulate live arrival.

A table is split on a non-null timestamp column into consecutive periods of roughly equal size.
Rows with the same timestamp stay in the same period, and the split does not shuffle rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewpulse.operators.ranking import rank_all
from reviewpulse.sources.files import escape_glob
from reviewpulse.sources.scratch import create_scratch_folder
from reviewpulse.streaming.job import StreamJob

ROWS_PER_FILE = 100_000
ROWS_PER_PERIOD = 10_000_000


def split_into_periods(
    df: DataFrame, time_col: str, n_periods: int = 2
) -> list[DataFrame]:
    """Return one DataFrame per period, in chronological order."""
    start_conditions = [
        F.lit(True),
        *_period_start_conditions(df, time_col, n_periods),
        F.lit(False),
    ]
    return [
        df.where(started & ~next_started)
        for started, next_started in pairwise(start_conditions)
    ]


def split_into_chunks(
    df: DataFrame, order_by: Sequence[str], max_rows: int
) -> list[DataFrame]:
    """Split by ``order_by`` into two or more chunks of at most ``max_rows``. Ties may be split."""
    ranked_df = rank_all(df, order_by)
    n_rows = ranked_df.count()
    chunk_size = min(max_rows, (n_rows + 1) // 2) or 1
    chunk_filters = (
        F.col("rank_no").between(n + 1, n + chunk_size)
        for n in range(0, n_rows, chunk_size)
    )
    return [
        ranked_df.where(chunk_filter).drop("rank_no") for chunk_filter in chunk_filters
    ]


def replay(
    df: DataFrame,
    time_col: str,
    make_job: Callable[[DataFrame], StreamJob],
    n_periods: int = 2,
    max_files: int | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Stream ``df`` through ``make_job(stream)``, restarting the job for each period.

    Uses ``n_periods`` periods, or more if they would exceed roughly ``ROWS_PER_PERIOD`` rows.
    ``max_files`` further limits micro-batch size, but loses ordering within a period.
    """
    spark, n_periods = df.sparkSession, max(
        n_periods, df.count() // ROWS_PER_PERIOD + 1
    )
    scratch_dir = create_scratch_folder(spark, "replay")
    try:
        period = sum(
            (
                started.cast("int")
                for started in _period_start_conditions(df, time_col, n_periods)
            ),
            F.lit(0),
        )
        (
            df.withColumn("period", F.lpad(period.cast("string"), 6, "0"))
            .write.option("maxRecordsPerFile", rows_per_file)
            .parquet(scratch_dir / "waiting", partitionBy="period")
        )
        scratch_dir.create("arrived")
        reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        job = make_job(reader.parquet(escape_glob(scratch_dir / "arrived")))
        for partition_path in scratch_dir.find("waiting/period=*"):
            scratch_dir.move(
                partition_path, partition_path.replace("waiting/period=", "arrived/")
            )
            job.drain()
        job.finish()
    finally:
        scratch_dir.discard()


def _period_start_conditions(
    df: DataFrame, time_col: str, n_periods: int
) -> list[Column]:
    """Return a predicate for each period after the first, true for rows in or after that period.

    There are ``n_periods`` periods, or one per distinct timestamp if there are fewer of those.
    """
    timestamps_df = df.select(F.unix_micros(time_col).alias("micros"))
    period_ends = _period_ends(timestamps_df, n_periods)
    if len(period_ends) < n_periods - 1:
        # Quantiles coincide when many rows share a timestamp.
        period_ends = _period_ends(timestamps_df.distinct(), n_periods)
    return [F.col(time_col) > F.timestamp_micros(F.lit(end)) for end in period_ends]


def _period_ends(timestamps_df: DataFrame, n_periods: int) -> list[int]:
    quantiles = [(i + 1) / n_periods for i in range(n_periods)]
    return sorted(
        set(
            timestamps_df.agg(F.percentile_approx("micros", quantiles)).first()[0] or []
        )
    )[:-1]
