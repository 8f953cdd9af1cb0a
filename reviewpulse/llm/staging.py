"""Staging of corpus-sized intermediate tables in scratch storage shared by all executors."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewpulse.operators.skew import fits_broadcast
from reviewpulse.session import shuffle_partitions
from reviewpulse.sources.files import TemporaryFolder, escape_glob
from reviewpulse.sources.scratch import create_scratch_folder

MAX_BROADCAST_ID_BYTES = 16 * 2**20

# Keep row groups small: a row can be megabytes, and readers and writers buffer a whole group.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}
# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration for actions run in the ``with`` block."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


class StagingArea:
    """Tracks the staged tables of one computation. As a context manager, deletes them on exit."""

    def __init__(self) -> None:
        self._folders: list[TemporaryFolder] = []

    def __enter__(self) -> StagingArea:
        return self

    def __exit__(self, *_) -> None:
        for folder in self._folders:
            folder.discard()

    def write(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as Parquet and read it back; the copy survives executor loss."""
        spark = df.sparkSession
        folder = create_scratch_folder(spark, "corpus")
        self._folders.append(folder)
        with settings(spark, _SHUFFLE_CLEANUP_CONF):
            df.write.options(**PARQUET_OPTIONS).parquet(folder / "rows")
        return spark.read.schema(df.schema).parquet(escape_glob(folder / "rows"))

    def advance(self, df: DataFrame) -> DataFrame:
        """Stage the next state of an iteration and delete all previously staged tables."""
        staged_df = self.write(df)
        while len(self._folders) > 1:
            self._folders.pop(0).discard()
        return staged_df


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in scratch storage for the lifetime of the application."""
    return StagingArea().write(df)


def stage_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Like ``stage``, but bucketed, so that a join on ``key`` shuffles only the other side.

    Spark stores bucketing metadata only in its catalog. The catalog entry is dropped immediately,
    but the files remain.
    """
    spark = df.sparkSession
    table_name = f"staged_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(shuffle_partitions(spark), key).options(
        **PARQUET_OPTIONS
    )
    writer.saveAsTable(
        table_name, "parquet", path=create_scratch_folder(spark, "corpus") / "rows"
    )
    try:
        return spark.table(table_name).select(*df.columns)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def filter_by_id(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    """Filter ``docs`` with a ``left_semi`` or ``left_anti`` join on ``doc_id``.

    The ids are broadcast if their measured size is small enough, to avoid shuffling the text.
    """
    ids_df = ids_df.select("doc_id")
    can_broadcast = fits_broadcast(ids_df, MAX_BROADCAST_ID_BYTES)
    filter_df = (F.broadcast(ids_df) if can_broadcast else ids_df).alias("wanted")
    return docs.alias("docs").join(
        filter_df, F.col("docs.doc_id") == F.col("wanted.doc_id"), how
    )
