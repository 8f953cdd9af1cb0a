"""Materialization of intermediate results in a scratch directory shared by all executors.

A materialized result survives executor loss, is computed once regardless of how many steps read
it, and gives downstream steps a truncated query plan with accurate size statistics.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reviewpulse.sources.files import (
    NO_SUCCESS_MARKER,
    Folder,
    TemporaryFolder,
    escape_glob,
)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_folders: ContextVar[list[TemporaryFolder]] = ContextVar("folders_of_scope")


def shared_root(spark: SparkSession) -> str:
    """Return the shared scratch root, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="reviewpulse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(f"file:{temp_dir}")
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    """Create an empty directory under the shared root, kept until the application exits."""
    return TemporaryFolder(spark, shared_root(spark), prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and read them back.

    The files are kept until the enclosing ``scratch_scope`` or, without one, the application exits.
    """
    folder = create_scratch_folder(rows.sparkSession, "result")
    _scope_folders.get([]).append(folder)
    return _write_and_read(rows, folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's materialized results on exit, so long-running jobs don't leak storage."""
    folders: list[TemporaryFolder] = []
    token = _scope_folders.set(folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in folders:
            folder.discard()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the block exits."""
    folder = create_scratch_folder(rows.sparkSession, "stage")
    try:
        yield _write_and_read(rows, folder)
    finally:
        folder.discard()


def _write_and_read(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.options(**NO_SUCCESS_MARKER).parquet(folder / "rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(
        escape_glob(folder / "rows")
    )
