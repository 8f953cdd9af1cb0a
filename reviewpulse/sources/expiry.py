"""Retention cleanup that bounds the disk usage of frequently rewritten tables during a job."""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reviewpulse.sources.files import Folder

RETAINED_VERSIONS = 8
_RETAINED_VERSIONS_CONF_KEY = "spark.reviewpulse.keptVersions"


class RetentionManager:
    """Deletes superseded parts of a table, limited to those written by this process.

    Readers must finish before ``retained_versions`` further versions are committed.
    """

    def __init__(self, folder: Folder, retained_versions: int) -> None:
        self._folder = folder
        self._kept_versions = retained_versions
        self._lock = threading.Lock()
        self._write_of: dict[str, str] = {}
        self._in_use: set[str] = set()
        self._unused_since: dict[str, int] = {}
        self._latest = 0

    def written(self, write_dir: str, parts: Sequence[str]) -> None:
        """Track the parts in the new directory ``write_dir``, or delete it if it has none."""
        with self._lock:
            self._write_of |= dict.fromkeys(parts, write_dir)
        if not parts:
            self._folder.remove(write_dir)

    def published(self, version: int, parts: Sequence[str]) -> None:
        """Record a new table version and delete unreferenced parts past the retention window."""
        with self._lock:
            if version < self._latest:
                return
            self._unused_since |= dict.fromkeys(self._in_use.difference(parts), version)
            self._in_use, self._latest = self._write_of.keys() & parts, version
            for part, unused_since in list(self._unused_since.items()):
                if version - unused_since >= self._kept_versions:
                    del self._unused_since[part]
                    write_dir = self._write_of.pop(part)
                    self._folder.remove(
                        part if write_dir in self._write_of.values() else write_dir
                    )


_MANAGERS_BY_TABLE: dict[str, RetentionManager] = {}


def get_retention_manager(spark: SparkSession, path: str) -> RetentionManager:
    """Return the process-wide ``RetentionManager`` for the table at ``path``."""
    if path not in _MANAGERS_BY_TABLE:
        retained_versions = int(
            spark.conf.get(_RETAINED_VERSIONS_CONF_KEY, str(RETAINED_VERSIONS))
        )
        _MANAGERS_BY_TABLE.setdefault(
            path, RetentionManager(Folder(spark, path), retained_versions)
        )
    return _MANAGERS_BY_TABLE[path]
