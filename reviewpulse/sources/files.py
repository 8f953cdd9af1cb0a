"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

MIN_BYTES_TO_REPARTITION = 2**20
MAX_FILES_TO_INSPECT = 32

# Writer options that skip the _SUCCESS marker, for output only read after the write returns.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, for readers that expand globs."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def arrow_uri(folder: Folder) -> str:
    """Return the folder's URI in the form that pyarrow file systems accept."""
    return re.sub("^s3a:", "s3:", folder.uri())


def repartition_for_parallelism(source_df: DataFrame) -> DataFrame:
    """Repartition a Parquet source that has too few row groups to use more than half the cores.

    Each row group is read by a single task. Large tables have enough and are not shuffled.
    """
    spark = source_df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    uris = source_df.inputFiles()
    if len(uris) > min(cores // 2, MAX_FILES_TO_INSPECT):
        return source_df
    sizes = list(
        islice((size for uri in uris for size in _row_group_bytes(spark, uri)), cores)
    )
    should_repartition = (
        2 * len(sizes) <= cores and sum(sizes) >= MIN_BYTES_TO_REPARTITION
    )
    return source_df.repartition(cores) if should_repartition else source_df


def _row_group_bytes(spark: SparkSession, uri: str) -> Iterator[int]:
    path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(
        _get_jvm_class(spark, "java.net.URI")(uri)
    )
    reader = _get_jvm_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    row_groups = reader.readFooter(spark._jsc.hadoopConfiguration(), path).getBlocks()
    return (
        row_groups.get(index).getTotalByteSize() for index in range(len(row_groups))
    )


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


class Folder:
    """A directory that may not exist yet. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._make_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")
        hadoop_path = self._make_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> str:
        return posixpath.join(self.path, name)

    def _at(self, name: str):
        return self._make_path(self / name)

    def uri(self) -> str:
        """Return the directory's URI with special characters percent-encoded."""
        return self._at("").toUri().toASCIIString()

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._at(name))

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under ``name``."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob pattern such as ``a=*/b``."""
        matches = self._fs.globStatus(
            self._make_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return sorted(
            m.getPath().toString().removeprefix(self / "") for m in matches or []
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def upload(self, name: str, content: bytes) -> None:
        """Create a small file in place. An interrupted write may leave a partial file."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        """Atomically create a small text file.

        If several writers use the same name, one succeeds and the rest get ``FileExistsError``.
        """
        temp_name = posixpath.join(
            posixpath.dirname(name), f"_draft-{uuid.uuid4().hex}"
        )
        self.upload(temp_name, text.encode())
        try:
            self._reveal(temp_name, name)
        finally:
            self.remove(temp_name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            error_type = FileExistsError if self.exists(new_name) else OSError
            raise error_type(f"could not rename {self / name} to {self / new_name}")

    def remove(self, name: str) -> None:
        self._fs.delete(self._at(name), True)

    def _reveal(self, temp_name: str, name: str) -> None:
        """Publish a temporary file under its final name without overwriting.

        HDFS refuses to rename onto an existing file. A local rename would overwrite it, so local
        files are hard-linked instead.
        """
        temp_uri = self._fs.resolvePath(self._at(temp_name)).toUri()
        if temp_uri.getScheme() != "file":
            self.move(temp_name, name)
            return
        local_path = temp_uri.getPath()
        os.link(
            local_path,
            posixpath.join(posixpath.dirname(local_path), posixpath.basename(name)),
        )


class TemporaryFolder(Folder):
    """A new, uniquely named directory under ``parent``, deleted on discard or when Spark exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}"))
        self.create()
        self._fs.deleteOnExit(self._at(""))

    def discard(self) -> None:
        self.remove("")
        self._fs.cancelDeleteOnExit(self._at(""))
