"""The landing zone: JSON Lines files of raw reviews, each identified by a canonical name.

A file's name is its path relative to the landing directory. Batch files may also be stored in a
subdirectory for the date in their name, which is where this library writes them. Paths can thus
be derived from names, so reading specific files requires no directory listing.

Spark's writers cannot set output file names, and its file index is held on the driver. Files are
therefore written, located and listed in executor tasks, using pyarrow file systems.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewpulse.functions.payloads import (
    STRICT_JSON_OPTIONS,
    quote_numeric_text_fields,
)
from reviewpulse.schemas import COLUMN_BY_JSON_KEY, REVIEW_MESSAGE
from reviewpulse.session import copy_session, create_local_df
from reviewpulse.sources.files import Folder, arrow_uri, escape_glob
from reviewpulse.sources.scratch import materialize

MAX_FILES_PER_INCREMENT = 10_000

# Spark skips, decompresses or cannot open files with certain names (``_a``, ``a.gz``, ``a:b``).
# ``write`` URL-encodes and prefixes any name not matching this pattern, and readers decode it.
_PLAIN_NAME_PATTERN = r"^[A-Za-z0-9][A-Za-z0-9_.-]*\.(jsonl|json|txt)\z"
_ENCODED_PREFIX = "encoded~"
_DATED_NAME_PATTERN = r"^(batch_(\d{8})T.*)"
_DATE_DIR_PREFIX_PATTERN = r"^(\d{8})/(?=batch_\1T[^/]*\z)"

# In-progress uploads, commit markers, and paths that escape the directory or are invalid.
_IGNORED_PATH_PATTERN = (
    r"(^|/)([./]|\z|_SUCCESS\z|_temporary/|_spark_metadata/)|\._COPYING_\z|\x00"
)
_MAX_NAME_BYTES = 255
# Manually copied files with names that Spark's readers skip or reject.
_SPARK_UNREADABLE_PATH_PATTERN = r"(^|/)_|:"

# By default a stream skips files over a week older than the latest, such as late-arriving copies.
_UNLIMITED_FILE_AGE = "36500d"

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

_FileProcessor = Callable[[FileSystem, str, pa.RecordBatch], Iterator[list[tuple]]]


class Landing:
    """Reads and writes a landing directory and its subdirectories.

    A line containing a JSON object yields one review, and an array yields one per object. Blank
    lines are skipped. Any other line yields an all-null review, so it is counted and rejected.

    Files are never renamed on object storage URIs such as ``s3a://``. Pass ``renames=False`` for
    the same behavior on a bucket mounted as a directory.
    """

    def __init__(self, spark: SparkSession, path: str, renames: bool = True) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._renames = renames

    def listing(self) -> DataFrame:
        """List each file's ``batch_file`` and ``size_bytes``, scanning directories in parallel."""

        def expand_directories(fs: FileSystem, root: str, entries: pa.RecordBatch):
            yield [tuple(entry.values()) for entry in entries.drop_null().to_pylist()]
            for path in entries.filter(entries["size_bytes"].is_null())[
                "path"
            ].to_pylist():
                selector = FileSelector(
                    root + path, allow_not_found=True, recursive=bool(path)
                )
                yield [
                    (f.path.removeprefix(root), f.size)
                    for f in fs.get_file_info(selector)
                ]

        schema = "path string, size_bytes long"
        top_level_df = self._in_tasks(
            create_local_df(self.spark, [("", None)], schema),
            expand_directories,
            schema,
        )
        entries_df = self._in_tasks(
            top_level_df.repartition(self._cores), expand_directories, schema
        )
        files_df = entries_df.where(
            F.isnotnull("size_bytes") & _is_valid_landing_path(F.col("path"))
        )
        return files_df.select(
            _path_to_batch_name(F.col("path")).alias("batch_file"), "size_bytes"
        )

    def locate(self, requested_df: DataFrame) -> DataFrame:
        """Look up ``path`` and ``landed_at`` for each distinct ``batch_file``; null if missing."""

        def resolve_paths(fs: FileSystem, root: str, batch: pa.RecordBatch):
            def find_first_file(paths: list[str]) -> tuple:
                candidates = zip(
                    paths, fs.get_file_info([root + path for path in paths])
                )
                return next(
                    ((path, f.mtime) for path, f in candidates if f.is_file),
                    (None, None),
                )

            yield [
                (row["batch_file"], *find_first_file(row["paths"]))
                for row in batch.to_pylist()
            ]

        name = F.col("batch_file")
        candidate_paths = F.filter(
            F.array_distinct(F.array(_batch_name_to_path(name), name)),
            lambda path: _is_valid_landing_path(path)
            & (_path_to_batch_name(path) == name),
        )
        candidates_df = (
            requested_df.select(name).distinct().withColumn("paths", candidate_paths)
        )
        return self._in_tasks(
            candidates_df,
            resolve_paths,
            "batch_file string, path string, landed_at timestamp",
        )

    def require(self, requested: DataFrame | Sequence[str]) -> DataFrame:
        """Like ``locate``, but raise if no name is given or any requested file is missing."""
        if not isinstance(requested, DataFrame):
            requested = create_local_df(
                self.spark, [(name,) for name in requested], "batch_file string"
            )
        located_df = materialize(self.locate(requested))
        first_row = located_df.orderBy(F.isnotnull("path"), "batch_file").first()
        if not first_row or not first_row.batch_file:
            raise ValueError("the name of an input file is required")
        if first_row.path is None:
            raise FileNotFoundError(
                f"not in {self.folder.path}: {first_row.batch_file}"
            )
        return located_df

    def read(self) -> DataFrame:
        """Read all reviews, with ``batch_file`` and the file modification time as ``landed_at``.

        Like ``stream``, this skips names starting with ``_`` as in-progress uploads. Such files
        can still be read explicitly by name.
        """
        return self._reviews(
            _configure_json_reader(self.spark.read).load(escape_glob(self.folder.path))
        )

    def read_files(self, names: Sequence[str]) -> DataFrame:
        """Read reviews from the named files, all of which must exist."""
        return self.read_located(self.require(names))

    def read_wanted(self, requested_df: DataFrame) -> DataFrame:
        """Read reviews from the files in the ``batch_file`` column, ignoring missing files."""
        return self.read_located(self.locate(requested_df))

    def read_located(self, located_df: DataFrame) -> DataFrame:
        """Read reviews from the files found by ``locate``, without accessing any others."""
        paths = _collect_paths(located_df)
        readable_paths = [
            path
            for path in paths
            if not re.search(_SPARK_UNREADABLE_PATH_PATTERN, path)
        ]
        reviews_df = self._reviews(
            _configure_json_reader(self._session.read).load(
                self._addresses(readable_paths)
            )
        )
        if len(readable_paths) == len(paths):
            return reviews_df
        lines_df = self._lines_by_tasks(
            located_df.where(F.col("path").rlike(_SPARK_UNREADABLE_PATH_PATTERN))
        )
        return reviews_df.union(_parse_reviews(lines_df))

    def read_in_order(
        self, written_df: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        """Read reviews from files created by ``write``, adding a ``line_order`` sort key.

        ``written_df`` must contain ``batch_file`` and the ``order_by`` columns. Files are read
        whole to assign line numbers; ingestion keeps them small.
        """
        paths = _collect_paths(
            written_df.select(_batch_name_to_path(F.col("batch_file")).alias("path"))
        )
        files_df = self._session.read.text(self._addresses(paths), wholetext=True)
        contents_df = files_df.select(self._batch_file(), _landed_at(), "value").join(
            written_df, "batch_file"
        )
        lines_df = contents_df.select(
            "*", F.posexplode(F.split("value", "\n")).alias("line_no", "line")
        )
        return _parse_reviews(
            lines_df, F.struct(*order_by, "line_no").alias("line_order")
        )

    def read_lines(self) -> DataFrame:
        """Read the raw lines of all files as ``value``, with their ``batch_file``."""
        lines_df = self.spark.read.text(
            escape_glob(self.folder.path), recursiveFileLookup=True
        )
        return lines_df.select("value", self._batch_file())

    def stream(self, max_files: int = MAX_FILES_PER_INCREMENT) -> DataFrame:
        """Like ``read``, but stream new files, oldest first, up to ``max_files`` per trigger."""
        reader = _configure_json_reader(self._session.readStream)
        reader = reader.options(
            maxFileAge=_UNLIMITED_FILE_AGE, maxFilesPerTrigger=max_files
        )
        return self._reviews(reader.load(escape_glob(self.folder.path)))

    def write(self, contents_df: DataFrame) -> None:
        """Write each row's ``file_text`` verbatim to the file named by ``batch_file``.

        Files are published atomically, by a rename or, on object storage, by the upload itself.
        Writes are idempotent, and different content under an existing name is an error. A client
        that fails mid-upload may still leave a partial file, which is overwritten on retry.
        """
        rename_fs_types = ("local", "hdfs") if self._renames else ()

        def write_files(fs: FileSystem, root: str, batch: pa.RecordBatch):
            use_rename = fs.type_name in rename_fs_types
            for path, text in zip(
                batch["path"].to_pylist(), batch["file_text"], strict=True
            ):
                target, content = root + path, text.as_buffer()
                if fs.get_file_info(target).type != FileType.NotFound:
                    with fs.open_input_file(target) as existing_file:
                        existing_content = existing_file.read_buffer()
                    if existing_content == content:
                        continue
                    if (
                        use_rename
                        or existing_content != content[: existing_content.size]
                    ):
                        raise FileExistsError(f"{target} holds another batch")
                write_path = target
                parent = target.rpartition("/")[0]
                if fs.type_name in ("local", "hdfs"):
                    fs.create_dir(parent)
                if use_rename:
                    write_path = f"{parent}/.draft-{uuid.uuid4().hex}"
                with fs.open_output_stream(write_path, compression=None) as file:
                    file.write(content)
                if write_path != target:
                    fs.move(write_path, target)
            yield [(batch.num_rows,)]

        self.folder.create()
        files_df = contents_df.select(
            _batch_name_to_path(F.col("batch_file")).alias("path"), "file_text"
        )
        counts_df = self._in_tasks(files_df, write_files, "n_files long")
        counts_df.write.format("noop").mode("append").save()

    @property
    def _cores(self) -> int:
        return self.spark.sparkContext.defaultParallelism

    @property
    def _session(self) -> SparkSession:
        """A session that caps listing parallelism, avoiding one task per file just to stat it."""
        return copy_session(
            self.spark, {_LISTING_PARALLELISM_SETTING: str(self._cores)}
        )

    def _in_tasks(
        self, df: DataFrame, processor: _FileProcessor, schema: str
    ) -> DataFrame:
        """Apply ``processor(fs, root, batch)`` to each Arrow batch of ``df`` on the executors."""
        row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
        uri = arrow_uri(self.folder)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            for batch in batches:
                for results in processor(fs, root.rstrip("/") + "/", batch):
                    yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

        return df.mapInArrow(process_partition, schema)

    def _lines_by_tasks(self, located_df: DataFrame) -> DataFrame:
        def read_file_lines(fs: FileSystem, root: str, batch: pa.RecordBatch):
            for file in batch.to_pylist():
                stream = fs.open_input_stream(root + file["path"])
                with io.TextIOWrapper(stream, "utf-8-sig", "replace") as reader:
                    while lines := reader.readlines(2**20):
                        yield [
                            (file["batch_file"], file["landed_at"], line)
                            for line in lines
                        ]

        return self._in_tasks(
            located_df,
            read_file_lines,
            "batch_file string, landed_at timestamp, line string",
        )

    def _addresses(self, paths: Sequence[str]) -> list[str]:
        return [escape_glob(self.folder / path) for path in paths]

    def _reviews(self, source_df: DataFrame) -> DataFrame:
        reviews_df = source_df.select(
            self._batch_file(), *REVIEW_MESSAGE.columns, _landed_at()
        )
        return reviews_df.withColumnsRenamed(COLUMN_BY_JSON_KEY)

    def _batch_file(self) -> Column:
        """Return a column with the canonical name of each row's source file."""
        depth = len(re.findall("[^/]+", self.folder.path))
        relative_path = F.regexp_replace(
            "_metadata.file_path", f"^(?:[^/]++/++){{{depth}}}(.*)", "$1"
        )
        # A plus sign is literal in a URI, but ``url_decode`` would decode it as a space.
        path = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
        return _path_to_batch_name(path).alias("batch_file")


def _collect_paths(files_df: DataFrame) -> list[str]:
    """Collect non-null paths to the driver; Spark's readers need the list for the whole read."""
    return files_df.select("path").dropna().toArrow()["path"].to_pylist()


def _configure_json_reader(reader):
    options = {**STRICT_JSON_OPTIONS, "recursiveFileLookup": "true"}
    return reader.format("json").schema(REVIEW_MESSAGE.schema).options(**options)


def _parse_reviews(lines_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Parse each ``line`` into reviews, matching the behavior of Spark's JSON reader."""
    array_schema = f"array<{REVIEW_MESSAGE.schema.simpleString()}>"
    parsed = F.array(
        F.from_json(
            quote_numeric_text_fields(F.col("line")), array_schema, STRICT_JSON_OPTIONS
        )
    )
    valid_arrays = F.filter(parsed, lambda reviews: F.forall(reviews, F.isnotnull))
    reviews = F.coalesce(F.get(valid_arrays, 0), F.from_json(F.lit("{}"), array_schema))
    return (
        lines_df.where(F.col("line").rlike(r"[^ \t\n]"))
        .select("batch_file", F.inline(reviews), "landed_at", *extra_cols)
        .withColumnsRenamed(COLUMN_BY_JSON_KEY)
    )


def _landed_at() -> Column:
    return F.col("_metadata.file_modification_time").alias("landed_at")


def _is_valid_landing_path(path: Column) -> Column:
    has_valid_length = F.forall(
        F.split(path, "/"), lambda name: F.octet_length(name) <= _MAX_NAME_BYTES
    )
    return ~path.rlike(_IGNORED_PATH_PATTERN) & has_valid_length


def _batch_name_to_path(name: Column) -> Column:
    encoded = F.concat(
        F.lit(_ENCODED_PREFIX), F.replace(F.url_encode(name), F.lit("."), F.lit("%2E"))
    )
    dated_path = F.regexp_replace(name, _DATED_NAME_PATTERN, "$2/$1")
    return F.when(name.rlike(_PLAIN_NAME_PATTERN), dated_path).otherwise(encoded)


def _path_to_batch_name(path: Column) -> Column:
    after_prefix = F.substr(path, F.lit(len(_ENCODED_PREFIX) + 1))
    decoded = F.when(path.startswith(_ENCODED_PREFIX), F.try_url_decode(after_prefix))
    return F.coalesce(decoded, F.regexp_replace(path, _DATE_DIR_PREFIX_PATTERN, ""))
