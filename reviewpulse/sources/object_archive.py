"""Date-partitioned archive for object storage, which supports neither renames nor locks.

Spark's writers commit by renaming files. Here, tasks instead upload Parquet objects directly to
unique keys, and an object is committed once a manifest references it::

    reviews/<yyyy/MM/dd>/<id>.parquet    scored reviews from multiple batches
    runs/<yyyy/MM/dd>/<id>.parquet       one row per archived run, even if it has no reviews
    manifests/<yyyy/MM/dd>/<SHA-256>     keys added to that date by one write, uploaded last

Orphaned objects from failed or retried tasks appear in no manifest, and a truncated manifest does
not match the checksum in its name, so readers ignore both. Writers never share keys and need no
coordination.
"""

from __future__ import annotations

import hashlib
import posixpath
import time
import uuid
from collections.abc import Iterator, Sequence
from datetime import date
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewpulse.functions.times import utc_date
from reviewpulse.operators.skew import skew_safe_join
from reviewpulse.schemas import ARCHIVE
from reviewpulse.session import create_local_df
from reviewpulse.sources.files import Folder, arrow_uri, escape_glob

_BATCH_KEY = ["run_date", "batch_file"]
_WRITE_KEY = [*_BATCH_KEY, "write_id"]
_STORAGE_SCHEMA = StructType(list(ARCHIVE.schema.toNullable())).add(
    "write_id", "string"
)


class ObjectArchive:
    """An append-only archive exposing at most one copy of each batch per UTC processing date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def put(self, batches_df: DataFrame, runs: DataFrame | None = None) -> None:
        """Archive scored batches, committing each date atomically.

        For each file and date, the run with the latest ``processed_at`` wins, with ties going to
        the last write, so a failed call is safe to retry. ``runs`` lists the ``batch_file`` and
        ``processed_at`` of every run, including those with no accepted reviews.
        """
        write_id = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        metadata_cols = {
            "run_date": utc_date("processed_at"),
            "write_id": F.lit(write_id),
        }
        records_df = (
            batches_df.withColumns(metadata_cols)
            .select(*_STORAGE_SCHEMA.names)
            .to(_STORAGE_SCHEMA)
        )
        all_runs_df = records_df if runs is None else runs.withColumns(metadata_cols)
        latest_runs_df = all_runs_df.groupBy(*_WRITE_KEY).agg(
            F.max("processed_at").alias("processed_at")
        )
        reviews_df = skew_safe_join(
            records_df, latest_runs_df, [*_BATCH_KEY, "processed_at"], "left_semi"
        )
        uploaded_df = self._uploaded(reviews_df, "reviews").union(
            self._uploaded(latest_runs_df, "runs")
        )
        for day, objects in groupby(sorted(uploaded_df.collect()), itemgetter("day")):
            content = "\n".join(key for _, key in objects).encode()
            self.folder.upload(
                f"manifests/{day}/{hashlib.sha256(content).hexdigest()}", content
            )

    def read(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Read archived reviews. If ``dates`` is given, list and read only those partitions."""
        keys = self._listed_keys(dates)
        reviews_df = self._read_objects(keys, "reviews")
        runs_df = self._read_objects(keys, "runs")
        latest_write_id = F.max(F.struct("processed_at", "write_id"))["write_id"].alias(
            "write_id"
        )
        superseded_df = skew_safe_join(
            runs_df,
            runs_df.groupBy(*_BATCH_KEY).agg(latest_write_id),
            _WRITE_KEY,
            "left_anti",
        )
        return skew_safe_join(
            reviews_df, superseded_df, _WRITE_KEY, "left_anti"
        ).select(*ARCHIVE.columns)

    def _uploaded(self, df: DataFrame, prefix: str) -> DataFrame:
        """Lazily upload ``df`` as Parquet objects, returning the ``day`` and ``key`` of each.

        Skewed dates are split across multiple tasks.
        """
        uri = arrow_uri(self.folder)
        schema = to_arrow_schema(df.schema.toNullable())

        def upload_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            daily_batches = (
                (day, batch.filter(pc.equal(batch["day"], day)).drop_columns("day"))
                for batch in batches
                for day in batch["day"].unique().to_pylist()
            )
            for day, parts in groupby(daily_batches, itemgetter(0)):
                key = f"{prefix}/{day}/{uuid.uuid4().hex}.parquet"
                if fs.type_name == "local":
                    fs.create_dir(posixpath.join(root, prefix, day))
                with pq.ParquetWriter(posixpath.join(root, key), schema, fs) as writer:
                    for _, part in parts:
                        writer.write_batch(part.cast(schema))
                yield pa.record_batch({"day": [day], "key": [key]})

        sorted_df = df.hint("rebalance", "run_date").sortWithinPartitions(*_BATCH_KEY)
        dated_df = sorted_df.withColumn("day", F.date_format("run_date", "yyyy/MM/dd"))
        return dated_df.mapInArrow(upload_partition, "day string, key string")

    def _listed_keys(self, dates: Sequence[date] | None) -> list[str]:
        """Collect object keys from valid manifests, since Spark's readers need a list of paths."""
        days = (
            {""}
            if dates is None
            else {day.isoformat().replace("-", "/") for day in dates}
        )
        existing_dirs = filter(self.folder.exists, (f"manifests/{day}" for day in days))
        paths = [escape_glob(self.folder / name) for name in existing_dirs]
        if not paths:
            return []
        manifests_df = self.spark.read.text(
            paths, wholetext=True, recursiveFileLookup=True
        )
        valid_df = manifests_df.where(
            F.sha2("value", 256) == F.col("_metadata.file_name")
        )
        return (
            valid_df.select(F.explode(F.split("value", "\n"))).toArrow()[0].to_pylist()
        )

    def _read_objects(self, keys: Sequence[str], prefix: str) -> DataFrame:
        paths = [
            escape_glob(self.folder / key)
            for key in keys
            if key.startswith(f"{prefix}/")
        ]
        if not paths:
            return create_local_df(self.spark, [], _STORAGE_SCHEMA)
        return self.spark.read.schema(_STORAGE_SCHEMA).parquet(
            *paths, datetimeRebaseMode="CORRECTED"
        )
