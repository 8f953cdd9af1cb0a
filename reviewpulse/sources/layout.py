"""Table partitioning and file layout, chosen so that small updates touch few files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewpulse.functions.times import week_start


@dataclass(frozen=True)
class PartitionSpec:
    """Splits a table into Parquet partitions that can be overwritten independently."""

    name: str
    value: Column

    def touched_by(self, df: DataFrame) -> set[str]:
        return {value for (value,) in df.select(self.value).distinct().collect()}

    def of_part(self, part: str) -> str | None:
        """Return a part's partition value, or None if it was imported or uses another layout."""
        return part.partition(f"/{self.name}=")[2] or None


def by_hash(key: str, n_buckets: int) -> PartitionSpec:
    bucket = F.pmod(F.xxhash64(key), F.lit(n_buckets))
    return PartitionSpec(f"bucket_of_{n_buckets}", bucket.cast("string"))


def by_date(date: Column, name: str = "day") -> PartitionSpec:
    return PartitionSpec(name, F.coalesce(date.cast("string"), F.lit("none")))


def by_week(timestamp_col: str) -> PartitionSpec:
    return by_date(week_start(timestamp_col), "week")


def lookup_options(key: str) -> dict[str, str]:
    """Return Parquet writer options for point lookups in files sorted by ``key``.

    A lookup of a few keys can then skip row groups using bloom filters, and read one small page
    per key from the remaining ones.
    """
    return {
        f"parquet.bloom.filter.enabled#{key}": "true",
        f"parquet.bloom.filter.fpp#{key}": "0.0001",
        "parquet.bloom.filter.adaptive.enabled": "true",
        f"parquet.bloom.filter.candidates.number#{key}": "10",
        "parquet.bloom.filter.max.bytes": str(4 * 2**20),
        "parquet.page.row.count.limit": "1024",
    }
