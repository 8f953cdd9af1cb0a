"""All datasets persisted by the jobs, under a single root directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewpulse import schemas
from reviewpulse.schemas import TableSpec
from reviewpulse.sources.archive import Archive
from reviewpulse.sources.expiry import get_retention_manager
from reviewpulse.sources.files import Folder
from reviewpulse.sources.layout import PartitionSpec, by_hash, by_week
from reviewpulse.sources.table import Table

_BUCKETS_SETTING = "spark.reviewpulse.productBuckets"

# Tables that downstream consumers depend on. All others are created on first write.
SERVED_TABLES = (
    schemas.FACTS,
    schemas.PRODUCT_SUMMARY,
    schemas.HOURLY_SUMMARY,
    schemas.COUNTRY_SUMMARY,
    schemas.ERROR_LOG,
)


class Store:
    """Provides access to the fact table and its summaries, archive, logs and quarantine tables.

    Product-keyed tables are hashed into ``spark.reviewpulse.productBuckets`` buckets, and an
    increment rewrites only the affected ones. Superseded files written by this process are deleted
    after ``spark.reviewpulse.keptVersions`` more versions; fact and archive files never expire.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self.by_product = by_hash(
            "product_id", int(spark.conf.get(_BUCKETS_SETTING, "16"))
        )
        self._slicings = {
            schemas.PRODUCT_SUMMARY.name: self.by_product,
            schemas.HOURLY_SUMMARY.name: by_week("hour_bucket"),
        }
        # ``table(FACTS)`` is the same table without lineage columns, for loading rows lacking them.
        self.facts = self.table(schemas.FACTS_WITH_LINEAGE)
        self.products = self.table(schemas.PRODUCT_SUMMARY)
        self.hours = self.table(schemas.HOURLY_SUMMARY)
        self.countries = self.table(schemas.COUNTRY_SUMMARY)
        self.errors = self.table(schemas.ERROR_LOG)
        self.runs = self.table(schemas.RUN_LOG)
        self.uploads = self.table(schemas.UPLOAD_LOG)
        self.lexicon = self.table(schemas.MERGED_LEXICON)
        self.learned_lexicon = self.table(schemas.LEARNED_LEXICON)
        self.archive = Archive(spark, self.folder / schemas.ARCHIVE.name)

    def table(
        self, spec: TableSpec, partition_spec: PartitionSpec | None = None
    ) -> Table:
        if spec.name == schemas.FACTS.name:
            return Table(
                self.spark, self.folder / spec.name, spec.schema, lookup_key="review_id"
            )
        return self._expiring(
            spec.name, spec.schema, partition_spec or self._slicings.get(spec.name)
        )

    def quarantine(self, spec: TableSpec) -> Table:
        """Return the quarantine table for ``spec``, which holds rejected rows and their reasons."""
        return self._expiring(
            f"quarantine/{spec.name}", spec.schema, self._slicings.get(spec.name)
        )

    def state(
        self, name: str, schema: StructType, partition_spec: PartitionSpec | None = None
    ) -> Table:
        """Return a table that persists a job's state between runs."""
        return self._expiring(f"state/{name}", schema, partition_spec)

    def create(self) -> None:
        """Create any missing serving tables, leaving existing ones unchanged."""
        for spec in SERVED_TABLES:
            self.table(spec).create()

    def read_facts(self) -> DataFrame:
        """Read the fact table without its lineage columns."""
        return self.facts.read().select(*schemas.FACTS.columns)

    def _expiring(
        self, name: str, schema: StructType, partition_spec: PartitionSpec | None
    ) -> Table:
        path = self.folder / name
        return Table(
            self.spark,
            path,
            schema,
            partition_spec,
            expiry=get_retention_manager(self.spark, path),
        )
