"""Reader for exported tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewpulse import schemas
from reviewpulse.schemas import BATCH_FILE, INSTANT, LONG, Field, TableSpec
from reviewpulse.sources.files import Folder, escape_glob, repartition_for_parallelism

_LANDED_AT = Field("landed_at", INSTANT)

# The columns read from each table. Others, such as surrogate keys, are ignored.
INPUT_FIELDS = {
    "raw_reviews": (*schemas.REVIEW_FIELDS, BATCH_FILE, _LANDED_AT),
    "review_messages": schemas.QUEUE_MESSAGE.fields,
    "landed_files": (BATCH_FILE, _LANDED_AT, Field("file_text")),
    "run_requests": (
        Field("run_id"),
        Field("input_file"),
        Field("requested_at", INSTANT),
        Field("origin"),
    ),
    "stored_reviews": schemas.FACTS.fields,
    "stale_product_summary": schemas.PRODUCT_SUMMARY.fields,
    "stale_hourly_summary": schemas.HOURLY_SUMMARY.fields,
    "stale_country_summary": schemas.COUNTRY_SUMMARY.fields,
    "job_errors": schemas.ERROR_LOG.fields,
    "sentiment_lexicon": schemas.LEXICON.fields,
    "lexicon_upload": schemas.LEXICON_LINES.fields,
    "documents": (Field("doc_id", LONG), Field("text")),
}


class Dataset:
    """Reads the tables in a directory using their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, data_dir)

    def path(self, table: str) -> str:
        return self._folder / f"{table}.parquet"

    def read(self, table: str) -> DataFrame:
        schema = TableSpec(table, INPUT_FIELDS[table]).schema
        return self.spark.read.schema(schema).parquet(escape_glob(self.path(table)))

    def spread(self, table: str) -> DataFrame:
        """Read and repartition a table for expensive per-row work, such as scoring or parsing."""
        return repartition_for_parallelism(self.read(table))
