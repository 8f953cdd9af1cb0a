"""SparkSession helpers and the default configuration this library is tuned for.

Every function also works with an externally created session; these settings affect only
performance, never results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this type has Parquet statistics, so time filters can skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Landed files are tiny; at the default of 4 MB a task would read only 32 of them.
    "spark.sql.files.openCostInBytes": str(2**19),
    # A micro-batch compiles more plans than the default limit of 100, and the next reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("reviewpulse").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def copy_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with the ``conf`` overrides, leaving the original session unchanged."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(conf)
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
