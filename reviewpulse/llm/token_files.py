"""Parallel reading and writing of a corpus as one entropy-coded stream of token ids.

A folder of token files contains:

    blocks/part=<n>/   independent rANS blocks of whole documents, ascending by ``doc_id``
    frequencies/       the shared frequency table, written last to mark the folder complete

Blocks are stored as binary values in uncompressed Parquet, along with their stream offsets and
their documents' ids and lengths. Spark's commit protocol then makes writing safe on any file
system when tasks are retried, and Parquet's statistics serve as the index for random access.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewpulse.llm.batches import Batches, select_id_and_text, broadcast_model
from reviewpulse.llm.byte_pairs import BytePairTokenizer
from reviewpulse.llm.ragged import RaggedArray, sizes_to_offsets
from reviewpulse.llm.rans import FrequencyTable
from reviewpulse.llm.staging import PARQUET_OPTIONS, StagingArea, settings
from reviewpulse.session import create_local_df
from reviewpulse.sources.files import Folder, escape_glob

_BLOCK_SCHEMA = (
    "start long, stop long, doc_ids array<long>, lengths array<long>, payload binary"
)
_FREQUENCY_SCHEMA = "token_id long, frequency long"
_ONE_TASK_PER_FILE = dict.fromkeys(
    ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"), str(2**40)
)


def write_token_files(
    docs: DataFrame, path: str, tokenizer: BytePairTokenizer, end_id: int
) -> None:
    """Write each row's token ids and ``end_id`` to ``path``, which must not contain token files.

    A null or empty text produces only ``end_id``. Null ``doc_id`` values sort first, and rows with
    duplicate ids are all written, in deterministic order. Empty input writes no blocks.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, path)
    vocab_size = len(tokenizer.widths)
    if not 0 <= end_id < vocab_size:
        raise ValueError(f"the end id must be below {vocab_size}")
    id_dtype = np.min_scalar_type(vocab_size - 1)
    with StagingArea() as staging:
        raw_blocks = staging.write(_build_raw_blocks(docs, tokenizer, end_id, id_dtype))
        frequency_table = _build_frequency_table(raw_blocks, vocab_size)
        blocks = _encode_blocks(
            _with_global_offsets(raw_blocks.drop("counts")), frequency_table, id_dtype
        )
        writer = blocks.sortWithinPartitions("part", "start").write.options(
            **PARQUET_OPTIONS
        )
        with settings(spark, _ONE_TASK_PER_FILE):
            writer.partitionBy("part").parquet(folder / "blocks", compression="none")
    entries = {
        "token_id": np.arange(vocab_size),
        "frequency": frequency_table.frequencies.astype(np.int64),
    }
    spark.createDataFrame(pa.table(entries)).coalesce(1).write.parquet(
        folder / "frequencies"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset and ``ids``. Corrupt blocks raise an error."""
    get_frequency_table = broadcast_model(_read_table(spark, path))

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            for block in batch.to_struct_array():
                offsets = sizes_to_offsets(block["lengths"].values.to_numpy())
                ids = RaggedArray(
                    get_frequency_table().decode(block["payload"].as_py()), offsets
                )
                starts = block["start"].as_py() + offsets[:-1]
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_ids"].values,
                        "start": starts,
                        "ids": ids.to_arrow(),
                    }
                )

    return _read_blocks(spark, path).mapInArrow(
        decode, "doc_id long, start long, ids array<int>"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)``, as one row of ``start`` and ``ids`` per block."""
    get_frequency_table = broadcast_model(_read_table(spark, path))

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            for block_start, payload in zip(
                batch["start"].to_pylist(), batch["payload"], strict=True
            ):
                ids = get_frequency_table().decode(
                    payload.as_py(), max(start - block_start, 0), stop - block_start
                )
                yield pa.record_batch(
                    {"start": [max(start, block_start)], "ids": [ids]}
                )

    blocks = _read_blocks(spark, path).where(
        (F.col("stop") > start) & (F.col("start") < stop)
    )
    return blocks.select("start", "payload").mapInArrow(
        decode, "start long, ids array<int>"
    )


def _build_raw_blocks(
    docs: DataFrame, tokenizer: BytePairTokenizer, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Build blocks of raw token ids with their ``counts``. Offsets restart at 0 in each ``part``."""
    get_tokenizer = broadcast_model(tokenizer)

    def tokenize(batches: Batches) -> Batches:
        start = 0
        for doc_ids, ids in get_tokenizer().encode(batches, end_id):
            yield pa.record_batch(
                {
                    "start": [start],
                    "stop": [start + len(ids.values)],
                    "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                    "lengths": [ids.sizes],
                    "payload": [ids.values.astype(id_dtype).tobytes()],
                    "counts": [np.bincount(ids.values)],
                }
            )
            start += len(ids.values)

    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    blocks = sorted_df.mapInArrow(tokenize, f"{_BLOCK_SCHEMA}, counts array<long>")
    return blocks.withColumn("part", F.format_string("%08d", F.spark_partition_id()))


def _build_frequency_table(raw_blocks: DataFrame, vocab_size: int) -> FrequencyTable:
    counts_df = raw_blocks.select(F.posexplode("counts").alias("token_id", "n")).where(
        "n > 0"
    )
    totals = counts_df.groupBy("token_id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["token_id"].to_numpy()] = totals["n"].to_numpy()
    return FrequencyTable.of_counts(counts)


def _with_global_offsets(raw_blocks: DataFrame) -> DataFrame:
    """Convert partition-local offsets to global ones, collecting one size per partition."""
    partition_sizes = sorted(raw_blocks.groupBy("part").agg(F.max("stop")).collect())
    base_offsets = sizes_to_offsets([size for _, size in partition_sizes]).tolist()
    offset_rows = [
        (part, offset) for (part, _), offset in zip(partition_sizes, base_offsets)
    ]
    offsets_df = create_local_df(
        raw_blocks.sparkSession, offset_rows, "part string, shift long"
    )
    global_offsets = {name: F.col(name) + F.col("shift") for name in ("start", "stop")}
    return (
        raw_blocks.join(F.broadcast(offsets_df), "part")
        .withColumns(global_offsets)
        .drop("shift")
    )


def _encode_blocks(
    raw_blocks: DataFrame, frequency_table: FrequencyTable, id_dtype: np.dtype
) -> DataFrame:
    get_frequency_table = broadcast_model(frequency_table)

    def encode(payloads: pa.Array) -> pa.Array:
        encoder = get_frequency_table()
        return pa.array(
            [
                encoder.encode(np.frombuffer(ids.as_buffer(), id_dtype))
                for ids in payloads
            ]
        )

    return raw_blocks.withColumn("payload", F.arrow_udf(encode, "binary")("payload"))


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(
        escape_glob(Folder(spark, path) / "blocks")
    )
    return blocks.drop("part")


def _read_table(spark: SparkSession, path: str) -> FrequencyTable:
    table_path = escape_glob(Folder(spark, path) / "frequencies")
    entries = (
        spark.read.schema(_FREQUENCY_SCHEMA)
        .parquet(table_path)
        .toArrow()
        .sort_by("token_id")
    )
    return FrequencyTable(entries["frequency"].to_numpy().astype(np.uint64))
