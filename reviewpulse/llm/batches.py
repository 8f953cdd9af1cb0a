"""Helpers for passing size-bounded Arrow batches and broadcast models to Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewpulse.llm.ragged import sizes_to_offsets, iter_row_spans

SLICE_BYTES = 2 * 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
Model = TypeVar("Model")


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices, unless the session already sets a size.

    By default a batch can reach 64 MB, and the JVM and each worker hold several copies of it.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * SLICE_BYTES)


def sanitize_text(text: Column | str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )


def broadcast_model(model: Model) -> Callable[[], Model]:
    """Broadcast a size-bounded dataclass of plain fields and return a loader for tasks to call."""
    model_cls, fields = type(model), SparkSession.active().sparkContext.broadcast(
        vars(model)
    )
    return lambda: model_cls(**fields.value)


def byte_spans(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return iter_row_spans(
        sizes_to_offsets(pc.binary_length(values).to_numpy()), max_bytes
    )


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Batches:
    """Split batches so that each has at most ``max_bytes`` in ``column``, or a single row."""
    for batch in batches:
        for span in byte_spans(batch[column], max_bytes):
            yield batch[span]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.Table]:
    """Like ``split_batches``, but also merge small batches up to about ``max_bytes``."""
    buffer, buffer_bytes = [], 0
    for batch in split_batches(batches, column, min(max_bytes, SLICE_BYTES)):
        batch_bytes = (
            pc.sum(pc.binary_length(batch[column])).as_py() + 8 * batch.num_rows
        )
        if buffer and buffer_bytes + batch_bytes > max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffer_bytes = [], 0
        buffer.append(batch)
        buffer_bytes += batch_bytes
    if buffer:
        yield pa.Table.from_batches(buffer)
    # Spark reuses idle workers, which would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply a vectorised function to a text column, slice by slice, as an Arrow UDF."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[span]) for span in byte_spans(texts)])

    return F.arrow_udf(apply, return_type)(sanitize_text(text))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches aligned to group boundaries, together with their group offsets.

    The input must be sorted by ``keys``, which must be non-null. Many small groups can then be
    processed in one call, whereas ``applyInArrow`` makes one call per group.
    """
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        changes = [pc.not_equal(rows[key][1:], rows[key][:-1]) for key in keys]
        is_boundary = np.any(
            [change.to_numpy(zero_copy_only=False) for change in changes], axis=0
        )
        offsets = np.append(0, np.flatnonzero(is_boundary) + 1)
        if len(offsets) > 1:
            yield rows[: offsets[-1]], offsets
        pending = rows[offsets[-1] :]
    if pending is not None:
        yield pending, np.array([0, pending.num_rows])


def lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
