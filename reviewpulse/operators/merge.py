"""Merge incoming rows into a table by key. Keys must be non-null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.operators.dedup import first_per_key
from reviewpulse.operators.skew import MAX_BROADCAST_BYTES, broadcast_bytes

# Maximum total size of the keys pushed down as a scan filter (about 1,000 ids).
MAX_FILTER_BYTES = 84_000


def prune_by_keys(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop ``target`` rows that have no matching key in ``source``, when it is cheap to do so.

    A small set of string keys is pushed down to the scan, skipping most of a table clustered by
    that key. Larger sets use a broadcast semi join, because an anti join cannot broadcast its left
    side and would shuffle the full history. Above ``max_bytes``, ``target`` is returned unchanged.
    """
    if target.isLocal():
        return target
    source_keys = source.select(*keys)
    size_bytes = source_keys.agg(broadcast_bytes(keys)).first()[0]
    if size_bytes > max_bytes:
        return target
    if size_bytes <= MAX_FILTER_BYTES and [
        dtype for _, dtype in source_keys.dtypes
    ] == ["string"]:
        # A SQL string sends all keys to the JVM in one call, and hex encoding avoids escaping.
        hex_keys = {
            value for (value,) in source_keys.dropna().select(F.hex(keys[0])).collect()
        }
        return target.where(
            _any_of([f"`{keys[0]}` = string(X'{v}')" for v in sorted(hex_keys)])
        )
    return target.join(F.broadcast(source_keys), list(keys), "left_semi").select(
        *target.columns
    )


def prune_by_range(target: DataFrame, source: DataFrame, column: str) -> DataFrame:
    """Filter ``target`` to the range of ``column`` in ``source``, skipping a log's older files."""
    if target.isLocal():
        return target
    min_value, max_value = (
        bound[0].as_py() for bound in source.agg(F.min(column), F.max(column)).toArrow()
    )
    return target.where(F.col(column).between(F.lit(min_value), F.lit(max_value)))


def new_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``source`` row by ``order`` for each key missing from ``target``."""
    existing_keys = prune_by_keys(target.select(*keys), source, keys)
    return first_per_key(source, keys, order).join(
        existing_keys, list(keys), "left_anti"
    )


def insert_if_absent(
    target: DataFrame, source: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return ``target`` with ``new_rows`` appended. Existing keys are never overwritten."""
    return target.unionByName(
        new_rows(target, source, keys, order).select(*target.columns)
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Sequence[str] | None = None,
) -> DataFrame:
    """Insert new keys, update matched ones and keep the rest. Keys must be unique on both sides.

    A matched row takes the ``update`` columns (all by default) from ``source``, including nulls.
    """
    old = target.withColumn("present", F.lit(True)).alias("old")
    new = source.withColumn("present", F.lit(True)).alias("new")

    def build_merge_expr(name: str) -> str:
        if name in keys:
            return f"`{name}`"
        should_update = update is None or name in update
        use_source = "new.present" if should_update else "old.present IS NULL"
        return f"if({use_source}, new.`{name}`, old.`{name}`) AS `{name}`"

    return old.join(new, list(keys), "full_outer").selectExpr(
        *map(build_merge_expr, target.columns)
    )


def _any_of(conditions: Sequence[str]) -> str:
    """Combine ``conditions`` into a balanced tree of ORs.

    Parquet checks pages against each equality predicate, but only the min/max range of an IN list.
    """
    if len(conditions) < 2:
        return conditions[0] if conditions else "false"
    middle = len(conditions) // 2
    return f"({_any_of(conditions[:middle])} OR {_any_of(conditions[middle:])})"
