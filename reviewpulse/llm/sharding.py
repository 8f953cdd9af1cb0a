"""Shard assignment with Maglev consistent hashing.

Each shard ranks the slots of a prime-sized lookup table by a permutation derived from its name.
Shards then claim their preferred free slot round-robin (Eisenbud et al., *Maglev*, NSDI 2016). Slot
counts differ by at most one, and adding or removing a shard moves few rows between the others.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.sources.files import escape_glob

TABLE_SIZE = 65_537
# Caps the broadcast size while still allowing 100 slots per shard for 10,000 shards.
MAX_TABLE_SIZE = 2**20

Shards = Sequence[str] | Mapping[str, float]


def make_shard_names(n_shards: int) -> list[str]:
    return [f"shard-{index:05d}" for index in range(n_shards)]


def build_lookup_table(shards: Shards, size: int = TABLE_SIZE) -> list[str]:
    """Build the slot-to-shard table from shard names or a mapping of names to weights.

    Slots are allocated in proportion to weight. Input order does not affect the result.
    """
    weights = (
        dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1.0)
    )
    if not (size <= MAX_TABLE_SIZE and _is_prime(size)):
        raise ValueError(
            f"the table size must be a prime below {MAX_TABLE_SIZE}, not {size}"
        )
    if not 0 < len(weights) <= size or not all(
        weight > 0 for weight in weights.values()
    ):
        raise ValueError(f"give 1 to {size} shards, with positive weights")
    preferences = {name: _preference_order(name, size) for name in weights}
    shard_heap = sorted((1 / weight, name, 1) for name, weight in weights.items())
    lookup_table = [None] * size
    for _ in range(size):
        _, name, turn = shard_heap[0]
        lookup_table[
            next(slot for slot in preferences[name] if lookup_table[slot] is None)
        ] = name
        heapq.heapreplace(shard_heap, ((turn + 1) / weights[name], name, turn + 1))
    return lookup_table


def assign_shards(
    df: DataFrame, shards: Shards, key: str = "doc_id", table_size: int = TABLE_SIZE
) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns, without a shuffle.

    Assignment depends only on the key cast to string: duplicate keys share a shard, as do nulls.
    The key may be one of the replaced columns, e.g. when assigning whole shards to machines.
    """
    shard_by_slot = build_lookup_table(shards, table_size)
    lookup_table = pa.table(
        {"slot": pa.array(range(table_size)), "shard": shard_by_slot}
    )
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(table_size))
    slotted_df = df.withColumn("slot", slot).drop("shard")
    lookup_df = F.broadcast(df.sparkSession.createDataFrame(lookup_table))
    return slotted_df.join(lookup_df, slotted_df["slot"] == lookup_df["slot"]).drop(
        lookup_df["slot"]
    )


def write_shards(
    df: DataFrame,
    path: str,
    shards: Shards,
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Write Parquet partitioned by shard (``shard=<name>``) to a new ``path``, and read it back.

    A large shard is written by several tasks, and an empty shard has no partition folder.
    """
    sharded_df = assign_shards(df, shards, key, table_size)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(sharded_df.schema).parquet(escape_glob(path))


def _preference_order(shard_name: str, size: int) -> Iterator[int]:
    """Iterate over all slots with a fixed stride; a prime ``size`` guarantees a permutation."""
    offset = xxhash.xxh64_intdigest(shard_name.encode(), seed=1) % size
    stride = xxhash.xxh64_intdigest(shard_name.encode(), seed=2) % (size - 1) + 1
    return ((offset + rank * stride) % size for rank in range(size))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )
