"""Tiled pairwise comparison within arbitrarily large groups.

Each group is partitioned into blocks of bounded size. A tile is a pair of blocks, or a block paired
with itself, and one task compares its rows in memory. Pairs are never materialised as rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_COLUMNS = ("low_block", "high_block")


def hash_to_block(keys: Sequence[str], n_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64(*keys), n_blocks)


def replicate_to_tiles(df: DataFrame, block: Column, n_partners: Column) -> DataFrame:
    """Replicate each row to the tiles pairing its ``block`` with the first ``n_partners`` blocks."""
    partner_block = F.explode(F.sequence(F.lit(0), n_partners - 1))
    replicated_df = df.withColumn("block", block).withColumn("partner", partner_block)
    tile_keys = (F.least("block", "partner"), F.greatest("block", "partner"))
    return replicated_df.withColumns(
        dict(zip(TILE_COLUMNS, tile_keys, strict=True))
    ).drop("partner")
