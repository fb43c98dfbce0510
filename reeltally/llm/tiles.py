"""Tiled pairwise comparison within groups, with bounded memory use.

Each group is partitioned into blocks, and a tile is a pair of blocks. Each call compares one tile in memory and
returns only its results, so a skewed group is spread across many tasks and its pairs are never materialized as rows.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_KEYS = ("low_block", "high_block")


def block_count(group_size: Column, block_size: int) -> Column:
    return F.greatest(F.ceil(group_size / block_size), F.lit(1))


def block_range(num_blocks: Column) -> Column:
    """Return an array of block indices from 0 to ``num_blocks - 1``."""
    return F.sequence(F.lit(0).cast("bigint"), num_blocks - 1)


def replicate_to_tiles(df: DataFrame, partner_blocks: Column) -> DataFrame:
    """Replicate each row to every tile that pairs its ``block`` with a block in the ``partner_blocks`` array."""
    low, high = TILE_KEYS
    replicated = df.withColumn("partner_block", F.explode(partner_blocks))
    tile_keys = {
        low: F.least("block", "partner_block"),
        high: F.greatest("block", "partner_block"),
    }
    return replicated.withColumns(tile_keys).drop("partner_block")


def split_tile(tile: pa.Table) -> tuple[pa.Table, slice, slice]:
    """Return the tile sorted by block and a slice for each block. The slices are equal for a diagonal tile."""
    sorted_tile = tile.sort_by("block")
    low_size, high_size = (
        pc.sum(pc.equal(sorted_tile["block"], sorted_tile[name])).as_py()
        for name in TILE_KEYS
    )
    return (
        sorted_tile,
        slice(0, low_size),
        slice(len(sorted_tile) - high_size, len(sorted_tile)),
    )
