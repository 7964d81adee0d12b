"""Blockwise cross join of queries with a corpus, where each tile pairs one query block with one corpus block."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Blocks:
    """`rows` hash-partitioned into `count` blocks by the column `key`."""

    rows: DataFrame
    key: str
    count: int

    @property
    def number(self) -> Column:
        """The block index of each row."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.count)).cast("int")


def count_blocks(
    spark: SparkSession,
    total_size: int,
    max_block_size: int,
    min_block_size: int | None = None,
) -> int:
    """Return the number of blocks needed to keep each within `max_block_size`.

    If `min_block_size` is given, blocks may shrink to that size to keep all cores busy.
    """
    parallelism = (
        min(spark.sparkContext.defaultParallelism, total_size // min_block_size)
        if min_block_size
        else 1
    )
    return max(1, -(-total_size // max_block_size), parallelism)


def apply_in_tiles(
    queries: Blocks,
    corpus: Blocks,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to every (query block, corpus block) pair, with one task per tile.

    Neither side is broadcast, so both can be large. Each row is replicated once per block of the other side. `func`
    may receive an empty table.
    """

    def replicate_to_tiles(
        blocks: Blocks, stride: int, other_blocks: Blocks, other_stride: int
    ) -> GroupedData:
        first_tile = blocks.number * stride
        tile_ids = F.sequence(
            first_tile,
            first_tile + (other_blocks.count - 1) * other_stride,
            F.lit(other_stride),
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
        replicated = blocks.rows.toDF(*blocks.rows.columns).withColumn(
            "tile", F.explode(tile_ids)
        )
        return replicated.repartitionById(queries.count * corpus.count, "tile").groupBy(
            "tile"
        )

    tiles = replicate_to_tiles(queries, corpus.count, corpus, 1).cogroup(
        replicate_to_tiles(corpus, 1, queries, corpus.count)
    )
    return tiles.applyInArrow(
        lambda query_block, corpus_block: func(query_block, corpus_block), schema
    )
