"""Co-locate rows that share a signature in tiles of bounded size.

A *cell* is the set of rows with the same signature. Large cells are split into blocks. A *tile*
is either one block compared with itself or two blocks compared with each other.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframe.llm.rows import rebatch_by_group
from modelframe.plans.joins import LookupTable
from modelframe.plans.sizing import get_task_count
from modelframe.plans.workspace import materialize

# A row's side within its tile: the only block, or the first or second block of a pair.
ONLY, FIRST, SECOND = 0, 1, 2


def find_shared_cells(postings_df: DataFrame) -> DataFrame:
    """Return the ``(cell, key)`` postings of cells with multiple members, plus the cell ``size``.

    Similar rows share many signatures, so cells with identical members are deduplicated.
    Membership is fingerprinted by summing hashes, which avoids collecting the members.
    """
    member_hash = F.xxhash64("key")
    cell_stats_df = postings_df.groupBy("cell").agg(
        F.count("*").alias("size"),
        F.sum(F.shiftright(member_hash, 32)).alias("high"),
        F.sum(F.shiftright(F.shiftleft(member_hash, 32), 32)).alias("low"),
    )
    cells_df = (
        cell_stats_df.filter("size > 1")
        .groupBy("size", "high", "low")
        .agg(F.min("cell").alias("cell"))
    )
    return LookupTable(materialize(cells_df.select("cell", "size")), "cell").attach(
        postings_df, "inner"
    )


def block_count(row_count: Column, rows_per_block: int) -> Column:
    return F.ceil(row_count / rows_per_block).cast("int")


def assign_block(num_blocks: Column) -> Column:
    """Hash a member to a block, independently for each cell it belongs to."""
    return F.pmod(F.xxhash64("cell", "key"), num_blocks).cast("int")


def replicate_to_tiles(
    members_df: DataFrame, block: Column, partner_blocks: Column
) -> DataFrame:
    """Replicate each member to the tiles pairing its ``block`` with each of ``partner_blocks``."""
    block_col = F.col("block")
    partner_col = F.col("partner")
    side = (
        F.when(block_col == partner_col, ONLY)
        .when(block_col < partner_col, FIRST)
        .otherwise(SECOND)
    )
    tile = F.xxhash64(
        "cell", F.least(block_col, partner_col), F.greatest(block_col, partner_col)
    )
    return (
        members_df.withColumn("block", block)
        .withColumn("partner", F.explode(partner_blocks))
        .withColumns({"tile": tile, "side": side})
        .drop("block", "partner")
    )


def map_tiles(
    tiled_df: DataFrame,
    compare_fn: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``compare_fn`` to batches of complete tiles, sorted by tile and side."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "tile"):
            yield from compare_fn(batch)

    partitioned_df = tiled_df.repartition(get_task_count(tiled_df.sparkSession), "tile")
    return partitioned_df.sortWithinPartitions("tile", "side").mapInArrow(
        compare_tiles, schema
    )
