"""Tiled all-pairs comparison within buckets, without materialising pairs or capping bucket size.

A bucket too large for one task is split into blocks, and each pair of blocks forms one tile. Rows
in the same clique need no comparison, so the blocks of a bucket's largest clique are never paired
with each other. The cost of a bucket dominated by one clique is therefore only its size times the
number of rows outside that clique.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.llm.batches import Columns, arrow_schema
from reelscore.llm.tables import settle
from reelscore.operators.lookup import lookup


def assign_tiles(rows: DataFrame, block_load: int) -> DataFrame:
    """Assign each `(bucket, node, clique, load)` row a `block` and replicate it per tile.

    Tiles are keyed by `(low, high)` within a bucket. Each block's total load is about `block_load`.
    """
    clique_loads = rows.groupBy("bucket", "clique").agg(F.sum("load").alias("load"))
    largest_clique = F.max(F.struct("load", "clique")).alias("largest")
    bucket_loads = clique_loads.groupBy("bucket").agg(
        largest_clique, F.sum("load").alias("total")
    )
    block_counts = bucket_loads.filter(F.col("total") > block_load).selectExpr(
        "bucket",
        "largest.clique AS main",
        f"ceil(largest.load / {block_load}) AS n_main",
        f"ceil((total - largest.load) / {block_load}) AS n_rest",
    )
    joined = lookup(rows, settle(block_counts), "bucket").fillna(
        {"n_main": 0, "n_rest": 1}
    )

    is_main = F.expr("clique <=> main")
    n_main = F.col("n_main")
    n_rest = F.col("n_rest")
    node_hash = F.xxhash64("node")
    block = F.when(is_main, n_rest + F.pmod(node_hash, n_main)).otherwise(
        F.pmod(node_hash, n_rest)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_main, n_rest).otherwise(n_rest + n_main) - 1
    )
    exploded = joined.filter(n_rest > 0).select(
        *rows.columns, block.alias("block"), F.explode(partner_blocks).alias("partner")
    )
    tile_keys = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return exploded.withColumns(tile_keys).drop("partner", "load")


def compare_in_tiles(
    rows: DataFrame,
    compare: Callable[[pa.RecordBatch, pa.RecordBatch, np.ndarray], Columns],
    schema: str,
    block_load: int,
) -> DataFrame:
    """Apply `compare` to each tile's two blocks and a boolean mask of their candidate pairs.

    Every pair of rows in the same bucket but different cliques is a candidate exactly once.
    """
    output_schema = arrow_schema(schema)

    def compare_tile(tile: pa.Table) -> pa.Table:
        (batch,) = tile.sort_by("node").combine_chunks().to_batches()
        left, right = (
            batch.filter(pc.equal(batch["block"], batch[key]))
            for key in ("low", "high")
        )
        pair_mask = left["clique"].to_numpy()[:, None] != right["clique"].to_numpy()
        if batch["low"][0] == batch["high"][0]:
            pair_mask = np.tril(pair_mask)
        if not pair_mask.any():
            return output_schema.empty_table()
        return pa.table(list(compare(left, right, pair_mask)), schema=output_schema)

    tiles = assign_tiles(rows, block_load).groupBy("bucket", "low", "high")
    return tiles.applyInArrow(compare_tile, schema)
