"""Pairwise row comparison within buckets of any size, using bounded tasks and without materializing pairs.

Rows are called nodes. A *tile* is a bounded group of nodes compared by one task, either all pairs or left side
against right side. Tiles are used at two levels:

- Small sketches are replicated to all of their node's buckets. Large buckets are split, and two parts form a tile.
- Full texts or vectors are too large to replicate that way. Each node gets one primary *block*, shared with most of
  its likely matches, and is shuffled only to the block pairs in which the sketches found a candidate match for it.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.tasks import Columns, map_groups
from tabwright.llm.workspace import Materializer
from tabwright.operators.skew import lookup_join

# Takes a tile and returns a function that maps two slices of its nodes to a boolean mask of candidate pairs.
CandidateFilterFactory = Callable[
    [pa.RecordBatch], Callable[[slice, slice], np.ndarray]
]

LEFT, RIGHT, BOTH = 0, 1, 2
STRIP_ROWS = 128


def _tile_columns(
    own_part: Column, other_part: Column, *group_cols: str
) -> dict[str, Column]:
    return {
        "tile": F.xxhash64(
            *group_cols, F.least(own_part, other_part), F.greatest(own_part, other_part)
        ),
        "side": F.when(own_part < other_part, LEFT)
        .when(own_part > other_part, RIGHT)
        .otherwise(BOTH),
    }


def random_partition_id(num_partitions: Column, *salt_cols: str) -> Column:
    """Return a deterministic partition id below ``num_partitions`` by hashing ``node`` and ``salt_cols``."""
    return F.pmod(F.xxhash64("node", *salt_cols), F.ceil(num_partitions))


def assign_bucket_tiles(members: DataFrame, rows_per_part: int) -> DataFrame:
    """Replicate each row of ``members`` to its tiles within its bucket, adding ``tile`` and ``side``.

    Rows need ``bucket``, ``node`` and the bucket's ``size``. Rows flagged ``settled`` (``n_settled`` per bucket) are
    not compared with each other, so a very large bucket with few unsettled rows takes linear time.
    """
    num_unsettled_parts = F.ceil((F.col("size") - F.col("n_settled")) / rows_per_part)
    num_settled_parts = F.ceil(F.col("n_settled") / rows_per_part)
    own_part = F.when(
        F.col("settled"),
        num_unsettled_parts + random_partition_id(num_settled_parts, "bucket"),
    )
    num_compared_parts = F.when(F.col("settled"), num_unsettled_parts).otherwise(
        num_unsettled_parts + num_settled_parts
    )
    return (
        members.withColumn(
            "own",
            own_part.otherwise(random_partition_id(num_unsettled_parts, "bucket")),
        )
        .withColumn("met", F.explode(F.sequence(F.lit(0), num_compared_parts - 1)))
        .withColumns(_tile_columns(F.col("own"), F.col("met"), "bucket"))
        .drop("own", "met", "size", "settled", "n_settled")
    )


def assign_all_pairs_tiles(
    members: DataFrame, rows_per_part: int, materialize: Materializer
) -> DataFrame:
    """Compute bucket sizes and call ``assign_bucket_tiles`` so that every pair within a bucket is compared."""
    large_buckets = materialize(
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > rows_per_part)
    )
    sized_df = lookup_join(members, large_buckets, "bucket", "left").fillna({"size": 1})
    return assign_bucket_tiles(
        sized_df.withColumns({"settled": F.lit(False), "n_settled": F.lit(0)}),
        rows_per_part,
    )


def assign_primary_blocks(members: DataFrame, materialize: Materializer) -> DataFrame:
    """Assign each ``node`` a ``block`` based on its smallest likely matches (``pivot``) and its ``load``.

    Nodes with the same minimum pivot share blocks, each with a total load of at most about 1. A poor assignment
    increases shuffle volume but never loses matches.
    """
    node_pivots = materialize(
        members.groupBy("node").agg(
            F.min("pivot").alias("home"), F.max("load").alias("load")
        )
    )
    overloaded_pivots = materialize(
        node_pivots.groupBy("home")
        .agg(F.sum("load").alias("blocks"))
        .filter(F.col("blocks") > 1)
    )
    sized_df = lookup_join(node_pivots, overloaded_pivots, "home", "left").fillna(
        {"blocks": 1}
    )
    return sized_df.select(
        "node", F.xxhash64("home", random_partition_id(F.col("blocks"))).alias("block")
    )


def map_tiles(
    tiles: DataFrame, work: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    return map_groups(tiles, "tile", ["side", "node"], work, schema)


def iter_candidate_strips(
    tile: pa.RecordBatch, filter_factory: CandidateFilterFactory
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield a row slice, column slice and candidate mask per strip, covering each candidate pair in the tile once."""
    sides = tile["side"].to_numpy()
    is_candidate = filter_factory(tile)
    is_self_join = sides[0] == BOTH
    num_left = len(sides) if is_self_join else np.count_nonzero(sides == LEFT)
    for start in range(0, num_left, STRIP_ROWS):
        rows = slice(start, min(start + STRIP_ROWS, num_left))
        columns = slice(start if is_self_join else num_left, len(sides))
        candidates = (
            np.triu(is_candidate(rows, columns), 1)
            if is_self_join
            else is_candidate(rows, columns)
        )
        if candidates.any():
            yield rows, columns, candidates


def positions(
    rows: slice, columns: slice, pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a strip's pair mask to left and right row indices within the tile."""
    left, right = np.nonzero(pair_mask)
    return left + rows.start, right + columns.start


def assign_block_tiles(
    sketch_tiles: DataFrame, filter_factory: CandidateFilterFactory
) -> DataFrame:
    """Return ``node``, ``tile`` and ``side`` so each candidate pair in ``sketch_tiles`` is compared exactly once."""

    def find_candidate_blocks(tile: pa.RecordBatch) -> Columns:
        blocks, block_indices = np.unique(tile["block"].to_numpy(), return_inverse=True)
        has_candidate = np.zeros((len(tile), len(blocks)), bool)
        for strip in iter_candidate_strips(tile, filter_factory):
            left, right = positions(*strip)
            has_candidate[left, block_indices[right]] = has_candidate[
                right, block_indices[left]
            ] = True
        node_indices, target_indices = np.nonzero(has_candidate)
        return (
            tile["node"].to_numpy()[node_indices],
            blocks[block_indices[node_indices]],
            blocks[target_indices],
        )

    assignments = map_tiles(
        sketch_tiles, find_candidate_blocks, "node long, block long, met long"
    )
    # Partition by node so that deduplication and the later join to the node's data share one shuffle.
    assignments = assignments.repartition("node").distinct()
    return assignments.withColumns(_tile_columns(F.col("block"), F.col("met"))).select(
        "node", "tile", "side"
    )
