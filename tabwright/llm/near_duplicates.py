"""Cluster near-duplicate documents using b-bit MinHash, verifying candidates against their full shingle sets.

1. Collapse documents with identical shingle sets into one node, so any number of exact duplicates costs one
   aggregation.
2. Bucket nodes by LSH band. Only nodes that share a bucket are reread to compute their full shingle sets.
3. Compare nodes within each primary block, and compare a small sample of each large bucket across blocks. This
   connects most of each near-duplicate cluster in linear time.
4. In buckets that still span multiple components, filter all cross-component pairs by signature and verify the
   remaining candidates. This recovers any edges that step 3 missed.

Tasks return spanning forests rather than all matching pairs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm import tiles
from tabwright.llm.components import connected_components
from tabwright.llm.minhash import MinHash
from tabwright.llm.tasks import (
    Columns,
    rebatch_by_text_size,
    map_batches,
    binary_to_matrix,
)
from tabwright.llm.words import SLICE_BYTES
from tabwright.llm.workspace import (
    Materializer,
    broadcast_if_small,
    materialize,
    workspace,
)
from tabwright.operators.skew import lookup_join

CROSS_BLOCK_SAMPLES_PER_BLOCK = 16


@dataclass(frozen=True)
class TileSizes:
    """Per-task size limits, which do not affect results. A task holds two shingle-set blocks or two signature parts."""

    block_rows: int = 1024
    block_shingles: int = 1_000_000
    part_rows: int = 2048


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches, SLICE_BYTES):
            shingle_sets = list(minhash.shingle_sets(batch["text"]))
            set_sizes = list(map(len, shingle_sets))
            fingerprints = list(map(xxhash.xxh3_128_hexdigest, shingle_sets))
            buckets = list(minhash.band_keys(minhash.minimize(shingle_sets)))
            yield batch["doc_id"], batch["text_hash"], set_sizes, fingerprints, buckets

    schema = "doc_id long, text_hash long, n_shingles long, fingerprint string, buckets array<long>"
    return map_batches(
        docs.withColumn("text_hash", F.xxhash64("text")), sketch_batches, schema
    )


def _compute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return ``node``, ``signature`` and ``shingles`` for texts that match ``nodes`` on ``node`` and ``text_hash``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches, SLICE_BYTES):
            shingle_sets = list(minhash.shingle_sets(batch["text"]))
            yield batch["node"], minhash.signatures(minhash.minimize(shingle_sets)), [
                shingles.tobytes() for shingles in shingle_sets
            ]

    texts = docs.toDF("node", "text").withColumn("text_hash", F.xxhash64("text"))
    matched_texts = texts.join(
        broadcast_if_small(nodes), ["node", "text_hash"], "left_semi"
    ).drop("text_hash")
    return map_batches(
        matched_texts.distinct(),
        shingle_batches,
        "node long, signature binary, shingles binary",
    )


def _build_candidate_filter(
    minhash: MinHash, tile: pa.RecordBatch
) -> Callable[[slice, slice], np.ndarray]:
    """Build a filter for pairs with high enough estimated similarity that share neither a component nor a block.

    Pairs in the same component are already connected, and pairs in the same block have already been compared.
    """
    signatures = binary_to_matrix(tile["signature"], np.uint64)
    component_ids = tile["component"].to_numpy()
    block_ids = tile["block"].to_numpy()

    def is_candidate(rows: slice, columns: slice) -> np.ndarray:
        unresolved = (component_ids[rows, None] != component_ids[columns]) & (
            block_ids[rows, None] != block_ids[columns]
        )
        return unresolved & (
            minhash.estimates(signatures[rows], signatures[columns])
            >= minhash.least_estimate
        )

    return is_candidate


def _verify_candidates(minhash: MinHash, tile: pa.RecordBatch) -> Columns:
    """Return a spanning forest of the tile's verified edges, skipping candidate pairs that are already connected."""
    shingle_sets = [
        np.frombuffer(shingles, np.uint64) for shingles in tile["shingles"].to_pylist()
    ]
    set_sizes = np.array([len(shingles) for shingles in shingle_sets])
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    shingle_sets, shingle_mask = np.split(
        shingle_ids, set_sizes.cumsum()[:-1]
    ), np.zeros(len(vocabulary), bool)
    initial_ids = tile["component"].to_numpy()
    component_ids = initial_ids.copy()
    for rows, columns, candidate_mask in tiles.iter_candidate_strips(
        tile, partial(_build_candidate_filter, minhash)
    ):
        for row, row_mask in enumerate(candidate_mask, rows.start):
            candidates = columns.start + np.flatnonzero(
                row_mask & (component_ids[columns] != component_ids[row])
            )
            if not len(candidates):
                continue
            shingle_mask[shingle_sets[row]] = True
            hits = shingle_mask[
                np.concatenate(
                    [shingle_sets[candidate] for candidate in candidates.tolist()]
                )
            ]
            shingle_mask[shingle_sets[row]] = False
            overlap = np.add.reduceat(
                hits,
                set_sizes[candidates].cumsum() - set_sizes[candidates],
                dtype=np.int64,
            )
            matches = candidates[
                minhash.reaches_threshold(
                    overlap, set_sizes[row] + set_sizes[candidates] - overlap
                )
            ]
            if len(matches):
                merged_ids = component_ids[np.append(matches, row)]
                component_ids[np.isin(component_ids, merged_ids)] = merged_ids.min()
    return (
        initial_ids[initial_ids != component_ids],
        component_ids[initial_ids != component_ids],
    )


def _find_verified_edges(
    assignments: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    return tiles.map_tiles(
        assignments.join(shingle_sets, "node"),
        partial(_verify_candidates, minhash),
        "node long, other long",
    )


def _assign_initial_tiles(
    members: DataFrame, blocks: DataFrame, tile_sizes: TileSizes
) -> DataFrame:
    """Assign each node to its primary block's tile, and a random sample of each large bucket to cross-block tiles."""
    sample_rate = min(CROSS_BLOCK_SAMPLES_PER_BLOCK / tile_sizes.block_rows, 0.25)
    is_sampled = (F.col("size") * sample_rate >= 2) & (
        F.pmod(F.hash("node", "bucket"), F.lit(round(1 / sample_rate))) == 0
    )
    partition_id = tiles.random_partition_id(
        F.col("bucket_load") * sample_rate, "bucket"
    )
    cross_block_samples = members.filter(is_sampled).select(
        "node", F.xxhash64("bucket", partition_id).alias("block")
    )
    assignments = blocks.union(cross_block_samples).toDF("node", "tile")
    return assignments.withColumns(
        {"side": F.lit(tiles.BOTH), "component": F.col("node"), "block": F.col("node")}
    )


def _assign_remaining_tiles(
    members: DataFrame,
    nodes: DataFrame,
    minhash: MinHash,
    part_rows: int,
    store: Materializer,
) -> DataFrame:
    """Assign tiles for all candidates unresolved after the first pass. ``nodes`` has signature, block and component."""
    bucket_nodes = store(members.select("bucket", "node").join(nodes, "node"))
    unresolved_buckets = (
        bucket_nodes.groupBy("bucket", "component")
        .agg(
            F.count("*").alias("size"),
            F.min("block").alias("low"),
            F.max("block").alias("high"),
        )
        .groupBy("bucket")
        .agg(
            F.sum("size").alias("size"),
            F.max(F.struct("size", "component")).alias("largest"),
            (F.min("low") < F.max("high")).alias("spans_blocks"),
        )
        .filter("spans_blocks AND size > largest.size")
    )
    is_oversized = F.col("size") > part_rows
    flagged_nodes = lookup_join(
        bucket_nodes, store(unresolved_buckets), "bucket"
    ).select(
        *bucket_nodes.columns,
        "size",
        (is_oversized & (F.col("component") == F.col("largest.component"))).alias(
            "settled"
        ),
        F.when(is_oversized, F.col("largest.size")).otherwise(0).alias("n_settled"),
    )
    assignments = tiles.assign_block_tiles(
        tiles.assign_bucket_tiles(flagged_nodes, part_rows),
        partial(_build_candidate_filter, minhash),
    )
    return assignments.join(nodes.drop("signature"), "node")


def _find_components(
    docs: DataFrame,
    nodes: DataFrame,
    minhash: MinHash,
    tile_sizes: TileSizes,
    store: Materializer,
) -> DataFrame:
    """Return ``node`` and ``component`` for every node with at least one edge."""
    load = F.greatest(
        F.lit(1 / tile_sizes.block_rows),
        F.col("n_shingles") / tile_sizes.block_shingles,
    )
    bucket_entries = nodes.select(
        "node", "n_shingles", F.explode("buckets").alias("bucket")
    )
    bucket_stats = bucket_entries.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min("node").alias("pivot"),
        F.max(load).alias("heaviest"),
    )
    bucket_stats = bucket_stats.filter("size > 1").selectExpr(
        "bucket", "size", "pivot", "size * heaviest AS bucket_load"
    )
    members = store(
        lookup_join(bucket_entries, store(bucket_stats), "bucket").withColumn(
            "load", load
        )
    )
    blocks = store(tiles.assign_primary_blocks(members, store))
    shingle_sets = store(
        _compute_shingle_sets(
            docs, store(nodes.join(blocks, "node").select("node", "text_hash")), minhash
        )
    )

    initial_components = connected_components(
        store(
            _find_verified_edges(
                _assign_initial_tiles(members, blocks, tile_sizes),
                shingle_sets,
                minhash,
            )
        ),
        store,
    )
    node_state = (
        shingle_sets.drop("shingles")
        .join(blocks, "node")
        .join(initial_components, "node", "left")
    )
    node_state = store(
        node_state.withColumn("component", F.coalesce("component", "node"))
    )
    remaining_edges = store(
        _find_verified_edges(
            _assign_remaining_tiles(
                members, node_state, minhash, tile_sizes.part_rows, store
            ),
            shingle_sets,
            minhash,
        )
    )
    return connected_components(
        remaining_edges.union(initial_components.filter("node != component")), store
    )


def _flag_duplicates(
    docs: DataFrame, minhash: MinHash, tile_sizes: TileSizes
) -> DataFrame:
    """Return the ``find_near_duplicates`` output plus ``text_hash``, which distinguishes rows that share an id."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    with workspace(docs.sparkSession, "near-duplicates") as store:
        sketches = store(_compute_sketches(docs, minhash))
        sketch_aggs = [F.first(name).alias(name) for name in ("n_shingles", "buckets")]
        representative_aggs = F.min("doc_id").alias("node"), F.min_by(
            "text_hash", "doc_id"
        ).alias("text_hash")
        nodes = store(
            sketches.filter(is_eligible)
            .groupBy("fingerprint")
            .agg(*representative_aggs, *sketch_aggs)
        )
        components = nodes.join(
            _find_components(docs, nodes, minhash, tile_sizes, store), "node", "left"
        )
        components = store(
            components.select(
                "fingerprint", F.coalesce("component", "node").alias("component")
            )
        )
        component_id = (
            F.when(is_eligible, F.col("component"))
            .otherwise(F.col("doc_id"))
            .alias("component_id")
        )
        result = lookup_join(
            sketches.drop("buckets"), components, "fingerprint", "left"
        )
        result = materialize(
            result.select("doc_id", "text_hash", "n_shingles", component_id),
            "near-duplicates",
        )
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_sizes: TileSizes = TileSizes()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Texts of any length are compared in full, with A-Z lowercased. Null or blank texts have no shingles and match
    nothing. Rows with a null id match nothing, have no component and are kept. Duplicate rows each produce an output
    row. Identical shingle sets are represented by their smallest id, so two different texts are merged if they have
    the same representative id. The similarity threshold is inclusive. Other columns are ignored, and empty input
    produces no rows.
    """
    return _flag_duplicates(docs, minhash, tile_sizes).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_sizes: TileSizes = TileSizes()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, preserving all columns regardless of name.

    Rows with the same id and text are deduplicated to one row. Rows with a null id are always kept.
    """
    join_keys = ["doc_id", "text_hash"]
    flags = _flag_duplicates(docs, minhash, tile_sizes).filter(
        F.col("doc_id").isNotNull()
    )
    flags = (
        flags.groupBy(*join_keys, "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1))
    )
    duplicate_keys = materialize(flags.drop("count"), "duplicate-ids")
    keyed_docs = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_keys), join_keys, "left_anti"
    )
    if not duplicate_keys.filter("kept").isEmpty():
        exact_duplicates = keyed_docs.join(
            broadcast_if_small(duplicate_keys.filter("kept")), join_keys, "left_semi"
        )
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates(join_keys))
    return deduplicated.select("row.*")
