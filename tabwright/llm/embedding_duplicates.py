"""Groups of near-duplicate embeddings, screened by binary codes and confirmed in double precision.

1. Equal vectors collapse into one node that knows its number of copies.
2. Only codes go to the cells of the index. Their confidence bounds rule out nearly all pairs, and with them all nodes
   that have no near duplicate.
3. The other nodes get home blocks, and their vectors go to those pairs of blocks in which they have a candidate.
   A pair meets in exactly one tile, so tasks can count links and return a spanning forest instead of pairs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.draws import DEFAULT_SEED
from tabwright.llm import tiles
from tabwright.llm.binary_codes import (
    Cells,
    Codes,
    CosineEstimator,
    rescale_vectors,
    l2_normalize,
)
from tabwright.llm.components import connected_components, merge_labels
from tabwright.llm.tasks import Columns, map_batches, binary_to_matrix
from tabwright.llm.workspace import Materializer, materialize, workspace
from tabwright.operators.skew import lookup_join

CODE_COLUMNS = ("signs", "factor", "levels", "step")
VECTOR_BATCH_SIZE = 512


@dataclass(frozen=True)
class CosineSearch:
    """Vectors are linked if their cosine is at least ``threshold``.

    A pair exactly on the threshold shares a cell with probability ``recall``, and closer pairs more surely. It is
    recomputed unless its estimate falls short by more than ``confidence`` standard deviations. Cells hold about
    ``cell_rows`` vectors on average, and a task holds at most about twice ``block_rows``.
    """

    threshold: float = 0.9
    recall: float = 0.999
    confidence: float = 4.0
    cell_rows: int = 1024
    block_rows: int = 2048
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 0 < self.recall < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the recall between 0 and 1"
            )


def _fingerprint(vector: Column) -> Column:
    """A 128-bit hash of the vector, or null if it has no direction. NaN counts as greater than infinity."""
    low = F.array_min(vector)
    high = F.array_max(vector)
    finite = (
        (low > float("-inf"))
        & (high < float("inf"))
        & ~F.exists(vector, lambda value: value.isNull())
    )
    halves = [F.hex(F.xxhash64(F.lit(half), vector)) for half in range(2)]
    return F.when(finite & ((low != 0) | (high != 0)), F.concat_ws(":", *halves))


def _embedding_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["embedding"].flatten().to_numpy().reshape(len(batch), -1)


def _with_binary_codes(nodes: DataFrame, cells: Cells, seed: int) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"])
            for length in lengths.unique():
                alike = batch.filter(pc.equal(lengths, length))
                for start in range(0, len(alike), VECTOR_BATCH_SIZE):
                    rows = alike.slice(start, VECTOR_BATCH_SIZE)
                    units = l2_normalize(_embedding_matrix(rows))
                    codes = Codes.of(units, seed)
                    signs, levels = (
                        [row.tobytes() for row in packed]
                        for packed in (codes.signs, codes.levels)
                    )
                    yield *rows.columns, signs, codes.factor, levels, codes.step, list(
                        cells.keys(units)
                    )

    carried = ", ".join(f"{name} {kind}" for name, kind in nodes.dtypes)
    added = "signs binary, factor float, levels binary, step float, buckets array<long>"
    return map_batches(nodes, encode, f"{carried}, {added}")


def _build_candidate_filter(
    search: CosineSearch, tile: pa.RecordBatch
) -> Callable[[slice, slice], np.ndarray]:
    signs = binary_to_matrix(tile["signs"], np.uint8)
    levels = binary_to_matrix(tile["levels"], np.uint8)
    estimator = CosineEstimator(
        Codes(signs, tile["factor"].to_numpy(), levels, tile["step"].to_numpy())
    )
    return partial(
        estimator.may_reach, cosine=search.threshold, confidence=search.confidence
    )


def _find_min_candidates(search: CosineSearch, tile: pa.RecordBatch) -> Columns:
    """``bucket``, ``node`` and the smallest of itself and its candidates, for each node that has any."""
    nodes = tile["node"].to_numpy()
    pivots = nodes.copy()
    found = np.zeros(len(tile), bool)
    for strip in tiles.iter_candidate_strips(
        tile, partial(_build_candidate_filter, search)
    ):
        left, right = tiles.positions(*strip)
        np.minimum.at(pivots, left, nodes[right])
        np.minimum.at(pivots, right, nodes[left])
        found[left] = found[right] = True
    return tile["bucket"].to_numpy()[found], nodes[found], pivots[found]


def _verify_candidates(search: CosineSearch, tile: pa.RecordBatch) -> Columns:
    """For each node with links in the tile: ``node``, an ``other`` that stands for its component, and ``n_links``."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = rescale_vectors(_embedding_matrix(tile))
    squares = np.einsum("ij,ij->i", vectors, vectors)
    labels = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    for rows, columns, candidates in tiles.iter_candidate_strips(
        tile, partial(_build_candidate_filter, search)
    ):
        left = np.flatnonzero(candidates.any(axis=1))
        right = np.flatnonzero(candidates.any(axis=0))
        candidates = candidates[np.ix_(left, right)]
        left = left + rows.start
        right = right + columns.start
        cosines = (
            vectors[left]
            @ vectors[right].T
            / np.sqrt(np.outer(squares[left], squares[right]))
        )
        linked = candidates & (cosines >= search.threshold)
        n_links[left] += linked @ copies[right]
        n_links[right] += copies[left] @ linked
        from_left, to_right = np.nonzero(linked)
        labels = merge_labels(labels, left[from_left], right[to_right])
    return nodes[n_links > 0], nodes[labels[n_links > 0]], n_links[n_links > 0]


def _find_edges(
    nodes: DataFrame, search: CosineSearch, store: Materializer
) -> DataFrame:
    entries = nodes.select("node", *CODE_COLUMNS, F.explode("buckets").alias("bucket"))
    cell_tiles = tiles.assign_all_pairs_tiles(entries, search.block_rows, store)
    members = tiles.map_tiles(
        cell_tiles,
        partial(_find_min_candidates, search),
        "bucket long, node long, pivot long",
    )
    members = members.groupBy("node").agg(
        F.min("pivot").alias("pivot"), F.collect_set("bucket").alias("buckets")
    )
    members = store(members)

    blocks = tiles.assign_primary_blocks(
        members.withColumn("load", F.lit(1 / search.block_rows)), store
    )
    suspects = store(
        nodes.drop("buckets", "fingerprint")
        .join(members.drop("pivot"), "node")
        .join(blocks, "node")
    )
    entries = suspects.select(
        "node", "block", *CODE_COLUMNS, F.explode("buckets").alias("bucket")
    )
    visits = tiles.assign_block_tiles(
        tiles.assign_all_pairs_tiles(entries, search.block_rows, store),
        partial(_build_candidate_filter, search),
    )
    exact_tiles = visits.join(suspects.drop("buckets", "block"), "node")
    return tiles.map_tiles(
        exact_tiles,
        partial(_verify_candidates, search),
        "node long, other long, n_links long",
    )


def find_similar_vectors(
    vectors: DataFrame, search: CosineSearch = CosineSearch()
) -> DataFrame:
    """For each ``vec_id``: ``n_links`` to other vectors, ``component_id`` (the smallest id they reach) and ``kept``.

    No link is below the threshold. An ``embedding`` that is null, empty or zero, or has a null or non-finite component,
    has no links, and neither have vectors of different lengths with each other. Rows that share an id are one vector;
    if they differ, a hash picks a usable one. Null ids give one kept row without links or component. Other columns are
    ignored, and an empty table gives no rows.
    """
    fingerprint = F.when(
        F.col("vec_id").isNotNull(), _fingerprint(F.col("embedding"))
    ).alias("fingerprint")
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", fingerprint)
    with workspace(vectors.sparkSession, "similar-vectors") as store:
        ids = store(
            rows.groupBy("vec_id").agg(F.max("fingerprint").alias("fingerprint"))
        )
        usable = ids.filter(F.col("fingerprint").isNotNull())
        cells = Cells.sized(
            usable.count() / search.cell_rows,
            search.threshold,
            search.recall,
            search.seed,
        )
        nodes = usable.groupBy("fingerprint").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
        nodes = nodes.join(
            rows.drop("vec_id").dropDuplicates(["fingerprint"]), "fingerprint"
        )
        nodes = store(_with_binary_codes(nodes, cells, search.seed))

        links = store(_find_edges(nodes, search, store))
        classes = (
            nodes.join(
                links.groupBy("node").agg(F.sum("n_links").alias("n_links")),
                "node",
                "left",
            )
            .join(
                connected_components(
                    links.filter("node != other").drop("n_links"), store
                ),
                "node",
                "left",
            )
            .selectExpr(
                "fingerprint",
                "nvl(n_links, 0) + copies - 1 AS n_links",
                "nvl(component, node) AS component",
            )
        )
        found = lookup_join(ids, store(classes), "fingerprint", "left")
        found = found.selectExpr(
            "vec_id",
            "nvl(n_links, 0) AS n_links",
            "nvl(component, vec_id) AS component_id",
        )
        found = materialize(found, "similar-vectors")
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
