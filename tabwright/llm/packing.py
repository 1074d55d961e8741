"""Pack documents into training sequences, splitting only those longer than one sequence (Ding et al., 2024).

Pieces are hash-partitioned into pools of bounded size, so each pool reflects the length distribution of the corpus.
Each pool is packed by bin completion in a single task. Tokens are shuffled only once, when partitioning by pool.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import quote_identifier
from tabwright.llm.bin_completion import pack_bins
from tabwright.llm.tasks import (
    Columns,
    rebatch_by_text_size,
    map_batches,
    rebatch_by_key,
)
from tabwright.llm.tokens import get_shared_encoder
from tabwright.sources import files

SEQUENCE_TOKENS = 2048
POOL_DOCUMENTS = 10_000
TEXT_BATCH_BYTES = 8 << 20
POOL_BITS = 32
PLACEMENT_COLUMNS = ("sequence_id", "offset")


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each row's ``text``, append ``eos_id``, and split documents longer than ``capacity`` into pieces.

    Returns ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset), ``length`` and ``ids`` (little-endian
    uint32 token ids). The tokenizer file may be on any storage that Spark can read.
    """
    tokenizer_definition = files.read_text(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches, TEXT_BATCH_BYTES):
            pieces = []
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(),
                get_shared_encoder(tokenizer_definition).encode(batch["text"]),
            ):
                token_ids = np.append(token_ids, np.uint32(eos_id)).astype(
                    "<u4", copy=False
                )
                for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
                    piece_tokens = token_ids[start : start + capacity]
                    pieces.append(
                        (
                            doc_id,
                            piece_index,
                            start,
                            len(piece_tokens),
                            piece_tokens.tobytes(),
                        )
                    )
            yield list(zip(*pieces))

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _compute_placements(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the piece indices in packed order, with each piece's sequence index and offset in that sequence."""
    pieces_by_length = defaultdict(list)
    placements = []
    for piece_index, length in enumerate(lengths.tolist()):
        pieces_by_length[length].append(piece_index)
    for sequence_index, bin_lengths in enumerate(pack_bins(lengths, capacity)):
        offset = 0
        for length in bin_lengths:
            placements.append((pieces_by_length[length].pop(), sequence_index, offset))
            offset += length
    return tuple(np.array(placements).T)


def _split_pool_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by pool, splitting pools that exceed ``max_rows`` because of very long or duplicate documents."""

    def iter_keyed_batches() -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        last_pool_id, rows_seen = None, 0
        for batch in filter(len, batches):
            pool_ids = batch["pool"].to_numpy()
            rank = (
                np.arange(len(pool_ids))
                - np.searchsorted(pool_ids, pool_ids)
                + rows_seen * (pool_ids == last_pool_id)
            )
            yield batch, (pool_ids << POOL_BITS) + rank // max_rows
            last_pool_id = pool_ids[-1]
            rows_seen = rank[-1] + 1

    return rebatch_by_key(iter_keyed_batches())


def pack_pieces(
    pieces: DataFrame,
    num_docs: int,
    capacity: int = SEQUENCE_TOKENS,
    docs_per_pool: int = POOL_DOCUMENTS,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which must have ``doc_id``, ``piece`` and ``length``.

    ``num_docs`` determines the number of pools. The pieces of each sequence are emitted contiguously and in order.
    """
    pieces = pieces.drop(*PLACEMENT_COLUMNS)
    num_pools = max(1, ceil(num_docs / docs_per_pool))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for pool_id, pool_batches in groupby(
            _split_pool_batches(batches, 2 * docs_per_pool),
            lambda batch: batch["pool"][0].as_py(),
        ):
            base_id = pool_id << POOL_BITS
            for batch in pool_batches:
                order, sequence_indices, offsets = _compute_placements(
                    batch["piece"].field("length").to_numpy(), capacity
                )
                for chunk in np.array_split(
                    np.arange(len(order)), ceil(len(order) / 1000)
                ):
                    yield *batch["piece"].take(
                        order[chunk]
                    ).flatten(), base_id + sequence_indices[chunk], offsets[chunk]
                base_id += sequence_indices[-1] + 1

    pool_id = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(num_pools))
    pooled = pieces.select(pool_id.alias("pool"), F.struct("*").alias("piece"))
    pooled = pooled.repartitionById(num_pools, F.col("pool").cast("int"))
    # A total order keeps placement deterministic across task retries. Short pieces sort first, so they stay together.
    pooled = pooled.sortWithinPartitions("pool", "piece.length", "piece")
    input_schema = ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in pieces.dtypes
    )
    return map_batches(
        pooled, pack_partition, f"{input_schema}, sequence_id long, offset long"
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return the ``tokenize_and_split`` columns plus each piece's ``sequence_id`` and ``offset``, packed without gaps.

    Null or blank texts produce only the EOS token, and texts are never truncated. Every row is packed, so duplicate
    rows produce duplicate pieces and null ids are preserved. Pieces of equal length are placed in id order. Other
    columns are ignored, and empty input produces no rows.
    """
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_path, eos_id, capacity),
        docs.count(),
        capacity,
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, token ``ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids",
                F.lit(b""),
                lambda acc, token_ids: F.concat(acc, token_ids),
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
