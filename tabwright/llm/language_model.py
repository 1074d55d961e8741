"""Compute stupid-backoff scores (Brants et al., 2007) by joining document n-grams to n-gram count tables.

A word scores ``count(n-gram) / count(its context)`` for the longest known n-gram that ends in it, times ``backoff``
for each longer one that is unknown. An unknown word backs off once more, to one over the total word count.

Documents are grouped into blocks of a few megabytes, and each block is exploded into its *distinct* n-grams. Even a
frequent n-gram then has at most one row per block, so neither the count nor the join has hot keys. The hash space is
processed in several passes (waves), so only some of the exploded rows are on disk at any time. Texts are tokenized
once; the waves and the scoring step read the blocks as word ids. N-grams are partitioned by hash bucket and shuffled
as lists, grouped by block and bucket.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.tasks import (
    Columns,
    rebatch_by_text_size,
    map_batches,
    rebatch_by_key,
)
from tabwright.llm.words import SLICE_BYTES, encode_utf8, combine_hashes, split_words
from tabwright.llm.workspace import materialize, workspace
from tabwright.runtime import default_settings, get_shuffle_partitions

NGRAMS_PER_TASK = 1_500_000
MOST_PARTITIONS = 500_000
# An n-gram's location (the ``place`` column) is its block id, followed by this many bits for its slot in the block.
SLOT_BITS = 30
BLOCKS_PER_TASK_BITS = 12
# Keep batches small: both the JVM and Python hold each one off-heap, and a single row here can be several megabytes.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}
WORD_COLUMNS = ("lengths", "vocabulary", "numbers")
NGRAM_LISTS_SCHEMA = (
    "bucket int, block long, grams array<long>, slots array<int>, counts array<int>"
)
PACKED_MATCHES_SCHEMA = "block long, packed binary"
SCORES_SCHEMA = (
    "doc_id long, n_words long, n_unknown_words long, n_backoffs long, log_score double"
)


@dataclass(frozen=True)
class BackoffSettings:
    """``order`` and ``backoff`` define the model. ``waves`` and ``block_bytes`` trade time for disk and memory."""

    order: int = 3
    backoff: float = 0.4
    waves: int = 4
    block_bytes: int = 8 << 20

    def __post_init__(self):
        if self.order < 1 or self.waves < 1 or not 0 < self.backoff <= 1:
            raise ValueError(
                f"order and waves must be positive, and backoff above 0 and at most 1: {self}"
            )

    def hash_range(self, wave: int) -> tuple[int, int]:
        """Return the inclusive range of n-gram hashes processed in a wave."""
        low, next_low = (
            (index << 64) // self.waves - 2**63 for index in (wave, wave + 1)
        )
        return low, next_low - 1


def _sort_positions_by_hash(
    hashes: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``positions`` by hash, breaking ties by position, and return the sorted hashes and positions.

    Positions are packed into the low bits of the hashes for a plain sort, which is several times faster than ``argsort``.
    """
    position_mask = (1 << len(hashes).bit_length()) - 1
    positions = hashes[positions] & ~position_mask | positions
    positions.sort()
    positions &= position_mask
    sorted_hashes = hashes[positions]
    if (sorted_hashes[1:] >= sorted_hashes[:-1]).all():
        return sorted_hashes, positions
    full_hash_order = np.argsort(sorted_hashes, kind="stable")
    return sorted_hashes[full_hash_order], positions[full_hash_order]


def _find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], np.diff(bounds)


@dataclass(frozen=True)
class _Block:
    """Concatenated texts of ``lengths`` words each, encoded as indices (``numbers``) into a ``vocabulary`` of hashes."""

    lengths: np.ndarray
    vocabulary: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "_Block":
        """Dictionary-encode texts. Frequent words get low ids, so most high bytes are zero and compress well."""
        lengths, hashes = [], []
        for batch in rebatch_by_text_size(
            [pa.record_batch({"text": texts})], SLICE_BYTES
        ):
            words = split_words(encode_utf8(batch["text"], lower=True))
            lengths.append(np.diff(words.bounds))
            hashes.append(words.hashes.view(np.int64))
        hashes = np.concatenate(hashes)
        sorted_hashes, positions = _sort_positions_by_hash(
            hashes, np.arange(len(hashes))
        )
        run_starts, counts = _find_runs(sorted_hashes)
        frequency_order = np.argsort(-counts, kind="stable")
        word_ids = np.empty(len(hashes), "<u4")
        word_ids[positions] = np.repeat(
            np.argsort(frequency_order).astype("<u4"), counts
        )
        return cls(
            np.concatenate(lengths),
            sorted_hashes[run_starts[frequency_order]].view(np.uint64),
            word_ids,
        )

    def as_binary(self) -> tuple[bytes, bytes, bytes]:
        """Serialize the block to ``WORD_COLUMNS`` values, storing the word ids as four byte planes."""
        return (
            self.lengths.tobytes(),
            self.vocabulary.tobytes(),
            self.numbers.view(np.uint8).reshape(-1, 4).T.tobytes(),
        )

    @classmethod
    def of_rows(cls, batch: pa.RecordBatch) -> Iterator["_Block"]:
        for row in zip(*(batch[name] for name in WORD_COLUMNS)):
            lengths, vocabulary, byte_planes = (value.as_py() for value in row)
            word_ids = (
                np.stack(np.frombuffer(byte_planes, np.uint8).reshape(4, -1), axis=1)
                .ravel()
                .view("<u4")
            )
            yield cls(
                np.frombuffer(lengths, np.int64),
                np.frombuffer(vocabulary, np.uint64),
                word_ids,
            )

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        starts = (self.lengths.cumsum() - self.lengths).astype(np.int32)
        return np.arange(len(self.numbers), dtype=np.int32) - np.repeat(
            starts, self.lengths
        )

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n from 1 to ``order``, yield the hash of the n-gram ending at each word and a validity mask.

        An n-gram is valid if it does not cross a text boundary.
        """
        ngram_hashes = word_hashes = self.vocabulary[self.numbers]
        for context_size in range(order):
            if context_size:
                ngram_hashes = combine_hashes(np.roll(ngram_hashes, 1), word_hashes)
            yield ngram_hashes.view(np.int64), self.positions >= context_size


def _build_blocks(docs: DataFrame, settings: BackoffSettings) -> DataFrame:
    """Encode documents into one row per block, with ``block``, ``ids``, ``n_words`` and the ``WORD_COLUMNS``."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block_index, batch in enumerate(
            rebatch_by_text_size(batches, settings.block_bytes)
        ):
            block, ids = _Block.of_texts(batch["text"]), pa.ListArray.from_arrays(
                [0, len(batch)], batch["doc_id"]
            )
            yield [block_index], ids, [len(block.numbers)], *(
                [value] for value in block.as_binary()
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    word_fields = (f"{name} binary" for name in WORD_COLUMNS)
    blocks = map_batches(
        rows,
        encode_blocks,
        f"block long, ids array<long>, n_words long, {', '.join(word_fields)}",
    )
    partition_offset = F.shiftleft(
        F.spark_partition_id().cast("long"), BLOCKS_PER_TASK_BITS
    )
    overflow_error = F.raise_error(
        "an input partition holds too many blocks: repartition, or raise block_bytes"
    )
    block_id = F.when(
        F.col("block") < 1 << BLOCKS_PER_TASK_BITS, partition_offset + F.col("block")
    ).otherwise(overflow_error)
    return blocks.withColumn("block", block_id)


def _build_ngram_lists(
    blocks: DataFrame,
    order: int,
    n_buckets: int = 1,
    low: int = -(2**63),
    high: int = 2**63 - 1,
) -> DataFrame:
    """Return each block's distinct n-grams in a hash range as ``NGRAM_LISTS_SCHEMA`` rows, in equal-width buckets.

    A slot encodes how many of the block's n-grams have a lower hash, so only those within the range need sorting.
    """
    bucket_width = ((high - low) >> 32) // n_buckets + 1

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for block_id, block in zip(
                batch["block"].to_pylist(), _Block.of_rows(batch)
            ):
                for context_size, (hashes, is_valid) in enumerate(block.ngrams(order)):
                    ngrams = np.sort(
                        hashes.compress(is_valid & (hashes >= low) & (hashes <= high))
                    )
                    run_starts, counts = _find_runs(ngrams)
                    ngrams = ngrams[run_starts]
                    ranks = run_starts + np.count_nonzero(is_valid & (hashes < low))
                    bucket_ids = ((ngrams - low).view(np.uint64) >> 32) // bucket_width
                    bucket_starts, _ = _find_runs(bucket_ids)
                    offsets = np.append(bucket_starts, len(ngrams)).astype(np.int32)
                    columns = (
                        ngrams,
                        (ranks * order + context_size).astype(np.int32),
                        counts.astype(np.int32),
                    )
                    list_arrays = (
                        pa.ListArray.from_arrays(offsets, column) for column in columns
                    )
                    yield bucket_ids[bucket_starts].astype(np.int32), np.full(
                        len(bucket_starts), block_id
                    ), *list_arrays

    return map_batches(
        blocks.select("block", *WORD_COLUMNS), extract_ngrams, NGRAM_LISTS_SCHEMA
    )


def _explode_ngram_lists(ngram_lists: DataFrame) -> DataFrame:
    """Return one row per block and n-gram, with ``gram``, its ``place`` and its ``count`` in the block."""
    rows = ngram_lists.select(
        "block", F.inline(F.arrays_zip("grams", "slots", "counts"))
    )
    return rows.selectExpr(
        "grams AS gram",
        f"shiftleft(block, {SLOT_BITS}) + slots AS place",
        "counts AS count",
    )


def _compress_matches(locations: np.ndarray, counts: np.ndarray) -> Columns:
    """Compress matches into one ``PACKED_MATCHES_SCHEMA`` row per block, at about two bytes per entry."""
    sort_order = np.argsort(locations)
    locations, counts = locations[sort_order], counts[sort_order]
    block_starts, block_sizes = _find_runs(locations >> SLOT_BITS)
    block_matches = (
        np.stack([np.diff(locations[rows] % (1 << SLOT_BITS), prepend=0), counts[rows]])
        for rows in map(slice, block_starts, block_starts + block_sizes)
    )
    return locations[block_starts] >> SLOT_BITS, [
        zstandard.compress(entries.tobytes(), 1) for entries in block_matches
    ]


def _pack_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Pack rows of ``place`` and ``count`` in chunks of bounded size."""

    def assign_chunk_ids() -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        rows_seen = 0
        for batch in batches:
            yield batch, np.full(len(batch), rows_seen // NGRAMS_PER_TASK)
            rows_seen += len(batch)

    for chunk in rebatch_by_key(assign_chunk_ids()):
        yield _compress_matches(chunk["place"].to_numpy(), chunk["count"].to_numpy())


def _count_and_join_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Aggregate the counts in each bucket of ``NGRAM_LISTS_SCHEMA`` rows and join them back to its n-grams."""
    for bucket in rebatch_by_key(
        (batch, batch["bucket"].to_numpy()) for batch in batches
    ):
        ngrams, slots, counts = (
            bucket[name].flatten().to_numpy() for name in ("grams", "slots", "counts")
        )
        locations = (
            np.repeat(
                bucket["block"].to_numpy() << SLOT_BITS,
                bucket["slots"].value_lengths().to_numpy(),
            )
            + slots
        )
        sorted_hashes, rows = _sort_positions_by_hash(ngrams, np.arange(len(ngrams)))
        run_starts, n_blocks = _find_runs(sorted_hashes)
        totals = np.add.reduceat(counts[rows], run_starts, dtype=np.int64)
        # Skip n-grams that occur in only one block, since their counts can be computed locally.
        is_shared = n_blocks > 1
        yield _compress_matches(
            locations[rows[np.repeat(is_shared, n_blocks)]],
            np.repeat(totals[is_shared], n_blocks[is_shared]),
        )


def _unpack_matches(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    chunks = [
        np.frombuffer(zstandard.decompress(entries), np.int64).reshape(2, -1)
        for entries in packed
    ]
    chunks.append(np.empty((2, 0), np.int64))
    return np.concatenate([deltas.cumsum() for deltas, _ in chunks]), np.concatenate(
        [counts for _, counts in chunks]
    )


def _score_block(
    block: _Block,
    packed: list[bytes],
    total_words: int,
    settings: BackoffSettings,
    leave_own_out: bool,
) -> Columns:
    """Compute each word's backoff score, from the shortest n-grams to the longest, and aggregate by document."""
    slots, matched_counts = _unpack_matches(packed)
    ranks, context_sizes = np.divmod(slots, settings.order)
    n_docs = len(block.lengths)
    doc_indices = np.repeat(np.arange(n_docs, dtype=np.int32), block.lengths)
    context_counts = np.maximum(total_words - block.lengths * leave_own_out, 1)[
        doc_indices
    ]
    ratio = 1 / context_counts
    longest_match = np.zeros(len(doc_indices), np.int8)
    for context_size, (hashes, is_valid) in enumerate(block.ngrams(settings.order)):
        hashes, end_positions = _sort_positions_by_hash(
            hashes, np.flatnonzero(is_valid)
        )
        run_starts, local_counts = _find_runs(hashes)
        counts = np.zeros(len(hashes), np.int64)
        match_indices = np.flatnonzero(context_sizes == context_size)
        counts[ranks[match_indices]] = matched_counts[match_indices]
        counts = np.repeat(
            np.maximum(counts[run_starts], local_counts * leave_own_out), local_counts
        )
        if leave_own_out:
            _, in_doc_counts = _find_runs(hashes, doc_indices[end_positions])
            counts -= np.repeat(in_doc_counts, in_doc_counts)
        counts_by_position = np.zeros(len(doc_indices), np.int64)
        counts_by_position[end_positions] = counts
        is_known = (counts_by_position > 0) & (context_counts > 0)
        np.divide(counts_by_position, context_counts, out=ratio, where=is_known)
        longest_match[is_known] = context_size + 1
        context_counts = np.roll(counts_by_position, 1)
    backoffs = np.minimum(block.positions + 1, settings.order) - longest_match
    word_metrics = longest_match == 0, backoffs, np.log(ratio)
    n_unknown, backoffs, log_sums = (
        np.bincount(doc_indices, weights, n_docs) for weights in word_metrics
    )
    return (
        block.lengths,
        n_unknown.astype(np.int64),
        backoffs.astype(np.int64),
        log_sums + backoffs * log(settings.backoff),
    )


def _aggregate_document_scores(
    blocks: DataFrame, packed: DataFrame, score_block: Callable, order: int
) -> DataFrame:
    """Join the packed matches back to their blocks and sum the word scores for each document."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for ids, block, matches in zip(
                batch["ids"], _Block.of_rows(batch), batch["lists"]
            ):
                yield ids.values, *score_block(block, matches.as_py() or [])

    matches_by_block = packed.groupBy("block").agg(
        F.collect_list("packed").alias("lists")
    )
    scores = map_batches(
        blocks.join(matches_by_block.hint("merge"), "block", "left"),
        score_batches,
        SCORES_SCHEMA,
    )
    return scores.withColumn("perplexity", F.exp(-F.try_divide("log_score", "n_words")))


def _compute_scores(
    docs: DataFrame,
    join_counts: Callable[[DataFrame, int, int], DataFrame],
    n_corpus_words: int | None,
    settings: BackoffSettings,
) -> DataFrame:
    """Score documents, looking up their n-gram counts one wave at a time.

    ``join_counts`` takes ``NGRAM_LISTS_SCHEMA`` rows, their wave and a partition count, and returns
    ``PACKED_MATCHES_SCHEMA`` rows. If ``n_corpus_words`` is None, the counts come from ``docs``, excluding the
    document being scored.
    """
    spark = docs.sparkSession
    leave_own_out = n_corpus_words is None
    with workspace(spark, "ngrams") as store, default_settings(
        spark, SMALL_ARROW_BATCH_CONF
    ):
        blocks = store(_build_blocks(docs, settings))
        n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
        total_words = n_words if leave_own_out else n_corpus_words
        n_tasks = ceil(
            max(n_words, total_words)
            * settings.order
            / settings.waves
            / NGRAMS_PER_TASK
        )
        n_partitions = max(min(n_tasks, MOST_PARTITIONS), get_shuffle_partitions(spark))
        wave_matches = []
        for wave in range(settings.waves):
            ngram_lists = _build_ngram_lists(
                blocks,
                settings.order,
                max(n_tasks, n_partitions),
                *settings.hash_range(wave),
            )
            wave_matches.append(store(join_counts(ngram_lists, wave, n_partitions)))
        score_block = partial(
            _score_block,
            total_words=total_words,
            settings=settings,
            leave_own_out=leave_own_out,
        )
        return materialize(
            _aggregate_document_scores(
                blocks,
                reduce(DataFrame.union, wave_matches),
                score_block,
                settings.order,
            ),
            "scores",
        )


def count_ngrams(
    corpus: DataFrame, settings: BackoffSettings = BackoffSettings()
) -> DataFrame:
    """Count the corpus n-grams up to the model order, returning ``n``, the 64-bit hash ``gram`` and ``count``."""
    ngrams = _explode_ngram_lists(
        _build_ngram_lists(_build_blocks(corpus, settings), settings.order)
    )
    n = (F.col("place") % (1 << SLOT_BITS) % settings.order + 1).cast("int")
    return (
        ngrams.groupBy("gram")
        .agg(F.min(n).alias("n"), F.sum("count").alias("count"))
        .select("n", "gram", "count")
    )


def score_documents(
    docs: DataFrame, counts: DataFrame, settings: BackoffSettings = BackoffSettings()
) -> DataFrame:
    """Score each row's ``text`` against a stored table from ``count_ngrams``, such as that of a trusted corpus.

    Returns ``doc_id``, ``n_words``, ``n_unknown_words``, ``n_backoffs``, ``log_score`` (the sum of natural logarithms)
    and ``perplexity`` (lower is more typical). Words are compared with A-Z lower-cased, and a text's first words use
    the shorter context available. Texts are never truncated. A null or blank text has a ``log_score`` of 0 and a null
    perplexity. Duplicate rows and null ids each produce a row, other columns are ignored, and empty input returns
    no rows.
    """
    n_corpus_words = counts.filter(F.col("n") == 1).agg(F.sum("count")).first()[0] or 0

    def join_counts(ngram_lists: DataFrame, wave: int, n_partitions: int) -> DataFrame:
        ngrams = (
            _explode_ngram_lists(ngram_lists)
            .drop("count")
            .repartition(n_partitions, "gram")
        )
        wave_counts = counts.filter(F.col("gram").between(*settings.hash_range(wave)))
        matches = ngrams.join(wave_counts.hint("shuffle_hash"), "gram").select(
            "place", "count"
        )
        return map_batches(matches, _pack_matches, PACKED_MATCHES_SCHEMA)

    return _compute_scores(docs, join_counts, n_corpus_words, settings)


def score_leave_one_out(
    docs: DataFrame, settings: BackoffSettings = BackoffSettings()
) -> DataFrame:
    """Score each row against the counts of all other rows. See ``score_documents`` for the output and edge cases.

    A text's own counts are subtracted, as otherwise all its n-grams would be known. Duplicates count as separate rows.
    """

    def count_and_join(ngram_lists: DataFrame, _: int, n_partitions: int) -> DataFrame:
        by_bucket = ngram_lists.repartitionById(
            n_partitions, "bucket"
        ).sortWithinPartitions("bucket")
        return map_batches(by_bucket, _count_and_join_ngrams, PACKED_MATCHES_SCHEMA)

    return _compute_scores(docs, count_and_join, None, settings)
