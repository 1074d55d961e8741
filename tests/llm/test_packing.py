import os
import random
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabwright.llm import packing
from tabwright.llm.bin_completion import best_fit_decreasing, pack_bins, is_dominated
from tabwright.llm.queries import TOKENIZER_FILE, get_tokenizer_path
from tabwright.llm.tokens import Encoder
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

EDGE_CASE_FRAGMENTS = [" ", "\n", "\x0b", "'s", "Σ", "\u0301", "<|endoftext|>"]


@cache
def build_tokenizers(name: str = TOKENIZER_FILE) -> tuple[Tokenizer, Encoder]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text()
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


@cache
def find_min_bin_count(sizes: tuple[int, ...], rooms: tuple[int, ...] = ()) -> int:
    """Return the minimum number of bins of capacity 30, found by exhaustive search."""
    if not sizes:
        return len(rooms)
    candidates = [
        (*rooms[:i], remaining - sizes[0], *rooms[i + 1 :])
        for i, remaining in enumerate(rooms)
        if remaining >= sizes[0]
    ]
    return min(
        find_min_bin_count(sizes[1:], tuple(sorted(candidate)))
        for candidate in [*candidates, (*rooms, 30 - sizes[0])]
    )


def assert_contiguous(packed_chunks: list, capacity: int) -> None:
    sequence_lengths = Counter()
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 30) | st.integers(6, 14), max_size=11))
def test_bin_completion_is_optimal_on_small_cases(sizes):
    bins = pack_bins(sizes, 30)
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
    assert all(sum(bin_items) <= 30 for bin_items in bins) and len(
        bins
    ) == find_min_bin_count(tuple(sorted(sizes, reverse=True)))


def test_bin_completion_uses_fewer_bins_than_best_fit_decreasing():
    rng = random.Random(0)
    for sizes, capacity in (
        ([6, 6, 4, 4, 4, 4], 14),
        ([rng.randint(400, 1000) for _ in range(3000)], 2048),
    ):
        counts = np.bincount(sizes, minlength=capacity + 1)
        assert len(pack_bins(sizes, capacity)) < len(
            best_fit_decreasing(counts, capacity)
        )


@pytest.mark.parametrize(
    ("companions", "room", "other", "dominated"),
    [
        ((3, 2), 0, 5, True),
        ((3, 2), 1, 4, True),
        ((5,), 2, 1, True),
        ((3, 2), 0, 3, False),
        ((3, 2), 1, 7, False),
    ],
)
def test_detects_dominated_completions(companions, room, other, dominated):
    assert is_dominated(companions, room, 1 << other) == dominated


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
@settings(max_examples=100, deadline=None)
@given(st.lists(st.lists(st.text() | st.sampled_from(EDGE_CASE_FRAGMENTS)), min_size=1))
def test_encoder_ids_match_reference_tokenizer(name, by_word, parts):
    (tokenizer, encoder), texts = build_tokenizers(name), list(map("".join, parts))
    assert encoder.by_word == by_word
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in encoder.encode(pa.array(texts))
    ] == expected


def test_every_token_is_packed_once(table):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(0, 5000),
        *(generate_text(seed, seed) for seed in range(40)),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    packed_df = packing.pack_documents(
        with_conflicting_columns(table(DOCS_SCHEMA, rows)),
        get_tokenizer_path(),
        0,
        capacity=64,
    ).cache()
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [
                *build_tokenizers()[0].encode(text or "", add_special_tokens=False).ids,
                0,
            ],
            "<u4",
        )
        chunks = np.split(token_ids, range(64, len(token_ids), 64))
        expected += [
            (doc_id, i, 64 * i, len(chunk), chunk.tobytes())
            for i, chunk in enumerate(chunks)
        ]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert_contiguous(packed_df.collect(), 64)

    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_df.collect()
    )
    assert sum(map(len, sequences.values())) == sum(
        len(chunk[-1]) for chunk in expected
    )


def test_sequence_ids_are_unique_across_pools_when_duplicates_overflow_a_pool(table):
    rows = [(doc_id, 0, 1 + doc_id * 7 % 64) for doc_id in range(200)] + [
        (5, 0, 20)
    ] * 150
    chunks = table("doc_id long, piece int, length long", rows)
    packed_rows, repacked_rows = (
        packing.pack_pieces(chunks.repartition(n_partitions), 200, 64, 25).collect()
        for n_partitions in (2, 5)
    )
    assert_same_rows([chunk[:3] for chunk in packed_rows], rows)
    assert_contiguous(packed_rows, 64)
    assert_same_rows(packed_rows, repacked_rows)


def test_empty_input_returns_no_rows(table):
    assert (
        packing.assemble_sequences(
            packing.pack_documents(table(DOCS_SCHEMA, []), get_tokenizer_path(), 0)
        ).count()
        == 0
    )
