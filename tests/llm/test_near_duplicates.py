import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabwright.llm import tiles
from tabwright.llm.components import connected_components
from tabwright.llm.minhash import MinHash
from tabwright.llm.near_duplicates import (
    TileSizes,
    drop_near_duplicates,
    find_near_duplicates,
)
from tabwright.llm.tasks import binary_to_matrix
from tabwright.llm.workspace import workspace
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    split_lowercase_words,
    generate_text,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def compute_expected_clusters(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in rows:
        words = split_lowercase_words(text)
        shingle_sets[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        }
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2)
        if left
        and 100 * (n_shared := len(left & right))
        >= threshold_pct * (len(left) + len(right) - n_shared)
    ]
    component_ids = find_connected_components(shingle_sets, edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, _ in rows
    ]


@pytest.fixture(scope="module")
def rows():
    """Build a corpus with a near-threshold cluster, a transitive chain, exact and long duplicates, and a shared passage."""
    base_text = generate_text(1, 120)
    chain_words = generate_text(2, 400).split()
    long_text = generate_text(3, 30_000)
    texts = [apply_random_edits(base_text, seed % 7, seed) for seed in range(150)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [generate_text(4, 50)] * 60 + [
        generate_text(4, 50).replace("w", "W").replace(" ", "\t "),
        long_text,
        apply_random_edits(long_text, 90, 0),
    ]
    texts += [
        generate_text(5, 60) + generate_text(seed, 25) for seed in range(10, 40)
    ] + EDGE_CASE_TEXTS * 2
    return list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "percent", "sizes"),
    [(3, 85, TileSizes(block_rows=8, part_rows=8)), (5, 80, TileSizes())],
)
def test_clusters_match_brute_force(table, rows, width, percent, sizes):
    docs = with_conflicting_columns(table(DOCS_SCHEMA, rows))
    result = find_near_duplicates(docs, MinHash(width, percent / 100), sizes)
    assert_same_rows(result, compute_expected_clusters(rows, width, percent))


def test_threshold_is_inclusive_and_null_ids_are_not_clustered(table):
    words = [f"w{i}" for i in range(200)]
    rows = [
        (1, words[:100]),
        (2, words[:85]),
        (3, words[100:]),
        (4, words[100:184]),
        (None, words[:100]),
    ]
    result = find_near_duplicates(
        table(
            DOCS_SCHEMA, [(doc_id, " ".join(doc_words)) for doc_id, doc_words in rows]
        ),
        MinHash(1, 0.85),
    )
    expected = [
        (1, 100, 1, True),
        (2, 85, 1, False),
        (3, 100, 3, True),
        (4, 84, 4, True),
        (None, 100, None, True),
    ]
    assert_same_rows(result, expected)


def test_deduplication_keeps_one_complete_row_per_cluster(table):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    retained_rows = [(1, text), (5, other_text), (None, text), (7, None), (8, "")]
    duplicate_rows = [
        (1, text),
        (2, text),
        (2, text),
        (5, text),
        (3, apply_random_edits(text, 1, 0)),
    ]
    docs = with_conflicting_columns(table(DOCS_SCHEMA, duplicate_rows + retained_rows))
    assert_same_rows(
        drop_near_duplicates(docs),
        with_conflicting_columns(table(DOCS_SCHEMA, retained_rows)),
    )


def test_empty_input_returns_no_rows(table):
    assert drop_near_duplicates(table(DOCS_SCHEMA, [])).count() == 0


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("shared", [0, 150, 270])
def test_jaccard_estimates_are_corrected_for_random_collisions(bits, shared):
    minhash = MinHash(bits=bits)
    rng = np.random.default_rng(0)
    unions = rng.integers(0, 2**64, (200, 300), np.uint64)
    subsets = unions[:, : 150 + shared // 2], unions[:, 150 - shared // 2 :]
    left, right = (
        binary_to_matrix(
            pa.array(minhash.signatures(minhash.minimize(hash_sets))), np.uint64
        )
        for hash_sets in subsets
    )
    assert left.shape == (200, 4 * bits)
    assert minhash.estimates(left, right).diagonal().mean() == pytest.approx(
        shared / 300, abs=0.015
    )


def test_skewed_bucket_tiles_cover_each_unresolved_pair_once(spark):
    bucket_exprs = ["7L AS bucket", "90 AS size", "70 AS n_settled"]
    members = spark.range(90).selectExpr(
        "id AS node", "id < 70 AS settled", *bucket_exprs
    )
    covered_pairs = []
    for _, tile in (
        tiles.assign_bucket_tiles(members, 10)
        .groupBy("tile")
        .agg(F.expr("array_agg((node, side))"))
        .collect()
    ):
        assert len(tile) < 40
        pairs = combinations(sorted(tile), 2)
        covered_pairs += [
            (a, b)
            for (a, side_a), (b, side_b) in pairs
            if side_a != side_b or side_a == tiles.BOTH
        ]
    assert sorted(covered_pairs) == [
        (a, b) for a, b in combinations(range(90), 2) if b >= 70
    ]


def test_contraction_finds_components_of_path_and_star_graphs(spark, table):
    node_ids = random.Random(1).sample(range(10_000), 400)
    edges = [
        *zip(node_ids[:99], node_ids[1:100]),
        *((node_ids[100], leaf) for leaf in node_ids[101:300]),
    ]
    edges += [
        *zip(node_ids[300::2], node_ids[301::2]),
        *edges[:5],
        (node_ids[0], node_ids[0]),
    ]
    with workspace(spark, "test") as materialize:
        result = connected_components(
            materialize(table("node long, other long", edges)),
            materialize,
            links_per_task=30,
        )
        assert_same_rows(result, find_connected_components(node_ids, edges).items())


def test_rows_with_duplicate_ids_do_not_share_edges(table):
    first_text = generate_text(1, 300)
    second_text = generate_text(2, 300)
    mixed_text = " ".join(first_text.split()[:240] + second_text.split()[:60])
    rows = [
        (1, first_text),
        (1, None),
        (2, mixed_text),
        (2, " "),
        (2, first_text),
        (3, first_text + " more"),
    ]
    result = find_near_duplicates(table("doc_id long, text string", rows)).filter(
        "n_shingles > 0"
    )
    assert sorted(result.select("doc_id", "component_id").collect()) == [
        (1, 1),
        (2, 1),
        (2, 2),
        (3, 1),
    ]
