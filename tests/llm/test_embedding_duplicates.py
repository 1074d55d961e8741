import numpy as np
import pytest

from tabwright.llm.binary_codes import Cells, Codes, CosineEstimator, l2_normalize
from tabwright.llm.embedding_duplicates import CosineSearch, find_similar_vectors
from tests.llm.corpus import find_connected_components, with_conflicting_columns
from tests.support import NAN, assert_same_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def generate_vectors_at_cosine(
    unit_vectors: np.ndarray, cosines, rng: np.random.Generator
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    noise = rng.standard_normal(unit_vectors.shape)
    cosines = np.reshape(cosines, (-1, 1))
    orthogonal = l2_normalize(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


def compute_expected_clusters(vectors: np.ndarray) -> list[tuple]:
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (
            node,
            int(adjacency[node].sum()),
            component_ids[node],
            component_ids[node] == node,
        )
        for node in component_ids
    ]


@pytest.mark.parametrize("cosine", [0.0, 0.5, 0.9])
@pytest.mark.parametrize("dimensions", [3, 64, 200])
def test_cosine_estimates_are_unbiased_and_within_error_bounds(dimensions, cosine):
    rng = np.random.default_rng(0)
    errors = []
    deviations = []
    for seed in range(40):
        unit_vectors = l2_normalize(rng.standard_normal((50, dimensions)))
        estimator = CosineEstimator(
            Codes.of(
                np.vstack(
                    [
                        unit_vectors,
                        generate_vectors_at_cosine(unit_vectors, cosine, rng),
                    ]
                ),
                seed,
            )
        )
        errors.append(
            estimator.estimates(slice(50), slice(50, 100)).diagonal() - cosine
        )
        deviations.append(estimator.deviations(slice(50), cosine))
    assert np.mean(errors) == pytest.approx(0, abs=0.008)
    assert (
        np.all(np.abs(errors) < 4.5 * np.array(deviations))
        and np.std(errors) < np.mean(deviations) < 0.12
    )


def test_cells_meet_target_recall_at_threshold_and_separate_unrelated_vectors():
    rng = np.random.default_rng(0)
    cells = Cells.sized(5000, 0.9, 0.95, seed=1)
    unit_vectors = l2_normalize(rng.standard_normal((3000, 64)))
    near_collisions, far_collisions = (
        cells.keys(unit_vectors)
        == cells.keys(generate_vectors_at_cosine(unit_vectors, cosine, rng))
        for cosine in (0.9, 0.0)
    )
    assert (
        near_collisions.any(axis=1).mean() >= 0.93
        and far_collisions.any(axis=1).mean() < 0.02
    )


def test_neighbor_counts_and_clusters_match_brute_force(table):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.standard_normal((400, 64)))
    neighbors = generate_vectors_at_cosine(
        base_vectors[:150], rng.uniform(0.87, 0.93, 150), rng
    )
    dense_cluster = generate_vectors_at_cosine(
        base_vectors[[150] * 200], rng.uniform(0.92, 0.99, 200), rng
    )
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                5 * neighbors,
                dense_cluster,
                dense_cluster[[0] * 80],
                base_vectors[[151] * 3],
            ]
        )
    )
    vectors_df = with_conflicting_columns(
        table(VECTOR_SCHEMA, enumerate(vectors.tolist()))
    )
    assert_same_rows(
        find_similar_vectors(vectors_df, CosineSearch(0.9, 0.99999, 5, 50, 64)),
        compute_expected_clusters(vectors),
    )


def test_default_search_recalls_pairs_just_above_threshold(table):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.standard_normal((3000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            generate_vectors_at_cosine(base_vectors, [0.9001, 0.8999] * 1500, rng),
        ]
    ).astype(np.float32)
    vectors_df = table(
        "vec_id long, embedding array<float>", enumerate(vectors.tolist())
    )
    result = sorted(find_similar_vectors(vectors_df).collect())
    neighbor_counts, expected_counts = (
        np.array([row[1] for row in rows])
        for rows in (result, compute_expected_clusters(vectors))
    )
    assert (
        np.all(neighbor_counts <= expected_counts)
        and neighbor_counts.sum() >= 0.99 * expected_counts.sum()
    )


def test_handles_edge_case_vectors(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, float("inf")],
        [float("-inf"), 1.0],
    ] * 2
    rows = [
        (1, [1e300, 1e299]),
        (2, [1e-300, 0.0]),
        (2, [1e-300, 0.0]),
        (3, [2.0, 0.0]),
        (3, None),
        (4, [-1.0, 0.0]),
    ]
    rows += [
        (5, [2.0, 0.0, 0.0]),
        (6, [1.0]),
        (7, [3.0]),
        (None, [2.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    expected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (6, 1, 6, True),
        (7, 1, 6, False),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id in (4, 5, None, *range(10, 24))]
    assert_same_rows(find_similar_vectors(table(VECTOR_SCHEMA, rows)), expected)


def test_empty_input_returns_no_rows(table):
    assert find_similar_vectors(table(VECTOR_SCHEMA, [])).count() == 0
