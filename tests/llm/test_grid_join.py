import numpy as np
import pytest

from feedlens.llm.grid_join import find_candidate_intervals, near_duplicate_vectors
from tests.compare import assert_same_rows
from tests.llm.corpora import documents
from tests.llm.graphs import find_connected_components

SCHEMA = "vec_id long, embedding array<double>"


def reference_cosine_dedup(vectors: np.ndarray, min_cosine: float) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    groups = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()) - 1, group, i == group)
        for i, group in groups.items()
    ]


@pytest.mark.parametrize(
    ("width", "min_cosine", "block_size"), [(3, 0.995, 30), (40, 0.95, 600)]
)
def test_grid_join_matches_all_pairs_comparison(spark, width, min_cosine, block_size):
    rng = np.random.default_rng(width)
    base_vectors = rng.normal(size=(500, width))
    near_duplicates = base_vectors[rng.integers(0, 12, 400)] + rng.normal(
        scale=0.25, size=(400, width)
    )
    vectors = rng.permutation(
        np.vstack([base_vectors, near_duplicates, [near_duplicates[0]] * 300])
    )
    vectors_df = documents(spark, list(enumerate(vectors.tolist())), SCHEMA)
    result = near_duplicate_vectors(vectors_df, min_cosine, block_size=block_size)
    assert_same_rows(result.collect(), reference_cosine_dedup(vectors, min_cosine))


@pytest.mark.parametrize("axes", [2, 48])
def test_distinguishes_pairs_just_above_and_below_threshold(spark, axes):
    rng, vectors = np.random.default_rng(0), []
    for cosine in [0.95 + 1e-12, 0.95 - 1e-12] * 150:
        direction, orthogonal = np.linalg.qr(rng.normal(size=(48, 2))).Q.T
        vectors += [direction, cosine * direction + np.sqrt(1 - cosine**2) * orthogonal]
    vectors_df = documents(spark, list(enumerate(np.array(vectors).tolist())), SCHEMA)
    result = near_duplicate_vectors(vectors_df, axes=axes, block_size=50)
    assert [row.n_links for row in sorted(result.collect())] == [1, 1, 0, 0] * 150


def test_distant_intervals_are_pruned():
    points = np.linspace(0, 100, 16_384)[:, None]
    all_rows = slice(0, len(points))
    assert (
        len(list(find_candidate_intervals(points, all_rows, all_rows, epsilon=0.3)))
        == 64 + 63
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    rows = [(i, vector) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1e300, 0.0]), (21, [1e-300, 1e-302]), (None, [1.0, 0.0])]
    rows += [(30, [1.0, 0.0, 0.0])] * 2
    assert_same_rows(
        near_duplicate_vectors(documents(spark, rows, SCHEMA)).collect(),
        [(i, 0, i, True) for i in range(12)]
        + [(20, 1, 20, True), (21, 1, 20, False), (None, 0, None, True)]
        + [(30, 1, 30, True)] * 2,
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_vectors(documents(spark, [], SCHEMA)).collect() == []
