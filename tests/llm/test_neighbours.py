"""Test nearest-neighbour search against brute-force scoring of every row."""

import numpy as np
import pytest

from assaylake.llm import queries
from assaylake.llm.kd_tree import KdTree, TreeTraversal, box_distances
from assaylake.llm.neighbours import VectorIndex, chi_square_quantile
from assaylake.session import create_small_dataframe
from tests.support import run_sql, tuples


@pytest.fixture
def embeddings(spark):
    def create_embeddings(rows):
        vectors_df = create_small_dataframe(
            spark, list(rows), "vec_id bigint, embedding array<float>"
        )
        return vectors_df.selectExpr(
            "*", "'x' AS id", "'x' AS norm", "'x' AS cell", "'x' AS score"
        )

    return create_embeddings


def compute_recall(neighbours_df, vectors: np.ndarray, k: int) -> float:
    """Return recall@k with every 20th vector as a query, asserting exact scores and rank order."""
    rows, hits = sorted(tuples(neighbours_df)), 0
    assert len(rows) == k * len(vectors[::20])
    for start, query_id in zip(range(0, len(rows), k), range(0, len(vectors), 20)):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        retrieved_ids = sorted(
            (vec_id for _, _, vec_id, _ in rows[start : start + k]),
            key=ranked_ids.index,
        )
        expected = [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(retrieved_ids, start=1)
        ]
        assert rows[start : start + k] == expected
        hits += len(set(retrieved_ids) & set(ranked_ids[:k]))
    return hits / len(rows)


def test_chi_square_quantile_matches_reference_value():
    assert chi_square_quantile(16, 0.95) == pytest.approx(26.296, abs=1e-3)


def test_traversal_yields_each_point_within_radius_once_nearest_leaf_first():
    rng = np.random.default_rng(0)
    points, query_points = (
        rng.integers(0, 9, (count, 4)).astype(float) for count in (3_000, 4)
    )
    squared_radii = np.array([0, 5, 30, np.inf])
    tree = KdTree(points, 8)
    traversal = TreeTraversal(tree, query_points)
    matches = []
    max_distances = np.zeros(4)
    leaves_visited = np.zeros(4)
    while not traversal.is_over(squared_radii):
        previous_max = max_distances.copy()
        for query_ids, point_ids, within_radius in traversal.step(squared_radii):
            matches += [
                (query_ids[i], point_ids[j]) for i, j in np.argwhere(within_radius)
            ]
            leaf_distances = box_distances(
                query_points[query_ids],
                points[point_ids].min(axis=0),
                points[point_ids].max(axis=0),
            )
            assert (leaf_distances >= previous_max[query_ids]).all()
            max_distances[query_ids] = np.maximum(
                max_distances[query_ids], leaf_distances
            )
            leaves_visited[query_ids] += 1
    squared_distances = np.square(query_points[:, None] - points).sum(axis=2)
    assert sorted(matches) == list(
        map(tuple, np.argwhere(squared_distances <= squared_radii[:, None]))
    )
    assert leaves_visited[1] < len(tree.rows) / 4 and leaves_visited[3] == len(
        tree.rows
    )


def test_duplicate_vectors_return_lowest_ids_excluding_self(embeddings):
    vectors_df = embeddings((vec_id, [1.0, 2.0]) for vec_id in range(500))
    neighbours_df = VectorIndex.build(vectors_df, part_rows=200).search(
        vectors_df.filter("vec_id IN (1, 400)"), k=3
    )
    pairs = [
        (query_id, vec_id) for query_id, _, vec_id, _ in sorted(tuples(neighbours_df))
    ]
    assert pairs == [(1, 0), (1, 2), (1, 3), (400, 0), (400, 1), (400, 2)]


def test_recall_on_clusters_with_varying_norms_and_duplicates(as_if_large, embeddings):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(12, 24))[rng.integers(12, size=1_800)]
    vectors += 0.3 * rng.normal(size=vectors.shape)
    vectors *= rng.lognormal(0, 0.4, (1_800, 1))
    vectors[::3] = 3 * vectors[0]
    vectors = vectors.astype(np.float32).astype(float)
    vectors_df = embeddings(enumerate(vectors.tolist()))
    index = VectorIndex.build(vectors_df, part_rows=200, sample_rows=500)
    assert index.rows.count() == 1_800 and index.parts.max() >= 3
    neighbours_df = index.search(
        vectors_df.filter("vec_id % 20 = 0"), 10, block_rows=16
    )
    assert compute_recall(neighbours_df, vectors, 10) >= 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(embeddings):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
    ]
    valid_vector_rows = [
        (7, [1, 0]),
        (7, [1, 0]),
        (9, [2, 0]),
        (8, [2]),
        (None, [5, 5]),
    ]
    vectors_df = embeddings([*enumerate(invalid_vectors), *valid_vector_rows])
    neighbours_df = VectorIndex.build(vectors_df).search(
        vectors_df.filter("vec_id <= 7"), k=20
    )
    assert tuples(neighbours_df) == [(7, 1, 8, 2.0), (7, 2, 9, 2.0)]


def test_empty_index_returns_no_neighbours(embeddings):
    assert (
        tuples(VectorIndex.build(embeddings([])).search(embeddings([(1, [1.0])]), k=3))
        == []
    )


def test_query_meets_recall_target(spark, large_hospital):
    table = run_sql("SELECT embedding FROM embeddings ORDER BY vec_id", large_hospital)
    vectors = np.array(table["embedding"].to_pylist())
    assert (
        compute_recall(queries.nearest_embeddings(spark, large_hospital), vectors, 20)
        >= 0.95
    )
