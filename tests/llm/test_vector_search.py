"""Tests for approximate (graph) and exact (k-d tree) vector search against brute force."""

import math

import numpy as np
import pytest

from claimspan.llm.graph_search import build_index
from claimspan.llm.kd_search import HIGHEST, LOWEST, KdTree, exact_top_k, tree_nodes
from claimspan.llm.pruned_graph import (
    GraphParams,
    beam_search,
    beam_width,
    build_graph,
    directions,
    robust_prune,
)
from claimspan.llm.queries import (
    EXACT_NEIGHBOURS_SQL,
    find_exact_neighbours,
    find_near_neighbours,
)
from claimspan.llm.tables import EMBEDDINGS
from claimspan.llm.vectors import BLOCK_BYTES, Extent
from tests.llm.support import embeddings, run_duckdb_sql, with_conflicting_columns
from tests.support import assert_same_rows, rows, get_sample_data_dir

EDGE_CASE_VECTORS = [
    (0, [1.0, 0.5]),
    (1, [2.0, 0.0]),
    (1, [2.0, 0.0]),
    (2, [2.0]),
    (3, [-1.0, 0.0, 7.0]),
    (4, [0.0, 0.0]),
    (5, []),
    (6, None),
    (7, [1.0, None]),
    (8, [math.nan, 1.0]),
    (9, [-math.inf, 1.0]),
    (None, [9.0, 9.0]),
]


def brute_force_knn(vectors: np.ndarray, query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_ids = [
            n
            for n in np.argsort(-scores, kind="stable")[: k + 1].tolist()
            if n != query_id
        ]
        neighbours += [
            (query_id, rank, n, scores[n].item())
            for rank, n in enumerate(top_ids[:k], 1)
        ]
    return neighbours


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def generate_skewed_vectors(n_rows: int, n_dims: int) -> np.ndarray:
    """Generate vectors with varying norms, a third identical and a sixth tightly clustered."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(n_rows, n_dims)) * rng.lognormal(0, 0.4, (n_rows, 1))
    vectors[::3] = vectors[0]
    vectors[1::6] = vectors[1] + rng.normal(0, 0.02, vectors[1::6].shape)
    return vectors


def test_graph_search_meets_recall_target_across_shards_and_blocks(spark):
    vectors = generate_skewed_vectors(9_000, 48)
    vectors_df = embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    actual = rows(index.search(queries_df, 20, block_bytes=200 * 48 * 8))
    expected = brute_force_knn(vectors, range(0, len(vectors), 20), 20)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert index.recall(queries_df, 20) == recall(actual, expected) >= 0.95
    dot_products = [
        vectors[query_id] @ vectors[vec_id] for query_id, _, vec_id, _ in actual
    ]
    assert [score for *_, score in actual] == pytest.approx(dot_products)


def test_near_neighbours_job_meets_recall_target(spark):
    data_dir = get_sample_data_dir("sf0.1")
    vectors = np.array([vector for _, vector in rows(EMBEDDINGS.read(spark, data_dir))])
    expected = brute_force_knn(vectors, range(0, len(vectors), 20), 20)
    assert recall(rows(find_near_neighbours(spark, data_dir)), expected) >= 0.95


def test_beam_search_scores_small_fraction_of_shard_on_random_vectors():
    vectors = directions(np.random.default_rng(0).normal(size=(12_100, 64)))
    points, queries = vectors[100:], vectors[:100]
    edges = build_graph(points, GraphParams())
    result = beam_search(points, edges, queries, beam_width(len(points), 20, effort=1))
    expected = np.argsort(-queries @ points.T)[:, :20]
    assert (
        np.mean(
            [np.isin(top_ids, nodes) for top_ids, nodes in zip(expected, result.nodes)]
        )
        >= 0.95
    )
    assert result.scored.max() < len(points) / 3


def test_block_and_shard_counts_respect_memory_budget(spark):
    assert Extent.of(embeddings(spark, EDGE_CASE_VECTORS), "embedding") == (
        12,
        12 * 3 * 8,
    )
    low_dim, high_dim = (Extent(10**7, 10**7 * n_dims * 8) for n_dims in (64, 1_024))
    assert (low_dim.blocks(BLOCK_BYTES), high_dim.blocks(BLOCK_BYTES)) == (39, 611)
    assert [
        Extent(n, n * 512).shards(32 << 20) for n in (0, 9_000, 50_000, 10**6)
    ] == [1, 2, 4, 16]


def test_robust_prune_drops_occluded_edges_unless_relaxed():
    angles = np.array([0, 0.1, 0.15, 1.0, -0.5])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)

    def get_neighbours(relaxation: float) -> set[int]:
        params = GraphParams(degree=4, relaxation=relaxation)
        return set(
            robust_prune(points, np.array([0]), np.array([[1, 2, 3, 4]]), params)[0]
        ) - {0}

    assert get_neighbours(1.0) == {1, 4}
    assert get_neighbours(1.2) == {1, 3, 4}


def test_graph_search_handles_edge_cases_ties_and_empty_input(spark):
    vectors_df = with_conflicting_columns(embeddings(spark, EDGE_CASE_VECTORS))
    result_df = build_index(vectors_df).search(
        vectors_df.filter("vec_id = 0 OR vec_id > 3"), 20
    )
    assert rows(result_df) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)]
    assert rows(build_index(vectors_df.limit(0)).search(vectors_df, 20)) == []


@pytest.mark.parametrize(("width", "scale"), [(3, 2), (32, 1_024)])
def test_kd_search_matches_brute_force_across_shards_and_blocks(spark, width, scale):
    vectors = generate_skewed_vectors(3_000, width)
    vectors_df = embeddings(spark, enumerate(vectors.tolist()))
    size_options = {
        "shard_bytes": 700 * width * 8,
        "block_bytes": 60 * width * 8,
        "leaf_rows": 8,
    }
    result_df = exact_top_k(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 10, scale, **size_options
    )
    quantized_vectors = np.floor(scale * vectors).astype(int)
    assert rows(result_df) == brute_force_knn(
        quantized_vectors, range(0, 3_000, 20), 10
    )


def test_bounding_boxes_and_score_lower_bound_prune_most_leaves():
    points = np.random.default_rng(0).integers(-1_000, 1_000, (8_192, 4))
    tree = KdTree(tree_nodes(np.arange(len(points)), points, 16))
    query = np.array([3, -1, 2, 5])
    top_k = tree.search(query, 10, LOWEST, skip=-1)
    baseline_leaf_count = tree.leaves_opened
    assert tree.search(query, 10, floor=top_k[1][1], skip=-1) == top_k[:2]
    assert tree.leaves_opened - baseline_leaf_count < baseline_leaf_count < 512 / 20


def test_overflowing_dot_products_cancel_exactly_or_are_clamped():
    points = np.array([[2**40, 2**40], [2**40 + 1, -(2**40)]])
    tree = KdTree(tree_nodes(np.arange(2), points, leaf_rows=1))
    actual = tree.search(np.array([2**40, 2**40]), 2, LOWEST, skip=-1)
    assert actual == [(0, HIGHEST), (1, 2**40)]


def test_kd_search_handles_edge_cases_ties_and_empty_input(spark):
    vectors_df = with_conflicting_columns(embeddings(spark, EDGE_CASE_VECTORS))
    result_df = exact_top_k(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id > 5"), 10, scale=2
    )
    assert rows(result_df) == [
        (0, 1, 1, 8),
        (0, 2, 2, 8),
        (0, 3, 4, 0),
        (0, 4, 5, 0),
        (0, 5, 3, -4),
    ]
    assert rows(exact_top_k(vectors_df.limit(0), vectors_df, 10)) == []


def test_exact_neighbours_job_matches_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.1")
    expected = run_duckdb_sql(data_dir, EXACT_NEIGHBOURS_SQL)
    assert_same_rows(find_exact_neighbours(spark, data_dir).toArrow(), expected)
