"""Test k-means clustering and the vantage-point tree against brute-force implementations."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from claimspan.llm.clustering import fit_clustering
from claimspan.llm.quantised import integer_vectors
from claimspan.llm.queries import cluster_embeddings
from claimspan.llm.vantage_tree import VantageTree
from tests.llm.support import embeddings, with_conflicting_columns
from tests.support import rows, get_sample_data_dir


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def compute_reference_centroids(
    ids, vectors, n_clusters, iterations, seed
) -> np.ndarray:
    id_hashes = [sha256(f"{seed}:{vec_id}".encode()).hexdigest() for vec_id in ids]
    centroids = vectors[np.argsort(id_hashes)[:n_clusters]]
    for _ in range(iterations):
        assignments, _ = find_nearest_centroids(vectors, centroids)
        for cluster in set(assignments):
            members = vectors[assignments == cluster]
            centroids[cluster] = members.sum(axis=0) // len(members)
    return centroids


def small_int_vectors(n_rows):
    return arrays(np.int64, st.tuples(n_rows, st.just(3)), elements=st.integers(-3, 3))


@settings(max_examples=150, deadline=None)
@given(
    small_int_vectors(st.integers(1, 60)),
    small_int_vectors(st.just(40)),
    st.sampled_from([1, 10**8 + 7]),
)
def test_tree_matches_brute_force_with_tied_distances(points, vectors, scale):
    result = VantageTree.of(points * scale, leaf_size=2).nearest(vectors * scale)
    assignments, distances = find_nearest_centroids(vectors * scale, points * scale)
    assert (
        result.point.tolist() == assignments.tolist()
        and result.distance.tolist() == distances.tolist()
    )


def test_tree_finds_tie_exactly_on_pruning_radius():
    diagonal = np.arange(0, 60, 2)[:, None] * np.ones(3, np.int64)
    for points in (diagonal, diagonal[::-1]):
        result = VantageTree.of(points, leaf_size=2).nearest(diagonal + 1)
        assert (
            result.point.tolist()
            == find_nearest_centroids(diagonal + 1, points)[0].tolist()
        )


def test_tree_prunes_most_centroids_for_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (1000, 8))
    vectors = centroids + rng.integers(-20, 20, centroids.shape)
    result = VantageTree.of(centroids).nearest(vectors)
    assert result.point.tolist() == list(range(1000)) and result.measured.mean() < 100


def test_tree_is_exact_with_large_offset_and_raises_on_overflow():
    points = np.array([[0, 0], [5, 5], [9, 0]]) + (1 << 45)
    assert VantageTree.of(points).nearest(points + 1).distance.tolist() == [2, 2, 2]
    with pytest.raises(OverflowError):
        VantageTree.of(points).nearest(np.zeros((1, 2), np.int64))


def test_job_matches_reference_lloyd_kmeans(spark):
    source = get_sample_data_dir("sf0.01")
    table = pq.read_table(f"{source}/embeddings.parquet").to_pydict()
    ids = table["vec_id"]
    vectors = np.floor(256 * np.array(table["embedding"])).astype(np.int64)
    centroids = compute_reference_centroids(
        ids, vectors, n_clusters=40, iterations=5, seed=2
    )
    assignments, distances = find_nearest_centroids(vectors, centroids)
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (
            vec_id,
            cluster,
            distance,
            distances[assignments == cluster].sum(),
            distances.sum(),
            digests[cluster],
        )
        for vec_id, cluster, distance in zip(ids, assignments, distances)
    ]
    result_df = cluster_embeddings(spark, source)
    assert rows(result_df) == sorted(expected)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 3,
        "string",
    ]


def test_centroids_match_reference_with_heavily_duplicated_vector(
    spark, many_partitions
):
    vectors = np.random.default_rng(1).integers(-9, 9, (300, 4))
    vectors[::3] = vectors[0]
    vectors_df = integer_vectors(
        embeddings(spark, enumerate(vectors.astype(float).tolist())), scale=1
    )
    model = fit_clustering(
        vectors_df.repartition(7), n_clusters=12, dimensions=4, iterations=4
    )
    assert (
        model.centroids.tolist()
        == compute_reference_centroids(range(300), vectors, 12, 4, 0).tolist()
    )


def test_drops_invalid_vectors_and_keeps_duplicate_and_null_ids(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
        [0.0] * 3,
    ]
    valid_rows = [(1, [-0.5, 0.0]), (1, [-0.5, 0.0]), (None, [-4.0, 1.0])]
    embeddings_df = with_conflicting_columns(
        embeddings(spark, [*valid_rows, *enumerate(invalid_vectors, 10)])
    )
    vectors_df = integer_vectors(embeddings_df, scale=1)
    single_cluster_model = fit_clustering(
        vectors_df, n_clusters=1, dimensions=2, iterations=3
    )
    assert single_cluster_model.centroids.tolist() == [[-2, 0]]
    assert rows(single_cluster_model.assign(vectors_df)) == [
        (None, 0, 5),
        (1, 0, 1),
        (1, 0, 1),
    ]
    multi_cluster_model = fit_clustering(
        vectors_df, n_clusters=9, dimensions=2, iterations=3
    )
    assert multi_cluster_model.centroids.tolist() == [[-1, 0], [-1, 0], [-4, 1]]
    assert Counter(rows(multi_cluster_model.assign(vectors_df), "cluster")) == {
        (0,): 2,
        (2,): 1,
    }


def test_empty_input_returns_no_clusters(spark, tmp_path):
    embeddings(spark, []).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert rows(cluster_embeddings(spark, str(tmp_path))) == []
