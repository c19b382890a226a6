import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeload.llm import clustering, shallot
from lakeload.llm.clustering import cluster_vectors
from lakeload.llm.queries import embedding_clusters
from lakeload.llm.shallot import Centroids, update_assignments, init_assignment_state
from tests.llm.support import duckdb_rows
from tests.llm.test_vector_search import vectors
from tests.support import to_multiset, collect_rows

INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None, 0.0]),
    (902, [math.nan] * 3),
    (903, [0.0, 0.0, -math.inf]),
    (904, []),
    (905, [1.0] * 4),
    (None, [9.0] * 3),
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(
    embeddings: dict, num_clusters: int, num_iterations: int, scale: int, seed: int
) -> tuple[list, list]:
    """Run naive k-means, comparing every vector with every centroid."""
    quantized = {
        vec_id: [math.floor(scale * x) for x in vector]
        for vec_id, vector in embeddings.items()
    }
    centroids = [
        quantized[vec_id]
        for vec_id in sorted(quantized, key=lambda vec_id: sha256(f"{seed}:{vec_id}"))[
            :num_clusters
        ]
    ]

    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        distances = [
            sum((x - y) ** 2 for x, y in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(num_iterations):
        vectors_by_cluster = {}
        for vector in quantized.values():
            vectors_by_cluster.setdefault(find_nearest_centroid(vector)[0], []).append(
                vector
            )
        for cluster_id, members in vectors_by_cluster.items():
            centroids[cluster_id] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return centroids, [
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in quantized.items()
    ]


def test_embedding_clusters_match_reference_kmeans(spark, larger_dir):
    embeddings = dict(
        duckdb_rows(larger_dir, "SELECT vec_id, embedding FROM embeddings")
    )
    centroids, assignments = reference_kmeans(embeddings, 40, 5, 256, 2)
    inertia = Counter()
    for _, cluster, distance in assignments:
        inertia[cluster] += distance
    assert to_multiset(embedding_clusters(spark, larger_dir)) == to_multiset(
        (
            vec_id,
            c,
            distance,
            inertia[c],
            inertia.total(),
            sha256(",".join(map(str, centroids[c]))),
        )
        for vec_id, c, distance in assignments
    )


@pytest.mark.parametrize(("clusters", "rounds"), [(1, 1), (12, 4), (500, 0)])
def test_handles_ties_duplicates_outliers_and_invalid_rows(
    spark, monkeypatch, clusters, rounds
):
    monkeypatch.setattr(clustering, "BLOCK_VALUES", 60)
    rng = random.Random(clusters)
    embeddings = {n: [rng.uniform(-1, 1) for _ in range(3)] for n in range(-20, 130)}
    embeddings |= {n: embeddings[0] for n in range(130, 230)} | {
        300: [1e30, 0.0, -3e9],
        301: [0.0, 7e4, 0.0],
    }
    vectors_df = vectors(
        spark,
        [
            *embeddings.items(),
            *INVALID_VECTORS,
            (3, embeddings[3]),
            (4, [-5.0] * 3),
            (5, None),
        ],
    )
    result = cluster_vectors(vectors_df, clusters, 3, rounds, scale=4, seed=7)
    centroids, assignments = reference_kmeans(embeddings, clusters, rounds, 4, 7)
    assert result.centroids == centroids
    assert to_multiset(result.members) == to_multiset(
        (n, c, d if d < 2**63 else None) for n, c, d in assignments
    )
    cluster_sizes = Counter(cluster for _, cluster, _ in assignments)
    assert (
        dict(collect_rows(result.clusters().select("cluster", "size"))) == cluster_sizes
    )


@pytest.mark.parametrize("rows", [[], INVALID_VECTORS])
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, rows):
    vectors(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert collect_rows(embedding_clusters(spark, str(tmp_path))) == []


@settings(max_examples=150, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 9),
    st.integers(1, 3),
    st.sampled_from([1, 2**40 + 1]),
)
def test_assignments_stay_exact_as_centroids_move(
    seed, num_clusters, dimensions, scale
):
    rng = np.random.default_rng(seed)
    block, centroids = (
        rng.integers(-6, 7, (size, dimensions)) * scale for size in (80, num_clusters)
    )
    state = init_assignment_state(np.arange(80), num_clusters)
    previous_centroids = centroids
    for _ in range(6):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(shallot, "NEIGHBOURS", rng.choice([1, 3, 256]))
            update_assignments(
                state, block, Centroids.at(centroids, previous_centroids)
            )
        distances = ((block[:, None] - centroids).astype(object) ** 2).sum(axis=2)
        assert state["nearest"].tolist() == distances.argmin(axis=1).tolist()
        previous_centroids = centroids
        centroids = centroids + rng.choice([0, 0, 0, 1, -1, scale], centroids.shape)


def test_bounds_and_ball_pruning_skip_most_distance_computations(monkeypatch):
    rng = np.random.default_rng(0)
    comparison_counts = []
    original_distances = shallot.squared_distances
    points = rng.integers(-1000, 1000, (100, 2))
    block = points[rng.integers(0, 100, 2000)] + rng.integers(-20, 20, (2000, 2))
    centroid_steps = Centroids.at(points, points), Centroids.at(points + 3, points)

    def spy_squared_distances(left, right):
        comparison_counts[-1] += len(left)
        return original_distances(left, right)

    monkeypatch.setattr(shallot, "squared_distances", spy_squared_distances)
    state = init_assignment_state(np.arange(2000), 100)
    for centroids in centroid_steps:
        comparison_counts.append(0)
        update_assignments(state, block, centroids)
    assert comparison_counts[0] < 2000 * 70 and comparison_counts[1] < 2000
