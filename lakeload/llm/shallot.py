"""Assign a block of integer vectors to their nearest centroids with few distance computations.

Implements the Shallot algorithm (Borgelt, "Even Faster Exact k-Means Clustering", 2020). Each
vector caches its two nearest centroids, an upper bound on the distance to the first and a lower
bound on the distance to any other. When the bounds are inconclusive, the search starts at the
closer of the two and visits its neighbours in order of distance, within a radius that shrinks as
closer centroids are found.

Bounds are floats, widened to allow for rounding error, and are used only for pruning. Remaining
candidates are compared by exact squared distance, with ties going to the lower centroid index.
"""

from typing import NamedTuple

import numpy as np

STATE_DTYPE = np.dtype(
    [
        ("id", "i8"),
        ("nearest", "i4"),
        ("second", "i4"),
        ("upper", "f8"),
        ("lower", "f8"),
    ]
)
# Maximum neighbours stored per centroid. A search radius beyond them triggers a brute-force scan.
NEIGHBOURS = 256
_BOUND_SAFETY_FACTOR = 1 + 1e-9


class Centroids(NamedTuple):
    """Centroid ``points``, how far each ``moved``, and ``neighbours`` by distance (``gaps``)."""

    points: np.ndarray
    moved: np.ndarray
    neighbours: np.ndarray
    gaps: np.ndarray

    @classmethod
    def at(cls, points: np.ndarray, previous_points: np.ndarray) -> "Centroids":
        points, previous_points = to_exact_integers(points, previous_points)
        neighbours = np.empty((len(points), min(NEIGHBOURS, len(points) - 1)), np.int32)
        neighbour_distances = np.empty(neighbours.shape)
        for centroid_id, point in enumerate(points):
            distances = _root(squared_distances(points, point))
            distances[centroid_id] = np.inf
            neighbours[centroid_id] = np.argsort(distances, kind="stable")[
                : neighbours.shape[1]
            ]
            neighbour_distances[centroid_id] = (
                distances[neighbours[centroid_id]] / _BOUND_SAFETY_FACTOR
            )
        return cls(
            points,
            _root(squared_distances(points, previous_points)) * _BOUND_SAFETY_FACTOR,
            neighbours,
            neighbour_distances,
        )


def to_exact_integers(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast the matrices to int64, or to Python ints if a squared distance could overflow."""
    max_abs = max(max(int(matrix.max()), -int(matrix.min())) for matrix in matrices)
    if matrices[0].shape[1] * (2 * max_abs) ** 2 < 2**63:
        return [matrix.astype(np.int64) for matrix in matrices]
    return [np.frompyfunc(int, 1, 1)(matrix) for matrix in matrices]


def squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances to ``points`` row by row, or to a single point."""
    differences = vectors - points
    return np.einsum("ij,ij->i", differences, differences)


def init_assignment_state(ids: np.ndarray, clusters: int) -> np.ndarray:
    """Create the initial state for vectors that have not been assigned to a cluster yet."""
    state = np.zeros(len(ids), STATE_DTYPE)
    state["id"], state["second"], state["upper"] = ids, min(1, clusters - 1), np.inf
    return state


def update_assignments(
    state: np.ndarray, vectors: np.ndarray, centroids: Centroids
) -> None:
    """Update the assignments and bounds in ``state`` in place after the centroids have moved."""
    vectors, points = to_exact_integers(vectors, centroids.points)
    if len(points) == 1:
        return
    nearest = state["nearest"]
    upper = state["upper"]
    lower = state["lower"]
    second_most_moved, most_moved = np.argsort(centroids.moved)[-2:]
    upper += centroids.moved[nearest]
    lower -= centroids.moved[
        np.where(nearest == most_moved, second_most_moved, most_moved)
    ]

    prune_threshold = np.maximum(lower, centroids.gaps[nearest, 0] / 2)
    rows = np.flatnonzero(upper >= prune_threshold)
    assigned_distances = squared_distances(vectors[rows], points[nearest[rows]])
    upper[rows] = _root(assigned_distances) * _BOUND_SAFETY_FACTOR
    needs_search = upper[rows] >= prune_threshold[rows]
    rows = rows[needs_search]
    assigned_distances = assigned_distances[needs_search]

    previous_best = np.stack([nearest[rows], state["second"][rows]])
    best, distances = _find_two_nearest_centroids(
        vectors[rows],
        previous_best,
        assigned_distances,
        centroids._replace(points=points),
    )
    nearest[rows], state["second"][rows] = best
    upper[rows], lower[rows] = (
        _root(distances[0]) * _BOUND_SAFETY_FACTOR,
        _root(distances[1]) / _BOUND_SAFETY_FACTOR,
    )


def _find_two_nearest_centroids(
    vectors: np.ndarray,
    best: np.ndarray,
    assigned_distances: np.ndarray,
    centroids: Centroids,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's two nearest centroid ids and squared distances, as (2, n) arrays."""

    def sort_best_pair(rows: np.ndarray) -> None:
        needs_swap = _is_closer(
            distances[1, rows], best[1, rows], distances[0, rows], best[0, rows]
        )
        rows = rows[needs_swap]
        best[:, rows], distances[:, rows] = best[::-1, rows], distances[::-1, rows]

    def update_best(rows: np.ndarray, candidates: np.ndarray) -> None:
        is_new = (candidates != best[:, rows]).all(axis=0)
        rows = rows[is_new]
        candidates = candidates[is_new]
        candidate_distances = squared_distances(
            vectors[rows], centroids.points[candidates]
        )
        is_better = _is_closer(
            candidate_distances, candidates, distances[1, rows], best[1, rows]
        )
        best[1, rows[is_better]], distances[1, rows[is_better]] = (
            candidates[is_better],
            candidate_distances[is_better],
        )
        sort_best_pair(rows[is_better])

    distances = np.stack(
        [assigned_distances, squared_distances(vectors, centroids.points[best[1]])]
    )
    active_rows, (clusters, n_neighbours) = (
        np.arange(len(vectors)),
        centroids.neighbours.shape,
    )
    sort_best_pair(active_rows)
    centre = best[0].copy()
    centre_distances = _root(distances[0])
    for neighbour_idx in range(n_neighbours):
        # By the triangle inequality, centroids beyond this radius are farther from the vector
        # than its current second nearest.
        radius = (
            centre_distances[active_rows] + _root(distances[1, active_rows])
        ) * _BOUND_SAFETY_FACTOR
        active_rows = active_rows[
            centroids.gaps[centre[active_rows], neighbour_idx] <= radius
        ]
        if not len(active_rows):
            return best, distances
        update_best(
            active_rows, centroids.neighbours[centre[active_rows], neighbour_idx]
        )
    if n_neighbours < clusters - 1:
        for centroid_id in range(clusters):
            update_best(active_rows, np.full(len(active_rows), centroid_id))
    return best, distances


def _is_closer(
    distances: np.ndarray,
    ids: np.ndarray,
    other_distances: np.ndarray,
    other_ids: np.ndarray,
) -> np.ndarray:
    return (distances < other_distances) | (
        (distances == other_distances) & (ids < other_ids)
    )


def _root(squares: np.ndarray) -> np.ndarray:
    return np.sqrt(squares.astype(float))
