"""K-means on integer-quantized vectors, so that results are deterministic.

Vectors are packed into blocks within their partitions and are never shuffled. Each iteration reads
the blocks, finds each vector's nearest centroid (see ``shallot``) and materializes them with the
updated search state, so losing an executor costs only part of one iteration. Tasks emit only
per-cluster sums, and only the centroids are broadcast, each with at most 3 KB of neighbour data.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.arrays import run_start_mask
from lakeload.llm.corpus import column, deduplicate_by_id
from lakeload.llm.shallot import (
    STATE_DTYPE,
    Centroids,
    to_exact_integers,
    update_assignments,
    squared_distances,
    init_assignment_state,
)
from lakeload.settings import session_settings
from lakeload.workspace import Stored, create_literal_df, materialize, temporary_steps

# Approximate number of vector components per block.
BLOCK_VALUES = 2**17
# Distance bounds are stored as doubles, which would overflow when squaring a larger component.
_MAX_MAGNITUDE = 1e150
_LIMB_BITS = 32
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 2**23}
_BLOCK_SCHEMA = "state binary, vectors binary, dtype string"
_ASSIGNMENT_SCHEMA = "vec_id bigint, cluster int, distance bigint"
_ITERATION_SCHEMA = pa.schema(
    {
        "state": pa.binary(),
        "vectors": pa.binary(),
        "dtype": pa.string(),
        "shift": pa.int32(),
        "digits": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class ClusteringResult:
    """The ``centroids`` by cluster index, and each vector's ``vec_id``, ``cluster`` and ``distance``.

    ``distance`` is the squared distance to the assigned centroid, or null if it overflows 64 bits.
    """

    centroids: list[list[int]]
    members: DataFrame

    def clusters(self) -> DataFrame:
        """Return the ``size`` and ``inertia`` (sum of distances) of each non-empty ``cluster``."""
        has_all_distances = F.count("distance") == F.count("*")
        return self.members.groupBy("cluster").agg(
            F.count("*").alias("size"),
            F.when(has_all_distances, F.try_sum("distance")).alias("inertia"),
        )


def cluster_vectors(
    vectors: DataFrame,
    clusters: int,
    dimensions: int,
    rounds: int = 10,
    scale: float = 256,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> ClusteringResult:
    """Run k-means on the vectors, quantizing each component ``x`` to ``floor(scale * x)``.

    Centroids are initialized to the vectors with the smallest SHA-256 of ``<seed>:<id>``. Each
    iteration assigns every vector to its nearest centroid, breaking ties by lowest index, and moves
    the centroid of each non-empty cluster to the floor of its mean. A final assignment pass follows.

    A vector is valid if it has an id and ``dimensions`` components, all non-null, finite and at
    most 1e150 in magnitude after scaling. Valid rows are deduplicated by id, keeping the greatest
    vector. Equal vectors with different ids all count. With fewer vectors than ``clusters`` there
    is one centroid per vector, so none for an empty table. No other column is read.
    """
    if min(clusters, dimensions) < 1 or rounds < 0:
        raise ValueError(
            "clustering needs a cluster, a dimension and no negative number of rounds"
        )
    with temporary_steps() as retain, session_settings(
        vectors.sparkSession, _SMALL_ARROW_BATCH_CONF
    ):
        valid_df = _filter_valid_vectors(
            vectors, id_column, vector_column, dimensions, scale
        )
        sample_key = F.sha2(
            F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256
        )
        initial_rows = valid_df.orderBy(sample_key).limit(clusters).collect()
        if not initial_rows:
            return ClusteringResult(
                [], create_literal_df(vectors.sparkSession, [], _ASSIGNMENT_SCHEMA)
            )

        points = np.floor(np.array([row.vector for row in initial_rows]) * scale)
        blocks, centroids = _pack_vector_blocks(
            valid_df, scale, len(points)
        ), Centroids.at(points, points)
        previous_step = None
        for _ in range(rounds):
            current_step = _run_assignment_step(blocks, centroids)
            if previous_step:
                previous_step.release()
            blocks, previous_step = (
                current_step.rows.filter(F.col("state").isNotNull()),
                current_step,
            )
            centroids = Centroids.at(
                _compute_centroids(current_step.rows, centroids.points),
                centroids.points,
            )
        assignments = retain(materialize(_get_cluster_assignments(blocks, centroids)))
    return ClusteringResult(centroids.points.tolist(), assignments.rows)


def _filter_valid_vectors(
    vectors: DataFrame,
    id_column: str,
    vector_column: str,
    dimensions: int,
    scale: float,
) -> DataFrame:
    df = vectors.select(
        column(id_column).cast("bigint").alias("id"),
        column(vector_column).cast("array<double>").alias("vector"),
    )
    in_range = F.forall(
        "vector", lambda x: x.isNotNull() & (F.abs(x * scale) <= _MAX_MAGNITUDE)
    )
    return deduplicate_by_id(
        df.filter((F.size("vector") == dimensions) & in_range), "id", "vector"
    )


def _pack_vector_blocks(valid_df: DataFrame, scale: float, clusters: int) -> DataFrame:
    """Quantize the vectors and pack them into blocks, each using the narrowest lossless dtype."""

    def pack_blocks(batches):
        for batch in filter(len, batches):
            values = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
            block_rows = max(1, BLOCK_VALUES // values.shape[1])
            for start in range(0, len(values), block_rows):
                quantized = np.floor(values[start : start + block_rows] * scale)
                lossless_dtypes = (
                    t
                    for t in ("i1", "i2", "i4")
                    if abs(quantized).max() <= np.iinfo(t).max
                )
                state = init_assignment_state(
                    batch["id"].to_numpy()[start : start + block_rows], clusters
                )
                yield pa.RecordBatch.from_pylist(
                    [
                        _serialize_block(
                            state, quantized.astype(next(lossless_dtypes, "f8"))
                        )
                    ]
                )

    return valid_df.mapInArrow(pack_blocks, _BLOCK_SCHEMA)


def _serialize_block(state: np.ndarray, vectors: np.ndarray) -> dict:
    return {
        "state": state.tobytes(),
        "vectors": vectors.tobytes(),
        "dtype": vectors.dtype.str,
    }


def _reassign_blocks(
    batches: Iterator[pa.RecordBatch], centroids: Centroids
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run the nearest-centroid search on each block and yield its updated state and vectors."""
    for batch in batches:
        for block in batch.to_pylist():
            state = np.frombuffer(block["state"], STATE_DTYPE).copy()
            vectors = np.frombuffer(block["vectors"], block["dtype"]).reshape(
                len(state), -1
            )
            update_assignments(state, vectors, centroids)
            yield state, vectors


def _run_assignment_step(blocks: DataFrame, centroids: Centroids) -> Stored:
    """Materialize the reassigned blocks and each task's partial sums and counts per cluster."""
    centroids_broadcast = blocks.sparkSession.sparkContext.broadcast(tuple(centroids))

    def assign_partition(batches):
        centroids = Centroids(*centroids_broadcast.value)
        totals = np.zeros(np.add(centroids.points.shape, (0, 1)), object)
        for state, vectors in _reassign_blocks(batches, centroids):
            order = np.argsort(state["nearest"])
            starts = np.flatnonzero(run_start_mask(state["nearest"][order]))
            (vectors_with_count,) = to_exact_integers(
                np.column_stack([vectors[order], np.ones(len(order), np.int8)])
            )
            sums = np.add.reduceat(vectors_with_count, starts)
            totals[state["nearest"][order[starts]]] += sums.astype(object)
            yield pa.RecordBatch.from_pylist(
                [_serialize_block(state, vectors)], _ITERATION_SCHEMA
            )
        yield pa.RecordBatch.from_pylist(
            list(_split_into_limbs(totals.ravel())), _ITERATION_SCHEMA
        )

    schema = f"{_BLOCK_SCHEMA}, shift int, digits array<bigint>"
    result = materialize(
        blocks.select("state", "vectors", "dtype").mapInArrow(assign_partition, schema)
    )
    centroids_broadcast.destroy()
    return result


def _split_into_limbs(values: np.ndarray) -> Iterator[dict]:
    """Split arbitrary-precision integers into rows of signed limbs that Spark can sum without overflow."""
    shift, half_base = 0, 2 ** (_LIMB_BITS - 1)
    while values.any():
        limbs = (values + half_base) % (2 * half_base) - half_base
        yield {"shift": shift, "digits": limbs.tolist()}
        values = (values - limbs) >> _LIMB_BITS
        shift = shift + _LIMB_BITS


def _compute_centroids(assigned_df: DataFrame, points: np.ndarray) -> np.ndarray:
    """Return the floored mean of each cluster. Empty clusters keep their previous centroid."""
    limbs_df = assigned_df.select(
        "shift", F.posexplode("digits").alias("cell", "digit")
    )
    totals = np.zeros(np.add(points.shape, (0, 1)), object)
    for shift, flat_index, limb_sum in (
        limbs_df.groupBy("shift", "cell").sum("digit").collect()
    ):
        totals.flat[flat_index] += limb_sum << shift
    sums, sizes = totals[:, :-1], totals[:, -1:]
    return np.where(sizes > 0, sums // np.maximum(sizes, 1), points.astype(object))


def _get_cluster_assignments(blocks: DataFrame, centroids: Centroids) -> DataFrame:
    centroids_broadcast = blocks.sparkSession.sparkContext.broadcast(tuple(centroids))

    def compute_distances(batches):
        centroids = Centroids(*centroids_broadcast.value)
        for state, vectors in _reassign_blocks(batches, centroids):
            distances = squared_distances(
                *to_exact_integers(vectors, centroids.points[state["nearest"]])
            )
            overflow_mask = distances > 2**63 - 1
            nullable_distances = pa.array(
                np.where(overflow_mask, 0, distances).astype(np.int64),
                mask=overflow_mask,
            )
            columns = {
                "vec_id": state["id"],
                "cluster": state["nearest"],
                "distance": nullable_distances,
            }
            yield pa.record_batch(columns)

    return blocks.select("state", "vectors", "dtype").mapInArrow(
        compute_distances, _ASSIGNMENT_SCHEMA
    )
