"""Exact top-k inner product search using vector-approximation files (VA-files).

Vectors are hash-partitioned into blocks. Each block's VA-file quantizes every dimension into cells
with equal numbers of distinct values, and stores each vector's cell codes and residual norm, which
give lower and upper bounds on its score. A search first scans only the VA-files to find, for each
query, a global threshold that ``k`` vectors are guaranteed to reach. The remaining candidates are
then scored exactly, highest upper bound first, raising the threshold until the top k is final.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lakeload.llm.arrays import run_start_mask, concat_ranges
from lakeload.llm.corpus import column, deduplicate_by_id
from lakeload.operators.skew import join_lookup, get_shuffle_partitions
from lakeload.workspace import Stored, materialize, temporary_steps

# Approximate number of vector components per block of vectors or queries.
BLOCK_VALUES = 2**19
_BOUNDS_PER_STEP = 2**20
# Bounds are widened by this fraction of the maximum possible score to absorb rounding error.
_ROUNDING_TOLERANCE = 1e-12
# The number of vectors fetched per query grows by this factor on each iteration.
_GROWTH_FACTOR = 4
_FILE_SCHEMA = "block bigint, ids binary, centres binary, cells binary, radii binary, copies binary, width int"
_BOUNDS_SCHEMA = "query_id bigint, vec_id bigint, lower double, upper double"


@dataclass(frozen=True)
class VectorIndex:
    """VA-files (one ``files`` row per non-empty block), the block count and the exact vectors."""

    files: DataFrame
    blocks: int
    vectors: DataFrame


def build_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    bits: int = 6,
) -> VectorIndex:
    """Build an index with ``2 ** bits`` cells per dimension and materialize it to shared storage.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. Duplicate
    ids are resolved by keeping the greatest vector. Shorter vectors are treated as zero-padded.
    """
    if not 1 <= bits <= 8:
        raise ValueError("a cell number must fit one byte")

    def build_va_file(block: pa.Table) -> pa.Table:
        ids, matrix = _to_padded_matrix(block)
        arrays = {
            "ids": ids,
            **_quantize_vectors(matrix.astype(float), bits),
            "copies": _copies(matrix),
        }
        return pa.table(
            {
                "block": block["block"][:1],
                **{name: [array.tobytes()] for name, array in arrays.items()},
                "width": pa.array([matrix.shape[1]], pa.int32()),
            }
        )

    valid_vectors = _filter_valid_vectors(vectors, id_column, vector_column)
    blocked_df, num_blocks = _assign_blocks(valid_vectors)
    va_files_df = blocked_df.groupBy("block").applyInArrow(build_va_file, _FILE_SCHEMA)
    return VectorIndex(materialize(va_files_df).rows, num_blocks, valid_vectors.rows)


def search_index(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_own_id: bool = False,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each valid query's top ``k``.

    Ties are broken by the smaller id. A query returns fewer than ``k`` rows only if there are
    fewer vectors. Scores are exact integers of up to 38 digits if both sides have integral
    elements, and doubles otherwise. Each (query block, VA-file) pair is a task of bounded size.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with temporary_steps() as keep:
        valid_queries = _filter_valid_vectors(queries, id_column, vector_column)
        is_integral = _has_integral_elements(
            index.vectors, "vector"
        ) and _has_integral_elements(valid_queries.rows, "vector")
        unscored_columns = {
            "read": F.lit(False),
            "score": F.lit(None).cast(_get_score_type(is_integral)),
        }
        candidates_df = _scan_index(
            index, valid_queries, k, exclude_own_id, is_integral
        ).withColumns(unscored_columns)
        fetch_size, converged = k, False
        while not converged:
            fetch_rank = F.row_number().over(
                _window_by_query("read", F.desc("upper"), "vec_id")
            )
            should_fetch = ~F.col("read") & (fetch_rank <= fetch_size)
            pruned = materialize(
                _prune_global_candidates(materialize(candidates_df).rows, k).withColumn(
                    "due", should_fetch
                ),
                waiting=F.count_if(~F.col("read") & ~F.col("due")),
            )
            scored_df = _scored(
                pruned.rows.filter("due"), index, valid_queries, is_integral
            )
            candidates_df = (
                pruned.rows.filter("NOT due").drop("due").unionByName(scored_df)
            )
            fetch_size, converged = (
                fetch_size * _GROWTH_FACTOR,
                not pruned.measures["waiting"],
            )
        rank = (
            F.row_number()
            .over(_window_by_query(F.desc("score"), "vec_id"))
            .alias("rank")
        )
        top_k_df = candidates_df.select("query_id", rank, "vec_id", "score").filter(
            F.col("rank") <= k
        )
        return keep(materialize(top_k_df)).rows


def _window_by_query(*order_by: Column | str) -> Window:
    return Window.partitionBy("query_id").orderBy(*order_by)


def _has_integral_elements(df: DataFrame, vector_column: str) -> bool:
    return isinstance(df.schema[vector_column].dataType.elementType, IntegralType)


def _get_score_type(whole: bool) -> str:
    return "decimal(38, 0)" if whole else "double"


def _filter_valid_vectors(df: DataFrame, id_column: str, vector_column: str) -> Stored:
    """Materialize valid, deduplicated ``id`` and ``vector`` rows and record the max ``width``."""
    vectors_df = df.select(
        column(id_column).cast("bigint").alias("id"),
        column(vector_column).alias("vector"),
    )
    vector_type = (
        "array<bigint>"
        if _has_integral_elements(vectors_df, "vector")
        else "array<double>"
    )
    is_finite = F.forall(
        "vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    vectors_df = vectors_df.withColumn(
        "vector", F.col("vector").cast(vector_type)
    ).filter(is_finite)
    return materialize(
        deduplicate_by_id(vectors_df, "id", "vector"), width=F.max(F.size("vector"))
    )


def _assign_blocks(valid_vectors: Stored) -> tuple[DataFrame, int]:
    """Assign each row a ``block`` by hashing its id, and return the rows and the block count."""
    num_blocks = (
        valid_vectors.count * (valid_vectors.measures["width"] or 1) // BLOCK_VALUES + 1
    )
    return (
        valid_vectors.rows.withColumn(
            "block", F.pmod(F.xxhash64("id"), F.lit(num_blocks))
        ),
        num_blocks,
    )


def _to_padded_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and their vectors as a zero-padded matrix."""
    rows = rows.sort_by("id")
    lengths = pc.list_value_length(rows["vector"]).to_numpy().astype(np.int64)
    values = pc.list_flatten(rows["vector"]).to_numpy()
    matrix = np.zeros((rows.num_rows, max(1, lengths.max())), values.dtype)
    matrix.ravel()[
        concat_ranges(np.arange(rows.num_rows) * matrix.shape[1], lengths)
    ] = values
    return rows["id"].to_numpy(), matrix


def _quantize_vectors(matrix: np.ndarray, bits: int) -> dict[str, np.ndarray]:
    """Return cell centroids (``centres``), codes (``cells``) and residual norms (``radii``)."""
    cells = np.empty(matrix.shape, np.uint8)
    centroids = np.empty((2**bits, matrix.shape[1]))
    for dim, values in enumerate(matrix.T):
        distinct_values, value_ranks = np.unique(values, return_inverse=True)
        cells[:, dim] = codes = value_ranks * 2**bits // len(distinct_values)
        cell_counts = np.maximum(1, np.bincount(codes, minlength=2**bits))
        centroids[:, dim] = np.bincount(codes, values, 2**bits) / cell_counts
    radii = np.linalg.norm(
        matrix - np.take_along_axis(centroids, cells, axis=0), axis=1
    )
    radii += _ROUNDING_TOLERANCE * (radii + np.linalg.norm(matrix, axis=1))
    return {"centres": centroids, "cells": cells, "radii": radii}


def _copies(matrix: np.ndarray) -> np.ndarray:
    """Count each row's earlier duplicates, all of which outrank it in any search."""
    group_ids = np.unique(
        matrix.view(f"V{matrix[0].nbytes}").ravel(), return_inverse=True
    )[1]
    order = np.argsort(group_ids, kind="stable")
    positions = np.arange(len(group_ids))
    duplicate_counts = np.empty(len(group_ids), np.int32)
    duplicate_counts[order] = positions - np.maximum.accumulate(
        positions * run_start_mask(group_ids[order])
    )
    return duplicate_counts


def _scan_index(
    index: VectorIndex, asked: Stored, k: int, exclude_own_id: bool, whole: bool
) -> DataFrame:
    """Return score bounds for the vectors that may be in a query's top ``k`` within their block."""

    def scan_tile(va_file: pa.Table, queries: pa.Table) -> pa.Table:
        results = [
            (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0))
        ]
        if va_file.num_rows and queries.num_rows:
            results += _scan_file(
                va_file.to_pylist()[0],
                *_to_padded_matrix(queries),
                k,
                exclude_own_id,
                whole,
            )
        columns = list(map(np.concatenate, zip(*results)))
        return pa.table(columns, ["query_id", "vec_id", "lower", "upper"])

    def replicate_across_blocks(
        df: DataFrame, block_column: str, num_blocks: int
    ) -> DataFrame:
        block_ids = F.sequence(F.lit(0).cast("bigint"), F.lit(num_blocks - 1))
        tiles_df = df.withColumn(block_column, F.explode(block_ids))
        return tiles_df.repartition(get_shuffle_partitions(df), "block", "query_block")

    queries_df, num_query_blocks = _assign_blocks(asked)
    queries_df = replicate_across_blocks(
        queries_df.withColumnRenamed("block", "query_block"), "block", index.blocks
    )
    return (
        replicate_across_blocks(index.files, "query_block", num_query_blocks)
        .groupBy("block", "query_block")
        .cogroup(queries_df.groupBy("block", "query_block"))
        .applyInArrow(scan_tile, _BOUNDS_SCHEMA)
    )


def _scan_file(
    file: dict,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    exclude_own_id: bool,
    whole: bool,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield per-query arrays: the repeated query id, candidate ids, and lower and upper bounds."""
    width = min(file["width"], queries.shape[1])
    queries = queries[:, :width].astype(float)
    eligible = np.frombuffer(file["copies"], np.int32) < k + exclude_own_id
    ids, radii = (
        np.frombuffer(file[name], dtype)[eligible]
        for name, dtype in (("ids", "i8"), ("radii", "f8"))
    )
    centroids, cells = (
        np.frombuffer(file[name], dtype).reshape(-1, file["width"])[:, :width]
        for name, dtype in (("centres", float), ("cells", np.uint8))
    )
    approximations = np.take_along_axis(centroids, cells[eligible], axis=0).T

    batch_size = max(1, _BOUNDS_PER_STEP // len(ids))
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        batch_estimates = zip(
            query_ids[start:], np.linalg.norm(batch, axis=1), batch @ approximations
        )
        for query_id, query_norm, estimates in batch_estimates:
            if exclude_own_id:
                estimates[ids == query_id] = -np.inf
            error_bounds = query_norm * radii
            lower = estimates - error_bounds
            upper = estimates + error_bounds
            if whole:
                lower, upper = np.ceil(lower), np.floor(upper)
            indices = _prune_block_candidates(lower, upper, k)
            yield np.full(len(indices), query_id), ids[indices], lower[indices], upper[
                indices
            ]


def _prune_block_candidates(lower: np.ndarray, upper: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of rows that may still be in the top ``k``. Earlier rows win ties."""
    if len(lower) <= k:
        return np.flatnonzero(upper > -np.inf)
    threshold = np.partition(lower, -k)[-k]
    indices = np.flatnonzero(upper >= threshold)
    kth_index = indices[np.argsort(-lower[indices], kind="stable")[k - 1]]
    return indices[(upper[indices] > threshold) | (indices <= kth_index)]


def _prune_global_candidates(candidates_df: DataFrame, k: int) -> DataFrame:
    """Keep the candidates that may still be in their query's top ``k`` across all blocks."""
    lower_bound_rank = F.row_number().over(_window_by_query(F.desc("lower"), "vec_id"))
    kth_df = candidates_df.withColumn("place", lower_bound_rank).filter(
        F.col("place") == k
    )
    thresholds_df = kth_df.select(
        "query_id", F.col("lower").alias("bar"), F.col("vec_id").alias("holder")
    )
    joined_df = join_lookup(
        candidates_df, materialize(thresholds_df), ["query_id"], "left"
    )
    pruned_df = joined_df.filter(
        "bar IS NULL OR upper > bar OR (upper = bar AND vec_id <= holder)"
    )
    return pruned_df.select(candidates_df.columns)


def _scored(
    due: DataFrame, index: VectorIndex, asked: Stored, whole: bool
) -> DataFrame:
    """Compute exact scores for the candidates, filtering the index scan to just their vectors."""
    candidate_ids = materialize(due.select("vec_id").distinct())
    vectors_df = index.vectors.withColumnRenamed("id", "vec_id")
    candidate_vectors = materialize(
        join_lookup(vectors_df, candidate_ids, ["vec_id"], "left_semi")
    )
    queries = asked.select(
        F.col("id").alias("query_id"), F.col("vector").alias("query")
    )
    pairs_df = join_lookup(
        join_lookup(due, candidate_vectors, ["vec_id"]), queries, ["query_id"]
    )

    score_type = _get_score_type(whole)
    products = F.zip_with(
        "query", "vector", lambda x, y: F.zeroifnull(x.cast(score_type) * y)
    )
    pairs_df = pairs_df.withColumn(
        "score", F.aggregate(products, F.lit(0).cast(score_type), F.try_add)
    )
    # Keep the existing bounds if an integer score is too large to represent exactly as a double.
    exact_score = F.when(
        ~F.lit(whole) | (F.abs("score") < 2**53), F.col("score").cast("double")
    )
    bounds = [F.coalesce(exact_score, name).alias(name) for name in ("lower", "upper")]
    return pairs_df.select(
        "query_id", "vec_id", *bounds, F.lit(True).alias("read"), "score"
    )
