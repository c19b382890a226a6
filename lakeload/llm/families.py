"""Partition a corpus into candidate families, such that similar documents always share a family.

Each shingle set is hash-partitioned into buckets, and each bucket is summed into a signature. Two
sets that differ in at most ``h`` shingles differ in at most ``h`` buckets. So if every set emits
its first ``h + 1`` signatures in a common order, two similar sets share a signature (prefix
filtering). There are no false negatives under any order. Buckets with many rare shingles come
first, which separates documents that share only a phrase or a boilerplate passage.
"""

from collections.abc import Iterable, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.arrays import (
    run_start_mask,
    chunk_by_size,
    iter_arrow_rows,
    splitmix64,
    aggregate_counts,
)
from lakeload.llm.shingles import with_shingles
from lakeload.operators.graphs import find_connected_components
from lakeload.workspace import Stored, materialize

NUM_COUNTERS = 2**20
SIGNATURES_PER_TASK = 2**21
_MAX_RARITY_WEIGHT = 255
_SHUFFLE_BLOCK_SCHEMA = "task int, keys binary, ids binary"


def find_candidate_families(
    texts: DataFrame, width: int, threshold: Fraction
) -> tuple[Stored, DataFrame]:
    """Return the ``family`` of each ``doc_id`` that has a candidate match, and all shingle set sizes.

    ``texts`` has ``doc_id`` and ``text``. A family is identified by its smallest id, and that root
    document is included too. Each set's ``size`` is shuffled along with the signatures, so texts
    without a family need not be read again.
    """

    def count_shingles(rows, counters):
        for (shingles,) in with_shingles(rows, width):
            np.add.at(counters, _counter_index(shingles), 1)

    counts = aggregate_counts(texts.select("text"), NUM_COUNTERS, count_shingles)
    sc = texts.sparkSession.sparkContext
    rarity_broadcast = sc.broadcast(_compute_rarity_weights(counts))
    estimated_signatures = int(counts.sum()) * (1 - threshold) / threshold**2
    # Use few partitions: each one that sees a signature shared by two near-duplicates emits their edge.
    num_partitions = max(
        sc.defaultParallelism, int(estimated_signatures / SIGNATURES_PER_TASK)
    )

    def emit_signatures(batches):
        signature_rows = (
            (
                doc_id,
                len(shingles),
                compute_signatures(shingles, rarity_broadcast.value, threshold),
            )
            for doc_id, shingles in with_shingles(iter_arrow_rows(batches), width)
        )
        for chunk in chunk_by_size(
            signature_rows, lambda row: len(row[2]), SIGNATURES_PER_TASK // 2
        ):
            ids, sizes, keys = zip(*chunk)
            blocks = _partition_keys(
                *_deduplicate_signatures(ids, keys), num_partitions
            )
            yield blocks.append_column("are_sizes", pa.repeat(False, len(blocks)))
            packed_columns = [
                [np.array(values, np.int64).tobytes()] for values in (sizes, ids)
            ]
            partition_id = pa.array([ids[0] % num_partitions], pa.int32())
            yield pa.record_batch(
                [partition_id, *packed_columns, [True]],
                ["task", "keys", "ids", "are_sizes"],
            )

    def match_signatures(batches):
        blocks = list(iter_arrow_rows(batches))
        _, (src, dst) = _link_ids_by_key(
            *_unpack_shuffle_blocks(block for block in blocks if not block[-1])
        )
        sizes, ids = _unpack_shuffle_blocks(block for block in blocks if block[-1])
        yield pa.record_batch(
            {"a": src, "b": dst, "size": pa.nulls(len(src), pa.int64())}
        )
        yield pa.record_batch({"a": ids, "b": ids, "size": sizes.view(np.int64)})

    edges_df = materialize(
        texts.select("doc_id", "text")
        .mapInArrow(emit_signatures, f"{_SHUFFLE_BLOCK_SCHEMA}, are_sizes boolean")
        .repartitionById(num_partitions, F.col("task"))
        .mapInArrow(match_signatures, "a bigint, b bigint, size bigint")
    ).rows
    rarity_broadcast.destroy()
    components_df = find_connected_components(edges_df).rows
    roots_df = components_df.select("root").distinct().select("root", "root")
    sizes_df = edges_df.filter(F.col("size").isNotNull()).select(
        F.col("a").alias("doc_id"), "size"
    )
    return materialize(components_df.union(roots_df).toDF("doc_id", "family")), sizes_df


def count_unique_shingles(sets: DataFrame, total: int) -> Stored:
    """Count, as ``private``, the ``shingles`` of each ``doc_id`` that occur in no other set.

    Documents with no unique shingles are omitted. ``total`` is the total number of shingles. Each
    chunk emits at most two ids per shingle, which is enough to detect that it is shared.
    """
    num_partitions = max(
        sets.sparkSession.sparkContext.defaultParallelism, total // SIGNATURES_PER_TASK
    )

    def emit_shingles(batches):
        for chunk in chunk_by_size(
            iter_arrow_rows(batches), lambda row: len(row[1]), SIGNATURES_PER_TASK
        ):
            ids, buffers = zip(*chunk)
            keys = np.frombuffer(b"".join(buffers), np.uint64)
            order = np.argsort(keys)
            is_run_start = run_start_mask(keys[order])
            emit_indices = np.sort(
                order[is_run_start | np.append(False, is_run_start[:-1])]
            )
            yield _partition_keys(
                keys[emit_indices],
                np.repeat(ids, [len(buf) // 8 for buf in buffers])[emit_indices],
                num_partitions,
            )

    def count_unique(batches):
        keys, ids = _unpack_shuffle_blocks(iter_arrow_rows(batches))
        order = np.argsort(keys)
        is_run_start = run_start_mask(keys[order])
        owner_ids = ids[order[is_run_start & np.append(is_run_start, True)[1:]]]
        yield pa.record_batch(
            list(np.unique(owner_ids, return_counts=True)), ["doc_id", "private"]
        )

    counts = (
        sets.select("doc_id", "shingles")
        .mapInArrow(emit_shingles, _SHUFFLE_BLOCK_SCHEMA)
        .repartitionById(num_partitions, F.col("task"))
        .mapInArrow(count_unique, "doc_id bigint, private bigint")
    )
    return materialize(counts.groupBy("doc_id").agg(F.sum("private").alias("private")))


def compute_signatures(
    shingles: np.ndarray, rarity_weights: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Compute signatures such that any set meeting the Jaccard ``threshold`` shares at least one.

    The number of buckets depends on the bit length of the larger set's size, so each set emits
    signatures for its own bit length and for that of any larger set it could match.
    """
    size = len(shingles)
    numerator = threshold.numerator
    denominator = threshold.denominator
    if not size:
        return shingles
    weights = rarity_weights[_counter_index(shingles)]
    signatures = []
    for bits in range(
        size.bit_length(), (size * denominator // numerator).bit_length() + 1
    ):
        num_buckets = 3 * 2**bits * (denominator - numerator) // (2 * numerator) + 1
        bucket_ids = ((shingles >> 32) * np.uint64(num_buckets) >> 32).astype(np.int64)
        bucket_sums = np.arange(bits << 40, (bits << 40) + num_buckets, dtype=np.uint64)
        np.add.at(bucket_sums, bucket_ids, shingles)
        order = np.argsort(
            -np.bincount(bucket_ids, weights, num_buckets), kind="stable"
        )
        signatures.append(
            bucket_sums[order[: size * (denominator - numerator) // numerator + 1]]
        )
    return np.concatenate(signatures)


def _counter_index(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & (NUM_COUNTERS - 1)


def _compute_rarity_weights(counts: np.ndarray) -> np.ndarray:
    """Return a weight per counter that decreases once its count exceeds the noise floor."""
    median = np.median(counts)
    excess = np.maximum(0, counts - median - 3 * np.sqrt(median) - 1)
    return np.ceil(_MAX_RARITY_WEIGHT / (1 + excess)).astype(np.uint8)


def _link_ids_by_key(
    keys: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, Iterable[np.ndarray]]:
    """Return one index per distinct key, and distinct edges from each key's smallest id to its others."""
    order = np.argsort(keys)
    ids = ids[order]
    is_run_start = run_start_mask(keys[order])
    starts = np.flatnonzero(is_run_start)
    min_ids = np.minimum.reduceat(ids, starts)[np.cumsum(is_run_start) - 1]
    src = min_ids[ids != min_ids]
    dst = ids[ids != min_ids]
    edge_order = np.lexsort((src, dst))
    distinct_indices = edge_order[
        run_start_mask(src[edge_order]) | run_start_mask(dst[edge_order])
    ]
    return order[starts], (src[distinct_indices], dst[distinct_indices])


def _deduplicate_signatures(
    doc_ids: Sequence[int], signatures: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the documents' distinct signatures, with one document id for each.

    Each signature is emitted once, however many of these documents have it, so a hot key cannot
    skew a partition. Edges between those documents are encoded as synthetic signatures shared only
    by their two endpoints.
    """
    keys = np.concatenate(signatures)
    ids = np.repeat(doc_ids, [len(doc_keys) for doc_keys in signatures])
    distinct_indices, (src, dst) = _link_ids_by_key(keys, ids)
    distinct_indices.sort()
    edge_keys = splitmix64(splitmix64(~src.view(np.uint64)) + dst.view(np.uint64))
    return np.concatenate(
        [keys[distinct_indices], edge_keys, edge_keys]
    ), np.concatenate([ids[distinct_indices], src, dst])


def _unpack_shuffle_blocks(blocks: Iterable[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize shuffle blocks into one array of keys and one of ids."""
    blocks = list(blocks)
    keys, ids = (
        b"".join(block[field_index] for block in blocks) for field_index in (1, 2)
    )
    return np.frombuffer(keys, np.uint64), np.frombuffer(ids, np.int64)


def _partition_keys(
    keys: np.ndarray, ids: np.ndarray, num_partitions: int
) -> pa.RecordBatch:
    """Hash-partition keys and their ids into one shuffle block per target partition (``task``)."""
    partition_ids = (splitmix64(keys) % np.uint64(num_partitions)).astype(
        np.min_scalar_type(num_partitions)
    )
    order = np.argsort(partition_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(partition_ids[order]))

    def pack_by_partition(values: np.ndarray) -> pa.Array:
        return pa.array(
            [part.tobytes() for part in np.split(values[order], starts)[1:]],
            pa.binary(),
        )

    block_partition_ids = pa.array(partition_ids[order[starts]], pa.int32())
    return pa.record_batch(
        {
            "task": block_partition_ids,
            "keys": pack_by_partition(keys),
            "ids": pack_by_partition(ids),
        }
    )
