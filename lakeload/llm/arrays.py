"""NumPy helpers for executor-side code, and aggregation of count arrays across tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeload.operators.skew import get_shuffle_partitions

T = TypeVar("T")

_COUNTERS_PER_SLICE = 4096
_SLICE_SCHEMA = "start bigint, cells binary, counts binary"


def chunk_by_size(
    items: Iterable[T], size_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group consecutive items into chunks, yielding each once its total size reaches ``limit``."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_fn(item) + 1
        if size >= limit:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def iter_arrow_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting one small slice at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets (an exclusive prefix sum)."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - lengths_to_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def aggregate_counts(
    df: DataFrame,
    num_counters: int,
    count_fn: Callable[[Iterator[tuple], np.ndarray], None],
) -> np.ndarray:
    """Sum per-task arrays of ``num_counters`` counters, each filled by ``count_fn(rows, counters)``.

    The arrays are summed slice by slice on the executors, so the driver collects only one array
    regardless of the number of tasks.
    """

    def count_partition(batches):
        counters = np.zeros(num_counters, np.int64)
        count_fn(iter_arrow_rows(batches), counters)
        starts = range(0, num_counters, _COUNTERS_PER_SLICE)
        yield _encode_sparse_slices(
            {start: counters[start : start + _COUNTERS_PER_SLICE] for start in starts}
        )

    def merge_slices(batches):
        yield _encode_sparse_slices(_sum_slices(iter_arrow_rows(batches)))

    slices_df = (
        df.mapInArrow(count_partition, _SLICE_SCHEMA)
        .repartition(
            min(get_shuffle_partitions(df), num_counters // _COUNTERS_PER_SLICE + 1),
            "start",
        )
        .mapInArrow(merge_slices, _SLICE_SCHEMA)
    )
    totals = np.zeros(num_counters + _COUNTERS_PER_SLICE, np.int64)
    for start, counts in _sum_slices(
        iter_arrow_rows(slices_df.toArrow().to_batches())
    ).items():
        totals[start : start + _COUNTERS_PER_SLICE] = counts
    return totals[:num_counters]


def _encode_sparse_slices(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    nonzero_indices = {
        start: np.flatnonzero(counts)
        for start, counts in slices.items()
        if counts.any()
    }
    return pa.record_batch(
        {
            "start": pa.array(list(nonzero_indices), pa.int64()),
            "cells": pa.array(
                [idx.astype(np.uint16).tobytes() for idx in nonzero_indices.values()],
                pa.binary(),
            ),
            "counts": pa.array(
                [slices[s][idx].tobytes() for s, idx in nonzero_indices.items()],
                pa.binary(),
            ),
        }
    )


def _sum_slices(slices: Iterable[tuple]) -> dict[int, np.ndarray]:
    totals = {}
    for start, indices, counts in slices:
        if start not in totals:
            totals[start] = np.zeros(_COUNTERS_PER_SLICE, np.int64)
        totals[start][np.frombuffer(indices, np.uint16)] += np.frombuffer(
            counts, np.int64
        )
    return totals
