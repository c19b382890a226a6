"""Exact substring deduplication across documents, using a distributed suffix sort.

Suffixes (see ``suffix_sort``) are range-partitioned into buckets by their leading bytes, using
sampled splitters. One task sorts each bucket and finds the duplicates within it. Suffixes that
start with a splitter may be spread over several buckets, which mitigates skew from passages shared
by many documents. Their windows are compared across bucket boundaries in a later pass.
"""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.arrays import (
    run_start_mask,
    chunk_by_size,
    iter_arrow_rows,
    splitmix64,
)
from lakeload.llm.corpus import select_unique_text_bytes
from lakeload.llm.suffix_sort import (
    SegmentLayout,
    Segments,
    occurs_in_earlier_document,
    compute_multikey_ranks,
    iter_segments,
)
from lakeload.operators.skew import join_lookup, get_shuffle_partitions
from lakeload.settings import session_settings
from lakeload.sources.parquet_files import read_parquet_or_empty, repartition_for_write
from lakeload.sources.storage import ManagedFolder
from lakeload.workspace import (
    SHUFFLE_CLEANUP_CONF,
    Stored,
    materialize,
    shared_folder,
    temporary_steps,
)

SUFFIXES_PER_BUCKET = 2**18
SAMPLES_PER_BUCKET = 64
# Limits the splitter count and sample size, and keeps shuffle blocks large enough to compress.
MAX_BUCKETS = 2**13
# Spilled ranges are sorted concurrently so that straggler tasks do not leave CPU cores idle.
MAX_CONCURRENT_RANGES = 8
_SEGMENTS_PER_SHUFFLE_BLOCK = 2**19
_WINDOW_SEGMENTS = 2**13
# Both the JVM and the Python worker retain buffers sized for the largest Arrow batch seen.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 2**22}
_MATCH_SCHEMA = "doc_id bigint, start bigint, end bigint, window binary"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


class _SuffixSource(NamedTuple):
    """A DataFrame (``rows``) and the function (``read``) that converts its rows to segments."""

    rows: DataFrame
    read: Callable[[Iterator[tuple]], Iterator[Segments]]


def remove_repeats(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_bytes: int = 50,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes per document.

    A byte is removed if it is in a substring of ``min_bytes`` bytes that also occurs in a document
    with a smaller id. Substrings are matched against the original input and never span documents.
    Duplicates within a single document are retained. Spans are maximal, with an exclusive ``end``.
    They are UTF-8 byte offsets and may split a character, so ``kept`` is binary.

    Null text is treated as empty. Rows with a null id are ignored, and rows that share an id are
    deduplicated by keeping the maximum text value. No other column is read.
    """
    if not 1 <= min_bytes <= 400:
        raise ValueError("min_bytes must be from 1 to 400")
    texts = select_unique_text_bytes(docs, id_column, text_column)
    spark = docs.sparkSession
    matches_dir = ManagedFolder(spark, shared_folder(spark), "repeats")
    try:
        with session_settings(
            spark, _SMALL_ARROW_BATCH_CONF | SHUFFLE_CLEANUP_CONF
        ), temporary_steps() as retain:
            spans = retain(
                _merge_document_spans(
                    _find_repeated_ranges(
                        texts, SegmentLayout(min_bytes), matches_dir.path
                    )
                )
            )
    finally:
        matches_dir.remove()
    return (
        join_lookup(texts, spans, ["doc_id"], "left")
        .withColumn("spans", F.coalesce("spans", F.array().cast(_SPANS_TYPE)))
        .select(
            "doc_id",
            F.length("text").cast("bigint").alias("n_bytes"),
            "spans",
            _remove_spans(F.col("text"), F.col("spans")).alias("kept"),
        )
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans. Spark does not validate the cast through string."""
    starts = F.array_prepend(spans["end"], F.lit(0).cast("bigint"))
    ends = F.array_append(spans["start"], F.length(text).cast("bigint"))

    def concat_slices(data: Column) -> Column:
        def slice_bytes(start: Column, end: Column) -> Column:
            return F.substring(data, (start + 1).cast("int"), (end - start).cast("int"))

        return F.array_join(
            F.zip_with(starts, ends, slice_bytes).cast("array<string>"), ""
        )

    # Pass the text as a lambda argument, or Spark copies the column's bytes for every slice.
    return F.transform(F.array(text), concat_slices)[0].cast("binary")


def _find_repeated_ranges(
    texts: DataFrame, layout: SegmentLayout, path: str
) -> DataFrame:
    """Return the ``doc_id``, ``start`` and ``end`` of duplicate byte ranges, which may overlap."""
    suffixes = _SuffixSource(texts, lambda rows: iter_segments(rows, layout))
    _sort_and_write_repeats(suffixes, layout, np.zeros(0, f"S{layout.core}"), 1, path)
    matches_df = texts.sparkSession.read.schema(_MATCH_SCHEMA).parquet(
        path, recursiveFileLookup=True
    )
    boundary_df = matches_df.filter(F.col("window").isNotNull())
    earliest_docs = materialize(
        boundary_df.groupBy("window").agg(F.min("doc_id").alias("earliest"))
    )
    cross_boundary_df = join_lookup(boundary_df, earliest_docs, ["window"]).filter(
        "doc_id > earliest"
    )
    columns = ["doc_id", "start", "end"]
    return (
        matches_df.filter(F.col("window").isNull())
        .select(columns)
        .union(cross_boundary_df.select(columns))
    )


def _sort_and_write_repeats(
    suffixes: _SuffixSource,
    layout: SegmentLayout,
    outer_splitters: np.ndarray,
    level: int,
    path: str,
) -> None:
    """Write each bucket's duplicate ranges, and the bytes of unresolved windows, under ``path``.

    If too many buckets are needed, the suffixes are first range-partitioned and spilled to storage,
    and each range is sorted recursively. ``outer_splitters`` bound the current range.
    """
    spark = suffixes.rows.sparkSession
    sample = _sample_cores(suffixes, layout)
    num_buckets = math.ceil(sample.count / SAMPLES_PER_BUCKET)
    fits_single_pass = num_buckets <= MAX_BUCKETS
    num_partitions = (
        max(get_shuffle_partitions(sample.rows), num_buckets)
        if fits_single_pass
        else 2 * num_buckets // MAX_BUCKETS
    )
    splitters = _compute_splitters(sample, min(num_partitions, MAX_BUCKETS), layout)
    sample.release()
    blocks_df = _partition_suffixes(suffixes, layout, splitters, level)

    def deserialize_blocks(rows: Iterator[tuple]) -> Iterator[Segments]:
        return (_deserialize_segments(count, data, layout) for count, data in rows)

    if fits_single_pass:
        boundaries_bc = spark.sparkContext.broadcast(
            np.append(splitters, outer_splitters)
        )

        def sort_bucket(batches):
            if blocks := list(deserialize_blocks(iter_arrow_rows(batches))):
                segments = Segments.joined(blocks)
                blocks.clear()
                yield from _find_repeats_in_bucket(
                    segments, layout, boundaries_bc.value
                )

        bucketed_df = blocks_df.repartitionById(
            len(splitters) + 1, F.col("bucket")
        ).drop("bucket")
        bucketed_df.mapInArrow(sort_bucket, _MATCH_SCHEMA).write.parquet(path)
        return

    spill_dir = ManagedFolder(spark, shared_folder(spark), "suffixes")

    def sort_range(range_id: int) -> None:
        range_df = read_parquet_or_empty(
            spark, f"{spill_dir.path}/bucket={range_id}", "count int, data binary"
        )
        range_bounds = np.append(
            outer_splitters, splitters[max(0, range_id - 1) : range_id + 1]
        )
        _sort_and_write_repeats(
            _SuffixSource(range_df, deserialize_blocks),
            layout,
            range_bounds,
            level + 1,
            f"{path}/{range_id}",
        )

    try:
        repartition_for_write(blocks_df, ["bucket"]).write.parquet(
            spill_dir.path, partitionBy="bucket"
        )
        with ThreadPoolExecutor(MAX_CONCURRENT_RANGES) as pool:
            list(pool.map(sort_range, range(len(splitters) + 1)))
    finally:
        spill_dir.remove()


def _hash_positions(segments: Segments, salt: int) -> np.ndarray:
    """Hash each suffix by document id and offset, independently of its content."""
    doc_hashes = splitmix64(
        splitmix64(segments.doc_ids.view(np.uint64)) + np.uint64(salt)
    )
    return (splitmix64(doc_hashes + segments.offsets.view(np.uint64)) >> 1).astype(
        np.int64
    )


def _sample_cores(suffixes: _SuffixSource, layout: SegmentLayout) -> Stored:
    """Sample a fixed fraction of the suffixes and materialize the ``core`` of each."""
    sample_interval = max(1, SUFFIXES_PER_BUCKET // SAMPLES_PER_BUCKET)
    read_segments = suffixes.read

    def sample_partition(batches):
        sampled_cores = (
            segments.take(
                np.flatnonzero(_hash_positions(segments, 0) % sample_interval == 0)
            ).cores(layout)
            for segments in read_segments(iter_arrow_rows(batches))
        )
        for cores in chunk_by_size(sampled_cores, len, 2**12):
            yield pa.record_batch(
                {"core": pa.array(np.concatenate(cores).tolist(), pa.binary())}
            )

    return materialize(suffixes.rows.mapInArrow(sample_partition, "core binary"))


def _compute_splitters(
    sample: Stored, num_partitions: int, layout: SegmentLayout
) -> np.ndarray:
    """Return the cores to use as partition upper bounds. A frequent core may appear repeatedly."""
    fraction = min(1.0, num_partitions * SAMPLES_PER_BUCKET / max(1, sample.count))
    cores = sample.rows.sample(fraction, seed=0).toArrow()["core"].to_pylist()
    sorted_cores = np.sort(np.array(cores, f"S{layout.core}"))
    num_partitions = min(num_partitions, len(cores))
    return sorted_cores[
        np.arange(1, num_partitions) * len(cores) // max(1, num_partitions)
    ]


def _partition_suffixes(
    suffixes: _SuffixSource, layout: SegmentLayout, splitters: np.ndarray, level: int
) -> DataFrame:
    """Range-partition the suffixes into compressed blocks, each with a ``bucket`` and ``count``."""
    splitters_bc = suffixes.rows.sparkSession.sparkContext.broadcast(splitters)
    read_segments = suffixes.read

    def build_blocks(batches):
        for chunk in chunk_by_size(
            read_segments(iter_arrow_rows(batches)),
            lambda s: len(s.rows),
            _SEGMENTS_PER_SHUFFLE_BLOCK,
        ):
            segments = Segments.joined(chunk)
            chunk.clear()
            yield _build_shuffle_blocks(segments, layout, splitters_bc.value, level)

    return suffixes.rows.mapInArrow(build_blocks, "bucket int, count int, data binary")


def _build_shuffle_blocks(
    segments: Segments, layout: SegmentLayout, splitters: np.ndarray, level: int
) -> pa.RecordBatch:
    cores = segments.cores(layout)
    bucket_ids = np.searchsorted(splitters, cores)
    tie_indices = np.flatnonzero(np.append(splitters, b"")[bucket_ids] == cores)
    num_eligible_buckets = (
        np.searchsorted(splitters, cores[tie_indices], "right")
        - bucket_ids[tie_indices]
        + 1
    )
    bucket_ids[tie_indices] += (
        _hash_positions(segments.take(tie_indices), level) % num_eligible_buckets
    )

    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(len(splitters))), kind="stable"
    )
    starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    bucket_indices = np.split(order, starts)[1:]
    return pa.record_batch(
        {
            "bucket": pa.array(bucket_ids[order[starts]], pa.int32()),
            "count": pa.array(map(len, bucket_indices), pa.int32()),
            "data": pa.array(
                [
                    _serialize_segments(segments.take(indices), layout)
                    for indices in bucket_indices
                ],
                pa.binary(),
            ),
        }
    )


def _serialize_segments(segments: Segments, layout: SegmentLayout) -> bytes:
    """Serialize the metadata as byte planes, which compress well, followed by the unpadded text."""
    metadata = np.column_stack(
        [np.diff(segments.doc_ids, prepend=0), segments.offsets + layout.lead]
    )
    planes = np.column_stack([segments.rows[:, -2:], metadata.view(np.uint8)]).T
    payloads = planes.tobytes(), segments.rows[layout.covered(*planes[:2])].tobytes()
    return b"".join(
        pa.Codec("zstd", 3).compress(payload, asbytes=True) for payload in payloads
    )


def _deserialize_segments(count: int, data: bytes, layout: SegmentLayout) -> Segments:
    raw = np.frombuffer(pa.input_stream(pa.py_buffer(data), "zstd").read(), np.uint8)
    planes = raw[: 18 * count].reshape(18, count)
    rows = np.zeros((count, layout.width), np.uint8)
    rows[layout.covered(*planes[:2])], rows[:, -2:] = raw[planes.size :], planes[:2].T
    doc_id_deltas, offsets = planes[2:].T.copy().view(np.int64).T
    return Segments(rows, np.cumsum(doc_id_deltas), offsets - layout.lead)


def _find_repeats_in_bucket(
    segments: Segments, layout: SegmentLayout, boundaries: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes, matching whole segments first and individual windows only where needed."""
    ranks = compute_multikey_ranks(np.roll(segments.rows, -layout.lead, axis=1))
    is_duplicate = occurs_in_earlier_document(ranks, segments.doc_ids)
    duplicates = segments.take(np.flatnonzero(is_duplicate))
    first, last = duplicates.rows[:, -2:].T
    yield _build_match_batch(
        duplicates.doc_ids,
        duplicates.offsets + first,
        duplicates.offsets + last + layout.window,
    )

    remaining = np.flatnonzero(~is_duplicate)
    remaining = segments.take(remaining[np.argsort(ranks[remaining])])
    cores = remaining.cores(layout)
    group_ids = np.cumsum(run_start_mask(cores)) - 1
    at_boundary = np.zeros(group_ids[-1] + 1, bool)
    at_boundary[[0, -1]] = np.isin(cores[[0, -1]], boundaries)
    has_multiple_docs = (
        np.bincount(group_ids, occurs_in_earlier_document(group_ids, remaining.doc_ids))
        > 0
    )
    candidates = np.flatnonzero((has_multiple_docs | at_boundary)[group_ids])

    # Only suffixes with the same core can share a window, so chunks align with core groups. A group
    # too large for one chunk is split, and its windows are compared later like boundary windows.
    group_ids = group_ids[candidates]
    split_points = np.arange(0, len(candidates), _WINDOW_SEGMENTS)
    is_oversized = np.bincount(group_ids)[group_ids] > _WINDOW_SEGMENTS
    split_points = np.where(
        is_oversized[split_points],
        split_points,
        np.searchsorted(group_ids, group_ids[split_points]),
    )
    needs_global_check = at_boundary[group_ids] | is_oversized
    for chunk in np.split(np.arange(len(group_ids)), np.unique(split_points))[1:]:
        yield from _find_repeated_windows(
            remaining.take(candidates[chunk]), needs_global_check[chunk], layout
        )


def _find_repeated_windows(
    segments: Segments, needs_global_check: np.ndarray, layout: SegmentLayout
) -> Iterator[pa.RecordBatch]:
    windows, doc_ids, offsets = segments.windows(layout)
    is_duplicate = occurs_in_earlier_document(compute_multikey_ranks(windows), doc_ids)
    yield _build_match_batch(
        doc_ids[is_duplicate],
        offsets[is_duplicate],
        offsets[is_duplicate] + layout.window,
    )
    window_counts = segments.rows[:, -1].astype(np.int64) - segments.rows[:, -2] + 1
    is_unresolved = np.repeat(needs_global_check, window_counts) & ~is_duplicate
    value_offsets = np.arange(is_unresolved.sum() + 1, dtype=np.int32) * layout.window
    buffers = [
        None,
        pa.py_buffer(value_offsets),
        pa.py_buffer(windows[is_unresolved].tobytes()),
    ]
    window_bytes = pa.Array.from_buffers(pa.binary(), len(value_offsets) - 1, buffers)
    columns = [
        doc_ids[is_unresolved],
        offsets[is_unresolved],
        offsets[is_unresolved] + layout.window,
        window_bytes,
    ]
    yield pa.record_batch(columns, ["doc_id", "start", "end", "window"])


def _build_match_batch(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    columns = [*merge_overlapping_ranges(doc_ids, starts, ends)]
    columns.append(pa.nulls(len(columns[0]), pa.binary()))
    return pa.record_batch(columns, ["doc_id", "start", "end", "window"])


def merge_overlapping_ranges(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the ranges and merge overlapping or adjacent ones within each document."""
    if not len(doc_ids):
        return doc_ids, starts, ends
    order = np.lexsort((starts, doc_ids))
    doc_ids = doc_ids[order]
    starts = starts[order]
    ends = ends[order]
    doc_offsets = np.cumsum(run_start_mask(doc_ids)) << 32
    running_max_end = np.maximum.accumulate(ends + doc_offsets)
    group_starts = np.flatnonzero(
        np.append(True, (starts + doc_offsets)[1:] > running_max_end[:-1])
    )
    return (
        doc_ids[group_starts],
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
    )


def _merge_document_spans(ranges_df: DataFrame) -> Stored:
    """Merge the ranges into maximal ``spans``, with one row per document that has any."""

    def merge_partition(batches):
        # A batch's last span may continue in the next batch, so carry it over and merge it again.
        carryover = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            merged = merge_overlapping_ranges(
                *map(np.append, carryover, (c.to_numpy() for c in batch.columns))
            )
            carryover = [values[-1:] for values in merged]
            yield pa.record_batch(
                [values[:-1] for values in merged], ["doc_id", "start", "end"]
            )
        yield pa.record_batch(carryover, ["doc_id", "start", "end"])

    sorted_df = ranges_df.repartition("doc_id").sortWithinPartitions("doc_id", "start")
    spans_df = sorted_df.mapInArrow(
        merge_partition, "doc_id bigint, start bigint, end bigint"
    )
    sorted_spans = F.array_sort(F.collect_list(F.struct("start", "end")))
    return materialize(spans_df.groupBy("doc_id").agg(sorted_spans.alias("spans")))
