"""Detect concurrent runs of the same flow.

A sweep-line algorithm avoids pairwise comparisons. Periods are partitioned by flow and day, which
spreads a busy flow across tasks. A day too large for one task is split into slices with equal
numbers of start and end points. Each period is then swept in at most two slices, regardless of its
length: fully spanned slices only include it in their run count, and it inherits their metrics.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.operators.run_log import RUN_KEYS
from lakeload.operators.skew import join_lookup, get_shuffle_partitions
from lakeload.workspace import Stored, materialize, temporary_steps

PERIODS_PER_TASK = 200_000
_DAY_KEYS = ["flow", "day"]
_OVERLAP_METRICS = ["since", "microseconds", "peak"]


def compute_active_periods(
    attempts: DataFrame, retry_seconds: int, timeout_seconds: int
) -> DataFrame:
    """Merge each run's attempts into maximal active periods from ``start`` to exclusive ``end``."""

    def add_seconds(timestamp: Column, seconds: int) -> Column:
        return timestamp + F.make_dt_interval(secs=F.lit(seconds))

    start, end = F.col("start"), F.col("end")
    intervals = attempts.select(
        *RUN_KEYS,
        F.col("started_at").alias("start"),
        F.coalesce("ended_at", add_seconds(F.col("started_at"), timeout_seconds)).alias(
            "end"
        ),
    ).filter(end > start)
    run_window = Window.partitionBy(*RUN_KEYS).orderBy(start, end)
    previous_max_end = F.max(end).over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.distinct()
        .withColumn("resumes", start > add_seconds(previous_max_end, retry_seconds))
        .withColumn("period", F.count_if("resumes").over(run_window))
        .groupBy(*RUN_KEYS, "period")
        .agg(F.min(start).alias("start"), F.max(end).alias("end"))
        .drop("period")
    )


def find_overlapping_runs(
    attempts: DataFrame, retry_seconds: int = 300, timeout_seconds: int = 1800
) -> DataFrame:
    """Return runs that overlap within a flow, with first overlap, duration and peak concurrency.

    A run is active during its attempts and in gaps of up to ``retry_seconds`` between them. An
    attempt with no end time lasts ``timeout_seconds``. Attempts with no start time or a
    non-positive duration are ignored. Periods that only share an endpoint do not overlap.
    """
    with temporary_steps() as retain:
        periods = materialize(
            _split_by_day(
                compute_active_periods(attempts, retry_seconds, timeout_seconds)
            )
        )
        boundaries = _compute_slice_boundaries(periods)
        overlaps = (
            _compute_sliced_overlaps(periods.rows, boundaries)
            if boundaries
            else _swept(periods.rows)
        )
        runs = overlaps.groupBy(*RUN_KEYS).agg(
            F.min("since").alias("first_overlap_at"),
            (F.sum("microseconds") / 1e6).alias("overlap_seconds"),
            F.max("peak").alias("peak_runs"),
        )
        return retain(materialize(runs)).rows


def _split_by_day(periods: DataFrame) -> DataFrame:
    """Split periods at midnight, with a single ``slice`` per ``day`` and ``runs`` set to 1."""
    day = F.col("day")
    return (
        periods.withColumn(
            "day", F.explode(F.sequence(F.to_date("start"), F.to_date("end")))
        )
        .withColumn("start", F.greatest("start", day.cast("timestamp_ntz")))
        .withColumn("end", F.least("end", (day + 1).cast("timestamp_ntz")))
        .filter(F.col("end") > F.col("start"))
        .withColumns({"slice": F.lit(0), "runs": F.lit(1), "is_slice": F.lit(False)})
    )


def _compute_slice_boundaries(periods: Stored) -> Stored | None:
    """Return sorted ``cuts`` for each flow and day too large for one task, or None if all fit."""
    if periods.count <= PERIODS_PER_TASK:
        return None
    daily_counts = periods.rows.groupBy(_DAY_KEYS).count()
    skewed_days = materialize(daily_counts.filter(F.col("count") > PERIODS_PER_TASK))
    if not skewed_days.count:
        return None
    num_slices = get_shuffle_partitions(daily_counts)
    quantiles = F.percentile_approx(
        "moment", [n / num_slices for n in range(num_slices + 1)], 10 * num_slices
    )
    return materialize(
        join_lookup(periods.rows, skewed_days, _DAY_KEYS, "left_semi")
        .withColumn("moment", F.explode(F.array("start", "end")))
        .groupBy(_DAY_KEYS)
        .agg(F.array_distinct(quantiles).alias("cuts"))
    )


def _compute_sliced_overlaps(periods: DataFrame, boundaries: Stored) -> DataFrame:
    """Compute overlap metrics for each period's head and tail, and for the slices it fully spans.

    Slice ``n`` begins at boundary ``n``. ``first`` and ``last`` are the indices of the outermost
    boundaries within a period.
    """
    start, end, first, last = map(F.col, ("start", "end", "first", "last"))

    def count_boundaries(condition) -> Column:
        return F.zeroifnull(F.array_size(F.filter("cuts", condition)))

    def build_segment(
        slice_index: Column, segment_start: Column, segment_end: Column
    ) -> Column:
        return F.struct(
            slice_index.alias("slice"),
            segment_start.alias("start"),
            segment_end.alias("end"),
        )

    indexed_periods = join_lookup(periods, boundaries, _DAY_KEYS, "left").withColumns(
        {
            "first": count_boundaries(lambda c: c < start),
            "last": count_boundaries(lambda c: c <= end) - 1,
        }
    )
    head = build_segment(first - 1, start, F.least(end, F.get("cuts", first)))
    tail = build_segment(last, F.when(first <= last, F.get("cuts", last)), end)
    edge_segments = indexed_periods.select(
        *RUN_KEYS, "day", "runs", "is_slice", F.inline(F.array(head, tail))
    )
    spanning_periods = indexed_periods.filter(first < last).select(
        *RUN_KEYS, "day", first, last
    )
    segments = edge_segments.filter(end > start).unionByName(
        _aggregate_spanning_periods(spanning_periods, boundaries),
        allowMissingColumns=True,
    )
    segment_metrics = materialize(_swept(segments)).rows

    # The list is bounded: a day has about as many slices as there are shuffle partitions.
    slice_metrics = F.collect_list(F.struct("slice", *_OVERLAP_METRICS)).alias("slices")
    slices_by_day = materialize(
        segment_metrics.filter("is_slice").groupBy(_DAY_KEYS).agg(slice_metrics)
    )
    spanning_metrics = (
        join_lookup(spanning_periods, slices_by_day, _DAY_KEYS)
        .withColumn(
            "slices", F.filter("slices", lambda s: s["slice"].between(first, last - 1))
        )
        .filter(F.size("slices") > 0)
        .select(
            *RUN_KEYS,
            F.array_min("slices.since"),
            F.aggregate(
                "slices.microseconds", F.lit(0).cast("bigint"), lambda acc, x: acc + x
            ),
            F.array_max("slices.peak"),
        )
    )
    return (
        segment_metrics.filter("NOT is_slice")
        .select(*RUN_KEYS, *_OVERLAP_METRICS)
        .union(spanning_metrics)
    )


def _aggregate_spanning_periods(
    spanning_periods: DataFrame, boundaries: Stored
) -> DataFrame:
    """Return one period per spanned slice, weighted by the number of ``runs`` that span it."""
    deltas = (
        spanning_periods.select(
            *_DAY_KEYS, F.posexplode(F.array("first", "last")).alias("leaves", "slice")
        )
        .groupBy(*_DAY_KEYS, "slice")
        .agg(F.sum(1 - 2 * F.col("leaves")).alias("step"))
    )
    day_window = Window.partitionBy(_DAY_KEYS).orderBy("slice")
    return (
        boundaries.rows.select(*_DAY_KEYS, F.posexplode("cuts").alias("slice", "start"))
        .join(deltas, [*_DAY_KEYS, "slice"], "left")
        .withColumns(
            {
                "end": F.lead("start").over(day_window),
                "runs": F.sum("step").over(day_window),
            }
        )
        .filter(F.col("runs") > 0)
        .select(
            *_DAY_KEYS, "slice", "start", "end", "runs", F.lit(True).alias("is_slice")
        )
    )


def _swept(pieces: DataFrame) -> DataFrame:
    """Run a sweep line over each slice and return metrics for the segments that overlap.

    ``since`` is the start of the first overlap, ``microseconds`` the total overlap duration, and
    ``peak`` the maximum number of concurrent runs.
    """

    # Self-contained so that it is pickled by value and executors do not need this package.
    def sweep(table):
        import numpy as np
        import pyarrow as pa

        endpoints = np.concatenate(
            [table[name].to_numpy() for name in ("start", "end")]
        )
        timestamps, endpoint_idx = np.unique(endpoints, return_inverse=True)
        (start_idx, end_idx), run_counts = (
            endpoint_idx.reshape(2, -1),
            table["runs"].to_numpy(),
        )
        deltas = np.bincount(start_idx, run_counts, len(timestamps)) - np.bincount(
            end_idx, run_counts
        )
        concurrency = np.cumsum(deltas.astype(np.int64))
        overlap_idx = np.flatnonzero(concurrency > 1)
        cumulative_overlap = np.append(
            0, np.cumsum(np.diff(timestamps).astype(np.int64) * (concurrency[:-1] > 1))
        )
        overlapping_rows = np.flatnonzero(
            cumulative_overlap[end_idx] > cumulative_overlap[start_idx]
        )
        start_idx = start_idx[overlapping_rows]
        end_idx = end_idx[overlapping_rows]

        # Sparse-table range maximum: two windows of the largest power of two that fits cover a range.
        peaks = np.zeros(len(overlapping_rows), np.int64)
        window_max = concurrency
        for width in 2 ** np.arange(len(timestamps).bit_length()):
            mask = (end_idx - start_idx) // width == 1
            peaks[mask] = np.maximum(
                window_max[start_idx[mask]], window_max[end_idx[mask] - width]
            )
            window_max = np.maximum(window_max[:-width], window_max[width:])
        return (
            table.select(["flow", "run_date", "run_id", "day", "slice", "is_slice"])
            .take(overlapping_rows)
            .append_column(
                "since",
                pa.array(
                    timestamps[overlap_idx[np.searchsorted(overlap_idx, start_idx)]]
                ),
            )
            .append_column(
                "microseconds",
                pa.array(cumulative_overlap[end_idx] - cumulative_overlap[start_idx]),
            )
            .append_column("peak", pa.array(peaks, pa.int32()))
        )

    runs_in_slice = F.sum("runs").over(Window.partitionBy(*_DAY_KEYS, "slice"))
    candidates = pieces.withColumn("together", runs_in_slice).filter(
        F.col("together") > 1
    )
    return candidates.groupBy(*_DAY_KEYS, "slice").applyInArrow(
        sweep,
        "flow string, run_date date, run_id string, day date, slice int, is_slice boolean, "
        "since timestamp_ntz, microseconds bigint, peak int",
    )
