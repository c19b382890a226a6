"""Tests for run overlap detection on skewed days with too many runs for a single task."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeload.operators import overlaps
from lakeload.queries.definitions import load_sql_definitions
from lakeload.queries.runs import overlapping_runs
from lakeload.workspace import create_literal_df
from tests.support import DAY, NOON, assert_matches_sql, to_multiset, collect_rows

ATTEMPTS_SCHEMA = "flow string, run_date date, run_id string, started_at timestamp_ntz, ended_at timestamp_ntz"


def at(minute: int) -> dt.datetime:
    return NOON + dt.timedelta(minutes=minute)


def compute_overlaps(spark, runs):
    """Return the overlaps of single-attempt runs given as (flow, start minute, end minute)."""
    rows = [
        (flow, DAY, str(n), at(start), at(end))
        for n, (flow, start, end) in enumerate(runs)
    ]
    return overlaps.find_overlapping_runs(
        create_literal_df(spark, rows, ATTEMPTS_SCHEMA)
    )


def brute_force_overlaps(runs):
    concurrency = Counter(
        (flow, minute) for flow, start, end in runs for minute in range(start, end)
    )
    for n, (flow, start, end) in enumerate(runs):
        if overlap_minutes := [
            minute for minute in range(start, end) if concurrency[flow, minute] > 1
        ]:
            peak = max(concurrency[flow, minute] for minute in overlap_minutes)
            yield flow, DAY, str(n), at(overlap_minutes[0]), 60.0 * len(
                overlap_minutes
            ), peak


@pytest.mark.parametrize("shuffled", [False, True])
def test_sliced_days_match_brute_force(spark, monkeypatch, request, shuffled):
    monkeypatch.setattr(overlaps, "PERIODS_PER_TASK", 5)
    if shuffled:
        request.getfixturevalue("as_if_large")
    rng = random.Random(shuffled)
    flow_profiles = {"dense": (300, 900), "sparse": (60, 25), "quiet": (4, 900)}
    runs = [
        (flow, start, start + rng.randint(1, max_duration))
        for flow, (count, max_duration) in flow_profiles.items()
        for start in rng.choices(range(1500), k=count)
    ]
    runs += [("sparse", 100, 500), *[("alike", 3, 9)] * 20]
    runs += [("touching", n, n + 1) for n in range(30)]
    assert to_multiset(compute_overlaps(spark, runs)) == to_multiset(
        brute_force_overlaps(runs)
    )


def test_skewed_day_is_split_into_bounded_slices(spark, monkeypatch):
    def sweep_spy(intervals_df):
        slice_sizes.extend(
            collect_rows(intervals_df.groupBy("flow", "day", "slice").agg(F.count("*")))
        )
        return original_sweep(intervals_df)

    slice_sizes, original_sweep = [], overlaps._swept
    monkeypatch.setattr(overlaps, "PERIODS_PER_TASK", 100)
    monkeypatch.setattr(overlaps, "_swept", sweep_spy)
    # Half of the runs start in the same minute, and all are active at once.
    runs = [("hot", n % 300 * (n % 2), 400 + n % 307) for n in range(2000)]
    assert to_multiset(compute_overlaps(spark, runs)) == to_multiset(
        brute_force_overlaps(runs)
    )
    counts = [count for *_, count in slice_sizes]
    assert max(counts) < len(runs) / 3 and sum(counts) < 2 * len(runs)


def test_job_matches_reference_sql_when_days_are_sliced(spark, data_dir, monkeypatch):
    monkeypatch.setattr(overlaps, "PERIODS_PER_TASK", 2)
    sql = load_sql_definitions()["overlapping_runs"]
    assert_matches_sql(overlapping_runs(spark, data_dir), data_dir, sql)
