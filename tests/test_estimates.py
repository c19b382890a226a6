"""Validate approximate jobs against exact results and held-out data."""

import datetime as dt
import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakeload.operators import sketches
from lakeload.operators.file_scoring import score_files
from lakeload.operators.prices import estimate_amounts
from lakeload.operators.profiling import stratified_sample
from lakeload.operators.volume import forecast_volume
from lakeload.queries import deliveries, figures, quality
from lakeload.queries.context import LAST_MONTH
from lakeload.sources.datasets import SCHEMAS, read_dataset
from lakeload.workspace import create_literal_df
from tests.support import (
    NOON,
    to_multiset,
    parse_date,
    parse_amount,
    make_raw_df,
    collect_rows,
    sale,
)


@pytest.fixture(params=["sample", "larger", "awkward"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def raw_rows(spark, folder):
    return collect_rows(read_dataset(spark, folder, "raw_transactions"))


@pytest.fixture
def kept(raw_rows):
    return [row for row in raw_rows if all(row[:5])]


def test_customer_estimates_are_within_five_percent(spark, folder, kept):
    customers_by_period = defaultdict(list)
    for _, customer, _, _, date, *_ in kept:
        for period in (date, date[:7], "all") if parse_date(date) else ():
            customers_by_period[period].append(customer)

    estimates = collect_rows(figures.approx_unique_customers(spark, folder))
    assert {row[:2] for row in estimates} == {
        (p, len(ids)) for p, ids in customers_by_period.items()
    }
    for period, _, estimate in estimates:
        exact = len(set(customers_by_period[period]))
        assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_sketches_have_bounded_size_and_deduplicate_customers(spark):
    day = F.concat(F.lit("2024-03-0"), (F.col("id") % 3 + 1).cast("string"))
    df = spark.range(600_000).select(
        *[F.lit("1").alias(name) for name in ("transaction_id", "amount", "product")],
        (F.col("id") % 200_000).cast("string").alias("customer_id"),
        day.alias("date"),
    )
    daily_sketches = sketches.build_daily_customer_sketches(df)
    assert daily_sketches.agg(F.max(F.length("customers"))).first()[0] < 17_000
    for _, _, estimate in collect_rows(
        sketches.estimate_customers_by_period(daily_sketches)
    ):
        assert estimate == pytest.approx(200_000, rel=0.05)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder, kept):
    amounts = defaultdict(list)
    for _, _, amount, product, *_ in kept:
        if parse_amount(amount) is not None:
            amounts[product].append(parse_amount(amount))

    estimates = collect_rows(figures.approx_amount_quantiles(spark, folder))
    assert {row[:2] for row in estimates} == {
        (p, len(values)) for p, values in amounts.items()
    }
    for product, n, *quantiles in estimates:
        values, tolerance = sorted(amounts[product]), 0.005 * n + 1
        assert quantiles == sorted(quantiles)
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * n <= max_rank + tolerance
            )


def assert_heavy_hitters(reported, counts):
    n = counts.total()
    assert {c for c, count in counts.items() if count >= 0.005 * n} <= {
        row[0] for row in reported
    }
    for customer, estimate, total in reported:
        assert total == n and counts[customer] >= 0.004 * n
        assert abs(estimate - counts[customer]) <= 0.001 * n


def test_finds_all_frequent_customers(spark, folder, kept):
    reported = collect_rows(figures.frequent_customers(spark, folder))
    assert_heavy_hitters(reported, Counter(row[1] for row in kept))


def test_finds_frequent_customers_when_cardinality_exceeds_sketch_capacity(spark):
    n = F.col("id")
    customer = (
        F.when(n % 200 == 0, -1)
        .when(n % 251 == 0, -2)
        .when(n > 200_000, -3)
        .otherwise(n)
    )
    df = spark.range(0, 300_000, 1, 5).select(
        *[
            F.lit("1").alias(name)
            for name in ("transaction_id", "amount", "product", "date")
        ],
        customer.cast("string").alias("customer_id"),
    )
    counts = Counter(name for (name,) in collect_rows(df.select("customer_id")))
    assert_heavy_hitters(collect_rows(sketches.find_frequent_customers(df)), counts)


def test_sample_takes_fifty_rows_per_stratum_regardless_of_row_order(
    spark, folder, raw_rows
):
    labelled = [
        (f"{r[6]:%Y-%m}", "kept" if all(r[:5]) else "dropped", *r[:6]) for r in raw_rows
    ]
    stratum_sizes = Counter(row[:2] for row in labelled)

    sample = collect_rows(quality.review_sample(spark, folder))
    assert to_multiset(row[:3] for row in sample) == {
        (*s, n): min(n, 50) for s, n in stratum_sizes.items()
    }
    assert to_multiset(row[:2] + row[3:] for row in sample) <= to_multiset(labelled)
    shuffled_df = read_dataset(spark, folder, "raw_transactions").repartition(5)
    assert to_multiset(
        stratified_sample(shuffled_df.sortWithinPartitions("amount"))
    ) == to_multiset(sample)


def test_sample_selects_duplicate_and_unique_rows_with_equal_probability(spark):
    rows = [sale("copy")] * 60 + [sale(n) for n in range(120)]
    months = [dt.datetime(2000 + n // 12, 1 + n % 12, 1) for n in range(240)]
    raw_df = make_raw_df(
        spark, [(*row, n, month) for n, month in enumerate(months) for row in rows]
    )
    sample_counts = Counter(
        row[3] for row in collect_rows(stratified_sample(raw_df, size=30))
    )

    expected = len(months) * 30 / len(rows)
    assert sample_counts.pop("copy") == pytest.approx(
        60 * expected, abs=5 * math.sqrt(60 * expected)
    )
    assert len(sample_counts) == 120
    assert all(
        abs(count - expected) <= 5 * math.sqrt(expected)
        for count in sample_counts.values()
    )


def test_amount_estimates_match_product_mean_baseline_on_held_out_rows(
    spark, folder, raw_rows
):
    rows_with_product = [row for row in raw_rows if row[3]]
    log_amounts = defaultdict(list)
    for _, _, amount, product, _, _, landed_at in rows_with_product:
        if landed_at.date() < LAST_MONTH and (parse_amount(amount) or 0) > 0:
            log_amounts[product].append(math.log(parse_amount(amount)))
    global_mean = statistics.fmean(
        value for values in log_amounts.values() for value in values
    )

    estimates = collect_rows(quality.impute_missing_amounts(spark, folder))
    expected = [
        r
        for r in rows_with_product
        if r[6].date() >= LAST_MONTH or parse_amount(r[2]) is None
    ]
    assert to_multiset(row[:4] for row in estimates) == to_multiset(
        (r[0], r[5], r[3], r[2]) for r in expected
    )
    assert all(0 < row[4] < math.inf for row in estimates)
    held_out = [row for row in estimates if (parse_amount(row[3]) or 0) > 0]
    actuals = [math.log(parse_amount(row[3])) for row in held_out]
    baseline = [
        statistics.fmean(log_amounts.get(row[2], [global_mean])) for row in held_out
    ]
    error = math.dist(actuals, [math.log(row[4]) for row in held_out])
    assert error <= 1.05 * math.dist(actuals, baseline)


def test_amount_estimates_use_only_training_rows(spark):
    def get_estimates(*rows):
        estimates_df = estimate_amounts(make_raw_df(spark, rows), LAST_MONTH)
        return dict(
            collect_rows(estimates_df.select("transaction_id", "estimated_amount"))
        )

    new_year = dt.datetime(2025, 1, 1)
    target_rows = [
        (*sale(1, "C1", "999", " lamp"), 1, new_year),
        sale(2, "C1", "?", "Rug"),
    ]
    training_rows = [
        sale(3, amount="4"),
        sale(4, amount="-7"),
        sale(5, amount="16", product="Sofa"),
    ]
    assert get_estimates(*target_rows) == {"1": None, "2": None}
    assert get_estimates(*target_rows, *training_rows) == pytest.approx(
        {"1": 4.0, "2": 8.0}
    )


def test_forecast_error_is_close_to_weekday_mean_baseline(spark, folder, kept):
    counts = Counter(parse_date(row[4]) for row in kept)
    cutoff_date = dt.date(2025, 1, 3)
    history = [cutoff_date - dt.timedelta(n) for n in range(56)]

    def weekday_mean(day):
        return statistics.fmean(
            counts[past] for past in history if past.weekday() == day.weekday()
        )

    forecast = sorted(collect_rows(figures.forecast_daily_rows(spark, folder)))
    days = [cutoff_date + dt.timedelta(n) for n in range(1, 29)]
    assert [row[:2] for row in forecast] == [(day, counts[day]) for day in days]
    error = statistics.fmean(
        abs(actual - predicted) for _, actual, predicted in forecast
    )
    assert error <= 1 + 1.2 * statistics.fmean(
        abs(counts[day] - weekday_mean(day)) for day in days
    )


def test_forecast_fits_trend_and_seasonality_despite_outliers(spark):
    cutoff_date = dt.date(2024, 12, 31)

    def expected_volume(t):
        return round(
            (100 + t / 4)
            * (1.5 if (cutoff_date + dt.timedelta(t)).weekday() == 5 else 1)
        )

    def forecast(future_factor):
        counts = {
            t: expected_volume(t) * (future_factor if t > 0 else 1)
            for t in range(-150, 15)
        }
        counts |= {-3: 0, -4: 0, -9: 900}
        days = {t: str(cutoff_date + dt.timedelta(t)) for t in counts}
        raw_df = make_raw_df(
            spark, [sale(1, date=days[t]) for t, n in counts.items() for _ in range(n)]
        )
        return [
            row[2]
            for row in sorted(collect_rows(forecast_volume(raw_df, cutoff_date, 14)))
        ]

    assert forecast(1) == pytest.approx(
        [expected_volume(t) for t in range(1, 15)], rel=0.03
    )
    assert forecast(3) == pytest.approx(forecast(1), rel=1e-9)


def test_forecast_uses_full_history_and_damps_short_trends(spark):
    cutoff_date = dt.date(2024, 12, 31)

    def mean_forecast(counts, *extra_rows):
        days = {t: str(cutoff_date + dt.timedelta(t)) for t in counts}
        rows = [sale(1, date=days[t]) for t, n in counts.items() for _ in range(n)]
        forecast_df = forecast_volume(
            make_raw_df(spark, [*rows, *extra_rows]), cutoff_date, 7
        )
        return statistics.fmean(row[2] for row in collect_rows(forecast_df))

    recent_counts = dict.fromkeys(range(-200, 1), 20)
    assert mean_forecast(recent_counts, sale(1, date="1970-01-01")) == pytest.approx(20)
    assert mean_forecast(recent_counts | dict.fromkeys(range(-400, -200), 5)) > 20.5
    # Volume rises from 40 to 100 over three weeks: the mean is 70, and an undamped trend gives 112.
    assert 80 < mean_forecast({t: 100 + 3 * t for t in range(-20, 1)}) < 105


def test_real_files_with_injected_faults_are_held(spark, larger_dir):
    rng = random.Random(11)
    files_df = read_dataset(spark, larger_dir, "raw_files")
    rows = collect_rows(read_dataset(spark, larger_dir, "raw_transactions"))
    since = dt.date(2024, 9, 1)
    row_counts = Counter(row[5] for row in rows if row[6].date() >= since)
    listed_ids = {row[0] for row in collect_rows(files_df)}
    # Each injected fault maps a row of the affected file to zero or one output rows.
    faults = {
        "none": lambda row: [row],
        "emptied": lambda row: [],
        "lossy": lambda row: [(None, *row[1:]) if rng.random() < 0.5 else row],
    }
    # Exclude files that already have many late or incomplete rows; they would count as false positives.
    bad_row_counts = Counter(
        row[5]
        for row in rows
        if not all(row[:5])
        or (row[6].date() - (parse_date(row[4]) or row[6].date())).days > 2
    )
    file_ids = sorted(
        f
        for f, n in row_counts.items()
        if n >= 30 and bad_row_counts[f] <= n / 8 and f in listed_ids
    )
    fault_by_file = {file_id: list(faults)[n % 3] for n, file_id in enumerate(file_ids)}
    faulty_rows = [
        output
        for row in rows
        for output in faults[fault_by_file.get(row[5], "none")](row)
    ]

    scores = score_files(files_df, make_raw_df(spark, faulty_rows), since).collect()
    hold_flags = {
        fault: [s.hold for s in scores if fault_by_file.get(s.file_id) == fault]
        for fault in faults
    }
    assert min(map(len, hold_flags.values())) >= 15
    assert all(hold_flags["emptied"])
    assert statistics.fmean(hold_flags["lossy"]) >= 0.85
    assert statistics.fmean(hold_flags["none"]) <= 0.1


def test_files_are_held_when_they_deviate_from_sender_baseline(spark):
    rng = random.Random(5)
    file_rows, rows = [], []
    sender_profiles = {
        "cheap": {"price": 5, "gaps": 0.02},
        "dear": {"price": 500, "gaps": 0.3},
    }

    def add_file(sender, landed_at, price, gaps, length=80, lag=0, days=2, mark="."):
        file_id = len(file_rows)
        length = round(length * rng.uniform(0.7, 1.3))
        file_rows.append(
            (file_id, f"{file_id}.csv", sender, 45 * (length + 1), landed_at)
        )
        for n in range(length):
            amount = f"{price * rng.lognormvariate(0, 0.5):.2f}".replace(".", mark)
            date = str(landed_at.date() - dt.timedelta(lag + rng.randrange(days)))
            customer = None if rng.random() < gaps else "C1"
            rows.append((*sale(n, customer, amount, date=date), file_id, landed_at))
        return file_id

    recent_ts = dt.datetime(2025, 1, 9)
    for sender, profile in sender_profiles.items():
        for landed_at in [NOON] * 60 + [recent_ts] * 15:
            add_file(sender, landed_at, **profile)
    anomalies = {
        "amount_level": {"price": 5 * 10**6},
        "incomplete_rows": {"gaps": 1.0},
        "bad_amounts": {"mark": ","},
        "lateness": {"lag": 40},
        "length": {"length": 2000},
    }
    baseline = sender_profiles["cheap"]
    expected = {
        add_file("cheap", recent_ts, **baseline | overrides): reason
        for reason, overrides in anomalies.items()
    }
    expected[
        add_file(
            "cheap", recent_ts, **baseline | {"price": sender_profiles["dear"]["price"]}
        )
    ] = "amount_level"
    add_file("cheap", recent_ts, **baseline, lag=1, days=1)

    files_df = create_literal_df(spark, file_rows, SCHEMAS["raw_files"])
    scores = score_files(files_df, make_raw_df(spark, rows), LAST_MONTH).collect()
    assert len(scores) == 31 + len(expected)
    assert {row.file_id: row.reason for row in scores if row.hold} == expected


def test_every_new_file_is_scored_and_few_are_held(spark, larger_dir):
    scores = deliveries.score_suspicious_files(spark, larger_dir).collect()
    listing = read_dataset(spark, larger_dir, "raw_files").collect()
    new_file_ids = {
        file.file_id for file in listing if file.last_modified.date() >= LAST_MONTH
    }
    assert new_file_ids <= {row.file_id for row in scores}
    assert all(math.isfinite(row.score) for row in scores)
    assert sum(row.hold for row in scores) <= len(scores) / 4
