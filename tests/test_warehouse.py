"""Tests for history, star schema, retention and zone reconciliation, with reruns and failures."""

import datetime as dt
import gzip
import itertools
import random
import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from lakeload.functions.fields import TRANSACTION_FIELDS
from lakeload.operators import skew
from lakeload.plans import retention
from lakeload.plans.history import get_snapshot_as_of, update_history, build_versions
from lakeload.plans.recovery import recover_replaced_rows
from lakeload.plans.retention import ERASED, erase_inactive_customers, read_erasure_log
from lakeload.plans.star import StarSchema
from lakeload.plans.zone_check import load_and_check_zones
from lakeload.settings import session_settings
from lakeload.sources import rewrite
from lakeload.sources.csv_files import LOSSLESS, land_csv, read_csv
from lakeload.sources.parquet_files import append_parquet
from lakeload.sources.raw_zone import land_objects
from lakeload.sources.tables import get_latest_folder, replace_table
from lakeload.workspace import materialize
from tests.awkward_data import HEADER
from tests.support import (
    DAY,
    INJECTED_FAULT_MESSAGE,
    NOON,
    to_multiset,
    with_failing_partition,
    get_parquet_mtimes,
    get_physical_plan,
    make_raw_df,
    collect_rows,
    sale,
    make_stored_df,
    make_uploads_df,
    write_files,
)


def fail_after_file_moves(monkeypatch, num_files: int) -> None:
    """Make the next rewrite fail after moving `num_files` files into place."""
    original_transfer = rewrite.transfer_files

    def failing_transfer(plan_df, *folders):
        monkeypatch.setattr(rewrite, "transfer_files", original_transfer)
        original_transfer(plan_df.orderBy("target").limit(num_files), *folders)
        raise InterruptedError(INJECTED_FAULT_MESSAGE)

    monkeypatch.setattr(rewrite, "transfer_files", failing_transfer)


def make_sales_csv(*sales: tuple) -> str:
    return "\n".join([HEADER, *map(",".join, sales)])


def test_history_records_each_change_once_across_failures_and_reruns(
    spark, tmp_path, database
):
    rng = random.Random(1)
    table = f"{database}.history"
    folder = str(tmp_path)
    timestamps = [NOON + dt.timedelta(hours=7 * n) for n in range(30)]
    rows = [
        (
            *sale(n % 6, amount=rng.choice("1112")),
            rng.randrange(3),
            rng.choice(timestamps),
        )
        for n in range(200)
    ]
    expected = []
    for _, transaction_rows in itertools.groupby(
        sorted(rows, key=lambda r: (r[0], r[6], r[5], r)), lambda r: r[0]
    ):
        deduplicated = {row[6]: row for row in transaction_rows}.values()
        version_rows = [
            next(group)
            for _, group in itertools.groupby(deduplicated, lambda row: row[:5])
        ]
        end_times = [row[6] for row in version_rows[1:]] + [None]
        expected += [
            (r[0], n, *r[1:], valid_to)
            for n, (r, valid_to) in enumerate(zip(version_rows, end_times), start=1)
        ]

    early_df, late_df = (
        make_raw_df(spark, [r for r in rows if (r[6] > timestamps[15]) == is_late])
        for is_late in (0, 1)
    )
    update_history(early_df, table, folder)
    rows_before = to_multiset(spark.table(table))
    with pytest.raises(PySparkException, match=INJECTED_FAULT_MESSAGE):
        update_history(with_failing_partition(late_df), table, folder)
    assert to_multiset(spark.table(table)) == rows_before
    for _ in range(2):
        update_history(late_df, table, folder)
        assert to_multiset(spark.table(table)) == to_multiset(expected)
    snapshot_df = get_snapshot_as_of(spark.table(table), timestamps[15]).drop(
        "valid_to"
    )
    assert to_multiset(snapshot_df) == to_multiset(
        row[:-1] for row in rows_before if row[-1] is None
    )


def test_build_versions_uses_one_shuffle_and_one_sort_without_skew(spark):
    plan = get_physical_plan(build_versions(make_raw_df(spark, map(sale, range(20)))))
    assert (plan.count("Exchange "), plan.count("Sort ")) == (1, 1)


def test_partitioning_hot_keys_by_day_produces_same_versions(spark, monkeypatch):
    rng = random.Random(2)
    timestamps = [None, *[NOON + dt.timedelta(hours=7 * n) for n in range(30)]]
    rows = [
        (
            *sale(transaction_id, amount=rng.choice("1112")),
            rng.choice([None, 1, 2]),
            rng.choice(timestamps),
        )
        for transaction_id in [0] * 200 + [1, 2, 3] * 40
    ]
    expected = to_multiset(build_versions(make_raw_df(spark, rows)))
    for rows_per_task in (100, 10):
        monkeypatch.setattr(skew, "ROWS_PER_TASK", rows_per_task)
        versions_df = build_versions(make_raw_df(spark, rows))
        assert re.search(
            r"hashpartitioning\(transaction_id#\d+, day#",
            get_physical_plan(versions_df),
        )
        assert to_multiset(versions_df) == expected


def test_small_history_update_rewrites_only_affected_files(
    spark, tmp_path, database, monkeypatch
):
    table = f"{database}.history"
    next_noon = NOON + dt.timedelta(1)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        update_history(
            make_raw_df(spark, map(sale, range(100, 180))), table, str(tmp_path)
        )
    mtimes_before = get_parquet_mtimes(tmp_path)
    updates_df = make_raw_df(
        spark, [(*row, 2, next_noon) for row in (sale(100), sale(179, "C2"), sale(180))]
    )
    fail_after_file_moves(monkeypatch, 1)
    with pytest.raises(InterruptedError):
        update_history(updates_df, table, str(tmp_path))

    assert update_history(updates_df, table, str(tmp_path)) == 82
    mtimes_after = get_parquet_mtimes(tmp_path / "versions")
    assert (
        len(mtimes_before),
        len(mtimes_before.items() - mtimes_after.items()),
        len(mtimes_after),
    ) == (8, 1, 9)
    assert to_multiset(
        spark.table(table).filter("transaction_id = '179'").drop(*TRANSACTION_FIELDS)
    ) == to_multiset([(1, 1, NOON, next_noon), (2, 2, next_noon, None)])


def test_large_history_update_can_remove_last_row_of_a_file(
    spark, tmp_path, database, monkeypatch
):
    table = f"{database}.history"
    next_noon = NOON + dt.timedelta(1)
    for row in (sale(10_000), (*sale(10_000, "C2"), 2, next_noon)):
        update_history(make_raw_df(spark, [row]), table, str(tmp_path))
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
    superseding_rows = [(*sale(n), 3, next_noon) for n in range(10_000, 10_020)]
    assert (
        update_history(make_raw_df(spark, superseding_rows), table, str(tmp_path)) == 20
    )
    assert collect_rows(
        spark.table(table).select("version", "valid_to").distinct()
    ) == [(1, None)]


def test_incremental_star_load_preserves_keys_and_facts_and_is_idempotent(
    spark, tmp_path, database
):
    star = StarSchema(spark, database, str(tmp_path))
    next_day = DAY + dt.timedelta(1)
    star.load(make_raw_df(spark, [sale(1), sale(1), sale(2, "C2"), sale(3, None)]), DAY)
    rows_before = to_multiset(star.joined())
    mtimes_before = get_parquet_mtimes(tmp_path)
    for _ in range(2):
        star.load(make_raw_df(spark, [sale(4, "c1"), sale(5, product="Rug")]), next_day)
        assert (
            to_multiset(star.joined()) - rows_before
        ).total() == 2 and rows_before <= to_multiset(star.joined())
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()
    customers = collect_rows(spark.table(f"{database}.customer"))
    assert sorted(row[1:] for row in customers) == [
        ("C1", DAY),
        ("C2", DAY),
        ("c1", next_day),
    ]
    assert len({row[0] for row in customers}) == 3

    append_parquet(spark.table(f"{database}.product"), str(tmp_path / "product"))
    spark.catalog.refreshTable(f"{database}.product")
    with pytest.raises(ValueError, match="exactly one product"):
        star.validate(next_day)


def test_interrupted_erasure_completes_on_retry_and_leaves_no_stale_copies(
    spark, tmp_path, database, monkeypatch
):
    raw_path, output_path, work_path = (
        str(tmp_path / name) for name in ("in", "out", "work")
    )
    table = f"{database}.output"
    cutoff = dt.date(2024, 8, 1)
    recent_date = "2024-08-01"
    raw_rows = [
        sale(1, " Gone"),
        sale(2, "GONE", date="2024-13-01"),
        sale(3, "back"),
        sale(4, " "),
    ]
    stored_rows = [
        (*sale(1, "gone"), DAY),
        (*sale(5, "BACK", None, date=recent_date), None),
    ]
    land_csv(make_raw_df(spark, raw_rows).select(*TRANSACTION_FIELDS), raw_path)
    for _ in range(2):
        replace_table(make_stored_df(spark, stored_rows), table, output_path)

    fail_after_file_moves(monkeypatch, 1)
    with pytest.raises(InterruptedError, match=INJECTED_FAULT_MESSAGE):
        erase_inactive_customers(spark, raw_path, table, output_path, work_path, cutoff)
    for expected_counts in ({"raw": 2, "processed": 1}, {"raw": 0, "processed": 0}):
        assert (
            erase_inactive_customers(
                spark, raw_path, table, output_path, work_path, cutoff
            )
            == expected_counts
        )
        erased_rows = [(row[0], ERASED, *row[2:]) for row in raw_rows[:2]]
        assert to_multiset(read_csv(spark, raw_path, **LOSSLESS)) == to_multiset(
            erased_rows + raw_rows[2:]
        )
        assert to_multiset(spark.table(table)) == to_multiset(
            [(*sale(1, ERASED), DAY), stored_rows[1]]
        )
    files = [file for file in tmp_path.rglob("*") if file.is_file()]
    assert not any(b"gone" in file.read_bytes().lower() for file in files)
    assert to_multiset(
        read_erasure_log(spark, work_path).select("zone", "changed_rows")
    ) == to_multiset([("raw", 2), ("processed", 1), ("raw", 0), ("processed", 0)])
    assert spark.read.parquet(get_latest_folder(spark, output_path)).count() == 2


def test_erasure_retry_preserves_new_data_and_skips_unaffected_files(
    spark, tmp_path, database, monkeypatch, as_if_large
):
    raw_path = tmp_path / "in"
    output_path = str(tmp_path / "out")
    work_path = str(tmp_path / "work")
    table = f"{database}.output"
    cutoff = dt.date(2024, 8, 1)
    active_rows = [sale(n, "here", date="2024-09-01") for n in range(4)]
    inactive_rows = [sale(n, "gone") for n in range(4, 8)]
    csv_files = {
        "a é+": make_sales_csv(inactive_rows[0], active_rows[0]),
        "b": make_sales_csv(inactive_rows[1]),
        "c": make_sales_csv(active_rows[1]),
    }
    write_files(raw_path, **csv_files)
    (raw_path / "d.csv.gz").write_bytes(
        gzip.compress(make_sales_csv(inactive_rows[2]).encode())
    )
    stored_rows = [(*inactive_rows[0], DAY), (*active_rows[0], None)]
    replace_table(
        make_stored_df(spark, stored_rows), table, output_path, ["processed_date"]
    )
    unaffected_mtime = (raw_path / "c.csv").stat().st_mtime_ns
    processed_mtimes = get_parquet_mtimes(output_path)

    fail_after_file_moves(monkeypatch, 1)
    with pytest.raises(InterruptedError):
        erase_inactive_customers(
            spark, str(raw_path), table, output_path, work_path, cutoff
        )
    write_files(
        raw_path,
        b=make_sales_csv(active_rows[2]),
        e=make_sales_csv(inactive_rows[3], active_rows[3]),
    )
    changed_counts = erase_inactive_customers(
        spark, str(raw_path), table, output_path, work_path, cutoff
    )

    erased_rows = [
        (row[0], ERASED, *row[2:])
        for row in (inactive_rows[0], inactive_rows[2], inactive_rows[3])
    ]
    assert to_multiset(read_csv(spark, str(raw_path), **LOSSLESS)) == to_multiset(
        erased_rows + active_rows
    )
    assert to_multiset(spark.table(table)) == to_multiset(
        [(*erased_rows[0], DAY), stored_rows[1]]
    )
    logged_counts = dict(
        collect_rows(
            read_erasure_log(spark, work_path).groupBy("zone").sum("changed_rows")
        )
    )
    assert changed_counts == logged_counts == {"raw": 3, "processed": 1}
    assert (raw_path / "c.csv").stat().st_mtime_ns == unaffected_mtime
    assert len(processed_mtimes.items() & get_parquet_mtimes(output_path).items()) == 1
    write_files(raw_path, e=make_sales_csv(inactive_rows[3]))
    assert len(collect_rows(read_csv(spark, str(raw_path), **LOSSLESS))) == 6


def test_erasure_finds_customers_and_affected_files_in_one_scan(
    spark, tmp_path, database, monkeypatch
):
    plans = []

    def materialize_spy(df, **metrics):
        plans.append(get_physical_plan(df))
        return materialize(df, **metrics)

    for module in (retention, rewrite):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    table = f"{database}.output"
    output_path = str(tmp_path / "out")
    raw_path = write_files(tmp_path / "in", a=make_sales_csv(sale(1)))
    replace_table(make_stored_df(spark, [(*sale(2), DAY)]), table, output_path)

    changed_counts = erase_inactive_customers(
        spark, raw_path, table, output_path, str(tmp_path / "work"), DAY
    )
    assert changed_counts == {"raw": 1, "processed": 1}
    for scan in ("FileScan csv", f"FileScan parquet spark_catalog.{table}"):
        assert "".join(plans).count(scan) == 1


def test_erasure_counts_duplicates_and_skips_blank_or_erased_customer_ids(
    spark, tmp_path, database
):
    table = f"{database}.output"
    output_path = str(tmp_path / "out")
    recent_date = DAY.isoformat()
    inactive_rows = [
        sale(1, "gone"),
        sale(1, "gone"),
        sale(2, " GONE", date="x"),
        sale(3, "Erased"),
    ]
    unchanged_rows = [
        sale(4, " "),
        sale(5, ERASED),
        sale(6, "here"),
        sale(7, "HERE ", date=recent_date),
    ]
    csv_files = {
        "a": make_sales_csv(*inactive_rows[:3], unchanged_rows[3]),
        "b": make_sales_csv(inactive_rows[3]),
        "c": make_sales_csv(*unchanged_rows[:3]),
    }
    raw_path = write_files(tmp_path / "in", **csv_files)
    stored_rows = [
        (None,) * 6,
        (*sale(8, ""), DAY),
        (*sale(9, None, date=recent_date), DAY),
    ]
    replace_table(
        make_stored_df(spark, [*stored_rows, (*sale(1, "Gone", date=None), DAY)]),
        table,
        output_path,
    )
    unaffected_mtime = Path(raw_path, "c.csv").stat().st_mtime_ns

    changed_counts = erase_inactive_customers(
        spark, raw_path, table, output_path, str(tmp_path / "work"), DAY
    )
    assert changed_counts == {"raw": 4, "processed": 1}
    erased_rows = [(row[0], ERASED, *row[2:]) for row in inactive_rows]
    assert to_multiset(read_csv(spark, raw_path, **LOSSLESS)) == to_multiset(
        erased_rows + unchanged_rows
    )
    assert to_multiset(spark.table(table)) == to_multiset(
        [*stored_rows, (*sale(1, ERASED, date=None), DAY)]
    )
    assert Path(raw_path, "c.csv").stat().st_mtime_ns == unaffected_mtime


def test_rewrite_reads_only_affected_files_and_refuses_to_empty_them(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(rewrite, "FILES_PER_JOB", 1)
    csv_files = {
        "100%41 [a]": make_sales_csv(sale(1)),
        "b": make_sales_csv(sale(2)),
        "c": make_sales_csv(sale(3)),
    }
    raw_path = write_files(tmp_path / "in", **csv_files)
    source_df = rewrite.with_file_metadata(read_csv(spark, raw_path))
    affected_df = materialize(source_df.filter("transaction_id != '3'")).rows
    # Give the unaffected file an invalid header so that any attempt to read it fails.
    write_files(tmp_path / "in", c="other,header\n1,2")
    rewriter = rewrite.FileRewriter(spark, raw_path, str(tmp_path / "work"), "csv")
    with pytest.raises(ValueError, match="1 files would lose all their rows"):
        rewriter.rewrite(
            source_df, affected_df, lambda df: df.filter("transaction_id = '1'")
        )
    assert (
        rewriter.rewrite(source_df, affected_df, lambda df: df.replace("C1", "C2")) == 2
    )
    write_files(tmp_path / "in", c=csv_files["c"])
    assert to_multiset(read_csv(spark, raw_path)) == to_multiset(
        [sale(1, "C2"), sale(2, "C2"), sale(3)]
    )
    assert not list((tmp_path / "work").iterdir())


def test_zone_check_reports_every_object_and_lists_both_zones(spark, tmp_path):
    raw_path, output_path, listing_path = (
        str(tmp_path / name) for name in ("zone", "out", "listing")
    )
    valid_csv = f"{HEADER}\n{','.join(sale(1))}\n{','.join(sale(1))}\n"
    files = {
        "input/año 1": valid_csv,
        "input/none.csv": "",
        "input/h.csv": HEADER,
        "input/a/b": valid_csv,
    }
    land_objects(make_uploads_df(spark, files.items()), raw_path)
    outcomes = [(2, "ok"), (0, "empty"), (0, "nothing_loaded"), (0, "outside")]
    assert to_multiset(
        load_and_check_zones(spark, raw_path, "input", output_path, listing_path, DAY)
    ) == to_multiset(
        (key, len(body), *outcome)
        for (key, body), outcome in zip(files.items(), outcomes)
    )
    assert to_multiset(spark.read.parquet(listing_path)) == to_multiset(
        [("raw", key, len(body)) for key, body in files.items()]
        + [
            ("processed", Path(f).name, Path(f).stat().st_size)
            for f in get_parquet_mtimes(output_path)
        ]
    )


def test_small_objects_are_compacted_into_one_file(spark, tmp_path):
    raw_path, output_path, listing_path = (
        str(tmp_path / name) for name in ("zone", "out", "listing")
    )
    outcome_by_body = {
        make_sales_csv(sale(1), sale(1), sale(2, "")): (2, "ok"),
        "": (0, "empty"),
    }
    outcome_by_body[make_sales_csv(sale(3, amount='""'))] = 0, "nothing_loaded"
    files = {
        f"{n}.{k}": body for n in range(10) for k, body in enumerate(outcome_by_body)
    }
    write_files(tmp_path / "zone" / "input", **files)
    single_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "8m",
        "spark.sql.files.minPartitionNum": 1,
    }
    original_open_cost = spark.conf.get("spark.sql.files.openCostInBytes")

    with session_settings(spark, single_partition_conf):
        report_df = load_and_check_zones(
            spark, raw_path, "input", output_path, listing_path, DAY
        )
    assert to_multiset(report_df) == to_multiset(
        (f"input/{name}.csv", len(body), *outcome_by_body[body])
        for name, body in files.items()
    )
    assert len(get_parquet_mtimes(output_path)) == 1
    assert spark.conf.get("spark.sql.files.openCostInBytes") == original_open_cost


def test_recover_replaced_rows_is_idempotent(spark, tmp_path):
    bodies = [
        f"{HEADER}\n{','.join(sale(1))}\n{','.join(sale(2))}",
        f"{HEADER}\n2,C2,5,Rug,x",
    ]
    uploads_df = make_uploads_df(spark, [("input/a.csv", body) for body in bodies])
    for _ in range(2):
        assert collect_rows(
            recover_replaced_rows(uploads_df, "input", str(tmp_path))
        ) == [(*sale(1), 1, False)]
