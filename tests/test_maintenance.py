"""Tests for full refresh, incremental append, merge, compaction and partitioning of a table."""

import datetime as dt
import shutil
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakeload.functions.fields import TRANSACTION_FIELDS
from lakeload.plans.maintenance import (
    append_missing_rows,
    compact_table,
    full_refresh,
    merge_into_table,
)
from lakeload.plans.monthly import backfill_months, load_by_month
from lakeload.plans.quarantine import (
    load_typed,
    quarantine_incomplete_rows,
    quarantine_malformed_lines,
)
from lakeload.settings import session_settings
from lakeload.sources import catalog
from lakeload.sources.catalog import drop_table, get_table_metadata
from lakeload.sources.crawler import catalog_parquet
from lakeload.sources.datasets import read_dataset
from lakeload.sources.parquet_files import append_parquet
from lakeload.sources.tables import (
    get_data_file_stats,
    get_latest_folder,
    replace_table,
)
from tests.support import (
    DAY,
    INJECTED_FAULT_MESSAGE,
    NOON,
    to_multiset,
    with_failing_partition,
    get_parquet_mtimes,
    make_raw_df,
    collect_rows,
    sale,
    make_stored_df,
    make_uploads_df,
)

EARLIER_DATE = dt.date(2024, 6, 3)


@pytest.fixture
def table(database):
    return f"{database}.output"


@pytest.fixture
def destination(tmp_path):
    return str(tmp_path / "output")


def test_full_refresh_replaces_all_rows_and_updates_processed_date(
    spark, table, destination
):
    for day_offset, ids in enumerate([[1, 2, 3], [4], [], [5, 5]]):
        processed_date = DAY + dt.timedelta(day_offset)
        df = make_raw_df(spark, [*map(sale, ids), sale(9, None)]).select(
            *TRANSACTION_FIELDS
        )
        report = full_refresh(df, table, destination, processed_date)
        assert (report.rows_read, report.rows_kept) == (len(ids) + 1, len(ids))
        assert to_multiset(spark.table(table)) == to_multiset(
            (*sale(id), processed_date) for id in ids
        )
    assert len(list(Path(destination).iterdir())) == 2


def test_failed_refreshes_preserve_last_successful_output(spark, table, destination):
    df = make_raw_df(spark, [sale(1)]).select(*TRANSACTION_FIELDS)
    successful_report = full_refresh(df, table, destination, EARLIER_DATE)
    for _ in range(2):
        with pytest.raises(PySparkException, match=INJECTED_FAULT_MESSAGE):
            full_refresh(with_failing_partition(df), table, destination, DAY)
        assert collect_rows(spark.table(table)) == [(*sale(1), EARLIER_DATE)]

    drop_table(spark, table)
    with pytest.raises(PySparkException, match=INJECTED_FAULT_MESSAGE):
        full_refresh(with_failing_partition(df), table, destination, DAY)
    assert collect_rows(successful_report.output(spark)) == [(*sale(1), EARLIER_DATE)]


def test_failed_replace_preserves_latest_data_without_catalog_entry(
    spark, table, destination
):
    with session_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        for row_count in (1, 2):
            replace_table(spark.range(row_count), table, destination)
            drop_table(spark, table)
        with pytest.raises(PySparkException, match=INJECTED_FAULT_MESSAGE):
            replace_table(with_failing_partition(spark.range(3)), table, destination)
    assert spark.read.parquet(get_latest_folder(spark, destination)).count() == 2


def test_replace_rejects_destination_overlapping_table_location(
    spark, table, destination
):
    spark.range(2).write.parquet(destination)
    catalog_parquet(spark, destination, table)
    with pytest.raises(ValueError, match="overlaps"):
        replace_table(spark.range(1), table, destination)


def test_append_adds_missing_rows_including_duplicates_idempotently(
    spark, table, destination, as_if_large
):
    existing_rows = [
        (*sale(1), EARLIER_DATE),
        (*sale(2), None),
        (*sale(2), None),
        (*sale(7, None), None),
    ]
    replace_table(make_stored_df(spark, existing_rows), table, destination)
    mtimes = get_parquet_mtimes(destination)
    raw_df = make_raw_df(
        spark, [*[sale(1)] * 6, sale(2), sale(2, amount="2.00"), sale(3, "")]
    )

    assert append_missing_rows(raw_df, table, DAY) == 6
    expected = to_multiset(
        [*existing_rows, *[(*sale(1), DAY)] * 5, (*sale(2, amount="2.00"), DAY)]
    )
    assert to_multiset(spark.table(table)) == expected
    assert mtimes.items() <= get_parquet_mtimes(destination).items()

    mtimes = get_parquet_mtimes(destination)
    assert append_missing_rows(raw_df, table, DAY) == 0
    assert to_multiset(spark.table(table)) == expected
    assert get_parquet_mtimes(destination) == mtimes


def test_append_does_not_commit_orphaned_files_from_killed_job(spark, destination):
    append_parquet(spark.range(0, 3, 1, 1), destination)
    (file,) = get_parquet_mtimes(destination)
    committed_task_dir = Path(
        destination, "_temporary", "0", "task_202403010000_0001_m_000000"
    )
    committed_task_dir.mkdir(parents=True)
    shutil.copy(file, committed_task_dir / "part-00000-leftover.parquet")

    append_parquet(spark.range(3, 4), destination)
    assert sorted(collect_rows(spark.read.parquet(destination))) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_merge_preserves_table_on_failure_and_is_idempotent(
    spark, table, destination, tmp_path
):
    null_id_row = (None, *sale(0)[1:], None)
    existing_rows = [
        (*sale(1), EARLIER_DATE),
        (*sale(2), EARLIER_DATE),
        (*sale(2, "C0"), None),
        (*sale(3), None),
    ]
    replace_table(
        make_stored_df(spark, [*existing_rows, null_id_row, null_id_row]),
        table,
        destination,
    )
    correction = (*sale(2, "C2"), 0, NOON + dt.timedelta(1))
    raw_df = make_raw_df(
        spark, [sale(1), correction, sale(2, "C9"), sale(4), sale(3, "")]
    )
    quarantine_path = str(tmp_path / "aside")

    with pytest.raises(PySparkException, match=INJECTED_FAULT_MESSAGE):
        merge_into_table(
            with_failing_partition(raw_df), table, destination, quarantine_path, DAY
        )
    assert to_multiset(spark.table(table)) == to_multiset(
        [*existing_rows, null_id_row, null_id_row]
    )

    merged_rows = [
        (*sale(1), EARLIER_DATE),
        (*sale(2, "C2"), DAY),
        (*sale(3), None),
        (*sale(4), DAY),
    ]
    actions = ["unchanged", "updated", "kept", "inserted"]
    result = merge_into_table(raw_df, table, destination, quarantine_path, DAY)
    assert to_multiset(result) == to_multiset(
        (*row, action) for row, action in zip(merged_rows, actions)
    )
    merge_into_table(raw_df, table, destination, quarantine_path, DAY + dt.timedelta(1))
    assert to_multiset(spark.table(table)) == to_multiset(merged_rows)
    assert to_multiset(spark.read.parquet(quarantine_path)) == to_multiset(
        [null_id_row, null_id_row]
    )


def test_compaction_reduces_file_count_and_preserves_rows(
    spark, awkward_dir, table, destination
):
    stored_df = read_dataset(spark, awkward_dir, "stored_transactions")
    replace_table(stored_df.repartition(12), table, destination)
    original_mtimes = get_parquet_mtimes(destination)
    _, total_bytes = get_data_file_stats(spark, table)

    assert (
        compact_table(spark, table, destination, target_bytes=total_bytes // 3)
        == stored_df.count()
    )
    assert 1 < get_data_file_stats(spark, table)[0] < 12
    assert original_mtimes.items() <= get_parquet_mtimes(destination).items()
    compact_table(spark, table, destination)
    assert get_data_file_stats(spark, table)[0] == 1
    assert to_multiset(spark.table(table)) == to_multiset(stored_df)

    compacted_mtimes = get_parquet_mtimes(destination)
    assert compact_table(spark, table, destination) == stored_df.count()
    assert get_parquet_mtimes(destination) == compacted_mtimes


def test_compaction_splits_large_file_across_tasks(spark, table, destination):
    folder = f"{destination}/blue"
    df = spark.range(0, 100_000, 1, 1).select(
        F.md5(F.col("id").cast("string")).alias("text")
    )
    df.write.option("parquet.block.size", 2**17).parquet(folder)
    catalog.register_table(spark, table, folder, df.schema)
    file_count, total_bytes = get_data_file_stats(spark, table)

    assert (
        compact_table(spark, table, destination, total_bytes // 4 + 1, split_large=True)
        == 100_000
    )
    assert (file_count, get_data_file_stats(spark, table)[0]) == (1, 4)


def test_compaction_merges_small_files_and_copies_large_file_unchanged(
    spark, table, destination
):
    df = spark.range(0, 30_000, 1, 1).select(
        F.md5(F.col("id").cast("string")).alias("text")
    )
    replace_table(df.union(df.limit(100).repartition(10)), table, destination)
    file_count, total_bytes = get_data_file_stats(spark, table)
    large_file_content = max(
        (Path(file).read_bytes() for file in get_parquet_mtimes(destination)), key=len
    )

    assert (
        compact_table(spark, table, destination, target_bytes=total_bytes // 12)
        == 30_100
    )
    assert (file_count, get_data_file_stats(spark, table)[0]) == (11, 2)
    assert large_file_content in [
        Path(file).read_bytes() for file in get_parquet_mtimes(f"{destination}/green")
    ]


def test_old_partitions_stay_readable_if_registering_new_ones_fails(
    spark, table, destination, monkeypatch
):
    load_by_month(
        make_raw_df(spark, [sale(1), sale(2, date="x")]), table, destination, DAY
    )
    original_rows = to_multiset(spark.table(table))

    def interrupt(*_):
        assert to_multiset(spark.table(table)) == original_rows
        raise InterruptedError(INJECTED_FAULT_MESSAGE)

    monkeypatch.setattr(type(spark.catalog), "recoverPartitions", interrupt)
    with pytest.raises(InterruptedError):
        load_by_month(make_raw_df(spark, [sale(3)]), table, destination, DAY)
    assert to_multiset(spark.table(table)) == original_rows
    assert len(spark.catalog.listTables(table.rpartition(".")[0])) == 1


def test_compaction_preserves_partitioning(spark, table, destination):
    load_by_month(
        make_raw_df(spark, [sale(1), sale(2, date="x")]), table, destination, DAY
    )
    location = get_table_metadata(spark, table).location
    append_parquet(spark.table(table), location, ["month"])
    spark.catalog.refreshTable(table)
    rows = to_multiset(spark.table(table))

    compact_table(spark, table, destination)
    assert get_table_metadata(spark, table).partition_by == ("month",)
    assert (
        to_multiset(spark.table(table)),
        rows.total(),
        get_data_file_stats(spark, table)[0],
    ) == (rows, 4, 2)


def test_month_filter_prunes_partitions(spark, table, destination):
    load_by_month(
        make_raw_df(spark, [sale(0, date="2023-01-01")]), table, destination, DAY
    )
    dates = ["2024-03-01", "2024-03-31", "2024-04-01", "2024-02-30"]
    raw_df = make_raw_df(spark, [sale(n, date=date) for n, date in enumerate(dates)])
    assert load_by_month(raw_df, table, destination, DAY) == 4

    partitions = [
        name for (name,) in collect_rows(spark.sql(f"SHOW PARTITIONS {table}"))
    ]
    assert partitions == ["month=2024-03", "month=2024-04", "month=unknown"]
    march_df = spark.table(table).filter(F.col("month") == "2024-03")
    assert {Path(file).parent.name for file in march_df.inputFiles()} == {
        "month=2024-03"
    }


def test_backfill_rewrites_only_the_affected_months(spark, table, destination):
    march, april, may = (sale(1, date=f"2024-0{month}-01") for month in (3, 4, 5))
    load_by_month(
        make_raw_df(spark, [march, april, april]), table, destination, EARLIER_DATE
    )
    march_mtimes = {
        f: mtime
        for f, mtime in get_parquet_mtimes(destination).items()
        if "month=2024-03" in f
    }
    late_arrival = dt.datetime(2024, 11, 1)
    late_rows = [
        (*row, 2, late_arrival)
        for row in (sale(2, date="2024-04-09"), may, sale(3, None))
    ]
    raw_df = make_raw_df(spark, [march, sale(8), april, *late_rows])

    for _ in range(2):
        assert backfill_months(raw_df, table, late_arrival.date(), DAY) == [
            "2024-04",
            "2024-05",
        ]
        assert to_multiset(
            spark.table(table).select("transaction_id", "processed_date", "month")
        ) == to_multiset(
            [
                ("1", EARLIER_DATE, "2024-03"),
                ("1", DAY, "2024-04"),
                ("2", DAY, "2024-04"),
                ("1", DAY, "2024-05"),
            ]
        )
    assert (
        march_mtimes and march_mtimes.items() <= get_parquet_mtimes(destination).items()
    )
    assert backfill_months(raw_df, table, DAY) == []


def test_jobs_reject_missing_or_wrongly_partitioned_table(spark, table, destination):
    raw_df = make_raw_df(spark, [sale(1)])
    with pytest.raises(ValueError, match="not in the catalog"):
        append_missing_rows(raw_df, table)
    load_by_month(raw_df, table, destination)
    with pytest.raises(ValueError, match="not an unpartitioned"):
        append_missing_rows(raw_df, table)
    full_refresh(raw_df.select(*TRANSACTION_FIELDS), table, destination)
    with pytest.raises(ValueError, match="not partitioned by month"):
        backfill_months(raw_df, table, DAY)


def test_typed_load_loads_or_quarantines_every_row(spark, table, destination, tmp_path):
    rejects = {
        sale("007", date="1/3/24"): "does not convert: transaction_id,date",
        sale(3, amount="1e15"): "does not convert: amount",
        sale("x", None, ""): "missing: customer_id,amount",
    }
    raw_df = make_raw_df(spark, [sale(1, amount=" -1.005"), *rejects])
    quarantine_path = str(tmp_path / "q")
    for _ in range(2):
        report = load_typed(raw_df, table, destination, quarantine_path, DAY)
    assert (report.rows_read, report.rows_loaded, report.rows_quarantined) == (4, 1, 3)
    typed_row = (1, "C1", Decimal("-1.01"), "Lamp", dt.date(2024, 3, 1), DAY)
    assert collect_rows(spark.table(table)) == [typed_row]
    quarantined_rows = [(*row, 1, NOON, reason) for row, reason in rejects.items()]
    assert to_multiset(spark.read.parquet(quarantine_path)) == to_multiset(
        quarantined_rows
    )
    with pytest.raises(ValueError, match="overlaps"):
        load_typed(raw_df, table, destination, destination, DAY)


def test_quarantine_writes_are_idempotent(spark, tmp_path):
    rows_path = str(tmp_path / "rows")
    lines_path = str(tmp_path / "lines")
    incomplete_row = sale(2, "", " ", None)
    for _ in range(2):
        quarantine_incomplete_rows(
            make_raw_df(spark, [sale(1), incomplete_row]), rows_path
        )
        quarantine_malformed_lines(
            make_uploads_df(spark, [("a.csv", "\na,b\n1,2\n3\n")]), lines_path
        )
    assert collect_rows(spark.read.parquet(rows_path)) == [
        (*incomplete_row, 1, NOON, "customer_id,product")
    ]
    assert collect_rows(spark.read.parquet(lines_path)) == [(1, 4, "too_few", 1, "3")]
