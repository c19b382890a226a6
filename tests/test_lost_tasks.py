"""Verify that task failures and retries, such as after executor loss, do not affect results."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

import lakeload
from lakeload.functions.fields import TRANSACTION_FIELDS
from lakeload.operators.skew import join_lookup
from lakeload.plans.delivery import export_delivery, read_delivery
from lakeload.plans.transform import clean_to_parquet
from lakeload.settings import session_settings
from lakeload.sources.csv_files import append_csv
from lakeload.sources.parquet_files import append_parquet, replace_partitions
from lakeload.workspace import materialize
from tests.support import DAY, INJECTED_FAULT_MESSAGE, to_multiset, collect_rows

TASKS, ROWS = 4, 400


@pytest.fixture
def sales(spark):
    """Return skewed sales: every fifth customer_id is null, and a third of the rest share one."""
    id = F.col("id")
    customer = F.when(id % 5 != 0, F.when(id % 3 == 0, 0).otherwise(id))
    values = [id, customer, F.lit("1.50"), F.lit("Lamp"), F.lit("2024-03-01")]
    return spark.range(0, ROWS, 1, TASKS).select(
        *[
            value.cast("string").alias(name)
            for value, name in zip(values, TRANSACTION_FIELDS)
        ]
    )


@pytest.fixture
def shaky(spark, sales, tmp_path):
    """Yield the sales DataFrame with each task failing once, after emitting all its rows."""
    failure_marker_dir = tmp_path / "failures"
    failure_marker_dir.mkdir()

    def fail_once(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0:
            Path(failure_marker_dir, str(task_context.partitionId())).touch()
            raise OSError(INJECTED_FAULT_MESSAGE)

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}):
        yield sales.mapInArrow(fail_once, sales.schema)
    assert len(list(failure_marker_dir.iterdir())) == TASKS


def test_load_counts_and_writes_each_row_once(spark, sales, shaky, tmp_path):
    report = clean_to_parquet(shaky, str(tmp_path / "out"), DAY)
    assert (report.rows_read, report.rows_kept) == (ROWS, ROWS * 4 // 5)
    assert to_multiset(report.output(spark)) == to_multiset(
        (*row, DAY) for row in collect_rows(sales) if all(row)
    )


def test_daily_load_metrics_are_unaffected_by_task_retries(
    spark, shaky, tmp_path, database
):
    zones = [str(tmp_path / zone) for zone in ("input", "output", "results", "audit")]
    record = lakeload.run_pipeline(
        spark, lakeload.LoadConfig(*zones, database, "daily"), shaky
    )
    assert (record.attempt, record.rows_read, record.total_records) == (
        1,
        ROWS,
        ROWS * 4 // 5,
    )
    assert record.total_amount == 1.5 * record.total_records


def test_appends_write_each_row_once(spark, sales, shaky, tmp_path):
    parquet_path = str(tmp_path / "parquet")
    csv_path = str(tmp_path / "csv")
    assert append_parquet(shaky, parquet_path) == ROWS
    append_csv(shaky, csv_path)
    assert (
        to_multiset(spark.read.parquet(parquet_path))
        == to_multiset(lakeload.read_csv(spark, csv_path))
        == to_multiset(sales)
    )


def test_delivery_excludes_files_from_failed_tasks(spark, sales, shaky, tmp_path):
    path = str(tmp_path / "delivery")
    export_delivery(shaky, path, max_bytes=500)
    assert to_multiset(read_delivery(spark, path)) == to_multiset(sales)


def test_partition_overwrite_writes_each_row_once(spark, sales, shaky, tmp_path):
    path = str(tmp_path / "out")
    assert replace_partitions(shaky, path, "product") == ["Lamp"]
    assert to_multiset(
        spark.read.parquet(path).select(*TRANSACTION_FIELDS)
    ) == to_multiset(sales)


def test_materialize_does_not_double_count_metrics(sales, shaky):
    materialized = materialize(shaky, customers=F.count("customer_id"))
    assert (materialized.count, materialized.measures) == (
        ROWS,
        {"customers": ROWS * 4 // 5},
    )
    assert to_multiset(materialized.rows) == to_multiset(sales)


def test_salted_join_matches_each_row_once(sales, shaky, as_if_large):
    counts_df = sales.groupBy("customer_id").count()
    joined_df = join_lookup(shaky, materialize(counts_df), ["customer_id"])
    assert to_multiset(joined_df) == to_multiset(sales.join(counts_df, "customer_id"))
