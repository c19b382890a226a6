"""Jobs that load the raw transactions into a processed table."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.fields import TRANSACTION_FIELDS
from lakeload.operators.cleaning import summarize_drops_by_null_pattern
from lakeload.operators.summaries import aggregate_totals
from lakeload.plans.audit import read_audit
from lakeload.plans.daily import run_pipeline_for_record
from lakeload.plans.maintenance import merge_into_table
from lakeload.plans.monthly import MONTH_COLUMN, load_by_month
from lakeload.plans.quarantine import load_typed, quarantine_incomplete_rows
from lakeload.plans.transform import uploads_to_parquet
from lakeload.queries.context import RUN_DATE, Sandbox
from lakeload.sources.catalog import read_table
from lakeload.sources.datasets import read_dataset


def daily_load(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Run the full daily load on the raw transactions and return its audit record.

    Non-numeric amounts are counted but do not fail the run.
    """
    config = Sandbox(spark, "daily_load").load_config(run_date, strict=False)
    transactions = read_dataset(spark, data_dir, "raw_transactions").select(
        *TRANSACTION_FIELDS
    )
    run_pipeline_for_record(spark, config, transactions)
    return read_audit(spark, config.audit_path).select(
        "run_id",
        "run_date",
        "status",
        "rows_read",
        "total_records",
        "unique_customers",
        "total_amount",
        "bad_amounts",
    )


def strict_load_outcomes(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Run a strict daily load on the raw and extended feeds, and return both audit records.

    A single non-numeric amount fails its feed but does not stop the other feed from loading.
    """
    audit_path = Sandbox(spark, "strict_load").path("audit")
    for feed in ("raw", "extended"):
        sandbox = Sandbox(spark, f"{feed}_feed")
        config = sandbox.load_config(
            run_date, pipeline=feed, audit_path=audit_path, strict=True
        )
        transactions = read_dataset(spark, data_dir, f"{feed}_transactions").select(
            *TRANSACTION_FIELDS
        )
        run_pipeline_for_record(spark, config, transactions)
    return read_audit(spark, audit_path).select(
        F.col("pipeline").alias("feed"),
        "run_date",
        "status",
        "rows_read",
        "rows_kept",
        "unique_customers",
        "total_amount",
        "error",
    )


def load_landed_uploads(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Load the latest upload of each file directly under ``input/``, and return the output."""
    uploads = read_dataset(spark, data_dir, "csv_uploads")
    destination = Sandbox(spark, "load_uploads").path("output")
    return uploads_to_parquet(uploads, "input", destination, run_date).output(spark)


def typed_load(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Load transactions into a typed table, quarantine rejected rows, and return the table."""
    sandbox = Sandbox(spark, "typed_load")
    table = sandbox.table()
    raw = read_dataset(spark, data_dir, "raw_transactions")
    load_typed(raw, table, sandbox.path("output"), sandbox.path("quarantine"), run_date)
    return read_table(spark, table)


def partitioned_load(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Load transactions into a table partitioned by month, and return the monthly totals."""
    sandbox = Sandbox(spark, "partitioned_load")
    table = sandbox.table()
    raw = read_dataset(spark, data_dir, "raw_transactions")
    load_by_month(raw, table, sandbox.path("output"), run_date)
    return aggregate_totals(read_table(spark, table), MONTH_COLUMN)


def quarantine_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows dropped by cleaning, and summarize them by null pattern."""
    raw = read_dataset(spark, data_dir, "raw_transactions")
    quarantine_path = Sandbox(spark, "dropped_rows").path("quarantine")
    return summarize_drops_by_null_pattern(
        quarantine_incomplete_rows(raw, quarantine_path)
    )


def upsert_transactions(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Upsert raw rows into the processed table by ID, and return each row with its ``action``."""
    sandbox = Sandbox(spark, "upsert")
    return merge_into_table(
        read_dataset(spark, data_dir, "raw_transactions"),
        sandbox.processed_table(data_dir),
        sandbox.path("output"),
        sandbox.path("without_id"),
        run_date,
    )
