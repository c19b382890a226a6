"""Streaming jobs that process all available input and then return their output table."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakeload.queries.context import RUN_DATE, Sandbox
from lakeload.sources.datasets import stream_dataset
from lakeload.streaming import ingest, totals, upserts


def stream_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the validation metrics incrementally, without rereading earlier files."""
    sandbox_path = Sandbox(spark, "stream_summary").path
    raw = stream_dataset(spark, data_dir, "raw_transactions")
    return totals.track_validation_summary(
        raw, sandbox_path("figures"), sandbox_path("checkpoint")
    )


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total records and amounts by transaction date, storing rows over a week late separately."""
    sandbox_path = Sandbox(spark, "stream_totals").path
    raw = stream_dataset(spark, data_dir, "raw_transactions")
    return totals.track_daily_totals(
        raw, sandbox_path("totals"), sandbox_path("late"), sandbox_path("checkpoint")
    )


def stream_drop_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the cleaning drop rate over sliding 24-hour windows, alerting when it exceeds 10%."""
    sandbox_path = Sandbox(spark, "stream_drop_rates").path
    raw = stream_dataset(spark, data_dir, "raw_transactions")
    return totals.track_drop_rates(
        raw, sandbox_path("windows"), sandbox_path("checkpoint")
    )


def stream_drop_repeats(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Deduplicate the stream of complete transactions."""
    sandbox_path = Sandbox(spark, "stream_distinct").path
    raw = stream_dataset(spark, data_dir, "raw_transactions")
    return ingest.append_distinct_rows(
        raw, sandbox_path("output"), sandbox_path("checkpoint"), run_date
    )


def stream_latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest version of each transaction, even when versions arrive out of order."""
    sandbox_path = Sandbox(spark, "stream_latest").path
    raw = stream_dataset(spark, data_dir, "raw_transactions")
    return upserts.track_latest_transactions(
        raw, sandbox_path("output"), sandbox_path("checkpoint")
    )


def stream_replaced_objects(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Replace a file's rows when an upload overwrites it; return a load summary per object key."""
    sandbox_path = Sandbox(spark, "stream_objects").path
    uploads = stream_dataset(spark, data_dir, "csv_uploads")
    files = upserts.track_current_files(
        uploads,
        sandbox_path("output"),
        sandbox_path("files"),
        sandbox_path("checkpoint"),
        run_date,
    )
    return files.drop("put_at")
