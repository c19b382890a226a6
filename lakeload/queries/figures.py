"""Jobs that break down the validation metrics or approximate them cheaply."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakeload.operators import sketches, summaries, validation, volume
from lakeload.queries.context import RUN_DATE, Sandbox
from lakeload.sources.datasets import read_dataset
from lakeload.sources.parquet_files import write_parquet

FORECAST_DAYS = 28


def exact_amount_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, refunds and their net total, exact to the cent regardless of row order."""
    return validation.compute_exact_totals(
        read_dataset(spark, data_dir, "raw_transactions")
    )


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the validation metrics by month and product, with subtotals and a grand total."""
    return summaries.rollup_by_month_and_product(
        read_dataset(spark, data_dir, "raw_transactions")
    )


def summary_after_each_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative validation metrics per landing day, without running the daily loads."""
    return summaries.compute_cumulative_daily_totals(
        read_dataset(spark, data_dir, "raw_transactions")
    )


def rolling_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct customer counts per day and over trailing 7- and 30-day windows."""
    return summaries.count_rolling_customers(
        read_dataset(spark, data_dir, "raw_transactions")
    )


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate processed rows by customer: records, products, amount, first and last purchase."""
    return summaries.aggregate_customer_totals(
        read_dataset(spark, data_dir, "stored_transactions")
    )


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by total amount for each month."""
    return summaries.rank_top_products(
        read_dataset(spark, data_dir, "raw_transactions")
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival lag of each month's rows to show when its metrics become reliable."""
    return volume.compute_arrival_lags(
        read_dataset(spark, data_dir, "raw_transactions")
    )


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per day, flagging large deviations from the baseline for that weekday."""
    return volume.detect_volume_anomalies(
        read_dataset(spark, data_dir, "raw_transactions")
    )


def forecast_daily_rows(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Backtest a daily row count forecast on the four weeks before ``run_date``."""
    train_end_date = run_date - dt.timedelta(FORECAST_DAYS + 1)
    raw = read_dataset(spark, data_dir, "raw_transactions")
    return volume.forecast_volume(raw, train_end_date, FORECAST_DAYS)


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and estimate daily, monthly and overall distinct customers from them."""
    daily_sketches = sketches.build_daily_customer_sketches(
        read_dataset(spark, data_dir, "raw_transactions")
    )
    path = Sandbox(spark, "customer_sketches").path("daily")
    write_parquet(daily_sketches, path)
    return sketches.estimate_customers_by_period(
        spark.read.schema(daily_sketches.schema).parquet(path)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's p50, p90 and p99 amounts, for use as thresholds in later loads."""
    return sketches.estimate_amount_quantiles(
        read_dataset(spark, data_dir, "raw_transactions")
    )


def frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer IDs that appear in at least 0.5% of rows, such as walk-in accounts."""
    return sketches.find_frequent_customers(
        read_dataset(spark, data_dir, "raw_transactions")
    )
