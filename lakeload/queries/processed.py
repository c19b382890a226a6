"""Jobs that query and validate the processed table."""

from pyspark.sql import DataFrame, SparkSession

from lakeload.functions.amounts import AMOUNT_VALUE_SQL
from lakeload.functions.fields import TRANSACTION_FIELDS
from lakeload.operators import reconciliation, validation
from lakeload.operators.cleaning import cleaning_counts
from lakeload.queries.context import Sandbox
from lakeload.sources.catalog import read_table
from lakeload.sources.datasets import read_dataset
from lakeload.sources.results import run_query, store_result

SUMMARY_BY_PROCESSED_DATE_SQL = f"""
    SELECT processed_date,
           count(*) AS total_records,
           count(DISTINCT customer_id) AS unique_customers,
           sum(CAST(value AS DECIMAL(28, 2))) AS total_amount
    FROM (SELECT *, {AMOUNT_VALUE_SQL} AS value FROM output)
    WHERE processed_date IS NOT NULL
    GROUP BY processed_date
"""


def validate_processed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the processed table, validate it via the catalog, and save and return metrics."""
    sandbox = Sandbox(spark, "validate")
    processed = read_table(spark, sandbox.processed_table(data_dir))
    summary = validation.validation_summary(processed, strict=False)
    return store_result(summary, sandbox.path("results")).rows


def count_processed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the processed table, count its rows via the catalog, and save and return that."""
    sandbox = Sandbox(spark, "count_records")
    processed = read_table(spark, sandbox.processed_table(data_dir))
    return store_result(
        validation.count_records(processed), sandbox.path("results")
    ).rows


def preview_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary rows of the processed table to spot-check ``processed_date``."""
    table = Sandbox(spark, "preview").processed_table(data_dir)
    return validation.preview(read_table(spark, table))


def run_stored_query(
    spark: SparkSession, data_dir: str, sql: str = SUMMARY_BY_PROCESSED_DATE_SQL
) -> DataFrame:
    """Run SQL on the processed table, registered as ``output``, and return the saved CSV result.

    The default query computes the validation metrics for each ``processed_date``.
    """
    sandbox = Sandbox(spark, "stored_query")
    sandbox.processed_table(data_dir)
    return run_query(
        spark, sql, sandbox.path("results"), database=sandbox.database()
    ).rows


def check_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the processed table.

    The table must be non-empty, have ``processed_date`` values and numeric amounts, and match the
    raw row count after cleaning.
    """
    counts = cleaning_counts(
        read_dataset(spark, data_dir, "raw_transactions"), TRANSACTION_FIELDS
    )
    processed = read_dataset(spark, data_dir, "stored_transactions")
    return validation.check_load(
        processed, expected_rows=counts.select("rows_kept").scalar()
    )


def reconcile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed table's missing and extra rows, with the reason for each mismatch."""
    return reconciliation.reconcile_load(
        read_dataset(spark, data_dir, "raw_transactions"),
        read_dataset(spark, data_dir, "stored_transactions"),
    )


def daily_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw and processed row counts and amounts per day to find the days to reload."""
    return reconciliation.compute_daily_control_totals(
        read_dataset(spark, data_dir, "raw_transactions"),
        read_dataset(spark, data_dir, "stored_transactions"),
    )
