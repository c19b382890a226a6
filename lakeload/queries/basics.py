"""Jobs that run individual load steps in isolation to preview their effect on the data."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.fields import TRANSACTION_FIELDS, PROCESSED_DATE_COLUMN
from lakeload.operators import cleaning, validation
from lakeload.queries.context import RUN_DATE
from lakeload.sources import crawler
from lakeload.sources.datasets import dataset_path, read_dataset


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that pass cleaning, including their source file and landing time."""
    return cleaning.drop_null_rows(read_dataset(spark, data_dir, "raw_transactions"))


def stamp_processed_date(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Return the extended feed with the sender's ``processed_date`` replaced by the run date."""
    feed = read_dataset(spark, data_dir, "extended_transactions")
    return cleaning.stamp_processed_date(feed, run_date)


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that a load would read and keep."""
    return cleaning.cleaning_counts(
        read_dataset(spark, data_dir, "raw_transactions"), TRANSACTION_FIELDS
    )


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed rows that validation covers: those with a ``processed_date``."""
    return cleaning.filter_not_null(
        read_dataset(spark, data_dir, "stored_transactions"), PROCESSED_DATE_COLUMN
    )


def count_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed table's exact distinct customer count, ignoring ``processed_date``."""
    processed = read_dataset(spark, data_dir, "stored_transactions")
    return validation.count_unique(processed, "customer_id")


def sum_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the processed table's numeric amounts, including rows without a ``processed_date``."""
    return validation.sum_amount(
        read_dataset(spark, data_dir, "stored_transactions"), strict=False
    )


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation metrics, summing amounts as cents so the total is deterministic."""
    processed = read_dataset(spark, data_dir, "stored_transactions")
    return validation.validation_summary(processed, exact=True, strict=False)


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files of the raw and processed datasets with their sizes and row counts."""
    raw_files, processed_files = (
        crawler.file_inventory(spark, dataset_path(data_dir, name), "parquet").select(
            F.lit(name).alias("dataset"), "*"
        )
        for name in ("raw_transactions", "stored_transactions")
    )
    return raw_files.union(processed_files)
