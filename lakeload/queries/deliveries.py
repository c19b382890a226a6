"""Jobs that assess data quality by raw file and by sender."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakeload.operators import deliveries, repeats
from lakeload.operators.file_scoring import score_files
from lakeload.queries.context import LAST_MONTH
from lakeload.sources.datasets import read_dataset


def raw_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw files with their sizes and row counts, flagging empty or unlisted files."""
    listing = read_dataset(spark, data_dir, "raw_files")
    return deliveries.reconcile_file_listing(
        listing, read_dataset(spark, data_dir, "raw_transactions")
    )


def cleaning_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows read and kept per raw file, and report the fields that caused the drops."""
    return deliveries.summarize_drops_by_file(
        read_dataset(spark, data_dir, "raw_transactions")
    )


def schema_drift_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per raw file, flagging those that would change the catalog schema."""
    return deliveries.infer_types_by_file(
        read_dataset(spark, data_dir, "raw_transactions")
    )


def sender_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sender's dropped rows and the invalid amounts that pass cleaning."""
    listing = read_dataset(spark, data_dir, "raw_files")
    return deliveries.summarize_drops_by_sender(
        listing, read_dataset(spark, data_dir, "raw_transactions")
    )


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw files that were resent under a different name, and pair each with its original."""
    return repeats.find_duplicate_files(
        read_dataset(spark, data_dir, "raw_transactions")
    )


def overlapping_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files that share rows, directly or transitively, and must be reloaded together."""
    return repeats.cluster_overlapping_files(
        read_dataset(spark, data_dir, "raw_transactions")
    )


def score_suspicious_files(
    spark: SparkSession, data_dir: str, new_from: dt.date = LAST_MONTH
) -> DataFrame:
    """Score how anomalous each new file is for its sender, why, and whether to hold it back."""
    listing = read_dataset(spark, data_dir, "raw_files")
    return score_files(
        listing, read_dataset(spark, data_dir, "raw_transactions"), new_from
    )
