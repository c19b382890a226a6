"""Jobs that report data quality issues in the raw transactions."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakeload.operators import prices, profiling, repeats, salvage, spelling
from lakeload.operators.cleaning import filter_complete_transactions
from lakeload.queries.context import LAST_MONTH
from lakeload.sources.datasets import read_dataset


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's missing values, distinct values, lengths and most frequent value."""
    return profiling.profile_columns(read_dataset(spark, data_dir, "raw_transactions"))


def value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of IDs, amounts and dates to help diagnose failed casts."""
    raw = read_dataset(spark, data_dir, "raw_transactions")
    return profiling.profile_value_formats(
        raw, ["transaction_id", "customer_id", "amount", "date"]
    )


def cast_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the cast result of each amount string and whether a strict cast rejects it."""
    return profiling.profile_amount_casts(
        read_dataset(spark, data_dir, "raw_transactions")
    )


def salvage_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse the rows rejected by a typed load using fallback ID, amount and date formats."""
    return salvage.salvage_rows(read_dataset(spark, data_dir, "raw_transactions"))


def conflicting_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that would be loaded more than once, as exact duplicates or conflicting versions."""
    return repeats.find_duplicate_ids(read_dataset(spark, data_dir, "raw_transactions"))


def transaction_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of the transaction ID sequence that are missing from the raw zone."""
    return profiling.find_id_gaps(read_dataset(spark, data_dir, "raw_transactions"))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible stratified sample of 50 kept and 50 dropped rows per landing month."""
    return profiling.stratified_sample(
        read_dataset(spark, data_dir, "raw_transactions")
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products that are double-counted because of inconsistent spelling."""
    complete_rows = filter_complete_transactions(
        read_dataset(spark, data_dir, "raw_transactions")
    )
    return spelling.find_spelling_variants(complete_rows, ["customer_id", "product"])


def merge_product_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each product name to its canonical spelling, following typo matches transitively."""
    complete_rows = filter_complete_transactions(
        read_dataset(spark, data_dir, "raw_transactions")
    )
    return spelling.map_canonical_spellings(complete_rows, "product")


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts over 10x above or below their product's median, such as decimal point errors."""
    return prices.find_amount_outliers(
        read_dataset(spark, data_dir, "raw_transactions")
    )


def amount_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the distribution of amounts."""
    return prices.compute_monthly_drift(
        read_dataset(spark, data_dir, "raw_transactions")
    )


def impute_missing_amounts(
    spark: SparkSession, data_dir: str, train_before: dt.date = LAST_MONTH
) -> DataFrame:
    """Impute unparseable amounts to estimate how much the validation total excludes."""
    return prices.estimate_amounts(
        read_dataset(spark, data_dir, "raw_transactions"), train_before
    )
