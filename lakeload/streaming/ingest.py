"""Incremental ingestion of new rows into the processed table."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.functions.dates import UNKNOWN_LABEL, date_or_unknown
from lakeload.functions.fields import TRANSACTION_FIELDS
from lakeload.operators.cleaning import (
    clean,
    filter_complete_transactions,
    stamp_processed_date,
)
from lakeload.plans.monthly import MONTH_COLUMN, with_month
from lakeload.sources import storage
from lakeload.sources.csv_files import reader_options
from lakeload.sources.file_streams import read_file_stream
from lakeload.sources.parquet_files import (
    append_parquet,
    read_parquet_or_empty,
    repartition_for_write,
)
from lakeload.streaming.runner import (
    process_available,
    start_parquet_append,
    start_batches,
)

_MAX_BROADCAST_HASHES = 2_000_000


def ingest_new_files(
    spark: SparkSession,
    source: str,
    destination: str,
    checkpoint: str,
    schema: StructType | str,
    as_of: dt.date | None = None,
    **options: str,
) -> DataFrame:
    """Clean and append unprocessed CSV files, and return the full output table.

    Rows get the processed date of the run that loaded them. Files are tracked by name, so a file
    overwritten in place is not reprocessed; use :mod:`lakeload.streaming.upserts` for that case.
    """
    storage.require_disjoint_paths(spark, source, destination)
    cleaned_df = clean(
        read_file_stream(spark, source, "csv", schema, **reader_options(**options)),
        as_of,
    )
    process_available(start_parquet_append(cleaned_df, destination, checkpoint))
    return read_parquet_or_empty(spark, destination, cleaned_df.schema)


def append_distinct_rows(
    stream: DataFrame, destination: str, checkpoint: str, as_of: dt.date | None = None
) -> DataFrame:
    """Deduplicate and append complete transactions, and return the full output table.

    Duplicates can arrive arbitrarily far apart, so a state store would hold a second copy of the
    table. Each batch is anti-joined against the output instead. The output is partitioned by
    month, which duplicates share, and sorted by date, so a batch scans little more than the dates
    it contains. Of those rows, only the ones whose hash matches a batch row are shuffled.
    """
    complete_df = filter_complete_transactions(stream).select(*TRANSACTION_FIELDS)
    schema = with_month(stamp_processed_date(complete_df, as_of)).schema

    def append_batch(batch_df: DataFrame, _: int) -> None:
        spark = batch_df.sparkSession
        deduped_df = batch_df.distinct()
        if storage.exists(spark, destination):
            candidates_df = _find_duplicate_candidates(
                spark.read.schema(schema).parquet(destination), batch_df
            )
            deduped_df = deduped_df.join(
                candidates_df, list(TRANSACTION_FIELDS), "left_anti"
            )
        new_df = repartition_for_write(
            with_month(stamp_processed_date(deduped_df, as_of)), [MONTH_COLUMN]
        )
        append_parquet(
            new_df.sortWithinPartitions(MONTH_COLUMN, "date"),
            destination,
            [MONTH_COLUMN],
        )

    process_available(start_batches(complete_df, checkpoint, append_batch))
    return read_parquet_or_empty(stream.sparkSession, destination, schema).drop(
        MONTH_COLUMN
    )


def _find_duplicate_candidates(
    existing_df: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Prefilter ``existing_df`` by date and row hash to the rows that may be in ``batch_df``."""
    # Safe to collect: the result is bounded by the number of calendar dates.
    days = [
        day for (day,) in batch_df.select(date_or_unknown("date")).distinct().collect()
    ]
    months = {day if day == UNKNOWN_LABEL else day[:7] for day in days}
    date_filter = (F.col(MONTH_COLUMN) == UNKNOWN_LABEL) | F.col("date").isin(days)
    existing_df = existing_df.filter(F.col(MONTH_COLUMN).isin(months) & date_filter)
    if batch_df.count() > _MAX_BROADCAST_HASHES:
        return existing_df
    hashes_df = F.broadcast(
        batch_df.select(F.xxhash64(*TRANSACTION_FIELDS).alias("hash"))
    )
    return existing_df.withColumn("hash", F.xxhash64(*TRANSACTION_FIELDS)).join(
        hashes_df, "hash", "left_semi"
    )
