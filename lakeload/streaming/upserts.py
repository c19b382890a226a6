"""Streaming upserts that keep the latest version of each key, regardless of arrival order.

The tables are merge-on-read change logs (see :mod:`lakeload.streaming.change_log`): a batch never
reads or rewrites existing data, whichever keys it updates. Use this module's readers to query them.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions import csv_text
from lakeload.functions.fields import TRANSACTION_FIELDS, PROCESSED_DATE_COLUMN
from lakeload.operators.cleaning import (
    filter_complete_transactions,
    stamp_processed_date,
)
from lakeload.operators.reconciliation import NON_KEY_FIELDS, raw_version_struct
from lakeload.operators.skew import join_lookup
from lakeload.sources.uploads import (
    get_latest_uploads,
    split_into_chunks,
    parse_rows_by_position,
)
from lakeload.streaming.change_log import ChangeLog
from lakeload.streaming.runner import (
    process_available,
    require_matching_checkpoint,
    start_batches,
)
from lakeload.workspace import materialize

_TRANSACTION_SCHEMA = ", ".join(f"{name} string" for name in TRANSACTION_FIELDS)
LATEST_SCHEMA = (
    f"{_TRANSACTION_SCHEMA}, file_id bigint, landed_at timestamp_ntz, rows_seen bigint"
)
ROWS_SCHEMA = (
    f"object_key string, {_TRANSACTION_SCHEMA}, {PROCESSED_DATE_COLUMN} date, batch int"
)
FILES_SCHEMA = (
    "object_key string, upload_id bigint, put_at timestamp_ntz, rows_read bigint, "
    "rows_kept bigint, batch int"
)


def track_latest_transactions(
    stream: DataFrame, destination: str, checkpoint: str
) -> DataFrame:
    """Upsert the latest complete version of each transaction, and return the resulting table.

    ``rows_seen`` counts all complete rows for the transaction ID. Writes are keyed by batch ID, so
    a batch replayed after a restart is not double-counted.
    """
    spark = stream.sparkSession
    change_log = ChangeLog(spark, destination, LATEST_SCHEMA)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        change_log.write_batch(
            _get_latest_versions(batch_df.withColumn("rows_seen", F.lit(1))), batch_id
        )

    require_matching_checkpoint(spark, checkpoint, destination)
    complete_df = filter_complete_transactions(stream).select(
        *TRANSACTION_FIELDS, "file_id", "landed_at"
    )
    process_available(start_batches(complete_df, checkpoint, upsert_batch))
    change_log.compact_if_due(lambda: read_latest_transactions(spark, destination))
    return read_latest_transactions(spark, destination)


def read_latest_transactions(spark: SparkSession, destination: str) -> DataFrame:
    """Read the table maintained by :func:`track_latest_transactions`."""
    return _get_latest_versions(ChangeLog(spark, destination, LATEST_SCHEMA).rows())


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    merged_df = versions_df.groupBy("transaction_id").agg(
        F.max(raw_version_struct()).alias("latest"),
        F.sum("rows_seen").alias("rows_seen"),
    )
    latest_cols = [
        F.col("latest")[name].alias(name)
        for name in (*NON_KEY_FIELDS, "file_id", "landed_at")
    ]
    return merged_df.select("transaction_id", *latest_cols, "rows_seen")


def track_current_files(
    uploads_df: DataFrame,
    rows_path: str,
    files_path: str,
    checkpoint: str,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Upsert the cleaned rows of each object key's latest upload, and return the file manifest.

    Rows are written to ``rows_path`` with their object key and processed date. The manifest in
    ``files_path`` lists each key's current upload with its counts of rows read and kept. It is
    written after the rows and determines which of them are visible, so a file's rows are replaced
    atomically. Compaction then reclaims the space used by superseded rows.
    """
    spark = uploads_df.sparkSession
    row_log = ChangeLog(spark, rows_path, ROWS_SCHEMA)
    file_log = ChangeLog(spark, files_path, FILES_SCHEMA)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        files = materialize(get_latest_uploads(batch_df))
        rows_df = filter_complete_transactions(
            parse_rows_by_position(split_into_chunks(files.rows), keep=["object_key"])
        )
        rows_df = stamp_processed_date(rows_df, as_of).withColumn(
            "batch", F.lit(batch_id)
        )
        file_log.write_batch(
            _listed(files.rows, row_log.write_batch(rows_df, batch_id), batch_id),
            batch_id,
        )
        files.release()

    require_matching_checkpoint(spark, checkpoint, files_path)
    process_available(start_batches(uploads_df, checkpoint, upsert_batch))
    row_log.compact_if_due(lambda: _load_current_rows(spark, rows_path, files_path))
    file_log.compact_if_due(lambda: _load_current_files(spark, files_path))
    return _load_current_files(spark, files_path).drop("batch")


def read_current_rows(
    spark: SparkSession, rows_path: str, files_path: str
) -> DataFrame:
    """Read the rows table maintained by :func:`track_current_files`."""
    return _load_current_rows(spark, rows_path, files_path).drop("batch")


def _load_current_rows(
    spark: SparkSession, rows_path: str, files_path: str
) -> DataFrame:
    rows_df = ChangeLog(spark, rows_path, ROWS_SCHEMA).rows()
    current_files = materialize(
        _load_current_files(spark, files_path).select("object_key", "batch")
    )
    return join_lookup(
        rows_df, current_files, current_files.rows.columns, "left_semi"
    ).select(rows_df.columns)


def _load_current_files(spark: SparkSession, files_path: str) -> DataFrame:
    files_df = ChangeLog(spark, files_path, FILES_SCHEMA).rows()
    latest_upload = F.max(
        F.struct("put_at", "upload_id", "batch", "rows_read", "rows_kept")
    ).alias("file")
    current_df = (
        files_df.groupBy("object_key").agg(latest_upload).select("object_key", "file.*")
    )
    return current_df.select(files_df.columns)


def _listed(files_df: DataFrame, valid_df: DataFrame, batch_id: int) -> DataFrame:
    valid_counts_df = valid_df.groupBy("object_key").agg(
        F.count("*").alias("rows_kept")
    )
    rows_read = csv_text.count_data_lines(F.col("body")).alias("rows_read")
    return (
        files_df.select("object_key", "upload_id", "put_at", rows_read)
        .join(valid_counts_df, "object_key", "left")
        .fillna(0, "rows_kept")
        .withColumn("batch", F.lit(batch_id))
    )
