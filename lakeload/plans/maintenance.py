"""Maintenance of a processed table: full refresh, incremental append, merge and compaction."""

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.fields import TRANSACTION_FIELDS, PROCESSED_DATE_COLUMN
from lakeload.operators.cleaning import stamp_processed_date
from lakeload.operators.reconciliation import (
    merge_versions,
    except_all,
    find_unloaded_rows,
)
from lakeload.plans.transform import LoadReport, clean_to_parquet
from lakeload.settings import session_settings
from lakeload.sources.catalog import read_table, register_table, require_table_metadata
from lakeload.sources.listing import list_files
from lakeload.sources.parquet_files import (
    append_parquet,
    read_parquet_or_empty,
    repartition_for_write,
    write_parquet,
)
from lakeload.sources.staging import staged_folder
from lakeload.sources.tables import get_standby_folder
from lakeload.sources.task_files import transfer_files
from lakeload.workspace import temporary_steps

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024**2


def full_refresh(
    df: DataFrame, table: str, destination: str, as_of: dt.date | None = None
) -> LoadReport:
    """Overwrite ``table`` with the complete rows of ``df``, setting a new ``processed_date``.

    Readers see the previous data until the write succeeds.
    """
    spark = df.sparkSession
    report = clean_to_parquet(
        df, get_standby_folder(spark, table, destination), as_of, staged=False
    )
    register_table(spark, table, report.destination, report.schema)
    return report


def append_missing_rows(
    raw: DataFrame, table: str, as_of: dt.date | None = None
) -> int:
    """Append the complete raw rows that are missing from ``table`` and return their count.

    The operation is idempotent and does not rewrite existing files.
    """
    spark = raw.sparkSession
    location = _require_unpartitioned_location(spark, table)
    missing_df = stamp_processed_date(
        find_unloaded_rows(raw, read_table(spark, table)), as_of
    )
    appended_count = _append_if_nonempty(missing_df, location)
    spark.catalog.refreshTable(table)
    log.info("appended %d rows to %s", appended_count, table)
    return appended_count


def merge_into_table(
    raw: DataFrame,
    table: str,
    destination: str,
    quarantine_path: str,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Upsert ``raw`` into ``table``, keeping only the latest version of each transaction id.

    Existing rows with a null id are first appended to ``quarantine_path``. A failed merge leaves
    the table unchanged. Returns the merged rows with the ``action`` taken for each. That column is
    stored in the files but is not part of the table schema.
    """
    spark = raw.sparkSession
    _require_unpartitioned_location(spark, table)
    existing_df = read_table(spark, table).select(
        *TRANSACTION_FIELDS, PROCESSED_DATE_COLUMN
    )
    # Skip rows already quarantined by a failed merge, so that a retry does not duplicate them.
    quarantined_df = read_parquet_or_empty(spark, quarantine_path, existing_df.schema)
    _append_if_nonempty(
        except_all(
            existing_df.filter(F.col("transaction_id").isNull()), quarantined_df
        ),
        quarantine_path,
    )

    merged_df = merge_versions(raw, existing_df, as_of)
    folder = get_standby_folder(spark, table, destination)
    write_parquet(merged_df, folder, staged=False)
    register_table(spark, table, folder, existing_df.schema)
    return spark.read.schema(merged_df.schema).parquet(folder)


def compact_table(
    spark: SparkSession,
    table: str,
    destination: str,
    target_bytes: int = TARGET_FILE_BYTES,
    split_large: bool = False,
) -> int:
    """Compact small files to about ``target_bytes`` each and return the table's row count.

    Each file is evaluated individually: it is compacted if below half the target size and, with
    ``split_large``, split if above twice the target size. Only those files are decoded, with no
    shuffle unless the table is partitioned; the rest are copied unchanged. The table switches to
    the new files only once they are fully written. This is a no-op unless a partition has at least
    two small files or a file to split.
    """
    metadata = require_table_metadata(spark, table)
    if metadata.format != "parquet":
        raise ValueError(f"{table} is not a Parquet table")
    partition_by = metadata.partition_by
    name = F.col("name")
    size = F.col("size_bytes")

    def needs_split(size: Column) -> Column:
        return F.lit(split_large) & (size > 2 * target_bytes)

    def needs_rewrite(size: Column) -> Column:
        return (size < target_bytes // 2) | needs_split(size)

    compaction_conf = {
        "spark.sql.files.maxPartitionBytes": target_bytes,
        "spark.sql.files.openCostInBytes": 1,
        "spark.sql.files.minPartitionNum": 1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": target_bytes,
    }
    spark.catalog.refreshTable(table)
    with temporary_steps():
        options = {
            key.lower(): value.lower() for key, value in metadata.options.items()
        }
        files_df = list_files(
            spark, metadata.location, options.get("recursivefilelookup") == "true"
        )
        partition = (
            F.regexp_replace(name, r"[^/]*\z", "") if partition_by else F.lit("")
        )
        needs_compaction = (F.count_if(needs_rewrite(size)) > 1) | F.bool_or(
            needs_split(size)
        )
        if (
            not files_df.groupBy(partition)
            .agg(needs_compaction.alias("due"))
            .filter("due")
            .isEmpty()
        ):
            table_df = read_table(spark, table)
            folder = get_standby_folder(spark, table, destination)
            rewrite_df = table_df.filter(needs_rewrite(F.col("_metadata.file_size")))
            rewrite_df = (
                repartition_for_write(rewrite_df, partition_by, writers=1)
                if partition_by
                else rewrite_df
            )
            target_name = name if partition_by else F.translate(name, "/", "-")
            files_to_copy = files_df.filter(~needs_rewrite(size)).select(
                name, target_name.alias("target")
            )
            with staged_folder(spark, folder) as staging_path:
                with session_settings(spark, compaction_conf):
                    write_parquet(rewrite_df, staging_path, partition_by)
                transfer_files(
                    files_to_copy, metadata.location, staging_path, copy=True
                )
            register_table(
                spark, table, folder, table_df.schema, partition_by=partition_by
            )
    return read_table(spark, table).count()


def _append_if_nonempty(df: DataFrame, path: str) -> int:
    """Append ``df`` unless it is empty, because Spark writes a file even for zero rows."""
    return 0 if df.isEmpty() else append_parquet(df, path)


def _require_unpartitioned_location(spark: SparkSession, table: str) -> str:
    metadata = require_table_metadata(spark, table)
    if metadata.format != "parquet" or metadata.partition_by:
        raise ValueError(f"{table} is not an unpartitioned Parquet table")
    return metadata.location
