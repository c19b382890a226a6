"""Erase inactive customers' ids from the raw and processed zones, so no refresh restores them."""

import datetime as dt
import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.functions.dates import parse_iso_date
from lakeload.functions.fields import quoted
from lakeload.operators.skew import join_lookup
from lakeload.sources import storage
from lakeload.sources.catalog import read_table, require_table_metadata
from lakeload.sources.crawler import partition_columns
from lakeload.sources.csv_files import LOSSLESS, read_csv
from lakeload.sources.parquet_files import append_parquet, read_parquet_or_empty
from lakeload.sources.rewrite import FILE_COLUMN, FileRewriter, with_file_metadata
from lakeload.sources.tables import get_standby_folder
from lakeload.workspace import Stored, create_literal_df, materialize, temporary_steps

ERASED = "ERASED"
_ERASURE_LOG_SCHEMA = "cutoff date, zone string, changed_rows bigint, rewrite string"


def erase_inactive_customers(
    spark: SparkSession,
    raw_path: str,
    table: str,
    destination: str,
    work_path: str,
    cutoff: dt.date,
) -> dict[str, int]:
    """Mask the ids of customers that have no valid date on or after ``cutoff``.

    Ids are matched ignoring ASCII case and surrounding spaces. ``raw_path`` must contain CSV as
    written by :func:`land_csv`, and ``table`` must be located under ``destination``. Only files
    containing an affected id are rewritten, and they keep their names. Rewrites are staged in
    ``work_path``, which must be on the same file system. All rows and all other values are
    preserved. Returns the number of changed rows per zone, which is also appended to the erasure
    log (see :func:`read_erasure_log`).

    Upstream producers may add or replace files concurrently; that data is handled by the next run.
    Each run first completes any work left by an interrupted run and includes it in the counts.
    """
    storage.require_disjoint_paths(spark, work_path, raw_path, destination)
    metadata = require_table_metadata(spark, table)

    def log_erasure(rewrite_id: str, note: dict[str, str], rows: int) -> None:
        if (
            read_erasure_log(spark, work_path)
            .filter(F.col("rewrite") == rewrite_id)
            .isEmpty()
        ):
            entry = (
                dt.date.fromisoformat(note["cutoff"]),
                note["zone"],
                rows,
                rewrite_id,
            )
            append_parquet(
                create_literal_df(spark, [entry], _ERASURE_LOG_SCHEMA),
                f"{work_path}/record",
            )

    rewriters = {
        "raw": FileRewriter(spark, raw_path, f"{work_path}/raw", "csv", log_erasure),
        "processed": FileRewriter(
            spark, metadata.location, f"{work_path}/processed", "parquet", log_erasure
        ),
    }
    changed_counts = {zone: rewriter.finish() for zone, rewriter in rewriters.items()}
    spark.catalog.refreshTable(table)
    zone_dfs = {
        "raw": read_csv(spark, raw_path, **LOSSLESS),
        "processed": read_table(spark, table),
    }
    partition_by = {
        "raw": partition_columns(spark, raw_path),
        "processed": metadata.partition_by,
    }
    try:
        with temporary_steps():
            references = _find_customer_references(zone_dfs, cutoff)
            inactive_customers = _get_inactive_customers(references)
            for zone in zone_dfs:
                zone_df = with_file_metadata(zone_dfs[zone]).drop(*partition_by[zone])
                note = {"cutoff": cutoff.isoformat(), "zone": zone}
                if references.measures[zone]:
                    files_df = _get_affected_files(references, zone)
                    changed_counts[zone] += rewriters[zone].rewrite(
                        zone_df,
                        files_df,
                        lambda df: _mask_customer_ids(df, inactive_customers),
                        note=note,
                        counted=True,
                    )
                elif not changed_counts[zone]:
                    log_erasure(uuid.uuid4().hex, note, 0)
    finally:
        spark.catalog.refreshTable(table)
    _overwrite_standby(spark, table, destination)
    return changed_counts


def read_erasure_log(spark: SparkSession, work_path: str) -> DataFrame:
    """Read ``cutoff``, ``zone`` and ``changed_rows`` per ``rewrite``. No customer ids are logged."""
    return read_parquet_or_empty(spark, f"{work_path}/record", _ERASURE_LOG_SCHEMA)


def _customer() -> Column:
    """Return the normalized customer id: trimmed, ASCII-uppercased, and null if blank."""
    normalized = F.translate(
        F.trim("customer_id"), string.ascii_lowercase, string.ascii_uppercase
    )
    return F.nullif(normalized, F.lit(""))


def _find_customer_references(
    zone_dfs: dict[str, DataFrame], cutoff: dt.date
) -> Stored:
    """Find which files reference which inactive customers, in a single scan of both zones.

    The result has one row per inactive ``_customer`` and ``file_id``, with a column per zone that
    counts the rows to change. The zone totals are available in ``measures``. A file URI is several
    times the size of such a row, so it is stored only once, in a row with ``FILE_COLUMN`` set and
    a null customer.
    """
    customer = F.col("_customer")
    file_id = F.col("file_id")
    raw_df, processed_df = (
        with_file_metadata(df).select(
            F.lit(zone).alias("zone"), FILE_COLUMN, "customer_id", "date"
        )
        for zone, df in zone_dfs.items()
    )
    # Recent rows only serve to mark their customer as active, so they get a null file_id.
    combined_df = raw_df.union(processed_df).withColumns(
        {
            "_customer": _customer(),
            "file_id": F.when(parse_iso_date("date") >= cutoff, None).otherwise(
                F.xxhash64(FILE_COLUMN)
            ),
        }
    )
    is_unmasked = F.col("customer_id") != ERASED
    counts_df = combined_df.groupingSets(
        [[file_id, customer], [file_id, FILE_COLUMN]], file_id, customer, FILE_COLUMN
    ).agg(
        *[
            F.count_if(is_unmasked & (F.col("zone") == zone)).alias(zone)
            for zone in zone_dfs
        ]
    )
    is_active = F.bool_or(file_id.isNull()).over(Window.partitionBy(customer))
    references_df = (
        counts_df.withColumn("is_inactive", customer.isNotNull() & ~is_active)
        .filter(F.col("is_inactive") | F.col(FILE_COLUMN).isNotNull())
        .withColumns(
            {zone: F.when(F.col("is_inactive"), F.col(zone)) for zone in zone_dfs}
        )
        .drop("is_inactive")
    )
    return materialize(references_df, **{zone: F.sum(zone) for zone in zone_dfs})


def _get_inactive_customers(references: Stored) -> Stored:
    """Return the distinct inactive ``_customer`` values."""
    customers_df = references.rows.select("_customer").dropna().distinct()
    return materialize(customers_df).select("_customer", F.lit(True).alias("_inactive"))


def _get_affected_files(references: Stored, zone: str) -> DataFrame:
    """Return the zone's files that still reference inactive customers, with affected row counts."""
    files_df = references.rows.groupBy("file_id").agg(
        F.max(FILE_COLUMN).alias(FILE_COLUMN), F.sum(zone).alias("changed_rows")
    )
    return files_df.filter(F.col("changed_rows") > 0)


def _mask_customer_ids(rows: DataFrame, inactive_customers: Stored) -> DataFrame:
    flagged_df = join_lookup(
        rows.withColumn("_customer", _customer()),
        inactive_customers,
        ["_customer"],
        "left",
    )
    customer_id = F.when(F.col("_inactive"), ERASED).otherwise(F.col("customer_id"))
    return flagged_df.withColumn("customer_id", customer_id).select(
        *map(quoted, rows.columns)
    )


def _overwrite_standby(spark: SparkSession, table: str, destination: str) -> None:
    """Empty the standby folder, which holds the table's previous data, including the erased ids.

    No ``_SUCCESS`` marker is written, so the folder is never mistaken for the latest data.
    """
    empty_df = create_literal_df(spark, [], read_table(spark, table).schema)
    writer = empty_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(get_standby_folder(spark, table, destination), "overwrite")
