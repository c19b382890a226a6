"""Blue-green table replacement that keeps the table readable throughout.

A table's destination holds an active and a standby directory. New data overwrites the standby
directory, and the table is repointed only once that write completes. A failed write leaves the
table intact, running queries finish on the old files, nothing is copied or renamed afterwards,
and the destination never holds more than two versions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.sources import storage
from lakeload.sources.catalog import (
    register_table,
    get_table_metadata,
    require_table_metadata,
)
from lakeload.sources.parquet_files import write_parquet

_BLUE_GREEN_FOLDERS = ("blue", "green")


def completed_at(spark: SparkSession, folder: str) -> int | None:
    """Return the ``_SUCCESS`` marker's mtime, or ``None`` if ``folder`` is missing or incomplete."""
    return storage.get_modification_time(spark, f"{folder}/_SUCCESS")


def get_latest_folder(spark: SparkSession, destination: str) -> str:
    """Return the most recently completed directory, for sessions whose catalog lacks the table.

    Falls back to ``destination`` itself if it has no complete blue or green directory.
    """
    folders = [f"{destination.rstrip('/')}/{name}" for name in _BLUE_GREEN_FOLDERS]
    completion_times = {
        folder: mtime for folder in folders if (mtime := completed_at(spark, folder))
    }
    return max(completion_times, key=completion_times.get, default=destination)


def get_standby_folder(spark: SparkSession, table: str, destination: str) -> str:
    """Return the directory under ``destination`` that can be overwritten without affecting ``table``.

    If the catalog points to neither directory, the most recently completed one is preserved.
    """
    root = storage.qualify_path(spark, destination)
    folders = [f"{root}/{name}" for name in _BLUE_GREEN_FOLDERS]
    metadata = get_table_metadata(spark, table)
    if metadata and metadata.location in folders:
        return next(folder for folder in folders if folder != metadata.location)
    if metadata:
        storage.require_disjoint_paths(spark, metadata.location, destination)
    return min(folders, key=lambda folder: completed_at(spark, folder) or 0)


def replace_table(
    df: DataFrame, table: str, destination: str, partition_by: Sequence[str] = ()
) -> int:
    """Replace the contents of ``table`` with ``df``, which may read from it; return the row count."""
    spark = df.sparkSession
    standby_path = get_standby_folder(spark, table, destination)
    row_count = write_parquet(df, standby_path, partition_by, staged=False)
    register_table(spark, table, standby_path, df.schema, partition_by=partition_by)
    return row_count


def get_data_file_stats(spark: SparkSession, table: str) -> tuple[int, int]:
    """Return the count and total size of the table's data files, without reading their contents."""
    location = require_table_metadata(spark, table).location
    listing_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    file_count, total_bytes = listing_df.agg(F.count("*"), F.sum("length")).collect()[0]
    return file_count, total_bytes or 0
