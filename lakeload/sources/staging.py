"""Staged overwrites that replace a directory only once its new content is complete.

Data is written to a hidden staging directory next to the destination, so a failed write leaves the
destination intact. A successful write is renamed to ``.<name>.ready``, which is the commit point.
The destination is then cleared and replaced by the ready directory, by the next process if this one
is interrupted. Renames are instant on HDFS and POSIX storage, but copy data on most object stores.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from lakeload.sources import storage
from lakeload.sources.storage import ManagedFolder

_NO_SUCCESS_MARKER_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


@contextmanager
def draft_beside(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a unique, hidden staging path on the file system of ``folder`` and delete it on exit."""
    parent, _, name = storage.qualify_path(spark, folder).rpartition("/")
    staging_dir = ManagedFolder(spark, parent, f".{name[:100]}.draft")
    try:
        yield f"{staging_dir.path}/content"
    finally:
        staging_dir.remove()


@contextmanager
def staged_folder(spark: SparkSession, destination: str) -> Iterator[str]:
    """Yield a staging path whose content replaces ``destination`` if the block succeeds."""
    finish_commit(spark, destination)
    with draft_beside(spark, destination) as staging_path:
        yield staging_path
        destination_exists = storage.exists(spark, destination)
        storage.rename(
            spark,
            staging_path,
            _get_ready_path(spark, destination) if destination_exists else destination,
        )
    finish_commit(spark, destination)


def finish_commit(spark: SparkSession, destination: str) -> bool:
    """Complete a pending commit, such as one left by a killed process; return whether one existed.

    Overwrites and appends call this first so that they never build on stale data.
    """
    ready_path = _get_ready_path(spark, destination)
    if not storage.exists(spark, ready_path):
        return False
    # Let Spark perform the requested overwrite. An empty partitioned write creates no files.
    empty_df = spark.range(0, 0, 1, 1).selectExpr("id", "id AS part")
    empty_df.write.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(
        destination, "overwrite", "part"
    )
    storage.rename(spark, ready_path, destination)
    spark.catalog.refreshByPath(destination)
    return True


def _get_ready_path(spark: SparkSession, destination: str) -> str:
    parent, _, name = storage.qualify_path(spark, destination).rpartition("/")
    return f"{parent}/.{name}.ready"
