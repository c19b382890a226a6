"""Read and write folders of Parquet files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.sources import storage
from lakeload.sources.staging import finish_commit, staged_folder
from lakeload.workspace import create_literal_df

WRITERS_PER_PARTITION = 4

# Overwrite the whole folder and write a _SUCCESS marker, regardless of cluster defaults.
_STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def repartition_for_write(
    df: DataFrame, partition_by: Sequence[str], writers: int = WRITERS_PER_PARTITION
) -> DataFrame:
    """Repartition by the partition columns so that tasks do not each write to every folder.

    Each partition is salted across ``writers`` buckets, and Spark splits oversized buckets further,
    so a skewed partition (such as a month with a third of all rows) is still written in parallel.
    """
    salted_df = df.withColumn("_writer", F.spark_partition_id() % writers)
    return salted_df.hint("rebalance", *partition_by, "_writer").drop("_writer")


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), staged: bool = True
) -> int:
    """Overwrite the folder with ``df`` and return the number of rows written.

    Existing data stays readable until the write completes, so a failed write changes nothing.
    Set ``staged=False`` for a folder with no readers; it is then cleared before writing. When
    writing many partitions, here or with the functions below, call :func:`repartition_for_write`
    first.
    """
    spark = df.sparkSession
    storage.require_not_read_by(df, path)
    finish_commit(spark, path)
    if not (staged and storage.exists(spark, path)):
        return _write_parquet(
            df, path, partition_by, "overwrite", _STATIC_OVERWRITE_OPTIONS
        )
    with staged_folder(spark, path) as staging_dir:
        return _write_parquet(
            df, staging_dir, partition_by, "errorifexists", _STATIC_OVERWRITE_OPTIONS
        )


def append_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Append ``df`` to the folder as new files and return the number of rows written."""
    finish_commit(df.sparkSession, path)
    return _write_parquet(
        df, path, partition_by, "append", storage.isolated_write_options()
    )


def replace_partitions(df: DataFrame, path: str, partition_by: str) -> list:
    """Overwrite only the partitions present in ``df`` and return their values.

    With dynamic partition overwrite, Spark stages the new files and commits them only after all
    tasks have succeeded, so ``df`` may read from the partitions it replaces.
    """
    observation = Observation()
    writer = df.observe(
        observation, F.collect_set(partition_by).alias("partitions")
    ).write
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", partition_by
    )
    return sorted(observation.get["partitions"])


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet folder, or return an empty DataFrame if it does not exist."""
    if storage.exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return create_literal_df(spark, [], schema)


def _write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str,
    options: dict[str, str],
) -> int:
    # Count rows in the write tasks, whose metrics Spark records only once even if they are retried.
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("rows"))
    observed_df.write.options(**options).parquet(path, mode, list(partition_by))
    return observation.get["rows"]
