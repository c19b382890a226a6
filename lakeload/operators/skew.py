"""Skew-tolerant joins, repartitioning and row replication for data with hot keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.fields import quoted, row_hash
from lakeload.workspace import Stored

BROADCAST_BYTES = 64 * 1024**2
# The minimum support that Spark's freqItems accepts.
_MIN_HOT_KEY_SHARE = 1e-4
COPIES_PER_TASK = 1_000_000
# A task can sort or aggregate this many transactions in a few hundred MB of memory.
ROWS_PER_TASK = 1_000_000
_KEY_BUCKETS = 4096


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def can_broadcast(lookup: Stored) -> bool:
    """Return whether the lookup's measured size is within the broadcast threshold."""
    return lookup.memory_bytes <= BROADCAST_BYTES


def join_lookup(
    rows: DataFrame, lookup: Stored, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with at most one row per join key, handling key skew.

    A small lookup is broadcast. Otherwise both sides are shuffled: rows with hot keys are salted
    across all partitions, and the matching lookup rows are replicated for each salt value. ``how``
    must be inner, left, left_semi or left_anti.
    """
    if can_broadcast(lookup):
        return rows.join(F.broadcast(lookup.rows), list(on), how)

    # A key is hot if it would fill half a partition. freqItems finds all such keys in one pass
    # without a shuffle and returns at most 1 / min_support hashes.
    key_hash = F.xxhash64(*on)
    num_salts = get_shuffle_partitions(rows)
    min_support = max(_MIN_HOT_KEY_SHARE, 0.5 / num_salts)
    hot_keys = (
        rows.select(key_hash.alias("key"))
        .freqItems(["key"], min_support)
        .collect()[0][0]
    )
    is_hot = key_hash.isin(hot_keys)
    # The partition ID spreads even identical rows and, unlike a random salt, is stable on retry.
    salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    all_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    salted_df = lookup.rows.withColumn("_salt", F.explode(all_salts)).hint("merge")
    return (
        rows.withColumn("_salt", salt)
        .join(salted_df, [*on, "_salt"], how)
        .drop("_salt")
    )


def repartition_by_row_count(
    df: DataFrame, count: int, key: Sequence[str], by_range: bool = False
) -> DataFrame:
    """Repartition ``count`` rows by ``key`` into partitions of about ``ROWS_PER_TASK`` rows.

    If the rows fit in one wave of tasks, use the session's partition count, which AQE may coalesce.
    """
    tasks_per_wave = min(
        get_shuffle_partitions(df), df.sparkSession.sparkContext.defaultParallelism
    )
    num_waves = math.ceil(count / ROWS_PER_TASK / tasks_per_wave)
    columns = map(quoted, key)
    repartition = df.repartitionByRange if by_range else df.repartition
    return (
        repartition(num_waves * tasks_per_wave, *columns)
        if num_waves > 1
        else repartition(*columns)
    )


def split_hot_keys(
    df: DataFrame, key: Sequence[str], by_range: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with non-hot keys and rows with hot keys.

    Non-hot rows go through :func:`repartition_by_row_count`; hot rows are not shuffled.

    One pass counts the rows in a fixed number of hash buckets. A key is hot if its bucket exceeds
    twice the mean size by more than ``ROWS_PER_TASK``, so all rows of a key end up on one side.
    """
    bucket = F.pmod(row_hash(key), F.lit(_KEY_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = ROWS_PER_TASK + 2 * sum(bucket_sizes.values()) / _KEY_BUCKETS
    is_hot = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )
    non_hot_count = sum(size for size in bucket_sizes.values() if size <= threshold)
    return repartition_by_row_count(
        df.filter(~is_hot), non_hot_count, key, by_range
    ), df.filter(is_hot)


def replicate_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row by the positive count in ``count_column``, then drop that column.

    Counts above ``COPIES_PER_TASK`` are first split into chunks and distributed across the cluster.
    """
    count = F.col(count_column)
    chunk_offsets = F.sequence(
        F.lit(0).cast("bigint"), count - 1, F.lit(COPIES_PER_TASK)
    )
    chunks_df = (
        df.filter(count > COPIES_PER_TASK)
        .withColumn("_start", F.explode(chunk_offsets))
        .repartition(get_shuffle_partitions(df), *df.columns, "_start")
        .withColumn(
            count_column, F.least(count - F.col("_start"), F.lit(COPIES_PER_TASK))
        )
        .drop("_start")
    )
    return (
        df.filter(count <= COPIES_PER_TASK)
        .unionByName(chunks_df)
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), count.cast("int"))))
        .drop("_copy", count_column)
    )
