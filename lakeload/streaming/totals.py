"""Streaming aggregations over raw transactions.

None uses a watermark: files can arrive weeks late, and their rows must still be counted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.amounts import amount_number, amount_value, sum_money
from lakeload.functions.fields import TRANSACTION_FIELDS, is_complete
from lakeload.operators.cleaning import filter_dated_transactions
from lakeload.sources import storage
from lakeload.sources.parquet_files import (
    read_parquet_or_empty,
    replace_partitions,
    write_parquet,
)
from lakeload.streaming.runner import (
    alongside,
    process_available,
    require_matching_checkpoint,
    start_parquet_append,
    start_batches,
)
from lakeload.workspace import create_literal_df

# State grows with the customer count, so keep it on disk and checkpoint only each batch's changes.
_CUSTOMER_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# State with a few rows per day does not need a partition for every core of the cluster.
_DAILY_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}

SUMMARY_SCHEMA = (
    "rows_read bigint, total_records bigint, unique_customers bigint, total_amount double, "
    "bad_amounts bigint"
)


def track_validation_summary(
    stream: DataFrame, destination: str, checkpoint: str
) -> DataFrame:
    """Write cumulative validation metrics after each batch, and return the latest.

    The state holds a running row count per customer. A customer is new if that count equals their
    row count in the batch, so a batch's cost depends on its own size, not on the full history.
    An aggregation is used because ``dropDuplicates`` would send all of a customer's rows to one task.
    """
    spark = stream.sparkSession
    is_valid = is_complete(stream, TRANSACTION_FIELDS)
    kept_col = F.col("kept")
    amount_col = F.col("number")
    flagged_df = stream.select(
        is_valid.alias("kept"),
        F.when(is_valid, F.col("customer_id")).alias("customer"),
        F.when(is_valid, amount_number("amount")).alias("number"),
    )
    running_counts_df = (
        flagged_df.filter(kept_col)
        .groupBy("customer")
        .agg(F.count("*").alias("so_far"))
    )
    updates_df = flagged_df.unionByName(running_counts_df, allowMissingColumns=True)

    def write_summary(batch_df: DataFrame, batch_id: int) -> None:
        by_customer_df = batch_df.groupBy("customer").agg(
            F.count(kept_col).alias("rows_read"),
            F.count_if(kept_col).alias("total_records"),
            F.when(F.max("so_far") == F.count(kept_col), 1)
            .otherwise(0)
            .alias("unique_customers"),
            F.sum(amount_col).alias("total_amount"),
            F.count_if(kept_col & amount_col.isNull()).alias("bad_amounts"),
        )
        previous_df = _read_batch_summary(spark, destination, batch_id - 1)
        combined_df = previous_df.unionByName(by_customer_df.drop("customer"))
        summary_df = combined_df.agg(
            *[F.sum(name).alias(name) for name in previous_df.columns]
        )
        write_parquet(summary_df, f"{destination}/batch={batch_id}")

    require_matching_checkpoint(spark, checkpoint, destination)
    process_available(
        start_batches(
            updates_df, checkpoint, write_summary, "update", _CUSTOMER_STATE_CONF
        )
    )
    batch_dirs = [
        name
        for name in storage.list_names(spark, destination)
        if name.startswith("batch=")
    ]
    last_batch_id = max(
        (int(name.removeprefix("batch=")) for name in batch_dirs), default=-1
    )
    return _read_batch_summary(spark, destination, last_batch_id)


def _read_batch_summary(
    spark: SparkSession, destination: str, batch_id: int
) -> DataFrame:
    if batch_id < 0:
        return create_literal_df(spark, [(0, 0, 0, None, 0)], SUMMARY_SCHEMA)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(f"{destination}/batch={batch_id}")


def track_daily_totals(
    stream: DataFrame,
    destination: str,
    late_path: str,
    checkpoint: str,
    grace_days: int = 7,
) -> DataFrame:
    """Maintain and return a table of record counts and total amounts per transaction date.

    A row that lands more than ``grace_days`` after its date is counted as late and appended to
    ``late_path`` instead of changing the day's totals. Lateness is derived from the row itself, so
    the result does not depend on batch boundaries.
    """
    dated_df = filter_dated_transactions(stream)
    is_late = F.datediff(F.to_date("landed_at"), "day") > grace_days
    totals_df = (
        dated_df.withColumn("value", F.when(~is_late, amount_value("amount")))
        .groupBy("day")
        .agg(
            F.count_if(~is_late).alias("total_records"),
            F.count_if(is_late).alias("late_rows"),
            sum_money("value").alias("total_amount"),
        )
    )
    late_df = dated_df.filter(is_late).drop("day")
    with alongside(start_parquet_append(late_df, late_path, f"{checkpoint}/late")):
        return _write_aggregate_by_year(
            totals_df, "day", destination, f"{checkpoint}/totals"
        )


def track_drop_rates(
    stream: DataFrame, destination: str, checkpoint: str, alert_percent: int = 10
) -> DataFrame:
    """Maintain and return a table of rows read and dropped per sliding ``landed_at`` window.

    Windows are 24 hours long and slide every 6 hours. A window's ``alert`` is true when cleaning
    drops more than ``alert_percent`` of its rows.
    """
    windowed_df = stream.groupBy(F.window("landed_at", "24 hours", "6 hours")).agg(
        F.count("*").alias("rows_read"),
        F.count_if(~is_complete(stream, TRANSACTION_FIELDS)).alias("rows_dropped"),
    )
    exceeds_threshold = F.col("rows_dropped") * 100 > F.col("rows_read") * alert_percent
    rates_df = windowed_df.select(
        F.col("window.start").alias("window_start"),
        "rows_read",
        "rows_dropped",
        exceeds_threshold.alias("alert"),
    )
    return _write_aggregate_by_year(rates_df, "window_start", destination, checkpoint)


def _write_aggregate_by_year(
    agg_df: DataFrame, time_col: str, destination: str, checkpoint: str
) -> DataFrame:
    """Overwrite the full aggregate after each batch; at a few rows per day, it stays small."""
    with_year_df = agg_df.withColumn("year", F.year(time_col))

    def write_batch(batch_df: DataFrame, _: int) -> None:
        replace_partitions(batch_df, destination, "year")

    process_available(
        start_batches(
            with_year_df, checkpoint, write_batch, "complete", _DAILY_STATE_CONF
        )
    )
    return read_parquet_or_empty(
        agg_df.sparkSession, destination, with_year_df.schema
    ).drop("year")
