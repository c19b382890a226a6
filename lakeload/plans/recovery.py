"""Recover the transactions that a full refresh loses when an upload overwrites their file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.fields import TRANSACTION_FIELDS
from lakeload.operators.cleaning import filter_complete_transactions
from lakeload.operators.skew import join_lookup
from lakeload.sources.parquet_files import write_parquet
from lakeload.sources.uploads import (
    filter_directly_in,
    split_into_chunks,
    parse_rows_by_position,
    upload_order,
)
from lakeload.workspace import materialize


def recover_replaced_rows(
    uploads: DataFrame, folder: str, destination: str
) -> DataFrame:
    """Overwrite ``destination`` with the lost transactions of ``folder``, and return them.

    A complete row from a replaced upload is lost if no current upload contains its id. Rows are
    deduplicated, keeping the lowest ``upload_id``. ``ever_loaded`` is true if any upload containing
    the row was still in place at midnight, when the daily run read it.
    """
    uploads = filter_directly_in(uploads, folder)
    flagged_df = join_lookup(
        uploads, materialize(_get_latest_daily_uploads(uploads)), ["upload_id"], "left"
    )
    parsed_df = parse_rows_by_position(
        split_into_chunks(flagged_df), keep=["upload_id", "is_current"]
    )
    complete_df = filter_complete_transactions(parsed_df)
    is_current = F.col("is_current")
    deduplicated_df = materialize(
        complete_df.groupBy(*TRANSACTION_FIELDS).agg(
            F.min("upload_id").alias("upload_id"),
            (F.count_if(~is_current) > 0).alias("ever_loaded"),
            (F.count_if(is_current) > 0).alias("is_current"),
        )
    ).rows
    current_ids = materialize(
        deduplicated_df.filter(is_current).select("transaction_id").distinct()
    )
    lost_df = join_lookup(
        deduplicated_df.filter(~is_current),
        current_ids,
        ["transaction_id"],
        "left_anti",
    )
    lost_df = lost_df.drop("is_current")
    write_parquet(lost_df, destination)
    return uploads.sparkSession.read.schema(lost_df.schema).parquet(destination)


def _get_latest_daily_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload per object key and day, with an ``is_current`` flag."""
    daily_df = uploads.groupBy("object_key", F.to_date("put_at")).agg(
        F.max(upload_order()).alias("last")
    )
    # The collected list stays small: at most one element per day for each key.
    per_key_df = daily_df.groupBy("object_key").agg(
        F.collect_list("last").alias("lasts")
    )
    exploded_df = per_key_df.select(
        F.array_max("lasts").alias("current"), F.explode("lasts").alias("last")
    )
    return exploded_df.select(
        F.col("last.upload_id"), (F.col("last") == F.col("current")).alias("is_current")
    )
