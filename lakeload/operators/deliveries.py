"""Delivery metrics per raw file and per sender.

Rows are aggregated per file before any join, so very large files do not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.amounts import is_numeric
from lakeload.functions.dates import UNKNOWN_LABEL
from lakeload.functions.fields import TRANSACTION_FIELDS, is_complete, has_value
from lakeload.functions.types import candidate_type_mask, narrowest_type_name

# Inferred types of a clean file, in TRANSACTION_FIELDS order.
EXPECTED_TYPES = ("bigint", "string", "double", "string", "date")


def reconcile_file_listing(listing_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return each file's size, row count and ``status`` (``ok``, ``empty`` or ``unlisted``)."""
    row_counts_df = raw_df.groupBy("file_id").agg(F.count("*").alias("row_count"))
    status = (
        F.when(F.col("is_listed").isNull(), "unlisted")
        .when(F.col("row_count").isNull(), "empty")
        .otherwise("ok")
    )
    return (
        listing_df.withColumn("is_listed", F.lit(True))
        .join(row_counts_df, "file_id", "full")
        .select(
            "file_id",
            "object_key",
            "size_bytes",
            "last_modified",
            F.coalesce("row_count", F.lit(0)).alias("row_count"),
            status.alias("status"),
        )
    )


def summarize_drops_by_file(raw_df: DataFrame) -> DataFrame:
    """Count rows read, rows kept and each field's missing values (``no_<field>``) per file."""
    return raw_df.groupBy("file_id").agg(
        F.count("*").alias("rows_read"),
        F.count_if(is_complete(raw_df, TRANSACTION_FIELDS)).alias("rows_kept"),
        *[
            F.count_if(~has_value(raw_df, name)).alias(f"no_{name}")
            for name in TRANSACTION_FIELDS
        ],
    )


def summarize_drops_by_sender(listing_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Summarize files, rows read and kept, kept rows with bad amounts and drop rate per sender."""
    is_complete_row = is_complete(raw_df, TRANSACTION_FIELDS)
    metrics = {
        "rows_read": F.count("*"),
        "rows_kept": F.count_if(is_complete_row),
        "bad_amounts": F.count_if(is_complete_row & ~is_numeric("amount")),
    }
    file_metrics_df = raw_df.groupBy("file_id").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    sender_metrics_df = (
        listing_df.select("file_id", "sender")
        .join(file_metrics_df, "file_id", "full")
        .fillna({"sender": UNKNOWN_LABEL, **dict.fromkeys(metrics, 0)})
        .groupBy("sender")
        .agg(
            F.count("*").alias("files"), *[F.sum(name).alias(name) for name in metrics]
        )
    )
    rows_dropped = F.col("rows_read") - F.col("rows_kept")
    return sender_metrics_df.withColumn(
        "drop_rate", F.try_divide(rows_dropped, F.col("rows_read"))
    )


def infer_types_by_file(raw_df: DataFrame) -> DataFrame:
    """Infer each field's type per file and flag schema drift in ``drifted``."""
    type_columns = [f"{field}_type" for field in TRANSACTION_FIELDS]
    values_df = raw_df.select(
        "file_id", F.posexplode(F.array(*TRANSACTION_FIELDS)).alias("index", "value")
    )
    common_type_masks = [
        F.bit_and(F.when(F.col("index") == i, F.col("types")))
        for i in range(len(TRANSACTION_FIELDS))
    ]
    types_df = (
        values_df.withColumn("types", candidate_type_mask(F.col("value")))
        .groupBy("file_id")
        .agg(
            *[
                narrowest_type_name(mask).alias(name)
                for mask, name in zip(common_type_masks, type_columns)
            ]
        )
    )
    return types_df.withColumn(
        "drifted", F.array(*type_columns) != F.lit(list(EXPECTED_TYPES))
    )
