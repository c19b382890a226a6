"""Reconcile the raw zone with the processed table.

Each comparison unions the two sides and aggregates them. This needs one shuffle and no join, and
partial aggregation collapses duplicate rows before the shuffle.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.amounts import MONEY_SUM_TYPE, amount_value, sum_money
from lakeload.functions.dates import date_or_unknown
from lakeload.functions.fields import (
    TRANSACTION_FIELDS,
    PROCESSED_DATE_COLUMN,
    missing_fields,
    quoted,
)
from lakeload.operators.cleaning import (
    filter_complete_transactions,
    filter_not_null,
    get_processing_date,
)
from lakeload.operators.skew import replicate_rows
from lakeload.workspace import materialize

# The fields that a correction can change.
NON_KEY_FIELDS = TRANSACTION_FIELDS[1:]


def _union_with_source_flag(raw: DataFrame, processed: DataFrame) -> DataFrame:
    return raw.withColumn("is_raw", F.lit(True)).unionByName(
        processed.withColumn("is_raw", F.lit(False)), allowMissingColumns=True
    )


def _diff_row_counts(
    raw: DataFrame, processed: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the raw minus processed row count for each combination of ``columns``."""
    quoted_columns = [quoted(name) for name in columns]
    combined = _union_with_source_flag(
        raw.select(*quoted_columns), processed.select(*quoted_columns)
    )
    sign = F.when(F.col("is_raw"), 1).otherwise(-1)
    return combined.groupBy(*quoted_columns).agg(F.sum(sign).alias("surplus"))


def reconcile_load(
    raw: DataFrame, processed: DataFrame, columns: Sequence[str] = TRANSACTION_FIELDS
) -> DataFrame:
    """Return each combination of ``columns`` whose row count differs between the two sides.

    ``finding`` is ``unexpected`` if the processed table has extra ``copies``, ``dropped_null`` if
    cleaning dropped the rows because of the fields in ``null_columns``, and ``missing`` otherwise.
    """
    mismatches = _diff_row_counts(raw, processed, columns).filter(F.col("surplus") != 0)
    null_columns = missing_fields(mismatches, columns)
    finding = (
        F.when(F.col("surplus") < 0, "unexpected")
        .when(null_columns != "", "dropped_null")
        .otherwise("missing")
    )
    return mismatches.select(
        *map(quoted, columns),
        finding.alias("finding"),
        F.abs("surplus").alias("copies"),
        null_columns.alias("null_columns"),
    )


def except_all(df: DataFrame, other: DataFrame) -> DataFrame:
    """Compute ``df.exceptAll(other)`` without one task having to emit all duplicates of a row."""
    surplus = materialize(
        _diff_row_counts(df, other, df.columns).filter(F.col("surplus") > 0)
    )
    return replicate_rows(surplus.rows, "surplus")


def find_unloaded_rows(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Return the complete raw rows missing from ``processed``, once per missing occurrence."""
    return except_all(
        filter_complete_transactions(raw).select(*TRANSACTION_FIELDS),
        filter_complete_transactions(processed),
    )


def compute_daily_control_totals(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Return both sides' row counts and amount totals per transaction day, and whether they match."""
    combined = _union_with_source_flag(
        filter_complete_transactions(raw), processed
    ).select(
        date_or_unknown("date").alias("day"),
        "is_raw",
        amount_value("amount").alias("value"),
    )
    is_raw = F.col("is_raw")

    def sum_amount_if(condition: Column) -> Column:
        return F.coalesce(
            sum_money(F.when(condition, F.col("value"))), F.lit(0).cast(MONEY_SUM_TYPE)
        )

    totals = combined.groupBy("day").agg(
        F.count_if(is_raw).alias("raw_rows"),
        F.count_if(~is_raw).alias("stored_rows"),
        sum_amount_if(is_raw).alias("raw_amount"),
        sum_amount_if(~is_raw).alias("stored_amount"),
    )
    counts_match = F.col("raw_rows") == F.col("stored_rows")
    return totals.withColumn(
        "matches", counts_match & (F.col("raw_amount") == F.col("stored_amount"))
    )


def raw_version_struct() -> Column:
    """Return a struct that orders raw rows by arrival, with fields as deterministic tiebreakers."""
    return F.struct("landed_at", "file_id", *NON_KEY_FIELDS)


def merge_versions(
    raw: DataFrame, processed: DataFrame, as_of: dt.date | None = None
) -> DataFrame:
    """Upsert complete raw rows into the processed rows, returning one row per transaction id.

    The latest raw version is used if there is one, and the latest stored version otherwise.
    ``action`` is ``inserted``, ``updated``, ``unchanged`` or ``kept``; only the first two get a new
    processing date. Stored rows without an id are excluded.
    """
    combined = _union_with_source_flag(
        filter_complete_transactions(raw), filter_not_null(processed, "transaction_id")
    )
    is_raw = F.col("is_raw")
    latest_versions = combined.groupBy("transaction_id").agg(
        F.max(F.when(is_raw, raw_version_struct())).alias("new"),
        F.max(F.when(~is_raw, F.struct(PROCESSED_DATE_COLUMN, *NON_KEY_FIELDS))).alias(
            "old"
        ),
    )
    new, old = F.col("new"), F.col("old")
    is_unchanged = F.struct(
        *[new[name].alias(name) for name in NON_KEY_FIELDS]
    ) == F.struct(*[old[name].alias(name) for name in NON_KEY_FIELDS])
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    is_upserted = F.col("action").isin("inserted", "updated")
    return latest_versions.withColumn("action", action).select(
        "transaction_id",
        *[F.coalesce(new[name], old[name]).alias(name) for name in NON_KEY_FIELDS],
        F.when(is_upserted, get_processing_date(as_of))
        .otherwise(old[PROCESSED_DATE_COLUMN])
        .alias(PROCESSED_DATE_COLUMN),
        "action",
    )
