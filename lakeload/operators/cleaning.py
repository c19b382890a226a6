"""The cleaning of a load: drop incomplete rows, then stamp the rest. Works on streams too."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.amounts import amount_value, sum_money
from lakeload.functions.dates import parse_iso_date
from lakeload.functions.evaluation import with_columns_no_inline
from lakeload.functions.fields import (
    TRANSACTION_FIELDS,
    PROCESSED_DATE_COLUMN,
    is_complete,
    missing_fields,
    quoted,
)
from lakeload.functions.types import parse_bigint


def drop_null_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep the rows that have a value in all ``columns``, by default in every column."""
    return df.filter(is_complete(df, columns))


def filter_complete_transactions(df: DataFrame) -> DataFrame:
    """The rows that a load keeps: those with all five fields, whatever their other columns."""
    return drop_null_rows(df, TRANSACTION_FIELDS)


def get_processing_date(as_of: dt.date | None = None) -> Column:
    """The processing date: ``as_of``, or today in the session's time zone."""
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def stamp_processed_date(df: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Add ``processed_date``. A column of that name is replaced where it stands."""
    return df.withColumn(PROCESSED_DATE_COLUMN, get_processing_date(as_of))


def clean(df: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Drop the rows that lack any value, a sender's own stamp included, and stamp the others."""
    return stamp_processed_date(drop_null_rows(df), as_of)


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Keep the rows in which ``column`` is not null. Empty text stays."""
    return df.filter(F.col(quoted(column)).isNotNull())


def cleaning_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row with ``rows_read`` and ``rows_kept``, from one scan."""
    return df.agg(
        F.count("*").alias("rows_read"),
        F.count_if(is_complete(df, columns)).alias("rows_kept"),
    )


def get_dropped_rows(raw: DataFrame) -> DataFrame:
    """The transactions that cleaning drops, with the fields they lack in ``null_columns``."""
    return raw.filter(~is_complete(raw, TRANSACTION_FIELDS)).withColumn(
        "null_columns", missing_fields(raw)
    )


def summarize_drops_by_null_pattern(dropped: DataFrame) -> DataFrame:
    """How many rows, from how many files, and how much money each ``null_columns`` costs."""
    valued = dropped.withColumn("value", amount_value("amount"))
    return valued.groupBy("null_columns").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("file_id").alias("file_count"),
        sum_money("value").alias("lost_amount"),
    )


def get_field_casts() -> dict[str, Column]:
    """The fields that have a real type, each null where its text does not convert."""
    return {
        "transaction_id": parse_bigint(F.col("transaction_id")),
        "amount": amount_value("amount"),
        "date": parse_iso_date("date"),
    }


def cast_transactions(raw: DataFrame) -> DataFrame:
    """The complete transactions whose id, amount and date all convert, with those types."""
    converted = with_columns_no_inline(
        filter_complete_transactions(raw).select(*TRANSACTION_FIELDS), get_field_casts()
    )
    return drop_null_rows(converted, list(get_field_casts()))


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """All rows that :func:`typed_rows` leaves out, unchanged, with a ``reason``."""
    failed = F.concat_ws(
        ",",
        *[
            F.when(converted.isNull(), name)
            for name, converted in get_field_casts().items()
        ]
    )
    problems = with_columns_no_inline(
        raw, {"_missing": missing_fields(raw), "_failed": failed}
    )
    missing = F.col("_missing")
    failed = F.col("_failed")
    reason = F.when(missing != "", F.concat(F.lit("missing: "), missing)).when(
        failed != "", F.concat(F.lit("does not convert: "), failed)
    )
    return filter_not_null(
        problems.select(*raw.columns, reason.alias("reason")), "reason"
    )


def filter_dated_transactions(raw: DataFrame) -> DataFrame:
    """The complete transactions whose date is valid, with that date as ``day``."""
    rows = with_columns_no_inline(
        filter_complete_transactions(raw), {"day": parse_iso_date("date")}
    )
    return filter_not_null(rows, "day")
