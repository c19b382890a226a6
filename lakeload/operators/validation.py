"""Metrics and data quality checks for validating a load. Most scan their table only once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.amounts import (
    MONEY_TYPE,
    amount_value,
    cast_amount,
    is_numeric,
    sum_money,
)
from lakeload.functions.fields import PROCESSED_DATE_COLUMN, quoted
from lakeload.operators.cleaning import filter_complete_transactions, filter_not_null
from lakeload.operators.skew import split_hot_keys


def preview(
    df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Return ``n`` arbitrary rows, or the first ``n`` by ``order_by`` for a repeatable result."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def count_records(df: DataFrame) -> DataFrame:
    """Return a single row with ``total_records``."""
    return df.agg(F.count("*").alias("total_records"))


def count_unique(
    df: DataFrame, column: str, alias: str = "unique_customers"
) -> DataFrame:
    """Return a single row with the exact count of distinct non-null values in ``column``."""
    return df.agg(F.count_distinct(quoted(column)).alias(alias))


def sum_amount(
    df: DataFrame, column: str = "amount", exact: bool = False, strict: bool = True
) -> DataFrame:
    """Return a single row with ``total_amount``; see :func:`validation_summary` for the options."""
    amounts_df = df.select(*_parse_amount(column, exact, strict))
    return amounts_df.agg(_total_amount_expr().alias("total_amount"))


def validation_summary(
    df: DataFrame,
    customer: str = "customer_id",
    amount: str = "amount",
    exact: bool = False,
    strict: bool = True,
) -> DataFrame:
    """Return a single row with record, distinct customer and bad amount counts, and the total.

    Only rows with a processed date are included. The total is always a double. With ``exact``,
    amounts are rounded to cents and summed as decimals so the result does not depend on row order;
    only amounts of 1e15 or more, where a double loses cent precision, are summed as doubles. A
    non-numeric amount fails the query if ``strict``; otherwise it is counted in ``bad_amounts`` and
    excluded from the total.
    """
    processed_df = filter_not_null(df, PROCESSED_DATE_COLUMN).select(
        F.col(quoted(customer)).alias("customer"),
        F.col(quoted(amount)).alias("text"),
        *_parse_amount(amount, exact, strict),
    )
    return processed_df.agg(
        F.count("*").alias("total_records"),
        F.count_distinct("customer").alias("unique_customers"),
        _total_amount_expr().alias("total_amount"),
        (F.count("text") - F.count("number")).alias("bad_amounts"),
    )


def _parse_amount(column: str, exact: bool, strict: bool) -> tuple[Column, Column]:
    """Parse the amount into a double ``number`` and a decimal ``cents`` (null unless ``exact``)."""
    amount_str = F.col(quoted(column)).cast("string")
    decimal_amount = amount_value(amount_str) if exact else F.lit(None).cast(MONEY_TYPE)
    return cast_amount(amount_str, "double", strict).alias(
        "number"
    ), decimal_amount.alias("cents")


def _total_amount_expr() -> Column:
    exact_sum = sum_money("cents").cast("double")
    approx_sum = F.sum(F.when(F.col("cents").isNull(), F.col("number")))
    return F.coalesce(exact_sum + approx_sum, exact_sum, approx_sum)


def check_load(
    processed_df: DataFrame, expected_rows: int | Column | None = None
) -> DataFrame:
    """Return one row per data quality check, with the ``observed`` value and whether it ``passed``.

    The table must be non-empty, have a processed date on every row, contain only numeric amounts
    and match ``expected_rows`` if given. Every check is reported even if another fails.
    """
    metrics_df = processed_df.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col(PROCESSED_DATE_COLUMN).isNull()).alias("unstamped"),
        F.count_if(~is_numeric(F.col("amount").cast("string"))).alias("bad_amounts"),
    )
    row_count, null_processed_dates, bad_amounts = map(F.col, metrics_df.columns)
    checks = {
        "not_empty": (row_count, row_count > 0),
        "all_stamped": (null_processed_dates, null_processed_dates == 0),
        "amounts_numeric": (bad_amounts, bad_amounts == 0),
    }
    if expected_rows is not None:
        metrics_df = metrics_df.withColumn("expected", F.lit(expected_rows))
        checks["expected_rows"] = (row_count, row_count == F.col("expected"))
    check_results = [
        F.struct(
            F.lit(name).alias("check_name"),
            observed.alias("observed"),
            passed.alias("passed"),
        )
        for name, (observed, passed) in checks.items()
    ]
    return metrics_df.select(F.inline(F.array(*check_results)))


def compute_exact_totals(raw_df: DataFrame) -> DataFrame:
    """Return a single row with exact sales, refund and net totals for complete transactions."""
    value = F.col("value")
    amounts_df = filter_complete_transactions(raw_df).select(
        amount_value("amount").alias("value")
    )
    return amounts_df.agg(
        F.count(value).alias("valued_rows"),
        F.count_if(value.isNull()).alias("unvalued_rows"),
        sum_money(F.when(value > 0, value)).alias("sales_total"),
        sum_money(F.when(value < 0, value)).alias("refund_total"),
        sum_money(value).alias("total_amount"),
    )


def summarize_load_stamps(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return record and distinct customer counts and the processed date range to identify a load."""
    return df.groupBy(*by).agg(
        F.count("*").alias("total_records"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.min(PROCESSED_DATE_COLUMN).alias("first_stamp"),
        F.max(PROCESSED_DATE_COLUMN).alias("last_stamp"),
    )


def summarize_content(df: DataFrame) -> DataFrame:
    """Return a single row of metrics that must not change when a table's files are rewritten.

    Map-side aggregation would hold all distinct rows of a large file in one task. A first pass
    therefore finds heavily duplicated rows, and only those are aggregated map-side. The rest are
    aggregated after repartitioning into partitions of bounded size.
    """
    non_hot_df, hot_df = (
        subset_df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias("_copies"))
        for subset_df in split_hot_keys(df, df.columns)
    )
    return non_hot_df.union(hot_df).agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("total_records"),
        F.count("*").alias("distinct_rows"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
