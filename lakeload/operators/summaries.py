"""Validation metrics aggregated by time, product and customer.

Unpartitioned windows run over one aggregated row per day, so their size is bounded by the date
range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.amounts import MONEY_SUM_TYPE, amount_value, sum_money
from lakeload.functions.dates import month_or_unknown, parse_iso_date
from lakeload.functions.fields import PROCESSED_DATE_COLUMN
from lakeload.operators.cleaning import (
    filter_complete_transactions,
    filter_dated_transactions,
    filter_not_null,
)
from lakeload.workspace import create_literal_df


def aggregate_totals(df: DataFrame, *keys: str) -> DataFrame:
    """Return the record count, distinct customer count and exact total amount per group."""
    return (
        df.withColumn("value", amount_value("amount"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("total_records"),
            F.count_distinct("customer_id").alias("unique_customers"),
            sum_money("value").alias("total_amount"),
        )
    )


def rollup_by_month_and_product(raw_df: DataFrame) -> DataFrame:
    """Aggregate records, distinct customers and amount by month and product, by each, and overall.

    At each level, a customer is counted only on their first row in a group. This makes the counts
    additive, so the cube expands only the month-product aggregates rather than every transaction.
    Each customer's window partition has at most one row per month and product.
    """
    transactions_df = filter_complete_transactions(raw_df).select(
        month_or_unknown("date").alias("month"),
        "product",
        "customer_id",
        amount_value("amount").alias("value"),
    )
    purchases_df = transactions_df.groupBy("customer_id", "month", "product").agg(
        F.count("*").alias("records"), sum_money("value").alias("amount")
    )
    # Neither ordering has ties, so a retried task flags the same rows.
    customer_window = Window.partitionBy("customer_id")
    prev_month = F.lag("month").over(customer_window.orderBy("month", "product"))
    prev_product = F.lag("product").over(customer_window.orderBy("product", "month"))
    first_row_flags = {
        "month_product": F.lit(True),
        "month": ~prev_month.eqNullSafe(F.col("month")),
        "product": ~prev_product.eqNullSafe(F.col("product")),
        "all": prev_month.isNull(),
    }
    month_product_df = (
        purchases_df.withColumns(
            {f"first_in_{level}": flag for level, flag in first_row_flags.items()}
        )
        .groupBy("month", "product")
        .agg(
            F.sum("records").alias("records"),
            F.sum("amount").alias("amount"),
            *[
                F.count_if(f"first_in_{level}").alias(f"new_in_{level}")
                for level in first_row_flags
            ],
        )
    )
    # An all-null row does not affect the sums, but ensures a grand total row for empty input.
    null_row = [None] * len(month_product_df.columns)
    placeholder_df = create_literal_df(
        raw_df.sparkSession, [null_row], month_product_df.schema.toNullable()
    )
    level_index = F.grouping_id().cast("int")
    customer_counts = F.array(*[F.sum(f"new_in_{level}") for level in first_row_flags])
    return (
        month_product_df.union(placeholder_df)
        .cube("month", "product")
        .agg(
            F.get(F.lit(list(first_row_flags)), level_index).alias("level"),
            F.zeroifnull(F.sum("records")).alias("total_records"),
            F.zeroifnull(F.get(customer_counts, level_index)).alias("unique_customers"),
            F.sum("amount").alias("total_amount"),
        )
        .filter((F.col("total_records") > 0) | (F.col("level") == "all"))
        .select(
            "level",
            "month",
            "product",
            "total_records",
            "unique_customers",
            "total_amount",
        )
    )


def compute_cumulative_daily_totals(raw_df: DataFrame) -> DataFrame:
    """Compute, in one scan, the totals a full load would have reported as of each landing day.

    The cumulative distinct customer count is the running sum of each day's new customers.
    """
    transactions_df = filter_complete_transactions(raw_df).select(
        F.to_date("landed_at").alias("day"),
        "customer_id",
        amount_value("amount").alias("value"),
    )
    grouping_sets_df = transactions_df.groupingSets(
        [["day"], ["customer_id"]], "day", "customer_id"
    ).agg(
        F.min("day").alias("landing_day"),
        F.count("*").alias("records"),
        sum_money("value").alias("amount"),
    )
    is_daily_total = F.col("customer_id").isNull()
    daily_df = grouping_sets_df.groupBy("landing_day").agg(
        F.max(F.when(is_daily_total, F.col("records"))).alias("records"),
        F.count("customer_id").alias("new_customers"),
        F.max(F.when(is_daily_total, F.col("amount"))).alias("amount"),
    )
    cumulative_window = Window.orderBy("landing_day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return daily_df.select(
        "landing_day",
        F.sum("records").over(cumulative_window).alias("total_records"),
        F.sum("new_customers").over(cumulative_window).alias("unique_customers"),
        "new_customers",
        F.sum("amount")
        .over(cumulative_window)
        .cast(MONEY_SUM_TYPE)
        .alias("total_amount"),
    )


def count_rolling_customers(
    raw_df: DataFrame, periods: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count exact distinct customers over the trailing ``periods`` for each day with data.

    A visit counts its customer until the period expires or the customer's next visit. Each visit
    therefore emits a +1 and a later -1 delta, and the counts are running sums of those deltas. This
    avoids exploding rows once per day of a period. Each customer's window partition has at most one
    row per day.
    """
    day = F.col("day")
    next_visit = F.lead(day).over(Window.partitionBy("customer_id").orderBy(day))
    intervals_df = (
        filter_dated_transactions(raw_df)
        .select("customer_id", day)
        .distinct()
        .select(
            day, F.least(F.datediff(next_visit, day), F.lit(max(periods))).alias("stay")
        )
        .groupBy(day, "stay")
        .agg(F.count("*").alias("visits"))
    )
    deltas = [
        F.struct(
            effective_day.alias("day"),
            F.lit(period).alias("period"),
            delta.alias("change"),
        )
        for period in periods
        for effective_day, delta in [
            (day, F.col("visits")),
            (F.date_add(day, F.least("stay", F.lit(period))), -F.col("visits")),
        ]
    ]
    column_names = {period: f"customers_{period}d" for period in periods}
    daily_df = (
        intervals_df.select(F.inline(F.array(*deltas)))
        .groupBy(day)
        .agg(
            F.bool_or(F.col("change") > 0).alias("has_rows"),
            *[
                F.sum(F.when(F.col("period") == period, F.col("change"))).alias(name)
                for period, name in column_names.items()
            ],
        )
    )
    cumulative_window = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    rolling_df = daily_df.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in column_names.values()}
    )
    return rolling_df.filter("has_rows").drop("has_rows")


def aggregate_customer_totals(processed_df: DataFrame) -> DataFrame:
    """Return the record count, distinct products, total amount and date range per customer.

    Rows without a processed date or customer ID are excluded.
    """
    valid_df = filter_not_null(
        filter_not_null(processed_df, PROCESSED_DATE_COLUMN), "customer_id"
    )
    return (
        valid_df.withColumns(
            {"value": amount_value("amount"), "day": parse_iso_date("date")}
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("total_records"),
            F.count_distinct("product").alias("products"),
            sum_money("value").alias("total_amount"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )


def rank_top_products(raw_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by total amount in each month, ranked from 1."""
    totals_df = (
        filter_dated_transactions(raw_df)
        .withColumn("value", amount_value("amount"))
        .groupBy(F.substring("date", 1, 7).alias("month"), "product")
        .agg(
            sum_money("value").alias("total_amount"),
            F.count("value").alias("total_records"),
        )
        .filter(F.col("total_records") > 0)
    )
    # Spark applies the rank limit in every task before the shuffle.
    rank_window = Window.partitionBy("month").orderBy(F.desc("total_amount"), "product")
    rank = F.row_number().over(rank_window)
    ranked_df = totals_df.select(
        "month", rank.alias("rank"), "product", "total_amount", "total_records"
    )
    return ranked_df.filter(F.col("rank") <= n)
