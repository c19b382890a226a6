"""Approximate aggregations using bounded-size sketches, built per task and merged by Spark."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.amounts import amount_number
from lakeload.functions.dates import format_month
from lakeload.operators.cleaning import (
    filter_complete_transactions,
    filter_dated_transactions,
)

# 2 ** 14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_BITS = 14
# Error bound factor: a frequent-items sketch tracking m items is off by at most factor * n / m.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_TASKS = 64


def build_daily_customer_sketches(raw: DataFrame) -> DataFrame:
    """Return the complete row count and a HyperLogLog sketch of customer ids per valid day."""
    return (
        filter_dated_transactions(raw)
        .groupBy("day")
        .agg(
            F.count("*").alias("total_records"),
            F.hll_sketch_agg("customer_id", _HLL_BITS).alias("customers"),
        )
    )


def estimate_customers_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up sketches into record counts and distinct customer estimates by day, month and ``all``.

    A day may have multiple sketches, for example one per load.
    """
    periods = F.array(F.col("day").cast("string"), format_month("day"), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("total_records").alias("total_records"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "unique_customers"
            ),
        )
    )


def estimate_amount_quantiles(
    raw: DataFrame, percents: Sequence[int] = (50, 90, 99), accuracy: int = 1000
) -> DataFrame:
    """Return each product's count of numeric amounts and their approximate percentiles.

    Each ``p<percent>`` column has a relative rank error of at most ``1 / accuracy``.
    """
    amounts = filter_complete_transactions(raw).select(
        "product", amount_number("amount").alias("number")
    )
    estimates = F.percentile_approx(
        "number", [percent / 100 for percent in percents], accuracy
    )
    return (
        amounts.groupBy("product")
        .agg(F.count("number").alias("row_count"), estimates.alias("estimates"))
        .filter(F.col("row_count") > 0)
        .select(
            "product",
            "row_count",
            *[
                F.get("estimates", n).alias(f"p{percent}")
                for n, percent in enumerate(percents)
            ],
        )
    )


def find_frequent_customers(
    raw: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return the heavy hitters: customers that appear on at least ``min_share`` of complete rows.

    This needs one scan and shuffles only sketches. No customer below ``min_share - tolerance`` is
    reported, and each count's error is less than ``tolerance`` times the total row count. Sketches
    are merged in two stages, so that no task receives one from every other task.
    """
    max_items_tracked = math.ceil(2 * _FREQUENT_ITEMS_ERROR / tolerance)
    top_k = math.ceil(1 / (min_share - tolerance))
    partial_sketches = (
        filter_complete_transactions(raw)
        .select("customer_id", (F.spark_partition_id() % _MERGE_TASKS).alias("merger"))
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(customer_id, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("records"),
        )
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("records").alias("total_records"),
    )
    top_customers = merged_sketch.select(
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_records"
    )
    return top_customers.filter(
        F.col("count") >= (min_share - tolerance / 2) * F.col("total_records")
    ).select(
        F.col("item").alias("customer_id"),
        F.col("count").alias("estimated_rows"),
        "total_records",
    )
