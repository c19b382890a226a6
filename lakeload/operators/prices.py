"""Outlier detection, distribution drift and imputation for transaction amounts."""

import datetime as dt
import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.amounts import amount_number, amount_value
from lakeload.functions.dates import format_month
from lakeload.functions.evaluation import with_columns_no_inline
from lakeload.functions.text import normalize_case_and_whitespace
from lakeload.operators.cleaning import (
    filter_complete_transactions,
    filter_dated_transactions,
    drop_null_rows,
)
from lakeload.operators.ordered import add_running_totals
from lakeload.operators.skew import join_lookup
from lakeload.workspace import materialize

# Age in days at which a training row has a quarter of the weight of a new one.
PRICE_DECAY_DAYS = 180
# Number of new rows at which a spelling's own prices weigh as much as the product-level prior.
SPELLING_PRIOR_ROWS = 3.0


def _to_cents(column_name: str) -> Column:
    return (F.col(column_name) * 100).cast("bigint")


def find_amount_outliers(raw: DataFrame, factor: int = 10) -> DataFrame:
    """Return complete rows with a positive amount over ``factor`` times off the product median.

    The median is exact (the lower median for an even count). It is computed from cumulative counts
    of each product's distinct amounts, so no task has to hold all rows of a popular product.
    """
    value = F.col("amount_value")
    median = F.col("product_median")
    transactions = with_columns_no_inline(
        filter_complete_transactions(raw), {"amount_value": amount_value("amount")}
    )
    transactions = transactions.filter(value > 0)
    counts = (
        transactions.groupBy("product", value)
        .agg(F.count("*").alias("rows"))
        .withColumn("cents", _to_cents("amount_value"))
    )
    cumulative_counts = add_running_totals(counts, ["product"], "cents", ["rows"])
    running_count = F.col("rows_so_far")
    total = F.col("rows_total")
    is_median = (running_count * 2 >= total) & (
        (running_count - F.col("rows")) * 2 < total
    )
    medians = cumulative_counts.filter(is_median).select(
        "product", value.alias("product_median")
    )
    is_outlier = (value > median * factor) | (value * factor < median)
    return (
        join_lookup(transactions, materialize(medians), ["product"])
        .filter(is_outlier)
        .select("transaction_id", "file_id", "product", value, median)
    )


def compute_monthly_drift(raw: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov ``distance`` between consecutive months' amounts.

    The distance is 0 for identical distributions and 1 for distributions that do not overlap.
    """
    month = F.col("month")
    count = F.col("count")
    zero = F.lit(0).cast("bigint")
    # Each count is used in two comparisons: its own month's and the next month's.
    next_month = F.add_months(month, 1).alias("month")
    comparison_entries = F.array(
        F.struct(month, count.alias("current"), zero.alias("previous")),
        F.struct(next_month, zero.alias("current"), count.alias("previous")),
    )
    counts = (
        filter_dated_transactions(raw)
        .withColumns(
            {"month": F.trunc("day", "month"), "value": amount_value("amount")}
        )
        .groupBy(month, "value")
        .agg(F.count("value").alias("count"))
        .filter(count > 0)
        .select(F.inline(comparison_entries), _to_cents("value").alias("cents"))
        .groupBy(month, "cents")
        .agg(F.sum("current").alias("current"), F.sum("previous").alias("previous"))
    )

    def empirical_cdf(prefix: str) -> Column:
        return F.try_divide(f"{prefix}_so_far", f"{prefix}_total")

    return (
        add_running_totals(counts, ["month"], "cents", ["current", "previous"])
        .groupBy(month)
        .agg(
            F.max("current_total").alias("row_count"),
            F.max("previous_total").alias("previous_rows"),
            F.max(F.abs(empirical_cdf("current") - empirical_cdf("previous"))).alias(
                "distance"
            ),
        )
        .dropna()
        .withColumn("month", format_month(month))
    )


def estimate_amounts(raw: DataFrame, train_before: dt.date) -> DataFrame:
    """Return an ``estimated_amount`` for rows without a numeric amount and for all holdout rows.

    The estimate is a geometric mean of the product's positive amounts that landed before
    ``train_before``, weighted by recency because prices change. A rare spelling is smoothed toward
    the mean of all spellings that differ only in case and whitespace, and an unseen product falls
    back to the global mean. Holdout rows, which landed on or after ``train_before``, can be used to
    evaluate the estimates.
    """
    transactions = drop_null_rows(raw, ["product"]).withColumns(
        {
            "number": amount_number("amount"),
            "age": F.datediff(F.lit(train_before), F.to_date("landed_at")),
        }
    )
    amount, age = F.col("number"), F.col("age")
    weight = F.when((age > 0) & (amount > 0), F.pow(1 + age / PRICE_DECAY_DAYS, -2))
    mean_log = F.try_divide(F.sum("logs"), F.sum("weight"))

    spelling_stats = transactions.groupBy("product").agg(
        F.sum(weight).alias("weight"), F.sum(weight * F.log(amount)).alias("logs")
    )
    spelling_stats = materialize(
        spelling_stats.withColumn(
            "form", normalize_case_and_whitespace(F.col("product"))
        ),
        overall=mean_log,
    )
    product_priors = materialize(
        spelling_stats.rows.groupBy("form").agg(mean_log.alias("prior"))
    )
    prior = F.coalesce(
        "prior", F.lit(spelling_stats.measures["overall"]).cast("double")
    )
    smoothed_mean_log = (F.zeroifnull("logs") + SPELLING_PRIOR_ROWS * prior) / (
        F.zeroifnull("weight") + SPELLING_PRIOR_ROWS
    )
    positive_estimate = F.greatest(F.exp(smoothed_mean_log), F.lit(sys.float_info.min))
    clamped_estimate = F.least(positive_estimate, F.lit(sys.float_info.max))
    model = join_lookup(spelling_stats.rows, product_priors, ["form"]).select(
        "product", F.when(prior.isNotNull(), clamped_estimate).alias("estimated_amount")
    )
    rows_to_estimate = transactions.filter((age <= 0) | amount.isNull())
    return join_lookup(rows_to_estimate, materialize(model), ["product"]).select(
        "transaction_id", "file_id", "product", "amount", "estimated_amount"
    )
