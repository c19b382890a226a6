"""Daily transaction volume: arrival lag, anomaly detection and forecasting.

Every job first aggregates to daily counts, so window sizes are bounded by the date range.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.dates import format_month, parse_iso_date
from lakeload.operators.cleaning import filter_complete_transactions, filter_not_null

BASELINE_WEEKS = 4
HALF_LIFE_DAYS = 8 * 7
# Trend regularization: the slope is halved when the history's dates have this standard deviation.
TREND_DAYS = 5


def compute_arrival_lags(raw_df: DataFrame, on_time_days: int = 1) -> DataFrame:
    """Summarize the days from transaction date to landing, per month, with exact percentiles."""
    lag, row_count = F.col("lag"), F.col("rows")
    lag_counts_df = (
        filter_complete_transactions(raw_df)
        .groupBy("date", F.to_date("landed_at").alias("landing_day"))
        .agg(F.count("*").alias("rows"))
        .withColumn("day", parse_iso_date("date"))
        .select(
            format_month("day").alias("month"),
            F.datediff("landing_day", "day").alias("lag"),
            row_count,
        )
        .dropna()
        .groupBy("month", lag)
        .agg(F.sum(row_count).alias("rows"))
    )
    month_window = Window.partitionBy("month")
    cumulative_df = lag_counts_df.withColumns(
        {
            "so_far": F.sum(row_count).over(month_window.orderBy(lag)),
            "total": F.sum(row_count).over(month_window),
        }
    )

    def lag_percentile(percent: int) -> Column:
        return F.min(F.when(F.col("so_far") * 100 >= F.col("total") * percent, lag))

    return cumulative_df.groupBy("month").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(lag < 0, row_count).otherwise(0)).alias("future_rows"),
        F.sum(F.when(lag > on_time_days, row_count).otherwise(0)).alias("late_rows"),
        lag_percentile(50).alias("median_lag"),
        lag_percentile(95).alias("p95_lag"),
        F.max(lag).alias("max_lag"),
    )


def count_daily_rows(raw_df: DataFrame, date_range_df: DataFrame) -> DataFrame:
    """Count complete transactions per day from ``first`` to ``last`` of a single-row date range."""
    calendar_df = date_range_df.select(
        F.explode(F.sequence("first", "last")).alias("day")
    )
    raw_counts_df = (
        filter_complete_transactions(raw_df)
        .groupBy("date")
        .agg(F.count("*").alias("row_count"))
    )
    counts_df = filter_not_null(
        raw_counts_df.select(parse_iso_date("date").alias("day"), "row_count"), "day"
    )
    return calendar_df.join(counts_df, "day", "left").fillna(0, "row_count")


def detect_volume_anomalies(raw_df: DataFrame) -> DataFrame:
    """Compare each day in the landing period with the same weekday in the previous four weeks.

    The baseline is the median row count of those days. ``alert`` is ``low`` below half the
    baseline, ``high`` above twice the baseline, ``unknown`` with fewer than four weeks of history,
    and ``ok`` otherwise.
    """
    date_range_df = raw_df.agg(
        F.to_date(F.min("landed_at")).alias("first"),
        F.to_date(F.max("landed_at")).alias("last"),
    )
    baseline_window = _weekday_window().rowsBetween(-BASELINE_WEEKS, -1)
    has_history = F.count("*").over(baseline_window) == BASELINE_WEEKS
    count = F.col("row_count")
    baseline = F.col("baseline")
    alert = (
        F.when(baseline.isNull(), "unknown")
        .when(count < baseline / 2, "low")
        .when(count > baseline * 2, "high")
        .otherwise("ok")
    )
    return (
        count_daily_rows(raw_df, date_range_df)
        .withColumn(
            "baseline",
            F.when(has_history, F.percentile(count, 0.5).over(baseline_window)),
        )
        .withColumn("alert", alert)
    )


def forecast_volume(
    raw_df: DataFrame, cutoff_date: dt.date, days: int = 28
) -> DataFrame:
    """Forecast ``expected_rows`` alongside ``actual_rows`` for the ``days`` after ``cutoff_date``.

    The model is a linear trend with multiplicative weekday seasonality, fitted to the full history
    by weighted least squares that favours recent weeks. Shorter histories shrink the trend more
    towards zero. Outages and spikes are excluded as outliers, as is the gap after an isolated early
    date. Counts after ``cutoff_date`` never affect the fit.
    """
    first_day = F.least(F.min(parse_iso_date("date")), F.lit(cutoff_date))
    date_range_df = filter_complete_transactions(raw_df).agg(
        first_day.alias("first"), F.lit(cutoff_date + dt.timedelta(days)).alias("last")
    )
    t = F.col("t")
    observed = F.col("known")
    weight = F.col("weight")
    factor = F.col("factor")
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(F.dayofweek("day"))

    active_t = F.when((F.col("row_count") > 0) & (t <= 0), t)
    last_active_t = F.max(active_t).over(global_window.orderBy(t))
    in_active_period = (t - last_active_t < 7) | (
        last_active_t == F.max(active_t).over(global_window)
    )
    rolling_median = F.percentile(observed, 0.5).over(
        _weekday_window().rowsBetween(-3, 3)
    )
    # The square root term allows for Poisson noise in small counts.
    is_inlier = F.abs(observed - rolling_median) <= rolling_median / 2 + 2 * F.sqrt(
        rolling_median + 1
    )
    recency_weight = F.pow(2.0, t / HALF_LIFE_DAYS)
    weekday_mean = F.try_divide(
        F.sum(weight * observed).over(weekday_window),
        F.sum(weight).over(weekday_window),
    )
    series_df = (
        count_daily_rows(raw_df, date_range_df)
        .coalesce(1)
        .withColumn("t", F.datediff("day", F.lit(cutoff_date)))
        .withColumn("known", F.when(in_active_period & (t <= 0), F.col("row_count")))
        .withColumn("weight", F.when(is_inlier, recency_weight))
        .withColumn("factor", weekday_mean)
    )

    # Solve the normal equations for observed = factor * (intercept + slope * t).
    s0, s1, s2 = (
        F.sum(weight * factor * t**power).over(global_window) for power in range(3)
    )
    r0, r1 = (
        F.sum(weight * observed * t**power).over(global_window) for power in range(2)
    )
    slope = F.try_divide(s0 * r1 - s1 * r0, s0 * s2 - s1 * s1 + (TREND_DAYS * s0) ** 2)
    intercept = F.try_divide(r0 - slope * s1, s0)
    forecast = F.greatest(factor * (intercept + slope * t), F.lit(0.0))
    return (
        series_df.withColumn("expected_rows", forecast)
        .filter(t > 0)
        .select("day", F.col("row_count").alias("actual_rows"), "expected_rows")
    )


def _weekday_window():
    return Window.partitionBy(F.dayofweek("day")).orderBy("day")
