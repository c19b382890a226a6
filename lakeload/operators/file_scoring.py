"""Anomaly scoring of new files against their sender's historical baseline.

Each file is described by a few features. The baseline for a feature is the median and spread of
the sender's earlier files, both robust to outliers. A new file's score is the Euclidean norm of
its z-scores, which also account for sampling variance in small files. One severe anomaly or
several moderate ones can therefore put a file on hold. The incomplete-row rate ignores the
historical spread, because a large data loss matters even if the sender's loss rate is volatile.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.amounts import amount_number
from lakeload.functions.dates import UNKNOWN_LABEL, parse_iso_date
from lakeload.functions.fields import TRANSACTION_FIELDS, is_complete, has_value
from lakeload.functions.types import parse_bigint
from lakeload.operators.skew import join_lookup
from lakeload.workspace import materialize

HOLD_SCORE_THRESHOLD = 5.0
# Number of files at which a sender's own baseline has the same weight as the global baseline.
PRIOR_FILE_COUNT = 5
# Floor on each feature's spread, so one defect after a clean history does not trigger a hold.
MIN_SPREAD = 0.05
_STANDARD_NORMAL_IQR = 1.349


def compute_file_features(listing_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return one row per file and feature (``trait``) with its value and any sampling variance."""
    amount, day = F.col("number"), F.col("day")
    parsed_df = raw_df.withColumns(
        {"number": amount_number("amount"), "day": parse_iso_date("date")}
    )
    is_integer_id = parse_bigint(F.col("transaction_id")).isNotNull()
    rate_conditions = {
        "incomplete_rows": ~is_complete(raw_df, TRANSACTION_FIELDS),
        "bad_ids": has_value(raw_df, "transaction_id") & ~is_integer_id,
        "bad_amounts": has_value(raw_df, "amount") & amount.isNull(),
        "bad_dates": has_value(raw_df, "date") & day.isNull(),
        "refunds": amount < 0,
    }
    lag_days = F.datediff(F.to_date("landed_at"), day)
    # Same-day and next-day arrivals both count as on time.
    lateness = F.signum(lag_days) * F.log(F.greatest(F.abs(lag_days), F.lit(1)))
    numeric_features = {"amount_level": F.log(amount), "lateness": lateness}
    file_stats_df = parsed_df.groupBy("file_id").agg(
        F.min("landed_at").alias("landed_at"),
        F.count("*").alias("row_count"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in rate_conditions.items()
        ],
        *[F.avg(expr).alias(name) for name, expr in numeric_features.items()],
        # Add a unit-variance pseudo-observation so a few identical values do not give zero noise.
        *[
            F.try_divide(
                F.var_pop(expr) * F.count(expr) + 1, F.pow(F.count(expr), 2)
            ).alias(f"{name}_noise")
            for name, expr in numeric_features.items()
        ],
    )
    row_count = F.col("row_count")

    def build_feature(
        name: str,
        value: Column,
        sampling_variance: Column,
        upper_tail_only: bool = False,
    ) -> Column:
        return F.struct(
            F.lit(name).alias("trait"),
            value.alias("value"),
            sampling_variance.alias("noise"),
            F.lit(upper_tail_only).alias("only_high"),
        )

    def build_rate_feature(name: str) -> Column:
        # After the Anscombe transform, a proportion's variance depends only on the row count.
        value = F.asin(F.sqrt((F.col(name) + 0.375) / (row_count + 0.75)))
        return build_feature(name, value, 1 / (4 * row_count + 2), upper_tail_only=True)

    features = F.array(
        build_feature(
            "empty", (row_count == 0).cast("double"), F.lit(0.0), upper_tail_only=True
        ),
        build_feature("length", F.log1p(row_count), F.lit(None).cast("double")),
        build_feature(
            "row_width",
            F.log(F.try_divide("size_bytes", row_count + 1)),
            0.1 / (row_count + 1),
        ),
        *[build_rate_feature(name) for name in rate_conditions],
        *[
            build_feature(name, F.col(name), F.col(f"{name}_noise"))
            for name in numeric_features
        ],
    )
    return (
        listing_df.join(file_stats_df, "file_id", "full")
        .fillna({"sender": UNKNOWN_LABEL, "row_count": 0})
        .select(
            "file_id",
            "sender",
            F.to_date(F.coalesce("landed_at", "last_modified")).alias("landing_day"),
            "row_count",
            F.inline(features),
        )
        .filter(F.col("value").isNotNull())
    )


def score_files(
    listing_df: DataFrame, raw_df: DataFrame, cutoff_date: dt.date
) -> DataFrame:
    """Score files that landed on or after ``cutoff_date`` against a baseline of earlier files.

    ``reason`` is the most anomalous feature and ``hold`` flags the file for manual review.
    ``known_files`` is the sender's historical file count; the lower it is, the more weight the
    global baseline gets. If there is no history at all, the score is null and no file is held.
    """
    features_df = materialize(compute_file_features(listing_df, raw_df)).rows
    is_new = F.col("landing_day") >= F.lit(cutoff_date)
    quartiles = F.percentile_approx("value", [0.25, 0.5, 0.75], 1000)
    baselines = materialize(
        features_df.filter(~is_new)
        .groupingSets([["trait", "sender"], ["trait"]], "trait", "sender")
        .agg(
            F.count("*").alias("files"),
            quartiles[1].alias("centre"),
            ((quartiles[2] - quartiles[0]) / _STANDARD_NORMAL_IQR).alias("spread"),
        )
    )
    global_baseline_df = baselines.rows.filter(F.col("sender").isNull()).select(
        "trait",
        F.col("centre").alias("centre_of_all"),
        F.col("spread").alias("spread_of_all"),
    )
    # The global baseline has one row per feature, so it is safe to broadcast.
    joined_df = join_lookup(
        features_df.filter(is_new), baselines, ["trait", "sender"], "left"
    ).join(F.broadcast(global_baseline_df), "trait", "left")
    file_count = F.zeroifnull("files")

    def shrink_to_global(statistic: str) -> Column:
        weighted_sender_stat = file_count * F.zeroifnull(statistic)
        return (
            weighted_sender_stat + PRIOR_FILE_COUNT * F.col(f"{statistic}_of_all")
        ) / (file_count + PRIOR_FILE_COUNT)

    # The sampling variance of file length comes from the baseline length, not the file's own.
    sampling_variance = F.coalesce("noise", F.exp(-shrink_to_global("centre")))
    spread = F.when(F.col("trait") == "incomplete_rows", 0.0).otherwise(
        shrink_to_global("spread")
    )
    variance = F.pow(spread, 2) + MIN_SPREAD**2 + sampling_variance
    z_score = (F.col("value") - shrink_to_global("centre")) / F.sqrt(variance)
    distance = F.when(F.col("only_high") & (z_score < 0), 0.0).otherwise(F.abs(z_score))
    top_anomaly = F.max(
        F.when(F.col("distance").isNotNull(), F.struct("distance", "trait"))
    )
    return (
        joined_df.withColumn("distance", distance)
        .groupBy("file_id", "sender", "landing_day", "row_count")
        .agg(
            F.max(file_count).alias("known_files"),
            F.sqrt(F.sum(F.pow("distance", 2))).alias("score"),
            top_anomaly["trait"].alias("reason"),
        )
        .withColumn(
            "hold", F.coalesce(F.col("score") > HOLD_SCORE_THRESHOLD, F.lit(False))
        )
    )
