"""Transaction history table (SCD Type 2), so that earlier figures can be reproduced."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.fields import TRANSACTION_FIELDS
from lakeload.operators.cleaning import filter_complete_transactions
from lakeload.operators.reconciliation import NON_KEY_FIELDS
from lakeload.operators.skew import can_broadcast, join_lookup, split_hot_keys
from lakeload.sources.catalog import read_table, register_table
from lakeload.sources.parquet_files import write_parquet
from lakeload.sources.rewrite import FILE_COLUMN, FileRewriter, with_file_metadata
from lakeload.sources.tables import completed_at
from lakeload.workspace import Stored, materialize, temporary_steps

_VERSION_KEY = ["transaction_id", "version"]
_OBSERVATION_COLUMNS = [*TRANSACTION_FIELDS, "file_id", "valid_from"]
# Ids that differ only in this many trailing characters belong to the same block.
_ID_BLOCK_DIGITS = 4


def update_history(raw: DataFrame, table: str, destination: str) -> int:
    """Merge the versions in ``raw`` into ``table``, creating it if needed; return its row count.

    Only the ids in ``raw`` are recomputed. New versions are written to new files, and an existing
    file is rewritten only if one of its versions is closed or changed. Files are range-partitioned
    by id, so corrections to recent transactions touch few of them.

    Apply updates in landing order: the table does not retain duplicates of a version, and a
    late-arriving correction might fall between them. Updates are idempotent. A failed update leaves
    the table unchanged or, if it had started committing files, is completed by the next one.
    """
    spark = raw.sparkSession
    folder = f"{destination}/versions"
    rewriter = FileRewriter(spark, folder, f"{destination}/updates", "parquet")
    rewriter.finish()
    observations = filter_complete_transactions(raw).select(
        *TRANSACTION_FIELDS, "file_id", "landed_at"
    )
    if completed_at(spark, folder):
        with temporary_steps():
            _merge_observations(
                materialize(observations).rows,
                with_file_metadata(spark.read.parquet(folder)),
                rewriter,
            )
    else:
        # If the table is registered at another location, migrate its full history here.
        if spark.catalog.tableExists(table):
            observations = observations.union(
                read_table(spark, table).select(_OBSERVATION_COLUMNS)
            )
        write_parquet(build_versions(observations), folder)
    register_table(spark, table, folder, spark.read.parquet(folder).schema)
    return read_table(spark, table).count()


def _merge_observations(
    observations: DataFrame, history: DataFrame, rewriter: FileRewriter
) -> None:
    ids = materialize(observations.select("transaction_id").distinct())
    existing_df = materialize(_filter_history_by_ids(history, ids)).rows
    versions_df = build_versions(
        observations.union(existing_df.select(_OBSERVATION_COLUMNS))
    )
    row_struct = F.struct(versions_df.columns)
    old = F.col("old")
    new = F.col("new")
    comparison_df = versions_df.select(*_VERSION_KEY, row_struct.alias("new")).join(
        existing_df.select(*_VERSION_KEY, row_struct.alias("old"), FILE_COLUMN),
        _VERSION_KEY,
        "full",
    )
    changes = materialize(
        comparison_df.filter(~old.eqNullSafe(new)), added=F.count_if(old.isNull())
    )
    if not changes.count:
        return
    outdated = materialize(changes.rows.filter(old.isNotNull()).drop("old"))

    def apply_changes(df: DataFrame) -> DataFrame:
        replacements = outdated.select(
            *_VERSION_KEY, new, F.lit(True).alias("is_outdated")
        )
        current = (
            F.when(F.col("is_outdated"), new).otherwise(row_struct).alias("current")
        )
        joined_df = join_lookup(df, replacements, _VERSION_KEY, "left").select(
            current, FILE_COLUMN
        )
        return joined_df.filter(F.col("current").isNotNull()).select(
            "current.*", FILE_COLUMN
        )

    inserts_df = None
    if changes.measures["added"]:
        inserts_df = (
            changes.rows.filter(old.isNull())
            .select("new.*")
            .repartitionByRange(*_VERSION_KEY)
        )
    rewriter.rewrite(history, outdated.rows, apply_changes, inserts_df, may_empty=True)


def _filter_history_by_ids(history: DataFrame, ids: Stored) -> DataFrame:
    """Return the history rows for the given ids.

    Ids increase over time, so even an update that is too large to broadcast spans few id blocks.
    Prefiltering by block means that only the history of those blocks is shuffled.
    """
    if not can_broadcast(ids):
        block = F.left("transaction_id", F.length("transaction_id") - _ID_BLOCK_DIGITS)
        blocks = materialize(ids.rows.select(block.alias("block")).distinct())
        if can_broadcast(blocks):
            prefiltered_df = join_lookup(
                history.withColumn("block", block), blocks, ["block"], "left_semi"
            )
            history = materialize(prefiltered_df.drop("block")).rows
    return join_lookup(history, ids, ["transaction_id"], "left_semi")


def get_snapshot_as_of(history: DataFrame, timestamp: dt.datetime) -> DataFrame:
    """Return the version of each transaction that was valid at ``timestamp``."""
    as_of = F.lit(timestamp.isoformat()).cast("timestamp_ntz")
    return history.filter(
        (F.col("valid_from") <= as_of)
        & ~F.coalesce(F.col("valid_to") <= as_of, F.lit(False))
    )


def build_versions(observations: DataFrame) -> DataFrame:
    """Build each id's numbered versions with ``valid_from`` and ``valid_to`` (null for the latest).

    A row starts a new version if its values differ from the previously landed row. Ties on landing
    time are resolved by taking the greatest file id, then the greatest values. The result is
    range-partitioned by id. Hot keys are handled separately, so that all rows of a skewed id never
    end up in a single window partition.
    """
    regular_df, hot_df = split_hot_keys(observations, ["transaction_id"], by_range=True)
    return _build_versions_single_window(regular_df).union(
        _build_versions_two_stage(hot_df).repartitionByRange(*_VERSION_KEY)
    )


def _build_versions_single_window(observations: DataFrame) -> DataFrame:
    """Build versions with one window, so input partitioned by id needs one sort and no shuffle."""
    details = F.struct(*NON_KEY_FIELDS)
    landed_at = F.col("landed_at")
    window = Window.partitionBy("transaction_id").orderBy(
        landed_at, *map(F.desc, ["file_id", *NON_KEY_FIELDS])
    )

    def differs_from_previous(value: Column) -> Column:
        return ~value.eqNullSafe(F.lag(value).over(window))

    return (
        observations.withColumn("counts", differs_from_previous(F.struct(landed_at)))
        .filter("counts")
        .withColumn("starts", differs_from_previous(details))
        .filter("starts")
        .select(
            "transaction_id",
            F.row_number().over(window).alias("version"),
            *NON_KEY_FIELDS,
            "file_id",
            landed_at.alias("valid_from"),
            F.lead(landed_at).over(window).alias("valid_to"),
        )
        .filter(F.col("valid_from").isNotNull())
    )


def _build_versions_two_stage(observations: DataFrame) -> DataFrame:
    """Detect changes within each day, then across days, to spread a hot key over partitions."""
    details = F.col("details")
    landed_at = F.col("landed_at")
    position = F.col("place")
    day_window = Window.partitionBy("transaction_id", "day").orderBy(landed_at)
    changes_df = (
        observations.groupBy("transaction_id", landed_at)
        .agg(
            F.max(
                F.struct("file_id", F.struct(*NON_KEY_FIELDS).alias("details"))
            ).alias("row")
        )
        .select("transaction_id", landed_at, F.to_date(landed_at).alias("day"), "row.*")
        .withColumn("repeats", details.eqNullSafe(F.lag(details).over(day_window)))
        .filter(~F.col("repeats"))
        .withColumns(
            {
                "place": F.row_number().over(day_window),
                "next": F.lead(landed_at).over(day_window),
            }
        )
    )

    daily_df = changes_df.groupBy("transaction_id", "day").agg(
        F.count("*").alias("changes"),
        F.min_by(details, position).alias("opening"),
        F.max_by(details, position).alias("closing"),
        F.min(landed_at).alias("first_at"),
        F.min("next").alias("second_at"),
    )
    id_window = Window.partitionBy("transaction_id")
    carried_over = F.col("carried")
    preceding_days, following_days = (
        id_window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        for order in ("day", F.desc("day"))
    )
    first_valid_from = F.when(carried_over == 1, F.col("second_at")).otherwise(
        F.col("first_at")
    )
    matches_previous_day = F.col("opening").eqNullSafe(
        F.lag("closing").over(id_window.orderBy("day"))
    )
    offsets_df = daily_df.withColumn(
        "carried", matches_previous_day.cast("int")
    ).select(
        "transaction_id",
        "day",
        carried_over,
        F.zeroifnull(F.sum(F.col("changes") - carried_over).over(preceding_days)).alias(
            "before"
        ),
        F.min(first_valid_from).over(following_days).alias("next_day"),
    )
    return (
        changes_df.join(offsets_df, ["transaction_id", "day"])
        .filter(position > carried_over)
        .select(
            "transaction_id",
            (F.col("before") + position - carried_over).cast("int").alias("version"),
            "details.*",
            "file_id",
            landed_at.alias("valid_from"),
            F.coalesce("next", "next_day").alias("valid_to"),
        )
    )
