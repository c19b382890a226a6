"""Profile raw values to diagnose failed casts and unexpected row counts."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.amounts import amount_number, amount_value, is_numeric
from lakeload.functions.dates import format_month
from lakeload.functions.fields import TRANSACTION_FIELDS, is_complete, quoted, row_hash
from lakeload.functions.text import mask_value_pattern
from lakeload.operators.cleaning import filter_not_null
from lakeload.operators.ordered import find_missing_ranges
from lakeload.operators.skew import repartition_by_row_count, join_lookup
from lakeload.workspace import create_literal_df, materialize

SAMPLE_BUCKETS = 2**14


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot string ``columns`` into ``column_name`` and ``value``, with ``keep`` as id columns."""
    return df.unpivot(
        list(keep), [quoted(name) for name in columns], "column_name", "value"
    )


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate to the ``value`` with the highest ``count``; the lowest in UTF-8 order wins ties."""
    sort_key = F.struct((-count).alias("rarity"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]


def profile_columns(
    df: DataFrame, columns: Sequence[str] = TRANSACTION_FIELDS
) -> DataFrame:
    """Return null, empty and distinct counts, length range and top value per string column."""
    counts = unpivot_columns(df, columns).groupBy("column_name", "value").count()
    # Zero-count placeholders ensure each column gets a row even when the input is empty.
    placeholders = create_literal_df(
        df.sparkSession,
        [(name, None, 0) for name in columns],
        "column_name string, value string, count bigint",
    )
    value, count = F.col("value"), F.col("count")
    non_empty_value = F.when(value != "", value)
    return (
        counts.union(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(value.isNull(), count).otherwise(0)).alias("null_count"),
            F.sum(F.when(value == "", count).otherwise(0)).alias("empty_count"),
            F.count(non_empty_value).alias("distinct_values"),
            F.min(F.length(non_empty_value)).alias("min_length"),
            F.max(F.length(non_empty_value)).alias("max_length"),
            most_frequent(non_empty_value, count).alias("top_value"),
            F.max(F.when(value != "", count)).alias("top_count"),
        )
    )


def profile_value_formats(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each format in ``columns`` with row and file counts and its minimum as an example."""
    group_keys = ["column_name", "shape", "file_id"]
    value = F.col("value")
    values = unpivot_columns(raw, columns, keep=["file_id"]).filter(value != "")
    batch_stats = materialize(
        _summarize_batches(
            values.withColumn("shape", mask_value_pattern(value)), group_keys
        )
    )
    return (
        repartition_by_row_count(batch_stats.rows, batch_stats.count, group_keys)
        .groupBy("column_name", "shape")
        .agg(
            F.sum("value_count").alias("row_count"),
            F.count_distinct("file_id").alias("file_count"),
            F.min("value_min").alias("example"),
        )
    )


def _summarize_batches(values: DataFrame, group_keys: list[str]) -> DataFrame:
    """Compute ``value_count`` and ``value_min`` (UTF-8 byte order) per group and Arrow batch.

    Spark sorts a task's entire input to find a string minimum, whereas this holds one batch at a
    time. The UDF is nested so that it is pickled by value and executors do not need this package.
    """
    schema = values.select(
        *group_keys,
        F.lit(None).cast("bigint").alias("value_count"),
        F.col("value").alias("value_min"),
    ).schema.toNullable()

    def summarize(batches):
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                group_keys, use_threads=False
            )
            aggregated = groups.aggregate([("value", "count"), ("value", "min")])
            yield from aggregated.select(schema.names).to_batches()

    return values.mapInArrow(summarize, schema)


def profile_amount_casts(df: DataFrame) -> DataFrame:
    """Return each distinct amount string with its row count and its cast results, if any."""
    amount_counts = (
        filter_not_null(df, "amount")
        .groupBy("amount")
        .agg(F.count("*").alias("row_count"))
    )
    return amount_counts.withColumns(
        {
            "is_numeric": is_numeric("amount"),
            "as_double": amount_number("amount"),
            "as_cents": amount_value("amount"),
        }
    )


def find_id_gaps(df: DataFrame) -> DataFrame:
    """Return the gaps in the sequence of plain numeric transaction ids, with their lengths."""
    raw_id = F.col("transaction_id")
    ids = df.filter(raw_id.rlike(r"^[1-9][0-9]{0,17}+\z")).select(
        raw_id.try_cast("bigint").alias("id")
    )
    gaps = find_missing_ranges(ids, "id")
    return gaps.withColumn("missing_ids", F.col("gap_end") - F.col("gap_start") + 1)


def stratified_sample(raw: DataFrame, size: int = 50, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``size`` kept and ``size`` dropped rows per landing month.

    This is systematic sampling: a stratum's rows are logically ordered by a content hash, which is
    independent of input order, and selected at equal intervals from a random offset. No full sort
    is needed: one scan counts the rows per hash bucket, and a second fetches only the buckets that
    contain a sample position. Duplicate rows are adjacent, and each has its own chance of selection.
    """
    stratum_cols = ["landing_month", "outcome"]
    content_cols = [*TRANSACTION_FIELDS, "file_id"]
    stratum_size = F.col("stratum_rows")
    row_count = F.col("copies")
    row_offset = F.col("before")
    bucketed_rows = raw.select(
        F.trunc(F.to_date("landed_at"), "month").alias("landing_month"),
        F.when(is_complete(raw, TRANSACTION_FIELDS), "kept")
        .otherwise("dropped")
        .alias("outcome"),
        F.pmod(row_hash(content_cols, F.lit(seed)), F.lit(SAMPLE_BUCKETS)).alias(
            "slice"
        ),
        *content_cols,
    )

    def count_samples_up_to(position: Column) -> Column:
        random_offset = F.pmod(F.xxhash64(*stratum_cols, F.lit(seed)), stratum_size)
        return F.call_function(
            "div",
            position * F.least(stratum_size, F.lit(size)) + random_offset,
            stratum_size,
        )

    def count_preceding_rows(*order_by: str, partition_by: list[str]) -> Column:
        return (
            F.sum(row_count).over(Window.partitionBy(*partition_by).orderBy(*order_by))
            - row_count
        )

    sample_count = count_samples_up_to(row_offset + row_count) - count_samples_up_to(
        row_offset
    )
    sampled_buckets = (
        bucketed_rows.groupBy(*stratum_cols, "slice")
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "stratum_rows", F.sum(row_count).over(Window.partitionBy(*stratum_cols))
        )
        .withColumn("before", count_preceding_rows("slice", partition_by=stratum_cols))
        .filter(sample_count > 0)
        .drop("copies")
    )
    return (
        join_lookup(
            bucketed_rows, materialize(sampled_buckets), [*stratum_cols, "slice"]
        )
        .groupBy(*sampled_buckets.columns, *content_cols)
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "before",
            row_offset
            + count_preceding_rows(
                *content_cols, partition_by=[*stratum_cols, "slice"]
            ),
        )
        .withColumn(
            "pick", F.explode(F.array_repeat(F.lit(True), sample_count.cast("int")))
        )
        .withColumn("landing_month", format_month("landing_month"))
        .select(*stratum_cols, stratum_size, *content_cols)
    )
