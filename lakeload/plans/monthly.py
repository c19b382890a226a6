"""Load and backfill a processed table partitioned by transaction month."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.dates import month_or_unknown
from lakeload.functions.evaluation import with_columns_no_inline
from lakeload.functions.fields import TRANSACTION_FIELDS
from lakeload.operators.cleaning import clean, filter_complete_transactions
from lakeload.sources.catalog import require_table_metadata
from lakeload.sources.parquet_files import repartition_for_write, replace_partitions
from lakeload.sources.tables import replace_table

MONTH_COLUMN = "month"


def with_month(df: DataFrame) -> DataFrame:
    """Add ``month`` from the date, falling back to ``unknown`` so every row has a partition."""
    return with_columns_no_inline(df, {MONTH_COLUMN: month_or_unknown("date")})


def list_months(df: DataFrame) -> list[str]:
    """Return the sorted distinct months in ``df``. Low cardinality makes them safe to collect."""
    months_df = with_month(df.select("date").distinct()).select(MONTH_COLUMN).distinct()
    return sorted(row[MONTH_COLUMN] for row in months_df.collect())


def load_by_month(
    raw: DataFrame, table: str, destination: str, as_of: dt.date | None = None
) -> int:
    """Overwrite ``table`` with the cleaned rows, partitioned by month; return the row count."""
    cleaned_df = with_month(clean(raw.select(*TRANSACTION_FIELDS), as_of))
    return replace_table(
        repartition_for_write(cleaned_df, [MONTH_COLUMN]),
        table,
        destination,
        [MONTH_COLUMN],
    )


def backfill_months(
    raw: DataFrame, table: str, landed_since: dt.date, as_of: dt.date | None = None
) -> list[str]:
    """Rebuild and return the months with complete rows that landed on or after ``landed_since``.

    Each affected partition is rebuilt from all of its raw rows, regardless of landing time, so the
    job is idempotent. Other partitions are not touched.
    """
    spark = raw.sparkSession
    metadata = require_table_metadata(spark, table)
    if metadata.partition_by != (MONTH_COLUMN,):
        raise ValueError(f"{table} is not partitioned by {MONTH_COLUMN}")
    since = F.lit(landed_since).cast("timestamp_ntz")
    months = list_months(
        filter_complete_transactions(raw).filter(F.col("landed_at") >= since)
    )
    if months:
        backfill_df = with_month(clean(raw.select(*TRANSACTION_FIELDS), as_of)).filter(
            F.col(MONTH_COLUMN).isin(months)
        )
        replace_partitions(
            repartition_for_write(backfill_df, [MONTH_COLUMN]),
            metadata.location,
            MONTH_COLUMN,
        )
        spark.catalog.recoverPartitions(table)
    return months
