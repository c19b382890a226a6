"""The transform job: clean raw text records, add ``processed_date`` and write Parquet."""

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.functions.fields import TRANSACTION_FIELDS
from lakeload.operators.cleaning import clean
from lakeload.sources import storage
from lakeload.sources.csv_files import read_csv
from lakeload.sources.parquet_files import write_parquet
from lakeload.sources.uploads import (
    get_latest_uploads,
    filter_directly_in,
    split_into_chunks,
    parse_rows_by_position,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Destination, row counts and output schema of a load."""

    destination: str
    rows_read: int
    rows_kept: int
    schema: StructType

    @property
    def rows_dropped(self) -> int:
        return self.rows_read - self.rows_kept

    def output(self, spark: SparkSession) -> DataFrame:
        """Read the written rows back from the destination."""
        return spark.read.schema(self.schema).parquet(self.destination)


def clean_to_parquet(
    df: DataFrame, destination: str, as_of: dt.date | None = None, staged: bool = True
) -> LoadReport:
    """Clean ``df``, add ``processed_date`` and overwrite ``destination`` with the result.

    Both row counts are observed during the write, so the input is read only once. If ``staged`` is
    true, a failed load preserves the previous output.
    """
    observation = Observation()
    cleaned_df = clean(df.observe(observation, F.count("*").alias("rows")), as_of)
    rows_kept = write_parquet(cleaned_df, destination, staged=staged)
    report = LoadReport(
        destination, observation.get["rows"], rows_kept, cleaned_df.schema
    )
    log.info(
        "read %d rows and kept %d in %s as %s",
        report.rows_read,
        report.rows_kept,
        destination,
        report.schema.simpleString(),
    )
    return report


def csv_to_parquet(
    spark: SparkSession,
    source: str,
    destination: str,
    as_of: dt.date | None = None,
    staged: bool = True,
    **options: str,
) -> LoadReport:
    """Load a folder of CSV files with any schema into unpartitioned Parquet, without a shuffle.

    Column names come from the header and values remain strings. Rows with any missing value are
    dropped, and the rest get ``as_of`` (default: today) as ``processed_date``. ``options`` are
    passed to the CSV reader.
    """
    storage.require_disjoint_paths(spark, source, destination)
    return clean_to_parquet(
        read_csv(spark, source, **options), destination, as_of, staged
    )


def uploads_to_parquet(
    uploads: DataFrame, folder: str, destination: str, as_of: dt.date | None = None
) -> LoadReport:
    """Load the latest upload of each file directly in ``folder``, parsing fields by position."""
    latest_df = get_latest_uploads(filter_directly_in(uploads, folder))
    parsed_df = parse_rows_by_position(
        split_into_chunks(latest_df), keep=["upload_id"]
    ).select(*TRANSACTION_FIELDS)
    return clean_to_parquet(parsed_df, destination, as_of)
