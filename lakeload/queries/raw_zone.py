"""Jobs that land, read, validate and catalog CSV files."""

from pyspark.sql import DataFrame, SparkSession

from lakeload.operators.csv_audit import audit_headers
from lakeload.operators.csv_repair import repair_lines
from lakeload.plans.delivery import export_delivery
from lakeload.plans.quarantine import quarantine_malformed_lines
from lakeload.plans.recovery import recover_replaced_rows
from lakeload.plans.zone_crawl import crawl_zone
from lakeload.queries.context import Sandbox
from lakeload.sources.crawler import catalog_csv
from lakeload.sources.csv_files import LOSSLESS, land_csv, read_csv
from lakeload.sources.datasets import read_dataset
from lakeload.sources.raw_zone import land_objects
from lakeload.sources.uploads import parse_rows_by_header, parse_rows_by_position


def land_raw_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each object key's latest upload to a file; list the files with size and checksum."""
    uploads = read_dataset(spark, data_dir, "csv_uploads")
    return land_objects(uploads, Sandbox(spark, "land_objects").path("zone"))


def recover_overwritten_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the transactions found only in overwritten files under ``input/``."""
    uploads = read_dataset(spark, data_dir, "csv_uploads")
    return recover_replaced_rows(
        uploads, "input", Sandbox(spark, "recover").path("recovered")
    )


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extended transactions to CSV and read them back."""
    path = Sandbox(spark, "csv_export").path("input")
    land_csv(read_dataset(spark, data_dir, "extended_transactions"), path)
    return read_csv(spark, path, **LOSSLESS)


def export_sized_delivery(
    spark: SparkSession, data_dir: str, max_bytes: int = 2**18
) -> DataFrame:
    """Export the extended transactions to CSV files capped at ``max_bytes``, and list the files."""
    feed = read_dataset(spark, data_dir, "extended_transactions")
    return export_delivery(feed, Sandbox(spark, "delivery").path("delivery"), max_bytes)


def crawl_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the extended transactions as CSV, register the table, and return the inferred types."""
    sandbox = Sandbox(spark, "crawl_raw")
    path = sandbox.path("input")
    land_csv(read_dataset(spark, data_dir, "extended_transactions"), path)
    return catalog_csv(spark, path, sandbox.table("input"), **LOSSLESS)


def crawl_zone_into_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register one table per CSV layout in the latest uploads, and return the column metadata."""
    sandbox = Sandbox(spark, "crawl_zone")
    uploads = read_dataset(spark, data_dir, "csv_uploads")
    return crawl_zone(uploads, sandbox.database(), sandbox.path("tables"))


def read_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every upload's data lines into five fields by position, as the transform does."""
    return parse_rows_by_position(read_dataset(spark, data_dir, "csv_uploads"))


def read_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every upload's data lines, matching the five fields by header name."""
    return parse_rows_by_header(read_dataset(spark, data_dir, "csv_uploads"))


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's separator and whether it has the expected header."""
    return audit_headers(read_dataset(spark, data_dir, "csv_uploads"))


def malformed_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the lines that a load would pad, truncate or misread as data."""
    uploads = read_dataset(spark, data_dir, "csv_uploads")
    return quarantine_malformed_lines(
        uploads, Sandbox(spark, "malformed_lines").path("quarantine")
    )


def repair_broken_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every upload's data lines, repaired where possible, with the repairs applied."""
    return repair_lines(read_dataset(spark, data_dir, "csv_uploads"))
