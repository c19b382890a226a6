"""Turn raw CSV files into clean, cataloged and validated Parquet tables with Spark.

The top-level package exports the daily load, publishing and delivery APIs. Table maintenance,
checks, reports and streaming jobs are in the subpackages.
"""

import logging

from lakeload.functions.amounts import cast_amount
from lakeload.operators.cleaning import (
    cleaning_counts,
    drop_null_rows,
    filter_not_null,
    stamp_processed_date,
)
from lakeload.operators.reconciliation import reconcile_load
from lakeload.operators.validation import (
    check_load,
    count_records,
    count_unique,
    preview,
    sum_amount,
    validation_summary,
)
from lakeload.plans.audit import RunRecord, read_audit, record_run
from lakeload.plans.daily import LoadConfig, LoadFailed, run_pipeline
from lakeload.plans.delivery import BrokenDelivery, export_delivery, verify_delivery
from lakeload.plans.publication import PublishedTable
from lakeload.plans.transform import LoadReport, csv_to_parquet
from lakeload.sources.catalog import read_table
from lakeload.sources.crawler import catalog_csv, catalog_parquet, file_inventory
from lakeload.sources.csv_files import LOSSLESS, land_csv, read_csv
from lakeload.sources.listing import list_files
from lakeload.sources.parquet_files import write_parquet
from lakeload.sources.recrawl import crawl_changes
from lakeload.sources.results import run_query
from lakeload.sources.tables import replace_table
from lakeload.streaming.ingest import ingest_new_files

__all__ = [
    "LOSSLESS",
    "BrokenDelivery",
    "LoadConfig",
    "LoadFailed",
    "LoadReport",
    "PublishedTable",
    "RunRecord",
    "cast_amount",
    "catalog_csv",
    "catalog_parquet",
    "check_load",
    "cleaning_counts",
    "count_records",
    "count_unique",
    "crawl_changes",
    "csv_to_parquet",
    "drop_null_rows",
    "export_delivery",
    "file_inventory",
    "filter_not_null",
    "ingest_new_files",
    "land_csv",
    "list_files",
    "preview",
    "read_audit",
    "read_csv",
    "read_table",
    "reconcile_load",
    "record_run",
    "replace_table",
    "run_pipeline",
    "run_query",
    "stamp_processed_date",
    "sum_amount",
    "validation_summary",
    "verify_delivery",
    "write_parquet",
]

logging.getLogger(__name__).addHandler(logging.NullHandler())
