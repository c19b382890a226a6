"""Schemas and readers for a data folder's standard datasets, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from lakeload.functions.fields import TRANSACTION_FIELDS, PROCESSED_DATE_COLUMN
from lakeload.sources.file_streams import read_file_stream

_TRANSACTION_SCHEMA = ", ".join(f"{name} string" for name in TRANSACTION_FIELDS)
_ATTEMPT_SCHEMA = (
    "attempt_id bigint, flow string, run_id string, run_date date, task_no int, "
    "task_name string, try_number int, state string, started_at timestamp_ntz, "
    "ended_at timestamp_ntz, error string"
)

SCHEMAS = {
    # All raw zone records, parsed into fields but not cleaned.
    "raw_transactions": f"{_TRANSACTION_SCHEMA}, file_id bigint, landed_at timestamp_ntz",
    # File listing of the raw zone.
    "raw_files": (
        "file_id bigint, object_key string, sender string, size_bytes bigint, "
        "last_modified timestamp_ntz"
    ),
    # State of the processed table after previous loads.
    "stored_transactions": f"{_TRANSACTION_SCHEMA}, {PROCESSED_DATE_COLUMN} date",
    # A wider, all-string export that includes the sender's own processed date column.
    "extended_transactions": (
        f"{_TRANSACTION_SCHEMA}, quantity string, tax_rate string, is_gift string, paid_at string, "
        f"store_code string, receipt_no string, ship_date string, note string, {PROCESSED_DATE_COLUMN} string"
    ),
    # One row per CSV file upload, including the full file content.
    "csv_uploads": "upload_id bigint, object_key string, put_at timestamp_ntz, body string",
    # Scheduler log, one row per task attempt.
    "task_attempts": _ATTEMPT_SCHEMA,
    # Scheduler log for flows that allow concurrent runs.
    "rerun_attempts": _ATTEMPT_SCHEMA,
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the dataset's file or folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the dataset with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the dataset as a file stream."""
    # The file source treats a plain path as a folder; a glob can also match a single file.
    pattern = f"{data_dir.rstrip('/')}/{{{name}.parquet}}"
    return read_file_stream(spark, pattern, "parquet", SCHEMAS[name])
