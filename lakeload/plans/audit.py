"""Daily run tracking: an audit table of finished attempts and a journal of step progress."""

import datetime as dt
import json
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from lakeload.sources import storage
from lakeload.sources.parquet_files import append_parquet, read_parquet_or_empty
from lakeload.workspace import create_literal_df

AUDIT_SCHEMA = (
    "pipeline string, run_id string, run_date date, attempt int, status string, "
    "failed_step string, error string, rows_read bigint, rows_kept bigint, total_records bigint, "
    "unique_customers bigint, total_amount double, bad_amounts bigint, result_path string, "
    "recorded_at timestamp"
)


@dataclass(frozen=True)
class RunRecord:
    """Audit record for one run attempt. Metrics the attempt did not compute are ``None``."""

    pipeline: str
    run_id: str
    run_date: dt.date
    attempt: int
    status: str
    failed_step: str | None = None
    error: str | None = None
    rows_read: int | None = None
    rows_kept: int | None = None
    total_records: int | None = None
    unique_customers: int | None = None
    total_amount: float | None = None
    bad_amounts: int | None = None
    result_path: str | None = None
    recorded_at: dt.datetime = field(
        default_factory=lambda: dt.datetime.now(dt.timezone.utc)
    )

    def message(self) -> str:
        """Format the outcome as a notification message."""
        prefix = f"{self.pipeline}: run {self.run_id} for {self.run_date}, attempt {self.attempt},"
        if self.status != "success":
            return f"{prefix} failed at {self.failed_step}: {self.error}"
        return (
            f"{prefix} loaded {self.rows_kept} of {self.rows_read} rows from "
            f"{self.unique_customers} customers, with a total amount of {self.total_amount}"
        )


def record_run(spark: SparkSession, record: RunRecord, path: str) -> None:
    """Append the record to the audit table at ``path``.

    Each pipeline appends to its own partition, so different pipelines can write concurrently.
    """
    record_df = create_literal_df(spark, [asdict(record).values()], AUDIT_SCHEMA).drop(
        "pipeline"
    )
    append_parquet(record_df, f"{path}/pipeline={quote(record.pipeline, safe='')}")


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from the audit table at ``path``."""
    return read_parquet_or_empty(spark, path, AUDIT_SCHEMA)


class RunJournal:
    """Checkpoint a run's progress to storage so that it survives a process restart.

    Each update writes the full state to a new sequentially numbered file. Two processes working on
    the same run would claim the same sequence number, so the second write fails.
    """

    def __init__(
        self, spark: SparkSession, audit_path: str, pipeline: str, run_id: str
    ):
        self._spark = spark
        self._folder = (
            f"{audit_path}/_journal/{quote(pipeline, safe='')}/{quote(run_id, safe='')}"
        )
        entries = [
            name for name in storage.list_names(spark, self._folder) if name.isdigit()
        ]
        self._entries = int(entries[-1]) if entries else 0
        state = {"attempt": 0, "steps": {}}
        if entries:
            state = json.loads(
                storage.read_marker(spark, f"{self._folder}/{entries[-1]}")
            )
        self.attempt: int = state["attempt"]
        self.steps: dict[str, dict[str, Any]] = state["steps"]

    def begin_attempt(self, keep_steps: bool) -> None:
        """Start a new attempt, clearing completed steps unless ``keep_steps`` is set."""
        self.attempt += 1
        if not keep_steps:
            self.steps = {}
        self._save()

    def finish_step(self, step: str, metadata: dict[str, Any]) -> None:
        """Mark ``step`` as complete and save the ``metadata`` that downstream steps need."""
        self.steps[step] = metadata
        self._save()

    def _save(self) -> None:
        self._entries += 1
        state = json.dumps({"attempt": self.attempt, "steps": self.steps})
        storage.write_marker(self._spark, f"{self._folder}/{self._entries:06d}", state)
