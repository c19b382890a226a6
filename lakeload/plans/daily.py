"""The daily load: land, catalog, transform, catalog, validate and report, in one application."""

import datetime as dt
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.operators.validation import validation_summary
from lakeload.plans.audit import RunJournal, RunRecord, read_audit, record_run
from lakeload.plans.transform import csv_to_parquet
from lakeload.sources import storage
from lakeload.sources.catalog import read_table, register_table
from lakeload.sources.crawler import refresh_csv_table
from lakeload.sources.csv_files import LOSSLESS, land_csv
from lakeload.sources.results import store_result
from lakeload.sources.tables import completed_at, get_standby_folder
from lakeload.workspace import create_literal_df

log = logging.getLogger(__name__)

STEPS = ("land", "catalog_raw", "transform", "catalog_output", "validate")


@dataclass(frozen=True)
class LoadConfig:
    """Storage locations and validation settings for a daily load.

    Raw files are registered as ``<database>.input`` and cleaned rows as ``<database>.output``.
    With ``strict``, a non-numeric amount fails the run; otherwise it is only counted.
    ``csv_options`` are the reader options for raw files written by external producers.
    """

    raw_path: str
    output_path: str
    results_path: str
    audit_path: str
    database: str
    run_id: str
    run_date: dt.date = field(default_factory=dt.date.today)
    pipeline: str = "daily_load"
    strict: bool = True
    csv_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def raw_table(self) -> str:
        return f"{self.database}.input"

    @property
    def output_table(self) -> str:
        return f"{self.database}.output"


class LoadFailed(RuntimeError):
    """Raised when an attempt fails, after its ``record`` has been written to the audit table."""

    def __init__(self, record: RunRecord):
        super().__init__(record.message())
        self.record = record


class ValidationError(ValueError):
    """Raised when the written output fails validation. ``figures`` holds the metrics to record."""

    def __init__(self, message: str, metrics: dict[str, Any]):
        super().__init__(message)
        self.figures = metrics


def run_pipeline(
    spark: SparkSession,
    config: LoadConfig,
    data: DataFrame | None = None,
    resume: bool = True,
    before_step: Callable[[str], None] | None = None,
    notify: Callable[[RunRecord], None] | None = None,
) -> RunRecord:
    """Execute one run attempt, append its record to the audit table and return the record.

    If given, ``data`` first overwrites the raw directory. A failed or interrupted run resumes at
    its first incomplete step and needs no state from the previous process, including its catalog.
    The run restarts from the beginning if ``data`` is given, ``resume`` is false, or the run has
    already completed.

    ``before_step`` is called with each step's name. ``notify`` is called with the record on both
    success and failure; a failure is then raised as :class:`LoadFailed`.
    """
    output_paths = config.output_path, config.results_path, config.audit_path
    storage.require_disjoint_paths(spark, config.raw_path, *output_paths)
    run = _PipelineRun(spark, config, data)
    run.begin(resume and data is None)
    cause = None
    try:
        for step in run.open_steps():
            if before_step:
                before_step(step)
            run.perform(step)
    except Exception as error:
        cause = error
    record = run.outcome(cause)
    log.log(logging.ERROR if cause else logging.INFO, record.message())
    try:
        record_run(spark, record, config.audit_path)
    finally:
        if notify:
            notify(record)
    if cause:
        raise LoadFailed(record) from cause
    return record


def run_pipeline_for_record(
    spark: SparkSession, config: LoadConfig, data: DataFrame | None = None
) -> RunRecord:
    """Like :func:`run_pipeline`, but return the record on a validation failure instead of raising."""
    try:
        return run_pipeline(spark, config, data)
    except LoadFailed as error:
        if isinstance(error.__cause__, ValidationError):
            return error.record
        raise


class _PipelineRun:
    """The steps of a single run. Each step reads upstream results from the journal."""

    def __init__(self, spark: SparkSession, config: LoadConfig, data: DataFrame | None):
        self.spark = spark
        self.config = config
        self.data = data
        self.journal = RunJournal(
            spark, config.audit_path, config.pipeline, config.run_id
        )

    def open_steps(self) -> list[str]:
        return [step for step in STEPS if step not in self.journal.steps]

    def perform(self, step: str) -> None:
        self.journal.finish_step(step, getattr(self, step)())

    def begin(self, resume: bool) -> None:
        if self.journal.attempt and not self._is_recorded():
            error = InterruptedError("the process ended before it could report")
            record = self.outcome(error if self.open_steps() else None)
            record_run(self.spark, record, self.config.audit_path)
        can_resume = resume and bool(self.open_steps()) and self._output_is_untouched()
        self.journal.begin_attempt(keep_steps=can_resume)

    def outcome(self, cause: Exception | None) -> RunRecord:
        config, steps = self.config, self.journal.steps
        transform_result = steps.get("transform", {})
        metrics = (
            cause.figures
            if isinstance(cause, ValidationError)
            else steps.get("validate", {})
        )
        return RunRecord(
            config.pipeline,
            config.run_id,
            config.run_date,
            self.journal.attempt,
            status="failed" if cause else "success",
            failed_step=self.open_steps()[0] if cause else None,
            error=f"{type(cause).__name__}: {cause}" if cause else None,
            rows_read=transform_result.get("rows_read"),
            rows_kept=transform_result.get("rows_kept"),
            **metrics,
        )

    def land(self) -> dict[str, Any]:
        if self.data is None:
            return {"csv_options": dict(self.config.csv_options)}
        land_csv(self.data, self.config.raw_path)
        return {"csv_options": LOSSLESS}

    def catalog_raw(self) -> dict[str, Any]:
        config = self.config
        refresh_csv_table(
            self.spark, config.raw_path, config.raw_table, **self._csv_options()
        )
        return {}

    def transform(self) -> dict[str, Any]:
        spark = self.spark
        config = self.config
        options = self._csv_options()
        output_dir = get_standby_folder(spark, config.output_table, config.output_path)
        report = csv_to_parquet(
            spark, config.raw_path, output_dir, config.run_date, staged=False, **options
        )
        return {
            "folder": output_dir,
            "completed_at": completed_at(spark, output_dir),
            "schema": report.schema.jsonValue(),
            "rows_read": report.rows_read,
            "rows_kept": report.rows_kept,
        }

    def catalog_output(self) -> dict[str, Any]:
        transform_result = self.journal.steps["transform"]
        schema = StructType.fromJson(transform_result["schema"])
        register_table(
            self.spark, self.config.output_table, transform_result["folder"], schema
        )
        return {}

    def validate(self) -> dict[str, Any]:
        spark, config = self.spark, self.config
        if not spark.catalog.tableExists(config.output_table):
            self.catalog_output()
        summary_df = validation_summary(
            read_table(spark, config.output_table), strict=False
        )
        (row,) = summary_df.collect()
        result = store_result(
            create_literal_df(spark, [row], summary_df.schema), config.results_path
        )
        metrics = {**row.asDict(), "result_path": result.path}

        rows_kept = self.journal.steps["transform"]["rows_kept"]
        if row.total_records != rows_kept:
            message = f"{rows_kept} rows were written but the table has {row.total_records} stamped"
        elif not row.total_records:
            message = "no row was loaded"
        elif config.strict and row.bad_amounts:
            message = f"{row.bad_amounts} amounts are not numeric"
        else:
            return metrics
        if config.strict:
            metrics |= {"unique_customers": None, "total_amount": None}
        raise ValidationError(message, metrics)

    def _csv_options(self) -> dict[str, str]:
        return self.journal.steps["land"]["csv_options"]

    def _is_recorded(self) -> bool:
        is_current_attempt = (
            (F.col("pipeline") == self.config.pipeline)
            & (F.col("run_id") == self.config.run_id)
            & (F.col("attempt") == self.journal.attempt)
        )
        return (
            not read_audit(self.spark, self.config.audit_path)
            .filter(is_current_attempt)
            .isEmpty()
        )

    def _output_is_untouched(self) -> bool:
        """Return whether this run's output, if any, has not been overwritten by another run."""
        transform_result = self.journal.steps.get("transform")
        return (
            not transform_result
            or completed_at(self.spark, transform_result["folder"])
            == transform_result["completed_at"]
        )
