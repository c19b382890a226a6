"""Jobs that analyze the scheduler's task log."""

from pyspark.sql import DataFrame, SparkSession

from lakeload.operators import run_log
from lakeload.operators.overlaps import find_overlapping_runs
from lakeload.sources.datasets import read_dataset


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's actual outcome and resume point, as failed runs also send notifications."""
    return run_log.summarize_run_outcomes(
        read_dataset(spark, data_dir, "task_attempts")
    )


def missed_run_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a pipeline validated nothing; missed days are never backfilled."""
    return run_log.find_unvalidated_periods(
        read_dataset(spark, data_dir, "task_attempts")
    )


def task_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures, successful retries and durations per task, to tune retries and timeouts."""
    return run_log.compute_task_health(read_dataset(spark, data_dir, "task_attempts"))


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failure causes by task, with the number of pipelines and days affected."""
    return run_log.summarize_failure_causes(
        read_dataset(spark, data_dir, "task_attempts")
    )


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concurrent runs of the same pipeline, which violate the limit of one active run."""
    return find_overlapping_runs(read_dataset(spark, data_dir, "rerun_attempts"))
