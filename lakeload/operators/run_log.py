"""Analyze daily runs using the scheduler's task log.

A run is identified by ``flow``, ``run_date`` and ``run_id``. Tasks 1 to 9 do the work, with task 9
waiting for validation. Task 10 sends a notification regardless of upstream task states.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.operators.ordered import add_running_totals

RUN_KEYS = ("flow", "run_date", "run_id")
LAST_WORK_TASK = 9
NOTIFY_TASK = 10


def _get_final_task_states(attempts: DataFrame) -> DataFrame:
    """Return the final ``state`` and attempt counts per run and task, deduplicating log rows."""
    return (
        attempts.select(*RUN_KEYS, "task_no", "try_number", "attempt_id", "state")
        .distinct()
        .groupBy(*RUN_KEYS, "task_no")
        .agg(
            F.max_by("state", F.struct("try_number", "attempt_id")).alias("state"),
            F.count("*").alias("attempts"),
            F.count_if(F.col("state") == "failed").alias("failed_attempts"),
        )
    )


def summarize_run_outcomes(attempts: DataFrame) -> DataFrame:
    """Return each run's effective status, task to resume at, notification flag and attempt counts.

    A task's state is that of its final attempt.
    """
    task_no, state = F.col("task_no"), F.col("state")
    is_success = state == "success"
    is_work_failure = task_no.between(1, LAST_WORK_TASK) & state.isin(
        "failed", "upstream_failed"
    )
    incomplete_tasks = [
        F.when(~F.bool_or((task_no == n) & is_success), n)
        for n in range(1, LAST_WORK_TASK + 1)
    ]
    resume_task_no = F.coalesce(*incomplete_tasks)
    status = (
        F.when(resume_task_no.isNull(), "success")
        .when(F.bool_or(is_work_failure), "failed")
        .otherwise("incomplete")
    )
    runs = _get_final_task_states(attempts).groupBy(*RUN_KEYS)
    return runs.agg(
        status.alias("status"),
        resume_task_no.alias("resume_task_no"),
        F.bool_or((task_no == NOTIFY_TASK) & is_success).alias("notified"),
        F.sum("attempts").alias("attempts"),
        F.sum("failed_attempts").alias("failed_attempts"),
    )


def find_unvalidated_periods(attempts: DataFrame) -> DataFrame:
    """Return each flow's maximal date ranges without validated output, up to the log's last day.

    Each validated day starts a period that lasts until the next one, and the rest of that period
    is a gap, so no date spine is needed. A flow's window partition has at most one row per day.
    """
    is_validated = (F.col("task_no") == LAST_WORK_TASK) & (F.col("state") == "success")
    daily_status = attempts.groupBy("flow", "run_date").agg(
        F.bool_or(is_validated).alias("validated")
    )
    flow_window = Window.partitionBy("flow").orderBy("run_date")
    periods = (
        daily_status.withColumn("period", F.count_if("validated").over(flow_window))
        .groupBy("flow", "period")
        .agg(
            F.min("run_date").alias("opened"),
            F.count_if(~F.col("validated")).alias("tried"),
        )
    )
    next_period_start = F.lead("opened").over(
        Window.partitionBy("flow").orderBy("period")
    )
    max_run_date = attempts.agg(F.max("run_date")).scalar()
    gaps = periods.select(
        "flow",
        F.date_add("opened", (F.col("period") > 0).cast("int")).alias("first_day"),
        F.date_sub(next_period_start, 1).alias("last_day"),
        "tried",
    ).withColumn("last_day", F.coalesce("last_day", max_run_date))
    gap_days = F.datediff("last_day", "first_day") + 1
    return gaps.filter(gap_days > 0).select(
        "flow",
        "first_day",
        "last_day",
        gap_days.alias("days"),
        (gap_days - F.col("tried")).cast("int").alias("days_without_run"),
    )


def compute_task_health(attempts: DataFrame) -> DataFrame:
    """Return failure counts, retry recoveries and successful attempt durations per task.

    A run's task is ``rescued`` if it failed at least once but finally succeeded, and ``lost`` if
    its final attempt failed. Durations are exact percentiles, for comparison with task timeouts.
    """
    state = F.col("state")
    has_failed_attempts = F.col("failed_attempts") > 0
    outcomes = (
        _get_final_task_states(attempts)
        .groupBy("task_no")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(has_failed_attempts & (state == "success")).alias("rescued"),
            F.count_if(state == "failed").alias("lost"),
        )
    )
    duration_seconds = (F.col("ended_at") - F.col("started_at")).cast("bigint")
    duration_counts = (
        attempts.filter(state == "success")
        .select("attempt_id", "task_no", duration_seconds.alias("seconds"))
        .dropna()
        .distinct()
        .groupBy("task_no", "seconds")
        .count()
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = (
            F.col("count_so_far") * 100 >= F.col("count_total") * percent
        )
        return F.min(F.when(reaches_percentile, F.col("seconds")))

    duration_stats = (
        add_running_totals(duration_counts, ["task_no"], "seconds", ["count"])
        .groupBy("task_no")
        .agg(
            percentile(50).alias("median_seconds"),
            percentile(95).alias("p95_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )
    return outcomes.join(duration_stats, "task_no", "left")


def summarize_failure_causes(attempts: DataFrame) -> DataFrame:
    """Count failed attempts by task and ``cause``, with the affected flow count and date range.

    The cause is the error's first line with numbers masked, so occurrences of the same error are
    grouped together regardless of stack trace, host or timestamp.
    """
    first_line = F.regexp_extract(F.coalesce("error", F.lit("")), r"^[^\r\n]*", 0)
    cause = F.regexp_replace(F.trim(first_line), "[0-9]+", "#")
    return (
        attempts.filter(F.col("state") == "failed")
        .select("attempt_id", "task_name", cause.alias("cause"), "flow", "run_date")
        .distinct()
        .groupBy("task_name", "cause")
        .agg(
            F.count("*").alias("attempts"),
            F.count_distinct("flow").alias("flows"),
            F.min("run_date").alias("first_day"),
            F.max("run_date").alias("last_day"),
        )
    )
