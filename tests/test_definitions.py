"""Tests that compare the built-in jobs with their reference SQL definitions."""

import pytest

from lakeload.queries.definitions import load_sql_definitions
from lakeload.queries.index import discover_jobs
from tests.support import assert_matches_sql

JOBS = discover_jobs()
SQL_DEFINITIONS = load_sql_definitions()
# Jobs that choose their execution plan based on input size.
SIZE_AWARE = [
    "amount_drift_by_month",
    "amount_outliers",
    "conflicting_transaction_ids",
    "duplicate_files",
    "merge_product_spellings",
    "overlapping_file_groups",
    "task_reliability",
    "transaction_id_gaps",
]


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, SQL_DEFINITIONS[name])


@pytest.mark.parametrize("name", SIZE_AWARE)
def test_large_input_plan_matches_reference_sql(spark, awkward_dir, as_if_large, name):
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), awkward_dir, SQL_DEFINITIONS[name]
    )


@pytest.mark.parametrize("name", sorted(JOBS.keys() - SQL_DEFINITIONS.keys()))
def test_job_without_reference_sql_handles_empty_input(spark, empty_dir, name):
    expected_row_counts = {
        "strict_load_outcomes": 2,
        "file_inventory": 2,
        "forecast_daily_rows": 28,
    }
    assert JOBS[name](spark, empty_dir).count() == expected_row_counts.get(name, 0)
