"""Helpers for building test inputs and comparing results."""

import datetime as dt
import math
import re
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.sources.datasets import SCHEMAS, dataset_path
from lakeload.workspace import create_literal_df

DAY = dt.date(2025, 2, 1)
NOON = dt.datetime(2024, 3, 5, 12)
INJECTED_FAULT_MESSAGE = "fault made up for the test"


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def to_multiset(rows) -> Counter:
    """Return the rows as a multiset, ignoring order but preserving duplicate counts."""
    return Counter(
        collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows)
    )


def sale(id, customer="C1", amount="1.00", product="Lamp", date="2024-03-01") -> tuple:
    return str(id), customer, amount, product, date


def make_raw_df(spark: SparkSession, rows) -> DataFrame:
    """Build raw transactions from five-field tuples with an optional file ID and landing time."""
    padded_rows = [(*row, *(1, NOON)[len(row) - 5 :]) for row in rows]
    return create_literal_df(spark, padded_rows, SCHEMAS["raw_transactions"])


def make_stored_df(spark: SparkSession, rows) -> DataFrame:
    return create_literal_df(spark, rows, SCHEMAS["stored_transactions"])


def make_uploads_df(spark: SparkSession, files) -> DataFrame:
    """Build CSV uploads from ``(key, body)`` pairs, numbered from 1 in arrival order."""
    rows = [(n, key, NOON, body) for n, (key, body) in enumerate(files, start=1)]
    return create_literal_df(spark, rows, SCHEMAS["csv_uploads"])


def with_failing_partition(df: DataFrame) -> DataFrame:
    """Return ``df`` with an extra partition whose task raises an error."""
    error = F.raise_error(F.concat(F.lit(INJECTED_FAULT_MESSAGE), "id"))
    columns = [error.cast(field.dataType).alias(field.name) for field in df.schema]
    return df.union(df.sparkSession.range(0, 1, 1, 1).select(*columns))


def write_files(folder: Path, **texts: str) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in texts.items():
        (folder / f"{name}.csv").write_bytes(text.encode())
    return str(folder)


def get_parquet_mtimes(folder) -> dict[str, int]:
    """Map each Parquet part file under ``folder`` to its modification time in nanoseconds."""
    return {
        str(file): file.stat().st_mtime_ns
        for file in Path(folder).rglob("part-*.parquet")
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def query_duckdb(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(dataset_path(data_dir, name)).create_view(name)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB result, ignoring row order.

    Doubles are compared with a tolerance because summation order affects rounding.
    """
    column_names, expected = query_duckdb(data_dir, sql)
    assert df.columns == column_names

    def sort_key(row: tuple) -> list[str]:
        return [repr(value) for value in row if not isinstance(value, float)]

    actual = collect_rows(df)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted


def parse_amount(text: str | None) -> float | None:
    """Parse a finite numeric amount, or return None. Pure-Python reference implementation."""
    number_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    if text is None or not re.fullmatch(number_pattern, text.strip(" ")):
        return None
    return float(text) if math.isfinite(float(text)) else None


def parse_date(text: str | None) -> dt.date | None:
    """Parse a valid YYYY-MM-DD date, or return None. Pure-Python reference implementation."""
    if text is None or not re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None
