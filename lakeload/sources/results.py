"""Run SQL queries against catalog tables and save the results as CSV."""

import datetime as dt
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.fields import quoted
from lakeload.sources.csv_files import LOSSLESS, land_csv, read_csv

# String conversions for the data types that CSV does not support.
_STRING_CONVERTERS = {
    "array": F.to_json,
    "map": F.to_json,
    "struct": F.to_json,
    "variant": F.to_json,
    "binary": F.hex,
    "void": lambda column: column.cast("string"),
}


@dataclass(frozen=True)
class QueryResult:
    """A query's result rows and, if they were saved, the directory they are read back from."""

    rows: DataFrame
    path: str | None = None


def store_result(df: DataFrame, results_path: str) -> QueryResult:
    """Write ``df`` as CSV with a header to a new directory under ``results_path``.

    Directory names sort chronologically and are unique, so runs never overwrite each other. Nested
    values are serialized as JSON and binary values as hex. Duplicate column names are suffixed with
    their position.
    """
    df = _prepare_for_csv(df)
    started_at = dt.datetime.now(dt.timezone.utc)
    path = f"{results_path.rstrip('/')}/{started_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    land_csv(df, path, replace=False)
    return QueryResult(read_csv(df.sparkSession, path, df.schema, **LOSSLESS), path)


def _prepare_for_csv(df: DataFrame) -> DataFrame:
    unique_names = []
    for position, name in enumerate(df.columns, start=1):
        while name.lower() in map(str.lower, unique_names):
            name = f"{name}_{position}"
        unique_names.append(name)
    string_columns = {
        name: converter(F.col(quoted(name)))
        for name, field in zip(unique_names, df.schema)
        if (converter := _STRING_CONVERTERS.get(field.dataType.typeName()))
    }
    return df.toDF(*unique_names).withColumns(string_columns)


def run_query(
    spark: SparkSession,
    sql: str,
    output_path: str | None = None,
    args: Mapping[str, Any] | None = None,
    database: str | None = None,
) -> QueryResult:
    """Run ``sql`` and save its result under ``output_path``, if given.

    Unqualified table names resolve against ``database``. ``args`` binds ``:name`` parameters, so
    values need no quoting. Nothing is saved for statements without a result set, such as
    ``CREATE VIEW``.
    """
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database or previous_database)
    try:
        result_df = spark.sql(sql, dict(args) if args else None)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)
    return (
        store_result(result_df, output_path)
        if output_path and result_df.columns
        else QueryResult(result_df)
    )
