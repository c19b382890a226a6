"""Crawl folders to infer and register their schemas and to inventory their files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.functions.fields import quoted
from lakeload.functions.types import infer_type, candidate_type_mask
from lakeload.sources import storage
from lakeload.sources.catalog import register_table
from lakeload.sources.csv_files import read_csv, reader_options
from lakeload.sources.listing import list_files, decode_uri_path
from lakeload.sources.recrawl import crawl_changes
from lakeload.sources.task_files import for_each_file, is_arrow_accessible
from lakeload.workspace import create_literal_df

_GLIMPSE_VALUES = 50_000


def build_schema(types: dict[str, str]) -> StructType:
    """Build a schema from a mapping of column names to type names."""
    return StructType.fromDDL(
        ", ".join(f"{quoted(name)} {dtype}" for name, dtype in types.items())
    )


def catalog_csv(
    spark: SparkSession, path: str, table: str, **options: str
) -> DataFrame:
    """Register a CSV folder as a table with inferred column types and return a column summary.

    Inference scans every value, since a single non-numeric value rules out a numeric type.
    Folders named ``name=value`` become partitions. Returns ``position``, ``column_name``,
    ``data_type`` and ``filled`` (the number of non-empty values).
    """
    raw_df = read_csv(spark, path, **options)
    inferred = _infer_column_types(raw_df, raw_df.columns)
    _register_csv(
        spark, path, table, {name: dtype for name, dtype, _ in inferred}, options
    )
    return create_literal_df(
        spark,
        [(position, *column) for position, column in enumerate(inferred, start=1)],
        "position int, column_name string, data_type string, filled bigint",
    )


def refresh_csv_table(
    spark: SparkSession, path: str, table: str, **options: str
) -> None:
    """Register the same types as :func:`catalog_csv`, avoiding a full scan where possible.

    A column whose values in the first rows have no common type must be a string, regardless of
    later values. Only the remaining columns are scanned in full.
    """
    df = read_csv(spark, path, **options)
    masks_df = _unpivot_values(df, df.columns).select(
        "index", candidate_type_mask(F.col("value"))
    )
    common_masks = dict.fromkeys(range(len(df.columns)), -1)
    for index, mask in masks_df.take(_GLIMPSE_VALUES):
        common_masks[index] &= mask
    to_scan = [name for index, name in enumerate(df.columns) if common_masks[index]]
    types = (
        {name: dtype for name, dtype, _ in _infer_column_types(df, to_scan)}
        if to_scan
        else {}
    )
    _register_csv(
        spark, path, table, dict.fromkeys(df.columns, "string") | types, options
    )


def _unpivot_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to non-empty (``index``, ``value``) rows, so one expression covers all columns."""
    string_cols = [F.col(quoted(name)).cast("string") for name in columns]
    cells = F.posexplode(F.array(*string_cols)).alias("index", "value")
    return df.select(cells).filter(F.col("value") != "")


def _infer_column_types(
    df: DataFrame, columns: Sequence[str]
) -> list[tuple[str, str, int]]:
    """Return the name, inferred type and non-empty value count of each given column."""
    grouped = _unpivot_values(df, columns).groupBy("index")
    stats = grouped.agg(infer_type(F.col("value")), F.count("*")).collect()
    stats_by_index = {
        index: (dtype, value_count) for index, dtype, value_count in stats
    }
    return [
        (name, *stats_by_index.get(index, ("string", 0)))
        for index, name in enumerate(columns)
    ]


def _register_csv(
    spark: SparkSession,
    path: str,
    table: str,
    types: dict[str, str],
    options: dict[str, str],
) -> None:
    partition_by = [name for name in partition_columns(spark, path) if name in types]
    schema = build_schema(types)
    register_table(
        spark, table, path, schema, "csv", partition_by, reader_options(**options)
    )


def catalog_parquet(
    spark: SparkSession, path: str, table: str, state_path: str | None = None
) -> DataFrame:
    """Register a Parquet folder as a table with its merged schema and its partitions.

    Spark merges the footers on the executors. Conflicting column types fail the crawl and leave
    any existing table unchanged. Returns ``position``, ``column_name`` and ``data_type``.

    Pass ``state_path`` to crawl incrementally. Only changes are then read and registered, and
    partition columns are strings; see :func:`crawl_changes`.
    """
    if state_path:
        crawl_changes(spark, path, table, state_path)
        schema = spark.table(table).schema
    else:
        schema = spark.read.option("mergeSchema", True).parquet(path).schema
        register_table(
            spark, table, path, schema, partition_by=partition_columns(spark, path)
        )
    return create_literal_df(
        spark,
        [
            (n, field.name, field.dataType.simpleString())
            for n, field in enumerate(schema, start=1)
        ],
        "position int, column_name string, data_type string",
    )


def partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Return partition column names from ``name=value`` folders under ``path``, outermost first."""
    folder = storage.find_subfolder(spark, path, "[!_.]*=*")
    if folder is None:
        return []
    return [folder.partition("=")[0], *partition_columns(spark, f"{path}/{folder}")]


def file_inventory(
    spark: SparkSession, path: str, format: str, **options: str
) -> DataFrame:
    """List a ``"csv"`` or ``"parquet"`` folder's files with size, modification time and row count.

    The folder is listed on the executors, so empty files, header-only files and files excluded by
    the reader ``options`` are included with 0 rows. Files may have different schemas.

    Parquet row counts are read from the footers, also on the executors, so the file list is never
    collected. Truncated or non-Parquet files then have a null ``row_count``. CSV rows are counted
    with Spark's reader. Parquet falls back to that too if ``options`` other than
    ``recursiveFileLookup`` are given, or if only the JVM can access the file system.
    """
    files_df = list_files(
        spark, path, str(options.get("recursiveFileLookup")).lower() == "true"
    )
    can_use_footers = format == "parquet" and options.keys() <= {"recursiveFileLookup"}
    if can_use_footers and is_arrow_accessible(spark, path):
        return _count_rows_from_footers(files_df, path).drop("name")

    # Counting needs no column values, so a placeholder schema avoids inference and conflicts.
    if format == "csv":
        options = reader_options(**options) | {"enforceSchema": "true"}
    rows_df = spark.read.options(**options).load(path, format, "_unread string")
    counts_df = rows_df.groupBy(F.col("_metadata.file_path")).agg(
        F.count("*").alias("row_count")
    )
    files_df, counts_df = (
        df.withColumn("name", decode_uri_path(F.col("file_path")))
        for df in (files_df, counts_df)
    )
    inventory_df = files_df.join(counts_df.drop("file_path"), "name", "left")
    return inventory_df.drop("name").fillna(0, "row_count")


def _count_rows_from_footers(files_df: DataFrame, path: str) -> DataFrame:
    is_file = storage.is_file(files_df.sparkSession, path)

    def count_rows(row, file_system, root):
        import pyarrow as pa
        import pyarrow.parquet as pq

        if not row["size_bytes"]:
            return {"row_count": 0}
        file_path = root if is_file else f"{root}/{row['name']}"
        try:
            return {
                "row_count": pq.read_metadata(
                    file_path, filesystem=file_system
                ).num_rows
            }
        except pa.ArrowInvalid:
            return {"row_count": None}

    return for_each_file(files_df, [path], count_rows, "row_count bigint")


def profile_column_completeness(table: DataFrame) -> DataFrame:
    """Return the data type, total row count and non-null count of each column."""
    total, *counts = table.agg(
        F.count("*"), *map(F.count, map(quoted, table.columns))
    ).collect()[0]
    return create_literal_df(
        table.sparkSession,
        [
            (name, dtype, total, count)
            for (name, dtype), count in zip(table.dtypes, counts)
        ],
        "column_name string, data_type string, total_rows bigint, non_null_rows bigint",
    )
