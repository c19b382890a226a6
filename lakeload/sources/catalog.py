"""Register folders as catalog tables.

All tables are external, so re-registering or dropping one never modifies its data files.
"""

import itertools
import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeload.functions.fields import quoted
from lakeload.settings import session_settings
from lakeload.sources import storage

_PARTITIONS_PER_CALL = 100
# Disable variable substitution: column names come from the data and could contain ${env:HOME}.
_NO_SUBSTITUTION_CONF = {"spark.sql.variable.substitute": "false"}


@dataclass(frozen=True)
class TableMetadata:
    """Catalog metadata for an external table."""

    location: str
    format: str
    partition_by: tuple[str, ...]
    options: dict[str, str]


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by its qualified or unqualified name."""
    return spark.table(name)


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create the database if it does not exist."""
    if spark.catalog.databaseExists(name):
        return
    statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)"
    if location:
        spark.sql(
            f"{statement} LOCATION :location", {"name": name, "location": location}
        )
    else:
        spark.sql(statement, {"name": name})


def get_table_metadata(spark: SparkSession, table: str) -> TableMetadata | None:
    """Return the table's metadata, or ``None`` if the table does not exist.

    Raises ``ValueError`` for views and managed tables: dropping a managed table deletes its files.
    """
    if not spark.catalog.tableExists(table):
        return None
    describe_df = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:table) AS JSON", {"table": table}
    )
    table_info = json.loads(describe_df.collect()[0][0])
    if table_info.get("type") != "EXTERNAL":
        raise ValueError(f"{table} is not an external table, so it is left alone")
    options = table_info.get("storage_properties", {})
    return TableMetadata(
        location=storage.qualify_path(spark, table_info["location"]),
        format=table_info.get("provider", "").lower(),
        partition_by=tuple(table_info.get("partition_columns", ())),
        options={key: value for key, value in options.items() if key != "path"},
    )


def require_table_metadata(spark: SparkSession, table: str) -> TableMetadata:
    """Return the table's metadata, raising ``ValueError`` if the table does not exist."""
    metadata = get_table_metadata(spark, table)
    if metadata is None:
        raise ValueError(f"{table} is not in the catalog")
    return metadata


def register_table(
    spark: SparkSession,
    table: str,
    path: str,
    schema: StructType,
    format: str = "parquet",
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Register ``table`` over the files currently in ``path``, creating its database if needed.

    If only the files or location of an unpartitioned table changed, it is updated atomically, so
    readers never see a missing table. Otherwise a staging table is created with all its partitions
    and then swapped in for the existing table.
    """
    database, _, _ = table.rpartition(".")
    if database:
        create_database(spark, database)
    target = TableMetadata(
        storage.qualify_path(spark, path),
        format,
        tuple(partition_by),
        dict(options or {}),
    )
    current = get_table_metadata(spark, table)
    if current and _only_location_differs(
        current, target, spark.table(table).schema, schema
    ):
        spark.sql(
            "ALTER TABLE IDENTIFIER(:table) SET LOCATION :location",
            {"table": table, "location": target.location},
        )
        spark.catalog.refreshTable(table)
        return
    if not (current or partition_by):
        _create_table(spark, table, target, schema)
        return
    staging_table = f"{table}_staged_{uuid.uuid4().hex[:8]}"
    try:
        _create_table(spark, staging_table, target, schema)
        _switch(spark, staging_table, table)
    finally:
        drop_table(spark, staging_table)


def _switch(spark: SparkSession, staged: str, table: str) -> None:
    """Rename the ``staged`` table to ``table``, restoring the original table on failure."""

    def rename(old: str, new: str) -> None:
        spark.sql(
            "ALTER TABLE IDENTIFIER(:old) RENAME TO IDENTIFIER(:new)",
            {"old": old, "new": new},
        )

    if not spark.catalog.tableExists(table):
        rename(staged, table)
        return
    backup_table = f"{staged}_old"
    rename(table, backup_table)
    try:
        rename(staged, table)
    except BaseException:
        rename(backup_table, table)
        raise
    drop_table(spark, backup_table)


def _create_table(
    spark: SparkSession, table: str, wanted: TableMetadata, schema: StructType
) -> None:
    partition_sql = ", ".join(map(quoted, wanted.partition_by))
    options_sql = ", ".join(
        f"{quoted(key)} = :option{n}" for n, key in enumerate(wanted.options)
    )
    statement = (
        f"CREATE TABLE IDENTIFIER(:table) ({schema.toNullable().toDDL()})"
        + f" USING {quoted(wanted.format)}"
        + (f" OPTIONS ({options_sql})" if options_sql else "")
        + (f" PARTITIONED BY ({partition_sql})" if partition_sql else "")
        + " LOCATION :location"
    )
    params = {
        f"option{n}": str(value) for n, value in enumerate(wanted.options.values())
    }
    with session_settings(spark, _NO_SUBSTITUTION_CONF):
        spark.sql(statement, {"table": table, "location": wanted.location, **params})
    if partition_sql:
        spark.catalog.recoverPartitions(table)


def add_columns(spark: SparkSession, table: str, columns: StructType) -> None:
    """Append columns to the table schema, preserving its registered partitions."""
    if columns:
        statement = f"ALTER TABLE IDENTIFIER(:table) ADD COLUMNS ({columns.toNullable().toDDL()})"
        with session_settings(spark, _NO_SUBSTITUTION_CONF):
            spark.sql(statement, {"table": table})


def add_partitions(spark: SparkSession, table: str, folders: Iterable[str]) -> None:
    """Register the given ``name=value`` folders as partitions, skipping existing ones."""
    location = require_table_metadata(spark, table).location
    _alter_partitions(spark, table, "ADD IF NOT EXISTS", folders, location)


def drop_partitions(spark: SparkSession, table: str, folders: Iterable[str]) -> None:
    """Drop the given partitions from an external table without deleting their files."""
    require_table_metadata(spark, table)
    _alter_partitions(spark, table, "DROP IF EXISTS", folders)


def _alter_partitions(
    spark: SparkSession,
    table: str,
    action: str,
    folders: Iterable[str],
    location: str = "",
) -> None:
    def bind(value: str) -> str:
        params[f"value{len(params)}"] = value
        return f":value{len(params) - 1}"

    def build_clause(folder: str) -> str:
        levels = [map(unquote, level.split("=", 1)) for level in folder.split("/")]
        spec = ", ".join(f"{quoted(name)} = {bind(value)}" for name, value in levels)
        return f"PARTITION ({spec})" + (
            location and f" LOCATION {bind(f'{location}/{folder}')}"
        )

    folders = iter(folders)
    while batch := list(itertools.islice(folders, _PARTITIONS_PER_CALL)):
        params = {"table": table}
        clauses = (" " if location else ", ").join(map(build_clause, batch))
        with session_settings(spark, _NO_SUBSTITUTION_CONF):
            spark.sql(f"ALTER TABLE IDENTIFIER(:table) {action} {clauses}", params)


def list_tables_under(spark: SparkSession, database: str, folder: str) -> list[str]:
    """Return the qualified names of the database's external tables located under ``folder``."""
    root = storage.qualify_path(spark, folder) + "/"
    tables = spark.catalog.listTables(database)
    names = [
        f"{database}.{table.name}" for table in tables if table.tableType == "EXTERNAL"
    ]
    return [
        name
        for name in names
        if require_table_metadata(spark, name).location.startswith(root)
    ]


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop an external table if it exists, without deleting its files."""
    if get_table_metadata(spark, table):
        spark.sql("DROP TABLE IDENTIFIER(:table)", {"table": table})


def _only_location_differs(
    current: TableMetadata, wanted: TableMetadata, old: StructType, new: StructType
) -> bool:
    # Each partition has its own location, so SET LOCATION is not enough for a partitioned table.
    return (
        not (current.partition_by or wanted.partition_by)
        and (current.format, current.options) == (wanted.format, wanted.options)
        and old.simpleString() == new.simpleString()
    )
