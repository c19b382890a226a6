"""Incrementally crawl a Parquet directory to keep its catalog table in sync.

The crawler state consists of a file manifest (name, size, modification time and schema fingerprint)
and the schema for each fingerprint. A crawl lists the directory on the executors and joins the
listing to the manifest. Only new and modified files are opened, and only added and removed
partitions are updated in the catalog.
"""

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from lakeload.sources import catalog, storage
from lakeload.sources.listing import list_files
from lakeload.sources.parquet_files import read_parquet_or_empty, write_parquet
from lakeload.sources.staging import finish_commit
from lakeload.sources.task_files import for_each_file
from lakeload.workspace import materialize, temporary_steps

_FILE_LIST_SCHEMA = (
    "name string, size_bytes bigint, last_modified timestamp, layout string"
)


def crawl_changes(
    spark: SparkSession, path: str, table: str, state_path: str
) -> DataFrame:
    """Sync ``table`` with the files in ``path`` and return a per-partition change summary.

    Returns one row per ``partition`` directory that has files now or had any at the last crawl,
    with its ``status`` (``added``, ``removed``, ``changed`` or ``unchanged``), the number of
    ``files``, their total ``size_bytes``, and ``files_read``, the number of files opened.

    The resulting table matches that of a full crawl: its schema is the union of the current files'
    columns, with partition columns as strings. Conflicting types fail the crawl without changing
    anything. A table missing from the catalog is re-registered from the state, and no table is
    created for an empty directory. The state is specific to this table and is written last, so an
    interrupted crawl is safe to rerun.
    """
    storage.require_disjoint_paths(spark, path, state_path)
    manifest_path = f"{state_path}/files"
    finish_commit(spark, manifest_path)
    is_first_crawl = not storage.exists(spark, manifest_path)
    with temporary_steps() as keep:
        files_df = _diff_file_listing(
            spark, path, read_parquet_or_empty(spark, manifest_path, _FILE_LIST_SCHEMA)
        )
        changed_count = F.count_if(F.col("status") != "unchanged")
        partitions = materialize(
            _summarize_partition_changes(files_df), news=changed_count
        )
        present_df = files_df.filter("is_present")
        if inferred := _infer_schema(present_df, path, state_path):
            _register_or_evolve_table(
                spark, path, table, *inferred, whole=is_first_crawl
            )
        if not is_first_crawl and (current := catalog.get_table_metadata(spark, table)):
            _update_partitions(spark, table, current, partitions.rows)
        if is_first_crawl or partitions.measures["news"]:
            write_parquet(
                present_df.select(StructType.fromDDL(_FILE_LIST_SCHEMA).names),
                manifest_path,
            )
        return keep(partitions).rows


def _diff_file_listing(spark: SparkSession, path: str, known: DataFrame) -> DataFrame:
    """Diff the listing of ``path`` against the ``known`` manifest.

    Files are flagged with ``is_present`` and ``was_present``. A modified file has one row for each.
    """

    def read_schema_fingerprint(row, file_system, root):
        import hashlib

        import pyarrow.parquet as pq

        footer = pq.read_metadata(f"{root}/{row['name']}", filesystem=file_system)
        parquet_schema = "".join(map(str, footer.schema)).encode()
        spark_schema = (footer.metadata or {}).get(
            b"org.apache.spark.sql.parquet.row.metadata", b""
        )
        return {"layout": hashlib.sha256(parquet_schema + spark_schema).hexdigest()}

    join_keys = ["name", "size_bytes", "last_modified"]
    listing_df = (
        list_files(spark, path).filter(F.col("size_bytes") > 0).select(join_keys)
    )
    joined_df = listing_df.withColumn("is_present", F.lit(True)).join(
        known.withColumn("was_present", F.lit(True)), join_keys, "full"
    )
    diff = materialize(joined_df.fillna(False), new=F.count_if(~F.col("was_present")))
    if not diff.measures["new"]:
        return diff.rows
    new_files_df = diff.rows.filter("NOT was_present").drop("layout")
    fingerprinted = materialize(
        for_each_file(new_files_df, [path], read_schema_fingerprint, "layout string")
    )
    return diff.rows.filter("was_present").unionByName(fingerprinted.rows)


def _summarize_partition_changes(files_df: DataFrame) -> DataFrame:
    is_present = F.col("is_present")
    was_present = F.col("was_present")
    status = (
        F.when(~F.bool_or(was_present), "added")
        .when(~F.bool_or(is_present), "removed")
        .when(F.bool_or(is_present != was_present), "changed")
        .otherwise("unchanged")
    )
    return files_df.groupBy(
        F.regexp_replace("name", r"/?[^/]*\z", "").alias("partition")
    ).agg(
        status.alias("status"),
        F.count_if(is_present).alias("files"),
        F.zeroifnull(F.sum(F.when(is_present, F.col("size_bytes")))).alias(
            "size_bytes"
        ),
        F.count_if(~was_present).alias("files_read"),
    )


def _infer_schema(
    files_df: DataFrame, path: str, state_path: str
) -> tuple[StructType, list[str]] | None:
    """Return the merged data schema, with columns in first-seen order, and the partition columns."""
    spark = files_df.sparkSession
    partition_cols = F.regexp_extract_all("name", F.lit("([^/=]+)=[^/]*/")).alias(
        "levels"
    )
    samples = (
        files_df.groupBy("layout", partition_cols)
        .agg(F.min("name").alias("example"))
        .collect()
    )
    if not samples:
        return None
    schema = StructType()
    for fingerprint, partition_cols, sample_file in sorted(
        samples, key=lambda row: row.example
    ):
        if partition_cols != samples[0].levels:
            raise ValueError(
                f"{sample_file} and {samples[0].example} are not partitioned alike"
            )
        schema_path = f"{state_path}/layouts/{fingerprint}"
        if not storage.exists(spark, schema_path):
            escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{path}/{sample_file}")
            storage.write_marker(
                spark, schema_path, spark.read.parquet(escaped_path).schema.json()
            )
        file_schema = StructType.fromJson(
            json.loads(storage.read_marker(spark, schema_path))
        )
        schema = _merge_types(schema, file_schema, sample_file)
    partition_names = {name.lower() for name in partition_cols}
    return (
        StructType(
            [field for field in schema if field.name.lower() not in partition_names]
        ),
        partition_cols,
    )


def _merge_types(known: DataType, other: DataType, place: str) -> DataType:
    if isinstance(known, StructType) and isinstance(other, StructType):
        fields = {field.name.lower(): field for field in known}
        for field in other:
            existing_field = fields.get(field.name.lower(), field)
            merged_type = _merge_types(
                existing_field.dataType, field.dataType, f"{field.name} in {place}"
            )
            fields[field.name.lower()] = StructField(existing_field.name, merged_type)
        return StructType(list(fields.values()))
    if isinstance(known, ArrayType) and isinstance(other, ArrayType):
        return ArrayType(_merge_types(known.elementType, other.elementType, place))
    if (
        isinstance(known, MapType)
        and isinstance(other, MapType)
        and known.keyType == other.keyType
    ):
        return MapType(
            known.keyType, _merge_types(known.valueType, other.valueType, place)
        )
    if known != other:
        raise ValueError(
            f"{place} is {other.simpleString()}, but {known.simpleString()} elsewhere"
        )
    return known


def _register_or_evolve_table(
    spark: SparkSession,
    path: str,
    table: str,
    columns: StructType,
    levels: list[str],
    whole: bool,
) -> None:
    """Append new columns to the table, or re-register it if that is not enough or ``whole`` is set."""
    expected_metadata = catalog.TableMetadata(
        storage.qualify_path(spark, path), "parquet", tuple(levels), {}
    )
    if not whole and catalog.get_table_metadata(spark, table) == expected_metadata:
        existing_columns = [
            f.simpleString() for f in spark.table(table).schema if f.name not in levels
        ]
        if (
            existing_columns
            == [field.simpleString() for field in columns][: len(existing_columns)]
        ):
            catalog.add_columns(spark, table, columns[len(existing_columns) :])
            return
    schema = StructType(
        [*columns, *(StructField(name, StringType()) for name in levels)]
    )
    catalog.register_table(spark, table, path, schema, partition_by=levels)


def _update_partitions(
    spark: SparkSession,
    table: str,
    current: catalog.TableMetadata,
    partitions: DataFrame,
) -> None:
    def iter_partitions(status: str):
        matching_df = partitions.filter(F.col("status") == status).select("partition")
        return (row.partition for row in matching_df.toLocalIterator())

    if current.partition_by:
        catalog.add_partitions(spark, table, iter_partitions("added"))
        catalog.drop_partitions(spark, table, iter_partitions("removed"))
    spark.catalog.refreshTable(table)
