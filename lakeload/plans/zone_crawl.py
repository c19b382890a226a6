"""Crawl a raw zone of mixed CSV files and register them as catalog tables.

Files are compatible if they share a top-level folder, a separator and the same column names,
ignoring order, case and spacing. Each table needs its own location, but the raw zone mixes layouts
within a folder, so data lines are copied to one folder per table, in that table's column order.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.functions import csv_text
from lakeload.functions.evaluation import with_columns_no_inline
from lakeload.functions.types import (
    infer_dominant_type,
    candidate_type_mask,
    narrowest_type_name,
)
from lakeload.operators.skew import join_lookup
from lakeload.sources import storage
from lakeload.sources.catalog import (
    create_database,
    drop_table,
    register_table,
    list_tables_under,
)
from lakeload.sources.crawler import build_schema
from lakeload.sources.parquet_files import repartition_for_write
from lakeload.sources.uploads import get_latest_uploads, explode_lines, with_header
from lakeload.workspace import Stored, materialize

DOMINANT_SHARE = 0.9

_HEADER_KEYS = ["folder", "header"]
_TABLE_KEYS = ["table_name", "folder", "separator", "has_header"]
_YEAR_PATTERN = r"^(?:19|20)[0-9]{2}\z"
_LF_LINE_SEP_OPTIONS = {"lineSep": "\n"}
# Spark's CSV reader skips lines that contain only spaces, tabs and other control characters.
_NON_BLANK_PATTERN = r"[^\x00-\x20]"


def crawl_zone(
    uploads: DataFrame, database: str, destination: str, max_tables: int = 5000
) -> DataFrame:
    """Register one CSV table in ``database`` per group of compatible files in the latest uploads.

    Returns one row per table and column. ``data_type`` is the registered type, which fits every
    value; ``usual_type`` fits 90% of the values, which reveals columns that fell back to string
    because of dirty data. Table names are derived from the layout and are stable across crawls.
    Tables from earlier crawls that no longer have files are dropped from the catalog. Each table
    needs several catalog calls, so a zone with more than ``max_tables`` layouts raises
    ``ValueError`` before anything is modified.
    """
    spark = uploads.sparkSession
    storage.require_not_read_by(uploads, destination)
    key = F.col("object_key")
    folder = F.when(key.contains("/"), F.substring_index(key, "/", 1)).otherwise("")
    files = with_header(get_latest_uploads(uploads)).select(
        folder.alias("folder"), "header", "body"
    )
    # Infer layouts from the first two lines of each file, once per distinct first line.
    file_heads = with_header(
        get_latest_uploads(
            uploads.withColumn("body", _extract_file_head(F.col("body")))
        )
    )
    first_lines = _profile_first_lines(
        file_heads.withColumn("folder", folder).dropna(subset="header")
    )
    layouts = materialize(_infer_layout(materialize(first_lines).rows)).rows
    column_orders = layouts.groupBy(*_TABLE_KEYS, "names").agg(
        F.sum("count").alias("count")
    )
    tables = materialize(
        column_orders.groupBy(*_TABLE_KEYS).agg(
            F.max_by("names", F.struct("count", "names")).alias("columns"),
            F.sum("count").alias("files"),
        )
    )
    if tables.count > max_tables:
        raise ValueError(f"the zone has {tables.count} layouts, more than {max_tables}")
    table_lookup = join_lookup(
        layouts, tables.select("table_name", "columns"), ["table_name"]
    )
    lines = _align_data_lines(
        join_lookup(files, materialize(table_lookup), _HEADER_KEYS)
    )
    writer = repartition_for_write(lines, ["table_name"]).write.option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("table_name").mode("overwrite").text(destination)

    written_lines = (
        spark.read.schema(lines.schema)
        .options(**_LF_LINE_SEP_OPTIONS)
        .text(destination)
    )
    non_blank_lines = written_lines.filter(F.col("value").rlike(_NON_BLANK_PATTERN))
    columns = materialize(_describe_columns(tables, non_blank_lines)).rows
    _register_tables(spark, columns, database, storage.qualify_path(spark, destination))
    return columns


def _extract_file_head(body: Column) -> Column:
    """Return the file content through the end of its second non-blank line."""
    return F.regexp_extract(body, r"\A\ufeff?+(?:(?: *+\r?\n)*+[^\n]*+\n?+){2}", 0)


def _profile_first_lines(file_heads: DataFrame) -> DataFrame:
    """Return each folder's distinct first lines with ``count``, ``words`` and header indicators.

    ``votes`` scores +1 for text above a typed value or a year above a non-year, and -1 for any
    other typed field. ``recurs`` is true if the line appears with different second lines.
    """
    header = F.col("header")
    separator = F.col("separator")
    second_line = F.col("second")
    non_blank_lines = F.filter(
        csv_text.split_lines(F.col("body")), lambda line: ~csv_text.is_blank(line)
    )

    def score_header_cell(upper: Column, lower: Column) -> Column:
        upper_is_typed, lower_is_typed = (
            F.zeroifnull(candidate_type_mask(c)) != 0 for c in (upper, lower)
        )
        is_year_label = upper.rlike(_YEAR_PATTERN) & ~lower.rlike(_YEAR_PATTERN)
        is_value_label = upper.isNotNull() & lower_is_typed
        return F.when(is_year_label, 1).when(upper_is_typed, -1).when(is_value_label, 1)

    votes = F.zip_with(
        *[csv_text.parse_header(line, separator) for line in (header, second_line)],
        score_header_cell,
    )
    normalized_names = F.transform(
        csv_text.parse_header(header, separator),
        lambda cell: F.btrim(
            F.regexp_replace(cell, r"[^\p{L}\p{N}]+", "_"), F.lit("_")
        ),
    )
    derived_columns = {
        "separator": csv_text.detect_separator(header),
        "second": F.get(non_blank_lines, 1),
    }
    return (
        with_columns_no_inline(file_heads, derived_columns)
        .withColumn("second", F.coalesce(second_line, F.lit("")))
        .withColumn(
            "votes", F.aggregate(votes, F.lit(0), lambda acc, x: acc + F.zeroifnull(x))
        )
        .groupBy(*_HEADER_KEYS, separator)
        .agg(
            F.count("*").alias("count"),
            F.max("votes").alias("votes"),
            (F.min(F.xxhash64(second_line)) != F.max(F.xxhash64(second_line))).alias(
                "recurs"
            ),
            F.bool_and(second_line == "").alias("stands_alone"),
        )
        .withColumn("words", normalized_names)
    )


def _infer_layout(first_lines: DataFrame) -> DataFrame:
    """Derive ``has_header``, the comma-separated column ``names`` and ``table_name``.

    When the types are inconclusive, a first line is a header if it recurs, is the only line in its
    file, or has the same normalized names as another header in the folder. Otherwise it is treated
    as data, so that no row is lost.
    """
    votes = F.col("votes")
    separator = F.col("separator")
    is_header = (votes > 0) | ((votes == 0) & (F.col("recurs") | F.col("stands_alone")))
    keyed_lines = first_lines.withColumn(
        "wording", F.array_join(F.sort_array("words"), ",")
    )
    known_headers = keyed_lines.filter(is_header).select(
        "folder", "wording", F.lit(True).alias("is_known")
    )
    layout_key = F.concat_ws("/", "folder", separator, F.sort_array("names"))
    table_prefix = F.substring(
        F.regexp_replace(F.lower("folder"), "[^a-z0-9]+", "_"), 1, 40
    )
    return (
        join_lookup(
            keyed_lines,
            materialize(known_headers.distinct()),
            ["folder", "wording"],
            "left",
        )
        .withColumn("has_header", F.col("is_known").isNotNull())
        .withColumn("names", F.transform("words", _unique_column_name))
        .select(
            *_HEADER_KEYS,
            "count",
            F.concat_ws(
                "_", table_prefix, F.substring(F.sha2(layout_key, 256), 1, 16)
            ).alias("table_name"),
            separator,
            "has_header",
            F.array_join("names", ",").alias("names"),
        )
    )


def _unique_column_name(word: Column, index: Column) -> Column:
    """Return a unique column name, appending the position if ``word`` is missing or a duplicate."""
    suffix = F.concat(F.lit("__"), (index + 1).cast("string"))
    return (
        F.when(~F.col("has_header") | (word == ""), F.concat(F.lit("column"), suffix))
        .when(F.array_position("words", word) <= index, F.concat(word, suffix))
        .otherwise(word)
    )


def _align_data_lines(files: DataFrame) -> DataFrame:
    """Reorder each data line's fields to match its table, dropping headers, even repeated ones."""
    line = F.col("line")
    separator = F.col("separator")
    file_columns = F.split("names", ",")
    table_columns = F.split("columns", ",")
    source_indexes = F.transform(
        table_columns, lambda name: csv_text.find_column_index(file_columns, name)
    )
    indexed_files = with_columns_no_inline(
        files, {"places": F.when(file_columns != table_columns, source_indexes)}
    )
    lines = explode_lines(
        indexed_files, ["table_name", "separator", "has_header", "header", "places"]
    )

    needs_reorder = F.col("places").isNotNull()
    data_lines = lines.filter(~F.col("has_header") | (line != F.col("header")))
    parsed_lines = with_columns_no_inline(
        data_lines,
        {"fields": F.when(needs_reorder, csv_text.split_raw_fields(line, separator))},
    )
    reordered_fields = F.transform("places", lambda index: F.get("fields", index))
    reordered_line = F.call_function(
        "array_join", reordered_fields, separator, F.lit("")
    )
    return parsed_lines.select(
        F.when(needs_reorder, reordered_line).otherwise(line).alias("value"),
        "table_name",
    )


def _describe_columns(tables: Stored, lines: DataFrame) -> DataFrame:
    """Return one row per table and column, with types inferred from the written ``lines``."""
    type_mask, count = F.col("types"), F.col("count")
    fields = csv_text.split_raw_fields(F.col("value"), F.col("separator"))
    column_stats = (
        join_lookup(lines, tables.select("table_name", "separator"), ["table_name"])
        .select("table_name", F.posexplode(fields).alias("index", "raw"))
        .withColumn("cell", csv_text.unquoted(F.col("raw")))
        .groupBy(
            "table_name", "index", candidate_type_mask(F.col("cell")).alias("types")
        )
        .count()
        .groupBy("table_name", "index")
        .agg(
            narrowest_type_name(F.bit_and(type_mask)).alias("data_type"),
            infer_dominant_type(type_mask, count, DOMINANT_SHARE).alias("usual_type"),
            F.sum(count).alias("cells"),
            F.sum(F.when(type_mask.isNotNull(), count)).alias("filled"),
        )
    )
    return (
        tables.rows.select(
            "*", F.posexplode(F.split("columns", ",")).alias("index", "column_name")
        )
        .join(column_stats, ["table_name", "index"], "left")
        .fillna(
            {"data_type": "string", "usual_type": "string", "cells": 0, "filled": 0}
        )
        .select(
            "table_name",
            "folder",
            csv_text.get_separator_name(F.col("separator")).alias("separator"),
            "has_header",
            "files",
            # Every line has a first field, so the largest cell count is the row count.
            F.max("cells").over(Window.partitionBy("table_name")).alias("row_count"),
            (F.col("index") + 1).alias("position"),
            "column_name",
            "data_type",
            "usual_type",
            "filled",
        )
    )


def _register_tables(
    spark: SparkSession, columns: DataFrame, database: str, destination: str
) -> None:
    """Register the tables one at a time from their column metadata, then drop stale tables."""
    create_database(spark, database)
    stale_tables = set(list_tables_under(spark, database, destination))
    fields = F.sort_array(
        F.collect_list(F.struct("position", "column_name", "data_type"))
    )
    table_schemas = columns.groupBy("table_name", "separator").agg(fields)
    for name, separator, fields in table_schemas.toLocalIterator():
        table = f"{database}.{name}"
        location = f"{destination}/table_name={name}"
        schema = build_schema({field.column_name: field.data_type for field in fields})
        options = {"sep": csv_text.SEPARATORS[separator], **_LF_LINE_SEP_OPTIONS}
        register_table(spark, table, location, schema, "csv", options=options)
        stale_tables.discard(table)
    for table in stale_tables:
        drop_table(spark, table)
