"""Pre-load validation of uploaded CSV files. Neither check requires a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions import csv_text
from lakeload.functions.evaluation import with_columns_no_inline
from lakeload.functions.fields import TRANSACTION_FIELDS
from lakeload.sources.uploads import explode_data_lines, with_header


def audit_headers(
    uploads_df: DataFrame, expected_columns: Sequence[str] = TRANSACTION_FIELDS
) -> DataFrame:
    """Return each upload's separator, column count and header ``verdict``.

    The verdict is the first match among ``empty``, ``no_header``, ``ambiguous`` (an empty or
    duplicate column name), ``missing_columns``, ``extra_columns``, ``reordered`` and ``ok``.
    """
    header = F.col("header")
    separator = F.col("separator")
    names = F.col("names")
    expected_names = F.lit(list(expected_columns))
    raw_names = csv_text.split_on_separator(header, separator)
    verdict = (
        F.when(names.isNull(), "empty")
        .when(~F.arrays_overlap(names, expected_names), "no_header")
        .when(
            F.array_contains(names, "") | (F.array_distinct(names) != names),
            "ambiguous",
        )
        .when(
            F.array_size(F.array_except(expected_names, names)) > 0, "missing_columns"
        )
        .when(F.array_size(names) > len(expected_columns), "extra_columns")
        .when(names != expected_names, "reordered")
        .otherwise("ok")
    )
    return (
        with_header(uploads_df)
        .withColumn("separator", csv_text.detect_separator(header))
        .withColumn(
            "names",
            F.transform(raw_names, lambda name: F.lower(F.btrim(name, F.lit(' "')))),
        )
        .select(
            "upload_id",
            csv_text.get_separator_name(separator).alias("separator"),
            F.array_size(names).alias("column_count"),
            verdict.alias("verdict"),
        )
    )


def find_malformed_lines(uploads_df: DataFrame) -> DataFrame:
    """Return the lines a load would pad (``too_few``), truncate (``too_many``) or misread as data
    (``repeated_header``), each with its line number and original text."""
    line = F.col("line")
    field_count = F.col("field_count")
    expected_count = F.col("header_fields")
    header_field_count = F.array_size(csv_text.split_raw_fields(F.col("header")))
    files_df = with_columns_no_inline(
        with_header(uploads_df), {"header_fields": header_field_count}
    )
    lines_df = explode_data_lines(files_df, ["upload_id", "header", "header_fields"])
    problem = (
        F.when(line == F.col("header"), "repeated_header")
        .when(field_count < expected_count, "too_few")
        .otherwise("too_many")
    )
    return (
        with_columns_no_inline(
            lines_df, {"field_count": F.array_size(csv_text.split_raw_fields(line))}
        )
        .filter((field_count != expected_count) | (line == F.col("header")))
        .select("upload_id", "line_no", problem.alias("problem"), "field_count", "line")
    )
