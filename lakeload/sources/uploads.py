"""Parse CSV uploads stored one file per row: ``upload_id``, ``object_key``, ``put_at``, ``body``.

Each file is parsed in the task that reads it, with no shuffle, unless it is first split with
:func:`split_into_chunks`. See :mod:`lakeload.functions.csv_text` for the supported CSV dialect.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions import csv_text
from lakeload.functions.evaluation import with_columns_no_inline
from lakeload.functions.fields import TRANSACTION_FIELDS
from lakeload.functions.text import count_occurrences
from lakeload.operators.skew import get_shuffle_partitions

LINES_PER_PIECE = 100_000


def upload_order() -> Column:
    """Return the sort key that orders uploads of the same object key from oldest to newest."""
    return F.struct("put_at", "upload_id")


def get_latest_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return the latest upload per key, with the number of superseded uploads in ``replaced``.

    Map-side aggregation means that even a hot key shuffles only one body per task.
    """
    latest = F.max_by(F.struct("upload_id", "put_at", "body"), upload_order())
    return (
        uploads_df.groupBy("object_key")
        .agg(latest.alias("latest"), (F.count("*") - 1).alias("replaced"))
        .select("object_key", "latest.*", "replaced")
    )


def filter_directly_in(uploads_df: DataFrame, folder: str) -> DataFrame:
    """Return the uploads whose key is directly under ``folder``, excluding subdirectories."""
    return uploads_df.filter(is_directly_in(folder))


def is_directly_in(folder: str) -> Column:
    """Return whether ``object_key`` is directly under ``folder``, excluding subdirectories."""
    prefix = folder.rstrip("/") + "/"
    key = F.col("object_key")
    return key.startswith(prefix) & ~F.substr(key, F.lit(len(prefix) + 1)).contains("/")


def with_header(files_df: DataFrame) -> DataFrame:
    """Add ``header``, the first non-blank line, and ``header_no``, its line number."""
    body = F.col("body")
    return with_columns_no_inline(
        files_df,
        {
            "header": csv_text.first_nonblank_line(body),
            "header_no": csv_text.first_nonblank_line_number(body),
        },
    )


def split_into_chunks(files_df: DataFrame) -> DataFrame:
    """Split large files into chunks at line boundaries and repartition the chunks across the cluster.

    Each chunk repeats its file's header. Data lines are preserved, but their line numbers change.
    """
    body = F.col("body")
    lines = F.col("lines")
    start = F.col("start")
    is_large = count_occurrences(body, "\n") > LINES_PER_PIECE
    split_df = with_columns_no_inline(
        with_header(files_df.filter(is_large)), {"lines": csv_text.split_lines(body)}
    )
    # Rejoin with CRLF so that a trailing carriage return in a line's data is preserved.
    chunk_text = F.array_join(F.slice(lines, start, LINES_PER_PIECE), "\r\n")
    chunk_starts = F.sequence(
        F.col("header_no") + 1, F.size(lines), F.lit(LINES_PER_PIECE)
    )
    chunks_df = (
        split_df.filter(F.col("header_no") < F.size(lines))
        .withColumn("start", F.explode(chunk_starts))
        .withColumn(
            "body", F.concat(F.lit("\ufeff"), "header", F.lit("\r\n"), chunk_text)
        )
        .select(*files_df.columns, start)
        .repartition(get_shuffle_partitions(files_df), "upload_id", "start")
    )
    return files_df.filter(~is_large).unionByName(chunks_df.drop("start"))


def explode_lines(files_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per non-blank line, with the ``keep`` columns, 1-based ``line_no`` and ``line``."""
    return (
        files_df.select(
            *keep,
            F.posexplode(csv_text.split_lines(F.col("body"))).alias("index", "line"),
        )
        .filter(~csv_text.is_blank(F.col("line")))
        .select(*keep, (F.col("index").cast("bigint") + 1).alias("line_no"), "line")
    )


def explode_data_lines(files_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Like :func:`explode_lines`, but skip the header. Requires :func:`with_header` to be applied."""
    lines_df = explode_lines(files_df, [*keep, "header_no"])
    return lines_df.filter(F.col("line_no") > F.col("header_no")).drop("header_no")


def parse_rows_by_position(
    files_df: DataFrame,
    keep: Sequence[str] = ("upload_id",),
    columns: Sequence[str] = TRANSACTION_FIELDS,
) -> DataFrame:
    """Parse each data line into string ``columns`` by position, ignoring the header names.

    Missing fields are null and extra fields are ignored, as in Spark's built-in CSV reader.
    """
    lines_df = explode_data_lines(with_header(files_df), keep)
    return _select_fields(
        lines_df, keep, {name: F.lit(i) for i, name in enumerate(columns)}
    )


def parse_rows_by_header(
    files_df: DataFrame,
    keep: Sequence[str] = ("upload_id",),
    columns: Sequence[str] = TRANSACTION_FIELDS,
) -> DataFrame:
    """Parse each data line into string ``columns``, matched by name against its file's header.

    Matching ignores case and surrounding spaces, and uses the first occurrence of a duplicate name.
    Missing columns are null, and a file with none of the columns produces no rows.
    """
    headers_df = with_header(files_df).withColumn(
        "names", csv_text.parse_header(F.col("header"))
    )
    column_indexes = [
        csv_text.find_column_index(F.col("names"), name.lower()) for name in columns
    ]
    indexed_df = with_columns_no_inline(
        headers_df, {"places": F.array(*column_indexes)}
    )
    lines_df = explode_data_lines(
        indexed_df.filter(F.array_max("places") >= 0), [*keep, "places"]
    )
    return _select_fields(
        lines_df, keep, {name: F.get("places", i) for i, name in enumerate(columns)}
    )


def _select_fields(
    lines: DataFrame, keep: Sequence[str], places: dict[str, Column]
) -> DataFrame:
    parsed_df = lines.withColumn("texts", csv_text.parse_fields(F.col("line")))
    field_columns = [
        csv_text.get_field_at(F.col("texts"), index).alias(name)
        for name, index in places.items()
    ]
    return with_columns_no_inline(parsed_df, {"texts": F.col("texts")}).select(
        *keep, *field_columns
    )
