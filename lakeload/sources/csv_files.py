"""Read and write folders of CSV files with headers."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeload.functions.fields import quoted
from lakeload.sources import storage
from lakeload.sources.csv_packing import TIME_FORMATS, pack_csv
from lakeload.sources.listing import list_files
from lakeload.sources.staging import draft_beside, finish_commit, staged_folder
from lakeload.sources.task_files import transfer_files
from lakeload.workspace import temporary_steps

# Options for a lossless CSV round trip: quotes are escaped by doubling, so backslashes are literal,
# and quoted values may span lines. Use these to read files written by ``land_csv``.
LOSSLESS = {"escape": '"', "charToEscapeQuoteEscaping": '"', "multiLine": "true"}

# Multi-line CSV files are not splittable across tasks, so cap their size.
ROWS_PER_FILE = 2_000_000
BYTES_PER_FILE = 256 * 1024**2


def reader_options(**options: str) -> dict[str, str]:
    """Return CSV reader options that expect and validate headers, with ``options`` as overrides."""
    return {"header": "true", "enforceSchema": "false", **options}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read every CSV file directly in ``path``; without a ``schema``, all columns are strings.

    Empty fields are null, short rows are padded with nulls and extra fields are ignored. A
    mismatched header fails the read, since that file's values would end up in the wrong columns;
    pass ``enforceSchema="true"`` to read by position instead. Subfolders are read only if they
    are named ``name=value``, and add a partition column whose type Spark infers.
    """
    return spark.read.options(**reader_options(**options)).csv(path, schema)


def land_csv(
    df: DataFrame, path: str, replace: bool = True, max_bytes: int | None = None
) -> None:
    """Write ``df`` as CSV files, each with a header.

    Values round-trip exactly when read with :data:`LOSSLESS`, except that empty strings become
    null. An existing folder is replaced once the new files are complete, or raises an error if
    ``replace`` is false.

    With ``max_bytes``, files are filled up to that size in one pass, and only a single-row file
    can exceed it. Otherwise Spark's faster writer is used and files larger than
    :data:`BYTES_PER_FILE` are split afterwards, so set ``max_bytes`` for feeds with large rows.
    """
    spark = df.sparkSession
    storage.require_not_read_by(df, path)
    if not replace and storage.exists(spark, path):
        raise AnalysisException(
            f"[PATH_ALREADY_EXISTS] {path} exists and is not to be replaced"
        )
    with staged_folder(spark, path) as staging_dir, temporary_steps():
        if max_bytes is None:
            csv_writer(df).save(staging_dir)
            _split_large_files(spark, staging_dir, df.columns)
        elif not pack_csv(df, staging_dir, max_bytes).count:
            append_csv(df.limit(0), staging_dir)


def append_csv(df: DataFrame, path: str) -> None:
    """Append ``df`` to ``path`` in the :func:`land_csv` format, capping files by row count."""
    finish_commit(df.sparkSession, path)
    csv_writer(df).options(**storage.isolated_write_options()).save(path, mode="append")


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer whose output can be read back with :data:`LOSSLESS`."""
    if len(df.columns) == 1:
        # A single null would produce a blank line, which readers skip; an empty string is quoted.
        name = df.columns[0]
        df = df.select(
            F.coalesce(F.col(quoted(name)).cast("string"), F.lit("")).alias(name)
        )
    return df.write.format("csv").options(
        header=True,
        escape=LOSSLESS["escape"],
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat=TIME_FORMATS["timestamp"],
        timestampNTZFormat=TIME_FORMATS["timestamp_ntz"],
        maxRecordsPerFile=ROWS_PER_FILE,
    )


def _split_large_files(spark: SparkSession, draft: str, columns: list[str]) -> None:
    """Split oversized files in ``draft``, the current write's own staging folder."""
    if storage.get_size_bytes(spark, draft) <= BYTES_PER_FILE:
        return
    large_df = list_files(spark, draft).filter(F.col("size_bytes") > BYTES_PER_FILE)
    with draft_beside(spark, draft) as tmp_dir:
        if transfer_files(
            large_df.select("name", F.col("name").alias("target")), draft, tmp_dir
        ).count:
            string_schema = StructType(
                [StructField(name, StringType()) for name in columns]
            )
            pack_csv(
                read_csv(spark, tmp_dir, string_schema, **LOSSLESS),
                draft,
                BYTES_PER_FILE,
            )
