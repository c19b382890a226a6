"""Export a feed as size-limited CSV files with a manifest for integrity checks.

A delivery is a directory with the files under ``data`` and, under ``manifest``, a CSV listing each
file's name, size, SHA-256 checksum, row count and total value bytes. The manifest records what was
written, so validating the files against it also confirms that every row and value can be read back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.sources import storage
from lakeload.sources.csv_files import LOSSLESS, append_csv, read_csv
from lakeload.sources.csv_packing import FILE_STATS_SCHEMA, pack_csv, value_bytes
from lakeload.sources.listing import list_files, relative_file_name
from lakeload.sources.staging import staged_folder
from lakeload.sources.task_files import for_each_file
from lakeload.workspace import materialize, temporary_steps

_MAX_REPORTED_MISMATCHES = 10


class BrokenDelivery(ValueError):
    """Raised when the stored files do not match the manifest."""


def export_delivery(df: DataFrame, path: str, max_bytes: int) -> DataFrame:
    """Overwrite the delivery at ``path`` with ``df`` and return verified per-file statistics.

    A file exceeds ``max_bytes`` only if it has a single row, and all but one are at least half that
    size. Empty input produces no data files. The previous delivery is kept until the new one has
    been verified.
    """
    spark = df.sparkSession
    storage.require_not_read_by(df, path)
    with staged_folder(spark, path) as staging_path:
        with temporary_steps():
            append_csv(
                pack_csv(df, f"{staging_path}/data", max_bytes).rows,
                f"{staging_path}/manifest",
            )
        return verify_delivery(spark, staging_path)


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Read the delivered rows as string columns. Empty strings are read back as null."""
    return read_csv(spark, f"{path}/data", **LOSSLESS)


def verify_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Compute per-file statistics, validate them against the manifest and return them.

    Raises :class:`BrokenDelivery` if there is no manifest, or if a file is missing, extra or
    altered. Sizes and checksums are verified first, so a corrupt file is never parsed.
    """
    if not all(
        storage.exists(spark, f"{path}/{subdir}") for subdir in ("manifest", "data")
    ):
        raise BrokenDelivery(f"{path} lacks its manifest or its data")
    manifest_df = read_csv(spark, f"{path}/manifest", FILE_STATS_SCHEMA)
    with temporary_steps() as retain:
        checksums = materialize(_compute_checksums(spark, f"{path}/data"))
        _validate_against_manifest(manifest_df, checksums.rows)
        if not checksums.count:
            return retain(materialize(manifest_df)).rows
        delivery_df = read_delivery(spark, path)
        file_name = relative_file_name(spark, f"{path}/data", F.col("file_path")).alias(
            "file_name"
        )
        content_stats_df = (
            delivery_df.select(
                F.col("_metadata.file_path"), value_bytes(delivery_df).alias("bytes")
            )
            .groupBy("file_path")
            .agg(F.count("*").alias("row_count"), F.sum("bytes").alias("value_bytes"))
            .select(file_name, "row_count", "value_bytes")
        )
        file_stats = materialize(
            checksums.rows.join(content_stats_df, "file_name", "left")
        )
        _validate_against_manifest(manifest_df, file_stats.rows)
        return retain(file_stats).rows


def _compute_checksums(spark: SparkSession, directory: str) -> DataFrame:
    def hash_file(row, file_system, root):
        import hashlib

        digest, size = hashlib.sha256(), 0
        with file_system.open_input_file(f"{root}/{row['file_name']}") as stream:
            while chunk := stream.read(2**22):
                digest.update(chunk)
                size += len(chunk)
        return {"size_bytes": size, "sha256": digest.hexdigest()}

    files_df = list_files(spark, directory, recursive=True).select(
        F.col("name").alias("file_name")
    )
    return for_each_file(
        files_df, [directory], hash_file, "size_bytes bigint, sha256 string"
    )


def _validate_against_manifest(manifest_df: DataFrame, stats_df: DataFrame) -> None:
    """Compare the columns of ``stats_df`` to the manifest and raise with the first mismatches."""
    expected_df, actual_df = (
        df.select("file_name", F.struct(stats_df.columns).alias(name))
        for name, df in (("listed", manifest_df), ("found", stats_df))
    )
    mismatch_type = (
        F.when(F.col("found").isNull(), "missing")
        .when(F.col("listed").isNull(), "extra")
        .when(F.col("listed") != F.col("found"), "altered")
    )
    diff_df = expected_df.join(actual_df, "file_name", "full").select(
        "file_name", mismatch_type.alias("fault")
    )
    if (
        mismatches := diff_df.dropna()
        .orderBy("file_name")
        .limit(_MAX_REPORTED_MISMATCHES)
        .collect()
    ):
        details = ", ".join(
            f"{name} is {mismatch_type}" for name, mismatch_type in mismatches
        )
        raise BrokenDelivery(
            f"{diff_df.dropna().count()} files differ from the manifest: {details}"
        )
