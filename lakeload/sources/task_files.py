"""Run per-file operations on the executors, without collecting file names to the driver.

Spark's readers and writers cannot move files or control their names, so the tasks use Arrow, which
must be able to access the file system from the executors. The task code is self-contained and
serialized by value, so this package does not need to be installed on the executors.
"""

import re
from collections.abc import Callable, Sequence
from urllib.parse import quote

from pyarrow import ArrowException
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeload.operators.skew import get_shuffle_partitions
from lakeload.sources import storage
from lakeload.workspace import Stored, materialize

ARROW_SCHEMES = {"file", "hdfs", "s3", "gs", "abfs", "abfss"}
# Storage requests are I/O-bound, so each task runs several concurrently.
REQUESTS_PER_TASK = 8


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to an Arrow-compatible URI."""
    return re.sub("^s3[an]:", "s3:", quote(storage.uri(spark, path), safe="%/:@"))


def is_arrow_accessible(spark: SparkSession, path: str) -> bool:
    """Return whether Arrow has a working client for the file system of ``path``."""
    uri = to_arrow_uri(spark, path)
    try:
        return uri.partition(":")[0] in ARROW_SCHEMES and bool(FileSystem.from_uri(uri))
    except (OSError, ArrowException):
        return False


def for_each_file(
    files: DataFrame, folders: Sequence[str], action: Callable[..., dict], results: str
) -> DataFrame:
    """Call ``action(row, file_system, *folders)`` on each row and append the returned columns.

    ``results`` is the DDL schema of those columns. All ``folders`` must be on the same file system.
    Tasks may be retried, so ``action`` must be idempotent.
    """
    uris = [to_arrow_uri(files.sparkSession, folder) for folder in folders]
    schema = StructType([*files.schema, *StructType.fromDDL(results)]).toNullable()
    arrow_schema = to_arrow_schema(schema)
    max_workers = REQUESTS_PER_TASK

    def process_batches(batches):
        from concurrent.futures import ThreadPoolExecutor

        import pyarrow as pa
        from pyarrow import fs

        (file_system, *_), roots = zip(*map(fs.FileSystem.from_uri, uris))
        with ThreadPoolExecutor(max_workers) as pool:
            for batch in batches:
                output_rows = pool.map(
                    lambda row: row | action(row, file_system, *roots),
                    batch.to_pylist(),
                )
                yield pa.RecordBatch.from_pylist(list(output_rows), arrow_schema)

    return files.repartition(
        get_shuffle_partitions(files), files.columns[0]
    ).mapInArrow(process_batches, schema)


def transfer_files(
    files: DataFrame, source: str, destination: str, copy: bool = False
) -> Stored:
    """Move or copy each ``name`` in ``source`` to its ``target`` in ``destination``.

    If a row has ``target_bytes`` and ``target_millis``, the target is replaced only if its size and
    modification time still match. Returns the input rows with a ``done`` flag. Files already moved
    by a previous attempt count as done.
    """

    def transfer_file(row, file_system, source, destination):
        import posixpath

        def get_checksum_path(path):
            # Hadoop stores a .crc sidecar next to each local file and rejects the file on a
            # mismatch. Don't add one to a file that has none, as its producer would not update it.
            folder, name = posixpath.split(path)
            return f"{folder}/.{name}.crc"

        copy_or_move = file_system.copy_file if copy else file_system.move
        source_path = f"{source}/{row['name']}"
        target_path = f"{destination}/{row['target']}"
        source_info, target_info = file_system.get_file_info([source_path, target_path])
        if source_info.is_file:
            actual_stats = target_info.is_file and (
                target_info.size,
                target_info.mtime_ns // 10**6,
            )
            expected_stats = row.get("target_bytes"), row.get("target_millis")
            if expected_stats[0] is not None and actual_stats != expected_stats:
                return {"done": False}
            file_system.create_dir(posixpath.dirname(target_path))
            copy_or_move(source_path, target_path)
        checksum_paths = [
            get_checksum_path(source_path),
            get_checksum_path(target_path),
        ]
        if target_info.is_file and all(
            entry.is_file for entry in file_system.get_file_info(checksum_paths)
        ):
            copy_or_move(*checksum_paths)
        return {"done": source_info.is_file or target_info.is_file}

    transfers_df = for_each_file(
        files, [source, destination], transfer_file, "done boolean"
    )
    return materialize(transfers_df, left=F.count_if(~F.col("done")))
