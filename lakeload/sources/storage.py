"""File system utilities for any Hadoop-compatible storage that Spark can access.

These handle only directory listings and small marker files, never row data.
"""

import random
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system, hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute ``path`` with its scheme, so that equivalent paths compare equal."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def uri(spark: SparkSession, path: str) -> str:
    """Like :func:`qualify_path`, but with special characters percent-encoded."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory to ``target``, which must be absent or an empty directory."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    hadoop = spark._jvm.org.apache.hadoop.fs
    target_path = hadoop.Path(target)
    if file_system.exists(target_path):
        # On some file systems, a plain rename would move the source inside the target.
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileUtil.rename(file_system, source_path, target_path, options)
    elif not file_system.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory and any missing parents, if it does not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return the modification time in epoch milliseconds, or ``None`` if the file does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files at or under ``path``, or 0 if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return 0
    return file_system.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or ``[]`` if it is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def iter_entries(
    spark: SparkSession, path: str
) -> Iterator[tuple[str, int | None, int]]:
    """Yield each entry's name, size (``None`` for directories) and mtime in epoch microseconds."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = file_system.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        size = None if status.isDirectory() else status.getLen()
        yield status.getPath().getName(), size, status.getModificationTime() * 1000


def find_subfolder(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the name of a direct subdirectory of ``folder`` matching the glob ``pattern``, if any."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return None
    matches = file_system.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return next(
        (match.getPath().getName() for match in matches if match.isDirectory()), None
    )


def require_disjoint_paths(spark: SparkSession, folder: str, *others: str) -> None:
    """Raise ``ValueError`` if any path in ``others`` equals, contains or is inside ``folder``."""
    folder_prefix = qualify_path(spark, folder) + "/"
    for other in others:
        other_prefix = qualify_path(spark, other) + "/"
        if folder_prefix.startswith(other_prefix) or other_prefix.startswith(
            folder_prefix
        ):
            raise ValueError(f"{other} overlaps {folder}")


def require_not_read_by(df: DataFrame, destination: str) -> None:
    """Raise ``ValueError`` if ``df`` reads from ``destination``.

    On overwrite, Spark would delete the input files and then fail.
    """
    spark = df.sparkSession
    if not exists(spark, destination):
        return
    scheme, host, path, *_ = urlsplit(uri(spark, destination))
    prefix_regex = f"^{re.escape(scheme)}:(//{re.escape(host)})?{re.escape(path)}(/|$)"
    if _input_files(df).removeIf(
        spark._jvm.java.util.regex.Pattern.compile(prefix_regex).asPredicate()
    ):
        raise ValueError(f"destination {destination} overlaps the source of its rows")


def _input_files(df: DataFrame):
    """Return the input file URIs as a Java list. There can be millions, so they stay in the JVM."""
    jvm = df.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    return jvm.java.util.ArrayList(
        jvm.scala.jdk.javaapi.CollectionConverters.asJavaCollection(uris)
    )


def isolated_write_options() -> dict[str, str]:
    """Return writer options that isolate an append from the leftover output of a killed job.

    Otherwise, all writes to a directory share one temporary directory, and the next commit would
    also publish the killed job's completed tasks, duplicating those rows.
    """
    return {
        "mapreduce.job.application.attempt.id": str(
            random.SystemRandom().randrange(1, 2**31)
        )
    }


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = spark._jvm.org.apache.hadoop.fs.Path(
        hadoop_path.getParent(), f".{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the contents of a file created by :func:`write_marker`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class ManagedFolder:
    """A new, uniquely named directory under ``parent``. This library deletes only these directories."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits. It must already exist."""
        self._file_system.deleteOnExit(self._location)
