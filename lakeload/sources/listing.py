"""Distributed file listing that includes empty files, which Spark's readers skip.

Each task traverses its folders breadth-first up to a listing limit and returns any unvisited
folders. Those are redistributed across the cluster for the next pass, so a small tree takes one job
and a very large one takes a few. The listing is written to the shared folder and never collected.
"""

import itertools
import re
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.skew import get_shuffle_partitions
from lakeload.sources import storage
from lakeload.sources.task_files import is_arrow_accessible, to_arrow_uri
from lakeload.workspace import Stored, create_literal_df, materialize

# Maximum number of folders a task lists in addition to its input folders.
FOLDERS_PER_TASK = 256
_PAGE_ROWS = 10_000
# A null size marks a folder that has not been listed yet.
_ENTRY_SCHEMA = "name string, size_bytes bigint, micros bigint"
_SCHEME_AND_HOST_PATTERN = r"^\w+:(?://[^/]*)?"


def list_files(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Return a snapshot of files with ``name``, ``file_path``, ``size_bytes``, ``last_modified``.

    ``name`` is relative to the folder and ``file_path`` is a URI. As in Spark's readers, hidden
    files are excluded, only ``name=value`` subfolders are traversed unless ``recursive`` is set,
    and ``path`` may be a single file. No files are opened. If only the JVM can access the file
    system, the driver lists it instead, materializing each page before reading the next.
    """
    if not storage.exists(spark, path):
        raise FileNotFoundError(path)
    list_fn = (
        _list_on_executors if is_arrow_accessible(spark, path) else _list_on_driver
    )
    part_paths = [
        part.folder.path for part in list_fn(spark, path, _make_walker(recursive))
    ]
    entries_df = spark.read.schema(_ENTRY_SCHEMA).parquet(*part_paths)
    base_uri = storage.uri(spark, path)
    if storage.is_file(spark, path):
        base_uri = base_uri.rpartition("/")[0]
    encoded_name = F.url_encode("name")
    for old, new in ("+", "%20"), ("%2F", "/"), ("%3D", "="):
        encoded_name = F.replace(encoded_name, F.lit(old), F.lit(new))
    return entries_df.filter(F.col("size_bytes").isNotNull()).select(
        "name",
        F.concat(F.lit(f"{base_uri}/"), encoded_name).alias("file_path"),
        "size_bytes",
        F.timestamp_micros("micros").alias("last_modified"),
    )


def summarize_folder_usage(files_df: DataFrame, small_bytes: int) -> DataFrame:
    """Aggregate a file listing by ``folder``, including subfolders. The root folder is ``""``.

    Returns ``files``, ``empty_files``, ``small_files`` (non-empty but under ``small_bytes``),
    ``total_bytes``, ``largest_bytes`` and ``last_modified`` (the latest modification time).
    """
    size = F.col("size_bytes")
    parts = F.split("name", "/")
    ancestors = F.transform(
        parts,
        lambda _, depth: F.array_join(
            F.array_append(F.slice(parts, 1, depth), ""), "/"
        ),
    )
    return (
        files_df.withColumn("folder", F.explode(ancestors))
        .groupBy("folder")
        .agg(
            F.count("*").alias("files"),
            F.count_if(size == 0).alias("empty_files"),
            F.count_if(size.between(1, small_bytes - 1)).alias("small_files"),
            F.sum(size).alias("total_bytes"),
            F.max(size).alias("largest_bytes"),
            F.max("last_modified").alias("last_modified"),
        )
    )


def decode_uri_path(file_uri: Column) -> Column:
    """Return the percent-decoded path of a URI, so differently encoded URIs compare equal."""
    encoded = F.regexp_replace(file_uri, _SCHEME_AND_HOST_PATTERN, "")
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def relative_file_name(spark: SparkSession, folder: str, file_uri: Column) -> Column:
    """Convert a file URI to a path relative to ``folder``, like ``name`` in :func:`list_files`."""
    root = re.sub(_SCHEME_AND_HOST_PATTERN, "", storage.qualify_path(spark, folder))
    return F.substr(decode_uri_path(file_uri), F.lit(len(root) + 2))


def _make_walker(recursive: bool) -> Callable[..., Iterator[tuple]]:
    """Build a self-contained directory walker that can be serialized to the executors."""

    def walk(folders, list_entries, budget):
        from collections import deque

        queue = deque(folders)
        while queue and budget > 0:
            folder, budget = queue.popleft(), budget - 1
            for name, size, mtime_micros in list_entries(folder):
                is_hidden = name[0] == "." or (name[0] == "_" and "=" not in name)
                if is_hidden or name.endswith("._COPYING_"):
                    continue
                if size is not None:
                    yield folder + name, size, mtime_micros
                elif recursive or "=" in name:
                    queue.append(f"{folder}{name}/")
        yield from ((folder, None, None) for folder in queue)

    return walk


def _list_on_executors(
    spark: SparkSession, path: str, walk: Callable
) -> Iterator[Stored]:
    uri = to_arrow_uri(spark, path)
    budget = FOLDERS_PER_TASK
    page_rows = _PAGE_ROWS
    is_file = storage.is_file(spark, path)

    def scan_folders(batches):
        import itertools

        import pyarrow as pa
        from pyarrow import fs

        file_system, root = fs.FileSystem.from_uri(uri)
        schema = pa.schema(
            {"name": pa.string(), "size_bytes": pa.int64(), "micros": pa.int64()}
        )

        def list_entries(folder):
            selector = fs.FileSelector(f"{root}/{folder}", allow_not_found=True)
            for entry in file_system.get_file_info([root] if is_file else selector):
                stats = (
                    (entry.size, entry.mtime_ns // 1000)
                    if entry.is_file
                    else (None, None)
                )
                yield entry.base_name, *stats

        for batch in batches:
            entry_iter = walk(
                batch["name"].to_pylist(), list_entries, batch.num_rows + budget
            )
            while page := list(itertools.islice(entry_iter, page_rows)):
                yield pa.record_batch(list(zip(*page)), schema)

    folders_df = spark.range(0, 1, 1, 1).select(F.lit("").alias("name"))
    is_folder = F.col("size_bytes").isNull()
    while True:
        entries = materialize(
            folders_df.mapInArrow(scan_folders, _ENTRY_SCHEMA),
            left=F.count_if(is_folder),
        )
        yield entries
        if not entries.measures["left"]:
            return
        num_tasks = min(entries.measures["left"], get_shuffle_partitions(folders_df))
        folders_df = (
            entries.rows.filter(is_folder).select("name").repartition(num_tasks, "name")
        )


def _list_on_driver(spark: SparkSession, path: str, walk: Callable) -> Iterator[Stored]:
    entry_iter = walk(
        [""],
        lambda folder: storage.iter_entries(spark, f"{path}/{folder}"),
        float("inf"),
    )
    while True:
        page = list(itertools.islice(entry_iter, _PAGE_ROWS))
        yield materialize(create_literal_df(spark, page, _ENTRY_SCHEMA).coalesce(1))
        if len(page) < _PAGE_ROWS:
            return
