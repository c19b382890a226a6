"""Copy-on-write updates that rewrite only the files containing the affected rows.

A replacement is staged for each affected file, and a commit plan listing all moves is persisted
before any move is made. Each staged file then replaces its target under the same name in a single
rename, so rows are never missing or duplicated. Files added concurrently are not in the plan and
are left untouched, and files replaced since they were read are skipped. An interrupted commit is
completed by the next process.
"""

import itertools
import json
import logging
import posixpath
from collections.abc import Callable, Iterator
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.sources import storage
from lakeload.sources.csv_files import csv_writer
from lakeload.sources.listing import list_files, relative_file_name
from lakeload.sources.storage import ManagedFolder
from lakeload.sources.task_files import transfer_files
from lakeload.workspace import create_literal_df, materialize, temporary_steps

log = logging.getLogger(__name__)

FILE_COLUMN = "_file"
# Spark's reader selects files by name, so limit the number of files staged per job.
FILES_PER_JOB = 5_000
# Compression codecs that Spark infers from a text file's extension.
_CODECS = {
    "bz2": "bzip2",
    "deflate": "deflate",
    "gz": "gzip",
    "lz4": "lz4",
    "snappy": "snappy",
}
_PLAN_SCHEMA = "name string, target string, target_bytes bigint, target_millis bigint, changed_rows bigint"


def with_file_metadata(rows: DataFrame) -> DataFrame:
    """Add ``FILE_COLUMN`` with the URI, size and modification time of each row's source file.

    ``rows`` must be read directly from a file source.
    """
    metadata = rows.metadataColumn("_metadata")
    file_info = F.struct(
        metadata["file_path"].alias("uri"),
        metadata["file_size"].alias("target_bytes"),
        F.unix_millis(metadata["file_modification_time"]).alias("target_millis"),
    )
    return rows.withColumn(FILE_COLUMN, file_info)


class FileRewriter:
    """Rewrites files in ``folder``, keeping staged files and commit plans in ``work_path``.

    Both paths must be on the same file system, and a directory supports one rewriter at a time.
    ``on_done`` is called with a completed rewrite's ID, note and changed row count. It may be
    called again for the same rewrite after an interruption.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        work_path: str,
        format: Literal["csv", "parquet"],
        on_done: Callable[[str, Any, int], None] = lambda *_: None,
    ):
        storage.require_disjoint_paths(spark, folder, work_path)
        self._spark = spark
        self._folder = folder
        self._work_path = work_path
        self._format, self._on_done = format, on_done

    def finish(self) -> int:
        """Complete any interrupted commits and return the number of rows changed."""
        spark, changed_count = self._spark, 0
        for name in storage.list_names(spark, self._work_path):
            markers = storage.list_names(spark, f"{self._work_path}/{name}")
            if "planned" in markers and "done" not in markers:
                changed_count += self._carry_out(f"{self._work_path}/{name}")
        return changed_count

    def rewrite(
        self,
        rows: DataFrame,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        added: DataFrame | None = None,
        note: Any = None,
        may_empty: bool = False,
        counted: bool = False,
    ) -> int:
        """Apply ``transform`` to the files containing ``affected_df``; return the changed row count.

        ``rows`` is the full dataset, passed through :func:`with_file_metadata`. ``transform``
        receives the rows of a batch of files and returns their new content, preserving
        ``FILE_COLUMN``. ``added`` rows are written to new files. Removing all rows from a file is
        an error unless ``may_empty`` is set. If ``counted`` is set, ``affected_df`` is already
        aggregated to one row per ``FILE_COLUMN``, with a ``changed_rows`` count.

        Call :meth:`finish` before reading the directory. A failure during staging changes nothing.
        """
        spark = self._spark
        work_dir = ManagedFolder(self._spark, self._work_path, "rewrite")
        staging_path = f"{work_dir.path}/drafts"
        try:
            with temporary_steps():
                if not counted:
                    affected_df = affected_df.groupBy(FILE_COLUMN).agg(
                        F.count("*").alias("changed_rows")
                    )
                files_df = materialize(
                    affected_df.select(f"{FILE_COLUMN}.*", "changed_rows")
                ).rows
                storage.make_folder(spark, staging_path)
                for batch_index, uris in enumerate(_batch_files_by_codec(files_df)):
                    transformed_df = transform(
                        rows.filter(F.col(FILE_COLUMN)["uri"].isin(uris))
                    )
                    self._draft(transformed_df, f"{staging_path}/{batch_index}", uris)
                if added is not None:
                    self._writer(added, "").save(f"{staging_path}/added")
                plan_df = self._plan(
                    files_df,
                    staging_path,
                    rows.drop(FILE_COLUMN).limit(0) if may_empty else None,
                )
                plan_df.write.parquet(f"{work_dir.path}/plan")
            storage.write_marker(spark, f"{work_dir.path}/planned", json.dumps(note))
        except BaseException:
            work_dir.remove()
            raise
        changed_count = self._carry_out(work_dir.path)
        work_dir.remove()
        return changed_count

    def _writer(self, df: DataFrame, extension: str):
        if self._format == "csv":
            return csv_writer(df).option("compression", _CODECS.get(extension, "none"))
        return df.write.format("parquet")

    def _draft(self, df: DataFrame, path: str, uris: list[str]) -> None:
        """Stage one output file per source file, partitioned by the hash of the source URI.

        Each file gets its own task. Hash partitioning would put several files in one task's sort.
        """
        file_tasks_df = create_literal_df(
            self._spark, enumerate(uris), "_file_task int, _file_uri string"
        )
        partitioned_df = (
            df.withColumn("_file_uri", F.col(FILE_COLUMN)["uri"])
            .drop(FILE_COLUMN)
            .join(
                F.broadcast(file_tasks_df.withColumn(FILE_COLUMN, F.md5("_file_uri"))),
                "_file_uri",
            )
            .repartitionById(len(uris), "_file_task")
            .drop(*file_tasks_df.columns)
        )
        writer = self._writer(partitioned_df, _get_extension(uris[0])).option(
            "maxRecordsPerFile", 0
        )
        writer.save(path, partitionBy=FILE_COLUMN)

    def _plan(
        self, files_df: DataFrame, staging_path: str, empty_df: DataFrame | None
    ) -> DataFrame:
        """Map staged files to their targets, staging ``empty_df`` for targets with no rows left."""
        spark = self._spark
        name = F.col("name")
        digest = F.col("digest")
        staged_df = list_files(spark, staging_path, recursive=True).select(
            name,
            F.regexp_extract(name, f"/{FILE_COLUMN}=([0-9a-f]+)/", 1).alias("digest"),
        )
        replacements = files_df.withColumn("digest", F.md5("uri")).join(
            staged_df, "digest", "left"
        )
        replacements = materialize(replacements, emptied=F.count_if(name.isNull()))
        if replacements.measures["emptied"]:
            if empty_df is None:
                raise ValueError(
                    f"{replacements.measures['emptied']} files would lose all their rows"
                )
            self._writer(empty_df, "").save(f"{staging_path}/empty")
            (template,) = (
                list_files(spark, f"{staging_path}/empty").select("name").first()
            )
            emptied_df = replacements.rows.filter(name.isNull()).select(
                digest.alias("target")
            )
            copies_df = emptied_df.withColumn("name", F.lit(f"empty/{template}"))
            transfer_files(copies_df, staging_path, staging_path, copy=True)
        replaced_df = replacements.rows.withColumns(
            {
                "name": F.coalesce(name, digest),
                "target": relative_file_name(spark, self._folder, F.col("uri")),
            }
        )
        added_df = staged_df.filter(digest == "").withColumn(
            "target", F.substring_index(name, "/", -1)
        )
        return replaced_df.unionByName(added_df, allowMissingColumns=True).drop(
            "digest", "uri"
        )

    def _carry_out(self, rewrite_path: str) -> int:
        spark = self._spark
        plan_df = spark.read.schema(_PLAN_SCHEMA).parquet(f"{rewrite_path}/plan")
        with temporary_steps():
            moves = transfer_files(plan_df, f"{rewrite_path}/drafts", self._folder)
            changed_count = (
                moves.rows.filter("done").agg(F.sum("changed_rows")).first()[0] or 0
            )
        if skipped_count := moves.measures["left"]:
            log.warning(
                "left %d files of %s alone that changed meanwhile",
                skipped_count,
                self._folder,
            )
        note = json.loads(storage.read_marker(spark, f"{rewrite_path}/planned"))
        self._on_done(posixpath.basename(rewrite_path), note, changed_count)
        storage.write_marker(spark, f"{rewrite_path}/done", "")
        return changed_count


def _get_extension(uri: str) -> str:
    return uri.rpartition(".")[2]


def _batch_files_by_codec(files_df: DataFrame) -> Iterator[list[str]]:
    """Yield batches of up to ``FILES_PER_JOB`` file URIs that share a compression codec."""
    extension = F.substring_index("uri", ".", -1)
    codecs_df = files_df.select(
        F.when(extension.isin(*_CODECS), extension).alias("codec"), "uri"
    )
    sorted_rows = codecs_df.orderBy("codec", "uri").toLocalIterator()
    for _, group in itertools.groupby(sorted_rows, lambda row: row.codec):
        while uris := [row.uri for row in itertools.islice(group, FILES_PER_JOB)]:
            yield uris
