"""Write CSV files with a size limit in bytes, which Spark's own writer does not support.

Lines are encoded in the JVM, and each task streams them into rolling files without a shuffle. Each
task's last file may be less than half full. Only those small files are compacted, by progressively
fewer tasks, until at most one remains. Files are staged until the end, and only those reported by a
successful task are committed, so tasks can safely fail at any point.
"""

import csv
import io
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from lakeload.functions.fields import quoted
from lakeload.sources import storage
from lakeload.sources.staging import draft_beside
from lakeload.sources.task_files import to_arrow_uri, transfer_files
from lakeload.workspace import Stored, materialize, temporary_steps

FILE_STATS_SCHEMA = "file_name string, size_bytes bigint, sha256 string, row_count bigint, value_bytes bigint"
TIME_FORMATS = {
    "timestamp": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestamp_ntz": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
SMALL_FILES_PER_TASK = 32
_NEEDS_QUOTES_PATTERN = r'[",\r\n]|\A[\x00-\x20]|[\x00-\x20]\z'


def value_bytes(df: DataFrame) -> Column:
    """Return the total UTF-8 byte length of a row's values as strings, counting nulls as 0."""
    return F.octet_length(F.concat_ws("", *map(_cast_to_string, df.schema))).cast(
        "bigint"
    )


def pack_csv(df: DataFrame, folder: str, max_bytes: int) -> Stored:
    """Append ``df`` to ``folder`` in files of at most ``max_bytes`` and return per-file stats.

    Each file has a header and at least one row, and only a single-row file can exceed the limit.
    At most one file is less than half full. The result follows :data:`FILE_STATS_SCHEMA`.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    spark, header = df.sparkSession, io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    is_small = 2 * F.col("size_bytes") < max_bytes
    with draft_beside(spark, folder) as staging_dir, temporary_steps() as retain:
        storage.make_folder(spark, staging_dir)
        pack = _make_pack_task(
            to_arrow_uri(spark, staging_dir), header.getvalue().encode(), max_bytes
        )
        pending_df, finished_dfs = _encode_csv_lines(df), []
        while True:
            files = materialize(
                pending_df.mapInArrow(pack, FILE_STATS_SCHEMA),
                small=F.count_if(is_small),
            )
            if files.measures["small"] <= 1:
                break
            finished_dfs.append(files.rows.filter(~is_small))
            num_tasks = files.measures["small"] // SMALL_FILES_PER_TASK + 1
            pending_df = files.rows.filter(is_small).repartition(num_tasks)

        storage.make_folder(spark, folder)
        transfer_cols = {"name": F.col("file_name"), "target": F.col("file_name")}
        written_df = reduce(DataFrame.union, finished_dfs, files.rows).withColumns(
            transfer_cols
        )
        moved = transfer_files(written_df, staging_dir, folder)
        if moved.measures["left"]:
            raise FileNotFoundError(
                f"{moved.measures['left']} files have vanished from {staging_dir}"
            )
        return retain(moved).select(*files.rows.columns)


def _cast_to_string(field: StructField) -> Column:
    value = F.col(quoted(field.name))
    time_format = TIME_FORMATS.get(field.dataType.typeName())
    if time_format:
        options = {"timestampFormat": time_format, "timestampNTZFormat": time_format}
        return F.to_csv(F.struct(value), options)
    return value.cast("string")


def _encode_csv_lines(df: DataFrame) -> DataFrame:
    """Encode each row as a CSV line in ``data``. Blank lines are quoted, as readers skip them."""

    def encode_field(text: Column) -> Column:
        escaped = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike(_NEEDS_QUOTES_PATTERN), escaped).otherwise(
            F.nullif(text, F.lit(""))
        )

    fields = F.transform(F.array(*map(_cast_to_string, df.schema)), encode_field)
    line = F.array_join(fields, ",", '""' if len(df.columns) == 1 else "")
    return df.select(
        F.concat(line, F.lit("\n")).cast("binary").alias("data"),
        F.lit(1).alias("row_count"),
        value_bytes(df).alias("value_bytes"),
    )


def _make_pack_task(uri: str, header: bytes, max_bytes: int):
    """Build a self-contained task that packs CSV lines or compacts an earlier pass's small files."""

    def pack(batches):
        import hashlib
        import uuid

        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc
        from pyarrow import fs

        file_system, root = fs.FileSystem.from_uri(uri)

        class PartFileWriter:
            def __init__(self):
                self.name = f"part-{uuid.uuid4().hex}.csv"
                self.stream = None
                self.size = len(header)
                self.digest = hashlib.sha256(header)
                self.totals = {"row_count": 0, "value_bytes": 0}

            def add(self, lines):
                if self.stream is None:
                    self.stream = file_system.open_output_stream(f"{root}/{self.name}")
                    self.stream.write(header)
                data = b"".join(lines["data"].to_numpy(zero_copy_only=False))
                self.stream.write(data)
                self.digest.update(data)
                self.size += len(data)
                for name in self.totals:
                    self.totals[name] += pc.sum(lines[name]).as_py()
                return self

            def close(self):
                self.stream.close()
                stats = {"file_name": self.name, "size_bytes": self.size}
                stats |= {"sha256": self.digest.hexdigest(), **self.totals}
                return pa.RecordBatch.from_pylist([stats])

        def iter_line_batches(batch):
            if "data" in batch.schema.names:
                yield batch
                return
            for record in batch.to_pylist():
                with file_system.open_input_stream(
                    f"{root}/{record['file_name']}"
                ) as stream:
                    record["data"] = stream.read()[len(header) :]
                yield pa.RecordBatch.from_pylist([record])

        writer = PartFileWriter()
        for lines in (lines for batch in batches for lines in iter_line_batches(batch)):
            offsets = np.append(0, pc.binary_length(lines["data"]).to_numpy()).cumsum()
            start = 0
            while start < lines.num_rows:
                remaining_bytes = max_bytes - writer.size
                end = (
                    np.searchsorted(offsets, offsets[start] + remaining_bytes, "right")
                    - 1
                )
                if end > start:
                    writer.add(lines[start:end])
                    start = end
                elif writer.stream and 2 * writer.size >= max_bytes:
                    yield writer.close()
                    writer = PartFileWriter()
                else:
                    # This line alone fills at least half a file, so write it separately instead of
                    # closing the current file early.
                    yield PartFileWriter().add(lines[start : start + 1]).close()
                    start += 1
        if writer.stream:
            yield writer.close()

    return pack
