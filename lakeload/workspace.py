"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet, so they survive executor loss.
"""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from lakeload.functions.fields import quoted
from lakeload.settings import session_settings
from lakeload.sources.storage import ManagedFolder

_BYTES_PER_VALUE = 16
# By default, Spark keeps a finished query's shuffle files until its plan is garbage-collected.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_TEMP_FOLDERS: ContextVar[list[ManagedFolder]] = ContextVar("temporary_steps")


def shared_folder(spark: SparkSession) -> str:
    """Return this library's scratch path. Only local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeload-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/lakeload"


@dataclass(frozen=True)
class Stored:
    """A DataFrame materialized in the shared directory, with metrics observed during the write."""

    rows: DataFrame
    count: int
    memory_bytes: int
    measures: dict[str, Any]
    folder: ManagedFolder

    def select(self, *columns: Column | str) -> "Stored":
        """Select or rename columns; ``memory_bytes`` carries over as an upper bound."""
        return replace(self, rows=self.rows.select(*columns))

    def release(self) -> None:
        """Delete the files before the application exits. ``rows`` cannot be read afterwards."""
        self.folder.remove()


def materialize(df: DataFrame, **measures: Column) -> Stored:
    """Compute ``df`` once, truncate its lineage and clean up its shuffle files.

    The row count, an upper estimate of the in-memory size and the aggregates in ``measures``
    are collected in the same pass, so the caller can choose a plan from actual statistics.
    """
    spark = df.sparkSession
    row_bytes = sum(
        _estimate_bytes(F.col(quoted(f.name)), f.dataType) for f in df.schema
    )
    observation = Observation()
    observed_df = df.observe(
        observation,
        F.count("*").alias("_count"),
        F.sum(row_bytes).alias("_bytes"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    folder = ManagedFolder(spark, shared_folder(spark), "step")
    _TEMP_FOLDERS.get([]).append(folder)
    with session_settings(spark, SHUFFLE_CLEANUP_CONF):
        observed_df.write.parquet(folder.path)
    folder.remove_at_exit()
    metrics = dict(observation.get)
    return Stored(
        rows=spark.read.schema(df.schema).parquet(folder.path),
        count=metrics.pop("_count"),
        memory_bytes=metrics.pop("_bytes") or 0,
        measures=metrics,
        folder=folder,
    )


@contextmanager
def temporary_steps() -> Iterator[Callable[[Stored], Stored]]:
    """Release every result materialized inside the block on exit, even if the block raises.

    Yields a function that retains a result by transferring its ownership to the enclosing scope.
    """
    parent_folders = _TEMP_FOLDERS.get([])
    scope_folders = []

    def retain(result: Stored) -> Stored:
        scope_folders.remove(result.folder)
        parent_folders.append(result.folder)
        return result

    token = _TEMP_FOLDERS.set(scope_folders)
    try:
        yield retain
    finally:
        _TEMP_FOLDERS.reset(token)
        for folder in scope_folders:
            folder.remove()


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Return an upper estimate of a value's in-memory size, including nested values."""
    base_bytes = F.lit(_BYTES_PER_VALUE).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        return base_bytes + F.zeroifnull(F.octet_length(value))
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            base_bytes,
        )
    if isinstance(data_type, ArrayType):
        total_bytes = F.aggregate(
            value,
            base_bytes,
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
        return F.coalesce(total_bytes, base_bytes)
    return base_bytes


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as a report, without using Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
