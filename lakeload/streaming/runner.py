"""Helpers for running streaming queries with the ``availableNow`` trigger."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakeload.settings import session_settings
from lakeload.sources import storage


def require_matching_checkpoint(
    spark: SparkSession, checkpoint: str, output_path: str
) -> None:
    """Raise if ``output_path``, which is keyed by batch ID, has data but the checkpoint is new.

    Batch IDs would restart from zero and the new batches would overwrite the existing ones.
    """
    if storage.list_names(spark, output_path) and not storage.list_names(
        spark, f"{checkpoint}/offsets"
    ):
        raise ValueError(
            f"{output_path} was written with another checkpoint than {checkpoint}"
        )


def start_batches(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that calls ``handle``, using the given session ``settings``."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handle)
    # A streaming query copies the session config when it starts.
    with session_settings(stream.sparkSession, settings or {}):
        return writer.trigger(availableNow=True).start(checkpointLocation=checkpoint)


def start_parquet_append(
    stream: DataFrame, path: str, checkpoint: str
) -> StreamingQuery:
    """Start appending the stream to a Parquet directory with exactly-once semantics."""
    writer = stream.writeStream.trigger(availableNow=True)
    return writer.start(path, "parquet", checkpointLocation=checkpoint)


@contextmanager
def alongside(query: StreamingQuery) -> Iterator[None]:
    """Run a block concurrently with ``query``, then await the query. Always stop it on exit."""
    try:
        yield
        query.awaitTermination()
    finally:
        query.stop()


def process_available(query: StreamingQuery) -> None:
    """Block until ``query`` has processed all available data, and raise its error if it fails."""
    with alongside(query):
        pass
