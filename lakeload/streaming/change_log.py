"""A merge-on-read table stored as a snapshot plus delta batches, so a batch writes only its own rows.

Readers resolve row versions. Compaction periodically writes the resolved rows as a new snapshot, but
only once the deltas reach a significant fraction of the snapshot size, which limits write
amplification to a few rewrites per row on average. Snapshots alternate between blue and green
directories, and a marker file commits each new snapshot atomically.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeload.sources import storage
from lakeload.sources.parquet_files import write_parquet
from lakeload.sources.tables import completed_at
from lakeload.workspace import create_literal_df

# Compaction requires both this many batches and this ratio of delta size to snapshot size.
COMPACT_AFTER_BATCHES = 16
COMPACTION_THRESHOLD = 0.5


class ChangeLog:
    """A change log stored at ``path`` with a fixed ``schema``. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark, self._schema = spark, schema
        self._changes = f"{path}/changes"
        self._snapshots = f"{path}/blue", f"{path}/green"

    def write_batch(self, rows: DataFrame, number: int) -> DataFrame:
        """Write a batch unless a previous attempt completed it, and return the stored rows."""
        batch_path = f"{self._changes}/{number}"
        if not completed_at(self._spark, batch_path):
            write_parquet(rows, batch_path, staged=False)
        return self._read([batch_path])

    def rows(self) -> DataFrame:
        """Return all row versions from the snapshot and every complete batch after it."""
        last_compacted_id, snapshot_path = self._snapshot()
        batch_paths = [
            f"{self._changes}/{batch_id}"
            for batch_id in self._batches_after(last_compacted_id)
        ]
        return self._read([snapshot_path] * (last_compacted_id >= 0) + batch_paths)

    def compact_if_due(self, get_resolved_df: Callable[[], DataFrame]) -> None:
        """Replace all row versions with ``get_resolved_df()`` if the compaction thresholds are met."""
        last_compacted_id, snapshot_path = self._snapshot()
        batch_ids = self._batches_after(last_compacted_id)
        delta_bytes, snapshot_bytes = (
            storage.get_size_bytes(self._spark, p)
            for p in (self._changes, snapshot_path)
        )
        if (
            len(batch_ids) < COMPACT_AFTER_BATCHES
            or delta_bytes < COMPACTION_THRESHOLD * snapshot_bytes
        ):
            return
        (standby_path,) = set(self._snapshots) - {snapshot_path}
        write_parquet(get_resolved_df(), standby_path, staged=False)
        storage.write_marker(
            self._spark, f"{standby_path}/_through", str(max(batch_ids))
        )
        write_parquet(self._read([]), self._changes, staged=False)

    def _snapshot(self) -> tuple[int, str]:
        """Return the latest snapshot's last compacted batch ID (-1 if none) and its path."""

        def read_last_compacted_id(folder: str) -> int:
            marker_path = f"{folder}/_through"
            is_committed = storage.exists(self._spark, marker_path)
            return (
                int(storage.read_marker(self._spark, marker_path))
                if is_committed
                else -1
            )

        return max(
            (read_last_compacted_id(folder), folder) for folder in self._snapshots
        )

    def _batches_after(self, last_compacted_id: int) -> list[int]:
        names = storage.list_names(self._spark, self._changes)
        batch_ids = sorted(
            int(name)
            for name in names
            if name.isdigit() and int(name) > last_compacted_id
        )
        # Batches are written in order, so only the last one can be incomplete.
        if batch_ids and not completed_at(
            self._spark, f"{self._changes}/{batch_ids[-1]}"
        ):
            batch_ids.pop()
        return batch_ids

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*folders)
