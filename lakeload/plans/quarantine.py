"""Loads that quarantine rejected records for later inspection.

Each quarantine folder is overwritten with the rejected records of the entire input, so reruns do
not create duplicates.
"""

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lakeload.operators.cleaning import (
    get_dropped_rows,
    stamp_processed_date,
    cast_transactions,
    get_rejected_rows,
)
from lakeload.operators.csv_audit import find_malformed_lines
from lakeload.sources import storage
from lakeload.sources.parquet_files import write_parquet
from lakeload.sources.tables import replace_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TypedLoadReport:
    """Loaded and quarantined row counts of a typed load."""

    rows_loaded: int
    rows_quarantined: int

    @property
    def rows_read(self) -> int:
        return self.rows_loaded + self.rows_quarantined


def quarantine_incomplete_rows(raw: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine and return the rows that cleaning drops, unchanged, with ``null_columns``."""
    return _write_quarantine(get_dropped_rows(raw), quarantine_path)


def quarantine_malformed_lines(uploads: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine and return ragged lines and repeated headers, with their upload and position."""
    return _write_quarantine(find_malformed_lines(uploads), quarantine_path)


def load_typed(
    raw: DataFrame,
    table: str,
    destination: str,
    quarantine_path: str,
    as_of: dt.date | None = None,
) -> TypedLoadReport:
    """Overwrite ``table`` with the valid rows, casting id, amount and date to their target types.

    All other rows are written unchanged to ``quarantine_path`` with a ``reason``. The quarantine is
    written first, so the table never exposes a load whose rejected rows were lost.
    """
    storage.require_disjoint_paths(raw.sparkSession, destination, quarantine_path)
    quarantined_count = write_parquet(get_rejected_rows(raw), quarantine_path)
    loaded_count = replace_table(
        stamp_processed_date(cast_transactions(raw), as_of), table, destination
    )
    report = TypedLoadReport(loaded_count, quarantined_count)
    log.info(
        "read %d rows, loaded %d and quarantined %d",
        report.rows_read,
        loaded_count,
        quarantined_count,
    )
    return report


def _write_quarantine(rejected_df: DataFrame, quarantine_path: str) -> DataFrame:
    log.info(
        "quarantined %d rows in %s",
        write_parquet(rejected_df, quarantine_path),
        quarantine_path,
    )
    return rejected_df.sparkSession.read.schema(rejected_df.schema).parquet(
        quarantine_path
    )
