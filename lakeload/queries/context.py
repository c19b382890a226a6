"""Default dates and isolated sandboxes for the built-in jobs."""

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from lakeload.plans.daily import LoadConfig
from lakeload.sources.catalog import create_database, drop_table
from lakeload.sources.crawler import catalog_parquet
from lakeload.sources.datasets import dataset_path
from lakeload.sources.storage import ManagedFolder
from lakeload.workspace import shared_folder

# Date of the first run after the last delivery in the standard datasets.
RUN_DATE = dt.date(2025, 2, 1)
# Training cutoff: models are fitted on data that landed before this date and applied to the rest.
LAST_MONTH = dt.date(2025, 1, 1)

_SANDBOX_SCOPE: ContextVar[tuple[str | None, list["Sandbox"]]] = ContextVar("sandboxes")


@contextmanager
def job_output(destination: str | None = None) -> Iterator[None]:
    """Set the location and lifetime of the sandboxes of jobs started within the block.

    If ``destination`` is given, their folders and databases are created under it and retained.
    Otherwise they are deleted on exit, so job results must be consumed inside the block.
    """
    sandboxes: list[Sandbox] = []
    token = _SANDBOX_SCOPE.set((destination, sandboxes))
    try:
        yield
    finally:
        _SANDBOX_SCOPE.reset(token)
        if destination is None:
            for sandbox in sandboxes:
                sandbox.release()


class Sandbox:
    """An isolated folder and database for a single job run."""

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        destination, sandboxes = _SANDBOX_SCOPE.get((None, []))
        self._folder = ManagedFolder(spark, destination or shared_folder(spark), job)
        self._database = f"{job}_{uuid.uuid4().hex[:12]}"
        sandboxes.append(self)

    def release(self) -> None:
        """Delete the folder and database, leaving table data stored elsewhere intact."""
        if self._spark.catalog.databaseExists(self._database):
            for table in self._spark.catalog.listTables(self._database):
                if not table.isTemporary:
                    drop_table(self._spark, f"{self._database}.{table.name}")
            self._spark.sql("DROP DATABASE IDENTIFIER(:name)", {"name": self._database})
        self._folder.remove()

    def path(self, name: str) -> str:
        """Return the path for ``name`` inside the sandbox folder."""
        return f"{self._folder.path}/{name}"

    def database(self) -> str:
        """Return the database name, creating the database on first use."""
        create_database(self._spark, self._database, self.path("database"))
        return self._database

    def table(self, name: str = "output") -> str:
        """Return the qualified name of a table in the sandbox database."""
        return f"{self.database()}.{name}"

    def processed_table(self, data_dir: str) -> str:
        """Register ``stored_transactions`` as an external table and return its qualified name."""
        table = self.table()
        catalog_parquet(
            self._spark, dataset_path(data_dir, "stored_transactions"), table
        )
        return table

    def load_config(self, run_date: dt.date, **overrides) -> LoadConfig:
        """Build a daily load config whose paths default to the sandbox folder."""
        defaults = {
            "raw_path": self.path("input"),
            "output_path": self.path("output"),
            "results_path": self.path("results"),
            "audit_path": self.path("audit"),
            "database": self.database(),
            "run_id": f"daily-{run_date}",
            "run_date": run_date,
        }
        return LoadConfig(**{**defaults, **overrides})
