"""Write-audit-publish for a processed table, with rollback.

Published rows are available through the table name and in the ``current`` folder. Each load is
written to its own folder under ``versions`` and validated there. Publishing renames ``current``
back to its version folder and the new version to ``current``. A rollback does the reverse, so no
data is copied or deleted. Each decision is written to ``journal`` (a write-ahead log) before it is
applied, and its outcome is appended to the table in ``audit``.
"""

import datetime as dt
import json
import logging
import posixpath
from dataclasses import asdict, astuple, dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.validation import summarize_load_stamps
from lakeload.sources import storage
from lakeload.sources.catalog import read_table, register_table, get_table_metadata
from lakeload.sources.parquet_files import (
    append_parquet,
    read_parquet_or_empty,
    write_parquet,
)
from lakeload.sources.storage import ManagedFolder
from lakeload.workspace import create_literal_df

log = logging.getLogger(__name__)

_AUDIT_SCHEMA = (
    "step int, outcome string, candidate_rows bigint, lost_ids bigint, total_records bigint, "
    "unique_customers bigint, last_stamp date, version string"
)


@dataclass(frozen=True)
class StepRecord:
    """Audit record of a step: its outcome, the resulting table metrics and the version written."""

    step: int
    outcome: str
    candidate_rows: int | None
    lost_ids: int | None
    total_records: int
    unique_customers: int
    last_stamp: dt.date | None
    version: str | None


@dataclass(frozen=True)
class _PublishDecision:
    """Journal entry for a step.

    ``shown`` is the step whose version is published after this one, and ``replaced`` is the step
    whose version was published before it.
    """

    step: int
    outcome: str
    shown: int | None
    replaced: int | None
    version: str | None = None
    candidate_rows: int | None = None
    lost_ids: int | None = None


def lost_ids(published: DataFrame, candidate: DataFrame, key: str) -> tuple[int, int]:
    """Count the distinct ids in ``published`` as (missing from ``candidate``, total)."""
    old_ids_df, new_ids_df = (
        df.select(F.col(key).alias("id"), F.lit(is_new).alias("is_new")).dropna()
        for df, is_new in ((published, False), (candidate, True))
    )
    presence_flags = F.bool_or(~F.col("is_new")).alias("was"), F.bool_or(
        "is_new"
    ).alias("stays")
    ids_df = (
        old_ids_df.union(new_ids_df).groupBy("id").agg(*presence_flags).filter("was")
    )
    return tuple(ids_df.agg(F.count_if(~F.col("stays")), F.count("*")).first())


class PublishedTable:
    """A processed table under ``root``, updated only by validated loads. Assumes a single writer.

    Versions are retained until their owner deletes them, even if they contain ids erased elsewhere.
    """

    def __init__(
        self, spark: SparkSession, table: str, root: str, key: str = "transaction_id"
    ):
        self._spark = spark
        self._table = table
        self._key = key
        self._root = storage.qualify_path(spark, root)
        self.path = f"{self._root}/current"
        if (
            metadata := get_table_metadata(spark, table)
        ) and metadata.location != self.path:
            raise ValueError(
                f"{table} shows {metadata.location}, which is not published from here"
            )

    def publish(
        self, df: DataFrame, max_lost_share: float = 0.2, force: bool = False
    ) -> StepRecord:
        """Write ``df`` as a new version, validate the output and publish it if it passes.

        Unless ``force`` is set, a load is ``held`` if it is empty or is missing more than
        ``max_lost_share`` of the published ids. A held load can be read with :meth:`version`.
        Neither a held load nor a failed write affects readers, and a failed write is not recorded
        as a step.
        """
        spark, (step, published_step) = self._spark, self._next_step()
        folder = ManagedFolder(spark, f"{self._root}/versions", f"{step:06d}")
        try:
            write_parquet(df, folder.path)
            candidate_df = spark.read.parquet(folder.path)
            # Count via the summary, so that a load missing the audited columns fails here.
            row_count = (
                summarize_load_stamps(candidate_df).select("total_records").first()[0]
            )
            lost_count, id_count = (
                (0, 0)
                if published_step is None
                else lost_ids(self.rows(), candidate_df, self._key)
            )
        except BaseException:
            folder.remove()
            raise
        should_publish = force or (
            row_count > 0 and lost_count <= Fraction(str(max_lost_share)) * id_count
        )
        outcome, target_step = (
            ("published", step) if should_publish else ("held", published_step)
        )
        version = posixpath.basename(folder.path)
        return self._decide(
            _PublishDecision(
                step,
                outcome,
                target_step,
                published_step,
                version,
                row_count,
                lost_count,
            )
        )

    def undo(self) -> StepRecord:
        """Roll back to the version that the current one replaced, or keep it if it is the first."""
        step, published_step = self._next_step()
        target_step = (
            None if published_step is None else self._decision(published_step).replaced
        )
        if target_step is None:
            target_step = published_step
        elif not storage.exists(self._spark, self._folder_of(target_step)):
            raise FileNotFoundError(
                f"the version of step {target_step} is no longer kept"
            )
        return self._decide(
            _PublishDecision(step, "restored", target_step, published_step)
        )

    def rows(self) -> DataFrame:
        """Read the published rows by path."""
        return self._spark.read.parquet(self.path)

    def version(self, step: int) -> DataFrame:
        """Read the version written by ``step``, whether held, published, replaced or rolled back."""
        folder = self._folder_of(step)
        is_published = self._decision(self._last_step()).shown == step
        return self.rows() if is_published else self._spark.read.parquet(folder)

    def audit(self) -> DataFrame:
        """Return the audit log, with one :class:`StepRecord` row per step."""
        return read_parquet_or_empty(self._spark, f"{self._root}/audit", _AUDIT_SCHEMA)

    def recover(self) -> None:
        """Complete the last step if it was interrupted. Called before every new step."""
        step = self._last_step()
        if step >= 0 and not storage.exists(self._spark, self._marker(step, "done")):
            is_recorded = not self.audit().filter(F.col("step") == step).isEmpty()
            self._carry_out(self._decision(step), is_recorded)

    def _next_step(self) -> tuple[int, int | None]:
        """Run recovery, then return the next step number and the currently published step."""
        self.recover()
        last_step = self._last_step()
        return last_step + 1, (
            self._decision(last_step).shown if last_step >= 0 else None
        )

    def _decide(self, decision: _PublishDecision) -> StepRecord:
        marker = self._marker(decision.step, "decided")
        storage.write_marker(self._spark, marker, json.dumps(asdict(decision)))
        return self._carry_out(decision, is_recorded=False)

    def _carry_out(self, decision: _PublishDecision, is_recorded: bool) -> StepRecord:
        spark, metrics = self._spark, (0, 0, None)
        if decision.shown is not None:
            self._switch(decision)
            register_table(spark, self._table, self.path, self.rows().schema)
            metrics = (
                summarize_load_stamps(read_table(spark, self._table))
                .drop("first_stamp")
                .first()
            )
        validation_result = decision.outcome, decision.candidate_rows, decision.lost_ids
        record = StepRecord(
            decision.step, *validation_result, *metrics, decision.version
        )
        if not is_recorded:
            audit_df = create_literal_df(spark, [astuple(record)], _AUDIT_SCHEMA)
            append_parquet(audit_df, f"{self._root}/audit")
        storage.write_marker(spark, self._marker(decision.step, "done"), "")
        log.info("%s: %s", self._table, record)
        return record

    def _switch(self, decision: _PublishDecision) -> None:
        """Apply any pending folder renames, rolling back the first if the second fails."""
        spark = self._spark
        incoming_path = self._folder_of(decision.shown)
        if decision.shown == decision.replaced or not storage.exists(
            spark, incoming_path
        ):
            return
        outgoing_path = decision.replaced is not None and self._folder_of(
            decision.replaced
        )
        if outgoing_path and storage.exists(spark, self.path):
            storage.rename(spark, self.path, outgoing_path)
        try:
            storage.rename(spark, incoming_path, self.path)
        except Exception:
            if outgoing_path:
                storage.rename(spark, outgoing_path, self.path)
            raise

    def _last_step(self) -> int:
        names = storage.list_names(self._spark, f"{self._root}/journal")
        return max(
            (int(n.split(".")[0]) for n in names if n.endswith(".decided")), default=-1
        )

    def _decision(self, step: int) -> _PublishDecision:
        text = storage.read_marker(self._spark, self._marker(step, "decided"))
        return _PublishDecision(**json.loads(text))

    def _marker(self, step: int, state: str) -> str:
        return f"{self._root}/journal/{step:06d}.{state}"

    def _folder_of(self, step: int) -> str:
        version = self._decision(step).version
        if version is None:
            raise ValueError(f"step {step} wrote no version")
        return f"{self._root}/versions/{version}"
