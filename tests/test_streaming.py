"""Tests for streaming jobs across micro-batches, restarts and replays."""

import datetime as dt
import os
import random
from pathlib import Path

import pytest

from lakeload import ingest_new_files
from lakeload.functions.fields import TRANSACTION_FIELDS
from lakeload.operators.cleaning import stamp_processed_date
from lakeload.queries.definitions import load_sql_definitions
from lakeload.sources import datasets
from lakeload.sources.file_streams import read_file_stream
from lakeload.streaming import change_log, ingest, runner, upserts
from lakeload.streaming.ingest import append_distinct_rows
from lakeload.streaming.totals import (
    track_daily_totals,
    track_drop_rates,
    track_validation_summary,
)
from lakeload.streaming.upserts import (
    read_current_rows,
    track_current_files,
    track_latest_transactions,
)
from tests import awkward_data
from tests.awkward_data import HEADER, generate_edge_case_tables, write_parquet_file
from tests.support import (
    DAY,
    INJECTED_FAULT_MESSAGE,
    NOON,
    to_multiset,
    get_parquet_mtimes,
    collect_rows,
    sale,
    write_files,
)

TEXT_SCHEMA = ", ".join(f"{name} string" for name in TRANSACTION_FIELDS)
SQL_DEFINITIONS = load_sql_definitions()


class FileStreamSource:
    """A test stream source where each `deliver` call adds one file, read as one micro-batch."""

    def __init__(self, spark, folder: Path, dataset="raw_transactions"):
        self.spark = spark
        self.folder = folder
        self.dataset = dataset
        self.inbox = folder / "inbox"
        self.inbox.mkdir()

    def deliver(self, rows):
        file_index = len(list(self.inbox.iterdir()))
        file = self.inbox / f"{file_index}.parquet"
        write_parquet_file(file, awkward_data.SCHEMAS[self.dataset], rows)
        os.utime(file, (1e9 + file_index, 1e9 + file_index))

    def stream(self):
        schema = datasets.SCHEMAS[self.dataset]
        return read_file_stream(
            self.spark, str(self.inbox), "parquet", schema, maxFilesPerTrigger="1"
        )

    def path(self, name):
        return str(self.folder / name)

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash just after the batch's writes."""
        for commits_dir in (self.folder / "checkpoint").rglob("commits"):
            last_batch_id = max(
                int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
            )
            for file in [
                *commits_dir.glob(f"{last_batch_id}"),
                *commits_dir.glob(f".{last_batch_id}.crc"),
            ]:
                file.unlink()


def summary(feed):
    return track_validation_summary(
        feed.stream(), feed.path("out"), feed.path("checkpoint")
    )


def daily_totals(feed):
    paths = feed.path("out"), feed.path("late"), feed.path("checkpoint")
    return track_daily_totals(feed.stream(), *paths)


def drop_rates(feed):
    return track_drop_rates(feed.stream(), feed.path("out"), feed.path("checkpoint"))


def distinct_rows(feed):
    return append_distinct_rows(
        feed.stream(), feed.path("out"), feed.path("checkpoint"), DAY
    )


def latest_versions(feed):
    return track_latest_transactions(
        feed.stream(), feed.path("out"), feed.path("checkpoint")
    )


def current_files(feed):
    paths = feed.path("out"), feed.path("files"), feed.path("checkpoint")
    return track_current_files(feed.stream(), *paths, DAY).drop("put_at")


JOBS = {
    "stream_validation_summary": ("raw_transactions", summary),
    "stream_daily_totals": ("raw_transactions", daily_totals),
    "stream_drop_rate_alerts": ("raw_transactions", drop_rates),
    "stream_drop_repeats": ("raw_transactions", distinct_rows),
    "stream_latest_transactions": ("raw_transactions", latest_versions),
    "stream_replaced_objects": ("csv_uploads", current_files),
}


def test_summary_metrics_are_written_after_each_batch(spark, tmp_path):
    feed = FileStreamSource(spark, tmp_path)
    for rows in (
        [sale(1, None)],
        [sale(2), sale(3, "C2", "x")],
        [sale(4, "C2", "2.5")],
    ):
        feed.deliver([(*row, 1, NOON) for row in rows])
    summary(feed)
    assert collect_rows(
        spark.read.parquet(feed.path("out")).orderBy("batch").drop("batch")
    ) == [
        (1, 0, 0, None, 0),
        (3, 2, 2, 1.0, 1),
        (4, 3, 2, 3.5, 1),
    ]
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_redelivered_rows_are_deduplicated(spark, tmp_path):
    feed = FileStreamSource(spark, tmp_path)
    rows = [sale(1), sale(1), sale(1, amount="1.0"), sale(2, date="never")]
    for file_id in (1, 2):
        feed.deliver([(*row, file_id, NOON) for row in rows])
        assert to_multiset(distinct_rows(feed)) == to_multiset(
            {(*row, DAY) for row in rows}
        )


@pytest.mark.parametrize(
    "name",
    ["stream_latest_transactions", "stream_replaced_objects", "stream_drop_repeats"],
)
def test_bytes_written_per_batch_do_not_grow_with_table_size(
    spark, tmp_path, monkeypatch, name
):
    dataset, job = JOBS[name]
    feed = FileStreamSource(spark, tmp_path, dataset)
    rng = random.Random(1)
    for batch_index in range(20):
        # Half the ids are inserts; the rest are updates sampled from the whole table.
        ids = [
            *range(200 * batch_index, 200 * (batch_index + 1)),
            *rng.choices(range(200 * (batch_index + 1)), k=200),
        ]
        sales = [sale(n, f"C{rng.random()}") for n in ids]
        if dataset == "csv_uploads":
            feed.deliver(
                [
                    (batch_index, row[0], NOON, f"{HEADER}\n{','.join(row)}")
                    for row in sales[::2]
                ]
            )
        else:
            feed.deliver([(*row, batch_index, NOON) for row in sales])

    bytes_written = []
    seen_mtimes = {}
    start_batches = runner.start_batches

    def start_instrumented_batches(stream, checkpoint, handle):
        def handle_and_measure(batch_df, batch_id):
            handle(batch_df, batch_id)
            mtimes = get_parquet_mtimes(tmp_path / "out")
            bytes_written.append(
                sum(
                    os.path.getsize(file)
                    for file, _ in mtimes.items() - seen_mtimes.items()
                )
            )
            seen_mtimes.update(mtimes)

        return start_batches(stream, checkpoint, handle_and_measure)

    for module in (upserts, ingest):
        monkeypatch.setattr(module, "start_batches", start_instrumented_batches)
    result = to_multiset(job(feed))
    assert len(bytes_written) == 20 and max(bytes_written[10:]) < 1.25 * max(
        bytes_written[1:5]
    )
    feed.forget_last_commit()
    assert to_multiset(job(feed)) == result


def test_compaction_removes_superseded_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(change_log, "COMPACT_AFTER_BATCHES", 2)
    feed = FileStreamSource(spark, tmp_path, "csv_uploads")
    for n in (2, 1):
        feed.deliver([(n, "a.csv", NOON, f"{HEADER}\n{','.join(sale(n))}\n")])
    assert collect_rows(current_files(feed)) == [("a.csv", 2, 1, 1)]
    stored_df = spark.read.option("recursiveFileLookup", True).parquet(feed.path("out"))
    assert collect_rows(stored_df.select("transaction_id")) == [("2",)]


@pytest.mark.parametrize(
    "name", ["stream_latest_transactions", "stream_replaced_objects"]
)
def test_rejects_new_checkpoint_for_existing_table(spark, tmp_path, name):
    dataset, job = JOBS[name]
    feed = FileStreamSource(spark, tmp_path, dataset)
    rows = generate_edge_case_tables()[dataset]
    feed.deliver(rows[:20])
    expected = to_multiset(job(feed))
    (tmp_path / "checkpoint").rename(tmp_path / "elsewhere")
    with pytest.raises(ValueError, match="checkpoint"):
        job(feed)
    (tmp_path / "elsewhere").rename(tmp_path / "checkpoint")
    assert to_multiset(job(feed)) == expected


def test_recovers_from_failure_between_row_and_listing_writes(
    spark, tmp_path, monkeypatch
):
    feed = FileStreamSource(spark, tmp_path, "csv_uploads")
    feed.deliver([(1, "a.csv", NOON, f"{HEADER}\n{','.join(sale(1))}\n")])
    current_files(feed)

    def inject_fault(*_):
        raise InterruptedError(INJECTED_FAULT_MESSAGE)

    feed.deliver([(2, "a.csv", NOON, HEADER)])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAULT_MESSAGE
    ):
        patch.setattr(upserts, "_listed", inject_fault)
        current_files(feed)
    assert collect_rows(current_files(feed)) == [("a.csv", 2, 0, 0)]
    assert read_current_rows(spark, feed.path("out"), feed.path("files")).count() == 0


def test_each_csv_file_is_ingested_once_with_its_run_date(spark, tmp_path):
    source = tmp_path / "in"
    destination = str(tmp_path / "out")

    def run_ingest(day_offset, **files):
        contents = {
            name: "\n".join([HEADER, *map(",".join, rows)])
            for name, rows in files.items()
        }
        write_files(source, **contents)
        if "old" in files:
            os.utime(source / "old.csv", (1e9, 1e9))
        paths = str(source), destination, str(tmp_path / "checkpoint")
        return to_multiset(
            ingest_new_files(spark, *paths, TEXT_SCHEMA, DAY + dt.timedelta(day_offset))
        )

    assert run_ingest(0) == to_multiset([])
    initial_rows = to_multiset([(*sale(1), DAY)] * 2)
    assert run_ingest(0, a=[sale(1), sale(1), sale(2, "")]) == initial_rows
    original_mtimes = get_parquet_mtimes(destination)
    assert run_ingest(1, a=[sale(9)]) == initial_rows
    assert get_parquet_mtimes(destination) == original_mtimes
    assert run_ingest(2, old=[sale(3)]) == initial_rows + to_multiset(
        [(*sale(3), DAY + dt.timedelta(2))]
    )
