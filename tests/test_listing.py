"""Tests for distributed file listing, file inventories and incremental crawls."""

import datetime as dt
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import lakeload
from lakeload.cli import main
from lakeload.sources import catalog, listing, recrawl, task_files
from lakeload.sources.catalog import drop_table
from lakeload.sources.csv_files import LOSSLESS
from lakeload.sources.listing import summarize_folder_usage, list_files
from lakeload.sources.parquet_files import append_parquet
from lakeload.sources.recrawl import crawl_changes
from lakeload.workspace import create_literal_df
from tests.support import (
    INJECTED_FAULT_MESSAGE,
    to_multiset,
    get_parquet_mtimes,
    get_physical_plan,
    collect_rows,
    write_files,
)

EPOCH_SECONDS = 1_709_640_000


@pytest.mark.parametrize("by_driver", [False, True])
def test_lists_all_visible_files_with_size_and_mtime(
    spark, tmp_path, monkeypatch, by_driver
):
    monkeypatch.setattr(listing, "FOLDERS_PER_TASK", 1)
    monkeypatch.setattr(listing, "_PAGE_ROWS", 17)
    if by_driver:
        monkeypatch.setattr(task_files, "ARROW_SCHEMES", set())
    root = tmp_path / "año 100%+"
    partitioned = [
        "empty",
        "a b+%41.csv",
        *(f"d={n % 5}/_h={n}/é.csv" for n in range(30)),
    ]
    nested = ["x/" * 6 + "deep", "d=1/x/y"]
    hidden = ["_SUCCESS", ".a/b", "_t/c", "e._COPYING_"]
    sizes = {name: size for size, name in enumerate(partitioned + nested + hidden)}
    for name, size in sizes.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(b"x" * size)
        os.utime(root / name, (0, EPOCH_SECONDS + size))

    for recursive, names in ((False, partitioned), (True, partitioned + nested)):
        files_df = list_files(spark, str(root), recursive).select(
            "name",
            listing.decode_uri_path("file_path"),
            "size_bytes",
            F.unix_seconds("last_modified"),
        )
        assert to_multiset(files_df) == to_multiset(
            (n, str(root / n), sizes[n], EPOCH_SECONDS + sizes[n]) for n in names
        )
    single_file_df = list_files(spark, str(root / "empty"))
    assert collect_rows(
        single_file_df.select(listing.decode_uri_path("file_path"))
    ) == [(str(root / "empty"),)]


def test_usage_rolls_up_to_all_ancestor_folders(spark, tmp_path):
    write_files(tmp_path, top="12345")
    write_files(tmp_path / "a" / "b", empty="", small="1", full="1234")
    usage = summarize_folder_usage(
        list_files(spark, str(tmp_path), recursive=True), small_bytes=4
    )
    assert sorted(collect_rows(usage.drop("last_modified"))) == [
        ("", 4, 1, 1, 10, 5),
        ("a/", 3, 1, 1, 5, 4),
        ("a/b/", 3, 1, 1, 5, 4),
    ]


def test_empty_and_missing_folders(spark, tmp_path):
    assert collect_rows(list_files(spark, str(tmp_path))) == []
    with pytest.raises(FileNotFoundError):
        list_files(spark, str(tmp_path / "absent"))


def test_inventory_reports_empty_file_mtime_and_does_not_inline_paths_in_plan(
    spark, tmp_path
):
    folder = write_files(tmp_path, **{"é+ (1)": "id\n1\n2\n", "empty": ""})
    for file in tmp_path.iterdir():
        os.utime(file, (0, EPOCH_SECONDS))
    inventory = lakeload.file_inventory(spark, folder, "csv")
    mtime = dt.datetime.fromtimestamp(EPOCH_SECONDS, dt.timezone.utc)
    assert to_multiset(inventory.drop("file_path")) == to_multiset(
        [(7, mtime, 2), (0, mtime, 0)]
    )
    assert "LocalTableScan" not in get_physical_plan(
        inventory
    ) and "ExistingRDD" not in get_physical_plan(inventory)


def counts_by_name(inventory, root: Path) -> dict[str, int | None]:
    counts = collect_rows(
        inventory.select(listing.decode_uri_path("file_path"), "row_count")
    )
    return {str(Path(file).relative_to(root)): count for file, count in counts}


@pytest.mark.parametrize("by_reader", [False, True])
def test_parquet_inventory_counts_rows_across_mixed_schemas(
    spark, folder, monkeypatch, by_reader
):
    if by_reader:
        monkeypatch.setattr(task_files, "ARROW_SCHEMES", set())
    folder.put("d=1/é+ %41", id=[1, 1, None])
    folder.put("d=1/no rows", id=pa.array([], pa.int64()))
    folder.put("d=2/other", id=["text"], note=[True])
    inventory = lakeload.file_inventory(spark, str(folder.path), "parquet")
    assert inventory.columns == [
        "file_path",
        "size_bytes",
        "last_modified",
        "row_count",
    ]
    assert counts_by_name(inventory, folder.path) == {
        "d=1/é+ %41.parquet": 3,
        "d=1/no rows.parquet": 0,
        "d=2/other.parquet": 1,
    }
    assert to_multiset(inventory.drop("row_count")) == to_multiset(
        list_files(spark, str(folder.path)).drop("name")
    )
    assert any("other.parquet" in file for file in inventory.inputFiles()) == by_reader
    single_file_df = lakeload.file_inventory(
        spark, str(folder.path / "d=2/other.parquet"), "parquet"
    )
    assert counts_by_name(single_file_df, folder.path) == {"d=2/other.parquet": 1}


def test_inventory_reports_corrupt_parquet_files(spark, folder, capsys):
    folder.put("whole", id=[1, 2])
    (folder.path / "empty.parquet").touch()
    assert main(["inventory", str(folder.path)]) == 0

    # Simulate a truncated upload and a two-byte file.
    (folder.path / "cut.parquet").write_bytes(
        (folder.path / "whole.parquet").read_bytes()[:-9]
    )
    (folder.path / "stub.parquet").write_bytes(b"PA")
    inventory = lakeload.file_inventory(spark, str(folder.path), "parquet")
    assert counts_by_name(inventory, folder.path) == {
        "whole.parquet": 2,
        "empty.parquet": 0,
        "cut.parquet": None,
        "stub.parquet": None,
    }
    assert main(["inventory", str(folder.path)]) == 1
    assert "4 files, 2 of them damaged, 2 rows" in capsys.readouterr().out


def test_inventory_respects_reader_options(spark, folder):
    folder.put("top", id=[1])
    folder.put("below/deep", id=[2, 3])

    def get_row_counts(**options):
        inventory = lakeload.file_inventory(
            spark, str(folder.path), "parquet", **options
        )
        return counts_by_name(inventory, folder.path)

    assert get_row_counts() == {"top.parquet": 1}
    assert get_row_counts(recursiveFileLookup="true") == {
        "top.parquet": 1,
        "below/deep.parquet": 2,
    }
    assert get_row_counts(recursiveFileLookup="true", pathGlobFilter="d*") == {
        "top.parquet": 0,
        "below/deep.parquet": 2,
    }


def test_csv_inventory_allows_mismatched_headers(spark, tmp_path):
    path = write_files(
        tmp_path, a="id\n1\n\n2", b='x,y,y\r\n1,"two\nlines",3,4\r\n', c=""
    )
    by_line, by_record = (
        lakeload.file_inventory(spark, path, "csv", **o) for o in ({}, LOSSLESS)
    )
    assert counts_by_name(by_line, tmp_path) == {"a.csv": 2, "b.csv": 2, "c.csv": 0}
    assert counts_by_name(by_record, tmp_path) == {"a.csv": 2, "b.csv": 1, "c.csv": 0}


@pytest.mark.parametrize("format", ["csv", "parquet"])
def test_inventory_of_empty_landing_zone(spark, tmp_path, format):
    assert collect_rows(lakeload.file_inventory(spark, str(tmp_path), format)) == []
    assert main(["inventory", write_files(tmp_path, empty=""), "--format", format]) == 1


class CrawlerHarness:
    """Manage a Parquet folder, its catalog table and the crawler state for a test."""

    def __init__(self, spark, root: Path, database: str):
        self.spark = spark
        self.root = root
        self.table = f"{database}.output"
        self.path = root / "out put"

    def put(self, name: str, **columns: list) -> None:
        (self.path / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), self.path / f"{name}.parquet")

    def take_away(self, name: str) -> None:
        (self.path / name).rename(self.root / name.replace("/", "-"))

    def crawl(self) -> dict[str, tuple[str, int]]:
        report_df = crawl_changes(
            self.spark, str(self.path), self.table, str(self.root / "state")
        )
        changes_df = report_df.filter("status != 'unchanged' OR files_read > 0")
        return {
            partition: (status, files_read)
            for partition, status, *_, files_read in collect_rows(changes_df)
        }

    def assert_as_if_fresh(self) -> None:
        fresh_table = f"{self.table}_fresh"
        state_path = str(self.root / f"fresh {os.urandom(4).hex()}")
        lakeload.catalog_parquet(self.spark, str(self.path), fresh_table, state_path)
        assert (
            self.spark.table(self.table).dtypes == self.spark.table(fresh_table).dtypes
        )
        assert to_multiset(self.spark.table(self.table)) == to_multiset(
            self.spark.table(fresh_table)
        )

    def partitions(self) -> int:
        return self.spark.sql(f"SHOW PARTITIONS {self.table}").count()


@pytest.fixture
def folder(spark, tmp_path, database):
    return CrawlerHarness(spark, tmp_path, database)


def test_incremental_crawl_reads_only_the_new_partition(spark, folder, monkeypatch):
    for n in range(1000):
        folder.put(f"n={n}/part-0", id=[n])
    assert len(folder.crawl()) == folder.partitions() == 1000

    # Corrupt the existing files but preserve their size and mtime, so rereading them would fail.
    for file in folder.path.rglob("*.parquet"):
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(0, original_stat.st_mtime_ns))
    folder.put("n=007/part-0", id=[7], note=["new"])
    statements, run_sql = [], spark.sql
    monkeypatch.setattr(catalog, "register_table", None)
    monkeypatch.setattr(
        spark, "sql", lambda sql, *args: statements.append(sql) or run_sql(sql, *args)
    )
    assert folder.crawl() == {"n=007": ("added", 1)}
    assert (
        " ".join(statements).count("PARTITION (") == 1 and folder.partitions() == 1001
    )
    assert collect_rows(spark.table(folder.table).filter("n = '007'")) == [
        (7, "new", "007")
    ]


def test_incremental_crawl_matches_full_crawl_and_is_idempotent(spark, folder):
    def append_rows(*rows):
        df = create_literal_df(spark, rows, "id bigint, a string, b string").coalesce(1)
        append_parquet(df, str(folder.path), ["a", "b"])

    append_rows((1, "x", "1"), (2, "x", "it's 1:2/%"), (3, None, "1"), (4, "y", "1"))
    folder.put("a=y/b=1/part-old", id=[5], gone=[True])
    folder.crawl()
    append_rows((6, "x", "1"), (7, "new é", "a=b"))
    folder.take_away("a=x/b=it%27s 1%3A2%2F%25")
    data_mtimes = get_parquet_mtimes(folder.path)
    assert folder.crawl() == {
        "a=x/b=1": ("changed", 1),
        "a=new é/b=a%3Db": ("added", 1),
        "a=x/b=it%27s 1%3A2%2F%25": ("removed", 0),
    }
    assert folder.partitions() == 4 and get_parquet_mtimes(folder.path) == data_mtimes
    folder.assert_as_if_fresh()

    folder.take_away("a=y/b=1/part-old.parquet")
    assert folder.crawl() == {"a=y/b=1": ("changed", 0)}
    assert spark.table(folder.table).columns == ["id", "a", "b"]

    state_mtimes = get_parquet_mtimes(folder.root / "state")
    drop_table(spark, folder.table)
    assert (
        folder.crawl() == {}
        and get_parquet_mtimes(folder.root / "state") == state_mtimes
    )
    assert sorted(row[0] for row in collect_rows(spark.table(folder.table))) == [
        1,
        3,
        4,
        6,
        7,
    ]


def test_schema_conflict_fails_crawl_until_file_is_replaced(spark, folder):
    folder.put("a", id=[1], more=[[{"x": 1}]])
    folder.crawl()
    folder.put("b", id=["text"])
    with pytest.raises(
        ValueError, match="id in b.parquet is string, but bigint elsewhere"
    ):
        folder.crawl()
    folder.put("b", id=[2], more=[[{"y": "z"}]])
    assert folder.crawl() == {"": ("changed", 1)}
    assert spark.table(folder.table).dtypes[1] == (
        "more",
        "array<struct<x:bigint,y:string>>",
    )
    folder.put("day=1/c", id=[3])
    with pytest.raises(ValueError, match="not partitioned alike"):
        folder.crawl()


def test_interrupted_crawl_detects_same_changes_on_retry(folder, monkeypatch):
    def interrupt(*_):
        raise InterruptedError(INJECTED_FAULT_MESSAGE)

    folder.put("n=1/a", id=[1])
    folder.crawl()
    folder.put("n=2/a", id=[2])
    folder.take_away("n=1")
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(recrawl, "write_parquet", interrupt)
        folder.crawl()
    assert folder.crawl() == {"n=1": ("removed", 0), "n=2": ("added", 1)}
    assert folder.partitions() == 1
