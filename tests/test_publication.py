"""Tests for staged directory overwrites and the write-audit-publish workflow."""

import pytest
from pyspark.errors import PySparkException

import lakeload
from lakeload.plans.publication import PublishedTable
from lakeload.sources import storage
from lakeload.sources.catalog import drop_table
from lakeload.sources.staging import finish_commit
from tests.support import (
    DAY,
    INJECTED_FAULT_MESSAGE,
    to_multiset,
    with_failing_partition,
    collect_rows,
    sale,
    make_stored_df,
    write_files,
)


class SimulatedCrash(BaseException):
    """Simulate a process crash by bypassing `except Exception` handlers."""


def fail_nth_call(
    monkeypatch, func_name: str, call_number: int, error: type[BaseException]
) -> None:
    """Patch a storage function to raise `error` on its nth call (1-based)."""
    original_func = getattr(storage, func_name)
    calls = []

    def wrapper(*args):
        calls.append(args)
        if len(calls) == call_number:
            raise error(INJECTED_FAULT_MESSAGE)
        return original_func(*args)

    monkeypatch.setattr(storage, func_name, wrapper)


def list_entry_names(directory) -> list[str]:
    return sorted(entry.name for entry in directory.iterdir())


def test_failed_load_keeps_previous_output_readable_by_path(spark, tmp_path):
    source = write_files(tmp_path / "in", a="x,y\n1,2\n")
    output = str(tmp_path / "out")
    lakeload.csv_to_parquet(spark, source, output, DAY)
    write_files(tmp_path / "in", b="y,x\n3,4\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        lakeload.csv_to_parquet(spark, source, output, DAY)
    assert collect_rows(spark.read.parquet(output)) == [("1", "2", DAY)]

    write_files(tmp_path / "in", a="y,x\n")
    lakeload.csv_to_parquet(spark, source, output, DAY)
    assert collect_rows(spark.read.parquet(output)) == [("3", "4", DAY)]
    assert list_entry_names(tmp_path) == [
        "in",
        "out",
    ] and "_SUCCESS" in list_entry_names(tmp_path / "out")


def test_failed_landing_preserves_raw_directory(spark, tmp_path):
    path = str(tmp_path / "in")
    lakeload.land_csv(spark.range(2), path)
    for max_bytes in (None, 100):
        with pytest.raises(PySparkException, match=INJECTED_FAULT_MESSAGE):
            lakeload.land_csv(
                with_failing_partition(spark.range(5)), path, max_bytes=max_bytes
            )
        assert to_multiset(lakeload.read_csv(spark, path)) == to_multiset(["0", "1"])
    assert list_entry_names(tmp_path) == ["in"]


def test_finish_commit_completes_interrupted_commit(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "año 1")
    df = spark.range(4).selectExpr("id", "int(id % 2) AS part")
    lakeload.write_parquet(spark.range(9), path)
    fail_nth_call(monkeypatch, "rename", 2, SimulatedCrash)
    with pytest.raises(SimulatedCrash):
        lakeload.write_parquet(df, path, ["part"])
    assert finish_commit(spark, path) and not finish_commit(spark, path)
    assert to_multiset(spark.read.parquet(path)) == to_multiset(df)
    assert list_entry_names(tmp_path) == ["año 1"]


@pytest.fixture
def table(database):
    return f"{database}.output"


@pytest.fixture
def published(spark, table, tmp_path):
    return PublishedTable(spark, table, str(tmp_path))


def load(spark, *ids):
    return make_stored_df(
        spark, [(None if n is None else str(n), *sale(0)[1:], DAY) for n in ids]
    )


def get_visible_ids(spark, table: str, published: PublishedTable) -> list[int]:
    assert to_multiset(spark.table(table)) == to_multiset(
        spark.read.parquet(published.path)
    )
    return sorted(int(row[0]) for row in collect_rows(spark.table(table)) if row[0])


def test_lossy_and_empty_loads_are_retained_but_not_published(
    spark, table, published, tmp_path
):
    published.publish(load(spark, 1, 1, 2, 3, 4, 5, None))
    held_result = published.publish(load(spark, 1, 2, 3, 6, 7))
    assert (held_result.outcome, held_result.candidate_rows, held_result.lost_ids) == (
        "held",
        5,
        2,
    )
    assert published.publish(load(spark), max_lost_share=1).outcome == "held"
    with pytest.raises(PySparkException, match=INJECTED_FAULT_MESSAGE):
        published.publish(with_failing_partition(load(spark, 1, 2, 3, 4, 5)))
    assert get_visible_ids(spark, table, published) == [1, 1, 2, 3, 4, 5]
    assert to_multiset(published.version(held_result.step)) == to_multiset(
        load(spark, 1, 2, 3, 6, 7)
    )
    assert len(list_entry_names(tmp_path / "versions")) == 2

    assert published.publish(load(spark, 2, 3, 4, 5)).outcome == "published"
    assert get_visible_ids(spark, table, published) == [2, 3, 4, 5]
    assert sorted(
        collect_rows(published.audit().select("step", "lost_ids", "total_records"))
    ) == [(0, 0, 7), (1, 2, 7), (2, 5, 7), (3, 1, 4)]


def test_undo_rolls_back_published_versions_in_reverse_order(
    spark, table, published, tmp_path
):
    assert published.undo().total_records == 0
    for ids in ([1], [1, 2], [9], [1, 2, 3]):
        published.publish(load(spark, *ids))
    drop_table(spark, table)
    reopened_table = PublishedTable(spark, table, str(tmp_path))
    for ids in ([1, 2], [1], [1]):
        assert reopened_table.undo().outcome == "restored"
        assert get_visible_ids(spark, table, reopened_table) == ids
    assert reopened_table.version(4).count() == 3


@pytest.mark.parametrize(
    ("call", "number", "error"),
    [
        ("rename", 1, SimulatedCrash),
        ("rename", 2, SimulatedCrash),
        ("rename", 2, OSError),
        ("write_marker", 2, SimulatedCrash),
    ],
)
def test_interrupted_publish_is_recovered_and_audited_once(
    spark, table, published, monkeypatch, call, number, error
):
    published.publish(load(spark, 1))
    fail_nth_call(monkeypatch, call, number, error)
    with pytest.raises(error):
        published.publish(load(spark, 1, 2))
    if error is OSError:
        assert get_visible_ids(spark, table, published) == [1]
    published.recover()
    assert get_visible_ids(spark, table, published) == [1, 2]
    assert sorted(collect_rows(published.audit().select("step", "total_records"))) == [
        (0, 1),
        (1, 2),
    ]
