"""Tests for crawling directories into catalog tables and querying them by name."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import lakeload
from lakeload.queries.processed import preview_processed
from lakeload.sources import crawler
from lakeload.sources.catalog import drop_table, get_table_metadata
from lakeload.sources.datasets import read_dataset
from lakeload.workspace import create_literal_df
from tests.support import to_multiset, get_parquet_mtimes, collect_rows, write_files

TYPED_CSV = """n,price,gift,day,at,code,odd name.
1,1.5,true,2024-03-01,2024-03-01 10:00:00,007,
-2,3e2,FALSE,2024-03-02,2024-03-02T11:30:00.5,010,x
"""


def test_csv_table_uses_inferred_schema(spark, tmp_path, database):
    table = f"{database}.input"
    columns_df = lakeload.catalog_csv(spark, write_files(tmp_path, a=TYPED_CSV), table)

    types = ["bigint", "double", "boolean", "date", "timestamp", "string", "string"]
    names = TYPED_CSV.splitlines()[0].split(",")
    assert collect_rows(columns_df) == list(
        zip(range(1, 8), names, types, [2] * 6 + [1])
    )
    assert spark.table(table).dtypes == list(zip(names, types))
    assert collect_rows(
        spark.table(table).withColumn("at", F.col("at").cast("string"))
    ) == [
        (1, 1.5, True, dt.date(2024, 3, 1), "2024-03-01 10:00:00", "007", None),
        (-2, 300.0, False, dt.date(2024, 3, 2), "2024-03-02 11:30:00.5", "010", "x"),
    ]


def test_csv_recrawl_widens_types_and_preserves_files(spark, tmp_path, database):
    table = f"{database}.input"
    path = write_files(tmp_path, a="n\n1\n")
    lakeload.catalog_csv(spark, path, table)
    write_files(tmp_path, b="n\n2\n")
    lakeload.catalog_csv(spark, path, table)
    assert to_multiset(spark.table(table)) == to_multiset([(1,), (2,)])
    write_files(tmp_path, c="n\nx\n")
    lakeload.catalog_csv(spark, path, table)
    assert to_multiset(spark.table(table)) == to_multiset([("1",), ("2",), ("x",)])


def test_header_names_are_not_interpreted_as_sql(spark, tmp_path, database):
    # Synthetic column names that SQL could parse as a variable, parameter, quote or comment.
    names = ["${env:HOME}", ":table", "a`b", "it's", "--x"]
    path = write_files(tmp_path, a=",".join(names) + "\n1,2,3,4,5\n")
    lakeload.catalog_csv(spark, path, f"{database}.input")
    table_df = spark.table(f"{database}.input")
    assert (table_df.columns, collect_rows(table_df)) == (names, [(1, 2, 3, 4, 5)])


def test_schema_inference_detects_type_mismatch_beyond_sample(
    spark, tmp_path, database, monkeypatch
):
    monkeypatch.setattr(crawler, "_GLIMPSE_VALUES", 6)
    path = write_files(
        tmp_path, a="early,late,clean,sparse\nx,1,1,\n1,1,2,\n1,1,3,\n1,x,4,true\n"
    )
    crawler.refresh_csv_table(spark, path, f"{database}.input")
    types = [dtype for _, dtype in spark.table(f"{database}.input").dtypes]
    assert types == ["string", "string", "bigint", "boolean"]


def test_parquet_recrawl_handles_overwrites_and_schema_evolution(
    spark, tmp_path, database
):
    table = f"{database}.output"
    path = str(tmp_path / "out")
    for row_count in (3, 4):
        lakeload.write_parquet(spark.range(row_count), path)
        lakeload.catalog_parquet(spark, path, table)
        assert lakeload.read_table(spark, table).count() == row_count

    spark.range(2).withColumn("note", F.lit("")).write.parquet(path, "append")
    mtimes_before = get_parquet_mtimes(path)
    columns_df = lakeload.catalog_parquet(spark, path, table)
    assert collect_rows(columns_df) == [(1, "id", "bigint"), (2, "note", "string")]
    assert collect_rows(crawler.profile_column_completeness(spark.table(table))) == [
        ("id", "bigint", 6, 6),
        ("note", "string", 6, 2),
    ]
    assert get_parquet_mtimes(path) == mtimes_before


def test_schema_conflict_raises_and_leaves_table_unchanged(spark, tmp_path, database):
    table = f"{database}.output"
    path = str(tmp_path / "out")
    lakeload.write_parquet(spark.range(3), path)
    lakeload.catalog_parquet(spark, path, table)
    spark.range(1).select(F.lit("x").alias("id")).write.parquet(path, "append")
    with pytest.raises(Exception, match="CANNOT_MERGE_SCHEMAS"):
        lakeload.catalog_parquet(spark, path, table)
    assert spark.table(table).dtypes == [("id", "bigint")]


def test_partitions_are_discovered_and_registered(spark, tmp_path, database):
    table = f"{database}.output"
    path = str(tmp_path / "out")
    df = spark.range(6).select(
        "id", (F.col("id") % 2).alias("a"), (F.col("id") % 3).alias("b")
    )
    lakeload.write_parquet(df, path, ["a", "b"])
    lakeload.catalog_parquet(spark, path, table)
    assert get_table_metadata(spark, table).partition_by == ("a", "b")
    assert to_multiset(spark.table(table)) == to_multiset(df)


def test_managed_table_is_never_replaced_or_dropped(spark, tmp_path, database):
    table = f"{database}.managed"
    path = str(tmp_path / "out")
    spark.sql(f"CREATE DATABASE {database}")
    spark.range(2).write.saveAsTable(table)
    lakeload.write_parquet(spark.range(3), path)
    with pytest.raises(ValueError, match="not an external table"):
        lakeload.catalog_parquet(spark, path, table)
    with pytest.raises(ValueError, match="not an external table"):
        drop_table(spark, table)
    assert spark.table(table).count() == 2


def test_drop_table_preserves_data_files(spark, tmp_path, database):
    table = f"{database}.output"
    path = str(tmp_path / "out with space")
    lakeload.write_parquet(spark.range(3), path)
    lakeload.catalog_parquet(spark, path, table)
    assert spark.table(table).count() == 3
    drop_table(spark, table)
    assert get_table_metadata(spark, table) is None
    assert spark.read.parquet(path).count() == 3


def test_each_query_execution_stores_separate_result(spark, tmp_path, database):
    timestamp = dt.datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [
        (1, Decimal("0.10"), 1 / 3, timestamp, 'a,"b"\n'),
        (2, None, None, None, None),
    ]
    schema = "n int, cents decimal(38,2), x double, at timestamp_ntz, t string"
    df = create_literal_df(spark, rows, schema)
    lakeload.replace_table(df, f"{database}.output", str(tmp_path / "out"))

    sql = "SELECT * FROM output WHERE n <= :most"
    results_path = str(tmp_path / "results")
    first, second = (
        lakeload.run_query(spark, sql, results_path, {"most": n}, database)
        for n in (2, 1)
    )
    assert (to_multiset(first.rows), to_multiset(second.rows)) == (
        to_multiset(rows),
        to_multiset(rows[:1]),
    )
    assert (
        next(Path(second.path).glob("*.csv")).read_text().startswith("n,cents,x,at,t\n")
    )
    assert spark.catalog.currentDatabase() == "default"
    assert (
        lakeload.run_query(
            spark, f"SELECT count(*) FROM {database}.output"
        ).rows.first()[0]
        == 2
    )


def test_run_query_handles_complex_types_duplicate_columns_and_ddl(spark, tmp_path):
    sql = "SELECT array(1, 2) AS a, map('k', 'x,y') AS A, x'00ff' AS a_2, NULL AS `no.type`"
    result = lakeload.run_query(spark, sql, str(tmp_path))
    assert result.rows.columns == ["a", "A_2", "a_2_3", "no.type"]
    assert collect_rows(result.rows) == [("[1,2]", '{"k":"x,y"}', "00FF", None)]
    assert (
        lakeload.run_query(spark, "DROP VIEW IF EXISTS absent", str(tmp_path)).path
        is None
    )


def test_preview_returns_subset_of_table_rows(spark, awkward_dir):
    stored_df = read_dataset(spark, awkward_dir, "stored_transactions")
    preview_rows = to_multiset(preview_processed(spark, awkward_dir))
    assert preview_rows.total() == 10 and preview_rows <= to_multiset(stored_df)
    assert collect_rows(lakeload.preview(spark.range(5).repartition(3), 2, ["id"])) == [
        (0,),
        (1,),
    ]


def test_inventory_reports_size_and_row_count_per_file(spark, tmp_path):
    file_contents = {"two rows": "x\n1\n2\n", "header": "x\n"}
    inventory = lakeload.file_inventory(
        spark, write_files(tmp_path, **file_contents), "csv"
    ).collect()
    stats_by_file = {
        Path(row.file_path).name: (row.size_bytes, row.row_count) for row in inventory
    }
    assert stats_by_file == {"two%20rows.csv": (6, 2), "header.csv": (2, 0)}
