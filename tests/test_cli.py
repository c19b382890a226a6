"""Tests for the CLI, run in-process against the shared test SparkSession."""

import re

import pytest

from lakeload.cli import main
from lakeload.sources.storage import list_names
from lakeload.workspace import shared_folder
from tests.awkward_data import HEADER
from tests.support import get_parquet_mtimes, write_files


@pytest.fixture
def source(spark, tmp_path):
    return write_files(
        tmp_path / "in", a=f"{HEADER}\n1,C1,2.50,Lamp,2024-03-01\n2,,1,Rug,x\n"
    )


def test_transform_then_query(source, tmp_path, database, capsys):
    output_path = str(tmp_path / "out")
    assert main(["transform", source, output_path, "--date", "2025-02-01"]) == 0
    assert "read 2 rows, kept 1" in capsys.readouterr().out

    sql = "SELECT processed_date FROM output WHERE product = :product"
    options = ["--table", f"{database}.output={output_path}", "--database", database]
    options += ["--arg", "product=Lamp", "--results", str(tmp_path / "r")]
    assert main(["query", sql, *options]) == 0
    assert "2025-02-01" in capsys.readouterr().out
    assert list((tmp_path / "r").rglob("*.csv"))


def test_daily_load_exit_code_reflects_outcome(source, tmp_path, database, capsys):
    zone_args = [
        f"--{zone}={tmp_path / zone}" for zone in ("output", "results", "audit")
    ]
    command = ["daily", "--raw", source, *zone_args, "--database", database]
    assert main(command) == 0
    assert "loaded 1 of 2 rows" in capsys.readouterr().out

    write_files(tmp_path / "in", b=f"{HEADER}\n3,C1,n/a,Lamp,2024-03-01\n")
    assert main(command) == 1
    assert "not numeric" in capsys.readouterr().err
    assert main([*command, "--lenient"]) == 0


def test_query_by_output_path_returns_latest_daily_load(
    source, tmp_path, database, capsys
):
    zone_args = [
        f"--{zone}={tmp_path / zone}" for zone in ("output", "results", "audit")
    ]
    table = f"{database}.elsewhere"
    for run_date in ("2025-02-01", "2025-02-02", "2025-02-03"):
        assert (
            main(
                [
                    "daily",
                    "--raw",
                    source,
                    *zone_args,
                    "--database",
                    database,
                    "--date",
                    run_date,
                ]
            )
            == 0
        )
        capsys.readouterr()
        assert (
            main(
                ["query", f"TABLE {table}", "--table", f"{table}={tmp_path / 'output'}"]
            )
            == 0
        )
        assert re.findall("2025-02-..", capsys.readouterr().out) == [run_date]


def test_ingest_and_crawl(spark, source, tmp_path, database, capsys):
    output_path = str(tmp_path / "out")
    assert main(["ingest", source, output_path, str(tmp_path / "checkpoint")]) == 0
    assert main(["crawl", output_path, f"{database}.output"]) == 0
    assert spark.table(f"{database}.output").count() == 1
    assert main(["crawl", source, f"{database}.input", "--format", "csv"]) == 0
    assert "bigint" in capsys.readouterr().out


def test_jobs_are_listed_and_run_by_name(spark, sample_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "check_load" in capsys.readouterr().out
    assert (
        main(["job", "check_load", sample_dir, "--save", str(tmp_path / "checks")]) == 0
    )
    assert spark.read.parquet(str(tmp_path / "checks")).count() == 4


def test_job_cleans_up_temp_files_unless_keep_is_set(spark, sample_dir, tmp_path):
    def get_temp_resources():
        temp_dirs = [
            name
            for name in list_names(spark, shared_folder(spark))
            if "typed_load" in name
        ]
        return temp_dirs, len(spark.catalog.listDatabases("typed_load*"))

    resources_before = get_temp_resources()
    main(["job", "typed_load", sample_dir])
    assert get_temp_resources() == resources_before
    main(["job", "typed_load", sample_dir, "--keep", str(tmp_path)])
    assert get_parquet_mtimes(tmp_path)


def test_blocked_publish_can_be_forced_and_rolled_back(
    spark, source, tmp_path, database
):
    target_args = [str(tmp_path / "out"), f"{database}.output"]
    assert main(["publish", source, *target_args]) == 0
    write_files(tmp_path / "in", a=f"{HEADER}\n3,C1,1,Lamp,2024-03-01\n")
    assert main(["publish", source, *target_args]) == 1
    assert main(["publish", source, *target_args, "--force"]) == 0
    assert main(["undo", *target_args]) == 0
    assert [row.transaction_id for row in spark.table(target_args[1]).collect()] == [
        "1"
    ]


def test_export_then_verify_and_report_storage_usage(spark, tmp_path, capsys):
    table_path = str(tmp_path / "table")
    delivery_path = str(tmp_path / "delivery")
    spark.range(0, 10, 1, 1).write.parquet(table_path)
    assert main(["export", table_path, delivery_path, "--max-bytes", "13"]) == 0
    assert "delivered 2 files" in capsys.readouterr().out
    write_files(tmp_path / "delivery" / "data", stray="")
    assert main(["verify", delivery_path]) == 1
    assert "stray.csv is extra" in capsys.readouterr().err
    assert main(["usage", delivery_path]) == 0
    assert "|data/|3|1|2|26|13|" in capsys.readouterr().out.replace(" ", "")
