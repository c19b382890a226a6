"""Command-line interface: ``python -m lakeload <command>``."""

import argparse
import datetime as dt
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lakeload.operators.cleaning import clean
from lakeload.plans.daily import LoadConfig, LoadFailed, run_pipeline
from lakeload.plans.delivery import BrokenDelivery, export_delivery, verify_delivery
from lakeload.plans.publication import PublishedTable
from lakeload.plans.transform import csv_to_parquet
from lakeload.queries.context import job_output
from lakeload.queries.index import discover_jobs
from lakeload.sources.crawler import catalog_csv, catalog_parquet, file_inventory
from lakeload.sources.csv_files import read_csv
from lakeload.sources.listing import summarize_folder_usage, list_files
from lakeload.sources.parquet_files import write_parquet
from lakeload.sources.results import run_query
from lakeload.sources.tables import get_latest_folder
from lakeload.streaming.ingest import ingest_new_files
from lakeload.workspace import materialize

_MAX_DISPLAY_ROWS = 20


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lakeload").setLevel(logging.INFO)
    try:
        return args.command(args) or 0
    except (LoadFailed, BrokenDelivery) as exc:
        print(exc, file=sys.stderr)
        return 1


def _get_spark_session() -> SparkSession:
    """Get a session whose master, catalog and tuning come from ``spark-submit`` or the defaults."""
    return SparkSession.builder.appName("lakeload").getOrCreate()


def _cmd_transform(args: argparse.Namespace) -> None:
    report = csv_to_parquet(
        _get_spark_session(), args.source, args.destination, args.date, **dict(args.csv)
    )
    print(f"read {report.rows_read} rows, kept {report.rows_kept}")
    print(report.schema.treeString())


def _cmd_daily(args: argparse.Namespace) -> None:
    run_date = args.date or dt.date.today()
    config = LoadConfig(
        raw_path=args.raw,
        output_path=args.output,
        results_path=args.results,
        audit_path=args.audit,
        database=args.database,
        run_id=args.run_id or f"daily-{run_date}",
        run_date=run_date,
        strict=not args.lenient,
        csv_options=dict(args.csv),
    )
    print(
        run_pipeline(_get_spark_session(), config, resume=not args.start_over).message()
    )


def _cmd_ingest(args: argparse.Namespace) -> None:
    spark = _get_spark_session()
    options = dict(args.csv)
    schema = args.schema or read_csv(spark, args.source, **options).schema
    ingest_new_files(
        spark,
        args.source,
        args.destination,
        args.checkpoint,
        schema,
        args.date,
        **options,
    )


def _cmd_crawl(args: argparse.Namespace) -> None:
    spark = _get_spark_session()
    if args.format == "csv":
        columns_df = catalog_csv(spark, args.path, args.table, **dict(args.csv))
    else:
        columns_df = catalog_parquet(
            spark, get_latest_folder(spark, args.path), args.table, args.state
        )
    columns_df.show(columns_df.count(), truncate=False)


def _cmd_publish(args: argparse.Namespace) -> int:
    spark = _get_spark_session()
    cleaned_df = clean(read_csv(spark, args.source, **dict(args.csv)), args.date)
    record = PublishedTable(spark, args.table, args.root).publish(
        cleaned_df, args.max_lost, args.force
    )
    print(
        f"{record.outcome} {record.candidate_rows} rows, which lack {record.lost_ids} ids"
    )
    return int(record.outcome == "held")


def _cmd_undo(args: argparse.Namespace) -> None:
    record = PublishedTable(_get_spark_session(), args.table, args.root).undo()
    print(
        f"the table has {record.total_records} rows, stamped up to {record.last_stamp}"
    )


def _cmd_export(args: argparse.Namespace) -> None:
    spark = _get_spark_session()
    df = spark.read.parquet(get_latest_folder(spark, args.source))
    print(
        f"delivered {export_delivery(df, args.delivery, args.max_bytes).count()} files"
    )


def _cmd_verify(args: argparse.Namespace) -> None:
    print(
        f"all {verify_delivery(_get_spark_session(), args.delivery).count()} files match the manifest"
    )


def _cmd_usage(args: argparse.Namespace) -> None:
    usage_df = summarize_folder_usage(
        list_files(_get_spark_session(), args.path, recursive=True), args.small_bytes
    )
    usage_df.orderBy("total_bytes", "folder", ascending=[False, True]).show(
        _MAX_DISPLAY_ROWS, False
    )


def _cmd_inventory(args: argparse.Namespace) -> int:
    spark = _get_spark_session()
    row_count = F.col("row_count")
    files_df = file_inventory(
        spark, get_latest_folder(spark, args.path), args.format, **dict(args.csv)
    )
    inventory = materialize(
        files_df,
        rows=F.zeroifnull(F.sum(row_count)),
        damaged=F.count_if(row_count.isNull()),
    )
    inventory.rows.orderBy(row_count, "file_path").show(_MAX_DISPLAY_ROWS, False)
    print(
        "{} files, {damaged} of them damaged, {rows} rows".format(
            inventory.count, **inventory.measures
        )
    )
    return int(inventory.measures["damaged"] > 0 or not inventory.measures["rows"])


def _cmd_query(args: argparse.Namespace) -> None:
    spark = _get_spark_session()
    for table, path in args.table:
        catalog_parquet(spark, get_latest_folder(spark, path), table)
    result = run_query(spark, args.sql, args.results, dict(args.arg), args.database)
    result.rows.show(_MAX_DISPLAY_ROWS)
    if result.path:
        print(f"stored in {result.path}")


def _cmd_run_job(args: argparse.Namespace) -> None:
    with job_output(args.keep):
        result_df = discover_jobs()[args.name](_get_spark_session(), args.data)
        if args.save:
            print(f"wrote {write_parquet(result_df, args.save)} rows to {args.save}")
        else:
            result_df.show(_MAX_DISPLAY_ROWS)


def _cmd_list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:<30}{job.__doc__.splitlines()[0]}")


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lakeload", description="Load raw CSV into Parquet tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name, handler, help_text, *positional_args
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        for argument in positional_args:
            subparser.add_argument(argument)
        return subparser

    def add_key_value_option(
        subparser: argparse.ArgumentParser, flag: str, metavar: str, help_text: str
    ) -> None:
        subparser.add_argument(
            flag,
            action="append",
            default=[],
            type=_parse_key_value,
            metavar=metavar,
            help=help_text,
        )

    transform = add_command(
        "transform",
        _cmd_transform,
        "clean a CSV folder into a Parquet folder",
        "source",
        "destination",
    )

    daily = add_command(
        "daily", _cmd_daily, "catalog, transform, validate and record a raw folder"
    )
    for zone in ("raw", "output", "results", "audit"):
        daily.add_argument(f"--{zone}", required=True, metavar="FOLDER")
    daily.add_argument("--database", required=True)
    daily.add_argument("--run-id", help="default: daily-<date>")
    daily.add_argument(
        "--lenient", action="store_true", help="count bad amounts, do not fail"
    )
    daily.add_argument(
        "--start-over", action="store_true", help="do not resume a failed run"
    )

    ingest = add_command(
        "ingest",
        _cmd_ingest,
        "append newly arrived CSV files",
        "source",
        "destination",
        "checkpoint",
    )
    ingest.add_argument(
        "--schema", help="columns as DDL; default: the header's, as text"
    )

    crawl = add_command(
        "crawl",
        _cmd_crawl,
        "discover a folder's schema and register it",
        "path",
        "table",
    )
    crawl.add_argument("--format", choices=["csv", "parquet"], default="parquet")
    crawl.add_argument(
        "--state", metavar="FOLDER", help="crawl only changed Parquet files"
    )

    publish = add_command(
        "publish",
        _cmd_publish,
        "show a CSV load if it passes the check",
        "source",
        "root",
        "table",
    )
    publish.add_argument(
        "--max-lost", type=float, default=0.2, help="share of ids that may go"
    )
    publish.add_argument(
        "--force", action="store_true", help="publish whatever the check finds"
    )
    add_command("undo", _cmd_undo, "take the latest publication back", "root", "table")

    export = add_command(
        "export", _cmd_export, "deliver a Parquet folder as CSV", "source", "delivery"
    )
    export.add_argument(
        "--max-bytes", type=int, default=2**28, help="the limit for each file"
    )
    add_command(
        "verify", _cmd_verify, "hold a delivery against its manifest", "delivery"
    )

    usage = add_command(
        "usage", _cmd_usage, "show the largest folders of a zone", "path"
    )
    usage.add_argument(
        "--small-bytes", type=int, default=2**20, help="files below this are small"
    )

    inventory = add_command(
        "inventory", _cmd_inventory, "confirm that rows arrived in whole files", "path"
    )
    inventory.add_argument("--format", choices=["csv", "parquet"], default="parquet")

    query = add_command("query", _cmd_query, "run SQL on catalog tables", "sql")
    query.add_argument("--database", help="where plain table names are looked up")
    query.add_argument(
        "--results", metavar="FOLDER", help="store the result here as CSV"
    )
    add_key_value_option(query, "--arg", "NAME=VALUE", "text for a :NAME marker")
    add_key_value_option(
        query,
        "--table",
        "NAME=FOLDER",
        "first register this Parquet folder or daily output",
    )

    job = add_command("job", _cmd_run_job, "run a ready-made job on a data folder")
    job.add_argument("name", choices=discover_jobs(), metavar="name")
    job.add_argument("data")
    job.add_argument(
        "--save", metavar="FOLDER", help="write the result here as Parquet"
    )
    job.add_argument(
        "--keep", metavar="FOLDER", help="keep the job's own files under this folder"
    )
    add_command("jobs", _cmd_list_jobs, "list the ready-made jobs")

    for load_parser in (transform, daily, ingest, publish):
        load_parser.add_argument(
            "--date", type=dt.date.fromisoformat, help="the stamp; default: today"
        )
    for csv_parser in (transform, daily, ingest, crawl, publish, inventory):
        add_key_value_option(
            csv_parser, "--csv", "OPTION=VALUE", "an option for Spark's CSV reader"
        )
    return parser
