"""Load the files in a raw zone and report the load status of each."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.fields import TRANSACTION_FIELDS
from lakeload.plans.transform import clean_to_parquet
from lakeload.settings import session_settings
from lakeload.sources import storage
from lakeload.sources.listing import list_files
from lakeload.sources.parquet_files import write_parquet
from lakeload.sources.raw_zone import object_key, read_objects
from lakeload.sources.uploads import (
    filter_directly_in,
    split_into_chunks,
    is_directly_in,
    parse_rows_by_position,
)

# Spark adds a 4 MB open cost to every file, so each task would read only a few small files and
# write a tiny Parquet file. A lower cost packs tasks by size while still capping files per task.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "64k"}


def load_and_check_zones(
    spark: SparkSession,
    zone: str,
    folder: str,
    destination: str,
    listing_path: str,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Load the files directly in the zone's ``folder`` and reconcile every object in the zone.

    The output in ``destination`` includes each row's source ``object_key``. The name and size of
    every file in both zones are written to ``listing_path``. Returns each raw object's
    ``size_bytes``, its ``loaded_rows`` as counted in the output, and a ``status``: ``empty``,
    ``outside`` (not directly in the folder), ``nothing_loaded`` or ``ok``.
    """
    storage.require_disjoint_paths(spark, zone, destination, listing_path)
    chunks_df = split_into_chunks(filter_directly_in(read_objects(spark, zone), folder))
    parsed_df = parse_rows_by_position(chunks_df, keep=["object_key"]).select(
        *TRANSACTION_FIELDS, "object_key"
    )
    with session_settings(spark, _SMALL_FILES_CONF):
        output_df = clean_to_parquet(parsed_df, destination, as_of).output(spark)

    def list_zone_files(zone_name: str, path: str) -> DataFrame:
        return list_files(spark, path, recursive=True).select(
            F.lit(zone_name).alias("zone"),
            object_key(F.col("name")).alias("object_key"),
            "size_bytes",
        )

    listing_df = list_zone_files("raw", zone).union(
        list_zone_files("processed", destination)
    )
    write_parquet(listing_df, listing_path)

    objects_df = (
        spark.read.schema(listing_df.schema)
        .parquet(listing_path)
        .filter(F.col("zone") == "raw")
    )
    counts_df = output_df.groupBy("object_key").agg(F.count("*").alias("loaded_rows"))
    status = (
        F.when(F.col("size_bytes") == 0, "empty")
        .when(~is_directly_in(folder), "outside")
        .when(F.col("loaded_rows") == 0, "nothing_loaded")
        .otherwise("ok")
    )
    report_df = (
        objects_df.drop("zone")
        .join(counts_df, "object_key", "left")
        .fillna(0, "loaded_rows")
    )
    return report_df.withColumn("status", status)
