"""Read and write the raw zone as an object store: one file per key, stored byte for byte."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.sources import storage
from lakeload.sources.listing import list_files, relative_file_name
from lakeload.sources.task_files import REQUESTS_PER_TASK, to_arrow_uri
from lakeload.sources.uploads import get_latest_uploads
from lakeload.workspace import materialize

_LISTING_SCHEMA = (
    "object_key string, upload_id bigint, put_at timestamp_ntz, "
    "size_bytes bigint, sha256 string, replaced bigint"
)
# Maximum characters per path segment, leaving room for markers within the usual limit of 255.
_MAX_NAME_LENGTH = 200
# Applied in order to the percent-encoded key. Any "~" or "+" in the original key is already
# encoded, so both are safe to use as markers.
_ESCAPE_RULES = [
    (r"\+", " "),
    (r"\*", "%2A"),
    ("%3D", "="),
    ("%2F", "/"),
    # Only file names contain a dot, so one key's file cannot collide with another key's folder.
    (r"\.(?=[^/]*/)|(?<![^/])\.", "%2E"),
    (r"(?<![^/])_|_\z", "%5F"),
    (r"(?<![^/])(?![^/])", "~"),
    (r"(?<![^/])([^/.]+)\z", "$1.~"),
    (rf"([^/]{{{_MAX_NAME_LENGTH}}})(?=[^/])", "$1+/+"),
]
_PATH_MARKER_PATTERN = r"\.~\z|~"


def encode_object_path(key: Column) -> Column:
    """Encode an object key as a path relative to the zone, preserving its folders and file name.

    Anything unsafe for a file system is reversibly escaped: accented and other special characters,
    names that Spark treats as hidden, ``..``, and empty or very long names.
    """
    path = F.url_encode(key)
    for pattern, replacement in _ESCAPE_RULES:
        path = F.regexp_replace(path, pattern, replacement)
    return path


def object_key(path: Column) -> Column:
    """Invert :func:`encode_object_path`, returning ``path`` unchanged if no key encodes to it."""
    key = F.try_url_decode(
        F.regexp_replace(F.replace(path, F.lit("+/+")), _PATH_MARKER_PATTERN, "")
    )
    return F.when(encode_object_path(key) == path, key).otherwise(path)


def land_objects(uploads_df: DataFrame, zone_path: str) -> DataFrame:
    """Write each key's latest body to ``zone_path`` and list those files as read back from storage.

    Tasks write through Arrow because Spark's writers generate their own file names. Each write is
    atomic and is skipped if the file already has the same content, so task retries and reruns are
    idempotent. Other keys in the zone are not modified.
    """
    spark = uploads_df.sparkSession
    storage.make_folder(spark, zone_path)
    zone_uri = to_arrow_uri(spark, zone_path)

    # Self-contained, so it is serialized by value and executors do not need this package installed.
    def write_objects(batches):
        import hashlib
        import posixpath
        import uuid
        from concurrent.futures import ThreadPoolExecutor

        import pyarrow as pa
        from pyarrow import fs

        file_system, root = fs.FileSystem.from_uri(zone_uri)
        created_folders = set()

        def read_bytes(path):
            try:
                with file_system.open_input_stream(path, compression=None) as stream:
                    return stream.read()
            except FileNotFoundError:
                return None

        def write_atomically(path, body):
            folder = posixpath.dirname(path)
            if folder not in created_folders:
                file_system.create_dir(folder)
                created_folders.add(folder)
            tmp_path = f"{folder}/.{uuid.uuid4().hex}"
            with file_system.open_output_stream(tmp_path, compression=None) as stream:
                stream.write(body)
            file_system.move(tmp_path, path)

        def upsert(relative_path, body):
            path = f"{root}/{relative_path}"
            stored_body = read_bytes(path)
            if stored_body != body:
                write_atomically(path, body)
                stored_body = read_bytes(path)
            return len(stored_body), hashlib.sha256(stored_body).hexdigest()

        with ThreadPoolExecutor(REQUESTS_PER_TASK) as pool:
            for batch in batches:
                stats = list(
                    pool.map(
                        upsert, batch["path"].to_pylist(), batch["body"].to_pylist()
                    )
                )
                yield (
                    batch.select(["object_key", "upload_id", "put_at"])
                    .append_column(
                        "size_bytes", pa.array([size for size, _ in stats], pa.int64())
                    )
                    .append_column(
                        "sha256", pa.array([sha for _, sha in stats], pa.string())
                    )
                    .append_column("replaced", batch["replaced"])
                )

    objects_df = get_latest_uploads(uploads_df).withColumns(
        {
            "path": encode_object_path(F.col("object_key")),
            "body": F.col("body").cast("binary"),
        }
    )
    return materialize(objects_df.mapInArrow(write_objects, _LISTING_SCHEMA)).rows


def read_objects(spark: SparkSession, zone_path: str) -> DataFrame:
    """Read files under ``zone_path`` with the uploads schema, so upload jobs can run on real files.

    ``upload_id`` is a hash of the object key. Hidden files are excluded.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(zone_path)
    )
    non_empty_df = files_df.select(
        F.col("_metadata.file_path"),
        "modificationTime",
        F.col("content").cast("string"),
    )
    empty_df = list_files(spark, zone_path, recursive=True).filter(
        F.col("size_bytes") == 0
    )
    key = object_key(relative_file_name(spark, zone_path, F.col("file_path")))
    return non_empty_df.union(
        empty_df.select("file_path", "last_modified", F.lit(""))
    ).select(
        F.xxhash64(key).alias("upload_id"),
        key.alias("object_key"),
        F.convert_timezone(None, F.lit("UTC"), F.col("modificationTime")).alias(
            "put_at"
        ),
        F.col("content").alias("body"),
    )
