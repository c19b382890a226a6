"""Read incoming files with Structured Streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_BATCH_BYTES_PER_CORE = 512 * 1024**2
# By default Spark skips files more than a week older than the newest, such as late-arriving copies.
_UNLIMITED_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    path: str,
    format: str,
    schema: StructType | str,
    **options: str
) -> DataFrame:
    """Return a streaming DataFrame over the existing and new files in ``path``.

    Each micro-batch is capped at what the cluster can read in a few task waves, so a backlog is
    committed incrementally. Set ``maxFilesPerTrigger`` or ``maxBytesPerTrigger`` to override this.
    """
    defaults = {"maxFileAge": _UNLIMITED_FILE_AGE}
    if "maxFilesPerTrigger" not in options:
        cores = spark.sparkContext.defaultParallelism
        defaults["maxBytesPerTrigger"] = str(_BATCH_BYTES_PER_CORE * cores)
    return spark.readStream.options(**{**defaults, **options}).load(
        path, format, schema
    )
