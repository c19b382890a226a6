"""Helpers for reading corpus tables, deduplicating rows by id and filtering documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.fields import quoted
from lakeload.operators.skew import join_lookup
from lakeload.sources.datasets import dataset_path
from lakeload.workspace import materialize, temporary_steps

# Matches a word in lowercased text: a run of digits, a-z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, such as ``documents`` or ``labels``, from a corpus directory."""
    return spark.read.parquet(dataset_path(data_dir, name))


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or spaces."""
    return F.col(quoted(name))


def to_utf8_bytes(text_column: str) -> Column:
    """Cast text to binary, so that even invalid UTF-8 reaches the tasks. Null becomes empty."""
    return F.coalesce(column(text_column).cast("binary"), F.lit(b""))


def deduplicate_by_id(df: DataFrame, id_column: str, value_column: str) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest value for each id.

    Only the ids are shuffled, plus the full rows of duplicated ids.
    """
    non_null_df = df.filter(column(id_column).isNotNull())
    id_counts = non_null_df.select(column(id_column).alias("id")).groupBy("id").count()
    duplicate_ids = materialize(id_counts.filter(F.col("count") > 1).select("id"))
    if not duplicate_ids.count:
        duplicate_ids.release()
        return non_null_df

    packed_df = _pack_row_struct(non_null_df, id_column)
    sort_key = F.struct(F.col("row")[value_column], F.to_json("row"))
    duplicates_df = join_lookup(packed_df, duplicate_ids, ["id"], "left_semi")
    deduplicated_df = duplicates_df.groupBy("id").agg(
        F.max_by("row", sort_key).alias("row")
    )
    return (
        join_lookup(packed_df, duplicate_ids, ["id"], "left_anti")
        .unionByName(deduplicated_df)
        .select("row.*")
    )


def select_text_bytes(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select ``doc_id`` and binary ``text`` from every row."""
    return docs.select(
        column(id_column).cast("bigint").alias("doc_id"),
        to_utf8_bytes(text_column).alias("text"),
    )


def select_unique_text_bytes(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select ``doc_id`` and binary ``text``, deduplicated by id."""
    return deduplicate_by_id(
        select_text_bytes(docs, id_column, text_column), "doc_id", "text"
    )


def drop_documents(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    find_ids_to_drop: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Deduplicate ``docs`` by id and drop the ids that ``find_ids_to_drop`` returns for the texts.

    The remaining rows are unchanged. Intermediate results materialized by the callback are released.
    """
    docs = deduplicate_by_id(docs, id_column, text_column)
    with temporary_steps() as retain:
        ids_to_drop = retain(
            materialize(
                find_ids_to_drop(select_text_bytes(docs, id_column, text_column)).toDF(
                    "id"
                )
            )
        )
    return join_lookup(
        _pack_row_struct(docs, id_column), ids_to_drop, ["id"], "left_anti"
    ).select("row.*")


def _pack_row_struct(df: DataFrame, id_column: str) -> DataFrame:
    """Select ``id`` and nest all columns in a ``row`` struct to avoid column name collisions."""
    return df.select(column(id_column).alias("id"), F.struct("*").alias("row"))
