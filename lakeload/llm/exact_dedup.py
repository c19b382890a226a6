"""Exact deduplication of documents with byte-identical text."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.corpus import select_unique_text_bytes, drop_documents
from lakeload.operators.skew import join_lookup
from lakeload.workspace import Stored, materialize, temporary_steps


def content_hash(text: Column) -> Column:
    """Return a 128-bit hash of the text. It only selects candidates, so collisions just cost time."""
    return F.unhex(F.md5(text))


def find_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: Literal["smallest", "largest"] = "smallest",
    with_digest: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for every document.

    Documents are grouped by hash, then compared byte for byte within each group of two or more.
    Duplicates are partially aggregated before every shuffle, so groups may be of any size.
    ``with_digest`` adds ``text_sha256``, computed in the same pass as the hash.

    Null and empty texts are duplicates of each other. Rows with a null id are ignored, and rows
    are deduplicated by id, keeping the greatest text. No other column is read.
    """
    with temporary_steps() as retain:
        texts = select_unique_text_bytes(docs, id_column, text_column)
        return retain(materialize(group_identical_texts(texts, keep, with_digest))).rows


def group_identical_texts(
    texts: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    with_digest: bool = False,
) -> DataFrame:
    """Like :func:`find_duplicate_groups`, for input with a unique ``doc_id`` and binary ``text``."""
    keep_id_agg = {"smallest": F.min, "largest": F.max}[keep]

    def group_by_text(rows: DataFrame) -> DataFrame:
        return rows.groupBy("hash", "text").agg(
            keep_id_agg("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )

    digest_columns = {"text_sha256": F.sha2("text", 256)} if with_digest else {}
    texts = texts.withColumns({"hash": content_hash(F.col("text")), **digest_columns})
    hashes_df = materialize(texts.drop("text")).rows
    candidates_df = join_lookup(
        texts, _find_duplicate_hashes(hashes_df), ["hash"], "left_semi"
    )
    groups = materialize(group_by_text(candidates_df).drop("text"))

    collisions = _find_duplicate_hashes(groups.rows)
    if collisions.count:
        # Distinct texts share a hash, so add the text to the join key for these few rows.
        colliding_df = join_lookup(texts, collisions, ["hash"], "left_semi")
        resolved_df = join_lookup(
            colliding_df, materialize(group_by_text(colliding_df)), ["hash", "text"]
        )
        non_colliding_df = join_lookup(hashes_df, collisions, ["hash"], "left_anti")
        groups = materialize(
            join_lookup(groups.rows, collisions, ["hash"], "left_anti")
        )
        members = join_lookup(non_colliding_df, groups, ["hash"], "left").unionByName(
            resolved_df.drop("text")
        )
    else:
        members = join_lookup(hashes_df, groups, ["hash"], "left")

    keep_id = F.coalesce("keep_id", "doc_id")
    return members.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        *digest_columns,
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Keep the row with the smallest id for each distinct text, preserving all columns."""

    def find_duplicate_ids(texts: DataFrame) -> DataFrame:
        return group_identical_texts(texts).filter(~F.col("kept")).select("doc_id")

    return drop_documents(docs, id_column, text_column, find_duplicate_ids)


def _find_duplicate_hashes(rows: DataFrame) -> Stored:
    return materialize(
        rows.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
