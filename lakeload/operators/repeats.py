"""Detect duplicate transaction ids, rows and files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.fields import TRANSACTION_FIELDS, row_hash
from lakeload.operators.cleaning import (
    filter_complete_transactions,
    filter_dated_transactions,
)
from lakeload.operators.graphs import find_connected_components
from lakeload.operators.reconciliation import NON_KEY_FIELDS
from lakeload.operators.skew import join_lookup
from lakeload.workspace import Stored, materialize

_MAX_DIGEST_ATTEMPTS = 3


def find_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Return transaction ids that occur on multiple complete rows, with the fields that differ.

    Most ids are unique, so an id-only count finds the duplicates before full rows are compared.
    """
    transactions = filter_complete_transactions(raw)
    counts = transactions.groupBy("transaction_id").count()
    duplicate_ids = materialize(
        counts.filter(F.col("count") > 1).select("transaction_id")
    )
    differing_fields = [
        F.when(F.min(name) != F.max(name), name) for name in NON_KEY_FIELDS
    ]
    return (
        join_lookup(transactions, duplicate_ids, ["transaction_id"], "left_semi")
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("file_id").alias("file_count"),
            F.count_distinct(*NON_KEY_FIELDS).alias("versions"),
            F.concat_ws(",", *differing_fields).alias("differing_fields"),
        )
    )


def find_duplicate_files(raw: DataFrame) -> DataFrame:
    """Return files that contain the same multiset of rows as a file that landed earlier.

    Files are grouped by an order-independent digest, and only files that share a digest are
    compared row by row. If that reveals a hash collision, the search is retried with a new seed.
    """
    for seed in range(_MAX_DIGEST_ATTEMPTS):
        candidates = _find_duplicate_candidates(raw, seed)
        if _verify_duplicate_candidates(raw, candidates):
            duplicates = candidates.rows.filter(
                F.col("file_id") != F.col("original_file_id")
            )
            return duplicates.select("file_id", "original_file_id", "row_count")
    raise RuntimeError("different files keep getting the same digest")


def _digest_parts(seed: int) -> list[Column]:
    """Return a 128-bit row hash split into 16-bit parts, so per-file sums cannot overflow."""
    hashes = [
        row_hash(TRANSACTION_FIELDS, F.lit(seed), F.lit(salt)) for salt in range(2)
    ]
    return [
        F.shiftright(h, shift).bitwiseAND(0xFFFF)
        for h in hashes
        for shift in range(0, 64, 16)
    ]


def _find_duplicate_candidates(raw: DataFrame, seed: int) -> Stored:
    hash_parts = {f"part_{n}": part for n, part in enumerate(_digest_parts(seed))}
    digest_cols = ["row_count", *hash_parts]
    file_digests = materialize(
        raw.withColumns(hash_parts)
        .groupBy("file_id")
        .agg(
            F.min("landed_at").alias("landed_at"),
            F.count("*").alias("row_count"),
            *[F.sum(name).alias(name) for name in hash_parts],
        )
    ).rows
    digest_groups = file_digests.groupBy(*digest_cols).agg(
        F.min(F.struct("landed_at", "file_id"))["file_id"].alias("original_file_id"),
        F.count("*").alias("group_files"),
    )
    candidates = join_lookup(
        file_digests,
        materialize(digest_groups.filter(F.col("group_files") > 1)),
        digest_cols,
    )
    return materialize(
        candidates.select("file_id", "original_file_id", "group_files", "row_count")
    )


def _verify_duplicate_candidates(raw: DataFrame, candidates: Stored) -> bool:
    """Return whether each row occurs the same number of times in every file of its digest group."""
    if not candidates.count:
        return True
    group_keys = ["original_file_id", "group_files", *TRANSACTION_FIELDS]
    return (
        join_lookup(raw, candidates, ["file_id"])
        .groupBy("file_id", *group_keys)
        .agg(F.count("*").alias("copies"))
        .groupBy(*group_keys, "copies")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") != F.col("group_files"))
        .isEmpty()
    )


def cluster_overlapping_files(raw: DataFrame) -> DataFrame:
    """Cluster files by shared rows, returning each file with its cluster's minimum id and size.

    Only complete rows with a valid date create edges, since stray header rows would connect all
    files. Each file containing a row is linked to the lowest file id containing it, so n files
    produce n edges rather than n squared.
    """
    file_id_bounds = (
        filter_dated_transactions(raw)
        .groupBy(*TRANSACTION_FIELDS)
        .agg(F.min("file_id").alias("b"), F.max("file_id").alias("last"))
    )
    shared_rows = materialize(
        file_id_bounds.filter(F.col("b") != F.col("last")).drop("last")
    )
    edges = join_lookup(
        filter_complete_transactions(raw), shared_rows, TRANSACTION_FIELDS
    )
    components = find_connected_components(
        edges.select(F.col("file_id").alias("a"), "b")
    ).rows

    component_sizes = components.groupBy("root").agg(
        (F.count("*") + 1).alias("group_files")
    )
    files = raw.select(F.col("file_id").alias("node")).distinct()
    clustered_files = files.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    return join_lookup(
        clustered_files, materialize(component_sizes), ["root"], "left"
    ).select(
        F.col("node").alias("file_id"),
        F.col("root").alias("group_id"),
        F.coalesce("group_files", F.lit(1)).alias("group_files"),
    )
