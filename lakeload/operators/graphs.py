"""Graph algorithms over bigint node ids that converge in a logarithmic number of passes.

Each pass is materialized to shared storage, which truncates lineage and limits the cost of a lost
executor to one pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.operators.skew import can_broadcast, join_lookup
from lakeload.workspace import Stored, materialize, temporary_steps

_JUMPS_PER_PASS = 3


def resolve_roots(pointers_df: DataFrame) -> Stored:
    """Follow ``node`` to ``target`` pointers and return each ``node``, its ``root`` and ``hops``.

    Each node must have at most one pointer, and the graph must be acyclic. Uses pointer jumping:
    each pass joins the current paths to themselves, multiplying the distance covered.
    """
    paths = materialize(
        pointers_df.select(
            "node", F.col("target").alias("root"), F.lit(1).alias("hops")
        )
    )
    while paths.count:
        jump_lookup = paths.select(
            F.col("node").alias("root"),
            F.col("root").alias("further"),
            F.col("hops").alias("more"),
        )
        extended_df = paths.rows
        # A shuffle join scans its input twice to detect hot keys, so it needs materialized input.
        for _ in range(_JUMPS_PER_PASS if can_broadcast(jump_lookup) else 1):
            extended_df = join_lookup(
                extended_df, jump_lookup, ["root"], "left"
            ).select(
                "node",
                F.coalesce("further", "root").alias("root"),
                (F.col("hops") + F.zeroifnull("more")).alias("hops"),
                F.col("further").isNotNull().alias("moved"),
            )
        extended_paths = materialize(extended_df, moved=F.bool_or("moved"))
        paths.release()
        paths = extended_paths.select("node", "root", "hops")
        if not extended_paths.measures["moved"]:
            break
    return paths


def find_connected_components(edges_df: DataFrame) -> Stored:
    """Map each ``node`` to ``root``, the smallest node in its component, given (``a``, ``b``) edges.

    Roots themselves are omitted. Each pass links every node to its smallest neighbour and contracts
    the resulting trees, which at least halves the number of connected nodes every two passes.
    """
    with temporary_steps() as keep:
        return keep(_contract_graph(edges_df))


def _contract_graph(edges_df: DataFrame) -> Stored:
    remaining_edges = materialize(_deduplicate_edges(edges_df))
    roots_by_pass = []
    while remaining_edges.count:
        min_neighbours_df = remaining_edges.rows.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("target")
        )
        roots = resolve_roots(min_neighbours_df).select("node", "root")
        roots_by_pass.append(roots)
        root_edges_df = _map_to_roots(
            _map_to_roots(remaining_edges.rows, "a", roots), "b", roots
        )
        contracted_edges = materialize(_deduplicate_edges(root_edges_df))
        remaining_edges.release()
        remaining_edges = contracted_edges
    if not roots_by_pass:
        return remaining_edges.select(
            F.col("a").alias("node"), F.col("b").alias("root")
        )

    components = roots_by_pass.pop()
    for earlier_roots in reversed(roots_by_pass):
        components = materialize(
            components.rows.unionByName(
                _map_to_roots(earlier_roots.rows, "root", components)
            )
        )
    return components


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, orienting each edge so that ``a > b``."""
    non_loop_df = edges_df.filter(F.col("a") != F.col("b"))
    return non_loop_df.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()


def _map_to_roots(df: DataFrame, column: str, roots: Stored) -> DataFrame:
    """Replace the nodes in ``column`` with their roots."""
    lookup = roots.select(F.col("node").alias(column), F.col("root").alias("_root"))
    joined_df = join_lookup(df, lookup, [column], "left")
    return joined_df.withColumn(column, F.coalesce("_root", column)).drop("_root")
