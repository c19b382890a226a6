"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

Similar sets must have similar sizes, so sets are bucketed into size bands and compared in tiles:
one block of a band against another block of the same or an adjacent band. Within a tile, each set
has a hashed bitmap, and the Hamming distance between two bitmaps gives an upper bound on the
overlap. Only pairs that pass this filter have their sorted arrays intersected.

Tiles are built within candidate families (see ``families``), which misses no pairs and costs far
less than an all-pairs comparison. In an oversized family, such as pages from one template, each
set's unique shingles are counted first. They bound the size of any matching set, and tiles beyond
that bound are pruned. Shingles are compared by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.arrays import chunk_by_size, iter_arrow_rows
from lakeload.llm.corpus import select_unique_text_bytes, drop_documents
from lakeload.llm.exact_dedup import group_identical_texts
from lakeload.llm.families import find_candidate_families, count_unique_shingles
from lakeload.llm.shingles import with_shingles
from lakeload.operators.graphs import find_connected_components
from lakeload.operators.skew import can_broadcast, join_lookup, get_shuffle_partitions
from lakeload.workspace import Stored, materialize, temporary_steps

# Target size of a tile's block, in sets or in shingles, whichever limit is reached first.
BLOCK_SETS = 512
SHINGLES_PER_BLOCK = 2**20
_BITS_PER_SHINGLE = 4
_MIXED_SENTINEL = -(2**63)
_SET_SCHEMA = (
    "doc_id bigint, family bigint, size bigint, digest binary, shingles binary"
)
_EDGE_SCHEMA = "a bigint, b bigint, similarity double"


@dataclass(frozen=True)
class SimilarityJoin:
    """Equivalence classes of documents with equal shingle sets, and the edges between classes.

    ``members`` has ``doc_id``, ``n_shingles`` and ``class_id``, the smallest id in the class.
    ``links`` has the class ids ``a`` and ``b``, with ``a < b``, and their ``similarity``.
    """

    members: DataFrame
    links: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other documents each is similar to."""
        class_sizes = materialize(self.members.groupBy("class_id").count())
        directed_edges = self.links.select(
            F.inline(F.array(_edge_endpoint("a", "b"), _edge_endpoint("b", "a")))
        )
        neighbour_sizes = join_lookup(directed_edges, class_sizes, ["class_id"]).select(
            "own", "count"
        )
        partial_counts = class_sizes.rows.withColumn("count", F.col("count") - 1).union(
            neighbour_sizes
        )
        counts = materialize(
            partial_counts.groupBy("class_id").agg(F.sum("count").alias("n_links"))
        )
        members_with_counts = join_lookup(self.members, counts, ["class_id"])
        return members_with_counts.select(*self.members.columns, "n_links")


def jaccard_join(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    threshold: float = 0.8,
) -> SimilarityJoin:
    """Find all document pairs whose ``width``-word shingles meet the Jaccard ``threshold``.

    The threshold is inclusive and is interpreted as the exact decimal it is written as.
    A text that is null or has no words matches nothing. Rows with a null id are ignored, and rows
    are deduplicated by id, keeping the greatest text. No other column is read.
    """
    exact_threshold = _to_fraction(threshold)
    with temporary_steps() as retain:
        members, sets = _build_equivalence_classes(
            select_unique_text_bytes(docs, id_column, text_column),
            width,
            exact_threshold,
        )
        sets = _with_max_partner_size(
            sets, _find_oversized_families(sets), exact_threshold
        ).withColumn("camp", F.lit(_MIXED_SENTINEL))
        edges = _links(
            _replicate_to_tiles(sets, exact_threshold), exact_threshold, False
        )
        return SimilarityJoin(
            retain(materialize(members)).rows, retain(materialize(edges)).rows
        )


def similar_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the connected component's smallest id.

    Edges and the handling of nulls and duplicate ids follow ``jaccard_join``. Pairs already known
    to be connected are skipped, so a large group of near-duplicates takes roughly linear time.
    """
    exact_threshold = _to_fraction(threshold)
    with temporary_steps() as retain:
        texts = select_unique_text_bytes(docs, id_column, text_column)
        return retain(
            materialize(_assign_components(texts, width, exact_threshold))
        ).rows


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicates, preserving all columns."""

    def find_duplicate_ids(texts: DataFrame) -> DataFrame:
        components = _assign_components(texts, width, _to_fraction(threshold))
        return components.filter(F.col("doc_id") != F.col("component_id")).select(
            "doc_id"
        )

    return drop_documents(docs, id_column, text_column, find_duplicate_ids)


def _assign_components(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    members, sets = _build_equivalence_classes(texts, width, threshold)
    oversized_families = _find_oversized_families(sets)
    initial_edges = materialize(
        _links(_assign_random_tiles(sets, oversized_families), threshold, True).select(
            "a", "b"
        )
    )
    sets = _group_linked_sets(
        _with_max_partner_size(sets, oversized_families, threshold), initial_edges
    )
    remaining_edges = _links(
        _replicate_to_tiles(sets, threshold), threshold, True
    ).select("a", "b")

    roots = find_connected_components(initial_edges.rows.union(remaining_edges)).select(
        F.col("node").alias("class_id"), "root"
    )
    return join_lookup(members, roots, ["class_id"], "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "class_id").alias("component_id")
    )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def _edge_endpoint(src_column: str, dst_column: str) -> Column:
    return F.struct(F.col(src_column).alias("own"), F.col(dst_column).alias("class_id"))


def _build_equivalence_classes(
    texts: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return each document's class, and one representative set per class that is in a family."""
    if width < 1:
        raise ValueError("a shingle needs at least one word")

    def build_shingle_sets(batches):
        for chunk in chunk_by_size(
            with_shingles(iter_arrow_rows(batches), width),
            lambda row: len(row[2]),
            2**20,
        ):
            ids, family_ids, sets = zip(*chunk)
            serialized_sets = [shingles.tobytes() for shingles in sets]
            digests = map(xxhash.xxh3_128_digest, serialized_sets)
            int_arrays = [
                pa.array(values, pa.int64())
                for values in (ids, family_ids, map(len, sets))
            ]
            arrays = [
                *int_arrays,
                pa.array(digests, pa.binary()),
                pa.array(serialized_sets, pa.binary()),
            ]
            yield pa.record_batch(
                arrays, ["doc_id", "family", "size", "digest", "shingles"]
            )

    texts, duplicates_df = _deduplicate_texts(texts)
    families, sizes_df = find_candidate_families(texts, width, threshold)
    candidates_df = join_lookup(texts, families, ["doc_id"]).select(
        "doc_id", "family", "text"
    )
    with temporary_steps() as retain:
        sets = materialize(
            candidates_df.mapInArrow(build_shingle_sets, _SET_SCHEMA)
        ).rows
        classes = materialize(
            sets.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
        )
        sets, is_representative = join_lookup(sets, classes, ["digest"]), F.expr(
            "doc_id = class_id"
        )
        duplicate_sets = retain(
            materialize(sets.filter(~is_representative).select("doc_id", "class_id"))
        )
        representatives = retain(
            materialize(sets.filter(is_representative).drop("digest", "class_id"))
        )
    originals_df = join_lookup(sizes_df, duplicate_sets, ["doc_id"], "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("class_id", "doc_id").alias("class_id"),
    )
    duplicated_originals = duplicates_df.select("keep_id").distinct()
    duplicated_originals = materialize(
        originals_df.withColumnRenamed("doc_id", "keep_id").join(
            duplicated_originals, "keep_id"
        )
    )
    # Texts without words can be exact duplicates but must not match, so each gets its own class.
    duplicate_class_id = F.when(F.col("n_shingles") > 0, F.col("class_id")).otherwise(
        F.col("doc_id")
    )
    members = originals_df.union(
        join_lookup(duplicates_df, duplicated_originals, ["keep_id"]).select(
            "doc_id", "n_shingles", duplicate_class_id
        )
    )
    return members, representatives.rows.withColumn("label", F.col("doc_id"))


def _deduplicate_texts(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the smallest-id row for each text, and the duplicates' ``doc_id`` and ``keep_id``."""
    duplicates = materialize(
        group_identical_texts(texts).filter(~F.col("kept")).select("doc_id", "keep_id")
    )
    distinct_df = join_lookup(texts, duplicates, ["doc_id"], "left_anti")
    # The result is read three times, so materialize it if the anti join needs a shuffle.
    return (
        distinct_df if can_broadcast(duplicates) else materialize(distinct_df).rows
    ), duplicates.rows


def _num_blocks_expr() -> Column:
    """Return an aggregate expression for the number of blocks to split a group of sets into."""
    return F.ceil(
        F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / SHINGLES_PER_BLOCK)
    )


def _find_oversized_families(sets: DataFrame) -> Stored:
    """Return each ``family`` that needs multiple ``blocks``, with total ``shingles`` as a metric."""
    family_sizes = sets.groupBy("family").agg(
        _num_blocks_expr().alias("blocks"), F.sum("size").alias("size")
    )
    oversized_families = materialize(
        family_sizes.filter(F.col("blocks") > 1), shingles=F.sum("size")
    )
    return oversized_families.select("family", "blocks")


def _with_max_partner_size(
    sets: DataFrame, oversized_families: Stored, threshold: Fraction
) -> DataFrame:
    """Add ``reach``, the size of the largest set with which each set could meet the threshold."""
    max_overlap = F.col("size")
    if oversized_families.count:
        oversized_family_sets = join_lookup(
            sets, oversized_families, ["family"], "left_semi"
        )
        unique_counts = count_unique_shingles(
            oversized_family_sets, oversized_families.measures["shingles"]
        )
        sets = join_lookup(sets, unique_counts, ["doc_id"], "left")
        max_overlap -= F.zeroifnull("private")
    numerator = threshold.numerator
    denominator = threshold.denominator
    max_size_sum = F.call_function(
        "div", max_overlap * (denominator + numerator), F.lit(numerator)
    )
    return sets.withColumn("reach", max_size_sum - F.col("size"))


def _assign_random_tiles(sets: DataFrame, oversized_families: Stored) -> DataFrame:
    """Assign each set of an oversized family to two random blocks, each forming its own tile.

    This connects nearly all of a dense group while replicating each set only twice.
    """
    replicated_df = join_lookup(sets, oversized_families, ["family"]).withColumn(
        "draw", F.explode(F.lit([0, 1]))
    )
    tile = F.struct(
        "family", "draw", F.pmod(F.xxhash64("doc_id", "draw"), "blocks").alias("block")
    )
    return replicated_df.withColumns(
        {"tile": tile, "side": F.lit(None).cast("boolean")}
    )


def _group_linked_sets(sets: DataFrame, edges: Stored) -> DataFrame:
    """Set ``label`` to the connected component, and give each multi-block one its own ``camp``."""
    if not edges.count:
        return sets.withColumn("camp", F.lit(_MIXED_SENTINEL))
    roots = find_connected_components(edges.rows).select(
        F.col("node").alias("doc_id"), "root"
    )
    sets = join_lookup(sets, roots, ["doc_id"], "left")
    sets = sets.withColumn("label", F.coalesce("root", "doc_id")).drop("root")
    large_components = (
        sets.groupBy("label")
        .agg(_num_blocks_expr().alias("blocks"))
        .filter(F.col("blocks") > 1)
    )
    component_keys = materialize(
        large_components.select("label", F.col("label").alias("camp"))
    )
    return join_lookup(sets, component_keys, ["label"], "left").fillna(
        _MIXED_SENTINEL, ["camp"]
    )


def _replicate_to_tiles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Replicate each set to every tile that contains its block, tagged with its ``side`` of the tile.

    Sets are grouped by family, size band, ``camp`` (their large component, if any) and ``aloof``
    (whether they can only match a smaller set). Each pair of blocks in a family is compared in one
    tile, unless their sizes are incompatible, both belong to the same large component, or both can
    only match smaller sets. ``side`` is null in a tile that compares a block with itself.
    """
    size = F.col("size")
    max_partner_size = F.col("reach")
    matches_only_smaller = F.col("aloof")
    # A band is slightly wider than the maximum size ratio of a matching pair.
    band = F.floor(F.log(size) / math.log(1.001 / threshold))
    sets = sets.withColumns({"band": band, "aloof": max_partner_size < size})
    group_keys = ["family", "band", "camp", "aloof"]
    groups = materialize(
        sets.groupBy(group_keys).agg(
            F.min("doc_id").alias("group"),
            _num_blocks_expr().alias("blocks"),
            F.count("*").alias("sets"),
            F.min(size).alias("size"),
            F.max(max_partner_size).alias("reach"),
        )
    ).rows
    candidate_groups = groups.select(
        "family",
        F.explode(F.sequence(F.col("band") - 1, F.col("band") + 1)).alias("band"),
        F.struct("camp", "aloof", "group", "blocks", size, max_partner_size).alias(
            "other"
        ),
    )
    sizes_compatible = (size <= F.col("other.reach")) & (
        F.col("other.size") <= max_partner_size
    )
    already_connected = (F.col("other.camp") == F.col("camp")) & (
        F.col("camp") != _MIXED_SENTINEL
    )
    is_singleton_self_pair = (F.col("other.group") == F.col("group")) & (
        F.col("sets") == 1
    )
    group_pairings = (
        groups.join(candidate_groups, ["family", "band"])
        .filter(
            sizes_compatible
            & ~(matches_only_smaller & F.col("other.aloof"))
            & ~already_connected
            & ~is_singleton_self_pair
        )
        .groupBy(*group_keys, "group", "blocks")
        .agg(F.collect_list("other").alias("others"))
    )

    own_block = F.struct("group", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"))
    other_block = F.struct(F.col("other.group").alias("group"), "block")
    tile = F.struct(
        F.least(own_block, other_block).alias("a"),
        F.greatest(own_block, other_block).alias("b"),
    )
    return (
        join_lookup(sets, materialize(group_pairings), group_keys)
        .withColumn("other", F.explode("others"))
        .filter(sizes_compatible)
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("other.blocks") - 1)))
        .withColumn("tile", tile)
        .withColumn("side", F.when(own_block != other_block, own_block < other_block))
    )


def _links(tiles: DataFrame, threshold: Fraction, spanning: bool) -> DataFrame:
    def compare_tile(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_pylist()
        sets = [np.frombuffer(data, np.uint64) for data in tile["shingles"].to_pylist()]
        labels = np.array(tile["label"].to_pylist()) if spanning else None
        pairs = list(
            find_similar_pairs_in_tile(
                sets, tile["side"].to_pylist(), threshold, labels
            )
        )
        return pa.table(
            {
                "a": pa.array([min(ids[i], ids[j]) for i, j, _ in pairs], pa.int64()),
                "b": pa.array([max(ids[i], ids[j]) for i, j, _ in pairs], pa.int64()),
                "similarity": pa.array(
                    [similarity for *_, similarity in pairs], pa.float64()
                ),
            }
        )

    # Fix the partition count, because comparison takes far longer than the small input size suggests.
    df = tiles.select("tile", "side", "doc_id", "label", "shingles")
    repartitioned_df = df.repartition(get_shuffle_partitions(df), "tile")
    return repartitioned_df.groupBy("tile").applyInArrow(compare_tile, _EDGE_SCHEMA)


def find_similar_pairs_in_tile(
    sets: list[np.ndarray],
    sides: list[bool | None],
    threshold: Fraction,
    labels: np.ndarray | None,
) -> Iterator[tuple[int, int, float]]:
    """Yield the indices and similarity of each similar pair, across ``sides`` if there are two.

    With ``labels``, sets with the same label are skipped and each match merges the two labels.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    bitmaps = compute_bitmap_signatures(sets)
    numerator = threshold.numerator
    denominator = threshold.denominator
    right_indices = np.flatnonzero([side is not True for side in sides])
    for i in np.flatnonzero([side is not False for side in sides]):
        candidates = right_indices[i + 1 :] if sides[i] is None else right_indices
        if labels is not None:
            candidates = candidates[labels[candidates] != labels[i]]
        # Each differing bit implies at least one shingle in the symmetric difference.
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
            axis=1, dtype=np.int64
        )
        size_sums = sizes[candidates] + sizes[i]
        max_overlap = np.minimum(
            (size_sums - hamming_distances) // 2,
            np.minimum(sizes[candidates], sizes[i]),
        )
        candidates = candidates[
            max_overlap * denominator >= (size_sums - max_overlap) * numerator
        ]
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            overlap = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            union_size = sizes[i] + sizes[j] - overlap
            if overlap * denominator >= union_size * numerator:
                yield i, j, overlap / union_size
                if labels is not None:
                    labels[labels == labels[j]] = labels[i]
                    candidates = candidates[labels[candidates] != labels[i]]


def compute_bitmap_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Return a bitmap for each set, as a row of 64-bit words in which each shingle flips one bit."""
    shingles = np.concatenate(sets)
    num_words = _BITS_PER_SHINGLE * len(shingles) // (64 * len(sets)) + 1
    row_offsets = np.repeat(
        np.arange(len(sets)) * num_words, [len(shingle_set) for shingle_set in sets]
    )
    bitmaps = np.zeros(len(sets) * num_words, np.uint64)
    word_indices = row_offsets + ((shingles >> 6) % np.uint64(num_words)).astype(
        np.int64
    )
    np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (shingles & 63))
    return bitmaps.reshape(len(sets), num_words)
