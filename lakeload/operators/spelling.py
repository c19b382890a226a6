"""Detect and canonicalize spelling variants, operating on distinct values rather than rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.text import normalize_text
from lakeload.operators.graphs import resolve_roots
from lakeload.operators.profiling import unpivot_columns, most_frequent
from lakeload.operators.skew import join_lookup
from lakeload.workspace import materialize

SEGMENT_LENGTH = 32


def _count_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    counts_df = (
        unpivot_columns(df, columns).dropna().groupBy("column_name", "value").count()
    )
    return counts_df.withColumn("normal_form", normalize_text(F.col("value")))


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return normalized forms shared by values that differ only in case, whitespace or encoding."""
    grouped = _count_spellings(df, columns).groupBy("column_name", "normal_form")
    return grouped.agg(
        F.count("*").alias("spellings"),
        F.sum("count").alias("row_count"),
        most_frequent(F.col("value"), F.col("count")).alias("main_spelling"),
    ).filter(F.col("spellings") > 1)


def map_canonical_spellings(df: DataFrame, column: str) -> DataFrame:
    """Map each normalized form in ``column`` to its canonical spelling.

    Each form links to its most frequent neighbour at edit distance 1, if that neighbour is more
    frequent than the form itself. ``canonical`` is the root of that chain and ``hops`` its length.
    """
    counts_df = (
        _count_spellings(df, [column])
        .groupBy("normal_form")
        .agg(F.sum("count").alias("row_count"))
    )
    # Node IDs follow descending frequency, so the minimum ID in a group is its most frequent form.
    ranked_df = counts_df.orderBy(F.desc("row_count"), "normal_form")
    forms = materialize(ranked_df.withColumn("node", F.monotonically_increasing_id()))

    # A pattern has a single wildcard, so the alphabet size bounds each window partition.
    pattern_window = Window.partitionBy("surroundings", "pattern")
    edges_df = (
        _generate_edit_patterns(forms.rows)
        .select(
            "node",
            F.min("node").over(pattern_window).alias("target"),
            (F.max("row_count").over(pattern_window) > F.col("row_count")).alias(
                "is_outdone"
            ),
        )
        .filter("is_outdone")
        .groupBy("node")
        .agg(F.min("target").alias("target"))
    )
    canonical_lookup = forms.select(
        F.col("node").alias("root"), F.col("normal_form").alias("canonical")
    )
    resolved_df = join_lookup(resolve_roots(edges_df).rows, canonical_lookup, ["root"])
    return forms.rows.join(resolved_df, "node", "left").select(
        "normal_form",
        "row_count",
        F.coalesce("canonical", "normal_form").alias("canonical"),
        F.coalesce("hops", F.lit(0)).alias("hops"),
    )


def _generate_edit_patterns(forms_df: DataFrame) -> DataFrame:
    """Generate every pattern with one wildcard substituted or inserted into each form.

    Two forms are at edit distance 1 if and only if they share a pattern, which avoids pairwise
    comparison. To keep long strings cheap, a pattern stores only the segment containing the
    wildcard, plus a hash of the text before and after that segment.
    """
    form = F.col("normal_form")
    start = F.col("start")
    inserted = F.col("inserted")
    pattern_length = F.length(form) + inserted
    width = SEGMENT_LENGTH - inserted
    prefix = F.substr(form, F.lit(1), start)
    suffix = F.substr(form, start + width + 1)
    context_hash = F.unhex(F.sha2(F.concat_ws(":", start, prefix, suffix), 256))
    segment_offsets = F.sequence(F.lit(0), pattern_length - 1, F.lit(SEGMENT_LENGTH))
    segments_df = (
        forms_df.withColumn("inserted", F.explode(F.array(F.lit(0), F.lit(1))))
        .filter(pattern_length > 0)
        .withColumn("start", F.explode(segment_offsets))
        .select(
            "node",
            "row_count",
            "inserted",
            F.substr(form, start + 1, width).alias("piece"),
            F.when(pattern_length > SEGMENT_LENGTH, context_hash).alias("surroundings"),
        )
        .repartition("node", "surroundings")
    )
    segment, position = F.col("piece"), F.col("place")
    # Normalized forms never contain newlines, so a newline is safe to use as the wildcard.
    pattern = F.concat(
        F.substr(segment, F.lit(1), position),
        F.lit("\n"),
        F.substr(segment, position + 2 - inserted),
    )
    positions = F.sequence(F.lit(0), F.length(segment) + inserted - 1)
    return segments_df.withColumn("place", F.explode(positions)).select(
        "node", "row_count", "surroundings", pattern.alias("pattern")
    )
