"""Detect license names and notices by n-gram diagonal voting, without Python UDFs.

Every word n-gram is hashed and joined to the template positions that have the same n-gram. Each hit
votes for its diagonal: its position in the text minus its position in the template. An exact copy
puts all its votes on one diagonal, while each inserted or deleted word shifts the remaining votes
to an adjacent one, so votes from neighbouring diagonals are merged into the local maximum. Spans
with enough votes are reconstructed and verified by their edit distance to the template.

The texts are read once and never shuffled; only the votes are shuffled.
"""

import math
import re
import string
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.functions.evaluation import with_columns_no_inline
from lakeload.llm.corpus import WORD_PATTERN, select_unique_text_bytes
from lakeload.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from lakeload.operators.skew import join_lookup
from lakeload.workspace import Stored, create_literal_df, materialize

# Each distinct word of a template is encoded as one character, starting at this code point, so that
# string edit distance equals word-level edit distance.
_FIRST_SYMBOL_CODE_POINT = 0x10000
_UNKNOWN_WORD_SYMBOL = " "


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the ``findings`` of each document, in text order.

    A finding has zero-based ``start`` and exclusive ``end`` word offsets, the index and ``label``
    of its ``template``, and a ``similarity``: 1 minus the edits per template word. A word in the
    span only counts as matched if it is part of an n-gram of ``width`` words that also occurs in
    the template, so the similarity is never overestimated. Exact-match templates are reported at
    every occurrence, including overlapping ones. Different templates never suppress each other.

    A null or empty text has no words and no findings, and texts are never truncated. Rows with a
    null id are dropped, and duplicate ids are deduplicated by keeping the greatest text. No other
    column is read, and empty input returns no rows.
    """
    wordings = [
        re.findall(WORD_PATTERN, t.text.encode().lower().decode()) for t in templates
    ]
    if width < 1 or not all(wordings):
        raise ValueError("a run, and every template, needs at least one word")
    spark = docs.sparkSession
    widths = sorted({min(width, len(w)) for w in wordings} or {width})
    ngrams = _hash_word_ngrams(
        select_unique_text_bytes(docs, id_column, text_column), widths
    )
    votes = _collect_diagonal_votes(
        join_lookup(
            ngrams, _build_template_ngrams(spark, wordings, width), ["hash"], "left"
        )
    )
    diagonals = join_lookup(
        votes,
        _build_template_metadata(spark, templates, wordings, width),
        ["template"],
        "left",
    )
    return (
        _verify_candidate_spans(
            _merge_adjacent_diagonals(diagonals.repartition("doc_id"))
        )
        .groupBy("doc_id", "n_words")
        .agg(F.array_sort(F.collect_list("finding")).alias("findings"))
    )


def _run_hash(width: Column, words: Sequence[Column]) -> Column:
    """Hash an n-gram. Nulls are skipped, so the width tells truncated n-grams from shorter ones."""
    return F.xxhash64(width, *words)


def _hash_word_ngrams(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Return the n-gram ``hash`` per width and word offset ``at``, with the ``words`` from there.

    Texts without words still produce rows, so no document is dropped.
    """
    text = F.col("text").cast("string")
    words = F.col("words")
    lowercased = F.when(
        F.char_length(text) == F.octet_length(text), F.lower(text)
    ).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    shifted = [
        F.slice(words, n + 1, F.size(words)).alias(f"w{n}") for n in range(widths[-1])
    ]
    tokenized = with_columns_no_inline(
        texts, {"words": F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)}
    )
    ngram_columns = {
        "n_words": F.size(words).cast("bigint"),
        "places": F.arrays_zip(*shifted),
    }
    exploded = with_columns_no_inline(tokenized, ngram_columns).select(
        "doc_id", "n_words", F.posexplode_outer("places").alias("at", "words")
    )
    ngram_words = [words[f"w{n}"] for n in range(widths[-1])]
    hashes = [_run_hash(F.lit(width), ngram_words[:width]) for width in widths]
    return exploded.withColumn("hash", F.explode(F.array(*hashes)))


def _build_template_ngrams(
    spark: SparkSession, wordings: list[list[str]], width: int
) -> Stored:
    """Build a lookup table of each n-gram (``run``) and ``hash`` by ``template`` and ``position``."""
    rows = [
        (template_index, position, words[position : position + width])
        for template_index, words in enumerate(wordings)
        for position in range(max(1, len(words) - width + 1))
    ]
    ngrams = create_literal_df(
        spark, rows, "template int, position int, run array<string>"
    )
    words = [F.get("run", n) for n in range(width)]
    return materialize(ngrams.withColumn("hash", _run_hash(F.size("run"), words)))


def _build_template_metadata(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    wordings: list[list[str]],
    width: int,
) -> Stored:
    """Return each ``template``'s ``label``, ``symbols``, n-gram ``width`` and maximum ``edits``."""
    rows = []
    for template_index, (template, words) in enumerate(zip(templates, wordings)):
        word_to_symbol = {
            word: chr(_FIRST_SYMBOL_CODE_POINT + n) for n, word in enumerate(words)
        }
        symbols = "".join(map(word_to_symbol.get, words))
        max_edits = math.floor(
            (1 - Fraction(str(template.min_similarity))) * len(words)
        )
        rows.append(
            (template_index, template.label, symbols, min(width, len(words)), max_edits)
        )
    schema = "template int, label string, symbols string, width int, edits int"
    return materialize(create_literal_df(spark, rows, schema))


def _collect_diagonal_votes(joined: DataFrame) -> DataFrame:
    """Collect matched template ``positions`` per ``diagonal``, keeping a row for every document.

    Each hit's words are compared with the template's, so hash collisions do not count as votes.
    """
    words = F.array(
        *[F.col("words")[name] for name in joined.schema["words"].dataType.names]
    )
    is_hit = F.col("run").isNotNull() & (
        F.slice(words, 1, F.size("run")) == F.col("run")
    )
    diagonal = (F.col("at") - F.col("position")).alias("diagonal")
    return (
        joined.filter(is_hit | (F.zeroifnull("at") == 0))
        .groupBy("doc_id", "n_words", "template", diagonal)
        .agg(F.collect_list(F.when(is_hit, F.col("position"))).alias("positions"))
    )


def _merge_adjacent_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge neighbouring diagonals' ``hits`` into each local maximum whose band has enough votes."""
    diagonal = F.col("diagonal")
    max_edits = F.col("edits")
    width = F.col("width")
    votes = F.size("positions")
    # Window frame bounds must be constants, so scale the diagonals by the allowed edit distance.
    scaled_diagonal = diagonal / (max_edits + 0.5)
    band = (
        Window.partitionBy("doc_id", "template")
        .orderBy(scaled_diagonal)
        .rangeBetween(-1, 1)
    )
    rank_key = F.struct(votes, -diagonal)
    # A single edit invalidates at most ``width`` n-grams.
    min_votes = F.greatest(
        F.char_length("symbols") - width + 1 - width * max_edits, F.lit(1)
    )
    diagonal_hits = F.transform(
        "positions",
        lambda p: F.struct(
            (diagonal + p).alias("at"), p.alias("position"), votes.alias("votes")
        ),
    )
    is_candidate = (rank_key == F.max(rank_key).over(band)) & (
        F.sum(votes).over(band) >= min_votes
    )
    return diagonals.withColumn(
        "hits",
        F.when(is_candidate, F.flatten(F.collect_list(diagonal_hits).over(band))),
    )


def _verify_candidate_spans(candidates: DataFrame) -> DataFrame:
    """Add a ``finding`` where the span of the ``hits`` is within its template's edit limit.

    The span extends from the first matched template n-gram to the last. If an n-gram matches at
    several offsets, the one on the diagonal with the most votes is used.
    """
    first, last, width, symbols = map(F.col, ("first", "last", "width", "symbols"))

    def get_boundary_offset(direction: int) -> Column:
        ranked = F.transform(
            "hits",
            lambda h: F.struct(
                direction * h["position"], h["votes"], h["at"].alias("at")
            ),
        )
        return F.array_max(ranked)["at"]

    def append_hit_symbols(acc: Column, hit: Column) -> Column:
        ngram = F.substring(symbols, hit["position"] + 1, width)
        return F.concat(F.rpad(acc, hit["at"] - first, _UNKNOWN_WORD_SYMBOL), ngram)

    span_hits = F.filter(
        F.sort_array("hits"), lambda hit: hit["at"].between(first, last)
    )
    spans = with_columns_no_inline(
        candidates, {"first": get_boundary_offset(-1), "last": get_boundary_offset(1)}
    )
    distance = F.levenshtein(
        F.aggregate(span_hits, F.lit(""), append_hit_symbols), symbols
    )
    finding = F.struct(
        first.cast("bigint").alias("start"),
        (last + width).cast("bigint").alias("end"),
        "template",
        "label",
        (1 - F.col("distance") / F.char_length(symbols)).alias("similarity"),
    )
    return with_columns_no_inline(spans, {"distance": distance}).withColumn(
        "finding", F.when(F.col("distance") <= F.col("edits"), finding)
    )
