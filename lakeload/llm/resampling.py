"""Select documents similar to a target dataset by importance resampling on hashed word n-grams.

The corpus and the target are each summarized as hashed feature counts. A document's importance
weight is the mean log ratio of the two distributions over its features. Adding Gumbel noise and
taking the top k then samples without replacement, with probabilities that follow the ratio.

Weights and scores are fixed-point integers (thousandths), so summation order cannot affect results.
"""

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.arrays import iter_arrow_rows, aggregate_counts
from lakeload.llm.corpus import WORD_PATTERN, select_unique_text_bytes, to_utf8_bytes
from lakeload.operators.skew import get_shuffle_partitions
from lakeload.workspace import Stored, create_literal_df, materialize

_FIXED_POINT_SCALE = 1000
# Number of binary search steps whose pivots are evaluated together in one count job.
_BISECTIONS_PER_PASS = 4
# Lowercases ASCII letters and maps every non-word byte to a space.
_WORD_TRANSLATION_TABLE = bytes(
    byte if re.match(WORD_PATTERN, chr(byte)) else 32
    for byte in bytes(range(256)).lower()
)
# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
_ROW_BITS = 33
_WEIGHTED_COLUMNS = ["doc_id", "n_words", "n_features", "weight"]


@dataclass(frozen=True)
class NgramFeatures:
    """Space-joined n-grams of 1 to ``longest`` words, hashed into ``buckets`` with CRC-32."""

    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self):
        # At eight bytes per bucket, this caps the log ratios broadcast to each executor at 64 MB.
        if self.longest < 1 or not 1 <= self.buckets <= 2**23:
            raise ValueError("features need a word, and from 1 to 2**23 buckets")

    def of(self, text: bytes) -> tuple[int, np.ndarray]:
        """Return the word count and the bucket index of every n-gram, including duplicates."""
        words = text.translate(_WORD_TRANSLATION_TABLE).split()
        higher_order_ngrams = (
            map(b" ".join, zip(*(words[offset:] for offset in range(length))))
            for length in range(2, self.longest + 1)
        )
        hashes = np.fromiter(
            map(zlib.crc32, chain(words, *higher_order_ngrams)), np.int64
        )
        return len(words), hashes % self.buckets


def resample(
    docs: DataFrame,
    target: DataFrame,
    share: float,
    features: NgramFeatures = NgramFeatures(),
    min_words: int = 0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for every document.

    Samples the top-scoring fraction ``share`` of the documents with at least ``min_words`` words.
    The sample size is rounded down and ties go to the smaller id. Sampled documents are ranked
    from 1; the rest have a null rank. ``target`` needs only the text column and is not
    deduplicated.

    A null or empty text has no features and weight 0, and an empty target is treated as a uniform
    distribution. Rows with a null id are dropped, and rows are deduplicated by id, keeping the
    maximum text. Texts are not truncated, no other columns are read, and empty input returns no
    rows.
    """
    if not 0 <= share <= 1:
        raise ValueError("the share must be from 0 to 1")
    texts = select_unique_text_bytes(docs, id_column, text_column)
    log_ratios = compute_bucket_log_ratios(
        _count_buckets(texts.select("text"), features),
        _count_buckets(target.select(to_utf8_bytes(text_column)), features),
    )
    score = F.col("score")
    eligible = F.col("n_words") >= min_words
    scored = materialize(
        _compute_importance_weights(texts, features, log_ratios).withColumn(
            "score", F.col("weight") + _gumbel(seed)
        ),
        eligible=F.count_if(eligible),
        scores=F.array(F.min(score), F.max(score)),
        ids=F.array(F.min("doc_id"), F.max("doc_id")),
    )
    sample_size = math.floor(Fraction(str(share)) * scored.measures["eligible"])
    is_sampled = (
        eligible & _build_top_k_condition(scored, eligible, sample_size)
        if sample_size
        else F.lit(False)
    )
    return (
        _with_global_rank(scored.rows.filter(is_sampled))
        .unionByName(scored.rows.filter(~is_sampled), allowMissingColumns=True)
        .select("doc_id", "n_features", "weight", "score", "rank")
    )


def compute_bucket_log_ratios(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Compute each bucket's fixed-point target-to-corpus log ratio, with add-one smoothing."""
    corpus, target = corpus + 1, target + 1
    ratios = target * float(corpus.sum()) / (corpus * float(target.sum()))
    return np.array(
        [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios.tolist()]
    )


def _count_buckets(texts: DataFrame, features: NgramFeatures) -> np.ndarray:
    def update_counts(rows: Iterator[tuple], counts: np.ndarray) -> None:
        for (text,) in rows:
            np.add.at(counts, features.of(text)[1], 1)

    return aggregate_counts(texts, features.buckets, update_counts)


def _compute_importance_weights(
    texts: DataFrame, features: NgramFeatures, log_ratios: np.ndarray
) -> DataFrame:
    broadcast_log_ratios = texts.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_weights(batches):
        for batch in batches:
            output_columns = np.zeros(
                (len(_WEIGHTED_COLUMNS), batch.num_rows), np.int64
            )
            for row_idx, (doc_id, text) in enumerate(iter_arrow_rows([batch])):
                n_words, buckets = features.of(text)
                weight = broadcast_log_ratios.value[buckets].sum() // max(
                    1, len(buckets)
                )
                output_columns[:, row_idx] = doc_id, n_words, len(buckets), weight
            yield pa.record_batch(list(output_columns), _WEIGHTED_COLUMNS)

    return texts.mapInArrow(
        compute_weights, ", ".join(f"{name} bigint" for name in _WEIGHTED_COLUMNS)
    )


def _gumbel(seed: int) -> Column:
    """Derive Gumbel noise from only the seed and document id, so task retries are deterministic."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-_FIXED_POINT_SCALE * F.log(-F.log(uniform)))


def _build_top_k_condition(scored: Stored, eligible: Column, k: int) -> Column:
    """Build a predicate that selects exactly the top ``k`` eligible rows, without sorting."""
    score = F.col("score")
    doc_id = F.col("doc_id")
    rows = scored.rows.filter(eligible)
    min_score, max_score = scored.measures["scores"]
    negated_cutoff, n_above = _bisect_cutoff(rows, -score, -max_score, -min_score, k)
    tied_df = rows.filter(score == -negated_cutoff)
    id_cutoff, _ = _bisect_cutoff(tied_df, doc_id, *scored.measures["ids"], k - n_above)
    return (score > -negated_cutoff) | (
        (score == -negated_cutoff) & (doc_id <= id_cutoff)
    )


def _bisect_cutoff(
    rows: DataFrame, value: Column, low: int, high: int, k: int
) -> tuple[int, int]:
    """Binary search for a cutoff for the ``k`` smallest values; return it and the count below it.

    Values must lie between ``low`` and ``high``, inclusive. At most ``k`` values are less than the
    cutoff, and at least ``k`` are less than or equal to it.
    """
    n_below, n_intervals = 0, 2**_BISECTIONS_PER_PASS
    while low < high:
        pivots = sorted(
            {low + (high - low) * i // n_intervals for i in range(1, n_intervals)}
        )
        in_range_df = rows.filter(value.between(low, high))
        counts = in_range_df.agg(*[F.count_if(value <= p) for p in pivots]).first()
        n_below_range = n_below
        for pivot, count in zip(pivots, counts):
            if n_below_range + count >= k:
                high = pivot
                break
            low, n_below = pivot + 1, n_below_range + count
    return low, n_below


def _with_global_rank(df: DataFrame) -> DataFrame:
    """Add a global ``rank`` by numbering rows per range partition and adding partition offsets."""
    sort_order = F.desc("score"), F.asc("doc_id")
    partitioned_df = df.repartitionByRange(get_shuffle_partitions(df), *sort_order)
    numbered_df = partitioned_df.sortWithinPartitions(*sort_order).withColumns(
        {
            "range": F.spark_partition_id(),
            "place": F.monotonically_increasing_id() % 2**_ROW_BITS,
        }
    )
    numbered_df = materialize(numbered_df).rows
    # One row per partition, which bounds the size of both the collect and the broadcast.
    partition_sizes = dict(sorted(numbered_df.groupBy("range").count().collect()))
    start_ranks = zip(partition_sizes, accumulate(partition_sizes.values(), initial=1))
    offsets_df = create_literal_df(
        df.sparkSession, start_ranks, "range int, first bigint"
    )
    joined_df = numbered_df.join(F.broadcast(offsets_df), "range")
    return joined_df.withColumn("rank", F.col("first") + F.col("place"))
