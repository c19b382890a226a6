"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.arrays import chunk_by_size, aggregate_counts
from lakeload.llm.char_ngrams import build_ngram_bags
from lakeload.llm.corpus import column, to_utf8_bytes

UNDETERMINED_LANGUAGE = "und"
NGRAM_ORDERS = range(1, 5)
BUCKET_BITS = 16
# The model matrix is aggregated and broadcast in shards of this many languages, 64 MB per shard.
SHARD_LANGUAGES = 256
_CHUNK_BYTES = 2**23


@dataclass(frozen=True)
class LanguageModel:
    """Each language's log prior and, in ``shards``, its row of per-bucket log probabilities."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    shards: tuple[np.ndarray, ...]


def train_language_model(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    smoothing: float = 0.5,
) -> LanguageModel:
    """Train a model on the n-gram counts of all labelled rows. Rows are not deduplicated."""
    labelled_df = docs.select(
        column(label_column).cast("string").alias("label"),
        to_utf8_bytes(text_column).alias("text"),
    ).filter(F.col("label").isNotNull())
    label_counts = dict(labelled_df.groupBy("label").count().collect())
    languages = tuple(sorted(label_counts))
    shards = tuple(
        _estimate_log_probabilities(
            labelled_df, languages[start : start + SHARD_LANGUAGES], smoothing
        )
        for start in range(0, len(languages), SHARD_LANGUAGES)
    )
    doc_counts = np.array([label_counts[language] for language in languages], float)
    return LanguageModel(languages, np.log(doc_counts / doc_counts.sum()), shards)


def _estimate_log_probabilities(
    labelled_df: DataFrame, languages: Sequence[str], smoothing: float
) -> np.ndarray:
    language_offsets = {
        language: index << BUCKET_BITS for index, language in enumerate(languages)
    }

    def count_ngrams(rows, counters):
        for chunk in chunk_by_size(rows, lambda row: len(row[1]), _CHUNK_BYTES):
            offsets = np.array([language_offsets[label] for label, _ in chunk])
            for bags in build_ngram_bags(
                [text for _, text in chunk], NGRAM_ORDERS, BUCKET_BITS
            ):
                np.add.at(counters, bags.spread(offsets) + bags.buckets, bags.counts)

    shard_df = labelled_df.filter(F.col("label").isin(*languages))
    flat_counts = aggregate_counts(
        shard_df, len(languages) << BUCKET_BITS, count_ngrams
    )
    smoothed_counts = flat_counts.reshape(len(languages), 1 << BUCKET_BITS) + smoothing
    return np.log(smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score`` to every row, without a shuffle.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the
    model was trained without labels. Ties go to the language that sorts first. Existing columns
    with the output names are overwritten, and only the text column affects the prediction.
    """
    shard_broadcasts = [
        docs.sparkSession.sparkContext.broadcast(shard) for shard in model.shards
    ]
    labels = pa.array([*model.languages, UNDETERMINED_LANGUAGE])
    log_priors = model.log_priors

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        log_probabilities = list(
            chain.from_iterable(shard.value for shard in shard_broadcasts)
        )
        label_indices, scores = _predict_languages(
            texts.to_pylist(), log_priors, log_probabilities
        )
        return pa.StructArray.from_arrays(
            [labels.take(label_indices), scores], ["lang_pred", "score"]
        )

    prediction = predict(to_utf8_bytes(text_column))
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def _predict_languages(
    texts: Sequence[bytes],
    log_priors: np.ndarray,
    log_probabilities: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's language index (``len(log_priors)`` if undetermined) and its posterior."""
    label_indices = np.full(len(texts), len(log_priors))
    scores = np.zeros(len(texts))
    if not len(log_priors):
        return label_indices, scores
    log_joint = np.tile(log_priors, (len(texts), 1))
    has_letters = np.zeros(len(texts), bool)
    for bags in build_ngram_bags(texts, NGRAM_ORDERS, BUCKET_BITS):
        log_likelihoods = [
            bags.sums(row.take(bags.buckets) * bags.counts) for row in log_probabilities
        ]
        np.add.at(log_joint, bags.texts, np.transpose(log_likelihoods))
        has_letters[bags.texts] = True
    log_joint = log_joint[has_letters]
    label_indices[has_letters] = log_joint.argmax(axis=1)
    scores[has_letters] = 1 / np.exp(
        log_joint - log_joint.max(axis=1, keepdims=True)
    ).sum(axis=1)
    return label_indices, scores
