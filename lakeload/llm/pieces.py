"""Encode texts as multiple distinct, sampled SentencePiece segmentations, and decode them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.arrays import chunk_by_size, iter_arrow_rows
from lakeload.llm.corpus import column, to_utf8_bytes
from lakeload.llm.piece_lattice import (
    Vocabulary,
    load_vocabulary,
    sample_segmentations,
    get_binary_buffers,
)

_CHUNK_BYTES = 2**21
_SEGMENTATION_SCHEMA = (
    "doc_id bigint, sample int, piece_ids array<int>, log_prob double, log_inclusion double, "
    "round_trip boolean"
)


def sample_pieces(
    docs: DataFrame,
    model_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Return ``samples`` distinct segmentations of each full text, or all of them if it has fewer.

    Segmentations are sampled without replacement using Gumbel top-k. A higher ``alpha`` favours the
    more probable ones. Each row has ``doc_id``, a zero-based ``sample`` index, the ``piece_ids``,
    their ``log_prob``, and ``log_inclusion``: weighting samples by ``exp(log_prob - log_inclusion)``
    gives unbiased estimates of sums over all segmentations. ``round_trip`` indicates whether the
    ids decode to the original text.

    Sampling is deterministic given ``seed``, the id and the text, so task retries and duplicate
    rows produce the same samples. A null id is treated as a regular key. A null or empty text
    yields one sample with no pieces. Texts are not normalized, and anything not covered by a piece
    uses byte fallback. No other column is read, there is no shuffle, and ``model_file`` is only
    needed on the driver.
    """
    if samples < 1:
        raise ValueError("samples must be at least 1")
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(
        tuple(load_vocabulary(model_file))
    )

    def encode(batches):
        vocabulary = Vocabulary(*broadcast_vocabulary.value)
        for chunk in chunk_by_size(
            iter_arrow_rows(batches), lambda row: len(row[2]) + 64, _CHUNK_BYTES
        ):
            doc_ids, keys, texts = zip(*chunk)
            seeds = [key % 2**64 for key in keys]
            samples_by_doc = list(
                sample_segmentations(texts, seeds, vocabulary, samples, alpha)
            )
            row_indices = [
                row_index
                for row_index, doc_samples in enumerate(samples_by_doc)
                for _ in doc_samples
            ]
            ids, log_probs, log_inclusions = zip(
                *(sample for doc_samples in samples_by_doc for sample in doc_samples)
            )
            offsets = np.append(0, np.cumsum([len(sample_ids) for sample_ids in ids]))
            piece_ids = pa.ListArray.from_arrays(
                offsets.astype(np.int32), np.concatenate(ids)
            )
            original_texts = pa.array(texts, pa.large_binary()).take(row_indices)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()).take(row_indices),
                    "sample": pa.array(
                        [
                            n
                            for doc_samples in samples_by_doc
                            for n in range(len(doc_samples))
                        ],
                        pa.int32(),
                    ),
                    "piece_ids": piece_ids,
                    "log_prob": pa.array(log_probs, pa.float64()),
                    "log_inclusion": pa.array(log_inclusions, pa.float64()),
                    "round_trip": pc.equal(
                        _decode_piece_ids(piece_ids, vocabulary), original_texts
                    ),
                }
            )

    doc_id = column(id_column).cast("bigint")
    keyed_docs = docs.select(
        doc_id.alias("doc_id"),
        F.xxhash64(F.lit(seed), doc_id).alias("key"),
        to_utf8_bytes(text_column).alias("text"),
    )
    return keyed_docs.mapInArrow(encode, _SEGMENTATION_SCHEMA)


def decode_pieces(
    encoded: DataFrame,
    model_file: str,
    ids_column: str = "piece_ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode the piece ids into ``text_column``, replacing the column if it exists.

    A null array decodes to null. Null, control and unknown ids are skipped.
    """
    broadcast_vocabulary = encoded.sparkSession.sparkContext.broadcast(
        tuple(load_vocabulary(model_file))
    )

    @F.arrow_udf("binary")
    def decode(piece_ids: pa.Array) -> pa.Array:
        texts = _decode_piece_ids(piece_ids, Vocabulary(*broadcast_vocabulary.value))
        return pc.if_else(piece_ids.is_valid(), texts, None).cast(pa.binary())

    return encoded.withColumn(text_column, decode(column(ids_column)).cast("string"))


def _decode_piece_ids(piece_ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of ids to bytes, stripping the leading space added during encoding."""
    ids = pc.list_flatten(piece_ids).fill_null(-1).to_numpy()
    is_unknown = (ids < 0) | (ids >= len(vocabulary.spellings))
    offsets, data = get_binary_buffers(
        vocabulary.spellings.take(pa.array(ids, mask=is_unknown))
    )
    counts = pc.list_value_length(piece_ids).fill_null(0).to_numpy()
    text_offsets = offsets[np.append(0, np.cumsum(counts, dtype=np.int64))]
    texts = (
        data[start:end].tobytes() for start, end in zip(text_offsets, text_offsets[1:])
    )
    return pa.array(
        [text.removeprefix(vocabulary.prefix) for text in texts], pa.large_binary()
    )
