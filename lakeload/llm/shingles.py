"""Convert texts to sorted arrays of hashed word shingles."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lakeload.llm.arrays import run_start_mask, chunk_by_size, splitmix64

_CHUNK_BYTES = 2**21
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def with_shingles(rows: Iterable[tuple], width: int) -> Iterator[tuple]:
    """Yield each row with its last field, the text bytes, replaced by the shingle hashes."""
    for chunk in chunk_by_size(rows, lambda row: len(row[-1]), _CHUNK_BYTES):
        for row, shingles in zip(
            chunk, compute_shingle_sets([row[-1] for row in chunk], width)
        ):
            yield *row[:-1], shingles


def compute_shingle_sets(texts: Sequence[bytes], width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    has a single shingle made of all its words, and a text with no words has none.
    """
    word_hashes, offsets = _hash_words(texts)
    shingle_hashes = _hash_shingles(word_hashes, width)
    for start, end in zip(offsets, offsets[1:]):
        if end - start >= width:
            sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
            yield sorted_hashes[run_start_mask(sorted_hashes)]
        else:
            yield _hash_shingles(word_hashes[start:end], max(1, end - start))


def _hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, list[int]]:
    """Return a flat array of word hashes and the offsets that delimit each text within it."""
    lowercased = pc.ascii_lower(
        pa.array(texts, pa.large_binary()).view(pa.large_string())
    )
    word_lists = pc.ascii_split_whitespace(lowercased)
    words = word_lists.values.view(pa.large_binary())
    encoded = words.dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    # Drop the empty tokens produced by leading or trailing whitespace.
    non_empty_indices = np.flatnonzero(pc.binary_length(words).to_numpy())
    offsets = np.searchsorted(non_empty_indices, word_lists.offsets.to_numpy())
    return vocab_hashes[encoded.indices.to_numpy()[non_empty_indices]], offsets.tolist()


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    n_shingles = max(0, len(word_hashes) - width + 1)
    shingle_hashes = np.zeros(n_shingles, np.uint64)
    for offset in range(width):
        shingle_hashes = (
            shingle_hashes * _HASH_BASE + word_hashes[offset : offset + n_shingles]
        )
    return splitmix64(shingle_hashes)
