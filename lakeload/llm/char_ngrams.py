"""Vectorize texts as sparse bags of hashed character n-grams."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from lakeload.llm.arrays import run_start_mask, chunk_by_size

_PIECE_CHARS = 2**17
_CHUNK_CHARS = 2**15
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class NgramBags(NamedTuple):
    """CSR-style rows: the ``buckets`` and ``counts`` for ``texts[i]`` begin at ``starts[i]``."""

    texts: np.ndarray
    starts: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per row. The last axis of ``values`` indexes the sparse entries."""
        return np.add.reduceat(values, self.starts, axis=-1, dtype=np.float64)

    def spread(self, per_text: np.ndarray) -> np.ndarray:
        """Repeat each text's value in ``per_text`` for all of that text's sparse entries."""
        return np.repeat(
            per_text[self.texts], np.diff(self.starts, append=len(self.buckets))
        )


def build_ngram_bags(
    texts: Sequence[bytes], orders: range, bits: int
) -> Iterator[NgramBags]:
    """Count the n-grams of each lowercased, space-padded word, hashed into ``2**bits`` buckets.

    A word is a run of letters, so a text without letters produces no row. Long texts are split into
    overlapping chunks to bound memory use, so their n-grams span multiple rows.
    """
    code_points = np.arange(0x110000, dtype=np.uint32)
    letter_lookup = np.where(
        np.strings.isalpha(code_points.view("U1")), code_points, _SPACE
    )
    for batch in chunk_by_size(
        _iter_text_chunks(texts, orders.stop), lambda item: len(item[1]), _CHUNK_CHARS
    ):
        text_indices, chunks = zip(*batch)
        # Only the last chunk in a batch can be long enough to have an overlap.
        num_positions = sum(min(len(chunk), _PIECE_CHARS) for chunk in chunks)
        joined = "".join(chunks) + " " * orders.stop
        codes = letter_lookup.take(np.frombuffer(joined.encode("utf-32-le"), np.uint32))
        row_ids = np.repeat(
            np.arange(len(chunks), dtype=np.uint64), [len(c) for c in chunks]
        )
        row_ids = (row_ids << bits).astype(
            np.min_scalar_type(max(len(chunks) << bits, 2**31))
        )
        ngrams = _hash_ngrams(codes[: num_positions + orders.stop], orders)
        keys = np.concatenate(
            [
                (row_ids[:num_positions] | hashes >> (32 - bits))[within_word]
                for hashes, within_word in ngrams
            ]
        )
        if len(keys):
            keys.sort()
            run_starts = np.flatnonzero(run_start_mask(keys))
            counts = np.diff(run_starts, append=len(keys))
            keys = keys[run_starts].astype(np.int64)
            row_starts = np.flatnonzero(run_start_mask(keys >> bits))
            row_text_indices = np.array(text_indices)[keys[row_starts] >> bits]
            yield NgramBags(
                row_text_indices, row_starts, keys & ((1 << bits) - 1), counts
            )


def _iter_text_chunks(
    texts: Sequence[bytes], overlap: int
) -> Iterator[tuple[int, str]]:
    for text_index, data in enumerate(texts):
        text = f" {data.decode(errors='replace').lower()} "
        for start in range(0, len(text), _PIECE_CHARS):
            yield text_index, text[start : start + _PIECE_CHARS + overlap]


def _hash_ngrams(
    codes: np.ndarray, orders: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the n-gram hash at every position and a mask of within-word n-grams."""
    num_positions = len(codes) - orders.stop
    is_letter = codes != _SPACE
    hashes = np.zeros(num_positions, np.uint32)
    for order in range(1, orders.stop):
        hashes = (
            (hashes ^ hashes >> 15) + codes[order - 1 :][:num_positions]
        ) * _HASH_MULTIPLIER
        if order <= 2:
            within_word = (
                is_letter[:num_positions] | is_letter[order - 1 :][:num_positions]
            )
        else:
            within_word = within_word & is_letter[order - 2 :][:num_positions]
        if order in orders:
            yield hashes, within_word
