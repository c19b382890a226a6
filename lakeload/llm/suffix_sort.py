"""Minimizer-based suffix sampling and sorting within a single task.

Equal byte windows have the same minimizer, here called the core: the fixed-length substring with
the smallest hash. Only suffixes that start at a core need sorting, about one in sixteen, and each
represents the segment of consecutive windows that share that core. Hashes are only used to select
cores; window equality is always checked byte for byte.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lakeload.llm.arrays import (
    run_start_mask,
    chunk_by_size,
    concat_ranges,
    lengths_to_offsets,
)

_PIECE_BYTES = 2**16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SegmentLayout(NamedTuple):
    """Row layout of a segment: ``lead`` bytes, then ``window`` bytes starting at the core.

    Window ``n`` starts at byte ``n`` of the row. Two trailing bytes store the indices of the
    segment's first and last window. Bytes outside those windows are zeroed.
    """

    window: int

    @property
    def core(self) -> int:
        return max(1, self.window * 2 // 5)

    @property
    def lead(self) -> int:
        return self.window - self.core

    @property
    def width(self) -> int:
        return self.lead + self.window + 2

    def covered(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return a mask of the text bytes in rows with the given first and last window indices."""
        columns = np.arange(self.width)
        window_indices = np.arange(self.lead + 1)[:, None]
        start_mask = columns >= window_indices
        end_mask = columns < window_indices + self.window
        return start_mask.take(first, axis=0) & end_mask.take(last, axis=0)


class Segments(NamedTuple):
    """Segment ``rows``, with each row's document id and the document offset of its window 0."""

    rows: np.ndarray
    doc_ids: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "Segments":
        return Segments(
            self.rows.take(indices, axis=0),
            self.doc_ids[indices],
            self.offsets[indices],
        )

    @staticmethod
    def joined(parts: Iterable["Segments"]) -> "Segments":
        return Segments(*map(np.concatenate, zip(*parts)))

    def cores(self, layout: SegmentLayout) -> np.ndarray:
        """Return the leading bytes of each suffix as fixed-width strings that NumPy can compare."""
        return (
            self.rows[:, layout.lead : layout.window]
            .copy()
            .view(f"S{layout.core}")
            .ravel()
        )

    def windows(
        self, layout: SegmentLayout
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bytes, document id and offset of every window."""
        first, last = self.rows[:, -2:].T.astype(np.int64)
        window_indices = concat_ranges(first, last - first + 1)
        row_indices = np.repeat(np.arange(len(first)), last - first + 1)
        windows = sliding_window_view(self.rows, layout.window, axis=1)[
            row_indices, window_indices
        ]
        return (
            windows,
            self.doc_ids[row_indices],
            self.offsets[row_indices] + window_indices,
        )


def iter_segments(
    texts: Iterable[tuple[int, bytes]], layout: SegmentLayout
) -> Iterator[Segments]:
    """Yield bounded batches of segments that cover every window of the texts exactly once."""
    pieces = (
        (doc_id, start, text[start : start + _PIECE_BYTES + layout.window - 1])
        for doc_id, text in texts
        for start in range(0, len(text) - layout.window + 1, _PIECE_BYTES)
    )
    for chunk in chunk_by_size(pieces, lambda piece: len(piece[2]), _PIECE_BYTES):
        doc_ids, piece_offsets, piece_texts = zip(*chunk)
        data = np.frombuffer(
            b"".join([bytes(layout.lead), *piece_texts, bytes(layout.width + 8)]),
            np.uint8,
        )
        lengths = np.array([len(piece_text) for piece_text in piece_texts])
        piece_starts = lengths_to_offsets(lengths)
        window_starts = concat_ranges(piece_starts, lengths - layout.window + 1)
        core_starts = _find_minimizers(data[layout.lead :], lengths.sum(), layout)[
            window_starts
        ]

        run_starts = np.flatnonzero(run_start_mask(core_starts))
        core_starts = core_starts[run_starts]
        window_counts = np.diff(run_starts, append=len(window_starts))
        first = window_starts[run_starts] - core_starts + layout.lead
        last = first + window_counts - 1
        rows = sliding_window_view(data, layout.width)[core_starts]
        rows *= layout.covered(first, last)
        rows[:, -2], rows[:, -1] = first, last
        piece_indices = np.searchsorted(piece_starts, core_starts, "right") - 1
        offsets = (
            core_starts
            - layout.lead
            + (np.array(piece_offsets) - piece_starts)[piece_indices]
        )
        yield Segments(rows, np.array(doc_ids)[piece_indices], offsets)


def _find_minimizers(data: np.ndarray, size: int, layout: SegmentLayout) -> np.ndarray:
    """Return the start position of each window's minimizer, choosing the leftmost on hash ties."""
    num_positions = size - layout.core + 1
    words = np.ndarray(size, "<u8", data, strides=(1,)).copy()
    if layout.core < 8:
        words &= np.uint64(256**layout.core - 1)
    hashes = np.zeros(num_positions, np.uint64)
    for offset in [*range(0, layout.core - 8, 8), max(0, layout.core - 8)]:
        hashes = (
            hashes ^ hashes >> 29 ^ words[offset : offset + num_positions]
        ) * _HASH_MULTIPLIER
    min_keys = hashes >> 24 << 24 | np.arange(num_positions, dtype=np.uint64)
    span = 1
    while span <= layout.lead:
        step = min(span, layout.lead + 1 - span)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        span = span + step
    return min_keys.view(np.int64) & (2**24 - 1)


def compute_multikey_ranks(strings: np.ndarray) -> np.ndarray:
    """Rank each byte row by the number of rows that sort before it, using multikey quicksort.

    Each range of rows with a common prefix is partitioned three ways on a pivot's next eight bytes,
    and only the equal partition advances to the following bytes. All unfinished ranges are
    partitioned in one vectorized step.
    """
    num_rows = len(strings)
    num_words = -(-strings.shape[1] // 8)
    padded = np.zeros((num_rows, 8 * num_words), np.uint8)
    padded[:, : strings.shape[1]] = strings
    words = padded.view(">u8").byteswap(inplace=True).view("<u8")
    rng = np.random.default_rng(0)

    ranks = np.zeros(num_rows, np.int64)
    rows = np.arange(num_rows)
    keys = words[:, 0].copy()
    start_ranks = np.array([0])
    sizes = np.array([num_rows])
    depths = np.array([0])
    while len(rows):
        offsets = lengths_to_offsets(sizes)
        pivots = np.repeat(keys[offsets + rng.integers(sizes)], sizes)
        is_less, is_greater = keys < pivots, keys > pivots
        num_less, num_greater = (
            np.add.reduceat(mask, offsets, dtype=np.int64)
            for mask in (is_less, is_greater)
        )
        num_equal = sizes - num_less - num_greater
        order = np.argsort(
            is_greater.view(np.int8) - is_less.view(np.int8), kind="stable"
        )
        rows, keys = rows[order], keys[order]
        equal_slice = slice(num_less.sum(), len(rows) - num_greater.sum())
        keys[equal_slice] = words[
            rows[equal_slice],
            np.repeat(np.minimum(depths + 1, num_words - 1), num_equal),
        ]

        start_ranks = np.concatenate(
            [start_ranks, start_ranks + num_less, start_ranks + num_less + num_equal]
        )
        sizes = np.concatenate([num_less, num_equal, num_greater])
        depths = np.concatenate([depths, depths + 1, depths])
        range_done = (sizes <= 1) | (depths == num_words)
        row_done = np.repeat(range_done, sizes)
        ranks[rows[row_done]] = np.repeat(start_ranks[range_done], sizes[range_done])
        rows, keys = rows[~row_done], keys[~row_done]
        start_ranks = start_ranks[~range_done]
        sizes = sizes[~range_done]
        depths = depths[~range_done]
    return ranks


def occurs_in_earlier_document(ranks: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the strings that also occur in a document with a smaller id."""
    min_doc_ids = np.full(len(ranks), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, ranks, doc_ids)
    return doc_ids > min_doc_ids[ranks]
