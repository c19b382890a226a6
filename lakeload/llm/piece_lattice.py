"""Build and sample from the lattice of all SentencePiece segmentations of a batch of texts.

Nodes are byte positions and arcs are pieces. Pieces never cross word boundaries, so the lattice is
built once per distinct word in a batch.
"""

import heapq
import itertools
import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece

from lakeload.llm.arrays import run_start_mask, concat_ranges, lengths_to_offsets

_SPACE = ord(" ")
# Number of steps vectorized across all lattice segments. The few longer ones finish in a loop.
_STEPS_IN_BULK = 64
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class Vocabulary(NamedTuple):
    """Piece bytes and log weights by id, the byte fallback ids, and a trie of the pieces.

    ``edge_bits`` is a bitmap with bit ``state * 256 + byte`` set for each trie edge. Edges are
    numbered in that order, and ``edges_before`` counts the edges preceding each bitmap word. Edge
    ``n`` leads to state ``n + 1``, which accepts piece ``accepts[n]``, or none if that is negative.
    """

    spellings: pa.Array
    log_weights: np.ndarray
    byte_ids: np.ndarray
    edge_bits: np.ndarray
    edges_before: np.ndarray
    accepts: np.ndarray
    prefix: bytes


def load_vocabulary(model_file: str) -> Vocabulary:
    """Load a model, which must have byte fallback and no pieces that cross word boundaries.

    Unigram model scores are log probabilities. BPE model scores are only ranks, so BPE pieces are
    weighted by Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    piece_bytes, normal_pieces, byte_ids = [], {}, {}
    for piece_id in ids:
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            piece_bytes.append(bytes.fromhex(piece[3:5]))
            byte_ids[piece_bytes[-1][0]] = piece_id
        elif (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        ):
            piece_bytes.append(b"")
        else:
            piece_bytes.append(piece.replace(_SPACE_MARK, " ").encode())
            normal_pieces[piece_bytes[-1]] = piece_id
    if len(byte_ids) < 256 or any(
        re.search(b"[^ ] ", piece) for piece in normal_pieces
    ):
        raise ValueError(
            f"{model_file} needs byte fallback and pieces that stay within words"
        )

    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    if (scores == scores.round()).all():
        scores = -np.log(np.arange(1, len(ids) + 1) * math.log(len(ids)))

    # Sorting by length and then by bytes puts the states in the same order as their incoming edges.
    prefixes = {piece[:end] for piece in normal_pieces for end in range(len(piece) + 1)}
    states = {
        prefix: n
        for n, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
    }
    is_edge = np.zeros(256 * len(states), bool)
    is_edge[[states[prefix[:-1]] * 256 + prefix[-1] for prefix in states if prefix]] = (
        True
    )
    edge_bits = np.packbits(is_edge, bitorder="little").view("<u4")
    return Vocabulary(
        spellings=pa.array(piece_bytes, pa.large_binary()),
        log_weights=scores,
        byte_ids=np.array([byte_ids[byte] for byte in range(256)], np.int32),
        edge_bits=edge_bits,
        edges_before=lengths_to_offsets(np.bitwise_count(edge_bits)).astype(np.int32),
        accepts=np.array(
            [normal_pieces.get(prefix, -1) for prefix in states if prefix], np.int32
        ),
        prefix=(
            b" " if model.id_to_piece(model.encode("a")[0])[0] == _SPACE_MARK else b""
        ),
    )


class Segmentation(NamedTuple):
    """A sample's piece ids, log probability and log inclusion probability."""

    piece_ids: np.ndarray
    log_prob: float
    log_inclusion: float


class Lattice:
    """Segmentation lattice for a batch of texts, with each arc's probability given its node."""

    def __init__(self, texts: Sequence[bytes], vocabulary: Vocabulary, alpha: float):
        lengths = np.array([len(text) for text in texts])
        self.bounds = np.append(0, np.cumsum(lengths))
        data = np.frombuffer(b"".join(texts), np.uint8)
        word_bytes, word_ends, self.node_at = _deduplicate_words(data, self.bounds)

        arc_sources, self.length, self.piece = _build_arcs(
            word_bytes, word_ends, vocabulary
        )
        self.first_arc = np.append(
            np.flatnonzero(run_start_mask(arc_sources)), len(arc_sources)
        ).astype(np.int32)
        # Every path passes through each cut node, so the segments between cuts are independent.
        max_reach = np.maximum.accumulate(
            (arc_sources + self.length)[self.first_arc[:-1]]
        )
        self.is_cut = np.append(True, max_reach <= np.arange(1, len(word_bytes) + 1))
        self.ends_at_cut = self.is_cut[arc_sources + self.length]

        self.log_prob = self._posteriors(
            arc_sources, (alpha * vocabulary.log_weights)[self.piece]
        )
        self.chance = np.exp(self.log_prob)
        self.is_last = np.append(arc_sources[1:] != arc_sources[:-1], True)

    def _posteriors(
        self, arc_sources: np.ndarray, log_weights: np.ndarray
    ) -> np.ndarray:
        """Compute arc log probabilities with the backward algorithm, vectorized across segments."""
        arc_targets = np.where(self.ends_at_cut, -1, arc_sources + self.length)
        log_totals = np.zeros(len(self.is_cut))
        nodes = np.flatnonzero(self.is_cut)[1:] - 1
        for _ in range(_STEPS_IN_BULK):
            counts = self.first_arc[nodes + 1] - self.first_arc[nodes]
            arcs = concat_ranges(self.first_arc[nodes], counts)
            starts = lengths_to_offsets(counts)
            path_scores = log_weights[arcs] + log_totals[arc_targets[arcs]]
            max_score = np.maximum.reduceat(path_scores, starts)
            sum_exp = np.add.reduceat(
                np.exp(path_scores - np.repeat(max_score, counts)), starts
            )
            log_totals[nodes] = max_score + np.log(sum_exp)
            nodes = nodes[~self.is_cut[nodes]] - 1
        first_arc = memoryview(self.first_arc)
        is_cut = memoryview(self.is_cut)
        weights, targets, totals = map(
            memoryview, (log_weights, arc_targets, log_totals)
        )
        for last_node in nodes.tolist():
            for node in range(last_node, -1, -1):
                out_arcs = range(first_arc[node], first_arc[node + 1])
                *other_scores, max_score = sorted(
                    [weights[arc] + totals[targets[arc]] for arc in out_arcs]
                )
                totals[node] = max_score + math.log1p(
                    sum([math.exp(score - max_score) for score in other_scores])
                )
                if is_cut[node]:
                    break
        log_weights += log_totals[arc_targets]
        log_weights -= log_totals[arc_sources]
        return np.minimum(log_weights, 0, out=log_weights)

    def draw(self, uniforms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample the positions and arcs of one path per text, given a uniform variate per byte."""
        chosen_arcs = np.full(len(self.node_at), -1, np.int32)
        positions = np.flatnonzero(self.is_cut[self.node_at])
        for _ in range(_STEPS_IN_BULK):
            arcs = self.first_arc[self.node_at[positions]]
            residual = uniforms[positions] - self.chance[arcs]
            pending = np.flatnonzero((residual >= 0) & ~self.is_last[arcs])
            while len(pending):
                arcs[pending] += 1
                residual[pending] -= self.chance[arcs[pending]]
                pending = pending[
                    (residual[pending] >= 0) & ~self.is_last[arcs[pending]]
                ]
            chosen_arcs[positions] = arcs
            positions = (positions + self.length[arcs])[~self.ends_at_cut[arcs]]
        for position in positions.tolist():
            while position < len(chosen_arcs) and chosen_arcs[position] < 0:
                chosen_arcs[position], _ = self.choose(position, (), uniforms[position])
                position += self.length[chosen_arcs[position]]
        positions = np.flatnonzero(chosen_arcs >= 0)
        return positions, chosen_arcs[positions]

    def choose(
        self, position: int, barred: tuple[int, ...], uniform: float
    ) -> tuple[int, float]:
        """Sample an outgoing arc not in ``barred``; return it and the remaining probability mass."""
        node = self.node_at[position]
        arcs = [
            a
            for a in range(self.first_arc[node], self.first_arc[node + 1])
            if a not in barred
        ]
        probs = [self.chance[arc] for arc in arcs]
        threshold = uniform * sum(probs)
        chosen_index = sum(
            threshold >= bound for bound in itertools.accumulate(probs[:-1])
        )
        return arcs[chosen_index], sum(probs[:chosen_index] + probs[chosen_index + 1 :])


def _deduplicate_words(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct words' bytes, each one's word end offset, and each input byte's node."""
    is_space = data == _SPACE
    is_word_start = np.ones(len(data) + 1, bool)
    is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_word_start[bounds] = True
    offsets = np.flatnonzero(is_word_start)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    word_offsets, word_bytes = get_binary_buffers(words.dictionary)
    node_at = concat_ranges(
        word_offsets[words.indices.to_numpy()], np.diff(offsets)
    ).astype(np.int32)
    return (
        word_bytes,
        np.repeat(word_offsets[1:].astype(np.int32), np.diff(word_offsets)),
        node_at,
    )


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffers of a newly built (unsliced) large binary array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets or bytes(8), np.int64)[: len(values) + 1]
    return offsets, np.frombuffer(data or b"", np.uint8)[: offsets[-1]]


def _build_arcs(
    word_bytes: np.ndarray, word_ends: np.ndarray, vocabulary: Vocabulary
) -> list[np.ndarray]:
    """Return each arc's node, length and piece, by node and longest first. Every node has an arc."""
    nodes = np.arange(len(word_bytes), dtype=np.int32)
    states = np.zeros_like(nodes)
    arc_batches = []
    has_arc = np.zeros(len(nodes), bool)
    while len(nodes):
        length = len(arc_batches) + 1
        byte = word_bytes.take(nodes + (length - 1))
        bitmap_index = states * 8 + (byte >> 5)
        bits_up_to_edge = vocabulary.edge_bits.take(bitmap_index) << (31 - (byte & 31))
        edges = (
            vocabulary.edges_before.take(bitmap_index)
            + np.bitwise_count(bits_up_to_edge)
            - 1
        )
        has_edge = bits_up_to_edge >= 2**31
        pieces = vocabulary.accepts.take(edges)
        matches = np.flatnonzero(has_edge & (pieces >= 0))
        arc_batches.append(
            (nodes[matches], np.full(len(matches), length, np.int32), pieces[matches])
        )
        has_arc[arc_batches[-1][0]] = True
        active = np.flatnonzero(has_edge & (nodes + length < word_ends.take(nodes)))
        nodes, states = nodes[active], edges[active] + 1
    fallback_nodes = np.flatnonzero(~has_arc).astype(np.int32)
    arc_batches.append(
        (
            fallback_nodes,
            np.ones_like(fallback_nodes),
            vocabulary.byte_ids[word_bytes[fallback_nodes]],
        )
    )
    node, length, piece = map(np.concatenate, zip(*reversed(arc_batches)))
    order = np.argsort(node, kind="stable")
    return [node[order], length[order], piece[order]]


def sample_segmentations(
    texts: Sequence[bytes],
    seeds: Sequence[int],
    vocabulary: Vocabulary,
    samples: int,
    alpha: float,
) -> Iterator[list[Segmentation]]:
    """Yield ``samples`` distinct segmentations per text, or all of them if it has fewer.

    A segmentation's probability is proportional to the product of its piece weights, raised to the
    power ``alpha``. A text's samples depend only on the text and its seed.
    """
    texts = [text and vocabulary.prefix + text for text in texts]
    lattice = Lattice(texts, vocabulary, alpha)
    generators = [np.random.Generator(np.random.PCG64(seed)) for seed in seeds]
    presampled_paths = []
    for _ in range(samples):
        uniforms = [
            rng.random(len(text), np.float32) for rng, text in zip(generators, texts)
        ]
        positions, arcs = lattice.draw(np.concatenate(uniforms))
        split_indices = np.searchsorted(positions, lattice.bounds[1:-1])
        presampled_paths.append(
            zip(np.split(positions, split_indices), np.split(arcs, split_indices))
        )
    for start, end, rng, *text_paths in zip(
        lattice.bounds, lattice.bounds[1:], generators, *presampled_paths
    ):
        yield _search_top_k_paths(lattice, int(start), int(end), text_paths, rng)


def _search_top_k_paths(
    lattice: Lattice,
    start: int,
    end: int,
    presampled_paths: list[tuple],
    rng: np.random.Generator,
) -> list[Segmentation]:
    """Find the paths with the highest Gumbel-perturbed log probabilities using A* search.

    A hypothesis is a path prefix with some next arcs excluded. Its priority is the maximum
    perturbed score over its completions, which is Gumbel-distributed around their total log
    probability and is sampled top-down. The completion that attains this score is an ordinary
    random sample, so the best hypothesis is expanded to a full path in one step. Each alternative
    branch along that path becomes a hypothesis with a score sampled below its parent's, and only
    the best of those can still reach the top k.
    """
    tiebreaker = itertools.count()
    queue = [(-rng.gumbel(), next(tiebreaker), start, np.zeros(0, np.int32), 0.0, ())]
    results = []
    while queue and len(results) < len(presampled_paths):
        neg_score, _, position, prefix_arcs, prefix_log_prob, barred = heapq.heappop(
            queue
        )
        positions, arcs, remaining_prob = _sample_path_suffix(
            lattice, position, end, barred, presampled_paths[len(results)], rng
        )
        log_probs = lattice.log_prob.take(arcs)
        cum_log_probs = np.append(prefix_log_prob, log_probs).cumsum()
        results.append((lattice.piece[np.append(prefix_arcs, arcs)], cum_log_probs[-1]))

        alternative_probs = -np.expm1(log_probs)
        if barred:
            alternative_probs[0] = remaining_prob
        with np.errstate(divide="ignore"):
            scores = cum_log_probs[:-1] + np.log(
                alternative_probs / rng.standard_exponential(len(arcs))
            )
        for _ in range(min(len(arcs), len(presampled_paths) + 1 - len(results))):
            step = scores.argmax()
            if scores[step] > -math.inf:
                priority = np.logaddexp(neg_score, -scores[step])
                child_prefix = np.append(prefix_arcs, arcs[:step])
                child_barred = (*barred, arcs[0]) if step == 0 else (arcs[step],)
                entry = (
                    priority,
                    next(tiebreaker),
                    positions[step],
                    child_prefix,
                    cum_log_probs[step],
                    child_barred,
                )
                heapq.heappush(queue, entry)
                scores[step] = -math.inf

    threshold = -queue[0][0] if queue else -math.inf
    return [
        Segmentation(ids, log_p, _log_inclusion_probability(log_p - threshold))
        for ids, log_p in results
    ]


def _sample_path_suffix(
    lattice: Lattice,
    position: int,
    end: int,
    barred: tuple,
    presampled_path: tuple,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return a random suffix's positions and arcs, and the probability remaining at its first node.

    Arcs are sampled one at a time until they meet ``presampled_path``, which supplies the rest.
    """
    presampled_positions, presampled_arcs = presampled_path
    positions, arcs, remaining_prob = [], [], 0.0
    while True:
        merge_index = presampled_positions.searchsorted(position)
        can_merge = (
            position == end
            or merge_index < len(presampled_arcs)
            and presampled_positions[merge_index] == position
        )
        if can_merge and (arcs or not barred):
            return (
                np.append(
                    np.array(positions, np.int64), presampled_positions[merge_index:]
                ),
                np.append(np.array(arcs, np.int32), presampled_arcs[merge_index:]),
                remaining_prob,
            )
        arc, unchosen_prob = lattice.choose(
            position, () if arcs else barred, rng.random()
        )
        remaining_prob = remaining_prob if arcs else unchosen_prob
        positions.append(position)
        arcs.append(arc)
        position += lattice.length[arc]


def _log_inclusion_probability(margin: float) -> float:
    """Return the log probability that a Gumbel variable with location ``margin`` exceeds 0."""
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))
