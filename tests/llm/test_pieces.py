import math
import random
import time
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from lakeload.llm import piece_lattice
from lakeload.llm.piece_lattice import load_vocabulary, sample_segmentations
from lakeload.llm.pieces import decode_pieces, sample_pieces
from lakeload.llm.queries import get_piece_model_path
from lakeload.workspace import create_literal_df
from tests.llm.support import make_documents_df, generate_text, with_clashing_columns
from tests.support import to_multiset, collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces ",
    "a\r\n\tb",
    "梦里 🙂 é́",
    "▁ <s> \0",
    "a" * 3000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(get_piece_model_path())


def all_segmentations(text: bytes, vocabulary, alpha: float) -> dict[tuple, float]:
    """Return the probability of every segmentation of the text, excluding byte-fallback pieces."""
    indexed_pieces = enumerate(vocabulary.spellings.to_pylist())
    piece_to_id = {
        piece: n
        for n, piece in indexed_pieces
        if piece and n not in vocabulary.byte_ids
    }

    def segment(suffix: bytes) -> list[tuple]:
        prefixes = [
            suffix[:end]
            for end in range(1, len(suffix) + 1)
            if suffix[:end] in piece_to_id
        ]
        return (
            [
                (piece_to_id[p], *tail)
                for p in prefixes
                for tail in segment(suffix[len(p) :])
            ]
            if suffix
            else [()]
        )

    weights = {
        s: math.exp(alpha * vocabulary.log_weights[list(s)].sum())
        for s in segment(b" " + text)
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


def test_requesting_excess_samples_returns_each_segmentation_once(vocabulary):
    expected = all_segmentations(b"the cat", vocabulary, 0.5)
    (samples,) = sample_segmentations(
        [b"the cat"], [1], vocabulary, len(expected) + 5, 0.5
    )
    assert len(samples) == len(expected)
    assert {tuple(s.piece_ids): math.exp(s.log_prob) for s in samples} == pytest.approx(
        expected
    )
    assert [s.log_inclusion for s in samples] == pytest.approx([0] * len(samples))


def test_distribution_matches_sampling_without_replacement(vocabulary):
    probabilities = all_segmentations(b"in to", vocabulary, 0.15)
    num_trials = 20_000
    trials = list(
        sample_segmentations(
            [b"in to"] * num_trials, range(num_trials), vocabulary, 2, 0.15
        )
    )
    first_counts, second_counts = (
        Counter(tuple(samples[n].piece_ids) for samples in trials) for n in (0, 1)
    )
    for path, p in probabilities.items():
        second_draw_prob = sum(
            q * p / (1 - q) for other, q in probabilities.items() if other != path
        )
        assert first_counts[path] / num_trials == pytest.approx(p, abs=0.012)
        assert second_counts[path] / num_trials == pytest.approx(
            second_draw_prob, abs=0.012
        )

    weighted_lengths = [
        math.exp(s.log_prob - s.log_inclusion) * len(s.piece_ids)
        for samples in trials
        for s in samples
    ]
    mean_length = sum(p * len(path) for path, p in probabilities.items())
    assert np.sum(weighted_lengths) / num_trials == pytest.approx(mean_length, rel=0.03)


def test_samples_are_distinct_and_round_trip(spark):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(5), 200_000)])
    )
    docs = with_clashing_columns(make_documents_df(spark, texts))
    encoded_df = sample_pieces(docs, get_piece_model_path(), samples=3)
    rows = decode_pieces(encoded_df, get_piece_model_path()).toArrow().to_pylist()
    assert all(
        row["round_trip"] and row["text"] == (texts[row["doc_id"]] or "")
        for row in rows
    )
    assert len({(row["doc_id"], *row["piece_ids"]) for row in rows}) == len(rows)
    # Empty texts have one segmentation. Four others have two, as only one space can merge with what follows it.
    exhaustive_counts = {0: 1, 1: 1, 2: 2, 4: 2, 5: 2, 6: 2}
    assert Counter(row["doc_id"] for row in rows) == {
        **dict.fromkeys(texts, 3),
        **exhaustive_counts,
    }
    assert all(
        row["log_inclusion"] > -1e-9
        for row in rows
        if row["doc_id"] in exhaustive_counts
    )


def test_encoding_and_decoding_are_compatible_with_sentencepiece(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=get_piece_model_path())
    text = "Hello  wörld,\n梦 🙂 twice over"
    for row in sample_pieces(
        make_documents_df(spark, {1: text}), get_piece_model_path()
    ).collect():
        assert model.decode(row.piece_ids) == text
    piece_id_rows = [(model.encode(text),), (None,), ([],), ([1, None, -7, 10**6, 2],)]
    decoded_df = decode_pieces(
        create_literal_df(spark, piece_id_rows, "piece_ids array<int>"),
        get_piece_model_path(),
    )
    assert [text for _, text in collect_rows(decoded_df)] == [text, None, "", ""]


def test_samples_depend_only_on_row_and_seed(spark):
    rows = [
        (doc_id, "the same words in every single row") for doc_id in (None, *range(30))
    ]

    def collect_samples(rows, **options):
        encoded_df = sample_pieces(
            make_documents_df(spark, rows), get_piece_model_path(), alpha=0.1, **options
        )
        return to_multiset(
            (doc_id, n, tuple(ids)) for doc_id, n, ids, *_ in collect_rows(encoded_df)
        )

    baseline = collect_samples(rows)
    assert collect_samples(rows[::-1] + rows) == baseline + baseline
    assert collect_samples(rows, seed=1) != baseline
    assert len({ids for _, _, ids in baseline}) > 30


def test_empty_table(spark):
    assert (
        collect_rows(
            sample_pieces(make_documents_df(spark, []), get_piece_model_path())
        )
        == []
    )


def test_samples_are_independent_of_bulk_step_limit(vocabulary, monkeypatch):
    def draw_samples() -> tuple[list, list]:
        texts = [b"a" * 40, b"internationalization matters", b"", b"x"]
        samples = sum(sample_segmentations(texts, range(4), vocabulary, 3, 0.5), [])
        return [sample.piece_ids.tolist() for sample in samples], [
            sample.log_prob for sample in samples
        ]

    piece_ids, log_probs = draw_samples()
    monkeypatch.setattr(piece_lattice, "_STEPS_IN_BULK", 1)
    assert draw_samples() == (piece_ids, pytest.approx(log_probs))


def test_very_long_word_is_encoded_losslessly_within_time_limit(vocabulary):
    start_time = time.process_time()
    ((first_sample, _),) = sample_segmentations(
        [b"a" * 200_000], [1], vocabulary, 2, 0.5
    )
    assert time.process_time() - start_time < 6
    decoded = b"".join(vocabulary.spellings.take(first_sample.piece_ids).to_pylist())
    assert decoded == vocabulary.prefix + b"a" * 200_000
