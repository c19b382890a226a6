"""Tests for the language ID and toxicity classifiers. The insults are synthetic test data."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeload.llm import char_ngrams, language, toxicity
from lakeload.llm.char_ngrams import build_ngram_bags
from lakeload.llm.language import identify_language, train_language_model
from lakeload.llm.queries import document_languages, toxicity_scores
from lakeload.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from lakeload.workspace import create_literal_df
from tests.llm.support import make_documents_df, duckdb_rows, with_clashing_columns
from tests.support import collect_rows

TOXIC_WORDS = ["blockhead", "nincompoop", "dunderpate"]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices("aeinrstl", k=rng.randint(2, 7))) for _ in range(num_words)
    )


def hashed_ngram_counts(text: str | None, orders: range, bits: int) -> Counter:
    """Count a text's hashed n-grams with a pure-Python reference implementation."""
    counts = Counter()
    for word in re.findall(r"[^\W\d_]+", (text or "").lower()):
        for ngram in (
            f" {word} "[i : i + n] for n in orders for i in range(len(word) + 3 - n)
        ):
            hash_value = 0
            for char in ngram:
                hash_value = (
                    ((hash_value ^ hash_value >> 15) + ord(char)) * 0x9E3779B1 % 2**32
                )
            counts[hash_value >> (32 - bits)] += ngram != " "
    return +counts


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    labels = {doc_id: int(doc_id % 5 == 0) for doc_id in range(400)}
    texts = {
        d: " ".join([random_text(rng, 40), *rng.choices(TOXIC_WORDS, k=2 * y)])
        for d, y in labels.items()
    }
    edge_case_labels = [(1, None), (2, 7), (None, 1), (5, 0), (5, 1), (999, 1)]
    return make_documents_df(spark, texts | {3: None}), make_labels_df(
        spark, [*labels.items(), *edge_case_labels]
    )


def test_bags_count_the_ngrams_of_each_word():
    texts = ["Ab ab, ÉTÉ!", "", "12 ?", "x", "abab_ab"]
    actual = {}
    for bags in build_ngram_bags([text.encode() for text in texts], range(2, 5), 24):
        actual |= zip(
            bags.texts, (sorted(c) for c in np.split(bags.counts, bags.starts[1:]))
        )
    for text_index, text in enumerate(texts):
        words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
        expected = Counter(
            w[i : i + n]
            for w in words
            for n in range(2, 5)
            for i in range(len(w) - n + 1)
        )
        assert actual.get(text_index, []) == sorted(expected.values())


@pytest.mark.parametrize("piece", [8, 9, 13])
def test_splitting_long_text_preserves_ngram_counts(monkeypatch, piece):
    monkeypatch.setattr(char_ngrams, "_PIECE_CHARS", piece)
    monkeypatch.setattr(char_ngrams, "_CHUNK_CHARS", 8)
    rng = random.Random(piece)
    texts = ["".join(rng.choices("abé  ", k=size)) for size in range(60)] + ["ab" * 40]
    actual = [Counter() for _ in texts]
    for bags in build_ngram_bags([text.encode() for text in texts], range(1, 7), 20):
        for text_index, bucket, count in zip(
            bags.spread(np.arange(61)), bags.buckets, bags.counts
        ):
            actual[text_index][bucket] += count
    assert actual == [hashed_ngram_counts(text, range(1, 7), 20) for text in texts]


def test_language_scores_match_reference_naive_bayes(spark, monkeypatch):
    monkeypatch.setattr(language, "SHARD_LANGUAGES", 2)
    rng = random.Random(3)
    hash_params = (language.NGRAM_ORDERS, language.BUCKET_BITS)
    examples = [(n, random_text(rng, 30), rng.choice("vwxyz")) for n in range(40)]
    ngram_counts = {lang: Counter() for lang in "vwxyz"}
    doc_counts = Counter(row[2] for row in examples)
    for _, text, lang in examples:
        ngram_counts[lang] += hashed_ngram_counts(text, *hash_params)
    texts = {n: random_text(rng, 1 + n % 3) for n in range(30)}
    expected = []
    for doc_id, text in texts.items():
        joint = {
            lang: doc_counts[lang]
            * math.prod(
                (lang_counts[bucket] + 0.5) / (lang_counts.total() / 2**16 + 0.5)
                for bucket in hashed_ngram_counts(text, *hash_params).elements()
            )
            for lang, lang_counts in ngram_counts.items()
        }
        best_lang = max(joint, key=joint.get)
        expected.append(
            (
                doc_id,
                best_lang,
                pytest.approx(joint[best_lang] / sum(joint.values()), abs=1e-4),
            )
        )
    model = train_language_model(make_documents_df(spark, examples))
    result_df = identify_language(make_documents_df(spark, texts), model).select(
        "doc_id", "lang_pred", "score"
    )
    assert sorted(collect_rows(result_df)) == expected


def test_language_id_across_multiple_shards(spark):
    docs_df = make_documents_df(
        spark, [(n, chr(0x4E00 + n) * 5, f"l{n}") for n in range(300)]
    )
    result_df = identify_language(docs_df, train_language_model(docs_df))
    assert result_df.filter("lang_pred = lang").count() == 300


def test_language_id_accuracy_on_held_out_documents(spark, larger_dir):
    labels = dict(duckdb_rows(larger_dir, "SELECT doc_id, lang FROM documents"))
    rows = collect_rows(document_languages(spark, larger_dir))
    assert {row[:2] for row in rows} == {
        (d, zlib.crc32(str(d).encode()) % 4 == 2) for d in labels
    }
    assert (
        np.mean([lang == labels[d] for d, held_out, lang, _ in rows if held_out]) > 0.97
    )
    assert all(0 <= score <= 1 for *_, score in rows)


def test_language_id_handles_edge_cases(spark):
    examples = [
        (1, "aaa", "x"),
        (2, "ббб", "y"),
        (3, "ббб", "z"),
        (4, "aaa", None),
        (5, None, "x"),
    ]
    model = train_language_model(
        with_clashing_columns(make_documents_df(spark, examples))
    )
    mixed_language_text = "aaa " * 100_000 + "ббб " * 400_000
    texts = [None, "", "12 ?!", "AAA", "AAA", "б", mixed_language_text]
    docs_df = with_clashing_columns(
        make_documents_df(spark, [(None, text, None, None) for text in texts])
    )
    result_df = identify_language(docs_df, model).select(
        F.length("text"), "lang_pred", "score"
    )
    expected = [
        (None, "und"),
        (0, "und"),
        (5, "und"),
        (3, "x"),
        (3, "x"),
        (1, "y"),
        (2_000_000, "y"),
    ]
    assert Counter(row[:2] for row in collect_rows(result_df)) == Counter(expected)
    assert all(
        (score == 0) == (lang == "und") for _, lang, score in collect_rows(result_df)
    )


def test_language_id_handles_empty_training_set_and_input(spark):
    model = train_language_model(make_documents_df(spark, []))
    assert collect_rows(identify_language(make_documents_df(spark, {1: "a"}), model))[
        0
    ][-2:] == ("und", 0)
    assert collect_rows(identify_language(make_documents_df(spark, []), model)) == []


@pytest.mark.parametrize(
    ("size", "recall", "false_alarms"), [("sf0.01", 0.7, 0.02), ("sf0.1", 0.9, 0.01)]
)
def test_toxicity_recall_and_false_positives_on_held_out_documents(
    spark, size, recall, false_alarms
):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], size)
    labels = dict(duckdb_rows(data_dir, "SELECT doc_id, toxic FROM labels"))
    rows = collect_rows(toxicity_scores(spark, data_dir))
    assert all(
        held_out == (zlib.crc32(str(d).encode()) % 5 == 0) for d, held_out, _, _ in rows
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in rows
    )
    confusion_matrix = Counter(
        (labels[d], predicted)
        for d, held_out, _, predicted in rows
        if held_out and d in labels
    )
    assert confusion_matrix[1, 1] >= recall * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= false_alarms * confusion_matrix[0, 0]


def test_toxicity_scores_match_softmax_of_mean_embeddings(spark, labelled):
    model = train_toxicity_model(*labelled)
    rng = random.Random(4)
    embeddings = dict(zip(model.buckets.tolist(), model.embeddings))
    texts = {
        n: f"{random_text(rng, n)} {TOXIC_WORDS[n % 3][: n % 11]}" for n in range(40)
    } | {40: None}
    scored_df = score_toxicity(make_documents_df(spark, texts), model).select(
        "doc_id", "score"
    )
    for doc_id, score in collect_rows(scored_df):
        bag = hashed_ngram_counts(texts[doc_id], toxicity.ORDERS, toxicity.BUCKET_BITS)
        embedding_sum = sum(
            (embeddings.get(bucket, 0) for bucket in bag.elements()), np.zeros(8)
        )
        mean_embedding = (
            toxicity.UNIT * embedding_sum / (bag.total() + toxicity.PADDING)
        )
        exp_clean, exp_toxic = np.exp(mean_embedding @ model.output + model.bias)
        assert score == pytest.approx(exp_toxic / (exp_clean + exp_toxic), abs=1e-5)


def test_toxicity_model_learns_large_ngram_vocabulary(spark):
    texts = [f"{chr(0x4E00 + n)} " * 3 for n in range(10_000)]
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(10_000)])
    docs_df = make_documents_df(spark, enumerate(texts))
    model = train_toxicity_model(
        docs_df, labels_df, training=TrainingConfig(penalty=0.3)
    )
    predictions = model.scores([text.encode() for text in texts]) >= 0.5
    assert predictions[1::2].sum() > 4950 and predictions[::2].sum() < 50


def test_toxicity_detects_unseen_misspellings_and_handles_edge_cases(spark, labelled):
    model = train_toxicity_model(*labelled)
    rng = random.Random(2)
    toxic_texts = [
        f"{random_text(rng, 20)} {words}"
        for words in ("blokhead nincompooop", "DUNDERPATES! bl0ckhead")
    ]
    toxic_texts.append(random_text(rng, 50_000) + " nincompoop" * 10_000)
    clean_texts = [
        None,
        "",
        "?!",
        random_text(rng, 1),
        random_text(rng, 50),
        random_text(rng, 50_000),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(
            spark, [(None, text) for text in (toxic_texts + clean_texts) * 2]
        )
    )
    predictions = collect_rows(
        score_toxicity(docs_df, model).select("text", "predicted")
    )
    assert Counter(predictions) == Counter(
        [(text, int(text in toxic_texts)) for text in toxic_texts + clean_texts] * 2
    )
    filtered_df = drop_toxic(docs_df, model)
    assert (
        filtered_df.columns,
        Counter(row[1] for row in collect_rows(filtered_df)),
    ) == (docs_df.columns, Counter(clean_texts * 2))


def test_training_respects_document_and_byte_limits(spark, labelled, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit", lambda sample, *_: [r[-1] for r in collect_rows(sample.rows)]
    )
    assert (
        len(train_toxicity_model(*labelled, training=TrainingConfig(max_documents=30)))
        == 30
    )
    assert (
        4000
        < sum(
            map(
                len,
                train_toxicity_model(
                    *labelled, training=TrainingConfig(max_bytes=5000)
                ),
            )
        )
        <= 5000
    )


def test_toxicity_handles_empty_training_set_and_input(spark):
    model = train_toxicity_model(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert (
        collect_rows(score_toxicity(make_documents_df(spark, {1: "blockhead"}), model))[
            0
        ][-1]
        == 0
    )
    assert collect_rows(score_toxicity(make_documents_df(spark, []), model)) == []
