import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeload.llm import resampling
from lakeload.llm.queries import benchmark_like_sample
from lakeload.llm.resampling import NgramFeatures, resample
from tests.llm.support import (
    make_documents_df,
    duckdb_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset, collect_rows


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(
    texts: dict, target_texts: list, percent, max_ngram, num_buckets, min_words, seed
) -> list:
    def hash_ngrams(text: str | None) -> list[int]:
        words = tokenize(text)
        ngrams = [
            words[i : i + n]
            for n in range(1, max_ngram + 1)
            for i in range(len(words) - n + 1)
        ]
        return [zlib.crc32(b" ".join(ngram)) % num_buckets for ngram in ngrams]

    features_by_doc = {doc_id: hash_ngrams(text) for doc_id, text in texts.items()}
    source_counts = Counter(
        bucket for features in features_by_doc.values() for bucket in features
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    source_total = source_counts.total() + num_buckets
    target_total = target_counts.total() + num_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    rows = {}
    for doc_id, features in features_by_doc.items():
        weight = sum(map(log_ratios.get, features)) // max(1, len(features))
        id_hash = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        rows[doc_id] = len(features), weight, weight + gumbel_noise
    eligible_ids = [
        doc_id for doc_id, text in texts.items() if len(tokenize(text)) >= min_words
    ]
    sampled_ids = sorted(eligible_ids, key=lambda d: (-rows[d][2], d))[
        : percent * len(eligible_ids) // 100
    ]
    ranks = {doc_id: rank for rank, doc_id in enumerate(sampled_ids, start=1)}
    return [(doc_id, *row, ranks.get(doc_id)) for doc_id, row in rows.items()]


def make_target_df(spark, texts):
    return with_clashing_columns(
        make_documents_df(spark, [(None, text) for text in texts])
    )


def test_benchmark_like_sample_matches_brute_force(spark, larger_dir):
    texts = dict(duckdb_rows(larger_dir, "SELECT doc_id, text FROM documents"))
    target_texts = [
        text for (text,) in duckdb_rows(larger_dir, "SELECT text FROM benchmark")
    ]
    expected = brute_force(texts, target_texts, 10, 1, 10_000, 20, 2024)
    assert to_multiset(benchmark_like_sample(spark, larger_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(("percent", "longest"), [(29, 3), (100, 2), (0, 1)])
def test_edge_case_rows_and_higher_order_ngrams_match_brute_force(
    spark, percent, longest
):
    rng = random.Random(1)
    edge_case_texts = [
        None,
        "",
        "?!",
        "ÉTÉ été_Été\x00a b \u212a",
        generate_text(rng, 150_000),
        "a b",
        "a b",
    ]
    texts = dict(
        enumerate(
            edge_case_texts
            + [generate_text(rng, rng.randint(1, 9), 30) for _ in range(96)],
            -9,
        )
    )
    target_texts = [None, "", "W1 w2, w3", "W1 w2, w3", "été"]
    edge_case_rows = [(None, "w1 w2 w3"), (-3, "a b"), (-3, "a")]
    docs = with_clashing_columns(
        make_documents_df(spark, [*texts.items(), *edge_case_rows])
    )
    result_df = resample(
        docs,
        make_target_df(spark, target_texts),
        percent / 100,
        NgramFeatures(longest, 97),
        2,
        5,
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force(texts, target_texts, percent, longest, 97, 2, 5)
    )


def test_large_tie_is_broken_by_doc_id(spark, monkeypatch):
    monkeypatch.setattr(
        resampling, "_gumbel", lambda _: (F.col("doc_id") % 10 == 0).cast("bigint")
    )
    rng = random.Random(2)
    doc_ids = [
        -(2**63),
        2**63 - 1,
        *range(150),
        *(rng.randrange(-(2**62), 2**62) for _ in range(148)),
    ]
    result_df = resample(
        make_documents_df(spark, dict.fromkeys(doc_ids, "same")),
        make_target_df(spark, []),
        0.5,
    )
    expected = sorted(doc_ids, key=lambda doc_id: (doc_id % 10 != 0, doc_id))[:150]
    sampled_rows = sorted(
        collect_rows(result_df.filter("rank IS NOT NULL").select("rank", "doc_id"))
    )
    assert sampled_rows == list(enumerate(expected, start=1))


def test_sample_is_biased_towards_target_distribution(spark):
    rng = random.Random(3)
    texts = {
        n: generate_text(rng, 30, 20).replace("w", "xw"[n % 5 == 0]) for n in range(500)
    }
    target_df = make_target_df(spark, [generate_text(rng, 5000, 20)])
    sampled_rows = collect_rows(
        resample(make_documents_df(spark, texts), target_df, 0.1).filter("rank > 0")
    )
    assert (
        len(sampled_rows) == 50 and sum(row[0] % 5 == 0 for row in sampled_rows) >= 45
    )


def test_empty_table(spark):
    assert (
        collect_rows(
            resample(make_documents_df(spark, []), make_target_df(spark, ["a"]), 0.5)
        )
        == []
    )
