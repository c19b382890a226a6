"""Tests for the built-in corpus jobs, run against the sample tables."""

import hashlib

import pytest

from lakeload.llm import queries
from tests.llm.support import duckdb_rows
from tests.llm.test_suffix_dedup import brute_force
from tests.support import to_multiset, collect_rows


@pytest.mark.parametrize(
    "name",
    [
        "similar_documents",
        "url_verdicts",
        "nearest_vectors",
        "exact_duplicates",
        "benchmark_like_sample",
        "embedding_clusters",
    ],
)
def test_job_matches_reference_sql(spark, larger_dir, name):
    expected = duckdb_rows(larger_dir, queries.get_reference_sql(name))
    assert to_multiset(getattr(queries, name)(spark, larger_dir)) == to_multiset(
        expected
    )


def test_license_families_match_reference_sql(spark, larger_dir):
    expected = duckdb_rows(
        larger_dir, queries.get_reference_sql("named_license_families")
    )
    assert any(match_count for _, _, match_count, *_ in expected)
    assert to_multiset(
        queries.license_findings(spark, larger_dir).drop("labels", "score")
    ) == to_multiset(expected)


def test_repeated_passages_match_brute_force(spark, larger_dir):
    texts = dict(duckdb_rows(larger_dir, "SELECT doc_id, text FROM documents"))
    assert sorted(collect_rows(queries.repeated_passages(spark, larger_dir))) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force(texts, 50)
    ]


def test_training_mix_matches_domain_weights(spark, larger_dir):
    tokens_by_domain = dict(
        collect_rows(
            queries.training_mix(spark, larger_dir).groupBy("domain").sum("n_tokens")
        )
    )
    shares = {
        domain: size / sum(tokens_by_domain.values())
        for domain, size in tokens_by_domain.items()
    }
    assert shares == pytest.approx(queries.DOMAIN_WEIGHTS, abs=0.03)


def test_every_document_is_encoded_losslessly(spark, sample_dir):
    encoded_df = queries.sampled_pieces(spark, sample_dir).filter(
        "round_trip AND sample = 0"
    )
    assert to_multiset(encoded_df.select("doc_id")) == to_multiset(
        duckdb_rows(sample_dir, "SELECT doc_id FROM documents")
    )


def test_missing_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        queries.get_piece_model_path()
