import math
import random

import numpy as np
import pytest

from lakeload.llm import vector_search
from lakeload.llm.queries import nearest_vectors
from lakeload.llm.vector_search import build_index, search_index
from lakeload.workspace import create_literal_df
from tests.llm.support import duckdb_rows, with_clashing_columns
from tests.support import collect_rows

INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan]),
    (903, [-math.inf]),
    (None, [9.0]),
]


def vectors(spark, rows, element_type="double"):
    return with_clashing_columns(
        create_literal_df(
            spark, rows, f"vec_id bigint, embedding array<{element_type}>"
        )
    )


def brute_force(embeddings: dict, query_ids, k: int) -> list[tuple]:
    hits = []
    for query_id in query_ids:
        scores = {
            v: sum(x * y for x, y in zip(embeddings[query_id], embeddings[v]))
            for v in embeddings
            if v != query_id
        }
        top_k_ids = sorted(scores, key=lambda v: (-scores[v], v))[:k]
        hits += [
            (query_id, rank, v, scores[v]) for rank, v in enumerate(top_k_ids, start=1)
        ]
    return sorted(hits)


@pytest.mark.parametrize(("bits", "k"), [(1, 5), (6, 20), (8, 400)])
def test_search_matches_brute_force(spark, monkeypatch, bits, k):
    monkeypatch.setattr(vector_search, "BLOCK_VALUES", 400)
    rng = random.Random(bits)
    embeddings = {
        n: [float(rng.randint(-9, 9)) for _ in range(8)] for n in range(-20, 200)
    }
    embeddings |= {n: embeddings[0] for n in range(200, 300)} | {
        300: [],
        303: [5.0, -2.0],
        306: [0.0] * 8,
    }
    vectors_df = vectors(
        spark, [*embeddings.items(), *INVALID_VECTORS, (3, embeddings[3])]
    )
    result_df = search_index(
        build_index(vectors_df, bits=bits),
        vectors_df.filter("vec_id % 3 = 0"),
        k,
        exclude_own_id=True,
    )
    assert sorted(collect_rows(result_df)) == brute_force(
        embeddings, [n for n in embeddings if n % 3 == 0], k
    )


def test_job_matches_brute_force(spark, larger_dir):
    rows = duckdb_rows(larger_dir, "SELECT vec_id, embedding FROM embeddings")
    embeddings = {n: [math.floor(64 * x) for x in vector] for n, vector in rows}
    expected = brute_force(embeddings, [n for n in embeddings if n % 20 == 0], 20)
    assert sorted(collect_rows(nearest_vectors(spark, larger_dir))) == expected


def test_integer_scores_are_exact_beyond_double_precision(spark):
    embeddings = {n: [2**27, n % 3 // 2] for n in range(30)} | {
        30: [2**62, 1],
        31: [2**62, 2],
    }
    vectors_df = vectors(spark, embeddings.items(), "bigint")
    result_df = search_index(
        build_index(vectors_df), vectors_df, 4, exclude_own_id=True
    )
    assert sorted(collect_rows(result_df)) == brute_force(embeddings, embeddings, 4)


def test_search_rescores_few_candidates_despite_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VALUES", 8000)
    matrix = np.random.default_rng(0).integers(-999, 999, (6000, 8))
    matrix[4000:], matrix[1] = matrix[0] * 2, 0
    embeddings = dict(enumerate(matrix.tolist()))
    candidate_counts = []
    original_scored = vector_search._scored

    def spy_scored(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_scored(candidates_df, *args)

    monkeypatch.setattr(vector_search, "_scored", spy_scored)
    vectors_df = vectors(spark, embeddings.items(), "bigint")
    result_df = search_index(
        build_index(vectors_df),
        vectors_df.filter("vec_id < 20"),
        10,
        exclude_own_id=True,
    )
    assert sorted(collect_rows(result_df)) == brute_force(embeddings, range(20), 10)
    assert 20 * 10 <= sum(candidate_counts) < 0.01 * 20 * len(embeddings)


def test_empty_index_or_no_queries(spark):
    single_vector_df = vectors(spark, [(1, [0.5])])
    invalid_df = vectors(spark, INVALID_VECTORS)
    assert (
        collect_rows(search_index(build_index(invalid_df), single_vector_df, 3)) == []
    )
    assert (
        collect_rows(search_index(build_index(single_vector_df), invalid_df, 3)) == []
    )
    assert collect_rows(
        search_index(build_index(single_vector_df), single_vector_df, 3)
    ) == [(1, 1, 1, 0.25)]
    assert (
        collect_rows(
            search_index(
                build_index(single_vector_df), single_vector_df, 3, exclude_own_id=True
            )
        )
        == []
    )
