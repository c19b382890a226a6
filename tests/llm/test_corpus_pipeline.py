"""End-to-end tests for the corpus pipeline. The toxic text in this file is synthetic test data."""

import random

from corpus_pipeline import MIX_SHARE, PIPELINE_STAGES, run
from lakeload.workspace import materialize
from tests.llm.support import (
    make_documents_df,
    duckdb_rows,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_rows

CLEAN_TEXTS_SQL = """
    SELECT DISTINCT text FROM documents JOIN labels USING (doc_id)
    WHERE toxic = 0 AND quality = 1 AND n_chars BETWEEN 1500 AND 3000 ORDER BY text
"""


def test_each_stage_removes_its_injected_rows(spark, larger_dir):
    clean_texts = [text for (text,) in duckdb_rows(larger_dir, CLEAN_TEXTS_SQL)[::2]]
    clean_ids = set(range(len(clean_texts)))
    injected_rows = [
        (100, "You idiot, you worthless moron, you clown."),
        (101, clean_texts[0]),
        (102, clean_texts[1] + " End"),
    ]
    edge_case_rows = [
        (0, clean_texts[0]),
        (None, "no id"),
        (103, None, None, None),
        (104, ""),
    ]
    docs = with_clashing_columns(
        make_documents_df(
            spark, [*enumerate(clean_texts), *injected_rows, *edge_case_rows]
        )
    )
    expected_ids_by_stage = [
        clean_ids | {101, 102, 103, 104, None},
        clean_ids | {102, 103},
        clean_ids | {103},
    ]

    columns = docs.columns
    for (_, stage), expected_ids in zip(PIPELINE_STAGES, expected_ids_by_stage):
        docs = materialize(stage(spark, docs, larger_dir)).rows
        assert (docs.columns, {row[0] for row in collect_rows(docs)}) == (
            columns,
            expected_ids,
        )

    mixed_df = materialize(PIPELINE_STAGES[3][1](spark, docs, larger_dir)).rows
    total_words, sampled_words = (
        sum(len(t.split()) for t in texts)
        for texts in (clean_texts, [r[1] for r in collect_rows(mixed_df)])
    )
    assert mixed_df.columns == columns
    assert abs(sampled_words / total_words - MIX_SHARE) < 0.04
    encoded_rows = collect_rows(
        PIPELINE_STAGES[4][1](spark, mixed_df, larger_dir).select(
            "doc_id", "round_trip"
        )
    )
    assert sorted(encoded_rows) == sorted(
        (row[0], True) for row in collect_rows(mixed_df) * 2
    )


def test_very_long_texts_are_not_truncated_by_any_stage(spark, larger_dir):
    rng = random.Random(1)
    texts = {n: generate_text(rng, 120_000) for n in range(5)}
    near_duplicate = apply_random_edits(rng, texts[0], 9)
    shared_prefix_text = texts[1][:300_000] + generate_text(rng, 60_000)
    texts |= {5: texts[0], 6: near_duplicate, 7: shared_prefix_text}
    docs = make_documents_df(spark, texts)
    for (_, stage), allowed_counts in zip(PIPELINE_STAGES, [{8}, {7}, {6}, {4, 5}]):
        docs = materialize(stage(spark, docs, larger_dir)).rows
        assert docs.count() in allowed_counts and all(
            row[1] == texts[row[0]] for row in collect_rows(docs)
        )
    assert (
        PIPELINE_STAGES[4][1](spark, docs, larger_dir).filter("round_trip").count()
        == 2 * docs.count()
    )


def test_run_encodes_most_documents_twice(spark, sample_dir):
    ((input_count,),) = duckdb_rows(sample_dir, "SELECT count(*) FROM documents")
    encoded_rows = collect_rows(
        run(spark, sample_dir).select("doc_id", "sample", "round_trip")
    )
    assert len(set(encoded_rows)) == len(encoded_rows) and all(
        lossless for *_, lossless in encoded_rows
    )
    assert input_count / 2 < len({row[0] for row in encoded_rows}) < input_count


def test_empty_tables(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert collect_rows(run(spark, str(tmp_path))) == []
