import itertools
import random
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeload.llm import suffix_dedup, suffix_sort
from lakeload.llm.suffix_dedup import remove_repeats
from lakeload.llm.suffix_sort import (
    SegmentLayout,
    compute_multikey_ranks,
    iter_segments,
)
from lakeload.workspace import materialize
from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_rows


def brute_force(texts: dict, length: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + length] = b"\1" * length
        seen.update(windows)
        spans, start = [], 0
        for is_removed, run in itertools.groupby(removal_mask):
            end = start + len(list(run))
            spans += [{"start": start, "end": end}] * is_removed
            start = end
        rows.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(b for b, r in zip(data, removal_mask) if not r),
            )
        )
    return rows


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    passage = generate_text(rng, 40)
    original = generate_text(rng, 300)
    corpus = [
        None,
        "",
        "short",
        "x" * 49,
        "x" * 50,
        "x" * 400,
        "ab" * 90,
        "ba" * 70,
        "\0" * 80,
    ]
    corpus += [
        "\0" * 60 + "a",
        "é" * 40,
        "è" + "é" * 30,
        "abcdefg" * 30,
        passage[:50],
        passage[1:50],
    ]
    corpus += [original] * 5 + [
        apply_random_edits(rng, original, 12) for _ in range(15)
    ]
    corpus += [
        f"{generate_text(rng, 12)} {passage} {generate_text(rng, 12)}"
        for _ in range(60)
    ]
    corpus += [generate_text(rng, 200, vocabulary=2) for _ in range(10)]
    corpus.append(generate_text(rng, 30) * 3)
    return dict(zip(rng.sample(range(-500, 500), len(corpus)), corpus))


@pytest.mark.parametrize("length", [50, 7])
def test_dedup_matches_brute_force(spark, texts, length):
    docs_df = with_clashing_columns(make_documents_df(spark, texts))
    assert sorted(
        collect_rows(remove_repeats(docs_df, min_bytes=length))
    ) == brute_force(texts, length)


@pytest.mark.parametrize("max_buckets", [64, 16])
def test_finds_duplicates_across_buckets_and_ranges(
    spark, texts, monkeypatch, as_if_large, max_buckets
):
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_BUCKET", 128)
    monkeypatch.setattr(suffix_dedup, "MAX_BUCKETS", max_buckets)
    monkeypatch.setattr(suffix_dedup, "_WINDOW_SEGMENTS", 7)
    monkeypatch.setattr(suffix_sort, "_PIECE_BYTES", 300)
    assert sorted(
        collect_rows(remove_repeats(make_documents_df(spark, texts)))
    ) == brute_force(texts, 50)


def test_handles_long_texts_and_duplicate_or_null_ids(spark):
    rng = random.Random(4)
    long_text = generate_text(rng, 150_000)
    texts = {
        1: long_text,
        2: apply_random_edits(rng, long_text, 300),
        3: long_text[::-1],
    }
    rows = [*texts.items(), (1, long_text), (2, "a"), (None, long_text[::-1])]
    assert sorted(
        collect_rows(remove_repeats(make_documents_df(spark, rows)))
    ) == brute_force(texts, 50)


def test_remove_spans_scales_to_many_spans(spark):
    spans = F.transform(
        F.sequence(F.col("id"), F.lit(159_999)),
        lambda n: F.struct((n * 100 + 40).alias("start"), (n * 100 + 100).alias("end")),
    )
    text = F.repeat(F.lit("k" * 40 + "-" * 60), F.col("id").cast("int") + 160_000).cast(
        "binary"
    )
    input_df = materialize(
        spark.range(1).select(text.alias("text"), spans.alias("spans"))
    ).rows
    start_time = time.monotonic()
    ((remaining_bytes,),) = collect_rows(
        input_df.select(suffix_dedup._remove_spans(F.col("text"), F.col("spans")))
    )
    assert time.monotonic() - start_time < 20
    assert len(remaining_bytes) == remaining_bytes.count(b"k") == 160_000 * 40


def test_empty_table(spark):
    assert collect_rows(remove_repeats(make_documents_df(spark, []))) == []


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=11, max_size=11), max_size=60
    )
)
def test_multikey_quicksort_ranks_match_builtin_sort(rows):
    strings = np.array(rows * 2, np.uint8).reshape(-1, 11)
    assert compute_multikey_ranks(strings).tolist() == [
        sorted(rows * 2).index(row) for row in rows * 2
    ]


@settings(deadline=None)
@given(st.lists(st.text("abé", max_size=90), max_size=5), st.integers(1, 60))
def test_segments_contain_each_window_exactly_once(texts, length):
    encoded_docs = [(doc_id, text.encode()) for doc_id, text in enumerate(texts)]
    batches = [
        segments.windows(SegmentLayout(length))
        for segments in iter_segments(encoded_docs, SegmentLayout(length))
    ]
    actual = [
        (doc_id, start, data.tobytes())
        for batch in batches
        for data, doc_id, start in zip(*batch)
    ]
    assert actual == [
        (doc_id, start, data[start : start + length])
        for doc_id, data in encoded_docs
        for start in range(len(data) - length + 1)
    ]
