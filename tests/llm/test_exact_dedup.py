import hashlib

import pytest
from pyspark.sql import functions as F

from lakeload.llm import exact_dedup
from lakeload.llm.exact_dedup import drop_exact_duplicates, find_duplicate_groups
from tests.llm.support import make_documents_df, with_clashing_columns
from tests.support import to_multiset, collect_rows

LONG_TEXT = "long " * 400_000
TEXTS = {
    4: "a",
    -2: "a",
    9: "a",
    1: "A",
    2: "a ",
    3: None,
    5: "",
    6: LONG_TEXT,
    7: LONG_TEXT,
    8: LONG_TEXT + ".",
}
TEXTS |= {10: "\u00e9", 11: "e\u0301"}


def expected_rows(select_survivor) -> list[tuple]:
    groups = {
        doc_id: [
            other_id
            for other_id in TEXTS
            if (TEXTS[other_id] or "") == (TEXTS[doc_id] or "")
        ]
        for doc_id in TEXTS
    }
    return [
        (doc_id, select_survivor(group), len(group), doc_id == select_survivor(group))
        for doc_id, group in groups.items()
    ]


@pytest.mark.parametrize(("keep", "keeper"), [("smallest", min), ("largest", max)])
def test_groups_byte_identical_texts(spark, keep, keeper):
    docs = with_clashing_columns(make_documents_df(spark, TEXTS))
    assert to_multiset(find_duplicate_groups(docs, keep=keep)) == to_multiset(
        expected_rows(keeper)
    )


def test_hash_collisions_are_resolved_by_byte_comparison(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(
        exact_dedup, "content_hash", lambda text: F.substring(text, 1, 1)
    )
    assert to_multiset(
        find_duplicate_groups(make_documents_df(spark, TEXTS))
    ) == to_multiset(expected_rows(min))


def test_drop_exact_duplicates_keeps_one_row_per_text_and_all_columns(spark):
    rows = [
        (2, "b", None, None),
        (2, "b", None, None),
        (3, "b"),
        (None, "c"),
        (4, "d"),
        (4, "e"),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row[:4] for row in collect_rows(deduplicated_df)) == [
        (2, "b", None, None),
        (4, "e", "en", "src0"),
    ]


def test_digest_matches_the_text_selected_for_each_doc_id(spark):
    rows = [(1, "b"), (2, "a"), (2, "b"), (3, None), (4, "\u00e9")]
    groups_df = find_duplicate_groups(make_documents_df(spark, rows), with_digest=True)
    assert dict(collect_rows(groups_df.select("doc_id", "text_sha256"))) == {
        doc_id: hashlib.sha256((text or "").encode()).hexdigest()
        for doc_id, text in rows
    }


def test_empty_table(spark):
    assert collect_rows(find_duplicate_groups(make_documents_df(spark, []))) == []
