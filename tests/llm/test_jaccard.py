import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeload.llm import families, jaccard
from lakeload.llm.arrays import splitmix64
from lakeload.llm.jaccard import (
    drop_near_duplicates,
    jaccard_join,
    similar_groups,
    find_similar_pairs_in_tile,
)
from lakeload.sources import storage
from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset, collect_rows


def shingles(text: str | None, width: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(1, len(words) - width + 1))
    return {tuple(words[start : start + width]) for start in starts} if words else set()


def find_similar_pairs(texts: dict, width: int, percent: int) -> list[tuple[int, int]]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    return [
        (a, b)
        for a, b in itertools.combinations(sorted(shingle_sets), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= percent * len(shingle_sets[a] | shingle_sets[b])
    ]


def connected_components(
    texts: dict, width: int, percent: int
) -> list[tuple[int, int, int]]:
    roots = {doc_id: doc_id for doc_id in texts}
    for a, b in find_similar_pairs(texts, width, percent):
        new_root, old_root = sorted((roots[a], roots[b]))
        roots = {
            doc_id: new_root if root == old_root else root
            for doc_id, root in roots.items()
        }
    return [
        (doc_id, len(shingles(text, width)), roots[doc_id])
        for doc_id, text in texts.items()
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    corpus = [
        None,
        "",
        " \t\n",
        "One",
        "one ",
        "a b",
        "A\x0bB",
        "É b",
        "é b",
        "a b",
        "z " * 50,
    ]
    for num_words in (6, 20, 60, 65, 130, 260):
        original = generate_text(rng, num_words)
        corpus += [original, original.upper(), original + " and a tail"]
        corpus += [
            apply_random_edits(rng, original, rng.randint(1, 1 + num_words // 30))
            for _ in range(10)
        ]
    base_text, boilerplate = generate_text(rng, 300), generate_text(rng, 80)
    corpus += [apply_random_edits(rng, base_text, rng.randint(1, 5)) for _ in range(50)]
    corpus += [
        f"{generate_text(rng, rng.randint(3, 30))} {boilerplate}" for _ in range(30)
    ]
    for _ in range(12):
        corpus.append(base_text := apply_random_edits(rng, base_text, 4))
    return dict(zip(rng.sample(range(-500, 500), len(corpus)), corpus))


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_groups_match_brute_force(spark, texts, width, percent):
    docs = with_clashing_columns(make_documents_df(spark, texts))
    groups_df = similar_groups(docs, width=width, threshold=percent / 100)
    assert to_multiset(groups_df) == to_multiset(
        connected_components(texts, width, percent)
    )


def test_large_families_split_into_small_tiles_match_brute_force(
    spark, texts, monkeypatch, as_if_large
):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 6)
    monkeypatch.setattr(families, "SIGNATURES_PER_TASK", 400)
    assert to_multiset(similar_groups(make_documents_df(spark, texts))) == to_multiset(
        connected_components(texts, 5, 80)
    )


def test_join_returns_each_similar_pair_once(spark, texts, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 6)
    join_result = jaccard_join(make_documents_df(spark, texts))
    members = {
        doc_id: rest for doc_id, _, *rest in collect_rows(join_result.link_counts())
    }
    similar_pairs = find_similar_pairs(texts, 5, 80)
    representative_pairs = {
        tuple(sorted((members[a][0], members[b][0]))) for a, b in similar_pairs
    }
    assert to_multiset(join_result.links.select("a", "b")) == to_multiset(
        (a, b) for a, b in representative_pairs if a != b
    )
    assert {d: n for d, (_, n) in members.items()} == {
        d: sum(d in p for p in similar_pairs) for d in texts
    }


def test_tile_rows_scale_linearly_with_templated_pages(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 16)
    rng = random.Random(3)
    tile_row_counts = []
    original_links = jaccard._links
    template = generate_text(rng, 170)

    def spy_links(tiles, *args):
        tile_row_counts[-1] += tiles.count()
        return original_links(tiles, *args)

    monkeypatch.setattr(jaccard, "_links", spy_links)
    for num_pages in (400, 800):
        texts = {n: f"{template} {generate_text(rng, 20)}" for n in range(num_pages)}
        texts[num_pages] = apply_random_edits(rng, texts[0], 1)
        tile_row_counts.append(0)
        groups_df = similar_groups(
            make_documents_df(spark, texts), width=4, threshold=0.85
        )
        assert collect_rows(
            groups_df.filter("doc_id != component_id").drop("n_shingles")
        ) == [(num_pages, 0)]
    assert tile_row_counts[1] <= 2.1 * tile_row_counts[0] <= 2.1 * 4 * 400


def test_pruning_on_unique_shingles_keeps_all_similar_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 8)
    rng = random.Random(4)
    template = generate_text(rng, 100).split()
    texts = {
        n: f"{' '.join(template[n % 5 :])} {generate_text(rng, n % 23)}"
        for n in range(115)
    }
    join_result = jaccard_join(make_documents_df(spark, texts), width=4, threshold=0.85)
    assert to_multiset(join_result.links.select("a", "b")) == to_multiset(
        find_similar_pairs(texts, 4, 85)
    )


def test_intermediate_data_is_removed_from_shared_folder(
    spark, texts, tmp_path, monkeypatch
):
    # Use an isolated folder, since other applications may be writing to the configured one.
    monkeypatch.setattr("lakeload.workspace.shared_folder", lambda _: str(tmp_path))
    similar_groups(make_documents_df(spark, texts))
    assert len(storage.list_names(spark, str(tmp_path))) == 1


def test_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(23)]
    texts = {1: " ".join(words), 2: " ".join(words[:20]), 3: " ".join(words[4:])}
    groups_df = similar_groups(make_documents_df(spark, texts), width=4, threshold=0.85)
    assert sorted(collect_rows(groups_df)) == [(1, 20, 1), (2, 17, 1), (3, 16, 3)]


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_columns(spark):
    rng = random.Random(2)
    long_text = generate_text(rng, 200_000)
    rows = [
        (5, long_text),
        (3, apply_random_edits(rng, long_text, 50)),
        (3, "a"),
        (None, long_text),
        (7, None),
        (7, None),
        (8, ""),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row[0] for row in collect_rows(deduplicated_df)) == [3, 7, 8]


def test_empty_table(spark):
    assert collect_rows(similar_groups(make_documents_df(spark, []))) == []


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 400), st.integers(0, 60), st.integers(0, 60), st.integers(0, 2**32)
)
def test_similar_sets_share_a_signature_and_pass_bitmap_filter(
    num_shared, num_left_only, num_right_only, seed
):
    hashes = splitmix64(
        np.arange(num_shared + num_left_only + num_right_only, dtype=np.uint64)
        + np.uint64(seed)
    )
    shingle_sets = [
        np.sort(hashes[: num_shared + num_left_only]),
        np.sort(hashes[num_left_only:]),
    ]
    threshold = Fraction(num_shared, num_shared + num_left_only + num_right_only)
    rarity = np.resize(
        np.random.default_rng(seed).integers(1, 256, 999), families.NUM_COUNTERS
    )
    left_signatures, right_signatures = (
        families.compute_signatures(shingle_set, rarity, threshold)
        for shingle_set in shingle_sets
    )
    assert len(np.intersect1d(left_signatures, right_signatures))
    assert list(
        find_similar_pairs_in_tile(shingle_sets, [None, None], threshold, None)
    ) == [(0, 1, float(threshold))]
