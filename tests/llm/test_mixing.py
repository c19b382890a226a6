import json
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeload.llm import mixing
from lakeload.llm.budgets import allocate_budgets
from lakeload.llm.mixing import (
    MixtureLevel,
    MixtureConfig,
    mix_documents,
    build_mix_schedule,
    plan_budgets,
)
from lakeload.workspace import create_literal_df
from tests.llm.support import make_documents_df, with_clashing_columns
from tests.support import to_multiset, collect_rows


def make_levels(lang_weights=None, source_weights=None) -> list[MixtureLevel]:
    return [
        MixtureLevel("lang", F.col("lang"), lang_weights or {}),
        MixtureLevel("source", F.col("source"), source_weights or {}),
    ]


def compute_budgets(
    spark, available: dict[tuple, int], mixture: MixtureConfig
) -> dict[tuple, int]:
    rows = [
        (json.dumps(leaf, separators=(",", ":")), size)
        for leaf, size in available.items()
    ]
    budgets_df = plan_budgets(
        create_literal_df(spark, rows, "leaf string, tokens bigint"), mixture
    )
    return {
        tuple(json.loads(leaf)): budget for leaf, _, budget in collect_rows(budgets_df)
    }


def exact_shares(
    budget: int, children: dict[str, tuple[int, int]]
) -> dict[str, Fraction]:
    """Allocate the budget by weight, cap each child at its capacity and redistribute the excess."""
    total_weight = sum(weight for weight, _ in children.values())
    shares = {
        node: Fraction(budget * weight, total_weight)
        for node, (weight, _) in children.items()
    }
    capped = {
        node: capacity
        for node, (_, capacity) in children.items()
        if capacity < shares[node]
    }
    if not capped:
        return shares
    uncapped = {node: child for node, child in children.items() if node not in capped}
    return capped | exact_shares(budget - sum(capped.values()), uncapped)


@pytest.mark.parametrize("scale", [1, 10**13])
def test_allocations_are_within_one_token_of_exact_shares(spark, scale):
    rng = random.Random(2)
    parent_budgets = {f"p{n}": rng.randrange(400 * scale) for n in range(500)}
    children_by_parent = {
        parent: {
            f"{parent}/{n}": (
                rng.choice([1, 3, 7]) * 10**8,
                rng.choice([1, 9, 20, 99]) * scale,
            )
            for n in range(rng.randint(1, 25))
        }
        for parent in parent_budgets
    }
    rows = [
        (node, p, *child)
        for p, children in children_by_parent.items()
        for node, child in children.items()
    ]
    children_df = create_literal_df(
        spark, rows, "node string, parent string, weight long, capacity long"
    )
    budgets_df = create_literal_df(
        spark, parent_budgets.items(), "node string, budget long"
    )
    allocations = dict(
        collect_rows(allocate_budgets(children_df, budgets_df, slices=3))
    )
    for parent, children in children_by_parent.items():
        shares = exact_shares(parent_budgets[parent], children)
        assert sum(allocations[node] for node in children) == sum(shares.values())
        for node, (_, capacity) in children.items():
            assert (
                abs(allocations[node] - shares[node]) <= 1
                and 0 <= allocations[node] <= capacity
            )


def test_plans_budgets_for_parent_with_many_leaves(spark):
    leaf_col = F.to_json(F.array(F.lit("en"), F.col("id").cast("string"))).alias("leaf")
    available_df = spark.range(300_000).select(
        leaf_col, (F.col("id") % 2 * 99 + 1).alias("tokens")
    )
    budgets_df = plan_budgets(
        available_df, MixtureConfig(make_levels(), tokens=1_700_000)
    )
    counts_df = budgets_df.groupBy("tokens", "budget").count()
    assert sorted(collect_rows(counts_df)) == [
        (1, 1, 150_000),
        (100, 10, 100_000),
        (100, 11, 50_000),
    ]


@pytest.mark.parametrize(
    ("available", "budgets"),
    [
        ((500, 500, 500), (100, 100, 200)),
        ((20, 500, 500), (20, 180, 200)),
        ((20, 100, 500), (20, 100, 280)),
        ((20, 100, 50), (20, 100, 50)),
    ],
)
def test_shortfall_is_redistributed_to_siblings_before_ancestors(
    spark, available, budgets
):
    leaves = [("en", "a"), ("en", "b"), ("de", "a")]
    planned_budgets = compute_budgets(
        spark, dict(zip(leaves, available)), MixtureConfig(make_levels(), tokens=400)
    )
    assert planned_budgets == dict(zip(leaves, budgets))


@settings(max_examples=12, deadline=None)
@given(
    available=st.dictionaries(
        st.tuples(*[st.sampled_from(["a", "b", "c", None])] * 2), st.integers(1, 99)
    ),
    tokens=st.integers(0, 2000),
)
def test_budgets_sum_to_target_and_respect_capacity(spark, available, tokens):
    planned_budgets = compute_budgets(
        spark,
        available,
        MixtureConfig(make_levels({"a": 0.3}, {"b": 7, "c": 0}), tokens, max_epochs=2),
    )
    capacity = {leaf: 2 * size for leaf, size in available.items() if leaf[1] != "c"}
    assert sum(planned_budgets.values()) == min(tokens, sum(capacity.values()))
    assert all(
        0 <= budget <= capacity[leaf] for leaf, budget in planned_budgets.items()
    )


def test_schedule_takes_prefix_of_seeded_epoch_order_per_leaf(spark):
    rng = random.Random(1)
    sources = ["hot"] * 12 + ["small", "barred", None]
    rows = [
        (
            n,
            "w " * rng.randint(1, 30),
            rng.choice(["en", "en", "de", None]),
            rng.choice(sources),
        )
        for n in range(900)
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    mixture = MixtureConfig(
        make_levels({"en": 2}, {"barred": 0, "hot": 5}), share=1.2, max_epochs=3, seed=4
    )

    docs_by_leaf = defaultdict(list)
    sort_key_cols = [
        F.shiftrightunsigned(F.xxhash64(F.lit(4), F.lit(epoch), "doc_id"), 12)
        for epoch in range(3)
    ]
    for doc_id, text, *leaf, sort_keys in collect_rows(
        docs.select(*docs.columns[:4], F.array(*sort_key_cols))
    ):
        docs_by_leaf[tuple(leaf)].append((doc_id, len(text.split()), sort_keys))
    available = {
        leaf: sum(size for _, size, _ in leaf_docs)
        for leaf, leaf_docs in docs_by_leaf.items()
    }
    required_rows, allowed_rows = Counter(), Counter()
    for leaf, remaining_budget in compute_budgets(spark, available, mixture).items():
        for epoch in range(3):
            for doc_id, size, _ in sorted(
                docs_by_leaf[leaf], key=lambda doc: doc[2][epoch]
            ):
                required_rows[(doc_id, *leaf, epoch, size)] += remaining_budget >= size
                allowed_rows[(doc_id, *leaf, epoch, size)] += remaining_budget > 0
                remaining_budget -= size

    schedule = to_multiset(build_mix_schedule(docs, mixture))
    assert required_rows <= schedule <= allowed_rows
    assert abs(sum(row[-1] for row in schedule) - 1.2 * sum(available.values())) < 30
    mixed_df = mix_documents(docs, mixture)
    assert mixed_df.columns == docs.columns
    assert Counter(row[0] for row in collect_rows(mixed_df)) == Counter(
        row[0] for row in schedule
    )


@pytest.mark.parametrize(("seed", "leaves_per_slice"), [(0, 2**17), (1, 400)])
def test_many_single_document_sources_meet_token_target_and_weights(
    spark, monkeypatch, seed, leaves_per_slice
):
    monkeypatch.setattr(mixing, "LEAVES_PER_SLICE", leaves_per_slice)
    rng = random.Random(seed)
    weights = {"web": 0.55, "books": 0.25, "forums": 0.2}
    leaves = [("web", f"host{n}") for n in range(1000)] + [
        ("books", "a"),
        ("forums", "b"),
    ] * 200
    docs = make_documents_df(
        spark,
        [(n, "w " * rng.randint(20, 200), *leaf) for n, leaf in enumerate(leaves)],
    )
    schedule_df = build_mix_schedule(
        docs, MixtureConfig(make_levels(weights), tokens=20_000, seed=seed)
    )
    tokens = dict(collect_rows(schedule_df.groupBy("lang").sum("n_tokens")))
    assert tokens == pytest.approx(
        {name: 20_000 * w for name, w in weights.items()}, abs=200
    )
    assert sum(tokens.values()) == pytest.approx(20_000, rel=0.02)


def test_conflicting_level_names_are_suffixed(spark):
    docs = make_documents_df(spark, [(1, "a b c"), (1, "z"), (2, "a")])
    mixture = MixtureConfig(
        [MixtureLevel(name, F.col("lang")) for name in ("doc_id", "Epoch", "doc_id")]
    )
    schedule_df = build_mix_schedule(docs, mixture)
    assert schedule_df.columns == [
        "doc_id",
        "doc_id_",
        "Epoch_",
        "doc_id__",
        "epoch",
        "n_tokens",
    ]
    assert sorted(collect_rows(schedule_df.select("doc_id", "n_tokens"))) == [
        (1, 3),
        (2, 1),
    ]
    assert sorted(row[:2] for row in collect_rows(mix_documents(docs, mixture))) == [
        (1, "z"),
        (2, "a"),
    ]


def test_schedule_is_unchanged_when_leaves_exceed_broadcast_limit(spark, request):
    rows = [
        (n, "w " * (n % 7 + 1), None, f"host{n % 40 * (n % 3)}") for n in range(600)
    ]
    docs = make_documents_df(spark, rows)
    mixture = MixtureConfig(make_levels({None: 3}), share=0.6)
    expected = to_multiset(build_mix_schedule(docs, mixture))
    request.getfixturevalue("as_if_large")
    assert expected and to_multiset(build_mix_schedule(docs, mixture)) == expected


def test_handles_null_blank_duplicate_and_very_long_rows(spark):
    rows = [
        (1, None),
        (2, " "),
        (None, "a"),
        (3, "a b"),
        (3, "a b"),
        (4, "w " * 300_000, None, None),
    ]
    schedule_df = build_mix_schedule(
        make_documents_df(spark, rows), MixtureConfig(make_levels())
    )
    assert sorted(collect_rows(schedule_df)) == [
        (3, "en", "src0", 0, 2),
        (4, None, None, 0, 300_000),
    ]


def test_empty_table(spark):
    assert (
        collect_rows(
            mix_documents(make_documents_df(spark, []), MixtureConfig(make_levels()))
        )
        == []
    )
