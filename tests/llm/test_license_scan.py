"""Tests for license scanning. The reworded notices in this file are synthetic test data."""

import random
import re

import pytest

from lakeload.llm import license_scan
from lakeload.llm.license_scan import scan_licenses
from lakeload.llm.license_templates import (
    FAMILY_NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    OTHER_NAME_TEMPLATES,
    LicenseTemplate,
)
from lakeload.llm.queries import license_findings
from tests.llm.support import (
    make_documents_df,
    duckdb_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset, get_physical_plan, collect_rows


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def find_exact_matches(text: str | None, templates) -> list[tuple]:
    words, matches = tokenize(text), []
    for template_index, template in enumerate(templates):
        template_words = tokenize(template.text)
        starts = [
            i
            for i in range(len(words))
            if words[i : i + len(template_words)] == template_words
        ]
        matches += [
            (start, start + len(template_words), template_index, template.label, 1.0)
            for start in starts
        ]
    return sorted(matches)


def edit_distance(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        previous_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(
                min(previous_row[j] + (x != y), previous_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def run_license_scan(docs, templates, **options) -> dict[int, tuple[int, list[tuple]]]:
    rows = collect_rows(scan_licenses(docs, templates, **options))
    assert len(rows) == len({row[0] for row in rows})
    return {
        doc_id: (num_words, [tuple(f.values()) for f in findings])
        for doc_id, num_words, findings in rows
    }


def test_license_findings_match_brute_force_without_python_udfs(spark, larger_dir):
    expected = []
    for doc_id, text in duckdb_rows(larger_dir, "SELECT doc_id, text FROM documents"):
        family_matches, other_matches = find_exact_matches(
            text, FAMILY_NAME_TEMPLATES
        ), find_exact_matches(text, OTHER_NAME_TEMPLATES)
        starts = [match[0] for match in family_matches] or [None]
        labels = [
            ",".join(sorted({m[3] for m in matches}))
            for matches in (family_matches, family_matches + other_matches)
        ]
        stats = len(tokenize(text)), len(family_matches), starts[0], starts[-1]
        expected.append(
            (doc_id, *stats, *labels, float(bool(family_matches + other_matches)))
        )
    findings_df = license_findings(spark, larger_dir)
    assert to_multiset(findings_df) == to_multiset(expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(findings_df))


@pytest.mark.parametrize("collide", [False, True])
def test_finds_every_license_name_occurrence_in_edge_case_rows(
    spark, monkeypatch, request, collide
):
    rng = random.Random(1)
    templates = [
        *FAMILY_NAME_TEMPLATES,
        LicenseTemplate("one", "by"),
        LicenseTemplate("periodic", "cc cc cc cc"),
    ]
    fragments = [
        "CC",
        "cc",
        "cc",
        "by",
        "gnu general",
        "public",
        "License",
        "mit",
        "apache",
        "é",
    ]
    corpus = [None, "", "--", "cc", "CC-BY", "cc by", "MİT license", "cc_by\ncc.by"]
    corpus += [" ".join(rng.choices(fragments, k=60)) for _ in range(80)]
    if collide:
        monkeypatch.setattr(
            license_scan, "_run_hash", lambda width, _: width.cast("bigint")
        )
        request.getfixturevalue("as_if_large")
    else:
        corpus += [
            generate_text(rng, 200_000) + " GNU General Public License",
            "cc by " * 20_000,
        ]
    texts = dict(enumerate(corpus, -3))
    edge_case_rows = [(None, "mit license"), (1, "CC-BY"), (1, "A")]
    docs = with_clashing_columns(
        make_documents_df(spark, [*texts.items(), *edge_case_rows])
    )
    assert run_license_scan(docs, templates) == {
        doc_id: (len(tokenize(text)), find_exact_matches(text, templates))
        for doc_id, text in texts.items()
    }


def test_reworded_notices_match_across_diagonals_with_edit_similarity(spark):
    rng, texts, expected = random.Random(2), {}, {}
    for doc_id in range(140):
        template_index = doc_id % len(NOTICE_TEMPLATES)
        template_words = tokenize(NOTICE_TEMPLATES[template_index].text)
        words = list(template_words)
        for position in sorted(rng.sample([4, 10, 16], doc_id % 4), reverse=True):
            words[position : position + 1] = rng.choice(
                [[], ["other"], ["added", words[position]]]
            )
        prefix_length = rng.randint(0, 30)
        texts[doc_id] = (
            f"{generate_text(rng, prefix_length)} {' '.join(words * 2)} {generate_text(rng, 9)}"
        )
        similarity = 1 - edit_distance(words, template_words) / len(template_words)
        expected[doc_id] = [
            (
                start,
                start + len(words),
                template_index,
                NOTICE_TEMPLATES[template_index].label,
                pytest.approx(similarity),
            )
            for start in (prefix_length, prefix_length + len(words))
        ]
    results = run_license_scan(make_documents_df(spark, texts), NOTICE_TEMPLATES)
    assert {doc_id: findings for doc_id, (_, findings) in results.items()} == expected


def test_candidates_below_similarity_threshold_are_rejected(spark):
    words = [f"w{n}" for n in range(40)]
    texts = {
        1: words[:25],
        2: words[20:] + words[:20],
        3: words[:10] + ["x"] * 12 + words[22:],
        4: words[:10] + ["x"] * 8 + words[18:],
    }
    docs = make_documents_df(
        spark, {doc_id: " ".join(text) for doc_id, text in texts.items()}
    )
    results = run_license_scan(docs, [LicenseTemplate("long", " ".join(words), 0.8)])
    assert results == {
        1: (25, []),
        2: (40, []),
        3: (40, []),
        4: (40, [(0, 40, 0, "long", 0.8)]),
    }


def test_similarity_is_never_overestimated(spark):
    rng = random.Random(3)
    template_words = rng.choices("abcdef", k=30)
    edit_choices = [[[word]] * 12 + [[], ["a"], [word, "b"]] for word in template_words]
    texts = {
        n: " ".join(w for c in edit_choices * 2 for w in rng.choice(c))
        for n in range(150)
    }
    results = run_license_scan(
        make_documents_df(spark, texts),
        [LicenseTemplate("t", " ".join(template_words), 0.7)],
        width=2,
    )
    spans = [
        (texts[doc_id].split()[f[0] : f[1]], f[4])
        for doc_id, (_, findings) in results.items()
        for f in findings
    ]
    assert len(spans) > 200
    assert all(
        similarity <= 1 - edit_distance(span, template_words) / 30 + 1e-9
        for span, similarity in spans
    )


def test_accepts_empty_inputs_and_rejects_template_without_words(spark):
    assert run_license_scan(make_documents_df(spark, []), NOTICE_TEMPLATES) == {}
    assert run_license_scan(make_documents_df(spark, {1: "cc by"}), []) == {1: (2, [])}
    with pytest.raises(ValueError, match="at least one word"):
        scan_licenses(make_documents_df(spark, []), [LicenseTemplate("none", "--")])
