"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

from lakeload.llm.queries import secret_findings
from lakeload.llm.secret_scan import (
    BASE_RULES,
    SecretRule,
    read_ledger,
    scan_for_secrets,
)
from lakeload.workspace import create_literal_df
from tests.llm.support import make_documents_df, with_clashing_columns
from tests.support import get_parquet_mtimes, get_physical_plan, collect_rows

HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "EXAMPLE0" * 2
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
FRAGMENTS = [
    *[
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "\u017fecret",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "\t",
    ],
    *[
        "abcde",
        "x",
        "🙂",
        "é",
        HEX,
        HEX[1:],
        HEX.upper(),
        ACCESS,
        ACCESS[:-1],
        "AKIA",
        "token=",
    ],
]


def find_candidate_spans(text: str | None) -> list[tuple]:
    """Return ``(kind, start, end)`` for each regex match that meets its rule's minimum length."""
    rules = [
        (re.compile(ASSIGNMENT_PATTERN, re.I | re.A), 2, 6),
        ("AKIA[A-Z0-9]+", 0, 20),
        ("[0-9a-f]+", 0, 24),
    ]
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        (("assign", "access", "hex")[rule_index], start, end)
        for start, rule_index, end in sorted(matches)
    ]


def make_versions_df(spark, rows):
    return create_literal_df(spark, rows, "path string, version int, text string")


def collect_findings(scanned_df) -> list[tuple]:
    rows = [
        (*keys, [tuple(f.values()) for f in findings])
        for *keys, _, findings in collect_rows(scanned_df)
    ]
    return sorted(rows, key=repr)


def test_job_spans_match_reference_regex_scan(spark, tmp_path):
    rng = random.Random(1)
    texts = [None, "", "token=token: abcdefg", f"🙂 {HEX} " * 20_000]
    texts += ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(500)]
    docs_df = with_clashing_columns(
        make_documents_df(spark, dict(enumerate(texts + texts[:50])))
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    expected = []
    for doc_id, text in enumerate(texts + texts[:50]):
        spans = find_candidate_spans(text)
        counts = [sum(span[0] == rule.kind for span in spans) for rule in BASE_RULES]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    result_df = secret_findings(spark, str(tmp_path))
    assert sorted(collect_rows(result_df)) == expected
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_incremental_scan_processes_only_new_blobs_and_rules(
    spark, tmp_path, as_if_large
):
    ledger_path = str(tmp_path / "ledger")
    rules = list(BASE_RULES)
    versions = [("a", 1, ACCESS), ("a", 2, "clean"), ("b", 1, ACCESS), ("b", 1, ACCESS)]

    def run_scan():
        return collect_findings(
            scan_for_secrets(
                make_versions_df(spark, versions), ledger_path, rules=rules
            )
        )

    def count_scanned_pairs():
        return sum(len(row[1]) for row in collect_rows(read_ledger(spark, ledger_path)))

    key_findings = [("access", 0, 20)]
    assert run_scan() == [
        ("a", 1, key_findings),
        ("a", 2, []),
        ("b", 1, key_findings),
        ("b", 1, key_findings),
    ]
    mtimes_before = get_parquet_mtimes(ledger_path)
    versions.append((None, None, ACCESS))
    assert run_scan()[-1] == (None, None, key_findings)
    assert (get_parquet_mtimes(ledger_path), count_scanned_pairs()) == (
        mtimes_before,
        2 * 3,
    )

    versions.append(("c", 1, None))
    rules[1] = SecretRule("access", "AKIA|clean")
    assert run_scan()[:2] == [
        ("a", 1, [("access", 0, 4)]),
        ("a", 2, [("access", 0, 5)]),
    ]
    assert count_scanned_pairs() == 2 * 3 + 2 + 3


def test_detects_known_secret_formats(spark, tmp_path):
    text = "-----BEGIN RSA PRIVATE KEY----- ftp://me:letmein@host "
    text += "eyJhbGciOiJ9.eyJzdWIiOjF9.c2lnbmF0dXJl"
    ((_, _, findings),) = collect_findings(
        scan_for_secrets(make_versions_df(spark, [("a", 1, text)]), str(tmp_path / "l"))
    )
    assert [kind for kind, _, _ in findings] == [
        "private_key",
        "url_password",
        "web_token",
    ]


def test_empty_table(spark, tmp_path):
    assert (
        collect_findings(
            scan_for_secrets(make_versions_df(spark, []), str(tmp_path / "ledger"))
        )
        == []
    )
