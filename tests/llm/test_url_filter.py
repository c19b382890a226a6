import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeload.llm import url_filter
from lakeload.llm.queries import URL_RULES
from lakeload.llm.url_filter import (
    UrlRule,
    compile_rules,
    find_first_matching_rule,
    apply_url_rules,
)
from lakeload.workspace import create_literal_df
from tests.llm.support import with_clashing_columns
from tests.support import to_multiset, collect_rows

LONG_PATH = "/en/" + "x" * 20_000
CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "http://NET/": ("net", "/", "net/", "block"),
    "http://a.net": ("a.net", "", None, "allow"),
    "http://a.net?x=/": ("a.net", "", None, "allow"),
    "http://internet/": ("internet", "/", None, "allow"),
    "http://a.net:80/": ("a.net:80", "/", None, "allow"),
    "http://a.com/b.net/": ("a.com", "/b.net/", None, "allow"),
    "x://É.Example.net/en/1#://a": (
        "É.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "http://example.com/de/\n?q": ("example.com", "/de/\n", "example.com/de/", "block"),
    "://a.org/fr/": ("a.org", "/fr/", "org/fr/", "allow"),
    f"http://example.net{LONG_PATH}": (
        "example.net",
        LONG_PATH,
        "example.net/en/",
        "allow",
    ),
}


def make_pages_df(spark, urls):
    return with_clashing_columns(
        create_literal_df(spark, [(url,) for url in urls], "url string")
    )


def get_url_verdicts(df, rules, **options):
    return apply_url_rules(df, rules, **options).select(
        "url", "host", "path", "rule", "verdict"
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = [(url, *outcome) for url, outcome in CASES.items()]
    assert to_multiset(
        get_url_verdicts(make_pages_df(spark, [*CASES] * 2), URL_RULES)
    ) == to_multiset(expected * 2)


def test_block_wins_ties_and_unmatched_urls_use_default(spark):
    rules = [UrlRule("allow", "a.org", "/*x"), UrlRule("block", "?.org", "/*x")]
    verdicts_df = get_url_verdicts(
        make_pages_df(spark, ["//a", "s://a.org/yx"]), rules, default="block"
    )
    assert [row[3:] for row in collect_rows(verdicts_df)] == [
        (None, "block"),
        ("?.org/*x", "block"),
    ]


def test_higher_priority_overrides_longer_rule(spark):
    rules = [
        UrlRule("block", "*.org", "/*.exe", priority=-1),
        UrlRule("allow", "a.org"),
    ]
    verdicts_df = get_url_verdicts(
        make_pages_df(spark, ["s://a.org/x.exe", "s://b.org/x.exe"]), rules
    )
    assert [row[3:] for row in collect_rows(verdicts_df)] == [
        ("a.org", "allow"),
        ("*.org/*.exe", "block"),
    ]


def test_large_rule_list_is_applied_correctly(spark):
    rules = [UrlRule("block", f"site{n}.com") for n in range(0, 400_000, 2)]
    rules += [
        UrlRule("allow", "site*0.com", "/open/"),
        UrlRule("allow", "w?w.site42.com"),
    ]
    expected = {"s://www.site42.com/": "w?w.site42.com"}
    for n in range(0, 400_000, 133):
        block_rule = None if n % 2 else f"site{n}.com"
        expected[f"s://a.site{n}.com/x"] = block_rule
        expected[f"s://site{n}.com/open/x"] = (
            block_rule if n % 10 else "site*0.com/open/"
        )
        expected[f"s://site{n}.com.org/"] = None
    assert (
        dict(
            collect_rows(
                get_url_verdicts(make_pages_df(spark, expected), rules).select(
                    "url", "rule"
                )
            )
        )
        == expected
    )


def test_long_url_is_fully_scanned_within_time_limit():
    automaton = compile_rules([UrlRule("block", "*", "/*.exe")])
    start_time = time.process_time()
    assert find_first_matching_rule(
        automaton, [b".a/" + b"x" * 10**6 + b".exe", b".a/"]
    ).tolist() == [0, 1]
    assert time.process_time() - start_time < 2


def test_empty_rules_or_empty_input(spark):
    assert collect_rows(get_url_verdicts(make_pages_df(spark, ["s://a/"]), [])) == [
        ("s://a/", "a", "/", None, "allow")
    ]
    assert collect_rows(get_url_verdicts(make_pages_df(spark, []), URL_RULES)) == []


def test_rejects_rule_path_without_leading_slash():
    with pytest.raises(ValueError, match="slash"):
        UrlRule("block", "a.org", "x")


def path_strategy(alphabet: str):
    return st.just("") | st.text(alphabet, max_size=5).map("/".__add__)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.builds(
            UrlRule,
            st.just("block"),
            st.text("aé.*?", max_size=4),
            path_strategy("aé/*?"),
        ),
        max_size=30,
    ),
    st.lists(st.tuples(st.text("aé.", max_size=5), path_strategy("aé/.")), max_size=10),
)
def test_automaton_matches_per_rule_regex_reference(rules, urls):
    def matches_rule(rule: UrlRule, host: str, path: str) -> bool:
        host_pattern, path_pattern = (
            re.escape(glob).replace(r"\*", ".*").replace(r"\?", ".")
            for glob in (rule.host, rule.path)
        )
        return bool(
            re.fullmatch(rf".*\.{host_pattern}", f".{host}")
            and re.match(path_pattern, path)
        )

    expected = [
        [*(matches_rule(rule, *url) for rule in rules), True].index(True)
        for url in urls
    ]
    canonical_urls = [f".{host}{path}".encode() for host, path in urls]
    assert (
        find_first_matching_rule(compile_rules(rules), canonical_urls).tolist()
        == expected
    )
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(url_filter, "RULES_PER_SHARD", 8)
        monkeypatch.setattr(url_filter, "_LONGEST_IN_BATCH", 6)
        assert (
            url_filter._find_best_rule_ranks(
                url_filter._compile_shards(rules), canonical_urls
            ).tolist()
            == expected
        )
