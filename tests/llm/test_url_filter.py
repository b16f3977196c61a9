"""Tests for URL filter rules and the token index used to look up candidate rules."""

import random

import pytest
from hypothesis import given, strategies
from pyspark.sql import functions as F

from wakemap.llm import url_filter
from wakemap.llm.queries import URL_RULES
from wakemap.llm.url_filter import Rule, RuleIndex, classify_urls
from wakemap.operators import joins

RULE_SCHEMA = "verdict string, host string, path string"
URL_CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "http://example.org": ("example.org", "", None, "allow"),
    "http://example.org?next=/es/": ("example.org", "", None, "allow"),
    "HTTP://WWW.Example.ORG/es/x?y#z": (
        "www.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "http://example.org/en/123": (
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "://com/de/#://org/": ("com", "/de/", "com/de/", "block"),
    "http://É\n.com/fr/\n": ("É\n.com", "/fr/\n", "com/fr/", "allow"),
    "http://example.net/a.com/de/": ("example.net", "/a.com/de/", None, "allow"),
    "http://a.com/de/"
    + "x/" * 200_000: ("a.com", "/de/" + "x/" * 200_000, "com/de/", "block"),
}


@pytest.mark.parametrize("broadcast_characters", [url_filter.MAX_RULE_CHARACTERS, 0])
def test_longest_matching_rule_determines_verdict(
    spark, monkeypatch, broadcast_characters
):
    monkeypatch.setattr(url_filter, "MAX_RULE_CHARACTERS", broadcast_characters)
    pages = spark.createDataFrame([(url,) for url in URL_CASES] * 2, "url string")
    results = classify_urls(
        pages.withColumns({"verdict": F.lit(1), "token": F.lit(2)}), URL_RULES
    ).collect()
    assert len(results) == 2 * len(URL_CASES)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in results
    } == URL_CASES
    assert {row.token for row in results} == {2}


def test_handles_empty_rules_and_empty_input(spark):
    pages = spark.createDataFrame([("http://example.org/",)], "url string")
    assert classify_urls(pages, [], default="block").first().verdict == "block"
    assert classify_urls(pages.limit(0), URL_RULES).collect() == []


def test_rule_table_too_large_to_broadcast_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(0)

    def random_string(parts: list[str], min_parts: int) -> str:
        return "".join(rng.choices(parts, k=rng.randint(min_parts, 4)))

    host_parts = ["a", "b", "c.", ".", "é", "a-"]
    path_parts = ["a", "b/", "/", "(", "\\", "$", "\n"]
    patterns = [
        (
            random_string([*host_parts, "*"], 2),
            rng.choice(["", "/" + random_string([*path_parts, "*"], 0)]),
        )
        for _ in range(300)
    ]
    rules = [
        Rule(rng.choice(["allow", "block"]), *pattern)
        for pattern in patterns
        if pattern[0].strip("*")
    ]
    addresses = [
        f"{random_string(host_parts, 1)}/{random_string(path_parts, 0)}"
        for _ in range(1500)
    ]
    pages = spark.createDataFrame(
        [(f"http://{address}",) for address in addresses], "url string"
    )
    results = classify_urls(
        pages, spark.createDataFrame(rules * 2, RULE_SCHEMA)
    ).collect()

    rules_by_priority = [
        (rule.expression(), (rule.pattern, rule.verdict))
        for rule in RuleIndex(rules, {}).rules
    ]
    assert len(results) == len(addresses) and len({row.rule for row in results}) > 50
    for row in results:
        matches = (
            decision
            for regex, decision in rules_by_priority
            if regex.match(row.host + row.path)
        )
        assert (row.rule, row.verdict) == next(matches, (None, "allow"))


def test_block_rule_takes_precedence_on_tie():
    assert (
        RuleIndex([Rule("allow", "a.org"), Rule("block", "*.org")], {})
        .strongest("a.org/")
        .verdict
        == "block"
    )


def test_candidates_include_only_rules_indexed_by_url_tokens():
    rules = [Rule("block", f"site{i}.example.com", "/ads/") for i in range(5000)]
    assert RuleIndex(rules, {}).candidates("site7.example.com/ads/1") == [rules[7]]
    assert (
        RuleIndex(rules[:1], {"site0": 9, "example": 9, "com": 9, "ads": 1}).candidates(
            "site0.example.com/"
        )
        == []
    )


@given(
    strategies.lists(
        strategies.tuples(
            strategies.text("ab.*", min_size=1, max_size=4),
            strategies.text("ab/*", max_size=4),
        )
    ),
    strategies.text("ab./", max_size=10),
)
def test_index_lookup_matches_linear_scan(patterns, address):
    index = RuleIndex(
        {Rule("block", host, path and f"/{path}") for host, path in patterns}, {}
    )
    assert index.strongest(address) == next(
        (rule for rule in index.rules if rule.expression().match(address)), None
    )


@pytest.mark.parametrize(
    "rule", [Rule("deny", "org"), Rule("block", "org/x"), Rule("block", "org", "x")]
)
def test_rejects_malformed_rules(spark, rule):
    with pytest.raises(ValueError):
        classify_urls(spark.range(1), [rule])
    with pytest.raises(ValueError, match="needs one of"):
        classify_urls(
            spark.sql("SELECT '' AS url"), spark.createDataFrame([rule], RULE_SCHEMA)
        )
