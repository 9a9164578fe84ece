"""Tests that compare the token index with brute-force matching of every rule on every URL."""

import random
import re

import pytest
from pyspark.sql import DataFrame

from tests.rows import values
from ticklake.llm.tables import PAGES
from ticklake.llm.url_filter import (
    ALLOW,
    BLOCK,
    index_rules,
    classify_urls,
    pattern_rule,
    site_rule,
)
from ticklake.operators.frames import create_small_df


def create_pages_df(spark, urls) -> DataFrame:
    return create_small_df(
        spark, ({"page_id": i, "url": url} for i, url in enumerate(urls)), PAGES.schema
    )


def test_longest_site_rule_takes_precedence_over_patterns(spark):
    rules = [
        site_rule(BLOCK, "net/"),
        site_rule(ALLOW, "Example.net/en/"),
        site_rule(BLOCK, "bad.org"),
        pattern_rule(BLOCK, "^casino^"),
        pattern_rule(ALLOW, "/wiki/*casino"),
    ]
    cases = {
        "HTTP://A.EXAMPLE.NET/en/casino?x#y": (
            "a.example.net",
            "/en/casino",
            "Example.net/en/",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/"),
        "http://a.net": ("a.net", "", None),
        "http://a.net:80/": ("a.net:80", "/", None),
        "http://a.org?u=http://b.net/": ("a.org", "", None),
        "http://a.org/b.net/": ("a.org", "/b.net/", None),
        "http://É.bad.org": ("É.bad.org", "", "bad.org"),
        "http://bad.org.uk/": ("bad.org.uk", "/", None),
        "http://a.org/\n?q=CASINO": ("a.org", "/\n", "^casino^"),
        "http://a.org/casinos#casino": ("a.org", "/casinos", None),
        "http://a.org/wiki/a_casino": ("a.org", "/wiki/a_casino", "/wiki/*casino"),
        "casino.net/": ("", "", None),
        None: ("", "", None),
    }
    verdict_by_rule = {rule.name: rule.verdict for rule in rules}
    classified_rows = (
        classify_urls(create_pages_df(spark, [*cases, *cases]), rules)
        .orderBy("page_id")
        .collect()
    )
    assert [(row.host, row.path, row.rule) for row in classified_rows] == 2 * list(
        cases.values()
    )
    assert all(
        row.verdict == verdict_by_rule.get(row.rule, ALLOW) for row in classified_rows
    )


def test_indexed_lookup_matches_brute_force(spark, no_broadcasts):
    rng = random.Random(2)
    tokens = ["ad", "ads", "Ad", "b", "track", "x1"]

    def join_random_tokens(separators: list[str], count: int) -> str:
        return "".join(
            rng.choice(separators) + rng.choice(tokens) for _ in range(count)
        )

    addresses = [
        f"host/{join_random_tokens(['.', '/', '-', ''], 5)}" for _ in range(400)
    ]
    patterns = {
        join_random_tokens([*"./^*", ""], 3) + rng.choice(["", "^", "/"])
        for _ in range(150)
    }
    rules = [pattern_rule(BLOCK, pattern) for pattern in sorted(patterns)]
    assert {bool(rule.tokens) for rule in rules} == {True, False}

    def find_first_match(address: str) -> str | None:
        matching_rules = (
            rule
            for rule in rules
            if re.search(rule.regex.replace(r"\z", r"\Z"), address)
        )
        return next((rule.name for rule in matching_rules), None)

    expected = list(enumerate(map(find_first_match, addresses)))
    classified_df = classify_urls(
        create_pages_df(spark, (f"x://{address}" for address in addresses)), rules
    )
    assert len({rule for _, rule in expected}) > 40
    assert values(classified_df, "page_id", "rule") == expected


def test_rule_is_indexed_by_rarest_complete_token(spark):
    addresses_df = spark.createDataFrame(
        [("example.com/a",), ("example.com/de",)], "address string"
    )
    rules = [
        site_rule(BLOCK, "example.com/de/"),
        pattern_rule(BLOCK, "rare.com/*rarer^"),
    ]
    index_df = index_rules(addresses_df, [*rules, pattern_rule(BLOCK, "part")])
    assert values(index_df, "token", "name") == [
        ("", "part"),
        ("com", "rare.com/*rarer^"),
        ("de", "example.com/de/"),
    ]


def test_uses_default_verdict_without_rules(spark):
    classified_df = classify_urls(
        create_pages_df(spark, ["x://a/" + "b/" * 100_000]), [], default=BLOCK
    )
    assert values(classified_df, "verdict") == [BLOCK]


def test_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="neither allows nor blocks"):
        site_rule("maybe", "org/")
