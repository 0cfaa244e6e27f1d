"""Tests for URL filtering with rules indexed as sorted digest arrays."""

import random

import pytest

from geospend.llm.queries import URL_RULES
from geospend.llm.url_filter import RULE_SCHEMA, build_rule_index, classify_urls

CASES = {
    "https://Example.COM/en/1?x=/y": (
        "example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com#/en/": ("example.com", "", None, "allow"),
    "http://É.net/fr/é#top": ("É.net", "/fr/é", "net/fr/", "block"),
    "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
    "x?to=ftp://net/es/://b.com/": ("net", "/es/://b.com/", "net/es/", "block"),
    "http://a.net/es/"
    + "a/" * 50_000: ("a.net", "/es/" + "a/" * 50_000, "net/es/", "block"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_rule_index(spark, rules, **options):
    return build_rule_index(spark.createDataFrame(rules, RULE_SCHEMA), **options)


def pages_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_applies_longest_matching_rule_to_edge_case_and_duplicate_urls(spark):
    urls = [*CASES, None]
    pages = pages_df(spark, urls).selectExpr(
        "*", "1 AS host", "2 AS probes", "3 AS `a.b`"
    )
    index = make_rule_index(spark, URL_RULES)
    classified = classify_urls(pages, index)
    assert classified.columns == [
        "url",
        "probes",
        "a.b",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert list(map(tuple, classified.collect())) == [
        (url, 2, 3, *CASES[url]) for url in urls
    ]
    assert classify_urls(pages_df(spark, []), index).collect() == []


def test_resolves_digest_collisions_across_index_files(spark):
    rules = [
        (f"h{n}.org", None, "block" if n % 4 else "allow") for n in range(0, 400, 2)
    ]
    index = make_rule_index(spark, rules, rules_per_file=70, digest_bits=4)
    assert len(index.files) == 3
    pages = pages_df(spark, [f"http://w.h{n}.org" for n in range(400)])
    classified = classify_urls(pages, index, default="review")
    expected = [
        "review" if n % 2 else "block" if n % 4 else "allow" for n in range(400)
    ]
    assert [row.verdict for row in classified.collect()] == expected


def test_ties_prefer_longer_host_and_conflicting_rules_block(spark):
    rules = [("b.org", "/", "allow"), ("org", "/xy", "block")]
    rules += [("C.org", "", "allow"), ("c.org", None, "block")]
    classified = classify_urls(
        pages_df(spark, ["s://b.org/xy", "s://c.org"]), make_rule_index(spark, rules)
    )
    assert [row.verdict for row in classified.collect()] == ["allow", "block"]


def test_empty_rule_index_returns_default_verdict(spark):
    classified = classify_urls(
        pages_df(spark, ["http://a.com/"]), make_rule_index(spark, []), "block"
    )
    assert classified.first()[-2:] == (None, "block")


def test_rejects_invalid_rules_and_oversized_indexes(spark):
    with pytest.raises(ValueError, match="3 rules lack"):
        make_rule_index(
            spark, [(None, "/", "block"), ("a", "b", "block"), ("c", "/", None)]
        )
    with pytest.raises(ValueError, match="every executor"):
        make_rule_index(spark, URL_RULES, max_bytes=50)


def test_random_rules_match_brute_force_and_preserve_column_names(spark):
    def random_host_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, "/" + "".join(rng.choices("x/", k=rng.randint(0, 3)))

    def classify_brute_force(host: str, path: str) -> tuple:
        matches = [
            x
            for x in rules
            if f".{host}".endswith(f".{x[0]}") and path.startswith(x[1])
        ]
        best = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        return ("".join(best), rules[best]) if best else (None, "allow")

    rng = random.Random(0)
    rules = {random_host_path(): rng.choice(["allow", "block"]) for _ in range(40)}
    host_paths = sorted({random_host_path() for _ in range(300)})
    pages = pages_df(spark, [f"http://{host}{path}?q" for host, path in host_paths])
    pages = pages.withColumns(
        {name: pages.url for name in ("a`b", "c.d", "row", "rule")}
    )
    classified = classify_urls(
        pages, make_rule_index(spark, [(*key, rules[key]) for key in rules])
    )
    assert classified.columns == [
        "url",
        "a`b",
        "c.d",
        "row",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert sorted(row[4:] for row in classified.collect()) == [
        (*x, *classify_brute_force(*x)) for x in host_paths
    ]
