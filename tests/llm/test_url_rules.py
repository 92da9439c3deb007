"""Test URL rule mining against brute force and on held-out URLs. All URLs are synthetic."""

import itertools
import random
import re
from collections import Counter

import pytest

from feedweir.llm.url_rules import (
    ALLOW,
    BLOCK,
    MiningConfig,
    SiteRule,
    classify_urls,
    mine_block_rules,
)
from tests.helpers import make_df, collect_tuples

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed, count):
    """Yield (url, blocked) pairs, blocking URLs with `casino` or with both `free` and `prize`."""
    rng = random.Random(seed)
    for i in range(count):
        host = rng.choice(["news", "shop", "free", "free", "casino"])
        path = rng.choice(["about", "prize", "sport"])
        url = f"https://{host}.example.{rng.choice(['org', 'net'])}/{path}/{i}"
        yield url, host == "casino" or (host, path) == ("free", "prize")


def test_mined_rules_are_minimal_strong_itemsets_and_generalise(spark):
    labelled_urls = list(generate_labelled_urls(1, 400))
    total_counts = Counter()
    blocked_counts = Counter()
    for url, is_blocked in labelled_urls:
        *host, path = re.findall("[a-z]+", url)[1:]
        tokens = sorted([*(f"host:{word}" for word in host), f"path:{path}"])
        itemsets = [
            items
            for size in range(1, 5)
            for items in itertools.combinations(tokens, size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * is_blocked)
    strong_itemsets = [
        items
        for items, n in blocked_counts.items()
        if n >= 20 and n >= 0.9 * total_counts[items]
    ]
    minimal_itemsets = [
        items
        for items in strong_itemsets
        if not any(set(other) < set(items) for other in strong_itemsets)
    ]

    labelled_df = spark.createDataFrame(
        [*labelled_urls, ("https://news.example/", None)], LABELLED_URL_SCHEMA
    )
    rules = mine_block_rules(labelled_df, MiningConfig(min_urls=20))
    assert collect_tuples(rules, "items", "support") == sorted(
        (list(items), blocked_counts[items]) for items in minimal_itemsets
    )
    assert ("host:free", "path:prize") in minimal_itemsets

    classified_df = classify_urls(
        spark.createDataFrame(generate_labelled_urls(2, 200), LABELLED_URL_SCHEMA),
        rules,
    )
    assert set(collect_tuples(classified_df, "blocked", "verdict")) == {
        (True, BLOCK),
        (False, ALLOW),
    }

    manual_rules = [
        SiteRule(ALLOW, "example.org"),
        SiteRule(ALLOW, "a.net"),
        SiteRule(BLOCK, "net", "/xy"),
    ]
    urls = [("https://casino.example.org/",), ("https://a.net/xy",)]
    pages = make_df(spark, urls, {"url": "string"})
    assert collect_tuples(
        classify_urls(pages, rules, manual_rules), "rule", "verdict", "mined_rule"
    ) == [
        ("example.org/", ALLOW, "host:casino"),
        ("net/xy", BLOCK, None),
    ]


def test_long_repeated_url_does_not_cause_combinatorial_explosion(spark):
    words = ["".join(letters) for letters in itertools.product("abcdefg", repeat=2)]
    rows = [("https://bad.example/" + "/".join(words), True)] * 5 + [
        ("https://a.example/", False)
    ]
    rules = mine_block_rules(spark.createDataFrame(rows, LABELLED_URL_SCHEMA))
    assert collect_tuples(rules, "items") == [
        (["host:bad"],),
        *(([f"path:{word}"],) for word in words),
    ]


@pytest.mark.parametrize("depth", [4, 40])
def test_rule_combines_host_and_path_token_at_any_depth(spark, depth):
    path_segments = [
        "".join(letters) for letters in itertools.product("abcdefg", repeat=2)
    ][:depth]
    rows = [
        (
            f"https://www.{host}.example.org/{'/'.join(path_segments)}/{page}",
            host + page == "freeprize",
        )
        for host in ("free", "news")
        for page in ("prize", "sport")
    ]
    labelled_df = spark.createDataFrame(rows * 3, LABELLED_URL_SCHEMA)
    rules = mine_block_rules(labelled_df)
    assert collect_tuples(rules, "items", "support") == [
        (["host:free", "path:prize"], 3)
    ]
    classified_df = classify_urls(labelled_df, rules)
    assert set(collect_tuples(classified_df, "blocked", "verdict")) == {
        (True, BLOCK),
        (False, ALLOW),
    }
