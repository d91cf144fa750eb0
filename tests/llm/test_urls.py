"""All hosts in these tests are fictional."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from landfall.llm import jobs
from landfall.llm.urls import MinedRule, classify_urls, mine_rules
from tests.comparing import sorted_tuples
from tests.made_up import read_rows

EXAMPLES_SCHEMA = "url string, blocked boolean"

LISTED_CASES = {
    "http://shop.com/a?b#c": ("shop.com", "/a", "com/", "allow"),
    "https://Blog.EXAMPLE.com/en/1": (
        "blog.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "https://example.com/en/": ("example.com", "/en/", "example.com/en/", "block"),
    "https://a.www.example.com/en/1": (
        "a.www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    "https://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
    "https://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
    "https://example.com?/en/": ("example.com", "", None, "allow"),
    "x://net/es/\n?u=http://a.com/": ("net", "/es/\n", "net/es/", "block"),
    "http://É.net:80/fr/": ("É.net:80", "/fr/", None, "allow"),
    "http://a.net/fr/"
    + "x/" * 20_000: ("a.net", "/fr/" + "x/" * 20_000, "net/fr/", "block"),
    "example.net/fr/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_longest_matching_list_rule_takes_precedence(table):
    actual = sorted(
        sorted_tuples(
            classify_urls(table("page_id", url=list(LISTED_CASES)), jobs.URL_LIST, [])
        )
    )
    assert [row[1:5] for row in actual] == list(LISTED_CASES.values())


def test_mined_rules_apply_when_no_list_rule_matches(table):
    mined_rules = [
        MinedRule(("host:win", "path:bonus"), 0.1, 1.0),
        MinedRule(("query:aff",), 0.1, 0.9),
    ]
    urls = [
        "http://big-WIN7.org/bonus?aff=1",
        "http://win.org/news",
        "http://bonus.org/win",
        "http://win.com/bonus",
    ]
    pages_df = table(
        "page_id", [0, 1, 2, 3, 4, 4, None], url=[*urls, *["http://a.org/?aff=2"] * 3]
    )
    assert sorted_tuples(
        classify_urls(pages_df, jobs.URL_LIST, mined_rules).select(
            "page_id", "verdict", "mined_rule"
        )
    ) == [
        (0, "block", "host:win path:bonus"),
        (1, "allow", None),
        (2, "allow", None),
        (3, "allow", "host:win path:bonus"),
        *((page_id, "block", "query:aff") for page_id in (4, 4, None)),
    ]


def test_rules_are_minimal_itemsets_meeting_support_and_confidence(spark):
    rng, examples, baskets = random.Random(3), [], []
    for i in range(600):
        site, tld, page = (
            rng.choice(names.split())
            for names in ("win bet news shop", "org info", "bonus a b")
        )
        blocked = rng.random() < (
            0.97 if site == "bet" or (site, page) == ("win", "bonus") else 0.1
        )
        examples.append((f"http://{site}.{tld}/{page}/{i}", blocked))
        baskets.append(({f"host:{site}", f"host:{tld}", f"path:{page}"}, blocked))
    expected = {}
    for size in (1, 2, 3):
        for tokens in {
            itemset
            for basket, _ in baskets
            for itemset in combinations(sorted(basket), size)
        }:
            labels = [blocked for basket, blocked in baskets if basket >= set(tokens)]
            is_minimal = not any(
                set(rule_tokens) < set(tokens) for rule_tokens in expected
            )
            if is_minimal and sum(labels) >= 12 and sum(labels) / len(labels) >= 0.9:
                expected[tokens] = MinedRule(
                    tokens, sum(labels) / 600, sum(labels) / len(labels)
                )
    assert expected.keys() == {("host:bet",), ("host:win", "path:bonus")}

    edge_cases = [examples[0], (None, True), ("http://bet.org/", None)]
    assert set(
        mine_rules(
            spark.createDataFrame(examples + edge_cases, EXAMPLES_SCHEMA),
            min_support=0.02,
        )
    ) == set(expected.values())


def test_long_shared_path_avoids_combinatorial_explosion(spark):
    path = "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    examples = [(f"http://x.org/{path}/{i}", True) for i in range(6)] + [
        ("http://x.org/", False)
    ] * 6
    rules = mine_rules(spark.createDataFrame(examples, EXAMPLES_SCHEMA))
    assert rules and all(
        len(rule.tokens) == 1 and rule.tokens[0].startswith("path:") for rule in rules
    )


def test_shared_query_string_does_not_mask_multi_token_rules(spark, table):
    query = "?utm_source=feed&utm_medium=mail&utm_campaign=spring&ref=x"
    examples = [(f"http://win.org/bonus/{i}{query}", True) for i in range(100)]
    examples += [(f"http://news.org/story/{i}{query}", False) for i in range(100)]
    examples += [
        (f"http://{page}/{i}", False)
        for page in ("win.org/story", "news.org/bonus")
        for i in range(200)
    ]
    rules = mine_rules(spark.createDataFrame(examples, EXAMPLES_SCHEMA))
    assert MinedRule(("host:win", "path:bonus"), 100 / 600, 1.0) in rules
    classified_df = classify_urls(
        table("page_id", url=[url for url, _ in examples]), [], rules
    )
    assert {
        row.page_id for row in classified_df.where("verdict = 'block'").collect()
    } == set(range(100))


def test_rules_for_long_and_short_urls_match_brute_force(spark):
    rng = random.Random(5)
    examples = []
    blocked_counts = Counter()
    total_counts = Counter()
    for i in range(300):
        segments = rng.sample("abcdefghijkl", rng.randint(2, 11))
        segments += ["twin"] * ("a" in segments)
        blocked = rng.random() < (0.97 if set("abc") <= set(segments) else 0.2)
        examples.append((f"http://x/{'/'.join(segments)}/{i}", blocked))
        basket = sorted(["host:x", *(f"path:{segment}" for segment in segments)])
        itemsets = [
            tokens
            for size in range(len(basket))
            for tokens in combinations(basket, size + 1)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * blocked)
    expected = []
    for tokens in sorted(blocked_counts, key=len):
        confidence = blocked_counts[tokens] / total_counts[tokens]
        if (
            blocked_counts[tokens] >= 5
            and confidence >= 0.9
            and not any(set(rule.tokens) < set(tokens) for rule in expected)
        ):
            expected.append(MinedRule(tokens, blocked_counts[tokens] / 300, confidence))
    assert ("path:b", "path:c", "path:twin") in {rule.tokens for rule in expected}
    assert sorted(
        mine_rules(spark.createDataFrame(examples, EXAMPLES_SCHEMA))
    ) == sorted(expected)


def test_rule_can_require_every_token_of_long_path(spark):
    path = "a/b/c/d/e/f/g/h/i"
    examples = [(f"http://x/{path}/{i}", True) for i in range(5)]
    examples += [
        (f"http://x/{path.replace(segment, '')}", False) for segment in path.split("/")
    ]
    tokens = tuple(f"path:{segment}" for segment in path.split("/"))
    assert mine_rules(spark.createDataFrame(examples, EXAMPLES_SCHEMA)) == [
        MinedRule(tokens, 5 / 14, 1.0)
    ]


def test_deeply_nested_paths_avoid_combinatorial_explosion(spark):
    segments = [a + b for a in "abcdefgh" for b in "abcdefgh"]
    examples = [(f"http://win/{'/'.join(segments)}/{i}", True) for i in range(6)] + [
        ("http://win/", False)
    ]
    examples += [
        (f"http://news/{'/'.join(segments[: depth + 1])}", False)
        for depth in range(len(segments))
    ]
    rules = mine_rules(spark.createDataFrame(examples, EXAMPLES_SCHEMA))
    assert [rule.tokens for rule in rules] == [
        ("host:win", f"path:{segment}") for segment in segments
    ]


def test_empty_tables(spark, table):
    assert mine_rules(spark.createDataFrame([], EXAMPLES_SCHEMA)) == []
    assert classify_urls(table("page_id", url=[]), [], []).count() == 0


def test_pages_inherit_label_from_matching_document(spark, table, documents):
    docs_df = documents(
        ["Salt & pepper\nmore", "Mixed views", "Mixed views", "Fine", None]
    )
    rows = [(0, 1, 1), (1, 0, 0), (2, 1, 0), (3, 1, 0), (4, 0, 1)]
    labels_df = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    markup = [
        f"<title>{title}</title>"
        for title in ("Salt &amp; pepper", "Mixed views", "Fine")
    ]
    pages_df = table(
        "page_id", url=["a", "b", "c", "http://d.net/fr/"], html=[*markup, None]
    )
    labelled_df = jobs.build_labelled_urls(pages_df, docs_df, labels_df).dropna()
    assert sorted_tuples(labelled_df) == [
        ("a", True),
        ("c", False),
        ("http://d.net/fr/", True),
    ]


def test_rejects_too_low_min_support(spark):
    with pytest.raises(ValueError, match="min_support"):
        mine_rules(spark.createDataFrame([], EXAMPLES_SCHEMA), min_support=1e-9)


def test_classifies_sample_pages(spark, sample_tables):
    rows_by_page_id = {
        row.page_id: row
        for row in jobs.filter_page_urls(spark, sample_tables).collect()
    }
    for page in read_rows(sample_tables, "pages"):
        row = rows_by_page_id.pop(page["page_id"])
        assert (row.host, row.path) == re.search(
            "://([^/?#]*)([^?#]*)", page["url"]
        ).groups()
        matching_rules = [
            r
            for r in jobs.URL_LIST
            if f".{row.host}".endswith(f".{r.host}") and row.path.startswith(r.path)
        ]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        fallback = (None, "block" if row.mined_rule else "allow")
        assert (row.rule, row.verdict) == (
            (rule.name, rule.verdict) if rule else fallback
        )
    assert not rows_by_page_id
