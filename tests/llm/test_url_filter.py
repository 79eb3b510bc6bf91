"""Test site rules, and compare mined association rules with brute force. All URLs and labels are synthetic."""

import random
from collections import Counter
from functools import cache
from itertools import combinations

from pyspark.sql import functions as F

from kilnhouse.llm.association_rules import mine_rules
from kilnhouse.llm.corpus import read_corpus_table
from kilnhouse.llm.queries import SITE_RULES, url_verdicts
from kilnhouse.llm.url_filter import classify_urls, mine_url_rules
from tests.llm.corpora import collect_row_counts

EXPECTED_URL_DECISIONS = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "http://shop.com": ("shop.com", "", None, "allow"),
    "http://shop.com/?a=/b": ("shop.com", "/", "com/", "allow"),
    "HTTP://Blog.EXAMPLE.com/en/1#/x": (
        "blog.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "https://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "://net/fr/a\nb": ("net", "/fr/a\nb", "net/fr/", "block"),
    "x://É.net:80/es/?u=http://a.com/": ("É.net:80", "/es/", None, "allow"),
    "x://a.net#/es/": ("a.net", "", None, "allow"),
    "x://a.net/es/"
    + "y/" * 20_000: ("a.net", "/es/" + "y/" * 20_000, "net/es/", "block"),
}


def make_pages_df(spark, rows):
    conflicting_columns = (
        "host",
        "path",
        "rule",
        "verdict",
        "tokens",
        "token",
        "mined",
        "site",
        "label",
    )
    return spark.createDataFrame(rows, "page_id long, url string").withColumns(
        dict.fromkeys(conflicting_columns, F.lit("extra"))
    )


def reference_rules(examples, min_count, min_confidence):
    """Mine rules of every length by brute force, extending all but single-label itemsets, whose confidence is already 1."""
    baskets = [(set(tokens), label) for tokens, label in examples]
    vocabulary = set().union(*(tokens for tokens, _ in baskets))

    @cache
    def count_labels(itemset):
        return Counter(label for tokens, label in baskets if itemset <= tokens)

    def compute_confidence(itemset, label):
        return (
            count_labels(itemset)[label] / count_labels(itemset).total()
            if itemset
            else 0
        )

    candidates, frontier = set(), {frozenset([token]) for token in vocabulary}
    while frontier:
        candidates |= frontier
        frontier = {
            itemset | {token}
            for itemset in frontier
            if len(count_labels(itemset)) > 1
            for token in vocabulary - itemset
        }
    return {
        (itemset, label): (count / len(examples), compute_confidence(itemset, label))
        for itemset in candidates
        for label, count in count_labels(itemset).items()
        if count >= min_count and compute_confidence(itemset, label) >= min_confidence
        if all(
            compute_confidence(itemset - {token}, label)
            < compute_confidence(itemset, label)
            for token in itemset
        )
    }


def test_classifies_every_row_by_longest_matching_site_rule(spark):
    rows = [*enumerate(EXPECTED_URL_DECISIONS), *[(None, "http://shop.com/?a=/b")] * 2]
    empty_rules = mine_url_rules(
        spark.createDataFrame([("x://a.net/", None)], "url string, unwanted boolean")
    )
    classified_df = classify_urls(make_pages_df(spark, rows), SITE_RULES, empty_rules)
    assert collect_row_counts(classified_df, *classified_df.columns[:5]) == Counter(
        (page_id, *EXPECTED_URL_DECISIONS[url]) for page_id, url in rows
    )


def test_mined_rules_match_brute_force_with_frequent_large_basket(spark):
    rng = random.Random(0)
    tokens = [f"t{i}" for i in range(26)]
    baskets = [rng.sample(tokens[:14], rng.randint(0, 6)) for _ in range(300)]
    examples = [
        (basket, "ab"[{"t1", "t2"} <= set(basket) or rng.random() < 0.25])
        for basket in baskets
    ]
    examples += [(tokens, "b")] * 20
    rules = mine_rules(
        spark.createDataFrame(examples, "tokens array<string>, label string"),
        0.02,
        8,
        0.8,
    ).collect()
    actual = {
        (frozenset(rule.antecedent), rule.label): (rule.support, rule.confidence)
        for rule in rules
    }
    assert len(actual) == len(rules) and {len(itemset) for itemset, _ in actual} == {
        1,
        2,
        3,
        4,
        5,
    }
    assert actual == reference_rules(examples, 8, 0.8)


def test_long_itemset_blocks_url_when_its_subsets_do_not(spark):
    words = ["free", "bets", "news", "tips", "shop"]
    urls = [
        "http://a.org/" + "/".join(itemset)
        for size in (5, 4)
        for itemset in combinations(words, size)
    ]
    labelled = [(url, url == urls[0]) for url in urls] * 12
    rules = mine_url_rules(
        spark.createDataFrame(labelled, "url string, unwanted boolean")
    )
    classified_rows = (
        classify_urls(make_pages_df(spark, list(enumerate(urls))), SITE_RULES, rules)
        .orderBy("page_id")
        .collect()
    )
    assert [row.verdict for row in classified_rows] == ["block", *["allow"] * 5]
    assert set(classified_rows[0].mined_rule) == {f"path:{word}" for word in words}


def test_mined_rule_blocks_unseen_urls_unless_site_rule_matches(spark):
    rng = random.Random(1)

    def make_example():
        words = rng.sample(["free", "bets", "news", "tips", "shop"], 2)
        return f"http://{words[0]}-{words[1]}.org/{rng.getrandbits(30)}", set(
            words
        ) == {"free", "bets"}

    labelled = [
        (url, unwanted != (rng.random() < 0.03))
        for url, unwanted in (make_example() for _ in range(600))
    ]
    held_out = [*(make_example() for _ in range(200)), ("http://free-bets.com/", False)]
    rules = mine_url_rules(
        spark.createDataFrame(labelled, "url string, unwanted boolean")
    )
    classified_df = classify_urls(
        make_pages_df(
            spark, [(page_id, url) for page_id, (url, _) in enumerate(held_out)]
        ),
        SITE_RULES,
        rules,
    )
    assert [
        row.verdict == "block" for row in classified_df.orderBy("page_id").collect()
    ] == [unwanted for _, unwanted in held_out]


def test_url_verdicts_classifies_each_page_once(spark, medium_dir):
    classified_df = url_verdicts(spark, medium_dir).filter(
        "verdict IN ('allow', 'block')"
    )
    assert collect_row_counts(classified_df, "page_id") == collect_row_counts(
        read_corpus_table(spark, medium_dir, "pages"), "page_id"
    )
