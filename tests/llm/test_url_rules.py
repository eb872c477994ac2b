"""URL rule mining and classification tests. All URLs and labels are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations, product
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from featuresieve.llm.queries import SITE_RULES, url_verdicts
from featuresieve.llm.url_rules import (
    MiningSettings,
    SiteRule,
    classify_urls,
    mine_rules,
)
from featuresieve.sources.workspace import checkpoint
from tests.llm.support import make_random_text, read_table_rows
from tests.support import make_df, get_query_plan

LABELLED_URLS_SCHEMA = "url string, unwanted boolean"
URL_LIST_SCHEMA = "verdict string, host string, path string"


def make_labelled_urls(seed: int, n_urls: int) -> list[tuple]:
    """Generate URLs labelled unwanted if they contain "casino", or both "free" and "pills"."""
    rng, rows = random.Random(seed), []
    for i in range(n_urls):
        host = rng.choice(["news", "shop", "free", "wiki", "casino"])
        topic = rng.choice(["sport", "pills", "books", "maps"])
        unwanted = host == "casino" or (host, topic) == ("free", "pills")
        rows.append((f"https://{host}.example.net/{topic}/{i}", unwanted))
    return rows


def mine_reference_rules(
    rows: list[tuple], min_count: int, min_confidence: float
) -> list[tuple]:
    """Mine rules by brute force, counting every subset of each URL's tokens."""
    totals, hits = Counter(), Counter()
    for url, unwanted in rows:
        parts = zip(("host", "path", "query"), urlsplit(url)[1:4])
        tokens = {
            f"{name}:{word}"
            for name, part in parts
            for word in re.findall("[a-z]{2,}", part)
        }
        subsets = [
            s for n in range(len(tokens)) for s in combinations(sorted(tokens), n + 1)
        ]
        totals.update(subsets)
        hits.update((subset, "block" if unwanted else "allow") for subset in subsets)
    rules = []
    for (tokens, verdict), count in hits.items():
        confidence = count / totals[tokens]
        subset_confidences = (
            hits[s, verdict] / totals[s]
            for s in combinations(tokens, len(tokens) - 1)
            if s
        )
        if count >= min_count and min_confidence <= confidence > max(
            subset_confidences, default=0
        ):
            rarest_token = min(tokens, key=lambda token: totals[(token,)])
            rules.append(
                (list(tokens), verdict, confidence, count / len(rows), rarest_token)
            )
    return sorted(rules)


@pytest.fixture(scope="module")
def mined(spark):
    rows = make_labelled_urls(1, 900)
    noisy_rows = [
        (url, unwanted != (n % 29 == 0)) for n, (url, unwanted) in enumerate(rows)
    ]
    edge_cases = [
        (None, True),
        ("https://wiki.net/", None),
        *[("http://wiki.net/maps", True)] * 500,
    ]
    return checkpoint(
        mine_rules(make_df(spark, noisy_rows + edge_cases, LABELLED_URLS_SCHEMA))
    )


def test_mined_rules_classify_unseen_urls(spark, mined, either_join, capsys):
    classified_df = classify_urls(
        make_df(spark, make_labelled_urls(2, 300), LABELLED_URLS_SCHEMA), [], mined
    )
    rows = classified_df.collect()
    assert len(rows) == 300 and all(
        (row.verdict == "block") == row.unwanted for row in rows
    )
    assert "host:free path:pills" in {row.mined_rule for row in rows}
    assert "Python" not in get_query_plan(classified_df, capsys)


def test_rules_meet_thresholds_and_exclude_redundant_tokens(mined):
    for rule in mined.collect():
        assert rule.confidence >= 0.8 and rule.support * 902 >= 10 - 1e-9
        assert rule.rarest_token in rule.tokens and "host:net" not in rule.tokens


def test_rule_count_is_bounded_with_many_common_tokens(spark):
    path = make_random_text(1, 60).replace(" ", "/")
    hosts = ["bad", "ok"] * 20
    rows = [
        (f"http://{host}.net/{path}/{n}", host == "bad") for n, host in enumerate(hosts)
    ]
    rules_df = mine_rules(make_df(spark, rows, LABELLED_URLS_SCHEMA))
    actual = sorted(rules_df.select("tokens", "verdict").collect())
    assert actual == [(["host:bad"], "block"), (["host:ok"], "allow")]


def test_rules_for_long_urls_match_brute_force(spark):
    rng = random.Random(4)
    words = make_random_text(2, 13).split()
    rows = []
    for i in range(40):
        path = rng.sample(words, 9)
        unwanted = (set(words[:2]) <= set(path)) != (i % 13 == 0)
        rows.append(
            (f"x://dl.net/{'/'.join(path)}/{i}" + "?ref=ad" * (i % 2), unwanted)
        )
    rules_df = mine_rules(
        make_df(spark, rows, LABELLED_URLS_SCHEMA), MiningSettings(min_examples=7)
    )
    expected = mine_reference_rules(rows, 7, 0.8)
    assert sorted(map(tuple, rules_df.collect())) == expected
    assert {len(rule[0]) for rule in expected} >= {2, 3, 4}


def test_token_shared_with_long_allowed_urls_yields_no_block_rule(spark):
    path = make_random_text(1, 10).replace(" ", "/")
    rows = [(f"x://dl.net/{n}", True) for n in range(20)]
    rows += [(f"x://dl.net/{path}/{n}", False) for n in range(60)]
    rules = mine_rules(make_df(spark, rows, LABELLED_URLS_SCHEMA)).collect()
    assert {rule.verdict for rule in rules} == {"allow"}
    assert sorted(map(tuple, rules)) == mine_reference_rules(rows, 10, 0.8)


def test_finds_predictive_pair_among_many_cooccurring_tokens(spark):
    words = make_random_text(1, 60).split()
    rows = [(f"x://other.net/{word}", False) for word in words]
    for host, topic, n in product(["free", "shop"], ["pills", "maps"], range(10)):
        url = f"x://{host}.net/{'/'.join(words)}/{n}?{topic}"
        rows.append((url, (host, topic) == ("free", "pills")))
    rules_df = mine_rules(make_df(spark, rows, LABELLED_URLS_SCHEMA)).filter(
        "verdict = 'block'"
    )
    assert [rule.tokens for rule in rules_df.collect()] == [
        ["host:free", "query:pills"]
    ]


def test_applies_longest_matching_site_rule_and_classifies_edge_case_urls(spark, mined):
    long_path = "/es/" + "x/" * 50_000
    cases = {
        "http://Casino.Example.ORG/en/2?x#y": (
            "casino.example.org",
            "/en/2",
            "org/",
            "allow",
        ),
        "x://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
        f"x://a.example.org{long_path}": (
            "a.example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        "x://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "x://a.com/de/?to=y://b.com/fr/": ("a.com", "/de/", "com/de/", "block"),
        "x://a.com/DE/": ("a.com", "/DE/", None, "allow"),
        "x://\u00c9.org#/": ("\u00c9.org", "", None, "allow"),
        "x://casino.net": ("casino.net", "", None, "block"),
        "casino.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = make_df(spark, [[url] for url in cases] * 2, "url string")
    pages_df = pages_df.withColumns({"tokens": F.lit("own"), "Host": F.lit(1)})
    rows = classify_urls(pages_df, SITE_RULES, mined).collect()
    assert len(rows) == 2 * len(cases) and {row.url: row[2:6] for row in rows} == cases
    assert {row.tokens for row in rows} == {"own"}


def test_site_rules_as_dataframe_match_site_rules_as_list(
    spark, mined, either_join, capsys
):
    hosts = [
        "org",
        "a.org",
        "B.a.org",
        "c.b.a.org",
        "ba.org",
        "casino.net",
        "\u00c9.org",
        "org.",
    ]
    paths = ["", "/", "/x", "/x/", "/x/y", "/\U0001f600"]
    rules = random.Random(3).sample(
        list(product(["allow", "block"], hosts[:-1], paths)), 24
    )
    invalid_rules = [
        ("block", None, "/"),
        (None, "org", "/x/y"),
        ("ask", "org", "/x/y"),
    ]
    unmatched_rules = [("block", "a.org", f"/page/{n}") for n in range(2000)]
    rule_rows = (
        [(verdict, host, path or None) for verdict, host, path in rules * 2]
        + invalid_rules
        + unmatched_rules
    )
    urls = [
        f"x://{host}{path}"
        for host, path in product([*hosts, "d." * 9999 + "a.org"], paths)
    ]
    pages_df = make_df(
        spark, [(url, "own") for url in [*urls, *urls, None]], "url string, site string"
    )

    classified_df = classify_urls(
        pages_df, make_df(spark, rule_rows, URL_LIST_SCHEMA), mined
    )
    expected = classify_urls(
        pages_df, [SiteRule(*rule) for rule in rules], mined
    ).collect()
    assert sorted(classified_df.collect(), key=str) == sorted(expected, key=str)
    assert len({row.rule for row in expected}) > 10 and "Python" not in get_query_plan(
        classified_df, capsys
    )


def test_empty_site_rules_fall_back_to_mined_rules(spark, mined):
    pages_df = make_df(spark, [["x://casino.net/"]], "url string")
    (row,) = classify_urls(
        pages_df, make_df(spark, [], URL_LIST_SCHEMA), mined
    ).collect()
    assert (row.rule, row.verdict) == (None, "block")


def test_empty_input_yields_no_rules_or_verdicts(spark):
    empty_df = make_df(spark, [], LABELLED_URLS_SCHEMA)
    rules_df = mine_rules(empty_df)
    assert (
        rules_df.collect() == []
        and classify_urls(empty_df, SITE_RULES, rules_df).collect() == []
    )


def test_url_verdicts_classifies_every_page(spark, sample_data):
    urls = {
        page["page_id"]: urlsplit(page["url"])
        for page in read_table_rows(sample_data, "pages")
    }
    rows = url_verdicts(spark, sample_data).collect()
    assert {row[:3] for row in rows} == {
        (page_id, url.netloc, url.path) for page_id, url in urls.items()
    }
    assert {row.verdict for row in rows} == {"allow", "block"}
