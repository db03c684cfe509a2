import random
from collections import Counter
from dataclasses import astuple

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from staylens.llm.queries import URL_RULES
from staylens.llm.urls import (
    UrlRule,
    fit_url_model,
    has_blocked_host_keyword,
    classify_urls,
    extract_lexical_features,
)
from tests.llm.support import (
    assert_collisions_resolved,
    random_text,
    with_colliding_columns,
)
from tests.support import make_dataframe

# All URLs in these tests are synthetic.
PAGE_SCHEMA = "page_id bigint, url string"
RULE_SCHEMA = "verdict string, host string, path string"
CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "http://a.com": ("a.com", "", None, "allow"),
    "http://com/x": ("com", "/x", "com/", "allow"),
    "HTTP://Shop.EXAMPLE.com/en/1?a#b": (
        "shop.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://É.net/fr/é\nx#/es/": ("É.net", "/fr/é\nx", "net/fr/", "block"),
    "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
    "x://a.org?u=http://b.net/es/": ("a.org", "", None, "allow"),
    "://a.net/es/"
    + "9" * 100_000: ("a.net", "/es/" + "9" * 100_000, "net/es/", "block"),
}


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_url_model(make_dataframe(spark, [], PAGE_SCHEMA), lit(1))


@pytest.mark.parametrize("as_table", [False, True])
def test_longest_matching_rule_takes_precedence(spark, untrained, as_table):
    rules = (
        make_dataframe(spark, list(map(astuple, URL_RULES)), RULE_SCHEMA)
        if as_table
        else URL_RULES
    )
    pages = make_dataframe(
        spark, [(None, url) for url in [*CASES, *CASES]], PAGE_SCHEMA
    )
    rows = classify_urls(
        with_colliding_columns(pages, "host", "verdict"), untrained, rules
    ).collect()
    actual = Counter((r.url, (r.host, r.path, r.rule, r.verdict)) for r in rows)
    assert actual == Counter(2 * list(CASES.items()))
    assert_collisions_resolved(rows, "host", "verdict")


def test_large_rule_table_matches_brute_force_lookup(spark, untrained):
    rng = random.Random(1)

    def random_host_and_path(depth_range, length_range):
        host = ".".join(rng.choices("abcd", k=rng.randint(*depth_range)))
        return host, "/" + "".join(rng.choices("xé/", k=rng.randint(*length_range)))

    def brute_force_lookup(host, path):
        matches = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matches, default=(0, 0, "allow", None))[2:]

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path((2, 3), (1, 4)))
        for _ in range(2000)
    ]
    pages = [
        (n, "http://" + "".join(random_host_and_path((1, 5), (0, 6))))
        for n in range(500)
    ]
    edge_case_rules = [rules[0], ("block", None, "/"), ("block", "Z", None)]
    pages = make_dataframe(spark, [*pages, (500, "x://a.z")], PAGE_SCHEMA)
    rules_df = make_dataframe(spark, rules + edge_case_rules, RULE_SCHEMA)
    *rows, last_row = sorted(classify_urls(pages, untrained, rules_df).collect())
    assert [(r.verdict, r.rule) for r in rows] == [
        brute_force_lookup(r.host, r.path) for r in rows
    ]
    assert len(rows) == 500 and (last_row.verdict, last_row.rule) == ("block", "z")


def test_empty_rule_table_matches_nothing_and_invalid_rules_raise(spark, untrained):
    pages = make_dataframe(spark, [(1, "http://a.org")], PAGE_SCHEMA)
    assert (
        classify_urls(pages, untrained, make_dataframe(spark, [], RULE_SCHEMA))
        .first()
        .rule
        is None
    )
    with pytest.raises(ValueError, match="2 rules"):
        classify_urls(
            pages,
            untrained,
            make_dataframe(spark, [("deny", "a", ""), (None, "a", "")], RULE_SCHEMA),
        )


def test_block_rule_wins_ties_and_empty_input_returns_no_rows(spark, untrained):
    rules = [UrlRule("allow", "a.org"), UrlRule("block", "a.org")]
    pages = make_dataframe(spark, [(1, "http://a.org")], PAGE_SCHEMA)
    assert classify_urls(pages, untrained, rules).first().verdict == "block"
    assert (
        classify_urls(make_dataframe(spark, [], PAGE_SCHEMA), untrained).collect() == []
    )
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("deny", "a.org")


def test_extracts_lexical_features():
    columns = (
        ["x", "https://a-b.org/12/ab?x=1&y&#z&q"],
        ["x", "a-b.org"],
        ["x", "/12/ab"],
    )
    features = extract_lexical_features(*(pa.array(column)[1:] for column in columns))
    expected = {"url_length": 32, "path_depth": 2, "host_depth": 1, "host_hyphens": 1}
    expected |= {"parameters": 2, "path_digit_share": 1 / 3, "path_entropy": 2.2516}
    assert {name: features[name][0] for name in expected} == pytest.approx(
        expected, abs=1e-4
    )


def test_held_out_predictions_match_labels(spark):
    rng = random.Random(0)

    def random_url(is_blocked):
        name = random_text(rng, 2).replace(" ", "")
        tld = rng.choice(["org", "info", "io"])
        path_and_query = (
            f"{random_text(rng, rng.randint(1, 3)).replace(' ', '/')}?page=2"
        )
        if is_blocked:
            return rng.choice(
                [
                    f"http://{rng.getrandbits(48):x}.{tld}/{path_and_query}",
                    f"http://{name}.{tld}/{path_and_query}&c=1&s=2&t=3",
                    f"http://{name}.top/{path_and_query}",
                ]
            )
        return f"http://{name}.{tld}/{path_and_query}"

    pages = make_dataframe(
        spark, [(n, random_url(n % 4 == 0)) for n in range(3000)], PAGE_SCHEMA
    )
    model = fit_url_model(
        pages.filter("page_id < 2000"), col("page_id") % 4 == 0, max_rows=1500
    )
    rows = classify_urls(pages.filter("page_id >= 2000"), model).collect()
    assert sum((row.verdict == "block") == (row.page_id % 4 == 0) for row in rows) > 980


def test_weak_labels_match_only_whole_words_in_host(spark):
    urls = [
        "http://Best-Casino7.org/",
        "http://roads.org/",
        "http://a.org/casino",
        None,
    ]
    labels = make_dataframe(spark, list(enumerate(urls)), PAGE_SCHEMA).select(
        has_blocked_host_keyword(col("url"))
    )
    assert [label for (label,) in labels.collect()] == [True, False, False, False]
