"""Tests comparing the URL filter's range join with brute-force rule matching. All URLs are synthetic."""

import random

from curbside.execution import create_local_dataframe
from curbside.llm.queries import URL_RULES
from curbside.llm.url_filter import (
    ALLOW,
    BLOCK,
    evaluate_url_rules,
    filter_allowed_pages,
)
from tests.compare import assert_same_rows
from tests.llm import brute_force


def run_url_filter(spark, urls, rules, **options):
    pages = create_local_dataframe(spark, enumerate(urls), "page_id bigint, url string")
    return evaluate_url_rules(
        pages,
        create_local_dataframe(
            spark, rules, "host string, path string, verdict string"
        ),
        **options,
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.ORG/en/12?x=/es/#y": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://example.org?u=http://a.com/de/": ("example.org", "", None, ALLOW),
        "http://a.com/DE/": ("a.com", "/DE/", None, ALLOW),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, ALLOW),
        "://É.com/de/\n": ("É.com", "/de/\n", "com/de/", BLOCK),
        "example.org/es/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    assert_same_rows(
        run_url_filter(spark, expected, URL_RULES),
        [(page_id, *row) for page_id, row in enumerate(expected.values())],
    )


def test_nested_rules_apply_across_range_boundaries_with_host_skew(spark):
    rng = random.Random(7)

    def generate_host(max_labels):
        return ".".join(
            rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )

    def generate_path(max_chars):
        return rng.choice(
            [
                "",
                *[
                    "/"
                    + "".join(
                        rng.choices("xy/ \U0010ffff", k=rng.randint(0, max_chars))
                    )
                ]
                * 4,
            ]
        )

    rules = [
        (generate_host(3), generate_path(3), rng.choice([ALLOW, BLOCK]))
        for _ in range(300)
    ]
    urls = [f"http://{generate_host(5)}{generate_path(6)}" for _ in range(1_500)] + [
        "http://ab.a/x"
    ] * 700
    expected = [
        (page_id, *brute_force.url_verdict(url, rules))
        for page_id, url in enumerate(urls)
    ]
    assert_same_rows(run_url_filter(spark, urls, rules), expected)


def test_edge_case_rules_and_default_verdict(spark):
    rules = [("A.net", None, ALLOW), (None, "/", BLOCK), ("b.net", "/", None)]
    rules += [("c.net", "/", ALLOW), ("c.net", "/", BLOCK)]
    result = run_url_filter(
        spark,
        ["http://x.a.net", "http://b.net/", "http://c.net/"],
        rules,
        default="review",
    )
    assert_same_rows(
        result.select("rule", "verdict"),
        [("a.net", ALLOW), (None, "review"), ("c.net/", BLOCK)],
    )
    assert run_url_filter(spark, ["http://b.net/"], []).first().verdict == ALLOW


def test_filter_keeps_only_allowed_pages_and_preserves_columns(spark):
    rows = [
        (1, "http://a.com/de/", "x"),
        (1, "http://a.com/fr/", "y"),
        (None, None, "z"),
        (None, None, "z"),
    ]
    pages = create_local_dataframe(
        spark, rows, "page_id bigint, url string, rule string"
    )
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    assert_same_rows(filter_allowed_pages(pages, rules), rows[1:])
    assert_same_rows(filter_allowed_pages(pages, rules, default=BLOCK), rows[1:2])
