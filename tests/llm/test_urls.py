"""All URLs and rules in these tests are synthetic."""

import random
import re

from tabwright.llm.urls import VERDICTS, classify_urls, create_rule_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan

PAGE_SCHEMA = "page_id long, url string"
RULE_SCHEMA = "host string, path string, verdict string"


def compute_expected_verdict(url: str | None, rules: list[tuple]) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for rule_host, path_prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_url_classification_matches_brute_force(table):
    rng = random.Random(0)

    def generate_host(max_labels: int) -> str:
        return ".".join(
            rng.choices(["a", "ab", "a-b", "b", "é", ""], k=rng.randint(1, max_labels))
        )

    def generate_path(max_parts: int) -> str:
        return "/" + "".join(
            rng.choices(["/", "x", "y", ".", "\U0010ffff"], k=rng.randint(0, max_parts))
        )

    rules = [
        (
            generate_host(3),
            rng.choice(["", generate_path(2), generate_path(4), generate_path(4)]),
            rng.choice(VERDICTS),
        )
        for _ in range(300)
    ]
    urls = [
        f"http://{generate_host(5)}{rng.choice(['', generate_path(6)])}{rng.choice(['', '?/x', '#/x'])}"
        for _ in range(1500)
    ]
    urls += ["https://A.aB/x"] * 700 + [
        None,
        "",
        "a/x",
        "://",
        "x?y=http://É.a/X",
        "http://a:80/x",
        "http://a\n/x\n",
    ]
    urls += ["http://" + "a." * 5000 + "b/" + "x" * 100_000]
    pages = [*enumerate(urls), (0, urls[0]), (None, urls[1]), (None, urls[1])]
    result = classify_urls(
        with_conflicting_columns(table(PAGE_SCHEMA, pages)), table(RULE_SCHEMA, rules)
    )
    assert not re.search("Python|Arrow|Join", get_executed_plan(result))
    assert_same_rows(
        result,
        [(page_id, *compute_expected_verdict(url, rules)) for page_id, url in pages],
    )


def test_most_specific_rule_takes_precedence(spark, table):
    rules = create_rule_table(
        spark,
        {"com/": "allow", "Example.com/en/": "block", "www.example.com/en/": "allow"},
    )
    cases = [
        ("https://m.example.com/en/1", "example.com/en/", "block"),
        ("https://a.WWW.example.com/en/", "www.example.com/en/", "allow"),
        ("https://notexample.com/en/", "com/", "allow"),
        ("https://example.com/EN/", "com/", "allow"),
        ("https://example.com?next=/en/", None, "block"),
        ("https://example.com.org/en/", None, "block"),
    ]
    result = classify_urls(
        table(PAGE_SCHEMA, enumerate(url for url, _, _ in cases)),
        rules,
        default="block",
    )
    assert [row[3:] for row in sorted(result.collect())] == [case[1:] for case in cases]


def test_handles_edge_case_rules_and_empty_tables(spark, table):
    pages = table(PAGE_SCHEMA, [(1, "http://a/x"), (2, "http://b?")])
    rules = table(
        RULE_SCHEMA,
        [
            (None, "/", "block"),
            ("a", "/x", None),
            ("a", None, "block"),
            ("b", "?", "block"),
        ],
    )
    assert_same_rows(
        classify_urls(pages, rules),
        [(1, "a", "/x", "a", "block"), (2, "b", "", None, "allow")],
    )
    assert [
        row.verdict
        for row in classify_urls(pages, create_rule_table(spark, {})).collect()
    ] == ["allow"] * 2
    assert classify_urls(pages.limit(0), rules).count() == 0
