"""URL filter decisions match a brute-force check of every rule against every URL."""

import random
import re
import string
from collections import Counter

from tests.llm.corpus import create_df, with_conflicting_columns
from tests.support import session_options
from tillproof.llm.url_filter import apply_url_rules

# Synthetic URLs for testing.
EDGE_CASE_URLS = [
    None,
    "",
    "a.b/x",
    "://",
    "http://A.B",
    "http://a.b?x=/x",
    "http://a.b#/x",
    "http://aa.b/x",
    "http://.a.b/x",
    "http://a.b./x",
    "http://a.b:80/x",
    "http://É.b/é😀\n/x",
    "x?y=http://b.a/x://a.b/",
    "http://" + "a." * 3000 + "b/" + "x/" * 50_000,
]


def expected_row(page_id, url, rules):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = host.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return page_id, host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def collect_url_decisions(spark, pages, rules, **options) -> Counter:
    pages = with_conflicting_columns(
        create_df(spark, pages, "page_id long, url string")
    )
    rules = create_df(spark, rules, "host string, path string, verdict string")
    return Counter(map(tuple, apply_url_rules(pages, rules, **options).collect()))


def test_deeply_nested_rules_and_skewed_urls_across_many_partitions(spark):
    rng = random.Random(9)

    def random_host():
        return ".".join(rng.choices(["a", "b", "a-b"], k=rng.randrange(1, 5)))

    def random_path():
        return rng.choice(["", "/" + "".join(rng.choices("x/é", k=rng.randrange(5)))])

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    urls = [
        f"https://{random_host()}{random_path()}{rng.choice(['', '?q', '#f'])}"
        for _ in range(1500)
    ] + ["http://b.a/x/x"] * 700
    pages = [*enumerate(urls + EDGE_CASE_URLS), (None, "http://a.b/"), (0, urls[0])]
    with session_options(spark, {"spark.sql.shuffle.partitions": "23"}):
        assert collect_url_decisions(spark, pages, rules) == Counter(
            expected_row(*page, rules) for page in pages
        )


def test_malformed_rules_and_default_verdict(spark):
    rules = [("A.b", None, "allow"), (None, "/", "allow"), ("c", "/", None)]
    decisions = collect_url_decisions(
        spark, [(1, "http://a.b"), (2, "http://c/")], rules, default="block"
    )
    assert set(decisions) == {
        (1, "a.b", "", "a.b", "allow"),
        (2, "c", "/", None, "block"),
    }


def test_empty_rules_and_empty_pages(spark):
    assert set(collect_url_decisions(spark, [(1, "http://a/")], [])) == {
        (1, "a", "/", None, "allow")
    }
    assert not collect_url_decisions(spark, [], [("a", "/", "block")])
