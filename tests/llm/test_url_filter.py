"""Tests for URL rules and blocklists. All URLs are synthetic."""

import pytest

from condolake.llm.url_filter import apply_url_rules
from tests.builders import row_multiset
from tests.llm.corpus import assert_extra_columns_unchanged, documents

RULE_SCHEMA = "host string, path string, verdict string"
RULES = [
    ("com", "/", "allow"),
    ("Example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("tie.test", "/a", "allow"),
    ("tie.test", "/a", "block"),
    ("any.test", None, "block"),
    (None, "/", "block"),
]
BLOCKED = [
    "http://bad.test/x?b=2&a=1",
    "http://bad.test/x?b=2&a=1",
    "https://ok.com/y",
    None,
    "z",
]
EXPECTED_VERDICTS = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "HTTP://A.EXAMPLE.com/en/É?q#f": (
        "a.example.com",
        "/en/É",
        "example.com/en/",
        "block",
    ),
    "http://www.example.com/en/1": (
        "www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "a://É\n.com/b://c\n": ("É\n.com", "/b://c\n", "com/", "allow"),
    "http://tie.test/about": ("tie.test", "/about", "tie.test/a", "block"),
    "http://x.any.test": ("x.any.test", "", "any.test", "block"),
    "https://WWW.bad.test:443/x/?a=1&utm_id=m&b=2#top": (
        "www.bad.test:443",
        "/x/",
        None,
        "block",
    ),
    "https://bad.test/x?a=1": ("bad.test", "/x", None, "allow"),
    "https://ok.com/y": ("ok.com", "/y", "com/", "allow"),
    "http://long.test" + "/a" * 50_000: ("long.test", "/a" * 50_000, None, "allow"),
}


@pytest.mark.parametrize("filter_bytes", [32, 1 << 20], ids=["saturated", "roomy"])
def test_filter_false_positives_do_not_affect_verdicts(
    spark, large_data_plans, filter_bytes
):
    urls = [*EXPECTED_VERDICTS, *["http://tie.test/about"] * 30]
    pages_df = documents(spark, urls, url=urls, verdict=["stale"] * len(urls))
    blocklist = BLOCKED + [f"http://filler.test/{i}" for i in range(2000)]
    rules_df = spark.createDataFrame(RULES, RULE_SCHEMA)
    rows = apply_url_rules(
        pages_df, rules_df, documents(spark, blocklist, url=blocklist), filter_bytes
    ).collect()
    actual = [(row.url, row.host, row.path, row.rule, row.verdict) for row in rows]
    assert row_multiset(actual) == row_multiset(
        (url, *EXPECTED_VERDICTS[url]) for url in urls
    )
    assert sum(row.listed for row in rows) == 2
    assert_extra_columns_unchanged(rows)


def test_allows_all_pages_without_rules_or_blocklist(spark):
    pages_df = documents(spark, [""], url=["http://a.test/"])
    result_df = apply_url_rules(pages_df, spark.createDataFrame([], RULE_SCHEMA))
    assert row_multiset(result_df, "rule", "verdict") == row_multiset([(None, "allow")])
