"""Tests for URL filtering. All URLs and rules are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from tests.compare import get_query_plan, collect_sorted_rows
from viewtally.llm import bloom_cascade
from viewtally.llm.bloom_cascade import BloomCascade
from viewtally.llm.url_filter import RULE_SCHEMA, apply_url_rules

PAGE_SCHEMA = "page_id bigint, url string"
RULES = [
    ("test", "/", "block"),
    ("Site.test", "/en/", "allow"),
    ("site.test", "/en/", "allow"),
    ("a.example", "/", "allow"),
    ("example", "/xy", "block"),
    ("both.example", None, "allow"),
    ("both.example", "", "block"),
    ("tes", "t/en/", "allow"),
    (None, "/", "block"),
    ("invalid", "/", None),
]
URL_CASES = [
    (
        "http://WWW.Site.TEST/en/A?x=/#y",
        "www.site.test",
        "/en/A",
        "site.test/en/",
        "allow",
    ),
    ("http://othersite.test/en/", "othersite.test", "/en/", "test/", "block"),
    ("http://site.test/EN/", "site.test", "/EN/", "test/", "block"),
    ("http://site.test?/en/", "site.test", "", None, "allow"),
    ("x://test/" + "long" * 100_000, "test", "/" + "long" * 100_000, "test/", "block"),
    ("http://contest/", "contest", "/", None, "allow"),
    ("http://a.example/xyz", "a.example", "/xyz", "a.example/", "allow"),
    (
        "http://É.example/xy\n://test/",
        "É.example",
        "/xy\n://test/",
        "example/xy",
        "block",
    ),
    ("http://both.example", "both.example", "", "both.example", "block"),
    ("http://invalid/", "invalid", "/", None, "allow"),
    ("site.test/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_bloom_cascade_is_exact_over_its_universe(spark):
    universe_df = spark.range(200_000).selectExpr(
        "id", "concat('key ', id % 100000) AS key"
    )
    cascade = BloomCascade.of(
        spark.range(0, 120_000, 20).selectExpr("concat('key ', id) AS key"), universe_df
    )
    assert len(cascade.levels) > 2
    assert sum(8 * len(level.words) for level in cascade.levels) < 2 * 6_000
    assert (
        universe_df.filter(
            cascade.holds(F.col("key")) != (F.col("id") % 20 == 0)
        ).count()
        == 0
    )


def test_rejects_filter_over_size_limit(spark, monkeypatch):
    monkeypatch.setattr(bloom_cascade, "MAX_FILTER_BYTES", 100)
    keys_df = spark.range(1_000).selectExpr("string(id) AS key")
    with pytest.raises(ValueError):
        BloomCascade.of(keys_df, keys_df)


def test_applies_longest_matching_rule_without_joins_or_python_udfs(table):
    pages_df = table(
        [(page_id, case[0]) for page_id, case in enumerate(URL_CASES)] * 2, PAGE_SCHEMA
    )
    result_df = apply_url_rules(pages_df, table(RULES, RULE_SCHEMA))
    expected = [
        (page_id, *case[1:], "extra")
        for page_id, case in enumerate(URL_CASES)
        for _ in range(2)
    ]
    assert (
        collect_sorted_rows(
            result_df, "page_id", "host", "path", "rule", "verdict", "key"
        )
        == expected
    )
    assert not re.search("Join|Exchange|Python|Arrow", get_query_plan(result_df))


def test_empty_tables(table):
    assert (
        collect_sorted_rows(
            apply_url_rules(table([], PAGE_SCHEMA), table(RULES, RULE_SCHEMA))
        )
        == []
    )
    unmatched_df = apply_url_rules(
        table([(1, "http://site.test/")], PAGE_SCHEMA),
        table([], RULE_SCHEMA),
        default="block",
    )
    assert collect_sorted_rows(unmatched_df, "rule", "verdict") == [(None, "block")]
