"""Test the Bloom filter cascade against exact membership, and URL rules against brute force."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from tallywick.llm.bloom_cascade import build_cascade
from tallywick.llm.queries import URL_RULES
from tallywick.llm.url_filter import apply_url_rules
from tests.helpers import assert_rows_equal
from tests.llm.corpus import preserves_conflicting_columns, with_conflicting_columns

RULES_SCHEMA = "verdict string, host string, path string"
LONG_HOST = "b." * 9999 + "net"
LONG_PATH = "/fr/" + "c/" * 9999

# Synthetic URLs with their expected host, path, matched rule and verdict.
URL_CASES = [
    (None, "", "", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://example.com?a=/en/", "example.com", "", None, "allow"),
    ("http://com/", "com", "/", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    (
        "HTTP://É.Example.COM/en/A#b?c",
        "É.example.com",
        "/en/A",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    (
        "x://a.www.example.com/en/\n",
        "a.www.example.com",
        "/en/\n",
        "www.example.com/en/",
        "allow",
    ),
    ("://a.net/es/http://b.com/", "a.net", "/es/http://b.com/", "net/es/", "block"),
    ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
    ("http://m.bad.org", "m.bad.org", "", None, "block"),
    ("http://notbad.org/", "notbad.org", "/", None, "allow"),
    ("http://bad.com/", "bad.com", "/", "com/", "allow"),
    (f"a://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "net/fr/", "block"),
]


def create_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_cascade_eliminates_bloom_filter_false_positives(spark):
    universe_df = spark.range(60_000).select(
        "id", F.col("id").cast("string").alias("key")
    )
    members_df = spark.range(0, 90_000, 7).select(
        F.col("id").cast("string").alias("key")
    )
    cascade = build_cascade(members_df.union(members_df), universe_df)
    is_member = F.col("id") % 7 == 0
    assert len(cascade.filters) >= 3
    assert (
        universe_df.filter(
            cascade.filters[0].might_contain(F.col("key")) != is_member
        ).count()
        > 100
    )
    assert universe_df.filter(cascade.contains(F.col("key")) != is_member).isEmpty()
    assert (
        sum(len(bloom.words) for bloom in cascade.filters) * 64
        < 16 * members_df.count()
    )
    with pytest.raises(ValueError, match="over 1000 bytes"):
        build_cascade(members_df, universe_df, max_bytes=1000)


def test_handles_edge_case_urls_without_join_or_shuffle(spark, capsys):
    invalid_rules = [(None, "org", "/"), ("block", None, "/"), ("block", "org", None)]
    invalid_rules.append(("ask", "org", "/"))
    result_df = apply_url_rules(
        with_conflicting_columns(
            create_urls_df(spark, [case[0] for case in URL_CASES * 2])
        ),
        spark.createDataFrame(URL_RULES * 2 + invalid_rules, RULES_SCHEMA),
        spark.createDataFrame([("Bad.org",), ("bad.com",), (None,)], "host string"),
    )
    assert preserves_conflicting_columns(result_df.collect())
    assert_rows_equal(
        result_df.select("url", "host", "path", "rule", "verdict"), URL_CASES * 2
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Exchange" not in plan


def test_longest_matching_rule_takes_precedence(spark):
    rng = random.Random(0)
    hosts = [
        ".".join(p)
        for n in (1, 2, 3)
        for p in itertools.product(["a", "b", "ab"], repeat=n)
    ]
    paths = [
        "",
        *(
            "/" + "".join(p)
            for n in range(4)
            for p in itertools.product("x/", repeat=n)
        ),
    ]
    rules = [
        tuple(map(rng.choice, (["allow", "block"], hosts, paths))) for _ in range(150)
    ]

    def compute_expected_row(host, path):
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for verdict, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        return host, path, rule, verdict

    host_path_pairs = list(itertools.product(hosts, paths))
    urls_df = create_urls_df(
        spark, [f"http://{host}{path}" for host, path in host_path_pairs]
    )
    result_df = apply_url_rules(urls_df, spark.createDataFrame(rules, RULES_SCHEMA))
    assert_rows_equal(
        result_df.drop("url"), itertools.starmap(compute_expected_row, host_path_pairs)
    )


def test_handles_empty_input_and_empty_rules(spark):
    assert (
        apply_url_rules(
            create_urls_df(spark, []), spark.createDataFrame(URL_RULES, RULES_SCHEMA)
        ).collect()
        == []
    )
    result_df = apply_url_rules(
        create_urls_df(spark, ["http://a.com/"]),
        spark.createDataFrame([], RULES_SCHEMA),
    )
    assert_rows_equal(result_df.select("rule", "verdict"), [(None, "allow")])
