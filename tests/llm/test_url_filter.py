"""Test the URL filter against a brute-force reference that checks every rule on every URL."""

import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from spanline.llm.url_filter import BlockedBloomFilter, canonicalize_url, classify_urls
from tests.llm.corpus import row_multiset, edge_case_rows, with_conflicting_columns

RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "a.example.org", "/en/12"),
    ("block", "com", "/de/"),
    ("allow", "b.com", "/d"),
    ("allow", "tie.net", ""),
    ("block", "tie.net", ""),
]
HOSTS = [
    "org",
    "Example.ORG",
    "a.example.org",
    "notexample.org",
    "example.org:80",
    "a.b.com",
]
HOSTS += ["É.net", "tie.net", ""]
PATHS = [
    "",
    "/",
    "/es",
    "/es/x?y#z",
    "/ES/",
    "/en/1",
    "/en/123",
    "/de/",
    "?q=/de/",
    "#/es/",
]


def tables(spark, rows, rules, blocklist):
    return (
        with_conflicting_columns(
            spark.createDataFrame(rows, "page_id bigint, url string")
        ),
        spark.createDataFrame(rules, "verdict string, host string, path string"),
        spark.createDataFrame([(url,) for url in blocklist], "url string"),
    )


def brute_force_verdict(page_id, url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(rule_host + rule_path), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in RULES
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    is_blocklisted = host in ("É.net", "org") and path in ("/es", "/en/1")
    _, verdict, rule = max(
        matching_rules, default=(0, "block" if is_blocklisted else "allow", None)
    )
    return page_id, host, path, rule, verdict, is_blocklisted


@pytest.mark.parametrize("saturated", [False, True])
def test_verdicts_are_exact_even_with_saturated_bloom_filter(
    spark, request, written_plans, saturated
):
    if saturated:
        request.getfixturevalue("as_if_large")
    urls = [f"https://{host}{path}" for host, path in product(HOSTS, PATHS)]
    urls += [
        "example.org/es/",
        "a://b.com/de/://org/",
        "http://org/" + "long\n" * 50_000,
    ]
    rows = [
        *enumerate(urls),
        (0, "http://com/de/"),
        *edge_case_rows(1_000, "ftp://tie.net/x"),
    ]
    blocklist = [
        f"http://www.{host}{path}/"
        for host in ("É.net", "org")
        for path in ("/es", "/en/1")
    ]
    blocklist += [None, "", *(f"http://other.test/{k}" for k in range(2_000))]
    rules = [
        *RULES,
        *RULES[:2],
        (None, "net", "/"),
        ("block", None, "/"),
        ("block", "", ""),
    ]
    result_df = classify_urls(
        *tables(spark, rows, rules, blocklist), bits_per_key=0 if saturated else 16
    )
    assert row_multiset(result_df.collect()) == row_multiset(
        brute_force_verdict(*row) for row in rows
    )
    assert not re.search(
        "EvalPython|InArrow|InPandas|Cartesian|NestedLoop", "".join(written_plans)
    )
    assert ("ShuffledHashJoin" in "".join(written_plans)) == saturated


def test_url_variants_share_a_canonical_url(spark):
    variants = [
        "HTTPS://www.Shop.test:443/a//b/?y=2&utm_source=feed&x=1#top",
        "http://user@shop.test./a/./b?x=1&&y=2",
    ]
    urls_df = spark.createDataFrame(
        [(url,) for url in [*variants, "shop.test/a"]], "url string"
    )
    actual = [
        row[0] for row in urls_df.select(canonicalize_url(F.col("url"))).collect()
    ]
    assert actual == ["shop.test/a/b?x=1&y=2", "shop.test/a/b?x=1&y=2", None]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(120_000).selectExpr("id", "string(id) AS key")
    candidates_df = BlockedBloomFilter.of(keys_df.where("id < 20000")).possible_hits(
        keys_df
    )
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000 and 0 < false_positives < 500


def test_empty_tables(spark):
    assert classify_urls(*tables(spark, [], RULES, ["http://a.test"])).collect() == []
    unlisted_df = classify_urls(*tables(spark, [(1, "http://a.test/b")], [], []))
    assert unlisted_df.collect() == [(1, "a.test", "/b", None, "allow", False)]
