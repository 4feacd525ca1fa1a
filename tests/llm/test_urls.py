import random
import re

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from slipwatch.llm.queries import url_verdicts
from slipwatch.llm.urls import RULE_SCHEMA, evaluate_urls
from slipwatch.sources.literals import create_local_df
from tests.llm.corpus import assert_equals_definition, write
from tests.support import assert_same_rows, collect_sorted_rows

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://example.net",
    "http://NET/",
    "HTTP://WWW.Example.NET/en/x",
    "http://example.net/EN/",
    "http://notexample.net/en/",
    "http://İ.example.com/de/?next=http://a.org/fr/",
    "http://a.org?/fr/",
    "http://a.org#/fr/",
    "http://a.net:80/",
    "http://a.net./",
    "http://a\n.org/fr/\n",
    "http://" + "a." * 20_000 + "org/fr" + "/b" * 20_000,
]


def match_longest_rule(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return host, path, *max(matching_rules, default=(None, "unlisted"))[-2:]


def test_sample_matches_sql_definition(spark, sample):
    result_df = url_verdicts(spark, sample)
    assert_equals_definition(result_df, sample, "pages", "url_verdicts")
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        node for node in ("Python", "Arrow", "NestedLoop", "html") if node in plan
    ]


def test_edge_case_rows_match_sql_definition(spark, tmp_path):
    urls = EDGE_CASE_URLS * 3
    ids = [*range(len(EDGE_CASE_URLS))] * 2 + [None] * len(EDGE_CASE_URLS)
    pages = pa.table({"page_id": ids, "url": urls, "host": ids, "rule": ids})
    folder = write(tmp_path, pages=pages)
    assert_equals_definition(
        url_verdicts(spark, folder), folder, "pages", "url_verdicts"
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20], ids=["shuffled", "broadcast"])
def test_prefix_collisions_and_host_skew_do_not_affect_verdicts(spark, broadcast_bytes):
    rng = random.Random(0)

    def random_host_and_path(max_labels):
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(2, max_labels))
        )
        return (
            host,
            ("/" + "".join(rng.choices("xy/", k=5)))[: rng.randint(0, max_labels + 2)],
        )

    rules = [
        (*random_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    urls = ["http://" + "".join(random_host_and_path(4)) for _ in range(800)] + [
        "http://a.b.c/x/y"
    ] * 400
    pages_df = create_local_df(spark, "page_id bigint, url string", enumerate(urls))
    rules_df = create_local_df(
        spark, RULE_SCHEMA, [*rules, (None, "/", "block"), ("a", "/", None)]
    )
    verdicts_df = evaluate_urls(
        pages_df, rules_df, "unlisted", prefix_bytes=1, broadcast_bytes=broadcast_bytes
    )
    expected = [
        (page_id, *match_longest_rule(url, rules)) for page_id, url in enumerate(urls)
    ]
    assert_same_rows(collect_sorted_rows(verdicts_df), expected)
    assert {row[-1] for row in expected} == {"allow", "block", "unlisted"}


def test_empty_rules_allow_all_and_malformed_rule_raises(spark):
    pages_df = create_local_df(
        spark, "page_id bigint, url string", [(1, "http://a.b/c")]
    )
    empty_rules_df = create_local_df(spark, RULE_SCHEMA)
    assert collect_sorted_rows(evaluate_urls(pages_df, empty_rules_df)) == [
        (1, "a.b", "/c", None, "allow")
    ]
    with pytest.raises(PySparkException, match="malformed URL rule: deny b /"):
        evaluate_urls(
            pages_df, create_local_df(spark, RULE_SCHEMA, [("b", "/", "deny")])
        )
