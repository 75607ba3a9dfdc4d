"""Tests for URL filtering. All URLs are synthetic."""

import hashlib
import random
from itertools import count

import pytest

from tests.llm import support
from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_same_rows
from tonemill.llm.url_filter import hash_rules, classify_urls

RULE_SCHEMA = "host STRING, path STRING, verdict STRING"
RULES = [
    ("org", "/", "allow"),
    ("Example.org", "/en/1", "block"),
    ("org", "/en/123456789", "allow"),
    ("bad.test", None, "block"),
    ("both.test", "/", "allow"),
    ("both.test", "/", "block"),
    (None, "/", "block"),
    ("", "", "block"),
    ("net", "/", "maybe"),
]
LONG_PATH = "/en/1" + "x" * 1_000_000

# (url, host, path, matched rule, verdict)
CASES = [
    (
        "https://example.org/en/17?a=/b#c",
        "example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    (
        "https://example.org/en/17?a=/b#c",
        "example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    (
        "HTTP://a.b.WWW.Example.ORG/en/1",
        "a.b.www.example.org",
        "/en/1",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
    ("http://notexample.org/en/1", "notexample.org", "/en/1", "org/", "allow"),
    (
        "http://example.org/en/123456789",
        "example.org",
        "/en/123456789",
        "example.org/en/1",
        "block",
    ),
    (
        "http://other.org/en/123456789",
        "other.org",
        "/en/123456789",
        "org/en/123456789",
        "allow",
    ),
    ("http://example.org?/en/1", "example.org", "", None, "allow"),
    ("http://example.org:80/en/1", "example.org:80", "/en/1", None, "allow"),
    ("http://É.net/?to=http://bad.test/", "É.net", "/", None, "allow"),
    ("x://www.bad.test#top", "www.bad.test", "", "bad.test", "block"),
    ("://both.test/\n", "both.test", "/\n", "both.test/", "block"),
    (
        f"http://example.org{LONG_PATH}",
        "example.org",
        LONG_PATH,
        "example.org/en/1",
        "block",
    ),
    ("file:///etc", "", "/etc", None, "allow"),
    ("bad.test/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.mark.parametrize("session", ["spark", "spark_beyond_limits"])
def test_longest_matching_rule_takes_precedence(request, session):
    spark = request.getfixturevalue(session)
    urls_df = with_conflicting_columns(
        table(spark, [case[:1] for case in CASES], "url STRING")
    ).selectExpr("*", "0 AS host")
    result_df = classify_urls(urls_df, hash_rules(table(spark, RULES, RULE_SCHEMA)))
    assert_same_rows(
        result_df, [(url, *support.CONFLICTING_COLUMNS, *rest) for url, *rest in CASES]
    )
    assert "Python" not in support.get_executed_plan(result_df)


def test_random_urls_match_brute_force_rule_scan(spark):
    rng = random.Random(7)

    def make_host_and_path(label_count: int, path_length: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "é", "c"], k=label_count))
        return host, ("/" + "".join(rng.choices("x1/", k=path_length)))[:path_length]

    rules = [
        (*make_host_and_path(rng.randint(1, 3), rng.randint(1, 4)), verdict)
        for verdict in ["allow", "block"] * 30
    ]
    url_parts = [
        make_host_and_path(rng.randint(1, 5), rng.randint(0, 7)) for _ in range(1500)
    ]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        url = f"http://{host.replace('a', rng.choice('aA'))}{path}{rng.choice(['', '?/x', '#/1'])}"
        expected.append((url, host, path, rule, verdict))
    assert 0.2 < sum(row[3] is None for row in expected) / len(expected) < 0.8

    urls_df = table(spark, [row[:1] for row in expected], "url STRING")
    assert_same_rows(
        classify_urls(urls_df, hash_rules(table(spark, rules, RULE_SCHEMA))), expected
    )


def test_hash_prefix_collision_does_not_cause_false_match(spark):
    hosts_by_prefix = {}
    for host in (f"h{i}.test" for i in count()):
        colliding_host = hosts_by_prefix.setdefault(
            hashlib.sha256(f"{host}#/".encode()).digest()[:4], host
        )
        if colliding_host != host:
            break
    urls_df = table(
        spark, [(f"http://{name}/",) for name in (host, colliding_host)], "url STRING"
    )
    result_df = classify_urls(
        urls_df, hash_rules(table(spark, [(colliding_host, "/", "block")], RULE_SCHEMA))
    )
    assert_same_rows(
        result_df.select("host", "verdict"),
        [(host, "allow"), (colliding_host, "block")],
    )


def test_empty_rules_use_default_verdict_and_empty_input_returns_no_rows(spark):
    empty_rules = hash_rules(table(spark, [], RULE_SCHEMA))
    assert (
        classify_urls(
            table(spark, [("http://a.org/",)], "url STRING"), empty_rules, "block"
        )
        .first()
        .verdict
        == "block"
    )
    assert classify_urls(table(spark, [], "url STRING"), empty_rules).collect() == []
