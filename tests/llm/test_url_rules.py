"""Tests for URL rules against a brute-force reference. All hosts are fictitious."""

from __future__ import annotations

import re
from random import Random

import pytest

from tallyhouse.llm import queries, sql
from tallyhouse.llm.url_rules import apply_url_rules
from tests.llm.texts import assert_matches_sql, with_conflicting_columns
from tests.rows import create_df, values

EDGE_CASE_URLS = (
    None,
    "",
    "a.b/x",
    "://",
    "HTTP://A.B",
    "http://É.A/x?y=http://b/#z",
    "http://a:80/x",
    "http://a./x",
    "http://a/\U0010ffff\nx",
    "http://" + "a." * 5000 + "b/" + "x" * 100_000,
)


def brute_force_url_verdict(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)|$", url or "").groups("")
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + path_prefix), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "review", None))
    return host, path, rule, verdict


@pytest.mark.usefixtures("as_if_large")
def test_verdicts_match_brute_force_for_nested_rules_skewed_host_and_edge_cases(spark):
    rng = Random(1)

    def generate_host_and_path(max_labels):
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(rng.choices("x/é", k=rng.randrange(4)))

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(70)
    ]
    urls = [*EDGE_CASE_URLS, *["http://a.a/x/"] * 200]
    urls += ["https://" + "".join(generate_host_and_path(4)) for _ in range(400)]
    rows = [(None, urls[-1]), *enumerate(urls)]
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id long, url string", *rows, *rows[:5])
    )
    invalid_rules = [(None, "/", "block"), ("", "/", "block"), ("a", "/xxxx", None)]
    schema_ddl = "host string, path string, verdict string"
    rules_df = create_df(
        spark, schema_ddl, *rules, *rules[:3], ("A.b", None, "block"), *invalid_rules
    )
    rules.append(("a.b", "", "block"))
    expected = [
        (page_id, url, *brute_force_url_verdict(url, rules)) for page_id, url in rows
    ]
    assert values(apply_url_rules(pages_df, rules_df, default="review")) == expected


def test_uses_default_verdict_when_there_are_no_rules(spark):
    pages_df = create_df(spark, "page_id long, url string", (1, "http://a/x"))
    verdicts_df = apply_url_rules(
        pages_df, create_df(spark, "host string, path string, verdict string")
    )
    assert values(verdicts_df, "rule", "verdict") == [(None, "allow")]


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, medium_dir), sql.URL_VERDICTS, medium_dir
    )
