"""Tests for URL rules and trust/distrust propagation over the link graph. All hosts are synthetic."""

import random

import numpy as np
import pytest

from funnelhouse.llm import link_graph, urls
from funnelhouse.llm.queries import URL_RULES
from tests.compare import assert_same_rows


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return df.selectExpr("*", "1 AS host", "2 AS rule", "3 AS verdict", "4 AS source")


def judged(spark, rows, rules=URL_RULES):
    pages_df = pages(spark, rows)
    return urls.classify_urls(
        pages_df, urls.extract_host_links(pages_df), rules, iterations=3
    )


def reference_pagerank(links, seeds, n_hosts, iterations):
    matrix = np.zeros((n_hosts, n_hosts))
    for source, target in links:
        matrix[target, source] = source != target
    matrix /= np.maximum(matrix.sum(axis=0), 1)
    ranks = restart = np.isin(range(n_hosts), seeds) / len(seeds)
    for _ in range(iterations):
        ranks = 0.85 * matrix @ ranks + 0.15 * restart
    return ranks


def test_scores_match_power_iteration_with_salted_hub(spark, as_if_large):
    rng = random.Random(5)
    links = [(rng.randrange(30), rng.randrange(30)) for _ in range(70)]
    links += [(host, 0) for host in range(30)] * 2
    links_df = spark.createDataFrame([*links, (None, 1)], "source int, target int")
    seeds = [(1, True), (2, True), (2, True), (0, False), (None, True), (3, None)]
    seeds = spark.createDataFrame(seeds, "host int, is_trusted boolean")
    actual = link_graph.compute_host_scores(
        links_df, seeds, iterations=5, links_per_salt=4
    ).collect()
    trust = reference_pagerank(links, [1, 2], 30, 5)
    distrust = reference_pagerank([link[::-1] for link in links], [0], 30, 5)
    assert_same_rows(actual, list(zip(range(30), trust.tolist(), distrust.tolist())))


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "HTTP://A.Example.NET/en/1?x=/#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?to=http://org/fr/": ("example.net", "", None, "block"),
        "x://example.com/de/a\nb#c": (
            "example.com",
            "/de/a\nb",
            "example.com/de/",
            "block",
        ),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "://org/fr/": ("org", "/fr/", "org/fr/", "allow"),
        "http://Ü.internet/": ("Ü.internet", "/", None, "allow"),
        f"http://a.b/{'c' * 100_000}": ("a.b", f"/{'c' * 100_000}", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(None if url == "" else n, url, None) for n, url in enumerate(expected)] * 2
    actual = judged(spark, rows).drop("trust", "distrust").collect()
    assert_same_rows(actual, [(page_id, *expected[url]) for page_id, url, _ in rows])


def test_distrust_propagates_to_hosts_linking_to_blocked_hosts(spark):
    html_by_host = {
        "farm.com": '<a class="x" HREF="https://Spam.NET/buy">',
        "feeder.com": "<a href=//farm.com>",
        "spam.net": "<a href='http://victim.com/'>",
        "good.org": '<a href="http://news.com/">',
        "news.com": '<a href="/local"><img src="http://spam.net/"><a data-href="http://spam.net">',
        "victim.com": "",
    }
    rows = [
        (n, f"http://{host}/", html)
        for n, (host, html) in enumerate(html_by_host.items())
    ]
    verdicts_df = judged(spark, rows)
    rows_by_host = {row.host: row for row in verdicts_df.collect()}
    blocked = {host for host, row in rows_by_host.items() if row.verdict == "block"}
    assert blocked == {"spam.net", "farm.com", "feeder.com"}
    assert rows_by_host["news.com"].trust > 0 == rows_by_host["news.com"].distrust
    assert "Python" not in verdicts_df._jdf.queryExecution().executedPlan().toString()


def test_large_host_list_propagates_to_subdomains_and_linking_hosts(spark, any_size):
    entries = [
        ("Bad.com", False),
        ("ok.bad.com", True),
        ("both.com", True),
        ("both.com", False),
    ]
    entries += [("a.net", True), ("", False), (None, False), ("notbad.com", None)]
    host_list_df = spark.createDataFrame(
        entries, "host string, is_trusted boolean"
    ).union(spark.range(100_000).selectExpr("concat(id, '.example')", "false"))
    blocked = {
        "bad.com",
        "x.y.z.bad.com",
        "both.com",
        "a.net",
        "www.77.example",
        "farm.com",
    }
    hosts = [
        *blocked,
        "ok.bad.com",
        "www.ok.bad.com",
        "notbad.com",
        "example",
        "." * 50_000,
        "",
    ]
    html_by_host = {"farm.com": "".join(f"<a href=//{host}>" for host in blocked)}
    pages_df = pages(
        spark,
        [
            (n, f"http://{host}/", html_by_host.get(host))
            for n, host in enumerate(hosts)
        ],
    )
    verdicts_df = urls.classify_urls(
        pages_df,
        urls.extract_host_links(pages_df),
        URL_RULES,
        iterations=2,
        listed=host_list_df,
    )
    expected = [(host, "block" if host in blocked else "allow") for host in hosts]
    assert_same_rows(verdicts_df.select("host", "verdict").collect(), expected)


@pytest.mark.parametrize("rows", [[], [(1, "http://a.net/", None)]])
def test_allows_all_urls_without_rules(spark, rows):
    assert [row.verdict for row in judged(spark, rows, []).collect()] == [
        "allow"
    ] * len(rows)
