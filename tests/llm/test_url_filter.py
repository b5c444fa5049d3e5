"""Tests for URL filtering. All hosts and pages are synthetic."""

import random

import numpy as np
import pytest

from tests.comparing import count_rows
from tests.llm.corpora import pages, table, with_extra_columns
from tripstar.llm import queries
from tripstar.llm.url_filter import (
    PropagationConfig,
    UrlRule,
    extract_host_links,
    compute_host_scores,
    classify_urls,
)

URL_CASES = {
    "https://WWW.Example.COM/en/x?q=/es/#top": (
        "www.example.com",
        "/en/x",
        "www.example.com/en/",
        "allow",
    ),
    "https://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://example.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
    "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
    "http://b.example.com/EN/1": ("b.example.com", "/EN/1", "com/", "allow"),
    "http://net/fr/a://b.com/\n": ("net", "/fr/a://b.com/\n", "net/fr/", "block"),
    "http://a.internet/es/": ("a.internet", "/es/", None, "allow"),
    "http://bare.com?x=/": ("bare.com", "", None, "allow"),
    "http://Ü.net:80/es/": ("Ü.net:80", "/es/", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_links_html(*hosts):
    return "".join(f'<a href="https://{host}/">link</a>' for host in hosts)


def test_applies_longest_matching_rule_with_edge_cases_and_column_name_collisions(
    spark,
):
    rows = [(None, url, None) for url in URL_CASES] * 2
    classified_df = classify_urls(
        with_extra_columns(pages(spark, rows), "HOST trust verdict source"),
        queries.URL_RULES,
    )
    expected = [
        (url, *classification, "extra") for url, classification in URL_CASES.items()
    ] * 2
    assert count_rows(
        classified_df.select("url", "host", "path", "rule", "verdict", "source")
    ) == count_rows(expected)


def test_corpus_verdicts_follow_longest_matching_rule(spark, corpus_dir):
    rows = queries.url_verdicts(spark, corpus_dir).collect()
    assert len(rows) == queries.read_table(spark, corpus_dir, "pages").count()
    for row in rows:
        host_rules = [
            rule
            for rule in queries.URL_RULES
            if f".{row.host}".endswith(f".{rule.host}")
        ]
        longest_match = max(
            (rule for rule in host_rules if row.path.startswith(rule.path)),
            key=lambda r: len(r.name),
            default=None,
        )
        assert (
            (row.rule, row.verdict) == (longest_match.name, longest_match.verdict)
            if longest_match
            else row.rule is None
        )


def test_extracts_only_distinct_followable_external_links(spark):
    html = (
        make_links_html("b.org", "B.org", "a.org")
        + "<A class=x HREF=//c.org>c</A><a href='/local'></a><a rel=\"external nofollow\" href='http://d.org'></a>"
        + f"<!-- {make_links_html('e.org')} --><script>{make_links_html('f.org')}</script><link href='http://g.org'>{'<a ' * 50_000}"
    )
    pages_df = pages(
        spark,
        [
            (1, "http://a.org/", html),
            (1, "http://a.org/", html),
            (2, None, html),
            (3, "x://h", ""),
        ],
    )
    assert count_rows(extract_host_links(pages_df)) == count_rows(
        [("a.org", "b.org"), ("a.org", "c.org")]
    )


def test_trust_propagates_forward_and_distrust_backward(spark):
    html_by_host = {
        "good.com": make_links_html("cited.org"),
        "cited.org": make_links_html("bad.net"),
        "bad.net": make_links_html("victim.org"),
        "feeder.org": make_links_html("bad.net"),
        "far.org": make_links_html("feeder.org"),
        "victim.org": "",
        "alone.org": "",
        "listed.org": "",
    }
    pages_df = pages(
        spark,
        [
            (i, f"http://{host}/", html)
            for i, (host, html) in enumerate(html_by_host.items())
        ],
    )
    seeds_df = table(
        spark, [("listed.org", "block"), (None, "block")], "host string, verdict string"
    )
    classified_df = classify_urls(
        pages_df, [UrlRule("allow", "com"), UrlRule("block", "net")], seeds_df
    )
    blocked = {row.host for row in classified_df.collect() if row.verdict == "block"}
    assert blocked == {"bad.net", "feeder.org", "far.org", "listed.org"}


def blocked_hosts(spark, links_by_host):
    pages_df = pages(
        spark,
        [
            (i, f"http://{host}/", make_links_html(*links))
            for i, (host, links) in enumerate(links_by_host.items())
        ],
    )
    classified_df = classify_urls(
        with_extra_columns(pages_df, "exposure"),
        [UrlRule("allow", "com"), UrlRule("block", "net")],
    )
    return {row.host for row in classified_df.collect() if row.verdict == "block"}


def test_blocks_link_farms_regardless_of_size(spark):
    sizes = (2, 13, 1000)
    farms = {
        f"{i}.farm{size}.org": [f"bad{size}.net"] for size in sizes for i in range(size)
    }
    blocked = blocked_hosts(spark, farms | {f"bad{size}.net": [] for size in sizes})
    assert (
        tuple(
            sum(host.endswith(f".farm{size}.org") for host in blocked) for size in sizes
        )
        == sizes
    )


def test_blocks_indirect_or_weakly_trusted_link_farm_but_tolerates_incidental_bad_link(
    spark,
):
    farm_links = {
        f"farm{i}.org": ["bad.net" if i % 2 else "feeder.org"] for i in range(200)
    }
    spam_links = farm_links | {"feeder.org": ["bad.net"], "bad.net": []}
    benign_hosts = [f"other{i}.org" for i in range(30)]
    links_by_host = spam_links | {
        "good.com": ["farm1.org", *benign_hosts],
        "directory.org": ["bad.net", *benign_hosts],
    }
    assert blocked_hosts(spark, links_by_host) == set(spam_links)


def test_scores_satisfy_pagerank_equations(spark):
    rng, n_hosts, damping = random.Random(1), 40, 0.5
    links = {
        (rng.randrange(n_hosts), rng.choice([0, rng.randrange(n_hosts)]))
        for _ in range(150)
    }
    seeds = {"allow": [1, 2, 3], "block": [0, 4]}
    scores_df = compute_host_scores(
        table(
            spark,
            [(str(source), str(target)) for source, target in links],
            "source string, target string",
        ),
        table(
            spark,
            [(str(host), verdict) for verdict in seeds for host in seeds[verdict]],
            "host string, verdict string",
        ),
        PropagationConfig(damping=damping, tolerance=1e-4),
    )
    actual = {int(row.host): row for row in scores_df.collect()}
    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(zip(*links))] = 1
    for score_col, verdict, edges in (
        ("trust", "allow", adjacency),
        ("distrust", "block", adjacency.T),
    ):
        transition = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(n_hosts) - damping * transition.T,
            (1 - damping) * np.isin(range(n_hosts), seeds[verdict]),
        )
        assert [
            actual[host][score_col] if host in actual else 0 for host in range(n_hosts)
        ] == pytest.approx(expected, abs=5e-4)
    transition = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
    expected = np.linalg.solve(
        np.eye(n_hosts) - damping * transition,
        (1 - damping) * np.isin(range(n_hosts), seeds["block"]),
    )
    assert [
        actual[host].exposure if host in actual else 0 for host in range(n_hosts)
    ] == pytest.approx(expected, abs=5e-4)


def test_isolated_seeds_do_not_affect_other_scores(spark):
    links_df = table(
        spark,
        [("near.org", "bad.net"), ("far.org", "near.org")],
        "source string, target string",
    )
    seeds = [("bad.net", "block"), *((f"idle{i}.com", "allow") for i in range(1000))]
    scores_df = compute_host_scores(
        links_df,
        table(spark, seeds, "host string, verdict string"),
        PropagationConfig(damping=0.5),
    )
    distrust_by_host = dict(
        scores_df.filter("distrust > 0").select("host", "distrust").collect()
    )
    assert distrust_by_host == {"bad.net": 0.5, "near.org": 0.25, "far.org": 0.125}


def test_empty_input_without_rules_returns_no_rows(spark):
    assert classify_urls(pages(spark, []), []).collect() == []
