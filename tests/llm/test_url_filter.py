import re
from collections import Counter

import numpy as np
import pytest

from starcast.llm.jobs import URL_RULES, url_verdicts
from starcast.llm.url_filter import extract_host_links, classify_urls, propagate_trust
from tests.llm.support import lower_ascii, stored, table

# All URLs and pages in this file are synthetic test data.
PAGES_SCHEMA = "url string, html string"
RULES_SCHEMA = "host string, path string, verdict string"
SEEDS_SCHEMA = "host string, verdict string"


def plain_rule(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = lower_ascii(host)
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_rule = max(
        matching_rules, key=lambda rule: len(rule[0] + rule[1]), default=None
    )
    return (
        (host, path, best_rule[0] + best_rule[1], best_rule[2])
        if best_rule
        else (host, path, None, "allow")
    )


def page(host, *targets):
    return f"https://{host}/", "".join(
        f'<a href="http://{target}/x">x</a>' for target in targets
    )


def test_longest_matching_rule_applies_to_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://a.com",
        "http://a.com?x=/en/",
        "http://a.com:80/",
        "x://É.COM/",
    ]
    urls += [
        "HTTP://WWW.Example.com/en/a#b",
        "ftp://m.www.example.com/en/",
        "http://notexample.com/en/",
        "a://com./",
    ]
    urls += [
        "http://example.com/EN/",
        "http://b.net/es",
        "a://b.net/fr/\n?c://d",
        *["http://example.com/en/1"] * 2,
    ]
    urls += [f"http://{'a.' * 50_000}example.com/en/"]
    pages = table(
        spark,
        [(url, None, "mine", "mine") for url in urls],
        f"{PAGES_SCHEMA}, host string, best string",
    )
    classified_df = classify_urls(
        pages,
        table(spark, [*URL_RULES, *URL_RULES, (None, "/", "block")], RULES_SCHEMA),
    )
    assert classified_df.columns == [
        "url",
        "html",
        "best",
        "host",
        "path",
        "rule",
        "verdict",
        "trust",
        "distrust",
    ]
    assert Counter(row[3:7] for row in classified_df.collect()) == Counter(
        map(plain_rule, urls)
    )


def test_extracts_only_followable_cross_host_links(spark):
    html = (
        "<a href='/own'></a><A class=x\nHREF = HTTPS://One.test/a></A><a href='//two.test?q'></a>"
        "<a href='http://own.test'><a rel='external nofollow' href='http://no.test'><a href='mailto:x@no.test'>"
        "<!-- <a href='http://no.test'> --><script>\"<a href='http://no.test'>\"</script><link href='http://no.test'>"
        f"{'<p>filler ' * 50_000}<a href=\"http://three.test\"><!-- <a href='http://no.test'>"
    )
    links = extract_host_links(
        table(
            spark,
            [("http://own.test/", html), (None, html), ("http://own.test/", "")],
            PAGES_SCHEMA,
        )
    )
    assert sorted(map(tuple, links.collect())) == [
        ("own.test", f"{name}.test") for name in ("one", "three", "two")
    ]


def solve_trust_scores_dense(adjacency, trusted, blocked, damping):
    """Yield the trust and distrust scores of all hosts by solving their linear systems directly."""
    for matrix, seeds in ((adjacency, trusted), (adjacency.T, blocked)):
        transition = damping * matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        yield np.linalg.solve(
            np.eye(len(adjacency)) - transition.T,
            np.isin(np.arange(len(adjacency)), seeds),
        )


def test_propagation_converges_to_dense_solution_on_graph_with_hub(spark, as_if_large):
    adjacency = np.random.default_rng(1).random((150, 150)) < 0.02
    adjacency[0, 1:], adjacency[1:100, 0], adjacency[140:] = True, True, False
    links = table(
        spark,
        [(str(a), str(b)) for a, b in np.argwhere(adjacency)],
        "source string, target string",
    )
    seeds = table(spark, [("1", "allow"), ("2", "allow"), ("3", "block")], SEEDS_SCHEMA)
    actual = np.zeros((150, 2))
    for host, *scores in propagate_trust(
        links, seeds, damping=0.25, tolerance=1e-6
    ).collect():
        actual[int(host)] = scores
    assert actual.T == pytest.approx(
        np.stack(list(solve_trust_scores_dense(adjacency, [1, 2], [3], 0.25))), abs=1e-6
    )


def test_job_verdicts_for_linked_pages_match_dense_solution(spark, tmp_path):
    hosts = ["good.com", "spam.net", *(f"host{i}.org" for i in range(2, 40))]
    adjacency = (np.random.default_rng(2).random((40, 40)) < 0.06) & ~np.eye(
        40, dtype=bool
    )
    adjacency[0, 2:5], adjacency[4:8, 1], adjacency[30:], adjacency[:, 20:26] = (
        True,
        True,
        False,
        False,
    )
    bodies = [
        page(host, *np.compress(row, hosts))[1] for host, row in zip(hosts, adjacency)
    ]
    pages = [
        (page_id, f"http://{host}/es/", html)
        for page_id, (host, html) in enumerate(zip(hosts, bodies))
    ]
    table(spark, pages, f"page_id bigint, {PAGES_SCHEMA}").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    actual = url_verdicts(spark, str(tmp_path)).orderBy("page_id").collect()
    trust, distrust = solve_trust_scores_dense(adjacency, [0], [1], 0.85)
    link_verdicts = np.where(distrust - trust > 0.1, "block", "allow")[2:]
    assert [row.verdict for row in actual] == [
        "allow",
        "block",
        *link_verdicts,
    ] and set(link_verdicts) == {"allow", "block"}
    assert np.array([row[-2:] for row in actual]).T == pytest.approx(
        np.stack([trust, distrust]), abs=1e-3
    )


def test_hosts_without_a_rule_are_classified_by_their_links(spark):
    pages = [
        page("spam", "victim"),
        page("farm", "spam"),
        page("feeder", "farm"),
        page("good", "news"),
        page("victim"),
    ]
    pages += [page("news", "spam"), page("island")]
    rules = table(spark, [("spam", "/", "block"), ("good", "/", "allow")], RULES_SCHEMA)
    classified_df = classify_urls(table(spark, pages, PAGES_SCHEMA), rules)
    assert {row.host for row in classified_df.collect() if row.verdict == "block"} == {
        "spam",
        "farm",
        "feeder",
    }


def test_explicit_seeds_override_rule_derived_seeds(spark):
    seeds = table(
        spark, [("Spam", "block"), ("spam", "allow"), (None, "block")], SEEDS_SCHEMA
    )
    pages = table(
        spark, [page("spam"), page("farm", "spam"), page("other")], PAGES_SCHEMA
    )
    classified_df = classify_urls(pages, table(spark, [], RULES_SCHEMA), seeds)
    assert {row.host for row in classified_df.collect() if row.verdict == "block"} == {
        "spam",
        "farm",
    }


def test_job_combines_external_host_graph_with_page_links(spark, tmp_path):
    pages = [
        ("http://spam.net/es/", None),
        page("farm.org", "spam.net"),
        page("feeder.org"),
        page("island.org"),
    ]
    pages_with_ids = [(page_id, *row) for page_id, row in enumerate(pages)]
    links = [
        ("Feeder.org", "relay.org"),
        *[("relay.org", "farm.org")] * 2,
        (None, "spam.net"),
        ("island.org", ""),
    ]
    table(spark, pages_with_ids, f"page_id bigint, {PAGES_SCHEMA}").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    table(spark, links, "source string, target string").write.parquet(
        f"{tmp_path}/links"
    )
    actual = (
        url_verdicts(spark, str(tmp_path), f"{tmp_path}/links")
        .orderBy("page_id")
        .collect()
    )
    assert [row.verdict for row in actual] == ["block", "block", "block", "allow"]
    assert [row.distrust for row in actual] == pytest.approx([1, 0.85, 0.85**3, 0])


def test_empty_table(spark):
    assert (
        classify_urls(
            table(spark, [], PAGES_SCHEMA), table(spark, URL_RULES, RULES_SCHEMA)
        ).collect()
        == []
    )


def test_job_applies_the_rules_to_every_page(spark, data_dir):
    expected = sorted(
        (row["page_id"], *plain_rule(row["url"])) for row in stored(data_dir, "pages")
    )
    assert (
        sorted(row[:5] for row in url_verdicts(spark, data_dir).collect()) == expected
    )
