"""Allow or block web pages with URL rules, and classify hosts not covered by any rule using the link graph.

Trust propagates from trusted hosts along outgoing links, because good sites seldom link to bad ones (Gyöngyi,
Garcia-Molina and Pedersen, "Combating Web Spam with TrustRank", 2004). Distrust propagates from blocked hosts along
incoming links, because sites that link to bad ones are seldom good (Krishnan and Raj, "Web Spam Detection with
Anti-Trust Rank", 2006).
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    startswith,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from starcast.llm.columns import lower_ascii, pack_rows, unpack_rows
from starcast.operators.skew import SHARD, find_hot_keys, lookup_join, spread
from starcast.sources.scratch import materialize, materialize_with_metrics, release

ALLOW, BLOCK = "allow", "block"

DAMPING = 0.85
# Propagation stops once the remaining mass can no longer add this much to any single score.
TOLERANCE = 1e-3
ITERATIONS_PER_SUM = 8
# A host is blocked if its distrust exceeds its trust by this fraction of a seed's initial mass.
THRESHOLD = 0.1

# Trust and distrust propagate over different edges, so each host is a separate source node per verdict.
SOURCE_KEYS = ["verdict", "host"]

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
# Also consume comments and scripts, so that anchors inside them are not captured.
ANCHOR_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|(a\s[^<>]*))"
)
HREF_HOST_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s]+)"""
NOFOLLOW_PATTERN = r"""(?i)\srel\s*=\s*(?:["'][^"']*)?\b(?:nofollow|ugc|sponsored)\b"""


def parse_host_and_path(url: Column | str) -> dict[str, Column]:
    """Extract the lowercased ``host`` (from the first ``://`` to ``/``, ``?`` or ``#``) and the ``path`` after it."""
    host, path = (
        coalesce(regexp_extract(url, URL_PARTS_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    return {"host": lower_ascii(host), "path": path}


def extract_host_links(
    pages: DataFrame, extra_links: DataFrame | None = None
) -> DataFrame:
    """Return the distinct ``source, target`` host pairs of the links in ``url, html`` rows.

    Links marked nofollow, ugc or sponsored are ignored. ``extra_links`` supplies additional pairs. Self-links and
    links with a null or empty endpoint are dropped.
    """
    tags = F.filter(
        regexp_extract_all("html", lit(ANCHOR_TAG_PATTERN), 1),
        lambda tag: ~tag.rlike(NOFOLLOW_PATTERN),
    )
    targets = transform(
        tags, lambda tag: lower_ascii(regexp_extract(tag, HREF_HOST_PATTERN, 1))
    )
    links = pages.select(
        parse_host_and_path("url")["host"].alias("source"),
        explode_outer(targets).alias("target"),
    )
    if extra_links is not None:
        links = links.union(
            extra_links.select(*(lower_ascii(name) for name in links.columns))
        )
    return links.filter("source != '' AND target != '' AND source != target").distinct()


def _iter_pagerank_steps(
    edges: DataFrame, seeds: DataFrame, damping: float, tolerance: float
) -> Iterator[DataFrame]:
    """Yield materialized ``verdict, host, mass`` tables: the initial seed mass, then the mass received per iteration.

    The edges are partitioned once, with high-degree hosts split across shards, so each iteration shuffles only the
    masses. The cached edges are recomputed from the materialized table if an executor is lost.
    """
    out_degrees = materialize(edges.groupBy(*SOURCE_KEYS).count())
    hot_keys = find_hot_keys(edges, SOURCE_KEYS)
    join_keys = [*SOURCE_KEYS, SHARD]
    partitioned_edges = (
        spread(hot_keys.scatter(edges), *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        incoming_mass = seeds.select(*SOURCE_KEYS, lit(1.0).alias("mass"))
        while True:
            frontier, metrics = materialize_with_metrics(
                incoming_mass, mass=zeroifnull(F.sum("mass"))
            )
            yield frontier
            if metrics["mass"] * damping / (1 - damping) < tolerance:
                break
            contribs = frontier.join(out_degrees, SOURCE_KEYS).select(
                *SOURCE_KEYS, (damping * col("mass") / col("count")).alias("mass")
            )
            by_target = partitioned_edges.join(
                hot_keys.replicate(contribs), join_keys
            ).groupBy("verdict", col("next").alias("host"))
            incoming_mass = by_target.agg(F.sum("mass").alias("mass"))
    finally:
        partitioned_edges.unpersist()
        release(out_degrees)


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return ``host, trust, distrust`` for the hosts reachable from the ``host, verdict`` seeds.

    Both scores are personalized PageRank, scaled so that every seed starts with mass 1 regardless of the number of
    seeds. Scores are accumulated over iterations, each containing only the hosts it reaches. Mass at dangling nodes
    is not redistributed. Every score is less than ``tolerance`` below its converged value.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be from 0 to below 1, and the tolerance positive"
        )

    def sum_masses(dfs: list[DataFrame]) -> DataFrame:
        total = materialize(
            reduce(DataFrame.unionByName, dfs)
            .groupBy(*SOURCE_KEYS)
            .agg(F.sum("mass").alias("mass"))
        )
        release(*dfs)
        return total

    bidirectional_expr = f"stack(2, '{ALLOW}', source, target, '{BLOCK}', target, source) AS (verdict, host, next)"
    edges = materialize(links.selectExpr(bidirectional_expr))
    mass_dfs = []
    for frontier in _iter_pagerank_steps(edges, seeds, damping, tolerance):
        mass_dfs = (
            [sum_masses(mass_dfs), frontier]
            if len(mass_dfs) == ITERATIONS_PER_SUM
            else [*mass_dfs, frontier]
        )
    verdict_by_score = {"trust": ALLOW, "distrust": BLOCK}
    agg_exprs = (
        expr(f"sum(if(verdict = '{verdict}', mass, 0D)) AS {name}")
        for name, verdict in verdict_by_score.items()
    )
    scores = materialize(
        reduce(DataFrame.unionByName, mass_dfs).groupBy("host").agg(*agg_exprs)
    )
    release(edges, *mass_dfs)
    return scores


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each row's longest matching ``rule`` and its ``verdict``. Rules are looked up once per host, by suffix."""
    rules = (
        rules.select(lower_ascii("host").alias("suffix"), "path", "verdict")
        .dropna()
        .distinct()
    )
    max_labels = rules.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1
    suffixes = array_distinct(
        array(
            *(
                substring_index("host", ".", -num_labels)
                for num_labels in range(1, max_labels + 1)
            )
        )
    )
    hosts = df.select("host").distinct().withColumn("suffix", explode(suffixes))
    rule_struct = expr(
        "struct(length(suffix || path) AS size, verdict, suffix || path AS rule, path)"
    )
    candidate_rules = lookup_join(hosts, rules, "suffix", "inner")
    rules_by_host = materialize(
        candidate_rules.groupBy("host").agg(collect_list(rule_struct).alias("rules"))
    )
    best_rule = array_max(F.filter("rules", lambda rule: startswith("path", rule.path)))
    return (
        lookup_join(df, rules_by_host, "host")
        .withColumn("best", best_rule)
        .select(*df.columns, "best.rule", "best.verdict")
    )


def _seeds_from_rules(rule_matches: DataFrame) -> DataFrame:
    """Label each host with the verdict the rules give to a majority of its pages, or null if there is none."""
    majority_cases = " ".join(
        f"WHEN 2 * count_if(verdict = '{verdict}') > count(*) THEN '{verdict}'"
        for verdict in (ALLOW, BLOCK)
    )
    return rule_matches.groupBy("host").agg(
        expr(f"CASE {majority_cases} END AS verdict")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    seeds: DataFrame | None = None,
    threshold: float = THRESHOLD,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    links: DataFrame | None = None,
) -> DataFrame:
    """Add ``host, path, rule, verdict, trust, distrust`` to every ``url, html`` row.

    A ``host, path, verdict`` rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest match wins, and ties go to the blocking rule. A page with no matching rule inherits its host's verdict: a
    seed keeps its own, and any other host is blocked if its distrust exceeds its trust by ``threshold``. ``seeds``
    has columns ``host, verdict`` and defaults to the hosts where the rules give most pages the same verdict.
    ``links`` adds ``source, target`` host pairs to the extracted links, such as the host graph of a full crawl.

    A null URL, or one without ``://``, gets an empty host and path and is allowed. Null or empty HTML has no links,
    and long pages are not truncated. Duplicate rows are each classified, while links and rules are deduplicated.
    Rules and seeds containing nulls are skipped, and a host seeded with both verdicts is blocked. Without rules or
    seeds every page is allowed; empty input gives empty output. Output columns overwrite input columns of the same
    name.
    """
    packed_df = pack_rows(pages, **parse_host_and_path("url"))
    rule_matches = _match_rules(packed_df, rules)
    seeds = (_seeds_from_rules(rule_matches) if seeds is None else seeds).dropna(
        subset=["host", "verdict"]
    )
    seeds = materialize(
        seeds.groupBy(lower_ascii("host").alias("host")).agg(
            F.max("verdict").alias("verdict")
        )
    )
    scores = propagate_trust(
        extract_host_links(pages, links), seeds, damping, tolerance
    )

    link_verdict = when(col("distrust") - col("trust") > threshold, BLOCK).otherwise(
        ALLOW
    )
    hosts = (
        scores.join(seeds, "host", "left")
        .withColumn("standing", coalesce("verdict", link_verdict))
        .drop("verdict")
    )
    return unpack_rows(
        lookup_join(rule_matches, materialize(hosts), "host", keys_of=packed_df),
        **{name: col(name) for name in ("host", "path", "rule")},
        verdict=coalesce("verdict", "standing", lit(ALLOW)),
        **{name: zeroifnull(name) for name in ("trust", "distrust")},
    )
