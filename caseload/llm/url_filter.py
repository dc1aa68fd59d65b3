"""Allows or blocks pages by rules on their urls, and by the company that their hosts keep.

Where no rule fits, trust decides. It spreads from hosts with allowed pages along the links between hosts, as in a
PageRank that always starts over from these seeds, until it has settled on every host. Distrust spreads from hosts
with blocked pages against the links: who links to a bad host is suspect. A host is blocked if it has more distrust
than trust. Domains and their subdomains count as linked to each other.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.session import checkpoint_root

DAMPING = 0.85
#: Trust has settled when four more rounds change no host's value by more than this part of it.
TOLERANCE = 1e-4
#: Smaller values, thousands of links away from any seed, are at the limit of what a double can hold.
LEAST = 1e-300
#: A graph of up to so many links is kept in one partition, so that its rounds need no shuffle.
LINKS_A_TASK = 1_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Fits a host and all its subdomains, where the url's path starts with the rule's."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first `://`, up to the path, the query or the fragment, with A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or the fragment."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of `rule` and `verdict`; NULL if none does."""
    fitting = []
    for rule in sorted(rules, key=lambda r: len(r.host + r.path), reverse=True):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        fitting.append(F.when(fits, name))
    return F.coalesce(*fitting, F.lit(None))


def host_links(pages: DataFrame, html: str) -> DataFrame:
    """The links (source, target, links) between different hosts: from their pages, and along domain names."""
    found = F.regexp_extract_all(F.col(html), F.lit(r"""(?i)<a\s[^>]*href\s*=\s*["']?(?:[a-z]+:)?(//[^"'<>\s]+)"""), F.lit(1))
    # A link may leave out the scheme, as in `//host/path`.
    target = F.explode(F.transform(found, lambda link: host_of(F.concat(F.lit(":"), link))))
    links = pages.select(F.col("host").alias("source"), target.alias("target")).groupBy("source", "target")
    parent = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    domains = pages.select("host").distinct().select(F.explode(F.array("host", parent)).alias("host")).distinct()
    ties = domains.select(F.col("host").alias("source"), parent.alias("target"), F.lit(1).cast("bigint").alias("links"))
    both_ways = ties.union(ties.select("target", "source", "links"))
    together = links.agg(F.count("*").alias("links")).union(both_ways)
    together = together.filter("source != '' AND target != '' AND source != target")
    return together.groupBy("source", "target").agg(F.sum("links").alias("links"))


def _next_round(ways: DataFrame, start: DataFrame, ranks: DataFrame, together: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The values after one more round, in which every host passes its own on and the seeds get theirs again."""
    arriving = ways.join(ranks.withColumnRenamed("host", "source"), ["good", "source"])
    arriving = arriving.select("good", F.col("target").alias("host"), (DAMPING * F.col("share") * F.col("value")).alias("value"))
    again = start.select("good", "host", ((1 - DAMPING) * F.col("value")).alias("value"))
    return together(arriving.union(again)).groupBy("good", "host").agg(F.sum("value").alias("value"))


def host_trust(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """The trust and distrust of every host that any reaches; `seeds` has host, trust and distrust."""
    checkpoint_root(links.sparkSession)
    # One list of ways serves both: trust goes with the links, distrust against them.
    ways = links.select(F.lit(True).alias("good"), "source", "target", "links").union(
        links.select(F.lit(False), "target", "source", "links")
    )
    sums = ways.groupBy("good", "source").agg(F.sum("links").alias("all"))
    ways = ways.join(sums, ["good", "source"]).select("good", "source", "target", (F.col("links") / F.col("all")).alias("share"))
    ways = ways.checkpoint()
    start = seeds.select(F.lit(True).alias("good"), "host", F.col("trust").alias("value")).union(
        seeds.select(F.lit(False), "host", F.col("distrust"))
    )
    start = start.filter("value > 0").checkpoint()
    small = ways.count() <= LINKS_A_TASK

    def together(df: DataFrame) -> DataFrame:
        return df.coalesce(1) if small else df

    ways, start = together(ways), together(start)
    ranks, settled = start, False
    while not settled:
        before = ranks.withColumnRenamed("value", "before")
        for _ in range(4):
            ranks = _next_round(ways, start, ranks, together)
        ranks = together(ranks.checkpoint())
        change = F.abs(F.col("value") - F.coalesce("before", F.lit(0.0)))
        changed = ranks.join(before, ["good", "host"], "left").filter(change > F.greatest(tolerance * F.col("value"), F.lit(LEAST)))
        settled = changed.isEmpty()
    good, value = F.col("good"), F.col("value")
    return ranks.groupBy("host").agg(
        F.sum(F.when(good, value).otherwise(0.0)).alias("trust"), F.sum(F.when(good, 0.0).otherwise(value)).alias("distrust")
    )


def judge_pages(pages: DataFrame, rules: list[Rule], page: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per row of `pages`: its id, host, path, the rule that fits or NULL, and the verdict, allow or block.

    A NULL url, or one without `://`, has an empty host and path; it gets no rule and is allowed. Links are read from
    the pages' `<a href>`. A NULL html has none. Repeated rows all stay, and each counts for its host.
    """
    found = pages.select(pages[page], host_of(pages[url]).alias("host"), path_of(pages[url]).alias("path"), pages[html].alias("html"))
    found = found.withColumn("fits", longest_rule(F.col("host"), F.col("path"), rules))
    seeds = found.filter("fits IS NOT NULL").groupBy("host").agg(
        F.avg(F.when(F.col("fits.verdict") == "allow", 1.0).otherwise(0.0)).alias("trust"),
        F.avg(F.when(F.col("fits.verdict") == "block", 1.0).otherwise(0.0)).alias("distrust"),
    )
    hosts = host_trust(host_links(found, "html"), seeds)
    by_host = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return found.join(hosts, "host", "left").select(
        page, "host", "path", F.col("fits.rule").alias("rule"), F.coalesce("fits.verdict", by_host).alias("verdict"), "trust", "distrust"
    )
