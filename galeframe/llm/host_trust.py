"""URL filter: rules for known hosts and paths, link-graph propagation for the rest.

Trust starts at hosts with allowed pages and follows links; distrust starts at
hosts with blocked pages and follows links backwards, since a host is answerable
for what it links to.  Both are personalised PageRank over the graph of hosts.
A page without a rule is blocked when its host has more distrust than trust.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeframe.llm.storage import stored

DAMPING = 0.85
SETTLED = 0.01
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


class Rule(NamedTuple):
    """Verdict for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def url_part(url: Column, group: int) -> Column:
    """Host (1) or path (2) of a URL; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def with_rule(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``rule`` and ``verdict`` of the longest rule that fits; null where none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for x in sorted(rules, key=lambda x: len(x.host + x.path)):
        fits = ((F.col("host") == x.host) | F.endswith("host", F.lit("." + x.host))) & F.startswith("path", F.lit(x.path))
        rule = F.when(fits, x.host + x.path).otherwise(rule)
        verdict = F.when(fits, x.verdict).otherwise(verdict)
    return pages.select("*", rule.alias("rule"), verdict.alias("verdict"))


def host_links(pages: DataFrame) -> DataFrame:
    """Different links between hosts (source, target): those in the html, and both ways between host and parent domain."""
    linked = pages.select(F.col("host").alias("source"), F.explode(
        F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("target")).select(
        "source", F.translate("target", UPPER, LOWER).alias("target")).distinct()
    parent = F.regexp_extract("source", r"^[^.]+\.([^.]+\..+)$", 1)
    family = pages.select(F.col("host").alias("source")).distinct().select("source", parent.alias("target"))
    both = linked.unionByName(family).unionByName(family.select(F.col("target").alias("source"), F.col("source").alias("target")))
    return both.where("source <> '' AND target <> '' AND source <> target").distinct()


def propagate(links: DataFrame, seeds: DataFrame, rounds: int | None = None, settled: float = SETTLED) -> DataFrame:
    """Trust and distrust of every host reached (host, trust, distrust).

    ``seeds`` holds host and kind ('trust' or 'distrust'), each pair once; the
    seeds of a kind share its weight.  Scores pass along one more link in each round, until no
    score changes by more than the share ``settled`` of itself; a newly reached host changes by all
    of it, so hosts at any distance are reached.  ``rounds`` ends this sooner.
    """
    edges = links.withColumn("kind", F.lit("trust")).unionByName(links.select(
        F.col("target").alias("source"), F.col("source").alias("target"), F.lit("distrust").alias("kind")))
    edges = stored(edges, "host-links")
    degree = stored(edges.groupBy("kind", "source").agg((DAMPING / F.count("*")).alias("share")), "host-degrees")
    totals = seeds.groupBy("kind").agg((1 / F.count("*")).alias("score"))
    start = stored(seeds.join(totals, "kind"), "host-seeds")
    ranks, done = start, 0
    while done != rounds:
        sent = ranks.join(degree, (ranks.kind == degree.kind) & (ranks.host == degree.source)).select(
            degree.kind, degree.source, (F.col("score") * F.col("share")).alias("score"))
        got = sent.join(edges, ["kind", "source"]).select(F.col("target").alias("host"), "kind", "score")
        base = start.select("host", "kind", (F.col("score") * (1 - DAMPING)).alias("score"))
        before = ranks.select("host", "kind", F.lit(0.0).alias("score"), F.col("score").alias("before"))
        parts = got.unionByName(base).withColumn("before", F.lit(0.0)).unionByName(before)
        ranks = stored(parts.groupBy("host", "kind").agg(F.sum("score").alias("score"), F.sum("before").alias("before")), "host-ranks")
        done += 1
        if ranks.where(F.abs(F.col("score") - F.col("before")) > settled * F.col("score")).isEmpty():
            break
    score = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return ranks.groupBy("host").agg(score("trust"), score("distrust"))


def judge_urls(pages: DataFrame, rules: list[Rule] = RULES, margin: float = 1.0, rounds: int | None = None) -> DataFrame:
    """Verdict on every row of ``pages`` (page_id, url, html).

    Returns page_id, host, path, rule, verdict, trust and distrust.  A host with
    ``distrust`` above ``margin`` times its ``trust`` is blocked where no rule fits;
    hosts that nothing reaches are allowed.  A null URL has an empty host; null
    html has no links.  Other columns are not read.
    """
    parts = pages.select("page_id", F.translate(url_part(F.col("url"), 1), UPPER, LOWER).alias("host"),
                         url_part(F.col("url"), 2).alias("path"), "html")
    judged = with_rule(parts.drop("html"), rules)
    seeds = judged.where("verdict IS NOT NULL").select(
        "host", F.when(F.col("verdict") == "allow", "trust").otherwise("distrust").alias("kind")).distinct()
    scores = stored(propagate(host_links(parts), seeds, rounds), "host-scores")
    blocked = F.coalesce(F.col("distrust") > margin * F.col("trust"), F.lit(False))
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
