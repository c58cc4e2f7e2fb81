"""Allowing and blocking urls by rules and by the company their hosts keep.

Rules settle the urls that they fit. For all others the link graph decides:
trust spreads from hosts that the rules allow along their links (personalised
PageRank), distrust from blocked hosts against the direction of links, to
those that point at them. A host whose distrust is a multiple of its trust is
blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.storage import stored

# Rules as (host and path, verdict). A rule fits its host and all subdomains
# where the path begins with the rule's; the longest that fits decides.
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))
DAMPING, TURNS = 0.85, 12
# A host is blocked if its distrust is more than so many times its trust.
LEAST_RATIO = 2.0
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z
    in lower case. Null and urls without ``://`` have an empty host."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does."""
    fitting = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        own_host, slash, rest = rule.partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + rest)
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def host_links(pages: DataFrame) -> DataFrame:
    """Weighted edges (source, target, weight) between hosts: links in the
    html of ``pages`` (host, html), and each host with the domain above it,
    whose owner answers for it."""
    linked = pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), 1))).alias("target"))
    linked = linked.select(F.col("host").alias("source"), F.translate("target", _UPPER, _LOWER).alias("target"))
    above = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    hosts = pages.select("host").distinct().select(F.col("host").alias("source"), above.alias("target"))
    kin = hosts.unionByName(hosts.select(F.col("target").alias("source"), F.col("source").alias("target")))
    return linked.unionByName(kin).where("source <> target and source <> '' and target <> ''").groupBy(
        "source", "target").agg(F.count("*").cast("double").alias("weight"))


def spread(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, turns: int = TURNS) -> DataFrame:
    """Personalised PageRank on several graphs at once.

    ``edges`` are (graph, source, target, weight), ``seeds`` (graph, host,
    share). Returns (graph, host, rank). Ranks are in proportion to the shares,
    so graphs whose shares have one common total can be compared. Each turn is
    one join and one aggregation on hosts.
    """
    out = edges.groupBy("graph", "source").agg(F.sum("weight").alias("total"))
    steps = stored(edges.join(out, ["graph", "source"]).select(
        "graph", F.col("source").alias("host"), "target", (damping * F.col("weight") / F.col("total")).alias("part")), "host_links")
    start = seeds.select("graph", "host", ((1 - damping) * F.col("share")).alias("rank"))
    ranks = seeds.select("graph", "host", F.col("share").alias("rank"))
    for turn in range(1, turns + 1):
        passed = ranks.join(steps, ["graph", "host"]).select(
            "graph", F.col("target").alias("host"), (F.col("rank") * F.col("part")).alias("rank"))
        ranks = passed.unionByName(start).groupBy("graph", "host").agg(F.sum("rank").alias("rank"))
        if turn % 4 == 0:
            ranks = stored(ranks, "host_ranks")
    return ranks


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url, html).

    Returns page_id, host, path, rule (null if none fits), verdict (``allow``
    or ``block``), trust and distrust of the host. Seeds are the hosts of urls
    that a rule allows or blocks, each by its number of such urls. Hosts that
    neither trust nor distrust reaches, empty ones among them, are allowed, as are
    ties. Repeated rows repeat; other columns are ignored; no rows give none.
    """
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    counted = judged.where("match is not null").groupBy(F.col("match.verdict").alias("graph"), "host").agg(
        F.count("*").alias("urls"))
    total = counted.agg(F.sum("urls").alias("all_urls"))
    seeds = stored(counted.join(F.broadcast(total)).select(
        "graph", "host", (F.col("urls") / F.col("all_urls")).alias("share")), "host_seeds")
    links = stored(host_links(pages.select(host_of(F.col("url")).alias("host"), "html")), "host_links")
    against = links.select(F.lit("block").alias("graph"), F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    ranks = spread(links.select(F.lit("allow").alias("graph"), "source", "target", "weight").unionByName(against), seeds)
    hosts = stored(ranks.groupBy("host").agg(
        *[F.coalesce(F.sum(F.when(F.col("graph") == graph, F.col("rank"))), F.lit(0.0)).alias(name)
          for graph, name in (("allow", "trust"), ("block", "distrust"))]), "host_ranks")
    zero = F.lit(0.0)
    trust, distrust = F.coalesce("trust", zero), F.coalesce("distrust", zero)
    by_host = F.when(distrust > LEAST_RATIO * trust, "block").otherwise("allow")
    return judged.join(hosts, "host", "left").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", by_host).alias("verdict"), trust.alias("trust"), distrust.alias("distrust"))
