"""Allow or block web pages by rules and by the link graph of their hosts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

#: Rules (verdict, host/path).
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/"))
#: Steps of rank between two comparisons.
STEPS = 4


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, lower-cased; else empty."""
    return _lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """The rest of the url after its host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null when none does.

    A rule fits its host and all subdomains when the path starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for what, name in sorted(rules, key=lambda r: len(r[1])):
        own_host, slash, own_path = name.partition("/")
        fits = ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(slash + own_path)
        rule = F.when(fits, F.lit(name)).otherwise(rule)
        verdict = F.when(fits, F.lit(what)).otherwise(verdict)
    return rule, verdict


def _step(rank: DataFrame, shares: DataFrame, seeds: DataFrame, damping: float) -> DataFrame:
    moved = rank.join(shares, rank["host"] == shares["src"]).select(
        F.col("dst").alias("host"), (F.col("rank") * F.col("share") * damping).alias("rank"))
    return moved.union(seeds.select("host", (F.col("seed") * (1 - damping)).alias("rank"))).groupBy("host").agg(
        F.sum("rank").alias("rank"))


def propagate(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """Personalised PageRank: rows (host, rank) of everything that seeds reach over ``edges``.

    ``edges`` has (src, dst, links), ``seeds`` (host, seed) with seeds that sum
    to one. Rank moves along edges by their share of a host's links, until no
    host's rank changes by more than ``tolerance`` of itself, which also means
    that no new host is reached. Each step joins ranks to edges by host and sums
    what arrives with partial aggregation, so a host with many links is never
    gathered; ranks are written to the shared folder every few steps to cut the
    lineage and to compare them.
    """
    out = edges.groupBy("src").agg(F.sum("links").alias("out"))
    shares = stored(edges.join(out, "src").select("src", "dst", (F.col("links") / F.col("out")).alias("share")), "links")
    rank, moving = seeds.withColumnRenamed("seed", "rank"), True
    while moving:
        before = rank
        for _ in range(STEPS):
            rank = _step(rank, shares, seeds, damping)
        compared = stored(rank.withColumn("old", F.lit(0.0)).union(before.select("host", F.lit(0.0), "rank"))
                          .groupBy("host").agg(F.sum("rank").alias("rank"), F.sum("old").alias("old")), "ranks")
        moving = not compared.where(F.abs(F.col("rank") - F.col("old")) > F.col("rank") * tolerance).isEmpty()
        rank = compared.select("host", "rank")
    return rank


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, threshold: float = 0.5) -> DataFrame:
    """Verdict for every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``distrust``.

    A fitting rule decides (``rule``). Other pages follow their host: trust
    spreads along links from hosts that rules allow, distrust spreads backwards
    from hosts that rules block to those that link to them, and a host is
    blocked when distrust is more than ``threshold`` of the two. Hosts that
    neither reaches are allowed and have a null ``distrust``. A null url, or one
    without ``://``, has an empty host and path; pages without html have no
    links; repeated rows are judged alike, and other columns are ignored. The
    rules are a policy list of moderate length; they become one expression.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .select("page_id", "host", "path", rule.alias("rule"), verdict.alias("own")))
    targets = F.regexp_extract_all(F.col("html"), F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""), F.lit(1))
    # A link without a host stays on the page's own.
    edges = stored(pages.select(host.alias("src"), F.explode(targets).alias("url")).select(
        "src", F.when(F.col("url").rlike("^(?i)(https?:)?//"), host_of(F.regexp_replace("url", "^//", "http://")))
        .otherwise(F.col("src")).alias("dst")).where("src <> '' and dst <> ''")
        .groupBy("src", "dst").agg(F.count("*").alias("links")), "host-links")
    votes = stored(judged.where("own is not null and host <> ''").groupBy("host").agg(
        F.count(F.when(F.col("own") == "allow", 1)).alias("allow"),
        F.count(F.when(F.col("own") == "block", 1)).alias("block")), "host-rules")
    allow, block = votes.agg(F.coalesce(F.sum("allow"), F.lit(0)), F.coalesce(F.sum("block"), F.lit(0))).first()
    trust = propagate(edges, votes.where("allow > 0").select("host", (F.col("allow") / F.lit(max(allow, 1))).alias("seed")))
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "links")
    distrust = propagate(back, votes.where("block > 0").select("host", (F.col("block") / F.lit(max(block, 1))).alias("seed")))
    hosts = (trust.select("host", F.col("rank").alias("good"), F.lit(0.0).alias("bad"))
             .union(distrust.select("host", F.lit(0.0), "rank")).groupBy("host")
             .agg((F.sum("bad") / F.sum(F.col("good") + F.col("bad"))).alias("distrust")))
    return judged.join(hosts, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("own", F.when(F.col("distrust") > threshold, "block")
                                                      .otherwise("allow")).alias("verdict"), "distrust")
