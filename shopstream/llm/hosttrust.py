"""URL verdicts from rules, and for hosts without a rule from trust spread over the host graph.

Trust starts at hosts whose pages a rule allows and follows links; distrust starts at
hosts whose pages a rule blocks and follows links backwards, since who links to bad hosts
is suspect. Both are personalised PageRanks over the same edges: links between pages of
different hosts, and the tie between a host and the domain above it. A page that no rule
fits is blocked when its host has gathered more distrust than trust.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from shopstream.llm.storage import stored

DAMPING, ROUNDS = 0.85, 12
#: Share of distrust in all trust and distrust of a host from which on it is blocked.
LEAST_DISTRUST = 0.5

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)\shref\s*=\s*["']?((?:https?:)?//[^\s"'<>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty without a host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 2)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest fitting rule of (host, path, verdict) as (length, rule, verdict), or null."""
    fitting = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                      F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
               for h, p, v in rules]
    none = F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    return F.greatest(none, none, *fitting)


#: Names under which many owners register domains in a country, as in co.uk.
SHARED_NAMES = ("ac", "co", "com", "edu", "gob", "gov", "ltd", "me", "mil", "ne", "net", "nom", "or", "org", "plc", "sch")


def spread_trust(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """(host, trust, distrust) from seeds (host, trust, distrust) over edges (source, target, weight).

    Each of the two starts with a total of 1. A host passes on what it holds in proportion
    to the weights of its edges; hosts that are not reached are left out.
    """
    ways = (edges.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "weight")
            .unionByName(edges.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), "weight")))
    total = ways.groupBy("kind", "host").agg(F.sum("weight").alias("all"))
    ways = stored(ways.join(total, ["kind", "host"]).select("kind", "host", "to", (F.col("weight") / F.col("all")).alias("share")), "ways")
    start = (seeds.select("host", F.expr("stack(2, 'trust', trust, 'distrust', distrust) as (kind, value)"))
             .groupBy("kind", "host").agg(F.sum("value").alias("value")).filter("value > 0"))
    sums = start.groupBy("kind").agg(F.sum("value").alias("sum"))
    start = stored(start.join(F.broadcast(sums), "kind").select("kind", "host", (F.col("value") / F.col("sum")).alias("rank")), "seeds")
    rank = start
    for turn in range(ROUNDS):
        passed = rank.join(ways, ["kind", "host"]).select("kind", F.col("to").alias("host"), (DAMPING * F.col("rank") * F.col("share")).alias("rank"))
        rank = (passed.unionByName(start.withColumn("rank", (1 - DAMPING) * F.col("rank")))
                .groupBy("kind", "host").agg(F.sum("rank").alias("rank")))
        if turn % 4 == 3:
            rank = stored(rank, "ranks")

    def held(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
    return rank.groupBy("host").agg(held("trust"), held("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], id_col: str = "page_id",
               url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(``id_col``, host, path, rule, verdict, trust, distrust) for every row of ``pages``.

    ``rules`` are (host, path, "allow" or "block"); a rule fits its host and all hosts
    below it when the url's path starts with the rule's, and the longest wins. Without a
    fitting rule the host's trust decides. Hosts that neither trust nor distrust reaches,
    and urls without a host, are allowed. Null pages have no links. Repeated rows are
    judged each, and count each as seeds. Other columns are not read.
    """
    own = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    own = stored(own.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)), "urls")
    count = lambda v: F.sum((F.col("found.verdict") == v).cast("double"))
    seeds = own.filter("host <> ''").groupBy("host").agg(
        F.coalesce(count("allow"), F.lit(0.0)).alias("trust"), F.coalesce(count("block"), F.lit(0.0)).alias("distrust"))
    seeds = stored(seeds, "hosts")

    targets = F.transform(F.regexp_extract_all(F.col(html_col), F.lit(_LINK), F.lit(1)), lambda u: host_of(F.concat(F.lit("x:"), F.regexp_replace(u, "^(?i)https?:", ""))))
    links = (pages.select(host_of(F.col(url_col)).alias("source"), F.explode(F.array_distinct(targets)).alias("target"))
             .filter("source <> '' and target <> '' and source <> target").groupBy("source", "target")
             .agg(F.count("*").cast("double").alias("weight")))
    hosts = seeds.select("host").unionByName(links.select(F.col("target").alias("host"))).distinct()
    # From a host up to the domain that its owner registered: blog.shop.example.com, shop.example.com, example.com.
    names = F.split("host", r"\.")
    last = F.element_at(names, -1)
    shared = (F.length(last) == 2) & F.try_element_at(names, F.lit(-2)).isin(*SHARED_NAMES)
    own_names = F.when(F.coalesce(shared, F.lit(False)), 3).otherwise(2)
    named = ~last.rlike("^[0-9]+(:[0-9]*)?$")                # no IP address
    above = hosts.filter(named & (F.size(names) > own_names)).select(F.explode(F.transform(
        F.sequence(F.lit(1), F.size(names) - own_names),
        lambda i: F.struct(F.array_join(F.slice(names, i, F.size(names)), ".").alias("source"),
                           F.array_join(F.slice(names, i + 1, F.size(names)), ".").alias("target")))).alias("e")).select("e.*").distinct()
    ties = above.unionByName(above.select(F.col("target").alias("source"), F.col("source").alias("target"))).withColumn("weight", F.lit(1.0))
    ranks = spread_trust(seeds, links.unionByName(ties))

    suspect = F.col("distrust") >= LEAST_DISTRUST * (F.col("trust") + F.col("distrust"))
    decided = F.when(suspect & (F.col("distrust") > 0), "block").otherwise("allow")
    return own.join(ranks, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", decided).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
