"""Connected components of links held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shopstream.llm.storage import stored


def _are_stars(pairs: DataFrame) -> bool:
    """Whether every node ``u`` of the pairs (u, v), u > v, has one ``v`` only, and no ``v`` is the ``u`` of another pair."""
    ends = (pairs.select(F.col("u").alias("node"), F.lit(1).alias("above"), F.lit(0).alias("below"))
            .unionByName(pairs.select(F.col("v").alias("node"), F.lit(0).alias("above"), F.lit(1).alias("below"))))
    ends = ends.groupBy("node").agg(F.sum("above").alias("above"), F.max("below").alias("below"))
    return ends.filter("above > 1 or above = 1 and below = 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); component is the least node reachable.

    Links are turned into stars round by round: each node's neighbours are tied to the
    least node that it sees, first the larger ones, then the smaller ones. The number of
    rounds grows with the logarithm of the longest chain. A node that a third of all links
    share costs no more than its rows: minima are formed before the shuffle, and the joins
    can be split. Links with a null end are left out; no links give no rows.
    """
    pairs = links.select(F.col("a").alias("u"), F.col("b").alias("v")).filter("u <> v")
    pairs = stored(pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        large = stored(large, "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u <> v")
        pairs = stored(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        if _are_stars(pairs):
            break
    return (pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
