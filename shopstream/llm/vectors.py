"""Near-equal embedding vectors, found cell by cell.

Equal vectors are compared once. Spherical k-means, fitted on a bounded sample, assigns
each vector to the cell of its nearest centroid. Two unit vectors at the least similarity
are at most r = sqrt(2 - 2 * similarity) apart, so a vector can only be linked across the
border to another cell if it is within r of that border; there it is compared as a guest.
Of two cells only the lower takes guests from the other, so every pair is compared once
and none is missed. Large cells are cut into blocks, and pairs of blocks are compared as
matrix products in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from shopstream.llm.components import components
from shopstream.llm.storage import stored

SAMPLE = 10_000          # vectors that k-means is fitted on
CELL_VECTORS = 4_000     # vectors aimed at in a cell
MOST_CELLS = 1_024
ROUNDS = 8
BLOCK = 1_024


def spherical_k_means(unit: np.ndarray, k: int, seed: int = 0) -> np.ndarray:
    """``k`` unit centroids; a centroid that no vector is nearest to stays where it is."""
    rng = np.random.default_rng(seed)
    centroids = unit[rng.choice(len(unit), min(k, len(unit)), replace=False)]
    for _ in range(ROUNDS):
        nearest = (unit @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, unit)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(length > 1e-12, sums / np.maximum(length, 1e-12), centroids)
    return centroids


def _cells(unit: np.ndarray, centroids: np.ndarray, reach: float) -> list[tuple[int, list[int]]]:
    """For each vector its own cell, and the lower cells whose border is within ``reach``."""
    dots = unit @ centroids.T
    own = dots.argmax(axis=1)
    apart = np.linalg.norm(centroids[own][:, None] - centroids[None], axis=2) if len(centroids) < 64 else np.sqrt(
        np.maximum(0, 2 - 2 * (centroids @ centroids.T)))[own]
    near = dots.max(axis=1, keepdims=True) - dots <= reach * apart + 1e-9
    return [(int(o), np.flatnonzero(n[:o]).tolist()) for o, n in zip(own, near)]


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), float)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def vector_classes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", similarity: float = 0.98) -> DataFrame:
    """(``id_col``, n_links, component_id, kept) for every row of ``vectors``.

    Vectors of equal label and length are linked when their cosine is at least
    ``similarity``. n_links counts the others linked directly, component_id is the least id
    reachable, and the row with that id is kept. Vectors that are null, empty or zero or
    hold null or non-finite values, and those without a label, have no links. Rows with a
    null id are not compared and are kept; rows that repeat an id with an equal vector
    count each. Other columns are not read.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("v"))
    fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & fine, F.lit(False))
    distinct = stored(rows.filter(usable).groupBy("label", "v").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
                      .withColumn("size", F.size("v")), "vectors")

    sizes = {r["size"]: r["count"] for r in distinct.groupBy("size").count().collect()}
    usual = max(sizes, key=sizes.get, default=0)
    sample = distinct.filter(F.col("size") == usual).orderBy(F.xxhash64("node"), "node").limit(SAMPLE).select("v").collect()
    cells = min(MOST_CELLS, max(1, sizes.get(usual, 0) // CELL_VECTORS))
    centroids = spherical_k_means(_unit(pd.Series([r.v for r in sample])), cells) if sample else np.zeros((1, 1))
    reach = float(np.sqrt(2 - 2 * similarity))

    @F.pandas_udf("struct<own:int,guest_in:array<int>>")
    def assign(v: pd.Series) -> pd.DataFrame:
        out = [(0, [])] * len(v)        # vectors of an unusual length share one cell
        at = np.flatnonzero(v.map(len) == usual)
        for low in range(0, len(at), 1024):
            part = at[low: low + 1024]
            for i, c in zip(part, _cells(_unit(v.iloc[part]), centroids, reach)):
                out[i] = c
        return pd.DataFrame(out, columns=["own", "guest_in"])

    placed = distinct.withColumn("cell", assign("v"))
    placed = placed.select("node", "copies", "label", "size", "v", F.col("cell.own").alias("own"), F.explode(
        F.concat(F.array("cell.own"), F.col("cell.guest_in"))).alias("cell"))
    placed = stored(placed.withColumn("guest", F.col("own") != F.col("cell")).drop("own"), "cells")
    group = ["label", "size", "cell"]
    blocks = placed.groupBy(*group).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = (placed.join(blocks, group).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        unit, guest = _unit(block["v"]), block["guest"].to_numpy()
        ids, copies = block["node"].to_numpy(), block["copies"].to_numpy()
        linked = unit @ unit.T >= similarity
        linked &= ~(guest[:, None] & guest[None])      # two guests meet in a cell of their own
        if block["i"].iloc[0] != block["j"].iloc[0]:
            side = block["own"].to_numpy() == block["i"].iloc[0]
            linked &= side[:, None] != side[None]
        np.fill_diagonal(linked, False)
        links = linked @ copies
        least = np.arange(len(ids))                    # the place of the least id reached so far
        order = np.argsort(np.argsort(ids, kind="stable"), kind="stable")
        back = np.argsort(order, kind="stable")
        rank = order.copy()
        np.fill_diagonal(linked, True)
        while True:
            reached = np.where(linked, rank[None], len(ids)).min(axis=1)
            if (reached == rank).all():
                break
            rank = reached
        least = ids[back[rank]]
        some = links > 0
        return pd.DataFrame({"node": ids[some], "links": links[some].astype("int64"), "least": least[some]})

    found = stored(pairs.select("node", "copies", *group, "v", "guest", "own", "i", "j").groupBy(*group, "i", "j")
                   .applyInPandas(compare, "node long, links long, least long"), "vector-links")
    classes = components(found.select(F.col("node").alias("a"), F.col("least").alias("b")))
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = (distinct.select("label", "v", "node", "copies").join(totals, "node", "left")
             .join(classes, "node", "left")
             .select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    marked = rows.withColumn("usable", usable)
    compared = marked.filter("usable").join(known, ["label", "v"]).select("id", "n_links", "component_id")
    rest = marked.filter("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return compared.unionByName(rest).select(
        F.col("id").alias(id_col), "n_links", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
