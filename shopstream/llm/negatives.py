"""Hard negatives for anchor vectors, found with packed R-trees.

Rows are cut into tiles of near rows by sort-tile-recursive packing: slabs along the
coordinate that varies most, each slab cut along the next one. The cuts come from a bounded
sample; every row is placed by them. Inside a tile the same packing gives leaves, and boxes
around leaves and around boxes. The inner product of a query with all rows of a box lies
between two sums of its products with the box's sides, so a queue that opens the most
promising box first can leave out boxes outside the wanted scores, and stop once no box can
reach the last place. Queries meet tiles in blocks, which bounds the memory of a task, and
the best of all tiles are merged.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from shopstream.llm.storage import stored

SAMPLE = 20_000          # vectors that the cuts between tiles are taken from
TILE_ROWS = 8_192        # rows aimed at in a tile, and the most in one task
QUERY_ROWS = 4_096       # queries that meet a tile in one task
LEAF_ROWS = 64
FANOUT = 8


def packed(points: np.ndarray, size: int) -> list[np.ndarray]:
    """Row numbers of ``points`` in tiles of about ``size``: slabs by the widest coordinate, each cut by the next."""
    def cut(rows: np.ndarray, axes: np.ndarray) -> list[np.ndarray]:
        tiles = -(-len(rows) // size)
        if tiles <= 1:
            return [rows]
        slabs = tiles if len(axes) == 1 else int(np.ceil(np.sqrt(tiles)))
        rows = rows[np.argsort(points[rows, axes[0]], kind="stable")]
        return [t for slab in np.array_split(rows, slabs) for t in cut(slab, np.roll(axes, -1))]

    return cut(np.arange(len(points)), np.argsort(-points.astype(float).var(axis=0), kind="stable"))


class RTree:
    """Boxes over the rows of ``points``, level by level from the leaves to one root."""

    def __init__(self, points: np.ndarray, ids: np.ndarray):
        leaves = packed(points, LEAF_ROWS)
        self.leaves = [(points[rows], ids[rows]) for rows in leaves]
        low = np.stack([p.min(axis=0) for p, _ in self.leaves])
        high = np.stack([p.max(axis=0) for p, _ in self.leaves])
        self.levels = [(low, high)]
        while len(low) > 1:                      # neighbours in packing order share a parent
            at = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
            self.levels.append((low, high))

    def best(self, query: np.ndarray, k: int, least, most, but) -> list[tuple]:
        """The first ``k`` (score, id) with least <= score <= most, by score down and id up, without the id ``but``."""
        plus, minus = np.maximum(query, 0), np.minimum(query, 0)
        found: list[tuple] = []                  # the worst of the k best stands first
        queue: list[tuple] = []

        def open_boxes(level: int, first: int, last: int):
            low, high = (side[first:last] for side in self.levels[level])
            for i, (a, b) in enumerate(zip((low @ plus + high @ minus).tolist(), (high @ plus + low @ minus).tolist())):
                if b >= least and a <= most:
                    heapq.heappush(queue, (-b, level, first + i))

        open_boxes(len(self.levels) - 1, 0, 1)
        while queue:
            bound, level, box = heapq.heappop(queue)
            if len(found) == k and -bound < found[0][0]:
                break
            if level:
                open_boxes(level - 1, box * FANOUT, (box + 1) * FANOUT)
                continue
            points, ids = self.leaves[box]
            scores = points @ query
            fits = (scores >= max(least, found[0][0]) if len(found) == k else scores >= least) & (scores <= most)
            for score, i in zip(scores[fits].tolist(), ids[fits].tolist()):
                if i != but:
                    (heapq.heappush if len(found) < k else heapq.heappushpop)(found, (score, -i))
        return [(int(score), -i) for score, i in found]


def _exact(vectors: list[pd.Series]) -> list[np.ndarray]:
    """Whole-number vectors as arrays whose products are exact: doubles while all sums stay below 2**53."""
    arrays = [np.array(v.tolist(), np.int64) for v in vectors]
    largest = max(int(np.abs(a).max()) for a in arrays)
    return [a.astype(float if largest**2 * a.shape[1] < 2**53 else object) for a in arrays]


def _cuts(sample: np.ndarray, tiles: int):
    """Nested cuts (coordinate, borders, parts) that deal rows to about ``tiles`` tiles, for ``_place``."""
    if tiles <= 1 or len(sample) < 2:
        return None
    axis = int(sample.var(axis=0).argmax())
    slabs = int(np.ceil(np.sqrt(tiles)))
    borders = np.unique(np.quantile(sample[:, axis], np.arange(1, slabs) / slabs))
    slab = np.searchsorted(borders, sample[:, axis], side="right")
    rest = -(-tiles // slabs)
    return axis, borders, [_cuts(sample[slab == i], rest if rest < tiles else 1) for i in range(len(borders) + 1)]


def _place(points: np.ndarray, cuts, number: int = 1) -> np.ndarray:
    """The tile of each row: a number made of the slabs that it falls into."""
    out = np.full(len(points), number, np.int64)
    if cuts and len(points):
        axis, borders, parts = cuts
        slab = np.searchsorted(borders, points[:, axis], side="right")
        for i in np.unique(slab):
            out[slab == i] = _place(points[slab == i], parts[i], number * (len(borders) + 2) + int(i))
    return out


def _tiled(rows: DataFrame) -> DataFrame:
    """``rows`` (id, label, v) with tile and part: at most about TILE_ROWS rows have both in common."""
    sizes = {r["size"]: r["rows"] // r["labels"] for r in rows.groupBy(F.size("v").alias("size")).agg(
        F.count("*").alias("rows"), F.count_distinct("label").alias("labels")).collect()}      # rows of a usual label
    usual = max(sizes, key=sizes.get, default=0)
    sample = (rows.filter(F.size("v") == usual).orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").collect())
    cuts = _cuts(np.array([r.v for r in sample], float), sizes[usual] // TILE_ROWS) if sample else None

    @F.pandas_udf("long")
    def tile(v: pd.Series) -> pd.Series:
        out = np.zeros(len(v), np.int64)         # vectors of an unusual length share one tile
        at = np.flatnonzero(v.map(len) == usual)
        if len(at):
            out[at] = _place(np.array(v.iloc[at].tolist(), float), cuts)
        return pd.Series(out)

    placed = stored(rows.withColumn("size", F.size("v")).withColumn("tile", tile("v")), "tiles")
    key = ["label", "size", "tile"]
    parts = placed.groupBy(*key).agg(F.ceil(F.count("*") / TILE_ROWS).alias("parts"))
    return placed.join(parts, key).withColumn("part", F.pmod(F.xxhash64("id"), "parts")).drop("parts")


def nearest(tiles: DataFrame, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
    """(query columns but v, rank, found_id, score): the first ``k`` rows for each query by inner product.

    ``queries`` has anchor_id, positive_id (may be null), label, v and the least and most score wanted.
    Only rows of the query's label, or only those of other labels, are compared.
    """
    groups = tiles.select("label", "size", "tile", "part").distinct()
    block = F.pmod(F.xxhash64("anchor_id", "positive_id"), F.lit(-(-queries.count() // QUERY_ROWS) or 1))
    asked = queries.withColumn("size", F.size("v")).withColumn("block", block).withColumnRenamed("label", "own_label")
    label = F.col("own_label") == F.col("label") if same_label else F.col("own_label") != F.col("label")
    key = ["label", "size", "tile", "part", "block"]
    asked = asked.join(groups, "size").filter(label).drop("own_label")
    held = tiles.join(asked.select(*key).distinct(), key[:-1])
    held = held.toDF(*held.columns)              # both sides stem from one table: columns need identities of their own

    def search(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(held) and len(asked):
            points, wanted = _exact([held["v"], asked["v"]])
            tree = RTree(points, held["id"].to_numpy())
            for query, row in zip(wanted, asked.itertuples()):
                out += [(row.anchor_id, row.positive_id, i, score)
                        for score, i in tree.best(query, k, row.least, row.most, row.anchor_id)]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "found_id", "score"])

    found = (held.groupBy(*key).cogroup(asked.groupBy(*key))
             .applyInPandas(search, "anchor_id long, positive_id long, found_id long, score long"))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
                   scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for ``vectors`` (vec_id, label, embedding).

    ``anchors`` is a condition on vec_id. Scores are inner products of the vectors with each
    component turned into floor(scale * x). An anchor's positives are the ``positives`` other
    rows of its label with the highest scores; for each, the ``negatives`` highest scores of
    other labels follow that are ``least`` to ``most`` percent of the positive's. Ties go to the
    smaller vec_id. Rows take no part when vec_id, label or vector is null, the vector is empty
    or holds null or non-finite values, or its own score would not fit 64 bits. Of rows that
    share a vec_id the first by label and vector counts. Vectors of different length are not compared.
    """
    x = F.transform("embedding", lambda c: c.cast("double") * scale)
    fine = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
            & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c))
            & (F.aggregate(x, F.lit(0.0), lambda a, c: a + F.pow(F.abs(c) + 1, F.lit(2))) < 2.0**63))
    rows = (vectors.filter(F.coalesce(fine, F.lit(False)))
            .select(F.col("vec_id").cast("long").alias("id"), F.struct("label", F.transform(x, lambda c: F.floor(c)).alias("v")).alias("row"))
            .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.label", "row.v"))
    tiles = stored(_tiled(rows), "tiles")
    asked = tiles.select(F.col("id").alias("vec_id"), "label", "v").filter(anchors).withColumnRenamed("vec_id", "anchor_id")
    first = asked.select("anchor_id", F.lit(None).cast("long").alias("positive_id"), "label", "v",
                         F.lit(-2**63).alias("least"), F.lit(2**63 - 1).alias("most"))
    best = stored(nearest(tiles, first, positives, same_label=True)
                  .select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    wide = F.col("positive_score").cast("decimal(20,0)")
    second = asked.join(best, "anchor_id").select(
        "anchor_id", "positive_id", "label", "v", F.ceil(wide * least / 100).cast("long").alias("least"),
        F.floor(wide * most / 100).cast("long").alias("most")).filter("least <= most")
    return (nearest(tiles, second, negatives, same_label=False).join(best, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
