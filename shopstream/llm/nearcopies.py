"""Near-copies of documents: MinHash bands find candidates, odd sketches and full sets confirm them.

A document is the set of its distinct word shingles. Two documents are linked when the
Jaccard similarity of their sets is at least ``similarity``; linked documents form
classes, and each class keeps one document.

1. Documents with equal sets are one class from the start, so thousands of copies cost
   one row in all later steps.
2. Each set gets ``BANDS`` keys of ``ROWS`` MinHash samples. Sets at similarity 0.8 share
   at least one of the 32 keys in all but 5 of 100 million cases.
3. All samples are also folded into an odd sketch: each sample flips one bit. The count of
   differing bits of two sketches estimates their similarity, most precisely where it is
   high, and rules out most candidates without their texts.
4. Within the sets that share a key, one is the pivot and the others are compared with it:
   the set whose keys most others share, that is, the text closest to the middle of its
   group. That is linear in the size of a group and joins large groups of near-copies.
5. Keys that still hold sets of different classes are compared across classes: pair by
   pair up to ``SMALL_GROUP`` sets; larger groups in cells of bounded size, where one matrix
   product counts the common shingles of all sets and only links leave the task.
6. Every link is confirmed on the full shingle sets before it counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shopstream.llm.components import components
from shopstream.llm.storage import stored
from shopstream.llm.wordhash import batches_of_words, mix, shingles

BANDS, ROWS = 32, 4
SKETCH_WORDS = 8                      # 512 bits
SMALL_GROUP = 48                      # sets sharing a key that are compared one by one
#: Bounds of half a cell of a larger group: sets, and shingles in all of them.
CELL_SETS, CELL_SHINGLES = 1024, 2_000_000
#: Standard errors of the sketch's estimate allowed below the similarity.
MARGIN = 4.5

_samples = BANDS * ROWS
_factors = np.random.default_rng(7).integers(1, 2**63, _samples, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_places = np.arange(_samples, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)

SKETCHES = ("id long, text_hash long, n_shingles long, digest binary, bands array<long>, sketch array<long>")


def min_samples(values: np.ndarray) -> np.ndarray:
    """For each of the hash functions, the least hash of a not empty set."""
    least = np.full(_samples, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(values), 256):
        np.minimum(least, (values[at: at + 256, None] * _factors).min(axis=0), out=least)
    return least


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """The samples folded into bits: a bit is set when an odd number of samples falls on it."""
    bits = np.bincount((mix(samples ^ _places) % np.uint64(64 * SKETCH_WORDS)).astype(np.int64),
                       minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def most_differing_bits(similarity: float, margin: float = MARGIN) -> int:
    """Differing sketch bits that still allow ``similarity``.

    Samples of two sets differ with probability 1 - J, each differing sample flips two bits.
    """
    n, k = 64 * SKETCH_WORDS, _samples
    differ = k * (1 - similarity) + margin * (k * similarity * (1 - similarity)) ** 0.5
    return int(n / 2 * (1 - (1 - 2 / n) ** (2 * min(k, differ))) + margin * 2)


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in batches_of_words(batch, 2):
                n, digests, bands, sketches = [], [], [], []
                for words in texts:
                    own = np.unique(shingles(words, width))
                    n.append(len(own))
                    digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                    if len(own):
                        samples = min_samples(own)
                        keys = samples.reshape(BANDS, ROWS) * _factors[:ROWS]
                        bands.append(mix(keys.sum(axis=1, dtype=np.uint64) + _places[:BANDS]).view(np.int64))
                        sketches.append(odd_sketch(samples))
                    else:
                        bands.append([])
                        sketches.append([])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(n, pa.int64()), pa.array(digests, pa.binary()),
                     pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
                    ["id", "text_hash", "n_shingles", "digest", "bands", "sketch"])
    return run


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in batches_of_words(batch, 0):
                sets = [np.unique(shingles(words, width)) for words in texts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                     pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["digest", "shingles"])
    return run


def links_across(classes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Places of similar sets of different ``classes`` (numbers from 0 on).

    Each set outside the largest class is named with one similar set of each other class,
    which joins the same classes as all links would.
    """
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = np.repeat(np.arange(len(sets)), sizes)[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    rest = np.flatnonzero(classes != np.bincount(classes).argmax())
    common, step = np.zeros((len(rest), len(sets)), np.int32), 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        part = slice(*np.searchsorted(column, [start, start + step]))
        has = np.zeros((len(sets), step), np.float32)
        has[owner[part], column[part] - start] = 1
        common += (has[rest] @ has.T).astype(np.int32)
    similar = 100 * common.astype(np.int64) >= percent * (sizes[rest, None] + sizes - common)
    similar &= classes[rest, None] != classes
    links = []
    for i in np.flatnonzero(similar.any(axis=1)):
        others = np.flatnonzero(similar[i])
        links += [(int(rest[i]), int(j)) for j in others[np.unique(classes[others], return_index=True)[1]]]
    return links


def _cell_links(percent: int):
    def run(cell: pd.DataFrame) -> pd.DataFrame:
        classes, _ = pd.factorize(cell["class"])
        found = links_across(classes, cell["shingles"].to_list(), percent) if classes.any() else []
        nodes = cell["node"].to_list()
        return pd.DataFrame({"a": [nodes[i] for i, _ in found], "b": [nodes[j] for _, j in found]}, dtype=object)
    return run


def _differing_bits(a: str, b: str):
    return reduce(lambda x, y: x + y,
                  [F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SKETCH_WORDS)])


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                percent: int = 80) -> DataFrame:
    """(``id_col``, n_shingles, component_id, kept, text_hash) for every row of ``docs``.

    n_shingles is the size of the row's set of distinct ``width``-word shingles (the whole
    sequence when it has fewer words). Rows are linked when 100 * |A and B| >= percent * |A or B|.
    component_id is the least id reachable by links; the row with that id is kept. text_hash is
    Spark's xxhash64 of the text.

    Null, empty and blank texts have an empty set and are linked with nothing: they are kept
    under their own id. Rows with a null id are not compared: component_id is null and they
    are kept. Rows that repeat an id are told apart by their texts: of different texts in one
    class only one is kept, and rows that repeat both are kept or not together. Other columns
    are not read. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marks = stored(texts.select("id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(_sketch(width), SKETCHES), "sketches")
    sets = (marks.filter("n_shingles > 0 and id is not null").groupBy("digest")
            .agg(F.min(F.struct("id", "text_hash", "n_shingles", "sketch", "bands")).alias("one"))
            .select(F.col("digest").alias("node"), "one.*"))
    sets = stored(sets, "sets")

    keys = sets.select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    members = stored(keys.join(shared, "key"), "members")
    central = members.groupBy("node").agg(F.sum("n").alias("spread"))
    pivots = (members.select("key", "node").join(central, "node").groupBy("key")
              .agg(F.max(F.struct("spread", "node"))["node"].alias("pivot")))

    near = members.select("node").distinct()
    wanted = sets.join(near, "node", "left_semi").select("id")
    shingle_sets = stored(
        texts.join(wanted, "id", "left_semi").select("text").mapInArrow(_full_sets(width), "digest binary, shingles array<long>")
        .withColumnRenamed("digest", "node").dropDuplicates(["node"]), "shingles")

    sketches = sets.select("node", "sketch")
    limit = most_differing_bits(percent / 100)

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose full sets are similar enough."""
        a = shingle_sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
        b = shingle_sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
        common = F.size(F.array_intersect("sa", "sb"))
        sizes = F.size("sa") + F.size("sb")
        return pairs.join(a, "a").join(b, "b").filter(100 * common >= percent * (sizes - common)).select("a", "b")

    pairs = (members.join(pivots, "key").filter("node <> pivot")
             .select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct())
    pairs = (pairs.join(sketches.toDF("a", "ka"), "a").join(sketches.toDF("b", "kb"), "b")
             .filter(_differing_bits("ka", "kb") <= limit).select("a", "b"))
    links = stored(confirmed(pairs), "links")
    found = components(links)

    # What the pivots left apart: groups whose members are still in different classes.
    named = (members.select("key", "node").join(found, "node", "left").join(sets.select("node", "n_shingles"), "node")
             .select("key", "node", F.coalesce("component", "node").alias("class"), "n_shingles"))
    mixed = (named.groupBy("key").agg(F.min("class").alias("x"), F.max("class").alias("y"), F.count("*").alias("n"),
                                      F.sum("n_shingles").alias("volume")).filter("x <> y").select("key", "n", "volume"))
    apart = stored(named.join(mixed, "key").select("key", "node", "class", "n", "volume"), "apart")

    rows = apart.filter(F.col("n") <= SMALL_GROUP).join(sketches, "node")
    left, right = (rows.select("key", *[F.col(c).alias(c + s) for c in ("node", "class", "sketch")]) for s in "12")
    across = (left.join(right, (left["key"] == right["key"]) & (F.col("class1") < F.col("class2"))
                        & (_differing_bits("sketch1", "sketch2") <= limit))
              .select(F.col("node1").alias("a"), F.col("node2").alias("b")).distinct())

    # A larger group is cut into parts, and each two parts meet in one cell.
    parts = F.greatest(F.ceil(F.col("n") / CELL_SETS), F.ceil(F.col("volume") / CELL_SHINGLES))
    cells = (apart.filter(F.col("n") > SMALL_GROUP).withColumn("parts", parts)
             .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .filter("part <> other or parts = 1")
             .select("key", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "node", "class"))
    dense = (cells.join(shingle_sets, "node").groupBy("key", "i", "j")
             .applyInPandas(_cell_links(percent), "a binary, b binary").distinct())
    more = confirmed(across).unionByName(dense)
    found = components(stored(links.unionByName(more), "links"))

    classes = (sets.select("node", F.struct("id", "text_hash").alias("first")).join(found, "node", "left")
               .select("node", "first", F.coalesce("component", "node").alias("class")))
    least = classes.groupBy("class").agg(F.min("first").alias("first"))
    named = classes.select("node", "class").join(least, "class").select(F.col("node").alias("digest"), "first")
    alone = (F.col("n_shingles") == 0) | F.col("id").isNull()
    return (marks.select("id", "text_hash", "n_shingles", "digest").join(named, "digest", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("component_id"),
                    (alone | (F.struct("id", "text_hash") == F.col("first"))).alias("kept"), "text_hash"))
