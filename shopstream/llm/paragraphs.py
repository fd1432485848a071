"""Paragraphs that several documents share, word for word or nearly.

A paragraph is a line of ``LEAST_WORDS`` words and more. Equal paragraphs are merged first,
so thousands of copies cost one row in all later steps. Each remaining paragraph gets
``BANDS`` keys of ``ROWS`` MinHash samples of its five-word shingles; paragraphs at a
similarity of 0.8 share one of the 16 keys in all but 2 of 10000 cases. Within a key the
first paragraph is compared with the others by exact Jaccard similarity, which is linear in
the size of a group. Linked paragraphs form components, each of which has a first place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from shopstream.llm.components import components
from shopstream.llm.storage import stored
from shopstream.llm.wordhash import mix, shingles, text_bytes, word_hashes

SHINGLE, PERCENT = 5, 80
WORDS = 50                                 # of the longest paragraph of a class, at least
LEAST_WORDS = 45                           # near-equal paragraphs can be a little shorter
BANDS, ROWS = 16, 4

_factors = np.random.default_rng(17).integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_places = np.arange(BANDS, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)


def band_keys(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of keys for each set of hashes; the sets lie in ``values`` one after another and are not empty."""
    values = np.append(values, np.uint64(0))       # so that the last set can end with the values
    borders = np.stack([starts, ends], axis=1).ravel()
    least = np.empty((len(starts), BANDS * ROWS), np.uint64)
    product = np.empty_like(values)
    for i, factor in enumerate(_factors):
        np.multiply(values, factor, out=product)
        least[:, i] = np.minimum.reduceat(product, borders)[::2]
    return mix((least.reshape(-1, BANDS, ROWS) * _factors[:ROWS]).sum(axis=2, dtype=np.uint64) + _places)


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of ``texts`` (null reads as empty), and of each paragraph its row, its first word in the text, start and end in the hashes."""
    lines = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    hashes, first = word_hashes(*text_bytes(lines.flatten()))
    ends = np.asarray(lines.offsets) - lines.offsets[0].as_py()
    long = np.flatnonzero(np.diff(first) >= LEAST_WORDS)
    rows = np.searchsorted(ends, long, side="right") - 1
    return hashes, rows, first[long] - first[ends[rows]], first[long], first[long + 1]


def _digest(words: np.ndarray) -> bytes:
    return hashlib.blake2b(words.tobytes(), digest_size=16).digest()


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 128):
            part = batch.slice(at, 128)
            words, rows, places, starts, ends = _lines(part.column(1))
            if len(rows):
                keys = band_keys(shingles(words, SHINGLE), starts, ends - SHINGLE + 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)), pa.array(places, pa.int64()), pa.array(places + ends - starts, pa.int64()),
                     pa.array([_digest(words[a:b]) for a, b in zip(starts, ends)], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * BANDS, pa.int32()), pa.array(keys.ravel().view(np.int64)))],
                    ["id", "start", "end", "digest", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle sets of the paragraphs that begin at the places in the third column."""
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            wanted = part.column(2).to_pylist()
            words, rows, places, starts, ends = _lines(part.column(1))
            found = [words[a:b] for row, place, a, b in zip(rows.tolist(), places.tolist(), starts, ends) if place in wanted[row]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_digest(w) for w in found], pa.binary()),
                 pa.array([np.unique(shingles(w, SHINGLE)).view(np.int64) for w in found], pa.list_(pa.int64()))], ["digest", "shingles"])


def shared_paragraphs(texts: DataFrame) -> DataFrame:
    """(id, start, end, first) of each paragraph of ``texts`` (id, text) with an equal or near-equal one under another id.

    start and end count the text's words, end exclusive; first is the (id, start, digest) of
    the class's first paragraph. Classes without a paragraph of ``WORDS`` words are left out.
    Null and empty texts have no paragraphs. Ids must not be null.
    """
    places = stored(texts.select("id", "text").mapInArrow(_banded, "id long, start long, end long, digest binary, bands array<long>"), "paragraphs")
    distinct = stored(places.groupBy("digest").agg(F.min(F.struct("id", "start", "bands")).alias("one"))
                      .select(F.struct("one.id", "one.start", "digest").alias("node"), "one.bands"), "distinct_paragraphs")

    # Dealt once for the grouping and the join: with the filter on both sides Spark reuses the exchange.
    keys = distinct.select("node", F.explode("bands").alias("key")).filter("node is not null and key is not null").repartition("key")
    pivots = keys.groupBy("key").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).filter("pivot < last").select("key", "pivot")
    pairs = stored(keys.join(pivots, "key").filter("node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct(), "pairs")
    wanted = (pairs.select("a.*").unionByName(pairs.select("b.*")).distinct().groupBy("id").agg(F.collect_set("start").alias("starts")))
    sets = stored(texts.join(wanted, "id").select("id", "text", "starts").mapInArrow(_sets, "digest binary, shingles array<long>")
                  .dropDuplicates(["digest"]), "shingles")
    common = F.size(F.array_intersect("set_a", "set_b"))
    similar = 100 * common >= PERCENT * (F.size("set_a") + F.size("set_b") - common)
    links = (pairs.withColumn("digest_a", F.col("a.digest")).withColumn("digest_b", F.col("b.digest"))
             .join(sets.toDF("digest_a", "set_a"), "digest_a").join(sets.toDF("digest_b", "set_b"), "digest_b")
             .filter(similar).select("a", "b"))

    classes = (distinct.select("node").join(components(links), "node", "left")
               .select(F.col("node.digest").alias("digest"), F.coalesce("component", "node").alias("first")))
    named = places.select("id", "start", "end", "digest").join(classes, "digest")
    shared = (named.groupBy("first").agg(F.max("id").alias("last"), F.max(F.col("end") - F.col("start")).alias("longest"))
              .filter((F.col("last") > F.col("first.id")) & (F.col("longest") >= WORDS)).select("first"))
    return named.join(shared, "first").select("id", "start", "end", "first")
