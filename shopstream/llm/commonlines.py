"""Drops lines that many documents share, and keeps the counts so that documents can be added and taken out.

An index holds an exact table of reference counts (in how many documents each line stands)
and, over the lines that are common now, cuckoo filters in shards. Unlike a Bloom filter, a
cuckoo filter can forget: when documents are taken out and a line is no longer common, its
fingerprint goes. To clean documents, every line is looked up in the filters, and the few
that may be common are confirmed in the exact table, so a false alarm drops nothing.

Lines are compared by their keys: without white space at both ends, and with A-Z read as
a-z. Two 64-bit hashes stand for a key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shopstream.llm.storage import stored

SHARDS = 256
SLOTS = 4                        # fingerprints in a bucket
MOST_KICKS = 500
FILTER_BYTES = 64 << 20          # filters up to this size are sent to all tasks; larger ones are not used
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WHITE = " \t\n\x0b\x0c\r"


class Cuckoo:
    """A cuckoo filter of 16-bit fingerprints for 64-bit hashes; ``table`` has SLOTS columns and 2**n rows.

    When a fingerprint finds no place, the filter is ``full``: from then on it answers yes to
    everything, and the exact table behind it decides.
    """

    def __init__(self, table: np.ndarray, full: bool = False):
        self.table, self.full = table, full

    @classmethod
    def sized(cls, keys: int) -> Cuckoo:
        """A filter for ``keys`` keys, at most half filled."""
        return cls(np.zeros((buckets(keys), SLOTS), np.uint16))

    @staticmethod
    def places(hashes: np.ndarray, size) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint (never 0) and both buckets of each hash in a filter of ``size`` buckets."""
        print_ = (hashes >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        first = (hashes & np.uint64(0xFFFFFFFF)).astype(np.int64) & (size - 1)
        return print_, first, first ^ (Cuckoo.step(print_) & (size - 1))

    @staticmethod
    def step(print_):
        """How far a fingerprint's two buckets are apart, as bits to flip."""
        return np.int64(print_) * 0x5BD1E995 >> 8 if np.isscalar(print_) else print_.astype(np.int64) * 0x5BD1E995 >> 8

    def insert(self, hash_: np.uint64) -> None:
        (print_,), (first,), (second,) = self.places(np.array([hash_], np.uint64), len(self.table))
        at = first
        for turn in range(MOST_KICKS):
            for bucket in (first, second) if not turn else (at,):
                free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = print_
                    return
            slot = turn % SLOTS                      # move a fingerprint on to its other bucket
            print_, self.table[at, slot] = self.table[at, slot], print_
            at = at ^ (int(self.step(print_)) & (len(self.table) - 1))
        self.full = True

    def delete(self, hash_: np.uint64) -> None:
        (print_,), (first,), (second,) = self.places(np.array([hash_], np.uint64), len(self.table))
        for bucket in (first, second):
            held = np.flatnonzero(self.table[bucket] == print_)
            if len(held):
                self.table[bucket, held[0]] = 0
                return


def buckets(keys: int) -> int:
    """Buckets of a filter for ``keys`` keys: a power of two that they fill by half at most."""
    return 1 << max(0, (max(1, keys) * 2 - 1) // SLOTS).bit_length()


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _keys(text: Column, min_chars: int) -> Column:
    """Two hashes for each line's key; null for keys of fewer than ``min_chars`` characters."""
    def key(line: Column) -> Column:
        bare = F.btrim(line, F.lit(WHITE))
        return F.when(F.length(bare) >= min_chars, F.struct(F.xxhash64(bare).alias("h"), F.xxhash64(F.lit(1), bare).alias("g")))
    return F.transform(_lines(F.translate(text, UPPER, LOWER)), key)


@dataclass(frozen=True)
class LineIndex:
    """Reference counts (h, g, docs) of all lines and filters (shard, cuckoo, full) over the common ones.

    ``add`` and ``remove`` return a new index and leave this one readable, so a step can be undone.
    Both tables are Parquet in the shared folder.
    """

    counts: DataFrame
    filters: DataFrame
    min_docs: int
    min_chars: int

    @classmethod
    def empty(cls, spark: SparkSession, min_docs: int = 10, min_chars: int = 1) -> LineIndex:
        return cls(spark.createDataFrame([], "h long, g long, docs long"),
                   spark.createDataFrame([], "shard int, cuckoo binary, full boolean"), min_docs, min_chars)

    def add(self, docs: DataFrame) -> LineIndex:
        """The index with each row of ``docs`` (text) counted as one more document."""
        return self._changed(docs, 1)

    def remove(self, docs: DataFrame) -> LineIndex:
        """The index without ``docs``, which must have been added before."""
        return self._changed(docs, -1)

    def common(self) -> DataFrame:
        """(h, g) of the lines that stand in at least ``min_docs`` documents."""
        return self.counts.filter(F.col("docs") >= self.min_docs).select("h", "g")

    def _changed(self, docs: DataFrame, sign: int) -> LineIndex:
        seen = (docs.select(F.explode(F.array_distinct(_keys(F.col("text"), self.min_chars))).alias("k")).filter("k is not null")
                .select("k.h", "k.g", F.lit(0).cast("long").alias("before"), F.lit(sign).cast("long").alias("change")))
        before = self.counts.select("h", "g", F.col("docs").alias("before"), F.lit(0).cast("long").alias("change"))
        merged = stored(seen.unionByName(before).groupBy("h", "g").agg(F.sum("before").alias("before"), F.sum("change").alias("change"))
                        .select("h", "g", "before", (F.col("before") + F.col("change")).alias("docs")), "line-counts")
        filters = stored(self._filters(merged), "line-filters")
        return LineIndex(merged.filter("docs > 0").select("h", "g", "docs"), filters, self.min_docs, self.min_chars)

    def _filters(self, merged: DataFrame) -> DataFrame:
        """The filters after a change: fingerprints come and go; a shard that needs another size is filled anew."""
        now, was = F.col("docs") >= self.min_docs, F.col("before") >= self.min_docs
        keys = merged.filter(now | was).select("h", F.pmod("g", F.lit(SHARDS)).cast("int").alias("shard"), now.alias("now"), was.alias("was"))
        sizes = keys.groupBy("shard").agg(F.count_if("now").alias("keys"), F.count_if("was").alias("keys_before"))
        no = F.lit(False)                            # no nulls in number columns: pandas would turn them into doubles
        rows = (self.filters.join(sizes, "shard", "full")
                .select("shard", F.lit(0).alias("turn"), "cuckoo", F.coalesce("full", no).alias("full"), F.coalesce("keys", F.lit(-1)).alias("keys"),
                        F.coalesce("keys_before", F.lit(-1)).alias("keys_before"), F.lit(0).cast("long").alias("h"), no.alias("now"), no.alias("was"))
                .unionByName(keys.select("shard", F.lit(1).alias("turn"), F.lit(None).cast("binary").alias("cuckoo"), no.alias("full"),
                                         F.lit(0).alias("keys"), F.lit(0).alias("keys_before"), "h", "now", "was")))

        def update(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            shard, cuckoo, anew = None, None, False
            for batch in batches:
                for row in batch.itertuples():
                    if row.turn == 0:                # each shard begins with its filter and sizes
                        if cuckoo:
                            yield _filter_row(shard, cuckoo)
                        shard = row.shard
                        anew = row.cuckoo is None or row.keys >= 0 and (row.full or buckets(row.keys) != buckets(row.keys_before))
                        cuckoo = Cuckoo.sized(row.keys) if anew else Cuckoo(
                            np.frombuffer(row.cuckoo, np.uint16).reshape(-1, SLOTS).copy(), row.full)
                    elif row.now and (anew or not row.was):
                        cuckoo.insert(np.uint64(row.h % 2**64))
                    elif row.was and not row.now and not anew:
                        cuckoo.delete(np.uint64(row.h % 2**64))
            if cuckoo:
                yield _filter_row(shard, cuckoo)

        return (rows.repartition("shard").sortWithinPartitions("shard", "turn")
                .mapInPandas(update, "shard int, cuckoo binary, full boolean"))

    def _maybe_common(self, keys: Column) -> Column:
        """Those of ``keys`` that the filters may hold, with their place in the text."""
        placed = F.filter(F.transform(keys, lambda k, i: F.struct(k["h"].alias("h"), k["g"].alias("g"), i.alias("place"))),
                          lambda k: k["h"].isNotNull())
        size = self.filters.agg(F.coalesce(F.sum(F.octet_length("cuckoo")), F.lit(0))).first()[0]
        if size > FILTER_BYTES:
            return placed                            # all lines go to the exact table
        held = {r.shard: r for r in self.filters.collect()}
        sizes = np.array([len(held[s].cuckoo) // (2 * SLOTS) if s in held else 1 for s in range(SHARDS)])
        tables = np.concatenate([np.frombuffer(held[s].cuckoo, np.uint16) if s in held else np.zeros(SLOTS, np.uint16)
                                 for s in range(SHARDS)]).reshape(-1, SLOTS)
        full = np.array([s in held and held[s].full for s in range(SHARDS)])
        sent = self.counts.sparkSession.sparkContext.broadcast((tables, np.cumsum(sizes) - sizes, sizes, full))

        @F.pandas_udf("array<boolean>")
        def look_up(h: pd.Series, g: pd.Series) -> pd.Series:
            tables, first, sizes, full = sent.value
            ends = np.cumsum(h.map(len).to_numpy(np.int64))
            if not len(ends) or not ends[-1]:
                return pd.Series([[]] * len(h))
            hashes, shard = np.concatenate(h.to_numpy()).astype(np.int64).view(np.uint64), np.concatenate(g.to_numpy()).astype(np.int64) % len(sizes)
            print_, one, two = Cuckoo.places(hashes, sizes[shard])
            hit = full[shard]
            for bucket in (one, two):
                hit = hit | (tables[first[shard] + bucket] == print_[:, None]).any(axis=1)
            return pd.Series(np.split(hit, ends[:-1]))

        hits = look_up(F.transform(placed, lambda k: k["h"]), F.transform(placed, lambda k: k["g"]))
        return F.transform(F.filter(F.arrays_zip(placed.alias("k"), hits.alias("hit")), lambda z: z["hit"]), lambda z: z["k"])

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` with a column ``cleaned`` (n_lines, n_dropped, text): the text without its common lines.

        A null or empty text is one empty line. An input column named ``cleaned`` is replaced. Rows
        with equal texts get equal results, whatever their other columns hold.
        """
        text_key = F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
        maybe = docs.select("text").withColumn("at", text_key).withColumn("keys", _keys(F.col("text"), self.min_chars))
        maybe = maybe.select("at", F.explode(self._maybe_common(F.col("keys"))).alias("k")).select("at", "k.h", "k.g", "k.place").distinct()
        drops = stored(maybe.join(self.common(), ["h", "g"]).groupBy("at").agg(F.collect_list("place").alias("drop")), "dropped-lines")

        @F.pandas_udf("string")
        def without(text: pd.Series, drop: pd.Series) -> pd.Series:
            def kept(lines: list[str], places: set[int]) -> str:
                return "\n".join(line for i, line in enumerate(lines) if i not in places)
            return pd.Series([None if d is None else kept(t.split("\n"), set(d)) for t, d in zip(text, drop)], dtype=object)

        rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "cleaned"]).alias("row"), text_key.alias("at"))
        shorter = without(F.when(F.col("drop").isNotNull(), F.col("row.text")), F.col("drop"))
        return rows.join(drops, "at", "left").select("row.*", F.struct(
            F.size(_lines(F.col("row.text"))).cast("long").alias("n_lines"),
            F.coalesce(F.size("drop"), F.lit(0)).cast("long").alias("n_dropped"),
            F.coalesce(shorter, F.col("row.text"), F.lit("")).alias("text")).alias("cleaned"))


def _filter_row(shard: int, cuckoo: Cuckoo) -> pd.DataFrame:
    return pd.DataFrame({"shard": [shard], "cuckoo": [cuckoo.table.tobytes()], "full": [cuckoo.full]})
