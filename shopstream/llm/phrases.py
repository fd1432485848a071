"""Collocations: phrases whose words stand together more often than their parts would.

A phrase can only be frequent if its parts are. So hashes of words are counted first, then
those of pairs of frequent words, and so on; the frequent ones of each length are kept in a
bitmap of bounded size, which may let rare phrases through but never holds back a frequent
one. Then the phrases that pass are counted. The frequent ones are sorted and put into automata
that map phrases to counts, one for each range of phrases, and the parts of each candidate are
looked up there.
"""

from __future__ import annotations

import random
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from shopstream.llm.automaton import Counts, by_range
from shopstream.llm.storage import stored
from shopstream.llm.wordhash import mix

MOST_FILTER_BITS = 1 << 28       # bound of the bitmap sent to all tasks: 32 MB
SAMPLE_TEXTS = 300               # about as many texts give the borders between ranges, which only share out the
SAMPLE_CHARS = 20_000            # work; none of them is longer than this
RANGE_PHRASES = 100_000          # phrases aimed at in a range
SLICE_BYTES = 1 << 20            # text hashed at once
COUNTED_BYTES = 4 << 20          # text whose phrases are counted at once
HELD_HASHES = 2_000_000          # hashes that a task holds before it passes their counts on

_rng = np.random.default_rng(7)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_WORD = np.ones(256, bool)
_WORD[[*b"\t .,;:!?\n\x0b\x0c\r"]] = False
_PIECE_END = np.zeros(256, bool)
_PIECE_END[[*b".,;:!?\n\x0b\x0c\r"]] = True
_AUTOMATON = "first binary, labels binary, targets binary, before binary, final binary, weights binary"
_powers: list[np.ndarray] = []


def _words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word, and whether the next one stands in the same piece."""
    data = np.frombuffer(text, np.uint8)
    edge = np.diff(np.concatenate(([False], _WORD[data], [False])).astype(np.int8))
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not _powers or len(_powers[0]) <= len(data):
        _powers[:] = []
        for base in (_BASE, np.uint64(pow(int(_BASE), -1, 2**64))):
            power = np.full(len(data) + 1, base, np.uint64)
            power[0] = 1
            _powers.append(np.multiply.accumulate(power))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _powers[0][: len(data)], out=total[1:])
    hashes = mix((total[end] - total[start]) * _powers[1][start] + (end - start).astype(np.uint64))
    piece = np.cumsum(_PIECE_END[data], dtype=np.int32)[start]
    return start, end, hashes, np.append(piece[1:] == piece[:-1], False) if len(start) else np.zeros(0, bool)


def _single_spaces(text: bytes) -> bytes:
    text = text.replace(b"\t", b" ")
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


def _slices(batches: Iterator[pa.RecordBatch], most: int = SLICE_BYTES) -> Iterator[tuple[str, bytes]]:
    """(lang, texts) in slices; texts are ended by line feeds, A-Z is turned into a-z, and one space stands for blanks and tabs."""
    held: dict[str, list[bytes]] = defaultdict(list)
    sizes: dict[str, int] = defaultdict(int)
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            text = text.encode().lower()
            held[lang].append(text)
            sizes[lang] += len(text)
            if sizes[lang] > most:
                yield lang, _single_spaces(b"\n".join(held.pop(lang)))
                del sizes[lang]
    for lang, texts in held.items():
        yield lang, _single_spaces(b"\n".join(texts))


def _seed(lang: str) -> np.uint64:
    return np.uint64(int.from_bytes(lang.encode()[-8:], "little") * 2 + 1 & 2**64 - 1)


def _runs(words: np.ndarray, joined: np.ndarray, lang: str, bitmaps: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... words: their hashes and first words, without those that ``bitmaps`` rule out.

    The last are one word longer than any that the bitmaps know; all their parts may be frequent.
    """
    seed, hashes, fits = _seed(lang), words, np.ones(len(words), bool)
    for n in range(1, len(bitmaps) + 2):
        keys = mix(hashes ^ seed)
        if n <= len(bitmaps):
            bits = bitmaps[n - 1]
            place = keys & np.uint64(len(bits) * 8 - 1)
            fits = fits & (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        at = np.flatnonzero(fits)
        yield keys[at], at
        if len(hashes) < 2:
            return
        hashes = mix(hashes[:-1] * _STEP + words[n:])
        fits = fits[:-1] & fits[1:] & joined[: len(hashes)]


def _frequent(texts: DataFrame, bitmaps: list[np.ndarray], min_count: int) -> np.ndarray:
    """A bitmap in which the hashes of the next longer runs with at least ``min_count`` occurrences are set."""
    level, sent = len(bitmaps), texts.sparkSession.sparkContext.broadcast(bitmaps)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> Iterator[pa.RecordBatch]:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            for at in range(0, len(keys), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(keys[at: at + 100_000].view(np.int64)), pa.array(n[at: at + 100_000])], ["h", "n"])
            held.clear()

        for lang, text in _slices(batches):
            held += [keys for n, (keys, _) in enumerate(_runs(*_words(text)[2:], lang, sent.value)) if n == level]
            if sum(map(len, held)) > HELD_HASHES:
                yield from counted()
        if held:
            yield from counted()

    known = stored(texts.mapInArrow(hashes, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
                   .filter(F.col("n") >= min_count).select("h"), "frequent-phrases")
    bits = min(MOST_FILTER_BITS, max(1 << 15, 1 << (16 * known.count()).bit_length()))
    place = F.pmod("h", F.lit(bits))
    blocks = (known.groupBy(F.floor(place / 32768).alias("block"))
              .agg(F.bitmap_construct_agg((place % 32768).cast("long")).alias("bits")))
    bitmap = np.zeros(bits // 8, np.uint8)
    for row in blocks.toLocalIterator():
        bitmap[row.block * 4096: (row.block + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return bitmap


def _borders(texts: DataFrame, max_words: int, ranges: int) -> list[bytes]:
    """``ranges`` - 1 phrases that cut a bounded sample of phrases into even parts."""
    found = []
    one_in = F.lit(max(1, texts.count() // SAMPLE_TEXTS))
    some = texts.filter((F.pmod(F.xxhash64("text"), one_in) == 0) & (F.length("text") <= SAMPLE_CHARS))
    for row in some.limit(2 * SAMPLE_TEXTS).collect():
        text = row.text.encode().lower()
        start, end, _, joined = _words(text)
        for i in range(len(start) - max_words + 1):
            if joined[i: i + max_words - 1].all():
                found.append(b" ".join(text[a:b] for a, b in zip(start[i: i + max_words], end[i: i + max_words])))
    found = sorted(random.Random(0).sample(found, min(len(found), 200 * ranges)))
    return sorted({found[len(found) * i // ranges] for i in range(1, ranges)}) if found else []


def phrase_counts(texts: DataFrame, max_words: int, min_count: int) -> tuple[DataFrame, list[bytes]]:
    """Automata (lang, range, automaton) of ``texts`` (lang, text), and the borders of their ranges.

    They hold all phrases of up to ``max_words`` words with at least ``min_count`` occurrences; the
    empty phrase counts all words.
    """
    bitmaps: list[np.ndarray] = []
    for _ in range(max_words):
        bitmaps.append(_frequent(texts, bitmaps, min_count))
    frequent = sum(int(np.bitwise_count(b).sum()) for b in bitmaps)
    borders = _borders(texts, max_words, max(1, frequent // RANGE_PHRASES))
    sent = texts.sparkSession.sparkContext.broadcast(bitmaps)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each slice's phrases with their occurrences in it."""
        for lang, text in _slices(batches, COUNTED_BYTES):
            start, end, words, joined = _words(text)
            yield _counted(lang, pa.array([""]), np.array([len(start)]))
            data = np.frombuffer(text, np.uint8)
            for n, (keys, at) in zip(range(1, max_words + 1), _runs(words, joined, lang, sent.value)):
                _, one, times = np.unique(keys, return_index=True, return_counts=True)
                first = at[one]
                for i in range(0, len(first), 100_000):
                    some = first[i: i + 100_000]
                    yield _counted(lang, _cut_out(data, start[some], end[some + n - 1]), times[i: i + 100_000])

    counted = (texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
               .filter((F.col("n") >= min_count) | (F.col("phrase") == "")))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []
        for batch in batches:
            langs, phrases, times = (c.to_pylist() for c in batch.columns)
            for lang, rows in groupby(zip(langs, phrases, times), itemgetter(0)):
                for number, some in by_range([(p.encode(), n) for _, p, n in rows], borders):
                    if held and key != (lang, number):
                        yield _row(*key, Counts.built(held))
                        held = []
                    key = lang, number
                    held += some
        if held:
            yield _row(*key, Counts.built(held))

    automata = (counted.repartition("lang", _range_of(borders)("phrase")).sortWithinPartitions("lang", "phrase")
                .mapInArrow(build, f"lang string, range int, {_AUTOMATON}"))
    return stored(automata, "phrase-counts"), borders


def _counted(lang: str, phrases: pa.Array, times: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([lang]).take(pa.array(np.zeros(len(times), np.int32))), phrases, pa.array(times, pa.int64())],
                                      ["lang", "phrase", "n"])


def _cut_out(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The texts between the given places of ``data``."""
    offsets = np.concatenate(([0], np.cumsum(end - start)))
    places = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[places]))


def _range_of(borders: list[bytes]):
    """A function from a column of phrases to the numbers of their ranges."""
    @F.pandas_udf("int")
    def range_of(phrase: pd.Series) -> pd.Series:
        return phrase.map(lambda p: bisect_right(borders, p.encode())).astype("int32")

    return range_of


_SCHEMA = pa.schema([("lang", pa.string()), ("range", pa.int32()), *((c.split()[0], pa.binary()) for c in _AUTOMATON.split(", "))])


def _row(lang: str, number: int, counts: Counts) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(_SCHEMA.names, (lang, number, *counts.parts())))], schema=_SCHEMA)


def _looked_up(automata: DataFrame, borders: list[bytes], wanted: DataFrame) -> DataFrame:
    """(lang, phrase, n) for the distinct (lang, phrase) of ``wanted``, from the automaton of each one's range."""
    asked = wanted.select("lang", "phrase").distinct().withColumn("range", _range_of(borders)("phrase"))
    rows = automata.unionByName(asked, allowMissingColumns=True)

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = None
        for batch in batches:
            out = []
            for lang, _, *parts, phrase in batch.itertuples(index=False):
                if phrase is None:                       # each range begins with its automaton
                    counts = Counts.of_parts(parts)
                else:
                    out.append((lang, phrase, counts.get(phrase.encode())))
            yield pd.DataFrame(out, columns=["lang", "phrase", "n"])

    return (rows.repartition("lang", "range").sortWithinPartitions("lang", "range", F.col("phrase").asc_nulls_first())
            .mapInPandas(answer, "lang string, phrase string, n long"))


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, limit: int = 2_000, inside: int = 50) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``limit`` closest phrases of each language of ``docs`` (lang, text).

    Words are runs without blanks and tabs inside pieces, which end at ``.,;:!?`` and line ends;
    A-Z is read as a-z. A phrase of 2 to ``max_words`` words that occurs a >= ``min_count`` times is
    cut where a * a / (l * r) is least, with l and r the counts of both parts (of equal cuts the
    first); score is that ratio in millionths, rounded down. Phrases are left out when a longer one
    that holds them occurs at least ``inside`` percent as often. n is the number of words of the
    language. Ties go to the higher a, then to the phrase that sorts first by bytes. A null language
    reads as ``und``; null and empty texts hold no words. Counts below 10**15 give exact scores.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").filter(F.length("text") > 0)
    automata, borders = phrase_counts(texts, max_words, min_count)

    def frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, _, *parts in batch.itertuples(index=False):
                some = [(lang, p.decode(), n) for p, n in Counts.of_parts(parts).items() if n >= min_count and b" " in p]
                yield pd.DataFrame(some, columns=["lang", "phrase", "a"])

    found = stored(automata.mapInPandas(frequent, "lang string, phrase string, a long"), "phrases").withColumn("words", F.split("phrase", " "))

    def part(first: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", first, length), " ")

    size = F.size("words")
    cuts = found.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"), "words").select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, size - F.col("k")).alias("right"))
    wanted = cuts.select("lang", F.explode(F.array("left", "right", F.lit(""))).alias("phrase"))
    counts = stored(_looked_up(automata, borders, wanted), "part-counts")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("(cast(a as decimal(16,0)) * cast(a as decimal(16,0)) * 1000000) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    spans = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice("words", i, n), " "))))
    longer = (found.filter(size > 2).select("lang", F.explode(spans).alias("phrase"), F.col("a").alias("most"))
              .groupBy("lang", "phrase").agg(F.max("most").alias("most")))
    kept = scored.join(longer, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("most") < inside * F.col("a"), F.lit(True)))
    total = counts.filter("phrase = ''").select("lang", "n")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit)
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n",
                                           F.col("cut.score").cast("long").alias("score"))
