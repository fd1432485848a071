"""Passages that several documents share, wherever they stand in the text.

Whole paragraphs come first: equal ones are merged, near-equal ones are found by banded
MinHash samples and confirmed by exact Jaccard similarity (see ``paragraphs``). What
remains are passages within paragraphs or across them, among the text that is no copy of an
earlier paragraph.

Two runs of 50 words are near-equal when the sets of their five-word shingles have a
Jaccard similarity of at least 0.8. A word changed, inserted or left out in the middle still
allows that, more does not, so near-equal runs have at least 24 equal words in a row. Of each
24 words the least hash among the twelve-word runs is sampled: two near-equal runs have
a sample in common for certain.

In each group of equal samples the first place is the pivot, and the words around each other
place are laid beside those around the pivot, with the words on one side moved by up to
``MOST_SHIFT`` where that is needed. Places unlike the pivot, such as those that share only a
boilerplate line with it, are then compared with all others of their group, in cells of
bounded size that give only the links that matter. Linked places form components, of which
the first place stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window, functions as F

from shopstream.llm.components import components
from shopstream.llm.paragraphs import shared_paragraphs
from shopstream.llm.storage import stored
from shopstream.llm.wordhash import batches_of_words, shingles, text_bytes, word_hashes

WORDS, SHINGLE = 50, 5
RUN, SAMPLE = 24, 12                       # equal words that near-equal runs have in a row, and words of a sample
MOST_SHIFT = 2                             # more words inserted make 50 words too different
LEAST_SIMILARITY = 0.8
BEFORE = WORDS - SHINGLE                   # words of context before a sample, and WORDS + SHINGLE from its start on
CONTEXT = BEFORE + WORDS + SHINGLE
CELL_PLACES = 1024                         # places on either side of a cell
PAIRS_AT_ONCE = 4096                       # about as many pairs of a cell are compared in one step
RUNS = "start int, end int, start_b int, end_b int"
LINKS = pa.schema([(c, pa.int64()) for c in ("id", "place", "id_b", "place_b")] + [(c, pa.int32()) for c in ("start", "end", "start_b", "end_b")])


def sample_places(words: np.ndarray, run: int = WORDS, width: int = SHINGLE) -> np.ndarray:
    """Where the least shingle of each run of ``run`` words begins; none in shorter texts."""
    if len(words) < run:
        return np.zeros(0, np.int64)
    windows = sliding_window_view(shingles(words, width), run - width + 1)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, key, place) of all samples; the texts of a batch are laid end to end, and runs that cross a border are left out."""
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            words, first = word_hashes(*text_bytes(part.column(1)))
            if len(words) < RUN:
                continue
            text = np.repeat(np.arange(part.num_rows), np.diff(first))
            keys = shingles(words, SAMPLE)
            windows = sliding_window_view(keys, RUN - SAMPLE + 1)
            places = (windows.argmin(axis=1) + np.arange(len(windows)))[text[: len(windows)] == text[RUN - 1:]]
            if not len(places):
                continue
            places = places[np.r_[True, places[1:] != places[:-1]]]
            own, text = keys[places], text[places]
            # One word or phrase repeated many times gives one key at many places. Its ends are enough, each
            # with a key of its own: the first ends of two such runs are alike, and so are the last ends.
            again = np.r_[False, (own[1:] == own[:-1]) & (text[1:] == text[:-1])]
            ends = ~again | np.r_[~again[1:], True]
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(text[ends])), pa.array(np.where(again, ~own, own)[ends].view(np.int64)),
                                              pa.array((places - first[text])[ends])], ["id", "key", "place"])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in batches_of_words(batch, 1, rows=64):
            ids, places, around = [], [], []
            for i, at, words in zip(part.column(0).to_pylist(), part.column(2).to_pylist(), texts):
                short = (words & np.uint64(0x7FFFFFFF)).astype(np.int32) | np.int32(1)     # 0 stands for no word
                padded = np.concatenate([np.zeros(BEFORE, np.int32), short, np.zeros(CONTEXT, np.int32)])
                at = [p for p in at if p < len(words)]
                ids += [i] * len(at)
                places += at
                around += [padded[p: p + CONTEXT] for p in at]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(places, pa.int64()),
                                              pa.array(around, pa.list_(pa.int32()))], ["id", "place", "around"])


def _equal_shingles(same: np.ndarray) -> np.ndarray:
    """Where ``SHINGLE`` (five) equal words begin."""
    two = same[:, :-1] & same[:, 1:]
    return two[:, :-3] & two[:, 2:-1] & same[:, 4:]


def _widest(same: np.ndarray, equal: np.ndarray, longer: int) -> tuple[np.ndarray, np.ndarray]:
    """Where near-equal runs begin and end in rows; -1 and -1 without any. The second text's runs are ``longer`` words longer.

    The longer of two runs has ``WORDS`` words.
    """
    whole = WORDS - SHINGLE + 1
    in_window = whole - max(longer, 0)
    total = np.zeros((len(equal), equal.shape[1] + 1), np.int16)
    np.cumsum(equal, axis=1, out=total[:, 1:])
    common = total[:, in_window:] - total[:, :-in_window]
    fits = common >= LEAST_SIMILARITY * (2 * whole - abs(longer) - common)
    first, last = fits.argmax(axis=1), fits.shape[1] - 1 - fits[:, ::-1].argmax(axis=1)
    within = same & (np.arange(same.shape[1]) >= first[:, None]) & (np.arange(same.shape[1]) < last[:, None] + in_window + SHINGLE - 1)
    start, end = within.argmax(axis=1), same.shape[1] - within[:, ::-1].argmax(axis=1)
    found = fits.any(axis=1)
    return np.where(found, start, -1), np.where(found, end, -1)


def common_run(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For rows of words around a common sample, start and end of the common passage in a and in b; -1 where there is none."""
    same = (a == b) & (a != 0)
    equal = _equal_shingles(same)
    start, end = _widest(same, equal, 0)
    runs = np.stack([start, end, start, end], axis=1)
    least = int(np.floor(LEAST_SIMILARITY * (2 * (WORDS - SHINGLE + 1) - MOST_SHIFT) / (1 + LEAST_SIMILARITY)))
    for shift in [s for n in range(1, MOST_SHIFT + 1) for s in (n, -n)]:
        rest = np.flatnonzero(runs[:, 0] < 0)
        if not len(rest):
            break
        moved = np.zeros((len(rest), a.shape[1]), b.dtype)
        if shift > 0:
            moved[:, :-shift] = b[rest, shift:]
        else:
            moved[:, -shift:] = b[rest, :shift]
        beside = (a[rest] == moved) & (moved != 0)
        for after in (True, False):
            side = beside.copy()
            side[:, slice(0, BEFORE + SAMPLE) if after else slice(BEFORE, None)] = False
            more = _equal_shingles(side)
            both = equal[rest] | more
            some = np.flatnonzero(more.any(axis=1) & (both.sum(axis=1) >= least) & (runs[rest, 0] < 0))
            if len(some):
                start, end = _widest(same[rest[some]] | side[some], both[some], shift if after else -shift)
                found = start >= 0
                start, end = start[found], end[found]
                runs[rest[some[found]]] = np.stack([start, end, start + shift * (not after), end + shift * after], axis=1)
    return runs


def _common(a: pd.Series, b: pd.Series) -> pd.DataFrame:
    runs = common_run(np.stack(a.to_list()), np.stack(b.to_list())) if len(a) else np.zeros((0, 4), int)
    return pd.DataFrame(runs, columns=["start", "end", "start_b", "end_b"])


def _cell_links(cell: pa.Table) -> pa.Table:
    """Links of the places marked ``apart`` with the others: for each its widest passage, and one link for any two parts joined."""
    ids, places, is_apart = (cell.column(c).to_numpy() for c in ("id", "place", "apart"))
    order = np.lexsort((places, ids))
    ids, places, is_apart = ids[order], places[order], is_apart[order]
    words = cell.column("around").combine_chunks().flatten().to_numpy().reshape(-1, CONTEXT)[order]
    apart, others = np.flatnonzero(is_apart), np.flatnonzero(~is_apart)
    beside = np.r_[BEFORE + SAMPLE: BEFORE + RUN, BEFORE - 1: BEFORE - 1 - (RUN - SAMPLE): -1]
    next_words = words[:, beside]
    part, links, waiting = np.arange(len(cell)), [], []

    def compare() -> None:
        """Lay all waiting rows beside their candidates at once."""
        rows, near = np.repeat([i for i, _ in waiting], [len(n) for _, n in waiting]), np.concatenate([n for _, n in waiting])
        waiting.clear()
        runs = common_run(words[rows], words[near])
        found = runs[:, 0] >= 0
        rows, near, runs = rows[found], near[found], runs[found]
        for i in np.unique(rows):
            own = slice(*np.searchsorted(rows, [i, i + 1]))
            others, common = near[own], runs[own]
            take = {int((common[:, 1] - common[:, 0]).argmax())}
            parts, first = np.unique(part[others], return_index=True)
            take.update(first[parts != part[i]].tolist())
            links.extend((ids[i], places[i], ids[others[k]], places[others[k]], *common[k]) for k in take)
            part[np.isin(part, parts)] = part[i]

    for i in apart:
        near = others[ids[others] != ids[i]]
        same = (next_words[near] == next_words[i]).reshape(len(near), 2, RUN - SAMPLE)
        # Near-equal runs share RUN words around the sample.
        near = near[np.logical_and.accumulate(same, axis=2).sum(axis=(1, 2)) >= RUN - SAMPLE]
        if len(near):
            waiting.append((i, near))
        if sum(len(n) for _, n in waiting[-64:]) >= PAIRS_AT_ONCE or len(waiting) >= 64:
            compare()
    if waiting:
        compare()
    columns = np.array(links, np.int64).reshape(-1, len(LINKS)).T
    return pa.table([pa.array(c, t) for c, t in zip(columns, LINKS.types)], schema=LINKS)


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, start, end, kept, first_id) for each passage that also stands in another document.

    start and end count words, end exclusive. Passages of 50 words and more are found, with
    single words changed, inserted or left out, or not; a near-equal paragraph counts as a whole. kept is true in the document where the passage stands first (the least
    id) and should stay; elsewhere it can be removed, and first_id names the document that keeps it.
    Overlapping passages of one kind are joined, so a passage can go back to several first
    documents; the least is named. Documents that share nothing are not in the result, nor
    are null, empty and short texts, and rows with a null id. Rows that repeat an id count
    as one document. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    samples = texts.mapInArrow(_keys, "id long, key long, place long")
    paragraphs = stored(shared_paragraphs(texts), "shared_paragraphs")
    copied = (paragraphs.filter("id <> first.id or start <> first.start").groupBy("id")
              .agg(F.collect_set(F.struct("start", "end")).alias("copied")))

    def shared(places: DataFrame) -> DataFrame:
        """(key, pivot) of the samples that several documents have."""
        return (places.groupBy("key").agg(F.max("id").alias("last"), F.min(F.struct("id", "place")).alias("pivot"))
                .filter("last > pivot.id").select("key", "pivot"))

    within = F.exists("copied", lambda p: (p["start"] <= F.col("place")) & (F.col("place") + SAMPLE <= p["end"]))
    # Sampled and dealt once for the grouping and the join, for which both must read the same columns. Most samples stand in
    # one document only: hashing the keys of the others saves sorting them all.
    dealt = samples.filter("id is not null and key is not null").repartition("key")
    several = (dealt.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("place").alias("n"))
               .filter("n > 1 and first < last").select("key"))
    samples = stored(dealt.join(several.hint("shuffle_hash"), "key").join(copied, "id", "left")
                     .filter(~F.coalesce(within, F.lit(False))).select("id", "key", "place"), "samples")
    groups = shared(samples)
    pairs = stored(samples.join(groups, "key").select("key", F.struct("id", "place").alias("a"), F.col("pivot").alias("b"))
                   .filter("a <> b").distinct(), "pairs")

    points = pairs.select("a.*").unionByName(pairs.select("b.*")).distinct().groupBy("id").agg(F.collect_list("place").alias("places"))
    around = stored(texts.join(points, "id").select("id", "text", "places").mapInArrow(_contexts, "id long, place long, around array<int>")
                    .select(F.struct("id", "place").alias("at"), "around"), "contexts")
    common = F.pandas_udf(_common, f"struct<{RUNS.replace(' int', ':int')}>")
    compared = stored(pairs.join(around.toDF("a", "around_a"), "a").join(around.toDF("b", "around_b"), "b")
                      .select("key", "a", "b", common("around_a", "around_b").alias("run")), "compared")

    # Groups with places unlike the pivot: each of these meets all others, part by part.
    sizes = (compared.groupBy("key").agg(F.count("*").alias("n"), F.count_if(F.col("run.start") < 0).alias("n_apart"))
             .filter("n_apart > 0 and n > 1")
             .select("key", F.ceil(F.col("n") / CELL_PLACES).alias("parts"), F.ceil(F.col("n_apart") / CELL_PLACES).alias("parts_apart")))
    left = compared.join(sizes, "key").select("key", F.col("a").alias("at"), (F.col("run.start") < 0).alias("apart"), "parts", "parts_apart")
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("at"), F.col(n))
    cells = (left.filter("apart").select("key", "at", "apart", own("parts_apart").alias("i"), numbers("parts").alias("j"))
             .unionByName(left.select("key", "at", F.lit(False).alias("apart"), numbers("parts_apart").alias("i"), own("parts").alias("j"))))
    more = (cells.join(around, "at").select("key", "i", "j", "at.*", "apart", "around").groupBy("key", "i", "j")
            .applyInArrow(_cell_links, f"id long, place long, id_b long, place_b long, {RUNS}")
            .select(F.struct("id", "place").alias("a"), F.struct(F.col("id_b").alias("id"), F.col("place_b").alias("place")).alias("b"),
                    F.struct("start", "end", "start_b", "end_b").alias("run")))
    aligned = stored(compared.filter("run.start >= 0 and a.id <> b.id").select("a", "b", "run").unionByName(more), "passages")
    firsts = components(aligned.select("a", "b"))

    spans = (aligned.select(F.col("a").alias("node"), F.struct("run.start", "run.end").alias("run"))
             .unionByName(aligned.select(F.col("b").alias("node"), F.struct(F.col("run.start_b").alias("start"), F.col("run.end_b").alias("end")).alias("run"))))
    spans = (spans.join(firsts, "node")
             .select(F.col("node.id").alias("id"), (F.col("node.place") - BEFORE + F.col("run.start")).alias("start"),
                     (F.col("node.place") - BEFORE + F.col("run.end")).alias("end"),
                     (F.col("node.id") == F.col("component.id")).alias("kept"), F.col("component.id").alias("first_id"))
             .unionByName(paragraphs.select("id", "start", "end", (F.col("id") == F.col("first.id")).alias("kept"), F.col("first.id").alias("first_id")))
             .distinct())
    by_place = Window.partitionBy("id", "kept").orderBy("start", "end")
    reached = F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    joined = (spans.withColumn("new", F.coalesce((F.col("start") > reached).cast("int"), F.lit(1)))
              .withColumn("run", F.sum("new").over(by_place.rowsBetween(Window.unboundedPreceding, 0))))
    return (joined.groupBy("id", "kept", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_id").alias("first_id"))
            .select(F.col("id").alias(id_col), "start", "end", "kept", "first_id"))
