"""Toxicity by the nearest labelled examples under TF-IDF cosine.

Learning takes a bounded sample of labelled documents and keeps the words that are much
more frequent in toxic ones. Examples and documents are TF-IDF vectors over these words;
document frequencies are counted over all documents. A document is scored by its nearest
examples, whose votes weigh as the square of their cosine; with nothing near, the score falls
back to the share of toxic documents among those without such words.

The nearest examples are found exactly with an inverted index in blocks: for each block of
examples and each word the index knows the largest weight, so blocks whose best possible
cosine cannot reach the nearest ones found so far are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from shopstream.llm.storage import stored
from shopstream.llm.wordhash import NO_LETTER, batches_of_words, shingles, text_bytes, word_hashes

#: Bounds of the fitted model: labelled examples of each class, and words.
EXAMPLES_PER_CLASS, MOST_WORDS = 10_000, 5_000
LEAST_LIFT = 3.0         # how many times more frequent a word is in toxic examples
LEAST_EVIDENCE = 20.0    # log-likelihood ratio of a word and the label
NEIGHBOURS = 15
BLOCK = 64
PRIOR_WEIGHT = 0.1       # votes that the fallback share counts for

SCORE = "struct<score:double,nearest:array<bigint>,similarity:array<double>>"


@dataclass
class BlockMaxIndex:
    """Unit vectors of examples by word: entries of word t in block b are ``bounds[t, b]`` to ``bounds[t, b + 1]``."""

    ids: np.ndarray          # of the examples
    entries: np.ndarray      # the example that an entry belongs to
    weights: np.ndarray
    bounds: np.ndarray
    largest: np.ndarray      # largest weight of each word in each block

    @classmethod
    def build(cls, vectors: list[tuple[int, np.ndarray, np.ndarray]], words: int) -> tuple[BlockMaxIndex, np.ndarray]:
        """Index of (id, words, weights), and the order in which the examples stand in it.

        Examples that share their heaviest words stand together, so that few blocks matter for a query.
        """
        order = sorted(range(len(vectors)), key=lambda i: [int(vectors[i][1][k]) for k in np.argsort(-vectors[i][2])])
        blocks = max(1, -(-len(order) // BLOCK))
        own = np.concatenate([np.full(len(vectors[i][1]), n) for n, i in enumerate(order)] or [np.zeros(0)]).astype(np.int64)
        word = np.concatenate([vectors[i][1] for i in order] or [np.zeros(0)]).astype(np.int64)
        weight = np.concatenate([vectors[i][2] for i in order] or [np.zeros(0)]).astype(float)
        by = np.lexsort((own, word))
        own, word, weight = own[by], word[by], weight[by]
        cell = word * blocks + own // BLOCK
        bounds = np.searchsorted(cell, np.arange(words)[:, None] * blocks + np.arange(blocks + 1))
        largest = np.zeros(words * blocks)
        np.maximum.at(largest, cell, weight)
        ids = np.array([vectors[i][0] for i in order], np.int64)
        return cls(ids, own, weight, bounds, largest.reshape(words, blocks)), np.array(order, np.int64)

    def nearest(self, words: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of the largest cosine above 0 (ties: the first in the index) and their cosines."""
        best = np.zeros(0, np.int64), np.zeros(0)
        most = weights @ self.largest[words]
        for b in np.argsort(-most, kind="stable"):
            if most[b] <= 0 or len(best[0]) == k and most[b] < best[1][-1] - 1e-12:
                break
            dots = np.zeros(BLOCK)
            for t, w in zip(words, weights):
                part = slice(self.bounds[t, b], self.bounds[t, b + 1])
                dots[self.entries[part] - b * BLOCK] += w * self.weights[part]
            found = np.flatnonzero(dots)
            ids, cosines = np.concatenate([best[0], found + b * BLOCK]), np.concatenate([best[1], dots[found]])
            first = np.lexsort((ids, -cosines))[:k]
            best = ids[first], cosines[first]
        return best


@dataclass
class Model:
    words: np.ndarray        # hashes, ascending
    rarity: np.ndarray       # inverse document frequencies
    index: BlockMaxIndex
    labels: np.ndarray       # of the examples in the index
    votes: np.ndarray        # documents that each example stands for
    fallback: float          # share of toxic documents among those without any of the words

    def vector(self, text_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return unit_vector(*counted(text_words, self.words), self.rarity)

    def score(self, text_words: np.ndarray) -> tuple[float, list[int], list[float]]:
        words, weights = self.vector(text_words)
        if not len(words):
            return self.fallback, [], []
        near, cosines = self.index.nearest(words, weights)
        votes = self.votes[near] * cosines**2
        total = votes.sum() / (self.votes[near].mean() if len(near) else 1)
        share = (votes @ self.labels[near]) / votes.sum() if len(near) else 0.0
        score = (total * share + PRIOR_WEIGHT * self.fallback) / (total + PRIOR_WEIGHT)
        return float(score), self.index.ids[near].tolist(), cosines.tolist()


def counted(text_words: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of the ascending ``vocabulary`` in a text and how often each occurs."""
    if not len(vocabulary):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(vocabulary, text_words), len(vocabulary) - 1)
    return np.unique(at[vocabulary[at] == text_words], return_counts=True)


def unit_vector(words: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    weights = (1 + np.log(np.maximum(counts, 1))) * rarity[words]
    length = np.sqrt(weights @ weights)
    return (words, weights / length) if length > 0 else (words[:0], weights[:0])


def _log_likelihood(a: float, b: float, rows: float, columns: float) -> Column:
    """Evidence that a word (in a of the toxic and b of the clean examples) and the label belong together."""
    def part(seen: Column, total: Column, of: float) -> Column:
        return F.when(seen > 0, seen * F.log(seen * (rows + columns) / (total * of))).otherwise(0.0)
    a, b = F.col(a), F.col(b)
    rest = F.lit(rows + columns) - a - b
    return 2 * (part(a, a + b, rows) + part(b, a + b, columns) + part(F.lit(rows) - a, rest, rows)
                + part(F.lit(columns) - b, rest, columns))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic") -> Model:
    """Learn from the rows of ``labels`` (``id_col``, ``label_col`` 0 or 1) whose texts are in ``docs``.

    At most ``EXAMPLES_PER_CLASS`` documents of each class are used, those whose hashed ids are
    least. Copies and most near-copies count once: of examples that agree in the least hash
    of their five-word shingles one stays, so a text does not make its own words telling. Rows with a null id or
    label are ignored. Without examples of both classes every score is the share of toxic
    labels (0 without labels).
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).filter(
        "id is not null and label in (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
    totals = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = [known.filter(F.col("label") == c).orderBy(F.xxhash64("id"), "id").limit(EXAMPLES_PER_CLASS) for c in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, lists in batches_of_words(batch, 2, NO_LETTER):
                least = [int(shingles(x, 5).view(np.int64).min(initial=2**63 - 1)) for x in lists]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([x.view(np.int64) for x in lists], pa.list_(pa.int64())),
                     pa.array(least, pa.int64())], ["id", "label", "words", "least"])

    examples = stored(texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "id").select("id", "label", "text")
                      .mapInArrow(word_lists, "id long, label int, words array<long>, least long")
                      .dropDuplicates(["label", "least"]), "examples")
    sizes = {r.label: r["count"] for r in examples.groupBy("label").count().collect()}
    n1, n0 = sizes.get(1, 0), sizes.get(0, 0)
    everything = sum(totals.values())
    if not n0 or not n1:
        index, _ = BlockMaxIndex.build([], 0)
        empty = np.zeros(0)
        return Model(empty.astype(np.uint64), empty, index, empty, empty, totals.get(1, 0) / max(1, everything))

    seen = (examples.select("label", F.explode(F.array_distinct("words")).alias("word")).groupBy("word")
            .agg(F.sum("label").cast("double").alias("a"), F.sum(1 - F.col("label")).cast("double").alias("b")))
    evidence = _log_likelihood("a", "b", float(n1), float(n0))
    telling = (seen.filter((F.col("a") / n1 >= LEAST_LIFT * F.col("b") / n0) & (evidence >= LEAST_EVIDENCE))
               .orderBy(evidence.desc(), "word").limit(MOST_WORDS).select("word").collect())
    words = np.sort(np.array([r.word for r in telling], np.int64).view(np.uint64))

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, have = 0, np.zeros(len(words), np.int64)
        for batch in batches:
            rows += batch.num_rows
            for _, lists in batches_of_words(batch, 0, NO_LETTER):
                for x in lists:
                    have[counted(x, words)[0]] += 1
        some = np.flatnonzero(have)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(have[some], rows))], ["word", "n"])

    spread = {r.word: r.n for r in texts.select("text").mapInArrow(presence, "word long, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).collect()}
    rarity = np.log((1 + spread.get(-1, 0)) / (1 + np.array([spread.get(i, 0) for i in range(len(words))], float))) + 1

    def telling_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [counted(np.asarray(x.values, np.int64).view(np.uint64), words) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([p[0] for p in pairs], pa.list_(pa.int64())),
                 pa.array([p[1] for p in pairs], pa.list_(pa.int64()))], ["id", "label", "words", "counts"])

    rows = sorted(examples.mapInArrow(telling_counts, "id long, label int, words array<long>, counts array<long>").collect())
    stand_for = {1: totals[1] / n1, 0: totals[0] / n0}
    vectors, marks, without = [], [], {0: 1.0, 1: 0.0}
    for r in rows:
        w, x = unit_vector(np.array(r.words, np.int64), np.array(r.counts, np.int64), rarity)
        if len(w):
            vectors.append((r.id, w, x))
            marks.append(r.label)
        else:
            without[r.label] += stand_for[r.label]
    index, order = BlockMaxIndex.build(vectors, len(words))
    own = np.array(marks, float)[order] if marks else np.zeros(0)
    return Model(words, rarity, index, own, np.where(own == 1, stand_for[1], stand_for[0]),
                 without[1] / (without[0] + without[1]))


def toxicity(docs: DataFrame, model: Model, text_col: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``into``: the score from 0 to 1, and the nearest examples with their cosines.

    Only the text is an input. Null and empty texts, and texts without telling words, get
    the fallback share and no examples. All rows and columns stay; a column of the same
    name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(SCORE)
    def score(texts: pd.Series) -> pd.DataFrame:
        own, rows = shared.value, []
        for at in range(0, len(texts), 512):
            hashes, first = word_hashes(*text_bytes(pa.array(texts.iloc[at: at + 512], pa.string(), from_pandas=True)), NO_LETTER)
            rows += [own.score(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
        return pd.DataFrame(rows, columns=["score", "nearest", "similarity"])

    return docs.withColumn(into, score(F.col(text_col)))
