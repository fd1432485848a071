import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shopstream.llm import commonlines
from shopstream.llm.commonlines import Cuckoo, LineIndex


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def by_counting(texts, min_docs, of=None):
    """(lines, dropped, kept text) of each text in ``of``, by counting all lines of ``texts``."""
    docs = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} if k)
    out = []
    for text in texts if of is None else of:
        lines = (text or "").split("\n")
        kept = [x for x in lines if docs[key(x)] < min_docs]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def cleaned(index, docs):
    return [tuple(r) for r in index.clean(docs).orderBy("doc_id").select("cleaned.*").collect()]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_equals_counting_on_sample_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    texts = [r.text for r in docs.orderBy("doc_id").collect()]
    got = cleaned(LineIndex.empty(spark).add(docs), docs)
    assert got == by_counting(texts, 10) and sum(n for _, n, _ in got) > 100


def test_adding_and_removing_documents_gives_the_index_of_the_rest(spark, monkeypatch):
    monkeypatch.setattr(commonlines, "SHARDS", 3)
    rng = np.random.default_rng(1)
    texts = ["\n".join(f"Line {n}" for n in rng.integers(0, 60, 12)) for _ in range(90)]
    texts += ["", None, " \n\t\n", "É\né\n É ", "LINE 3 \n line 3\r\nnew", "\n".join(["x"] * 5000), "line 3", "line 3"]
    first, later = frame(spark, texts[:60]), frame(spark, texts[60:])
    one = LineIndex.empty(spark, min_docs=9).add(first)
    both = one.add(later)
    everything = frame(spark, texts)
    assert cleaned(both, everything) == by_counting(texts, 9)
    less = both.remove(first)
    assert cleaned(less, everything) == by_counting(texts[60:], 9, texts)
    assert cleaned(less.add(first), everything) == cleaned(both, everything)
    assert cleaned(one, everything) == by_counting(texts[:60], 9, texts)          # earlier indexes stay as they were
    gone = less.remove(later)
    assert gone.counts.count() == 0 and not any(any(r.cuckoo) for r in gone.filters.collect())


def test_equal_results_without_filters(spark, monkeypatch):
    texts = ["a\nb\nc", "a\nb", "a", "d"]
    docs = frame(spark, texts).withColumn("cleaned", F.lit(1)).withColumn("h", F.lit(2)).withColumn("drop", F.lit(3))
    index = LineIndex.empty(spark, min_docs=2).add(docs)
    assert cleaned(index, docs) == by_counting(texts, 2)
    monkeypatch.setattr(commonlines, "FILTER_BYTES", -1)
    assert cleaned(index, docs) == by_counting(texts, 2)
    assert cleaned(index, docs.limit(0)) == []


def test_filter_holds_what_was_inserted_and_forgets_what_was_deleted():
    hashes = np.random.default_rng(2).integers(0, 2**63, 5000, dtype=np.uint64) * np.uint64(2)

    def held(cuckoo, some):
        print_, one, two = Cuckoo.places(some, len(cuckoo.table))
        return ((cuckoo.table[one] == print_[:, None]) | (cuckoo.table[two] == print_[:, None])).any(axis=1)

    cuckoo = Cuckoo.sized(3000)
    for h in hashes[:3000]:
        cuckoo.insert(h)
    assert not cuckoo.full and held(cuckoo, hashes[:3000]).all() and held(cuckoo, hashes[3000:]).mean() < 0.01
    for h in hashes[:1500]:
        cuckoo.delete(h)
    assert held(cuckoo, hashes[1500:3000]).all() and held(cuckoo, hashes[:1500]).mean() < 0.01
    small = Cuckoo(np.zeros((1, 4), np.uint16))
    for h in hashes[:5]:
        small.insert(h)
    assert small.full
