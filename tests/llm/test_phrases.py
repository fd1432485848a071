import re
from collections import Counter

import pytest

from shopstream.llm import phrases
from shopstream.llm.automaton import Counts, by_range


def by_counting(rows, limit=2000):
    """All collocations from plain counters and whole numbers of any size."""
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", low):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i: i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in f.items() if len(p) > 2 and a >= 10}
    most = Counter()
    for (lang, *words), a in frequent.items():
        if len(words) == 3:
            for part in (words[:2], words[1:]):
                most[lang, *part] = max(most[lang, *part], a)
    found = {}
    for (lang, *words), a in frequent.items():
        if most[lang, *words] and 100 * most[lang, *words] >= 50 * a:
            continue
        cuts = [(1000000 * a * a // (f[lang, *words[:k]] * f[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), f[lang, *words[:k]], f[lang, *words[k:]]))
    return sorted((lang, rank, p.decode(), -a, l, r, n[lang], -s)
                  for lang, some in found.items() for rank, (s, a, p, l, r) in enumerate(sorted(some)[:limit], 1))


def result(df):
    return sorted(tuple(r) for r in df.collect())


def test_equals_counting_on_sample_documents(spark, data_dir, monkeypatch):
    monkeypatch.setattr(phrases, "RANGE_PHRASES", 1000)
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    want = by_counting([tuple(r) for r in docs.select("lang", "text").collect()])
    assert result(phrases.collocations(docs)) == want and len(want) > 1000


def test_odd_texts(spark):
    text = "New  York\tCity, new york. NEW YORK city! of the\x01x \x01 b É é ÉCOLE a b\x0ba b"
    rows = [("en", text)] * 11 + [(None, text)] * 12 + [("und", "a b c")] * 3 + [("xx", None), ("xx", ""), ("yy", " . "), ("zz", "x " * 20_000)]
    rows += [("en", "the " * n) for n in range(30)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, phrase int, n int")
    assert result(phrases.collocations(docs)) == by_counting(rows)
    assert result(phrases.collocations(docs, limit=2)) == by_counting(rows, 2)
    assert phrases.collocations(docs.limit(0)).collect() == []


def test_each_phrase_is_held_once(spark, monkeypatch):
    monkeypatch.setattr(phrases, "COUNTED_BYTES", 100)       # many slices, whose counts must add up before an automaton is built
    texts = spark.createDataFrame([("en", f"one  two\tthree rare{i}. one two") for i in range(40)], "lang string, text string").repartition(4)
    automata, _ = phrases.phrase_counts(texts, 3, 10)
    held = [item for row in automata.collect() for item in Counts.of_parts(row[2:]).items()]
    assert sorted(held) == [(b"", 240), (b"one", 80), (b"one two", 80), (b"one two three", 40), (b"three", 40), (b"two", 80), (b"two three", 40)]


@pytest.mark.parametrize("words", [[], [b""], [b"a"], [b"", b"a", b"ab", b"abc", b"b", b"bc", b"c"], [b"%d th" % i for i in range(3000)]])
def test_automaton_holds_phrases_and_counts(words):
    items = [(w, i * 7 + 1) for i, w in enumerate(sorted(words))]
    held = Counts.of_parts(Counts.built(items).parts())
    assert list(held.items()) == items and all(held.get(w) == n for w, n in items)
    assert held.get(b"abx") == held.get(b"zz") == 0
    assert len(held.first) < max(20, len(words) / 3)          # endings are shared
    cut = list(by_range(items, [b"a", b"abc", b"b0"]))
    assert [i for _, some in cut for i in some] == items
    assert all((number == 0) == (some[-1][0] < b"a") and (number == 3) == (some[0][0] >= b"b0") for number, some in cut)
