import random
import re

from shopstream.llm import contamination


def words(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def by_looking_everywhere(docs, items):
    windows = {}
    for i, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k:k + 13]), set()).add(i)
    sizes = {len(w) for w in windows}
    out = []
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for k in range(len(w) - n + 1):
                own = windows.get(tuple(w[k:k + n]))
                if own:
                    hit.update(range(k, k + n))
                    found |= own
        names = sorted(str(x) for x in found if x is not None)
        out.append((i, len(w), len(hit), names, bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=str)


def result(df):
    return sorted(((r[0], r.n_words, r.n_hit, r["items"], r.contaminated) for r in df.collect()), key=str)


def test_equals_a_full_search_on_sample_documents(spark, data_dir):
    docs, items = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "benchmark"))
    want = by_looking_everywhere([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert result(contamination.contamination(docs, items)) == want
    assert sum(r[4] for r in want) > 0


def test_equals_a_full_search_on_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK", 20)      # several blocks of windows
    rng = random.Random(3)
    run = lambda n: " ".join(rng.choice("aa bb cc dd É é ß x1".split()) for _ in range(n))
    items = [(i, run(rng.choice([1, 3, 12, 13, 14, 30]))) for i in range(12)] + [(50, None), (51, " ,;"), (None, "aa cc é"), (2, "Éa B")]
    docs = [(i, run(40) + rng.choice([" ", "-", "\n"]) + rng.choice(items)[1].upper()) for i in range(12)] \
        if all(t for _, t in items) else [(i, run(40) + "-" + (rng.choice(items)[1] or "")) for i in range(12)]
    docs += [(100, None), (101, ""), (102, "éA b éa B"), (103, "Éa b"), (None, "bb aa cc é"), (None, None), (7, "aa cc é"), (7, "bb"), (7, "bb")]
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, n_hit int")
    bench = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, word string")
    assert result(contamination.contamination(frame, bench)) == by_looking_everywhere(docs, items)
    assert result(contamination.contamination(frame.limit(0), bench)) == []
    assert {r[2] for r in result(contamination.contamination(frame, bench.limit(0)))} == {0}
