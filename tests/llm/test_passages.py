import random

import numpy as np
import pyarrow as pa

from shopstream.llm import components, paragraphs, passages
from shopstream.llm.wordhash import batches_of_words, shingles


def test_sample_documents_that_share_fifty_words_are_found(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    texts = {r.doc_id: (r.text or "").lower().split() for r in docs.collect()}
    holders = {}
    for i, words in texts.items():
        for k in range(len(words) - 49):
            holders.setdefault(tuple(words[k:k + 50]), set()).add(i)
    want = set().union(*(ids for ids in holders.values() if len(ids) > 1))
    rows = passages.shared_passages(docs).collect()
    got = {r.doc_id for r in rows}
    assert len(want) > 20 and len(want - got) <= 0.01 * len(want)
    for r in rows:      # whatever is removed stays in an earlier document, up to single changed words
        assert 0 <= r.start < r.end <= len(texts[r.doc_id]) and (r.kept or r.first_id < r.doc_id)


def test_inserted_passages_and_odd_rows(spark):
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage, other = words(52), words(60)
    changed = list(other)
    changed[30] = "changed"
    short = words(25)
    rows = [(i, " ".join(words(rng.randrange(80)) + passage + words(rng.randrange(80)))) for i in range(30)]
    rows += [(40, " ".join(words(30) + other)), (41, " ".join(changed + words(30)))]
    rows += [(50 + i, " ".join(words(60) + short + words(60))) for i in range(5)]
    rows += [(60, None), (61, ""), (62, "a b c"), (63, "a b c"), (None, " ".join(passage)), (64, "x " * 5000), (29, rows[29][1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int")
    got = {}
    for r in passages.shared_passages(docs).collect():
        got.setdefault(r.doc_id, []).append((r.end - r.start, r.kept, r.first_id))
    assert set(got) == {*range(30), 40, 41}
    assert all((52, i == 0, 0) in got[i] for i in range(30))
    assert [k for _, k, _ in got[40]] == [True] and [(k, f) for _, k, f in got[41]] == [(False, 40)]
    assert passages.shared_passages(docs.limit(0)).collect() == []


def test_every_run_of_fifty_words_has_its_least_shingle_sampled():
    words = np.random.default_rng(3).integers(0, 2**63, 700, dtype=np.uint64)
    places, all_shingles = set(passages.sample_places(words).tolist()), shingles(words, 5)
    assert all(int(all_shingles[k:k + 46].argmin()) + k in places for k in range(len(words) - 49))
    assert len(places) < 700 / 15


def test_inserted_and_missing_words(spark):
    rng = random.Random(4)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    rows, want = [], set()
    for case in range(60):
        size, at = (50, 60, 80)[case % 3], 10 * case
        passage = words(size)
        middle = size // 2
        changed = passage[:middle] + words(1) + passage[middle:] if case % 2 else passage[:middle] + passage[middle + 1:]
        rows += [(at, words(40) + passage + words(40)), (at + 1, words(30) + changed + words(50))]
        want |= {at, at + 1}
    got = passages.shared_passages(spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")).collect()
    assert {r.doc_id for r in got} == want
    text = dict(rows)
    assert all(r.end - r.start >= 47 and r.end <= len(text[r.doc_id]) for r in got)


def test_passages_around_common_lines(spark):
    rng = random.Random(9)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    rows, want = [], set()
    for case in range(60):          # the first document shares only common words with the others
        at, common = 1000 + 10 * case, words((35, 44)[case % 2])
        passage = words(10) + common + words(10)
        rows += [(at, words(40) + common + words(40)), (at + 1, words(40) + passage + words(40)), (at + 2, words(20) + passage + words(40))]
        want |= {at + 1, at + 2}
    line = words(40)                # a line that stands in many documents
    rows += [(2000 + i, words(30) + line + words(30)) for i in range(300)]
    passage = words(8) + line + words(8)
    rows += [(3000 + i, words(30) + passage + words(30)) for i in range(3)]
    want |= {3000, 3001, 3002}
    got = passages.shared_passages(spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")).collect()
    assert {r.doc_id for r in got} == want
    assert {r.doc_id: (r.end - r.start, r.first_id) for r in got}[3002] == (56, 3000)
    text = dict(rows)
    assert all(r.end - r.start >= 47 and r.end <= len(text[r.doc_id]) for r in got)


def test_every_run_of_equal_words_has_a_sample():
    words = np.random.default_rng(3).integers(0, 2**63, 700, dtype=np.uint64)
    places = passages.sample_places(words, passages.RUN, passages.SAMPLE)
    assert all(((places >= k) & (places + passages.SAMPLE <= k + passages.RUN)).any() for k in range(700 - passages.RUN + 1))


def test_near_equal_paragraphs(spark):
    rng = random.Random(12)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    rows, want, similar = [], set(), lambda a, b: len(a & b) / len(a | b) >= 0.8
    sets = lambda x: {tuple(x[k:k + 5]) for k in range(len(x) - 4)}
    for case in range(80):
        at, paragraph = 10 * case, words(rng.randrange(50, 150))
        changed = list(paragraph)
        for _ in range(rng.randrange(4)):
            place = rng.randrange(len(changed))
            changed[place:place + 1] = [[], words(1), words(2)][rng.randrange(3)]
        lines = [[words(20), paragraph, words(60)], [words(70), words(5), changed]]
        rows += [(at + k, "\n".join(" ".join(x) for x in part)) for k, part in enumerate(lines)]
        if similar(sets(paragraph), sets(changed)):
            want |= {(at, 20, 20 + len(paragraph)), (at + 1, 75, 75 + len(changed))}
    texts = spark.createDataFrame([*rows, (9000, None), (9001, "")], "id long, text string")
    got = {(r.id, r.start, r.end) for r in paragraphs.shared_paragraphs(texts).collect()}
    assert len(want) > 80 and got <= want and len(want - got) <= 2


def test_samples_of_a_batch_are_those_of_each_text():
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcdefgh", k=n)) for n in (0, 23, 24, 60, 5, 200)] + [None, "the " * 90, "the " * 90]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["id", "text"])
    got = [row for part in passages._keys([batch]) for row in zip(*[c.to_pylist() for c in part.columns])]
    for i, text in enumerate(texts):
        (_, (words,)), = batches_of_words(batch.slice(i, 1), 1)
        want = passages.sample_places(words, passages.RUN, passages.SAMPLE).tolist()
        own = [place for at, _, place in got if at == i]
        assert own == (want if i < 7 else [want[0], want[-1]])
    assert [key for at, key, _ in got if at == 7] == [key for at, key, _ in got if at == 8]


def test_band_keys_of_sets_laid_end_to_end_are_those_of_each_set():
    values = np.random.default_rng(6).integers(0, 2**63, 300, dtype=np.uint64)
    starts, ends = np.array([0, 40, 120]), np.array([36, 120, 300])
    each = [paragraphs.band_keys(values[a:b], np.array([0]), np.array([b - a]))[0] for a, b in zip(starts, ends)]
    assert (paragraphs.band_keys(values, starts, ends) == np.stack(each)).all()


def test_components_end_as_soon_as_all_links_lead_to_the_first_node(spark, monkeypatch):
    tables, stored = [], components.stored
    monkeypatch.setattr(components, "stored", lambda df, name: tables.append(name) or stored(df, name))
    links = spark.createDataFrame([(0, i) for i in range(1, 6)] + [(7, 8)], "a long, b long")
    assert {tuple(r) for r in components.components(links).collect()} == {*((i, 0) for i in range(6)), (7, 7), (8, 7)}
    assert len(tables) == 3         # the links and the two steps of one round
