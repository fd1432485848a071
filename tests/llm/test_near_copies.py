import random
import re

import numpy as np
import pytest

from shopstream.llm import nearcopies
from shopstream.llm.nearcopies import links_across, min_samples, most_differing_bits, near_copies, odd_sketch


def shingle_set(text, width):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1)))


def by_all_pairs(rows, width, percent):
    """{id: (size, least id reachable)} by comparing every two documents."""
    sets = {i: shingle_set(t, width) for i, t in rows}
    class_of = {i: i for i in sets}

    def root(i):
        while class_of[i] != i:
            i = class_of[i]
        return i

    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    seen = {(a, b) for ids in holders.values() for a in ids[:400] for b in ids if a < b}
    for a, b in seen:
        common = len(sets[a] & sets[b])
        if 100 * common >= percent * len(sets[a] | sets[b]):
            x, y = sorted((root(a), root(b)))
            class_of[y] = x
    return {i: (len(s), root(i)) for i, s in sets.items()}


def result(df):
    return {r[0]: (r[1], r[2]) for r in df.collect()}


@pytest.mark.parametrize("width", [4, 5])
def test_equals_all_pairs_on_sample_documents(spark, data_dir, width):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    got = near_copies(docs, width=width)
    assert result(got) == by_all_pairs(rows, width, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.collect())


def test_equals_all_pairs_on_edited_copies_with_a_shared_passage(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    passage = [word() for _ in range(40)]
    base = [word() for _ in range(120)]
    rows = []
    for i in range(150):     # copies with a few words replaced: some pairs lie just above, some just below 0.8
        copy = list(base)
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(len(copy))] = word()
        rows.append((i, " ".join(copy)))
    rows += [(1000 + i, " ".join(passage + [word() for _ in range(25)])) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(near_copies(docs, width=4)) == by_all_pairs(rows, 4, 80)


def test_links_far_from_the_middle_of_a_large_group_are_found(spark, monkeypatch):
    monkeypatch.setattr(nearcopies, "CELL_SETS", 40)      # several cells for one group
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    base = [word() for _ in range(200)]
    rows = []
    for i in range(100):     # pairs of close texts, each pair well below the similarity to all others
        far = list(base)
        for at in rng.sample(range(0, 200, 5), 9):
            far[at] = word()
        near = list(far)
        near[rng.randrange(200)] = word()
        rows += [(2 * i, " ".join(far)), (2 * i + 1, " ".join(near))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(near_copies(docs, width=4)) == by_all_pairs(rows, 4, 80)


def test_links_across_joins_the_classes_that_all_pairs_join():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**62, 6000)
    sets = [np.unique(np.concatenate([rng.choice(base, 5400, replace=False), rng.integers(0, 2**62, n)]))
            for n in rng.integers(0, 900, 30)]
    classes = np.arange(30) % 7
    similar = {(i, j) for i in range(30) for j in range(30) if classes[i] != classes[j]
               and 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))}
    found = links_across(classes, sets, 80)
    largest = np.bincount(classes).argmax()
    assert 0 < len(similar) < 30 * 29 and set(found) <= similar
    assert {(i, classes[j]) for i, j in found} == {(i, classes[j]) for i, j in similar if classes[i] != largest}


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n\t", None), (4, "One", "x"), (5, "one ", "x"), (6, "a b c", "x"),
            (7, "A B  C", "x"), (7, "A B  C", "x"), (None, "a b c", "x"), (9, "w" * 70000 + " end", "x"),
            (8, "w" * 70000 + "\nend", "x"), (10, "a b c d", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = sorted(((r[0], r[2], r[3]) for r in near_copies(docs).collect()), key=str)
    assert got == sorted([(1, 1, True), (2, 2, True), (3, 3, True), (4, 4, True), (5, 4, False), (6, 6, True),
                          (7, 6, False), (7, 6, False), (None, None, True), (9, 8, False), (8, 8, True),
                          (10, 10, True)], key=str)
    assert near_copies(docs.limit(0)).collect() == []


def test_sketch_allows_sets_at_the_similarity():
    rng = np.random.default_rng(1)
    limit = most_differing_bits(0.8)
    differ = []
    for _ in range(300):
        both = rng.integers(0, 2**63, 400, dtype=np.uint64)
        a, b = (np.concatenate([both, rng.integers(0, 2**63, 50, dtype=np.uint64)]) for _ in "ab")
        x = odd_sketch(min_samples(a)) ^ odd_sketch(min_samples(b))
        differ.append(int(np.bitwise_count(x.view(np.uint64)).sum()))
    assert max(differ) <= limit < 0.7 * 64 * 8 / 2
