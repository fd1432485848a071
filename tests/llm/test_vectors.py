import numpy as np

from shopstream.llm import vectors


def by_all_pairs(rows, similarity=0.98):
    """{id: (links, least id reachable)} by comparing every two vectors."""
    good = {i: np.array(v, float) for i, v, l in rows if i is not None and l is not None and v
            and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    label = {i: l for i, _, l in rows}
    near = {i: [] for i, _, _ in rows}
    ids = sorted(good)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            x, y = good[a], good[b]
            if label[a] == label[b] and len(x) == len(y) and x @ y / np.sqrt(x @ x) / np.sqrt(y @ y) >= similarity:
                near[a].append(b)
                near[b].append(a)
    out = {}
    for i in sorted((i for i in near if i is not None)):
        if i not in out:
            reach, todo = {i}, [i]
            while todo:
                new = set(near[todo.pop()]) - reach
                reach |= new
                todo += new
            out |= {j: (len(near[j]), i) for j in reach}
    return out


def result(df):
    return {r[0]: (r.n_links, r.component_id) for r in df.collect() if r[0] is not None}


def test_equals_all_pairs_on_sample_vectors(spark, data_dir, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_VECTORS", 60)
    monkeypatch.setattr(vectors, "BLOCK", 16)
    frame = spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet")
    assert result(vectors.vector_classes(frame)) == by_all_pairs([tuple(r) for r in frame.select("vec_id", "embedding", "label").collect()])


def test_equals_all_pairs_across_cell_borders(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_VECTORS", 40)
    monkeypatch.setattr(vectors, "BLOCK", 64)
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=3).tolist(), int(i % 2)) for i in range(600)]        # dense on the sphere: many links cross
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert result(vectors.vector_classes(frame)) == by_all_pairs(rows)


def test_odd_rows(spark):
    nan, one = float("nan"), [1.0, 0.0]
    rows = [(1, one, 1), (2, [2.0, 0.0], 1), (3, one, 1), (4, one, 2), (5, one, None), (6, None, 1), (7, [], 1), (8, [0.0, 0.0], 1),
            (9, [1.0, None], 1), (10, [nan, 1.0], 1), (11, [float("inf"), 0.0], 1), (None, one, 1), (12, [1.0, 0.0, 0.0], 1)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, node int")
    got = vectors.vector_classes(frame)
    assert result(got) == by_all_pairs(rows) and got.count() == len(rows)
    assert [tuple(r) for r in got.filter("vec_id is null").collect()] == [(None, 0, None, True)]
    assert vectors.vector_classes(frame.limit(0)).collect() == []
