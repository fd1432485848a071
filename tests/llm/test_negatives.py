import math

import numpy as np
from pyspark.sql import functions as F

from shopstream.llm import negatives


def by_all_pairs(rows, step, positives=5, n=10):
    """Every anchor compared with every row in whole numbers."""
    fine = {i: (l, [math.floor(256 * float(x)) for x in v]) for i, v, l in rows if i is not None and l is not None and v
            and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, (label, v) in fine.items():
        if a % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, l) for i, (l, w) in fine.items() if i != a and len(w) == len(v))
        for ps, p, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 30 * -ps <= 100 * -s[0] <= 90 * -ps][:n]
            out += [(a, p, r, i, -ps, -ns) for r, (ns, i, _) in enumerate(fits, 1)]
    return sorted(out)


def result(df):
    return sorted(tuple(r) for r in df.collect())


def test_equals_all_pairs(spark, data_dir, monkeypatch):
    monkeypatch.setattr(negatives, "TILE_ROWS", 40)
    monkeypatch.setattr(negatives, "QUERY_ROWS", 16)
    monkeypatch.setattr(negatives, "LEAF_ROWS", 4)
    frame = spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet")
    rows = [tuple(r) for r in frame.select("vec_id", "embedding", "label").collect()]
    got = result(negatives.hard_negatives(frame, F.col("vec_id") % 20 == 0))
    assert got == by_all_pairs(rows, 20) and got


def test_ties_odd_rows_and_large_values(spark):
    rng = np.random.default_rng(3)
    nan = float("nan")
    rows = [(i, (rng.integers(-2, 6, 3) / 4).tolist(), int(i % 3)) for i in range(200)]          # many equal vectors
    rows += [(200 + i, (rng.random(2) * 2e6).tolist(), i % 2) for i in range(40)]                # products above 2**53
    rows += [(300, None, 1), (301, [nan, 1.0], 1), (302, [1.0, None], 1), (303, [0.5, 0.5, 0.5], None), (304, [], 1),
             (None, [1.0, 1.0, 1.0], 1), (305, [float("inf"), 1.0], 1), (310, [0.0, 0.0, 0.0], 1)]
    frame = spark.createDataFrame([(*r, 0, 0) for r in rows], "vec_id long, embedding array<double>, label int, tile int, id int")
    got = negatives.hard_negatives(frame.union(frame.limit(50)), F.col("vec_id") % 10 == 0)
    assert result(got) == by_all_pairs(rows, 10)
    assert negatives.hard_negatives(frame.limit(0), F.lit(True)).collect() == []


def test_tree_leaves_out_boxes():
    rng = np.random.default_rng(5)
    points = rng.normal(size=(3000, 2))
    tree = negatives.RTree(points, np.arange(3000))
    opened = []
    tree.leaves = type("Seen", (list,), {"__getitem__": lambda s, i: opened.append(i) or list.__getitem__(s, i)})(tree.leaves)
    query = np.array([1.0, 0.3])
    best = [i for _, i in sorted(tree.best(query * 1.0, 5, -1e9, 1e9, None), reverse=True)]
    assert set(best) == set(np.argsort(-(points @ query))[:5].tolist()) and len(opened) < len(tree.leaves) / 3
