import numpy as np
from pyspark.sql import functions as F

from shopstream.llm import toxicity


def test_block_index_finds_the_nearest():
    rng = np.random.default_rng(2)
    vectors = []
    for i in range(700):
        words = np.sort(rng.choice(40, rng.integers(1, 6), replace=False))
        vectors.append((i, *toxicity.unit_vector(words, rng.integers(1, 4, len(words)), np.linspace(1, 4, 40))))
    index, order = toxicity.BlockMaxIndex.build(vectors, 40)
    assert [vectors[i][0] for i in order] == index.ids.tolist()
    dense = np.zeros((700, 40))
    for row, i in enumerate(order):
        dense[row, vectors[i][1]] = vectors[i][2]
    for _, words, weights in vectors[:100]:
        near, cosines = index.nearest(words, weights)
        every = dense[:, words] @ weights
        assert np.allclose(cosines, np.sort(every)[::-1][:len(near)]) and np.allclose(every[near], cosines)
        assert len(near) == min(toxicity.NEIGHBOURS, (every > 0).sum())


def test_held_out_accuracy(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(docs, labels.filter(~held_out))
    scored = toxicity.toxicity(docs, model).join(labels.filter(held_out), "doc_id").select("toxicity.score", "toxic").collect()
    score, label = np.array(scored).T
    right = ((score >= 0.5) == label).mean()
    assert right >= 0.95 and ((score >= 0.5) & (label == 0)).mean() <= 0.01
    assert ((score - label) ** 2).mean() <= 0.05
    assert ((score >= 0) & (score <= 1)).all()


def test_odd_rows(spark):
    # Invented texts: "grumf" stands for an insult.
    word = lambda i: "abcdefgh"[i % 8] * (1 + i // 8)
    rows = [(i, f"Grumf! {word(i)} and more", 1) for i in range(40)] + [(100 + i, f"{word(i)} and more", 0) for i in range(60)]
    rows += [(200, None, 0), (201, "", 1), (None, "grumf", 1), (202, "GRUMF", None), (203, "x" * 50_000 + " grumf", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity int")
    labels = docs.select("doc_id", F.col("toxicity").alias("toxic"))
    scored = toxicity.toxicity(docs, toxicity.fit(docs, labels))
    got = {r.doc_id: r.toxicity.score for r in scored.collect()}
    assert len(got) == len(rows) and scored.columns == docs.columns
    assert got[1] > 0.9 and got[202] > 0.9 and got[203] > 0.9 and got[None] > 0.9
    assert got[100] == got[200] == got[201] < 0.2
    assert toxicity.toxicity(docs.limit(0), toxicity.fit(docs.limit(0), labels)).collect() == []
    one_class = toxicity.toxicity(docs, toxicity.fit(docs, labels.filter("toxic = 0"))).collect()
    assert {r.toxicity.score for r in one_class} == {0.0}
