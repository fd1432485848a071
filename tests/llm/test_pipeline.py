import corpus_pipeline as p


def test_stages_on_odd_documents(spark, tmp_path):
    # Invented texts: "grumf" stands for an insult, the password is made up.
    word = lambda i: "".join("abcdefghij"[int(c)] for c in str(i))
    item = " ".join(f"item{word(i)}" for i in range(20))
    rows = [(i, f"grumf {word(i)} speech {word(i * 7)} again {word(i * 3)} x {word(i + 9)}") for i in range(40)]
    rows += [(100 + i, f"calm {word(i)} talk {word(i * 7)} about {word(i * 3)} x {word(i + 9)}") for i in range(60)]
    rows += [(200, None), (201, ""), (202, "password=hunter22 is here today and more"), (203, "Intro " + item), (204, item + " end"),
             (205, "one two three four five six seven eight nine ten"), (206, "ONE two three four five six seven eight nine ten"),
             (205, "one two three four five six seven eight nine ten"), (None, "no id here at all"), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", None, len(t or ""), 0.5) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, toxicity double")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i < 100)) for i, t in rows if i is not None and i < 200], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    ids = lambda df: sorted((r.doc_id for r in df.select("doc_id").collect()), key=str)
    clean = [*range(100, 160), 200, 201, 202]

    step = p.drop_toxic(spark, docs, str(tmp_path))
    assert ids(step) == sorted([*clean, 203, 204, 205, 205, 206, None, None], key=str) and step.columns == docs.columns
    step = p.drop_near_copies(spark, step, str(tmp_path))
    assert ids(step) == sorted([*clean, 203, 205, None, None], key=str) and step.columns == docs.columns
    step = p.drop_contaminated(spark, step, str(tmp_path))
    assert ids(step) == sorted([*clean, 205, None, None], key=str) and step.columns == docs.columns
    step = p.blank_secrets(spark, step, str(tmp_path))
    assert {r.doc_id: (r.text, r.n_chars) for r in step.collect()}[202] == ("[secret] is here today and more", 31)
    assert step.columns == docs.columns
    assert len(p.run(spark, str(tmp_path)).collect()) == len(clean) + 3
    docs.limit(0).write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
    assert p.run(spark, str(tmp_path)).collect() == []


def test_different_texts_under_one_id_are_different_documents(spark, tmp_path):
    item = lambda name: " ".join(f"{name}{i}" for i in range(30))
    rows = [(1, item("a")), (2, item("a") + " end"), (2, item("b")), (2, item("c")), (2, item("c")),
            (3, item("d")), (3, item("d") + " end"), (4, None), (4, item("e"))]
    left = p.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect()
    got = sorted((r.doc_id, (r.text or "-")[0]) for r in left)
    assert got == [(1, "a"), (2, "b"), (2, "c"), (3, "d"), (4, "-"), (4, "e")]
