import re

from pyspark.sql import functions as F

from shopstream.llm import surrogates

# All personal data in this file is made up for these tests.
FORMS = {"mail": r"[\w.%+-]+@[A-Za-z0-9.-]+", "phone": r"\+1 \(\d{3}\) \d{3}-\d{4}", "card": r"(?<!\d)4\d{15}(?!\d)", "address": r"(?<!\d)\d+\.\d+\.\d+\.\d+(?!\d)"}


def test_sample_documents_keep_their_form_and_lose_their_data(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    old = {r.doc_id: r.text or "" for r in docs.collect()}
    new = {r.doc_id: r for r in surrogates.with_surrogates(docs, "key").collect()}
    assert set(new) == set(old)
    pairs = {}
    for i, text in old.items():
        for form in FORMS.values():
            before, after = re.findall(form, text), re.findall(form, new[i].text or "")
            assert len(before) == len(after)
            for a, b in zip(before, after):
                assert a != b and a not in new[i].text and pairs.setdefault(a, b) == b     # the same value, the same surrogate
        if not new[i].n_replaced:
            assert (new[i].text or "") == text
    assert len(pairs) > 50 and len(set(pairs.values())) == len(pairs) and not set(pairs) & set(pairs.values())


def test_names_cards_and_odd_rows(spark):
    rows = [(1, "Mr. John Smith met Mrs Smith and Mr John Smith. MR no"), (2, "Frau ANNA BAUER, госпожа Иванова, г-н Пётр Иванов"),
            (3, "4111 1111 1111 1111 or 4111-1111-1111-1111"), (4, None), (5, ""), (None, "a.b@x.org and 1.2.3.4"), (6, "a.b@x.org"), (6, "a.b@x.org"),
            (7, "version 1.2.3.4.5 of 12345678901234567 is no data"), (8, "plain " * 30_000 + "é@b.cd")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, kind int")
    got = {r.doc_id: (r.text, r.n_replaced) for r in surrogates.with_surrogates(docs, "key").collect()}
    m = re.fullmatch(r"Mr\. (\w+ \w+) met Mrs (\w+) and Mr (\w+ \w+)\. MR no", got[1][0])
    assert m[1] == m[3] and m[1].split()[0] in surrogates.FIRST_NAMES["latin", "m"] and "Smith" not in got[1][0]
    m = re.fullmatch(r"Frau ([A-Z]+) [A-Z]+, госпожа ([А-Яа-я]+ва), г-н ([А-Яа-я]+) ([А-Яа-я]+в)", got[2][0])
    assert m[1].title() in surrogates.FIRST_NAMES["latin", "f"] and m[3] in surrogates.FIRST_NAMES["cyrillic", "m"]
    for card in re.fullmatch(r"(4\d{3} \d{4} \d{4} \d{4}) or (4\d{3}-\d{4}-\d{4}-\d{4})", got[3][0]).groups():
        digits = [int(c) for c in card if c.isdigit()]
        assert sum(digits[1::2]) % 10 == -sum(d * 2 - 9 * (d > 4) for d in digits[::2]) % 10
    assert got[4] == (None, 0) and got[5] == ("", 0) and got[7] == (rows[8][1], 0)
    assert got[6][0] == got[None][0].split(" and ")[0] and got[8][1] == 1
    assert surrogates.with_surrogates(docs, "key").count() == len(rows)
    assert surrogates.with_surrogates(docs.limit(0), "key").collect() == []


def test_clashes_are_drawn_again(spark, monkeypatch):
    first = surrogates.draw
    # Whatever is drawn at first falls on ten values only, which occur in the texts themselves.
    monkeypatch.setattr(surrogates, "draw", lambda kind, value, turn, key: F.when(
        turn == 0, F.concat(F.lit("u"), F.pmod(F.xxhash64(value), F.lit(10)).cast("string"), F.lit("@x.org"))).otherwise(first(kind, value, turn, key)))
    values = spark.createDataFrame([("mail", f"u{i}@x.org") for i in range(200)], "kind string, value string")
    rows = surrogates.distinct_surrogates(values, "key").collect()
    assert len({r.surrogate for r in rows}) == len(rows) == 200 and not {r.surrogate for r in rows} & {r.value for r in rows}
