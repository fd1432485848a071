import os
import random

import numpy as np
import pytest
import regex
import tiktoken

from shopstream.llm import bytepairs, pieces
from shopstream.llm.pieces import SPLIT_PATTERN


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(vocabulary):
    _, tokens = bytepairs.load(vocabulary)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens) if t},
                             special_tokens={})


ODD_TEXTS = ["", " ", "\n\n  \n", "it's  we'll\t\tgo ", "a" * 3000, " " * 700 + "x", "x  y z  \u001c q", "½ ² ٣ 10²",
             "don't 'stop' '''s ''s", "日本語 の文章。" * 80, "été " * 100, "<|endoftext|> x", "ß" * 999 + " é\r\n\r\n" * 50,
             "1234567890 " * 99 + "…", "word " * 400, "\U0001F600\U0001F680 " * 70]


@pytest.mark.parametrize("leaf", [1, 7, 64, 8192])
def test_joined_halves_equal_the_whole(vocabulary, library, leaf):
    encoder, tokens = bytepairs.load(vocabulary)
    for text in [*ODD_TEXTS, "".join(ODD_TEXTS)]:
        ids = bytepairs.encode(text, encoder, leaf)
        assert ids.tolist() == library.encode_ordinary(text)
        assert bytepairs.decode(ids, tokens) == text.encode()


def test_sample_documents_equal_the_library_and_come_back(spark, data_dir, vocabulary, library):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = bytepairs.decoded(bytepairs.encoded(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == library.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()


def test_odd_rows(spark, vocabulary):
    docs = spark.createDataFrame([(1, None, 1), (None, "", 2), (3, "ab", 3), (3, "ab", None)], "doc_id int, text string, ids int")
    rows = bytepairs.decoded(bytepairs.encoded(docs, vocabulary), vocabulary)
    got = [(r.doc_id, len(r.ids), bytes(r.decoded)) for r in rows.collect()]
    assert sorted(got, key=str) == sorted([(1, 0, b""), (None, 0, b""), (3, 1, b"ab"), (3, 1, b"ab")], key=str)
    assert bytepairs.encoded(docs.limit(0), vocabulary).collect() == []
    assert np.array_equal(bytepairs.encode("", bytepairs.load(vocabulary)[0]), [])


def test_plain_texts_split_as_the_full_pattern_does():
    signs = [chr(c) for c in range(32, 127)] + list("\t\n\r  ''''aestvdmrl09") + ["é", "ß", "Ž", "ſ", "'ll", "'ve", " '"]
    draw = random.Random(3)
    for _ in range(3000):
        text = "".join(draw.choices(signs, k=draw.randrange(40)))
        assert not pieces._OTHER.search(text)
        assert pieces._SPLIT.findall(text) == regex.findall(SPLIT_PATTERN, text)
