import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopstream.llm import tokenfiles


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def expected(rows, vocabulary):
    """(id, start, n, crc, ids) by encoding each whole text with the library."""
    library = Tokenizer.from_file(vocabulary)
    library.encode_special_tokens = True
    out, at = [], 0
    for i, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        out.append((i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids))
        at += len(ids)
    return out


def test_sample_documents_come_back(spark, data_dir, vocabulary, monkeypatch):
    monkeypatch.setattr(tokenfiles, "FILE_BYTES", 100_000)     # several files from each task
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = sorted((r.doc_id, r.text) for r in docs.collect())
    path = tokenfiles.new_folder(spark)
    tokenfiles.write(docs, path, vocabulary)
    got = sorted(tuple(r) for r in tokenfiles.read(spark, path).collect())
    assert got == expected(rows, vocabulary)
    assert spark.read.parquet(f"{path}/files").count() > 3


def test_odd_rows(spark, vocabulary):
    texts = [(None, "first"), (2, None), (3, ""), (5, "日本 <|endoftext|> x "), (9, "long " * 30_000)]
    docs = spark.createDataFrame([(*t, 1) for t in reversed(texts)] + [(9, "long " * 30_000, None)],
                                 "doc_id int, text string, start int")
    path = tokenfiles.new_folder(spark)
    tokenfiles.write(docs, path, vocabulary)
    got = sorted((tuple(r) for r in tokenfiles.read(spark, path).collect()), key=lambda r: r[1])
    assert got == expected([*texts, texts[-1]], vocabulary)
    path = tokenfiles.new_folder(spark)
    tokenfiles.write(docs.limit(0), path, vocabulary)
    assert tokenfiles.read(spark, path).collect() == []
