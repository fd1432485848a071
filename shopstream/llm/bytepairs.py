"""Byte-pair encoding and decoding of whole texts as a tree reduction.

A text is halved until its parts are short, the parts are encoded on their own, and
neighbours are joined up the tree. A join encodes anew only a window around the seam. The
window grows on both sides until it ends where a character other than white space is
followed by a space or line end: no piece of the split pattern runs across such a place,
so the ids outside the window are those of the whole text. A text without such places is
encoded in one piece. Decoding maps ids to their bytes and concatenates.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from shopstream.llm.pieces import SPLIT_PATTERN, PieceEncoder

LEAF_CHARS = 8192
WINDOW_CHARS = 64
SLICE_ROWS = 256
_SEAM = re.compile(r"\S(?=[ \n])")


@lru_cache(maxsize=2)
def load(vocabulary: str) -> tuple[PieceEncoder, list[bytes]]:
    """The encoder of a rank file (base64 token and rank a line), and each id's bytes."""
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    library = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return PieceEncoder(library.encode_ordinary), tokens


def _tail(text: str) -> str:
    """The end of ``text`` from its last safe place on; all of it when there is none."""
    size = WINDOW_CHARS
    while True:
        at = max(0, len(text) - size)
        places = [m.end() for m in _SEAM.finditer(text, at)]
        if places:
            return text[places[-1]:]
        if not at:
            return text
        size *= 4


def _head(text: str) -> str:
    """The start of ``text`` up to its first safe place; all of it when there is none."""
    first = _SEAM.search(text)
    return text[: first.end()] if first else text


def encode(text: str, encoder: PieceEncoder, leaf: int = LEAF_CHARS) -> np.ndarray:
    """The ids of ``text``, joined from those of its halves."""
    if len(text) <= leaf:
        return encoder.ids(text)
    left, right = text[: len(text) // 2], text[len(text) // 2:]
    tail, head = _tail(left), _head(right)
    if len(tail) == len(left) and len(head) == len(right):
        return encoder.ids(text)
    before, after = encode(left, encoder, leaf), encode(right, encoder, leaf)
    return np.concatenate([before[: len(before) - len(encoder.ids(tail))], encoder.ids(tail + head),
                           after[len(encoder.ids(head)):]])


def decode(ids: np.ndarray, tokens: list[bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, ids.tolist()))


def encoded(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, ids) for every row: the ids of its whole text, without special tokens.

    ``vocabulary`` is the path of the rank file on every machine. A null text reads as
    empty and gives an empty array. Null and repeated ids are carried through, row by row;
    other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _ = load(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                ids = [encode(x.as_py() or "", encoder).astype(np.int32) for x in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32()))], ["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decoded(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """``tokens`` with a last column ``decoded``: the bytes that its column ``ids`` stands for."""
    schema = tokens.schema.fieldNames()
    if "decoded" in schema:
        raise ValueError("the table already has a column named decoded")
    at = schema.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, table = load(vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                texts = [decode(x.values.to_numpy(zero_copy_only=False), table) if x.values is not None else None
                         for x in part.column(at)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*schema, "decoded"])

    return tokens.mapInArrow(run, StructType([*tokens.schema, StructField("decoded", BinaryType())]))
