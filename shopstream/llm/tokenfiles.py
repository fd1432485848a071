"""Token-id files: each document compressed on its own with one shared dictionary.

Ids are written as little-endian integers of two bytes (four when the vocabulary needs
them) and compressed with zstandard, primed with a dictionary trained on a sample of such
arrays, so that short documents compress as well as long ones. A file holds the frames of
many documents in id order, their offsets, sizes and checksums, and the hash of the
dictionary: one document is read by its offset without touching the others. The files are
kept as Parquet rows, which Spark writes to and reads from any store.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from shopstream.llm.pieces import PieceEncoder
from shopstream.llm.storage import new_path, stored

#: The dictionary is trained on this many documents and at most so many bytes of each.
SAMPLE_DOCUMENTS, SAMPLE_BYTES = 1000, 16_384
DICTIONARY_BYTES = 65_536
FILE_BYTES = 4 << 20

FRAMES = "id long, n_tokens long, crc32 long, frame binary"
FILES = ("part int, number int, dictionary string, width int, first_id long, last_id long, before long, tokens long, "
         "ids array<long>, offsets array<long>, n_tokens array<long>, crc32 array<long>, data binary")


def byte_symbols() -> str:
    """The character that stands for each byte in the tokens of a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes take the characters from 256 on.
    """
    others = iter(range(256, 512))
    visible = {*range(33, 127), *range(161, 256)} - {173}
    return "".join(chr(byte if byte in visible else next(others)) for byte in range(256))


@lru_cache(maxsize=2)
def load(vocabulary: str) -> tuple[PieceEncoder, int]:
    """The encoder of a tokenizer file, and the bytes that one of its ids takes."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    library.encode_special_tokens = True
    model, symbols = library.model, byte_symbols()

    def encode_piece(piece: str) -> list[int]:
        return [token.id for token in model.tokenize(piece.encode().decode("latin-1").translate(symbols))]

    encoder = PieceEncoder(lambda text: library.encode(text, add_special_tokens=False).ids, encode_piece)
    return encoder, 2 if library.get_vocab_size() <= 65_536 else 4


def serialized(text: str | None, vocabulary: str, end_id: int) -> tuple[np.ndarray, bytes]:
    encoder, width = load(vocabulary)
    ids = np.append(encoder.ids(text or ""), np.uint32(end_id)).astype("<u4")
    return ids, ids.astype(f"<u{width}").tobytes()


def train_dictionary(docs: DataFrame, vocabulary: str, end_id: int) -> bytes:
    """A dictionary for the id arrays of ``docs`` (id, text), from the documents whose hashed ids are least."""
    chosen = docs.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCUMENTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(
                [serialized(x.as_py(), vocabulary, end_id)[1][:SAMPLE_BYTES] for x in batch.column(0)], pa.binary())], ["x"])

    samples = sorted(bytes(r.x) for r in docs.join(F.broadcast(chosen), "id", "left_semi").select("text")
                     .mapInArrow(run, "x binary").collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):   # too few samples to train on: use their bytes as they are
        return b"".join(samples)[-DICTIONARY_BYTES:]


def write(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0, id_col: str = "doc_id",
          text_col: str = "text") -> None:
    """Write the ids of all texts, each followed by ``end_id``, as token files under ``path``.

    A null or empty text has only the end id. Rows with a null id come first; rows that
    repeat an id are all written. An empty table gives no files. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    dictionary = train_dictionary(rows, vocabulary, end_id)
    spark = docs.sparkSession
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, bytearray(dictionary))], "dictionary string, data binary").coalesce(1).write.parquet(
        f"{path}/dictionary")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, made = batch.slice(at, 256), []
                for x in part.column(1):
                    ids, data = serialized(x.as_py(), vocabulary, end_id)
                    made.append((len(ids), zlib.crc32(ids), packer.compress(data)))
                n, crc, frames = zip(*made)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n, pa.int64()), pa.array(crc, pa.int64()),
                                                  pa.array(frames, pa.binary())], ["id", "n_tokens", "crc32", "frame"])

    width = load(vocabulary)[1]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, before, held, size = 0, 0, [], 0

        def file() -> pa.RecordBatch:
            ids, n, crc, frames = zip(*held)
            known = [i for i in ids if i is not None]
            row = (TaskContext.get().partitionId(), number, name, width, min(known, default=None), max(known, default=None),
                   before, sum(n), ids, np.cumsum([0, *map(len, frames)]).tolist(), n, crc, b"".join(frames))
            kinds = [pa.int32(), pa.int32(), pa.string(), pa.int32(), *[pa.int64()] * 4,
                     *[pa.list_(pa.int64())] * 4, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)],
                                              [x.split()[0] for x in FILES.split(", ")])
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                held.append(row)
                size += len(row[3])
                if size >= FILE_BYTES:
                    yield file()
                    number, before, held, size = number + 1, before + sum(r[1] for r in held), [], 0
        if held:
            yield file()

    frames = stored(rows.mapInArrow(compress, FRAMES), "frames")
    (frames.repartitionByRange("id").sortWithinPartitions("id", "crc32", "n_tokens").mapInArrow(pack, FILES)
     .write.option("compression", "none").parquet(f"{path}/files"))


def read(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """(id, start, n_tokens, crc32, ids) of every document in the token files under ``path``.

    start counts the ids of all documents before it; crc32 is that of the ids read, as
    little-endian 32-bit integers. A frame that does not match its stored checksum or whose
    dictionary is not there raises an error. Without ``with_ids`` the ids are left out.
    """
    files = spark.read.schema(FILES).parquet(f"{path}/files")
    dictionaries = {r.dictionary: bytes(r.data) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    # One number for each partition that was written: as many as the write had tasks.
    begins, total = {}, 0
    for part, tokens in sorted(files.groupBy("part").agg(F.sum("tokens")).collect()):
        begins[part] = total
        total += tokens

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        openers = {k: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(d)) for k, d in dictionaries.items()}
        for batch in batches:
            for f in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                opener, at, data = openers[f["dictionary"]], begins[f["part"]] + f["before"], f["data"]
                for low in range(0, len(f["ids"]), 256):
                    made = []
                    for k in range(low, min(low + 256, len(f["ids"]))):
                        frame = data[f["offsets"][k]: f["offsets"][k + 1]]
                        ids = np.frombuffer(opener.decompress(frame), f"<u{f['width']}").astype("<u4")
                        crc = zlib.crc32(ids)
                        if crc != f["crc32"][k]:
                            raise ValueError(f"document {f['ids'][k]}: the ids read are not those written")
                        made.append((f["ids"][k], at, len(ids), crc, ids.astype(np.int32) if with_ids else None))
                        at += len(ids)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*made), [pa.int64()] * 4 + [pa.list_(pa.int32())])],
                        ["id", "start", "n_tokens", "crc32", "ids"])

    columns = ("part", "before", "dictionary", "width", "ids", "offsets", "crc32", "data")
    return files.select(*columns).mapInArrow(unpack, "id long, start long, n_tokens long, crc32 long, ids array<int>")


def new_folder(spark: SparkSession) -> str:
    return new_path(spark, "token-files")
