"""Cleans a table of documents and turns it into token ids, stage by stage.

Toxic documents are rejected, one document of each class of near-copies stays, documents
that hold benchmark passages are taken out, secrets are blanked, and what is left is
encoded. Each stage reads what the one before has written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopstream.llm import bytepairs, contamination, nearcopies, secretspans, toxicity
from shopstream.llm.storage import stored

#: Documents with at least this score are rejected; 0.5 is where a toxic label is as likely as not.
MOST_TOXIC = 0.5


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose score, learned from all labels, stays below the limit. Null and empty texts stay."""
    model = toxicity.fit(docs, _table(spark, sf_dir, "labels"))
    scored = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return toxicity.toxicity(scored, model).filter(F.col("toxicity.score") < MOST_TOXIC).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class, that with the least id; of rows that repeat an id and text one stays.

    Different texts under one id are different documents. Documents without words or without
    an id are no copies of anything and stay.
    """
    copies = (nearcopies.near_copies(docs).filter("not kept")
              .select(F.col("doc_id").alias("copy_id"), F.col("text_hash").alias("copy_hash")).distinct())
    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    left = hashed.join(copies, (hashed["doc_id"] == copies["copy_id"]) & (hashed["text_hash"] == copies["copy_hash"]), "left_anti")
    whole = F.col("doc_id").isNull()
    return left.filter(~whole).dropDuplicates(["doc_id", "text_hash"]).unionByName(left.filter(whole)).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which fewer than one word in 20 lies in a benchmark passage."""
    found = (contamination.contamination(docs, _table(spark, sf_dir, "benchmark")).filter("contaminated")
             .select(F.col("doc_id").alias("bad_id"), F.col("text_hash").alias("bad_hash")).distinct())
    return docs.join(found, docs["doc_id"].eqNullSafe(found["bad_id"]) & (F.xxhash64(docs["text"]) == found["bad_hash"]),
                     "left_anti")


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret; n_chars follows the text."""
    clean = docs.withColumn("text", secretspans.without_secrets(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids) of every document."""
    return bytepairs.encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("contamination", drop_contaminated),
    ("secrets", blank_secrets),
    ("byte_pairs", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each stage's result is stored for the next."""
    docs = _table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
