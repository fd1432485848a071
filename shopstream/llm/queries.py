"""The operators of this package applied to whole tables, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopstream.llm import (bytepairs, commonlines, contamination, hosttrust, nearcopies, negatives, passages, phrases,
                            secretspans, surrogates, tokenfiles, toxicity, vectors)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names in every Python process."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again: number and digest of its ids, digest of the decoded bytes."""
    vocabulary = _tokenizer("byte_bpe_50k.tiktoken")
    tokens = bytepairs.decoded(bytepairs.encoded(_table(spark, root, "documents"), vocabulary), vocabulary)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def near_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the class of near-copies that it belongs to, on four-word shingles."""
    return nearcopies.near_copies(_table(spark, root, "documents"), width=4).drop("text_hash")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labels; the others are marked as held out."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(docs, _table(spark, root, "labels").filter(~held_out))
    scored = toxicity.toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity.score").alias("score"),
                         (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
                         F.col("toxicity.nearest").alias("nearest"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place and checksum in the token files written from the whole table."""
    path = tokenfiles.new_folder(spark)
    tokenfiles.write(_table(spark, root, "documents"), path, _tokenizer("byte_bpe_50k.json"))
    return tokenfiles.read(spark, path, with_ids=False).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.col("crc32").alias("ids_crc32"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the benchmark items whose passages it holds."""
    found = contamination.contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets: counts of the known forms and all spans."""
    found = secretspans.scan(_table(spark, root, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


#: Host, path and verdict of the rules that urls are judged by.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's url with its verdict, by rule or by the trust of its host."""
    return hosttrust.judge_urls(_table(spark, root, "pages"), URL_RULES)


def near_equal_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with the number of vectors near it and the class that it belongs to."""
    return vectors.vector_classes(_table(spark, root, "embeddings"))


def personal_data_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with invented values in place of personal data; SURROGATE_KEY holds the secret key."""
    return surrogates.with_surrogates(_table(spark, root, "documents"), os.environ.get("SURROGATE_KEY", ""))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of 50 words and more that several documents share, and which document keeps it."""
    return passages.shared_passages(_table(spark, root, "documents"))


def common_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that ten documents and more share: counts and digest."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    cleaned = commonlines.LineIndex.empty(spark, min_docs=10).add(docs).clean(docs)
    return cleaned.select("doc_id", "cleaned.n_lines", "cleaned.n_dropped", F.sha2("cleaned.text", 256).alias("kept_sha256"))


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh row first gets the next label, as a wrong one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(_table(spark, root, "embeddings").withColumn("label", label), F.col("vec_id") % 100 == 0)


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 closest phrases of two and three words in each language of the documents."""
    return phrases.collocations(_table(spark, root, "documents"))
