"""Passages of benchmark items in documents, as a prefix-filtered join of word windows.

An item's windows are its runs of 13 consecutive words. A document that holds a window
holds the window's rarest word, so only that word is looked up: words are ranked by the
number of documents that have them, each window is filed under its rarest word and that
word's place in it, and a document's words are joined with these entries. The place gives
the only possible start, which must leave room for the whole window; then the words
themselves are compared. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shopstream.llm.storage import stored

WINDOW = 13
#: Windows joined at a time. An entry has a fixed size, so a block is a few MB and is sent to all tasks.
BLOCK = 50_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case."""
    low = F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, _UPPER, _LOWER)).otherwise(F.lower(text))
    return F.array_remove(F.split(F.coalesce(low, F.lit("")), _BETWEEN), "")


def _fingerprint(words: Column) -> Column:
    return F.md5(F.array_join(words, " "))


def item_windows(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item, words) for each window; an item of fewer words, but not none, is one window."""
    words = items.select(F.col(id_col).alias("item"), words_of(F.col(text_col)).alias("all")).filter(F.size("all") > 0)
    last = F.greatest(F.size("all") - WINDOW + 1, F.lit(1))
    return (words.select("item", "all", F.explode(F.sequence(F.lit(1), last)).alias("at"))
            .select("item", F.slice("all", F.col("at"), WINDOW).alias("words")))


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(``id_col``, text_hash, n_words, n_hit, items, contaminated) for every row of ``docs``.

    n_hit counts the document's words inside any occurrence of a window; items are the ids of
    the items that these windows belong to, as strings in string order. A document is
    contaminated when at least one word in 20 is hit. Null and empty texts have no words and
    are clean, items without words match nothing, and an item with a null id hits words but
    is not listed. Rows with null or repeated ids are told apart by text_hash, the hash of
    their text. Other columns are not read.
    """
    own = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                      words_of(F.col(text_col)).alias("words"))
    windows = stored(item_windows(items, item_id_col, item_text_col)
                     .withColumn("window", _fingerprint(F.col("words"))), "windows")
    wanted = stored(windows.select(F.explode("words").alias("word")).distinct(), "item-words")
    spread = (own.select(F.explode(F.array_distinct("words")).alias("word")).join(wanted, "word")
              .groupBy("word").agg(F.count("*").alias("n")))
    places = windows.dropDuplicates(["window"]).select("window", F.size("words").alias("length"), F.posexplode("words").alias("place", "word"))
    rarest = (places.join(spread, "word").groupBy("window", "length")
              .agg(F.count("*").alias("known"), F.min(F.struct("n", "word", "place")).alias("r"))
              .filter("known = length")     # a window with a word that no document has occurs nowhere
              .select("window", "length", F.xxhash64("r.word").alias("key"), F.col("r.place").alias("place")))
    rarest = stored(rarest, "entries")
    blocks = -(-rarest.count() // BLOCK)

    found = None
    for block in range(max(1, blocks)):
        entries = rarest.filter(F.pmod(F.xxhash64("window"), F.lit(max(1, blocks))) == block)
        size = F.size("words")
        hits = (own.select("id", "text_hash", "words", F.posexplode("words").alias("at", "word"))
                .join(F.broadcast(entries), F.xxhash64("word") == F.col("key"))
                .withColumn("start", F.col("at") - F.col("place"))
                .filter((F.col("start") >= 0) & (F.col("start") + F.col("length") <= size))
                .filter(_fingerprint(F.slice("words", F.col("start") + 1, F.col("length"))) == F.col("window"))
                .select("id", "text_hash", "start", "length", "window"))
        found = hits if found is None else found.unionByName(hits)
    found = stored(found, "occurrences")

    covered = (found.select("id", "text_hash", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at"))
               .distinct().groupBy("id", "text_hash").agg(F.count("*").alias("n_hit")))
    named = (found.select("id", "text_hash", "window").distinct().join(windows.select("window", "item").distinct(), "window")
             .groupBy("id", "text_hash").agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items")))
    counted = own.select("id", "text_hash", F.size("words").cast("long").alias("n_words"))
    both = covered.alias("c").join(named.alias("n"), F.col("c.id").eqNullSafe(F.col("n.id")) & (F.col("c.text_hash") == F.col("n.text_hash")))
    both = both.select(F.col("c.id").alias("hit_id"), F.col("c.text_hash").alias("hit_hash"), "n_hit", "items")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (counted.join(both, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")), "left")
            .select(F.col("id").alias(id_col), "text_hash", "n_words", n_hit.alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated")))
