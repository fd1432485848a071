"""Keyword statistics: words of search text and of product-family names.

Words are split with one JVM regular expression (Han runs, and runs of other
letters or digits), so the work stays inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shopstream.functions.text import SOURCE_CART, SOURCE_CLICK, SOURCE_ORDER, SOURCE_SEARCH, words
from shopstream.functions.timefmt import window_start_ms, with_window_text

KEYWORD_STATS_COLUMNS = ["keyword", "ct", "source", "stt", "edt"]


def explode_keywords(phrases: DataFrame, text_col: str = "phrase", keep: tuple = ("mid", "ts")) -> DataFrame:
    """One row per word occurrence with its position from 1; wordless text gives no row."""
    return (phrases.select(*keep, F.posexplode(words(F.col(text_col))).alias("_pos", "keyword"))
            .select(*keep, (F.col("_pos") + 1).cast("int").alias("pos"), "keyword"))


def search_keyword_stats(keyword_rows: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Occurrences of each keyword per window, timed at ts cut to whole seconds."""
    sec_ms = F.col("ts") - F.pmod(F.col("ts"), F.lit(1000))
    agg = (keyword_rows.withColumn("_w", window_start_ms(sec_ms, size_ms))
           .groupBy("_w", "keyword").agg(F.count(F.lit(1)).alias("ct")))
    return (with_window_text(agg, "_w", size_ms)
            .select("keyword", "ct", F.lit(SOURCE_SEARCH).alias("source"), "stt", "edt"))


def unpivot_actions(product_rows: DataFrame, keep: tuple = ("stt", "sku_id")) -> DataFrame:
    """Up to three rows per product row: click_ct as CLICK, cart_ct as CART, order_ct as ORDER,
    only for counts greater than 0."""
    stacked = product_rows.select(
        *keep, F.inline(F.array(
            F.struct(F.col("click_ct").cast("bigint").alias("ct"), F.lit(SOURCE_CLICK).alias("source")),
            F.struct(F.col("cart_ct").cast("bigint").alias("ct"), F.lit(SOURCE_CART).alias("source")),
            F.struct(F.col("order_ct").cast("bigint").alias("ct"), F.lit(SOURCE_ORDER).alias("source")))))
    return stacked.filter(F.col("ct") > 0)


def product_keyword_stats(product_rows: DataFrame) -> DataFrame:
    """Each word of a row's spu_name crossed with that row's actions; no aggregation."""
    acts = unpivot_actions(product_rows.select("stt", "edt", "spu_name", "click_ct", "cart_ct", "order_ct"),
                           keep=("stt", "edt", "spu_name"))
    return (acts.select("stt", "edt", "ct", "source", F.explode(words(F.col("spu_name"))).alias("keyword"))
            .select(*KEYWORD_STATS_COLUMNS))
