"""Measures and windowed statistics: visitor, product and province statistics.

Each statistics job turns its inputs into measure rows (a bag union with zeros for
absent measures, one shuffle for all inputs) and aggregates them per tumbling
event-time window and key. Distinct order counts use a two-level aggregate:
first per (window, key, order kind, order id), then per (window, key), so no row
is expanded and both levels combine partially before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shopstream.functions.jsontext import money, whole_number
from shopstream.functions.timefmt import parse_local_ms, window_start_ms, with_window_text
from shopstream.operators.clickstream import is_entry
from shopstream.operators.dimensions import product_dim
from shopstream.operators.orders import facts_of

TEN_SECONDS_MS = 10_000
DAY_MS = 86_400_000
GOOD_APPRAISE = "1201"   # comment appraisal code of a good review

VISITOR_KEYS = ["vc", "ch", "ar", "is_new"]
VISITOR_MEASURES = ["uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum"]
VISITOR_STATS_COLUMNS = ["stt", "edt", *VISITOR_KEYS, *VISITOR_MEASURES]

# ---------------------------------------------------------------- visitor statistics


def _visitor_rows(df: DataFrame, uv: Column, pv: Column, sv: Column, uj: Column, dur: Column) -> DataFrame:
    return df.select(*VISITOR_KEYS, F.col("ts").alias("_ms"), uv.cast("bigint").alias("uv_ct"),
                     pv.cast("bigint").alias("pv_ct"), sv.cast("bigint").alias("sv_ct"),
                     uj.cast("bigint").alias("uj_ct"), dur.cast("bigint").alias("dur_sum"))


def page_measures(pages: DataFrame) -> DataFrame:
    """Per page event: pv_ct 1, dur_sum during_time (null as 0), sv_ct 1 for an entry page."""
    return _visitor_rows(pages, F.lit(0), F.lit(1),
                         F.when(is_entry(F.col("last_page_id")), 1).otherwise(0), F.lit(0),
                         F.coalesce(F.col("during_time"), F.lit(0)))


def uv_measures(visits: DataFrame) -> DataFrame:
    """Per unique visit: uv_ct 1."""
    return _visitor_rows(visits, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit(0))


def bounce_measures(bounce_rows: DataFrame) -> DataFrame:
    """Per bounce: uj_ct 1."""
    return _visitor_rows(bounce_rows, F.lit(0), F.lit(0), F.lit(0), F.lit(1), F.lit(0))


def visitor_measures(pages: DataFrame, visits: DataFrame, bounce_rows: DataFrame) -> DataFrame:
    """Bag union of page, unique-visit and bounce measures."""
    return page_measures(pages).unionByName(uv_measures(visits)).unionByName(bounce_measures(bounce_rows))


def visitor_stats(measures: DataFrame, size_ms: int = TEN_SECONDS_MS) -> DataFrame:
    """Sums of the five measures per window, app version, channel, area and new flag."""
    agg = (measures.withColumn("_w", window_start_ms(F.col("_ms"), size_ms))
           .groupBy("_w", *VISITOR_KEYS).agg(*[F.sum(m).alias(m) for m in VISITOR_MEASURES]))
    return with_window_text(agg, "_w", size_ms).select(*VISITOR_STATS_COLUMNS)


# ---------------------------------------------------------------- product statistics

PRODUCT_COUNTS = ["display_ct", "click_ct", "favor_ct", "cart_ct", "order_sku_num",
                  "comment_ct", "good_comment_ct"]
PRODUCT_AMOUNTS = ["order_amount", "payment_amount", "refund_amount"]
PRODUCT_STATS_COLUMNS = [
    "stt", "edt", "sku_id", "sku_name", "sku_price", "spu_id", "spu_name", "tm_id", "tm_name",
    "category3_id", "category3_name", "display_ct", "click_ct", "favor_ct", "cart_ct",
    "order_sku_num", "order_amount", "order_ct", "payment_amount", "paid_order_ct",
    "refund_order_ct", "refund_amount", "comment_ct", "good_comment_ct"]

KIND_ORDER, KIND_PAID, KIND_REFUND = "order", "paid", "refund"


def _product_rows(df: DataFrame, sku: Column, ms: Column, kind: str | None = None,
                  oid: Column | None = None, **values: Column) -> DataFrame:
    cols = [sku.alias("sku_id"), ms.alias("_ms")]
    for c in PRODUCT_COUNTS:
        cols.append(values.get(c, F.lit(0)).cast("bigint").alias(c))
    for c in PRODUCT_AMOUNTS:
        cols.append(F.coalesce(values.get(c, F.lit(0)), F.lit(0)).cast("decimal(18,2)").alias(c))
    cols.append(F.lit(kind).cast("string").alias("_kind"))
    cols.append((oid if oid is not None else F.lit(None)).cast("bigint").alias("_oid"))
    return df.select(*cols).filter(F.col("sku_id").isNotNull() & F.col("_ms").isNotNull())


def click_measures(pages: DataFrame) -> DataFrame:
    """good_detail page views: click_ct 1 for sku = item."""
    p = pages.filter(F.col("page_id") == "good_detail")
    return _product_rows(p, whole_number(F.col("item")), F.col("ts"), click_ct=F.lit(1))


def display_measures(displays: DataFrame) -> DataFrame:
    """sku impressions: display_ct 1 for sku = item, at the page's ts."""
    d = displays.filter(F.col("item_type") == "sku_id")
    return _product_rows(d, whole_number(F.col("item")), F.col("ts"), display_ct=F.lit(1))


def _fact_time(routed_facts: DataFrame) -> Column:
    return parse_local_ms(F.col("data")["create_time"])


def favor_measures(routed: DataFrame) -> DataFrame:
    f = facts_of(routed, "dwd_favor_info")
    return _product_rows(f, whole_number(F.col("data")["sku_id"]), _fact_time(f), favor_ct=F.lit(1))


def cart_measures(routed: DataFrame) -> DataFrame:
    """cart_ct 1 per cart row, whatever its quantity."""
    f = facts_of(routed, "dwd_cart_info")
    return _product_rows(f, whole_number(F.col("data")["sku_id"]), _fact_time(f), cart_ct=F.lit(1))


def refund_measures(routed: DataFrame) -> DataFrame:
    f = facts_of(routed, "dwd_order_refund_info")
    return _product_rows(f, whole_number(F.col("data")["sku_id"]), _fact_time(f), KIND_REFUND,
                         whole_number(F.col("data")["order_id"]),
                         refund_amount=money(F.col("data")["refund_amount"]))


def comment_measures(routed: DataFrame) -> DataFrame:
    f = facts_of(routed, "dwd_comment_info")
    good = F.when(F.col("data")["appraise"] == GOOD_APPRAISE, 1).otherwise(0)
    return _product_rows(f, whole_number(F.col("data")["sku_id"]), _fact_time(f),
                         comment_ct=F.lit(1), good_comment_ct=good)


def order_measures(ow_rows: DataFrame) -> DataFrame:
    return _product_rows(ow_rows, F.col("sku_id"), F.col("create_ms"), KIND_ORDER, F.col("order_id"),
                         order_sku_num=F.col("sku_num"), order_amount=F.col("split_total_amount"))


def payment_measures(pw_rows: DataFrame) -> DataFrame:
    """Payment amount at the payment's creation time (not the callback time)."""
    return _product_rows(pw_rows, F.col("sku_id"), parse_local_ms(F.col("payment_create_time")),
                         KIND_PAID, F.col("order_id"), payment_amount=F.col("split_total_amount"))


def product_measures(*sources: DataFrame) -> DataFrame:
    out = sources[0]
    for s in sources[1:]:
        out = out.unionByName(s)
    return out


def product_stats_core(measures: DataFrame, size_ms: int = TEN_SECONDS_MS) -> DataFrame:
    """Per (window start ``_w``, sku_id): measure sums and exact distinct order counts."""
    sums = PRODUCT_COUNTS + PRODUCT_AMOUNTS
    level1 = (measures.withColumn("_w", window_start_ms(F.col("_ms"), size_ms))
              .groupBy("_w", "sku_id", "_kind", "_oid").agg(*[F.sum(c).alias(c) for c in sums]))

    def distinct(kind: str) -> Column:
        return F.count(F.when((F.col("_kind") == kind) & F.col("_oid").isNotNull(), F.lit(1)))

    return level1.groupBy("_w", "sku_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in PRODUCT_COUNTS],
        *[F.sum(c).cast("decimal(28,2)").alias(c) for c in PRODUCT_AMOUNTS],
        distinct(KIND_ORDER).alias("order_ct"), distinct(KIND_PAID).alias("paid_order_ct"),
        distinct(KIND_REFUND).alias("refund_order_ct"))


def with_product_attributes(stats: DataFrame, dims: DataFrame) -> DataFrame:
    """Add catalog names, price and ids from the final dimensions (left join: missing gives nulls).

    Aggregating first and enriching after keeps the join to one row per sku and window.
    """
    prod = product_dim(dims)
    j = stats.join(prod, prod["sku_key"] == F.col("sku_id").cast("string"), "left")
    return j.withColumn("sku_price", money(F.col("price"))) \
        .withColumn("spu_id", whole_number(F.col("spu_id"))) \
        .withColumn("tm_id", whole_number(F.col("tm_id"))) \
        .withColumn("category3_id", whole_number(F.col("category3_id")))


def product_stats(measures: DataFrame, dims: DataFrame, size_ms: int = TEN_SECONDS_MS) -> DataFrame:
    core = product_stats_core(measures, size_ms)
    return with_window_text(with_product_attributes(core, dims), "_w", size_ms).select(*PRODUCT_STATS_COLUMNS)


# ---------------------------------------------------------------- province statistics

PROVINCE_KEYS = ["province_id", "province_name", "area_code", "iso_code", "iso_3166_2"]
PROVINCE_STATS_COLUMNS = ["stt", "edt", *PROVINCE_KEYS, "order_amount", "order_count"]


def province_stats(ow_rows: DataFrame, size_ms: int = TEN_SECONDS_MS) -> DataFrame:
    """Distinct orders and revenue per window and province (null is a group value)."""
    rows = ow_rows.select(
        window_start_ms(F.col("create_ms"), size_ms).alias("_w"), "province_id", "province_name",
        F.col("province_area_code").alias("area_code"), F.col("province_iso_code").alias("iso_code"),
        F.col("province_3166_2_code").alias("iso_3166_2"), "order_id", "split_total_amount"
    ).filter(F.col("_w").isNotNull())
    level1 = rows.groupBy("_w", *PROVINCE_KEYS, "order_id").agg(
        F.sum("split_total_amount").alias("_amt"))
    agg = level1.groupBy("_w", *PROVINCE_KEYS).agg(
        F.sum("_amt").cast("decimal(28,2)").alias("order_amount"),
        F.count("order_id").alias("order_count"))
    return with_window_text(agg, "_w", size_ms).select(*PROVINCE_STATS_COLUMNS)
