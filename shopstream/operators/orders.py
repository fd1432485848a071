"""Order facts and the event-time joins that build the order-wide and payment-wide tables.

Both joins are equi-joins on the order id with a range condition on event time,
so Spark hash-partitions both sides by order id and applies the bound within
each key; nothing is cross-joined. Dimension attributes come from set-based
joins against the dimension state rather than per-row lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shopstream.functions.jsontext import money, whole_number
from shopstream.functions.timefmt import parse_local_ms
from shopstream.operators.dimensions import (as_of_values, dim_history, enrichment_dims, product_dim,
                                             province_dim, user_dim)

FACT_ORDER = "dwd_order_info"
FACT_DETAIL = "dwd_order_detail"
FACT_PAYMENT = "dwd_payment_info"

YEAR_MS = 365 * 86_400_000
DEFAULT_AS_OF = "2026-03-09 00:00:00"


def _d(name: str) -> Column:
    return F.col("data")[name]


def facts_of(routed: DataFrame, sink_table: str) -> DataFrame:
    return routed.filter((F.col("sink_type") == "kafka") & (F.col("sink_table") == sink_table))


def order_facts(routed: DataFrame) -> DataFrame:
    """Typed order facts with ``create_ms`` (null when create_time is unreadable)."""
    return facts_of(routed, FACT_ORDER).select(
        F.col("seq").alias("order_seq"), F.col("received_at").alias("order_received_at"),
        whole_number(_d("id")).alias("order_id"),
        whole_number(_d("user_id")).alias("user_id"),
        whole_number(_d("province_id")).alias("province_id"),
        _d("order_status").alias("order_status"),
        money(_d("total_amount")).alias("total_amount"),
        money(_d("activity_reduce_amount")).alias("activity_reduce_amount"),
        money(_d("coupon_reduce_amount")).alias("coupon_reduce_amount"),
        money(_d("original_total_amount")).alias("original_total_amount"),
        money(_d("feight_fee")).alias("feight_fee"),
        _d("expire_time").alias("expire_time"), _d("create_time").alias("create_time"),
        _d("operate_time").alias("operate_time"),
        parse_local_ms(_d("create_time")).alias("create_ms"))


def detail_facts(routed: DataFrame) -> DataFrame:
    """Typed order-line facts with ``detail_ms`` (null when create_time is unreadable)."""
    return facts_of(routed, FACT_DETAIL).select(
        F.col("seq").alias("detail_seq"), F.col("received_at").alias("detail_received_at"),
        whole_number(_d("id")).alias("detail_id"),
        whole_number(_d("order_id")).alias("detail_order_id"),
        whole_number(_d("sku_id")).alias("sku_id"),
        _d("sku_name").alias("detail_sku_name"),
        money(_d("order_price")).alias("order_price"),
        whole_number(_d("sku_num")).alias("sku_num"),
        money(_d("split_total_amount")).alias("split_total_amount"),
        money(_d("split_activity_amount")).alias("split_activity_amount"),
        money(_d("split_coupon_amount")).alias("split_coupon_amount"),
        _d("create_time").alias("detail_create_time"),
        parse_local_ms(_d("create_time")).alias("detail_ms"))


def payment_facts(routed: DataFrame) -> DataFrame:
    """Typed payment facts with ``callback_ms`` (null when callback_time is unreadable)."""
    return facts_of(routed, FACT_PAYMENT).select(
        F.col("seq").alias("payment_seq"), F.col("received_at").alias("payment_received_at"),
        whole_number(_d("id")).alias("payment_id"),
        whole_number(_d("order_id")).alias("payment_order_id"),
        whole_number(_d("user_id")).alias("payment_user_id"),
        _d("payment_type").alias("payment_type"), _d("subject").alias("subject"),
        money(_d("total_amount")).alias("payment_total_amount"),
        _d("create_time").alias("payment_create_time"), _d("callback_time").alias("callback_time"),
        parse_local_ms(_d("callback_time")).alias("callback_ms"))


def typed_facts_all(routed: DataFrame) -> DataFrame:
    """Order, line and payment facts in one shape, with ``event_time`` possibly null."""
    o = order_facts(routed).select(
        F.lit(FACT_ORDER).alias("fact"), F.col("order_seq").alias("seq"), F.col("order_id").alias("id"),
        "order_id", F.col("total_amount").alias("amount"), F.col("create_ms").alias("_ms"))
    d = detail_facts(routed).select(
        F.lit(FACT_DETAIL).alias("fact"), F.col("detail_seq").alias("seq"), F.col("detail_id").alias("id"),
        F.col("detail_order_id").alias("order_id"), F.col("split_total_amount").alias("amount"),
        F.col("detail_ms").alias("_ms"))
    p = payment_facts(routed).select(
        F.lit(FACT_PAYMENT).alias("fact"), F.col("payment_seq").alias("seq"),
        F.col("payment_id").alias("id"), F.col("payment_order_id").alias("order_id"),
        F.col("payment_total_amount").alias("amount"), F.col("callback_ms").alias("_ms"))
    return (o.unionByName(d).unionByName(p)
            .withColumn("event_time", F.timestamp_millis(F.col("_ms"))).drop("_ms"))


def typed_facts(routed: DataFrame) -> DataFrame:
    """Typed facts that have a readable event time."""
    return typed_facts_all(routed).filter(F.col("event_time").isNotNull())


def fact_time_rejects(routed: DataFrame) -> DataFrame:
    """Typed facts without a readable event time."""
    return typed_facts_all(routed).filter(F.col("event_time").isNull())


# ---------------------------------------------------------------- order lines

def order_detail_pairs(orders: DataFrame, details: DataFrame, lower_ms: int = -5000,
                       upper_ms: int = 5000) -> DataFrame:
    """Each order fact paired with its line facts created within [lower, upper] of it.

    Facts without a readable create time are left out; bounds are inclusive.
    """
    o = orders.filter(F.col("create_ms").isNotNull() & F.col("order_id").isNotNull())
    d = details.filter(F.col("detail_ms").isNotNull())
    cond = ((d["detail_order_id"] == o["order_id"])
            & (d["detail_ms"] >= o["create_ms"] + F.lit(lower_ms))
            & (d["detail_ms"] <= o["create_ms"] + F.lit(upper_ms)))
    return o.join(d, cond, "inner").drop("detail_order_id")


def order_detail_join(pairs: DataFrame) -> DataFrame:
    return pairs.select("detail_id", "order_id", "sku_id",
                        F.col("create_time").alias("order_create_time"), "detail_create_time")


def user_age(birthday: Column, as_of: str = DEFAULT_AS_OF) -> Column:
    """Whole 365-day periods from birthday 00:00 to ``as_of`` (both local time)."""
    born = parse_local_ms(F.concat(birthday, F.lit(" 00:00:00")))
    now = parse_local_ms(F.lit(as_of))
    return F.floor((now - born) / F.lit(YEAR_MS)).cast("int")


ORDER_WIDE_COLUMNS = [
    "detail_id", "order_id", "sku_id", "order_price", "sku_num", "sku_name", "province_id",
    "order_status", "user_id", "total_amount", "activity_reduce_amount", "coupon_reduce_amount",
    "original_total_amount", "feight_fee", "split_feight_fee", "split_activity_amount",
    "split_coupon_amount", "split_total_amount", "expire_time", "create_time", "operate_time",
    "create_date", "create_hour", "province_name", "province_area_code", "province_iso_code",
    "province_3166_2_code", "user_age", "user_gender", "spu_id", "tm_id", "category3_id",
    "spu_name", "tm_name", "category3_name"]


_WIDE_LINE = (
    "detail_id bigint, order_id bigint, sku_id bigint, order_price decimal(18,2), sku_num bigint, sku_name string, "
    "province_id bigint, order_status string, user_id bigint, total_amount decimal(18,2), "
    "activity_reduce_amount decimal(18,2), coupon_reduce_amount decimal(18,2), original_total_amount decimal(18,2), "
    "feight_fee decimal(18,2), split_feight_fee decimal(18,2), split_activity_amount decimal(18,2), "
    "split_coupon_amount decimal(18,2), split_total_amount decimal(18,2), expire_time string, operate_time string, "
    "create_date string, create_hour string, province_name string, province_area_code string, province_iso_code string, "
    "province_3166_2_code string, user_age int, user_gender string, spu_id bigint, tm_id bigint, category3_id bigint, "
    "spu_name string, tm_name string, category3_name string, create_ms bigint")
#: Fields of the messages in the order-wide and payment-wide topics.
ORDER_WIDE_MESSAGE = f"{_WIDE_LINE}, create_time string"
PAYMENT_WIDE_MESSAGE = (f"{_WIDE_LINE}, payment_id bigint, payment_order_id bigint, payment_type string, subject string, "
                        "payment_create_time string, callback_time string, callback_ms bigint, order_create_time string")


def order_wide_rows(pairs: DataFrame, dims: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Order-wide rows (all columns plus ``create_ms`` and the two fact seqs).

    Dimension lookups are left joins by id text, so a missing dimension row keeps
    the order line with null attributes.
    """
    wide = enrichment_dims(dims)
    prod = product_dim(dims, wide)
    prov = province_dim(dims, wide)
    users = user_dim(dims, wide)
    j = (pairs
         .join(prod, prod["sku_key"] == F.col("sku_id").cast("string"), "left")
         .join(prov, prov["province_key"] == F.col("province_id").cast("string"), "left")
         .join(users, users["user_key"] == F.col("user_id").cast("string"), "left"))
    return j.select(
        "detail_id", "order_id", "sku_id", "order_price", "sku_num", "sku_name", "province_id",
        "order_status", "user_id", "total_amount", "activity_reduce_amount", "coupon_reduce_amount",
        "original_total_amount", "feight_fee", F.lit(None).cast("decimal(18,2)").alias("split_feight_fee"),
        "split_activity_amount", "split_coupon_amount", "split_total_amount", "expire_time",
        "create_time", "operate_time",
        F.substring("create_time", 1, 10).alias("create_date"),
        F.substring("create_time", 12, 2).alias("create_hour"),
        F.col("name").alias("province_name"), F.col("area_code").alias("province_area_code"),
        F.col("iso_code").alias("province_iso_code"), F.col("iso_3166_2").alias("province_3166_2_code"),
        user_age(F.col("birthday"), as_of).alias("user_age"), F.col("gender").alias("user_gender"),
        whole_number(F.col("spu_id")).alias("spu_id"), whole_number(F.col("tm_id")).alias("tm_id"),
        whole_number(F.col("category3_id")).alias("category3_id"),
        "spu_name", "tm_name", "category3_name",
        "create_ms", "order_seq", "detail_seq", "order_received_at", "detail_received_at")


def order_wide(pairs: DataFrame, dims: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return order_wide_rows(pairs, dims, as_of).select(*ORDER_WIDE_COLUMNS)


PAYMENT_WIDE_COLUMNS = [
    "payment_id", "subject", "payment_type", "payment_create_time", "callback_time", "detail_id",
    "order_id", "sku_id", "order_price", "sku_num", "sku_name", "province_id", "order_status",
    "user_id", "total_amount", "activity_reduce_amount", "coupon_reduce_amount",
    "original_total_amount", "feight_fee", "split_feight_fee", "split_activity_amount",
    "split_coupon_amount", "split_total_amount", "order_create_time", "province_name",
    "province_area_code", "province_iso_code", "province_3166_2_code", "user_age", "user_gender",
    "spu_id", "tm_id", "category3_id", "spu_name", "tm_name", "category3_name"]


def _payment_cond(p: DataFrame, ow: DataFrame, within_ms: int) -> Column:
    return ((ow["order_id"] == p["payment_order_id"])
            & (ow["create_ms"] >= p["callback_ms"] - F.lit(within_ms))
            & (ow["create_ms"] <= p["callback_ms"]))


def payment_wide_rows(payments: DataFrame, ow_rows: DataFrame, within_ms: int = 1_800_000) -> DataFrame:
    """Each payment paired with the order-wide lines of its order placed within ``within_ms``
    before the callback (inclusive). The payment's user_id and total_amount win."""
    p = payments.filter(F.col("callback_ms").isNotNull())
    j = p.join(ow_rows, _payment_cond(p, ow_rows, within_ms), "inner")
    return (j.drop("user_id", "total_amount")
            .withColumnRenamed("payment_user_id", "user_id")
            .withColumnRenamed("payment_total_amount", "total_amount")
            .withColumnRenamed("create_time", "order_create_time"))


def payment_wide(payments: DataFrame, ow_rows: DataFrame, within_ms: int = 1_800_000) -> DataFrame:
    return payment_wide_rows(payments, ow_rows, within_ms).select(*PAYMENT_WIDE_COLUMNS)


def backfill_wide(left: DataFrame, right: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Fill null ``columns`` of each ``left`` row from the ``right`` row with the same key.

    ``right`` must have at most one row per key. Columns not listed pass through.
    """
    r = right.select(*key, *[F.col(c).alias(f"_r_{c}") for c in columns])
    out = left.join(r, key, "left")
    for c in columns:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_r_{c}")))
    return out.drop(*[f"_r_{c}" for c in columns])


# ---------------------------------------------------------------- audits

def unjoined_order_lines(orders: DataFrame, details: DataFrame, lower_ms: int = -5000,
                         upper_ms: int = 5000) -> DataFrame:
    """Line facts that form no pair, with ``no_order`` or ``out_of_range`` and the gap to the
    nearest order fact in whole seconds."""
    o = orders.filter(F.col("create_ms").isNotNull() & F.col("order_id").isNotNull()).select(
        "order_id", "create_ms")
    d = details.filter(F.col("detail_ms").isNotNull())
    cond = ((d["detail_order_id"] == o["order_id"])
            & (d["detail_ms"] >= o["create_ms"] + F.lit(lower_ms))
            & (d["detail_ms"] <= o["create_ms"] + F.lit(upper_ms)))
    lost = d.join(o, cond, "left_anti")
    near = lost.join(o, lost["detail_order_id"] == o["order_id"], "left").withColumn(
        "_gap", F.col("detail_ms") - F.col("create_ms"))
    best = near.groupBy("detail_seq", "detail_id", "detail_order_id", "split_total_amount").agg(
        F.min_by("_gap", F.struct(F.abs(F.col("_gap")), F.col("_gap"))).alias("_gap"))
    return best.select(
        "detail_id", F.col("detail_order_id").alias("order_id"), "split_total_amount",
        F.when(F.col("_gap").isNull(), F.lit("no_order")).otherwise(F.lit("out_of_range")).alias("reason"),
        F.when(F.col("_gap").isNotNull(), F.floor(F.col("_gap") / F.lit(1000))).cast("bigint").alias("gap_s"))


def unjoined_payments(payments: DataFrame, ow_rows: DataFrame, within_ms: int = 1_800_000) -> DataFrame:
    """Payment facts with no payment-wide pair: ``no_time``, ``no_order`` or ``out_of_range``."""
    timed = payments.filter(F.col("callback_ms").isNotNull())
    ow = ow_rows.select("order_id", "create_ms")
    lost = timed.join(ow, _payment_cond(timed, ow, within_ms), "left_anti")
    ids = ow.select("order_id").distinct()
    has_order = lost.join(ids, lost["payment_order_id"] == ids["order_id"], "left_semi")
    no_order = lost.join(ids, lost["payment_order_id"] == ids["order_id"], "left_anti")
    untimed = payments.filter(F.col("callback_ms").isNull())
    cols = ["payment_id", F.col("payment_order_id").alias("order_id"),
            F.col("payment_total_amount").alias("total_amount")]
    return (untimed.select(*cols, F.lit("no_time").alias("reason"))
            .unionByName(no_order.select(*cols, F.lit("no_order").alias("reason")))
            .unionByName(has_order.select(*cols, F.lit("out_of_range").alias("reason"))))


# ---------------------------------------------------------------- as of arrival

_LOOKUPS_FIRST = [  # (dim table, fact key column, dimension columns) read with the line's seq
    ("dim_sku_info", "sku_id", ["sku_name", "spu_id", "tm_id", "category3_id"]),
    ("dim_base_province", "province_id", ["name"]),
    ("dim_user_info", "user_id", ["birthday", "gender"]),
]
_LOOKUPS_SECOND = [  # looked up by ids found in the first round
    ("dim_spu_info", "spu_id", ["spu_name"]),
    ("dim_base_trademark", "tm_id", ["tm_name"]),
    ("dim_base_category3", "category3_id", ["name"]),
]


def _hour_bucket(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def _probe_rows(base: DataFrame, lookups) -> DataFrame:
    parts = []
    for table, key_col, cols in lookups:
        for c in cols:
            parts.append(base.filter(F.col(key_col).isNotNull()).select(
                "_probe", "seq", "_bucket", F.lit(table).alias("dim_table"),
                F.col(key_col).cast("string").alias("id"), F.lit(c).alias("column_name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _pivot(found: DataFrame, lookups) -> DataFrame:
    aggs = []
    for table, _, cols in lookups:
        for c in cols:
            aggs.append(F.max(F.when((F.col("dim_table") == table) & (F.col("column_name") == c),
                                     F.col("value"))).alias(f"{table}.{c}"))
    return found.groupBy("_probe").agg(*aggs)


def order_wide_as_of_arrival(pairs: DataFrame, routed: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Order-wide attributes as a live lookup saw them: dimension values written by records
    with a smaller seq than the line fact's seq."""
    return order_wide_as_of_arrival_keyed(pairs, routed, as_of).drop("order_seq", "detail_seq")


def order_wide_as_of_arrival_keyed(pairs: DataFrame, routed: DataFrame,
                                   as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """As :func:`order_wide_as_of_arrival`, keeping ``order_seq`` and ``detail_seq``."""
    versions = dim_history(routed).withColumn("_bucket", _hour_bucket(F.col("received_at")))
    base = pairs.select(
        "detail_id", "order_id", "sku_id", "province_id", "user_id",
        F.col("detail_seq").alias("seq"), _hour_bucket(F.col("detail_received_at")).alias("_bucket"),
        F.struct("order_seq", "detail_seq").alias("_probe"))
    keys = ["dim_table", "id", "column_name"]
    first = _pivot(as_of_values(_probe_rows(base, _LOOKUPS_FIRST), versions, keys), _LOOKUPS_FIRST)
    step = base.join(first, "_probe", "left").select(
        "_probe", "seq", "_bucket", "detail_id", "order_id", "sku_id",
        F.col("`dim_sku_info.sku_name`").alias("sku_name"),
        F.col("`dim_sku_info.spu_id`").alias("spu_id"), F.col("`dim_sku_info.tm_id`").alias("tm_id"),
        F.col("`dim_sku_info.category3_id`").alias("category3_id"),
        F.col("`dim_base_province.name`").alias("province_name"),
        F.col("`dim_user_info.birthday`").alias("birthday"),
        F.col("`dim_user_info.gender`").alias("user_gender"))
    second = _pivot(as_of_values(_probe_rows(step, _LOOKUPS_SECOND), versions, keys), _LOOKUPS_SECOND)
    out = step.join(second, "_probe", "left")
    return out.select(
        F.col("_probe.order_seq").alias("order_seq"), F.col("_probe.detail_seq").alias("detail_seq"),
        "detail_id", "order_id", "sku_id", "sku_name",
        F.col("`dim_spu_info.spu_name`").alias("spu_name"),
        F.col("`dim_base_trademark.tm_name`").alias("tm_name"),
        F.col("`dim_base_category3.name`").alias("category3_name"),
        "province_name", user_age(F.col("birthday"), as_of).alias("user_age"), "user_gender")
