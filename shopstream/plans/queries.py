"""One function per warehouse query, each taking (spark, root) where ``root`` holds the raw tables.

These are the entry points a data team schedules; every one reads the whole raw
tables and returns a lazy DataFrame with a fixed schema.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopstream.functions.timefmt import DAY_MS, day_text_of_param, local_date
from shopstream.operators import cdc, clickstream as cs, dimensions as dm, keywords as kw
from shopstream.operators import mirror as mr, orders as od, reports as rp
from shopstream.plans import layers as L
from shopstream.plans.layers import Warehouse
from shopstream.session import job_folder, materialize
from shopstream.sources import tables as tb
from shopstream.sources.statistics import read_days, store_days

# ---------------------------------------------------------------- change feed


def clean_db_changes(spark: SparkSession, root: str) -> DataFrame:
    """Kept change records with normalised operation and exact payload text."""
    return cdc.clean_db_changes(tb.change_feed(spark, root)).drop("received_at")


def unwrap_rule_changes(spark: SparkSession, root: str) -> DataFrame:
    return cdc.unwrap_rule_changes(tb.rule_changes(spark, root))


def current_rules(spark: SparkSession, root: str, as_of_seq: int | None = None) -> DataFrame:
    return cdc.current_rules(tb.table_process(spark, root), tb.rule_changes(spark, root), as_of_seq)


def route_db_changes(spark: SparkSession, root: str) -> DataFrame:
    return L.routed(spark, root).select("seq", "sink_type", "sink_table", "source_table", "operation", "data")


def maintain_dim_tables(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root, store_shared=False).dims.select("dim_table", "id", "column_name", "value")


def dim_table_schemas(spark: SparkSession, root: str) -> DataFrame:
    return dm.dim_table_schemas(tb.table_process(spark, root), tb.rule_changes(spark, root))


def lookup_dim(spark: SparkSession, root: str, dim_table: str = "dim_sku_info", **equals: str) -> DataFrame:
    return dm.lookup_dim(Warehouse(spark, root, store_shared=False).dims, dim_table, **(equals or {"tm_id": "3"}))


def routing_audit(spark: SparkSession, root: str) -> DataFrame:
    return cdc.routing_audit(cdc.parse_changes(tb.change_feed(spark, root)), L.rule_history(spark, root))


def typed_facts(spark: SparkSession, root: str) -> DataFrame:
    return od.typed_facts(L.routed(spark, root))


def dim_table_history(spark: SparkSession, root: str) -> DataFrame:
    return dm.dim_table_history(L.routed(spark, root))


def source_table_mirror(spark: SparkSession, root: str) -> DataFrame:
    """The current rows of every source table; the mirror's state is stored for later changes to be merged in."""
    changes = materialize(mr.row_changes(tb.change_feed(spark, root)))
    path = job_folder(spark, "source-mirror")
    mr.merge_changes(None, changes).write.partitionBy("table_name").parquet(path)
    return mr.current_rows(spark.read.parquet(path).withColumn("table_name", F.col("table_name").cast("string")))


def net_revenue(spark: SparkSession, root: str) -> DataFrame:
    return mr.net_revenue(source_table_mirror(spark, root))


def rejects_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Rejected log lines and change records by local arrival day, feed and reason."""
    day = local_date(F.unix_millis(F.col("received_at"))).alias("day")
    feeds = {"app_log": cs.log_rejects(tb.app_log(spark, root)),
             "db_bootstrap": cdc.change_rejects(tb.read_table(spark, root, "db_bootstrap")),
             "db_changes": cdc.change_rejects(tb.read_table(spark, root, "db_changes"))}
    reason = F.when(F.col("reason") == "empty_data", F.lit("no_data")).otherwise(F.col("reason")).alias("reason")
    rows = [rejects.select(day, F.lit(feed).alias("feed"), reason) for feed, rejects in feeds.items()]
    return (reduce(DataFrame.unionByName, rows).groupBy("day", "feed", "reason")
            .agg(F.count(F.lit(1)).alias("records")))


# ---------------------------------------------------------------- behaviour log

def land_raw_log(spark: SparkSession, root: str) -> DataFrame:
    """Every raw line with its local arrival day (the archive's partition)."""
    raw = tb.app_log(spark, root)
    return raw.select(local_date(F.unix_millis(F.col("received_at"))).alias("dt"), "line")


def parse_app_log(spark: SparkSession, root: str) -> DataFrame:
    return cs.parse_app_log(tb.app_log(spark, root))


def log_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    return cs.log_reject_summary(tb.app_log(spark, root))


def repair_is_new(spark: SparkSession, root: str) -> DataFrame:
    return cs.repair_is_new(L.events(spark, root))


def split_app_log(spark: SparkSession, root: str) -> DataFrame:
    return cs.split_app_log(L.repaired_events(spark, root))


def start_log(spark: SparkSession, root: str) -> DataFrame:
    return cs.start_log(L.events(spark, root))


def page_log(spark: SparkSession, root: str) -> DataFrame:
    return cs.page_log(L.events(spark, root))


def display_log(spark: SparkSession, root: str) -> DataFrame:
    return cs.display_log(L.pages(spark, root))


def entry_pages(spark: SparkSession, root: str) -> DataFrame:
    return cs.entry_pages(L.pages(spark, root)).select("mid", "uid", "ts", "is_new", "page_id", "during_time")


def search_phrases(spark: SparkSession, root: str) -> DataFrame:
    return cs.search_phrases(L.pages(spark, root))


def daily_unique_visits(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).unique_visits.select("mid", "visit_date", "ts", "page_id", "is_new", "vc", "ch", "ar")


def first_seen_visits(spark: SparkSession, root: str) -> DataFrame:
    return cs.first_seen_visits(cs.entry_pages(L.repaired_pages(spark, root))).select(
        "mid", "ts", "page_id", "is_new")


def first_seen_visits_filter(spark: SparkSession, root: str) -> DataFrame:
    return cs.first_arrivals(cs.entry_pages(L.pages(spark, root))).select("mid", "ts", "page_id")


def user_jump_detail(spark: SparkSession, root: str, within_ms: int = 5000) -> DataFrame:
    return Warehouse(spark, root).bounce_rows(within_ms).select("mid", "ts", "page_id", "is_new")


def approx_daily_uv(spark: SparkSession, root: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct devices per local day and channel (mergeable HLL sketches;
    exact for small counts)."""
    ev = L.events(spark, root)
    return (ev.groupBy(local_date(F.col("ts")).alias("day"), "ch")
            .agg(F.round(F.hll_sketch_estimate(F.hll_sketch_agg("mid", lg_config_k))).cast("bigint")
                 .alias("devices")))


def page_flow(spark: SparkSession, root: str) -> DataFrame:
    return cs.page_flow(L.pages(spark, root))


def visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    return cs.visitor_retention(L.events(spark, root))


def app_release_health(spark: SparkSession, root: str) -> DataFrame:
    return cs.app_release_health(L.events(spark, root))


# ---------------------------------------------------------------- orders

def order_detail_join(spark: SparkSession, root: str) -> DataFrame:
    return od.order_detail_join(Warehouse(spark, root).order_pairs)


def order_wide(spark: SparkSession, root: str, as_of: str = od.DEFAULT_AS_OF) -> DataFrame:
    return Warehouse(spark, root, as_of=as_of).order_wide_rows.select(*od.ORDER_WIDE_COLUMNS)


def payment_wide(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).payment_wide_rows.select(*od.PAYMENT_WIDE_COLUMNS)


def order_wide_as_of_arrival(spark: SparkSession, root: str, as_of: str = od.DEFAULT_AS_OF) -> DataFrame:
    w = Warehouse(spark, root)
    return od.order_wide_as_of_arrival(w.order_pairs, w.routed, as_of)


BACKFILL_COLUMNS = ["sku_name", "spu_name", "tm_name", "category3_name", "province_name",
                    "user_age", "user_gender"]


def backfill_wide(spark: SparkSession, root: str) -> DataFrame:
    """Order-wide lines as seen at arrival, with attributes still missing then filled from
    the final order-wide row of the same line (same order and line facts)."""
    w = Warehouse(spark, root)
    arrival = od.order_wide_as_of_arrival_keyed(w.order_pairs, w.routed)
    final = w.order_wide_rows.select(
        "order_seq", "detail_seq", *BACKFILL_COLUMNS)
    filled = od.backfill_wide(arrival, final, ["order_seq", "detail_seq"], BACKFILL_COLUMNS)
    return filled.select("detail_id", "order_id", "sku_id", *BACKFILL_COLUMNS)


def unjoined_order_lines(spark: SparkSession, root: str) -> DataFrame:
    r = Warehouse(spark, root).routed
    return od.unjoined_order_lines(od.order_facts(r), od.detail_facts(r))


def unjoined_payments(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return od.unjoined_payments(od.payment_facts(w.routed), w.order_wide_rows)


def _ow_day(ow: DataFrame) -> DataFrame:
    return ow.withColumn("day", local_date(F.col("create_ms")))


def hourly_gmv(spark: SparkSession, root: str, date=rp.DEFAULT_DATE) -> DataFrame:
    day = day_text_of_param(date)
    ow = Warehouse(spark, root).order_wide_rows.filter(F.col("create_date") == day)
    byh = ow.groupBy(F.col("create_hour").cast("int").alias("_hh")).agg(
        F.sum("split_total_amount").alias("order_amount"), F.count_distinct("order_id").alias("order_ct"))
    hours = spark.range(24).select(F.col("id").cast("int").alias("_h"))
    return hours.join(byh, F.col("_h") == F.col("_hh"), "left").select(
        F.lpad(F.col("_h").cast("string"), 2, "0").alias("hour"),
        F.coalesce(F.col("order_amount"), F.lit(0)).cast("decimal(28,2)").alias("order_amount"),
        F.coalesce(F.col("order_ct"), F.lit(0)).cast("bigint").alias("order_ct")).orderBy("hour")


def province_daily_orders(spark: SparkSession, root: str) -> DataFrame:
    ow = _ow_day(Warehouse(spark, root).order_wide_rows)
    lvl1 = ow.groupBy("day", "province_id", "order_id").agg(
        F.sum("split_total_amount").alias("_amt"), F.max("province_name").alias("_name"))
    return lvl1.groupBy("day", "province_id").agg(
        F.max("_name").alias("province_name"), F.count("order_id").alias("order_count"),
        F.sum("_amt").cast("decimal(28,2)").alias("order_amount"))


def payment_conversion(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    ow, pw = w.order_wide_rows, w.payment_wide_rows
    orders = _ow_day(ow).groupBy("day").agg(F.count_distinct("order_id").alias("orders"))
    paid = (pw.withColumn("day", local_date(F.col("create_ms"))).groupBy("day")
            .agg(F.count_distinct("order_id").alias("paid_orders"),
                 F.sum("split_total_amount").alias("paid_amount")))
    j = orders.join(paid, "day", "left")
    return j.select("day", "orders", F.coalesce("paid_orders", F.lit(0)).cast("bigint").alias("paid_orders"),
                    (F.coalesce("paid_orders", F.lit(0)) / F.col("orders")).cast("double").alias("paid_share"),
                    F.coalesce("paid_amount", F.lit(0)).cast("decimal(28,2)").alias("paid_amount"))


def sales_by_age_gender(spark: SparkSession, root: str) -> DataFrame:
    ow = _ow_day(Warehouse(spark, root).order_wide_rows).withColumn(
        "age_band", (F.floor(F.col("user_age") / 10) * 10).cast("int"))
    return ow.groupBy("day", "user_gender", "age_band").agg(
        F.sum("split_total_amount").cast("decimal(28,2)").alias("order_amount"),
        F.count_distinct("user_id").alias("buyers"), F.count_distinct("order_id").alias("order_ct"))


# ---------------------------------------------------------------- statistics

def product_stats(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).product_stats()


def daily_product_stats(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).product_stats(DAY_MS)


def province_stats(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).province_stats()


def visitor_stats(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).visitor_stats()


def daily_visitor_stats(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).visitor_stats(DAY_MS)


def explode_keywords(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root, store_shared=False).search_keyword_rows


def search_keyword_stats(spark: SparkSession, root: str) -> DataFrame:
    return kw.search_keyword_stats(Warehouse(spark, root, store_shared=False).search_keyword_rows)


def daily_search_keywords(spark: SparkSession, root: str) -> DataFrame:
    return kw.search_keyword_stats(Warehouse(spark, root, store_shared=False).search_keyword_rows, DAY_MS)


def unpivot_actions(spark: SparkSession, root: str) -> DataFrame:
    return kw.unpivot_actions(Warehouse(spark, root).product_stats())


def product_keyword_stats(spark: SparkSession, root: str) -> DataFrame:
    return kw.product_keyword_stats(Warehouse(spark, root).product_stats())


def sku_daily_funnel(spark: SparkSession, root: str) -> DataFrame:
    d = Warehouse(spark, root).product_stats(DAY_MS)

    def rate(num: str, den: str):
        return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den).cast("double"))

    return d.select(F.to_date(F.substring("stt", 1, 10)).alias("day"), "sku_id", "display_ct", "click_ct",
                    "cart_ct", "order_ct", "paid_order_ct", rate("click_ct", "display_ct").alias("click_rate"),
                    rate("paid_order_ct", "order_ct").alias("pay_rate"))


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per local day: order revenue in order-wide rows, product statistics and province statistics."""
    w = Warehouse(spark, root)
    ow = _ow_day(w.order_wide_rows)
    a = ow.groupBy("day").agg(F.sum(F.coalesce("split_total_amount", F.lit(0))).alias("order_wide_amount"))
    ps = w.product_stats().groupBy(F.to_date(F.substring("stt", 1, 10)).alias("day")).agg(
        F.sum(F.coalesce("order_amount", F.lit(0))).alias("product_amount"))
    pv = w.province_stats().groupBy(F.to_date(F.substring("stt", 1, 10)).alias("day")).agg(
        F.sum(F.coalesce("order_amount", F.lit(0))).alias("province_amount"))
    j = a.join(ps, "day", "left").join(pv, "day", "left")
    return j.select("day", *[F.coalesce(F.col(c), F.lit(0)).cast("decimal(28,2)").alias(c)
                             for c in ["order_wide_amount", "product_amount", "province_amount"]])


def restate_statistics_day(spark: SparkSession, root: str, cutoff: str = "2026-03-06 00:00:00", day: str = "2026-03-05",
                           path: str | None = None) -> DataFrame:
    """Totals per stored day after ``day`` was computed again from all rows.

    The tables under ``path`` (a new folder by default) are first filled from what had arrived before ``cutoff``.
    """
    path = path or job_folder(spark, "statistics")
    for name, stats in Warehouse(spark, root, received_before=cutoff).statistics().items():
        store_days(stats, f"{path}/{name}")
    for name, stats in Warehouse(spark, root).statistics(day).items():
        store_days(stats, f"{path}/{name}", day)
    return stored_totals(spark, path)


def stored_totals(spark: SparkSession, path: str) -> DataFrame:
    """One row per day stored in any of the statistics tables under ``path``, with sums over its rows."""
    sums = {"pv_ct": ("visitor_stats", "pv_ct"), "uv_ct": ("visitor_stats", "uv_ct"), "click_ct": ("product_stats", "click_ct"),
            "product_amount": ("product_stats", "order_amount"), "province_amount": ("province_stats", "order_amount"),
            "search_ct": ("search_keyword_stats", "ct")}
    parts = [read_days(spark, f"{path}/{table}").select(F.col("dt").alias("day"), *[
        F.col(column).alias(name) for name, (of, column) in sums.items() if of == table]) for table in sorted({t for t, _ in sums.values()})]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.groupBy("day").agg(*[F.coalesce(F.sum(name), F.lit(0)).cast("decimal(28,2)" if "amount" in name else "long").alias(name)
                                     for name in sums])


# ---------------------------------------------------------------- reports

def daily_gmv(spark: SparkSession, root: str, date=rp.DEFAULT_DATE) -> DataFrame:
    return rp.daily_gmv(Warehouse(spark, root).product_stats(), date)


def province_amounts(spark: SparkSession, root: str, date=rp.DEFAULT_DATE) -> DataFrame:
    return rp.province_amounts(Warehouse(spark, root).province_stats(), date)


def new_vs_returning(spark: SparkSession, root: str, date=rp.DEFAULT_DATE) -> DataFrame:
    return rp.new_vs_returning(spark, Warehouse(spark, root).visitor_stats(), date)


def daily_session_ratios(spark: SparkSession, root: str) -> DataFrame:
    return rp.daily_session_ratios(Warehouse(spark, root).visitor_stats())


def hourly_traffic(spark: SparkSession, root: str, date=rp.DEFAULT_DATE) -> DataFrame:
    return rp.hourly_traffic(spark, Warehouse(spark, root).visitor_stats(), date)


def visitors_by_new_flag(spark: SparkSession, root: str, date=rp.DEFAULT_DATE) -> DataFrame:
    return rp.visitors_by_new_flag(Warehouse(spark, root).visitor_stats(), date)


def visitors_by_hour(spark: SparkSession, root: str, date=rp.DEFAULT_DATE) -> DataFrame:
    return rp.visitors_by_hour(Warehouse(spark, root).visitor_stats(), date)


def daily_pv(spark: SparkSession, root: str, date=rp.DEFAULT_DATE) -> DataFrame:
    return rp.daily_pv(Warehouse(spark, root).visitor_stats(), date)


def daily_uv(spark: SparkSession, root: str, date=rp.DEFAULT_DATE) -> DataFrame:
    return rp.daily_uv(Warehouse(spark, root).visitor_stats(), date)


def top_spu(spark: SparkSession, root: str, date=rp.DEFAULT_DATE, limit: int = 10) -> DataFrame:
    return rp.top_spu(Warehouse(spark, root).product_stats(), date, limit)


def top_category(spark: SparkSession, root: str, date=rp.DEFAULT_DATE, limit: int = 4) -> DataFrame:
    return rp.top_category(Warehouse(spark, root).product_stats(), date, limit)


def top_trademark(spark: SparkSession, root: str, date=rp.DEFAULT_DATE, limit: int = 20) -> DataFrame:
    return rp.top_trademark(Warehouse(spark, root).product_stats(), date, limit)


def top_keywords(spark: SparkSession, root: str, date=rp.DEFAULT_DATE, limit: int = 20) -> DataFrame:
    return rp.top_keywords(Warehouse(spark, root).keyword_stats(), date, limit)


def top_keywords_by_score(spark: SparkSession, root: str, date=rp.DEFAULT_DATE, limit: int = 20) -> DataFrame:
    return rp.top_keywords(Warehouse(spark, root).keyword_stats(), date, limit, rank_by="score")
