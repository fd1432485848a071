"""The warehouse as linked Structured Streaming stages.

Each stage reads the topic folders of the previous layer as streams, keeps a
checkpoint, and writes its own folder:

- ``split_log``: raw log -> parsed start, page and display rows (one table partitioned
  by ``stream``); what it and the next stage refuse goes to one reject topic.
- ``route_changes``: change feed -> routed facts (partitioned by sink table) and
  the dimension state; rules and dimensions are re-read in every micro-batch, so
  rule changes apply while running.
- ``order_wide`` / ``payment_wide``: watermarked stream-stream interval joins on
  the order id, enriched with the dimension state current at write time, written as
  one JSON message per row.
- ``product_stats``: measure streams, each watermarked on its own event time,
  aggregated per 10-second window and SKU in append mode, so each window is
  emitted once when it closes.

``foreachBatch`` writers put each micro-batch in a folder named by its batch id
and leave a complete one as it is on retry, so the next stage never reads a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopstream.functions.jsontext import whole_number
from shopstream.functions.timefmt import local_date, local_text, parse_local, parse_local_ms
from shopstream.operators import cdc, clickstream as cs, dimensions as dm, keywords as kw, orders as od, stats as st
from shopstream.session import materialize
from shopstream.sources import fs
from shopstream.sources.sinks import ensure_dim_tables
from shopstream.streaming import rejects as rj
from shopstream.streaming.batches import batch_writer
from shopstream.streaming.topics import as_json_value, field_names, read_file_topic, read_json_topic

AVAILABLE_NOW = {"availableNow": True}


def _message_writer(path: str, message: str):
    """foreachBatch function appending one JSON message with the fields of ``message`` per row."""
    write = batch_writer(path, fmt="text")
    return lambda batch, batch_id: write(as_json_value(batch.select(*field_names(message))), batch_id)


# ---------------------------------------------------------------- raw feeds

def split_log(raw: DataFrame, out: str, rejects: str, checkpoint: str, trigger: dict | None = None):
    """Parsed log rows tagged ``stream`` = start, page or display (is_new as sent); refused lines go to ``rejects``."""
    write = batch_writer(out, ["stream"])

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(cs.parse_events(batch))         # each line is parsed once for all outputs
        valid = parsed.filter(F.col("reason").isNull())
        is_start = F.coalesce(F.size("start"), F.lit(0)) > 0
        starts = valid.filter(is_start).select(F.lit("start").alias("stream"), "*")
        pages = cs.page_events(valid)
        displays = cs.display_rows(pages).select(F.lit("display").alias("stream"), "page_id", "ts", "item", "item_type",
                                                 "display_type", "pos_order", "pos_id")
        rj.write_rejects(rejects, rj.PARSE_LOG, parsed.filter(F.col("reason").isNotNull()), batch_id)
        write(starts.unionByName(pages.select(F.lit("page").alias("stream"), "*"), allowMissingColumns=True)
              .unionByName(displays, allowMissingColumns=True), batch_id)

    return (raw.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def route_changes(changes: DataFrame, rules_root: str, facts: str, dims: str, dim_tables: str, rejects: str,
                  checkpoint: str, trigger: dict | None = None):
    """Route each micro-batch by the rules read at that batch; upsert dimensions; keep what is refused.

    ``rules_root`` holds ``table_process.parquet`` and ``rule_changes.parquet`` (or
    folders), re-read per batch so rule changes apply without a restart. A dimension
    named by a new insert rule gets an empty table under ``dim_tables`` before its first row.
    """
    spark = changes.sparkSession
    write_facts = batch_writer(facts, ["sink_table"])

    def process(batch: DataFrame, batch_id: int) -> None:
        rules = [spark.read.parquet(f"{rules_root.rstrip('/')}/{name}.parquet") for name in ("table_process", "rule_changes")]
        ensure_dim_tables(spark, dm.dim_table_schemas(*rules), dim_tables)
        parsed = materialize(cdc.parse_changes(batch))
        routed = materialize(cdc.route_db_changes(parsed.filter(F.col("reason").isNull()).drop("reason"), cdc.rule_history(*rules)))
        write_facts(routed.filter(F.col("sink_type") == cdc.SINK_FACT), batch_id)
        rj.write_rejects(rejects, rj.CLEAN_CHANGES, parsed.filter(F.col("reason").isNotNull()), batch_id)
        rj.write_rejects(rejects, rj.TYPE_FACTS, rj.without_time(routed, parsed), batch_id)
        upsert_dim_state(spark, dims, dm.dimension_changes(routed), batch_id)

    return (changes.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


DIM_BUCKETS = 64          # hash buckets per dimension table in the stored state
FULL_EVERY = 50           # batches between full (compacted) versions of the state


def _bucketed(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int"))


def _latest_parts(spark: SparkSession, dims: str) -> list[str]:
    """Leaf folders (version/dim_table/bucket) holding the newest state of every bucket."""
    root = dims.rstrip("/")
    versions = sorted((v for v in fs.list_names(spark, root)
                       if v.startswith("version=") and fs.exists(spark, f"{root}/{v}/_SUCCESS")), reverse=True)
    chosen: dict[tuple[str, str], str] = {}
    for v in versions:
        for t in fs.list_names(spark, f"{root}/{v}"):
            if not t.startswith("dim_table="):
                continue
            for b in fs.list_names(spark, f"{root}/{v}/{t}"):
                if b.startswith("bucket="):
                    chosen.setdefault((t, b), f"{root}/{v}/{t}/{b}")
        if fs.exists(spark, f"{root}/{v}/_FULL"):
            break
    return sorted(chosen.values())


def read_dims(spark: SparkSession, dims: str) -> DataFrame | None:
    """The newest committed dimension state under ``dims`` (None before the first batch)."""
    parts = _latest_parts(spark, dims)
    if not parts:
        return None
    return (spark.read.option("basePath", dims).parquet(*parts)
            .select(*dm.DIM_LONG_COLUMNS))


def upsert_dim_state(spark: SparkSession, dims: str, changes: DataFrame, batch_id: int,
                     buckets: int = DIM_BUCKETS, full_every: int = FULL_EVERY) -> None:
    """Upsert one micro-batch of dimension changes into the stored state.

    The state is split into (dim_table, hash bucket of id) parts. A batch
    rewrites only the parts its changes touch, into a new version folder named by
    the batch id (a complete one is left as it is on retry); readers take each part's newest version.
    Every ``full_every`` batches the whole state is written once, so readers never
    look further back than the last full version.
    """
    root = dims.rstrip("/")
    target = f"{root}/version={batch_id:012d}"
    if fs.exists(spark, f"{target}/_SUCCESS"):
        return
    ch = _bucketed(changes, buckets)
    current = read_dims(spark, dims)
    full = batch_id % full_every == 0 or current is None
    if full:
        base = current
    else:
        touched = ch.select("dim_table", "bucket").distinct()
        base = _bucketed(current, buckets).join(touched, ["dim_table", "bucket"], "left_semi")
    state = _bucketed(dm.upsert_dim(base.select(*dm.DIM_LONG_COLUMNS) if base is not None else None,
                                    ch.select(*dm.DIM_LONG_COLUMNS)), buckets)
    # each part is written by one task: otherwise every task leaves a small file in every part
    state.repartition("dim_table", "bucket").write.mode("overwrite").partitionBy("dim_table", "bucket").parquet(target)
    if full:
        spark.createDataFrame([(batch_id,)], "batch_id long").coalesce(1).write.mode("overwrite").json(
            f"{target}/_FULL")


FACT_SCHEMA = ("seq bigint, received_at timestamp, sink_type string, source_table string, operation string, "
               "data map<string,string>, sink_pk string, batch_id int, sink_table string")


def read_facts(spark: SparkSession, facts: str, sink_table: str, max_files: int | None = None) -> DataFrame:
    return read_file_topic(spark, facts, FACT_SCHEMA, max_files_per_trigger=max_files).filter(
        F.col("sink_table") == sink_table)


# ---------------------------------------------------------------- order joins

def order_wide(spark: SparkSession, facts: str, dims: str, out: str, checkpoint: str,
               delay: str = "3 seconds", trigger: dict | None = None):
    """Stream-stream interval join of orders and lines (±5 s), enriched at write time."""
    orders = (od.order_facts(read_facts(spark, facts, od.FACT_ORDER))
              .withColumn("order_time", F.timestamp_millis("create_ms"))
              .filter(F.col("order_time").isNotNull()).withWatermark("order_time", delay))
    details = (od.detail_facts(read_facts(spark, facts, od.FACT_DETAIL))
               .withColumn("detail_time", F.timestamp_millis("detail_ms"))
               .filter(F.col("detail_time").isNotNull()).withWatermark("detail_time", delay))
    cond = ((details["detail_order_id"] == orders["order_id"])
            & (details["detail_time"] >= orders["order_time"] - F.expr("INTERVAL 5 SECONDS"))
            & (details["detail_time"] <= orders["order_time"] + F.expr("INTERVAL 5 SECONDS")))
    pairs = orders.join(details, cond, "inner").drop("detail_order_id", "order_time", "detail_time")
    writer = _message_writer(out, od.ORDER_WIDE_MESSAGE)

    def process(batch: DataFrame, batch_id: int) -> None:
        state = read_dims(spark, dims)
        if state is None:
            state = spark.createDataFrame([], "dim_table string, id string, column_name string, value string, seq bigint")
        writer(od.order_wide_rows(batch, state), batch_id)

    return (pairs.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def payment_wide(spark: SparkSession, facts: str, order_wide_out: str, out: str, checkpoint: str,
                 delay: str = "3 seconds", trigger: dict | None = None):
    """Stream-stream join of payments and order-wide rows placed within 30 minutes before the callback."""
    payments = (od.payment_facts(read_facts(spark, facts, od.FACT_PAYMENT))
                .withColumn("callback_at", F.timestamp_millis("callback_ms"))
                .filter(F.col("callback_at").isNotNull()).withWatermark("callback_at", delay))
    ow = (read_json_topic(spark, order_wide_out, od.ORDER_WIDE_MESSAGE)
          .withColumn("order_time", F.timestamp_millis("create_ms")).withWatermark("order_time", delay))
    cond = ((ow["order_id"] == payments["payment_order_id"])
            & (ow["order_time"] >= payments["callback_at"] - F.expr("INTERVAL 1800 SECONDS"))
            & (ow["order_time"] <= payments["callback_at"]))
    joined = payments.join(ow, cond, "inner")
    rows = (joined.drop("user_id", "total_amount", "order_time", "callback_at")
            .withColumnRenamed("payment_user_id", "user_id")
            .withColumnRenamed("payment_total_amount", "total_amount")
            .withColumnRenamed("create_time", "order_create_time"))
    return (rows.writeStream.foreachBatch(_message_writer(out, od.PAYMENT_WIDE_MESSAGE)).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


# ---------------------------------------------------------------- product statistics

def _measure_stream(df: DataFrame, delay: str) -> DataFrame:
    return (df.withColumn("event_time", F.timestamp_millis("_ms"))
            .withWatermark("event_time", delay))


def product_stats(spark: SparkSession, log_out: str, facts: str, order_wide_out: str, payment_wide_out: str,
                  dims: str, out: str, checkpoint: str, delay: str = "0 seconds", size: str = "10 seconds",
                  trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Windowed product statistics over the measure streams; each window is written once it closes.

    Every input gets its watermark before the union, so a slow input is not made
    late by a fast one (the stream advances by the slowest input).
    """
    log_schema = spark.read.parquet(log_out).schema
    mf = max_files_per_trigger
    log = read_file_topic(spark, log_out, log_schema, max_files_per_trigger=mf)
    pages = log.filter(F.col("stream") == "page")
    displays = log.filter(F.col("stream") == "display")
    ow = read_json_topic(spark, order_wide_out, od.ORDER_WIDE_MESSAGE, max_files_per_trigger=mf)
    pw = read_json_topic(spark, payment_wide_out, od.PAYMENT_WIDE_MESSAGE, max_files_per_trigger=mf)

    def fact(name):
        return read_facts(spark, facts, name, mf)

    inputs = [st.click_measures(pages), st.display_measures(displays),
              st.favor_measures(fact("dwd_favor_info")), st.cart_measures(fact("dwd_cart_info")),
              st.refund_measures(fact("dwd_order_refund_info")), st.comment_measures(fact("dwd_comment_info")),
              st.order_measures(ow), st.payment_measures(pw)]
    measures = None
    for m in inputs:
        m = _measure_stream(m, delay)
        measures = m if measures is None else measures.unionByName(m)

    def ids(kind):
        return F.size(F.collect_set(F.when(F.col("_kind") == kind, F.col("_oid"))))

    agg = (measures.groupBy(F.window("event_time", size).alias("w"), "sku_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in st.PRODUCT_COUNTS],
        *[F.sum(c).cast("decimal(28,2)").alias(c) for c in st.PRODUCT_AMOUNTS],
        ids(st.KIND_ORDER).cast("bigint").alias("order_ct"), ids(st.KIND_PAID).cast("bigint").alias("paid_order_ct"),
        ids(st.KIND_REFUND).cast("bigint").alias("refund_order_ct")))
    writer = batch_writer(out, ["dt"])

    def process(batch: DataFrame, batch_id: int) -> None:
        state = read_dims(spark, dims)
        if state is None:
            state = spark.createDataFrame([], "dim_table string, id string, column_name string, value string, seq bigint")
        start_ms = F.unix_millis(F.col("w.start"))
        rows = (st.with_product_attributes(batch, state)
                .withColumn("stt", local_text(start_ms)).withColumn("edt", local_text(F.unix_millis(F.col("w.end"))))
                .select(*st.PRODUCT_STATS_COLUMNS, F.current_timestamp().alias("ts"),
                        local_date(start_ms).alias("dt")))
        writer(rows, batch_id)

    return (agg.writeStream.outputMode("append").foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def read_stats(spark: SparkSession, out: str) -> DataFrame:
    """All committed statistics rows written by a stats stage."""
    return spark.read.parquet(out).drop("batch_id")


# ---------------------------------------------------------------- more statistics streams

def _stats_writer(spark: SparkSession, out: str, select):
    """foreachBatch writer formatting window texts, stamping a write time and partitioning by local day."""
    writer = batch_writer(out, ["dt"])

    def process(batch: DataFrame, batch_id: int) -> None:
        start_ms = F.unix_millis(F.col("w.start"))
        rows = (batch.withColumn("stt", local_text(start_ms))
                .withColumn("edt", local_text(F.unix_millis(F.col("w.end")))))
        writer(rows.select(*select, F.current_timestamp().alias("ts"), local_date(start_ms).alias("dt")), batch_id)
    return process


def province_stats(spark: SparkSession, order_wide_out: str, out: str, checkpoint: str,
                   delay: str = "0 seconds", size: str = "10 seconds", trigger: dict | None = None):
    """Distinct orders and revenue per window and province from the order-wide topic."""
    ow = (read_json_topic(spark, order_wide_out, od.ORDER_WIDE_MESSAGE)
          .withColumn("event_time", F.timestamp_millis("create_ms")).withWatermark("event_time", delay))
    keys = [F.col("province_id"), F.col("province_name"), F.col("province_area_code").alias("area_code"),
            F.col("province_iso_code").alias("iso_code"), F.col("province_3166_2_code").alias("iso_3166_2")]
    agg = ow.groupBy(F.window("event_time", size).alias("w"), *keys).agg(
        F.sum("split_total_amount").cast("decimal(28,2)").alias("order_amount"),
        F.size(F.collect_set("order_id")).cast("bigint").alias("order_count"))
    return (agg.writeStream.outputMode("append")
            .foreachBatch(_stats_writer(spark, out, st.PROVINCE_STATS_COLUMNS))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start())


def search_keyword_stats(spark: SparkSession, log_out: str, out: str, checkpoint: str,
                         delay: str = "2 seconds", size: str = "10 seconds", trigger: dict | None = None):
    """Search keyword counts per window from the page topic, timed at ts cut to seconds."""
    from shopstream.operators.keywords import explode_keywords
    log = read_file_topic(spark, log_out, spark.read.parquet(log_out).schema)
    words = explode_keywords(cs.search_phrases(log.filter(F.col("stream") == "page")))
    timed = (words.withColumn("event_time", F.timestamp_seconds(F.floor(F.col("ts") / 1000)))
             .withWatermark("event_time", delay))
    agg = timed.groupBy(F.window("event_time", size).alias("w"), "keyword").agg(F.count(F.lit(1)).alias("ct"))
    select = ["keyword", "ct", F.lit("SEARCH").alias("source"), "stt", "edt"]
    return (agg.writeStream.outputMode("append").foreachBatch(_stats_writer(spark, out, select))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start())


def product_keyword_stats(spark: SparkSession, product_stats_out: str, out: str, checkpoint: str, trigger: dict | None = None):
    """Words of product names with their clicks, carts and orders, from the closed windows of the product statistics."""
    closed = read_file_topic(spark, product_stats_out, spark.read.parquet(product_stats_out).schema)
    writer = batch_writer(out, ["dt"])

    def process(batch: DataFrame, batch_id: int) -> None:
        words = kw.product_keyword_stats(batch)
        writer(words.select("*", F.current_timestamp().alias("ts"), F.to_date(F.substring("stt", 1, 10)).alias("dt")), batch_id)

    return (closed.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def daily_unique_visits(spark: SparkSession, repaired_out: str, out: str, checkpoint: str,
                        delay: str = "3 seconds", trigger: dict | None = None):
    """The earliest entry page per device and local day, emitted once the day closes.

    A per-(device, local day) window aggregate keeps only the current minimum as
    state and drops it when the day's window closes, so late arrivals within the
    delay still give the earliest page, as in batch.
    """
    log = read_file_topic(spark, repaired_out, spark.read.parquet(repaired_out).schema)
    entries = (log.filter((F.col("stream") == "page") & cs.is_entry(F.col("last_page_id")))
               .withColumn("event_time", F.timestamp_millis("ts")).withWatermark("event_time", delay))
    day = F.window("event_time", "1 day", "1 day", "16 hours").alias("w")
    first = entries.groupBy(day, "mid").agg(
        F.min(F.struct("ts", "received_at", "line", "page_id", "is_new", "vc", "ch", "ar")).alias("f"))
    writer = batch_writer(out)

    def process(batch: DataFrame, batch_id: int) -> None:
        writer(batch.select("mid", local_date(F.unix_millis(F.col("w.start"))).alias("visit_date"),
                            *[F.col("f")[c].alias(c) for c in ["ts", "page_id", "is_new", "vc", "ch", "ar"]]),
               batch_id)

    return (first.writeStream.outputMode("append").foreachBatch(process)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start())


def bounces(spark: SparkSession, repaired_out: str, out: str, checkpoint: str, within_ms: int = 5000,
            delay: str = "3 seconds", trigger: dict | None = None):
    """The bounce stream: entry pages with no next page of the device within ``within_ms``."""
    from shopstream.streaming.state import stream_bounces
    log = read_file_topic(spark, repaired_out, spark.read.parquet(repaired_out).schema)
    rows = stream_bounces(log.filter(F.col("stream") == "page"), within_ms, delay)
    return (rows.writeStream.outputMode("append").foreachBatch(batch_writer(out))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start())


def repair_is_new(spark: SparkSession, log_out: str, out: str, checkpoint: str, delay: str = "3 seconds",
                  trigger: dict | None = None):
    """Start and page events of the log topic with the new-visitor flag repaired (the repaired topic)."""
    from shopstream.streaming.state import stream_repair_is_new
    log = read_file_topic(spark, log_out, spark.read.parquet(log_out).schema)
    rows = stream_repair_is_new(log.filter(F.col("stream").isin("start", "page")), delay)
    return (rows.writeStream.outputMode("append").foreachBatch(batch_writer(out, ["stream"]))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start())


def visitor_stats(spark: SparkSession, repaired_out: str, visits_out: str, bounces_out: str, out: str,
                  checkpoint: str, delay: str = "3 seconds", size: str = "10 seconds",
                  trigger: dict | None = None):
    """Visitor statistics per window and (vc, ch, ar, is_new) from the repaired page, unique-visit
    and bounce topics, each watermarked before the union."""
    pages = read_file_topic(spark, repaired_out, spark.read.parquet(repaired_out).schema).filter(
        F.col("stream") == "page")
    visits = read_file_topic(spark, visits_out, spark.read.parquet(visits_out).schema)
    bounce = read_file_topic(spark, bounces_out, spark.read.parquet(bounces_out).schema)
    measures = None
    for m in [st.page_measures(pages), st.uv_measures(visits), st.bounce_measures(bounce)]:
        m = m.withColumn("event_time", F.timestamp_millis("_ms")).withWatermark("event_time", delay)
        measures = m if measures is None else measures.unionByName(m)
    agg = measures.groupBy(F.window("event_time", size).alias("w"), *st.VISITOR_KEYS).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in st.VISITOR_MEASURES])
    return (agg.writeStream.outputMode("append")
            .foreachBatch(_stats_writer(spark, out, st.VISITOR_STATS_COLUMNS))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start())
