"""Queries around stored topics: backfills from the raw-log archive, the order topic read as a
stream, and the reject topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopstream.functions.timefmt import parse_local
from shopstream.operators import cdc, clickstream as cs
from shopstream.operators.orders import ORDER_WIDE_COLUMNS
from shopstream.plans.layers import Warehouse, rule_history
from shopstream.session import job_folder, materialize
from shopstream.sources import tables as tb
from shopstream.sources.archive import archive_raw_log, read_archive
from shopstream.streaming import rejects as rj
from shopstream.streaming.topics import read_json_topic, write_file_topic, write_json_topic

SPLIT_COLUMNS = ["stream", "mid", "is_new", "ts", "page_id", "item", "item_type"]


def backfill_from_archive(spark: SparkSession, root: str, from_dt: str | None = None,
                          to_dt: str | None = None, archive: str | None = None) -> DataFrame:
    """Start, page and impression rows rebuilt from archived raw lines of the chosen arrival days.

    When no ``archive`` folder is given, the raw log is first landed in a new
    archive under the checkpoint folder. The new-visitor repair sees only the
    chosen days' lines.
    """
    if archive is None:
        archive = job_folder(spark, "raw-log-archive")
        archive_raw_log(tb.app_log(spark, root), archive)
    lines = read_archive(spark, archive, from_dt, to_dt)
    raw = lines.select(F.lit(None).cast("timestamp").alias("received_at"), "line")
    return cs.split_app_log(cs.with_repaired_is_new(cs.valid_events(raw))).select(*SPLIT_COLUMNS)


#: What SQL jobs on the order-wide topic read; ids are kept as text.
ORDER_REVENUE_MESSAGE = ("province_id bigint, province_name string, province_area_code string, province_iso_code string, "
                         "province_3166_2_code string, order_id string, split_total_amount decimal(18,2), create_time string")


def read_order_topic(spark: SparkSession, root: str, delay: str = "0 seconds") -> DataFrame:
    """Order revenue by province, read back as a typed stream from the order-wide topic's JSON messages.

    ``rowtime`` is the order's local creation time. The order-wide rows are first written to a new
    topic under the checkpoint folder; the stream reads it from its beginning and stores what it read.
    """
    topic, out = job_folder(spark, "order-wide-topic"), job_folder(spark, "order-revenue")
    write_json_topic(Warehouse(spark, root).order_wide_rows.select(*ORDER_WIDE_COLUMNS), topic)
    rows = read_json_topic(spark, topic, ORDER_REVENUE_MESSAGE, parse_local(F.col("create_time")), delay)
    write_file_topic(rows, out, job_folder(spark, "order-revenue-state")).awaitTermination()
    return spark.read.schema(rows.schema).parquet(out)


def reject_topic(spark: SparkSession, root: str) -> DataFrame:
    """Every log line, change record and fact that a stage refuses, read back from the topic that all stages write to."""
    topic = job_folder(spark, "rejects")
    rj.write_rejects(topic, rj.PARSE_LOG, cs.log_rejects(tb.app_log(spark, root)), 0)
    parsed = materialize(cdc.parse_changes(tb.change_feed(spark, root)))
    rj.write_rejects(topic, rj.CLEAN_CHANGES, parsed.filter(F.col("reason").isNotNull()), 0)
    routed = cdc.route_db_changes(parsed.filter(F.col("reason").isNull()), rule_history(spark, root))
    rj.write_rejects(topic, rj.TYPE_FACTS, rj.without_time(routed, parsed), 0)
    named = F.when(F.col("reason") == "empty_data", F.lit("no_data")).otherwise(F.col("reason"))
    return rj.read_rejects(spark, topic).withColumn("reason", named)
