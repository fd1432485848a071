import datetime as dt
import json

from pyspark.sql import functions as F

from shopstream.operators import cdc, clickstream as cs
from shopstream.plans import queries as Q, streaming_queries as SQ
from shopstream.sources import tables as tb
from tests.conftest import rows

AT = dt.datetime(2026, 3, 5)


def test_rows_read_are_rows_kept_and_rows_refused(spark, data_dir):
    root = f"{data_dir}/odd"
    refused = SQ.reject_topic(spark, root)
    count = {r.stage: r["count"] for r in refused.groupBy("stage").count().collect()}
    log, feed = tb.app_log(spark, root), tb.change_feed(spark, root)
    assert log.count() == cs.valid_events(log).count() + count["parse_app_log"]
    assert feed.count() == cdc.clean_db_changes(feed).count() + count["clean_db_changes"]
    by_reason = refused.filter("stage <> 'typed_facts'").groupBy((F.col("stage") == "parse_app_log").alias("log"), "reason").agg(F.count("*").alias("n"))
    days = Q.rejects_by_day(spark, root).groupBy((F.col("feed") == "app_log").alias("log"), "reason").agg(F.sum("records").alias("n"))
    assert rows(by_reason) == rows(days)
    lines = refused.filter("stage = 'parse_app_log'").select("received_at", "line")
    assert rows(lines) == rows(cs.log_rejects(log).select("received_at", "line"))
