"""Page flow, retention, release health, dimension versions and rejects. All input rows are made up."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from conftest import rows
from shopstream.operators import clickstream as cs, dimensions as dm
from shopstream.plans import queries as Q

DAY_1 = 1_700_000_000_000          # 2023-11-15 06:13:20 at UTC+8
DAY = 86_400_000
FIRST = dt.date(2023, 11, 15)


def events(spark, *sent):
    lines = [(None, json.dumps({"common": {"mid": mid, "vc": "v1"}, "ts": ts, **fields})) for mid, ts, fields in sent]
    return cs.valid_events(spark.createDataFrame(lines, "received_at timestamp, line string"))


def test_visitor_retention(spark):
    page = {"page": {"page_id": "home"}}
    seen = events(spark, ("a", DAY_1, page), ("a", DAY_1, page), ("a", DAY_1 + 2 * DAY, page), ("b", DAY_1, page),
                  ("c", DAY_1 + DAY, {"start": {"entry": "icon"}}))
    assert rows(cs.visitor_retention(seen)) == [
        (FIRST, 0, 2, 2, 1.0), (FIRST, 2, 1, 2, 0.5), (FIRST + dt.timedelta(1), 0, 1, 1, 1.0)]


def test_page_flow(spark):
    def page(to, last=None, ms=None):
        return {"page": {"page_id": to, "last_page_id": last, "during_time": ms}}
    seen = events(spark, ("a", DAY_1, page("home", "", 10)), ("b", DAY_1, page("home", None, 20)),
                  ("a", DAY_1, page("cart", "home")), ("a", DAY_1, page("cart", "home")),
                  ("a", DAY_1, {"start": {"entry": "icon"}}))
    assert rows(cs.page_flow(cs.page_events(seen))) == [
        (FIRST, "home", "cart", 2, 1, None), (FIRST, None, "home", 2, 2, 15.0)]


def test_app_release_health(spark):
    launches = [("a", DAY_1, {"start": {"loading_time": ms}}) for ms in (10, 20, 30, 40)]
    seen = events(spark, *launches, ("a", DAY_1, {"start": {"entry": "icon"}, "err": {"error_code": 7}}),
                  ("a", DAY_1, {"page": {"page_id": "home", "loading_time": 5}, "err": {}}))
    assert rows(cs.app_release_health(seen)) == [(FIRST, "v1", 6, 5, 20, 40, 1, 1 / 6)]


def test_dim_table_history(spark):
    data = [(1, {"id": "1", "name": "x"}), (2, {"id": "1", "name": "x"}), (3, {"id": "1", "name": None}),
            (4, {"id": "1"}), (5, {"id": "1", "name": "x"}), (6, {"name": "no key"})]
    routed = spark.createDataFrame([(seq, None, "hbase", "dim_a", None, d) for seq, d in data],
                                   "seq long, received_at timestamp, sink_type string, sink_table string, sink_pk string, "
                                   "data map<string,string>")
    versions = dm.dim_table_history(routed).filter("column_name = 'name'").select("value", "from_seq", "to_seq")
    assert sorted(map(tuple, versions.collect()), key=lambda r: r[1]) == [("x", 1, 3), (None, 3, 5), ("x", 5, None)]


def test_rejects_and_versions_agree_with_their_sources(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rejects = Q.rejects_by_day(spark, root)
    assert (rows(rejects.filter("feed = 'app_log'").groupBy("reason").agg(F.sum("records")))
            == rows(Q.log_reject_summary(spark, root)))
    dropped = rejects.filter("feed <> 'app_log'").agg(F.sum("records")).first()[0] or 0
    read = sum(spark.read.parquet(f"{root}/{t}.parquet").count() for t in ("db_bootstrap", "db_changes"))
    assert dropped + Q.clean_db_changes(spark, root).count() == read
    current = Q.dim_table_history(spark, root).filter("to_seq is null").select("dim_table", "id", "column_name", "value")
    assert rows(current) == rows(Q.maintain_dim_tables(spark, root))
