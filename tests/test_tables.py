import os

import duckdb
import pytest
from pyspark.sql import functions as F

from shopstream.operators import clickstream as cs
from shopstream.plans import queries as Q
from shopstream.plans.layers import Warehouse
from shopstream.plans.oracles import ORACLE_SQL
from shopstream.sources import tables as tb

PROJECT_TABLES = ["app_log", "db_changes", "db_bootstrap", "table_process", "rule_changes"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.exists(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return sorted((tuple(r) for r in con.execute(sql).fetchall()), key=repr)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, root, name):
    df = getattr(Q, name)(spark, root)
    got = sorted((tuple(r) for r in df.collect()), key=repr)
    want = _duck(root, ORACLE_SQL[name])
    assert len(got) == len(want)
    assert got == want


def test_log_rows_are_accounted_for(spark, root):
    raw = tb.app_log(spark, root)
    events = cs.valid_events(raw)
    starts = cs.start_log(events).count()
    pages = cs.page_log(events).count()
    rejects = cs.log_rejects(raw).count()
    assert starts + pages + rejects == raw.count()
    split = Q.split_app_log(spark, root)
    assert split.filter(F.col("stream") != "display").count() == starts + pages


def test_routing_audit_sums_to_input(spark, root):
    total = tb.change_feed(spark, root).count()
    audit = Q.routing_audit(spark, root).agg(F.sum("records")).first()[0]
    assert audit == total


def test_revenue_agrees_across_statistics(spark, root):
    ow = Warehouse(spark, root).order_wide_rows
    if ow.filter(F.col("sku_id").isNull()).count():
        pytest.skip("some order lines have no sku id")
    for r in Q.revenue_reconciliation(spark, root).collect():
        assert r.order_wide_amount == r.product_amount == r.province_amount


def test_unique_visits_feed_daily_uv(spark, root):
    visits = Q.daily_unique_visits(spark, root).filter(F.col("visit_date") == "2026-03-05").count()
    assert Q.daily_uv(spark, root).first().uv_ct == visits


def test_visits_are_unique_per_device_and_day(spark, root):
    v = Q.daily_unique_visits(spark, root)
    assert v.count() == v.select("mid", "visit_date").distinct().count()
    f = Q.first_seen_visits_filter(spark, root)
    assert f.count() == f.select("mid").distinct().count()
