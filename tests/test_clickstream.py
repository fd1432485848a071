import datetime as dt
import random

from pyspark.sql import functions as F

from shopstream.operators import clickstream as cs
from shopstream.operators.stats import page_measures
from shopstream.plans import layers
from shopstream.plans.layers import Warehouse
from tests.conftest import rows

T0 = dt.datetime(2026, 3, 2, 1, 0, 0)
BASE_MS = 1772409600000  # 2026-03-02 08:00:00 local (UTC+8)


def raw(spark, lines):
    data = [(T0 + dt.timedelta(seconds=i), ln) for i, ln in enumerate(lines)]
    return spark.createDataFrame(data, "received_at timestamp, line string")


def ev(mid, ts, page=None, start=None, is_new="1", displays=None, extra=""):
    parts = [f'"common":{{"mid":"{mid}","is_new":"{is_new}","vc":"v1","ch":"c1","ar":"1"}}']
    if start is not None:
        parts.append(f'"start":{start}')
    if page is not None:
        parts.append(f'"page":{page}')
    if displays is not None:
        parts.append(f'"displays":{displays}')
    parts.append(f'"ts":{ts}')
    return "{" + ",".join(parts) + extra + "}"


def test_reject_reasons_first_applies(spark):
    lines = [None, '{bad', '[1,2]', '{"page":{}, "ts": 5}', '{"common":{"mid":7},"ts":5}',
             '{"common":{"mid":""},"ts":5}', '{"common":{"mid":"a"},"ts":"5"}',
             '{"common":{"mid":"a"},"ts":5.5}', '{"common":{"mid":"a"},"ts":5}']
    got = dict(rows(cs.log_reject_summary(raw(spark, lines))))
    assert got == {"null": 1, "bad_json": 2, "no_device": 3, "no_time": 2}
    assert cs.parse_app_log(raw(spark, lines)).count() == 1


def test_maps_keep_text_and_unknown_keys(spark):
    line = ev("m", 10, page='{"page_id":"home","during_time":"2670","x":{"y":[1,2]},"n":null,"f":0.0}')
    r = cs.parse_app_log(raw(spark, [line])).collect()[0]
    assert r.page == {"page_id": "home", "during_time": "2670", "x": '{"y":[1,2]}', "n": None, "f": "0.0"}
    assert r.start is None and r.displays is None


def test_start_page_split_and_displays(spark):
    lines = [ev("m", 1, start='{"entry":"icon"}', displays='[{"item":"1","item_type":"sku_id"}]'),
             ev("m", 2, start='{}', page='{"page_id":"home"}',
                displays='[{"item":"7","item_type":"sku_id","order":1,"pos_id":"x"},{"item":"2","item_type":"activity_id"}]')]
    events = cs.valid_events(raw(spark, lines))
    assert cs.start_log(events).count() == 1
    pages = cs.page_events(events)
    assert rows(pages, "ts", "n_displays") == [(2, 2)]
    assert rows(cs.display_log(pages), "item", "item_type", "pos_order", "pos_id") == [
        ("2", "activity_id", None, None), ("7", "sku_id", 1, None)]
    split = cs.split_app_log(cs.with_repaired_is_new(events))
    assert dict(rows(split.groupBy("stream").count())) == {"start": 1, "page": 1, "display": 2}


def test_repair_is_new_at_local_midnight(spark):
    # 23:59:58, 23:59:59 and 00:00:00 local time of consecutive days
    midnight = 1772467200000  # 2026-03-03 00:00:00 UTC+8
    lines = [ev("m", midnight - 2000, page="{}"), ev("m", midnight - 1000, page="{}"),
             ev("m", midnight, page="{}"), ev("m", midnight + 5, page="{}", is_new="0")]
    got = rows(cs.repair_is_new(cs.valid_events(raw(spark, lines))), "ts", "is_new_sent", "is_new")
    assert got == [(midnight - 2000, "1", "1"), (midnight - 1000, "1", "1"), (midnight, "1", "0"),
                   (midnight + 5, "0", "0")]


def test_entry_pages_and_search_phrases(spark):
    lines = [ev("m", 1, page='{"page_id":"home"}'), ev("m", 2, page='{"page_id":"home","last_page_id":null}'),
             ev("m", 3, page='{"page_id":"home","last_page_id":""}'),
             ev("m", 4, page='{"page_id":"home","last_page_id":" "}'),
             ev("m", 5, page='{"page_id":"good_list","last_page_id":"home","item":" Red 手机 "}'),
             ev("m", 6, page='{"page_id":"good_list","item":null}')]
    pages = cs.page_events(cs.valid_events(raw(spark, lines)))
    assert rows(cs.entry_pages(pages), "ts") == [(1,), (2,), (3,), (6,)]
    assert rows(cs.search_phrases(pages), "ts", "phrase") == [(5, " Red 手机 ")]


def test_daily_unique_visits_days_revisited(spark):
    d1 = BASE_MS
    lines = [ev("m", d1, page="{}"), ev("m", d1 + 86_400_000, page="{}"), ev("m", d1 + 10, page="{}")]
    pages = cs.page_events(cs.with_repaired_is_new(cs.valid_events(raw(spark, lines))))
    visits = cs.daily_unique_visits(cs.entry_pages(pages))
    assert rows(visits, "ts") == [(d1,), (d1 + 86_400_000,)]
    assert rows(cs.first_seen_visits(cs.entry_pages(pages)), "ts") == [(d1,)]


def _brute_bounces(events, within):
    out = []
    by_mid = {}
    for e in events:
        by_mid.setdefault(e[0], []).append(e)
    for mid, evs in by_mid.items():
        evs.sort(key=lambda e: (e[1], e[2], e[3]))
        for i, e in enumerate(evs):
            if not e[4]:
                continue
            nxt = evs[i + 1] if i + 1 < len(evs) else None
            if nxt is None or nxt[1] - e[1] >= within:
                out.append((mid, e[1]))
    return sorted(out)


def test_bounce_boundaries(spark):
    lines = [ev("a", BASE_MS, page="{}"), ev("a", BASE_MS + 4999, page='{"last_page_id":"home"}'),
             ev("b", BASE_MS, page="{}"), ev("b", BASE_MS + 5000, page='{"last_page_id":"home"}'),
             ev("c", BASE_MS, page="{}"),
             ev("d", BASE_MS, page="{}"), ev("d", BASE_MS + 1000, page="{}")]
    pages = cs.page_events(cs.valid_events(raw(spark, lines)))
    assert rows(cs.bounces(pages, 5000), "mid", "ts") == [
        ("b", BASE_MS), ("c", BASE_MS), ("d", BASE_MS + 1000)]


def test_bounces_match_brute_force_across_buckets(spark):
    rnd = random.Random(7)
    events, lines = [], []
    for i in range(400):
        mid = rnd.choice(["hot", "hot", "hot", "x", "y", "z"])
        ts = BASE_MS + rnd.randint(0, 600_000)
        entry = rnd.random() < 0.5
        page = "{}" if entry else '{"last_page_id":"home"}'
        line = ev(mid, ts, page=page)
        lines.append(line)
    df = raw(spark, lines)
    for r in df.collect():
        import json
        o = json.loads(r.line)
        events.append((o["common"]["mid"], o["ts"], r.received_at, r.line, "last_page_id" not in o["page"]))
    pages = cs.page_events(cs.valid_events(df))
    for bucket in (1000, 7000, 60_000):
        got = rows(cs.bounces(pages, 5000, bucket_ms=bucket), "mid", "ts")
        assert got == _brute_bounces(events, 5000)


def test_page_measures_count_every_page(spark):
    lines = [ev("m", 1, page='{"during_time":100}'), ev("m", 2, page='{"last_page_id":"h","during_time":"5"}'),
             ev("m", 3, page='{"last_page_id":"h"}')]
    pages = cs.page_events(cs.valid_events(raw(spark, lines)))
    got = page_measures(pages).agg(F.sum("pv_ct"), F.sum("sv_ct"), F.sum("dur_sum")).collect()[0]
    assert tuple(got) == (3, 1, 105)


def test_first_day_comes_from_all_events_of_a_device(spark):
    day = 86_400_000
    events = spark.createDataFrame([("a", 0, "1"), ("a", day, "1"), ("b", day, "1")], "mid string, ts long, is_new string")
    later = cs.with_repaired_is_new(events.filter(F.col("ts") >= day), seen=events)
    assert sorted((r.mid, r.is_new_sent, r.is_new) for r in later.collect()) == [("a", "1", "0"), ("b", "1", "1")]


def test_visitor_statistics_keep_narrow_pages(spark, data_dir):
    pages = Warehouse(spark, f"{data_dir}/sf0.001", store_shared=False).repaired_pages
    assert not {"start", "page", "err", "displays"} & set(pages.columns)


def _visit_pages(spark):
    cols = "mid string, ts bigint, received_at timestamp, line string, is_new string, last_page_id string, page_id string"
    at = dt.datetime(2026, 3, 2)
    return spark.createDataFrame([(f"m{i % 7}", i * 2500, at, str(i), "1", None if i % 3 else "home", "home") for i in range(200)], cols)


def test_repair_of_new_flag_does_not_sort_whole_events(spark, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")    # as with more devices than can be broadcast
    try:
        cs.with_repaired_is_new(_visit_pages(spark)).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_bounces_are_the_same_however_pages_are_dealt(spark):
    pages = _visit_pages(spark)
    few, many = cs.bounces(pages), cs.bounces(pages, parts=13)
    assert rows(many, "mid", "ts", "line") == rows(few, "mid", "ts", "line") != []


def test_first_visits_are_the_same_however_pages_are_dealt(spark):
    entries = _visit_pages(spark).select("*", *[F.lit("x").alias(c) for c in ("vc", "ch", "ar", "uid")], F.lit(1).alias("during_time"))
    entries = entries.unionByName(entries.withColumn("ts", F.col("ts") + 86_400_000))
    few, many = cs.daily_unique_visits(entries), cs.daily_unique_visits(entries, parts=13)
    assert rows(many) == rows(few) and len(rows(few)) == 14


def test_first_visits_get_more_tasks_as_the_log_grows(spark, data_dir, monkeypatch):
    monkeypatch.setattr(layers, "PAGES_PER_TASK", 10)
    w = Warehouse(spark, f"{data_dir}/sf0.001")
    assert w.unique_visits.rdd.getNumPartitions() > w.repaired_pages.count() // 10


def test_new_flag_is_the_same_however_events_are_dealt(spark, data_dir):
    events = cs.valid_events(spark.read.parquet(f"{data_dir}/sf0.001/app_log.parquet"))
    few, many = cs.with_repaired_is_new(events), cs.with_repaired_is_new(events, parts=13)
    assert many.columns == few.columns
    cols = ["mid", "ts", "line", "event_date", "is_new_sent", "is_new"]
    assert rows(many, *cols) == rows(few, *cols) != []


def test_stored_pages_of_a_busy_device_lie_in_many_partitions(spark, data_dir, monkeypatch):
    monkeypatch.setattr(layers, "PAGES_PER_TASK", 10)
    busy = Warehouse(spark, f"{data_dir}/sf0.001").repaired_pages.filter(F.col("mid") == "mid_1")
    parts = [r["count"] for r in busy.groupBy(F.spark_partition_id()).count().collect()]
    assert len(parts) > 5 and max(parts) < sum(parts) / 2


def test_pages_get_larger_tasks_before_more_partitions_than_a_direct_shuffle_takes(spark, data_dir, monkeypatch):
    w = Warehouse(spark, f"{data_dir}/sf0.001")
    lines = spark.read.parquet(f"{data_dir}/sf0.001/app_log.parquet").count()
    for pages, most, expected in ((lines, lines, 2), (1, lines, 7), (1, 10, lines // 10 + 1)):
        for name, value in (("PAGES_PER_TASK", pages), ("MOST_PAGES_PER_TASK", most), ("DIRECT_PARTS", 7)):
            monkeypatch.setattr(layers, name, value)
        w.__dict__.pop("page_parts", None)
        assert w.page_parts == expected
