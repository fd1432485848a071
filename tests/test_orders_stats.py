import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopstream.functions.timefmt import local_text, parse_local_ms, window_start_ms
from shopstream.operators import keywords as kw, orders as od, reports as rp, stats as st
from tests.conftest import rows

T0 = dt.datetime(2026, 3, 2)


def routed_rows(spark, facts):
    """facts: list of (sink_table, data dict) -> routed-fact shaped DataFrame."""
    data = [(i + 1, T0 + dt.timedelta(seconds=i), "kafka", t, t, "insert", {k: (None if v is None else str(v))
                                                                                for k, v in d.items()}, None)
            for i, (t, d) in enumerate(facts)]
    return spark.createDataFrame(
        data, "seq bigint, received_at timestamp, sink_type string, sink_table string, source_table string, "
              "operation string, data map<string,string>, sink_pk string")


def test_order_detail_interval_bounds(spark):
    facts = [("dwd_order_info", {"id": 1, "create_time": "2026-03-02 10:00:10", "total_amount": "1234567890123456.78"})]
    for i, off in enumerate([-6, -5, 0, 5, 6]):
        facts.append(("dwd_order_detail", {"id": 10 + i, "order_id": "1", "sku_id": 3,
                                           "create_time": f"2026-03-02 10:00:{10 + off:02d}",
                                           "split_total_amount": "1.50"}))
    r = routed_rows(spark, facts)
    pairs = od.order_detail_pairs(od.order_facts(r), od.detail_facts(r))
    assert rows(pairs, "detail_id") == [(11,), (12,), (13,)]
    assert pairs.select("total_amount").first()[0] == Decimal("1234567890123456.78")
    lost = od.unjoined_order_lines(od.order_facts(r), od.detail_facts(r))
    assert rows(lost, "detail_id", "reason", "gap_s") == [(10, "out_of_range", -6), (14, "out_of_range", 6)]


def test_payment_window_bounds(spark):
    facts = [("dwd_order_info", {"id": 1, "user_id": 5, "create_time": "2026-03-02 10:00:00", "total_amount": 9}),
             ("dwd_order_detail", {"id": 2, "order_id": 1, "sku_id": 3, "create_time": "2026-03-02 10:00:00",
                                   "split_total_amount": 9})]
    for i, cb in enumerate(["2026-03-02 09:59:59", "2026-03-02 10:00:00", "2026-03-02 10:30:00",
                            "2026-03-02 10:30:01", None]):
        facts.append(("dwd_payment_info", {"id": 100 + i, "order_id": 1, "user_id": 77, "total_amount": 8,
                                           "create_time": "2026-03-02 10:00:00", "callback_time": cb}))
    r = routed_rows(spark, facts)
    pairs = od.order_detail_pairs(od.order_facts(r), od.detail_facts(r))
    dims = spark.createDataFrame([], "dim_table string, id string, column_name string, value string, seq bigint")
    ow = od.order_wide_rows(pairs, dims)
    pw = od.payment_wide(od.payment_facts(r), ow)
    assert rows(pw, "payment_id", "user_id", "total_amount") == [(101, 77, Decimal("8.00")), (102, 77, Decimal("8.00"))]
    lost = od.unjoined_payments(od.payment_facts(r), ow)
    assert rows(lost, "payment_id", "reason") == [(100, "out_of_range"), (103, "out_of_range"), (104, "no_time")]
    # a missing dimension row keeps the line with null attributes
    assert rows(ow, "detail_id", "sku_name", "user_age") == [(2, None, None)]


def test_user_age_whole_365_day_years(spark):
    df = spark.createDataFrame([("2000-01-01",)], "b string")
    assert df.select(od.user_age(F.col("b"), "2020-12-27 00:00:00")).first()[0] == 21


def test_windows_and_local_text(spark):
    ms = parse_local_ms(F.lit("2026-03-02 10:00:09"))
    df = spark.range(1).select((ms + 999).alias("a"), (ms + 1000).alias("b"))
    r = df.select(local_text(window_start_ms(F.col("a"), 10_000)), local_text(window_start_ms(F.col("b"), 10_000)),
                  local_text(window_start_ms(F.col("a"), 86_400_000))).first()
    assert tuple(r) == ("2026-03-02 10:00:00", "2026-03-02 10:00:10", "2026-03-02 00:00:00")


def test_product_distinct_orders(spark):
    ow = spark.createDataFrame([(7, 1, 2, Decimal("3.00"), 1000), (7, 1, 1, Decimal("1.00"), 2000),
                                (8, 2, 1, Decimal("5.00"), 3000)],
                               "sku_id bigint, order_id bigint, sku_num bigint, split_total_amount decimal(18,2), create_ms bigint")
    core = st.product_stats_core(st.order_measures(ow))
    assert rows(core, "sku_id", "order_ct", "order_sku_num", "order_amount") == [
        (7, 1, 3, Decimal("4.00")), (8, 1, 1, Decimal("5.00"))]


def test_unpivot_and_keyword_ranking(spark):
    ps = spark.createDataFrame([("2026-03-05 10:00:00", 1, 2, 0, 1)],
                               "stt string, sku_id bigint, click_ct bigint, cart_ct bigint, order_ct bigint")
    assert rows(kw.unpivot_actions(ps), "ct", "source") == [(1, "ORDER"), (2, "CLICK")]
    ks = spark.createDataFrame([("a", 1, "SEARCH", "2026-03-05 10:00:00"), ("b", 5, "CLICK", "2026-03-05 10:00:00")],
                               "keyword string, ct bigint, source string, stt string")
    assert [tuple(r) for r in rp.top_keywords(ks, 20260305, 1).collect()] == [("b", 5, 5)]
    assert [tuple(r) for r in rp.top_keywords(ks, 20260305, 1, rank_by="score").collect()] == [("a", 1, 10)]


def test_keyword_words(spark):
    df = spark.createDataFrame([("m", 1, "  Red手机 ABC-12,  日本語x "), ("m", 2, "!!")], "mid string, ts bigint, phrase string")
    got = rows(kw.explode_keywords(df), "ts", "pos", "keyword")
    assert got == [(1, 1, "red"), (1, 2, "手机"), (1, 3, "abc"), (1, 4, "12"), (1, 5, "日本語"), (1, 6, "x")]


def test_session_ratios(spark):
    df = spark.createDataFrame([(1, 3, 2, 1, 2899), (1, 0, 0, 0, 0)],
                               "uv_ct bigint, pv_ct bigint, sv_ct bigint, uj_ct bigint, dur_sum bigint")
    got = [tuple(r) for r in rp.session_ratios(df).select("bounce_rate", "seconds_per_session",
                                                           "pages_per_session").collect()]
    assert got == [(Decimal("50.00"), Decimal("1.5"), Decimal("1.50")),
                   (Decimal("0.00"), Decimal("0.0"), Decimal("0.00"))]


def test_empty_day_reports(spark):
    vs = spark.createDataFrame([], "stt string, is_new string, uv_ct bigint, pv_ct bigint, sv_ct bigint, "
                                   "uj_ct bigint, dur_sum bigint")
    ht = rp.hourly_traffic(spark, vs, 20260305).collect()
    assert len(ht) == 24 and ht[0].hour == "00" and all(r.uv_ct == 0 for r in ht)
    ps = spark.createDataFrame([], "stt string, order_amount decimal(28,2)")
    assert rp.daily_gmv(ps, 20260305).first()[0] == Decimal("0.00")
    nvr = rp.new_vs_returning(spark, vs, 20260305).collect()
    assert sorted(r.measure for r in nvr) == ["BOUNCE_RATE", "PAGES_PER_SESSION", "PV", "SECONDS_PER_SESSION", "UV"]
