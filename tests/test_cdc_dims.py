import datetime as dt
import random

from pyspark.sql import functions as F

from shopstream.operators import cdc, dimensions as dm
from tests.conftest import rows

RULE_SCHEMA = ("source_table string, operate_type string, sink_type string, sink_table string, "
               "sink_columns string, sink_pk string, sink_extend string")
ENV_SCHEMA = (f"seq bigint, ts_ms bigint, topic string, op string, before struct<{RULE_SCHEMA.replace(' string', ':string')}>, "
              f"after struct<{RULE_SCHEMA.replace(' string', ':string')}>")
T0 = dt.datetime(2026, 3, 2)


def feed(spark, lines):
    return spark.createDataFrame([(i + 1, T0 + dt.timedelta(seconds=i), ln) for i, ln in enumerate(lines)],
                                 "seq bigint, received_at timestamp, line string")


def test_clean_keeps_exact_text_and_drops_empty_payloads(spark):
    lines = ['{"table":"t","type":"insert","data":{}}', '{"table":"t","type":"insert","data":{"a":null}}',
             '{"table":"t","type":"bootstrap-insert","data":{"a":1,"b":0.0,"c":1234567890123456.78,"d":"12","e":null}}',
             '{"table":5,"type":"insert","data":{"a":1}}', '{"table":"t","type":null,"data":{"a":1}}',
             '{bad', None, '{"table":"T","type":"bootstrap-start","data":{}}']
    f = feed(spark, lines)
    kept = cdc.clean_db_changes(f).collect()
    assert len(kept) == 1
    assert kept[0].operation == "insert"
    assert kept[0].data == {"a": "1", "b": "0.0", "c": "1234567890123456.78", "d": "12", "e": None}
    reasons = dict(rows(cdc.change_rejects(f).groupBy("reason").count()))
    assert reasons == {"empty_data": 3, "no_table": 1, "no_type": 1, "bad_json": 1, "null": 1}


def _rules(spark):
    tp = spark.createDataFrame([("t", "insert", "kafka", "dwd_t", "id, a", None, None),
                                ("d", "insert", "hbase", "dim_d", "id,a,b", None, None),
                                ("d", "insert", "hbase", "dim_d", "id,a,b", None, None)], RULE_SCHEMA)
    env = spark.createDataFrame([
        (5, 0, "s.db.table_process", "d", ("t", "insert", "kafka", "dwd_t", "id, a", None, None), None),
        (5, 0, "s.db.table_process", "d", ("t", "insert", "kafka", "dwd_t", "id, a", None, None), None),
        (8, 0, "s.db.table_process", "c", None, ("t", "insert", "clickhouse", "x", "id", None, None)),
    ], ENV_SCHEMA)
    return tp, env


def test_rules_in_force_by_seq(spark):
    tp, env = _rules(spark)
    hist = cdc.rule_history(tp, env)
    lines = ['{"table":"t","type":"insert","data":{"id":1,"a":2,"z":3}}'] * 10
    f = feed(spark, lines)  # seqs 1..10
    routed = cdc.route_db_changes(cdc.clean_db_changes(f), hist)
    assert rows(routed, "seq") == [(1,), (2,), (3,), (4,)]
    assert routed.collect()[0].data == {"id": "1", "a": "2"}
    audit = dict(((r.outcome), r.records) for r in cdc.routing_audit(cdc.parse_changes(f), hist).collect())
    assert audit == {"fact": 4, "no_rule": 4, "unhandled_sink": 2}
    cur = rows(cdc.current_rules(tp, env), "source_table", "sink_type")
    assert cur == [("d", "hbase"), ("t", "clickhouse")]
    assert rows(cdc.current_rules(tp, env, as_of_seq=6), "source_table", "sink_type") == [("d", "hbase")]


def test_upsert_last_write_wins_and_replay(spark):
    tp, env = _rules(spark)
    hist = cdc.rule_history(tp, env)
    lines = ['{"table":"d","type":"insert","data":{"id":1,"a":"x","b":"y"}}',
             '{"table":"d","type":"insert","data":{"id":1,"a":"it\'s"}}',
             '{"table":"d","type":"insert","data":{"id":1,"b":null}}',
             '{"table":"d","type":"insert","data":{"id":null,"a":"q"}}']
    routed = cdc.route_db_changes(cdc.clean_db_changes(feed(spark, lines)), hist)
    state = dm.maintain_dim_tables(routed)
    assert rows(state, "id", "column_name", "value") == [("1", "a", "it's"), ("1", "b", None), ("1", "id", "1")]
    replay = dm.upsert_dim(state, dm.dimension_changes(routed))
    assert rows(replay, "id", "column_name", "value", "seq") == rows(state, "id", "column_name", "value", "seq")
    hits = dm.lookup_dim(state, "dim_d", a="it's").collect()
    assert [(h.id, h.row["a"]) for h in hits] == [("1", "it's")]
    assert dm.lookup_dim(state, "dim_d", a="it's", b="y").count() == 0


def test_dim_schema_from_first_insert_rule(spark):
    tp, env = _rules(spark)
    s = dm.dim_table_schemas(tp, env).collect()
    assert [(r.dim_table, r.pk, r.columns) for r in s] == [("dim_d", "id", ["id", "a", "b"])]


def test_as_of_values_matches_brute_force(spark):
    rnd = random.Random(3)
    versions, probes = [], []
    seqs = rnd.sample(range(1, 5000), 600)
    for i, s in enumerate(seqs):
        key = rnd.choice(["k1", "k1", "k1", "k2", "k3"])
        if i % 3:
            versions.append((key, s, rnd.choice(["a", "b", None]), s // 250))
        else:
            probes.append((key, s, i, s // 250))
    v = spark.createDataFrame(versions, "k string, seq long, value string, _bucket long")
    p = spark.createDataFrame(probes, "k string, seq long, _probe long, _bucket long")
    got = {r._probe: (r.value, r._found) for r in dm.as_of_values(p, v, ["k"]).collect()}
    for key, s, pid, _ in probes:
        earlier = [x for x in versions if x[0] == key and x[1] < s]
        want = (max(earlier, key=lambda x: x[1])[2], True) if earlier else (None, False)
        assert got[pid] == want
