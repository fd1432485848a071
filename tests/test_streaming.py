import datetime as dt
import os
from shopstream.sources.archive import archive_raw_log, archive_raw_log_stream, read_archive
from shopstream.streaming import jobs
from tests.conftest import rows

T0 = dt.datetime(2026, 3, 2, 15, 59, 59)  # 23:59:59 local: the next line lands on the next local day


def _lines():
    ev = '{"common":{"mid":"m1","is_new":"1"},"page":{"page_id":"home"},"displays":[{"item":"1","item_type":"sku_id"}],"ts":1772467200000}'
    st = '{"common":{"mid":"m1","is_new":"1"},"start":{"entry":"icon"},"ts":1772467199000}'
    return [(T0, ev), (T0 + dt.timedelta(seconds=1), st), (T0 + dt.timedelta(seconds=2), None),
            (T0 + dt.timedelta(seconds=3), ""), (T0 + dt.timedelta(seconds=4), "{bad")]


def test_archive_round_trip_keeps_nulls_and_days(spark, tmp_path):
    raw = spark.createDataFrame(_lines(), "received_at timestamp, line string")
    path = str(tmp_path / "archive")
    archive_raw_log(raw, path)
    back = read_archive(spark, path)
    assert rows(back, "line") == rows(raw, "line")
    assert rows(back.groupBy("dt").count()) == [(dt.date(2026, 3, 2), 1), (dt.date(2026, 3, 3), 4)]
    assert read_archive(spark, path, "2026-03-03", "2026-03-03").count() == 4


def test_archive_stream_is_exactly_once_across_restart(spark, tmp_path):
    landing = tmp_path / "landing"
    raw = spark.createDataFrame(_lines(), "received_at timestamp, line string")
    raw.coalesce(1).write.parquet(str(landing / "a"))
    stream = spark.readStream.schema("received_at timestamp, line string").parquet(str(landing / "*"))
    out, ck = str(tmp_path / "archive"), str(tmp_path / "ck")
    archive_raw_log_stream(stream, out, ck).awaitTermination()
    archive_raw_log_stream(stream, out, ck).awaitTermination()   # restart with nothing new: no duplicates
    raw.coalesce(1).write.parquet(str(landing / "b"))
    archive_raw_log_stream(stream, out, ck).awaitTermination()
    assert spark.read.schema("line string").json(out).count() == 2 * len(_lines())


def test_bucketed_dimension_state(spark, tmp_path):
    from shopstream.operators.dimensions import upsert_dim
    schema = "dim_table string, id string, column_name string, value string, seq bigint"
    b0 = spark.createDataFrame([("d", str(i), "a", f"v{i}", i) for i in range(40)], schema)
    b1 = spark.createDataFrame([("d", "3", "a", "new", 100), ("d", "3", "b", None, 101), ("e", "1", "x", "y", 102)],
                               schema)
    path = str(tmp_path / "dims")
    jobs.upsert_dim_state(spark, path, b0, 0, buckets=8, full_every=10)
    jobs.upsert_dim_state(spark, path, b1, 1, buckets=8, full_every=10)
    jobs.upsert_dim_state(spark, path, b1, 1, buckets=8, full_every=10)   # a retried batch changes nothing
    want = upsert_dim(None, b0.unionByName(b1))
    assert rows(jobs.read_dims(spark, path)) == rows(want.select("dim_table", "id", "column_name", "value", "seq"))
    # the second batch rewrote only the parts it touched
    assert len(os.listdir(tmp_path / "dims" / "version=000000000001" / "dim_table=d")) == 1


def test_dimension_state_has_one_file_for_each_part(spark, tmp_path):
    changes = spark.range(0, 400, 1, 8).selectExpr("'d' dim_table", "cast(id as string) id", "'a' column_name", "'v' value", "id seq")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")    # several tasks, as on large input
    try:
        jobs.upsert_dim_state(spark, str(tmp_path / "dims"), changes, 0, buckets=8)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = list((tmp_path / "dims" / "version=000000000000" / "dim_table=d").glob("bucket=*"))
    assert len(parts) == 8
    assert all(len(list(p.glob("*.parquet"))) == 1 for p in parts)
