import datetime as dt

from pyspark.sql import functions as F

from shopstream.operators import reports
from shopstream.plans import queries as Q
from shopstream.plans.layers import Warehouse
from shopstream.sources.statistics import read_days, store_days
from tests.conftest import rows


def table(spark, *values):
    return spark.createDataFrame([(f"2026-03-0{d} 10:00:00", n) for d, n in values], "stt string, n int")


def test_replacing_a_day_leaves_the_others(spark, tmp_path):
    path = str(tmp_path)
    day = lambda n: dt.date(2026, 3, n)
    store_days(table(spark, (1, 1), (2, 2), (2, 3)), path)
    store_days(table(spark, (1, 10), (2, 20)), path, "2026-03-02")
    assert rows(read_days(spark, path), "dt", "n") == [(day(1), 1), (day(2), 20)]
    store_days(table(spark, (3, 5)), path, "2026-03-02")             # a day can become empty
    assert rows(read_days(spark, path), "dt", "n") == [(day(1), 1)]
    assert read_days(spark, path, "2026-03-02").count() == read_days(spark, path, "2026-03-09").count() == 0
    (tmp_path / "run=00000009" / "dt=2026-03-01").mkdir(parents=True)      # a run that did not finish
    assert rows(read_days(spark, path, "2026-03-01"), "n") == [(1,)]


def test_restated_day_equals_batch_and_others_stay(spark, data_dir, tmp_path):
    root, path, day = f"{data_dir}/sf0.001", str(tmp_path), "2026-03-05"
    totals = rows(Q.restate_statistics_day(spark, root, path=path))
    whole, early = Warehouse(spark, root), Warehouse(spark, root, received_before="2026-03-06 00:00:00")
    today = F.col("stt").startswith(day)
    for name, stats in whole.statistics().items():
        stored = read_days(spark, f"{path}/{name}").drop("dt").select(stats.columns)
        assert rows(stored.filter(today)) == rows(stats.filter(today))
        assert rows(stored.filter(~today)) == rows(early.statistics()[name].filter(~today))
    stored = read_days(spark, f"{path}/product_stats", day)
    assert rows(reports.top_trademark(stored, 20260305, 20)) == rows(Q.top_trademark(spark, root, 20260305))
    for name, stats in whole.statistics(day).items():
        store_days(stats, f"{path}/{name}", day)
    assert rows(Q.stored_totals(spark, path)) == totals and len(totals) >= 4
