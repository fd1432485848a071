from pyspark.sql import functions as F

from shopstream.functions.timefmt import parse_local
from shopstream.plans import queries as Q, streaming_queries as SQ

SCHEMA = "id string, name string, amount decimal(18,2), time string"


def test_order_topic_equals_order_wide(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = SQ.read_order_topic(spark, root)
    want = Q.order_wide(spark, root).withColumn("order_id", F.col("order_id").cast("string")).withColumn("rowtime", parse_local(F.col("create_time")))
    want = want.select(got.columns)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
