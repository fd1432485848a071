"""A stage that repeats a batch, since its commit was lost, must not double what the next stage reads."""

from shopstream.operators.dimensions import DIM_LONG_COLUMNS
from shopstream.streaming import jobs

# Made up for the test.
LINE = '{"common":{"mid":"m%d","is_new":"1"},"page":{"page_id":"home"},"ts":1700000000000}'


def test_dimension_state_survives_a_retried_batch(spark, tmp_path):
    dims = str(tmp_path / "dims")
    schema = "dim_table string, id string, column_name string, value string, seq long"
    for batch, value in ((0, "a"), (1, "b"), (1, "b")):
        changes = spark.createDataFrame([("dim_sku_info", "1", "sku_name", value, batch)], schema)
        jobs.upsert_dim_state(spark, dims, changes.select(*DIM_LONG_COLUMNS), batch)
    assert [r.value for r in jobs.read_dims(spark, dims).collect()] == ["b"]
