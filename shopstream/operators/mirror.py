"""A current copy of every source table, kept from its row changes.

The state of a source row is its change with the latest commit time, however late or often
changes arrive. What is stored are all changes of a row's latest commit second, deletions
included: so an old change never undoes a newer one, a deleted row does not come back, and a
change that is delivered again is known by its text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shopstream.functions.jsontext import money
from shopstream.functions.timefmt import local_date, parse_local_ms
from shopstream.operators.cdc import parse_changes

EARLIEST = -(2 ** 63)
_ROW = ["table_name", "id"]


def row_changes(feed: DataFrame) -> DataFrame:
    """Valid changes of rows with an id: (table_name, id, commit_ts, line_hash, seq, operation, data)."""
    same = F.struct(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"))
    return (parse_changes(feed).filter(F.col("reason").isNull() & F.col("data")["id"].isNotNull())
            .select("table_name", F.col("data")["id"].alias("id"), F.coalesce("commit_ts", F.lit(EARLIEST)).alias("commit_ts"),
                    same.alias("line_hash"), "seq", "operation", "data"))


def merge_changes(state: DataFrame | None, changes: DataFrame) -> DataFrame:
    """The state after ``changes``: each row's changes of its latest commit second, repeats once at their first seq.

    The latest second is found by an aggregate that is combined before the shuffle, so a row
    with very many changes costs one task no more than its share.
    """
    rows = changes if state is None else state.unionByName(changes)
    latest = rows.groupBy(*_ROW).agg(F.max("commit_ts").alias("commit_ts"))
    return (rows.join(latest, [*_ROW, "commit_ts"]).groupBy(*_ROW, "commit_ts", "line_hash")
            .agg(F.min("seq").alias("seq"), F.any_value("operation").alias("operation"), F.any_value("data").alias("data")))


def current_rows(state: DataFrame) -> DataFrame:
    """(table_name, id, row, commit_ts) of the rows that exist now."""
    last = state.groupBy(*_ROW).agg(F.max_by(F.struct("operation", "data", "commit_ts"), "seq").alias("last"))
    return last.filter("last.operation <> 'delete'").select(
        *_ROW, F.col("last.data").alias("row"), F.nullif("last.commit_ts", F.lit(EARLIEST)).alias("commit_ts"))


def net_revenue(mirror: DataFrame) -> DataFrame:
    """Daily order amounts in their latest state, less those unpaid, cancelled and refunded."""
    def amount(name: str):
        return F.coalesce(money(F.col("row")[name]), F.lit(0))

    orders = (mirror.filter("table_name = 'order_info'")
              .select("id", F.col("row")["order_status"].alias("status"), amount("total_amount").alias("amount"),
                      local_date(parse_local_ms(F.col("row")["create_time"])).alias("day")).filter("day is not null"))
    refunds = (mirror.filter("table_name = 'order_refund_info'")
               .groupBy(F.col("row")["order_id"].alias("id")).agg(F.sum(amount("refund_amount")).alias("refunded")))
    status = F.coalesce("status", F.lit(""))
    parts = {"gross_amount": F.col("amount"), "unpaid_amount": F.when(status == "1001", F.col("amount")),
             "cancelled_amount": F.when(status == "1003", F.col("amount")),
             "refund_amount": F.when(~status.isin("1001", "1003"), F.col("refunded"))}
    totals = [F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(name) for name, c in parts.items()]
    net = F.col("gross_amount") - F.col("unpaid_amount") - F.col("cancelled_amount") - F.col("refund_amount")
    return (orders.join(refunds, "id", "left").groupBy("day").agg(F.count("*").alias("orders"), *totals)
            .withColumn("net_amount", net.cast("decimal(28,2)")))
