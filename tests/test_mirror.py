import datetime as dt
import json
import random
from decimal import Decimal

from shopstream.operators import mirror
from tests.conftest import rows

SCHEMA = "seq long, received_at timestamp, line string"


def change(kind, ts, table="order_info", **data):
    return json.dumps({"table": table, "type": kind, "ts": ts, "data": data})


# Changes made up for the test.
LINES = [change("insert", 10, id=1, total_amount=5), change("update", 20, id=1, total_amount=6), change("update", 15, id=1, total_amount=7),
         change("insert", 10, id=2), change("delete", 30, id=2), change("update", 25, id=2),
         change("update", 20, id=1, total_amount=8), change("update", 20, id=1, total_amount=6),      # the last one is a repeat
         change("insert", "soon", id="3", x=None), change("insert", None, id=4), change("update", 1, id=4, n=1.25), change("insert", 1, id=None)]
WANT = [("1", {"id": "1", "total_amount": "8"}, 20), ("3", {"id": "3", "x": None}, None), ("4", {"id": "4", "n": "1.25"}, 1)]


def feed(spark, lines):
    return mirror.row_changes(spark.createDataFrame([(i, None, line) for i, line in lines], SCHEMA))


def test_late_and_repeated_changes_do_not_undo_newer_ones(spark):
    numbered = list(enumerate(LINES))
    assert rows(mirror.current_rows(mirror.merge_changes(None, feed(spark, numbered))), "id", "row", "commit_ts") == WANT
    state = None
    for part in (numbered[:3], numbered[3:5], numbered[5:7], numbered[7:], [(i + 100, line) for i, line in numbered]):
        state = mirror.merge_changes(state, feed(spark, part)).checkpoint()
    assert rows(mirror.current_rows(state), "id", "row", "commit_ts") == WANT
    assert state.filter("id = 2").count() == 1                       # the deletion is remembered


def test_net_revenue_counts_orders_and_refunds_once(spark):
    time = "2026-03-05 10:00:00"
    orders = [change("insert", 1, id=i, order_status=s, total_amount=a, create_time=t) for i, s, a, t in [
        (1, "1001", 10.10, time), (2, "1002", 20.00, time), (3, "1003", 5, time), (4, None, 7, time), (5, "1002", 9, "later"), (6, "1002", None, time)]]
    orders.append(change("update", 2, id=1, order_status="1002", total_amount=10.10, create_time=time))
    refunds = [change("insert", 3, "order_refund_info", id=i, order_id=o, refund_amount=a) for i, o, a in [(1, "2", 1.25), (2, 2, 1), (3, 3, 5), (4, 99, 5)]]
    lines = list(enumerate(orders + refunds + refunds))
    random.Random(0).shuffle(lines)
    got = rows(mirror.net_revenue(mirror.current_rows(mirror.merge_changes(None, feed(spark, lines)))))
    assert got == [(dt.date(2026, 3, 5), 5, *map(Decimal, ("42.10", "0.00", "5.00", "2.25", "34.85")))]
