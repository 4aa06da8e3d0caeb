import pytest
from pyspark.sql import functions as F

from basketry.plans import ingest, orderlog

# Made-up till log lines, including resent, late, short and malformed lines.
LINES = [
    ("a.txt", 1, "order_id#####ordered_at#####till"),
    ("a.txt", 2, "1#####15/03/2026 14:27#####3#####extra note"),
    ("a.txt", 3, "2#####15/03/2026 14:27#####"),
    ("a.txt", 4, "3#####15/03/2026 14:27"),
    ("a.txt", 5, ""),
    ("a.txt", 6, " 4 #####31/02/2026 10:00#####1"),
    ("b.txt", 1, "order_id#####ordered_at#####till"),
    ("b.txt", 2, "1#####16/03/2026 9:05#####7"),
    ("b.txt", 3, "5#####5/3/2026 9:07:33#####2"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "source_file string, line_no bigint, value string")


def test_split_fails_or_drops_short_lines(spark, lines):
    data = orderlog.data_lines(lines).select("value")
    dropped = ingest.split_till_lines(data, on_short="drop")
    got = {r["order_id"]: (r["ordered_at"], r["till"]) for r in dropped.collect()}
    assert got["1"] == ("16/03/2026 9:05", "7") or got["1"] == ("15/03/2026 14:27", "3")
    assert got["2"] == ("15/03/2026 14:27", None)
    assert "3" not in got
    with pytest.raises(Exception):
        ingest.split_till_lines(data, on_short="fail").collect()


def test_latest_line_wins_per_order(lines):
    table = {r["order_id"]: r for r in orderlog.order_table(lines).collect()}
    assert table["1"]["till"] == "7" and table["1"]["last_file"] == "b.txt"
    assert table["4"]["order_day"] is None and table["4"]["till"] == "1"
    assert table["5"]["order_time"] == "09:07:00"


def test_merging_file_by_file_equals_one_pass(lines):
    first = orderlog.merge_orders(None, lines.where(F.col("source_file") == "a.txt"))
    merged = orderlog.merge_orders(first, lines.where(F.col("source_file") == "b.txt"))
    one_pass = orderlog.order_table(lines)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, one_pass.collect()))


def test_quarantine_reasons(lines):
    got = {(r["source_file"], r["line_no"]): r["reason"] for r in orderlog.quarantine_lines(lines).collect()}
    assert got == {("a.txt", 4): "short", ("a.txt", 5): "short", ("a.txt", 6): "bad_time"}


def test_orders_from_raw_lines(spark, lines):
    orders, quarantined = ingest.orders_from_lines(orderlog.data_lines(lines).select("value"))
    assert orders.columns == ["order_id", "order_day", "order_time", "till", "manager_id"]
    assert orders.count() == 5 and quarantined.count() == 2
    assert orders.where("manager_id = 1").count() == 5


def test_reconciling_groups_all_ids_once(spark, lines):
    # Made-up purchases: ids on both sides, repeated ones and NULL.
    bought = spark.createDataFrame([("1",), ("1",), ("2",), ("04",), ("04",), (None,)], "order_id string")
    sides = orderlog.reconcile_orders(bought, lines)
    assert sorted(map(tuple, sides.collect())) == [("04", "purchases_only"), ("4", "log_only"), ("5", "log_only")]
    assert "Join" not in sides._jdf.queryExecution().executedPlan().toString()
