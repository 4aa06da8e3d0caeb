"""Erasing inactive shoppers from published tables that keep several load dates."""

import os

from basketry import jobs, session
from basketry.plans import erasure
from basketry.sinks.publish import publish
from basketry.sources.catalog import table_labels
from helpers import duck_rows, rows


def test_people_go_from_every_load_date_and_sales_stay(spark, scratch):
    # Made-up shoppers: 7 bought lately under another spelling, 8 long ago, 9 at an unknown time, 10 never.
    log = [("a", 1, "order_id#####ordered_at#####till"), ("a", 2, "1#####05/01/2026 10:00#####1"), ("a", 3, "2#####05/04/2026 10:00#####1")]
    lines = spark.createDataFrame(log, "source_file string, line_no bigint, value string")
    days = {
        "2026-07-01": ([("1", "7", "p", "2"), ("1", "8", "p", "x"), ("1", " 8", "p", "1.5"), ("1", None, "p", None)], [("7", "A"), ("8", "B"), ("x8", "B;")]),
        "2026-07-02": ([("2", "007", "p", "2"), ("404", "9", "q", "3"), (None, "x 9", "q", "3")], [("8 ", "B"), ("9", "C"), ("10", "D"), (None, "E"), ("00", "F")]),
    }
    db = session.run_database(spark, scratch, "erasure_test")
    names = [f"{db}.purchase_lines", f"{db}.shoppers"]
    for day, feeds in days.items():
        for name, feed, columns in zip(names, feeds, ("order_id string, customer_id string, product_id string, qty string", "customer_id string, name string")):
            publish(spark, spark.createDataFrame(feed, columns), name, os.path.join(scratch, name), day, mode="dynamic")
    labels = table_labels(spark, names).collect()
    want = [
        ("1", "7", "2026-07-01"), ("1", None, "2026-07-01"), ("1", None, "2026-07-01"), ("1", None, "2026-07-01"),
        ("2", "007", "2026-07-02"), ("404", "9", "2026-07-02"), (None, "x 9", "2026-07-02"),
    ]
    for _ in range(2):
        old = erasure.erase_inactive(spark, *names, lines, "2026-04-01", scratch)
        got = [(r.order_id, r.customer_id, str(r.load_date)) for r in spark.table(names[0]).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)
        assert sorted((r.customer_id, str(r.load_date)) for r in spark.table(names[1]).collect()) == [("7", "2026-07-01"), ("9", "2026-07-02")]
        assert sorted(table_labels(spark, names).collect()) == sorted(labels)
        assert old.purchases not in spark.table(names[0]).inputFiles()[0]


def test_people_are_told_apart_once_for_each_id_text(spark):
    lines = spark.createDataFrame([("1", "07", "p", "1"), ("2", "07", "p", "2"), ("2", None, "q", "3")], "order_id string, customer_id string, product_id string, qty string")
    kept = erasure.without_ids(lines, spark.createDataFrame([("number 7",)], "person string"))
    plan = kept._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert [step.strip(" :+-").split()[0] for step in plan if "regexp_extract" in step] == ["Aggregate"]
    assert sorted((r.qty, r.order_id, r.customer_id) for r in kept.collect()) == [("1", "1", "07"), ("2", "2", "07"), ("3", "2", None)]


def test_landed_sales_match_the_statement(spark, small_dir, duck):
    assert rows(jobs.erase_inactive_shoppers(spark, small_dir)) == duck_rows(duck, erasure.SALES_WITHOUT_INACTIVE_SQL)
