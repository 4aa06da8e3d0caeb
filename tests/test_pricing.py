"""Price periods and priced purchase lines on small made-up feeds."""
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketry.plans import pricing


def test_periods_join_equal_prices_and_take_the_lowest_of_a_day(spark):
    data = [
        ("12", "2026-01-01", "5.00"), ("012", "2026-02-01", "5"), (" 12 ", "2026-03-01", "7.5"),
        ("12", "2026-03-01", "6.50"), ("12", "2026-03-01", "6.50"), ("3", "2026-01-05", "0.00"),
    ]
    got = pricing.price_periods(spark.createDataFrame(data, "product_id string, valid_from string, unit_price string"))
    assert sorted(map(tuple, got.collect())) == [
        (3, date(2026, 1, 5), None, Decimal("0.00")),
        (12, date(2026, 1, 1), date(2026, 3, 1), Decimal("5.00")),
        (12, date(2026, 3, 1), None, Decimal("6.50")),
    ]


def test_invalid_prices_are_set_aside_unchanged_with_a_reason(spark):
    data = [
        (None, "2026-01-01", "1"), ("x", "bad", "bad"), ("1", "2026-02-30", "1"), ("1", "0000-01-01", "1"),
        ("1", "2026-1-1", "1"), ("1", "2026-01-01", "12,50"), ("1", "2026-01-01", "-3.00"),
        ("1", "2026-01-01", "1.999"), ("1", "2026-01-01", "123456789"), ("1", "2026-01-01", "1\n"), ("1", "2026-01-01", None),
    ]
    prices = spark.createDataFrame(data, "product_id string, valid_from string, unit_price string")
    reasons = ["bad_product"] * 2 + ["bad_day"] * 3 + ["bad_price"] * 6
    assert {tuple(r) for r in pricing.invalid_prices(prices).collect()} == {(*d, r) for d, r in zip(data, reasons)}
    assert pricing.price_periods(prices).count() == 0


def priced(spark, purchases):
    products = [("5", "2"), ("05", "1"), ("5", "n/a"), ("6", None)]
    log = [
        ("a.log", 1, "order_id#####ordered_at#####till"), ("a.log", 2, "1#####31/01/2026 23:59#####4"),
        ("a.log", 3, "2#####01/02/2026 09:00#####4"), ("b.log", 2, "01#####01/02/2026 00:00#####4"),
        ("b.log", 3, "2#####31/02/2026 09:00#####4"),
    ]
    prices = [("5", "2026-01-01", "2.00"), ("5", "2026-02-01", "3.00"), ("5", "2026-02-01", "3.00"), ("6", "2026-03-01", "1")]
    return pricing.price_lines(
        spark.createDataFrame(purchases, "order_id string, customer_id string, product_id string, qty string, line string"),
        spark.createDataFrame(products, "product_id string, category_id string"),
        spark.createDataFrame(log, "source_file string, line_no bigint, value string"),
        spark.createDataFrame(prices, "product_id string, valid_from string, unit_price string"),
    )


def test_lines_are_priced_on_the_last_logged_day_or_set_aside(spark):
    good = [("1", "9", "005", "2", "x"), ("1", "9", "005", "2", "x"), ("001", None, "5", "-1.9", None)]
    bad = [
        ("WEB-1", "9", "5", "1", "x"), ("1", "9", None, "1", "x"), ("2", "9", "5", "1", "x"),
        ("3", "9", "5", "1", "x"), ("1", "9", "5", "two", "x"), ("1", "9", "6", "1", "x"),
    ]
    lines = priced(spark, good + bad)
    at, price = datetime(2026, 2, 1), Decimal("3.00")
    assert sorted(map(tuple, pricing.sales_lines(lines).collect()), key=str) == sorted([
        (1, 9, 5, at, 1, 2, price, Decimal("6.00")), (1, 9, 5, at, 1, 2, price, Decimal("6.00")),
        (1, None, 5, at, 1, -1, price, Decimal("-3.00")),
    ], key=str)
    lines = pricing.text_where_needed(lines)
    assert lines.where("line IS NOT NULL").count() == len(bad)
    reasons = ["no_order", "no_product", "no_time", "no_time", "no_units", "no_price"]
    assert {tuple(r) for r in pricing.unusable_lines(lines).collect()} == {(*b, r) for b, r in zip(bad, reasons)}
    assert sorted(map(tuple, pricing.order_values(lines).collect()), key=str) == sorted([
        (1, 1, Decimal("9.00"), 1), (1, None, None, 2), (2, 1, None, 1), (3, 1, None, 1),
    ], key=str)


def test_lines_come_back_as_given_whether_their_values_spell_them_or_not(spark):
    # Made-up lines without an order in the log, so that all are set aside.
    given = [("7", "8", "5", "1"), ("07", "8", "5", "1"), ("7", " 8", "x", "1.5"), ("7", None, "5", None), (None,) * 4, ("7", "", "5", "+1")]
    purchases = spark.createDataFrame(given, "order_id string, customer_id string, product_id string, qty string")
    lines = pricing.price_lines(
        purchases,
        spark.createDataFrame([], "product_id string, category_id string"),
        spark.createDataFrame([], "source_file string, line_no bigint, value string"),
        spark.createDataFrame([], "product_id string, valid_from string, unit_price string"),
    )
    assert sorted(map(tuple, lines.select("line.*").collect()), key=str) == sorted(given, key=str)
    # The text of a line isn't needed for revenue, so no join carries it.
    assert "AS line#" not in pricing.order_values(lines)._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("periods", [0, 1, 2, 3, 7, 8, 40])
def test_price_of_a_day_is_that_of_the_latest_start(spark, periods):
    starts = [date(2026, 1, 1) + timedelta(days=3 * i) for i in range(periods)]
    history = [(day, i) for i, day in enumerate(starts)]
    days = [date(2025, 12, 30) + timedelta(days=i) for i in range(130)] + [None]
    rows = spark.createDataFrame([(day, history) for day in days], "day date, history array<struct<valid_from: date, unit_price: int>>")
    got = {r.day: r.price for r in rows.select("day", pricing.price_on("history", F.col("day")).alias("price")).collect()}
    assert got == {day: max((i for i, start in enumerate(starts) if day and start <= day), default=None) for day in days}


def test_empty_feeds_give_empty_results(spark):
    lines = priced(spark, [])
    assert pricing.sales_lines(lines).count() == pricing.order_values(lines).count() == 0
