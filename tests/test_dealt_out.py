"""Jobs whose groups are nearly as many as their lines deal the lines out before they group them."""

import re

import pytest

from basketry.plans import quality, sales


def grouped_where_read(df) -> bool:
    """Whether any grouping runs on rows as they are read, before an exchange."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.search(r"Aggregate(?:(?!Exchange).)*?Scan", plan, re.DOTALL) is not None


@pytest.fixture
def lines(spark):
    rows = [("1", "7", "p", "2"), ("1", "7", "p", "2"), ("1", "7", "p", "x"), ("2", "8", "p", "3"), ("2", "8", None, None), ("2", "8", None, None)]
    return spark.createDataFrame(rows, "order_id string, customer_id string, product_id string, qty string")


def test_repeated_lines_are_counted_after_dealing_out(lines):
    counted = quality.dedupe_purchase_lines(lines)
    assert not grouped_where_read(counted)
    assert sorted((r.order_id, r.qty or "", r.copies) for r in counted.collect()) == [("1", "2", 2), ("1", "x", 1), ("2", "", 2), ("2", "3", 1)]


def test_tables_are_compared_after_dealing_out(lines):
    compared = quality.compare_multisets(lines, lines.dropDuplicates())
    assert not grouped_where_read(quality.compare_multisets(lines, lines))
    assert compared.first().asDict() == {"input_rows": 6, "read_rows": 4, "missing": 2, "extra": 0}


def test_units_of_customers_are_added_up_after_dealing_out(spark, lines):
    # Product p is listed twice in one category, so its lines count twice there.
    products = spark.createDataFrame([("p", "A"), ("p", "A"), ("p", "B"), ("p", None)], "product_id string, category_id string")
    best = sales.top_customers_per_category(lines, products, k=1)
    assert not grouped_where_read(best)
    assert sorted(best.collect()) == [("A", 1, "7", 8), ("B", 1, "7", 4)]
