"""The eight ranking reports on a small dirty shop that separates the two forms."""

import pytest

from basketry.plans import reports
from helpers import rows

# A small shop made up for the test.
SHOPPERS = [("1", "Ana"), ("2", "Bo"), ("3", "Cy"), ("4", "Dee")]
PRODUCTS = [("10", "tea", "1"), ("11", "coffee", "1"), ("12", "soap", "2"), ("13", "pen", "3"),
            ("14", "ink", "9"), ("15", "cup", "4")]
CATEGORIES = [("1", "drinks"), ("2", "home"), ("3", "office"), ("4", "kitchen")]
# Padded order ids, a fractional and an unreadable quantity, an orphan shopper
# (99), a padded shopper id (03) and an orphan product (77).
PURCHASES = [
    ("100", "1", "10", "5"), ("100", "1", "11", "2.7"), ("0100", "1", "10", "1"), ("101", "2", "12", "4"),
    ("102", "2", "12", "3"), ("103", "3", "13", "x"), ("104", "4", "14", "1"), ("105", "99", "10", "50"),
    ("106", "03", "11", "2"), ("107", "4", "77", "3"),
]


@pytest.fixture(scope="module")
def shop(spark):
    t = {
        "purchases": spark.createDataFrame(PURCHASES, "order_id string, customer_id string, product_id string, qty string"),
        "shoppers": spark.createDataFrame(SHOPPERS, "customer_id string, name string"),
        "products": spark.createDataFrame(PRODUCTS, "product_id string, name string, category_id string"),
        "categories": spark.createDataFrame(CATEGORIES, "category_id string, name string"),
    }
    names = {}
    for k, v in t.items():
        names[k] = f"dirty_{k}"
        v.createOrReplaceTempView(names[k])
    return t, names


def ids(df, metric):
    return [(r[0], r[metric]) for r in df.collect()]


def test_top_customers(shop):
    t, _ = shop
    out = reports.top_customers(t["purchases"], t["shoppers"], "2026-07-01")
    assert ids(out, "quantity") == [(1, 8), (2, 7), (4, 4)]
    assert out.columns == ["customer_id", "name", "quantity", "load_date"]


def test_top_customers_sql_orphan_takes_a_rank_then_vanishes(spark, shop):
    _, n = shop
    out = reports.top_customers_sql(spark, n["purchases"], n["shoppers"], "2026-07-01")
    assert sorted(ids(out, "qt")) == [("1", 8.7), ("2", 7.0)]


def test_least_sold_products(shop):
    t, _ = shop
    out = reports.least_sold_products(t["purchases"], t["products"], "2026-07-01")
    assert ids(out, "quantity") == [(13, None), (14, 1), (11, 4), (12, 7), (10, 56)]


def test_least_sold_products_sql(spark, shop):
    _, n = shop
    out = reports.least_sold_products_sql(spark, n["purchases"], n["products"], "2026-07-01")
    assert sorted(ids(out, "qt"), key=str) == sorted([("13", None), ("14", 1.0), ("11", 4.7), ("12", 7.0)], key=str)


def test_top_categories(shop):
    t, _ = shop
    out = reports.top_categories(t["purchases"], t["products"], t["categories"], "2026-07-01")
    assert ids(out, "quantity") == [("1", 60), ("2", 7), ("3", None)]
    assert out.columns == ["category_id", "name", "quantity", "load_date"]


def test_top_categories_sql(spark, shop):
    _, n = shop
    out = reports.top_categories_sql(spark, n["purchases"], n["products"], n["categories"], "2026-07-01")
    assert ids(out, "qt") == [("1", 60.7), ("2", 7.0), ("3", None)]


def test_most_orders_customer_counts_orders_by_value(shop):
    t, _ = shop
    out = reports.most_orders_customer(t["purchases"], t["shoppers"], "2026-07-01")
    assert ids(out, "order_count") == [("2", 2)]


def test_most_orders_customer_sql_counts_order_texts(spark, shop):
    _, n = shop
    out = reports.most_orders_customer_sql(spark, n["purchases"], n["shoppers"], "2026-07-01")
    assert ids(out, "order_count") == [("1", 2)]


def test_repeated_shopper_row_doubles_dataframe_form_and_repeats_sql_form(spark, shop):
    t, n = shop
    doubled = t["shoppers"].unionByName(spark.createDataFrame([("2", "Bo")], "customer_id string, name string"))
    doubled.createOrReplaceTempView("dirty_shoppers_doubled")
    out = reports.top_customers(t["purchases"], doubled, "2026-07-01")
    assert ids(out, "quantity") == [(2, 14), (1, 8), (4, 4)]
    out_sql = reports.top_customers_sql(spark, n["purchases"], "dirty_shoppers_doubled", "2026-07-01")
    assert sorted(ids(out_sql, "qt")) == [("1", 8.7), ("2", 7.0), ("2", 7.0)]


def test_form_differences(spark, shop):
    t, n = shop
    pairs = {
        "customers": (reports.top_customers(t["purchases"], t["shoppers"]),
                      reports.top_customers_sql(spark, n["purchases"], n["shoppers"])),
    }
    out = {(r["id"], r["in_dataframe"], r["in_sql"]) for r in reports.form_differences(pairs).collect()}
    assert out == {("1", True, True), ("2", True, True), ("4", True, False)}


def test_top_k_plans_without_full_sort_or_python(shop):
    t, _ = shop
    plan = reports.top_categories(t["purchases"], t["products"], t["categories"])._jdf.queryExecution() \
        .executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("report", ["top_customers", "least_sold_products", "most_orders_customer"])
def test_lines_are_totalled_before_the_dimension_join(shop, report):
    t, _ = shop
    dim = t["products"] if report == "least_sold_products" else t["shoppers"]
    df = getattr(reports, report)(t["purchases"], dim)
    lines = df._jdf.queryExecution().optimizedPlan().toString().split("\n")
    join_at = next(i for i, line in enumerate(lines) if "Join Inner" in line)
    assert any("Aggregate" in line for line in lines[join_at + 1:])


def test_reports_from_given_totals_match_those_from_lines(spark):
    # Made up: NULL, empty and repeated ids, unreadable and NULL quantities, a repeated shopper and product.
    lines = [*PURCHASES, *PURCHASES[:2], ("108", None, "10", "9"), ("109", "1", None, "70"), ("110", "", "", "2"),
             (None, "2", "12", None), ("111", "4", "15", "3\n"), ("112", None, None, None)]
    line_schema = "order_id string, customer_id string, product_id string, qty string"
    shoppers = spark.createDataFrame([*SHOPPERS, ("1", "Ana"), (None, "Nil"), ("", None)], "customer_id string, name string")
    products = spark.createDataFrame([*PRODUCTS, ("10", "tea", "1"), (None, "nil", "2"), ("", None, None)],
                                     "product_id string, name string, category_id string")
    categories = spark.createDataFrame([*CATEGORIES, (None, "nil")], "category_id string, name string")
    for name, df in (("given_shoppers", shoppers), ("given_products", products), ("given_categories", categories)):
        df.createOrReplaceTempView(name)
    for some in (lines, []):
        purchases = spark.createDataFrame(some, line_schema)
        purchases.createOrReplaceTempView("given_purchases")
        per_customer = reports.units_per_id(purchases, "customer_id")
        per_product = reports.units_per_id(purchases, "product_id")
        for totals in (per_customer, per_product):
            assert sum(r["lines"] for r in totals.collect()) == len(some)
        sql = (spark, "given_purchases")
        for report, args, totals in (
            (reports.top_customers, (purchases, shoppers), per_customer),
            (reports.top_customers_sql, (*sql, "given_shoppers"), per_customer),
            (reports.least_sold_products, (purchases, products), per_product),
            (reports.least_sold_products_sql, (*sql, "given_products"), per_product),
            (reports.top_categories, (purchases, products, categories), per_product),
            (reports.top_categories_sql, (*sql, "given_products", "given_categories"), per_product),
        ):
            for k in (3, 20):
                from_lines = report(*args, "2026-07-01", k=k)
                from_totals = report(*args, "2026-07-01", k=k, totals=totals)
                assert from_totals.schema == from_lines.schema
                assert rows(from_totals) == rows(from_lines), report.__name__
