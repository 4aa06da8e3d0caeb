"""Runnable jobs over a folder of landed retail tables.

Each job takes a session and the folder holding the landed Parquet tables
(``purchase_lines``, ``shoppers``, ``catalog_products``, ``product_prices``, ``shop_categories``,
``order_log_lines``, ``publish_notes``) and returns its result as a DataFrame.
Jobs that publish tables write them under a fresh run folder inside the
session's shared checkpoint folder, in a fresh catalog database, and return
the table read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import session
from basketry.functions import tilllog
from basketry.plans import erasure, forecast, ingest, orderlog, pricing, quality, reports, sales
from basketry.sinks.publish import publish
from basketry.sources.landed import Landed

def _landed(spark: SparkSession, folder: str) -> Landed:
    return Landed(spark, folder)


# --- sales analytics ----------------------------------------------------------------

def first_purchase_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by the month of their first timed order, with each cohort's repeat rate."""
    t = _landed(spark, folder)
    return orderlog.first_purchase_cohorts(t.purchase_lines, t.order_log_lines)


def customer_purchase_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer id text (NULL a group): lines, units, distinct orders, and whether the shopper exists."""
    t = _landed(spark, folder)
    return sales.customer_purchase_totals(t.purchase_lines, t.shoppers)


def product_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and units for every catalogued product id, unsold ones with zero."""
    t = _landed(spark, folder)
    return sales.product_sales_totals(t.purchase_lines, t.catalog_products)


def unsold_products(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct catalogue rows whose product id text no purchase line names."""
    t = _landed(spark, folder)
    return sales.unsold_products(t.purchase_lines, t.catalog_products)


def category_sales_share(spark: SparkSession, folder: str) -> DataFrame:
    """Units per (category id, name) and each one's share of all categorised units."""
    t = _landed(spark, folder)
    return sales.category_sales_share(t.purchase_lines, t.catalog_products, t.shop_categories)


def top_customers_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Within each product category, the ``k`` customers with the most units, with their position."""
    t = _landed(spark, folder)
    return sales.top_customers_per_category(t.purchase_lines, t.catalog_products)


def category_product_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Units per (category, product), per category, and overall, marked by ``level``."""
    t = _landed(spark, folder)
    return sales.category_product_rollup(t.purchase_lines, t.catalog_products)


def order_basket_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per order id text: lines, distinct products and units."""
    return sales.order_basket_sizes(_landed(spark, folder).purchase_lines)


def units_per_customer_text(spark: SparkSession, folder: str) -> DataFrame:
    """Decimal units per customer id text, NULL a group too."""
    return sales.units_per_customer_text(_landed(spark, folder).purchase_lines)


def orders_per_customer_text(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders per customer id text, as order id texts and as numeric order ids."""
    return sales.orders_per_customer_text(_landed(spark, folder).purchase_lines)


def units_per_product_text(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-number units per product id text, NULL a group too."""
    return sales.units_per_product_text(_landed(spark, folder).purchase_lines)


def top_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` customer id texts with the most whole-number units, NULL totals last, with position."""
    return sales.top_customer_ids(_landed(spark, folder).purchase_lines)


def bottom_product_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` product id texts with the fewest whole-number units, NULL totals first, with position."""
    return sales.bottom_product_ids(_landed(spark, folder).purchase_lines)


def quantity_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct quantity text with its lenient whole-number and decimal readings."""
    return sales.quantity_readings(_landed(spark, folder).purchase_lines)


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers, buyers with at least two distinct orders, and their share."""
    return sales.repeat_purchase_rate(_landed(spark, folder).purchase_lines)


def rank_all_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Every (customer id, name) group of the top-customers report with its position in the full ranking."""
    t = _landed(spark, folder)
    return sales.rank_all_customers(t.purchase_lines, t.shoppers)


def top_customers_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Customer groups ranked in the top ``k`` by units, keeping everyone tied at the cutoff."""
    t = _landed(spark, folder)
    return sales.top_customers_with_ties(t.purchase_lines, t.shoppers)


def select_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase lines as order_id, buyer_id, product_id and whole-number units."""
    return sales.select_alias(_landed(spark, folder).purchase_lines)


def with_manager(spark: SparkSession, folder: str) -> DataFrame:
    """Adds the constant 32-bit ``manager_id``."""
    return sales.with_manager(_landed(spark, folder).purchase_lines.select(*quality.PURCHASE_COLUMNS))


def shoppers_with_load_date(spark: SparkSession, folder: str, load_date=None) -> DataFrame:
    """Stamps every row with the run's load date (today when not given, fixed once per plan)."""
    return sales.with_load_date(_landed(spark, folder).shoppers, load_date)


def lines_with_shopper(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase line with the name of every shopper row of equal customer id text."""
    t = _landed(spark, folder)
    return sales.lines_with_shopper(t.purchase_lines, t.shoppers)


def lines_with_product_and_category(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase lines joined to their products and those to their categories."""
    t = _landed(spark, folder)
    return sales.lines_with_product_and_category(t.purchase_lines, t.catalog_products, t.shop_categories)


def lines_with_category_name(spark: SparkSession, folder: str) -> DataFrame:
    """product_id, category_id, the category's name and qty; each join key once, the product's name dropped."""
    t = _landed(spark, folder)
    return sales.lines_with_category_name(t.purchase_lines, t.catalog_products, t.shop_categories)


def category_decimal_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Category names joined to decimal unit totals per product category id; no limit."""
    t = _landed(spark, folder)
    return sales.category_decimal_totals(t.purchase_lines, t.catalog_products, t.shop_categories)


def most_bought_product_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names of the ``k`` product ids with the most purchase lines, ranked before the name lookup."""
    t = _landed(spark, folder)
    return sales.most_bought_product_names(t.purchase_lines, t.catalog_products)


# --- data quality -------------------------------------------------------------------

def normalize_purchase_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw order, customer and product id text with the number it spells and a collision flag."""
    return quality.normalize_purchase_ids(_landed(spark, folder).purchase_lines)


def purchase_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """One row per kind of dirt in the purchase lines, with how many lines show it."""
    t = _landed(spark, folder)
    return quality.purchase_data_quality(t.purchase_lines, t.shoppers, t.catalog_products)


def quarantine_orphan_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase lines whose buyer or product is missing from the feeds, with reason 'customer', 'product' or 'both'."""
    t = _landed(spark, folder)
    return quality.quarantine_orphan_purchases(t.purchase_lines, t.shoppers, t.catalog_products)


def dedupe_purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct purchase line (NULL equal to NULL) with how many copies arrived."""
    return quality.dedupe_purchase_lines(_landed(spark, folder).purchase_lines)


def feed_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per feed, repeats and NULLs counted; for the till log, data lines (all but each file's line 1)."""
    t = _landed(spark, folder)
    feeds = {
        "purchase_lines": t.purchase_lines,
        "shoppers": t.shoppers,
        "catalog_products": t.catalog_products,
        "shop_categories": t.shop_categories,
    }
    return quality.feed_row_counts(feeds, t.order_log_lines)


# --- till log -----------------------------------------------------------------------

def daily_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per order day: log rows (repeats and late lines counted) and distinct order ids."""
    return orderlog.daily_order_counts(_landed(spark, folder).order_log_lines)


def till_hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows per (till text, order day, hour of day)."""
    return orderlog.till_hourly_load(_landed(spark, folder).order_log_lines)


def order_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order key from its latest log line."""
    return orderlog.order_table(_landed(spark, folder).order_log_lines)


def quarantine_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines that cannot become a complete order row, with reason 'short' or 'bad_time'."""
    return orderlog.quarantine_lines(_landed(spark, folder).order_log_lines)


def stamp_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct stamp text of complete data lines with its parsed local date-time."""
    return orderlog.stamp_readings(_landed(spark, folder).order_log_lines)


def day_renderings(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct valid stamp with its day as 'yyyy-MM-dd' and in the legacy week-year rendering."""
    return orderlog.day_renderings(_landed(spark, folder).order_log_lines)


def time_renderings(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct valid stamp with its time as 'HH:mm:00' and in the legacy hour-month rendering."""
    return orderlog.time_renderings(_landed(spark, folder).order_log_lines)


def reconcile_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids on exactly one side: in the purchase lines only, or in the till log only."""
    t = _landed(spark, folder)
    return orderlog.reconcile_orders(t.purchase_lines, t.order_log_lines)


def customer_order_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: first and last timed order and how many orders have a time."""
    t = _landed(spark, folder)
    return orderlog.customer_order_span(t.purchase_lines, t.order_log_lines)


def customer_rfm_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: distinct orders, units, the last order day from the till log and days since it."""
    t = _landed(spark, folder)
    return orderlog.customer_rfm_features(t.purchase_lines, t.order_log_lines)


def daily_category_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units per (order day from the till log, product category id) over timed orders."""
    t = _landed(spark, folder)
    return orderlog.daily_category_units(t.purchase_lines, t.catalog_products, t.order_log_lines)


def split_till_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The till log's data lines split into order id, stamp text and till; short lines dropped."""
    lines = orderlog.data_lines(_landed(spark, folder).order_log_lines).select("value")
    return ingest.split_till_lines(lines, on_short="drop")


# --- ranking reports ----------------------------------------------------------------

def _publish_result(spark: SparkSession, df: DataFrame, name: str, label: str, load_date) -> DataFrame:
    folder = session.run_folder(spark, label)
    db = session.run_database(spark, folder, label)
    table = f"{db}.{name}"
    publish(spark, df, table, os.path.join(folder, name), load_date)
    return spark.table(table)


def _published_feeds(spark: SparkSession, folder: str, names: list[str], load_date, label: str) -> dict[str, str]:
    """Publishes landed tables as catalog tables for the SQL reports; returns their qualified names."""
    t = _landed(spark, folder)
    run = session.run_folder(spark, label)
    db = session.run_database(spark, run, label)
    out = {}
    for n in names:
        publish(spark, getattr(t, n), f"{db}.{n}", os.path.join(run, n), load_date)
        out[n] = f"{db}.{n}"
    return out


def top_customers(spark: SparkSession, folder: str, load_date=None) -> DataFrame:
    """The ``k`` customers who bought the most units (DataFrame form)."""
    t = _landed(spark, folder)
    result = reports.top_customers(t.purchase_lines, t.shoppers, load_date)
    return _publish_result(spark, result, "top_customers", "top_customers", load_date)


def least_sold_products(spark: SparkSession, folder: str, load_date=None) -> DataFrame:
    """The ``k`` products with the fewest units sold, NULL totals first (DataFrame form)."""
    t = _landed(spark, folder)
    result = reports.least_sold_products(t.purchase_lines, t.catalog_products, load_date)
    return _publish_result(spark, result, "least_sold_products", "least_sold", load_date)


def top_categories(spark: SparkSession, folder: str, load_date=None) -> DataFrame:
    """The ``k`` categories with the most units sold (DataFrame form; the flagship report)."""
    t = _landed(spark, folder)
    result = reports.top_categories(t.purchase_lines, t.catalog_products, t.shop_categories, load_date)
    return _publish_result(spark, result, "top_categories", "top_categories", load_date)


def top_categories_unsaved(spark: SparkSession, folder: str, load_date=None) -> DataFrame:
    """The top-categories report without publishing it."""
    t = _landed(spark, folder)
    return reports.top_categories(t.purchase_lines, t.catalog_products, t.shop_categories, load_date)


def most_orders_customer(spark: SparkSession, folder: str, load_date=None) -> DataFrame:
    """The customer with the most distinct orders, counting order ids by numeric value (DataFrame form)."""
    t = _landed(spark, folder)
    return reports.most_orders_customer(t.purchase_lines, t.shoppers, load_date)


def top_customers_sql(spark: SparkSession, folder: str, load_date=None) -> DataFrame:
    """The ``k`` customers with most units, ranking raw ids before joining names (SQL form)."""
    names = _published_feeds(spark, folder, ["purchase_lines", "shoppers"], load_date, "top_customers_sql")
    result = reports.top_customers_sql(spark, names["purchase_lines"], names["shoppers"], load_date)
    return _publish_result(spark, result, "top_customers_sql", "top_customers_sql", load_date)


def least_sold_products_sql(spark: SparkSession, folder: str, load_date=None) -> DataFrame:
    """The ``k`` products with fewest units, ranking raw ids before joining names (SQL form)."""
    names = _published_feeds(spark, folder, ["purchase_lines", "catalog_products"], load_date, "least_sold_sql")
    result = reports.least_sold_products_sql(spark, names["purchase_lines"], names["catalog_products"], load_date)
    return _publish_result(spark, result, "least_sold_products_sql", "least_sold_sql", load_date)


def top_categories_sql(spark: SparkSession, folder: str, load_date=None) -> DataFrame:
    """The ``k`` categories with most units: totals per product category, names, then the limit (SQL form)."""
    names = _published_feeds(
        spark, folder, ["purchase_lines", "catalog_products", "shop_categories"], load_date, "top_categories_sql"
    )
    result = reports.top_categories_sql(
        spark, names["purchase_lines"], names["catalog_products"], names["shop_categories"], load_date
    )
    return _publish_result(spark, result, "top_categories_sql", "top_categories_sql", load_date)


def most_orders_customer_sql(spark: SparkSession, folder: str, load_date=None) -> DataFrame:
    """The customer with the most distinct order id texts, ranking before joining names (SQL form)."""
    names = _published_feeds(spark, folder, ["purchase_lines", "shoppers"], load_date, "most_orders_sql")
    return reports.most_orders_customer_sql(spark, names["purchase_lines"], names["shoppers"], load_date)


def report_form_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Per ranking report, which ids each form returns and where they disagree."""
    t = _landed(spark, folder)
    day = dt.date.today()
    views = _published_feeds(
        spark, folder, ["purchase_lines", "shoppers", "catalog_products", "shop_categories"], day, "form_diff")
    pairs = {
        "customers": (
            reports.top_customers(t.purchase_lines, t.shoppers, day),
            reports.top_customers_sql(spark, views["purchase_lines"], views["shoppers"], day),
        ),
        "products": (
            reports.least_sold_products(t.purchase_lines, t.catalog_products, day),
            reports.least_sold_products_sql(spark, views["purchase_lines"], views["catalog_products"], day),
        ),
        "categories": (
            reports.top_categories(t.purchase_lines, t.catalog_products, t.shop_categories, day),
            reports.top_categories_sql(
                spark, views["purchase_lines"], views["catalog_products"], views["shop_categories"], day),
        ),
        "most_orders": (
            reports.most_orders_customer(t.purchase_lines, t.shoppers, day),
            reports.most_orders_customer_sql(spark, views["purchase_lines"], views["shoppers"], day),
        ),
    }
    return reports.form_differences(pairs)


# --- publishing of landed tables -----------------------------------------------------

def publish_categories(spark: SparkSession, folder: str, load_date=None) -> DataFrame:
    """Publishes the landed categories under the name shop_categories with their notes; reads the table back."""
    t = _landed(spark, folder)
    run = session.run_folder(spark, "publish_table")
    db = session.run_database(spark, run, "publish_table")
    publish(spark, t.shop_categories, f"{db}.shop_categories", os.path.join(run, "shop_categories"),
            load_date, t.publish_notes)
    return spark.table(f"{db}.shop_categories")


# --- forecasts ------------------------------------------------------------------------

def category_demand_forecast(spark: SparkSession, folder: str, start: dt.date | str = "2026-06-01") -> DataFrame:
    """Expected units per category in each of the four weeks from ``start``."""
    return forecast.weekly_demand(daily_category_units(spark, folder), start)


def customer_return_forecast(spark: SparkSession, folder: str, start: dt.date | str = "2026-06-01") -> DataFrame:
    """How likely each known customer is to order again in the 30 days from ``start``, to aim reminders."""
    t = _landed(spark, folder)
    return forecast.return_probabilities(orderlog.timed_orders(t.purchase_lines, t.order_log_lines), start)


# --- personal data ----------------------------------------------------------------------

def erase_inactive_shoppers(spark: SparkSession, folder: str, cutoff: dt.date | str = "2026-04-01") -> DataFrame:
    """Publishes purchases and shoppers, erases people without an order since ``cutoff``, and returns the purchase lines.

    Every sale stays; lines of erased people have no customer id.
    """
    t = _landed(spark, folder)
    run = session.run_folder(spark, "erasure")
    db = session.run_database(spark, run, "erasure")
    names = [f"{db}.{name}" for name in ("purchase_lines", "shoppers")]
    for name, feed in zip(names, (t.purchase_lines, t.shoppers)):
        publish(spark, feed, name, os.path.join(run, name.split(".")[-1]), fmt="parquet")
    erasure.erase_inactive(spark, *names, t.order_log_lines, cutoff, run, fmt="parquet")
    return spark.table(names[0]).drop("load_date")


# --- prices and revenue --------------------------------------------------------------

def product_price_history(spark: SparkSession, folder: str, rejected_path: str | None = None) -> DataFrame:
    """Periods of constant price per product.

    Invalid price rows are written to ``rejected_path`` with the reason, by default
    to a fresh run folder.
    """
    t = _landed(spark, folder)
    pricing.invalid_prices(t.product_prices).write.parquet(rejected_path or session.run_folder(spark, "rejected_prices"))
    return pricing.price_periods(t.product_prices)


def _priced_lines(t: Landed) -> DataFrame:
    return pricing.price_lines(t.purchase_lines, t.catalog_products, t.order_log_lines, t.product_prices)


def order_values(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per order and product category, at the prices valid on the day of the order."""
    return pricing.order_values(_priced_lines(_landed(spark, folder)))


def build_sales_mart(spark: SparkSession, folder: str, load_date=None, rejected_path: str | None = None) -> DataFrame:
    """Publishes the typed and priced purchase lines as table ``sales`` and reads it back.

    Lines without an order, product, time, units or price are written unchanged to
    ``rejected_path`` with the reason, by default beside the table.
    """
    t = _landed(spark, folder)
    run = session.run_folder(spark, "sales_mart")
    db = session.run_database(spark, run, "sales_mart")
    priced = session.stored(pricing.text_where_needed(_priced_lines(t)), "priced_lines")
    pricing.unusable_lines(priced).write.parquet(rejected_path or os.path.join(run, "rejected_lines"))
    publish(spark, pricing.sales_lines(priced), f"{db}.sales", os.path.join(run, "sales"), load_date, t.publish_notes, fmt="parquet")
    return spark.table(f"{db}.sales").select(*pricing.MART_COLUMNS)


def publish_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the purchase lines on two load dates, rerunning the second, keeping history; rows per date."""
    t = _landed(spark, folder)
    run = session.run_folder(spark, "keep_history")
    db = session.run_database(spark, run, "keep_history")
    name, path = f"{db}.purchase_lines", os.path.join(run, "purchase_lines")
    for day in ("2026-07-01", "2026-07-02", "2026-07-02"):
        publish(spark, t.purchase_lines, name, path, day, mode="dynamic")
    return spark.table(name).groupBy("load_date").agg(F.count(F.lit(1)).alias("rows"))


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the purchase lines published on two kept load dates, read by table name."""
    t = _landed(spark, folder)
    run = session.run_folder(spark, "scan_catalog")
    db = session.run_database(spark, run, "scan_catalog")
    name, path = f"{db}.purchase_lines", os.path.join(run, "purchase_lines")
    for day in ("2026-07-01", "2026-07-02"):
        publish(spark, t.purchase_lines, name, path, day, mode="dynamic")
    return spark.table(name)


# DuckDB statements of the publishing jobs above over the landed tables, as
# independent checks (the published values round-trip unchanged).
_DAY = "DATE '2026-07-01'"

PUBLISH_CATEGORIES_SQL = f"SELECT category_id, name, {_DAY} AS load_date FROM shop_categories"

PUBLISH_HISTORY_SQL = """
SELECT DATE '2026-07-01' AS load_date, COUNT(*)::BIGINT AS rows FROM purchase_lines
UNION ALL SELECT DATE '2026-07-02', COUNT(*)::BIGINT FROM purchase_lines
"""

READ_HISTORY_SQL = """
SELECT order_id, customer_id, product_id, qty, DATE '2026-07-01' AS load_date FROM purchase_lines
UNION ALL SELECT order_id, customer_id, product_id, qty, DATE '2026-07-02' FROM purchase_lines
"""

SHOPPERS_WITH_LOAD_DATE_SQL = f"SELECT customer_id, name, city, {_DAY} AS load_date FROM shoppers"

SPLIT_TILL_LINES_SQL = f"""
SELECT {tilllog.sql_field('value', 0)} AS order_id, {tilllog.sql_field('value', 1)} AS ordered_at,
       {tilllog.sql_field('value', 2)} AS till
FROM order_log_lines WHERE line_no > 1 AND {tilllog.sql_n_fields('value')} >= 3
"""


def overwrite_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the shoppers on one load date, then on a later one in static mode; reads the path back."""
    from basketry.sinks.publish import stamp_load_date, write_partitioned
    from basketry.sources.catalog import read_published_path

    t = _landed(spark, folder)
    path = os.path.join(session.run_folder(spark, "partitioned_overwrite"), "shoppers")
    for day in ("2026-06-30", "2026-07-01"):
        write_partitioned(stamp_load_date(t.shoppers, day), path, mode="static")
    return read_published_path(spark, path, t.shoppers.columns)


def external_table_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the purchase lines with a load date, registers an external table over them, lists its columns."""
    from basketry.sinks.publish import register_external_table, stamp_load_date, write_partitioned
    from basketry.sources.catalog import table_columns

    t = _landed(spark, folder)
    run = session.run_folder(spark, "external_table")
    db = session.run_database(spark, run, "external_table")
    stamped = stamp_load_date(t.purchase_lines, "2026-07-01")
    path = os.path.join(run, "purchase_lines")
    write_partitioned(stamped, path)
    register_external_table(spark, stamped, f"{db}.purchase_lines", path)
    return table_columns(spark, f"{db}.purchase_lines")


def recovered_partition_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per load date visible through a table after recovering its partitions twice."""
    from basketry.sinks.publish import (
        recover_partitions,
        register_external_table,
        stamp_load_date,
        write_partitioned,
    )

    t = _landed(spark, folder)
    run = session.run_folder(spark, "recover_partitions")
    db = session.run_database(spark, run, "recover_partitions")
    path = os.path.join(run, "purchase_lines")
    for day in ("2026-07-01", "2026-07-02"):
        write_partitioned(stamp_load_date(t.purchase_lines, day), path, mode="dynamic")
    name = f"{db}.purchase_lines"
    register_external_table(spark, stamp_load_date(t.purchase_lines, "2026-07-01"), name, path)
    recover_partitions(spark, name)
    recover_partitions(spark, name)
    return spark.table(name).groupBy("load_date").agg(F.count(F.lit(1)).alias("rows"))


OVERWRITE_PARTITIONED_SQL = "SELECT customer_id, name, city, DATE '2026-07-01' AS load_date FROM shoppers"

EXTERNAL_TABLE_COLUMNS_SQL = """
SELECT * FROM (VALUES ('order_id', 'string', false), ('customer_id', 'string', false),
  ('product_id', 'string', false), ('qty', 'string', false), ('load_date', 'date', true))
  AS t(col_name, data_type, is_partition)
"""

RECOVERED_PARTITION_ROWS_SQL = PUBLISH_HISTORY_SQL


# --- approximate statistics, baskets, segments ------------------------------------------

def buyers_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyer ids per product id."""
    from basketry.plans import approx

    return approx.buyers_per_product(_landed(spark, folder).purchase_lines)


def most_bought_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ``top`` product ids by line count, each with an estimate never below its true count."""
    from basketry.plans import approx

    return approx.most_bought_products(_landed(spark, folder).purchase_lines)


def basket_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of lines per order id."""
    from basketry.plans import approx

    return approx.basket_size_quantiles(_landed(spark, folder).purchase_lines)


def frequent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of product ids in at least the minimum number of baskets: orders and support."""
    from basketry.plans import baskets

    return baskets.frequent_pairs(_landed(spark, folder).purchase_lines)


def co_purchase_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules 'buyers of A also buy B' between single products, with orders, confidence and lift."""
    from basketry.plans import baskets

    return baskets.co_purchase_rules(_landed(spark, folder).purchase_lines)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """RFM scores and a named segment per customer id text."""
    from basketry.plans import segments

    t = _landed(spark, folder)
    return segments.customer_segments(t.purchase_lines, t.order_log_lines)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten unbought products per customer id, best score first."""
    from basketry.plans import segments

    t = _landed(spark, folder)
    return segments.product_recommendations(t.purchase_lines, products=t.catalog_products)


def late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per till and order day: log lines that arrived after a later-stamped line, and the worst delay."""
    return orderlog.late_lines(_landed(spark, folder).order_log_lines)


def resent_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order keys that appear on more than one log line: how many lines, and whether the till changed."""
    return orderlog.resent_orders(_landed(spark, folder).order_log_lines)
