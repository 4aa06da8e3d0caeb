"""Ingestion jobs: raw feeds to published tables, and the nightly run.

Each feed job reads a ``;`` feed with its header (every column text, malformed
records left out) and publishes it unchanged, stamped with the load date. The
till-log job reads raw log files, drops each file's header, splits lines on
'#####', sets aside lines with fewer than three fields, derives the order day
and time, adds the manager id, and publishes the result as ``order_log``.

The nightly run does all five ingestions and then the six saved reports under
one load date, stopping at the first failure, and lists what it published.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions import tilllog
from basketry.plans import reports
from basketry.sinks.publish import Published, publish
from basketry.sources.catalog import quote_identifier
from basketry.sources.delimited import read_delimited
from basketry.sources.text import read_lines_without_headers

# Published table name of each feed.
FEED_TABLES = ("purchase_lines", "shoppers", "catalog_products", "shop_categories")
ORDER_LOG_TABLE = "order_log"
ORDER_LOG_COLUMNS = ["order_id", "order_day", "order_time", "till", "manager_id"]


def qualified(name: str, database: str | None) -> str:
    return f"{database}.{name}" if database else name


def ingest_feed(
    spark: SparkSession,
    feed_path: str,
    name: str,
    table_path: str,
    load_date: dt.date | str | None = None,
    notes: DataFrame | None = None,
    mode: str = "static",
    multi_line: bool = True,
) -> Published:
    """Publishes a ``;`` feed unchanged as table ``name`` over ``table_path``.

    Where no value of a feed holds a line break, ``multi_line=False`` lets many
    tasks read one large file.
    """
    return publish(spark, read_delimited(spark, feed_path, multi_line=multi_line), name, table_path, load_date, notes, mode)


def split_till_lines(lines: DataFrame, on_short: str = "fail") -> DataFrame:
    """Splits header-less log lines into ``order_id, ordered_at, till`` (text, untrimmed).

    ``on_short`` decides what happens to a line with fewer than three fields:
    'fail' stops the job, 'drop' leaves the line out.
    """
    split = tilllog.split_log_line(lines)
    if on_short == "fail":
        check = F.when(tilllog.short_line(), F.raise_error(F.lit("till log line with fewer than three fields")))
        split = split.where(check.isNull())
    elif on_short == "drop":
        split = split.where(~tilllog.short_line())
    else:
        raise ValueError(f"unknown short-line policy {on_short!r}")
    return split.select(*tilllog.FIELD_NAMES)


def orders_from_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Order rows and quarantined short lines from header-less log lines (column ``value``)."""
    split = tilllog.split_log_line(lines)
    quarantined = split.where(tilllog.short_line()).select("value", F.lit("short").alias("reason"))
    rows = tilllog.with_order_time(split.where(~tilllog.short_line()))
    orders = rows.withColumn("manager_id", F.lit(1).cast("int")).select(*ORDER_LOG_COLUMNS)
    return orders, quarantined


def ingest_order_log(
    spark: SparkSession,
    log_path: str,
    table_path: str,
    load_date: dt.date | str | None = None,
    notes: DataFrame | None = None,
    name: str = ORDER_LOG_TABLE,
    quarantine_path: str | None = None,
) -> Published:
    """Parses raw till-log files under ``log_path`` and publishes the orders as table ``name``.

    Lines with fewer than three fields are left out; when ``quarantine_path``
    is given they are also written there as Parquet for inspection.
    """
    orders, quarantined = orders_from_lines(read_lines_without_headers(spark, log_path))
    if quarantine_path:
        quarantined.write.mode("overwrite").parquet(quarantine_path)
    return publish(spark, orders, name, table_path, load_date, notes)


@dataclass(frozen=True)
class NightlyInputs:
    """Where the nightly run finds its raw inputs.

    ``single_line`` names the tables whose feeds hold no line breaks in values,
    so that large files of theirs are read in parallel.
    """

    purchases: str
    shoppers: str
    products: str
    categories: str
    order_log: str
    single_line: frozenset[str] = frozenset()


SAVED_REPORTS = (
    "top_customers",
    "top_customers_sql",
    "least_sold_products",
    "least_sold_products_sql",
    "top_categories",
    "top_categories_sql",
)


def nightly_load_and_reports(
    spark: SparkSession,
    inputs: NightlyInputs,
    notes: DataFrame,
    out_root: str,
    load_date: dt.date | str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Runs the five ingestions, then the six saved reports, under one load date.

    All reports read the published tables, so each feed is parsed once. Short
    till-log lines are set aside in ``order_log_quarantine`` beside the tables.
    The two most-orders reports are computed but not saved. Any failure stops
    the run. Returns one row per published table: table_name, rows read back,
    size label.
    """
    day = str(load_date or dt.date.today())

    def name(table: str) -> str:
        return qualified(table, database)

    def path(table: str) -> str:
        return os.path.join(out_root, table)

    published: list[Published] = []
    feed_paths = {
        "purchase_lines": inputs.purchases,
        "shoppers": inputs.shoppers,
        "catalog_products": inputs.products,
        "shop_categories": inputs.categories,
    }
    for table, feed in feed_paths.items():
        published.append(ingest_feed(spark, feed, name(table), path(table), day, notes,
                                     multi_line=table not in inputs.single_line))
    published.append(ingest_order_log(spark, inputs.order_log, path(ORDER_LOG_TABLE), day, notes,
                                      name=name(ORDER_LOG_TABLE), quarantine_path=path("order_log_quarantine")))

    feeds = {t: read_back(spark, name(t)).drop("load_date") for t in feed_paths}
    purchases, shoppers = feeds["purchase_lines"], feeds["shoppers"]
    products, categories = feeds["catalog_products"], feeds["shop_categories"]
    t = {k: name(k) for k in FEED_TABLES}
    # Each total serves both forms of the reports on its ids, so the lines are read once per id column.
    per_customer = reports.units_per_id(purchases, "customer_id")
    per_product = reports.units_per_id(purchases, "product_id")
    results = {
        "top_customers": reports.top_customers(purchases, shoppers, day, totals=per_customer),
        "top_customers_sql": reports.top_customers_sql(
            spark, t["purchase_lines"], t["shoppers"], day, totals=per_customer),
        "least_sold_products": reports.least_sold_products(purchases, products, day, totals=per_product),
        "least_sold_products_sql": reports.least_sold_products_sql(
            spark, t["purchase_lines"], t["catalog_products"], day, totals=per_product),
        "top_categories": reports.top_categories(purchases, products, categories, day, totals=per_product),
        "top_categories_sql": reports.top_categories_sql(
            spark, t["purchase_lines"], t["catalog_products"], t["shop_categories"], day, totals=per_product),
    }
    # Building a SQL statement on a frame makes Spark drop its cached rows, so caching starts only now.
    per_customer.persist()
    per_product.persist()
    try:
        for report in SAVED_REPORTS:
            published.append(publish(spark, results[report], name(report), path(report), day))
        # The totals come from every purchase line read back, so these needn't be read again to count them.
        rows_read = {name("purchase_lines"): per_customer.agg(F.sum("lines")).first()[0] or 0}
    finally:
        per_customer.unpersist()
        per_product.unpersist()
    # Computed for the run's log, not saved.
    reports.most_orders_customer(purchases, shoppers, day).collect()
    reports.most_orders_customer_sql(spark, t["purchase_lines"], t["shoppers"], day).collect()

    rows_read |= {p.name: spark.table(p.name).count() for p in published if p.name not in rows_read}
    rows = [(p.name.split(".")[-1], rows_read[p.name], p.labels["size"]) for p in published]
    return spark.createDataFrame(rows, "table_name string, rows bigint, size string")


def read_back(spark: SparkSession, name: str) -> DataFrame:
    """The published table ``name`` with every registered load date."""
    return spark.table(quote_identifier(name))
