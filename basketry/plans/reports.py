"""The four ranking reports, each in a DataFrame form and a SQL form.

The two forms answer the same questions but were written differently, and
differ on dirty data; both are kept because downstream consumers read both.

* DataFrame form (``top_customers``, ``least_sold_products``, ``top_categories``,
  ``most_orders_customer``): join the feeds first (exact id text, repeated
  dimension rows multiply), read ids and quantities leniently as whole numbers,
  group by id and name, then rank.
* SQL form (``*_sql``): total per raw id text, reading quantities as decimals,
  rank, and only then join names, so unknown ids take a rank and vanish.

Ties are broken by the numeric id (NULLs last), then the id text, then the
name, so results are deterministic.

Scale: purchase lines are the only large input and one customer can hold a
large share of them. Every DataFrame-form report therefore totals the lines per
raw id text *before* joining the dimension (map-side partial aggregation
collapses a hot id to one row per task); joining the partial totals instead of
the lines is exact because sums and distinct counts distribute over the join's
row multiplication. Top-k plans as a bounded per-task heap.

Callers of several reports can total the lines once with :func:`units_per_id`
and pass the result as ``totals`` to each report that ranks the same ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.numbers import (
    sql_decimal,
    sql_whole,
    sql_whole64,
    whole_number,
    whole_number64,
)
from basketry.operators.ranking import ascending, largest_first, smallest_first, top_rows
from basketry.sinks.publish import stamp_load_date
from basketry.sources.catalog import quote_identifier


# How the SQL forms read a quantity.
_NUM_QTY = sql_decimal("qty")


def units_per_id(purchases: DataFrame, key: str) -> DataFrame:
    """Units per raw id text, as both forms read them: whole numbers (``units``) and decimals (``qt``).

    ``lines`` counts the purchase lines; over all ids, NULL included, they add up to every line read.
    """
    return purchases.groupBy(key).agg(
        F.sum(whole_number("qty")).alias("units"),
        F.sum(F.expr(_NUM_QTY)).alias("qt"),
        F.count(F.lit(1)).alias("lines"),
    )


def _units_per_text(purchases: DataFrame, key: str, totals: DataFrame | None = None) -> DataFrame:
    """Whole-number units per raw id text (NULL ids dropped: they never join)."""
    if totals is not None:
        return totals.where(F.col(key).isNotNull()).select(key, "units")
    return (
        purchases.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum(whole_number("qty")).alias("units"))
    )


def rank_customers(purchases: DataFrame, shoppers: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Units per (numeric customer id, name) over purchases joined to shoppers by id text."""
    units = _units_per_text(purchases, "customer_id", totals)
    joined = units.join(shoppers.select("customer_id", "name"), "customer_id")
    return joined.groupBy(whole_number64("customer_id").alias("customer_id"), "name").agg(
        F.sum("units").alias("quantity")
    )


def top_customers(
    purchases: DataFrame,
    shoppers: DataFrame,
    load_date: dt.date | str | None = None,
    k: int = 3,
    totals: DataFrame | None = None,
) -> DataFrame:
    """The ``k`` customers who bought the most units (DataFrame form).

    Columns: customer_id bigint, name, quantity bigint, load_date.
    """
    order = [largest_first("quantity"), ascending("customer_id"), ascending("name")]
    top = top_rows(rank_customers(purchases, shoppers, totals), order, k)
    return stamp_load_date(top, load_date)


def least_sold_products(
    purchases: DataFrame,
    products: DataFrame,
    load_date: dt.date | str | None = None,
    k: int = 5,
    totals: DataFrame | None = None,
) -> DataFrame:
    """The ``k`` products with the fewest units sold, NULL totals first (DataFrame form).

    Products never bought do not appear: the join is inner.
    Columns: product_id bigint, name, quantity bigint, load_date.
    """
    units = _units_per_text(purchases, "product_id", totals)
    joined = units.join(products.select("product_id", "name"), "product_id")
    grouped = joined.groupBy(whole_number64("product_id").alias("product_id"), "name").agg(
        F.sum("units").alias("quantity")
    )
    order = [smallest_first("quantity"), ascending("product_id"), ascending("name")]
    return stamp_load_date(top_rows(grouped, order, k), load_date)


def category_units(
    purchases: DataFrame, products: DataFrame, categories: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Units per (category id text, category name) over purchases, products and categories.

    The product's name is dropped and the category's kept.
    """
    per_product = _units_per_text(purchases, "product_id", totals)
    per_category = (
        per_product.join(products.select("product_id", "category_id"), "product_id")
        .where(F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(F.sum("units").alias("units"))
    )
    joined = per_category.join(categories.select("category_id", "name"), "category_id")
    return joined.groupBy("category_id", "name").agg(F.sum("units").alias("quantity"))


def top_categories(
    purchases: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    load_date: dt.date | str | None = None,
    k: int = 3,
    totals: DataFrame | None = None,
) -> DataFrame:
    """The ``k`` categories with the most units sold (DataFrame form; the flagship report).

    Columns: category_id (text), name, quantity bigint, load_date.
    """
    order = [
        largest_first("quantity"),
        ascending(whole_number64("category_id")),
        ascending("category_id"),
        ascending("name"),
    ]
    top = top_rows(category_units(purchases, products, categories, totals), order, k)
    return stamp_load_date(top, load_date)


def most_orders_customer(
    purchases: DataFrame, shoppers: DataFrame, load_date: dt.date | str | None = None, k: int = 1
) -> DataFrame:
    """The customer with the most distinct orders, counting order ids by numeric value (DataFrame form).

    '0123' and '123' are one order; an id that is not a number is not counted.
    Columns: customer_id (text), name, order_count bigint, load_date.
    """
    counts = (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct(whole_number64("order_id")).alias("order_count"))
    )
    people = shoppers.select("customer_id", "name").distinct()
    joined = counts.join(people, "customer_id")
    order = [
        largest_first("order_count"),
        ascending(whole_number64("customer_id")),
        ascending("customer_id"),
        ascending("name"),
    ]
    top = top_rows(joined, order, k).select("customer_id", "name", "order_count")
    return stamp_load_date(top, load_date)


# SQL forms. Table names are substituted as quoted identifiers. Each ranks {totals}:
# units per raw id text, by default summed from {purchases}.

_CUSTOMER_TOTALS = f"(SELECT customer_id, SUM({_NUM_QTY}) AS qt FROM {{purchases}} GROUP BY customer_id)"
_PRODUCT_TOTALS = f"(SELECT product_id, SUM({_NUM_QTY}) AS qt FROM {{purchases}} GROUP BY product_id)"

_TOP_CUSTOMERS = f"""
WITH ranked AS (
  SELECT customer_id, qt FROM {{totals}} AS totals
  ORDER BY qt DESC NULLS LAST, {sql_whole64('customer_id')} ASC NULLS LAST, customer_id ASC
  LIMIT {{k}}
)
SELECT r.customer_id, s.name, r.qt FROM ranked r JOIN {{shoppers}} s ON r.customer_id = s.customer_id
"""
TOP_CUSTOMERS_SQL = _TOP_CUSTOMERS.replace("{totals}", _CUSTOMER_TOTALS)

_LEAST_SOLD_PRODUCTS = f"""
WITH ranked AS (
  SELECT product_id, qt FROM {{totals}} AS totals
  ORDER BY qt ASC NULLS FIRST, {sql_whole64('product_id')} ASC NULLS LAST, product_id ASC
  LIMIT {{k}}
)
SELECT r.product_id, p.name, r.qt FROM ranked r JOIN {{products}} p ON r.product_id = p.product_id
"""
LEAST_SOLD_PRODUCTS_SQL = _LEAST_SOLD_PRODUCTS.replace("{totals}", _PRODUCT_TOTALS)

# Lines are totalled per product before the product join: the same sums, but
# the join sees one row per product instead of one per purchase line.
_TOP_CATEGORIES = f"""
WITH per_category AS (
  SELECT p.category_id, SUM(pp.qt) AS qt
  FROM {{totals}} AS pp JOIN {{products}} p ON pp.product_id = p.product_id
  GROUP BY p.category_id
)
SELECT c.category_id, c.name, t.qt
FROM {{categories}} c JOIN per_category t ON c.category_id = t.category_id
ORDER BY t.qt DESC NULLS LAST, {sql_whole64('c.category_id')} ASC NULLS LAST, c.category_id ASC,
         c.name ASC NULLS LAST
LIMIT {{k}}
"""
TOP_CATEGORIES_SQL = _TOP_CATEGORIES.replace("{totals}", _PRODUCT_TOTALS)

MOST_ORDERS_CUSTOMER_SQL = f"""
WITH counts AS (
  SELECT customer_id, COUNT(DISTINCT order_id) AS order_count FROM {{purchases}} GROUP BY customer_id
), ranked AS (
  SELECT customer_id, order_count FROM counts
  ORDER BY order_count DESC, {sql_whole64('customer_id')} ASC NULLS LAST, customer_id ASC
  LIMIT {{k}}
)
SELECT r.customer_id, s.name, r.order_count
FROM ranked r JOIN {{shoppers}} s ON r.customer_id = s.customer_id
"""


def _run_sql(spark: SparkSession, template: str, load_date, totals: DataFrame | None = None, **tables) -> DataFrame:
    names = {k: (quote_identifier(v) if isinstance(v, str) else v) for k, v in tables.items()}
    if totals is None:
        return stamp_load_date(spark.sql(template.format(**names)), load_date)
    return stamp_load_date(spark.sql(template.format(**names, totals="{totals}"), totals=totals), load_date)


def top_customers_sql(
    spark: SparkSession, purchases: str, shoppers: str, load_date=None, k: int = 3, totals: DataFrame | None = None
) -> DataFrame:
    """The ``k`` customers with most units, ranking raw ids before joining names (SQL form).

    ``purchases`` and ``shoppers`` are table names. Columns: customer_id, name, qt double, load_date.
    """
    template = TOP_CUSTOMERS_SQL if totals is None else _TOP_CUSTOMERS
    return _run_sql(spark, template, load_date, totals, purchases=purchases, shoppers=shoppers, k=k)


def least_sold_products_sql(
    spark: SparkSession, purchases: str, products: str, load_date=None, k: int = 5, totals: DataFrame | None = None
) -> DataFrame:
    """The ``k`` products with fewest units, ranking raw ids before joining names (SQL form)."""
    template = LEAST_SOLD_PRODUCTS_SQL if totals is None else _LEAST_SOLD_PRODUCTS
    return _run_sql(spark, template, load_date, totals, purchases=purchases, products=products, k=k)


def top_categories_sql(
    spark: SparkSession,
    purchases: str,
    products: str,
    categories: str,
    load_date=None,
    k: int = 3,
    totals: DataFrame | None = None,
) -> DataFrame:
    """The ``k`` categories with most units: totals per product category, names, then the limit (SQL form)."""
    template = TOP_CATEGORIES_SQL if totals is None else _TOP_CATEGORIES
    return _run_sql(
        spark, template, load_date, totals,
        purchases=purchases, products=products, categories=categories, k=k,
    )


def most_orders_customer_sql(
    spark: SparkSession, purchases: str, shoppers: str, load_date=None, k: int = 1
) -> DataFrame:
    """The customer with the most distinct order id texts, ranking before joining names (SQL form)."""
    return _run_sql(spark, MOST_ORDERS_CUSTOMER_SQL, load_date, purchases=purchases, shoppers=shoppers, k=k)


def _ids_as_text(df: DataFrame, column: str) -> DataFrame:
    """Ids of a report as text; numeric ids in plain decimal."""
    return df.select(F.col(column).cast("string").alias("id")).distinct()


def form_differences(pairs: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """For each report, every id either form returns, with where it appears.

    ``pairs`` maps a report name to its (DataFrame form, SQL form) results; the
    id is each result's first column. A NULL id is listed once.
    """
    parts = []
    for report, (frame_form, sql_form) in pairs.items():
        left = _ids_as_text(frame_form, frame_form.columns[0]).withColumn("in_dataframe", F.lit(True))
        right = _ids_as_text(sql_form, sql_form.columns[0]).withColumn("in_sql", F.lit(True))
        joined = left.join(right, left["id"].eqNullSafe(right["id"]), "full")
        parts.append(
            joined.select(
                F.lit(report).alias("report"),
                F.coalesce(left["id"], right["id"]).alias("id"),
                F.coalesce("in_dataframe", F.lit(False)).alias("in_dataframe"),
                F.coalesce("in_sql", F.lit(False)).alias("in_sql"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB statements of the same reports over the landed tables registered under
# their own names, as independent checks; the load date is the jobs' default.
_CHECK_DAY = "DATE '2026-07-01'"

TOP_CUSTOMERS_CHECK_SQL = f"""
SELECT {sql_whole64('p.customer_id')} AS customer_id, s.name,
       CAST(SUM({sql_whole('p.qty')}) AS BIGINT) AS quantity, {_CHECK_DAY} AS load_date
FROM purchase_lines p JOIN shoppers s ON p.customer_id = s.customer_id
GROUP BY 1, 2 ORDER BY quantity DESC NULLS LAST, customer_id ASC NULLS LAST, name ASC NULLS LAST LIMIT 3
"""

LEAST_SOLD_PRODUCTS_CHECK_SQL = f"""
SELECT {sql_whole64('a.product_id')} AS product_id, p.name,
       CAST(SUM({sql_whole('a.qty')}) AS BIGINT) AS quantity, {_CHECK_DAY} AS load_date
FROM purchase_lines a JOIN catalog_products p ON a.product_id = p.product_id
GROUP BY 1, 2 ORDER BY quantity ASC NULLS FIRST, product_id ASC NULLS LAST, name ASC NULLS LAST LIMIT 5
"""

TOP_CATEGORIES_CHECK_SQL = f"""
SELECT c.category_id, c.name, CAST(SUM({sql_whole('a.qty')}) AS BIGINT) AS quantity, {_CHECK_DAY} AS load_date
FROM purchase_lines a JOIN catalog_products p ON a.product_id = p.product_id
JOIN shop_categories c ON p.category_id = c.category_id
GROUP BY 1, 2
ORDER BY quantity DESC NULLS LAST, {sql_whole64('c.category_id')} ASC NULLS LAST, c.category_id ASC, c.name ASC NULLS LAST
LIMIT 3
"""

MOST_ORDERS_CUSTOMER_CHECK_SQL = f"""
SELECT p.customer_id, s.name, COUNT(DISTINCT {sql_whole64('p.order_id')})::BIGINT AS order_count,
       {_CHECK_DAY} AS load_date
FROM purchase_lines p JOIN shoppers s ON p.customer_id = s.customer_id
GROUP BY 1, 2
ORDER BY order_count DESC, {sql_whole64('p.customer_id')} ASC NULLS LAST, p.customer_id ASC, s.name ASC NULLS LAST
LIMIT 1
"""


def _check_sql_form(template: str, **tables) -> str:
    body = template.format(k=tables.pop("k"), **tables)
    return f"SELECT *, {_CHECK_DAY} AS load_date FROM ({body})"


TOP_CUSTOMERS_SQL_CHECK_SQL = _check_sql_form(TOP_CUSTOMERS_SQL, purchases="purchase_lines", shoppers="shoppers", k=3)
LEAST_SOLD_PRODUCTS_SQL_CHECK_SQL = _check_sql_form(
    LEAST_SOLD_PRODUCTS_SQL, purchases="purchase_lines", products="catalog_products", k=5)
TOP_CATEGORIES_SQL_CHECK_SQL = _check_sql_form(
    TOP_CATEGORIES_SQL, purchases="purchase_lines", products="catalog_products", categories="shop_categories", k=3)
MOST_ORDERS_CUSTOMER_SQL_CHECK_SQL = _check_sql_form(
    MOST_ORDERS_CUSTOMER_SQL, purchases="purchase_lines", shoppers="shoppers", k=1)


def _form_diff_check_sql() -> str:
    pairs = {
        "customers": (TOP_CUSTOMERS_CHECK_SQL, TOP_CUSTOMERS_SQL_CHECK_SQL, "customer_id"),
        "products": (LEAST_SOLD_PRODUCTS_CHECK_SQL, LEAST_SOLD_PRODUCTS_SQL_CHECK_SQL, "product_id"),
        "categories": (TOP_CATEGORIES_CHECK_SQL, TOP_CATEGORIES_SQL_CHECK_SQL, "category_id"),
        "most_orders": (MOST_ORDERS_CUSTOMER_CHECK_SQL, MOST_ORDERS_CUSTOMER_SQL_CHECK_SQL, "customer_id"),
    }
    parts = []
    for report, (frame_sql, sql_sql, key) in pairs.items():
        parts.append(f"""
SELECT '{report}' AS report, COALESCE(a.id, b.id) AS id, COALESCE(a.f, false) AS in_dataframe,
       COALESCE(b.f, false) AS in_sql
FROM (SELECT DISTINCT CAST({key} AS VARCHAR) AS id, true AS f FROM ({frame_sql})) a
FULL OUTER JOIN (SELECT DISTINCT CAST({key} AS VARCHAR) AS id, true AS f FROM ({sql_sql})) b
ON a.id IS NOT DISTINCT FROM b.id""")
    return " UNION ALL ".join(parts)


REPORT_FORM_DIFF_CHECK_SQL = _form_diff_check_sql()
