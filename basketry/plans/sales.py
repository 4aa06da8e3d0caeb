"""Sales analytics over the purchase-line feed and its dimensions.

All inputs are text feeds (see ``basketry.sources``); ids are compared as exact
text unless a function says otherwise, and quantities are read with the
lenient readings of :mod:`basketry.functions.numbers`.

Scale notes. Purchase lines are the one large table, and a single customer or
product can own a large share of them. Totals are therefore computed per raw id
text before any join (partial aggregation collapses a hot id inside each task),
and dimensions are joined to those totals. Distinct counts use Spark's
two-phase plan, whose first shuffle is on (group, value) and so spreads a hot
group. Each ``*_SQL`` constant states the same result in DuckDB SQL over the
tables registered under their own names; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.numbers import (
    decimal_number,
    sql_decimal,
    sql_whole,
    sql_whole64,
    whole_number,
    whole_number64,
)
from basketry.operators.ranking import (
    ascending,
    largest_first,
    number_rows,
    smallest_first,
    top_per_group,
    top_rows,
    with_position,
)
from basketry.plans.reports import category_units, rank_customers
from basketry.session import run_folder
from basketry.sinks.publish import stamp_load_date

_INT_QTY = sql_whole("qty")
_NUM_QTY = sql_decimal("qty")


# --- per customer -----------------------------------------------------------------

def customer_purchase_totals(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per customer id text (NULL a group): lines, units, distinct orders, and whether the shopper exists."""
    totals = purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(whole_number("qty")).alias("units"),
        F.count_distinct("order_id").alias("orders"),
    )
    known = shoppers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    known = known.withColumn("known", F.lit(True))
    return totals.join(known, "customer_id", "left").select(
        "customer_id", "lines", "units", "orders", F.coalesce("known", F.lit(False)).alias("known")
    )


CUSTOMER_PURCHASE_TOTALS_SQL = f"""
SELECT p.customer_id, COUNT(*)::BIGINT AS lines, CAST(SUM({_INT_QTY}) AS BIGINT) AS units,
       COUNT(DISTINCT p.order_id)::BIGINT AS orders,
       COALESCE(bool_or(p.customer_id IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)), false) AS known
FROM purchase_lines p GROUP BY p.customer_id
"""


def units_per_customer_text(purchases: DataFrame) -> DataFrame:
    """Decimal units per customer id text, NULL a group too."""
    return purchases.groupBy("customer_id").agg(F.sum(decimal_number("qty")).alias("qt"))


UNITS_PER_CUSTOMER_TEXT_SQL = f"SELECT customer_id, SUM({_NUM_QTY}) AS qt FROM purchase_lines GROUP BY customer_id"


def orders_per_customer_text(purchases: DataFrame) -> DataFrame:
    """Distinct orders per customer id text, as order id texts and as numeric order ids."""
    return purchases.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders_text"),
        F.count_distinct(whole_number64("order_id")).alias("orders_num"),
    )


ORDERS_PER_CUSTOMER_TEXT_SQL = f"""
SELECT customer_id, COUNT(DISTINCT order_id)::BIGINT AS orders_text,
       COUNT(DISTINCT {sql_whole64('order_id')})::BIGINT AS orders_num
FROM purchase_lines GROUP BY customer_id
"""


def units_per_product_text(purchases: DataFrame) -> DataFrame:
    """Whole-number units per product id text, NULL a group too."""
    return purchases.groupBy("product_id").agg(F.sum(whole_number("qty")).alias("units"))


UNITS_PER_PRODUCT_TEXT_SQL = (
    f"SELECT product_id, CAST(SUM({_INT_QTY}) AS BIGINT) AS units FROM purchase_lines GROUP BY product_id"
)


def top_customer_ids(purchases: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` customer id texts with the most whole-number units, NULL totals last, with position."""
    totals = purchases.groupBy("customer_id").agg(F.sum(whole_number("qty")).alias("units"))
    order = [largest_first("units"), ascending(whole_number64("customer_id")), ascending("customer_id")]
    return with_position(totals, order, k).select("customer_id", "units", "position")


TOP_CUSTOMER_IDS_SQL = f"""
SELECT customer_id, units, CAST(row_number() OVER (ORDER BY units DESC NULLS LAST, k64 ASC NULLS LAST,
       customer_id ASC NULLS LAST) AS INTEGER) AS position
FROM (SELECT customer_id, CAST(SUM({_INT_QTY}) AS BIGINT) AS units, {sql_whole64('customer_id')} AS k64
      FROM purchase_lines GROUP BY customer_id)
ORDER BY position LIMIT 3
"""


def bottom_product_ids(purchases: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` product id texts with the fewest whole-number units, NULL totals first, with position."""
    totals = units_per_product_text(purchases)
    order = [smallest_first("units"), ascending(whole_number64("product_id")), ascending("product_id")]
    return with_position(totals, order, k).select("product_id", "units", "position")


BOTTOM_PRODUCT_IDS_SQL = f"""
SELECT product_id, units, CAST(row_number() OVER (ORDER BY units ASC NULLS FIRST, k64 ASC NULLS LAST,
       product_id ASC NULLS LAST) AS INTEGER) AS position
FROM (SELECT product_id, CAST(SUM({_INT_QTY}) AS BIGINT) AS units, {sql_whole64('product_id')} AS k64
      FROM purchase_lines GROUP BY product_id)
ORDER BY position LIMIT 5
"""


def quantity_readings(purchases: DataFrame) -> DataFrame:
    """Each distinct quantity text with its lenient whole-number and decimal readings."""
    return purchases.select("qty").distinct().select(
        "qty", whole_number("qty").alias("as_int"), decimal_number("qty").alias("as_double")
    )


QUANTITY_READINGS_SQL = f"SELECT DISTINCT qty, {_INT_QTY} AS as_int, {_NUM_QTY} AS as_double FROM purchase_lines"


def rank_all_customers(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Every (customer id, name) group of the top-customers report with its position in the full ranking."""
    groups = rank_customers(purchases, shoppers)
    order = [largest_first("quantity"), ascending("customer_id"), ascending("name")]
    return number_rows(groups, order, "position").select("customer_id", "name", "quantity", "position")


_CUSTOMER_GROUPS_SQL = f"""
SELECT {sql_whole64('p.customer_id')} AS customer_id, s.name, CAST(SUM({sql_whole('p.qty')}) AS BIGINT) AS quantity
FROM purchase_lines p JOIN shoppers s ON p.customer_id = s.customer_id
GROUP BY 1, 2
"""

RANK_ALL_CUSTOMERS_SQL = f"""
SELECT customer_id, name, quantity,
       row_number() OVER (ORDER BY quantity DESC NULLS LAST, customer_id ASC NULLS LAST, name ASC NULLS LAST) AS position
FROM ({_CUSTOMER_GROUPS_SQL})
"""


def top_customers_with_ties(purchases: DataFrame, shoppers: DataFrame, k: int = 3) -> DataFrame:
    """Customer groups ranked in the top ``k`` by units, keeping everyone tied at the cutoff.

    rank = 1 + number of groups with strictly more units. A group ranks within
    the top ``k`` exactly when its units reach the ``k``-th largest value, so
    the cutoff is found with a bounded top-k and applied as a filter.
    """
    groups = rank_customers(purchases, shoppers).where(F.col("quantity").isNotNull())
    # The groups feed both the cutoff and the filter: write them once to the
    # shared folder rather than aggregating the purchase lines twice.
    cut_to = run_folder(groups.sparkSession, "ties")
    groups.write.parquet(cut_to)
    groups = groups.sparkSession.read.schema(groups.schema).parquet(cut_to)
    cutoff = top_rows(groups.select("quantity"), [F.col("quantity").desc()], k).agg(F.min("quantity"))
    kept = groups.where(F.col("quantity") >= cutoff.scalar())
    # The kept groups have at most ``k`` different totals. These few are ranked,
    # and however many groups are tied at one of them look their rank up.
    above = Window.orderBy(F.col("quantity").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = kept.groupBy("quantity").agg(F.count(F.lit(1)).alias("tied")).select(
        "quantity", (F.coalesce(F.sum("tied").over(above), F.lit(0)) + 1).cast("int").alias("rank")
    )
    return kept.join(ranks, "quantity").select("customer_id", "name", "quantity", "rank")


TOP_CUSTOMERS_WITH_TIES_SQL = f"""
SELECT customer_id, name, quantity, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (ORDER BY quantity DESC) AS rnk
  FROM ({_CUSTOMER_GROUPS_SQL}) WHERE quantity IS NOT NULL)
WHERE rnk <= 3
"""


def repeat_purchase_rate(purchases: DataFrame) -> DataFrame:
    """Buyers, buyers with at least two distinct orders, and their share."""
    per_customer = (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    return per_customer.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("orders") >= 2, True)).alias("repeat_customers"),
    ).withColumn("rate", F.try_divide(F.col("repeat_customers").cast("double"), F.col("customers")))


REPEAT_PURCHASE_RATE_SQL = """
SELECT COUNT(*)::BIGINT AS customers, COUNT(*) FILTER (WHERE orders >= 2)::BIGINT AS repeat_customers,
       CASE WHEN COUNT(*) = 0 THEN NULL ELSE (COUNT(*) FILTER (WHERE orders >= 2))::DOUBLE / COUNT(*) END AS rate
FROM (SELECT customer_id, COUNT(DISTINCT order_id) AS orders FROM purchase_lines
      WHERE customer_id IS NOT NULL GROUP BY customer_id)
"""


# --- per product and category -----------------------------------------------------

def product_sales_totals(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and units for every catalogued product id, unsold ones with zero."""
    per_text = (
        purchases.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(whole_number("qty")).alias("units"))
    )
    ids = products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    joined = ids.join(per_text, "product_id", "left")
    return joined.select(
        "product_id",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.when(F.col("lines").isNull(), F.lit(0).cast("bigint")).otherwise(F.col("units")).alias("units"),
    )


PRODUCT_SALES_TOTALS_SQL = f"""
WITH ids AS (SELECT DISTINCT product_id FROM catalog_products WHERE product_id IS NOT NULL),
t AS (SELECT product_id, COUNT(*) AS lines, SUM({_INT_QTY}) AS units FROM purchase_lines GROUP BY product_id)
SELECT i.product_id, COALESCE(t.lines, 0)::BIGINT AS lines,
       CASE WHEN t.lines IS NULL THEN 0 ELSE CAST(t.units AS BIGINT) END AS units
FROM ids i LEFT JOIN t ON i.product_id = t.product_id
"""


def unsold_products(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct catalogue rows whose product id text no purchase line names."""
    sold = purchases.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    catalog = products.select("product_id", "name", "category_id").where(F.col("product_id").isNotNull())
    return catalog.distinct().join(sold, "product_id", "left_anti")


UNSOLD_PRODUCTS_SQL = """
SELECT DISTINCT product_id, name, category_id FROM catalog_products c
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM purchase_lines p WHERE p.product_id = c.product_id)
"""


def category_sales_share(purchases: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Units per (category id, name) and each one's share of all categorised units."""
    units = category_units(purchases, products, categories).withColumnRenamed("quantity", "units")
    # One row per category of the category feed, a small fixed table: the
    # grand total is a window over all of them, computed in the same pass.
    total = F.sum("units").over(Window.partitionBy())
    return units.select(
        "category_id", "name", "units", F.try_divide(F.col("units").cast("double"), total).alias("share")
    )


_CATEGORY_UNITS_SQL = f"""
SELECT c.category_id, c.name, CAST(SUM({sql_whole('a.qty')}) AS BIGINT) AS units
FROM purchase_lines a JOIN catalog_products p ON a.product_id = p.product_id
JOIN shop_categories c ON p.category_id = c.category_id
GROUP BY c.category_id, c.name
"""

CATEGORY_SALES_SHARE_SQL = f"""
SELECT category_id, name, units, units::DOUBLE / NULLIF(SUM(units) OVER (), 0) AS share
FROM ({_CATEGORY_UNITS_SQL})
"""


def top_customers_per_category(purchases: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """Within each product category, the ``k`` customers with the most units, with their position.

    Lines are dealt out by product and customer before they are added up. Most pairs come
    once, so a sum where the lines are read would hold nearly every line of a file in one task.
    """
    lines = (
        purchases.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .select("product_id", "customer_id", whole_number("qty").alias("units"))
        .repartition("product_id", "customer_id")
    )
    joined = lines.join(products.select("product_id", "category_id"), "product_id").where(
        F.col("category_id").isNotNull()
    )
    groups = joined.groupBy("category_id", "customer_id").agg(F.sum("units").alias("units"))
    order = [largest_first("units"), ascending(whole_number64("customer_id")), ascending("customer_id")]
    ranked = top_per_group(groups, ["category_id"], order, k, spread_by=["customer_id"])
    return ranked.select("category_id", "position", "customer_id", "units")


TOP_CUSTOMERS_PER_CATEGORY_SQL = f"""
SELECT category_id, CAST(position AS INTEGER) AS position, customer_id, units FROM (
  SELECT category_id, customer_id, units,
         row_number() OVER (PARTITION BY category_id ORDER BY units DESC NULLS LAST, k64 ASC NULLS LAST,
                            customer_id ASC) AS position
  FROM (SELECT p.category_id, a.customer_id, CAST(SUM({sql_whole('a.qty')}) AS BIGINT) AS units,
               {sql_whole64('a.customer_id')} AS k64
        FROM purchase_lines a JOIN catalog_products p ON a.product_id = p.product_id
        WHERE p.category_id IS NOT NULL AND a.customer_id IS NOT NULL
        GROUP BY p.category_id, a.customer_id))
WHERE position <= 3
"""


def category_product_rollup(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Units per (category, product), per category, and overall, marked by ``level``."""
    per_text = purchases.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum(whole_number("qty")).alias("units")
    )
    joined = per_text.join(products.select("product_id", "category_id"), "product_id")
    rolled = joined.rollup("category_id", "product_id").agg(
        F.sum("units").alias("units"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "product").otherwise("category")
    parts = rolled.where(F.col("_gid") < 3).select(level.alias("level"), "category_id", "product_id", "units")
    # A rollup of no rows has no total; an aggregate without keys always has one.
    nothing = F.lit(None).cast("string")
    whole = parts.where(F.col("level") == "category").agg(F.sum("units").alias("units"))
    return parts.unionByName(
        whole.select(F.lit("all").alias("level"), nothing.alias("category_id"), nothing.alias("product_id"), "units")
    )


CATEGORY_PRODUCT_ROLLUP_SQL = f"""
SELECT CASE GROUPING(p.category_id, a.product_id) WHEN 0 THEN 'product' WHEN 1 THEN 'category' ELSE 'all' END AS level,
       p.category_id, a.product_id, CAST(SUM({sql_whole('a.qty')}) AS BIGINT) AS units
FROM purchase_lines a JOIN catalog_products p ON a.product_id = p.product_id
GROUP BY ROLLUP (p.category_id, a.product_id)
"""


def order_basket_sizes(purchases: DataFrame) -> DataFrame:
    """Per order id text: lines, distinct products and units."""
    return (
        purchases.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("product_id").alias("products"),
            F.sum(whole_number("qty")).alias("units"),
        )
    )


ORDER_BASKET_SIZES_SQL = f"""
SELECT order_id, COUNT(*)::BIGINT AS lines, COUNT(DISTINCT product_id)::BIGINT AS products,
       CAST(SUM({_INT_QTY}) AS BIGINT) AS units
FROM purchase_lines WHERE order_id IS NOT NULL GROUP BY order_id
"""


# --- row-level projections and joins ------------------------------------------------

def select_alias(purchases: DataFrame) -> DataFrame:
    """Purchase lines as order_id, buyer_id, product_id and whole-number units."""
    return purchases.select(
        "order_id",
        F.col("customer_id").alias("buyer_id"),
        "product_id",
        whole_number("qty").alias("units"),
    )


SELECT_ALIAS_SQL = f"SELECT order_id, customer_id AS buyer_id, product_id, {_INT_QTY} AS units FROM purchase_lines"


def with_manager(df: DataFrame, manager_id: int = 1) -> DataFrame:
    """Adds the constant 32-bit ``manager_id``."""
    return df.withColumn("manager_id", F.lit(manager_id).cast("int"))


WITH_MANAGER_SQL = "SELECT order_id, customer_id, product_id, qty, 1::INTEGER AS manager_id FROM purchase_lines"


def with_load_date(df: DataFrame, load_date: dt.date | str | None = None) -> DataFrame:
    """Stamps every row with the run's load date (today when not given, fixed once per plan)."""
    return stamp_load_date(df, load_date)


def lines_with_shopper(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Each purchase line with the name of every shopper row of equal customer id text."""
    return purchases.select("order_id", "customer_id", "product_id", "qty").join(
        shoppers.select("customer_id", "name"), "customer_id"
    ).select("order_id", "customer_id", "product_id", "qty", "name")


LINES_WITH_SHOPPER_SQL = """
SELECT p.order_id, p.customer_id, p.product_id, p.qty, s.name
FROM purchase_lines p JOIN shoppers s ON p.customer_id = s.customer_id
"""


def lines_with_product_and_category(purchases: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Purchase lines joined to their products and those to their categories."""
    prod = products.select("product_id", "category_id", F.col("name").alias("product_name"))
    cat = categories.select("category_id", F.col("name").alias("category_name"))
    return (
        purchases.select("order_id", "customer_id", "product_id", "qty")
        .join(prod, "product_id")
        .join(cat, "category_id")
        .select("order_id", "customer_id", "product_id", "qty", "category_id", "product_name", "category_name")
    )


LINES_WITH_PRODUCT_AND_CATEGORY_SQL = """
SELECT a.order_id, a.customer_id, a.product_id, a.qty, p.category_id, p.name AS product_name, c.name AS category_name
FROM purchase_lines a JOIN catalog_products p ON a.product_id = p.product_id
JOIN shop_categories c ON p.category_id = c.category_id
"""


def lines_with_category_name(purchases: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """product_id, category_id, the category's name and qty; each join key once, the product's name dropped."""
    joined = purchases.join(products, "product_id").drop(products["name"]).join(categories, "category_id")
    return joined.select("product_id", "category_id", categories["name"], "qty")


LINES_WITH_CATEGORY_NAME_SQL = """
SELECT a.product_id, p.category_id, c.name, a.qty
FROM purchase_lines a JOIN catalog_products p ON a.product_id = p.product_id
JOIN shop_categories c ON p.category_id = c.category_id
"""


def category_decimal_totals(purchases: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Category names joined to decimal unit totals per product category id; no limit."""
    per_product = (
        purchases.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum(decimal_number("qty")).alias("qt"))
    )
    totals = (
        per_product.join(products.select("product_id", "category_id"), "product_id")
        .groupBy("category_id")
        .agg(F.sum("qt").alias("qt"))
    )
    return categories.select("category_id", "name").join(totals, "category_id").select("category_id", "name", "qt")


CATEGORY_DECIMAL_TOTALS_SQL = f"""
SELECT c.category_id, c.name, t.qt FROM shop_categories c JOIN (
  SELECT p.category_id, SUM({sql_decimal('a.qty')}) AS qt
  FROM purchase_lines a JOIN catalog_products p ON a.product_id = p.product_id GROUP BY p.category_id) t
ON c.category_id = t.category_id
"""


def most_bought_product_names(purchases: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Names of the ``k`` product ids with the most purchase lines, ranked before the name lookup."""
    lines = purchases.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines")
    )
    order = [largest_first("lines"), ascending(whole_number64("product_id")), ascending("product_id")]
    top = top_rows(lines, order, k)
    return top.join(products.select("product_id", "name"), "product_id").select("product_id", "name", "lines")


MOST_BOUGHT_PRODUCT_NAMES_SQL = f"""
WITH t AS (SELECT product_id, COUNT(*)::BIGINT AS lines FROM purchase_lines WHERE product_id IS NOT NULL
           GROUP BY product_id
           ORDER BY lines DESC, {sql_whole64('product_id')} ASC NULLS LAST, product_id ASC LIMIT 10)
SELECT t.product_id, p.name, t.lines FROM t JOIN catalog_products p ON t.product_id = p.product_id
"""
