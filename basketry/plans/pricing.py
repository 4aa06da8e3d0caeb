"""Prices over time, and purchase lines valued at the price of their day.

The price feed names a product, the first day of a price and the price, all as
text. Ids compare as the whole numbers they spell, so ``'0123'`` is order 123.

Scale notes. The price feed, the catalogue and the till log are reduced to one row
per product and day, per product and per order before any join, so repeated rows
never multiply a purchase line. Lines are joined to their order first and then to
one row per product with its category and price history, in which the day is looked
up. Lines without an id are dealt over all partitions, and adaptive execution splits
the partition of a hot product. Each ``*_SQL`` constant states the same
result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.numbers import plain_id, sql_plain_id, sql_whole, whole_number
from basketry.plans.orderlog import LOG_ROWS_SQL, log_rows

#: One to eight digits and up to two decimals, between optional spaces.
PRICE_PATTERN = r"^ *([0-9]{1,8}([.][0-9]{1,2})?) *\z"
DAY_PATTERN = r"^ *([0-9]{4}-[0-9]{2}-[0-9]{2}) *\z"

MART_COLUMNS = [
    "order_id", "customer_id", "product_id", "ordered_at", "category_id", "units", "unit_price", "revenue",
]


# --- price periods ----------------------------------------------------------------

def read_prices(prices: DataFrame) -> DataFrame:
    """Each price row as given (``row``), its typed values, and the ``reason`` if it is invalid.

    Reasons are 'bad_product', 'bad_day' and 'bad_price', the first that applies.
    """
    day = F.regexp_extract("valid_from", DAY_PATTERN, 1).try_cast("date")
    typed = prices.select(
        F.struct(*(F.col(f"`{c}`") for c in prices.columns)).alias("row"),
        plain_id("product_id").alias("product_id"),
        F.when(day >= F.lit("0001-01-01").cast("date"), day).alias("valid_from"),
        F.regexp_extract("unit_price", PRICE_PATTERN, 1).try_cast("decimal(10,2)").alias("unit_price"),
    )
    reason = (
        F.when(F.col("product_id").isNull(), "bad_product")
        .when(F.col("valid_from").isNull(), "bad_day")
        .when(F.col("unit_price").isNull(), "bad_price")
    )
    return typed.withColumn("reason", reason)


def invalid_prices(prices: DataFrame) -> DataFrame:
    """Price rows that name no product, real day or price, unchanged, with the reason."""
    return read_prices(prices).where(F.col("reason").isNotNull()).select("row.*", "reason")


def price_periods(prices: DataFrame) -> DataFrame:
    """The longest periods in which a product's price stays the same.

    ``valid_to`` is the first day of the next period, NULL for the last one. Of
    several prices for one day the lowest counts; invalid rows are left out.
    """
    daily = (
        read_prices(prices)
        .where(F.col("reason").isNull())
        .groupBy("product_id", "valid_from")
        .agg(F.min("unit_price").alias("unit_price"))
    )
    by_day = Window.partitionBy("product_id").orderBy("valid_from")
    changes = daily.withColumn("before", F.lag("unit_price").over(by_day)).where(
        F.col("before").isNull() | (F.col("before") != F.col("unit_price"))
    )
    return changes.select(
        "product_id", "valid_from", F.lead("valid_from").over(by_day).alias("valid_to"), "unit_price"
    )


_PERIODS_SQL = f"""
typed AS (
  SELECT {sql_plain_id('product_id')} AS product_id,
         CASE WHEN regexp_full_match(valid_from, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} *')
              THEN TRY_CAST(trim(valid_from, ' ') AS DATE) END AS valid_from,
         CASE WHEN regexp_full_match(unit_price, ' *[0-9]{{1,8}}([.][0-9]{{1,2}})? *')
              THEN CAST(trim(unit_price, ' ') AS DECIMAL(10,2)) END AS unit_price
  FROM product_prices
), daily AS (
  SELECT product_id, valid_from, MIN(unit_price) AS unit_price FROM typed
  WHERE product_id IS NOT NULL AND valid_from >= DATE '0001-01-01' AND unit_price IS NOT NULL GROUP BY ALL
), changes AS (
  SELECT * FROM daily
  QUALIFY lag(unit_price) OVER (PARTITION BY product_id ORDER BY valid_from) IS DISTINCT FROM unit_price
), periods AS (
  SELECT product_id, valid_from,
         lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to, unit_price
  FROM changes
)"""

PRICE_PERIODS_SQL = f"WITH {_PERIODS_SQL} SELECT * FROM periods"


# --- priced purchase lines ---------------------------------------------------------

#: Powers of two that add up to more days than the calendar has.
_STEPS = [2**n for n in range(21, -1, -1)]


def price_on(history: str, day: Column) -> Column:
    """The price valid on ``day``: NULL before the first one.

    ``history`` names an array of (valid_from, unit_price) in order of time, which
    a binary search goes through.
    """
    def further(before: Column, step: Column) -> Column:
        return F.when(F.get(history, before + step - 1)["valid_from"] <= day, before + step).otherwise(before)

    begun = F.aggregate(F.lit(_STEPS), F.lit(0), further)
    return F.get(history, begun - 1)["unit_price"]


def _spread(key: str) -> Column:
    """``key``, or a number below zero, which no id is, where it is NULL: such lines match nothing and needn't meet."""
    return F.coalesce(key, -1 - F.col("lot"))


#: The typed value of each purchase column.
_TYPED = {"order_id": "order_id", "customer_id": "customer_id", "product_id": "product_id", "qty": "units"}


def _spelled(columns: list[str]) -> Column:
    """The purchase line that the typed values spell."""
    return F.struct(*(F.col(_TYPED[c]).cast("string").alias(c) for c in columns))


def price_lines(purchases: DataFrame, products: DataFrame, log: DataFrame, prices: DataFrame) -> DataFrame:
    """Every purchase line as given (``line``) with its typed values; what can't be found is NULL.

    The order's time is that of the log line that arrived last, the category the
    least one that the catalogue names for the product, and the price the one
    valid on the day of the order.
    """
    given = [F.col(f"`{c}`") for c in purchases.columns]
    lines = purchases.select(
        F.struct(*given).alias("line"),
        F.pmod(F.xxhash64(*given), F.lit(4096)).alias("lot"),
        plain_id("order_id").alias("order_id"),
        plain_id("customer_id").alias("customer_id"),
        plain_id("product_id").alias("product_id"),
        whole_number("qty").alias("units"),
    )
    lacking = F.col("order_id").isNull() | F.col("product_id").isNull()
    lines = lines.withColumn("lot", F.when(lacking, F.col("lot")))
    # Most lines are what their typed values spell; only the text of others goes through the joins.
    rebuilt = all(c in _TYPED and kind == "string" for c, kind in purchases.dtypes)
    if rebuilt:
        lines = lines.withColumn("line", F.when(~F.col("line").eqNullSafe(_spelled(purchases.columns)), F.col("line")))
    arrival = F.struct("source_file", "line_no")
    times = (
        log_rows(log)
        .withColumn("order_id", plain_id("order_id"))
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max_by("ordered_ts", arrival).alias("ordered_at"))
        .withColumnRenamed("order_id", "timed_order")
    )
    categories = (
        products.select(plain_id("product_id").alias("product_id"), plain_id("category_id").alias("category_id"))
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.min("category_id").alias("category_id"))
    )
    histories = price_periods(prices).groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct("valid_from", "unit_price"))).alias("history")
    )
    known = categories.join(histories, "product_id", "full").withColumnRenamed("product_id", "known_product")
    timed = lines.join(times, _spread("order_id") == F.col("timed_order"), "left")
    priced = timed.join(known, _spread("product_id") == F.col("known_product"), "left").withColumn(
        "unit_price", price_on("history", F.col("ordered_at").cast("date"))
    )
    revenue = (F.col("units") * F.col("unit_price")).cast("decimal(20,2)")
    line = F.coalesce("line", _spelled(purchases.columns)) if rebuilt else F.col("line")
    return priced.withColumn("revenue", revenue).withColumn("line", line).select("line", *MART_COLUMNS)


def sales_lines(priced: DataFrame) -> DataFrame:
    """The lines of :func:`price_lines` that have an order, product, time, units and price."""
    return priced.where(_unusable().isNull()).select(*MART_COLUMNS)


def text_where_needed(priced: DataFrame) -> DataFrame:
    """The same lines, without the text (``line``) of those that :func:`sales_lines` takes."""
    return priced.withColumn("line", F.when(_unusable().isNotNull(), F.col("line")))


def unusable_lines(priced: DataFrame) -> DataFrame:
    """All other lines, unchanged, with the first thing they lack as the reason."""
    return priced.withColumn("reason", _unusable()).where(F.col("reason").isNotNull()).select("line.*", "reason")


def _unusable():
    return (
        F.when(F.col("order_id").isNull(), "no_order")
        .when(F.col("product_id").isNull(), "no_product")
        .when(F.col("ordered_at").isNull(), "no_time")
        .when(F.col("units").isNull(), "no_units")
        .when(F.col("unit_price").isNull(), "no_price")
    )


_PRICED_SQL = f"""{LOG_ROWS_SQL}, {_PERIODS_SQL}, times AS (
  SELECT {sql_plain_id('order_id')} AS order_id, ts AS ordered_at FROM rows
  QUALIFY row_number() OVER (PARTITION BY {sql_plain_id('order_id')} ORDER BY source_file DESC, line_no DESC) = 1
), categories AS (
  SELECT {sql_plain_id('product_id')} AS product_id, MIN({sql_plain_id('category_id')}) AS category_id
  FROM catalog_products GROUP BY 1
), lines AS (
  SELECT {sql_plain_id('order_id')} AS order_id, {sql_plain_id('customer_id')} AS customer_id,
         {sql_plain_id('product_id')} AS product_id, {sql_whole('qty')} AS units
  FROM purchase_lines
), priced AS (
  SELECT l.order_id, l.customer_id, l.product_id, t.ordered_at, c.category_id, l.units, p.unit_price,
         CAST(l.units * p.unit_price AS DECIMAL(20,2)) AS revenue
  FROM lines l
  LEFT JOIN times t ON l.order_id = t.order_id
  LEFT JOIN categories c ON l.product_id = c.product_id
  LEFT JOIN periods p ON l.product_id = p.product_id AND CAST(t.ordered_at AS DATE) >= p.valid_from
       AND (p.valid_to IS NULL OR CAST(t.ordered_at AS DATE) < p.valid_to)
)"""

SALES_LINES_SQL = f"""WITH {_PRICED_SQL}
SELECT * FROM priced
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND ordered_at IS NOT NULL
  AND units IS NOT NULL AND unit_price IS NOT NULL
"""


def order_values(priced: DataFrame) -> DataFrame:
    """Revenue per order and category, and how many lines lack units or a price.

    Lines whose order id is no number are left out; lines without a category form
    a group of their own. Revenue is NULL where no line has both units and price.
    """
    return priced.where(F.col("order_id").isNotNull()).groupBy("order_id", "category_id").agg(
        F.sum("revenue").cast("decimal(30,2)").alias("revenue"),
        F.count_if(F.col("revenue").isNull()).alias("unpriced_lines"),
    )


ORDER_VALUES_SQL = f"""WITH {_PRICED_SQL}
SELECT order_id, category_id, CAST(SUM(revenue) AS DECIMAL(30,2)) AS revenue,
       COUNT(*) FILTER (revenue IS NULL)::BIGINT AS unpriced_lines
FROM priced WHERE order_id IS NOT NULL GROUP BY ALL
"""
