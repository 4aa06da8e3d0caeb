"""Data-quality jobs over the purchase lines and their feeds.

The feeds are untyped and unchecked: repeated rows, ids spelled several ways
(``0123`` and ``123``), orphans, unreadable quantities. These jobs measure and
isolate that dirt without changing the data the reports read.

Lookups of a line's shopper or product are done against the *distinct* id sets
of the dimension feeds, so the join never multiplies lines, and counts that
only need totals are taken per id text before the lookup so a hot id costs one
row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.numbers import (
    decimal_number,
    plain_id,
    sql_decimal,
    sql_plain_id,
    sql_whole,
    whole_number,
)

PURCHASE_COLUMNS = ["order_id", "customer_id", "product_id", "qty"]


def _known_ids(dim: DataFrame, key: str, flag: str) -> DataFrame:
    return dim.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def normalize_purchase_ids(purchases: DataFrame) -> DataFrame:
    """Each distinct raw order, customer and product id text with the number it spells and a collision flag."""
    kinds = [("order", "order_id"), ("customer", "customer_id"), ("product", "product_id")]
    # One scan: each line yields its three ids, deduplicated with a map-side combine.
    ids = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(col).alias("raw_id")) for kind, col in kinds])
    raw = (
        purchases.select(F.explode(ids).alias("i"))
        .select("i.kind", "i.raw_id")
        .where(F.col("raw_id").isNotNull())
        .distinct()
    )
    valued = raw.withColumn("value", plain_id("raw_id"))
    # Ids that spell no number never collide; keeping them out of the join
    # keeps their NULL value from piling up in one join partition.
    numeric = valued.where(F.col("value").isNotNull())
    spellings = numeric.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("_n"))
    collisions = numeric.join(spellings, ["kind", "value"]).select(
        "kind", "raw_id", "value", (F.col("_n") > 1).alias("collides")
    )
    others = valued.where(F.col("value").isNull()).select("kind", "raw_id", "value", F.lit(False).alias("collides"))
    return collisions.unionByName(others)


NORMALIZE_PURCHASE_IDS_SQL = f"""
WITH raw AS (
  SELECT DISTINCT 'order' AS kind, order_id AS raw_id FROM purchase_lines WHERE order_id IS NOT NULL
  UNION SELECT DISTINCT 'customer', customer_id FROM purchase_lines WHERE customer_id IS NOT NULL
  UNION SELECT DISTINCT 'product', product_id FROM purchase_lines WHERE product_id IS NOT NULL
), v AS (SELECT kind, raw_id, {sql_plain_id('raw_id')} AS value FROM raw)
SELECT kind, raw_id, value,
       COALESCE(value IS NOT NULL AND COUNT(*) OVER (PARTITION BY kind, value) > 1, false) AS collides
FROM v
"""


def _metric_rows(df: DataFrame, names: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    return df.selectExpr(f"stack({len(names)}, {pairs}) AS (metric, value)")


def purchase_data_quality(purchases: DataFrame, shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per kind of dirt in the purchase lines, with how many lines show it.

    The lines are grouped once on all four columns (each distinct line with its
    copy count). Every metric is a function of the four columns, so it is
    counted per distinct line and weighted by copies; the orphan counts regroup
    the same distinct lines by customer and by product. All branches read the
    one shuffle of the purchase lines, which Spark reuses across the plan.
    """
    distinct = purchases.groupBy(*PURCHASE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    q_int = whole_number("qty")
    q_num = decimal_number("qty")
    n = F.col("_n")

    def weighted(cond, name):
        return F.sum(F.when(cond, n).otherwise(0)).alias(name)

    per_line = distinct.agg(
        F.sum(n).alias("lines"),
        F.sum(n - 1).alias("exact_repeats"),
        weighted(F.col("order_id").isNull(), "order_null"),
        weighted(F.col("customer_id").isNull(), "customer_null"),
        weighted(F.col("product_id").isNull(), "product_null"),
        weighted(F.col("qty").isNull(), "qty_null"),
        weighted(F.col("qty").isNotNull() & q_int.isNull(), "qty_unreadable"),
        weighted(q_int.isNotNull() & ~q_num.eqNullSafe(q_int.cast("double")), "qty_fraction"),
        weighted(q_int <= 0, "qty_not_positive"),
    )

    def orphans(key: str, dim: DataFrame, name: str) -> DataFrame:
        # No filter before regrouping: it would be pushed below the shared
        # aggregation and stop the branches from sharing its shuffle.
        per_id = distinct.groupBy(key).agg(F.sum(n).alias("_n"))
        looked_up = per_id.join(_known_ids(dim, key, "_known"), key, "left")
        orphan = F.col(key).isNotNull() & F.col("_known").isNull()
        return looked_up.agg(F.sum(F.when(orphan, F.col("_n")).otherwise(0)).alias(name))

    parts = [
        _metric_rows(per_line, ["lines", "exact_repeats", "order_null", "customer_null", "product_null",
                                "qty_null", "qty_unreadable", "qty_fraction", "qty_not_positive"]),
        _metric_rows(orphans("customer_id", shoppers, "customer_orphan"), ["customer_orphan"]),
        _metric_rows(orphans("product_id", products, "product_orphan"), ["product_orphan"]),
    ]
    return reduce(DataFrame.unionByName, parts).select("metric", F.coalesce("value", F.lit(0)).alias("value"))


_QI = sql_whole("qty")
_QN = sql_decimal("qty")

PURCHASE_DATA_QUALITY_SQL = f"""
WITH p AS (SELECT *, {_QI} AS qi, {_QN} AS qn FROM purchase_lines),
m AS (
  SELECT COUNT(*) AS lines,
    COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT order_id, customer_id, product_id, qty FROM purchase_lines)) AS exact_repeats,
    COUNT(*) FILTER (WHERE order_id IS NULL) AS order_null,
    COUNT(*) FILTER (WHERE customer_id IS NULL) AS customer_null,
    COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)) AS customer_orphan,
    COUNT(*) FILTER (WHERE product_id IS NULL) AS product_null,
    COUNT(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM catalog_products WHERE product_id IS NOT NULL)) AS product_orphan,
    COUNT(*) FILTER (WHERE qty IS NULL) AS qty_null,
    COUNT(*) FILTER (WHERE qty IS NOT NULL AND qi IS NULL) AS qty_unreadable,
    COUNT(*) FILTER (WHERE qi IS NOT NULL AND qn IS DISTINCT FROM CAST(qi AS DOUBLE)) AS qty_fraction,
    COUNT(*) FILTER (WHERE qi <= 0) AS qty_not_positive
  FROM p)
SELECT metric, CAST(value AS BIGINT) AS value FROM m UNPIVOT (value FOR metric IN (
  lines, exact_repeats, order_null, customer_null, customer_orphan, product_null, product_orphan,
  qty_null, qty_unreadable, qty_fraction, qty_not_positive))
"""


def _lookup_key(key: str) -> Column:
    """The id as join key; a NULL id, which can never match, becomes a spread-out value no id can equal."""
    spread = F.concat(F.lit("\u0000"), F.pmod(F.xxhash64(*PURCHASE_COLUMNS), F.lit(4096)).cast("string"))
    return F.coalesce(F.col(key), spread)


def quarantine_orphan_purchases(purchases: DataFrame, shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """Purchase lines whose buyer or product is missing from the feeds, with reason 'customer', 'product' or 'both'.

    Every line is kept through two left joins, so NULL ids are given distinct
    never-matching join keys (a NUL character and a hash bucket, which feed ids do
    not hold): otherwise all of them would meet in one task.
    """
    known_c = _known_ids(shoppers, "customer_id", "_c").withColumnRenamed("customer_id", "_ck")
    known_p = _known_ids(products, "product_id", "_p").withColumnRenamed("product_id", "_pk")
    looked_up = (
        purchases.select(*PURCHASE_COLUMNS, _lookup_key("customer_id").alias("_ck"), _lookup_key("product_id").alias("_pk"))
        .join(known_c, "_ck", "left")
        .join(known_p, "_pk", "left")
    )
    reason = (
        F.when(F.col("_c").isNull() & F.col("_p").isNull(), "both")
        .when(F.col("_c").isNull(), "customer")
        .when(F.col("_p").isNull(), "product")
    )
    return looked_up.select(*PURCHASE_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


QUARANTINE_ORPHAN_PURCHASES_SQL = """
WITH p AS (
  SELECT order_id, customer_id, product_id, qty,
         customer_id IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL) AS c_ok,
         product_id IN (SELECT product_id FROM catalog_products WHERE product_id IS NOT NULL) AS p_ok
  FROM purchase_lines)
SELECT order_id, customer_id, product_id, qty,
       CASE WHEN NOT COALESCE(c_ok, false) AND NOT COALESCE(p_ok, false) THEN 'both'
            WHEN NOT COALESCE(c_ok, false) THEN 'customer' ELSE 'product' END AS reason
FROM p WHERE NOT COALESCE(c_ok, false) OR NOT COALESCE(p_ok, false)
"""


def dedupe_purchase_lines(purchases: DataFrame) -> DataFrame:
    """One row per distinct purchase line (NULL equal to NULL) with how many copies arrived.

    Few lines are copies, so counting them where they are read would only hold nearly
    every line of a file in one task. They are dealt out first and counted there.
    """
    dealt = purchases.select(*PURCHASE_COLUMNS).repartition(*PURCHASE_COLUMNS)
    return dealt.groupBy(*PURCHASE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


DEDUPE_PURCHASE_LINES_SQL = """
SELECT order_id, customer_id, product_id, qty, COUNT(*)::BIGINT AS copies
FROM purchase_lines GROUP BY ALL
"""


def feed_row_counts(feeds: dict[str, DataFrame], log_lines: DataFrame | None = None) -> DataFrame:
    """Rows per feed, repeats and NULLs counted; for the till log, data lines (all but each file's line 1)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in feeds.items()]
    if log_lines is not None:
        parts.append(
            log_lines.where(F.col("line_no") > 1)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit("order_log_lines").alias("table_name"), "rows")
        )
    return reduce(DataFrame.unionByName, parts)


FEED_ROW_COUNTS_SQL = """
SELECT 'purchase_lines' AS table_name, COUNT(*)::BIGINT AS rows FROM purchase_lines
UNION ALL SELECT 'shoppers', COUNT(*) FROM shoppers
UNION ALL SELECT 'catalog_products', COUNT(*) FROM catalog_products
UNION ALL SELECT 'shop_categories', COUNT(*) FROM shop_categories
UNION ALL SELECT 'order_log_lines', COUNT(*) FROM order_log_lines WHERE line_no > 1
"""


def compare_multisets(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Row-multiset difference of two tables with the same columns (NULL equal to NULL).

    One row: input_rows, read_rows, missing (expected rows not in actual,
    counting repeats) and extra (actual rows not expected). One shuffle: both
    sides are tagged, unioned and dealt out by every column before they are grouped,
    so that no task holds all rows of the files it reads.
    """
    cols = expected.columns
    tagged = expected.select(*cols, F.lit(1).alias("_e"), F.lit(0).alias("_a")).unionByName(
        actual.select(*cols, F.lit(0).alias("_e"), F.lit(1).alias("_a"))
    )
    per_row = tagged.repartition(*cols).groupBy(*cols).agg(F.sum("_e").alias("_e"), F.sum("_a").alias("_a"))
    return per_row.agg(
        F.sum("_e").cast("bigint").alias("input_rows"),
        F.sum("_a").cast("bigint").alias("read_rows"),
        F.sum(F.greatest(F.col("_e") - F.col("_a"), F.lit(0))).cast("bigint").alias("missing"),
        F.sum(F.greatest(F.col("_a") - F.col("_e"), F.lit(0))).cast("bigint").alias("extra"),
    )
