"""Approximate purchase statistics with bounded memory and stated error.

* buyers per product: theta sketches, exact up to some thousand buyers and
  within a few percent beyond;
* most bought products: a frequent-items sketch with 100,000 counters, so each
  estimate is at least the true line count and at most 0.0001 N above;
* basket-size quantiles: ``percentile_approx`` over lines per order with rank
  error at most 0.001 of the number of orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.sketches import distinct_per_group, heavy_hitters, quantiles


def buyers_per_product(purchases: DataFrame) -> DataFrame:
    """Estimated distinct buyer ids per product id."""
    return distinct_per_group(purchases, "product_id", "customer_id", name="buyers")


def most_bought_products(purchases: DataFrame, top: int = 20, counters: int = 100_000) -> DataFrame:
    """The ``top`` product ids by line count, each with an estimate never below its true count."""
    hits = heavy_hitters(purchases, "product_id", top, counters)
    return hits.select("product_id", F.col("estimate").alias("lines_estimate"))


BASKET_QUANTILES = [0.5, 0.9, 0.99]


def basket_size_quantiles(purchases: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Approximate median, 90th and 99th percentile of lines per order id."""
    sizes = purchases.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    q = sizes.agg(quantiles("lines", BASKET_QUANTILES, rank_error).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in BASKET_QUANTILES]).alias("quantile"), F.col("q").alias("lines"))
    return q.select(F.explode(pairs).alias("p")).select(
        F.col("p.quantile").alias("quantile"), F.col("p.lines").cast("bigint").alias("lines")
    )
