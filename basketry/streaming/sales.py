"""Running sales totals over purchase lines arriving as a stream.

Running lines and whole-number units are kept per product in Spark's state
store, so totals survive restarts from the checkpoint and count every line
exactly once; a hot product is totalled within each task before it is shuffled.
After every trigger the totals are joined to the product table on the exact
product id text; repeated product rows multiply, as in the batch reports. The small
result (one row per category) is rewritten after every trigger. As each trigger goes
through the totals of all products, it takes up to ``FILES_PER_TRIGGER`` waiting files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.numbers import whole_number

PURCHASE_SCHEMA = "order_id string, customer_id string, product_id string, qty string"
FILES_PER_TRIGGER = 100


def product_totals(purchases: DataFrame) -> DataFrame:
    """Lines and units per product id; batch or streaming purchases."""
    return purchases.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(whole_number("qty")).alias("units")
    )


def category_totals(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and units per product category id (NULL a value), from totals per product."""
    joined = totals.join(products.select("product_id", "category_id"), "product_id")
    return joined.groupBy("category_id").agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"))


def start_category_totals(
    spark: SparkSession,
    source: str,
    products: DataFrame,
    result: str,
    checkpoint: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Streams purchase-line Parquet files under ``source`` into running category totals at ``result``."""
    purchases = (
        spark.readStream.schema(PURCHASE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        category_totals(batch, products).write.mode("overwrite").parquet(result)

    writer = (
        product_totals(purchases).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def _statement() -> str:
    from basketry.functions.numbers import sql_whole

    return f"""
SELECT p.category_id, COUNT(*)::BIGINT AS lines, CAST(SUM({sql_whole('a.qty')}) AS BIGINT) AS units
FROM purchase_lines a JOIN catalog_products p ON a.product_id = p.product_id GROUP BY p.category_id
"""


# DuckDB statement of the final running totals over all purchase lines.
CATEGORY_TOTALS_SQL = _statement()
