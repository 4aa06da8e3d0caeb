"""Reading the landed retail tables: one Parquet table per feed in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RETAIL_TABLES = (
    "purchase_lines",
    "shoppers",
    "catalog_products",
    "product_prices",
    "shop_categories",
    "order_log_lines",
    "publish_notes",
)


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The landed table ``name`` under ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


class Landed:
    """Lazy access to the landed tables of one folder, by attribute."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RETAIL_TABLES:
            raise AttributeError(name)
        return read_landed(self.spark, self.folder, name)
