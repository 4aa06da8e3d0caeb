"""Reading published tables and their labels back from the session catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Labels this library sets on published tables; the engine adds others of its own.
LABEL_KEYS = ("published", "description", "schema", "size")


def quote_identifier(name: str) -> str:
    """Back-quotes each part of a possibly qualified table name."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row of a published table, all registered load dates included."""
    return spark.table(name)


def table_labels(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per label this library set on each named table: ``table_name, key, value``."""
    parts = [
        spark.sql(f"SHOW TBLPROPERTIES {quote_identifier(n)}")
        .where(F.col("key").isin(*LABEL_KEYS))
        .select(F.lit(n).alias("table_name"), "key", "value")
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def table_columns(spark: SparkSession, name: str) -> DataFrame:
    """The table's columns: ``col_name, data_type, is_partition``."""
    cols = spark.catalog.listColumns(name)
    rows = [(c.name, c.dataType, bool(c.isPartition)) for c in cols]
    return spark.createDataFrame(rows, "col_name string, data_type string, is_partition boolean")


def read_published_path(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Reads published files directly from their path, without the catalog.

    ``columns`` names the text columns in file order; ``load_date`` comes from
    the partition folders. Useful after a table was dropped, since the files of
    an external table survive the drop.
    """
    from pyspark.sql import types as T

    from basketry.sinks.publish import PARTITION_COLUMN, TABLE_TEXT_OPTIONS

    fields = [T.StructField(c, T.StringType(), True) for c in columns]
    schema = T.StructType(fields + [T.StructField(PARTITION_COLUMN, T.DateType(), True)])
    return spark.read.options(**TABLE_TEXT_OPTIONS).schema(schema).csv(path)
