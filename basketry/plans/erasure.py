"""Removing the personal data of shoppers who stopped buying, while every sale stays.

Reports need the sales lines of years, but not who bought them. A person is a
customer id, whatever its padding: ``'07'`` and ``'7'`` are one. People with an
order since the cutoff day, or one whose day isn't known, stay; everyone else
loses their shopper rows, and their purchase lines lose the customer id.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions import tilllog, tilltime
from basketry.functions.numbers import decimal_number
from basketry.operators.lookups import looked_up
from basketry.plans.orderlog import LATEST_SQL, split_lines
from basketry.session import stored
from basketry.sinks.publish import PARTITION_COLUMN, recover_partitions, register_external_table, set_labels, write_partitioned
from basketry.sources.catalog import quote_identifier, table_labels


class Erased(NamedTuple):
    """Where the old files of both tables lie: they still hold the personal data, so delete them once no reader is left."""

    purchases: str
    shoppers: str


def person(customer_id: str | Column) -> Column:
    """Who an id names: the number that it spells, else the text itself; NULL for NULL."""
    text = F.col(customer_id) if isinstance(customer_id, str) else customer_id
    digits = F.regexp_extract(text, r"^ *0*([0-9]+) *\z", 1)
    return F.when(digits != "", F.concat(F.lit("number "), digits)).otherwise(F.concat(F.lit("text "), text))


_PERSON = "coalesce('number ' || NULLIF(regexp_extract(customer_id, '^ *0*([0-9]+) *$', 1), ''), 'text ' || customer_id)"

SALES_WITHOUT_INACTIVE_SQL = f"""WITH {LATEST_SQL}, active AS (
  SELECT DISTINCT {_PERSON} AS person FROM purchase_lines p LEFT JOIN latest l ON p.order_id = l.order_id
  WHERE p.customer_id IS NOT NULL AND (l.order_day IS NULL OR l.order_day >= '2026-04-01')
)
SELECT order_id, CASE WHEN {_PERSON} IN (SELECT person FROM active) THEN customer_id END AS customer_id, product_id, qty
FROM purchase_lines
"""


def old_orders(log_lines: DataFrame, cutoff: dt.date | str) -> DataFrame:
    """The ``order_id`` of orders whose latest log line is dated before ``cutoff``; only those lines' stamps are parsed."""
    rows = split_lines(log_lines).where(~tilllog.short_line()).withColumn("order_id", tilllog.order_key("order_id"))
    arrival = F.struct("source_file", "line_no")
    latest = rows.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.max_by("ordered_at", arrival).alias("ordered_at"))
    return latest.where(tilltime.parse_stamp("ordered_at") < F.lit(str(cutoff)).cast("timestamp_ntz")).select("order_id")


def active_people(purchases: DataFrame, log_lines: DataFrame, cutoff: dt.date | str) -> DataFrame:
    """The people with a purchase line of an order on or after ``cutoff``, or of one without a known day."""
    bought = purchases.where(F.col("customer_id").isNotNull()).select("customer_id", "order_id")
    orders = bought.where(F.col("order_id").isNotNull()).distinct()
    recent = orders.join(old_orders(log_lines, cutoff), "order_id", "left_anti")
    # Lines without an order match none; in the join they would all meet in one task.
    ids = recent.select("customer_id").unionByName(bought.where(F.col("order_id").isNull()).select("customer_id"))
    return ids.distinct().select(person("customer_id").alias("person")).distinct()


def active_ids(purchases: DataFrame, active: DataFrame) -> DataFrame:
    """Each ``customer_id`` text of the purchase lines that names a person in ``active``."""
    ids = purchases.select("customer_id").distinct().withColumn("person", person("customer_id"))
    # Null-safe, though no person is null: a plain equality would have Spark check every line's person for null first.
    return ids.join(active, ids["person"].eqNullSafe(active["person"]), "left_semi").select("customer_id")


def without_ids(purchases: DataFrame, active: DataFrame) -> DataFrame:
    """Every purchase line, without the customer id where the person isn't ``active``."""
    stays = active_ids(purchases, active).withColumn("stays", F.lit(True))
    known = looked_up(purchases, stays, ["customer_id"], spread_by=["order_id"])
    return known.withColumn("customer_id", F.when(F.col("stays"), F.col("customer_id"))).select(*purchases.columns)


def only_active(shoppers: DataFrame, active: DataFrame) -> DataFrame:
    """The shopper rows of people in ``active``, unchanged."""
    return shoppers.withColumn("person", person("customer_id")).join(active, "person", "left_semi").select(*shoppers.columns)


def totals(purchases: DataFrame) -> list:
    """Lines and units of each load date; units in thousandths, so that they add up alike in every order."""
    alike = purchases.groupBy(PARTITION_COLUMN, "qty").agg(F.count(F.lit(1)).alias("lines"))
    units = F.sum(F.round(decimal_number("qty") * 1000).try_cast("decimal(38,0)") * F.col("lines"))
    return sorted(alike.groupBy(PARTITION_COLUMN).agg(F.sum("lines"), units).collect())


def location(spark: SparkSession, name: str) -> str:
    described = spark.sql(f"DESCRIBE EXTENDED {quote_identifier(name)}")
    return described.where("col_name = 'Location'").first()["data_type"]


def erase_inactive(
    spark: SparkSession, purchases: str, shoppers: str, log_lines: DataFrame, cutoff: dt.date | str, folder: str, fmt: str = "csv"
) -> Erased:
    """Publish the tables ``purchases`` and ``shoppers`` anew, for every load date kept, without the data of inactive people.

    Both are first written to new folders under ``folder`` and compared: if lines
    or units of any load date changed, nothing is published. Labels stay. A second
    run changes nothing.
    """
    old = {name: spark.table(name) for name in (purchases, shoppers)}
    active = stored(active_people(old[purchases], log_lines, cutoff), "active-people")
    new = {purchases: without_ids(old[purchases], active), shoppers: only_active(old[shoppers], active)}
    run, paths = uuid.uuid4().hex[:12], {}
    for name, rows in new.items():
        paths[name] = os.path.join(folder, f"{name.split('.')[-1]}-{run}")
        write_partitioned(rows, paths[name], fmt=fmt)
    places = Erased(location(spark, purchases), location(spark, shoppers))
    staged = f"{purchases}_{run}"
    register_external_table(spark, new[purchases], staged, paths[purchases], fmt)
    recover_partitions(spark, staged)
    before, after = totals(old[purchases]), totals(spark.table(staged))
    spark.sql(f"DROP TABLE {quote_identifier(staged)}")
    if before != after:
        raise ValueError(f"sales would change from {before} to {after}; both tables were left as they are")
    for name, rows in new.items():
        labels = {r["key"]: r["value"] for r in table_labels(spark, [name]).collect()}
        register_external_table(spark, rows, name, paths[name], fmt)
        recover_partitions(spark, name)
        set_labels(spark, name, labels)
    return places
