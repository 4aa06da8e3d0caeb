"""Till-log analytics: order rows, the latest line per order, and reports on them.

Input is the landed log as one row per line: ``source_file, line_no, value``,
line 1 of every file being its header. (:mod:`basketry.sources.text` reads raw
files into the same ``value`` lines without line numbers; the ingestion job
uses that route.)

*Log rows* are the data lines split on '#####' with at least three fields, each
with ``order_id``, ``ordered_at`` and ``till`` as text and ``order_day`` /
``order_time`` derived from the stamp (NULL when invalid). Tills resend lines
and deliver late, so the *order table* keeps, per order key (field 1 trimmed),
the line that arrived last: greatest file name, then greatest line number.
That choice is an associative ``max_by`` aggregate, so it runs with partial
aggregation and merging files one at a time gives the same table as one pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions import tilllog, tilltime
from basketry.functions.numbers import sql_whole, whole_number
from basketry.functions.tilllog import sql_field, sql_n_fields
from basketry.functions.tilltime import (
    sql_legacy_day,
    sql_legacy_time,
    sql_order_day,
    sql_order_time,
    sql_parse_stamp,
)


def data_lines(lines: DataFrame) -> DataFrame:
    """Every line but each file's header (line 1)."""
    return lines.where(F.col("line_no") > 1)


def split_lines(lines: DataFrame) -> DataFrame:
    """Data lines with ``n_fields`` and the three fields; carries file and line number."""
    return tilllog.split_log_line(data_lines(lines), keep=("source_file", "line_no"))


def log_rows(lines: DataFrame) -> DataFrame:
    """Data lines with at least three fields, with ``order_day``, ``order_time`` and ``ordered_ts``."""
    rows = split_lines(lines).where(~tilllog.short_line())
    return rows.withColumn("ordered_ts", tilltime.parse_stamp("ordered_at")).withColumns(
        {
            "order_day": tilltime.order_day("ordered_ts"),
            "order_time": tilltime.order_time("ordered_ts"),
        }
    )


LOG_ROWS_SQL = f"""
lr AS (
  SELECT source_file, line_no, value, {sql_n_fields('value')} AS n_fields,
         {sql_field('value', 0)} AS order_id, {sql_field('value', 1)} AS ordered_at,
         {sql_field('value', 2)} AS till
  FROM order_log_lines WHERE line_no > 1
), lt AS (
  SELECT *, {sql_parse_stamp('ordered_at')} AS ts FROM lr WHERE n_fields >= 3
), rows AS (
  SELECT *, {sql_order_day('ts')} AS order_day, {sql_order_time('ts')} AS order_time FROM lt
)"""


def latest_lines(rows: DataFrame) -> DataFrame:
    """Per order key, the log row that arrived last (greatest file, then line number)."""
    keyed = rows.withColumn("order_key", tilllog.order_key("order_id")).where(F.col("order_key").isNotNull())
    arrival = F.struct("source_file", "line_no")
    kept = F.struct("order_day", "order_time", "till", "ordered_ts", "source_file", "line_no")
    latest = keyed.groupBy("order_key").agg(F.max_by(kept, arrival).alias("k"))
    return latest.select(
        F.col("order_key").alias("order_id"),
        "k.order_day",
        "k.order_time",
        "k.till",
        "k.ordered_ts",
        F.col("k.source_file").alias("last_file"),
        F.col("k.line_no").alias("last_line_no"),
    )


ORDER_COLUMNS = ["order_id", "order_day", "order_time", "till", "last_file", "last_line_no"]


def order_table(lines: DataFrame) -> DataFrame:
    """One row per order key from its latest log line."""
    return latest_lines(log_rows(lines)).select(*ORDER_COLUMNS)


def merge_orders(current: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Upserts newly arrived log lines into an order table.

    New keys are inserted and a key whose new line arrived later replaces the
    stored row. Merging files one at a time in name order gives the same table
    as :func:`order_table` over all of them.
    """
    fresh = order_table(lines)
    if current is None:
        return fresh
    both = current.select(*ORDER_COLUMNS).unionByName(fresh)
    arrival = F.struct("last_file", "last_line_no")
    kept = F.struct(*[c for c in ORDER_COLUMNS if c != "order_id"])
    return both.groupBy("order_id").agg(F.max_by(kept, arrival).alias("k")).select("order_id", "k.*")


LATEST_SQL = f"""{LOG_ROWS_SQL}, keyed AS (
  SELECT *, NULLIF(trim(order_id, ' '), '') AS order_key FROM rows
), latest AS (
  SELECT order_key AS order_id, order_day, order_time, till, ts, source_file AS last_file, line_no AS last_line_no
  FROM keyed WHERE order_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY source_file DESC, line_no DESC) = 1
)"""

ORDER_TABLE_SQL = f"""WITH {LATEST_SQL}
SELECT order_id, order_day, order_time, till, last_file, last_line_no FROM latest
"""


def daily_order_counts(lines: DataFrame) -> DataFrame:
    """Per order day: log rows (repeats and late lines counted) and distinct order ids.

    Rows without a valid day form one group that is dropped after the
    aggregation; a filter before it would be pushed into the scan and
    re-evaluate the stamp parsing there.
    """
    per_day = log_rows(lines).groupBy("order_day").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders")
    )
    return per_day.where(F.col("order_day").isNotNull())


DAILY_ORDER_COUNTS_SQL = f"""WITH {LOG_ROWS_SQL}
SELECT order_day, COUNT(*)::BIGINT AS lines, COUNT(DISTINCT order_id)::BIGINT AS orders
FROM rows WHERE order_day IS NOT NULL GROUP BY order_day
"""


def till_hourly_load(lines: DataFrame) -> DataFrame:
    """Log rows per (till text, order day, hour of day)."""
    hour = F.substring("order_time", 1, 2).cast("int").alias("hour")
    counts = log_rows(lines).groupBy("till", "order_day", hour).agg(F.count(F.lit(1)).alias("lines"))
    return counts.where(F.col("order_day").isNotNull())


TILL_HOURLY_LOAD_SQL = f"""WITH {LOG_ROWS_SQL}
SELECT till, order_day, CAST(substr(order_time, 1, 2) AS INTEGER) AS hour, COUNT(*)::BIGINT AS lines
FROM rows WHERE order_day IS NOT NULL GROUP BY ALL
"""


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Data lines that cannot become a complete order row, with reason 'short' or 'bad_time'."""
    split = split_lines(lines)
    ts = tilltime.parse_stamp("ordered_at")
    reason = F.when(tilllog.short_line(), "short").when(ts.isNull(), "bad_time")
    return split.select("source_file", "line_no", "value", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


QUARANTINE_LINES_SQL = f"""WITH {LOG_ROWS_SQL}
SELECT source_file, line_no, value,
       CASE WHEN n_fields < 3 THEN 'short' ELSE 'bad_time' END AS reason
FROM (SELECT *, {sql_parse_stamp('ordered_at')} AS ts FROM lr)
WHERE n_fields < 3 OR ts IS NULL
"""


def stamp_readings(lines: DataFrame) -> DataFrame:
    """Each distinct stamp text of complete data lines with its parsed local date-time."""
    stamps = split_lines(lines).where(~tilllog.short_line()).select("ordered_at").distinct()
    return stamps.select("ordered_at", tilltime.parse_stamp("ordered_at").alias("ordered_ts"))


STAMP_READINGS_SQL = f"""WITH {LOG_ROWS_SQL}
SELECT DISTINCT ordered_at, ts AS ordered_ts FROM lt
"""


def _valid_stamps(lines: DataFrame) -> DataFrame:
    stamps = split_lines(lines).where(~tilllog.short_line()).select("ordered_at").distinct()
    return stamps.withColumn("_ts", tilltime.parse_stamp("ordered_at")).where(F.col("_ts").isNotNull())


def day_renderings(lines: DataFrame) -> DataFrame:
    """Each distinct valid stamp with its day as 'yyyy-MM-dd' and in the legacy week-year rendering."""
    return _valid_stamps(lines).select(
        "ordered_at", tilltime.order_day("_ts").alias("order_day"), tilltime.legacy_day("_ts").alias("legacy_day")
    )


DAY_RENDERINGS_SQL = f"""WITH {LOG_ROWS_SQL}
SELECT DISTINCT ordered_at, {sql_order_day('ts')} AS order_day, {sql_legacy_day('ts')} AS legacy_day
FROM lt WHERE ts IS NOT NULL
"""


def time_renderings(lines: DataFrame) -> DataFrame:
    """Each distinct valid stamp with its time as 'HH:mm:00' and in the legacy hour-month rendering."""
    return _valid_stamps(lines).select(
        "ordered_at",
        tilltime.order_time("_ts").alias("order_time"),
        tilltime.legacy_time("_ts").alias("legacy_time"),
    )


TIME_RENDERINGS_SQL = f"""WITH {LOG_ROWS_SQL}
SELECT DISTINCT ordered_at, {sql_order_time('ts')} AS order_time, {sql_legacy_time('ts')} AS legacy_time
FROM lt WHERE ts IS NOT NULL
"""


def reconcile_orders(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Order ids on exactly one side: in the purchase lines only, or in the till log only."""
    bought = purchases.select("order_id", F.lit(True).alias("bought"))
    logged = log_rows(lines).select(tilllog.order_key("order_id").alias("order_id"), F.lit(False).alias("bought"))
    sides = (
        bought.unionByName(logged)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.bool_or("bought").alias("bought"), F.bool_and("bought").alias("only_bought"))
    )
    # Ids on both sides are bought, but not in all of their rows.
    side = F.when(F.col("bought"), "purchases_only").otherwise("log_only")
    return sides.where(F.col("bought") == F.col("only_bought")).select("order_id", side.alias("side"))


RECONCILE_ORDERS_SQL = f"""WITH {LOG_ROWS_SQL},
b AS (SELECT DISTINCT order_id FROM purchase_lines WHERE order_id IS NOT NULL),
l AS (SELECT DISTINCT NULLIF(trim(order_id, ' '), '') AS order_id FROM rows WHERE NULLIF(trim(order_id, ' '), '') IS NOT NULL)
SELECT order_id, 'purchases_only' AS side FROM b WHERE order_id NOT IN (SELECT order_id FROM l)
UNION ALL
SELECT order_id, 'log_only' AS side FROM l WHERE order_id NOT IN (SELECT order_id FROM b)
"""


def _customer_orders(purchases: DataFrame) -> DataFrame:
    return (
        purchases.select("customer_id", "order_id")
        .where(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull())
        .distinct()
    )


def timed_orders(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """customer_id, order_id and ordered_ts of each order of a customer whose time the log tells."""
    timed = latest_lines(log_rows(lines)).where(F.col("ordered_ts").isNotNull()).select("order_id", "ordered_ts")
    return _customer_orders(purchases).join(timed, "order_id")


def customer_order_span(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer: first and last timed order and how many orders have a time."""
    return timed_orders(purchases, lines).groupBy("customer_id").agg(
        F.min("ordered_ts").alias("first_order_at"),
        F.max("ordered_ts").alias("last_order_at"),
        F.count(F.lit(1)).alias("timed_orders"),
    )


def first_purchase_cohorts(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Customers by the month of their first timed order, and how many of them ordered again."""
    month = F.date_format("first_order_at", "yyyy-MM").alias("cohort_month")
    again = F.count_if(F.col("timed_orders") >= 2)
    return customer_order_span(purchases, lines).groupBy(month).agg(
        F.count(F.lit(1)).alias("customers"), again.alias("repeat_customers"),
        (again / F.count(F.lit(1))).alias("repeat_rate"),
    )


CUSTOMER_ORDER_SPAN_SQL = f"""WITH {LATEST_SQL},
co AS (SELECT DISTINCT customer_id, order_id FROM purchase_lines WHERE customer_id IS NOT NULL AND order_id IS NOT NULL)
SELECT co.customer_id, MIN(l.ts) AS first_order_at, MAX(l.ts) AS last_order_at, COUNT(*)::BIGINT AS timed_orders
FROM co JOIN latest l ON co.order_id = l.order_id WHERE l.ts IS NOT NULL
GROUP BY co.customer_id
"""


FIRST_PURCHASE_COHORTS_SQL = f"""
SELECT strftime(first_order_at, '%Y-%m') AS cohort_month, COUNT(*)::BIGINT AS customers,
       COUNT(*) FILTER (timed_orders >= 2)::BIGINT AS repeat_customers,
       COUNT(*) FILTER (timed_orders >= 2) / COUNT(*)::DOUBLE AS repeat_rate
FROM ({CUSTOMER_ORDER_SPAN_SQL}) GROUP BY 1
"""


def customer_rfm_features(
    purchases: DataFrame, lines: DataFrame, as_of: dt.date | str = "2026-06-30"
) -> DataFrame:
    """Per customer: distinct orders, units, the last order day from the till log and days since it.

    ``as_of`` is the day recency is measured to (the end of the observed span).
    """
    base = (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("order_id").alias("orders"), F.sum(whole_number("qty")).alias("units"))
    )
    days = latest_lines(log_rows(lines)).where(F.col("order_day").isNotNull()).select("order_id", "order_day")
    last = _customer_orders(purchases).join(days, "order_id").groupBy("customer_id").agg(
        F.max("order_day").alias("last_day")
    )
    recency = F.datediff(F.lit(str(as_of)).cast("date"), F.to_date("last_day")).cast("int")
    return base.join(last, "customer_id", "left").select(
        "customer_id", "orders", "units", "last_day", recency.alias("recency_days")
    )


CUSTOMER_RFM_FEATURES_SQL = f"""WITH {LATEST_SQL},
co AS (SELECT DISTINCT customer_id, order_id FROM purchase_lines WHERE customer_id IS NOT NULL AND order_id IS NOT NULL),
last AS (SELECT co.customer_id, MAX(l.order_day) AS last_day FROM co JOIN latest l ON co.order_id = l.order_id
         WHERE l.order_day IS NOT NULL GROUP BY co.customer_id),
base AS (SELECT customer_id, COUNT(DISTINCT order_id)::BIGINT AS orders, CAST(SUM({sql_whole('qty')}) AS BIGINT) AS units
         FROM purchase_lines WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT b.customer_id, b.orders, b.units, l.last_day,
       CAST(DATE '2026-06-30' - CAST(l.last_day AS DATE) AS INTEGER) AS recency_days
FROM base b LEFT JOIN last l ON b.customer_id = l.customer_id
"""


def daily_category_units(purchases: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Units per (order day from the till log, product category id) over timed orders."""
    days = latest_lines(log_rows(lines)).where(F.col("order_day").isNotNull()).select("order_id", "order_day")
    per_pair = (
        purchases.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("order_id", "product_id")
        .agg(F.sum(whole_number("qty")).alias("units"))
    )
    dated = per_pair.join(days, "order_id")
    per_day_product = dated.groupBy("order_day", "product_id").agg(F.sum("units").alias("units"))
    joined = per_day_product.join(products.select("product_id", "category_id"), "product_id")
    return joined.groupBy("order_day", "category_id").agg(F.sum("units").alias("units"))


DAILY_CATEGORY_UNITS_SQL = f"""WITH {LATEST_SQL}
SELECT l.order_day, p.category_id, CAST(SUM({sql_whole('a.qty')}) AS BIGINT) AS units
FROM purchase_lines a JOIN latest l ON a.order_id = l.order_id
JOIN catalog_products p ON a.product_id = p.product_id
WHERE l.order_day IS NOT NULL
GROUP BY l.order_day, p.category_id
"""


def late_lines(lines: DataFrame) -> DataFrame:
    """Per till and order day: log lines that arrived after a later-stamped line, and the worst delay.

    Arrival order is (file name, line number). A line is late when some line
    that arrived before it carries a later stamp; its delay is the gap in
    minutes to the latest such stamp. The running latest stamp is computed
    within each file (a file is one bounded window partition), and the latest
    stamp of all earlier files comes from a one-row-per-file table whose prefix
    maximum is joined back, so no window ever spans the whole log.
    """
    rows = log_rows(lines).where(F.col("ordered_ts").isNotNull()).select(
        "source_file", "line_no", "till", "order_day", "ordered_ts"
    )
    in_file = Window.partitionBy("source_file").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_before_in_file", F.max("ordered_ts").over(in_file))
    per_file = rows.groupBy("source_file").agg(F.max("ordered_ts").alias("_file_max"))
    earlier = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    files = per_file.select("source_file", F.max("_file_max").over(earlier).alias("_before_file"))
    latest_before = F.greatest("_before_in_file", "_before_file")
    # Zone-free difference of two local date-times.
    delay = F.timestamp_diff("MINUTE", F.col("ordered_ts"), latest_before)
    marked = rows.join(files, "source_file").withColumn(
        "_delay", F.when(latest_before > F.col("ordered_ts"), delay)
    )
    return marked.groupBy("till", "order_day").agg(
        F.count("_delay").alias("late_lines"), F.max("_delay").cast("bigint").alias("max_delay_minutes")
    ).where(F.col("late_lines") > 0)


LATE_LINES_SQL = f"""WITH {LOG_ROWS_SQL},
v AS (SELECT source_file, line_no, till, order_day, ts,
             MAX(ts) OVER (ORDER BY source_file, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM rows WHERE ts IS NOT NULL)
SELECT till, order_day, COUNT(*)::BIGINT AS late_lines,
       MAX(CAST(epoch(before) - epoch(ts) AS BIGINT) // 60)::BIGINT AS max_delay_minutes
FROM v WHERE before > ts GROUP BY till, order_day
"""


def resent_orders(lines: DataFrame) -> DataFrame:
    """Order keys that appear on more than one log line: how many lines, and whether the till changed."""
    keyed = log_rows(lines).withColumn("order_key", tilllog.order_key("order_id")).where(F.col("order_key").isNotNull())
    per_key = keyed.groupBy("order_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("till").alias("_tills"),
        F.max(F.col("till").isNull().cast("int")).alias("_null_till"),
    )
    changed = (F.col("_tills") + F.col("_null_till")) > 1
    return per_key.where(F.col("lines") > 1).select(
        F.col("order_key").alias("order_id"), "lines", changed.alias("till_changed")
    )


RESENT_ORDERS_SQL = f"""WITH {LOG_ROWS_SQL},
k AS (SELECT NULLIF(trim(order_id, ' '), '') AS order_key, till FROM rows)
SELECT order_key AS order_id, COUNT(*)::BIGINT AS lines,
       (COUNT(DISTINCT till) + MAX(CASE WHEN till IS NULL THEN 1 ELSE 0 END)) > 1 AS till_changed
FROM k WHERE order_key IS NOT NULL GROUP BY order_key HAVING COUNT(*) > 1
"""
