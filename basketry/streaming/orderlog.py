"""Streaming jobs over the till log.

Till-log files land in a folder over the day. These jobs read them with
Structured Streaming, keep their progress in a checkpoint folder, and can be
stopped and restarted at any time without losing or doubling a line:

* :func:`start_log_ingestion` parses raw log files as they arrive (each file's
  header dropped, short lines quarantined) into an order-row landing table,
  each micro-batch written idempotently under its batch id.
  :func:`publish_landed_orders` then publishes the landed rows like the batch
  ingestion.
* :func:`start_hourly_counts` keeps running line counts per order day and
  hour. It keeps every hour's count in state, so a line however late still
  updates its hour; the result table is rewritten from state each trigger.
* :func:`start_hourly_counts_with_watermark` does the same per event-time hour
  but lets Spark drop lines arriving later than the watermark allows, so state
  stays bounded; an hour is emitted once the watermark passes its end.

A trigger takes up to ``FILES_PER_TRIGGER`` waiting files at once, so a backlog of
many small files costs few triggers. Only with a watermark the files go one by one,
since it moves between triggers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.functions import tilllog, tilltime
from basketry.plans.ingest import ORDER_LOG_TABLE, orders_from_lines
from basketry.sinks.publish import Published, publish
from basketry.sources.text import mark_file_headers

LINE_SCHEMA = "source_file string, line_no bigint, value string"
FILES_PER_TRIGGER = 100
#: Counts per hour are few rows, but every part of the state is opened and saved in each trigger.
STATE_PARTITIONS = 4


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


@contextmanager
def _few_state_partitions(spark: SparkSession) -> Iterator[None]:
    """New streams started within keep their state in ``STATE_PARTITIONS`` parts; the session's setting comes back after."""
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), STATE_PARTITIONS)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch-{batch_id:012d}"


def start_log_ingestion(
    spark: SparkSession,
    source: str,
    landing: str,
    checkpoint: str,
    quarantine: str | None = None,
    files_per_trigger: int = FILES_PER_TRIGGER,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Streams raw log files under ``source`` (a folder or glob) into Parquet order rows under ``landing``.

    Each micro-batch writes its order rows, and its short lines under
    ``quarantine`` when given, into folders named by the batch id with
    overwrite: a batch replayed after a restart replaces its own output, so
    every line lands exactly once.
    """
    raw = (
        spark.readStream.option("maxFilesPerTrigger", files_per_trigger)
        .text(source)
        .select(
            "value",
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
        )
    )
    lines = mark_file_headers(raw).where(~F.col("is_header")).select("value")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            orders, short = orders_from_lines(batch)
            orders.write.mode("overwrite").parquet(_batch_folder(landing, batch_id))
            if quarantine:
                short.write.mode("overwrite").parquet(_batch_folder(quarantine, batch_id))
        finally:
            batch.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, interval).start()


def read_landed_orders(spark: SparkSession, landing: str) -> DataFrame:
    """The order rows written so far by :func:`start_log_ingestion`."""
    return spark.read.parquet(f"{landing}/batch-*")


def publish_landed_orders(
    spark: SparkSession,
    landing: str,
    table_path: str,
    load_date: dt.date | str | None = None,
    notes: DataFrame | None = None,
    name: str = ORDER_LOG_TABLE,
) -> Published:
    """Publishes the order rows landed by :func:`start_log_ingestion` as the order-log table."""
    return publish(spark, read_landed_orders(spark, landing), name, table_path, load_date, notes)


def _log_rows(lines: DataFrame) -> DataFrame:
    split = tilllog.split_log_line(lines.where(F.col("line_no") > 1), keep=("source_file", "line_no"))
    rows = split.where(~tilllog.short_line()).withColumn("ordered_ts", tilltime.parse_stamp("ordered_at"))
    return rows.where(F.col("ordered_ts").isNotNull())


def hourly_counts(lines: DataFrame) -> DataFrame:
    """Line counts per (order day, hour) over landed log lines; works on batch and streaming input."""
    rows = _log_rows(lines)
    return rows.groupBy(
        tilltime.order_day("ordered_ts").alias("order_day"), F.hour("ordered_ts").alias("hour")
    ).agg(F.count(F.lit(1)).alias("lines"))


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def start_hourly_counts(
    spark: SparkSession,
    source: str,
    result: str,
    checkpoint: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Running line counts per order day and hour over landed log lines (Parquet files under ``source``).

    The whole count table is small (days x 24) and is rewritten at ``result``
    after every trigger, which makes the output idempotent across restarts.
    """
    lines = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    writer = (
        hourly_counts(lines).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_each_batch(result))
    )
    with _few_state_partitions(spark):
        return _trigger(writer, available_now, interval).start()


def _dealt_out(lines: DataFrame) -> DataFrame:
    """The same lines over all cores, since one task reads a log file."""
    return lines.repartition(lines.sparkSession.sparkContext.defaultParallelism)


def start_hourly_counts_with_watermark(
    spark: SparkSession,
    source: str,
    result: str,
    checkpoint: str,
    delay: str = "2 hours",
    files_per_trigger: int = 1,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Hourly line counts per event-time hour, dropping lines later than ``delay`` behind the newest seen.

    The watermark runs on the lines' own times. Written with Spark's exactly-once
    file sink in append mode: an hour's row appears once the watermark has passed
    the end of that hour.
    """
    lines = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    rows = _log_rows(_dealt_out(lines))
    # Watermarks need a zoned timestamp; the wall-clock time is taken as UTC so
    # that hours stay whole and unshifted whatever the session zone.
    p = tilltime.stamp_parts("ordered_at")
    at = F.try_make_timestamp(p["year"], p["month"], p["day"], p["hour"], p["minute"], F.lit(0), F.lit("UTC"))
    rows = rows.withColumn("at", at).withWatermark("at", delay)
    counts = rows.groupBy(
        F.window("at", "1 hour"), tilltime.order_day("ordered_ts").alias("order_day"), F.hour("ordered_ts").alias("hour")
    ).agg(F.count(F.lit(1)).alias("lines"))
    out = counts.select("order_day", "hour", "lines")
    writer = out.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    with _few_state_partitions(spark):
        return _trigger(writer, available_now, interval).start(result)


def _statements():
    from basketry.plans.orderlog import LOG_ROWS_SQL

    return f"""WITH {LOG_ROWS_SQL}
SELECT order_day, CAST(hour(ts) AS INTEGER) AS hour, COUNT(*)::BIGINT AS lines
FROM rows WHERE ts IS NOT NULL GROUP BY 1, 2
"""


# DuckDB statement of the final running counts over all landed log lines.
HOURLY_COUNTS_SQL = _statements()
