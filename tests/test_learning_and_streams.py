import os
import random

from pyspark.sql import functions as F

from basketry.plans import ingest, orderlog
from basketry.streaming import orderlog as log_stream
from basketry.streaming import sales as sales_stream


def test_streamed_raw_logs_equal_batch_ingestion(spark, scratch):
    # Made-up till log files arriving one at a time, with a restart in between.
    files = {
        "a.txt": ["order_id#####ordered_at#####till", "1#####01/03/2026 9:05#####1", "2#####01/03/2026 10:00"],
        "b.txt": ["order_id#####ordered_at#####till", "3#####02/03/2026 11:30#####2", "",
                  "order_id#####ordered_at#####till", "1#####01/03/2026 9:05#####4#####fix"],
    }
    incoming, landing, ckpt, held = (os.path.join(scratch, x) for x in ("incoming", "landing", "ckpt", "held"))
    for name, content in files.items():
        os.makedirs(os.path.join(incoming, name), exist_ok=True)
        with open(os.path.join(incoming, name, "part.txt"), "w") as f:
            f.write("\n".join(content) + "\n")
        log_stream.start_log_ingestion(spark, os.path.join(incoming, "*"), landing, ckpt,
                                       quarantine=held).awaitTermination()
    streamed = sorted(map(tuple, log_stream.read_landed_orders(spark, landing).collect()), key=str)
    batch_lines = spark.createDataFrame(
        [(n, i + 1, v) for n, c in files.items() for i, v in enumerate(c)], "source_file string, line_no bigint, value string")
    batch, _ = ingest.orders_from_lines(orderlog.data_lines(batch_lines).select("value"))
    assert streamed == sorted(map(tuple, batch.collect()), key=str)
    assert len(streamed) == 4
    assert log_stream.read_landed_orders(spark, landing).where(F.col("till") == "4").count() == 1
    assert sorted(r["value"] for r in spark.read.parquet(os.path.join(held, "batch-*")).collect()) == [
        "", "2#####01/03/2026 10:00"]


def test_watermark_drops_lines_later_than_allowed(spark, scratch):
    # Made-up till lines arriving in three waves; the 07:15 and 11:29 lines come after 12:30 was
    # seen, five hours and 61 minutes late.
    waves = [
        ["1#####01/03/2026 08:10#####1", "2#####01/03/2026 09:20#####1", "3#####01/03/2026 12:30#####1"],
        ["4#####01/03/2026 07:15#####1", "7#####01/03/2026 11:29#####1", "5#####01/03/2026 15:00#####1"],
        ["6#####01/03/2026 20:00#####1"],
    ]
    incoming, result, ckpt = (os.path.join(scratch, x) for x in ("incoming", "result", "ckpt"))
    for i, wave in enumerate(waves):
        rows = [(f"f{i}.txt", 1, "order_id#####ordered_at#####till")]
        rows += [(f"f{i}.txt", n + 2, v) for n, v in enumerate(wave)]
        # One file per wave, as a till file arrives whole.
        spark.createDataFrame(rows, "source_file string, line_no bigint, value string").coalesce(1).write.parquet(
            os.path.join(incoming, f"{i:03d}"))
        log_stream.start_hourly_counts_with_watermark(
            spark, os.path.join(incoming, "*"), result, ckpt, delay="2 hours").awaitTermination()
    got = {(r["order_day"], r["hour"]): r["lines"] for r in spark.read.parquet(result).collect()}
    assert ("2026-03-01", 7) not in got
    assert got[("2026-03-01", 11)] == 1
    assert got[("2026-03-01", 8)] == 1 and got[("2026-03-01", 9)] == 1 and got[("2026-03-01", 12)] == 1


def _waiting_logs(spark, folder):
    # Made-up till log files, all there before the stream starts.
    for i in range(3):
        rows = [(f"f{i}.txt", 1, "order_id#####ordered_at#####till"), (f"f{i}.txt", 2, f"{i}#####0{i + 1}/03/2026 08:10#####1")]
        spark.createDataFrame(rows, "source_file string, line_no bigint, value string").coalesce(1).write.parquet(
            os.path.join(folder, f"{i:03d}"))
    return os.path.join(folder, "*")


def test_waiting_files_are_counted_in_one_trigger(spark, scratch):
    source = _waiting_logs(spark, os.path.join(scratch, "incoming"))
    query = log_stream.start_hourly_counts(spark, source, os.path.join(scratch, "result"), os.path.join(scratch, "ckpt"))
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [6]
    assert spark.read.parquet(os.path.join(scratch, "result")).count() == 3


def test_hourly_state_has_few_parts_and_the_session_keeps_its_setting(spark, scratch):
    source = _waiting_logs(spark, os.path.join(scratch, "incoming"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    query = log_stream.start_hourly_counts_with_watermark(
        spark, source, os.path.join(scratch, "result"), os.path.join(scratch, "ckpt"))
    query.awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    parts = [p for p in os.listdir(os.path.join(scratch, "ckpt", "state", "0")) if p.isdigit()]
    assert len(parts) == log_stream.STATE_PARTITIONS < int(before)
    # The watermark moves from file to file.
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [2, 2, 2]


def test_lines_of_one_log_file_are_dealt_over_all_cores(spark, scratch, monkeypatch):
    dealt, counted = log_stream._dealt_out, []
    monkeypatch.setattr(log_stream, "_dealt_out", lambda lines: counted.append(lines) or dealt(lines))
    source = _waiting_logs(spark, os.path.join(scratch, "incoming"))
    log_stream.start_hourly_counts_with_watermark(
        spark, source, os.path.join(scratch, "result"), os.path.join(scratch, "ckpt")).awaitTermination()
    assert len(counted) == 1
    one_file = spark.range(1000).coalesce(1)
    assert dealt(one_file).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert dealt(one_file).count() == 1000


def test_waiting_logs_and_sales_land_in_one_trigger(spark, scratch):
    # Made-up raw logs and purchase lines.
    for i in range(3):
        os.makedirs(os.path.join(scratch, "raw", str(i)))
        with open(os.path.join(scratch, "raw", str(i), "part.txt"), "w") as f:
            f.write(f"order_id#####ordered_at#####till\n{i}#####01/03/2026 9:05#####1\n")
        spark.createDataFrame([(str(i), "c", "p", "2")], sales_stream.PURCHASE_SCHEMA).coalesce(1).write.parquet(
            os.path.join(scratch, "sales", str(i)))
    landing = os.path.join(scratch, "landing")
    log_stream.start_log_ingestion(spark, os.path.join(scratch, "raw", "*"), landing, os.path.join(scratch, "c1")).awaitTermination()
    assert len(os.listdir(landing)) == 1
    assert sorted(r["order_id"] for r in log_stream.read_landed_orders(spark, landing).collect()) == ["0", "1", "2"]
    products = spark.createDataFrame([("p", "x")], "product_id string, category_id string")
    query = sales_stream.start_category_totals(
        spark, os.path.join(scratch, "sales", "*"), products, os.path.join(scratch, "totals"), os.path.join(scratch, "c2"))
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [3]
    assert [tuple(r) for r in spark.read.parquet(os.path.join(scratch, "totals")).collect()] == [("x", 3, 6)]
