"""Jobs over the smallest landed tables, each compared with its DuckDB statement."""

from functools import partial, wraps

import pytest

from basketry import jobs
from basketry.streaming import orderlog as log_stream
from basketry.streaming import sales as sales_stream
from helpers import duck_rows, rows



def dated(job):
    """The job under the load date that the statements name."""
    return wraps(job)(partial(job, load_date="2026-07-01"))


FORBIDDEN_IN_PLANS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def odd(data_dir):
    import os

    import duckdb

    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    con = duckdb.connect()
    for t in ["purchase_lines", "shoppers", "catalog_products", "product_prices", "shop_categories", "order_log_lines", "publish_notes"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def test_approximate_jobs_respect_their_bounds(spark, small_dir, duck):
    exact = dict(duck.execute(
        "SELECT product_id, COUNT(DISTINCT customer_id) FROM purchase_lines WHERE product_id IS NOT NULL GROUP BY 1"
    ).fetchall())
    got = {r[0]: r[1] for r in jobs.buyers_per_product(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for p, n in exact.items():
        if n <= 10:
            assert got[p] == n
        else:
            assert abs(got[p] - n) <= 0.2 * n
    lines = dict(duck.execute(
        "SELECT product_id, COUNT(*) FROM purchase_lines WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    total = duck.execute("SELECT COUNT(*) FROM purchase_lines").fetchall()[0][0]
    top = {r[0]: r[1] for r in jobs.most_bought_products(spark, small_dir).collect()}
    assert len(top) == min(20, len(lines))
    for p, est in top.items():
        assert lines[p] <= est <= lines[p] + 0.0001 * total
    sizes = sorted(r[0] for r in duck.execute(
        "SELECT COUNT(*) FROM purchase_lines WHERE order_id IS NOT NULL GROUP BY order_id").fetchall())
    m = len(sizes)
    for r in jobs.basket_size_quantiles(spark, small_dir).collect():
        q, v = r["quantile"], r["lines"]
        assert sum(1 for s in sizes if s <= v) >= (q - 0.01) * m
        assert sum(1 for s in sizes if s < v) <= (q + 0.01) * m


def test_streams_restart_and_match_batch(spark, small_dir, duck, scratch):
    import os

    from pyspark.sql import functions as F

    from basketry.sources.landed import Landed

    t = Landed(spark, small_dir)
    files = sorted(r[0] for r in t.order_log_lines.select("source_file").distinct().collect())
    incoming, result, ckpt = (os.path.join(scratch, x) for x in ("incoming", "result", "ckpt"))
    for i, name in enumerate(files + ["__none__"]):
        part = t.order_log_lines.where(F.col("source_file") == name)
        part.write.mode("overwrite").parquet(os.path.join(incoming, f"{i:03d}"))
        log_stream.start_hourly_counts(spark, os.path.join(incoming, "*"), result, ckpt).awaitTermination()
    assert rows(spark.read.parquet(result)) == duck_rows(duck, log_stream.HOURLY_COUNTS_SQL)

    result2, ckpt2 = os.path.join(scratch, "result2"), os.path.join(scratch, "ckpt2")
    wave = F.pmod(F.xxhash64("order_id", "customer_id", "product_id", "qty"), F.lit(2))
    lines = t.purchase_lines.select("order_id", "customer_id", "product_id", "qty")
    for w in (0, 1):
        lines.where(wave == w).write.parquet(os.path.join(scratch, "buys", f"w{w}"))
        sales_stream.start_category_totals(spark, os.path.join(scratch, "buys", "*"), t.catalog_products,
                                           result2, ckpt2).awaitTermination()
    assert rows(spark.read.parquet(result2)) == duck_rows(duck, sales_stream.CATEGORY_TOTALS_SQL)
