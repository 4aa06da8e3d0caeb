import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from basketry.operators import ranking, sketches
from basketry.plans import orderlog, quality, sales


def test_number_rows_matches_single_partition_numbering(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v"), (F.col("id") % 3).alias("g"))
    order = [F.col("v").asc(), F.col("g").asc()]
    got = ranking.number_rows(df.repartition(7), order, "pos").select("v", "g", "pos")
    want = df.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_top_per_group_with_spreading_matches_plain_window(spark):
    rnd = random.Random(3)
    data = [("hot" if rnd.random() < 0.4 else f"g{rnd.randrange(20)}", f"c{i}", rnd.randrange(50)) for i in range(3000)]
    df = spark.createDataFrame(data, "grp string, item string, units int")
    order = [F.col("units").desc(), F.col("item").asc()]
    got = ranking.top_per_group(df, ["grp"], order, 3, spread_by=["item"], buckets=8)
    w = Window.partitionBy("grp").orderBy(*order)
    want = df.withColumn("position", F.row_number().over(w).cast("int")).where("position <= 3")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_heavy_hitters_never_undercount_and_stay_within_bound(spark):
    rnd = random.Random(5)
    # Made-up skewed stream: one value holds a third of the rows.
    values = ["7" if rnd.random() < 0.33 else str(int(rnd.paretovariate(1.2))) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "p string").repartition(6)
    k = 50
    got = {r["p"]: r["estimate"] for r in sketches.heavy_hitters(df, "p", 10, k).collect()}
    exact = {}
    for v in values:
        exact[v] = exact.get(v, 0) + 1
    bound = len(values) / (k + 1)
    for v, est in got.items():
        assert exact[v] <= est <= exact[v] + bound
    tenth = sorted(exact.values(), reverse=True)[9]
    for v, c in exact.items():
        if c > tenth + bound:
            assert v in got


def test_distinct_per_group_is_exact_for_small_groups(spark):
    data = [("small", str(i % 7)) for i in range(100)] + [("big", str(i)) for i in range(5000)]
    df = spark.createDataFrame(data, "g string, v string")
    got = {r["g"]: r["n"] for r in sketches.distinct_per_group(df, "g", "v", name="n").collect()}
    assert got["small"] == 7
    assert abs(got["big"] - 5000) / 5000 < 0.05


def test_compare_multisets_counts_repeats(spark):
    a = spark.createDataFrame([("1", None), ("1", None), ("2", "x")], "k string, v string")
    b = spark.createDataFrame([("1", None), ("3", "y")], "k string, v string")
    r = quality.compare_multisets(a, b).first()
    assert (r["input_rows"], r["read_rows"], r["missing"], r["extra"]) == (3, 2, 2, 1)


def test_normalised_ids_flag_collisions(spark):
    df = spark.createDataFrame([("0123", "7", "1"), ("123", "07", " 1"), ("WEB-5", None, "2")],
                               "order_id string, customer_id string, product_id string")
    got = {(r["kind"], r["raw_id"]): (r["value"], r["collides"]) for r in quality.normalize_purchase_ids(df).collect()}
    assert got[("order", "0123")] == (123, True)
    assert got[("order", "WEB-5")] == (None, False)
    assert got[("customer", "07")] == (7, True)
    assert got[("product", "2")] == (2, False)


def test_hot_shopper_join_is_split_by_adaptive_execution(spark):
    from basketry.plans import sales

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rnd = random.Random(9)
        # Made-up lines: shopper "7" holds a third of them.
        lines = [(str(i), "7" if i % 3 == 0 else str(rnd.randrange(1, 500)), "p", "1") for i in range(30000)]
        purchases = spark.createDataFrame(lines, "order_id string, customer_id string, product_id string, qty string")
        shoppers = spark.createDataFrame([(str(i), f"n{i}") for i in range(1, 500)], "customer_id string, name string")
        joined = sales.lines_with_shopper(purchases, shoppers)
        assert len(joined.collect()) == 30000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_empty_inputs_give_empty_results(spark):
    from basketry.plans import sales

    empty = spark.createDataFrame([], "p string, v int")
    assert ranking.number_rows(empty, [F.col("v").asc()]).count() == 0
    assert sketches.heavy_hitters(empty, "p", 5, 10).count() == 0
    lines = spark.createDataFrame([], "order_id string, customer_id string, product_id string, qty string")
    people = spark.createDataFrame([], "customer_id string, name string")
    assert sales.top_customers_with_ties(lines, people).count() == 0
    assert sales.rank_all_customers(lines, people).count() == 0


def test_rollup_of_no_purchases_still_has_its_total(spark):
    purchases = spark.createDataFrame([], "order_id string, customer_id string, product_id string, qty string")
    products = spark.createDataFrame([("p", "n", "1")], "product_id string, name string, category_id string")
    assert [tuple(r) for r in sales.category_product_rollup(purchases, products).collect()] == [("all", None, None, None)]


def test_cohorts_count_customers_once_and_ignore_resent_lines(spark):
    # Made-up purchases: a orders in January and March, b only in January with a resent line, c never timed.
    purchases = spark.createDataFrame(
        [("1", "a", "p", "1"), ("2", "a", "p", "1"), ("3", "b", "p", "1"), ("3", "b", "p", "1"), ("9", "c", "p", "1")],
        "order_id string, customer_id string, product_id string, qty string")
    lines = spark.createDataFrame(
        [("f", 1, "h"), ("f", 2, "1#####05/01/2026 10:00#####1"), ("f", 3, "2#####05/03/2026 10:00#####1"),
         ("f", 4, "3#####06/01/2026 10:00#####1"), ("f", 5, "3#####06/01/2026 10:00#####2")],
        "source_file string, line_no bigint, value string")
    assert [tuple(r) for r in orderlog.first_purchase_cohorts(purchases, lines).collect()] == [("2026-01", 2, 1, 0.5)]
