"""Category forecasts on made-up daily units, and against what was really sold."""
from datetime import date

from pyspark.sql import functions as F

from basketry import jobs
from basketry.plans import forecast


def test_forecast_uses_only_the_weeks_before_the_start(spark):
    data = [
        ("2026-05-31", "1", 8), ("2026-05-04", "1", 4), ("2026-05-03", "1", 1000), ("2026-06-01", "1", 1000),
        ("2026-01-01", "2", 5), ("2026-05-30", "3", -9), ("2026-05-30", "4", None), ("2026-06-02", "5", 7), ("2026-05-30", None, 7),
    ]
    daily = spark.createDataFrame(data, "order_day string, category_id string, units bigint")
    got = sorted(map(tuple, forecast.weekly_demand(daily, "2026-06-01", weeks=2).collect()))
    weeks = [date(2026, 6, 1), date(2026, 6, 8)]
    assert got == [(c, w, u) for c, u in [("1", 3.0), ("2", 0.0), ("3", 0.0), ("4", 0.0)] for w in weeks]
    assert forecast.weekly_demand(daily.limit(0), "2026-06-01").count() == 0


def test_forecast_is_no_worse_than_repeating_the_last_week(spark, small_dir):
    daily = jobs.daily_category_units(spark, small_dir).cache()
    start = F.lit("2026-06-01").cast("date")
    week = F.floor(F.datediff(F.col("order_day").cast("date"), start) / 7)
    sold = {(r["category_id"], r["week"]): r["units"] or 0
            for r in daily.groupBy("category_id", week.alias("week")).agg(F.sum("units").alias("units")).collect()}
    ours = repeated = 0
    for r in forecast.weekly_demand(daily, "2026-06-01").collect():
        real = sold.get((r["category_id"], (r["week_start"] - date(2026, 6, 1)).days // 7), 0)
        ours += abs(r["units"] - real)
        repeated += abs(sold.get((r["category_id"], -1), 0) - real)
    assert 0 < ours <= repeated


def test_return_probabilities_rank_and_add_up_like_what_happened(spark, small_dir):
    from basketry.plans.orderlog import timed_orders
    from basketry.sources.landed import Landed

    t = Landed(spark, small_dir)
    orders = timed_orders(t.purchase_lines, t.order_log_lines).cache()
    day = F.col("ordered_ts").cast("date")
    came = {r[0] for r in orders.where((day >= "2026-06-01") & (day < "2026-07-01")).select("customer_id").distinct().collect()}
    before = {r[0]: r[1] for r in orders.where(day < "2026-06-01").groupBy("customer_id").count().collect()}
    got = {r[0]: r[1] for r in jobs.customer_return_forecast(spark, small_dir).collect()}
    assert got.keys() == before.keys() and all(0 <= p <= 1 for p in got.values())

    def ranked_right(score):
        yes, no = [score[c] for c in score if c in came], [score[c] for c in score if c not in came]
        return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))

    assert ranked_right(got) >= ranked_right(before) - 0.05
    assert abs(sum(got.values()) / len(got) - len(came & got.keys()) / len(got)) <= 0.1


def test_return_probabilities_without_anyone_who_came_back(spark):
    orders = spark.createDataFrame([("a", "2026-05-30 10:00:00")], "customer_id string, ts string").selectExpr("customer_id", "ts::timestamp_ntz AS ordered_ts")
    assert [tuple(r) for r in forecast.return_probabilities(orders, "2026-06-01").collect()] == [("a", 0.5)]
    assert forecast.return_probabilities(orders.limit(0), "2026-06-01").count() == 0
