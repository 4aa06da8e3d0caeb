"""Forecasts: category demand, for ordering stock ahead, and which customers will order again."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import stored


def weekly_demand(
    daily_units: DataFrame, start: dt.date | str, weeks: int = 4, history_weeks: int = 4
) -> DataFrame:
    """Expected units per category in each of the ``weeks`` weeks from ``start``.

    ``daily_units`` has order_day ('yyyy-MM-dd'), category_id and units. Each week is
    expected to sell the weekly mean of the last ``history_weeks`` weeks before
    ``start``, days without sales counting 0 and a negative mean as 0. Only days
    before ``start`` are used; a category that sold on any of them gets a forecast.
    """
    first = F.lit(str(start)).cast("date")
    day = F.col("order_day").cast("date")
    recent = F.when(day >= F.date_sub(first, 7 * history_weeks), F.col("units"))
    expected = (
        daily_units.where((day < first) & F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(F.greatest(F.coalesce(F.sum(recent), F.lit(0)) / history_weeks, F.lit(0.0)).alias("units"))
    )
    starts = F.explode(F.array(*(F.date_add(first, 7 * i) for i in range(weeks)))).alias("week_start")
    return expected.select("category_id", starts, "units")


HABITS = ["orders", "recent", "since_last", "since_first", "overdue"]


def order_habits(orders: DataFrame, day: dt.date | str, days: int) -> DataFrame:
    """How each customer with an order before ``day`` has ordered up to then.

    ``orders`` has customer_id and ordered_ts. Logarithms of: orders, those of the
    last ``days`` days, days since the last and since the first one; and how long
    the customer has been away, measured in their own mean gap between orders.
    """
    start = F.lit(str(day)).cast("date")
    age = F.datediff(start, F.col("ordered_ts").cast("date"))
    habits = orders.where(F.col("ordered_ts").cast("date") < start).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(age <= days).alias("recent"), F.min(age).alias("last"), F.max(age).alias("first")
    )
    gap = (F.col("first") - F.col("last") + days) / F.col("n")
    return habits.select(
        "customer_id", F.log1p("n").alias("orders"), F.log1p("recent").alias("recent"), F.log1p("last").alias("since_last"),
        F.log1p("first").alias("since_first"), F.log1p(F.col("last") / gap).alias("overdue"),
    )


def return_probabilities(orders: DataFrame, start: dt.date | str, days: int = 30) -> DataFrame:
    """How likely each customer with an order before ``start`` is to order in the ``days`` days from it.

    ``orders`` has customer_id and ordered_ts, one row an order. A logistic
    regression learns from the last ``days`` days before ``start``: which customers
    known by then came back in them. Orders from ``start`` on play no part. If all
    or none came back, everyone gets that share, drawn a little towards one half.
    """
    start = dt.date.fromisoformat(str(start))
    learned_from = start - dt.timedelta(days=days)
    orders = stored(orders.where(F.col("ordered_ts").cast("date") < F.lit(str(start)).cast("date")), "timed-orders")
    back = orders.where(F.col("ordered_ts").cast("date") >= F.lit(str(learned_from)).cast("date")).select("customer_id").distinct()
    known = order_habits(orders, learned_from, days).join(back.withColumn("label", F.lit(1.0)), "customer_id", "left").fillna(0.0, ["label"])
    known = stored(known, "known-customers")
    customers = order_habits(orders, start, days)
    total, came = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < came < total:
        return customers.select("customer_id", F.lit((came + 1) / (total + 2)).alias("probability"))
    habits = VectorAssembler(inputCols=HABITS, outputCol="habits")
    model = LogisticRegression(featuresCol="habits", regParam=1e-3).fit(habits.transform(known))
    leaning = sum((F.col(habit) * float(weight) for habit, weight in zip(HABITS, model.coefficients)), F.lit(float(model.intercept)))
    return customers.select("customer_id", (1 / (1 + F.exp(-leaning))).alias("probability"))
