"""Bounded-memory summaries: distinct counts, heavy hitters and quantiles, all Spark aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_per_group(df: DataFrame, group: str, value: str, name: str = "distinct", log_entries: int = 13) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per non-NULL ``group``, from theta sketches.

    A sketch keeps up to ``2 ** log_entries`` hashes: groups with fewer distinct
    values are counted exactly, larger ones with a relative error of about
    ``2 ** (-log_entries / 2)``.
    """
    sketch = F.theta_sketch_agg(F.col(value), log_entries)
    return df.where(F.col(group).isNotNull()).groupBy(group).agg(
        F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias(name)
    )


def heavy_hitters(df: DataFrame, column: str, top: int, counters: int) -> DataFrame:
    """The ``top`` most frequent non-NULL values of a column, each with an estimate never below its count.

    An estimate exceeds the count by at most about ``3.5 / counters`` of all rows.
    """
    values = df.where(F.col(column).isNotNull())
    found = values.agg(F.expr(f"approx_top_k(`{column}`, {top}, {counters})").alias("found"))
    return found.select(F.inline("found")).select(F.col("item").alias(column), F.col("count").alias("estimate"))


def quantiles(values: Column | str, probabilities: list[float], rank_error: float) -> Column:
    """``percentile_approx`` whose answers have rank error at most ``rank_error`` (a fraction)."""
    accuracy = max(1, int(round(1.0 / rank_error)))
    return F.percentile_approx(values, probabilities, accuracy)
