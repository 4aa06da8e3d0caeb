"""Top-k and bottom-k with a total, deterministic order.

A global sort followed by a limit plans as Spark's ``TakeOrderedAndProject``:
each task keeps only its best k rows and the driver merges k rows per task, so
no full sort or single-partition window happens however large the input.
Ties are broken by the caller's extra keys so reruns and engines agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def largest_first(metric: str | Column) -> Column:
    return _col(metric).desc_nulls_last()


def smallest_first(metric: str | Column) -> Column:
    return _col(metric).asc_nulls_first()


def ascending(c: str | Column) -> Column:
    return _col(c).asc_nulls_last()


def top_rows(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` (bounded per-task heaps, no full sort)."""
    return df.orderBy(*order).limit(k)


def with_position(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows with their 1-based position.

    The position is numbered over the at most ``k`` rows left after the limit,
    so the window never sees more than ``k`` rows.
    """
    head = top_rows(df, order, k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    spread_by: list[str] | None = None,
    buckets: int = 64,
    name: str = "position",
) -> DataFrame:
    """The first ``k`` rows of every group with their position within it.

    A group can hold a large share of all rows, so ranking runs in two steps:
    rows are first spread over ``buckets`` sub-groups by a hash of
    ``spread_by`` and each sub-group keeps its own first ``k``; the final
    ranking then sees at most ``k * buckets`` rows per group. The result is the
    same as one ranking per group because a group's first ``k`` rows are among
    the first ``k`` of their sub-groups.
    """
    if spread_by:
        bucket = F.pmod(F.xxhash64(*spread_by), F.lit(buckets))
        w1 = Window.partitionBy(*group, bucket).orderBy(*order)
        df = df.withColumn("_pre", F.row_number().over(w1)).where(F.col("_pre") <= k).drop("_pre")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= k)


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Numbers every row 1, 2, ... in ``order`` without gathering rows into one partition.

    The rows are range-partitioned and sorted, each row gets its partition and
    a within-partition id, and the sorted rows are written once to the shared
    folder so that both uses below see the same rows and partitioning. Partition row counts (one small row
    per partition) give each partition's offset, which is joined back.
    ``order`` must be total for the numbering to be deterministic.
    """
    from basketry.session import run_folder

    spark = df.sparkSession
    sorted_rows = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_rid"),
    )
    cut = run_folder(spark, "numbered")
    sorted_rows.write.parquet(cut)
    sorted_rows = spark.read.schema(sorted_rows.schema).parquet(cut)
    per_part = sorted_rows.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first")
    )
    offsets = per_part.select(
        "_part",
        "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    numbered = sorted_rows.join(F.broadcast(offsets), "_part")
    position = F.coalesce(F.col("_before"), F.lit(0)) + (F.col("_rid") - F.col("_first")) + 1
    return numbered.withColumn(name, position.cast("bigint")).drop("_part", "_rid", "_first", "_before")
