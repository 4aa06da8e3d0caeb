"""Splitting raw till-log lines into fields.

A data line is ``order_id#####ordered_at#####till``, split on the literal
five-character separator without any quoting. Fields after the third are
ignored (notes), an empty field is NULL, and a line with fewer than three
fields cannot become an order row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions import tilltime

SEPARATOR = "#####"
FIELD_NAMES = ("order_id", "ordered_at", "till")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_fields(value: str | Column) -> Column:
    """All '#####'-separated fields of a line, trailing empty fields kept."""
    return F.split(_col(value), SEPARATOR, -1)


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (from 0) of a split line; NULL when absent or empty."""
    return F.nullif(F.get(fields, i), F.lit(""))


def split_log_line(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``n_fields`` and the three named fields of each line.

    ``keep`` names input columns carried along (e.g. file and line number).
    """
    parts = log_fields(value)
    return df.select(
        *keep,
        F.col(value),
        F.size(parts).alias("n_fields"),
        *[field(parts, i).alias(n) for i, n in enumerate(FIELD_NAMES)],
    )


def with_order_time(df: DataFrame, stamp: str = "ordered_at") -> DataFrame:
    """Adds ``order_day`` ('yyyy-MM-dd') and ``order_time`` ('HH:mm:00'), NULL when invalid."""
    ts = tilltime.parse_stamp(stamp)
    return df.withColumn("_ts", ts).withColumns(
        {"order_day": tilltime.order_day("_ts"), "order_time": tilltime.order_time("_ts")}
    ).drop("_ts")


def short_line(n_fields: str | Column = "n_fields") -> Column:
    return _col(n_fields) < 3


def order_key(order_id: str | Column = "order_id") -> Column:
    """The order key of a log line: field 1 with surrounding spaces removed, NULL when empty."""
    return F.nullif(F.trim(_col(order_id), F.lit(" ")), F.lit(""))


# DuckDB twins, over a column ``{x}`` holding the raw line.
def sql_field(x: str, i: int) -> str:
    return f"NULLIF(string_split({x}, '#####')[{i + 1}], '')"


def sql_n_fields(x: str) -> str:
    return f"len(string_split({x}, '#####'))"
