"""Looking up values by key where one key may have a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Over how many tasks the rows of one key may spread.
SLOTS = 64


def looked_up(rows: DataFrame, table: DataFrame, keys: list[str], spread_by: list[str] | None = None) -> DataFrame:
    """``rows`` with the columns of ``table``, which has at most one row a key; null where it has none.

    Rows of one key are dealt into slots by a hash of ``spread_by``, else of the whole row, and each slot
    that is in use gets its own copy of the table's row. The first join sees at
    most ``SLOTS`` rows of a key, the second a part of the key's rows.
    """
    dealt = rows.withColumn("lookup_slot", F.pmod(F.xxhash64(*(spread_by or rows.columns)), F.lit(SLOTS)))
    copies = dealt.select(*keys, "lookup_slot").distinct().join(table, keys)
    return dealt.join(copies, [*keys, "lookup_slot"], "left").drop("lookup_slot")
