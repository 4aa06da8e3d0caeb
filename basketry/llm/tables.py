"""Reading the corpus tables, cutting lineage and sizing partitions."""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketry import session


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then start from files that every executor sees, so a lost
    executor costs no recomputation of what came before.
    """
    path = session.run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def extended(df: DataFrame, added: str) -> StructType:
    """The schema of ``df`` followed by the columns that a DDL text names."""
    return StructType([*df.schema.fields, *StructType.fromDDL(added).fields])


def parts_for(df: DataFrame, column: str, part_bytes: int) -> int:
    """How many parts of about ``part_bytes`` the values of a text column make."""
    total = df.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(1, math.ceil(total / part_bytes))
