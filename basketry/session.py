"""Where jobs keep intermediate and published files.

Jobs that publish tables or cut lineage write under the shared folder the
cluster names in ``spark.checkpoint.dir``, read from the session; where that is
unset they use the session's warehouse folder, where Spark itself keeps
managed tables, if all executors can see it. Each run gets its own sub-folder and catalog database, so
concurrent runs and reruns never overwrite each other's tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, else the session's warehouse folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    folder = spark.conf.get("spark.sql.warehouse.dir")
    if folder.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return os.path.join(folder, "_basketry")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run under the shared folder."""
    return os.path.join(shared_folder(spark), "runs", f"{label}-{uuid.uuid4().hex[:12]}")


def run_database(spark: SparkSession, folder: str, label: str) -> str:
    """A fresh catalog database for one run, its files under ``folder``."""
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{os.path.join(folder, '_db')}'")
    return name


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` once to the shared folder and reads it back, for results that are used more than once."""
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
