"""Publishing a DataFrame as an external, load-date partitioned, labelled table.

One call does what downstream SQL users rely on:

1. write the rows as ``;``-delimited text under ``path``, partitioned by
   ``load_date`` (static overwrite replaces everything at the path; dynamic
   replaces only the dates being written);
2. drop any old table of that name and create an external table over the path,
   its columns taken from the data;
3. recover partitions, so every date folder is visible through the table;
4. label the table: ``published`` and ``description`` from the publishing
   notes when the table has a notes row, else ``published`` = 'true' and a
   ``schema`` text; plus ``size`` = 'small' below five written rows, else 'big'.

The row count for ``size`` is observed during the write itself, so the data is
computed once. The steps are not atomic: a failure can leave files without a
table, and rerunning the same publish repairs it, because every step replaces
rather than appends. A publish refuses to write into a path its input is read
from.

The text layout is lossless for strings: NULL is written as a Unicode noncharacter,
which no text interchanges, empty text as ``""``, quotes are doubled, and values holding ``;`` or line breaks are
quoted; leading and trailing spaces are kept.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketry.sources.catalog import quote_identifier

PARTITION_COLUMN = "load_date"
SMALL_BELOW = 5

# Options shared by the writer and the table definition, so that what is
# written is read back unchanged.
TABLE_TEXT_OPTIONS = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "nullValue": "\ufdd0",
    "multiLine": "true",
    # Carriage returns then belong to the values.
    "lineSep": "\n",
}
_WRITE_ONLY_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


@dataclass(frozen=True)
class TableNote:
    """The publishing note of one table: its published flag and description."""

    published: str
    description: str


@dataclass(frozen=True)
class Published:
    """What a publish did: the table name, rows written and the labels set."""

    name: str
    path: str
    rows: int
    labels: dict


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding ``value`` unchanged."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def notes_lookup(notes: DataFrame | None, name: str) -> TableNote | None:
    """The notes row of one table, if any. Notes are a small configuration table keyed by name."""
    if notes is None:
        return None
    short = name.split(".")[-1]
    rows = notes.where(F.col("table_name") == short).select("published", "description").limit(2).collect()
    if not rows:
        return None
    return TableNote(published=rows[0]["published"], description=rows[0]["description"])


def schema_text(df: DataFrame) -> str:
    """``name type`` per column, joined by ', ', with Spark's type names (string, long, double, date)."""
    return ", ".join(f"{f.name} {f.dataType.typeName()}" for f in df.schema.fields)


def _column_ddl(df: DataFrame) -> str:
    return ", ".join(f"{quote_identifier(f.name)} {f.dataType.simpleString()}" for f in df.schema.fields)


def reads_from(df: DataFrame, path: str) -> bool:
    """True when any input file of ``df`` lies at or under ``path``, however either is written.

    Hadoop qualifies both, which fills in a missing scheme, host or working
    folder. Spark lists input files as encoded URIs, ``path`` is plain text.
    """
    jvm, conf = df.sparkSession._jvm, df.sparkSession._jsc.hadoopConfiguration()

    def qualified(location) -> str:
        return location.getFileSystem(conf).makeQualified(location).toString().rstrip("/") + "/"

    target = qualified(jvm.org.apache.hadoop.fs.Path(path))
    folders = {f.rpartition("/")[0] for f in df.inputFiles()} | set(df.inputFiles()[:1])
    return any(qualified(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f))).startswith(target) for f in folders)


def stamp_load_date(df: DataFrame, load_date: dt.date | str | None = None) -> DataFrame:
    """Sets ``load_date`` on every row: the given day, or today's date once per plan."""
    value = F.lit(str(load_date)).cast("date") if load_date is not None else F.current_date()
    return df.withColumn(PARTITION_COLUMN, value)


# Published files are read with multi-line parsing, one task per file, so
# files are capped in rows to keep read tasks small.
MAX_ROWS_PER_FILE = 2_000_000


FORMATS = ("csv", "parquet")


def write_partitioned(df: DataFrame, path: str, mode: str = "static", fmt: str = "csv") -> None:
    """Writes rows partitioned by load date, replacing the path (static) or only the written dates (dynamic).

    ``fmt`` 'csv' writes the ';' text layout; 'parquet' writes columnar files,
    which later scans read vectorised, split and column-pruned.
    """
    writer = (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        .partitionBy(PARTITION_COLUMN)
    )
    if fmt == "csv":
        writer.options(**TABLE_TEXT_OPTIONS, **_WRITE_ONLY_OPTIONS).csv(path)
    else:
        writer.parquet(path)


def write_day(df: DataFrame, path: str, day: dt.date, mode: str = "static", fmt: str = "csv") -> None:
    """Writes rows that all belong to ``day``; replaces what :func:`write_partitioned` would.

    They go straight into that date's folder. Writing by a partition column would
    first sort every task's rows by it, which takes memory and disk for all of them.
    """
    if mode == "static":
        write_partitioned(df.sparkSession.createDataFrame([], df.schema), path, mode, fmt)
    rows = df.drop(PARTITION_COLUMN)
    writer = rows.write.mode("overwrite").option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
    folder = f"{path.rstrip('/')}/{PARTITION_COLUMN}={day}"
    if fmt == "csv":
        writer.options(**TABLE_TEXT_OPTIONS, **_WRITE_ONLY_OPTIONS).csv(folder)
    else:
        writer.parquet(folder)


def register_external_table(spark: SparkSession, df: DataFrame, name: str, path: str, fmt: str = "csv") -> None:
    """Drops any table ``name`` and creates an external table over ``path`` with ``df``'s columns."""
    ident = quote_identifier(name)
    options = ""
    if fmt == "csv":
        pairs = ", ".join(f"{sql_string(k)} {sql_string(v)}" for k, v in TABLE_TEXT_OPTIONS.items())
        options = f" OPTIONS ({pairs})"
    spark.sql(f"DROP TABLE IF EXISTS {ident}")
    spark.sql(
        f"CREATE TABLE {ident} ({_column_ddl(df)}) USING {fmt}{options} "
        f"PARTITIONED BY ({quote_identifier(PARTITION_COLUMN)}) LOCATION {sql_string(path)}"
    )


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Registers every load-date folder under the table's path; repeating it changes nothing."""
    spark.catalog.recoverPartitions(name)


def labels_for(df: DataFrame, name: str, rows: int, note: TableNote | None) -> dict:
    """Labels for a published table: notes or defaults, plus the size class. A NULL in the notes counts as not set."""
    labels = {"published": ((note and note.published) or "true").lower()}
    if note is not None and note.description is not None:
        labels["description"] = note.description
    else:
        labels["schema"] = schema_text(df)
    labels["size"] = "small" if rows < SMALL_BELOW else "big"
    return labels


def set_labels(spark: SparkSession, name: str, labels: dict) -> None:
    props = ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in labels.items())
    spark.sql(f"ALTER TABLE {quote_identifier(name)} SET TBLPROPERTIES ({props})")


def publish(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    path: str,
    load_date: dt.date | str | None = None,
    notes: DataFrame | None = None,
    mode: str = "static",
    fmt: str = "csv",
) -> Published:
    """Publishes ``df`` as table ``name`` over ``path``; see the module description.

    ``df`` gets ``load_date`` (replacing any column of that name). ``mode`` is
    'static' (the default: earlier dates at the path are removed) or 'dynamic'
    (only the dates written are replaced, earlier ones stay registered).
    ``fmt`` is 'csv' (the ';' text layout, the default) or 'parquet'.
    """
    if mode not in ("static", "dynamic"):
        raise ValueError(f"unknown overwrite mode {mode!r}")
    if fmt not in FORMATS:
        raise ValueError(f"unknown table format {fmt!r}")
    if reads_from(df, path):
        raise ValueError(f"refusing to publish {name} into {path}: the input is read from there")
    day = stamp_load_date(spark.range(1), load_date).first()[PARTITION_COLUMN]
    if day is None:
        raise ValueError(f"no date: {load_date!r}")
    stamped = stamp_load_date(df, day)
    observation = Observation(f"publish_{name}")
    counted = stamped.observe(observation, F.count(F.lit(1)).alias("rows"))
    # Without rows there is no folder for the date, and a dynamic write replaces nothing.
    if mode == "dynamic" and df.isEmpty():
        write_partitioned(counted, path, mode, fmt)
    else:
        write_day(counted, path, day, mode, fmt)
    rows = int(observation.get["rows"])
    if rows == 0 and mode == "static":
        write_partitioned(spark.createDataFrame([], stamped.schema), path, mode, fmt)
    register_external_table(spark, stamped, name, path, fmt)
    recover_partitions(spark, name)
    labels = labels_for(stamped, name, rows, notes_lookup(notes, name))
    set_labels(spark, name, labels)
    return Published(name=name, path=path, rows=rows, labels=labels)
