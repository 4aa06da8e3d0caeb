"""Reading delimited retail feeds.

Feeds are ``;``-separated text with a header line. Every column is read as a
nullable string named by the header; nothing is inferred, since ids such as
``007`` must survive as written. An empty field reads as NULL.

A record whose field count differs from the header's is malformed and is
dropped. Spark's own ``DROPMALFORMED`` mode decides that on the columns a query
happens to read, so ``count()`` and a full read can disagree. Here the parser
is given a corrupt-record column and the filter on it stays in every plan built
on the result; Spark turns off CSV column pruning whenever that column is
required, so a record is malformed or not whatever is later selected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MALFORMED_COLUMN = "_malformed_record"

# Quoting as written by common spreadsheet tools: values holding the separator,
# quotes or line breaks are quoted, and a quote inside is doubled.
FEED_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_header(spark: SparkSession, path: str, sep: str = ";") -> list[str]:
    """Column names from the header line of a feed (reads only the first line)."""
    return spark.read.options(header=True, sep=sep, inferSchema=False, **FEED_OPTIONS).csv(path).columns


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ";",
    columns: list[str] | None = None,
    drop_malformed: bool = True,
    multi_line: bool = True,
    header: bool = True,
) -> DataFrame:
    """Reads a delimited feed with a header into string columns named by the header.

    ``columns`` overrides the header names (the header line is still skipped);
    with ``header=False`` the files hold data lines only and ``columns`` names them.
    With ``drop_malformed`` a record whose field count differs from the header's
    is left out of every query built on the result. ``multi_line`` lets quoted
    values hold line breaks; it keeps each file in one task, so feeds should
    arrive as many files rather than one very large one.
    """
    names = columns or read_header(spark, path, sep)
    fields = [T.StructField(n, T.StringType(), True) for n in names]
    reader = spark.read.options(header=header, sep=sep, multiLine=multi_line, **FEED_OPTIONS)
    if not drop_malformed:
        return reader.schema(T.StructType(fields)).option("mode", "PERMISSIVE").csv(path)
    schema = T.StructType(fields + [T.StructField(MALFORMED_COLUMN, T.StringType(), True)])
    df = (
        reader.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", MALFORMED_COLUMN)
        .csv(path)
    )
    first = F.col(names[0])
    # The second term only keeps a data column in the scan: a query that reads
    # nothing but the corrupt-record column is refused by Spark.
    well_formed = F.col(MALFORMED_COLUMN).isNull() & (first.isNull() | first.isNotNull())
    return df.where(well_formed).drop(MALFORMED_COLUMN)


def write_delimited(df: DataFrame, path: str, sep: str = ";", header: bool = True) -> None:
    """Writes a feed as delimited text with a header per file; NULL and empty text both as an empty field."""
    (
        df.write.mode("overwrite")
        .options(header=header, sep=sep, nullValue="", emptyValue="", **FEED_OPTIONS)
        .csv(path)
    )
