"""Run one job over a folder of landed tables, or ingest raw feeds.

    python -m basketry JOB LANDED_FOLDER [--output PATH] [--show N]
    python -m basketry ingest_purchases FEED TABLE_PATH [--load-date DAY]
    python -m basketry nightly FEEDS_FOLDER TABLES_FOLDER [--load-date DAY]

The ingestions are ingest_purchases, ingest_customers, ingest_products,
ingest_categories and ingest_order_log. ``nightly`` runs all of them, from the
subfolders purchases, shoppers, products, categories and order_log, and then the
saved reports. The load date is today's unless given. A failure ends the command
with a non-zero exit status.

``--list`` prints the job names. With ``--output`` the result is written as
Parquet (replacing that path); otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from basketry import jobs
from basketry.plans import ingest

#: The table that each ingestion command publishes.
INGESTIONS = {
    "ingest_purchases": "purchase_lines",
    "ingest_customers": "shoppers",
    "ingest_products": "catalog_products",
    "ingest_categories": "shop_categories",
    "ingest_order_log": ingest.ORDER_LOG_TABLE,
}


def job_names() -> list[str]:
    """Public functions of :mod:`basketry.jobs` that take (spark, folder)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            names.append(name)
    return sorted(names)


def ingest_command(argv: list[str]) -> None:
    """One ingestion or the nightly run, from its command-line arguments."""
    parser = argparse.ArgumentParser(prog="basketry", description="Publish raw feeds as tables.")
    parser.add_argument("job", choices=[*INGESTIONS, "nightly"])
    parser.add_argument("source", help="the feed, or for 'nightly' the folder of all feeds")
    parser.add_argument("target", help="where the table goes, or for 'nightly' all tables")
    parser.add_argument("--load-date", help="yyyy-MM-dd, today by default")
    parser.add_argument("--database", help="catalog database of the tables")
    parser.add_argument("--notes", help="Parquet table of publishing notes")
    parser.add_argument("--single-line", nargs="*", default=[], metavar="TABLE",
                        help="tables whose feeds hold no line breaks in values: large files are read in parallel")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"basketry {args.job}").getOrCreate()
    notes = spark.read.parquet(args.notes) if args.notes else None
    day = dt.date.fromisoformat(args.load_date) if args.load_date else dt.date.today()
    if args.job == "nightly":
        folders = {f: f"{args.source}/{f}" for f in ("purchases", "shoppers", "products", "categories", "order_log")}
        inputs = ingest.NightlyInputs(**folders, single_line=frozenset(args.single_line))
        ingest.nightly_load_and_reports(spark, inputs, notes, args.target, day, args.database).show(truncate=False)
        return
    table = INGESTIONS[args.job]
    name = ingest.qualified(table, args.database)
    if table == ingest.ORDER_LOG_TABLE:
        done = ingest.ingest_order_log(spark, args.source, args.target, day, notes, name)
    else:
        done = ingest.ingest_feed(spark, args.source, name, args.target, day, notes, multi_line=table not in args.single_line)
    print(f"{done.name}: {done.rows} rows")


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] in (*INGESTIONS, "nightly"):
        ingest_command(argv)
        return
    parser = argparse.ArgumentParser(prog="basketry", description="Run a basketry job over landed tables.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("folder", nargs="?", help="folder holding the landed Parquet tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = SparkSession.builder.appName(f"basketry {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
