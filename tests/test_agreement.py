"""Spark readings and their SQL twins agree on many generated strings."""

import random

import duckdb

from basketry.functions import numbers, tilltime


def _digits(rnd, n):
    return "".join(rnd.choice("0123456789") for _ in range(n))


def _field(rnd, top):
    value = str(rnd.randrange(top))
    return "0" * rnd.choice([0, 0, 0, 1, 2]) + value


def _stamp(rnd):
    if rnd.random() < 0.2:
        return _digits(rnd, rnd.randrange(12))
    day, month = _field(rnd, 34), _field(rnd, 14)
    year = rnd.choice([_field(rnd, 10), _field(rnd, 1000), _field(rnd, 12000), "2026", "2026"])
    hour, minute = _field(rnd, 26), rnd.choice([_field(rnd, 62), _field(rnd, 600)])
    sep = [rnd.choice(["/", "/", "/", "-"]), rnd.choice(["/", "/", "/", "."]), rnd.choice([" ", " ", "  ", "T"]),
           rnd.choice([":", ":", ":", "h"])]
    text = day + sep[0] + month + sep[1] + year + sep[2] + hour + sep[3] + minute
    return rnd.choice(["", " ", "  "]) + text + rnd.choice(["", "", ":59", " note", "x", "7"])


def _quantity(rnd):
    return rnd.choice(["", " ", "+", "-"]) + _digits(rnd, rnd.choice([0, 1, 2, 10, 11])) + rnd.choice(
        ["", "", ".", "." + _digits(rnd, 2), "e2", "E-1", ",5", " pcs"]) + rnd.choice(["", " "])


def _lit(v):
    return "'" + v.replace("'", "''") + "'"


def test_stamp_parsing_agrees_with_sql(spark):
    rnd = random.Random(42)
    stamps = sorted({_stamp(rnd) for _ in range(3000)})
    df = spark.createDataFrame([(s,) for s in stamps], "s string")
    got = {r["s"]: r["ts"] for r in df.select("s", tilltime.parse_stamp("s").alias("ts")).collect()}
    con = duckdb.connect()
    values = ", ".join(f"({_lit(s)})" for s in stamps)
    want = dict(con.execute(f"SELECT s, {tilltime.sql_parse_stamp('s')} FROM (VALUES {values}) t(s)").fetchall())
    assert sum(v is not None for v in want.values()) > 100
    assert got == want


def test_quantity_readings_agree_with_sql(spark):
    rnd = random.Random(7)
    texts = sorted({_quantity(rnd) for _ in range(3000)})
    df = spark.createDataFrame([(t,) for t in texts], "q string")
    got = {r["q"]: (r["i"], r["d"]) for r in df.select(
        "q", numbers.whole_number("q").alias("i"), numbers.decimal_number("q").alias("d")).collect()}
    con = duckdb.connect()
    values = ", ".join(f"({_lit(t)})" for t in texts)
    rows = con.execute(f"SELECT q, {numbers.sql_whole('q')}, {numbers.sql_decimal('q')} FROM (VALUES {values}) t(q)")
    want = {q: (i, d) for q, i, d in rows.fetchall()}
    assert got == want
