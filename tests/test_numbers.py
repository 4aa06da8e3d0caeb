import duckdb
import pytest
from pyspark.sql import functions as F

from basketry.functions import numbers

# (text, whole number, decimal number); odd spellings as typed at a till, made up for the test.
CASES = [
    ("007", 7, 7.0),
    ("2.7", 2, 2.7),
    ("-2.7", -2, -2.7),
    (" 4 ", 4, 4.0),
    ("1e2", None, 100.0),
    ("2,5", None, None),
    ("1,5", None, None),
    ("x", None, None),
    ("two", None, None),
    ("", None, None),
    ("3 pcs", None, None),
    ("5\n", None, None),
    ("5\r\n", None, None),
    ("3000000000", None, 3000000000.0),
    ("-1", -1, -1.0),
    ("+5", 5, 5.0),
    ("2.", None, 2.0),
    (".5", None, 0.5),
    (None, None, None),
]


@pytest.fixture(scope="module")
def readings(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
    out = df.select("t", numbers.whole_number("t").alias("i"), numbers.decimal_number("t").alias("d"),
                    numbers.whole_number64("t").alias("i64"), numbers.plain_id("t").alias("pid"))
    return {r["t"]: r for r in out.collect()}


@pytest.mark.parametrize("text,whole,decimal", CASES)
def test_lenient_readings(readings, text, whole, decimal):
    r = readings[text]
    assert r["i"] == whole
    assert r["d"] == decimal


def test_sixty_four_bit_reading_keeps_large_ids(readings):
    assert readings["3000000000"]["i64"] == 3000000000
    assert readings["007"]["pid"] == 7
    assert readings["-1"]["pid"] is None


def test_sql_twins_agree(readings):
    con = duckdb.connect()
    for text, _, _ in CASES:
        lit = "NULL" if text is None else "'" + text.replace("'", "''") + "'"
        got = con.execute(
            f"SELECT {numbers.sql_whole(lit)}, {numbers.sql_decimal(lit)}, {numbers.sql_whole64(lit)}, "
            f"{numbers.sql_plain_id(lit)}"
        ).fetchall()[0]
        r = readings[text]
        assert got == (r["i"], r["d"], r["i64"], r["pid"]), text


def test_never_raises_under_ansi(spark):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    df = spark.createDataFrame([("99999999999999999999999",), ("1e999",)], "t string")
    df.select(numbers.whole_number("t"), numbers.whole_number64("t"), numbers.decimal_number("t")).collect()
    assert df.select(F.sum(numbers.whole_number("t"))).first()[0] is None
