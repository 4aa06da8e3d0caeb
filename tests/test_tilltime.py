import datetime as dt

import duckdb
import pytest

from basketry.functions import tilltime

# stamp text -> (day, time, legacy day, legacy time); stamps made up for the test.
CASES = {
    "15/03/2021 14:27": ("2021-03-15", "14:27:00", "2021-03-74", "14:03:00"),
    "27/12/2021 09:05": ("2021-12-27", "09:05:00", "2022-12-361", "09:12:00"),
    "5/1/2021 4:07": ("2021-01-05", "04:07:00", "2021-01-05", "04:01:00"),
    "15/03/2021 14:27:59": ("2021-03-15", "14:27:00", "2021-03-74", "14:03:00"),
    "28/03/2021 02:30": ("2021-03-28", "02:30:00", "2021-03-87", "02:03:00"),
    "  29/03/2026 02:15 note": ("2026-03-29", "02:15:00", "2026-03-88", "02:03:00"),
    "31/02/2021 10:00": (None, None, None, None),
    "15/03/2021 24:00": (None, None, None, None),
    "15/03/2021 10:60": (None, None, None, None),
    "2021-03-15 10:00": (None, None, None, None),
    "": (None, None, None, None),
    "15/03/2021 14:275": (None, None, None, None),
    "15/03/2021 14:27x": ("2021-03-15", "14:27:00", "2021-03-74", "14:03:00"),
    "015/003/02021 009:007": ("2021-03-15", "09:07:00", "2021-03-74", "09:03:00"),
    "1/1/5 10:00": ("0005-01-01", "10:00:00", "5-01-01", "10:01:00"),
    "15/03/20210 10:00": (None, None, None, None),
}


@pytest.fixture(scope="module")
def rendered(spark):
    df = spark.createDataFrame([(k,) for k in CASES], "s string").withColumn("ts", tilltime.parse_stamp("s"))
    out = df.select("s", "ts", tilltime.order_day("ts").alias("d"), tilltime.order_time("ts").alias("t"),
                    tilltime.legacy_day("ts").alias("ld"), tilltime.legacy_time("ts").alias("lt"))
    return {r["s"]: r for r in out.collect()}


@pytest.mark.parametrize("stamp", list(CASES))
def test_renderings(rendered, stamp):
    r = rendered[stamp]
    assert (r["d"], r["t"], r["ld"], r["lt"]) == CASES[stamp]


def test_daylight_saving_gap_is_not_shifted(spark, rendered):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        assert rendered["28/03/2021 02:30"]["ts"] == dt.datetime(2021, 3, 28, 2, 30)
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_sql_twins_agree(rendered):
    con = duckdb.connect()
    for stamp in CASES:
        lit = "'" + stamp + "'"
        ts = tilltime.sql_parse_stamp(lit)
        got = con.execute(
            f"SELECT {tilltime.sql_order_day(ts)}, {tilltime.sql_order_time(ts)}, "
            f"{tilltime.sql_legacy_day(ts)}, {tilltime.sql_legacy_time(ts)}"
        ).fetchall()[0]
        assert got == CASES[stamp], stamp
