import os

from pyspark.sql import functions as F

from basketry.sources import delimited


def write(path, name, body):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8") as f:
        f.write(body)


def test_malformed_records_dropped_whatever_is_selected(spark, scratch):
    p = os.path.join(scratch, "feed")
    write(p, "a.csv", 'a;b;c\n1;x;2\n2;y\n3;z;4;5\n4;"p;q";6\n5;;7\n')
    df = delimited.read_delimited(spark, p)
    assert [tuple(r) for r in df.orderBy("a").collect()] == [("1", "x", "2"), ("4", "p;q", "6"), ("5", None, "7")]
    assert df.count() == 3
    assert df.select("a").count() == 3
    assert df.select("c").where(F.col("c").isNotNull()).count() == 3


def test_every_file_loses_its_own_header(spark, scratch):
    p = os.path.join(scratch, "feed")
    write(p, "a.csv", "k;v\n1;one\n")
    write(p, "b.csv", "k;v\n2;two\n")
    df = delimited.read_delimited(spark, p)
    assert sorted(tuple(r) for r in df.collect()) == [("1", "one"), ("2", "two")]


def test_feed_round_trip_keeps_awkward_values(spark, scratch):
    # Made-up names holding separators, quotes, line breaks, tabs and padding.
    values = [("1", "semi;colon"), ("2", 'say "hi"'), ("3", "two\nlines"), ("4", "  padded  "),
              ("5", "tab\there"), ("6", "back\\slash"), ("7", "Ελένη 李"), ("8", None), ("9", "")]
    df = spark.createDataFrame(values, "id string, name string")
    p = os.path.join(scratch, "staged")
    delimited.write_delimited(df, p)
    back = {r["id"]: r["name"] for r in delimited.read_delimited(spark, p).collect()}
    expected = {k: (v if v != "" else None) for k, v in values}
    assert back == expected
