import os

import pytest
from pyspark.sql import functions as F

from basketry.sinks import publish as pub
from basketry.sources.catalog import read_published_path, table_labels


@pytest.fixture
def notes(spark):
    # A publishing note made up for the test.
    return spark.createDataFrame(
        [("cats", "TRUE", "Catégories de l'été; \"as is\"")], "table_name string, published string, description string"
    )


def labels(spark, name):
    return {r["key"]: r["value"] for r in table_labels(spark, [name]).collect()}


@pytest.mark.parametrize("n,size", [(0, "small"), (4, "small"), (5, "big")])
def test_size_class_counts_rows_written(spark, scratch, n, size):
    df = spark.range(n).select(F.col("id").cast("int").alias("k"), F.lit("x").alias("n"))
    name = f"size_{n}"
    result = pub.publish(spark, df, name, os.path.join(scratch, name), "2026-07-01")
    assert result.rows == n
    assert labels(spark, name)["size"] == size
    assert spark.table(name).count() == n
    if n == 0:
        assert spark.sql(f"SHOW PARTITIONS {name}").count() == 0


def test_default_labels_include_schema(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "k int, n string")
    pub.publish(spark, df, "plain", os.path.join(scratch, "plain"), "2026-07-01")
    got = labels(spark, "plain")
    assert got == {"published": "true", "schema": "k integer, n string, load_date date", "size": "small"}


def test_configured_labels_copy_notes(spark, scratch, notes):
    df = spark.createDataFrame([("1", "a")], "category_id string, name string")
    pub.publish(spark, df, "cats", os.path.join(scratch, "cats"), "2026-07-01", notes)
    got = labels(spark, "cats")
    assert got == {"published": "true", "description": "Catégories de l'été; \"as is\"", "size": "small"}


def test_values_round_trip_unchanged(spark, scratch):
    # Made-up values: NULL, empty, padded, separators, quotes, backslashes, line breaks.
    values = [("1", None), ("2", ""), ("3", "  pad  "), ("4", "a;b"), ("5", 'q"uote'), ("6", "back\\slash"),
              ("7", "line\nbreak"), ("8", "Zoë 東京"), ("9", "\\N literal? no")]
    df = spark.createDataFrame(values, "k string, v string")
    pub.publish(spark, df, "awkward", os.path.join(scratch, "awkward"), "2026-07-01")
    back = {r["k"]: r["v"] for r in spark.table("awkward").collect()}
    assert back == dict(values)


def test_static_overwrite_replaces_dates_dynamic_keeps_them(spark, scratch):
    df = spark.createDataFrame([("1",)], "k string")
    path = os.path.join(scratch, "dated")
    pub.publish(spark, df, "dated", path, "2026-07-01")
    pub.publish(spark, df, "dated", path, "2026-07-02")
    assert [str(r[0]) for r in spark.table("dated").select("load_date").collect()] == ["2026-07-02"]
    pub.publish(spark, df, "dated", path, "2026-07-03", mode="dynamic")
    pub.publish(spark, df, "dated", path, "2026-07-03", mode="dynamic")
    got = sorted(str(r[0]) for r in spark.table("dated").select("load_date").collect())
    assert got == ["2026-07-02", "2026-07-03"]


def test_drop_table_keeps_files_and_republish_reattaches(spark, scratch):
    df = spark.createDataFrame([("1", "a"), ("1", "a")], "k string, v string")
    path = os.path.join(scratch, "kept")
    pub.publish(spark, df, "kept", path, "2026-07-01")
    spark.sql("DROP TABLE kept")
    assert not spark.catalog.tableExists("kept")
    assert read_published_path(spark, path, ["k", "v"]).count() == 2
    pub.publish(spark, df, "kept", path, "2026-07-01")
    assert spark.table("kept").count() == 2


def test_refuses_to_overwrite_its_own_input(spark, scratch):
    df = spark.createDataFrame([("1",)], "k string")
    path = os.path.join(scratch, "self")
    pub.publish(spark, df, "self_t", path, "2026-07-01")
    with pytest.raises(ValueError):
        pub.publish(spark, spark.table("self_t"), "self_t", path, "2026-07-02")


def test_schema_change_follows_new_data(spark, scratch):
    path = os.path.join(scratch, "evolving")
    pub.publish(spark, spark.createDataFrame([("1",)], "k string"), "evolving", path, "2026-07-01")
    pub.publish(spark, spark.createDataFrame([("1", "x")], "k string, extra string"), "evolving", path, "2026-07-02")
    assert spark.table("evolving").columns == ["k", "extra", "load_date"]


def test_rerun_after_interrupted_publish_equals_clean_run(spark, scratch):
    df = spark.createDataFrame([(str(i),) for i in range(10)], "k string")
    path = os.path.join(scratch, "resumed")
    stamped = pub.stamp_load_date(df.where(F.col("k") < "5"), "2026-07-01")
    pub.write_partitioned(stamped, path)  # stopped after writing part of the files
    pub.publish(spark, df, "resumed", path, "2026-07-01")
    assert spark.table("resumed").count() == 10
    assert labels(spark, "resumed")["size"] == "big"


def test_unregistered_partition_is_not_read_through_the_table(spark, scratch):
    df = spark.createDataFrame([("1",), ("2",)], "k string")
    path = os.path.join(scratch, "registered")
    pub.publish(spark, df, "registered", path, "2026-07-01", mode="dynamic")
    pub.write_partitioned(pub.stamp_load_date(df, "2026-07-02"), path, mode="dynamic")
    assert [str(r[0]) for r in spark.table("registered").select("load_date").distinct().collect()] == ["2026-07-01"]
    pub.recover_partitions(spark, "registered")
    assert spark.table("registered").count() == 4


def test_parquet_tables_round_trip_with_the_same_labels(spark, scratch):
    # Made-up values including NULL, empty and padded text.
    df = spark.createDataFrame([("1", None), ("2", ""), ("3", " x ")], "k string, v string")
    result = pub.publish(spark, df, "columnar", os.path.join(scratch, "columnar"), "2026-07-01", fmt="parquet")
    assert result.labels == {"published": "true", "schema": "k string, v string, load_date date", "size": "small"}
    assert sorted((r["k"], r["v"]) for r in spark.table("columnar").collect()) == [("1", None), ("2", ""), ("3", " x ")]
    assert "parquet" in spark.sql("DESCRIBE TABLE EXTENDED columnar").where("col_name = 'Provider'").first()[1]


@pytest.mark.parametrize("spelling", ["{}", "file:{}", "file://{}", "{}/", "{}/../source with space"])
def test_publishing_into_the_inputs_folder_is_refused_however_it_is_written(spark, scratch, spelling):
    source = os.path.join(scratch, "source with space")
    spark.createDataFrame([("1",)], "k string").write.parquet(source)
    with pytest.raises(ValueError, match="refusing"):
        pub.publish(spark, spark.read.parquet(source), "own_input", spelling.format(source), "2026-07-01")
    assert spark.read.parquet(source).count() == 1


def test_line_ends_and_null_like_texts_survive_in_every_place(spark, scratch):
    # Deliberately awkward texts, made up for this test.
    texts = ["a\r\nb", "a\rb", "a\nb", "\r", "\\N", "", None, " x ", "a\\", '"', "b"]
    df = spark.createDataFrame([(t, t) for t in texts], "k string, v string").coalesce(1)
    pub.publish(spark, df, "line_ends", os.path.join(scratch, "line ends"), "2026-07-01")
    got = [(r["k"], r["v"]) for r in spark.table("line_ends").collect()]
    assert sorted(got, key=repr) == sorted([(t, t) for t in texts], key=repr)


@pytest.mark.parametrize("fmt", pub.FORMATS)
def test_rows_of_one_date_are_not_written_by_partition(spark, scratch, monkeypatch, fmt):
    # Spark sorts rows by the partition column in each task before it writes them so.
    write, sorted_rows = pub.write_partitioned, []

    def counting(rows, *args):
        sorted_rows.append(rows.count())
        write(rows, *args)

    monkeypatch.setattr(pub, "write_partitioned", counting)
    done = pub.publish(spark, spark.range(50).selectExpr("cast(id as string) AS a"), "unsorted", os.path.join(scratch, "t"),
                       "2026-07-01", fmt=fmt)
    assert sum(sorted_rows) == 0
    assert done.rows == 50
    assert {str(r["load_date"]) for r in spark.table("unsorted").collect()} == {"2026-07-01"}
    assert spark.table("unsorted").count() == 50
