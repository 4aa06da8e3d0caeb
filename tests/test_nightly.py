"""The nightly run end to end on small raw files made up for the test."""

import os

from basketry.plans import ingest
from basketry.sources.catalog import table_labels

FEEDS = {
    "purchases": "order_id;customer_id;product_id;qty\n100;1;10;5\n100;1;11;2.7\n0100;1;10;1\n101;2;12;4\n"
                 "102;2;12;3\n103;3;13;x\n104;4;14;1\n105;99;10;50\n106;03;11;2\n107;4;77;3\n",
    "shoppers": 'customer_id;name;city\n1;Ana;Lyon\n2;"Bo; Jr";\n3;Cy;Nice\n4;Dee;Pau\n',
    "products": "product_id;name;category_id\n10;tea;1\n11;coffee;1\n12;soap;2\n13;pen;3\n14;ink;9\n15;cup;4\n",
    "categories": "category_id;name\n1;drinks\n2;home\n3;office\n4;kitchen\n",
}
LOG = ("order_id#####ordered_at#####till\n100#####15/03/2026 14:27#####3\n101#####16/03/2026 9:05#####1\n"
       "102#####bad#####2\n103#####17/03/2026 10:00\n")


def write(path, name, body):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8") as f:
        f.write(body)


def test_nightly_run_publishes_everything_under_one_load_date(spark, scratch, monkeypatch):
    read = {}

    def publish(spark, df, name, path, *rest):
        done = publish_table(spark, df, name, path, *rest)
        read[name.split(".")[-1]] = {f.split("/out/")[-1].split("/")[0] for f in df.inputFiles()}
        return done

    def count(df):
        counted.extend(df.inputFiles())
        return count_rows(df)

    counted, count_rows = [], type(spark.range(1)).count
    monkeypatch.setattr(type(spark.range(1)), "count", count)
    publish_table = ingest.publish
    monkeypatch.setattr(ingest, "publish", publish)
    inputs = {}
    for feed, body in FEEDS.items():
        write(os.path.join(scratch, "in", feed), "part-0.csv", body)
        inputs[feed] = os.path.join(scratch, "in", feed)
    write(os.path.join(scratch, "in", "log"), "till_1.txt", LOG)
    notes = spark.createDataFrame(
        [("shoppers", "TRUE", "People who buy"), ("order_log", "true", "Orders from the tills")],
        "table_name string, published string, description string")
    spark.sql("CREATE DATABASE IF NOT EXISTS nightly_test")
    listing = ingest.nightly_load_and_reports(
        spark, ingest.NightlyInputs(order_log=os.path.join(scratch, "in", "log"), **inputs), notes,
        os.path.join(scratch, "out"), "2026-07-01", database="nightly_test")
    got = {r["table_name"]: (r["rows"], r["size"]) for r in listing.collect()}
    assert got == {
        "purchase_lines": (10, "big"), "shoppers": (4, "small"), "catalog_products": (6, "big"),
        "shop_categories": (4, "small"), "order_log": (3, "small"),
        "top_customers": (3, "small"), "top_customers_sql": (2, "small"),
        "least_sold_products": (5, "big"), "least_sold_products_sql": (4, "small"),
        "top_categories": (3, "small"), "top_categories_sql": (3, "small"),
    }
    # The reports rank cached totals instead of parsing the purchase lines once more each.
    assert {report: "purchase_lines" in read[report] for report in ingest.SAVED_REPORTS} == dict.fromkeys(
        ingest.SAVED_REPORTS, False)
    assert "shoppers" in read["top_customers"] & read["top_customers_sql"]
    assert any("/out/shoppers/" in f for f in counted)
    assert not any("/out/purchase_lines/" in f for f in counted)
    top = spark.table("nightly_test.top_customers_sql").collect()
    assert sorted((r["customer_id"], r["qt"]) for r in top) == [("1", 8.7), ("2", 7.0)]
    assert {str(r["load_date"]) for r in spark.table("nightly_test.order_log").collect()} == {"2026-07-01"}
    labels = {(r["table_name"], r["key"]): r["value"] for r in table_labels(
        spark, ["nightly_test.shoppers", "nightly_test.purchase_lines"]).collect()}
    assert labels[("nightly_test.shoppers", "published")] == "true"
    assert labels[("nightly_test.shoppers", "description")] == "People who buy"
    assert labels[("nightly_test.purchase_lines", "schema")].startswith("order_id string")
    shoppers = {r["customer_id"]: (r["name"], r["city"]) for r in spark.table("nightly_test.shoppers").collect()}
    assert shoppers["2"] == ("Bo; Jr", None)
