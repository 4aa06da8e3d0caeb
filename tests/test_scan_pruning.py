"""Column pruning and filter pushdown reach the Parquet scans of the landed tables."""

import re

from basketry import jobs


def _scans(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"FileScan parquet \[([^\]]*)\].*?PushedFilters: \[([^\]]*)\]", plan)


def test_flagship_report_reads_only_the_columns_it_needs(spark, small_dir):
    df = jobs.top_categories_unsaved(spark, small_dir)
    df.collect()
    scans = {tuple(sorted(re.sub(r"#\d+", "", c).split(","))): f for c, f in _scans(df)}
    assert ("product_id", "qty") in scans
    assert "IsNotNull(product_id)" in scans[("product_id", "qty")]
    assert ("category_id", "product_id") in scans
    assert ("category_id", "name") in scans


def test_row_projection_reads_no_extra_columns(spark, small_dir):
    df = jobs.select_alias(spark, small_dir)
    df.collect()
    (columns, _), = _scans(df)
    assert sorted(re.sub(r"#\d+", "", columns).split(",")) == ["customer_id", "order_id", "product_id", "qty"]
