"""Physical plan shapes the jobs rely on at scale (pushdown, map-side combining, group limits)."""

import os

from basketlens.operators import cleaning, reports, rfm
from basketlens.plans import jobs
from basketlens.plans.base import Segmentation
from basketlens.sources import tables


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_rule_reaches_the_scan(spark, data_root):
    lines = tables.invoice_lines(spark, os.path.join(data_root, "sf0.001"))
    text = plan(cleaning.clean_transactions(lines))
    assert "PushedFilters: [IsNotNull(customer_id)]" in text


def test_customer_table_filters_the_scan(spark, data_root):
    text = plan(jobs.customer_rfm(spark, os.path.join(data_root, "sf0.001")))
    assert "IsNotNull(customer_id)" in text and "PushedFilters: []" not in text


def test_lines_of_one_large_customer_are_spread(spark):
    # made-up lines: one account holds nearly all of them
    lines = spark.range(2000).selectExpr(
        "cast(id as string) invoice", "'s' stock_code", "'d' description", "if(id < 1990, 1, id) customer_id")
    segmented = lines.select("customer_id").distinct().selectExpr("customer_id", "'x' segment")
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        tagged = reports.tag_lines_with_segment(lines, segmented)
        rows = tagged.where("customer_id = 1").selectExpr("spark_partition_id() p").groupBy("p").count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in rows) == 1990 and len(rows) > 1


def test_customer_aggregate_combines_map_side(spark, data_root):
    lines = tables.invoice_lines(spark, os.path.join(data_root, "sf0.001"))
    agg = rfm.customer_aggregates(cleaning.clean_transactions(lines))
    agg.collect()
    text = plan(agg)
    assert "partial_sum" in text and "partial_count(distinct invoice" in text


def test_top_products_limits_each_segment_before_the_shuffle(spark, data_root):
    seg = Segmentation(tables.invoice_lines(spark, os.path.join(data_root, "sf0.001")))
    top = reports.top_products(seg.clean, seg.segmented)
    top.collect()
    text = plan(top)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_sample_is_a_top_n_not_a_full_sort(spark, data_root):
    seg = Segmentation(tables.invoice_lines(spark, os.path.join(data_root, "sf0.001")))
    sample = reports.sample_customers(seg.customers, n=10)
    sample.collect()
    assert "TakeOrderedAndProject" in plan(sample) or "limit=10" in plan(sample).lower()


def test_order_that_names_two_countries_counts_once(spark):
    # made-up lines: one order with two countries, the first of them on the later line
    lines = spark.sql("""SELECT * FROM VALUES
        (1L, 'A', timestamp_ntz'2011-01-02 10:00:00', 2L, 1.5D, 'France'),
        (1L, 'A', timestamp_ntz'2011-01-01 10:00:00', 1L, 1.0D, 'Spain'),
        (1L, CAST(NULL AS STRING), timestamp_ntz'2010-12-31 10:00:00', 1L, 1.0D, CAST(NULL AS STRING))
        AS t(customer_id, invoice, invoice_date, quantity, price, country)""")
    row = rfm.customer_aggregates(lines).first()
    assert (row.orders, float(row.spend), row.country) == (1, 5.0, "Spain")
    assert (row.first_purchase.year, row.last_purchase.day) == (2010, 2)
