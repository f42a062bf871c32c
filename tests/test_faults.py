"""Inputs that once gave wrong results: trailing line breaks, null means, clock changes, empty feeds."""

import datetime as dt

from pyspark.sql import functions as F

from basketlens.functions.hashing import hash_key
from basketlens.operators.feed import LineTableLoader
from basketlens.operators.rfm import customer_rfm, customer_value
from basketlens.operators.segments import segment_scores
from basketlens.schema import LINE_COLUMNS
from basketlens.sources import feed

LINE = "invoice string, stock_code string, description string, quantity long, invoice_date timestamp_ntz, " \
       "price double, customer_id long, country string"
FEED = "batch_id long, line_no long, received_at timestamp_ntz, invoice string, stock_code string, " \
       "description string, quantity string, invoice_date string, price string, customer_id string, country string"


def test_a_trailing_line_break_is_not_part_of_a_number(spark):
    row = spark.createDataFrame([("2\n", "2023-12-04 10:31:07\n", "2023-02-30 10:00:00")], "n string, at string, no string")
    parsed = row.select(feed.parse_quantity(F.col("n")), feed.parse_price(F.col("n")), feed.parse_customer(F.col("n")),
                        feed.parse_timestamp(F.col("at")), feed.parse_timestamp(F.col("no"))).first()
    assert list(parsed) == [None] * 5


def test_a_null_mean_has_no_radar_score(spark):
    summary = spark.createDataFrame([("A", 36.0, 4.0, 500.0, None)], "segment string, avg_recency double, "
                                    "avg_frequency double, avg_monetary double, avg_aov double")
    row = segment_scores(summary).first()
    assert (row.recency, row.frequency, row.monetary, row.aov) == (90.0, 20.0, 10.0, None)


def test_fields_do_not_run_into_each_other(spark):
    rows = spark.createDataFrame([("a\u0001vb", "c"), ("a", "b\u0001vc"), ("n", None), (None, "n")], "x string, y string")
    assert rows.select(hash_key(F.col("x"), F.col("y"))).distinct().count() == 4


def test_feeds_with_only_good_or_only_bad_lines_load(spark, tmp_dir):
    history = spark.createDataFrame([], LINE)
    good = (1, 1, dt.datetime(2023, 12, 5), "INV1", "1", "x", "2", "2023-12-04 10:31:07", "1.5", "7", "UK")
    bad = (*good[:6], "two", *good[7:])
    for name, line, loaded in (("good", good, 1), ("bad", bad, 0)):
        loader = LineTableLoader(history, f"{tmp_dir}/{name}")
        loader.load(spark.createDataFrame([line], FEED))
        assert (loader.table().select(*LINE_COLUMNS).count(), loader.quarantined().count()) == (loaded, 1 - loaded)
