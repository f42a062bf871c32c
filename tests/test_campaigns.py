"""Second orders and offers on small rows made up for the tests."""

import math

from pyspark.sql import functions as F

from basketlens.operators.campaigns import offer_test_result, second_order_timing

from .test_products import SCHEMA, line


def test_customers_still_waiting_count_as_long_as_they_are_seen(spark):
    """Second orders after one and two days, and a customer without one, seen for one day."""
    clean = spark.createDataFrame([
        line("S1", 0, customer=1), line("S1", 0, customer=1), line("S2", 1, customer=1), line("S3", 2, customer=1),
        line("S4", 0, customer=2), line("S5", 2, customer=2), line("S6", 1, customer=3), line(None, 2, customer=3),
        line(None, 0, customer=4)], SCHEMA)
    rows = [tuple(r) for r in second_order_timing(clean).orderBy("days").collect()]
    assert [r[:3] for r in rows] == [(1, 3, 1), (2, 1, 1)]
    assert math.isclose(rows[0][3], 1 / 3) and rows[1][3] == 1.0
    assert second_order_timing(clean.limit(0)).count() == 0


def test_offers_are_compared_by_buyers(spark):
    tested = spark.range(200).withColumnRenamed("id", "customer_id")
    offer = F.when(F.col("customer_id") % 2 == 0, "a").otherwise("b")
    bought = spark.createDataFrame([line("S1", 0, customer=c) for c in [*range(0, 80, 2), *range(1, 40, 2), 0, 999]], SCHEMA)
    got = {r.offer: r for r in offer_test_result(tested, bought, offer).collect()}
    assert (got["a"].buyers, got["a"].buyer_share, got["a"].spend_per_customer) == (40, 0.4, 0.82)
    assert (got["b"].buyers, got["b"].buyer_share, got["b"].spend_per_customer) == (20, 0.2, 0.4)
    z = 0.2 / math.sqrt(0.3 * 0.7 * 0.02)
    assert math.isclose(got["a"].p_value, math.erfc(z / math.sqrt(2))) and got["a"].p_value == got["b"].p_value
    alone = offer_test_result(tested, bought, F.lit("a")).collect()
    assert [r.p_value for r in alone] == [None]
    assert all(r.p_value is None for r in offer_test_result(tested, bought.limit(0), offer).collect())
