import pytest

from basketlens.operators import quantiles, segments
from basketlens.plans.base import Segmentation

EXPECTED = {
    # customer: recency, frequency, monetary, aov, span, country, segment
    1: (1, 4, 330.00, 82.50, 98, "France", "Champions"),
    2: (7, 2, 26.25, 13.12, 29, "Spain", "Loyal Customers"),
    3: (19, 1, 10.00, 10.00, 0, "Spain", "Promising"),
    4: (181, 3, 180.00, 60.00, 151, "France", "At-Risk"),
    5: (327, 1, 40.00, 40.00, 0, "Germany", "Hibernating"),
    6: (190, 2, 7.50, 3.75, 92, "Germany", "Needs Attention"),
}


def test_exact_percentiles_equal_the_built_in_ones(spark):
    values = spark.range(0, 5003).selectExpr("'m' AS measure", "CAST((id * 7919) % 1013 AS DOUBLE) / 3 AS value")
    probs = (0.1, 0.25, 0.5, 0.75, 0.99)
    got = quantiles.exact_percentiles(values, probs).drop("measure").first()
    assert list(got) == values.selectExpr(f"percentile(value, array{probs})").first()[0]


def test_percentiles_interpolate(spark):
    values = spark.createDataFrame([("x", 1.0), ("x", 2.0), ("x", 3.0), ("x", 10.0)], "measure string, value double")
    r = quantiles.exact_percentiles(values).first()
    assert (r.p25, r.p50, r.p75) == (1.75, 2.5, 4.75)
    assert quantiles.exact_percentiles(values.limit(0)).count() == 0


def test_approx_percentiles_are_actual_values(spark):
    values = spark.range(0, 10000).selectExpr("'m' AS measure", "CAST(id AS DOUBLE) AS value")
    r = quantiles.approx_percentiles(values).first()
    assert abs(r.p50 - 5000) <= 100 and float(r.p50).is_integer()


def test_playbook_unknown_segment(spark):
    guide = spark.createDataFrame([("Champions", "#22c55e", "t", "r", "s", ["a", "b"], "o")],
                                  "segment string, color string, value_tier string, risk string, "
                                  "strategy string, actions array<string>, outlook string")
    df = spark.createDataFrame([(1, "Champions"), (2, "Unknown")], "customer_id long, segment string")
    got = {r.customer_id: (r.color, r.strategy) for r in segments.with_playbook(df, guide).collect()}
    assert got == {1: ("#22c55e", "s"), 2: ("#888", None)}
