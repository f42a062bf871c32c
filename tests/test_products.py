"""Returns, product pairs, mailings and forecasts on hand-made lines."""

import datetime as dt
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from basketlens.operators.forecast import repurchase_forecast
from basketlens.operators.products import match_returns_to_sales, products_bought_together
from basketlens.operators.recommend import recommend_products
from basketlens.schema import LINE_COLUMNS

DAY = dt.datetime(2023, 1, 1)
SCHEMA = ("invoice string, stock_code string, description string, quantity bigint, "
          "invoice_date timestamp_ntz, price double, customer_id bigint, country string")


def line(invoice, day, quantity=1, code="A", price=2.0, customer=1):
    return invoice, code, None, quantity, DAY + dt.timedelta(days=day), price, customer, None


def test_return_finds_latest_sale_with_enough_units(spark):
    lines = spark.createDataFrame([
        line("S1", 0, 8), line("S2", 1, 5), line("S3", 2, 4), line("S9", 9, 9), line("S4", 1, 9, price=3.0),
        line(None, 2, 4), line("C1", 3, -5), line("C1", 3, -5), line("C2", 3, -4), line("C3", 3, -8),
        line("C4", 3, -9), line("C5", 3, -1, code="B"), line("c6", 3, -1)], SCHEMA)
    found = {r["invoice"]: (r["sale_invoice"], r["returned_value"]) for r in match_returns_to_sales(lines).collect()}
    assert found == {"C1": ("S2", 10.0), "C2": ("S3", 8.0), "C3": ("S1", 16.0), "C4": (None, 18.0), "C5": (None, 2.0)}


def test_pairs_count_orders_and_leave_out_services(spark):
    lines = spark.createDataFrame([
        line("S1", 0, code="A"), line("S1", 0, code="A"), line("S1", 0, code="B"), line("S1", 0, code="POST"),
        line("S2", 0, code="A"), line("S3", 0, code="POST"), line(None, 0, code="A"), line(None, 0, code="B")], SCHEMA)
    catalog = spark.createDataFrame([("POST", "service"), ("A", "toys")], "stock_code string, category string")
    pairs = [tuple(r) for r in products_bought_together(lines, catalog).collect()]
    assert pairs == [("A", "B", 1, 2, 1, 1.5)]


@pytest.mark.parametrize("block_bytes", [1 << 20, 50])
def test_recommendations_stay_within_a_group_of_customers(spark, block_bytes):
    """Even customers buy even products, odd ones odd products; each has one that links to few others."""
    rng = random.Random(4)
    held = {c: {2 * rng.randint(0, 9) + c % 2 for _ in range(4)} for c in range(40)}
    held[0] = set(range(0, 18, 2))
    held[1] = set(range(1, 20, 2))
    lines = spark.createDataFrame([line(f"S{c}", 0, code=f"P{p:02}", customer=c) for c, ps in held.items() for p in ps]
                                  + [line("S0", 0, code="POST", customer=0)], SCHEMA)
    catalog = spark.createDataFrame([("POST", "service")], "stock_code string, category string")
    got = {}
    for r in recommend_products(lines, catalog, 5, block_bytes).orderBy("customer_id", "rank").collect():
        got.setdefault(r.customer_id, []).append(int(r.stock_code[1:]))
        assert r.rank == len(got[r.customer_id])
    for c, ps in held.items():
        own = [p for p in got[c] if p % 2 == c % 2]
        assert len(set(got[c])) == 5 and not ps & set(got[c])
        assert len(own) == min(5, 10 - len(ps)) and got[c][:len(own)] == own
    assert recommend_products(lines.limit(0), catalog).count() == 0


def test_regular_buyers_are_likelier_to_return(spark):
    """Even customers buy every ten days; odd ones bought once, at different times."""
    rows = [line(f"S{c}-{d}", d, customer=c) for c in range(0, 40, 2) for d in range(0, 300, 10)]
    rows += [line(f"S{c}", 5 * c, customer=c) for c in range(1, 40, 2)]
    clean = spark.createDataFrame(rows, SCHEMA).select(*LINE_COLUMNS)
    seen = Observation("rows")
    clean.observe(seen, F.count(F.lit(1)).alias("rows")).collect()  # such a session can't be sent to tasks
    chance = {r[0]: r[1] for r in repurchase_forecast(clean, DAY + dt.timedelta(days=290)).collect()}
    assert len(chance) == 40
    assert min(chance[c] for c in range(0, 40, 2)) > 0.9 > 0.5 > max(chance[c] for c in range(1, 40, 2))


def test_forecast_without_history_is_even(spark):
    clean = spark.createDataFrame([line("S1", 0)], SCHEMA)
    assert [tuple(r) for r in repurchase_forecast(clean, DAY).collect()] == [(1, 0.5)]
