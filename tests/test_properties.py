"""Property tests: random small line tables (made up by Hypothesis) against brute-force rules."""

import datetime as dt
import math
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketlens.operators import cleaning
from basketlens.plans.base import Segmentation
from basketlens.schema import LINES

invoices = st.sampled_from([None, "INV1", "INV2", "C3", "c4", " C5", "INV6"])
codes = st.sampled_from(["A", "B", "POSTAGE"])
texts = st.sampled_from([None, "MUG", "mug", "MUG ", "CAF\u00c9", "CAFE\u0301"])
quantities = st.one_of(st.none(), st.integers(min_value=-3, max_value=5))
prices = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, -1.0, 0.5, 1.25, 3.75]))
customers = st.one_of(st.none(), st.integers(min_value=1, max_value=4))
countries = st.sampled_from([None, "UK", "UK ", "France", "Unspecified"])
times = st.sampled_from([dt.datetime(2023, 1, 1, 23, 0), dt.datetime(2023, 1, 3, 1, 0),
                         dt.datetime(2023, 2, 1, 12, 30), dt.datetime(2023, 3, 15, 8, 0)])
line = st.tuples(invoices, codes, texts, quantities, times, prices, customers, countries)
tables = st.lists(line, min_size=0, max_size=25).flatmap(
    lambda rows: st.lists(st.sampled_from(rows), max_size=5).map(lambda extra: rows + extra) if rows
    else st.just(rows))


def first_rule(r):
    inv, _, _, q, _, p, cid, _ = r
    if cid is None:
        return 1
    if inv is not None and inv.startswith("C"):
        return 2
    if q is None or p is None or math.isnan(p) or not (q > 0 and p > 0):
        return 3
    return 0


def key(r):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(tables)
def test_cleaning_and_audit_match_brute_force(spark, rows):
    raw = spark.createDataFrame(rows, LINES)
    rules = [first_rule(r) for r in rows]
    kept = {key(r) for r, k in zip(rows, rules) if k == 0}
    audit = cleaning.cleaning_audit(raw).first()
    assert audit.raw_rows == len(rows)
    assert audit.dropped_missing_cid == rules.count(1)
    assert audit.dropped_cancellations == rules.count(2)
    assert audit.dropped_bad_qty_price == rules.count(3)
    assert audit.clean_rows == len(kept)
    assert audit.dropped_duplicates == rules.count(0) - len(kept)
    clean = cleaning.clean_transactions(raw).collect()
    assert {key(tuple(r)[:8]) for r in clean} == kept and len(clean) == len(kept)
    if kept:
        total = sum(Decimal(r[3]) * Decimal(str(r[5])) for r in kept)
        assert audit.total_revenue == float(round(total, 2))
    removed = cleaning.dropped_lines_with_reason(raw).count()
    assert removed + len(kept) == len(rows)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(tables)
def test_every_customer_gets_one_segment_and_revenue_reconciles(spark, rows):
    seg = Segmentation(spark.createDataFrame(rows, LINES))
    segmented = seg.segmented.collect()
    ids = [r.customer_id for r in segmented]
    assert len(ids) == len(set(ids))
    assert all(r.segment is not None for r in segmented)
    assert all(r.recency >= 1 and r.frequency >= 0 and r.purchase_span >= 0 for r in segmented)
    clean_ids = {r.customer_id for r in seg.clean.select("customer_id").distinct().collect()}
    assert set(ids) == clean_ids
    summary = seg.summary.collect()
    assert sum(r.customer_count for r in summary) == len(ids)
    seg.release()
