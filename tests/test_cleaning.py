import datetime as dt

from pyspark.sql import Row

from basketlens.operators import cleaning
from basketlens.schema import LINES


def test_null_invoice_kept_nan_price_dropped_and_idempotent(spark):
    t = dt.datetime(2023, 1, 2, 3, 4, 5)
    rows = [
        Row(invoice=None, stock_code="A", description="X", quantity=2, invoice_date=t, price=1.5,
            customer_id=1, country="UK"),
        Row(invoice="INV1", stock_code="A", description="X", quantity=2, invoice_date=t, price=float("nan"),
            customer_id=1, country="UK"),
        Row(invoice=" C2", stock_code="A", description="É", quantity=1, invoice_date=t, price=2.0,
            customer_id=1, country="UK"),
        Row(invoice=" C2", stock_code="A", description="É", quantity=1, invoice_date=t, price=2.0,
            customer_id=1, country="UK"),
    ]
    raw = spark.createDataFrame(rows, LINES)
    clean = cleaning.clean_transactions(raw)
    assert clean.count() == 3  # null invoice and leading-space 'C' kept; accent forms differ
    again = cleaning.clean_transactions(clean.drop("line_total"))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, clean.collect()), key=str)
    audit = cleaning.cleaning_audit(raw).first()
    assert audit.dropped_bad_qty_price == 1


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_empty_input_gives_zero_audit(spark):
    audit = cleaning.cleaning_audit(spark.createDataFrame([], LINES)).first()
    assert audit.raw_rows == 0 and audit.clean_rows == 0 and audit.total_revenue is None
    assert audit.date_min is None


def test_line_total_is_exact(spark):
    t = dt.datetime(2023, 1, 1)
    raw = spark.createDataFrame([Row(invoice="I", stock_code="S", description="D", quantity=3, invoice_date=t,
                                     price=0.1, customer_id=1, country="UK")], LINES)
    assert cleaning.with_line_total(raw).first().line_total == 0.3
