import math
import os

from pyspark.sql import functions as F

from basketlens.operators import cleaning, history
from basketlens.plans.base import Segmentation
from basketlens.sources import tables


def test_last_month_equals_full_segmentation(spark, data_root):
    lines = tables.invoice_lines(spark, os.path.join(data_root, "sf0.001"))
    clean = cleaning.clean_transactions(lines).persist()
    hist = history.month_end_segments(clean).persist()
    last = hist.agg(F.max("as_of")).first()[0]
    got = sorted(map(tuple, hist.filter(F.col("as_of") == last).drop("as_of").collect()))
    full = Segmentation(lines).segmented.select("customer_id", "recency", "frequency", "monetary", "segment")
    assert got == sorted(map(tuple, full.collect()))
    mig = history.segment_migration(clean)
    total = mig.agg(F.sum("customers")).first()[0]
    assert total == full.count()
