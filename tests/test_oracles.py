"""Each report against its reference SQL in DuckDB, on the smallest data folder."""

import math
import os

import duckdb
import pandas as pd
import pytest

from basketlens.plans import jobs
from basketlens.plans.feed_runs import customer_rfm_with_feed, segment_summary_with_feed
from basketlens.plans.oracle_sql import all_sql

TABLES = ["invoice_lines", "line_feed", "shopper_profiles", "product_catalog", "segment_guide"]


def cell(v):
    import datetime as dt

    import numpy as np
    if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return "-"
    if isinstance(v, (np.integer,)):
        v = int(v)
    if isinstance(v, (np.floating, float)):
        v = float(v)
        return str(int(v)) if v.is_integer() else repr(round(v, 6))
    if isinstance(v, np.ndarray):
        return str([cell(x) for x in v.tolist()])
    if isinstance(v, list):
        return str([cell(x) for x in v])
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        s = v.isoformat(sep=" ")
        return s[:-9] if s.endswith(" 00:00:00") else s
    if isinstance(v, dt.date):
        return v.isoformat()
    try:
        if pd.isna(v):
            return "-"
    except (TypeError, ValueError):
        pass
    return str(v)


def rows(df):
    return sorted(tuple(cell(v) for v in r) for r in df.itertuples(index=False))


STREAMED = {
    "stream_clean_feed_lines": lambda s, spark, root: s.run_clean_lines(),
    "stream_monthly_revenue": lambda s, spark, root: s.run_monthly_revenue(),
    "stream_feed_audit": lambda s, spark, root: s.run_audit(),
    "stream_customer_rfm": lambda s, spark, root: customer_rfm_with_feed(spark, root, s),
    "stream_segment_summary": lambda s, spark, root: segment_summary_with_feed(spark, root, s),
}


def run_report(spark, root, name, tmp_dir):
    if name in STREAMED:
        from basketlens.sources import tables
        from basketlens.streaming.feed_stream import FeedStreams

        from .test_streaming import land
        feed = tables.line_feed(spark, root)
        landing = land(spark, [tuple(r) for r in feed.collect()], os.path.join(tmp_dir, "landing"))
        return STREAMED[name](FeedStreams(spark, landing, os.path.join(tmp_dir, "work")), spark, root)
    return getattr(jobs, name)(spark, root)


@pytest.mark.parametrize("name", sorted(all_sql()))
def test_report_matches_reference_sql(spark, data_root, name, tmp_dir):
    root = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    want = con.execute(all_sql()[name]).df()
    got = run_report(spark, root, name, tmp_dir).toPandas()
    assert list(got.columns) == list(want.columns)
    assert rows(got) == rows(want)
