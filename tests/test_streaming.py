import datetime as dt
import os

from pyspark.sql import functions as F

from basketlens.plans.feed_runs import clean_feed_lines
from basketlens.schema import FEED, LINE_COLUMNS
from basketlens.streaming.feed_stream import FeedStreams

from .test_feed import feed_rows


def land(spark, rows, folder):
    df = spark.createDataFrame(rows, FEED)
    for i, b in enumerate(sorted({r[0] for r in rows})):
        target = os.path.join(folder, f"batch-{b:04d}")
        df.filter(F.col("batch_id") == b).coalesce(1).write.parquet(target)
        for name in os.listdir(target):
            os.utime(os.path.join(target, name), (1_000_000 + i, 1_000_000 + i))
    return os.path.join(folder, "*")


def extra_rows():
    t = dt.datetime(2023, 12, 12, 9, 0, 0)
    # made-up feed text for the tests: a repeat of a clean line with a new line number, and a cancellation
    return [(3, 1, t, "INV7", "G", 'BAG, "BIG"', "3", "2023-12-10 07:00:00", "1.5", "12.0", "UK"),
            (3, 2, t, "INV7", "G", 'BAG, "BIG"', "3", "2023-12-10 07:00:00", "1.50", "12.0", "UK"),
            (3, 3, t, "C8", "H", "POT", "-1", "2023-12-11 07:00:00", "1.5", "12.0", "UK")]


def test_stream_clean_lines_equal_batch_and_restart_adds_nothing(spark, tmp_dir):
    rows = feed_rows() + extra_rows()
    landing = land(spark, rows, os.path.join(tmp_dir, "landing"))
    streams = FeedStreams(spark, landing, os.path.join(tmp_dir, "work"))
    got = streams.run_clean_lines()
    want = clean_feed_lines(spark.createDataFrame(rows, FEED))
    def as_set(df):
        return sorted(map(tuple, df.select(*LINE_COLUMNS).collect()), key=str)
    assert as_set(got) == as_set(want)
    again = streams.run_clean_lines()   # same checkpoint: nothing new to process
    assert again.count() == got.count()


def test_stream_audit_and_revenue(spark, tmp_dir):
    rows = feed_rows() + extra_rows()
    landing = land(spark, rows, os.path.join(tmp_dir, "landing"))
    streams = FeedStreams(spark, landing, os.path.join(tmp_dir, "work"))
    a = streams.run_audit().first()
    assert a.received == len(rows)
    assert a.received == a.rejected + a.resent + a.dropped_missing_cid + a.dropped_cancellations \
        + a.dropped_bad_qty_price + a.dropped_duplicates + a.clean_rows
    assert (a.rejected, a.resent, a.dropped_duplicates, a.dropped_cancellations) == (4, 1, 1, 1)
    months = {r.month: (r.revenue, r.lines) for r in streams.run_monthly_revenue().collect()}
    assert months == {"2023-12": (7.5 + 4.5, 2)}


def test_stream_resumes_when_more_batches_land(spark, tmp_dir):
    rows = feed_rows() + extra_rows()
    first = [r for r in rows if r[0] < 3]
    later = [r for r in rows if r[0] == 3]
    folder = os.path.join(tmp_dir, "landing")
    landing = land(spark, first, folder)
    streams = FeedStreams(spark, landing, os.path.join(tmp_dir, "work"))
    streams.run_clean_lines()
    audit_before = streams.run_audit().first()
    land(spark, later, folder)                      # batch 3 arrives after the stop
    got = streams.run_clean_lines()                 # restart from the checkpoints
    want = clean_feed_lines(spark.createDataFrame(rows, FEED))
    assert got.drop("line_total").exceptAll(want).count() == 0
    assert want.exceptAll(got.drop("line_total")).count() == 0
    audit_after = streams.run_audit().first()
    assert audit_after.received == audit_before.received + len(later)
    assert audit_after.received == audit_after.rejected + audit_after.resent + audit_after.dropped_missing_cid \
        + audit_after.dropped_cancellations + audit_after.dropped_bad_qty_price \
        + audit_after.dropped_duplicates + audit_after.clean_rows


def test_a_small_feed_keeps_its_state_in_few_parts(spark, tmp_dir):
    landing = land(spark, feed_rows(), os.path.join(tmp_dir, "landing"))
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 7)
    try:
        FeedStreams(spark, landing, os.path.join(tmp_dir, "few")).run_monthly_revenue()
        FeedStreams(spark, landing, os.path.join(tmp_dir, "told"), state_parts=3).run_monthly_revenue()
        assert spark.conf.get(setting) == "7"
    finally:
        spark.conf.set(setting, before)
    parts = {work: len([name for name in os.listdir(os.path.join(tmp_dir, work, "checkpoints/monthly_revenue/state/0"))
                        if name.isdigit()]) for work in ("few", "told")}
    assert parts == {"few": 1, "told": 3}
