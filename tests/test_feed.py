import datetime as dt
import glob

from pyspark.sql import functions as F

from basketlens.operators.feed import LineTableLoader, feed_batch_report
from basketlens.schema import FEED, LINES
from basketlens.sources.feed import parse_feed, quarantine

T0 = dt.datetime(2023, 12, 10, 8, 0, 0)


def feed_rows():
    # made-up feed text for the tests
    return [
        (1, 1, T0, "INV1", "A", "MUG", "2", "2023-12-09 10:00:00", "3.75", "10007.0", "UK"),
        (1, 2, T0, "INV2", "B", "JAR", "one", "2023-12-09 10:00:00", "1.00", "1.0", "UK"),
        (1, 3, T0, "INV3", "C", "LAMP", "1", "09/12/2023 10:00", "1.00", "2.0", "UK"),
        (1, 4, T0, "INV4", "D", "CARD", "1", "2023-12-01 10:00:00", "3,75", "3.0", "UK"),
        (1, 5, T0, "INV5", "E", "NA", "1", "2023-12-01 10:00:00", "2.00", "ACC-10007", "UK"),
        (1, 6, T0, "INV6", "F", "None", "", "2023-11-01 10:00:00", "NaN", "nan", ""),
        (2, 1, T0 + dt.timedelta(days=1), "INV1", "A", "MUG", "2", "2023-12-09 10:00:00", "3.75", "10007.0", "UK"),
        (2, 2, T0 + dt.timedelta(days=1), "INV7", "G", "BAG, \"BIG\"", "-3", "2023-12-10 07:00:00", "-1.5",
         "-12.9", "UK"),
    ]


def test_parse_and_errors(spark):
    parsed = {(r.batch_id, r.line_no): r for r in parse_feed(spark.createDataFrame(feed_rows(), FEED)).collect()}
    ok = parsed[(1, 1)]
    assert (ok.quantity, ok.price, ok.customer_id, ok.error) == (2, 3.75, 10007, None)
    assert ok.invoice_date == dt.datetime(2023, 12, 9, 10, 0, 0)
    assert parsed[(1, 2)].error == "quantity" and parsed[(1, 2)].quantity is None
    assert parsed[(1, 3)].error == "invoice_date"
    assert parsed[(1, 4)].error == "price"
    assert parsed[(1, 5)].error == "customer_id" and parsed[(1, 5)].description is None
    six = parsed[(1, 6)]
    assert six.error is None and six.quantity is None and six.price is None and six.customer_id is None
    assert six.country is None and six.description is None
    neg = parsed[(2, 2)]
    assert (neg.quantity, neg.price, neg.customer_id, neg.description) == (-3, -1.5, -12, 'BAG, "BIG"')


def test_quarantine_and_report(spark):
    feed = spark.createDataFrame(feed_rows(), FEED)
    q = quarantine(feed)
    assert q.count() == 4 and set(q.columns) >= {"quantity", "error"}
    rep = {r.batch_id: r for r in feed_batch_report(feed).collect()}
    assert (rep[1].lines, rep[1].rejected, rep[1].resent) == (6, 4, 0)
    assert (rep[2].lines, rep[2].rejected, rep[2].resent) == (2, 0, 1)
    assert rep[1].late == 1  # the 1 Nov line; 9 Dec 10:00 is 22 hours before arrival
    assert sum(r.lines for r in rep.values()) == feed.count()


def test_loader_is_exactly_once_and_resumable(spark, tmp_dir):
    feed = spark.createDataFrame(feed_rows(), FEED)
    history = spark.createDataFrame([], LINES)
    loader = LineTableLoader(history, tmp_dir)
    assert loader.load(feed, upto_batch=1) == 1     # stop after batch 1
    assert loader.load(feed) == 1                   # resume: batch 2 only
    assert loader.load(feed) == 0                   # rerun adds nothing
    table = loader.table()
    assert table.count() == 3                       # valid first copies: (1,1), (1,6), (2,2)
    assert table.filter(F.col("source_batch_id") == 2).count() == 1


def test_a_batch_read_by_many_tasks_is_not_left_in_many_files(spark, tmp_dir):
    # made-up feed text for the test: every other line has no number where the quantity belongs
    rows = [(n % 2, n, T0, f"INV{n}", "A", "MUG", "2" if n % 4 < 2 else "two", "2023-12-09 10:00:00", "3.75",
             "10007.0", "UK") for n in range(80)]
    loader = LineTableLoader(spark.createDataFrame([], LINES), tmp_dir)
    assert loader.load(spark.createDataFrame(rows, FEED).repartition(8)) == 2
    for folder, lines in ((loader.appended, loader.table()), (loader.quarantine, loader.quarantined())):
        assert len(glob.glob(f"{folder}/*/*.parquet")) == 2 and lines.count() == 40
