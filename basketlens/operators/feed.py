"""Batch operations on the raw line feed: health report, re-sent copies, exactly-once loading.

A feed row is a *re-sent copy* when its eight raw text fields equal those of a
feed row with a smaller (batch_id, line_no). The first copy of each raw text is
found with a map-side combined minimum per raw-text hash, joined back to the rows
(no window over a whole group of copies, so a hot group cannot overload a task).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import FEED_TEXT_COLUMNS, LINE_COLUMNS
from ..session import path_exists
from ..sources.feed import parse_with_raw


def flag_resent(parsed: DataFrame, earlier_keys: DataFrame | None = None) -> DataFrame:
    """Add ``resent``: true when an equal raw row with a smaller (batch_id, line_no) exists.

    ``earlier_keys`` (one column ``raw_key``) lists raw texts already seen before
    this frame's rows, e.g. from batches loaded in an earlier run.
    """
    first = (parsed.groupBy("raw_key")
             .agg(F.min(F.struct("batch_id", "line_no")).alias("_first")))
    out = (parsed.join(first, "raw_key")
           .withColumn("resent", (F.col("_first.batch_id") != F.col("batch_id"))
                       | (F.col("_first.line_no") != F.col("line_no")))
           .drop("_first"))
    if earlier_keys is not None:
        seen = earlier_keys.select("raw_key").distinct().withColumn("_seen", F.lit(True))
        out = (out.join(seen, "raw_key", "left")
               .withColumn("resent", F.col("resent") | F.coalesce(F.col("_seen"), F.lit(False)))
               .drop("_seen"))
    return out


def feed_batch_report(feed: DataFrame) -> DataFrame:
    """Per batch: lines, rejected, re-sent and late (over 24 h) lines, and the largest delay in hours."""
    rows = flag_resent(parse_with_raw(feed))
    valid = F.col("error").isNull()
    # elapsed time between two zone-less timestamps, independent of the session time zone
    delay_seconds = F.timestamp_diff("MICROSECOND", F.col("t_invoice_date"), F.col("received_at")) / F.lit(1e6)
    return rows.groupBy("batch_id").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count(F.when(~valid, F.lit(1))).cast("long").alias("rejected"),
        F.count(F.when(valid & F.col("resent"), F.lit(1))).cast("long").alias("resent"),
        F.count(F.when(valid & (F.col("t_invoice_date") < F.col("received_at") - F.expr("INTERVAL 24 HOURS")),
                       F.lit(1))).cast("long").alias("late"),
        F.max(F.when(valid, delay_seconds / F.lit(3600.0))).alias("max_delay_hours"))


def valid_first_copies(feed: DataFrame, earlier_keys: DataFrame | None = None) -> DataFrame:
    """Typed valid feed lines that are not re-sent copies, with batch_id and raw_key."""
    rows = flag_resent(parse_with_raw(feed), earlier_keys)
    return rows.filter(F.col("error").isNull() & ~F.col("resent")).select(
        *[F.col(f"t_{c}").alias(c) for c in LINE_COLUMNS], "batch_id", "raw_key")


APPENDED = ("invoice string, stock_code string, description string, quantity long, "
            "invoice_date timestamp_ntz, price double, customer_id long, country string, "
            "raw_key string, source_batch_id long")
QUARANTINED = ("batch_id long, line_no long, received_at timestamp_ntz, invoice string, "
               "stock_code string, description string, quantity string, invoice_date string, "
               "price string, customer_id string, country string, error string")


class LineTableLoader:
    """Append valid feed lines to an invoice line table exactly once.

    The table is the existing history (never rewritten) plus an ``appended`` folder
    partitioned by ``source_batch_id``. A ledger of loaded batch ids makes reruns
    skip loaded batches; each load writes its batch partitions with dynamic
    partition overwrite BEFORE recording them, so a run stopped at any point can
    be repeated without loss or duplicates. Rejected lines go to ``quarantine``,
    partitioned by batch_id, under the same rule.
    """

    def __init__(self, history: DataFrame, root: str):
        self.history = history
        self.root = root
        self.appended = os.path.join(root, "appended")
        self.ledger = os.path.join(root, "ledger")
        self.quarantine = os.path.join(root, "quarantine")

    def _read_or_none(self, path: str, schema: str) -> DataFrame | None:
        spark = self.history.sparkSession
        return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else None

    def loaded_batches(self) -> DataFrame | None:
        return self._read_or_none(self.ledger, "batch_id long")

    def load(self, feed: DataFrame, upto_batch: int | None = None) -> int:
        """Load every batch not yet in the ledger (up to ``upto_batch``); returns batches loaded."""
        spark = feed.sparkSession
        ledger = self.loaded_batches()
        pending = feed if upto_batch is None else feed.filter(F.col("batch_id") <= upto_batch)
        if ledger is not None:
            pending = pending.join(ledger.select("batch_id"), "batch_id", "left_anti")
        batches = [r[0] for r in pending.select("batch_id").distinct().collect()]
        if not batches:
            return 0
        done = self._read_or_none(self.appended, APPENDED)
        earlier = None
        if done is not None and ledger is not None:
            # only batches recorded as loaded count as earlier; a half-written batch is redone
            earlier = done.join(ledger.select(F.col("batch_id").alias("source_batch_id")),
                                "source_batch_id", "left_semi").select("raw_key")
        rows = valid_first_copies(pending, earlier)
        # lines of a batch meet before they are written: else every task leaves a small file in every batch
        (rows.withColumnRenamed("batch_id", "source_batch_id").hint("rebalance", "source_batch_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("source_batch_id").parquet(self.appended))
        from ..sources.feed import quarantine
        (quarantine(pending).hint("rebalance", "batch_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.quarantine))
        (spark.createDataFrame([(int(b),) for b in sorted(batches)], "batch_id long")
         .write.mode("append").parquet(self.ledger))
        return len(batches)

    def quarantined(self) -> DataFrame:
        """Rejected feed lines of the loaded batches, with their raw text and error."""
        q = self._read_or_none(self.quarantine, QUARANTINED)
        if q is None:
            return self.history.sparkSession.createDataFrame([], QUARANTINED)
        return q.select(F.col("batch_id").cast("long").alias("batch_id"), "line_no", "received_at",
                        *FEED_TEXT_COLUMNS, "error")

    def table(self) -> DataFrame:
        """The line table: history rows (source_batch_id null) plus loaded feed lines."""
        hist = self.history.select(*LINE_COLUMNS, F.lit(None).cast("long").alias("source_batch_id"))
        done = self._read_or_none(self.appended, APPENDED)
        ledger = self.loaded_batches()
        if done is None or ledger is None:
            return hist
        loaded = done.join(ledger.select(F.col("batch_id").alias("source_batch_id")).distinct(),
                           "source_batch_id", "left_semi")
        return hist.unionByName(loaded.select(*LINE_COLUMNS, F.col("source_batch_id").cast("long")))



# Reference SQL (DuckDB). {parsed} is the parsed feed (see the parser's reference SQL).
FEED_COPIES_SQL = """
SELECT f.batch_id, f.line_no,
       row_number() OVER (PARTITION BY f.invoice, f.stock_code, f.description, f.quantity, f.invoice_date,
                                       f.price, f.customer_id, f.country
                          ORDER BY f.batch_id, f.line_no) AS copy_no
FROM line_feed f
"""

FEED_BATCH_REPORT_SQL = """
WITH p AS ({parsed}), r AS ({copies}),
j AS (SELECT p.*, r.copy_no FROM p JOIN r USING (batch_id, line_no))
SELECT batch_id, max(received_at) AS received_at, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE error IS NOT NULL)::BIGINT AS rejected,
       count(*) FILTER (WHERE error IS NULL AND copy_no > 1)::BIGINT AS resent,
       count(*) FILTER (WHERE error IS NULL AND invoice_date < received_at - INTERVAL 24 HOUR)::BIGINT AS late,
       max(CASE WHEN error IS NULL THEN epoch(received_at - invoice_date) / 3600.0 END) AS max_delay_hours
FROM j GROUP BY batch_id
"""

QUARANTINE_FEED_LINES_SQL = """
WITH p AS ({parsed})
SELECT f.batch_id, f.line_no, f.received_at, f.invoice, f.stock_code, f.description, f.quantity,
       f.invoice_date, f.price, f.customer_id, f.country, p.error
FROM line_feed f JOIN p USING (batch_id, line_no) WHERE p.error IS NOT NULL
"""

APPEND_FEED_LINES_SQL = """
WITH p AS ({parsed}), r AS ({copies}),
j AS (SELECT p.*, r.copy_no FROM p JOIN r USING (batch_id, line_no))
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
       CAST(NULL AS BIGINT) AS source_batch_id
FROM invoice_lines
UNION ALL
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, batch_id
FROM j WHERE error IS NULL AND copy_no = 1
"""
