"""Structured Streaming over the line feed, as batches land in a folder.

Each landed file is one feed batch; ``maxFilesPerTrigger`` = 1 processes them one
micro-batch at a time in arrival order. All state lives in Spark's state store
under the job's checkpoint folder, so a stopped job restarts where it left off:

* de-duplication across batches uses ``dropDuplicates`` on a SHA-256 hash of the
  typed line (no watermark: a re-sent or repeated line may come any time later);
* running aggregates are streaming ``groupBy`` aggregates in update or complete
  mode, written by ``foreachBatch`` to a change log of one folder per epoch. An
  epoch that is replayed after a failure overwrites its own folder, so the log
  never double counts; readers keep the latest row per key.

The state's parts are as many as the lines that have landed when a stream first starts, and those
of the history it meets, call for: each part costs time in every batch, however few lines it got.

For very large state, set ``spark.sql.streaming.stateStore.providerClass`` to the
RocksDB provider; nothing here depends on the provider.
"""

from __future__ import annotations

import math
import os
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import amount, cancelled, missing_customer, valid_quantity_price
from ..operators.rfm import first_country_key
from ..schema import FEED, LINE_COLUMNS
from ..session import path_exists, stored_bytes
from ..sources.feed import parse_with_raw, quarantine, typed_key

PART_LINES = 250_000
PART_BYTES = 4 * 1024 * 1024  # what so many lines take as compressed Parquet


def read_feed_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    return (spark.readStream.schema(FEED).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing))


def valid_lines(stream: DataFrame) -> DataFrame:
    """Parsed feed rows without a parse error: raw_key, batch_id and the typed line columns."""
    parsed = parse_with_raw(stream).filter(F.col("error").isNull())
    return parsed.select("batch_id", "raw_key", *[F.col(f"t_{c}").alias(c) for c in LINE_COLUMNS])


def passes_row_rules():
    return ~missing_customer() & ~cancelled() & valid_quantity_price()


def clean_lines(stream: DataFrame, history_keys: DataFrame | None = None) -> DataFrame:
    """Valid, rule-passing feed lines, each distinct typed line once across all batches.

    ``history_keys`` (column ``row_key``) holds typed-line hashes of clean history
    lines; a feed line equal to a history line is then left out as well.
    """
    lines = valid_lines(stream).filter(passes_row_rules()).withColumn("row_key", typed_key())
    if history_keys is not None:
        lines = lines.join(history_keys, "row_key", "left_anti")
    return lines.dropDuplicates(["row_key"])


def _changelog(path: str):
    def write(df: DataFrame, epoch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(path, f"epoch={epoch_id}"))
    return write


def read_latest(spark: SparkSession, path: str, keys: list[str], columns: list[str]) -> DataFrame | None:
    """Latest row per key from a change log (None when nothing was written)."""
    if not path_exists(spark, path):
        return None
    log = spark.read.parquet(path)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*columns), "epoch").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in columns])


class FeedStreams:
    """The feed's streaming jobs, sharing one landing folder and one work folder."""

    def __init__(self, spark: SparkSession, landing: str, work: str, files_per_trigger: int = 1,
                 state_parts: int | None = None):
        """``state_parts`` overrides the number of parts of the state, for a feed that will
        outgrow what has landed so far; a restarted stream keeps the number it began with."""
        self.spark = spark
        self.state_parts = state_parts
        self.landing = landing
        self.work = work
        self.files_per_trigger = files_per_trigger

    def _path(self, *parts: str) -> str:
        return os.path.join(self.work, *parts)

    def _source(self) -> DataFrame:
        return read_feed_stream(self.spark, self.landing, self.files_per_trigger)

    @contextmanager
    def _parts(self, history_lines: int = 0):
        """Meanwhile, shuffles have as many parts as the lines need, at most those of the session."""
        setting = "spark.sql.shuffle.partitions"
        before = self.spark.conf.get(setting)
        wanted = math.ceil(stored_bytes(self.spark, self.landing) / PART_BYTES + history_lines / PART_LINES)
        parts = self.state_parts or max(1, min(wanted, int(before)))
        self.spark.conf.set(setting, parts)
        try:
            yield parts
        finally:
            self.spark.conf.set(setting, before)

    def _start(self, df: DataFrame, name: str, mode: str = "append", sink_path: str | None = None,
               foreach=None, history_lines: int = 0):
        writer = (df.writeStream.outputMode(mode)
                  .option("checkpointLocation", self._path("checkpoints", name))
                  .trigger(availableNow=True))
        writer = writer.foreachBatch(foreach) if foreach else writer.format("parquet").option("path", sink_path)
        with self._parts(history_lines):
            return writer.start()  # takes a copy of the settings

    @staticmethod
    def _finish(*started) -> None:
        """Wait for streams that run side by side: with small batches, each mostly waits for
        its checkpoints. If one fails, the others are stopped."""
        try:
            for q in started:
                q.awaitTermination()
        finally:
            for q in started:
                q.stop()

    # -- clean lines and quarantine ----------------------------------------------------------

    def run_clean_lines(self) -> DataFrame:
        """Clean, de-duplicated typed feed lines with line totals (parquet sink, exactly once)."""
        out = self._path("clean_lines")
        clean = clean_lines(self._source()).select(*LINE_COLUMNS, amount().cast("double").alias("line_total"))
        self._finish(self._start(clean, "clean_lines", sink_path=out),
                     self._start(quarantine(self._source()), "quarantine", sink_path=self._path("quarantine")))
        return self.spark.read.parquet(out)

    # -- monthly revenue ----------------------------------------------------------------------

    def run_monthly_revenue(self) -> DataFrame:
        """Revenue and lines per invoice month; each micro-batch updates only the months it touches."""
        log = self._path("monthly_revenue_log")
        per_month = (clean_lines(self._source())
                     .groupBy(F.date_format("invoice_date", "yyyy-MM").alias("month"))
                     .agg(F.sum(amount()).alias("revenue_exact"), F.count(F.lit(1)).alias("lines")))
        self._finish(self._start(per_month, "monthly_revenue", mode="update", foreach=_changelog(log)))
        latest = read_latest(self.spark, log, ["month"], ["revenue_exact", "lines"])
        if latest is None:
            return self.spark.createDataFrame([], "month string, revenue double, lines bigint")
        return latest.select("month", F.col("revenue_exact").cast("double").alias("revenue"),
                             F.col("lines").cast("long").alias("lines"))

    # -- customer state on top of history ----------------------------------------------------

    def run_customer_state(self, history_clean: DataFrame) -> DataFrame:
        """Per-customer exact state over clean history plus the clean feed stream.

        Two streaming aggregates keep the feed's contribution: line-level values
        (dates, spend, first country) over feed lines not equal to a history line,
        and the count of (customer, invoice) pairs not already in the history. The
        result is merged with the history's own aggregates when read.
        """
        from pyspark import StorageLevel

        from ..operators.rfm import customer_aggregates
        # the static sides of the per-batch joins are computed once, not once per micro-batch, and
        # dealt out and sorted like the state, so that a small batch does not move the history
        known = history_clean.count()

        def ready(side: DataFrame) -> DataFrame:
            with self._parts(known) as parts:
                return (side.repartition(parts, *side.columns).sortWithinPartitions(*side.columns)
                        .persist(StorageLevel.MEMORY_AND_DISK))

        hist_keys = ready(history_clean.select(typed_key().alias("row_key")))
        line_log = self._path("customer_lines_log")
        lines = (clean_lines(self._source(), hist_keys)
                 .groupBy("customer_id").agg(
                     F.min("invoice_date").alias("first_purchase"),
                     F.max("invoice_date").alias("last_purchase"),
                     F.sum(amount()).alias("spend"),
                     F.min(first_country_key()).alias("first_country")))

        inv_log = self._path("customer_invoices_log")
        hist_pairs = ready(history_clean.filter(F.col("invoice").isNotNull())
                           .select("customer_id", "invoice").distinct())
        invoices = (clean_lines(self._source())
                    .filter(F.col("invoice").isNotNull())
                    .select("customer_id", "invoice")
                    .join(hist_pairs, ["customer_id", "invoice"], "left_anti")
                    .dropDuplicates(["customer_id", "invoice"])
                    .groupBy("customer_id").agg(F.count(F.lit(1)).alias("new_orders")))
        self._finish(self._start(lines, "customer_lines", mode="update", foreach=_changelog(line_log),
                                 history_lines=known),
                     self._start(invoices, "customer_invoices", mode="update", foreach=_changelog(inv_log),
                                 history_lines=known))

        hist = customer_aggregates(history_clean, keep_country_key=True)
        feed_lines = read_latest(self.spark, line_log, ["customer_id"],
                                 ["first_purchase", "last_purchase", "spend", "first_country"])
        feed_orders = read_latest(self.spark, inv_log, ["customer_id"], ["new_orders"])
        return merge_customer_state(hist, feed_lines, feed_orders)

    # -- segment summary kept current per batch ----------------------------------------------

    def run_segment_summary(self, history_clean: DataFrame) -> DataFrame:
        """The segment summary after every micro-batch, thresholds re-derived over all customers.

        Each micro-batch of new clean lines is merged into a versioned customer store
        (which records merged line hashes, so a replayed batch changes nothing); the
        summary is then recomputed from the whole store and written for that epoch.
        """
        from ..operators.segments import assign_segments, segment_summary
        from ..plans.feed_runs import CustomerStore
        store = CustomerStore(self.spark, self._path("customer_store"))
        if store.latest() is None:
            store.create(history_clean)
        log = self._path("segment_summary_log")

        def per_batch(df: DataFrame, epoch_id: int) -> None:
            store.merge(df.select(*LINE_COLUMNS))
            summary = segment_summary(assign_segments(store.table()))
            summary.write.mode("overwrite").parquet(os.path.join(log, f"epoch={epoch_id}"))

        self._finish(self._start(clean_lines(self._source()).select(*LINE_COLUMNS), "segment_summary",
                                 foreach=per_batch))
        if not path_exists(self.spark, log):
            return segment_summary(assign_segments(store.table()))
        snapshots = self.spark.read.parquet(log)
        last = snapshots.agg(F.max("epoch")).first()[0]
        return snapshots.filter(F.col("epoch") == last).drop("epoch")

    # -- running audit ------------------------------------------------------------------------

    def run_audit(self) -> DataFrame:
        """Received, rejected, re-sent, dropped per rule, duplicates, clean rows and revenue."""
        src = self._source
        counts_log = self._path("audit_received_log")
        parsed = parse_with_raw(src())
        received = parsed.agg(F.count(F.lit(1)).alias("received"),
                              F.count(F.when(F.col("error").isNotNull(), F.lit(1))).alias("rejected"),
                              F.count(F.when(F.col("error").isNull(), F.lit(1))).alias("valid"))
        started = [self._start(received.withColumn("k", F.lit(0)), "audit_received", mode="complete",
                               foreach=_changelog(counts_log))]

        rules_log = self._path("audit_rules_log")
        firsts = valid_lines(src()).dropDuplicates(["raw_key"])
        rule = (F.when(missing_customer(), F.lit(1)).when(cancelled(), F.lit(2))
                .when(~valid_quantity_price(), F.lit(3)).otherwise(F.lit(0)))
        by_rule = firsts.withColumn("rule", rule).agg(
            F.count(F.lit(1)).alias("first_copies"),
            *[F.count(F.when(F.col("rule") == i, F.lit(1))).alias(f"rule{i}") for i in range(4)])
        started.append(self._start(by_rule.withColumn("k", F.lit(0)), "audit_rules", mode="complete",
                                   foreach=_changelog(rules_log)))

        clean_log = self._path("audit_clean_log")
        kept = (valid_lines(src()).dropDuplicates(["raw_key"]).filter(passes_row_rules())
                .withColumn("row_key", typed_key()).dropDuplicates(["row_key"])
                .agg(F.count(F.lit(1)).alias("clean_rows"), F.sum(amount()).alias("revenue_exact")))
        started.append(self._start(kept.withColumn("k", F.lit(0)), "audit_clean", mode="complete",
                                   foreach=_changelog(clean_log)))
        self._finish(*started)

        a = read_latest(self.spark, counts_log, ["k"], ["received", "rejected", "valid"])
        b = read_latest(self.spark, rules_log, ["k"], ["first_copies", "rule0", "rule1", "rule2", "rule3"])
        c = read_latest(self.spark, clean_log, ["k"], ["clean_rows", "revenue_exact"])
        if a is None:
            return self.spark.createDataFrame(
                [(0, 0, 0, 0, 0, 0, 0, 0, None)],
                "received bigint, rejected bigint, resent bigint, dropped_missing_cid bigint, "
                "dropped_cancellations bigint, dropped_bad_qty_price bigint, dropped_duplicates bigint, "
                "clean_rows bigint, revenue double")
        row = a.join(b, "k", "left").join(c, "k", "left").na.fill(0, ["first_copies", "rule0", "rule1",
                                                                      "rule2", "rule3", "clean_rows"])
        return row.select(
            F.col("received").cast("long"), F.col("rejected").cast("long"),
            (F.col("valid") - F.col("first_copies")).cast("long").alias("resent"),
            F.col("rule1").cast("long").alias("dropped_missing_cid"),
            F.col("rule2").cast("long").alias("dropped_cancellations"),
            F.col("rule3").cast("long").alias("dropped_bad_qty_price"),
            (F.col("rule0") - F.col("clean_rows")).cast("long").alias("dropped_duplicates"),
            F.col("clean_rows").cast("long"),
            F.bround(F.col("revenue_exact"), 2).cast("double").alias("revenue"))


def merge_customer_state(hist: DataFrame, feed_lines: DataFrame | None,
                         feed_orders: DataFrame | None) -> DataFrame:
    """Combine history aggregates with the feed's contributions into exact per-customer state.

    Output columns: customer_id, first_purchase, last_purchase, orders, spend, country.
    """
    h = hist.select("customer_id", "first_purchase", "last_purchase", "orders", "spend", "first_country")
    if feed_lines is None:
        merged = h
    else:
        f = feed_lines.select("customer_id", *[F.col(c).alias(f"f_{c}") for c in
                                               ("first_purchase", "last_purchase", "spend", "first_country")])
        merged = h.join(f, "customer_id", "full_outer").select(
            "customer_id",
            F.least("first_purchase", "f_first_purchase").alias("first_purchase"),
            F.greatest("last_purchase", "f_last_purchase").alias("last_purchase"),
            F.coalesce("orders", F.lit(0)).alias("orders"),
            (F.coalesce(F.col("spend"), F.lit(0).cast("decimal(38,4)"))
             + F.coalesce(F.col("f_spend"), F.lit(0).cast("decimal(38,4)"))).cast("decimal(38,4)").alias("spend"),
            F.least("first_country", "f_first_country").alias("first_country"))
    if feed_orders is not None:
        merged = (merged.join(feed_orders, "customer_id", "left")
                  .withColumn("orders", F.col("orders") + F.coalesce(F.col("new_orders"), F.lit(0)))
                  .drop("new_orders"))
    return merged.withColumn("country", F.col("first_country.country")).drop("first_country")


# Reference SQL (DuckDB) for the final state of the streaming jobs. {parsed} is the parsed
# feed, {copies} numbers equal raw rows by (batch_id, line_no), {rfm_over} turns a set of
# clean lines named ``clean`` into the customer RFM table.
CLEAN_FEED_LINES_SQL = """
SELECT DISTINCT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
       CAST(CAST(quantity AS DECIMAL(20,0)) * CAST(price AS DECIMAL(18,4)) AS DOUBLE) AS line_total
FROM ({parsed})
WHERE error IS NULL AND customer_id IS NOT NULL AND NOT coalesce(starts_with(invoice, 'C'), false)
  AND coalesce(quantity > 0 AND price > 0 AND NOT isnan(price), false)
"""

STREAM_MONTHLY_REVENUE_SQL = """
WITH c AS ({clean_feed})
SELECT strftime(invoice_date, '%Y-%m') AS month,
       CAST(sum(CAST(quantity AS DECIMAL(20,0)) * CAST(price AS DECIMAL(18,4))) AS DOUBLE) AS revenue,
       count(*)::BIGINT AS lines
FROM c GROUP BY 1
"""

STREAM_FEED_AUDIT_SQL = """
WITH p AS ({parsed}), r AS ({copies}),
j AS (SELECT p.*, r.copy_no FROM p JOIN r USING (batch_id, line_no)),
firsts AS (
  SELECT *, CASE WHEN customer_id IS NULL THEN 1
                 WHEN coalesce(starts_with(invoice, 'C'), false) THEN 2
                 WHEN NOT coalesce(quantity > 0 AND price > 0 AND NOT isnan(price), false) THEN 3
                 ELSE 0 END AS rule
  FROM j WHERE error IS NULL AND copy_no = 1),
kept AS (SELECT DISTINCT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
         FROM firsts WHERE rule = 0)
SELECT (SELECT count(*) FROM j)::BIGINT AS received,
       (SELECT count(*) FROM j WHERE error IS NOT NULL)::BIGINT AS rejected,
       (SELECT count(*) FROM j WHERE error IS NULL AND copy_no > 1)::BIGINT AS resent,
       (SELECT count(*) FROM firsts WHERE rule = 1)::BIGINT AS dropped_missing_cid,
       (SELECT count(*) FROM firsts WHERE rule = 2)::BIGINT AS dropped_cancellations,
       (SELECT count(*) FROM firsts WHERE rule = 3)::BIGINT AS dropped_bad_qty_price,
       ((SELECT count(*) FROM firsts WHERE rule = 0) - (SELECT count(*) FROM kept))::BIGINT AS dropped_duplicates,
       (SELECT count(*) FROM kept)::BIGINT AS clean_rows,
       (SELECT CAST(round_even(sum(CAST(quantity AS DECIMAL(20,0)) * CAST(price AS DECIMAL(18,4))), 2) AS DOUBLE)
        FROM kept) AS revenue
"""

HISTORY_AND_FEED_LINES_SQL = """
SELECT DISTINCT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
FROM (SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country FROM ({clean})
      UNION ALL
      SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country FROM ({clean_feed}))
"""
