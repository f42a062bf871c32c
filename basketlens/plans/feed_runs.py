"""Jobs that combine the history with the feed: streaming customer state, saved models, upserts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, quantiles, rfm, segments
from ..sources import tables
from ..streaming.feed_stream import FeedStreams


def _history_clean(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_transactions(tables.invoice_lines(spark, root)).persist()


def customer_rfm_with_feed(spark: SparkSession, root: str, streams: FeedStreams) -> DataFrame:
    """customer_rfm over clean history plus the clean feed stream (equal lines once)."""
    state = streams.run_customer_state(_history_clean(spark, root)).persist()
    return rfm.rfm_from_aggregates(state, rfm.snapshot_of(state))


def segment_summary_with_feed(spark: SparkSession, root: str, streams: FeedStreams) -> DataFrame:
    """The segment summary kept current per feed batch; returns the state after the last batch."""
    return streams.run_segment_summary(_history_clean(spark, root))


def clean_feed_lines(feed: DataFrame) -> DataFrame:
    """Batch form of the streaming clean feed: valid lines passing the row rules, each distinct line once."""
    from ..sources.feed import parse_with_raw, typed_lines
    from ..streaming.feed_stream import passes_row_rules
    valid = typed_lines(parse_with_raw(feed).filter(F.col("error").isNull()))
    return valid.filter(passes_row_rules()).dropDuplicates()


def union_state(history_clean: DataFrame, feed_clean: DataFrame) -> DataFrame:
    """Exact customer state over clean history plus clean feed lines, equal lines counted once."""
    from ..schema import LINE_COLUMNS
    lines = history_clean.select(*LINE_COLUMNS).unionByName(feed_clean.select(*LINE_COLUMNS))
    return rfm.customer_aggregates(cleaning.dealt_by_order(lines).dropDuplicates())


def feed_customers_rfm(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(customer_rfm over history + feed for customers with a clean feed line, history clean lines)."""
    hist = _history_clean(spark, root)
    feed_clean = clean_feed_lines(tables.line_feed(spark, root)).persist()
    state = union_state(hist, feed_clean).persist()
    customers = rfm.rfm_from_aggregates(state, rfm.snapshot_of(state))
    fed = feed_clean.select("customer_id").distinct()
    return customers.join(fed, "customer_id", "left_semi"), hist


def purchases_after(spark: SparkSession, root: str, latest: dt.datetime, days: int) -> DataFrame:
    """Clean feed lines of the ``days`` after ``latest``."""
    after = rfm.timestamp_literal(latest), rfm.timestamp_literal(latest + dt.timedelta(days=days))
    return clean_feed_lines(tables.line_feed(spark, root)).filter(
        (F.col("invoice_date") > after[0]) & (F.col("invoice_date") <= after[1]))


def offer_test_result(spark: SparkSession, root: str, segment: str, days: int = 30) -> DataFrame:
    """Two offers, mailed to a segment after the last line of the history, by what the feed then shows."""
    from ..operators.campaigns import offer_test_result as run
    from .base import Segmentation
    history = Segmentation(tables.invoice_lines(spark, root))
    offer = F.when(F.col("customer_id") % 2 == 0, "discount").otherwise("free_shipping")
    tested = history.segmented.filter(F.col("segment") == segment)
    latest = history.snapshot - dt.timedelta(days=1) if history.snapshot else dt.datetime(1970, 1, 1)
    return run(tested, purchases_after(spark, root, latest, days), offer)


def repurchase_forecast(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """The chance learned from the history that each customer buys within ``days``, and whether
    the feed has such a purchase."""
    from ..operators.forecast import repurchase_forecast as forecast
    clean = cleaning.clean_transactions(tables.invoice_lines(spark, root))
    latest = clean.agg(F.max("invoice_date")).first()[0]
    if latest is None:
        return spark.createDataFrame([], "customer_id bigint, buy_probability double, bought boolean")
    buyers = purchases_after(spark, root, latest, days).select("customer_id", F.lit(True).alias("bought")).distinct()
    return (forecast(clean, latest).join(buyers, "customer_id", "left")
            .select("customer_id", "buy_probability", F.coalesce("bought", F.lit(False)).alias("bought")))


def assign_segments_with_saved_thresholds(spark: SparkSession, root: str, model_root: str) -> DataFrame:
    """Segments of feed customers from thresholds saved by the history run (not re-derived)."""
    from ..sources.results import ModelStore
    store = ModelStore(spark, model_root)
    hist_customers = rfm.customer_rfm(_history_clean(spark, root))
    store.save_thresholds(quantiles.rfm_thresholds(hist_customers))
    saved = store.load_thresholds()
    customers, _ = feed_customers_rfm(spark, root)
    return segments.assign_segments(customers, saved).select(
        "customer_id", "recency", "frequency", "monetary", "segment")


def score_customers_with_saved_model(spark: SparkSession, root: str, model_root: str) -> DataFrame:
    """Scale feed customers with the history's saved statistics and assign the nearest saved centre."""
    from ..operators.kmeans import nearest_centre
    from ..sources.results import ModelStore
    from .base import Segmentation
    from .clustering import Clustering
    store = ModelStore(spark, model_root)
    clus = Clustering(Segmentation(tables.invoice_lines(spark, root)))
    store.save_scaling(clus.scaling)
    store.save_centres(clus.models[clus.best_k].centres.tolist())
    scaling, centres = store.load_scaling(), store.load_centres()
    customers, _ = feed_customers_rfm(spark, root)
    z = scaling.transform(customers)
    label, _ = nearest_centre(["z_recency", "z_frequency", "z_monetary"], centres)
    return z.withColumn("cluster", label)


class CustomerStore:
    """A stored customer RFM table that clean feed lines are merged into.

    Each version holds exact per-customer state (first and last purchase, orders,
    spend, first-country key) plus the index of merged line hashes and
    (customer, invoice) pairs, so a merge can tell new lines and new orders from
    ones already counted. A merge writes version n+1 completely, then records it in
    the version log; readers use the latest recorded version. Re-running a merge
    that was cut short rewrites the same version; merging the same lines again
    finds them all in the index and changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        import os
        self.spark = spark
        self.root = root
        self.log = os.path.join(root, "versions")

    def _version_path(self, v: int, part: str) -> str:
        import os
        return os.path.join(self.root, f"v{v:06d}", part)

    def latest(self) -> int | None:
        from ..session import path_exists
        if not path_exists(self.spark, self.log):
            return None
        return self.spark.read.parquet(self.log).agg(F.max("version")).first()[0]

    def _commit(self, v: int, state: DataFrame, keys: DataFrame, pairs: DataFrame) -> None:
        state.write.mode("overwrite").parquet(self._version_path(v, "state"))
        keys.write.mode("overwrite").parquet(self._version_path(v, "line_keys"))
        pairs.write.mode("overwrite").parquet(self._version_path(v, "orders"))
        self.spark.createDataFrame([(v,)], "version int").write.mode("append").parquet(self.log)

    def create(self, clean_lines: DataFrame) -> None:
        """Version 0 from clean lines."""
        from ..sources.feed import typed_key
        state = rfm.customer_aggregates(clean_lines, keep_country_key=True).drop("country")
        # nearly all keys differ: dealt out first, they don't fill the memory of the tasks that read lines
        keys = clean_lines.select(typed_key().alias("row_key")).repartition("row_key").distinct()
        pairs = clean_lines.filter(F.col("invoice").isNotNull()).select("customer_id", "invoice").distinct()
        self._commit(0, state, keys, pairs)

    def merge(self, clean_lines: DataFrame) -> int:
        """Merge clean lines: update changed customers, insert new ones, delete none."""
        from ..sources.feed import typed_key
        v = self.latest()
        if v is None:
            self.create(clean_lines)
            return 0
        state = self.spark.read.parquet(self._version_path(v, "state"))
        keys = self.spark.read.parquet(self._version_path(v, "line_keys"))
        pairs = self.spark.read.parquet(self._version_path(v, "orders"))
        new_lines = (clean_lines.withColumn("row_key", typed_key()).dropDuplicates(["row_key"])
                     .join(keys, "row_key", "left_anti").persist())
        new_pairs = (new_lines.filter(F.col("invoice").isNotNull()).select("customer_id", "invoice").distinct()
                     .join(pairs, ["customer_id", "invoice"], "left_anti").persist())
        delta_lines = new_lines.groupBy("customer_id").agg(
            F.min("invoice_date").alias("first_purchase"), F.max("invoice_date").alias("last_purchase"),
            F.sum(cleaning.amount()).alias("spend"), F.min(rfm.first_country_key()).alias("first_country"))
        delta_orders = new_pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("new_orders"))
        merged = merge_with_country_key(state, delta_lines, delta_orders)
        self._commit(v + 1, merged, keys.unionByName(new_lines.select("row_key")),
                     pairs.unionByName(new_pairs))
        new_lines.unpersist()
        new_pairs.unpersist()
        return v + 1

    def table(self) -> DataFrame:
        """The customer RFM table of the latest version, recency measured to its own snapshot."""
        v = self.latest()
        state = self.spark.read.parquet(self._version_path(v, "state")) \
            .withColumn("country", F.col("first_country.country"))
        return rfm.rfm_from_aggregates(state, rfm.snapshot_of(state))


def merge_with_country_key(state: DataFrame, delta_lines: DataFrame, delta_orders: DataFrame) -> DataFrame:
    """merge_customer_state, keeping the first-country ordering key for the next merge."""
    h = state.select("customer_id", "first_purchase", "last_purchase", "orders", "spend", "first_country")
    f = delta_lines.select("customer_id", *[F.col(c).alias(f"f_{c}") for c in
                                            ("first_purchase", "last_purchase", "spend", "first_country")])
    merged = h.join(f, "customer_id", "full_outer").select(
        "customer_id",
        F.least("first_purchase", "f_first_purchase").alias("first_purchase"),
        F.greatest("last_purchase", "f_last_purchase").alias("last_purchase"),
        F.coalesce("orders", F.lit(0)).alias("orders"),
        (F.coalesce(F.col("spend"), F.lit(0).cast("decimal(38,4)"))
         + F.coalesce(F.col("f_spend"), F.lit(0).cast("decimal(38,4)"))).cast("decimal(38,4)").alias("spend"),
        F.least("first_country", "f_first_country").alias("first_country"))
    return (merged.join(delta_orders, "customer_id", "left")
            .withColumn("orders", (F.col("orders") + F.coalesce(F.col("new_orders"), F.lit(0))).cast("long"))
            .drop("new_orders"))


def upsert_customer_rfm(spark: SparkSession, root: str, store_root: str) -> DataFrame:
    """Create the stored table from history, merge the clean feed twice (the second is a no-op), read it."""
    store = CustomerStore(spark, store_root)
    store.create(_history_clean(spark, root))
    feed_clean = clean_feed_lines(tables.line_feed(spark, root))
    store.merge(feed_clean)
    store.merge(feed_clean)
    return store.table()
