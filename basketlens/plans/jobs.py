"""One job per report: each takes a SparkSession and a data folder, returns a DataFrame.

The data folder holds the Parquet tables (``invoice_lines.parquet`` and so on).
Jobs are lazy wherever the semantics allow; the few scalars they need (the
snapshot, the quartiles, model centres) are computed once and inlined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, quantiles, reports, rfm, segments
from ..sources import tables
from .base import Segmentation


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return tables.invoice_lines(spark, root)


def _seg(spark: SparkSession, root: str) -> Segmentation:
    return Segmentation(_lines(spark, root))


# --- cleaning -------------------------------------------------------------------------------

def drop_missing_customers(spark, root):
    return cleaning.drop_missing_customers(_lines(spark, root))


def drop_cancellations(spark, root):
    return cleaning.drop_cancellations(_lines(spark, root))


def drop_nonpositive(spark, root):
    return cleaning.drop_nonpositive(_lines(spark, root))


def drop_duplicate_lines(spark, root):
    return cleaning.drop_duplicate_lines(_lines(spark, root))


def line_totals(spark, root):
    return cleaning.with_line_total(_lines(spark, root))


def clean_transactions(spark, root):
    return cleaning.clean_transactions(_lines(spark, root))


def cleaning_audit(spark, root):
    return cleaning.cleaning_audit(_lines(spark, root))


def dataset_profile(spark, root):
    return cleaning.dataset_profile(cleaning.clean_columns(_lines(spark, root), "customer_id", "invoice_date", "quantity", "price", "country"))


def cleaning_audit_by_month(spark, root):
    return cleaning.cleaning_audit_by_month(_lines(spark, root))


def dropped_lines_with_reason(spark, root):
    from ..session import scratch_path
    base = scratch_path(spark, "cleaning")
    _, removed = cleaning.clean_with_side_table(_lines(spark, root), f"{base}/clean_lines",
                                                f"{base}/removed_lines")
    return removed


# --- customers and segments -----------------------------------------------------------------

def customer_recency(spark, root):
    return rfm.customer_recency(cleaning.clean_transactions(_lines(spark, root)))


def customer_value(spark, root):
    return rfm.customer_value(cleaning.clean_columns(_lines(spark, root), "customer_id", "invoice", "quantity", "price"))


def customer_purchase_span(spark, root):
    return rfm.customer_purchase_span(cleaning.clean_transactions(_lines(spark, root)))


def customer_country(spark, root):
    return rfm.customer_country(cleaning.clean_transactions(_lines(spark, root)))


def customer_rfm(spark, root):
    return _seg(spark, root).customers


def rfm_thresholds(spark, root):
    return quantiles.rounded_thresholds(_seg(spark, root).thresholds_table)


def approx_rfm_thresholds(spark, root):
    return quantiles.approx_percentiles(quantiles.rfm_long(_seg(spark, root).customers))


def assign_segments(spark, root):
    return _seg(spark, root).segmented.select("customer_id", "recency", "frequency", "monetary", "segment")


def segment_summary(spark, root):
    return _seg(spark, root).summary


def segment_shares(spark, root):
    return segments.segment_shares(_seg(spark, root).segmented)


def segment_radar_scores(spark, root):
    return segments.segment_scores(_seg(spark, root).summary, tables.segment_guide(spark, root))


def attach_segment_guide(spark, root):
    seg = _seg(spark, root).segmented.select("customer_id", "segment")
    return segments.with_playbook(seg, tables.segment_guide(spark, root)).select(
        "customer_id", "segment", *segments.GUIDE_COLUMNS)


def tag_lines_with_segment(spark, root):
    return _seg(spark, root).tagged


def top_products_per_segment(spark, root):
    s = _seg(spark, root)
    return reports.top_products(s.clean, s.segmented)


def top_countries(spark, root):
    return reports.top_countries(cleaning.clean_columns(_lines(spark, root), "country", "quantity", "price"))


def monthly_revenue(spark, root):
    return reports.monthly_revenue(cleaning.clean_columns(_lines(spark, root), "invoice_date", "quantity", "price"))


def sample_customers(spark, root):
    return reports.sample_customers(_seg(spark, root).segmented.select(
        *rfm.RFM_COLUMNS, "segment"))


def monthly_revenue_by_segment(spark, root):
    s = _seg(spark, root)
    return reports.monthly_revenue_by_segment(s.clean, s.segmented)


def segment_country_mix(spark, root):
    return reports.segment_country_mix(_seg(spark, root).segmented)


def revenue_reconciliation(spark, root):
    s = _seg(spark, root)
    return reports.check_balanced(reports.revenue_reconciliation(s.clean, s.segmented, s.aggregates))


def monthly_active_customers(spark, root):
    return reports.monthly_active_customers(cleaning.clean_transactions(_lines(spark, root)))


def approx_monthly_active_customers(spark, root):
    return reports.approx_monthly_active_customers(cleaning.clean_transactions(_lines(spark, root)))


def cohort_retention(spark, root):
    return reports.cohort_retention(cleaning.clean_transactions(_lines(spark, root)))


def run_summary(spark, root):
    s = _seg(spark, root)
    return reports.run_summary(s.segmented, s.aggregates)


def segment_vs_planted_class(spark, root):
    from ..operators.evaluation import segment_vs_class
    return segment_vs_class(_seg(spark, root).segmented, tables.shopper_profiles(spark, root))


# --- scaling, clustering and projection ------------------------------------------------------

def _clustering(spark, root, **kw):
    from .clustering import Clustering
    return Clustering(_seg(spark, root), **kw)


def scale_rfm_features(spark, root):
    return _clustering(spark, root).scaled


def kmeans_deterministic(spark, root):
    from ..operators.kmeans import kmeans_deterministic as run
    from .clustering import FEATURE_COLS
    return run(_clustering(spark, root).scaled, FEATURE_COLS, k=4, steps=6)


def _segment_labelled(spark, root):
    c = _clustering(spark, root)
    return c.scaled.join(c.seg.segmented.select("customer_id", "segment"), "customer_id")


def cluster_inertia(spark, root):
    from ..operators.metrics import inertia
    from .clustering import FEATURE_COLS
    return inertia(_segment_labelled(spark, root), FEATURE_COLS, "segment")


def silhouette_exact(spark, root):
    from ..operators.metrics import silhouette
    from .clustering import FEATURE_COLS
    return silhouette(_segment_labelled(spark, root), FEATURE_COLS, "segment", sample_size=None)


def silhouette_sampled(spark, root):
    from ..operators.metrics import DEFAULT_SAMPLE, silhouette
    from .clustering import FEATURE_COLS
    return silhouette(_segment_labelled(spark, root), FEATURE_COLS, "segment", sample_size=DEFAULT_SAMPLE)


def davies_bouldin(spark, root):
    from ..operators.metrics import davies_bouldin as run
    from .clustering import FEATURE_COLS
    return run(_segment_labelled(spark, root), FEATURE_COLS, "segment")


def k_sweep(spark, root):
    return _clustering(spark, root).k_analysis


def best_k(spark, root):
    c = _clustering(spark, root)
    return spark.createDataFrame([(c.best_k,)], "k int")


def kmeans_customers(spark, root):
    """Clusters at the chosen k; the scaling statistics and centres are saved for later scoring."""
    from ..sources.results import ModelStore
    c = _clustering(spark, root)
    c.save(ModelStore(spark, _results_root(spark, root) + "-model"))
    return c.clusters()


def cluster_vs_segment(spark, root):
    from ..operators.evaluation import cluster_vs_segment as run
    c = _clustering(spark, root)
    return run(c.clusters(), c.seg.segmented)


def pca_projection(spark, root):
    return _clustering(spark, root).projection()


def explained_variance(spark, root):
    from ..operators.pca import explained_variance as run
    return run(_clustering(spark, root).pca_model, spark, n=3)


# --- the raw line feed -----------------------------------------------------------------------

def _feed(spark, root):
    return tables.line_feed(spark, root)


def parse_line_feed(spark, root):
    from ..sources.feed import parse_feed
    return parse_feed(_feed(spark, root))


def quarantine_feed_lines(spark, root):
    """Load the feed: valid lines go to the line table, rejected ones to the quarantine table (returned)."""
    from ..operators.feed import LineTableLoader
    from ..session import scratch_path
    loader = LineTableLoader(_lines(spark, root), scratch_path(spark, "line-table"))
    loader.load(_feed(spark, root))
    return loader.quarantined()


def feed_batch_report(spark, root):
    from ..operators.feed import feed_batch_report as run
    return run(_feed(spark, root))


def append_feed_lines(spark, root):
    """Load the feed batch by batch ranges into a line table, as a restartable loader would."""
    from ..operators.feed import LineTableLoader
    from ..session import scratch_path
    loader = LineTableLoader(_lines(spark, root), scratch_path(spark, "line-table"))
    feed = _feed(spark, root)
    loader.load(feed)
    loader.load(feed)  # a rerun finds every batch in the ledger and adds nothing
    return loader.table()


# --- products and offers ------------------------------------------------------------------

def match_returns_to_sales(spark, root):
    """Every returned line with the sale it reverses."""
    from ..operators.products import match_returns_to_sales as run
    return run(_lines(spark, root))


def products_bought_together(spark, root):
    """Pairs of products that customers buy in the same order."""
    from ..operators.products import products_bought_together as run
    return run(_lines(spark, root), tables.product_catalog(spark, root))


def recommend_products(spark, root):
    """Five products for each customer that they have not bought yet."""
    from ..operators.recommend import recommend_products as run
    sold = (_lines(spark, root).transform(cleaning.drop_missing_customers).transform(cleaning.drop_cancellations)
            .transform(cleaning.drop_nonpositive))  # copies of a line don't change who bought what
    return run(sold, tables.product_catalog(spark, root))


def win_back_list(spark, root, segment: str = "At-Risk"):
    """The mailing to one segment: favourite products, and arrivals since the last purchase."""
    from ..operators.products import win_back_list as run
    seg = _seg(spark, root)
    last = seg.aggregates.select("customer_id", F.to_date("last_purchase").alias("last_purchase"))
    members = (seg.segmented.filter(F.col("segment") == segment).select("customer_id", "monetary")
               .join(last, "customer_id"))
    latest = seg.snapshot and (seg.snapshot - dt.timedelta(days=1)).date()
    bought = cleaning.clean_columns(seg.raw, "customer_id", "invoice", "stock_code", "quantity", "price")
    return run(bought, members, tables.product_catalog(spark, root), latest)


def product_scorecard(spark, root):
    """What every product earns, who comes back for it and how much is returned."""
    from ..operators.products import product_scorecard as run
    return run(_lines(spark, root), tables.product_catalog(spark, root))


def second_order_timing(spark, root):
    """How soon customers place their second order."""
    from ..operators.campaigns import second_order_timing as run
    return run(cleaning.clean_transactions(_lines(spark, root)))


def tier_upgrade_list(spark, root):
    """What each loyal customer lacks to become a champion."""
    from ..operators.campaigns import tier_upgrade_list as run
    seg = _seg(spark, root)
    return run(seg.segmented, seg.thresholds)


def offer_test_result(spark, root, segment: str = "Needs Attention"):
    """Whether a discount (even customer ids) or free shipping (odd ones) brought more customers
    of a segment back within thirty days."""
    from .feed_runs import offer_test_result as run
    return run(spark, root, segment)


def repurchase_forecast(spark, root):
    """Each customer's chance of buying within 30 days, beside what the feed then shows."""
    from .feed_runs import repurchase_forecast as run
    return run(spark, root)


# --- saved results -------------------------------------------------------------------------

def _results_root(spark, root):
    """A folder in the warehouse, which outlives the application, for the results of one state
    of the invoice lines: other lines, or lines written anew, get results of their own."""
    import hashlib

    path = spark._jvm.org.apache.hadoop.fs.Path(tables.table_path(root, "invoice_lines"))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    state = (root, files.getContentSummary(path).getLength(), files.getFileStatus(path).getModificationTime())
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse}/basketlens-results/{hashlib.md5(repr(state).encode()).hexdigest()[:12]}"


def _run(spark, root):
    from .batch_run import run_segmentation
    return run_segmentation(_lines(spark, root), tables.segment_guide(spark, root), _results_root(spark, root))


def write_result_tables(spark, root):
    return _run(spark, root).written


def segmentation_batch_run(spark, root):
    return _run(spark, root).store.read("customers")


def _store(spark, root):
    """The saved results of this data folder, written by a run first if there are none yet."""
    from ..sources.results import ResultStore
    store = ResultStore(spark, _results_root(spark, root))
    if not store.exists("segment_guide"):
        store = _run(spark, root).store
    return store


def read_result_tables(spark, root):
    return _store(spark, root).customers()


def results_overview(spark, root):
    return _store(spark, root).overview()


def segment_drilldown(spark, root, segment: str = "At-Risk"):
    from .batch_run import segment_drilldown as run
    return run(_store(spark, root), segment)


def segment_drilldown_top_products(spark, root, segment: str = "At-Risk"):
    """The drill-down's top products for one segment, answered from the saved results."""
    from .batch_run import drilldown_top_products
    return drilldown_top_products(_store(spark, root), segment)


def write_lines_csv(spark, root):
    """Export invoice_lines to CSV and return the export read back under the declared schema."""
    from ..session import scratch_path
    from ..sources.csv_lines import read_written_lines, write_lines_csv as write
    path = scratch_path(spark, "lines-csv")
    write(_lines(spark, root), path)
    return read_written_lines(spark, path)


# --- segment history -----------------------------------------------------------------------

def month_end_segments(spark, root):
    from ..operators.history import month_end_segments as run
    return run(cleaning.clean_columns(_lines(spark, root), *rfm.AGGREGATED).persist())


def segment_transitions(spark, root):
    """Month-over-month segment moves for every consecutive pair of month ends."""
    from ..operators.history import segment_transitions as run
    return run(cleaning.clean_columns(_lines(spark, root), *rfm.AGGREGATED).persist())


def segment_migration(spark, root):
    from ..operators.history import segment_migration as run
    return run(cleaning.clean_columns(_lines(spark, root), *rfm.AGGREGATED).persist())


# --- synthetic lines -------------------------------------------------------------------------

def generate_retail_lines(spark, root):
    """Synthetic lines for as many customers as the account base holds, priced from the catalogue."""
    from ..operators.synthetic import generate_retail_lines as run
    n = tables.shopper_profiles(spark, root).count()
    return run(spark, tables.product_catalog(spark, root), n_customers=n)


def inject_defects(spark, root):
    from ..operators.synthetic import inject_defects as run
    return run(_lines(spark, root))


# --- history plus feed -----------------------------------------------------------------------

def assign_segments_with_saved_thresholds(spark, root):
    from ..session import scratch_path
    from .feed_runs import assign_segments_with_saved_thresholds as run
    return run(spark, root, scratch_path(spark, "models"))


def score_customers_with_saved_model(spark, root):
    from ..session import scratch_path
    from .feed_runs import score_customers_with_saved_model as run
    return run(spark, root, scratch_path(spark, "models"))


def upsert_customer_rfm(spark, root):
    from ..session import scratch_path
    from .feed_runs import upsert_customer_rfm as run
    return run(spark, root, scratch_path(spark, "customer-store"))
