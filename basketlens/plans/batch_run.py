"""The whole offline segmentation run, its saved results and the dashboard's two reads.

``run_segmentation`` cleans the lines (with the audit), builds per-customer RFM,
rule segments, the k sweep with restarts, the chosen clustering and the PCA
projection, and saves every result table; readers then answer from the saved
tables only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reports, segments
from ..sources.results import ResultStore
from .base import Segmentation
from .clustering import Clustering

DRILLDOWN_LIMIT = 500


@dataclass
class RunResult:
    store: ResultStore
    written: DataFrame


def result_tables(seg: Segmentation, clus: Clustering, guide: DataFrame) -> dict[str, DataFrame]:
    """Every result table of a run, lazily defined over the shared intermediates."""
    spark = seg.raw.sparkSession
    best = clus.best_k
    customers = clus.enrich(seg.segmented, best)
    summary = seg.summary
    return {
        "audit": seg.audit,
        "customers": customers,
        "customer_sample": reports.sample_customers(customers),
        "k_analysis": clus.k_analysis,
        "best_k": spark.createDataFrame([(best,)], "k int"),
        "explained_variance": _explained(clus, spark),
        "segment_summary": summary,
        "segment_scores": segments.segment_scores(summary, guide),
        "top_products": reports.top_products(seg.clean, seg.segmented),
        "country_revenue": reports.top_countries(seg.clean),
        "monthly_revenue": reports.monthly_revenue(seg.clean),
        "segment_guide": guide,
    }


def _explained(clus: Clustering, spark: SparkSession) -> DataFrame:
    from ..operators.pca import explained_variance
    return explained_variance(clus.pca_model, spark, n=3)


def run_segmentation(raw: DataFrame, guide: DataFrame, out_root: str, restarts: int = 10,
                     materialize: str = "persist") -> RunResult:
    """Run everything and save each result table under ``out_root`` (replacing earlier results).

    ``materialize="checkpoint"`` writes the customer state to the checkpoint folder
    instead of caching it, as the lines always are.
    """
    seg = Segmentation(raw, materialize=materialize, audited=True)
    clus = Clustering(seg, restarts=restarts)
    store = ResultStore(raw.sparkSession, out_root)
    written = store.write(result_tables(seg, clus, guide))
    seg.release()
    return RunResult(store, written)


def segment_drilldown(store: ResultStore, segment: str, limit: int = DRILLDOWN_LIMIT) -> DataFrame:
    """The segment's first ``limit`` customers by id with its summary figures and guide entry.

    Reads only saved tables: the customer partition of that segment (or the sample
    when the full table is missing), the summary row and the guide row.
    """
    members = (store.customers(segment)
               .select("customer_id", "recency", "frequency", "monetary", "aov", "segment")
               .orderBy("customer_id").limit(limit))
    summary = store.read("segment_summary").filter(F.col("segment") == segment) \
        .select("segment", "customer_count", "revenue_share")
    guide = store.read("segment_guide").filter(F.col("segment") == segment).select("segment", "color", "strategy")
    # summary and guide each hold at most one row here (one segment, unique names)
    return (members.join(F.broadcast(summary), "segment", "left")
            .join(F.broadcast(guide), "segment", "left")
            .select("customer_id", "recency", "frequency", "monetary", "aov", "segment",
                    "customer_count", "revenue_share",
                    F.coalesce(F.col("color"), F.lit(segments.FALLBACK_COLOR)).alias("color"), "strategy"))


def drilldown_top_products(store: ResultStore, segment: str) -> DataFrame:
    """The named segment's top products (rank, description, revenue) from the saved table."""
    return (store.read("top_products").filter(F.col("segment") == segment)
            .select("segment", "rank", "description", "revenue"))
