"""Cross-tabulations that compare one customer grouping with another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import ratio, round_half_even


def segment_vs_class(segmented: DataFrame, profiles: DataFrame) -> DataFrame:
    """Segments against planted behaviour classes; customers without a profile form a null class.

    Profiles are one row per customer, so the left join keeps one row per segmented
    customer. Class totals come from a window over the (segment x class) counts,
    which hold at most a few dozen rows.
    """
    joined = segmented.select("customer_id", "segment").join(
        profiles.select("customer_id", "behaviour_class"), "customer_id", "left")
    counts = joined.groupBy("segment", "behaviour_class").agg(F.count(F.lit(1)).alias("customers"))
    per_class = Window.partitionBy("behaviour_class")
    share = round_half_even(ratio(F.col("customers"), F.sum("customers").over(per_class)), 4)
    return counts.select("segment", "behaviour_class", F.col("customers").cast("long").alias("customers"),
                         share.alias("share_of_class"))


def cluster_vs_segment(clustered: DataFrame, segmented: DataFrame) -> DataFrame:
    """k-means clusters against rule segments: customers per (cluster, segment)."""
    return (clustered.select("customer_id", "cluster")
            .join(segmented.select("customer_id", "segment"), "customer_id")
            .groupBy("cluster", "segment").agg(F.count(F.lit(1)).cast("long").alias("customers")))
