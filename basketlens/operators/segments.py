"""Rule-based customer segments, the segment summary and the dashboard radar scores.

Segments use the customer's raw recency (R), frequency (F) and rounded monetary
value (M) against the median and upper quartile over all customers. The first
matching rule wins:

==== ============================ =================
 #   condition                    segment
==== ============================ =================
 1   R <= R50, F >= F75, M >= M75 Champions
 2   R <= R50, F >= F50           Loyal Customers
 3   R <= R50, F <  F50           Promising
 4   R >  R50, F >= F50, M >= M50 At-Risk
 5   R >  R50, F <  F50           Hibernating
 6   otherwise                    Needs Attention
==== ============================ =================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.joins import broadcast_if_small
from ..functions.numeric import ratio, round_binary, round_half_even, round_money
from .quantiles import rfm_thresholds, thresholds_as_dict

# The six segment names, in the order their rules are tried.
SEGMENTS = ["Champions", "Loyal Customers", "Promising", "At-Risk", "Hibernating", "Needs Attention"]

# Display colour used when a segment has no entry in the segment guide.
FALLBACK_COLOR = "#888"


def segment_rule(thresholds: dict[str, dict[str, float]],
                 r: Column | None = None, f: Column | None = None, m: Column | None = None) -> Column:
    """The segment of one customer as a column expression over literal thresholds."""
    r = F.col("recency") if r is None else r
    f = F.col("frequency") if f is None else f
    m = F.col("monetary") if m is None else m
    r50 = F.lit(thresholds["recency"]["p50"])
    f50 = F.lit(thresholds["frequency"]["p50"])
    f75 = F.lit(thresholds["frequency"]["p75"])
    m50 = F.lit(thresholds["monetary"]["p50"])
    m75 = F.lit(thresholds["monetary"]["p75"])
    return (F.when((r <= r50) & (f >= f75) & (m >= m75), F.lit(SEGMENTS[0]))
            .when((r <= r50) & (f >= f50), F.lit(SEGMENTS[1]))
            .when((r <= r50) & (f < f50), F.lit(SEGMENTS[2]))
            .when((r > r50) & (f >= f50) & (m >= m50), F.lit(SEGMENTS[3]))
            .when((r > r50) & (f < f50), F.lit(SEGMENTS[4]))
            .otherwise(F.lit(SEGMENTS[5])))


def segment_rule_from_columns() -> Column:
    """The same rules with thresholds read from columns r50, f50, f75, m50, m75 (per-row thresholds)."""
    r, f, m = F.col("recency"), F.col("frequency"), F.col("monetary")
    r50, f50, f75, m50, m75 = (F.col(c) for c in ("r50", "f50", "f75", "m50", "m75"))
    return (F.when((r <= r50) & (f >= f75) & (m >= m75), F.lit(SEGMENTS[0]))
            .when((r <= r50) & (f >= f50), F.lit(SEGMENTS[1]))
            .when((r <= r50) & (f < f50), F.lit(SEGMENTS[2]))
            .when((r > r50) & (f >= f50) & (m >= m50), F.lit(SEGMENTS[3]))
            .when((r > r50) & (f < f50), F.lit(SEGMENTS[4]))
            .otherwise(F.lit(SEGMENTS[5])))


def assign_segments(customers: DataFrame, thresholds: dict | None = None) -> DataFrame:
    """Add ``segment``; thresholds default to the exact quartiles over these customers."""
    if thresholds is None:
        thresholds = thresholds_as_dict(rfm_thresholds(customers))
    if not thresholds:
        return customers.withColumn("segment", F.lit(None).cast("string"))
    return customers.withColumn("segment", segment_rule(thresholds))


def _share(part: Column, total: Column) -> Column:
    return round_half_even(ratio(part, total) * F.lit(100.0), 1)


def _mean2(total: Column, count: Column) -> Column:
    return round_half_even(ratio(total, count), 2)


def segment_summary(segmented: DataFrame) -> DataFrame:
    """Per segment: counts, means (2 dp), total revenue and shares (1 dp, taken before rounding).

    Money means are exact decimal sums over counts. The six-row result is the only
    input to the share window, so that window never sees customer rows.
    """
    per = segmented.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("recency").alias("_r"),
        F.sum("frequency").alias("_f"),
        F.sum(F.col("monetary").cast("decimal(20,2)")).alias("_m"),
        F.sum(F.col("aov").cast("decimal(20,2)")).alias("_a"),
        F.count("aov").alias("_an"))
    everyone = Window.partitionBy()
    return per.select(
        "segment", F.col("customer_count").cast("long").alias("customer_count"),
        _mean2(F.col("_r"), F.col("customer_count")).alias("avg_recency"),
        _mean2(F.col("_f"), F.col("customer_count")).alias("avg_frequency"),
        _mean2(F.col("_m"), F.col("customer_count")).alias("avg_monetary"),
        round_money(F.col("_m")).alias("total_revenue"),
        _mean2(F.col("_a"), F.col("_an")).alias("avg_aov"),
        _share(F.col("_m"), F.sum("_m").over(everyone)).alias("revenue_share"),
        _share(F.col("customer_count"), F.sum("customer_count").over(everyone)).alias("customer_share"))


def segment_shares(segmented: DataFrame) -> DataFrame:
    return segment_summary(segmented).select("segment", "customer_share", "revenue_share")


def segment_scores(summary: DataFrame, guide: DataFrame | None = None) -> DataFrame:
    """Four 0-100 radar scores per segment from the rounded means, with the display colour.
    A mean that is null has no score."""
    def capped(value: Column) -> Column:
        return F.when(value.isNotNull(), F.least(value, F.lit(100.0)))

    scores = summary.select(
        "segment",
        round_binary(F.lit(100.0) - capped(F.col("avg_recency") / F.lit(3.6))).alias("recency"),
        round_binary(capped(F.col("avg_frequency") * F.lit(5.0))).alias("frequency"),
        round_binary(capped(F.col("avg_monetary") / F.lit(50.0))).alias("monetary"),
        round_binary(capped(F.col("avg_aov") / F.lit(30.0))).alias("aov"))
    if guide is None:
        return scores.withColumn("color", F.lit(FALLBACK_COLOR))
    colors = broadcast_if_small(guide.select("segment", "color"))
    return (scores.join(colors, "segment", "left")
            .withColumn("color", F.coalesce(F.col("color"), F.lit(FALLBACK_COLOR))))


GUIDE_COLUMNS = ["color", "value_tier", "risk", "strategy", "actions", "outlook"]


def with_playbook(df: DataFrame, guide: DataFrame) -> DataFrame:
    """Attach the segment guide by exact segment name; unknown segments get colour '#888'.

    The guide is a dimension of one row per segment; it is broadcast after a size check.
    """
    g = broadcast_if_small(guide.select("segment", *GUIDE_COLUMNS))
    return (df.join(g, "segment", "left")
            .withColumn("color", F.coalesce(F.col("color"), F.lit(FALLBACK_COLOR))))


SEGMENT_SUMMARY_SQL = """
WITH s AS ({segmented})
SELECT segment, count(*)::BIGINT AS customer_count,
       round_even(CAST(sum(recency) AS DOUBLE) / count(*) * 100, 0) / 100 AS avg_recency,
       round_even(CAST(sum(frequency) AS DOUBLE) / count(*) * 100, 0) / 100 AS avg_frequency,
       round_even(CAST(sum(CAST(monetary AS DECIMAL(20,2))) AS DOUBLE) / count(*) * 100, 0) / 100 AS avg_monetary,
       CAST(sum(CAST(monetary AS DECIMAL(20,2))) AS DOUBLE) AS total_revenue,
       round_even(CAST(sum(CAST(aov AS DECIMAL(20,2))) AS DOUBLE) / count(aov) * 100, 0) / 100 AS avg_aov,
       round_even(CAST(sum(CAST(monetary AS DECIMAL(20,2))) AS DOUBLE) / CAST(sum(sum(CAST(monetary AS DECIMAL(20,2)))) OVER () AS DOUBLE) * 100 * 10, 0) / 10 AS revenue_share,
       round_even(CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) * 100 * 10, 0) / 10 AS customer_share
FROM s GROUP BY segment
"""
