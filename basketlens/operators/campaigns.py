"""What a marketing team asks before and after a campaign: when second orders come, what a
customer lacks for a higher tier, and which of two offers worked."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .cleaning import amount
from .rfm import timestamp_literal, whole_days


def second_order_timing(clean: DataFrame) -> DataFrame:
    """Share of customers who have placed a second order within so many ``days`` of the first.

    Customers still waiting count as long as they have been watched (the Kaplan-Meier
    estimate), so recent customers don't lower the share. Only two orders of a customer are
    kept while sorting, and the running figures go over one row per number of days.
    """
    latest = clean.agg(F.max("invoice_date")).first()[0]
    if latest is None:
        return clean.sparkSession.createDataFrame(
            [], "days bigint, waiting bigint, reordered bigint, reordered_share double")
    orders = clean.filter(F.col("invoice").isNotNull()).groupBy("customer_id", "invoice").agg(
        F.min("invoice_date").alias("ordered"))
    in_turn = Window.partitionBy("customer_id").orderBy("ordered", "invoice")
    waits = (orders.withColumn("turn", F.row_number().over(in_turn)).filter(F.col("turn") <= 2)
             .groupBy("customer_id").agg(F.min("ordered").alias("first"), F.max("ordered").alias("second"),
                                         (F.count("*") == 2).alias("ended"))
             .select("ended", whole_days(F.col("first"), F.when(F.col("ended"), F.col("second"))
                                         .otherwise(timestamp_literal(latest))).alias("days")))
    daily = waits.groupBy("days").agg(F.count("*").alias("customers"), F.count_if("ended").alias("reordered"))
    still = Window.orderBy(F.desc("days"))  # one row per day of the history
    left = 1 - F.col("reordered") / F.col("waiting")
    return (daily.withColumn("waiting", F.sum("customers").over(still)).filter(F.col("reordered") > 0)
            .select("days", "waiting", "reordered",
                    (1 - F.product(left).over(Window.orderBy("days"))).alias("reordered_share")))


SECOND_ORDER_TIMING_SQL = """
WITH clean AS ({clean}),
orders AS (SELECT customer_id, invoice, min(invoice_date) AS ordered FROM clean WHERE invoice IS NOT NULL GROUP BY ALL),
firsts AS (SELECT customer_id, list(ordered ORDER BY ordered) AS dates FROM orders GROUP BY 1),
waits AS (
  SELECT len(dates) > 1 AS ended, CAST(floor(epoch(
    coalesce(dates[2], (SELECT max(invoice_date) FROM clean)) - dates[1]) / 86400) AS BIGINT) AS days FROM firsts),
steps AS (
  SELECT days, (SELECT count(*) FROM waits w WHERE w.days >= d.days) AS waiting, count(*) AS reordered
  FROM waits d WHERE ended GROUP BY days)
SELECT days, waiting, reordered, 1 - product(1 - reordered / waiting) OVER (ORDER BY days) AS reordered_share FROM steps
"""


def tier_upgrade_list(segmented: DataFrame, thresholds: dict, segment: str = "Loyal Customers") -> DataFrame:
    """Orders and spend that each member of ``segment`` lacks for the upper quartile of both,
    which the top tier asks for."""
    orders, spend = (F.lit(thresholds[x]["p75"]) for x in ("frequency", "monetary"))
    return segmented.filter(F.col("segment") == segment).select(
        "customer_id", "frequency", "monetary",
        F.greatest(F.ceil(orders) - F.col("frequency"), F.lit(0)).cast("long").alias("orders_to_go"),
        F.greatest(spend - F.col("monetary"), F.lit(0.0)).alias("spend_to_go"))


TIER_UPGRADE_LIST_SQL = """
WITH segmented AS ({segmented}),
t AS (SELECT quantile_cont(frequency, 0.75) AS f75, quantile_cont(monetary, 0.75) AS m75 FROM segmented)
SELECT customer_id, frequency, monetary, CAST(greatest(ceil(f75) - frequency, 0) AS BIGINT) AS orders_to_go,
       greatest(m75 - monetary, 0) AS spend_to_go
FROM segmented, t WHERE segment = 'Loyal Customers'
"""


def offer_test_result(tested: DataFrame, purchases: DataFrame, offer: Column) -> DataFrame:
    """Buyers and spend for each ``offer`` among the ``tested`` customers, and the chance that the
    shares of two offers differ as much by luck (``p_value``, a two-sided z-test).

    ``purchases`` are clean lines of the time after the mailing. Null if nobody or everybody
    bought, or if only one offer has customers.
    """
    spent = purchases.groupBy("customer_id").agg(F.sum(amount()).alias("spent"))
    rows = (tested.select("customer_id", offer.alias("offer")).join(spent, "customer_id", "left").groupBy("offer")
            .agg(F.count("*").alias("customers"), F.count("spent").alias("buyers"),
                 F.coalesce(F.sum("spent"), F.lit(0)).cast("double").alias("spent")).collect())  # a row per offer
    everyone = sum(r.customers for r in rows)
    share = sum(r.buyers for r in rows) / everyone if everyone else 0.0
    p_value = None
    if len(rows) == 2 and 0 < share < 1:
        a, b = rows
        apart = abs(a.buyers / a.customers - b.buyers / b.customers)
        p_value = math.erfc(apart / math.sqrt(2 * share * (1 - share) * (1 / a.customers + 1 / b.customers)))
    return tested.sparkSession.createDataFrame(
        [(r.offer, r.customers, r.buyers, r.buyers / r.customers, r.spent / r.customers, p_value) for r in rows],
        "offer string, customers bigint, buyers bigint, buyer_share double, spend_per_customer double, p_value double")
