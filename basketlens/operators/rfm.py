"""Per-customer recency, frequency, monetary value (RFM) and related measures.

Clean lines first shrink to orders, one row per customer, invoice and country, whose figures
(dates and sums) have a fixed width, so Spark hashes the lines and does not sort them. The
measures come from the orders, so a trade account holding a large share of the lines does
not funnel raw rows into one task.

The snapshot (latest clean purchase plus 24 hours) is a single scalar, taken
from the per-customer table rather than by re-scanning the lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import ratio, round_half_even
from .cleaning import amount

RFM_COLUMNS = ["customer_id", "recency", "frequency", "monetary", "aov",
               "purchase_span", "country"]
# what the measures take from a line
AGGREGATED = ["customer_id", "invoice", "invoice_date", "quantity", "price", "country"]


def first_country_key() -> Column:
    """Ordering key for 'first non-null country': time, then invoice (nulls first), then country."""
    return F.when(F.col("country").isNotNull(), F.struct(
        F.col("invoice_date").alias("t"),
        F.col("invoice").isNotNull().alias("has_invoice"),
        F.coalesce(F.col("invoice"), F.lit("")).alias("invoice"),
        F.col("country").alias("country")))


def orders_of(clean: DataFrame, *also: str) -> DataFrame:
    """Orders with their first date (``invoice_date``), last date (``last``) and ``spend``. One that
    names several countries, or falls under several values of the columns ``also``, has a row for each."""
    return clean.groupBy("customer_id", "invoice", "country", *also).agg(
        F.min("invoice_date").alias("invoice_date"), F.max("invoice_date").alias("last"),
        F.sum(amount()).alias("spend"))


def customer_aggregates(clean: DataFrame, keep_country_key: bool = False) -> DataFrame:
    """Exact per-customer state: first and last purchase, orders, spend (decimal) and country.

    With ``keep_country_key`` the ordering key of the first country is kept as
    ``first_country`` so that the state can later be merged with new lines.
    """
    out = (orders_of(clean).groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_purchase"),
        F.max("last").alias("last_purchase"),
        F.count_distinct("invoice").alias("orders"),
        F.sum("spend").alias("spend"),
        F.min(first_country_key()).alias("first_country"))
        .withColumn("country", F.col("first_country.country")))
    return out if keep_country_key else out.drop("first_country")


def timestamp_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal that does not depend on any time zone setting."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def snapshot_after(latest: dt.datetime | None) -> dt.datetime | None:
    return None if latest is None else latest + dt.timedelta(days=1)


def snapshot_of(aggregates: DataFrame) -> dt.datetime | None:
    """Latest purchase over all customers plus 24 hours (None for empty input)."""
    latest = aggregates.agg(F.max("last_purchase")).first()[0]
    return snapshot_after(latest)


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods elapsed from start to end, rounded down."""
    return F.timestamp_diff("DAY", start, end).cast("long")


def rfm_from_aggregates(agg: DataFrame, snapshot: dt.datetime | Column | None) -> DataFrame:
    """Turn exact per-customer state into the RFM table at the given snapshot."""
    snap = snapshot if isinstance(snapshot, Column) else (
        timestamp_literal(snapshot) if snapshot is not None else F.lit(None).cast("timestamp_ntz"))
    return agg.select(
        "customer_id",
        whole_days(F.col("last_purchase"), snap).alias("recency"),
        F.col("orders").cast("long").alias("frequency"),
        round_half_even(F.col("spend").cast("double"), 2).alias("monetary"),
        round_half_even(ratio(F.col("spend"), F.col("orders")), 2).alias("aov"),
        whole_days(F.col("first_purchase"), F.col("last_purchase")).alias("purchase_span"),
        "country")


def customer_rfm(clean: DataFrame, snapshot: dt.datetime | None = None) -> DataFrame:
    """One row per customer: recency, frequency, monetary, aov, purchase_span, country."""
    agg = customer_aggregates(clean).persist()
    if snapshot is None:
        snapshot = snapshot_of(agg)
    return rfm_from_aggregates(agg, snapshot)


def customer_recency(clean: DataFrame, snapshot: dt.datetime | None = None) -> DataFrame:
    agg = clean.groupBy("customer_id").agg(F.max("invoice_date").alias("last_purchase")).persist()
    if snapshot is None:
        snapshot = snapshot_of(agg)
    return agg.select("customer_id", "last_purchase",
                      whole_days(F.col("last_purchase"), timestamp_literal(snapshot)
                                 if snapshot else F.lit(None).cast("timestamp_ntz")).alias("recency"))


def customer_value(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("customer_id").agg(
        F.count_distinct("invoice").alias("orders"), F.sum(amount()).alias("spend"))
        .select("customer_id", F.col("orders").cast("long").alias("frequency"),
                round_half_even(F.col("spend").cast("double"), 2).alias("monetary"),
                round_half_even(ratio(F.col("spend"), F.col("orders")), 2).alias("aov")))


def customer_purchase_span(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_purchase"), F.max("invoice_date").alias("last_purchase"))
        .withColumn("purchase_span", whole_days(F.col("first_purchase"), F.col("last_purchase"))))


def customer_country(clean: DataFrame) -> DataFrame:
    return (orders_of(clean).groupBy("customer_id").agg(F.min(first_country_key()).alias("_first"))
            .select("customer_id", F.col("_first.country").alias("country")))


CUSTOMER_RFM_SQL = """
WITH clean AS (
  SELECT DISTINCT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
  FROM invoice_lines
  WHERE customer_id IS NOT NULL AND NOT coalesce(starts_with(invoice, 'C'), false)
    AND coalesce(quantity > 0 AND price > 0 AND NOT isnan(price), false)),
agg AS (
  SELECT customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
         count(DISTINCT invoice) AS orders,
         sum(CAST(quantity AS DECIMAL(20,0)) * CAST(price AS DECIMAL(18,4))) AS spend,
         arg_min(country, (invoice_date, invoice IS NOT NULL, coalesce(invoice, ''), country))
           FILTER (WHERE country IS NOT NULL) AS country
  FROM clean GROUP BY customer_id),
snap AS (SELECT max(last_purchase) + INTERVAL 1 DAY AS snapshot FROM agg)
SELECT customer_id,
       CAST(floor(epoch(snapshot - last_purchase) / 86400) AS BIGINT) AS recency,
       CAST(orders AS BIGINT) AS frequency,
       round_even(CAST(spend AS DOUBLE) * 100, 0) / 100 AS monetary,
       CASE WHEN orders = 0 THEN NULL
            ELSE round_even(CAST(spend AS DOUBLE) / orders * 100, 0) / 100 END AS aov,
       CAST(floor(epoch(last_purchase - first_purchase) / 86400) AS BIGINT) AS purchase_span,
       country
FROM agg, snap
"""

# The RFM table over a set of clean lines named ``clean`` (DuckDB), to be preceded by its CTE.
RFM_OVER_CLEAN_SQL = """
agg AS (
  SELECT customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
         count(DISTINCT invoice) AS orders,
         sum(CAST(quantity AS DECIMAL(20,0)) * CAST(price AS DECIMAL(18,4))) AS spend,
         arg_min(country, (invoice_date, invoice IS NOT NULL, coalesce(invoice, ''), country))
           FILTER (WHERE country IS NOT NULL) AS country
  FROM clean GROUP BY customer_id),
snap AS (SELECT max(last_purchase) + INTERVAL 1 DAY AS snapshot FROM agg)
SELECT customer_id,
       CAST(floor(epoch(snapshot - last_purchase) / 86400) AS BIGINT) AS recency,
       CAST(orders AS BIGINT) AS frequency,
       round_even(CAST(spend AS DOUBLE) * 100, 0) / 100 AS monetary,
       CASE WHEN orders = 0 THEN NULL
            ELSE round_even(CAST(spend AS DOUBLE) / orders * 100, 0) / 100 END AS aov,
       CAST(floor(epoch(last_purchase - first_purchase) / 86400) AS BIGINT) AS purchase_span,
       country
FROM agg, snap
"""
