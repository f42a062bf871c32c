"""Segment history: the RFM segmentation re-run as of every month end, and migrations.

All month-end snapshots come from ONE pass. Clean lines are reduced to per
(customer, month) increments — dates, spend, first-country key, and invoices
counted in the month they first appear for that customer. A customer's row per
month from their first month to the last month is then a running aggregate over
a window partitioned by customer (at most one row per month, whatever the
customer's size). Snapshot dates and exact quartiles are per month-end groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import ratio, round_half_even, round_money
from .quantiles import exact_percentiles
from .rfm import first_country_key, orders_of, whole_days
from .segments import assign_segments, segment_rule_from_columns


def month_index(ts: Column) -> Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def month_label(idx: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"))


def month_start(idx: Column) -> Column:
    return F.make_timestamp_ntz(F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"),
                                F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def month_end_customers(clean: DataFrame) -> DataFrame:
    """(as_of_idx, customer_id, first/last purchase, orders, spend, country) for every month end."""
    lines = clean.withColumn("m", month_index(F.col("invoice_date")))
    pair_first = (lines.filter(F.col("invoice").isNotNull())
                  .groupBy("customer_id", "invoice").agg(F.min("m").alias("m"))
                  .groupBy("customer_id", "m").agg(F.count(F.lit(1)).alias("new_orders")))
    monthly = orders_of(lines, "m").groupBy("customer_id", "m").agg(
        F.min("invoice_date").alias("first_in_month"),
        F.max("last").alias("last_in_month"),
        F.sum("spend").alias("spend_in_month"),
        F.min(first_country_key()).alias("country_key"))
    last_m = lines.agg(F.max("m")).first()[0]
    if last_m is None:
        return clean.sparkSession.createDataFrame(
            [], "as_of_idx int, customer_id bigint, first_purchase timestamp_ntz, last_purchase timestamp_ntz, "
                "orders bigint, spend decimal(38,4), country string")
    firsts = monthly.groupBy("customer_id").agg(F.min("m").alias("m0"))
    grid = firsts.select("customer_id", F.explode(F.sequence(F.col("m0"), F.lit(last_m))).alias("m"))
    joined = (grid.join(monthly, ["customer_id", "m"], "left")
              .join(pair_first, ["customer_id", "m"], "left"))
    upto = Window.partitionBy("customer_id").orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        F.col("m").alias("as_of_idx"), "customer_id",
        F.min("first_in_month").over(upto).alias("first_purchase"),
        F.max("last_in_month").over(upto).alias("last_purchase"),
        F.coalesce(F.sum("new_orders").over(upto), F.lit(0)).cast("long").alias("orders"),
        F.sum("spend_in_month").over(upto).alias("spend"),
        F.min("country_key").over(upto).getField("country").alias("country"))


def month_end_segments(clean: DataFrame) -> DataFrame:
    """Each customer's recency, frequency, monetary and segment as of every month end."""
    rows = month_end_segment_rows(clean)
    return rows.select(month_label(F.col("as_of_idx")).alias("as_of"), "customer_id", "recency",
                       "frequency", "monetary", "segment")


def month_end_segment_rows(clean: DataFrame) -> DataFrame:
    """As ``month_end_segments`` with the month as a number (``as_of_idx``) for joins between months."""
    state = month_end_customers(clean).persist()
    snaps = state.groupBy("as_of_idx").agg(
        (F.max("last_purchase") + F.expr("INTERVAL 24 HOURS")).alias("snapshot"))
    # snapshots and thresholds have one row per month end: bounded by the time range, not the data
    rfm = (state.join(F.broadcast(snaps), "as_of_idx")
           .select("as_of_idx", "customer_id",
                   whole_days(F.col("last_purchase"), F.col("snapshot")).alias("recency"),
                   F.col("orders").alias("frequency"),
                   round_money(F.col("spend")).alias("monetary")))
    long = rfm.select("as_of_idx", F.explode(F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
          for m in ("recency", "frequency", "monetary")])).alias("_m")).select(
        "as_of_idx", "_m.measure", "_m.value")
    pct = exact_percentiles(long, (0.5, 0.75), ("as_of_idx", "measure"))
    thresholds = pct.groupBy("as_of_idx").agg(
        F.max(F.when(F.col("measure") == "recency", F.col("p50"))).alias("r50"),
        F.max(F.when(F.col("measure") == "frequency", F.col("p50"))).alias("f50"),
        F.max(F.when(F.col("measure") == "frequency", F.col("p75"))).alias("f75"),
        F.max(F.when(F.col("measure") == "monetary", F.col("p50"))).alias("m50"),
        F.max(F.when(F.col("measure") == "monetary", F.col("p75"))).alias("m75"))
    return (rfm.join(F.broadcast(thresholds), "as_of_idx")
            .select("as_of_idx", "customer_id", "recency", "frequency", "monetary",
                    segment_rule_from_columns().alias("segment")))


def segment_transitions(clean: DataFrame) -> DataFrame:
    """Customers moving from each segment at one month end to each segment at the next.

    One row per (as_of month M, segment at M-1, segment at M) with customers and the
    share of the M-1 segment's customers that made the move; customers new at M come
    from a null segment. Months are joined on (customer, month number), so a large
    customer contributes one row per month end.
    """
    rows = month_end_segment_rows(clean).select("as_of_idx", "customer_id", "segment").persist()
    prev = rows.select((F.col("as_of_idx") + 1).alias("as_of_idx"), "customer_id",
                       F.col("segment").alias("from_segment"))
    moves = (rows.join(prev, ["as_of_idx", "customer_id"], "left")
             .groupBy("as_of_idx", "from_segment", F.col("segment").alias("to_segment"))
             .agg(F.count(F.lit(1)).alias("customers")))
    per_from = Window.partitionBy("as_of_idx", "from_segment")
    return moves.select(
        month_label(F.col("as_of_idx")).alias("as_of"), "from_segment", "to_segment",
        F.col("customers").cast("long").alias("customers"),
        round_half_even(ratio(F.col("customers"), F.sum("customers").over(per_from)), 4).alias("share_of_from"))


def last_month_index(clean: DataFrame) -> int | None:
    return clean.agg(F.max(month_index(F.col("invoice_date")))).first()[0]


def segments_as_of(clean: DataFrame, as_of_idx: int) -> DataFrame:
    """The segmentation over the clean lines dated before the start of the month after ``as_of_idx``."""
    from .rfm import customer_rfm
    upto = clean.filter(F.col("invoice_date") < month_start(F.lit(as_of_idx + 1)))
    return assign_segments(customer_rfm(upto))


def parse_month(label: str) -> int:
    year, month = label.split("-")
    return int(year) * 12 + int(month) - 1


def segment_migration(clean: DataFrame, from_month: str | None = None, to_month: str | None = None) -> DataFrame:
    """Customers per (segment at from_month, segment at to_month), over customers present at to_month."""
    last = last_month_index(clean)
    if last is None:
        return clean.sparkSession.createDataFrame([], "from_segment string, to_segment string, customers bigint")
    to_idx = parse_month(to_month) if to_month else last
    from_idx = parse_month(from_month) if from_month else last - 3
    before = segments_as_of(clean, from_idx).select("customer_id", F.col("segment").alias("from_segment"))
    after = segments_as_of(clean, to_idx).select("customer_id", F.col("segment").alias("to_segment"))
    return (after.join(before, "customer_id", "left")
            .groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).cast("long").alias("customers")))


# Reference SQL (DuckDB): the segmentation re-run at every month end, by brute force.
MONTH_END_BASE_SQL = """
WITH clean AS ({clean}),
m AS (SELECT year(invoice_date) * 12 + month(invoice_date) - 1 AS mi FROM clean),
months AS (SELECT unnest(range(min(mi), max(mi) + 1)) AS mi FROM m),
upto AS (SELECT months.mi, clean.* FROM months JOIN clean
         ON clean.invoice_date < make_timestamp(CAST((months.mi + 1) // 12 AS BIGINT),
                                                CAST((months.mi + 1) % 12 + 1 AS BIGINT), 1, 0, 0, 0)),
agg AS (SELECT mi, customer_id, max(invoice_date) AS last_purchase, count(DISTINCT invoice) AS orders,
               sum(CAST(quantity AS DECIMAL(20,0)) * CAST(price AS DECIMAL(18,4))) AS spend
        FROM upto GROUP BY mi, customer_id),
snap AS (SELECT mi, max(last_purchase) + INTERVAL 1 DAY AS snapshot FROM agg GROUP BY mi),
c AS (SELECT agg.mi, customer_id, CAST(floor(epoch(snapshot - last_purchase) / 86400) AS BIGINT) AS recency,
             CAST(orders AS BIGINT) AS frequency, CAST(round_even(spend, 2) AS DOUBLE) AS monetary
      FROM agg JOIN snap USING (mi)),
t AS (SELECT mi, quantile_cont(recency, 0.5) AS r50, quantile_cont(frequency, 0.5) AS f50,
             quantile_cont(frequency, 0.75) AS f75, quantile_cont(monetary, 0.5) AS m50,
             quantile_cont(monetary, 0.75) AS m75 FROM c GROUP BY mi)
SELECT c.mi, printf('%04d-%02d', (c.mi // 12)::INTEGER, (c.mi % 12 + 1)::INTEGER) AS as_of, customer_id,
       recency, frequency, monetary,
       CASE WHEN recency <= r50 AND frequency >= f75 AND monetary >= m75 THEN 'Champions'
            WHEN recency <= r50 AND frequency >= f50 THEN 'Loyal Customers'
            WHEN recency <= r50 AND frequency < f50 THEN 'Promising'
            WHEN recency > r50 AND frequency >= f50 AND monetary >= m50 THEN 'At-Risk'
            WHEN recency > r50 AND frequency < f50 THEN 'Hibernating'
            ELSE 'Needs Attention' END AS segment
FROM c JOIN t USING (mi)
"""

MONTH_END_SEGMENTS_SQL = """
SELECT as_of, customer_id, recency, frequency, monetary, segment FROM ({month_end_base})
"""

SEGMENT_MIGRATION_SQL = """
WITH b AS ({month_end_base}), lastm AS (SELECT max(mi) AS lm FROM b),
tos AS (SELECT customer_id, segment FROM b, lastm WHERE mi = lm),
froms AS (SELECT customer_id, segment FROM b, lastm WHERE mi = lm - 3)
SELECT froms.segment AS from_segment, tos.segment AS to_segment, count(*)::BIGINT AS customers
FROM tos LEFT JOIN froms USING (customer_id) GROUP BY 1, 2
"""

SEGMENT_TRANSITIONS_SQL = """
WITH b AS ({month_end_base}),
m AS (SELECT c.mi, p.segment AS from_segment, c.segment AS to_segment, count(*) AS customers
      FROM b c LEFT JOIN b p ON p.customer_id = c.customer_id AND p.mi = c.mi - 1
      GROUP BY 1, 2, 3)
SELECT printf('%04d-%02d', (mi // 12)::INTEGER, (mi % 12 + 1)::INTEGER) AS as_of, from_segment, to_segment,
       customers::BIGINT AS customers,
       round_even(CAST(customers AS DOUBLE) / sum(customers) OVER (PARTITION BY mi, from_segment) * 10000, 0)
         / 10000 AS share_of_from
FROM m
"""
