"""Revenue and customer reports over clean (and segment-tagged) invoice lines.

Revenue is always an exact decimal sum; it is cast to double only in the output.
Top-n reports use ``row_number`` over a window whose per-partition group limit
Spark applies before the shuffle, so only n rows per key leave each map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import sample_order
from ..functions.joins import broadcast_if_small
from ..functions.numeric import ratio, round_half_even, round_money
from .cleaning import amount


def month_of(col: str = "invoice_date"):
    return F.date_format(F.col(col), "yyyy-MM")


def tag_lines_with_segment(clean: DataFrame, segmented: DataFrame, parts: int = 16) -> DataFrame:
    """Inner many-to-one join putting each customer's segment on their lines.

    A trade account can hold a large share of all lines, so each customer's lines
    are dealt by their hash over ``parts`` join keys, and the customers, of which
    there are far fewer, are repeated for each.
    """
    part = F.pmod(F.xxhash64("invoice", "stock_code", "description"), F.lit(parts)).cast("int")
    customers = segmented.select("customer_id", "segment",
                                 F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part"))
    return (clean.withColumn("_part", part).join(customers, ["customer_id", "_part"])
            .select(*clean.columns, "segment"))


def revenue_with_segment(clean: DataFrame, segmented: DataFrame, *by) -> DataFrame:
    """Exact revenue (``_rev``) per customer and ``by``, with the customer's segment. Summing
    comes before the join, so a trade account brings sums to it and not all its lines."""
    sums = clean.groupBy("customer_id", *by).agg(F.sum(amount()).alias("_rev"))
    return sums.join(segmented.select("customer_id", "segment"), "customer_id")


def top_products(clean: DataFrame, segmented: DataFrame, n: int = 5) -> DataFrame:
    """Top n descriptions by exact revenue within each segment; ties by description."""
    sold = clean.filter(F.col("description").isNotNull())
    per = (revenue_with_segment(sold, segmented, "description")
           .groupBy("segment", "description").agg(F.sum("_rev").alias("_rev")))
    w = Window.partitionBy("segment").orderBy(F.col("_rev").desc(), F.col("description").asc())
    return (per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("segment", F.col("rank").cast("int").alias("rank"), "description",
                    F.col("_rev").cast("double").alias("revenue")))


def top_countries(clean: DataFrame, n: int = 10) -> DataFrame:
    """Top n line countries by exact revenue; null country left out; ties by country."""
    per = (clean.filter(F.col("country").isNotNull())
           .groupBy("country").agg(F.sum(amount()).alias("_rev")))
    top = per.orderBy(F.col("_rev").desc(), F.col("country").asc()).limit(n)
    w = Window.orderBy(F.col("_rev").desc(), F.col("country").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "country",
                      F.col("_rev").cast("double").alias("revenue"))


def monthly_revenue(clean: DataFrame) -> DataFrame:
    return (clean.groupBy(month_of().alias("month")).agg(F.sum(amount()).alias("_rev"))
            .select("month", F.col("_rev").cast("double").alias("revenue")))


def monthly_revenue_by_segment(clean: DataFrame, segmented: DataFrame) -> DataFrame:
    monthly = revenue_with_segment(clean, segmented, month_of().alias("month"))
    return (monthly.groupBy("month", "segment").agg(
        F.sum("_rev").cast("double").alias("revenue"),
        F.count_distinct("customer_id").cast("long").alias("customers")))


def segment_country_mix(segmented: DataFrame) -> DataFrame:
    return (segmented.groupBy("segment", "country").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        round_money(F.sum(F.col("monetary").cast("decimal(20,2)"))).alias("revenue")))


def monthly_active_customers(clean: DataFrame) -> DataFrame:
    """Distinct customers and invoices per month, and customers whose first purchase falls in it."""
    active = clean.groupBy(month_of().alias("month")).agg(
        F.count_distinct("customer_id").cast("long").alias("customers"),
        F.count_distinct("invoice").cast("long").alias("invoices"))
    firsts = (clean.groupBy("customer_id").agg(F.min("invoice_date").alias("first"))
              .groupBy(month_of("first").alias("month")).agg(F.count(F.lit(1)).alias("new_customers")))
    return (active.join(firsts, "month", "left")
            .select("month", "customers", "invoices",
                    F.coalesce(F.col("new_customers"), F.lit(0)).cast("long").alias("new_customers")))


def approx_monthly_active_customers(clean: DataFrame, lg_config_k: int = 14,
                                    exact_below: int = 1000) -> DataFrame:
    """Distinct customers per month from mergeable HLL sketches.

    Months whose estimate is under ``exact_below`` are recounted exactly (they are
    small by definition), so small months are exact and large ones carry the
    sketch's error (about 0.8% at lg_config_k = 14).
    """
    monthly = clean.select(month_of().alias("month"), "customer_id")
    est = (monthly.groupBy("month").agg(F.hll_sketch_agg("customer_id", lg_config_k).alias("_s"))
           .select("month", F.hll_sketch_estimate("_s").cast("long").alias("estimate")))
    small = broadcast_if_small(est.filter(F.col("estimate") < exact_below).select("month"))
    exact = (monthly.join(small, "month", "left_semi")
             .groupBy("month").agg(F.count_distinct("customer_id").cast("long").alias("exact")))
    return (est.join(exact, "month", "left")
            .select("month", F.coalesce(F.col("exact"), F.col("estimate")).alias("customers_approx")))


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Share of each first-purchase month's customers who buy in each later month (0 filled)."""
    month_number = F.year("invoice_date") * 12 + F.month("invoice_date") - 1
    # (customer, month) pairs feed three branches and a scalar; keep them once
    activity = clean.select("customer_id", month_number.alias("m")).distinct().persist()
    cohorts = activity.groupBy("customer_id").agg(F.min("m").alias("c"))
    sizes = cohorts.groupBy("c").agg(F.count(F.lit(1)).alias("cohort_size"))
    last = activity.agg(F.max("m")).first()[0]
    active = (activity.join(cohorts, "customer_id")
              .groupBy("c", (F.col("m") - F.col("c")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active")))
    if last is None:
        grid = sizes.select("c", "cohort_size", F.lit(0).alias("months_since")).limit(0)
    else:
        grid = sizes.select("c", "cohort_size", F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("c")))
                            .alias("months_since"))
    label = F.format_string("%04d-%02d", F.floor(F.col("c") / 12).cast("int"),
                            (F.col("c") % 12 + 1).cast("int"))
    return (grid.join(active, ["c", "months_since"], "left")
            .select(label.alias("cohort"), F.col("months_since").cast("int").alias("months_since"),
                    F.col("cohort_size").cast("long").alias("cohort_size"),
                    F.coalesce(F.col("active"), F.lit(0)).cast("long").alias("active"),
                    round_half_even(ratio(F.col("active"), F.col("cohort_size")), 4).alias("_r"))
            .withColumn("retention", F.coalesce(F.col("_r"), F.lit(0.0))).drop("_r"))


def sample_customers(customers: DataFrame, n: int = 2000, seed: int = 42) -> DataFrame:
    """Exactly min(n, customers) customers, chosen by a seeded hash of customer_id.

    A top-n by hash: each task keeps its n smallest keys, so the sample never
    needs a full sort or a pass through the driver.
    """
    return customers.orderBy(sample_order(seed, F.col("customer_id"))).limit(n)


def run_summary(segmented: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Segments found (sorted), customers segmented and total clean revenue (2 dp)."""
    seg = (segmented.join(aggregates.select("customer_id", "spend"), "customer_id")
           .agg(F.sort_array(F.collect_set("segment")).alias("segments"),
                F.count(F.lit(1)).cast("long").alias("customers"),
                round_money(F.sum("spend")).alias("total_revenue")))
    return seg


def revenue_reconciliation(clean: DataFrame, segmented: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Clean revenue summed five ways: total, by segment, month, line country and customer."""
    def total_of(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.sum("_rev").alias(name))

    total = clean.agg(F.sum(amount()).alias("total"))
    by_segment = total_of(revenue_with_segment(clean, segmented).groupBy("segment").agg(
        F.sum("_rev").alias("_rev")), "by_segment")
    by_month = total_of(clean.groupBy(month_of().alias("m")).agg(F.sum(amount()).alias("_rev")), "by_month")
    by_country = total_of(clean.groupBy("country").agg(F.sum(amount()).alias("_rev")), "by_country")
    by_customer = aggregates.agg(F.sum("spend").alias("by_customer"))
    row = (total.withColumn("_k", F.lit(1))
           .join(by_segment.withColumn("_k", F.lit(1)), "_k")
           .join(by_month.withColumn("_k", F.lit(1)), "_k")
           .join(by_country.withColumn("_k", F.lit(1)), "_k")
           .join(by_customer.withColumn("_k", F.lit(1)), "_k"))
    names = ["total", "by_segment", "by_month", "by_country", "by_customer"]
    rounded = row.select(*[round_money(F.col(c)).alias(c) for c in names])
    balanced = F.lit(True)
    for c in names[1:]:
        balanced = balanced & F.col(c).eqNullSafe(F.col("total"))
    return rounded.withColumn("balanced", balanced)


def check_balanced(reconciliation: DataFrame) -> DataFrame:
    """Raise when the five revenue totals disagree; return the (cached) one-row result."""
    reconciliation = reconciliation.persist()
    row = reconciliation.first()
    if row is not None and not row["balanced"]:
        raise ValueError(f"revenue does not reconcile: {row.asDict()}")
    return reconciliation


TOP_COUNTRIES_SQL = """
WITH clean AS ({clean}),
per AS (SELECT country, sum(CAST(quantity AS DECIMAL(20,0)) * CAST(price AS DECIMAL(18,4))) AS rev
        FROM clean WHERE country IS NOT NULL GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY rev DESC, country) AS INTEGER) AS rank, country,
       CAST(rev AS DOUBLE) AS revenue
FROM per ORDER BY rev DESC, country LIMIT 10
"""

MONTHLY_REVENUE_SQL = """
WITH clean AS ({clean})
SELECT strftime(invoice_date, '%Y-%m') AS month,
       CAST(sum(CAST(quantity AS DECIMAL(20,0)) * CAST(price AS DECIMAL(18,4))) AS DOUBLE) AS revenue
FROM clean GROUP BY 1
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = """
WITH clean AS ({clean}),
firsts AS (SELECT strftime(min(invoice_date), '%Y-%m') AS month, customer_id FROM clean GROUP BY customer_id),
news AS (SELECT month, count(*) AS n FROM firsts GROUP BY month)
SELECT strftime(invoice_date, '%Y-%m') AS month, count(DISTINCT customer_id)::BIGINT AS customers,
       count(DISTINCT invoice)::BIGINT AS invoices,
       coalesce(max(news.n), 0)::BIGINT AS new_customers
FROM clean LEFT JOIN news ON strftime(invoice_date, '%Y-%m') = news.month
GROUP BY 1
"""

COHORT_RETENTION_SQL = """
WITH clean AS ({clean}),
act AS (SELECT DISTINCT customer_id, year(invoice_date) * 12 + month(invoice_date) - 1 AS m FROM clean),
coh AS (SELECT customer_id, min(m) AS c FROM act GROUP BY customer_id),
sizes AS (SELECT c, count(*) AS cohort_size FROM coh GROUP BY c),
lastm AS (SELECT max(m) AS last FROM act),
grid AS (SELECT c, cohort_size, unnest(range(0, last - c + 1)) AS months_since FROM sizes, lastm),
active AS (SELECT coh.c, act.m - coh.c AS months_since, count(*) AS active
           FROM act JOIN coh USING (customer_id) GROUP BY 1, 2)
SELECT printf('%04d-%02d', (grid.c // 12)::INTEGER, (grid.c % 12 + 1)::INTEGER) AS cohort,
       CAST(grid.months_since AS INTEGER) AS months_since, cohort_size::BIGINT AS cohort_size,
       coalesce(active, 0)::BIGINT AS active,
       round_even(CAST(coalesce(active, 0) AS DOUBLE) / cohort_size * 10000, 0) / 10000 AS retention
FROM grid LEFT JOIN active ON grid.c = active.c AND grid.months_since = active.months_since
"""
