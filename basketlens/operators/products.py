"""What customers buy and send back: returns traced to their sales, products that sell
together, and what a mailing to lost customers should show.

Service codes (postage, manual corrections) are not products; the catalogue names them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import LINE_COLUMNS
from .cleaning import (amount, cancelled, clean_columns, drop_cancellations, drop_missing_customers,
                       drop_nonpositive, missing_customer)

SERVICE = "service"


def without_services(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """``rows`` whose stock code is a product; codes missing from the catalogue stay."""
    return rows.join(catalog.filter(F.col("category") == SERVICE), "stock_code", "left_anti")


def _sold(lines: DataFrame) -> DataFrame:
    """Lines that pass the row rules, copies included, for results that copies do not change."""
    return lines.transform(drop_missing_customers).transform(drop_cancellations).transform(drop_nonpositive)


def returned_lines(lines: DataFrame) -> DataFrame:
    """Each distinct line on which a known customer sends priced goods back."""
    return (lines.select(*LINE_COLUMNS)
            .filter(~missing_customer() & cancelled() & (F.col("quantity") < 0)
                    & (F.col("price") > 0) & ~F.isnan("price"))
            .dropDuplicates())


def match_returns_to_sales(lines: DataFrame) -> DataFrame:
    """Each distinct returned line with the latest sale it can reverse: same customer, product
    and price, at least as many units, and not after the return.

    Joining returns to all sales of their product would grow with the square of a trade
    account's lines. But s is greater than t exactly if at some bit s has a one and t a zero
    while their higher bits agree. So every line gets a row for each such bit, and among
    lines with the same leading bits one pass in time order finds the latest sale.
    """
    item = ["customer_id", "stock_code", "price"]
    returned = returned_lines(lines)
    sales = _sold(lines).join(returned.select(*item).distinct(), item, "left_semi")
    bits = F.sequence(F.lit(0), F.lit(62))

    def leading(units, bit):
        return F.call_function("shiftright", units, bit)

    less = F.bitwise_not("quantity")  # one unit less than was returned
    asked = (returned.join(sales.groupBy(*item).agg(F.max("quantity").alias("most")), item, "left")
             .select(*LINE_COLUMNS, F.explode_outer(F.filter(bits, lambda b: (F.getbit(less, b) == 0)
                                                             & (leading(F.col("most"), b) > 0))).alias("bit"))
             .withColumn("leading", leading(less, F.col("bit")) + 1)
             .withColumn("sale", F.lit(None).cast("struct<date: timestamp_ntz, invoice: string>")))
    offered = (sales.select(*LINE_COLUMNS, F.explode(
        F.filter(bits, lambda b: F.getbit("quantity", b) == 1)).alias("bit"))
        .withColumn("leading", leading(F.col("quantity"), F.col("bit")))
        .withColumn("sale", F.struct(F.col("invoice_date").alias("date"), "invoice")))
    so_far = (Window.partitionBy(*item, "bit", "leading")
              .orderBy("invoice_date", F.col("sale").isNull(), F.col("invoice").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (offered.unionByName(asked)
            .withColumn("found", F.last("sale", ignorenulls=True).over(so_far))
            .filter(F.col("sale").isNull())
            .groupBy(*LINE_COLUMNS).agg(F.max("found").alias("found"))
            .select(*LINE_COLUMNS, F.col("found.invoice").alias("sale_invoice"),
                    F.col("found.date").alias("sale_date"), (-amount()).cast("double").alias("returned_value")))


MATCH_RETURNS_TO_SALES_SQL = """
WITH clean AS ({clean}),
returned AS (
  SELECT DISTINCT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
  FROM invoice_lines
  WHERE customer_id IS NOT NULL AND starts_with(invoice, 'C') AND quantity < 0 AND price > 0 AND NOT isnan(price))
SELECT r.*, s.invoice AS sale_invoice, s.invoice_date AS sale_date,
       CAST(-CAST(r.quantity AS DECIMAL(20,0)) * CAST(r.price AS DECIMAL(18,4)) AS DOUBLE) AS returned_value
FROM returned r LEFT JOIN LATERAL (
  SELECT invoice, invoice_date FROM clean c
  WHERE c.customer_id = r.customer_id AND c.stock_code = r.stock_code AND c.price = r.price
    AND c.quantity >= -r.quantity AND c.invoice_date <= r.invoice_date
  ORDER BY invoice_date DESC, invoice DESC NULLS LAST LIMIT 1) s ON true
"""


def products_bought_together(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pairs of products that share orders, with how much oftener than by chance (``lift``).

    An order holds each product once, so its pairs are bounded by the catalogue and not by
    its lines; they are counted within each task before they are shuffled.
    """
    ordered = _sold(lines).filter(F.col("invoice").isNotNull()).select("invoice", "stock_code")
    services = catalog.filter(F.col("category") == SERVICE).select("stock_code", F.lit(True).alias("service"))
    product = F.when(F.col("service").isNull(), F.col("stock_code"))
    orders = (ordered.join(services, "stock_code", "left").groupBy("invoice")
              .agg(F.array_sort(F.collect_set(product)).alias("products")).persist())
    total = orders.count()
    each = orders.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    pairs = (orders.select("products", F.posexplode("products").alias("place", "product_a"))
             .select("product_a", F.explode(F.slice("products", F.col("place") + 2, F.size("products")))
                     .alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders")))
    return (pairs.join(each.toDF("product_a", "orders_a"), "product_a")
            .join(each.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders", "orders_a", "orders_b",
                    (F.col("orders") * F.lit(total) / (F.col("orders_a") * F.col("orders_b"))).alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH clean AS ({clean}),
bought AS (
  SELECT DISTINCT invoice, stock_code FROM clean
  WHERE invoice IS NOT NULL AND stock_code NOT IN (SELECT stock_code FROM product_catalog WHERE category = 'service')),
every AS (SELECT stock_code, count(*) AS n FROM bought GROUP BY stock_code)
SELECT a.stock_code AS product_a, b.stock_code AS product_b, count(*) AS orders,
       any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
       count(*) * (SELECT count(DISTINCT invoice) FROM clean) / (any_value(x.n) * any_value(y.n)) AS lift
FROM bought a JOIN bought b ON a.invoice = b.invoice AND a.stock_code < b.stock_code
JOIN every x ON x.stock_code = a.stock_code JOIN every y ON y.stock_code = b.stock_code
GROUP BY 1, 2
"""


def product_scorecard(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sales, returning buyers and returns of every product, those that never sold included.

    Sales shrink to one row per product, customer and order, then per product and customer,
    so a best-seller reaches its last task as one sum from each task before.
    """
    sales = clean_columns(lines, "customer_id", "invoice", "stock_code", "invoice_date", "quantity", "price")
    orders = (sales.groupBy("stock_code", "customer_id", "invoice")
              .agg(F.sum("quantity").alias("units"), F.sum(amount()).alias("revenue"), F.max("invoice_date").alias("last")))
    buyers = (orders.groupBy("stock_code", "customer_id")
              .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"), F.max("last").alias("last"),
                   F.count("invoice").alias("orders")))
    sold = buyers.groupBy("stock_code").agg(
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue"), F.count("*").alias("buyers"),
        F.count_if(F.col("orders") >= 2).alias("repeat_buyers"), F.to_date(F.max("last")).alias("last_sold"))
    returned = returned_lines(lines).groupBy("stock_code").agg((-F.sum("quantity")).alias("returned_units"))
    listed = catalog.select("stock_code", "description", (F.col("category") == SERVICE).alias("service"))
    figures = ["units", "buyers", "repeat_buyers", "returned_units"]
    known = (listed.unionByName(sold, allowMissingColumns=True).unionByName(returned, allowMissingColumns=True)
             .groupBy("stock_code").agg(
                 F.max("description").alias("description"), F.max("service").alias("service"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"),
                 *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in figures],
                 F.max("last_sold").alias("last_sold")))
    return known.filter(~F.coalesce("service", F.lit(False))).select(
        "stock_code", "description", "units", "revenue", "buyers", "repeat_buyers", "returned_units", "last_sold")


PRODUCT_SCORECARD_SQL = """
WITH clean AS ({clean}),
returned AS (
  SELECT DISTINCT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
  FROM invoice_lines
  WHERE customer_id IS NOT NULL AND starts_with(invoice, 'C') AND quantity < 0 AND price > 0 AND NOT isnan(price)),
codes AS (SELECT stock_code FROM product_catalog UNION SELECT stock_code FROM clean UNION SELECT stock_code FROM returned),
sold AS (
  SELECT stock_code, sum(quantity) AS units, count(DISTINCT customer_id) AS buyers, max(invoice_date) AS last,
         sum(CAST(quantity AS DECIMAL(20,0)) * CAST(price AS DECIMAL(18,4))) AS revenue FROM clean GROUP BY 1),
again AS (
  SELECT stock_code, count(*) AS n FROM (SELECT stock_code, customer_id FROM clean GROUP BY ALL
                                         HAVING count(DISTINCT invoice) >= 2) GROUP BY 1),
back AS (SELECT stock_code, -sum(quantity) AS units FROM returned GROUP BY 1)
SELECT stock_code, p.description, CAST(coalesce(s.units, 0) AS BIGINT) AS units,
       CAST(coalesce(s.revenue, 0) AS DOUBLE) AS revenue, coalesce(s.buyers, 0) AS buyers,
       coalesce(a.n, 0) AS repeat_buyers, CAST(coalesce(b.units, 0) AS BIGINT) AS returned_units,
       CAST(s.last AS DATE) AS last_sold
FROM codes LEFT JOIN product_catalog p USING (stock_code) LEFT JOIN sold s USING (stock_code)
LEFT JOIN again a USING (stock_code) LEFT JOIN back b USING (stock_code)
WHERE p.category IS DISTINCT FROM 'service'
"""


def win_back_list(clean: DataFrame, members: DataFrame, catalog: DataFrame, latest: dt.date | None,
                  n: int = 5) -> DataFrame:
    """For each of ``members`` (``customer_id``, ``monetary``, date of ``last_purchase``): the
    products they spent most on, and the newest of the catalogue since they last bought.

    Arrivals up to ``latest`` are numbered from the newest. A customer has not seen the first
    so many of them, less those they bought all the same, so nobody is compared with the
    whole catalogue.
    """
    products = catalog.filter((F.col("category") != SERVICE) & (F.col("added_on") <= F.lit(latest).cast("date")))
    days = members.select(F.col("last_purchase").alias("day")).union(products.select("added_on")).distinct()
    daily = products.groupBy("added_on").agg(F.count("*").alias("added"))
    later = (days.join(F.broadcast(daily), F.col("added_on") > F.col("day"), "left")  # at most a row per day
             .groupBy("day").agg(F.coalesce(F.sum("added"), F.lit(0)).alias("later")))
    within_day = F.row_number().over(Window.partitionBy("added_on").orderBy("stock_code"))
    arrivals = (products.join(later, F.col("added_on") == F.col("day"))
                .select("stock_code", (F.col("later") + within_day).alias("place")))

    spent = (without_services(clean, catalog).join(members.select("customer_id"), "customer_id", "left_semi")
             .groupBy("customer_id", "stock_code").agg(F.sum(amount()).alias("spent")))
    by_spent = Window.partitionBy("customer_id").orderBy(F.col("spent").desc(), "stock_code")
    bought = (spent.withColumn("rank", F.row_number().over(by_spent)).join(arrivals, "stock_code", "left")
              .groupBy("customer_id").agg(
                  F.array_sort(F.collect_list(F.when(F.col("rank") <= n, F.struct("rank", "stock_code")))).alias("top"),
                  F.collect_list("place").alias("places")))
    unseen = F.col("later") - F.size("known")
    newest = F.when(F.col("later") > 0, F.slice(F.array_except(
        F.sequence(F.lit(1).cast("long"), F.least("later", F.size("known") + n)), "known"), 1, n))
    customers = (members.join(later, F.col("last_purchase") == F.col("day")).join(bought, "customer_id", "left")
                 .withColumn("known", F.coalesce(F.filter("places", lambda p: p <= F.col("later")),
                                                 F.array().cast("array<bigint>")))
                 .select("customer_id", "last_purchase", "monetary",
                         F.coalesce("top.stock_code", F.array().cast("array<string>")).alias("favourites"),
                         unseen.alias("unseen_count"), F.explode_outer(newest).alias("place")))
    kept = ["customer_id", "last_purchase", "monetary", "favourites", "unseen_count"]
    return (customers.join(arrivals, "place", "left").groupBy(*kept)
            .agg(F.array_sort(F.collect_list(F.when(F.col("stock_code").isNotNull(),
                                                    F.struct("place", "stock_code")))).alias("new"))
            .select(*kept, F.col("new.stock_code").alias("new_arrivals")))


WIN_BACK_LIST_SQL = """
WITH clean AS ({clean}), segmented AS ({segmented}),
products AS (SELECT * FROM product_catalog WHERE category <> 'service'),
members AS (
  SELECT s.customer_id, s.monetary, CAST(max(c.invoice_date) AS DATE) AS last_purchase
  FROM segmented s JOIN clean c USING (customer_id) WHERE s.segment = 'At-Risk' GROUP BY ALL),
spent AS (
  SELECT customer_id, stock_code, sum(CAST(quantity AS DECIMAL(20,0)) * CAST(price AS DECIMAL(18,4))) AS spent
  FROM clean WHERE stock_code NOT IN (SELECT stock_code FROM product_catalog WHERE category = 'service')
  GROUP BY ALL),
unseen AS (
  SELECT m.customer_id, p.stock_code, p.added_on
  FROM members m JOIN products p ON p.added_on > m.last_purchase
    AND p.added_on <= (SELECT CAST(max(invoice_date) AS DATE) FROM clean)
  WHERE NOT EXISTS (FROM clean c WHERE c.customer_id = m.customer_id AND c.stock_code = p.stock_code))
SELECT customer_id, last_purchase, monetary,
  coalesce((SELECT list(stock_code ORDER BY spent DESC, stock_code) FROM spent s
            WHERE s.customer_id = m.customer_id)[1:5], []) AS favourites,
  (SELECT count(*) FROM unseen u WHERE u.customer_id = m.customer_id) AS unseen_count,
  coalesce((SELECT list(stock_code ORDER BY added_on DESC, stock_code) FROM unseen u
            WHERE u.customer_id = m.customer_id)[1:5], []) AS new_arrivals
FROM members m
"""
