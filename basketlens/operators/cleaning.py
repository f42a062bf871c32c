"""Cleaning of raw invoice lines, with an audit of every dropped row.

Four rules are applied in order; a row counts only under the first rule it fails:

1. ``missing_customer`` — the line has no customer id;
2. ``cancellation`` — the invoice text starts with upper-case ``C`` (a null
   invoice and a lower-case ``c`` are kept; the reversed sale is not netted off);
3. ``bad_quantity_or_price`` — quantity or price is not positive, null or NaN;
4. ``duplicate`` — an extra copy of a row equal on every column (nulls equal).

The audit, the audit by month and the trail of dropped rows are each computed
in one scan of the raw lines: rows are first collapsed to distinct rows with a
copy count, then every count is a conditional sum over that.

Most lines have no copy. Collapsing them in the tasks that scan would keep every line of a
scan in memory, spill, and save next to nothing, so lines are dealt out first and copies meet
in tasks of bounded size. A hot group of copies compresses to little on its way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import hash_key
from ..functions.numeric import line_total_decimal, round_money
from ..schema import LINE_COLUMNS

RULE_MISSING = "missing_customer"
RULE_CANCELLED = "cancellation"
RULE_BAD_VALUE = "bad_quantity_or_price"
RULE_DUPLICATE = "duplicate"


def missing_customer(customer_id: Column | None = None) -> Column:
    return (customer_id if customer_id is not None else F.col("customer_id")).isNull()


def cancelled(invoice: Column | None = None, prefix: str = "C") -> Column:
    """True when the raw invoice text starts with ``prefix`` (case-sensitive); null invoice is False."""
    inv = invoice if invoice is not None else F.col("invoice")
    return F.coalesce(inv.startswith(prefix), F.lit(False))


def valid_quantity_price(quantity: Column | None = None, price: Column | None = None) -> Column:
    """quantity > 0 and price > 0; null or NaN fails (NaN compares greater than any number in Spark)."""
    q = quantity if quantity is not None else F.col("quantity")
    p = price if price is not None else F.col("price")
    return F.coalesce((q > 0) & (p > 0) & ~F.isnan(p), F.lit(False))


def first_failed_rule(prefix: str = "C") -> Column:
    """Name of the first of the three row rules a line fails, or null when it passes them."""
    return (F.when(missing_customer(), F.lit(RULE_MISSING))
            .when(cancelled(prefix=prefix), F.lit(RULE_CANCELLED))
            .when(~valid_quantity_price(), F.lit(RULE_BAD_VALUE)))


def amount() -> Column:
    """Exact line total (decimal) of the current row."""
    return line_total_decimal(F.col("quantity"), F.col("price"))


def drop_missing_customers(tx: DataFrame) -> DataFrame:
    return tx.filter(~missing_customer())


def drop_cancellations(tx: DataFrame, prefix: str = "C") -> DataFrame:
    return tx.filter(~cancelled(prefix=prefix))


def drop_nonpositive(tx: DataFrame) -> DataFrame:
    return tx.filter(valid_quantity_price())


def dealt_by_order(tx: DataFrame) -> DataFrame:
    """Lines with all lines of a customer's order in one task, for steps that group by both."""
    return tx.repartition("customer_id", "invoice")


def dealt_by_line(tx: DataFrame) -> DataFrame:
    """Lines with all copies of a line in one task, also where lines lack customer or invoice."""
    return tx.repartition("customer_id", "invoice", "stock_code", "invoice_date")


def drop_duplicate_lines(tx: DataFrame) -> DataFrame:
    """One row per distinct row over all columns (nulls equal, NaN equal, text exact)."""
    return dealt_by_line(tx).dropDuplicates()


def with_line_total(tx: DataFrame) -> DataFrame:
    """Add ``line_total`` = quantity x price, exact in decimal, returned as a double."""
    return tx.withColumn("line_total", amount().cast("double"))


def clean_transactions(tx: DataFrame, prefix: str = "C") -> DataFrame:
    """The three row rules, then duplicate removal on the eight line columns, then line totals."""
    return (tx.select(*LINE_COLUMNS)
            .transform(drop_missing_customers)
            .transform(lambda d: drop_cancellations(d, prefix))
            .transform(drop_nonpositive)
            .transform(dealt_by_order).dropDuplicates()
            .transform(with_line_total))


def clean_columns(tx: DataFrame, *columns: str, prefix: str = "C") -> DataFrame:
    """The named columns of every clean line. Copies are told by a digest of the whole line,
    so that removing them shuffles none of the other columns."""
    digest = F.substring(F.unhex(hash_key(*[F.col(c) for c in LINE_COLUMNS])), 1, 16)
    lines = (tx.transform(drop_missing_customers)
             .transform(lambda d: drop_cancellations(d, prefix))
             .transform(drop_nonpositive)
             .select(digest.alias("_line"), *columns))
    by_order = {"customer_id", "invoice"} <= set(columns)
    dealt = dealt_by_order(lines) if by_order else lines.repartition("_line")
    return dealt.dropDuplicates().drop("_line")


def distinct_rows_with_copies(raw: DataFrame, prefix: str = "C") -> DataFrame:
    """Distinct raw rows with their number of copies and the first rule they fail."""
    return (raw.select(*LINE_COLUMNS).transform(dealt_by_line)
            .groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("rule", first_failed_rule(prefix)))


def _audit_aggregates() -> list[Column]:
    kept = F.col("rule").isNull()
    copies = F.col("copies")

    def dropped(rule: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("rule") == rule, copies)), F.lit(0)).cast("long")

    return [
        F.coalesce(F.sum(copies), F.lit(0)).cast("long").alias("raw_rows"),
        dropped(RULE_MISSING).alias("dropped_missing_cid"),
        dropped(RULE_CANCELLED).alias("dropped_cancellations"),
        dropped(RULE_BAD_VALUE).alias("dropped_bad_qty_price"),
        F.coalesce(F.sum(F.when(kept, copies - 1)), F.lit(0)).cast("long").alias("dropped_duplicates"),
        F.count(F.when(kept, F.lit(1))).cast("long").alias("clean_rows"),
        F.sum(F.when(kept, amount())).alias("_revenue"),
    ]


def clean_from_distinct(rows: DataFrame) -> DataFrame:
    """Clean lines from ``distinct_rows_with_copies``: the distinct rows that pass the three row rules."""
    return rows.filter(F.col("rule").isNull()).select(*LINE_COLUMNS).transform(with_line_total)


def cleaning_audit(raw: DataFrame, prefix: str = "C") -> DataFrame:
    """One-row audit: raw size, drops per rule (first failing rule only) and the clean profile."""
    return audit_from_distinct(distinct_rows_with_copies(raw, prefix))


def audit_from_distinct(rows: DataFrame) -> DataFrame:
    """The audit from ``distinct_rows_with_copies`` (one aggregate over the distinct rows)."""
    kept = F.col("rule").isNull()
    out = rows.agg(
        *_audit_aggregates(),
        F.count_distinct(F.col("customer_id")).alias("raw_customers"),
        F.count_distinct(F.when(kept, F.col("customer_id"))).alias("clean_customers"),
        F.to_date(F.min(F.when(kept, F.col("invoice_date")))).alias("date_min"),
        F.to_date(F.max(F.when(kept, F.col("invoice_date")))).alias("date_max"),
        F.count_distinct(F.when(kept, F.col("country"))).alias("countries"),
    )
    return out.select(
        "raw_rows", F.col("raw_customers").cast("long").alias("raw_customers"),
        "dropped_missing_cid", "dropped_cancellations", "dropped_bad_qty_price",
        "dropped_duplicates", "clean_rows",
        F.col("clean_customers").cast("long").alias("clean_customers"),
        "date_min", "date_max",
        round_money(F.col("_revenue")).alias("total_revenue"),
        F.col("countries").cast("long").alias("countries"))


def dataset_profile(clean: DataFrame) -> DataFrame:
    """Rows, distinct customers, first and last date, revenue (2 dp) and distinct countries."""
    return clean.agg(
        F.count(F.lit(1)).cast("long").alias("clean_rows"),
        F.count_distinct("customer_id").cast("long").alias("clean_customers"),
        F.to_date(F.min("invoice_date")).alias("date_min"),
        F.to_date(F.max("invoice_date")).alias("date_max"),
        round_money(F.sum(amount())).alias("total_revenue"),
        F.count_distinct("country").cast("long").alias("countries"))


def cleaning_audit_by_month(raw: DataFrame, prefix: str = "C") -> DataFrame:
    """The audit per calendar month of invoice_date ('yyyy-MM'); copies share their original's month."""
    rows = distinct_rows_with_copies(raw, prefix).withColumn(
        "month", F.date_format("invoice_date", "yyyy-MM"))
    out = rows.groupBy("month").agg(*_audit_aggregates())
    return out.select(
        "month", "raw_rows", "dropped_missing_cid", "dropped_cancellations",
        "dropped_bad_qty_price", "dropped_duplicates", "clean_rows",
        F.coalesce(round_money(F.col("_revenue")), F.lit(0.0)).alias("revenue"))


def dropped_lines_with_reason(raw: DataFrame, prefix: str = "C") -> DataFrame:
    """Every raw line cleaning removes, with the first rule it failed.

    Of each set of equal rows passing the three row rules, one is kept and every other copy
    is listed as ``duplicate``. Copies are equal on all columns, so their number says how often
    to list the row.
    """
    lines = raw.select(*LINE_COLUMNS).withColumn("reason", first_failed_rule(prefix))
    failed = lines.filter(F.col("reason").isNotNull())
    dups = (lines.filter(F.col("reason").isNull()).transform(dealt_by_line)
            .groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
            .filter(F.col("_copies") > 1)
            .select(*LINE_COLUMNS, F.explode(F.sequence(F.lit(2).cast("long"), F.col("_copies"))))
            .select(*LINE_COLUMNS, F.lit(RULE_DUPLICATE).alias("reason")))
    return failed.unionByName(dups)


def clean_with_side_table(raw: DataFrame, clean_path: str, removed_path: str,
                          prefix: str = "C") -> tuple[DataFrame, DataFrame]:
    """Write the clean lines and, next to them, the removed rows with their reasons.

    Returns both tables read back from storage, so later steps start from the
    written copies instead of recomputing the cleaning.
    """
    spark = raw.sparkSession
    clean_transactions(raw, prefix).write.mode("overwrite").parquet(clean_path)
    dropped_lines_with_reason(raw, prefix).write.mode("overwrite").parquet(removed_path)
    return spark.read.parquet(clean_path), spark.read.parquet(removed_path)


# Reference SQL (DuckDB) over the same tables, used by the tests as an oracle.
CLEAN_TRANSACTIONS_SQL = """
SELECT DISTINCT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
       CAST(CAST(quantity AS DECIMAL(20,0)) * CAST(price AS DECIMAL(18,4)) AS DOUBLE) AS line_total
FROM invoice_lines
WHERE customer_id IS NOT NULL
  AND NOT coalesce(starts_with(invoice, 'C'), false)
  AND coalesce(quantity > 0 AND price > 0 AND NOT isnan(price), false)
"""

CLEANING_AUDIT_SQL = """
WITH flagged AS (
  SELECT *, CASE WHEN customer_id IS NULL THEN 1
                 WHEN coalesce(starts_with(invoice, 'C'), false) THEN 2
                 WHEN NOT coalesce(quantity > 0 AND price > 0 AND NOT isnan(price), false) THEN 3
                 ELSE 0 END AS rule
  FROM invoice_lines),
clean AS (SELECT DISTINCT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
          FROM flagged WHERE rule = 0)
SELECT (SELECT count(*) FROM flagged)::BIGINT AS raw_rows,
       (SELECT count(DISTINCT customer_id) FROM flagged)::BIGINT AS raw_customers,
       (SELECT count(*) FROM flagged WHERE rule = 1)::BIGINT AS dropped_missing_cid,
       (SELECT count(*) FROM flagged WHERE rule = 2)::BIGINT AS dropped_cancellations,
       (SELECT count(*) FROM flagged WHERE rule = 3)::BIGINT AS dropped_bad_qty_price,
       ((SELECT count(*) FROM flagged WHERE rule = 0) - (SELECT count(*) FROM clean))::BIGINT AS dropped_duplicates,
       (SELECT count(*) FROM clean)::BIGINT AS clean_rows,
       (SELECT count(DISTINCT customer_id) FROM clean)::BIGINT AS clean_customers,
       (SELECT CAST(min(invoice_date) AS DATE) FROM clean) AS date_min,
       (SELECT CAST(max(invoice_date) AS DATE) FROM clean) AS date_max,
       (SELECT CAST(round_even(sum(CAST(quantity AS DECIMAL(20,0)) * CAST(price AS DECIMAL(18,4))), 2) AS DOUBLE) FROM clean) AS total_revenue,
       (SELECT count(DISTINCT country) FROM clean)::BIGINT AS countries
"""
