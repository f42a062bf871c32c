"""Declared schemas of the input tables and the saved result tables."""

from __future__ import annotations

from pyspark.sql import types as T

LINE_COLUMNS = ["invoice", "stock_code", "description", "quantity", "invoice_date",
                "price", "customer_id", "country"]

LINES = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
])

FEED_TEXT_COLUMNS = LINE_COLUMNS

FEED = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
] + [T.StructField(c, T.StringType()) for c in FEED_TEXT_COLUMNS])

SHOPPER_PROFILES = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("behaviour_class", T.StringType()),
    T.StructField("home_country", T.StringType()),
    T.StructField("joined_on", T.DateType()),
])

PRODUCT_CATALOG = T.StructType([
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("list_price", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("added_on", T.DateType()),
])

SEGMENT_GUIDE = T.StructType([
    T.StructField("segment", T.StringType()),
    T.StructField("rule_order", T.IntegerType()),
    T.StructField("color", T.StringType()),
    T.StructField("value_tier", T.StringType()),
    T.StructField("risk", T.StringType()),
    T.StructField("strategy", T.StringType()),
    T.StructField("actions", T.ArrayType(T.StringType())),
    T.StructField("outlook", T.StringType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("recency", T.LongType()),
    T.StructField("frequency", T.LongType()),
    T.StructField("monetary", T.DoubleType()),
    T.StructField("aov", T.DoubleType()),
    T.StructField("purchase_span", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("pca1", T.DoubleType()),
    T.StructField("pca2", T.DoubleType()),
    T.StructField("pca3", T.DoubleType()),
])

AUDIT = T.StructType([
    T.StructField("raw_rows", T.LongType()),
    T.StructField("raw_customers", T.LongType()),
    T.StructField("dropped_missing_cid", T.LongType()),
    T.StructField("dropped_cancellations", T.LongType()),
    T.StructField("dropped_bad_qty_price", T.LongType()),
    T.StructField("dropped_duplicates", T.LongType()),
    T.StructField("clean_rows", T.LongType()),
    T.StructField("clean_customers", T.LongType()),
    T.StructField("date_min", T.DateType()),
    T.StructField("date_max", T.DateType()),
    T.StructField("total_revenue", T.DoubleType()),
    T.StructField("countries", T.LongType()),
])

K_ANALYSIS = T.StructType([
    T.StructField("k", T.IntegerType()),
    T.StructField("inertia", T.DoubleType()),
    T.StructField("silhouette", T.DoubleType()),
    T.StructField("davies_bouldin", T.DoubleType()),
])

BEST_K = T.StructType([T.StructField("k", T.IntegerType())])

EXPLAINED_VARIANCE = T.StructType([
    T.StructField("component", T.IntegerType()),
    T.StructField("variance_pct", T.DoubleType()),
])

SEGMENT_SUMMARY = T.StructType([
    T.StructField("segment", T.StringType()),
    T.StructField("customer_count", T.LongType()),
    T.StructField("avg_recency", T.DoubleType()),
    T.StructField("avg_frequency", T.DoubleType()),
    T.StructField("avg_monetary", T.DoubleType()),
    T.StructField("total_revenue", T.DoubleType()),
    T.StructField("avg_aov", T.DoubleType()),
    T.StructField("revenue_share", T.DoubleType()),
    T.StructField("customer_share", T.DoubleType()),
])

SEGMENT_SCORES = T.StructType([
    T.StructField("segment", T.StringType()),
    T.StructField("recency", T.DoubleType()),
    T.StructField("frequency", T.DoubleType()),
    T.StructField("monetary", T.DoubleType()),
    T.StructField("aov", T.DoubleType()),
    T.StructField("color", T.StringType()),
])

TOP_PRODUCTS = T.StructType([
    T.StructField("segment", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("description", T.StringType()),
    T.StructField("revenue", T.DoubleType()),
])

COUNTRY_REVENUE = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("revenue", T.DoubleType()),
])

MONTHLY_REVENUE = T.StructType([
    T.StructField("month", T.StringType()),
    T.StructField("revenue", T.DoubleType()),
])

RESULT_SCHEMAS = {
    "audit": AUDIT,
    "customers": CUSTOMERS,
    "customer_sample": CUSTOMERS,
    "k_analysis": K_ANALYSIS,
    "best_k": BEST_K,
    "explained_variance": EXPLAINED_VARIANCE,
    "segment_summary": SEGMENT_SUMMARY,
    "segment_scores": SEGMENT_SCORES,
    "top_products": TOP_PRODUCTS,
    "country_revenue": COUNTRY_REVENUE,
    "monthly_revenue": MONTHLY_REVENUE,
    "segment_guide": SEGMENT_GUIDE,
}
