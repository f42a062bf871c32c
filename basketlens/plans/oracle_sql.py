"""Reference SQL (DuckDB dialect) stating what each report returns, used by the tests as oracles.

Tables are visible as views under their own names (invoice_lines, line_feed,
shopper_profiles, segment_guide, ...). Each statement is written independently of
the Spark code: plain relational SQL over the raw tables.
"""

from __future__ import annotations

from ..operators.cleaning import CLEAN_TRANSACTIONS_SQL, CLEANING_AUDIT_SQL
from ..operators.quantiles import RFM_THRESHOLDS_SQL
from ..operators.reports import (COHORT_RETENTION_SQL, MONTHLY_ACTIVE_CUSTOMERS_SQL,
                                 MONTHLY_REVENUE_SQL, TOP_COUNTRIES_SQL)
from ..operators.rfm import CUSTOMER_RFM_SQL
from ..operators.segments import SEGMENT_SUMMARY_SQL

AMOUNT = ("CAST(quantity AS DECIMAL(20,0)) * CAST(CASE WHEN isnan(price) THEN NULL ELSE price END "
          "AS DECIMAL(18,4))")

SEGMENTED_SQL = """
WITH c AS ({customer_rfm}),
t AS (SELECT quantile_cont(recency, 0.5) AS r50, quantile_cont(frequency, 0.5) AS f50,
             quantile_cont(frequency, 0.75) AS f75, quantile_cont(monetary, 0.5) AS m50,
             quantile_cont(monetary, 0.75) AS m75 FROM c)
SELECT c.*, CASE
    WHEN recency <= r50 AND frequency >= f75 AND monetary >= m75 THEN 'Champions'
    WHEN recency <= r50 AND frequency >= f50 THEN 'Loyal Customers'
    WHEN recency <= r50 AND frequency < f50 THEN 'Promising'
    WHEN recency > r50 AND frequency >= f50 AND monetary >= m50 THEN 'At-Risk'
    WHEN recency > r50 AND frequency < f50 THEN 'Hibernating'
    ELSE 'Needs Attention' END AS segment
FROM c, t
"""

DROP_MISSING_CUSTOMERS_SQL = "SELECT * FROM invoice_lines WHERE customer_id IS NOT NULL"
DROP_CANCELLATIONS_SQL = "SELECT * FROM invoice_lines WHERE NOT coalesce(starts_with(invoice, 'C'), false)"
DROP_NONPOSITIVE_SQL = ("SELECT * FROM invoice_lines "
                        "WHERE coalesce(quantity > 0 AND price > 0 AND NOT isnan(price), false)")
DROP_DUPLICATE_LINES_SQL = "SELECT DISTINCT * FROM invoice_lines"
LINE_TOTALS_SQL = f"SELECT *, CAST({AMOUNT} AS DOUBLE) AS line_total FROM invoice_lines"

DATASET_PROFILE_SQL = f"""
WITH clean AS ({{clean}})
SELECT count(*)::BIGINT AS clean_rows, count(DISTINCT customer_id)::BIGINT AS clean_customers,
       CAST(min(invoice_date) AS DATE) AS date_min, CAST(max(invoice_date) AS DATE) AS date_max,
       CAST(round_even(sum({AMOUNT}), 2) AS DOUBLE) AS total_revenue,
       count(DISTINCT country)::BIGINT AS countries
FROM clean
"""

CUSTOMER_RECENCY_SQL = """
WITH clean AS ({clean}), c AS (SELECT customer_id, max(invoice_date) AS last_purchase FROM clean GROUP BY 1)
SELECT customer_id, last_purchase,
       CAST(floor(epoch((SELECT max(last_purchase) FROM c) + INTERVAL 1 DAY - last_purchase) / 86400) AS BIGINT) AS recency
FROM c
"""

CUSTOMER_VALUE_SQL = f"""
WITH clean AS ({{clean}}),
c AS (SELECT customer_id, count(DISTINCT invoice) AS orders, sum({AMOUNT}) AS spend FROM clean GROUP BY 1)
SELECT customer_id, orders::BIGINT AS frequency, round_even(CAST(spend AS DOUBLE) * 100, 0) / 100 AS monetary,
       CASE WHEN orders = 0 THEN NULL ELSE round_even(CAST(spend AS DOUBLE) / orders * 100, 0) / 100 END AS aov
FROM c
"""

CUSTOMER_PURCHASE_SPAN_SQL = """
WITH clean AS ({clean})
SELECT customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
       CAST(floor(epoch(max(invoice_date) - min(invoice_date)) / 86400) AS BIGINT) AS purchase_span
FROM clean GROUP BY 1
"""

CUSTOMER_COUNTRY_SQL = """
WITH clean AS ({clean})
SELECT customer_id,
       arg_min(country, (invoice_date, invoice IS NOT NULL, coalesce(invoice, ''), country))
         FILTER (WHERE country IS NOT NULL) AS country
FROM clean GROUP BY 1
"""

ASSIGN_SEGMENTS_SQL = "SELECT customer_id, recency, frequency, monetary, segment FROM ({segmented})"

SEGMENT_SHARES_SQL = """
WITH s AS ({segmented})
SELECT segment,
       round_even(CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) * 100 * 10, 0) / 10 AS customer_share,
       round_even(CAST(sum(CAST(monetary AS DECIMAL(20,2))) AS DOUBLE)
                  / CAST(sum(sum(CAST(monetary AS DECIMAL(20,2)))) OVER () AS DOUBLE) * 100 * 10, 0) / 10 AS revenue_share
FROM s GROUP BY segment
"""

SEGMENT_RADAR_SCORES_SQL = """
WITH s AS ({summary})
SELECT s.segment,
       CAST(printf('%.1f', 100 - least(avg_recency / 3.6, 100)) AS DOUBLE) AS recency,
       CAST(printf('%.1f', least(avg_frequency * 5, 100)) AS DOUBLE) AS frequency,
       CAST(printf('%.1f', least(avg_monetary / 50, 100)) AS DOUBLE) AS monetary,
       CAST(printf('%.1f', least(avg_aov / 30, 100)) AS DOUBLE) AS aov,
       coalesce(g.color, '#888') AS color
FROM s LEFT JOIN segment_guide g ON g.segment = s.segment
"""

ATTACH_SEGMENT_GUIDE_SQL = """
WITH s AS ({segmented})
SELECT s.customer_id, s.segment, coalesce(g.color, '#888') AS color, g.value_tier, g.risk, g.strategy,
       g.actions, g.outlook
FROM s LEFT JOIN segment_guide g ON g.segment = s.segment
"""

TAG_LINES_WITH_SEGMENT_SQL = """
WITH clean AS ({clean}), s AS ({segmented})
SELECT clean.*, s.segment FROM clean JOIN s USING (customer_id)
"""

TOP_PRODUCTS_PER_SEGMENT_SQL = f"""
WITH clean AS ({{clean}}), s AS ({{segmented}}),
per AS (SELECT segment, description, sum({AMOUNT}) AS rev
        FROM clean JOIN s USING (customer_id) WHERE description IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY rev DESC, description) AS rank FROM per)
SELECT segment, CAST(rank AS INTEGER) AS rank, description, CAST(rev AS DOUBLE) AS revenue
FROM ranked WHERE rank <= 5
"""

MONTHLY_REVENUE_BY_SEGMENT_SQL = f"""
WITH clean AS ({{clean}}), s AS ({{segmented}})
SELECT strftime(invoice_date, '%Y-%m') AS month, segment, CAST(sum({AMOUNT}) AS DOUBLE) AS revenue,
       count(DISTINCT customer_id)::BIGINT AS customers
FROM clean JOIN s USING (customer_id) GROUP BY 1, 2
"""

SEGMENT_COUNTRY_MIX_SQL = """
WITH s AS ({segmented})
SELECT segment, country, count(*)::BIGINT AS customers,
       CAST(round_even(sum(CAST(monetary AS DECIMAL(20,2))), 2) AS DOUBLE) AS revenue
FROM s GROUP BY 1, 2
"""

RUN_SUMMARY_SQL = f"""
WITH clean AS ({{clean}}), s AS ({{segmented}})
SELECT list_sort(list(DISTINCT segment)) AS segments, count(*)::BIGINT AS customers,
       (SELECT CAST(round_even(sum({AMOUNT}), 2) AS DOUBLE) FROM clean) AS total_revenue
FROM s
"""

SEGMENT_VS_PLANTED_CLASS_SQL = """
WITH s AS ({segmented}),
j AS (SELECT s.segment, p.behaviour_class FROM s LEFT JOIN shopper_profiles p USING (customer_id)),
c AS (SELECT segment, behaviour_class, count(*) AS customers FROM j GROUP BY 1, 2)
SELECT segment, behaviour_class, customers::BIGINT AS customers,
       round_even(CAST(customers AS DOUBLE) / sum(customers) OVER (PARTITION BY behaviour_class) * 10000, 0) / 10000
         AS share_of_class
FROM c
"""

CLEANING_AUDIT_BY_MONTH_SQL = f"""
WITH flagged AS (
  SELECT *, strftime(invoice_date, '%Y-%m') AS month,
         CASE WHEN customer_id IS NULL THEN 1
              WHEN coalesce(starts_with(invoice, 'C'), false) THEN 2
              WHEN NOT coalesce(quantity > 0 AND price > 0 AND NOT isnan(price), false) THEN 3
              ELSE 0 END AS rule
  FROM invoice_lines),
clean AS (SELECT DISTINCT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
                 month FROM flagged WHERE rule = 0),
cm AS (SELECT month, count(*) AS clean_rows, sum({AMOUNT}) AS rev FROM clean GROUP BY 1)
SELECT f.month, count(*)::BIGINT AS raw_rows,
       count(*) FILTER (WHERE rule = 1)::BIGINT AS dropped_missing_cid,
       count(*) FILTER (WHERE rule = 2)::BIGINT AS dropped_cancellations,
       count(*) FILTER (WHERE rule = 3)::BIGINT AS dropped_bad_qty_price,
       (count(*) FILTER (WHERE rule = 0) - coalesce(max(cm.clean_rows), 0))::BIGINT AS dropped_duplicates,
       coalesce(max(cm.clean_rows), 0)::BIGINT AS clean_rows,
       coalesce(CAST(round_even(max(cm.rev), 2) AS DOUBLE), 0.0) AS revenue
FROM flagged f LEFT JOIN cm ON f.month IS NOT DISTINCT FROM cm.month
GROUP BY f.month
"""

DROPPED_LINES_WITH_REASON_SQL = """
WITH flagged AS (
  SELECT *, CASE WHEN customer_id IS NULL THEN 'missing_customer'
                 WHEN coalesce(starts_with(invoice, 'C'), false) THEN 'cancellation'
                 WHEN NOT coalesce(quantity > 0 AND price > 0 AND NOT isnan(price), false) THEN 'bad_quantity_or_price'
            END AS reason
  FROM invoice_lines),
copies AS (
  SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
         row_number() OVER (PARTITION BY invoice, stock_code, description, quantity, invoice_date, price,
                                         customer_id, country) AS copy_no
  FROM flagged WHERE reason IS NULL)
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, reason
FROM flagged WHERE reason IS NOT NULL
UNION ALL
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, 'duplicate'
FROM copies WHERE copy_no > 1
"""

PARSE_LINE_FEED_SQL = """
WITH n AS (
  SELECT batch_id, line_no, received_at,
         CASE WHEN invoice IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE invoice END AS invoice,
         CASE WHEN stock_code IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE stock_code END AS stock_code,
         CASE WHEN description IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE description END AS description,
         CASE WHEN quantity IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE quantity END AS q,
         CASE WHEN invoice_date IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE invoice_date END AS d,
         CASE WHEN price IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE price END AS p,
         CASE WHEN customer_id IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE customer_id END AS c,
         CASE WHEN country IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE country END AS country
  FROM line_feed),
t AS (
  SELECT *,
         CASE WHEN regexp_full_match(q, '-?[0-9]+') THEN TRY_CAST(q AS BIGINT) END AS quantity,
         CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(d, '%Y-%m-%d %H:%M:%S') END AS invoice_date,
         CASE WHEN regexp_full_match(p, '-?[0-9]+(\\.[0-9]*)?') THEN TRY_CAST(p AS DOUBLE) END AS price,
         CASE WHEN regexp_full_match(c, '-?[0-9]+(\\.[0-9]*)?') THEN CAST(trunc(TRY_CAST(c AS DECIMAL(38,10))) AS BIGINT) END AS customer_id
  FROM n)
SELECT batch_id, line_no, received_at, invoice, stock_code, description, quantity, invoice_date, price,
       customer_id, country,
       CASE WHEN q IS NOT NULL AND quantity IS NULL THEN 'quantity'
            WHEN invoice_date IS NULL THEN 'invoice_date'
            WHEN p IS NOT NULL AND price IS NULL THEN 'price'
            WHEN c IS NOT NULL AND customer_id IS NULL THEN 'customer_id' END AS error
FROM t
"""


SEGMENT_DRILLDOWN_SQL = """
WITH s AS ({segmented}), summary AS ({summary}),
members AS (SELECT * FROM s WHERE segment = 'At-Risk' ORDER BY customer_id LIMIT 500)
SELECT m.customer_id, m.recency, m.frequency, m.monetary, m.aov, m.segment, y.customer_count, y.revenue_share,
       coalesce(g.color, '#888') AS color, g.strategy
FROM members m LEFT JOIN summary y USING (segment) LEFT JOIN segment_guide g USING (segment)
"""

SAVED_THRESHOLD_SEGMENTS_SQL = """
WITH hist AS ({customer_rfm}), u AS ({union_rfm}),
fed AS (SELECT DISTINCT customer_id FROM ({clean_feed})),
t AS (SELECT quantile_cont(recency, 0.5) AS r50, quantile_cont(frequency, 0.5) AS f50,
             quantile_cont(frequency, 0.75) AS f75, quantile_cont(monetary, 0.5) AS m50,
             quantile_cont(monetary, 0.75) AS m75 FROM hist)
SELECT u.customer_id, recency, frequency, monetary, CASE
    WHEN recency <= r50 AND frequency >= f75 AND monetary >= m75 THEN 'Champions'
    WHEN recency <= r50 AND frequency >= f50 THEN 'Loyal Customers'
    WHEN recency <= r50 AND frequency < f50 THEN 'Promising'
    WHEN recency > r50 AND frequency >= f50 AND monetary >= m50 THEN 'At-Risk'
    WHEN recency > r50 AND frequency < f50 THEN 'Hibernating'
    ELSE 'Needs Attention' END AS segment
FROM u JOIN fed USING (customer_id), t
"""


def all_sql() -> dict[str, str]:
    """Every reference statement, keyed by report name."""
    from ..operators.feed import (APPEND_FEED_LINES_SQL, FEED_BATCH_REPORT_SQL, FEED_COPIES_SQL,
                                  QUARANTINE_FEED_LINES_SQL)
    from ..operators.features import SCALE_RFM_FEATURES_SQL
    from ..operators.history import (MONTH_END_BASE_SQL, MONTH_END_SEGMENTS_SQL, SEGMENT_MIGRATION_SQL,
                                     SEGMENT_TRANSITIONS_SQL)
    from ..operators.metrics import (CLUSTER_INERTIA_SQL, DAVIES_BOULDIN_SQL, SEGMENT_POINTS_SQL,
                                     SILHOUETTE_EXACT_SQL)
    from ..operators.products import (MATCH_RETURNS_TO_SALES_SQL, PRODUCTS_BOUGHT_TOGETHER_SQL,
                                      PRODUCT_SCORECARD_SQL, WIN_BACK_LIST_SQL)
    from ..operators.campaigns import SECOND_ORDER_TIMING_SQL, TIER_UPGRADE_LIST_SQL
    from ..operators.rfm import RFM_OVER_CLEAN_SQL
    from ..streaming.feed_stream import (CLEAN_FEED_LINES_SQL, HISTORY_AND_FEED_LINES_SQL,
                                         STREAM_FEED_AUDIT_SQL, STREAM_MONTHLY_REVENUE_SQL)
    clean = CLEAN_TRANSACTIONS_SQL
    customers = CUSTOMER_RFM_SQL
    segmented = SEGMENTED_SQL.format(customer_rfm=customers)
    summary = SEGMENT_SUMMARY_SQL.format(segmented=segmented)
    parsed = PARSE_LINE_FEED_SQL
    copies = FEED_COPIES_SQL
    clean_feed = CLEAN_FEED_LINES_SQL.format(parsed=parsed)
    union_lines = HISTORY_AND_FEED_LINES_SQL.format(clean=clean, clean_feed=clean_feed)
    union_rfm = "WITH clean AS (" + union_lines + "),\n" + RFM_OVER_CLEAN_SQL
    union_segmented = SEGMENTED_SQL.format(customer_rfm=union_rfm)
    scaled = SCALE_RFM_FEATURES_SQL.format(customers=customers)
    points = SEGMENT_POINTS_SQL.format(scaled=scaled, segmented=segmented)
    month_end_base = MONTH_END_BASE_SQL.format(clean=clean)
    composed = {
        "feed_batch_report": FEED_BATCH_REPORT_SQL.format(parsed=parsed, copies=copies),
        "quarantine_feed_lines": QUARANTINE_FEED_LINES_SQL.format(parsed=parsed),
        "append_feed_lines": APPEND_FEED_LINES_SQL.format(parsed=parsed, copies=copies),
        "stream_clean_feed_lines": clean_feed,
        "stream_monthly_revenue": STREAM_MONTHLY_REVENUE_SQL.format(clean_feed=clean_feed),
        "stream_feed_audit": STREAM_FEED_AUDIT_SQL.format(parsed=parsed, copies=copies),
        "stream_customer_rfm": union_rfm,
        "upsert_customer_rfm": union_rfm,
        "stream_segment_summary": SEGMENT_SUMMARY_SQL.format(segmented=union_segmented),
        "assign_segments_with_saved_thresholds": SAVED_THRESHOLD_SEGMENTS_SQL.format(
            customer_rfm=customers, union_rfm=union_rfm, clean_feed=clean_feed),
        "match_returns_to_sales": MATCH_RETURNS_TO_SALES_SQL.format(clean=clean),
        "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL.format(clean=clean),
        "product_scorecard": PRODUCT_SCORECARD_SQL.format(clean=clean),
        "second_order_timing": SECOND_ORDER_TIMING_SQL.format(clean=clean),
        "tier_upgrade_list": TIER_UPGRADE_LIST_SQL.format(segmented=segmented),
        "win_back_list": WIN_BACK_LIST_SQL.format(clean=clean, segmented=segmented),
        "scale_rfm_features": scaled,
        "cluster_inertia": CLUSTER_INERTIA_SQL.format(points=points),
        "silhouette_exact": SILHOUETTE_EXACT_SQL.format(points=points),
        "davies_bouldin": DAVIES_BOULDIN_SQL.format(points=points),
        "month_end_segments": MONTH_END_SEGMENTS_SQL.format(month_end_base=month_end_base),
        "segment_migration": SEGMENT_MIGRATION_SQL.format(month_end_base=month_end_base),
        "segment_transitions": SEGMENT_TRANSITIONS_SQL.format(month_end_base=month_end_base),
        "segment_drilldown": SEGMENT_DRILLDOWN_SQL.format(segmented=segmented, summary=summary),
        "segment_drilldown_top_products": "SELECT * FROM (" + TOP_PRODUCTS_PER_SEGMENT_SQL.format(
            clean=clean, segmented=segmented) + ") WHERE segment = 'At-Risk'",
    }
    fill = {"clean": clean, "segmented": segmented, "summary": summary, "customer_rfm": customers}
    raw = {
        "drop_missing_customers": DROP_MISSING_CUSTOMERS_SQL,
        "drop_cancellations": DROP_CANCELLATIONS_SQL,
        "drop_nonpositive": DROP_NONPOSITIVE_SQL,
        "drop_duplicate_lines": DROP_DUPLICATE_LINES_SQL,
        "line_totals": LINE_TOTALS_SQL,
        "clean_transactions": CLEAN_TRANSACTIONS_SQL,
        "cleaning_audit": CLEANING_AUDIT_SQL,
        "cleaning_audit_by_month": CLEANING_AUDIT_BY_MONTH_SQL,
        "dropped_lines_with_reason": DROPPED_LINES_WITH_REASON_SQL,
        "dataset_profile": DATASET_PROFILE_SQL,
        "customer_recency": CUSTOMER_RECENCY_SQL,
        "customer_value": CUSTOMER_VALUE_SQL,
        "customer_purchase_span": CUSTOMER_PURCHASE_SPAN_SQL,
        "customer_country": CUSTOMER_COUNTRY_SQL,
        "customer_rfm": CUSTOMER_RFM_SQL,
        "rfm_thresholds": RFM_THRESHOLDS_SQL,
        "assign_segments": ASSIGN_SEGMENTS_SQL,
        "segment_summary": SEGMENT_SUMMARY_SQL,
        "segment_shares": SEGMENT_SHARES_SQL,
        "segment_radar_scores": SEGMENT_RADAR_SCORES_SQL,
        "attach_segment_guide": ATTACH_SEGMENT_GUIDE_SQL,
        "tag_lines_with_segment": TAG_LINES_WITH_SEGMENT_SQL,
        "top_products_per_segment": TOP_PRODUCTS_PER_SEGMENT_SQL,
        "top_countries": TOP_COUNTRIES_SQL,
        "monthly_revenue": MONTHLY_REVENUE_SQL,
        "monthly_revenue_by_segment": MONTHLY_REVENUE_BY_SEGMENT_SQL,
        "segment_country_mix": SEGMENT_COUNTRY_MIX_SQL,
        "monthly_active_customers": MONTHLY_ACTIVE_CUSTOMERS_SQL,
        "cohort_retention": COHORT_RETENTION_SQL,
        "run_summary": RUN_SUMMARY_SQL,
        "segment_vs_planted_class": SEGMENT_VS_PLANTED_CLASS_SQL,
        "parse_line_feed": PARSE_LINE_FEED_SQL,
    }
    out = {}
    for name, sql in raw.items():
        text = sql
        for _ in range(3):
            if "{" in text and "}" in text:
                try:
                    text = text.format(**fill)
                except (KeyError, IndexError, ValueError):
                    break
        out[name] = text
    out.update(composed)
    return out
