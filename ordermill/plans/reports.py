"""Revenue reports and analyses over the star stored in a tables folder."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import analytics as A
from ordermill.operators import pricing as P
from ordermill.operators import reports as R
from ordermill.plans.common import stored_star
from ordermill.sources.star import Star

REVENUE_REPORTS = {
    "revenue_per_customer": R.revenue_per_customer,
    "customer_revenue_rank": R.customer_revenue_rank,
    "product_revenue_by_warehouse": R.product_revenue_by_warehouse,
    "month_over_month_revenue": R.month_over_month_revenue,
    "running_revenue": R.running_revenue,
}


def write_revenue_reports(star: Star, folder: str) -> DataFrame:
    """Write each of the five revenue reports as a table under `folder`, replacing earlier
    output, and return (report, row_count) with the rows written."""
    spark = star.fact_orders.sparkSession
    counts = []
    for name, report in REVENUE_REPORTS.items():
        path = f"{folder.rstrip('/')}/{name}"
        report(star).write.mode("overwrite").parquet(path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), "row_count"))
    return reduce(lambda a, b: a.unionByName(b), counts)


def revenue_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.revenue_per_customer(stored_star(spark, tables_dir))


def customer_revenue_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.customer_revenue_rank(stored_star(spark, tables_dir))


def product_revenue_by_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.product_revenue_by_warehouse(stored_star(spark, tables_dir))


def allocated_product_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.allocated_product_revenue(stored_star(spark, tables_dir))


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per warehouse and product to expect in the last quarter of 2023."""
    return A.product_demand_forecast(stored_star(spark, tables_dir), dt.date(2023, 10, 1))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.monthly_revenue(stored_star(spark, tables_dir)).orderBy("year", "month")


def month_over_month_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.month_over_month_revenue(stored_star(spark, tables_dir))


def running_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.running_revenue(stored_star(spark, tables_dir))


def revenue_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.revenue_by_season(stored_star(spark, tables_dir))


def quarterly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.quarterly_revenue(stored_star(spark, tables_dir))


def warehouse_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.warehouse_monthly_revenue(stored_star(spark, tables_dir))


def top_products_per_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_products_per_warehouse(stored_star(spark, tables_dir))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.customer_cohort_retention(stored_star(spark, tables_dir))


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rfm_segments(stored_star(spark, tables_dir))


def product_pair_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.product_pair_cooccurrence(stored_star(spark, tables_dir))


def happy_rate_by_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.happy_rate_by_warehouse(stored_star(spark, tables_dir))


def discount_band_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.discount_band_revenue(stored_star(spark, tables_dir))


def duplicated_item_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.duplicated_item_lines(stored_star(spark, tables_dir))


def orders_without_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.orders_without_items(stored_star(spark, tables_dir))


def repeat_purchase_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.repeat_purchase_intervals(stored_star(spark, tables_dir))


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.customer_order_summary(stored_star(spark, tables_dir))


def product_units_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.product_units_by_month(stored_star(spark, tables_dir))


def order_items_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.order_items_enriched(stored_star(spark, tables_dir))


def approx_order_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_order_total_quantiles(stored_star(spark, tables_dir))


def sample_orders_for_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.sample_orders_for_audit(stored_star(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the stored tables, registered as views under their
# names; the tests compare the job of the same name with each.

PRODUCT_REVENUE_BY_WAREHOUSE_SQL = """
SELECT w.warehouse_name, p.product_name, CAST(SUM(i.quantity * i.order_price) AS DECIMAL(38,2)) AS product_revenue
FROM fact_order_items i
JOIN fact_orders o ON i.order_key = o.order_key
JOIN dim_warehouse w ON o.warehouse_key = w.warehouse_key
JOIN dim_product p ON i.product_key = p.product_key
GROUP BY w.warehouse_name, p.product_name
"""

MONTHLY_REVENUE_SQL = """
SELECT CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month,
       CAST(SUM(o.order_total) AS DECIMAL(38,2)) AS revenue
FROM fact_orders o JOIN dim_date d ON o.date_key = d.date_key
GROUP BY d.year, d.month
"""

# Percent change in whole cents with integer division, rounded half away from zero.
MONTH_OVER_MONTH_REVENUE_SQL = """
WITH m AS (""" + MONTHLY_REVENUE_SQL + """),
l AS (SELECT year, month, revenue, LAG(revenue) OVER (ORDER BY year, month) AS prev FROM m),
c AS (SELECT *, CAST((revenue - prev) * 100 AS HUGEINT) AS dc, CAST(prev * 100 AS HUGEINT) AS pc FROM l)
SELECT year, month, revenue, CAST(prev AS DECIMAL(38,2)) AS prev_month_revenue,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL
            ELSE CAST(CAST(sign(dc) * sign(pc) * ((20000 * abs(dc) + abs(pc)) // (2 * abs(pc))) AS DECIMAL(38,0))
                      / 100 AS DECIMAL(38,2)) END AS pct_change
FROM c
"""

RUNNING_REVENUE_SQL = """
WITH m AS (""" + MONTHLY_REVENUE_SQL + """)
SELECT year, month, revenue,
       CAST(SUM(revenue) OVER (ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS running_total
FROM m
"""

REVENUE_BY_SEASON_SQL = """
SELECT CAST(d.year AS INTEGER) AS year, d.season, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(o.order_total) AS DECIMAL(38,2)) AS revenue
FROM fact_orders o JOIN dim_date d ON o.date_key = d.date_key
GROUP BY d.year, d.season
"""

QUARTERLY_REVENUE_SQL = """
WITH q AS (
  SELECT CAST(d.year AS INTEGER) AS year, CAST(d.quarter AS INTEGER) AS quarter, CAST(COUNT(*) AS BIGINT) AS orders,
         CAST(SUM(o.order_total) AS DECIMAL(38,2)) AS revenue
  FROM fact_orders o JOIN dim_date d ON o.date_key = d.date_key GROUP BY d.year, d.quarter),
c AS (SELECT q.*, p.revenue AS prev, CAST((q.revenue - p.revenue) * 100 AS HUGEINT) AS dc,
             CAST(p.revenue * 100 AS HUGEINT) AS pc
      FROM q LEFT JOIN q p ON p.year = q.year - 1 AND p.quarter = q.quarter)
SELECT year, quarter, orders, revenue, CAST(revenue AS DOUBLE) / orders AS mean_total,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL
            ELSE CAST(CAST(sign(dc) * sign(pc) * ((20000 * abs(dc) + abs(pc)) // (2 * abs(pc))) AS DECIMAL(38,0))
                      / 100 AS DECIMAL(38,2)) END AS yoy_pct_change
FROM c
"""

WAREHOUSE_MONTHLY_REVENUE_SQL = """
SELECT w.warehouse_name, CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month,
       CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(o.order_total) AS DECIMAL(38,2)) AS revenue
FROM fact_orders o JOIN dim_date d ON o.date_key = d.date_key
JOIN dim_warehouse w ON o.warehouse_key = w.warehouse_key
GROUP BY w.warehouse_name, d.year, d.month
"""

TOP_PRODUCTS_PER_WAREHOUSE_SQL = """
WITH r AS (""" + PRODUCT_REVENUE_BY_WAREHOUSE_SQL + """),
k AS (SELECT *, CAST(RANK() OVER (PARTITION BY warehouse_name ORDER BY product_revenue DESC) AS INTEGER) AS rank
      FROM r)
SELECT warehouse_name, product_name, product_revenue, rank FROM k WHERE rank <= 3
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT c.customer_id, d.year * 12 + d.month - 1 AS m
  FROM fact_orders o JOIN dim_date d ON o.date_key = d.date_key
  JOIN dim_customer c ON o.customer_key = c.customer_key),
f AS (SELECT customer_id, MIN(m) AS cohort FROM a GROUP BY customer_id),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM f GROUP BY cohort)
SELECT CAST(f.cohort // 12 AS INTEGER) AS cohort_year, CAST(f.cohort % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(a.m - f.cohort AS INTEGER) AS months_since, CAST(COUNT(*) AS BIGINT) AS active_customers,
       CAST(ANY_VALUE(s.cohort_size) AS BIGINT) AS cohort_size
FROM a JOIN f ON a.customer_id = f.customer_id JOIN s ON s.cohort = f.cohort
GROUP BY f.cohort, a.m - f.cohort
"""

CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT c.customer_id, CAST(COUNT(*) AS BIGINT) AS orders, MIN(d.full_date) AS first_order_date,
       MAX(d.full_date) AS last_order_date, CAST(SUM(o.order_total) AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(o.order_total) AS DOUBLE) / COUNT(*) AS mean_total,
       CAST(COUNT(*) FILTER (WHERE o.is_happy_customer) AS DOUBLE) / COUNT(*) AS happy_share
FROM fact_orders o JOIN dim_customer c ON o.customer_key = c.customer_key
JOIN dim_date d ON o.date_key = d.date_key
GROUP BY c.customer_id
"""

RFM_SEGMENTS_SQL = """
WITH t AS (
  SELECT c.customer_id, CAST(DATE '2024-01-01' - MAX(d.full_date) AS INTEGER) AS recency_days,
         CAST(COUNT(*) AS BIGINT) AS frequency, CAST(SUM(o.order_total) AS DECIMAL(38,2)) AS monetary
  FROM fact_orders o JOIN dim_customer c ON o.customer_key = c.customer_key
  JOIN dim_date d ON o.date_key = d.date_key
  GROUP BY c.customer_id),
n AS (SELECT COUNT(*) AS n FROM t)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (RANK() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (RANK() OVER (ORDER BY frequency) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (RANK() OVER (ORDER BY monetary) - 1) / n) AS INTEGER) AS m_score
FROM t, n
"""

PRODUCT_PAIR_COOCCURRENCE_SQL = """
WITH b AS (SELECT DISTINCT i.order_key, p.product_name
           FROM fact_order_items i JOIN dim_product p ON i.product_key = p.product_key),
n AS (SELECT COUNT(DISTINCT order_key) AS n FROM fact_order_items)
SELECT x.product_name AS product_a, y.product_name AS product_b, CAST(COUNT(*) AS BIGINT) AS orders,
       COUNT(*) / ANY_VALUE(n.n) AS support
FROM b x JOIN b y ON x.order_key = y.order_key AND x.product_name < y.product_name, n
GROUP BY x.product_name, y.product_name
"""

HAPPY_RATE_BY_WAREHOUSE_SQL = """
SELECT w.warehouse_name, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COUNT(*) FILTER (WHERE o.is_happy_customer) AS DOUBLE) / COUNT(*) AS happy_rate,
       CAST(COUNT(*) FILTER (WHERE o.is_expedited_delivery) AS DOUBLE) / COUNT(*) AS expedited_rate
FROM fact_orders o JOIN dim_warehouse w ON o.warehouse_key = w.warehouse_key
GROUP BY w.warehouse_name
"""

DISCOUNT_BAND_REVENUE_SQL = """
SELECT CAST(coupon_discount AS INTEGER) AS coupon_discount, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(order_total) AS DECIMAL(38,2)) AS revenue, CAST(SUM(order_total) AS DOUBLE) / COUNT(*) AS mean_total
FROM fact_orders GROUP BY coupon_discount
"""

DUPLICATED_ITEM_LINES_SQL = """
SELECT order_key, product_key, quantity, order_price, CAST(COUNT(*) AS BIGINT) AS copies,
       MIN(order_item_key) AS first_item_key, MAX(order_item_key) AS last_item_key
FROM fact_order_items GROUP BY order_key, product_key, quantity, order_price HAVING COUNT(*) > 1
"""

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT o.order_key, o.order_id, o.order_total FROM fact_orders o
WHERE NOT EXISTS (SELECT 1 FROM fact_order_items i WHERE i.order_key = o.order_key)
"""

REPEAT_PURCHASE_INTERVALS_SQL = """
WITH t AS (
  SELECT o.order_id, c.customer_id, d.full_date,
         LAG(d.full_date) OVER (PARTITION BY c.customer_id ORDER BY d.full_date, o.order_key) AS prev_order_date
  FROM fact_orders o JOIN dim_customer c ON o.customer_key = c.customer_key
  JOIN dim_date d ON o.date_key = d.date_key)
SELECT order_id, customer_id, full_date, prev_order_date,
       CAST(full_date - prev_order_date AS INTEGER) AS days_since_previous
FROM t
"""

PRODUCT_UNITS_BY_MONTH_SQL = """
SELECT p.product_name, CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month,
       CAST(SUM(i.quantity) AS BIGINT) AS units, CAST(COUNT(DISTINCT i.order_key) AS BIGINT) AS orders
FROM fact_order_items i JOIN fact_orders o ON i.order_key = o.order_key
JOIN dim_date d ON o.date_key = d.date_key JOIN dim_product p ON i.product_key = p.product_key
GROUP BY p.product_name, d.year, d.month
"""

ORDER_ITEMS_ENRICHED_SQL = """
SELECT i.order_item_key, o.order_id, c.customer_id, w.warehouse_name, p.product_name, d.full_date,
       i.quantity, i.order_price, CAST(i.quantity * i.order_price AS DECIMAL(21,2)) AS line_amount
FROM fact_order_items i JOIN fact_orders o ON i.order_key = o.order_key
JOIN dim_product p ON i.product_key = p.product_key JOIN dim_customer c ON o.customer_key = c.customer_key
JOIN dim_warehouse w ON o.warehouse_key = w.warehouse_key JOIN dim_date d ON o.date_key = d.date_key
"""
