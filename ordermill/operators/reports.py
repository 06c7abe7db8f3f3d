"""The five revenue reports over the star schema.

Facts are aggregated on their surrogate keys before dimension names are joined in, so
joins see one row per key rather than one per order, and partial aggregation absorbs a
customer that holds a large share of the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.numbers import percent_change
from ordermill.operators.sequencing import global_rank
from ordermill.schemas import REVENUE
from ordermill.sources.star import Star


def customer_revenue(star: Star) -> DataFrame:
    """(customer_id, total_revenue): the exact sum of order totals per customer.

    Revenue is order_total, so it is after discount and includes delivery. Orders whose
    customer has no dimension row are not counted.
    """
    per_key = star.fact_orders.groupBy("customer_key").agg(F.sum("order_total").alias("_revenue"))
    named = per_key.join(star.dim_customer.select("customer_key", "customer_id"), "customer_key")
    return named.groupBy("customer_id").agg(F.sum("_revenue").cast(REVENUE).alias("total_revenue"))


def revenue_per_customer(star: Star) -> DataFrame:
    """Revenue of every customer, highest first."""
    return customer_revenue(star).orderBy(F.col("total_revenue").desc(), F.col("customer_id"))


def customer_revenue_rank(star: Star) -> DataFrame:
    """Customers with revenue_rank = 1 + customers with strictly more revenue, by rank.

    The ranking covers all customers without funnelling them through one task.
    """
    totals = customer_revenue(star).checkpoint(eager=True)  # read twice by the ranking
    ranked = global_rank(totals, "total_revenue", "revenue_rank", descending=True)
    return ranked.select("customer_id", "total_revenue", "revenue_rank").orderBy("revenue_rank", "customer_id")


def product_revenue_by_warehouse(star: Star) -> DataFrame:
    """(warehouse_name, product_name, product_revenue) = sum of quantity x order_price.

    order_price on an item line is the whole order's subtotal, not a unit price, so this
    overstates revenue and does not add up to customer revenue; the formula is kept as the
    source defines it. Item lines stored twice count twice.
    """
    items = star.fact_order_items.select("order_key", "product_key", "quantity", "order_price")
    orders = star.fact_orders.select("order_key", "warehouse_key")
    per_key = items.join(orders, "order_key").groupBy("warehouse_key", "product_key").agg(
        F.sum(F.col("quantity") * F.col("order_price")).alias("_revenue")
    )
    named = per_key.join(star.dim_warehouse.select("warehouse_key", "warehouse_name"), "warehouse_key").join(
        star.dim_product.select("product_key", "product_name"), "product_key"
    )
    out = named.groupBy("warehouse_name", "product_name").agg(F.sum("_revenue").cast(REVENUE).alias("product_revenue"))
    return out.orderBy("warehouse_name", F.col("product_revenue").desc(), "product_name")


def monthly_revenue(star: Star) -> DataFrame:
    """(year, month, revenue) for every month of the order date that has orders."""
    per_day = star.fact_orders.groupBy("date_key").agg(F.sum("order_total").alias("_revenue"))
    dated = per_day.join(star.dim_date.select("date_key", "year", "month"), "date_key")
    out = dated.groupBy("year", "month").agg(F.sum("_revenue").cast(REVENUE).alias("revenue"))
    return out.select(F.col("year").cast("int"), F.col("month").cast("int"), "revenue")


def _month_order() -> Window:
    # One row per month with orders: a series whose length is bounded by the calendar,
    # so an unpartitioned window over it is cheap at any data size.
    return Window.orderBy("year", "month")


def month_over_month_revenue(star: Star) -> DataFrame:
    """Monthly revenue, the previous month's revenue and the percent change.

    "Previous" is the previous month that has orders: gaps are skipped and the lag
    crosses years. pct_change is exact and rounded half away from zero to 2 places.
    """
    monthly = monthly_revenue(star)
    prev = F.lag("revenue").over(_month_order())
    out = monthly.withColumn("prev_month_revenue", prev.cast(REVENUE))
    out = out.withColumn("pct_change", percent_change(F.col("revenue"), F.col("prev_month_revenue")))
    return out.orderBy("year", "month")


def running_revenue(star: Star) -> DataFrame:
    """Monthly revenue with the cumulative total from the first month, no yearly reset."""
    frame = _month_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = monthly_revenue(star).withColumn("running_total", F.sum("revenue").over(frame).cast(REVENUE))
    return out.orderBy("year", "month")
