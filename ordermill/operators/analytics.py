"""Analyses of the stored star beyond the five revenue reports.

Each aggregates facts on surrogate keys first and joins dimension names afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.numbers import percent_change
from ordermill.operators.reports import product_revenue_by_warehouse
from ordermill.operators.sequencing import prefix_sum
from ordermill.schemas import REVENUE
from ordermill.sources.star import Star


def revenue_by_season(star: Star) -> DataFrame:
    """Orders and revenue per (year, season) of the order date, as stored in dim_date."""
    per_day = star.fact_orders.groupBy("date_key").agg(F.count(F.lit(1)).alias("_n"), F.sum("order_total").alias("_r"))
    dated = per_day.join(star.dim_date.select("date_key", "year", "season"), "date_key")
    return dated.groupBy("year", "season").agg(
        F.sum("_n").cast("long").alias("orders"), F.sum("_r").cast(REVENUE).alias("revenue")
    ).select(F.col("year").cast("int"), "season", "orders", "revenue")


def quarterly_revenue(star: Star) -> DataFrame:
    """Orders, revenue and mean order total per (year, quarter) of the order date, with the
    percent change in revenue against the same quarter of the previous year (null when that
    quarter has no orders)."""
    per_day = star.fact_orders.groupBy("date_key").agg(F.count(F.lit(1)).alias("_n"), F.sum("order_total").alias("_r"))
    dated = per_day.join(star.dim_date.select("date_key", "year", "quarter"), "date_key")
    grouped = dated.groupBy("year", "quarter").agg(
        F.sum("_n").cast("long").alias("orders"), F.sum("_r").cast(REVENUE).alias("revenue"))
    last_year = grouped.select((F.col("year") + 1).alias("year"), "quarter", F.col("revenue").alias("_prev"))
    out = grouped.join(last_year, ["year", "quarter"], "left")
    return out.select(
        F.col("year").cast("int"), F.col("quarter").cast("int"), "orders", "revenue",
        (F.col("revenue").cast("double") / F.col("orders")).alias("mean_total"),
        percent_change(F.col("revenue"), F.col("_prev")).alias("yoy_pct_change"),
    ).orderBy("year", "quarter")


def warehouse_monthly_revenue(star: Star) -> DataFrame:
    """Orders and revenue per (warehouse, year, month)."""
    per_key = star.fact_orders.groupBy("warehouse_key", "date_key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("order_total").alias("_r")
    )
    named = per_key.join(star.dim_warehouse.select("warehouse_key", "warehouse_name"), "warehouse_key").join(
        star.dim_date.select("date_key", "year", "month"), "date_key"
    )
    return named.groupBy("warehouse_name", "year", "month").agg(
        F.sum("_n").cast("long").alias("orders"), F.sum("_r").cast(REVENUE).alias("revenue")
    ).select("warehouse_name", F.col("year").cast("int"), F.col("month").cast("int"), "orders", "revenue")


def top_products_per_warehouse(star: Star, k: int = 3) -> DataFrame:
    """Products ranked by product revenue within each warehouse, ranks up to k, ties included.

    The window runs over (warehouse, product) revenue rows, at most one per product in
    each warehouse.
    """
    revenue = product_revenue_by_warehouse(star)
    ranking = Window.partitionBy("warehouse_name").orderBy(F.col("product_revenue").desc())
    ranked = revenue.withColumn("rank", F.rank().over(ranking).cast("int"))
    return ranked.where(F.col("rank") <= k).orderBy("warehouse_name", "rank", "product_name")


def _orders_with_dates(star: Star) -> DataFrame:
    return star.fact_orders.join(star.dim_date.select("date_key", "full_date", "year", "month"), "date_key")


def customer_cohort_retention(star: Star) -> DataFrame:
    """Active customers of each first-order month, for each number of months since.

    Orders collapse to distinct (customer, month) pairs first, so a customer with many
    orders weighs one row per month from there on.
    """
    month_index = F.col("year") * 12 + F.col("month") - 1
    active = _orders_with_dates(star).select("customer_key", month_index.alias("_m")).distinct()
    named = active.join(star.dim_customer.select("customer_key", "customer_id"), "customer_key").select(
        "customer_id", "_m"
    ).distinct()
    cohorts = named.groupBy("customer_id").agg(F.min("_m").alias("_cohort"))
    sizes = cohorts.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    spans = named.join(cohorts, "customer_id").withColumn("months_since", (F.col("_m") - F.col("_cohort")).cast("int"))
    counts = spans.groupBy("_cohort", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    out = counts.join(sizes, "_cohort")
    return out.select(
        (F.floor(F.col("_cohort") / 12)).cast("int").alias("cohort_year"),
        (F.col("_cohort") % 12 + 1).cast("int").alias("cohort_month"),
        "months_since",
        F.col("active_customers").cast("long"),
        F.col("cohort_size").cast("long"),
    )


def customer_totals(star: Star) -> DataFrame:
    """Per customer with orders: order count, first and last order date, revenue, happy orders."""
    per_key = _orders_with_dates(star).groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("full_date").alias("first_order_date"),
        F.max("full_date").alias("last_order_date"),
        F.sum("order_total").alias("revenue"),
        F.count_if(F.col("is_happy_customer")).alias("happy_orders"),
    )
    named = per_key.join(star.dim_customer.select("customer_key", "customer_id"), "customer_key")
    return named.groupBy("customer_id").agg(
        F.sum("orders").cast("long").alias("orders"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
        F.sum("revenue").cast(REVENUE).alias("revenue"),
        F.sum("happy_orders").cast("long").alias("happy_orders"),
    )


def customer_order_summary(star: Star) -> DataFrame:
    """One row per customer: orders, first and last order date, revenue, mean total, happy share."""
    totals = customer_totals(star)
    return totals.select(
        "customer_id", "orders", "first_order_date", "last_order_date", "revenue",
        (F.col("revenue").cast("double") / F.col("orders")).alias("mean_total"),
        (F.col("happy_orders") / F.col("orders")).cast("double").alias("happy_share"),
    )


def rfm_segments(star: Star, as_of: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 for every customer with orders.

    A score is 1 + floor(5 x share of customers strictly worse on that measure); equal
    values get equal scores. One distributed pass over the distinct values of all measures
    finds the least value of each score, so the customers themselves are never sorted.
    """
    totals = customer_totals(star).select(
        "customer_id",
        F.datediff(F.lit(as_of), F.col("last_order_date")).cast("int").alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("revenue").alias("monetary"),
    ).checkpoint(eager=True)
    n = max(totals.count(), 1)
    measures = {"r_score": -F.col("recency_days"), "f_score": F.col("frequency"), "m_score": F.col("monetary")}
    values = totals.select(F.inline(F.array(*(
        F.struct(F.lit(name).alias("measure"), value.cast(REVENUE).alias("value")) for name, value in measures.items()))))
    counted = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("_w"))
    ranked = prefix_sum(counted, ["measure", "value"], "_w", "_before")
    # Every measure has n values, so the remainder counts the smaller ones of the same measure.
    scores = ranked.groupBy("measure", (1 + F.floor(5 * (F.col("_before") % n) / n)).cast("int").alias("score")).agg(
        F.min("value").alias("least")).orderBy(F.col("score").desc()).collect()  # five rows for each measure at most

    def score(name: str):
        steps = [F.when(measures[name] >= F.lit(row["least"]), F.lit(row["score"])) for row in scores if row["measure"] == name]
        return F.coalesce(*steps, F.lit(1)).alias(name)

    return totals.select("customer_id", "recency_days", "frequency", "monetary", *map(score, measures))


def product_pair_cooccurrence(star: Star) -> DataFrame:
    """Unordered pairs of different products bought in the same order, with order counts.

    Lines collapse to distinct (order, product) first, so repeated and double-loaded lines
    count once and an order holds at most one entry per product of the product dimension.
    Pairs are then formed from each order's sorted product list, which bounds the pairs of
    one order by the size of the product dimension, not by its number of lines. Names are
    added to the counted pairs; until then a name is the smallest key that has it.
    """
    distinct_lines = star.fact_order_items.select("order_key", "product_key").distinct()
    names = star.dim_product.groupBy("product_name").agg(F.min("product_key").alias("_key"))
    keys = star.dim_product.join(names, "product_name").select("product_key", "_key")
    baskets = distinct_lines.join(keys, "product_key").groupBy("order_key").agg(
        F.array_sort(F.collect_set("_key")).alias("_products"))
    pairs = baskets.select(
        F.explode(
            F.flatten(
                F.transform(
                    "_products",
                    lambda a, i: F.transform(F.slice("_products", i + 2, F.size("_products")),
                                             lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))),
                )
            )
        ).alias("_pair")
    )
    counts = pairs.groupBy(F.col("_pair.product_a").alias("product_a"), F.col("_pair.product_b").alias("product_b")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    total = distinct_lines.select("order_key").distinct().count()
    for side in ("product_a", "product_b"):
        counts = counts.join(names.select(F.col("_key").alias(side), F.col("product_name").alias(f"_{side}")), side)
    pair = [f("_product_a", "_product_b").alias(name) for f, name in ((F.least, "product_a"), (F.greatest, "product_b"))]
    return counts.select(*pair, F.col("orders").cast("long"),
                         (F.col("orders") / F.lit(max(total, 1))).cast("double").alias("support"))


def happy_rate_by_warehouse(star: Star) -> DataFrame:
    """Share of happy customers and of expedited deliveries per warehouse."""
    per_key = star.fact_orders.groupBy("warehouse_key").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("is_happy_customer")).alias("_h"),
        F.count_if(F.col("is_expedited_delivery")).alias("_e"),
    )
    named = per_key.join(star.dim_warehouse.select("warehouse_key", "warehouse_name"), "warehouse_key")
    grouped = named.groupBy("warehouse_name").agg(F.sum("_n").alias("_n"), F.sum("_h").alias("_h"), F.sum("_e").alias("_e"))
    return grouped.select("warehouse_name", F.col("_n").cast("long").alias("orders"),
                          (F.col("_h") / F.col("_n")).cast("double").alias("happy_rate"),
                          (F.col("_e") / F.col("_n")).cast("double").alias("expedited_rate"))


def discount_band_revenue(star: Star) -> DataFrame:
    """Orders, revenue and mean order total per coupon discount level."""
    grouped = star.fact_orders.groupBy("coupon_discount").agg(
        F.count(F.lit(1)).cast("long").alias("orders"), F.sum("order_total").cast(REVENUE).alias("revenue")
    )
    return grouped.select(F.col("coupon_discount").cast("int"), "orders", "revenue",
                          (F.col("revenue").cast("double") / F.col("orders")).alias("mean_total"))


def duplicated_item_lines(star: Star) -> DataFrame:
    """Item lines stored more than once with identical content, ignoring their keys."""
    cols = ["order_key", "product_key", "quantity", "order_price"]
    grouped = star.fact_order_items.groupBy(*cols).agg(
        F.count(F.lit(1)).cast("long").alias("copies"),
        F.min("order_item_key").alias("first_item_key"),
        F.max("order_item_key").alias("last_item_key"),
    )
    return grouped.where(F.col("copies") > 1)


def orders_without_items(star: Star) -> DataFrame:
    """Stored orders that have no item line, as a load that stopped between the facts leaves."""
    items = star.fact_order_items.select("order_key")
    return star.fact_orders.join(items, "order_key", "left_anti").select("order_key", "order_id", "order_total")


def repeat_purchase_intervals(star: Star) -> DataFrame:
    """Days since the same customer's previous order, over the whole history.

    Each customer's orders are ordered by (full_date, order_key). Only the first order of a day
    looks back to another day, so the lag runs over days: a customer with a large share of the
    orders has few of them, and the orders spread over as many tasks.
    """
    orders = _orders_with_dates(star).join(star.dim_customer.select("customer_key", "customer_id"), "customer_key")
    base = orders.select("order_id", "customer_id", "full_date", "order_key")
    days = base.groupBy("customer_id", "full_date").agg(F.min("order_key").alias("_first")).withColumn(
        "_before", F.lag("full_date").over(Window.partitionBy("customer_id").orderBy("full_date")))
    previous = F.when(F.col("order_key") == F.col("_first"), F.col("_before")).otherwise(F.col("full_date"))
    lagged = base.join(days, ["customer_id", "full_date"]).withColumn("prev_order_date", previous)
    return lagged.select("order_id", "customer_id", "full_date", "prev_order_date",
                         F.datediff("full_date", "prev_order_date").cast("int").alias("days_since_previous"))


def product_units_by_month(star: Star) -> DataFrame:
    """Units and distinct orders per (product, year, month of the order date)."""
    items = star.fact_order_items.select("order_key", "product_key", "quantity")
    dated = items.join(star.fact_orders.select("order_key", "date_key"), "order_key").join(
        star.dim_date.select("date_key", "year", "month"), "date_key"
    )
    per_key = dated.groupBy("product_key", "year", "month").agg(
        F.sum("quantity").cast("long").alias("units"), F.count_distinct("order_key").cast("long").alias("orders")
    )
    named = per_key.join(star.dim_product.select("product_key", "product_name"), "product_key")
    return named.select("product_name", F.col("year").cast("int"), F.col("month").cast("int"), "units", "orders")


def product_demand_forecast(star: Star, quarter: dt.date, past_quarters: int = 8) -> DataFrame:
    """Units to expect in the quarter that starts on the given day, for every pair of a warehouse and a product.

    The mean of the pair's past quarters, times how much the last four quarters sold of all products
    against that mean. Later orders have no influence. The result has a row for pairs never sold, too.
    """
    quarters_ago = F.floor((F.months_between(F.lit(quarter), F.trunc("full_date", "month")) - 1) / 3)
    days = star.dim_date.where(F.col("full_date") < F.lit(quarter)).select("date_key", quarters_ago.alias("ago")).where(
        F.col("ago") < past_quarters)
    orders = star.fact_orders.join(days, "date_key").select("order_key", "warehouse_key", "ago")
    sold = star.fact_order_items.select("order_key", "product_key", "quantity").join(orders, "order_key").groupBy(
        "warehouse_key", "product_key").agg(F.sum("quantity").alias("units"), F.sum(F.when(F.col("ago") < 4, F.col("quantity"))).alias("recent")).checkpoint(eager=True)
    growth = sold.agg(F.sum("recent") / 4 / (F.sum("units") / past_quarters)).first()[0]
    pairs = star.dim_warehouse.select("warehouse_key", "warehouse_name").crossJoin(
        star.dim_product.select("product_key", "product_name"))  # all of them are the result
    return pairs.join(sold, ["warehouse_key", "product_key"], "left").select(
        "warehouse_name", "product_name",
        (F.coalesce("units", F.lit(0)) / past_quarters * F.lit(growth or 1.0)).alias("units_forecast"))


def order_items_enriched(star: Star) -> DataFrame:
    """Every item line with its order, customer, warehouse, product and date."""
    orders = (  # named before the join with the items, which are more
        star.fact_orders.select("order_key", "order_id", "customer_key", "warehouse_key", "date_key")
        .join(star.dim_customer.select("customer_key", "customer_id"), "customer_key")
        .join(star.dim_warehouse.select("warehouse_key", "warehouse_name"), "warehouse_key")
        .join(star.dim_date.select("date_key", "full_date"), "date_key")
    )
    joined = star.fact_order_items.join(orders, "order_key").join(
        star.dim_product.select("product_key", "product_name"), "product_key")
    return joined.select(
        "order_item_key", "order_id", "customer_id", "warehouse_name", "product_name", "full_date", "quantity",
        "order_price", (F.col("quantity") * F.col("order_price")).cast("decimal(21,2)").alias("line_amount"),
    )


def approx_order_total_quantiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of order totals per warehouse.

    Uses Spark's mergeable quantile sketch, so each warehouse's values never gather in one task.
    """
    named = star.fact_orders.select("warehouse_key", F.col("order_total").cast("double").alias("t")).join(
        star.dim_warehouse.select("warehouse_key", "warehouse_name"), "warehouse_key"
    )
    q = F.percentile_approx("t", [0.5, 0.9, 0.99], accuracy)
    grouped = named.groupBy("warehouse_name").agg(q.alias("_q"))
    return grouped.select("warehouse_name", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                          F.col("_q")[2].alias("p99"))


def sample_orders_for_audit(star: Star, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """A Bernoulli sample of stored orders: each order drawn independently with `fraction`,
    so every warehouse is sampled at the same rate."""
    named = star.fact_orders.join(star.dim_warehouse.select("warehouse_key", "warehouse_name"), "warehouse_key")
    draw = F.rand(seed) if seed is not None else F.rand()
    return named.where(draw < F.lit(fraction)).select("order_key", "order_id", "warehouse_name", "order_total")


def approx_distinct_customers_monthly(lines: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct customers per (year, month) of the line date.

    HyperLogLog++ sketches merge across tasks, so the cost does not grow with the number
    of distinct customers; the relative standard deviation is `relative_error`.
    """
    grouped = lines.groupBy(F.year("date").cast("int").alias("year"), F.month("date").cast("int").alias("month"))
    return grouped.agg(F.approx_count_distinct("customer_id", relative_error).cast("double").alias("approx_customers"))
