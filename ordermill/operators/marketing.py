"""What unhappy customers write, and what customers may buy next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.config import CleaningConfig
from ordermill.session import save_table
from ordermill.sources.star import Star

WORD = r"[\p{L}\p{M}\p{Nd}']+"


def runs_of_words(size: int) -> Column:
    """All runs of so many neighbours in the column words, each joined by spaces."""
    starts = F.sequence(F.lit(1), F.size("words") - (size - 1))
    return F.when(F.size("words") >= size, F.transform(starts, lambda i: F.array_join(F.slice("words", i, size), " "))).otherwise(
        F.array().cast("array<string>"))


def complaint_phrases(fact_orders: DataFrame, longest: int = 3, least_share: float = 0.005, least_lift: float = 1.5) -> DataFrame:
    """Phrases of up to `longest` words that are more frequent in reviews of unhappy customers.

    A review counts once for each of its phrases. Kept are those in at least least_share of all
    reviews, of which the unhappy share is at least least_lift times that of all reviews.
    Columns: phrase, reviews, unhappy_reviews and lift. Missing reviews don't count.
    """
    reviews = fact_orders.where(F.col("latest_customer_review") != CleaningConfig().review_default).select(
        F.regexp_extract_all(F.lower("latest_customer_review"), F.lit(WORD), F.lit(0)).alias("words"),
        F.coalesce(~F.col("is_happy_customer"), F.lit(False)).cast("long").alias("unhappy"))
    total, unhappy = reviews.agg(F.count(F.lit(1)), F.sum("unhappy")).first()
    runs = F.array_distinct(F.concat(*(runs_of_words(n) for n in range(1, longest + 1))))
    phrases = reviews.select("unhappy", F.explode(runs).alias("phrase")).groupBy("phrase").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("unhappy").alias("unhappy_reviews"))
    # The small allowance keeps phrases that are exactly at a limit.
    lift = F.col("unhappy_reviews") / F.col("reviews") / (unhappy / total if unhappy else float("inf"))
    return phrases.where(F.col("reviews") >= least_share * total - 1e-9).withColumn("lift", lift).where(F.col("lift") >= least_lift - 1e-12)


def recommend_products(star: Star, cutoff: dt.date, count: int = 5) -> DataFrame:
    """For each customer with orders before the cutoff the most ordered products that they haven't bought.

    Columns: customer_id, rank (from 1) and product_name; fewer than `count` rows where fewer products
    are left. A product's popularity is the number of orders with it before the cutoff, then its name.
    The products that all customers are offered from are only as many as the keenest has bought, and `count` more.
    """
    days = star.dim_date.where(F.col("full_date") < F.lit(cutoff)).select("date_key")
    orders = star.fact_orders.join(days, "date_key", "left_semi").select("order_key", "customer_key")
    bought = save_table(star.fact_order_items.select("order_key", "product_key").distinct().join(orders, "order_key"), "bought-products")
    baskets = save_table(bought.groupBy("customer_key").agg(F.collect_set("product_key").alias("products")), "customer-products")
    most = baskets.agg(F.max(F.size("products"))).first()[0] or 0
    popular = star.dim_product.join(bought.groupBy("product_key").count(), "product_key", "left").select(
        F.struct((-F.coalesce("count", F.lit(0))).alias("orders"), "product_name", "product_key").alias("product"))
    offered = popular.orderBy("product").limit(most + count).agg(F.sort_array(F.collect_list("product"))["product_key"]).scalar()
    chosen = baskets.withColumn("offered", offered).select(
        "customer_key", F.posexplode(F.slice(F.array_except("offered", "products"), 1, count)).alias("place", "product_key"))
    return chosen.join(star.dim_customer.select("customer_key", "customer_id"), "customer_key").join(
        star.dim_product.select("product_key", "product_name"), "product_key").select(
        "customer_id", (F.col("place") + 1).alias("rank"), "product_name")
