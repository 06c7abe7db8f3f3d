"""Models are judged on held-out orders (order_key divisible by 5) against their known labels."""

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ordermill.plans import models, reports
from ordermill.plans.common import stored_star


def held_out_auc(spark, folder, scores):
    labels = stored_star(spark, folder).fact_orders.select(
        "order_key", F.col("is_happy_customer").cast("double").alias("label"))
    joined = scores.join(labels, "order_key")
    assert joined.where((F.col("p_happy") < 0) | (F.col("p_happy") > 1)).count() == 0
    return BinaryClassificationEvaluator(rawPredictionCol="p_happy", labelCol="label").evaluate(joined)


def test_order_facts_predict_happiness(spark, sf001):
    scores = models.happy_customer_model(spark, sf001)
    expected = stored_star(spark, sf001).fact_orders.where(F.col("order_key") % 5 == 0).count()
    assert scores.count() == expected
    assert held_out_auc(spark, sf001, scores) >= 0.60


def test_review_text_predicts_happiness(spark, odd):
    scores = models.review_happiness_model(spark, odd)
    assert held_out_auc(spark, odd, scores) >= 0.75


def test_every_customer_is_clustered_once(spark, odd):
    clusters = models.customer_geo_clusters(spark, odd)
    star = stored_star(spark, odd)
    assert clusters.count() == star.dim_customer.count()
    placed = clusters.where(F.col("cluster").isNotNull())
    assert placed.select("cluster").distinct().count() == star.dim_warehouse.count() + 1
    assert placed.where(F.col("km_to_centre") < 0).count() == 0


def test_returning_customers_are_predicted_from_the_past(spark, sf001):
    star, cutoff = stored_star(spark, sf001), F.lit(dt.date(2023, 7, 1))
    days = star.fact_orders.join(star.dim_date, "date_key").join(star.dim_customer, "customer_key").groupBy("customer_id").agg(
        F.min("full_date").alias("first"), F.max("full_date").alias("last")).where(F.col("first") < cutoff)
    scores = models.customer_return_model(spark, sf001)
    judged = scores.join(days, "customer_id").withColumn("label", (F.col("last") >= cutoff).cast("double"))
    assert scores.count() == judged.count() == days.count()
    assert BinaryClassificationEvaluator(rawPredictionCol="p_return").evaluate(judged) >= 0.60


def test_forecast_beats_repeating_the_last_quarter(spark, sf001):
    star = stored_star(spark, sf001)
    units = star.fact_order_items.join(star.fact_orders, "order_key").join(star.dim_date, "date_key").join(
        star.dim_warehouse, "warehouse_key").join(star.dim_product, "product_key").where("year = 2023").groupBy(
        "warehouse_name", "product_name").agg(*(F.sum(F.when(F.col("quarter") == q, F.col("quantity"))).alias(f"q{q}") for q in (3, 4)))
    forecast = reports.product_demand_forecast(spark, sf001)
    assert forecast.count() == star.dim_warehouse.count() * star.dim_product.count()
    errors = forecast.join(units, ["warehouse_name", "product_name"], "left").fillna(0).agg(
        F.sum((F.col("units_forecast") - F.col("q4")) ** 2), F.sum((F.col("q3") - F.col("q4")) ** 2)).first()
    assert errors[0] <= 0.85 * errors[1]
