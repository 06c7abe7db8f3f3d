"""Models over the stored star, trained and applied with Spark ML.

For the models of happiness, orders whose order_key is divisible by 5 are held out: models train on the others and
score the held-out orders, so the scores can be checked against the known labels.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, Imputer, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.sources.star import Star


def held_out():
    """Orders kept out of training and scored instead: order_key divisible by 5."""
    return F.col("order_key") % 5 == 0


def _score(model_df: DataFrame) -> DataFrame:
    return model_df.select("order_key", vector_to_array("probability")[1].alias("p_happy"))


def happy_customer_features(star: Star) -> DataFrame:
    """One row per order: its own facts and item line count, with the happiness label."""
    lines = star.fact_order_items.groupBy("order_key").agg(F.count(F.lit(1)).alias("line_count"))
    orders = star.fact_orders.join(lines, "order_key", "left")
    return orders.select(
        "order_key",
        F.col("is_happy_customer").cast("double").alias("label"),
        F.col("delivery_charges").cast("double").alias("delivery_charges"),
        F.col("coupon_discount").cast("double").alias("coupon_discount"),
        F.col("order_total").cast("double").alias("order_total"),
        F.col("distance_to_nearest_warehouse").cast("double").alias("distance"),
        F.col("is_expedited_delivery").cast("double").alias("expedited"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("double").alias("line_count"),
    )


def happy_customer_model(star: Star, seed: int = 7) -> DataFrame:
    """p_happy for every held-out order, from a gradient-boosted tree model on order facts.

    A NaN distance is imputed with the median of the training orders.
    """
    data = happy_customer_features(star)
    imputer = Imputer(inputCols=["distance"], outputCols=["distance_filled"], strategy="median",
                      missingValue=float("nan"))
    assembler = VectorAssembler(
        inputCols=["delivery_charges", "coupon_discount", "order_total", "distance_filled", "expedited",
                   "line_count"],
        outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=25, maxDepth=4, seed=seed)
    model = Pipeline(stages=[imputer, assembler, gbt]).fit(data.where(~held_out()))
    return _score(model.transform(data.where(held_out())))


def review_happiness_model(star: Star) -> DataFrame:
    """p_happy for every held-out order from the text of its latest review alone.

    Words and word pairs of the lower-cased, trimmed review are hashed into TF-IDF features
    for a logistic regression; a missing review is treated as empty text.
    """
    data = star.fact_orders.select(
        "order_key",
        F.col("is_happy_customer").cast("double").alias("label"),
        F.lower(F.trim(F.coalesce(F.col("latest_customer_review"), F.lit("")))).alias("review"),
    )
    tokens = RegexTokenizer(inputCol="review", outputCol="words", pattern=r"[^\p{L}\p{N}']+", minTokenLength=1)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    tf_words = HashingTF(inputCol="words", outputCol="tf_words", numFeatures=1 << 14)
    tf_pairs = HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=1 << 14)
    assembler = VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol="tf")
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01)
    model = Pipeline(stages=[tokens, pairs, tf_words, tf_pairs, assembler, idf, lr]).fit(data.where(~held_out()))
    return _score(model.transform(data.where(held_out())))


def customer_geo_clusters(star: Star, k: int | None = None, seed: int = 11) -> DataFrame:
    """Customers grouped by position with k-means, one more cluster than there are warehouses
    by default, with each cluster's centre and the customer's distance to it in kilometres.

    Customers without a position (NaN coordinates) are listed with a null cluster.
    """
    if k is None:
        k = star.dim_warehouse.count() + 1
    customers = star.dim_customer.select("customer_id", "customer_lat", "customer_long")
    placed = customers.where(~F.isnan("customer_lat") & ~F.isnan("customer_long"))
    features = VectorAssembler(inputCols=["customer_lat", "customer_long"], outputCol="features").transform(placed)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    centres = model.clusterCenters()
    centre_rows = star.dim_customer.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)], "cluster int, centre_lat double, centre_long double")
    assigned = model.transform(features).select("customer_id", F.col("cluster").cast("int"))
    out = customers.join(assigned, "customer_id", "left").join(F.broadcast(centre_rows), "cluster", "left")
    lat1, lat2 = F.radians("customer_lat"), F.radians("centre_lat")
    dlat = lat2 - lat1
    dlon = F.radians("centre_long") - F.radians("customer_long")
    a = F.sin(dlat / 2) ** 2 + F.cos(lat1) * F.cos(lat2) * F.sin(dlon / 2) ** 2
    km = F.lit(2 * 6371.0) * F.asin(F.sqrt(a))
    return out.select("customer_id", "customer_lat", "customer_long", "cluster", "centre_lat", "centre_long",
                      F.when(F.col("cluster").isNotNull(), km).alias("km_to_centre"))


def customer_return_model(star: Star, cutoff: dt.date, months: int = 6, past_periods: int = 4) -> DataFrame:
    """(customer_id, p_return) for every customer with an order before the cutoff: the probability of
    another one in the months from then on.

    The model learns from the same question asked at earlier dates, whose answers lie before the
    cutoff. One aggregation gives each customer's history as of every date, so a customer with very
    many orders is summed up before the shuffle. While the history is too short to learn from, the
    probability is an estimate that grows with the orders and falls with the time since the last.
    """
    as_of = F.array(*(F.add_months(F.lit(cutoff), -months * i) for i in range(past_periods + 1)))
    dated = star.fact_orders.select("customer_key", "date_key").join(star.dim_date.select("date_key", "full_date"), "date_key")
    age = F.datediff("as_of", "full_date")
    asked = dated.select("customer_key", "full_date", F.explode(as_of).alias("as_of")).where(
        (F.col("full_date") < F.add_months("as_of", months)) & (F.col("full_date") < F.lit(cutoff)))
    history = asked.groupBy("customer_key", "as_of").agg(
        *(F.log1p(F.count_if(age.between(1, days))).alias(f"orders_{days}") for days in (90, 180, 365, 1 << 20)),
        F.log1p(F.min(F.when(age > 0, age))).alias("recency"), F.log1p(F.max(age)).alias("tenure"),
        F.max((age <= 0).cast("double")).alias("label")).where("recency is not null")
    features = [c for c in history.columns if c not in ("customer_key", "as_of", "label")]
    data = VectorAssembler(inputCols=features, outputCol="features").transform(history)
    past, now = data.where(F.col("as_of") < F.lit(cutoff)), data.where(F.col("as_of") == F.lit(cutoff))
    if past.isEmpty():
        orders, periods = F.expm1(f"orders_{1 << 20}"), F.expm1("recency") / (30 * months)
        scored = now.withColumn("p_return", orders / (orders + 1 + periods))
    else:
        scored = LogisticRegression(maxIter=50, regParam=0.001).fit(past).transform(now).withColumn(
            "p_return", vector_to_array("probability")[1])
    return scored.join(star.dim_customer.select("customer_key", "customer_id"), "customer_key").select("customer_id", "p_return")
