"""Model jobs over the star stored in a tables folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import marketing
from ordermill.operators import models as M
from ordermill.plans.common import stored_star


def happy_customer_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.happy_customer_model(stored_star(spark, tables_dir))


def review_happiness_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.review_happiness_model(stored_star(spark, tables_dir))


def customer_geo_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.customer_geo_clusters(stored_star(spark, tables_dir))


def customer_return_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who of the customers up to June 2023 will order again in the half year from then on."""
    return M.customer_return_model(stored_star(spark, tables_dir), dt.date(2023, 7, 1))


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five products for each customer up to June 2023 that they had not bought by then."""
    return marketing.recommend_products(stored_star(spark, tables_dir), dt.date(2023, 7, 1))


def complaint_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and phrases that mark the reviews of unhappy customers."""
    return marketing.complaint_phrases(stored_star(spark, tables_dir).fact_orders)
