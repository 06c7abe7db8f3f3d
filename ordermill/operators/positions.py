"""Where customers have been over time, from the stored dimension and the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.config import CleaningConfig
from ordermill.operators.cleaning import with_order_dates
from ordermill.schemas import EXPORT_LINE


def position_history(exports: DataFrame, dim_customer: DataFrame, config: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Each customer's positions as versions 1, 2, ... with the days from which and up to which they held.

    A stored position comes first and has no valid_from; the last version has no valid_to. Orders
    count on their order date however late they arrive, and the last exported one decides a day.
    Rows without an id, a date or one of the coordinates say nothing. Days are summed up before the
    window, so a customer with very many orders brings one row a day to it.
    """
    def is_placed(df: DataFrame):
        return df["customer_lat"].isNotNull() & df["customer_long"].isNotNull() & ~F.isnan("customer_lat") & ~F.isnan("customer_long")

    position = F.struct("customer_lat", "customer_long")
    dated = with_order_dates(exports, config).where((F.col("date_status") == "ok") & F.col("customer_id").isNotNull())
    days = dated.where(is_placed(dated)).groupBy("customer_id", F.to_date("order_date").alias("valid_from")).agg(
        F.max_by(position, EXPORT_LINE).alias("position"))
    stored = dim_customer.where(is_placed(dim_customer)).select("customer_id", F.lit(None).cast("date").alias("valid_from"), position.alias("position"))
    in_time = Window.partitionBy("customer_id").orderBy(F.col("valid_from").asc_nulls_first())
    moved = stored.unionByName(days).withColumn("_before", F.lag("position").over(in_time)).where(
        F.col("_before").isNull() | (F.col("_before") != F.col("position")))
    return moved.select("customer_id", F.row_number().over(in_time).alias("version"), "position.customer_lat", "position.customer_long",
                        "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))
