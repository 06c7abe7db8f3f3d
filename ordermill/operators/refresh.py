"""Bring stored orders up to date with values that later exports restate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.config import DATE_FORMATS
from ordermill.functions.dates import parse_mixed_dates
from ordermill.functions.numbers import expected_total, round_half_away_int, to_money, total_deviation
from ordermill.schemas import EXPORT_LINE

RESTATED = ("delivery_charges", "coupon_discount", "order_total", "distance_to_nearest_warehouse",
            "is_expedited_delivery", "is_happy_customer", "latest_customer_review")


def restated_orders(exports: DataFrame, fact_orders: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Stored orders that their last usable export row changes: order_key, order_id, the row's
    export_line and the RESTATED values after the change.

    A row is usable if its date is valid and its total within tolerance of the expected one. A
    missing value, or an amount that can't be stored, leaves the stored one.
    """
    expected = expected_total(F.col("order_price"), F.col("coupon_discount"), F.col("delivery_charges"))
    usable = exports.where(parse_mixed_dates(F.col("date"), DATE_FORMATS).isNotNull() & (total_deviation(F.col("order_total"), expected) <= tolerance))
    stored_as = {"delivery_charges": to_money, "order_total": to_money, "coupon_discount": round_half_away_int}
    values = F.struct(*(stored_as.get(c, lambda x: x)(F.col(c)).alias(c) for c in RESTATED))
    last = usable.groupBy("order_id").agg(F.max_by(values, EXPORT_LINE).alias("_new"), F.max(EXPORT_LINE).alias(EXPORT_LINE))
    changed = F.lit(False)
    for c in RESTATED:
        changed = changed | (F.col(f"_new.{c}").isNotNull() & ~F.col(f"_new.{c}").eqNullSafe(F.col(c)))
    return fact_orders.join(last, "order_id").where(changed).select(
        "order_key", "order_id", EXPORT_LINE, *(F.coalesce(f"_new.{c}", c).cast(fact_orders.schema[c].dataType).alias(c) for c in RESTATED))


def refreshed_orders(fact_orders: DataFrame, restated: DataFrame) -> DataFrame:
    """Every stored order once, with restated values where there are any."""
    changes = restated.select("order_key", F.struct(*RESTATED).alias("_new"))
    current = {c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in RESTATED}
    return fact_orders.join(changes, "order_key", "left").select(*(current.get(c, F.col(c)) for c in fact_orders.columns))
