"""Recover export rows that cleaning drops because an amount is missing or wrong."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.numbers import coerce_quantity, expected_total
from ordermill.operators.cleaning import CONSISTENT, parse_carts, reconciled_rows
from ordermill.operators.pricing import unit_prices
from ordermill.schemas import EXPORT_LINE
from ordermill.session import save_table

AMOUNTS = ("order_price", "coupon_discount", "delivery_charges", "order_total")


def solved_amounts() -> dict[str, Column]:
    """Each amount as it follows from the three others; null where it doesn't."""
    price, discount, delivery, total = (F.col(c) for c in AMOUNTS)
    left = 1 - discount / 100
    return {
        "order_price": F.rint(F.try_divide(total - delivery, left) * 100) / 100,
        "coupon_discount": F.rint((1 - F.try_divide(total - delivery, price)) * 100),
        "delivery_charges": F.rint((total - price * left) * 100) / 100,
        "order_total": expected_total(price, discount, delivery),
    }


def with_cart_lines(rows: DataFrame) -> DataFrame:
    """Add lines, the cart's (product_key, quantity); null if it is malformed or a quantity isn't above 0."""
    lines = F.transform("items", lambda item: F.struct(F.xxhash64(item["product_name"]).alias("product_key"),
                                                       coerce_quantity(item["quantity"]).alias("quantity")))
    sold = F.forall("lines", lambda line: F.coalesce(line["quantity"] > 0, F.lit(False)))
    return parse_carts(rows).withColumn("lines", lines).withColumn("lines", F.when(sold, F.col("lines"))).drop(
        "shopping_cart", "cart_valid", "items")


def confirmed_prices(rows: DataFrame, tolerance: float) -> DataFrame:
    """The export_line of each doubtful row whose cart is worth its order_price, by the unit prices of consistent rows."""
    sold = rows.select(F.col(EXPORT_LINE).alias("order_key"), "order_price", "total_check", F.size("lines").alias("size"),
                       F.explode_outer("lines").alias("line")).where("size >= 0").select("*", "line.*")
    prices = unit_prices(sold.where((F.col("total_check") == CONSISTENT) & F.col("product_key").isNotNull()).select(
        "order_key", "product_key", "quantity", "order_price"))
    worth = sold.where(F.col("total_check") != CONSISTENT).join(prices, "product_key", "left").groupBy("order_key", "order_price", "size").agg(
        F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")), F.lit(0.0)).alias("worth"), F.count("unit_price").alias("priced"))
    return worth.where((F.col("priced") == F.col("size")) & (F.abs(F.col("worth") - F.col("order_price")) <= tolerance * F.col("order_price"))
                       ).select(F.col("order_key").alias(EXPORT_LINE))


def recovered_orders(exports: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Rows that cleaning would drop for their amounts, with the amount restored that was missing or wrong.

    A single missing amount follows from the others. If all are there, the total is taken to be
    wrong, provided that the cart confirms the price. Free orders, of which total and expected total
    are 0, stay as they are. Rows with two missing amounts, or one that would be negative, a discount
    above 100 or a total still off by more than the tolerance are left out.
    Columns: export_line, order_id, restored (the amount's name; null for free orders) and the amounts.
    """
    rows = save_table(with_cart_lines(reconciled_rows(exports).select(
        EXPORT_LINE, "order_id", *AMOUNTS, "expected_total", "total_check", "shopping_cart")), "reconciled-carts")
    doubtful = rows.where(F.col("total_check") != CONSISTENT).drop("lines")
    missing = sum(F.col(c).isNull().cast("int") for c in AMOUNTS)
    solved = solved_amounts()
    restored = F.coalesce(*(F.when(F.col(c).isNull(), F.lit(c)) for c in AMOUNTS))
    completed = doubtful.where(missing == 1).select(
        EXPORT_LINE, "order_id", restored.alias("restored"), *((F.coalesce(F.col(c), solved[c]) + 0.0).alias(c) for c in AMOUNTS))
    agreed = F.abs(F.col("order_total") - solved["order_total"]) <= tolerance * solved["order_total"]
    completed = completed.where(agreed & (F.least(*AMOUNTS) >= 0) & (F.col("coupon_discount") <= 100))

    full = doubtful.where(missing == 0)
    free = (F.col("order_total") == 0) & (F.col("expected_total") == 0)
    unchanged = full.where(free).select(EXPORT_LINE, "order_id", F.lit(None).cast("string").alias("restored"), *AMOUNTS)
    corrected = full.where(~free).join(confirmed_prices(rows, tolerance), EXPORT_LINE, "left_semi").select(
        EXPORT_LINE, "order_id", F.lit("order_total").alias("restored"), *AMOUNTS[:3], F.col("expected_total").alias("order_total"))
    return completed.union(unchanged).union(corrected)


def with_recovered_amounts(exports: DataFrame, recovered: DataFrame) -> DataFrame:
    """The recovered rows as the export has them, but for their amounts."""
    amounts = recovered.select(EXPORT_LINE, F.struct(*AMOUNTS).alias("_amounts"))
    return exports.join(amounts, EXPORT_LINE).select(*(F.col(f"_amounts.{c}").alias(c) if c in AMOUNTS else c for c in exports.columns))
