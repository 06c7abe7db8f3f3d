"""Row-by-row data-quality checks of an export, as a report and quarantine list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.config import CleaningConfig
from ordermill.functions.dates import date_status, parse_mixed_dates
from ordermill.functions.numbers import coerce_quantity, expected_total, total_deviation
from ordermill.operators.cleaning import parse_carts
from ordermill.schemas import EXPORT_LINE

# Problems in the order they are checked.
PROBLEMS = (
    "missing_date",
    "invalid_date",
    "missing_cart",
    "malformed_cart",
    "empty_cart",
    "missing_total",
    "unverifiable_total",
    "inconsistent_total",
    "bad_quantity",
)


def export_problems(exports: DataFrame, config: CleaningConfig = CleaningConfig()) -> DataFrame:
    """One row per (export row, problem); each row is checked on its own, without deduplication.

    Needs only the row itself, so it also runs on a stream, batch by batch.
    """
    status = date_status(F.col("date"), parse_mixed_dates(F.col("date"), config.date_formats))
    valid, items = F.col("cart_valid"), F.col("items")
    expected = expected_total(F.col("order_price"), F.col("coupon_discount"), F.col("delivery_charges"))
    pct = total_deviation(F.col("order_total"), expected)
    bad_quantity = F.exists(items, lambda e: F.coalesce(coerce_quantity(e["quantity"]) <= 0, F.lit(True)))
    checks = {
        "missing_date": status == "missing",
        "invalid_date": status == "invalid",
        "missing_cart": F.col("shopping_cart").isNull(),
        "malformed_cart": F.col("shopping_cart").isNotNull() & ~valid,
        "empty_cart": valid & (F.size(items) == 0),
        "missing_total": F.col("order_total").isNull(),
        "unverifiable_total": F.col("order_total").isNotNull() & pct.isNull(),
        "inconsistent_total": F.coalesce(pct > F.lit(config.total_tolerance), F.lit(False)),
        "bad_quantity": valid & F.coalesce(bad_quantity, F.lit(False)),
    }
    found = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()]),
        lambda p: p.isNotNull(),
    )
    return parse_carts(exports).select(EXPORT_LINE, "order_id", F.explode(found).alias("problem")).select(
        EXPORT_LINE, "problem", "order_id"
    )
