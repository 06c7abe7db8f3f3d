"""Stored orders take over what their last usable export row restates."""

from decimal import Decimal

from ordermill.operators.refresh import refreshed_orders, restated_orders
from tests.builders import export_rows

STORED = ("order_key bigint, order_id string, customer_key bigint, delivery_charges decimal(10,2), coupon_discount int, order_total decimal(10,2), "
          "distance_to_nearest_warehouse double, is_expedited_delivery boolean, is_happy_customer boolean, latest_customer_review string")


def export(order, **changes):
    return {"order_id": order, "customer_id": "C", "date": "2023-01-05", "warehouse": "w", "cart": "[]", "price": 10.0,
            "discount": 0.0, "delivery": 1.0, "total": 11.0, **changes}


def test_last_usable_row_restates_an_order(spark):
    same = (Decimal("1.00"), 0, Decimal("11.00"), 1.5, True, True, "fine")
    stored = spark.createDataFrame([(i, f"O{i}", 7, *same) for i in range(1, 7)] + [(7, "O7", 7, *same[:3], float("nan"), *same[4:])], STORED)
    exports = export_rows(spark, [
        export("O1", delivery=2.0, total=12.0), export("O1", latest_customer_review="late"),  # only the last row counts
        export("O2"),
        export("O3", latest_customer_review="new"), export("O3", date="no day", latest_customer_review="bad date"),
        export("O4", total=99.0),  # not near the expected total
        export("O5", latest_customer_review=None, is_happy_customer=None),
        export("o6", latest_customer_review="other case"), export("O8"),
        export("O7", distance_to_nearest_warehouse=float("nan")),
    ])
    restated = restated_orders(exports, stored)
    assert sorted((r.order_id, r.export_line, r.delivery_charges, r.latest_customer_review) for r in restated.collect()) == [
        ("O1", 2, Decimal("1.00"), "late"), ("O3", 4, Decimal("1.00"), "new")]
    fresh = refreshed_orders(stored, restated)
    assert fresh.count() == 7 and fresh.schema.names == stored.schema.names
    assert {r.order_id for r in fresh.exceptAll(stored).collect()} == {"O1", "O3"}
    assert restated_orders(exports, fresh).count() == 0
