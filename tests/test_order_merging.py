from datetime import datetime

from ordermill.operators.loading import ORDER_VALUE_COLUMNS, screen_orders
from ordermill.schemas import CLEAN_LINE_TYPES

ORDER = {"customer_id": "C1", "date": datetime(2024, 1, 2), "nearest_warehouse": "North", "order_price": 10.0,
         "coupon_discount": 0.0, "delivery_charges": 1.0, "order_total": 11.0, "is_expedited_delivery": True,
         "is_happy_customer": False, "product_name": "Lamp", "quantity": 1.0, "line_pos": 0}


def test_orders_take_missing_values_from_later_rows(spark):
    schema = ", ".join(f"{name} {kind.simpleString()}" for name, kind in CLEAN_LINE_TYPES.items())
    lines = [  # made up for the test
        {**ORDER, "export_line": 1, "order_id": "A", "customer_id": None, "latest_customer_review": "first"},
        {**ORDER, "export_line": 2, "order_id": "A", "customer_id": "C2", "latest_customer_review": "second"},
        {**ORDER, "export_line": 3, "order_id": "A", "customer_id": "C3"},
        {**ORDER, "export_line": 4, "order_id": "B"},
        {**ORDER, "export_line": 5, "order_id": "C", "order_total": 1e9},
        {**ORDER, "export_line": 6, "order_id": None},
    ]
    rows = [tuple(line.get(name) for name in CLEAN_LINE_TYPES) for line in lines]
    screen = screen_orders(spark.createDataFrame(rows, schema))
    orders = {r.order_id: r for r in screen.orders.collect()}
    assert (orders["A"].customer_id, orders["A"].latest_customer_review, orders["A"].line_count) == ("C2", "first", 3)
    assert all(orders["B"][c] == ORDER.get(c) for c in ORDER_VALUE_COLUMNS)
    assert {r.order_id: r.reason for r in screen.rejected_orders.collect()} == {"C": "out_of_range", None: "null_value"}
    assert sorted(r.export_line for r in screen.accepted_lines.collect()) == [1, 2, 3, 4]
