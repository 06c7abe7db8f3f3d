"""Small export tables built by the tests. Every value here is made up for the tests."""

import datetime as dt

from ordermill.sources.exports import normalize_exports

EXPORT_SCHEMA = (
    "export_line bigint, exported_at timestamp, order_id string, customer_id string, date string, "
    "nearest_warehouse string, shopping_cart string, order_price double, coupon_discount double, "
    "delivery_charges double, order_total double, customer_lat double, customer_long double, "
    "distance_to_nearest_warehouse double, is_expedited_delivery boolean, is_happy_customer boolean, "
    "latest_customer_review string, channel string"
)

DEFAULTS = {
    "customer_lat": 45.0,
    "customer_long": 7.0,
    "distance_to_nearest_warehouse": 1.5,
    "is_expedited_delivery": True,
    "is_happy_customer": True,
    "latest_customer_review": "fine",
    "channel": "web",
}

COLUMNS = [c.strip().split(" ")[0] for c in EXPORT_SCHEMA.split(",")]


def export_rows(spark, rows):
    """An export from dicts holding at least order_id, customer_id, date, warehouse, cart,
    price, discount, delivery and total; other columns take a valid default."""
    out = []
    for line, row in enumerate(rows, start=1):
        full = {
            "export_line": row.get("export_line", line),
            "exported_at": row.get("exported_at", dt.datetime(2024, 1, 1) + dt.timedelta(hours=line)),
            "order_id": row["order_id"],
            "customer_id": row["customer_id"],
            "date": row["date"],
            "nearest_warehouse": row["warehouse"],
            "shopping_cart": row["cart"],
            "order_price": row["price"],
            "coupon_discount": row["discount"],
            "delivery_charges": row["delivery"],
            "order_total": row["total"],
        }
        for key, value in DEFAULTS.items():
            full[key] = row.get(key, value)
        out.append(tuple(full[c] for c in COLUMNS))
    return normalize_exports(spark.createDataFrame(out, EXPORT_SCHEMA))


def golden(spark):
    """Ten export rows covering duplicates, tolerance, carts, quantities and unverifiable totals."""
    spec = [
        ("O1", "C1", "2023-01-05", "north", "[('iStream', 2), ('desk lamp', 1)]", 100, 10, 10, 100),
        ("O1", "C1", "01/05/2023", "north", "[('iStream', 2), ('desk lamp', 1)]", 100, 10, 10, 100),
        ("O2", "C2", "13/01/2023", "SOUTH", "[('pearTV', 1)]", 200, 0, 0, 202),
        ("O3", "C1", "02/01/2023", "North", "[('iAssist Line', '3'), ('desk lamp', 0)]", 97, 0, 5, 102),
        ("O4", "C3", "2023-04-10", "south", "[('desk lamp', 1), ('desk lamp', 2), ('mug', 'two')]", 50, 0, 0, 50),
        ("O5", "C3", "2023-04-11", "south", "[('mug', 1)]", 100, 0, 0, 101.01),
        ("O6", "C4", "2023-04-12", "south", "[]", 10, 0, 0, 10),
        ("O7", "C4", "2023-04-13", "south", "[('mug', 1)]", 10, 100, 0, 0),
        ("O8", "C5", "2023-04-14", "east", "[('mug', -1)]", 10, 0, 0, 10),
        ("O9", "C3", "2023-04-15", "south", "[('mug', 1)]", 10, 0, 0, None),
    ]
    keys = ["order_id", "customer_id", "date", "warehouse", "cart", "price", "discount", "delivery", "total"]
    rows = []
    for values in spec:
        row = dict(zip(keys, values))
        for k in ("price", "discount", "delivery", "total"):
            row[k] = None if row[k] is None else float(row[k])
        rows.append(row)
    return export_rows(spark, rows)
