"""Warehouse positions from distances that the test computes, some of them wrong."""

import math
import random

from pyspark.sql import functions as F

from ordermill.operators.warehouses import located_orders, misassigned_orders, warehouse_positions

PLACES = {"North": (48.0, 6.0), "Isle": (-17.0, 179.9), "East Port": (48.3, 7.4)}


def km(a, b):
    (lat, long), (other_lat, other_long) = ([math.radians(x) for x in place] for place in (a, b))
    return 6371.0088 * math.acos(min(1.0, math.sin(lat) * math.sin(other_lat) + math.cos(lat) * math.cos(other_lat) * math.cos(long - other_long)))


def test_positions_and_nearer_warehouses(spark):
    rng = random.Random(3)
    rows = []
    for name, (lat, long) in PLACES.items():
        for i in range(200):
            at = (lat + rng.uniform(-0.6, 0.6), (long + rng.uniform(-0.9, 0.9) + 180) % 360 - 180)
            stated = km(at, (lat, long)) * rng.uniform(0.99, 1.01) if i % 10 else rng.uniform(0, 150)  # a tenth is made up
            rows.append((len(rows), name.upper() if i % 2 else name, *at, stated))
    rows += [(900, None, 1.0, 1.0, 1.0), (901, "NA", 1.0, 1.0, 1.0), (902, "North", float("nan"), 1.0, 1.0), (903, "North", 1.0, 1.0, None)]
    exports = spark.createDataFrame(rows, "export_line long, nearest_warehouse string, customer_lat double, customer_long double, "
                                          "distance_to_nearest_warehouse double")
    orders = located_orders(exports)
    assert orders.count() == 600
    positions = warehouse_positions(orders)
    found = {r.warehouse: (r.warehouse_lat, r.warehouse_long) for r in positions.collect()}
    assert found.keys() == PLACES.keys() and all(km(found[name], place) < 0.5 for name, place in PLACES.items())

    gains = {}
    for line, name, lat, long, _ in rows[:600]:
        near, nearest = min((km((lat, long), place), other) for other, place in PLACES.items())
        gains[line] = (km((lat, long), PLACES[name.title()]) - near, nearest)
    got = {r.export_line: r.nearer_warehouse for r in misassigned_orders(orders, positions).collect()}
    assert {line for line, (gain, _) in gains.items() if gain > 7} <= got.keys() <= {line for line, (gain, _) in gains.items() if gain > 3}
    assert got and all(gains[line][1] == name for line, name in got.items())
    assert misassigned_orders(orders.limit(0), warehouse_positions(orders.limit(0))).count() == 0


def test_positions_fit_stored_distances(spark, sf001):
    orders = located_orders(spark.read.parquet(f"{sf001}/order_exports.parquet"))
    places = {r.warehouse: (r.warehouse_lat, r.warehouse_long) for r in warehouse_positions(orders).collect()}
    for name, place in places.items():
        rows = orders.where(F.col("warehouse") == name).collect()
        fits = sum(abs(km((r.lat, r.long), place) - r.km) <= 0.02 * r.km + 0.5 for r in rows)
        assert len(rows) < 100 or fits >= 0.95 * len(rows), name
