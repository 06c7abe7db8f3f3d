"""Warehouse positions, inferred from where customers are and how far they say the warehouse is."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.config import CleaningConfig
from ordermill.functions.text import null_if_token, title_case
from ordermill.schemas import EXPORT_LINE
from ordermill.session import save_table

EARTH_KM = 6371.0088
#: Distances further off than so many km count less; each round of the fit is stricter.
STRICTNESS = (50, 30, 20, 10, 5, 3, 2, 1, 1, 1)


def distance_km(lat: Column, long: Column, other_lat: Column, other_long: Column) -> Column:
    """Distance over the earth's surface between two positions in degrees."""
    half = F.pow(F.sin(F.radians(other_lat - lat) / 2), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(
        F.sin(F.radians(other_long - long) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def located_orders(exports: DataFrame, config: CleaningConfig = CleaningConfig()) -> DataFrame:
    """(export_line, warehouse, lat, long, km) of the export rows that have them all."""
    numbers = {"lat": "customer_lat", "long": "customer_long", "km": "distance_to_nearest_warehouse"}
    rows = exports.select(EXPORT_LINE, title_case(null_if_token(F.col("nearest_warehouse"), config.null_tokens)).alias("warehouse"),
                          *(F.nanvl(F.col(c), F.lit(None).cast("double")).alias(name) for name, c in numbers.items()))
    return rows.dropna()


def warehouse_positions(orders: DataFrame) -> DataFrame:
    """(warehouse, warehouse_lat, warehouse_long) that fit the distances of most of its orders.

    Starts from the customer nearest to each warehouse. Each round sums up, for all warehouses in one
    pass, how far the stated distances pull the position north and east, and moves it there. Distances
    that are far off weigh little, so wrong ones don't shift a warehouse.
    """
    positions = save_table(orders.groupBy("warehouse").agg(F.min_by(F.struct("lat", "long"), F.struct("km", "lat", "long")).alias("at")).select(
        "warehouse", F.col("at.lat").alias("warehouse_lat"), F.col("at.long").alias("warehouse_long")), "warehouse-positions")
    lat, long = F.radians("lat"), F.radians(F.col("long") - F.col("warehouse_long"))
    own_lat = F.radians("warehouse_lat")
    for scale in STRICTNESS:
        east = F.sin(long) * F.cos(lat)
        north = F.cos(own_lat) * F.sin(lat) - F.sin(own_lat) * F.cos(lat) * F.cos(long)
        seen = orders.join(positions, "warehouse").withColumns({
            "off": F.col("km") - distance_km(F.col("warehouse_lat"), F.col("warehouse_long"), F.col("lat"), F.col("long")),
            "east": east, "north": north, "length": F.sqrt(east * east + north * north)}).where("length > 0")
        weight = 1 / (1 + F.pow(F.col("off") / scale, 2))
        e, n = -F.col("east") / F.col("length"), -F.col("north") / F.col("length")  # away from the customer
        sums = seen.groupBy("warehouse").agg(*(F.sum(weight * value).alias(name) for name, value in {
            "ee": e * e, "en": e * n, "nn": n * n, "eo": e * F.col("off"), "no": n * F.col("off")}.items()))
        ee, nn = F.col("ee") + 1e-6, F.col("nn") + 1e-6  # customers in a line leave one direction open
        det = ee * nn - F.col("en") * F.col("en")
        km_east = (nn * F.col("eo") - F.col("en") * F.col("no")) / det
        km_north = (ee * F.col("no") - F.col("en") * F.col("eo")) / det
        step = F.least(F.lit(1.0), 100 / F.greatest(F.sqrt(km_east * km_east + km_north * km_north), F.lit(1e-9)))
        degree = EARTH_KM * math.pi / 180
        positions = save_table(positions.join(sums, "warehouse", "left").select(
            "warehouse", (F.col("warehouse_lat") + F.coalesce(step * km_north / degree, F.lit(0.0))).alias("warehouse_lat"),
            (F.col("warehouse_long") + F.coalesce(step * km_east / (degree * F.cos(own_lat)), F.lit(0.0))).alias("warehouse_long")),
            "warehouse-positions")
    return positions


def misassigned_orders(orders: DataFrame, positions: DataFrame, least_gain_km: float = 5.0) -> DataFrame:
    """Orders to whose customer another warehouse is nearer than the stated one by more than least_gain_km.

    All warehouses, of which a shop has few, are compared within each row.
    """
    every = positions.agg(F.collect_list(F.struct("warehouse", "warehouse_lat", "warehouse_long"))).scalar()
    near = F.transform("every", lambda w: F.struct(
        distance_km(F.col("lat"), F.col("long"), w["warehouse_lat"], w["warehouse_long"]).alias("km"), w["warehouse"].alias("warehouse")))
    stated = F.filter("near", lambda w: w["warehouse"] == F.col("warehouse"))[0]["km"]
    found = orders.withColumn("every", every).withColumn("near", near).select(
        EXPORT_LINE, F.col("warehouse").alias("stated_warehouse"), stated.alias("stated_km"), F.array_min("near").alias("nearest"))
    return found.where(F.col("stated_km") - F.col("nearest.km") > least_gain_km).select(
        EXPORT_LINE, "stated_warehouse", "stated_km", F.col("nearest.warehouse").alias("nearer_warehouse"), F.col("nearest.km").alias("nearer_km"))
