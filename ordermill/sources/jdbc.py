"""Publishing the star to an external relational database over JDBC."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.schemas import PRIMARY_KEYS, STAR_TABLES
from ordermill.sources.star import Star, conform_to_schema


def publish_star(star: Star, url: str, properties: dict[str, str], num_partitions: int = 8) -> DataFrame:
    """Append each star table to the database table of the same name, parents before children.

    Rows whose primary key is already in the database are skipped, never changed. Each table
    is read back afterwards over a partitioned JDBC scan of its key; the result has one row per
    table with rows_written and rows_in_database. The database tables must already exist.
    """
    spark = star.fact_orders.sparkSession
    reports = []
    for name in STAR_TABLES:
        key = PRIMARY_KEYS[name]
        existing = spark.read.jdbc(url, name, properties=properties).select(key)
        fresh = conform_to_schema(star.table(name), name).join(existing, key, "left_anti").checkpoint(eager=True)
        written = fresh.count()
        fresh.write.jdbc(url, name, mode="append", properties=properties)
        bounds = spark.read.jdbc(url, name, properties=properties).agg(F.min(key), F.max(key)).first()
        lower, upper = (bounds[0] or 0), (bounds[1] or 0)
        stored = spark.read.jdbc(url, name, column=key, lowerBound=lower, upperBound=upper + 1,
                                 numPartitions=num_partitions, properties=properties)
        reports.append(stored.agg(F.count(F.lit(1)).alias("rows_in_database")).select(
            F.lit(name).alias("table_name"), F.lit(written).cast("long").alias("rows_written"), "rows_in_database"))
    return reduce(lambda a, b: a.unionByName(b), reports)
