"""Connected components by Spark jobs, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.session import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node in edges (a, b) of type long; component is its smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours, then its smaller ones,
    are linked to the smallest node it knows. The number of edges never grows, and the number of
    rounds is about the logarithm of the size. Each round's edges are a table in the shared folder.
    """
    spark = edges.sparkSession

    def stored(frame: DataFrame) -> tuple[DataFrame, tuple]:
        path = new_work_dir(spark, "components")
        frame.where("a != b").distinct().write.parquet(path)
        table = spark.read.parquet(path)
        return table, tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    def to_smallest(pairs: DataFrame) -> DataFrame:
        """pairs (a, b) with b known to a: each b is linked to the smallest that a knows."""
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return pairs.join(least, "a")

    now, state = stored(edges.selectExpr("greatest(a, b) as a", "least(a, b) as b"))
    while True:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = to_smallest(larger)
        now, following = stored(smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            smaller.select("a", F.col("least").alias("b"))))
        if following == state:
            break
        state = following
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
