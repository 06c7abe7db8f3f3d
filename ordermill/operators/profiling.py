"""Data-quality profiles: shape, schema, nulls, duplicate rows and quantity statistics."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ordermill.operators.sequencing import prefix_sum
from ordermill.schemas import EXPORT_LINE, EXPORTED_AT


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def profile_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows (duplicates included) and top-level columns of each table."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
        )
        for name, df in tables.items()
    ])


SCHEMA_PROFILE = StructType([
    StructField("table_name", StringType()),
    StructField("column_name", StringType()),
    StructField("position", IntegerType()),
    StructField("data_type", StringType()),
])


def profile_schema(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Columns of each table in stored order, with Spark's simple type names."""
    rows = [
        (name, field.name, pos, field.dataType.simpleString())
        for name, df in tables.items()
        for pos, field in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, SCHEMA_PROFILE).coalesce(1)


def profile_nulls(df: DataFrame, stage: str) -> DataFrame:
    """Null count of every column (a NaN double is not null), one row per column."""
    counted = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stacked = counted.unpivot([], df.columns, "column_name", "null_count")
    return stacked.select(F.lit(stage).alias("stage"), "column_name", F.col("null_count").cast("long"))


def profile_duplicates(exports: DataFrame) -> DataFrame:
    """Surplus copies of whole rows (ignoring export bookkeeping) and the rows that repeat."""
    data_cols = [c for c in exports.columns if c not in (EXPORT_LINE, EXPORTED_AT)]
    groups = exports.groupBy(*data_cols).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
        F.count_if(F.col("_n") > 1).cast("long").alias("duplicate_groups"),
    )


def exact_quantiles(df: DataFrame, column: str, probabilities: list[float]) -> list[float | None]:
    """Quantiles by linear interpolation between closest ranks (position p * (n - 1)).

    Values are counted per distinct value and ranked with distributed prefix sums, so no
    task has to hold all values; only the handful of values at the target ranks reach
    the driver.
    """
    counted = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_w"))
    ranked = prefix_sum(counted, [F.col(column).asc()], "_w", "_before")
    n = ranked.agg(F.sum("_w")).first()[0]
    if not n:
        return [None for _ in probabilities]
    wanted = set()
    for p in probabilities:
        pos = p * (n - 1)
        wanted.update({math.floor(pos), math.ceil(pos)})
    hit = F.lit(False)
    for k in wanted:
        hit = hit | ((F.col("_before") <= k) & (F.lit(k) < F.col("_before") + F.col("_w")))
    found = ranked.where(hit).select(column, "_before", "_w").collect()

    def value_at(k: int) -> float:
        for row in found:
            if row["_before"] <= k < row["_before"] + row["_w"]:
                return float(row[column])
        raise LookupError(k)

    out = []
    for p in probabilities:
        pos = p * (n - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        out.append(value_at(lo) + (value_at(hi) - value_at(lo)) * (pos - lo))
    return out


def describe_numeric(df: DataFrame, column: str) -> DataFrame:
    """Count, mean, sample standard deviation, min, quartiles and max of a numeric column."""
    q25, q50, q75 = exact_quantiles(df, column, [0.25, 0.5, 0.75])
    c = F.col(column).cast("double")
    return df.agg(
        F.count(c).cast("long").alias("n"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("stddev"),
        F.min(c).alias("min"),
        F.lit(q25).cast("double").alias("q25"),
        F.lit(q50).cast("double").alias("q50"),
        F.lit(q75).cast("double").alias("q75"),
        F.max(c).alias("max"),
    ).withColumn("stddev", F.when(F.col("n") >= 2, F.col("stddev")))


def count_distinct_values(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Distinct non-null values of a column, compared exactly."""
    return df.agg(F.count_distinct(F.col(column)).cast(LongType()).alias(alias))
