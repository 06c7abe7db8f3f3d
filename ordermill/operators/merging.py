"""Merge members that a dimension holds twice because of padding or letter case."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.constraints import ConstraintViolation, check_foreign_keys, check_unique
from ordermill.schemas import NATURAL_KEYS, PRIMARY_KEYS
from ordermill.session import save_table
from ordermill.sources.star import Star

#: Each dimension whose members are merged, and the fact that points to it.
MERGED = {"dim_customer": "fact_orders", "dim_warehouse": "fact_orders", "dim_product": "fact_order_items"}


def unpadded(text: Column) -> Column:
    """The text without white space of any script at its ends."""
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def matched_members(dimension: DataFrame, key: str, name: str) -> DataFrame:
    """For each member (member_key, name, plain_name, kept_key, merged): the one that stays for it,
    which is the lowest key of those with its name, and how many that one absorbs."""
    members = dimension.select(F.col(key).alias("member_key"), F.col(name).alias("name"), unpadded(F.col(name)).alias("plain_name"),
                               F.lower(unpadded(F.col(name))).alias("same"))
    groups = members.groupBy("same").agg(F.min("member_key").alias("kept_key"), (F.count(F.lit(1)) - 1).alias("merged"))
    return members.join(groups, "same").drop("same")


def merge_duplicate_members(star: Star) -> tuple[Star, DataFrame]:
    """The star with each member once, and a report with a row for each member that changed.

    Members are the same if their names are, but for letter case and white space at the ends. The
    one with the lowest key stays, without the padding; facts of the others are given its key.
    Report: dimension, member_key, member_name, merged (members removed) and rows_moved.
    """
    tables, reports = star.tables(), []
    for name, fact in MERGED.items():
        key, natural = PRIMARY_KEYS[name], NATURAL_KEYS[name]
        members = save_table(matched_members(tables[name], key, natural), f"members-of-{name}")
        absorbed = members.where("member_key != kept_key").select(F.col("member_key").alias(key), "kept_key")
        columns = tables[fact].columns
        moved = tables[fact].select(key).join(absorbed, key).groupBy("kept_key").agg(F.count(F.lit(1)).alias("rows_moved"))
        tables[name] = tables[name].join(absorbed, key, "left_anti").withColumn(natural, unpadded(F.col(natural)))
        tables[fact] = tables[fact].join(absorbed, key, "left").withColumn(key, F.coalesce("kept_key", key)).select(*columns)
        reports.append(members.where("member_key = kept_key and (merged > 0 or name != plain_name)").join(moved, "kept_key", "left").select(
            F.lit(name).alias("dimension"), "member_key", F.col("plain_name").alias("member_name"), "merged",
            F.coalesce("rows_moved", F.lit(0)).cast("long").alias("rows_moved")))
    return Star(**tables), reduce(DataFrame.union, reports)


def assert_star_intact(star: Star) -> None:
    """Raise if a key of the star repeats or points to no member."""
    broken = check_unique(star.tables()).where("surplus_rows > 0").select("table_name", "column_name").union(
        check_foreign_keys(star.tables()).where("orphan_rows > 0").select("table_name", "column_name")).collect()
    if broken:
        raise ConstraintViolation("; ".join(f"{r.table_name}.{r.column_name}" for r in broken))
